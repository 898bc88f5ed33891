"""Declared schemas of the tables the jobs read and write.

Nothing is inferred: every reader applies one of these, so a drifting file
fails loudly instead of silently changing a column's type.
"""

from __future__ import annotations

from pyspark.sql import types as T

GEO_COLUMNS = [
    "region_id", "region_name", "district_id", "district_name",
    "municipality_id", "municipality_name",
]

# Columns of a link's identity (names may differ between repeated rows).
LINK_KEY = ["region_id", "district_id", "municipality_id"]

# The nine turnout figures in page order.
TURNOUT_COLUMNS = [
    "precincts_total", "precincts_counted", "precincts_pct",
    "registered_voters", "envelopes_issued", "turnout_pct",
    "envelopes_returned", "valid_votes", "valid_votes_pct",
]
TURNOUT_COUNT_COLUMNS = [
    "precincts_total", "precincts_counted", "registered_voters",
    "envelopes_issued", "envelopes_returned", "valid_votes",
]
TURNOUT_PCT_COLUMNS = ["precincts_pct", "turnout_pct", "valid_votes_pct"]


def _strings(names):
    return [T.StructField(n, T.StringType(), True) for n in names]


ELECTION_YEARS = T.StructType([
    T.StructField("year", T.IntegerType(), True),
    T.StructField("token", T.StringType(), True),
])

REGIONS = T.StructType(_strings(["region_id", "region_name"]))

PARTIES = T.StructType([
    T.StructField("party_id", T.LongType(), True),
    T.StructField("party_name", T.StringType(), True),
])

SUMMARIES = T.StructType([
    T.StructField("year", T.IntegerType(), True),
    *_strings(["municipality_id", "municipality_name", "region_id"]),
])

LINKS = T.StructType(_strings(GEO_COLUMNS + ["url"]))

RESULT_PAGES = T.StructType([
    T.StructField("url", T.StringType(), True),
    T.StructField("status", T.IntegerType(), True),
    T.StructField("html", T.StringType(), True),
    T.StructField("fetched_at", T.TimestampType(), True),
])

RESULTS = T.StructType([
    T.StructField("year", T.IntegerType(), True),
    T.StructField("municipality_id", T.StringType(), True),
    T.StructField("precinct_no", T.IntegerType(), True),
    T.StructField("party_id", T.LongType(), True),
    T.StructField("votes", T.LongType(), True),
])

TABLE_SCHEMAS = {
    "election_years": ELECTION_YEARS,
    "regions": REGIONS,
    "parties": PARTIES,
    "summaries": SUMMARIES,
    "links": LINKS,
    "result_pages": RESULT_PAGES,
    "results": RESULTS,
}

# Yearly link rows (links repeated per election year, URL rewritten).
YEARLY_LINKS = T.StructType([T.StructField("year", T.IntegerType(), True)]
                            + _strings(GEO_COLUMNS + ["url"]))

MUNICIPALITY_PARTY_ROWS = T.StructType(
    [T.StructField("year", T.IntegerType(), True)]
    + _strings(GEO_COLUMNS + ["party_name", "votes", "vote_pct"]))
