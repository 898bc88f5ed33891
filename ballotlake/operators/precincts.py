"""Precinct figures that don't fit the rest of their municipality.

If a party did equally well everywhere in a municipality, each precinct would
give it its share of the municipality's votes.  The score is the distance from
that figure in standard errors, so a lost, misplaced or mistyped number stands
out while ordinary local differences don't.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotlake.schemas import RESULTS

SCORE_LIMIT = 10.0

SUSPECT_PRECINCT_VOTES_SQL = """
WITH cells AS (
    SELECT year, municipality_id, precinct_no, party_id, sum(greatest(coalesce(votes, 0), 0)) AS votes
    FROM (SELECT DISTINCT year, municipality_id, precinct_no, party_id, votes FROM results)
    WHERE precinct_no IS NOT NULL GROUP BY ALL),
precincts AS (SELECT year, municipality_id, precinct_no, sum(votes) AS p FROM cells GROUP BY ALL),
parties_there AS (SELECT year, municipality_id, party_id, sum(votes) AS q FROM cells GROUP BY ALL),
towns AS (SELECT year, municipality_id, sum(votes)::DOUBLE AS t FROM cells GROUP BY ALL),
pairs AS (
    SELECT a.year, a.municipality_id, a.precinct_no, b.party_id, coalesce(c.votes, 0)::BIGINT AS votes,
           p::DOUBLE * q::DOUBLE / t AS expected, 1 - p / t AS p_rest, 1 - q / t AS q_rest
    FROM precincts a
    JOIN parties_there b ON a.year IS NOT DISTINCT FROM b.year AND a.municipality_id IS NOT DISTINCT FROM b.municipality_id
    JOIN towns d ON a.year IS NOT DISTINCT FROM d.year AND a.municipality_id IS NOT DISTINCT FROM d.municipality_id
    LEFT JOIN cells c ON a.year IS NOT DISTINCT FROM c.year AND a.municipality_id IS NOT DISTINCT FROM c.municipality_id
        AND a.precinct_no = c.precinct_no AND b.party_id IS NOT DISTINCT FROM c.party_id
    WHERE t > 0)
SELECT year, municipality_id, precinct_no, party_id, votes, expected,
       (votes - expected) / sqrt(expected * p_rest * q_rest) AS score
FROM pairs
WHERE expected * p_rest * q_rest > 0 AND abs((votes - expected) / sqrt(expected * p_rest * q_rest)) >= 10
"""


def suspect_precinct_votes(results: DataFrame, limit: float = SCORE_LIMIT) -> DataFrame:
    """Precinct and party pairs whose votes lie ``limit`` standard errors or more from what is expected.

    Repeated rows count once, rows without a precinct not at all, and null or
    negative votes as 0.  A party that the municipality has elsewhere but not in
    this precinct is judged with 0 votes, so lost rows show as well.

    A precinct is one row with an array of its parties, and so is a municipality;
    pairs are scored inside the joined row and only suspects leave it.
    """
    place = ["year", "municipality_id"]
    counted = F.greatest(F.coalesce("votes", F.lit(0)), F.lit(0))
    cells = (results.where(F.col("precinct_no").isNotNull()).select(*RESULTS.fieldNames()).distinct()
             .groupBy(*place, "precinct_no", "party_id").agg(F.sum(counted).alias("votes")))
    precincts = cells.groupBy(*place, "precinct_no").agg(
        F.sum("votes").cast("double").alias("in_precinct"), F.collect_list(F.struct("party_id", "votes")).alias("shown"))
    towns = (cells.groupBy(*place, "party_id").agg(F.sum("votes").cast("double").alias("votes"))
             .groupBy(*place).agg(F.sum("votes").alias("in_town"),
                                  F.collect_list(F.struct("party_id", "votes")).alias("parties"))
             .where("in_town > 0").withColumnsRenamed({"year": "_year", "municipality_id": "_town"}))
    joined = precincts.join(towns, F.col("year").eqNullSafe(F.col("_year"))
                            & F.col("municipality_id").eqNullSafe(F.col("_town")))

    def judge(party):
        own = F.filter("shown", lambda cell: cell["party_id"].eqNullSafe(party["party_id"]))
        expected = F.col("in_precinct") * party["votes"] / F.col("in_town")
        spread = expected * (1 - F.col("in_precinct") / F.col("in_town")) * (1 - party["votes"] / F.col("in_town"))
        return F.struct(party["party_id"].alias("party_id"),
                        F.coalesce(F.get(own, 0)["votes"], F.lit(0)).cast("bigint").alias("votes"),
                        expected.alias("expected"), F.when(spread > 0, F.sqrt(spread)).alias("error"))

    pairs = joined.select(*place, "precinct_no", F.inline(F.transform("parties", judge)))
    score = (F.col("votes") - F.col("expected")) / F.col("error")
    return pairs.withColumn("score", score).where(F.abs("score") >= limit).drop("error")
