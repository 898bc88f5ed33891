"""Named jobs: one function per query, each taking ``(spark, base_dir)``.

``base_dir`` is the folder holding the lake tables (``results.parquet``,
``result_pages.parquet`` ...).  Every function returns a DataFrame; jobs that
export files write them under a fresh folder in the session's checkpoint
folder (``spark.checkpoint.dir``) unless given ``out_dir``.  Parameters
default to region ``CZ0201``, the top five and the 2021 selection year, and
can be passed as keyword arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ballotlake.operators import (
    clean_votes, completion, estimates, extract, pages, precincts, quality, region_check, reports, revisions, seats,
    transitions, turnout, voting_types)
from ballotlake.operators.html_parse import parse_pages
from ballotlake.operators.municipal import (
    linked_fetch_facts, linked_page_facts, municipality_party_rows, municipality_rejects, municipality_turnout_rows)
from ballotlake.operators.page_reading import dealt_for_parsing, newest_fetches, page_facts
from ballotlake.plans import municipalities as muni_plan
from ballotlake.plans import election_database, publish
from ballotlake.plans import regions as region_plan
from ballotlake.plans.storage import materialize, output_dir, subdir
from ballotlake.sources.csv import read_csv, write_csv
from ballotlake.sources.tables import Tables
from ballotlake.schemas import YEARLY_LINKS, GEO_COLUMNS

DEFAULT_REGION = reports.DEFAULT_REGION


# ---------------------------------------------------------------- helpers

def _yearly(t: Tables) -> DataFrame:
    return pages.links_by_year(t.links, t.election_years)


def _page_facts(spark: SparkSession, t: Tables, yearly: DataFrame, reuse: bool,
                scope: str = "results") -> DataFrame:
    facts = linked_page_facts(yearly, t.result_pages, scope)
    return materialize(spark, facts, "municipality_page_facts") if reuse else facts


def _party_rows(spark: SparkSession, t: Tables, scope: str = "results", reuse: bool = False):
    yearly = _yearly(t)
    parsed = _page_facts(spark, t, yearly, reuse, scope)
    rows = municipality_party_rows(yearly, parsed)
    if reuse:
        rows = materialize(spark, rows, "municipality_party_rows")
    return yearly, parsed, rows


def _filled_rows(spark: SparkSession, t: Tables) -> DataFrame:
    yearly, _, rows = _party_rows(spark, t, reuse=True)
    return completion.fill_missing_parties(yearly, rows)


# ---------------------------------------------------------------- page store and links

def latest_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest fetch of each stored URL."""
    return pages.latest_pages(Tables(spark, base_dir).result_pages)


def ok_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest fetches extraction may use (region pages 200, others non-error)."""
    return pages.ok_pages(Tables(spark, base_dir).result_pages, pages.region_manifest(spark))


def valid_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Link rows that have a result-page URL."""
    return pages.valid_links(Tables(spark, base_dir).links)


def links_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each link repeated per election year with its URL rewritten."""
    return _yearly(Tables(spark, base_dir))


def link_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly links paired with the latest fetch of their URL."""
    t = Tables(spark, base_dir)
    joined = pages.link_pages(_yearly(t), t.result_pages)
    return joined.select("year", "region_id", "district_id", "municipality_id", "url",
                         "status", "html", "fetched_at", "has_page")


def fetch_status_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fetch counts by election year, page kind and status, all and latest."""
    t = Tables(spark, base_dir)
    return pages.fetch_status_summary(t.result_pages, t.election_years)


def yearly_links_csv(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the yearly link lists as CSV (one folder per year) and read them back."""
    root = output_dir(spark, out_dir, "yearly_links_csv")
    write_csv(_yearly(Tables(spark, base_dir)), root, partition_by=["year"])
    schema_without_year = [f for f in YEARLY_LINKS.fields if f.name != "year"]
    back = read_csv(spark, root, T.StructType(schema_without_year),
                    extra_columns=T.StructType([T.StructField("year", T.IntegerType())]))
    return back.select("year", *GEO_COLUMNS, "url")


# ---------------------------------------------------------------- parsing and extraction

def page_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored page parsed into headings, tables, rows and cells."""
    stored = Tables(spark, base_dir).result_pages.select("url", "status", "fetched_at", "html")
    return parse_pages(dealt_for_parsing(stored))


def page_heading(spark: SparkSession, base_dir: str, tag: str = "h3", label: str = "Kraj: ") -> DataFrame:
    """First heading of each URL's latest usable fetch, label removed."""
    stored = Tables(spark, base_dir).result_pages
    headings = page_facts(stored, newest_fetches(stored), lambda parsed: extract.page_heading(parsed, tag, label),
                          heading_tags=(tag,))
    return headings.where(F.col("status") == 200).select("url", "heading")


def region_turnout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Turnout row of each region page."""
    parsed = region_plan.parsed_region_pages(spark, Tables(spark, base_dir).result_pages)
    return extract.region_turnout(parsed)


def region_party_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Party rows of the second party table of each region page."""
    parsed = region_plan.parsed_region_pages(spark, Tables(spark, base_dir).result_pages)
    return extract.region_party_results(parsed)


def region_party_results_all_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Party rows of every party table after the first of each region page."""
    parsed = region_plan.parsed_region_pages(spark, Tables(spark, base_dir).result_pages)
    return extract.region_party_results_all_tables(parsed)


def extract_regions(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Region extraction; writes turnout, party and reject CSVs, returns party rows."""
    run = region_plan.extract_regions(spark, Tables(spark, base_dir).result_pages, out_dir)
    return run.party_rows


def municipality_turnout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Turnout row of each yearly link's page, numbers as shown."""
    t = Tables(spark, base_dir)
    yearly = _yearly(t)
    return municipality_turnout_rows(yearly, _page_facts(spark, t, yearly, reuse=False))


def typed_municipality_turnout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Municipality turnout with integer counts and numeric percentages."""
    return turnout.typed_turnout(municipality_turnout(spark, base_dir))


def turnout_by_region_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registered voters, envelopes, valid votes and turnout per region and year."""
    return turnout.turnout_by_region_year(typed_municipality_turnout(spark, base_dir))


def turnout_change_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Regional turnout percent against the previous election."""
    by_region = turnout_by_region_year(spark, base_dir)
    return turnout.turnout_change_by_region(by_region, Tables(spark, base_dir).election_years)


def municipality_party_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Party rows of each yearly link's page, before zero filling."""
    return _party_rows(spark, Tables(spark, base_dir))[2]


def municipality_party_results_page_scope(spark: SparkSession, base_dir: str) -> DataFrame:
    """Party rows read from every row of the page, turnout table included."""
    return _party_rows(spark, Tables(spark, base_dir), scope="page")[2]


def page_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pages each extractor could not use, with the first failing reason."""
    t = Tables(spark, base_dir)
    regions = extract.region_rejects(region_plan.parsed_region_pages(spark, t.result_pages))
    yearly = _yearly(t)
    munis = municipality_rejects(yearly, _page_facts(spark, t, yearly, reuse=False))
    return regions.unionByName(munis)


def distinct_parties(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct party names found on the municipality pages of each year."""
    return completion.distinct_parties(municipality_party_results(spark, base_dir))


def parties_per_municipality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sorted party-name set of each linked municipality and year."""
    yearly, _, rows = _party_rows(spark, Tables(spark, base_dir), reuse=True)
    return completion.parties_per_municipality(yearly, rows)


def missing_parties(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parties of a year absent from a linked municipality's page."""
    yearly, _, rows = _party_rows(spark, Tables(spark, base_dir), reuse=True)
    return completion.missing_parties(yearly, rows)


def fill_missing_parties(spark: SparkSession, base_dir: str) -> DataFrame:
    """Party rows completed with zero rows for absent parties."""
    return _filled_rows(spark, Tables(spark, base_dir))


def extract_municipalities(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Municipality extraction of all years; writes links, turnout, rows, rejects."""
    t = Tables(spark, base_dir)
    run = muni_plan.extract_municipalities(spark, t.links, t.result_pages, t.election_years, out_dir)
    return run.filled_rows


def extraction_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per year: linked keys, pages found, turnout and party rows, zero rows added."""
    t = Tables(spark, base_dir)
    yearly, parsed, rows = _party_rows(spark, t, reuse=True)
    fetched = yearly.join(parsed.select("url", F.lit(True).alias("has_page")), "url", "left")
    linked = fetched.withColumn("has_page", F.coalesce(F.col("has_page"), F.lit(False)))
    turnout_rows = municipality_turnout_rows(yearly, parsed)
    filled = completion.fill_missing_parties(yearly, rows)
    return muni_plan.extraction_coverage(t.election_years, linked, turnout_rows, rows, filled)


def district_party_votes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Votes per district, party and year from zero-filled page rows."""
    return muni_plan.district_party_votes(_filled_rows(spark, Tables(spark, base_dir)))


def unparseable_vote_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vote texts a strict integer reading rejects, with their lenient value."""
    return quality.unparseable_vote_text(_filled_rows(spark, Tables(spark, base_dir)))


def party_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extracted names equal to a registered name only after Unicode/space folding."""
    t = Tables(spark, base_dir)
    return quality.party_name_variants(_party_rows(spark, t)[2], t.parties)


def load_results_from_pages(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Extract municipality pages and load them as results and parties tables."""
    root = output_dir(spark, out_dir, "load_results_from_pages")
    t = Tables(spark, base_dir)
    run = muni_plan.extract_municipalities(spark, t.links, t.result_pages, t.election_years,
                                           subdir(root, "extract"))
    loaded = muni_plan.load_results_from_pages(spark, run.filled_rows, subdir(root, "load"))
    return loaded.results


def pages_to_top_parties(spark: SparkSession, base_dir: str, code: str = DEFAULT_REGION,
                         k: int = reports.TOP_K, out_dir: str | None = None) -> DataFrame:
    """From stored pages alone to the strongest parties of one region."""
    root = output_dir(spark, out_dir, "pages_to_top_parties")
    t = Tables(spark, base_dir)
    run = muni_plan.extract_municipalities(spark, t.links, t.result_pages, t.election_years,
                                           subdir(root, "extract"))
    loaded = muni_plan.load_results_from_pages(spark, run.filled_rows, subdir(root, "load"))
    return muni_plan.top_parties_from_loaded(loaded, code, k)


def reconcile_pages_with_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys where page-derived votes and database votes disagree."""
    t = Tables(spark, base_dir)
    filled = materialize(spark, _filled_rows(spark, t), "filled_rows")
    ids = materialize(spark, muni_plan.party_ids(filled), "page_party_ids")
    # Ids and names are one to one, so summing by id before attaching the
    # name gives the same rows and joins only the aggregated ones.
    page_rows = (muni_plan.results_from_party_rows(filled, ids)
                 .groupBy("year", "municipality_id", "party_id")
                 .agg(F.sum("votes").cast("bigint").alias("page_votes"))
                 .join(ids, "party_id", "inner")
                 .select("year", "municipality_id", "party_name", "page_votes"))
    db_rows = reports.votes_by_municipality_party(t.results, t.parties).withColumnRenamed("votes", "db_votes")
    keys = ["year", "municipality_id", "party_name"]
    joined = page_rows.join(db_rows, keys, "full_outer")
    return (joined.where(~F.col("page_votes").eqNullSafe(F.col("db_votes")))
            .select(*keys, "page_votes", "db_votes"))


def vote_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Party votes that changed between one fetch of a municipality page and the next."""
    t = Tables(spark, base_dir)
    yearly = _yearly(t)
    facts = materialize(spark, linked_fetch_facts(yearly, t.result_pages), "fetch_facts")
    return revisions.vote_revisions(yearly, facts)


def page_vote_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Municipality pages whose party votes don't add up to their valid votes."""
    t = Tables(spark, base_dir)
    yearly = _yearly(t)
    return revisions.page_vote_mismatches(yearly, _page_facts(spark, t, yearly, reuse=False))


def reconcile_region_pages(spark: SparkSession, base_dir: str, year: int = 2017) -> DataFrame:
    """Party votes of each region page against the sum over its municipality pages."""
    t = Tables(spark, base_dir)
    urls = materialize(spark, region_check.region_urls(_yearly(t), year), "region_urls")
    facts = materialize(spark, linked_page_facts(urls, t.result_pages), "municipality_page_facts")
    region_rows = materialize(spark, region_party_results_all_tables(spark, base_dir), "region_party_rows")
    return region_check.reconcile_region_pages(region_rows, urls, extract.municipality_party_results(facts))


def build_election_database(spark: SparkSession, base_dir: str, url: str, properties: dict | None = None) -> DataFrame:
    """Fill the election database at JDBC ``url`` from stored pages; returns its results with names."""
    t = Tables(spark, base_dir)
    yearly = _yearly(t)
    rows = extract.municipality_party_results(_page_facts(spark, t, yearly, reuse=True))
    years = election_database.write_election_database(spark, url, t.links, yearly, rows, properties)
    return election_database.read_named_results(spark, url, years, properties)


def estimate_missing_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated party votes of municipalities whose result page is missing or failed."""
    t = Tables(spark, base_dir)
    yearly = _yearly(t)
    facts = _page_facts(spark, t, yearly, reuse=True)
    return estimates.estimate_missing_results(spark, yearly, extract.municipality_party_results(facts))


# ---------------------------------------------------------------- reports

def publish_clean_votes(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store every countable vote row once and the others with a reason; returns the clean rows."""
    t = Tables(spark, base_dir)
    return publish.publish_clean_votes(spark, t.results, t.summaries, t.regions, t.parties, out_dir).clean


def seat_allocation(spark: SparkSession, base_dir: str, total: int = seats.SEATS,
                    threshold: int = seats.THRESHOLD) -> DataFrame:
    """Parliamentary seats per region and party for every election year."""
    t = Tables(spark, base_dir)
    places = materialize(spark, clean_votes.municipality_places(t.summaries, t.regions), "municipality_places")
    votes = clean_votes.clean_votes_by_party(t.results, places, t.parties)
    by_region = votes.groupBy("year", "region_id", "party_id", "party_name").agg(F.sum("votes").alias("votes"))
    return seats.seat_allocation(materialize(spark, by_region, "region_party_votes"), total, threshold)


def voter_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated shares of each party's voters that chose each party at the next election."""
    t = Tables(spark, base_dir)
    return transitions.voter_transitions(spark, reports.votes_by_municipality_party(t.results, t.parties), t.election_years)


def municipality_types(spark: SparkSession, base_dir: str, k: int = voting_types.TYPES,
                       out_dir: str | None = None) -> DataFrame:
    """Each election's municipalities in ``k`` types by how they voted; stores the types' mean party shares."""
    t = Tables(spark, base_dir)
    places = materialize(spark, clean_votes.municipality_places(t.summaries, t.regions), "municipality_places")
    votes = clean_votes.clean_votes_by_party(t.results, places, t.parties)
    typed = materialize(spark, voting_types.municipality_types(spark, votes, k), "typed_municipalities")
    centres = subdir(output_dir(spark, out_dir, "municipality_types"), "centres")
    voting_types.type_centres(typed, t.parties).write.mode("overwrite").parquet(centres)
    return typed.select("year", "municipality_id", "type")


def votes_by_municipality_party(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return reports.votes_by_municipality_party(t.results, t.parties)


def party_share_by_municipality(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return reports.party_share_by_municipality(t.results, t.parties)


def party_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return reports.party_totals(t.results, t.parties)


def party_trend_national(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return reports.party_trend_national(t.results, t.parties)


def municipality_winners(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return reports.municipality_winners(t.results, t.parties)


def region_municipalities(spark: SparkSession, base_dir: str, code: str = DEFAULT_REGION,
                          year: int = reports.SELECTION_YEAR) -> DataFrame:
    return reports.region_municipalities(Tables(spark, base_dir).summaries, code, year)


def preview_municipalities(spark: SparkSession, base_dir: str, code: str = DEFAULT_REGION,
                           year: int = reports.SELECTION_YEAR) -> DataFrame:
    return reports.preview_municipalities(Tables(spark, base_dir).summaries, code, year)


def _region_votes(t: Tables, code: str) -> DataFrame:
    return reports.region_votes(t.results, t.summaries, t.regions, t.parties, code)


def region_votes(spark: SparkSession, base_dir: str, code: str = DEFAULT_REGION,
                 out_dir: str | None = None) -> DataFrame:
    """Positive votes of one region by year, municipality and party name; CSV export."""
    rows = materialize(spark, _region_votes(Tables(spark, base_dir), code), "region_votes_rows")
    write_csv(rows, output_dir(spark, out_dir, "region_votes"), single_file=True,
              order_by=["year", "municipality_id", "party_name"])
    return rows


def top_parties(spark: SparkSession, base_dir: str, code: str = DEFAULT_REGION,
                k: int = reports.TOP_K) -> DataFrame:
    """The flagship report: the k strongest parties of a region, all years."""
    return reports.top_parties(_region_votes(Tables(spark, base_dir), code), k)


def party_trend(spark: SparkSession, base_dir: str, code: str = DEFAULT_REGION) -> DataFrame:
    return reports.party_trend(_region_votes(Tables(spark, base_dir), code))


def _all_regions(t: Tables) -> DataFrame:
    return reports.region_votes_all_regions(t.results, t.summaries, t.regions, t.parties)


def region_votes_all_regions(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The regional export of every region in one pass; one CSV folder per code."""
    rows = materialize(spark, _all_regions(Tables(spark, base_dir)), "all_region_rows")
    write_csv(rows, output_dir(spark, out_dir, "region_votes_all_regions"), partition_by=["region_id"])
    return rows


def top_parties_by_region(spark: SparkSession, base_dir: str, k: int = reports.TOP_K) -> DataFrame:
    return reports.top_parties_by_region(_all_regions(Tables(spark, base_dir)), k)


def _view(t: Tables) -> DataFrame:
    return reports.votes_summary(t.results, t.summaries, t.regions, t.parties)


def votes_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The unified vote view, registered as the temp view ``votes_summary``."""
    view = _view(Tables(spark, base_dir))
    view.createOrReplaceTempView("votes_summary")
    return view


def votes_summary_export(spark: SparkSession, base_dir: str, code: str = DEFAULT_REGION,
                         out_dir: str | None = None) -> DataFrame:
    """View rows of one exact region code with positive votes; CSV export."""
    t = Tables(spark, base_dir)
    view = reports.votes_summary_region_export(t.results, t.summaries, t.regions, t.parties, code)
    rows = materialize(spark, view, "votes_summary_rows")
    write_csv(rows, output_dir(spark, out_dir, "votes_summary_export"))
    return rows


def votes_summary_export_all_regions(spark: SparkSession, base_dir: str,
                                     out_dir: str | None = None) -> DataFrame:
    """All positive view rows; CSV with one folder per region code."""
    rows = materialize(spark, reports.votes_summary_positive(_view(Tables(spark, base_dir))), "votes_summary_rows")
    write_csv(rows, output_dir(spark, out_dir, "votes_summary_export_all_regions"),
              partition_by=["region_id"])
    return rows


def votes_detail(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return reports.votes_detail(t.results, t.summaries, t.regions, t.parties)


def party_share_by_region_year(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return reports.party_share_by_region_year(t.results, t.summaries, t.regions, t.parties)


def party_vote_change(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    shares = reports.party_share_by_region_year(t.results, t.summaries, t.regions, t.parties)
    return reports.party_vote_change(shares, t.election_years)


def region_swing(spark: SparkSession, base_dir: str, k: int = reports.SWING_K) -> DataFrame:
    """Parties whose regional vote share rose or fell most between elections."""
    t = Tables(spark, base_dir)
    shares = reports.party_share_by_region_year(t.results, t.summaries, t.regions, t.parties)
    return reports.region_swing(shares, t.election_years, k)


def compare_region_votes_routes(spark: SparkSession, base_dir: str, code: str = DEFAULT_REGION) -> DataFrame:
    t = Tables(spark, base_dir)
    view_rows = reports.votes_summary_region_export(t.results, t.summaries, t.regions, t.parties, code)
    return reports.compare_region_votes_routes(_region_votes(t, code), view_rows)


# ---------------------------------------------------------------- quality and plain joins

def results_with_party_names(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return quality.results_with_party_names(t.results, t.parties)


def results_with_summaries(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return quality.results_with_summaries(t.results, t.summaries)


def summaries_with_regions(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return quality.summaries_with_regions(t.summaries, t.regions)


def orphan_results(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return quality.orphan_results(t.results, t.summaries)


def unknown_party_results(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return quality.unknown_party_results(t.results, t.parties)


def duplicate_dimension_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return quality.duplicate_dimension_keys(t.regions, t.parties, t.summaries)


def summary_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return quality.summary_gaps(t.summaries, t.election_years)


def region_code_issues(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return quality.region_code_issues(t.summaries, t.regions)


def repeated_result_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.repeated_result_rows(Tables(spark, base_dir).results)


def approx_party_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.approx_party_reach(Tables(spark, base_dir).results)


def suspect_precinct_votes(spark: SparkSession, base_dir: str, limit: float = precincts.SCORE_LIMIT) -> DataFrame:
    """Precinct votes far from what the rest of the municipality suggests."""
    return precincts.suspect_precinct_votes(Tables(spark, base_dir).results, limit)
