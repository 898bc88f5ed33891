"""Choosing fetches and dealing their pages out for parsing."""

import datetime as dt

from pyspark.sql import functions as F

from ballotlake.operators import page_reading

FETCHED = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def _stored(spark, count):
    rows = [(f"u{i}", 200, f"<h3>{i}</h3>", FETCHED) for i in range(count)]
    return spark.createDataFrame(rows, "url string, status int, html string, fetched_at timestamp").coalesce(1)


def test_pages_of_one_file_are_parsed_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(page_reading, "is_small", lambda chosen: False)
    pages = _stored(spark, 60)
    facts = page_reading.page_facts(
        pages, page_reading.newest_fetches(pages.where("url <> 'u7'")),
        lambda parsed: parsed.select("url", "fetched_at", F.col("headings")["h3"].alias("heading"),
                                     F.spark_partition_id().alias("task"))).collect()
    assert sorted(r.heading for r in facts) == sorted(str(i) for i in range(60) if i != 7)
    assert len({r.task for r in facts}) > 1


def test_more_pages_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(page_reading, "PAGES_PER_TASK", 1)
    few, many = [page_reading.dealt_for_parsing(_stored(spark, n)).rdd.getNumPartitions() for n in (300, 600)]
    assert (few, many) == (300, 600)
