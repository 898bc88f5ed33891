"""Physical plan checks: broadcasts, top-k, pushdown, one Python stage."""

from ballotlake import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dimensions_are_broadcast(spark, sf001):
    plan = _plan(jobs.votes_by_municipality_party(spark, sf001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_top_k_needs_no_global_sort(spark, sf001):
    df = jobs.top_parties(spark, sf001)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(df)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "TakeOrderedAndProject" in plan


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(jobs.region_municipalities(spark, sf001))
    pushed = plan[plan.index("PushedFilters:"):]
    assert "EqualTo(year,2021)" in pushed[:pushed.index("]")]
    plan = _plan(jobs.party_trend_national(spark, sf001))
    assert "ReadSchema: struct<year:int,party_id:bigint,votes:bigint>" in plan


def test_only_the_parse_runs_python(spark, sf001):
    plan = _plan(jobs.municipality_party_results(spark, sf001))
    assert plan.count("PythonMapInArrow") + plan.count("MapInArrow") >= 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
