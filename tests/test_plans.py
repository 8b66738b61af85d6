"""Plan shape of the feeds and equality of a backfill with its hourly runs."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickcredit.plans import feeds, jobs, runs

from .helpers import bag


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


SOURCES = {"pv": "pageviews", "uv": "pageviews", "cl": "site_clicks", "cv": "order_events"}


def _feed(spark, root, kind):
    logs = jobs._typed_logs(spark, root)
    return feeds.kind_feed(kind, logs[SOURCES[kind]], logs["touches"], jobs._rules(spark, root), *jobs._lookups(spark, root))


@pytest.mark.parametrize("kind", SOURCES)
def test_feeds_use_no_python_udf_cartesian_or_nested_loop(spark, small_tables, kind):
    plan = _plan(_feed(spark, small_tables, kind))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_every_event_log_is_read_once_for_all_feeds(spark, small_tables):
    logs = jobs._typed_logs(spark, small_tables)
    df = feeds.credited_events(logs["pageviews"], logs["site_clicks"], logs["order_events"], logs["touches"], jobs._rules(spark, small_tables))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for name in ("pageviews", "site_clicks", "order_events"):
        assert plan.count(f"/{name}.parquet") == 1, name
    assert plan.count("_in_slice#") and "BroadcastNestedLoopJoin" not in plan


def test_as_of_window_is_split_below_the_hour(spark, small_tables):
    import re
    plan = _feed(spark, small_tables, "pv")._jdf.queryExecution().optimizedPlan().toString()
    specs = re.findall(r"windowspecdefinition\(([^)]*)", plan)
    assert specs, "no window in the feed plan"
    assert any(re.match(r"adid#\d+, uid#\d+, _slice#\d+", spec) for spec in specs), specs
    assert "minute(" in plan


def test_backfill_equals_its_hourly_runs(spark, small_tables):
    logs = jobs._typed_logs(spark, small_tables)
    rules_df = jobs._rules(spark, small_tables)
    ip_ranges, geo_names = jobs._lookups(spark, small_tables)
    hours = [("20240515", 9), ("20240515", 10), ("20240515", 11)]
    together = runs.backfill_rows(logs, rules_df, ip_ranges, geo_names, hours)
    apart = None
    for h in hours:
        one = runs.backfill_rows(logs, rules_df, ip_ranges, geo_names, [h])
        apart = one if apart is None else apart.unionByName(one)
    assert bag(together.collect()) == bag(apart.collect())


def test_matching_pv_and_uv_in_one_pass_equals_separate_feeds(spark, small_tables):
    logs = jobs._typed_logs(spark, small_tables)
    rules_df = jobs._rules(spark, small_tables)
    ip_ranges, geo_names = jobs._lookups(spark, small_tables)
    both = feeds.all_feeds(logs["pageviews"], logs["site_clicks"], logs["order_events"], logs["touches"],
                           rules_df, ip_ranges, geo_names, visit_scope=None)
    pv = feeds.kind_feed("pv", logs["pageviews"], logs["touches"], rules_df, ip_ranges, geo_names)
    got = both.filter(F.col("kind") == "pv").select(*feeds.FEED_COLUMNS)
    assert bag(got.collect()) == bag(pv.collect())


def test_rules_by_pattern_alone_keep_every_row_of_the_hourly_run(spark, small_tables):
    def counted(job):
        return Counter(tuple(r) for r in job(spark, small_tables).collect() if r.kind != "uv")

    narrow, wide = counted(jobs.hourly_conversion_run), counted(jobs.hourly_run_pattern_scope)
    assert narrow and not narrow - wide
