"""Corrections turn the feeds as first delivered into the final ones.

The clicks below are made up for the test.
"""

import datetime as dt

from pyspark.sql import functions as F

from clickcredit.plans import corrections, jobs, runs

from .helpers import bag

T = dt.datetime


def test_applied_to_delivered_hours_they_give_the_final_ones(spark, small_tables):
    logs = jobs._typed_logs(spark, small_tables)
    rules, lookups = jobs._rules(spark, small_tables), jobs._lookups(spark, small_tables)
    changes = corrections.late_click_corrections(logs, rules, *lookups).cache()
    hours = [(r[0], r[1]) for r in changes.groupBy("dt", "hr").count().orderBy(F.desc("count"), "dt", "hr").limit(2).collect()]
    assert hours
    for day, hour in hours:
        known = logs["touches"].filter((F.col("dt") < day) | ((F.col("dt") == day) & (F.col("hr") <= hour)))
        delivered = bag(runs.backfill_rows({**logs, "touches": known}, rules, *lookups, [(day, hour)]).collect())
        final = bag(runs.backfill_rows(logs, rules, *lookups, [(day, hour)]).collect())
        own = changes.filter((F.col("dt") == day) & (F.col("hr") == hour))
        removed, added = (bag(own.filter(F.col("change") == c).drop("change").collect()) for c in ("remove", "add"))
        assert not removed - delivered
        assert delivered - removed + added == final
    changes.unpersist()


def test_latest_touch_known_at_delivery(spark):
    touches = spark.createDataFrame(
        [("1", "u", T(2024, 5, 1, 8), "20240501", 8), ("1", "u", T(2024, 5, 1, 9), "20240501", 12), ("1", "u", T(2024, 5, 1, 10), "20240502", 3),
         ("1", "u", T(2024, 5, 1, 7), "20240501", 11), ("2", "u", T(2024, 5, 1, 9), "20240501", 9)],
        "adid string, uid string, visit_ts timestamp_ntz, touch_dt string, touch_hr int")
    asked = [("20240501", 7), ("20240501", 8), ("20240501", 11), ("20240501", 12), ("20240502", 2), ("20240502", 3), ("20240601", 0)]
    spots = spark.createDataFrame([("1", "u", T(2024, 5, 1, 11), d, h) for d, h in asked], "adid string, uid string, conv_ts timestamp_ntz, dt string, hr int")
    got = {(r["dt"], r["hr"]): r["visit_ts"].hour for r in corrections.latest_known_touch(spots, touches, 1).collect()}
    assert got == {asked[1]: 8, asked[2]: 8, asked[3]: 9, asked[4]: 9, asked[5]: 10, asked[6]: 10}
    assert corrections.latest_known_touch(spots, touches.limit(0), 1).count() == 0
