"""Times that are valid but rare, and text that only looks valid; all rows are made up for the test."""

from pyspark.sql import functions as F

from clickcredit.functions.ip import ip_value
from clickcredit.functions.times import format_time, parse_log_time
from clickcredit.plans.feeds import bound_touches, touch_time_bounds


def test_touch_bounds_hold_for_the_first_years(spark):
    for first in ("00000101000000", "00010101000000"):
        times = spark.createDataFrame([(first,), ("20240515100000",), (None,)], "t string")
        events = times.select(parse_log_time("t").alias("conv_ts"))
        touches = times.select(parse_log_time("t").alias("visit_ts"))
        kept = bound_touches(touches, touch_time_bounds([events], 1))
        assert [r[0] for r in kept.select(F.col("visit_ts").cast("string")).collect()] == [f"{first[:4]}-01-01 00:00:00"]


def test_a_trailing_newline_is_not_valid(spark):
    row = spark.range(1).select(parse_log_time(F.lit("20240515100000\n")), ip_value(F.lit("10.0.0.1\n"))).first()
    assert tuple(row) == (None, None)


def test_feed_times_do_not_follow_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert spark.range(1).select(format_time(parse_log_time(F.lit("20240310023000")))).first()[0] == "2024-03-10 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
