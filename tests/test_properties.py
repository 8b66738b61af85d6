"""Properties of the as-of join and unique visits on generated inputs."""

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from clickcredit.operators import asof, visits

from .helpers import bag

BASE = dt.datetime(2024, 5, 1)
keys = st.sampled_from(["a", "b", None])
seconds = st.integers(min_value=0, max_value=4 * 86400)
conv_rows = st.lists(st.tuples(keys, keys, st.one_of(st.none(), seconds), st.sampled_from(["x", "y"])), max_size=25)
touch_rows = st.lists(st.tuples(keys, keys, st.one_of(st.none(), seconds), st.sampled_from(["i1", "i2", "i3"])),
                      max_size=25)
# Times packed around midnight of the first day, so rows share minutes and
# hours and cross the hour and day boundaries the carries are built on.
near_midnight = st.integers(min_value=86400 - 5400, max_value=86400 + 1800)
dense_convs = st.lists(st.tuples(keys, keys, near_midnight, st.sampled_from(["x", "y"])), max_size=25)
dense_touches = st.lists(st.tuples(keys, keys, near_midnight, st.sampled_from(["i1", "i2", "i3"])), max_size=25)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def _frames(spark, convs, touches):
    c = spark.createDataFrame([(a, u, None if s is None else BASE + dt.timedelta(seconds=s), p) for a, u, s, p in convs],
                              "adid string, uid string, conv_ts timestamp_ntz, url string")
    t = spark.createDataFrame([(a, u, None if s is None else BASE + dt.timedelta(seconds=s), i) for a, u, s, i in touches],
                              "adid string, uid string, visit_ts timestamp_ntz, iid string")
    return c, t


def _relational(convs, touches):
    out = []
    for a, u, s, p in convs:
        if a is None or u is None or s is None:
            continue
        earlier = [ts for ta, tu, ts, _ in touches if ta == a and tu == u and ts is not None and ts < s]
        if not earlier:
            continue
        last = max(earlier)
        for ta, tu, ts, i in touches:
            if ta == a and tu == u and ts == last:
                out.append((a, u, BASE + dt.timedelta(seconds=s), p, BASE + dt.timedelta(seconds=ts), i))
    return bag(out)


@SETTINGS
@given(conv_rows, touch_rows)
def test_as_of_join_equals_join_max_join_back(spark, convs, touches):
    c, t = _frames(spark, convs, touches)
    got = asof.last_touch(c, t).select("adid", "uid", "conv_ts", "url", "visit_ts", "iid").collect()
    assert bag(got) == _relational(convs, touches)


@SETTINGS
@given(conv_rows, touch_rows, st.sampled_from(["minute", "10 minutes", "hour", "day", "month"]))
def test_result_does_not_depend_on_partitioning_or_slicing(spark, convs, touches, unit):
    c, t = _frames(spark, convs, touches)
    base = bag(asof.last_touch(c, t).collect())
    moved = asof.last_touch(c.repartition(3), t.repartition(5), slice_unit=unit)
    assert bag(moved.collect()) == base


@SETTINGS
@given(conv_rows, touch_rows)
def test_a_later_touch_changes_nothing(spark, convs, touches):
    c, t = _frames(spark, convs, touches)
    base = bag(asof.last_touch(c, t).collect())
    later = touches + [(a, u, 10 * 86400, "late") for a in ("a", "b") for u in ("a", "b")]
    c2, t2 = _frames(spark, convs, later)
    assert bag(asof.last_touch(c2, t2).collect()) == base


@SETTINGS
@given(conv_rows, touch_rows)
def test_unique_visits_are_idempotent(spark, convs, touches):
    c, t = _frames(spark, convs, touches)
    credited = (asof.last_touch(c, t).withColumnRenamed("url", "url")
                .selectExpr("visit_ts", "url", "iid", "uid", "conv_ts", "'r' as conversion_id", "adid", "'ip' as ip"))
    once = visits.unique_visits(credited)
    assert bag(visits.unique_visits(once).collect()) == bag(once.collect())


@SETTINGS
@given(conv_rows, touch_rows, st.sampled_from([0, 1, 2]), st.sampled_from(["day", "hour", "10 minutes", "minute"]))
def test_bounded_search_equals_full_search_within_the_lookback(spark, convs, touches, days, unit):
    c, t = _frames(spark, convs, touches)
    full = asof.within_lookback(asof.last_touch(c, t), days)
    bounded = asof.within_lookback(asof.last_touch(c, t, within_days=days, slice_unit=unit), days)
    assert bag(bounded.collect()) == bag(full.collect())


@SETTINGS
@given(dense_convs, dense_touches, st.sampled_from([0, 1]), st.sampled_from(["day", "hour", "10 minutes", "minute"]))
def test_bounded_search_across_hour_and_day_boundaries(spark, convs, touches, days, unit):
    c, t = _frames(spark, convs, touches)
    full = asof.within_lookback(asof.last_touch(c, t), days)
    bounded = asof.within_lookback(asof.last_touch(c, t, within_days=days, slice_unit=unit), days)
    assert bag(bounded.collect()) == bag(full.collect())


@SETTINGS
@given(dense_convs, dense_touches, st.sampled_from(["minute", "10 minutes", "15 minutes", "hour"]))
def test_sliced_search_equals_relational_near_boundaries(spark, convs, touches, unit):
    c, t = _frames(spark, convs, touches)
    got = asof.last_touch(c, t, slice_unit=unit).select("adid", "uid", "conv_ts", "url", "visit_ts", "iid")
    assert bag(got.collect()) == _relational(convs, touches)


def test_same_day_lookback_with_a_touch_in_the_last_hour(spark):
    late = BASE + dt.timedelta(hours=23, minutes=59, seconds=58)
    c = spark.createDataFrame([("a", "u", late + dt.timedelta(seconds=1), "x"),
                               ("a", "u", late + dt.timedelta(seconds=3), "y")],
                              "adid string, uid string, conv_ts timestamp_ntz, url string")
    t = spark.createDataFrame([("a", "u", late, "i1")], "adid string, uid string, visit_ts timestamp_ntz, iid string")
    for unit in ("minute", "10 minutes", "hour", "day"):
        got = asof.within_lookback(asof.last_touch(c, t, within_days=0, slice_unit=unit), 0)
        assert [r["url"] for r in got.collect()] == ["x"], unit


def test_unknown_slice_units_are_refused(spark):
    c, t = _frames(spark, [("a", "u", 60, "x")], [("a", "u", 0, "i1")])
    for unit in ("7 minutes", "0 minutes", "fortnight"):
        with pytest.raises(ValueError):
            asof.last_touch(c, t, slice_unit=unit)
        with pytest.raises(ValueError):
            asof.last_touch(c, t, within_days=1, slice_unit=unit)
