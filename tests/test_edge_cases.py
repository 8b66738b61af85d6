"""Hand-built cases for each attribution decision: strictness, ties, lookback, matching and routing.

All ids, URLs and addresses below are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickcredit.functions.times import parse_log_time
from clickcredit.operators import asof, geo, matching, rules, visits
from clickcredit.plans import feeds
from clickcredit.sources.schemas import RULE_SCHEMA
from clickcredit.sources.sinks import route_advertisers

T = dt.datetime


def _conv(spark, rows):
    return spark.createDataFrame(rows, "adid string, uid string, conv_ts timestamp_ntz, url string, ip string")


def _touch(spark, rows):
    return spark.createDataFrame(rows, "adid string, uid string, visit_ts timestamp_ntz, iid string")


def _rule(cid, adv, url, calcindex="PV", convday=1, status=1):
    return (cid, adv, f"name {cid}", None, url, calcindex, convday, None, status, None, None, 1, f"http://rule/{cid}", 0)


def _rules(spark, rows):
    return spark.createDataFrame(rows, RULE_SCHEMA)


def _credited(spark, convs, touches, **kw):
    return asof.last_touch(_conv(spark, convs), _touch(spark, touches), **kw)


def test_latest_earlier_touch_wins(spark):
    out = _credited(spark, [("1", "u", T(2024, 1, 1, 11), "x", None)],
                    [("1", "u", T(2024, 1, 1, 9), "a"), ("1", "u", T(2024, 1, 1, 10), "b"),
                     ("1", "u", T(2024, 1, 1, 12), "c")]).collect()
    assert [r.iid for r in out] == ["b"]


def test_touch_must_be_strictly_earlier(spark):
    out = _credited(spark, [("1", "u", T(2024, 1, 1, 11), "x", None)],
                    [("1", "u", T(2024, 1, 1, 9), "a"), ("1", "u", T(2024, 1, 1, 11), "b")]).collect()
    assert [r.iid for r in out] == ["a"]


def test_no_earlier_touch_or_other_advertiser_gives_nothing(spark):
    out = _credited(spark, [("1", "u", T(2024, 1, 1, 11), "x", None)],
                    [("1", "u", T(2024, 1, 1, 12), "a"), ("2", "u", T(2024, 1, 1, 9), "b")])
    assert out.count() == 0


def test_null_keys_never_join(spark):
    out = _credited(spark, [("1", None, T(2024, 1, 1, 11), "x", None)],
                    [("1", None, T(2024, 1, 1, 9), "a")])
    assert out.count() == 0


def test_ties_fan_out_or_keep_one(spark):
    convs = [("1", "u", T(2024, 1, 1, 11), "x", None)] * 2
    touches = [("1", "u", T(2024, 1, 1, 10), "a"), ("1", "u", T(2024, 1, 1, 10), "b")]
    assert _credited(spark, convs, touches).count() == 4
    one = _credited(spark, convs, touches, ties="one").collect()
    assert [r.iid for r in one] == ["b", "b"]


def test_touch_in_an_earlier_day_is_found(spark):
    out = _credited(spark, [("1", "u", T(2024, 1, 5, 0, 0, 1), "x", None)],
                    [("1", "u", T(2024, 1, 2, 23), "a"), ("1", "u", T(2024, 1, 3, 8), "b")]).collect()
    assert [r.iid for r in out] == ["b"]


def test_lookback_counts_calendar_days(spark):
    kept = _credited(spark, [("1", "u", T(2024, 1, 3, 23, 59, 59), "x", None)], [("1", "u", T(2024, 1, 2), "a")])
    assert asof.within_lookback(kept, 1).count() == 1
    late = _credited(spark, [("1", "u", T(2024, 1, 3), "x", None)], [("1", "u", T(2024, 1, 1, 23, 59, 59), "a")])
    assert asof.within_lookback(late, 1).count() == 0
    assert asof.within_lookback(late.withColumn("convday", F.lit(3)), "convday").count() == 1


def test_bad_times_are_null(spark):
    df = spark.createDataFrame([("20240230000000",), ("20240515240000",), (" 20240515101500",),
                                ("2024051510150",), ("20240229101500",), (None,)], "s string")
    got = [r[0] for r in df.select(parse_log_time("s")).collect()]
    assert got == [None, None, None, None, T(2024, 2, 29, 10, 15), None]


def _tag(spark, urls, rule_rows, match="first", kinds=("PV",)):
    ev = spark.createDataFrame([("100", u) for u in urls], "adid string, url string")
    sets = matching.kind_rule_sets(_rules(spark, rule_rows), list(kinds))
    return matching.tag_matches(ev, sets, match=match)


def test_pattern_must_match_the_whole_url(spark):
    assert _tag(spark, ["http://a.example/x"], [_rule("1", "100", "http://a.example")]).count() == 0
    assert _tag(spark, ["http://a.example"], [_rule("1", "100", "http://a.example")]).count() == 1


def test_alternation_is_anchored_as_a_whole(spark):
    rule = [_rule("1", "100", "(.*/order/done)|(.*/home)")]
    assert _tag(spark, ["http://s/home", "http://s/order/done", "http://s/home/x"], rule).count() == 2


def test_priority_and_all_matches(spark):
    rs = [_rule("1", "100", ".*/cart.*", convday=7), _rule("2", "100", ".*shop100.example.com/cart/done", convday=7),
          _rule("4", "100", ".*/done", convday=30)]
    url = "http://shop100.example.com/cart/done"
    first = _tag(spark, [url], rs).collect()
    assert [r.pattern for r in first] == [".*shop100.example.com/cart/done"]
    every = sorted(r.pattern for r in _tag(spark, [url], rs, match="all").collect())
    assert every == sorted([".*/cart.*", ".*shop100.example.com/cart/done", ".*/done"])


def test_shorter_lookback_beats_longer_pattern(spark):
    rs = [_rule("1", "100", ".*/cart/done", convday=7), _rule("2", "100", ".*/done", convday=1)]
    assert [r.pattern for r in _tag(spark, ["http://s/cart/done"], rs).collect()] == [".*/done"]


def test_invalid_and_null_patterns_are_quarantined(spark):
    rs = _rules(spark, [_rule("1", "100", "(a"), _rule("2", "100", None), _rule("3", "100", ".*,x,.*"),
                        _rule("4", "100", "*.x")])
    bad = {r.conversion_id: r.reason for r in rules.quarantined_rules(rs).collect()}
    assert bad == {"1": "invalid", "2": "null", "4": "invalid"}
    ev = spark.createDataFrame([("100", "a,x,b")], "adid string, url string")
    tagged = matching.tag_matches(ev, matching.kind_rule_sets(rs, ["PV"])).collect()
    assert [r.pattern for r in tagged] == [".*,x,.*"]


def test_shared_pattern_scope(spark):
    rs = _rules(spark, [_rule("a", "100", ".*/cart.*"), _rule("b", "200", ".*/cart.*")])
    ev = spark.createDataFrame([("100", "http://s/cart")], "adid string, url string")
    tagged = matching.tag_matches(ev, matching.kind_rule_sets(rs, ["PV"]))
    assert matching.attach_rules(tagged, rs).count() == 1
    assert matching.attach_rules(tagged, rs, rule_scope="pattern").count() == 2


def test_click_rules_need_the_event_id(spark):
    rs = _rules(spark, [_rule("a", "100", ".*/x", "CL:10001"), _rule("b", "100", ".*/x", "CL:10002"),
                        _rule("c", "100", ".*/x", "CL")])
    ev = spark.createDataFrame([("100", "http://s/x", "10001"), ("100", "http://s/x", "10003"),
                                ("100", "http://s/x", None)], "adid string, url string, eventid string")
    sets = matching.kind_rule_sets(rs, ["click"])
    tagged = matching.tag_matches(ev, sets, by_event=True)
    assert [r.eventid for r in tagged.collect()] == ["10001"]
    assert matching.attach_rules(tagged, rs, by_event=True).count() == 1
    assert matching.attach_rules(tagged, rs, rule_scope="pattern", by_event=True).count() == 3
    ids = {r.conversion_id: r.eventid for r in rules.click_rules(rs).collect()}
    assert ids == {"a": "10001", "b": "10002", "c": "CL"}


def test_unique_visits_keep_the_earliest(spark):
    rows = [(T(2024, 1, 1, 9), "http://s/a", "i1", "u", T(2024, 1, 1, 10, 5), "c", "100", "1.1.1.1", "20240101", 11),
            (T(2024, 1, 1, 9), "http://s/a", "i1", "u", T(2024, 1, 1, 10, 20), "c", "100", "1.1.1.1", "20240101", 11),
            (T(2024, 1, 1, 9), "http://s/a", "i1", "u", T(2024, 1, 1, 11, 5), "c", "100", "1.1.1.1", "20240101", 12)]
    df = spark.createDataFrame(rows, "visit_ts timestamp_ntz, url string, iid string, uid string, conv_ts timestamp_ntz, "
                                     "conversion_id string, adid string, ip string, dt string, hr int")
    batch = visits.unique_visits(df).collect()
    assert [r.conv_ts for r in batch] == [T(2024, 1, 1, 10, 5)]
    hourly = sorted(r.conv_ts for r in visits.unique_visits(df, scope=["dt", "hr"]).collect())
    assert hourly == [T(2024, 1, 1, 10, 5), T(2024, 1, 1, 11, 5)]
    twice = visits.unique_visits(visits.unique_visits(df))
    assert twice.collect() == visits.unique_visits(df).collect()


def test_event_ip_and_touch_ua_reach_the_feed(spark):
    conv = spark.createDataFrame([("100", "u", T(2024, 1, 1, 11), "http://s/x", "10.0.0.1", "ev-ua", "r1", "name",
                                   1, "http://rule")],
                                 "adid string, uid string, conv_ts timestamp_ntz, url string, ip string, ua string, "
                                 "conversion_id string, conversion_name string, convday int, rule_url string")
    touch = spark.createDataFrame([(T(2024, 1, 1, 10), "10.9.9.9", "touch-ua", "http://ref", "u", "100", "i", "lp",
                                    None, None, "20240101", 10)],
                                  "visit_ts timestamp_ntz, ip string, ua string, ref string, uid string, adid string, "
                                  "iid string, lp string, location string, keyword string, dt string, hr int")
    credited = feeds.credit(conv.drop("ua"), touch)
    ranges = spark.createDataFrame([(167772160, 167837695, "1", "2", "3", "op")],
                                   "ip_start long, ip_end long, country_id string, province_id string, city_id string, operator string")
    names = spark.createDataFrame([("C", "P", "Y", "1", "2", "3")],
                                  "country string, province string, city string, country_id string, province_id string, city_id string")
    row = feeds.project_feed(geo.ip_locations(credited, ranges, names)).collect()[0]
    assert (row.ip, row.ua, row.location) == ("10.0.0.1", "touch-ua", "(C,P,Y)")


@pytest.mark.parametrize("ip", ["10.0.0.256", "10.0.1", "fd00::1", "10.1.2.3, 10.4.5.6", " 10.0.0.1", "-", "200.0.0.1"])
def test_unknown_places_keep_their_row(spark, ip):
    ranges = spark.createDataFrame([(167772160, 167837695, "1", "2", "3", "op")],
                                   "ip_start long, ip_end long, country_id string, province_id string, city_id string, operator string")
    names = spark.createDataFrame([("C", "P", "Y", "1", "2", "3")],
                                  "country string, province string, city string, country_id string, province_id string, city_id string")
    rows = geo.ip_locations(spark.createDataFrame([(ip,)], "ip string"), ranges, names).collect()
    assert len(rows) == 1 and rows[0].location is None


def test_location_label_is_null_when_a_name_is_missing(spark):
    ranges = spark.createDataFrame([(167772160, 167837695, "1", "2", "3", None)],
                                   "ip_start long, ip_end long, country_id string, province_id string, city_id string, operator string")
    names = spark.createDataFrame([("C", None, "Y", "1", "2", "3"), ("C", None, "Y", "1", "2", "3")],
                                  "country string, province string, city string, country_id string, province_id string, city_id string")
    rows = geo.ip_locations(spark.createDataFrame([("10.0.0.9",)], "ip string"), ranges, names).collect()
    assert len(rows) == 2 and all(r.location is None for r in rows)


def test_routing_sends_unlisted_and_empty_ids_to_bucket_zero(spark):
    ids = spark.createDataFrame([("100",), ("103",), ("",), (None,), (" 100",)], "adid string")
    known = spark.createDataFrame([("100",), ("100",), ("101",)], "adid string")
    got = {r.adid: r.bucket for r in route_advertisers(ids, known).collect()}
    assert got == {"100": "100", "103": "0", "": "0", None: "0", " 100": "0"}


def test_rule_outage_falls_back_per_kind(spark):
    rows = [("s1", "uv", f"u{i}{{}}1", 1) for i in range(3)] + [("s1", "pv", f"p{i}{{}}1", 1) for i in range(3)]
    rows += [("s2", "uv", "u9{}1", 1)] + [("s2", "pv", f"q{i}{{}}1", 1) for i in range(5)]
    dumps = spark.createDataFrame(rows, "snapshot string, kind string, packed string, convday int")
    used = rules.rules_or_last_good(dumps).filter(F.col("snapshot") == "s2").collect()
    by_kind = {}
    for r in used:
        by_kind.setdefault(r.kind, set()).add(r.source)
    assert by_kind == {"uv": {"s1"}, "pv": {"s2"}}


def test_refresh_takes_whole_previous_rows_for_a_short_kind(spark):
    prev = _rules(spark, [_rule("p1", "100", ".*/a", "UV"), _rule("p2", "100", ".*/b", "UV")]).withColumn(
        "snapshot_id", F.lit("old"))
    fresh = _rules(spark, [_rule("f1", "100", ".*/c", "UV")] + [_rule(f"v{i}", "100", f".*/{i}") for i in range(3)])
    snap = rules.refresh_snapshot(fresh, prev, "new")
    assert sorted(r.conversion_id for r in snap.collect()) == ["p1", "p2", "v0", "v1", "v2"]
    assert rules.refresh_snapshot(None, prev, "new").count() == 2


def test_pack_and_unpack_round_trip(spark):
    rs = _rules(spark, [_rule("1", "100", "(a|b),c{2}", "PV"), _rule("2", "100", ".*/x}{", "CL:10001")])
    packed = rules.pack_rules(rs).withColumn("snapshot", F.lit("s"))
    back = {(r.kind, r.pattern, r.eventid, r.advertiser_id) for r in rules.unpack_rules(packed).collect()}
    assert back == {("pv", "(a|b),c{2}", None, "100"), ("click", ".*/x}{", "10001", "100")}


def test_touch_bounds_keep_every_touch_that_can_earn_credit(spark):
    ev = spark.createDataFrame([(T(2024, 1, 3, 0, 0, 0),), (T(2024, 1, 3, 5, 0, 0),), (None,)], "conv_ts timestamp_ntz")
    bounds = feeds.touch_time_bounds([ev], 1)
    assert tuple(map(T.fromisoformat, bounds)) == (T(2024, 1, 2), T(2024, 1, 3, 5))
    touches = spark.createDataFrame([(T(2024, 1, 1, 23, 59, 59),), (T(2024, 1, 2),), (T(2024, 1, 3, 4, 59, 59),),
                                     (T(2024, 1, 3, 5),)], "visit_ts timestamp_ntz")
    kept = sorted(r.visit_ts for r in feeds.bound_touches(touches, bounds).collect())
    assert kept == [T(2024, 1, 2), T(2024, 1, 3, 4, 59, 59)]
    empty = spark.createDataFrame([(None,)], "conv_ts timestamp_ntz")
    assert feeds.bound_touches(touches, feeds.touch_time_bounds([empty], 1)).count() == 0
