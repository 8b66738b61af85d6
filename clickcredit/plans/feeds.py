"""The conversion feeds.

One pipeline serves all four kinds: match events against their advertiser's
URL rules (page views against PV and UV rules in one pass), attach the rules
carrying the winning pattern, credit each conversion to its last earlier ad
click (one as-of join for every kind), keep touches within the lookback,
deduplicate unique visits, locate the event's IP and project the feed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.times import format_time
from ..operators.asof import last_touch, within_lookback
from ..operators.geo import ip_locations
from ..operators.matching import RuleBook, attach_rules, kind_rule_sets, tag_matches
from ..operators.visits import unique_visits
from ..sources.storage import stored

# Columns of the PV, UV and click feeds, in file order.
FEED_COLUMNS = ["conv_date", "original_url", "visit_date", "conv_url", "conversion_name",
                "conversion_id", "refer", "keyword", "iid", "lp", "ip", "location", "adid", "uid", "ua"]
# The order feed adds four order columns between uid and ua.
ORDER_COLUMNS = ["order_number", "product_number", "product_name", "price"]
ORDER_FEED_COLUMNS = FEED_COLUMNS[:-1] + ORDER_COLUMNS + ["ua"]
# Rule kind of each feed and the short code its files are named by.
FEED_KINDS = {"pv": "PV", "uv": "UV", "cl": "click", "cv": "CV"}
KIND_CODES = {v: k for k, v in FEED_KINDS.items()}
# Rule kinds that each event log is matched against.
SOURCE_KINDS = {"pageviews": ("PV", "UV"), "site_clicks": ("click",), "order_events": ("CV",)}
# Columns of the hourly run: kind first, order columns null outside 'cv'.
RUN_COLUMNS = ["kind", *ORDER_FEED_COLUMNS]

# Event columns carried through attribution, per source log.
_EVENT_COLUMNS = {
    "pageviews": ["conv_ts", "ip", "url", "uid", "sid", "adid", "dt", "hr"],
    "site_clicks": ["conv_ts", "ip", "url", "uid", "sid", "adid", "eventid", "dt", "hr"],
    "order_events": ["conv_ts", "ip", "url", "uid", "sid", "adid", *ORDER_COLUMNS, "dt", "hr"],
}
# Touch columns renamed so they never clash with event columns.
_TOUCH_RENAMES = {"ip": "touch_ip", "ua": "touch_ua", "location": "touch_location",
                  "dt": "touch_dt", "hr": "touch_hr"}
# Lookbacks up to this many days are attributed in one window pass by offering
# each touch to the following days; longer or per-rule lookbacks use the
# two-level search.
SHORT_LOOKBACK_DAYS = 3
# Touch order used to keep one touch when several share the latest second.
TOUCH_TIE_ORDER = ["iid", "touch_ip", "touch_ua", "ref", "lp", "touch_location", "keyword"]


def touch_side(touches: DataFrame, keep_folder: bool = False) -> DataFrame:
    """Typed touches with their columns named for the join to conversions."""
    t = touches
    if not keep_folder:
        t = t.drop("dt", "hr")
    for old, new in _TOUCH_RENAMES.items():
        if old in t.columns:
            t = t.withColumnRenamed(old, new)
    return t


def matched_events(events: DataFrame, source: str, rules: DataFrame | RuleBook, kinds: Sequence[str],
                   match: str = "first", rule_scope: str = "advertiser") -> DataFrame:
    """Typed events tagged with their winning pattern and joined to its rules."""
    by_event = source == "site_clicks"
    book = rules if isinstance(rules, RuleBook) else RuleBook(rules)
    ev = events.select(*_EVENT_COLUMNS[source])
    tagged = tag_matches(ev, kind_rule_sets(book, kinds), match=match, by_event=by_event)
    return attach_rules(tagged, book, rule_scope=rule_scope, by_event=by_event)


def credit(conversions: DataFrame, touches: DataFrame, ties: str = "all",
           days: int | str | None = 1, slice_unit: str = "10 minutes") -> DataFrame:
    """Conversions joined to their last touches, then cut to the lookback.

    ``slice_unit`` is the time slice the as-of sort is split by ('minute',
    'N minutes' with N dividing 60, 'hour' or 'day'); finer slices spread a
    visitor with very many rows over more tasks.
    """
    bounded = days if isinstance(days, int) and days <= SHORT_LOOKBACK_DAYS else None
    credited = last_touch(conversions, touch_side(touches), ties=ties, tie_order=TOUCH_TIE_ORDER,
                          within_days=bounded, slice_unit=slice_unit)
    return credited if days is None else within_lookback(credited, days)


def touch_time_bounds(events: Sequence[DataFrame], days: int) -> tuple | None:
    """(earliest, latest) touch times that can earn credit for these events, or None.

    A touch older than ``days`` calendar days before the earliest event, or
    not earlier than the latest event, can never be credited. The bounds are
    two numbers from one small aggregate over the events' times.
    """
    times = None
    for ev in events:
        t = ev.select(F.col("conv_ts").alias("t")).filter(F.col("t").isNotNull())
        times = t if times is None else times.unionByName(t)
    # As text, since a log may name years that Python's dates lack.
    lo = F.date_sub(F.to_date(F.min("t")), days).cast("string")
    row = times.agg(lo.alias("lo"), F.max("t").cast("string").alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    return row["lo"], row["hi"]


def bound_touches(touches: DataFrame, bounds: tuple | None) -> DataFrame:
    """Touches inside the credit bounds (none when there are no events)."""
    if bounds is None:
        return touches.filter(F.lit(False))
    lo, hi = (F.lit(b).cast("timestamp_ntz") for b in bounds)
    return touches.filter((F.col("visit_ts") >= lo) & (F.col("visit_ts") < hi))


def _feed_columns(with_orders: bool) -> list:
    cols = [format_time("conv_ts").alias("conv_date"), F.col("url").alias("original_url"),
            format_time("visit_ts").alias("visit_date"), F.col("rule_url").alias("conv_url"),
            "conversion_name", "conversion_id", F.col("ref").alias("refer"), "keyword", "iid", "lp",
            "ip", "location", "adid", "uid"]
    if with_orders:
        cols += ORDER_COLUMNS
    return [*cols, F.col("touch_ua").alias("ua")]


def project_feed(df: DataFrame, with_orders: bool = False) -> DataFrame:
    """The feed columns: times as text, the event's URL and IP, the touch's ua."""
    return df.select(*_feed_columns(with_orders))


def _locate(df: DataFrame, ip_ranges: DataFrame, geo: DataFrame) -> DataFrame:
    return ip_locations(df, ip_ranges, geo, "ip")


def kind_feed(kind: str, events: DataFrame, touches: DataFrame, rules: DataFrame,
              ip_ranges: DataFrame, geo: DataFrame, *, rule_scope: str = "advertiser",
              match: str = "first", ties: str = "all", days: int | str | None = 1,
              visit_scope: Sequence[str] | None = None) -> DataFrame:
    """One feed ('pv', 'uv', 'cl' or 'cv') from typed events of its log.

    For 'uv' the credited rows are deduplicated before locating, per
    ``visit_scope`` (None treats the input as one batch).
    """
    source = {"pv": "pageviews", "uv": "pageviews", "cl": "site_clicks", "cv": "order_events"}[kind]
    if isinstance(days, int):
        touches = bound_touches(touches, touch_time_bounds([events], days))
    conv = matched_events(events, source, rules, [FEED_KINDS[kind]], match, rule_scope)
    credited = credit(conv, touches, ties, days)
    if kind == "uv":
        credited = unique_visits(credited, scope=visit_scope)
    return project_feed(_locate(credited, ip_ranges, geo), with_orders=kind == "cv")


def all_feeds(pageviews: DataFrame, site_clicks: DataFrame, orders: DataFrame, touches: DataFrame,
              rules: DataFrame, ip_ranges: DataFrame, geo: DataFrame, *,
              visit_scope: Sequence[str] | None = ("dt", "hr"), rule_scope: str = "advertiser",
              days: int | str | None = 1, keep_folder: bool = False) -> DataFrame:
    """All four feeds, tagged by kind.

    The credited events of all kinds are worked out once and stored, since
    unique visits are then deduplicated apart from the rest, within
    ``visit_scope`` (the delivery hour by default). Locating happens once. With
    ``keep_folder`` the event's dt and hr lead the columns.
    """
    credited = stored(credited_events(pageviews, site_clicks, orders, touches, rules, rule_scope=rule_scope, days=days), "credited")
    return finished_feeds(credited, ip_ranges, geo, visit_scope=visit_scope, keep_folder=keep_folder)


def source_feeds(source: str, events: DataFrame, touches: DataFrame, rules: DataFrame, ip_ranges: DataFrame,
                 geo: DataFrame, *, days: int = 1) -> DataFrame:
    """The feeds that one event log gives, with dt and hr in front; unique visits per delivery hour.

    The same rows as ``all_feeds`` has of that log, from a plan without the other two.
    """
    touches = bound_touches(touches, touch_time_bounds([events], days))
    matched = matched_events(events, source, rules, SOURCE_KINDS[source])
    orders = {c: F.lit(None).cast("double" if c == "price" else "string") for c in ORDER_COLUMNS if c not in matched.columns}
    credited = stored(credit(matched.withColumns(orders), touches, "all", days), "credited")
    return finished_feeds(credited, ip_ranges, geo, keep_folder=True)


def credited_events(pageviews: DataFrame, site_clicks: DataFrame, orders: DataFrame, touches: DataFrame,
                    rules: DataFrame, *, rule_scope: str = "advertiser", days: int | str | None = 1) -> DataFrame:
    """Events of all three logs with their rules and the touches that earn credit, by rule kind.

    Page views are matched against PV and UV rules in the same pass, and the
    three logs share a single as-of join.
    """
    if isinstance(days, int):
        touches = bound_touches(touches, touch_time_bounds([pageviews, site_clicks, orders], days))
    return credit(matched_logs(pageviews, site_clicks, orders, rules, rule_scope), touches, "all", days)


def matched_logs(pageviews: DataFrame, site_clicks: DataFrame, orders: DataFrame, rules: DataFrame,
                 rule_scope: str = "advertiser") -> DataFrame:
    """Events of all three logs that match a rule, one row for each rule with the winning pattern."""
    book = RuleBook(rules)
    logs = {"pageviews": pageviews, "site_clicks": site_clicks, "order_events": orders}
    parts = [matched_events(logs[source], source, book, kinds, rule_scope=rule_scope) for source, kinds in SOURCE_KINDS.items()]
    return parts[0].unionByName(parts[1], allowMissingColumns=True) \
                   .unionByName(parts[2], allowMissingColumns=True)


def finished_feeds(credited: DataFrame, ip_ranges: DataFrame, geo: DataFrame, *,
                   visit_scope: Sequence[str] | None = ("dt", "hr"), keep_folder: bool = False,
                   also: Sequence[str] = ()) -> DataFrame:
    """Feed rows of credited events; columns named in ``also`` are kept in front."""
    uv = unique_visits(credited.filter(F.col("kind") == "UV"), scope=visit_scope)
    rows = credited.filter(F.col("kind") != "UV").unionByName(uv)
    located = _locate(rows, ip_ranges, geo)
    code = F.when(F.col("kind") == "PV", "pv").when(F.col("kind") == "UV", "uv") \
            .when(F.col("kind") == "click", "cl").when(F.col("kind") == "CV", "cv")
    lead = [code.alias("kind")]
    if keep_folder:
        lead = [F.col("dt"), F.col("hr"), *lead]
    lead = [*also, *lead]
    return located.select(*lead, *_feed_columns(with_orders=True))
