"""Named jobs over a folder of stored tables.

Each job takes a session and the folder that holds the tables as
``<name>.parquet`` (pageviews, site_clicks, order_events, touches, conv_rules,
rule_dumps, geo_names, ip_ranges, known_advertisers) and returns the
DataFrame it computes. Jobs that write (feeds, exports, the touch table) write
under a fresh folder inside the session's checkpoint folder and return what
they stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.times import format_time, parse_log_time
from ..operators import asof, audience, geo, periods, reports, rules, visits
from ..operators.matching import RuleBook, attach_rules, filter_matching, kind_rule_sets, tag_matches
from ..sources.logs import read_table, typed_log
from . import feeds, losses, performance

LOGS = ("pageviews", "site_clicks", "order_events", "touches")

# Parameters of the named jobs.
DEFAULT_DAY = "20240515"
DEFAULT_HOUR = ("20240515", 10)
BACKFILL_RANGE = ("2024-05-10 00:00", "2024-05-17 00:00")
REPORT_RANGE = ("2024-05-01 00:00", "2024-06-01 00:00")
PERIOD_RANGE = ("2024-05-15 10:00", "2024-05-15 13:00")
RETENTION = ("20240531", 30)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _typed(spark: SparkSession, root: str, kind: str) -> DataFrame:
    return typed_log(kind, _table(spark, root, kind))


def _rules(spark: SparkSession, root: str) -> DataFrame:
    return _table(spark, root, "conv_rules")


# --- scans -----------------------------------------------------------------

def read_pageviews_typed(spark: SparkSession, root: str) -> DataFrame:
    """Page views with their positional schema applied and the time parsed."""
    return _typed(spark, root, "pageviews")


def read_site_clicks_typed(spark: SparkSession, root: str) -> DataFrame:
    """On-site clicks, typed."""
    return _typed(spark, root, "site_clicks")


def read_order_events_typed(spark: SparkSession, root: str) -> DataFrame:
    """Order lines, typed; a bad price is null and the row is kept."""
    return _typed(spark, root, "order_events")


def read_touches_typed(spark: SparkSession, root: str) -> DataFrame:
    """Ad clicks, typed; nine-field rows keep a null keyword."""
    return _typed(spark, root, "touches")


def read_geo_names(spark: SparkSession, root: str) -> DataFrame:
    """The geo name table, all rows."""
    return _table(spark, root, "geo_names").select("country", "province", "city",
                                                   "country_id", "province_id", "city_id")


def format_times(spark: SparkSession, root: str) -> DataFrame:
    """Each page view's time text, its parsed time and that time rendered as text."""
    pv = _table(spark, root, "pageviews")
    ts = parse_log_time("conv_date")
    return pv.select("conv_date", ts.alias("conv_ts"), format_time(ts).alias("conv_text"))


def events_with_url(spark: SparkSession, root: str) -> DataFrame:
    """Page views whose URL is present (an empty URL counts)."""
    return periods.with_url(_table(spark, root, "pageviews"))


def select_log_period(spark: SparkSession, root: str) -> DataFrame:
    """Page views delivered in a half-open range of hours."""
    return periods.select_period(_table(spark, root, "pageviews"), *PERIOD_RANGE)


def events_of_day(spark: SparkSession, root: str) -> DataFrame:
    """Typed page views of one event day, from that day's and the next day's folders."""
    return periods.events_of_day(_typed(spark, root, "pageviews"), DEFAULT_DAY)


def touch_window(spark: SparkSession, root: str) -> DataFrame:
    """Ad clicks delivered on a day or the day before."""
    touches = _table(spark, root, "touches")
    return periods.touch_window(touches, DEFAULT_DAY, 1)


def with_period(spark: SparkSession, root: str) -> DataFrame:
    """Day, hour and previous day of each distinct parsable page-view time."""
    times = (_table(spark, root, "pageviews").select("conv_date").distinct()
             .withColumn("conv_ts", parse_log_time("conv_date")).filter(F.col("conv_ts").isNotNull()))
    return periods.with_period(times).select("conv_date", "conv_ts", "day", "day_text", "hour",
                                             "prev_day", "hour_start")


def missing_log_hours(spark: SparkSession, root: str) -> DataFrame:
    """Delivery hours of May 2024 in which a log has no rows."""
    grid = periods.hour_grid(spark, *REPORT_RANGE)
    out = None
    for name in LOGS:
        part = periods.missing_periods(_table(spark, root, name), grid).select(
            F.lit(name).alias("source"), "dt", "hr")
        out = part if out is None else out.unionByName(part)
    return out


def log_load_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows, nulls and failed casts per log and column."""
    out = None
    for name in LOGS:
        part = reports.load_report(name, _table(spark, root, name))
        out = part if out is None else out.unionByName(part)
    return out


def referrer_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Referrer host, search term and term list of every ad click."""
    return reports.enrich_referrers(_table(spark, root, "touches")).select(
        "iid", "ref", "ref_host", "ref_term", "terms")


def advertiser_reach(spark: SparkSession, root: str) -> DataFrame:
    """Different visitors each advertiser's ads brought in over 1, 7 and 30 days, and the new ones."""
    return audience.reach(_typed(spark, root, "touches"))


def landing_page_report(spark: SparkSession, root: str) -> DataFrame:
    """Per landing page, the ad clicks that reach the site, leave after one page, and their wait."""
    # Rows delivered twice are equal in every column, so they go before typing drops any.
    touches, views = (typed_log(log, _table(spark, root, log).distinct()) for log in ("touches", "pageviews"))
    return audience.landing_pages(touches, views)


def ad_performance_report(spark: SparkSession, root: str) -> DataFrame:
    """Ad clicks, the conversions they earned and order value, by day, advertiser and keyword."""
    logs = [_table(spark, root, log) for log in LOGS]
    return performance.ad_performance(*logs, _rules(spark, root))


def conversion_loss_report(spark: SparkSession, root: str) -> DataFrame:
    """What became of every event that matched a rule: credited, or lost and why."""
    logs = {log: _typed(spark, root, log) for log in losses.LOG_KINDS}
    return losses.conversion_losses(logs, _typed(spark, root, "touches"), _rules(spark, root))


# --- rules -----------------------------------------------------------------

def active_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rules with status 1."""
    return rules.active_rules(_rules(spark, root))


def rules_of_kind(spark: SparkSession, root: str) -> DataFrame:
    """Active PV and UV rules."""
    return rules.rules_of_kind(_rules(spark, root), "PV", "UV")


def click_rules_with_event_id(spark: SparkSession, root: str) -> DataFrame:
    """Active click rules with the event id each must match."""
    return rules.click_rules(_rules(spark, root)).select(
        "conversion_id", "advertiser_id", "url", "calcindex", "convday", "eventid")


def rules_for_lookback(spark: SparkSession, root: str) -> DataFrame:
    """Active rules with a 7-day lookback."""
    return rules.rules_for_lookback(_rules(spark, root), 7)


def distinct_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (kind, pattern, advertiser, event id, lookback) of active rules."""
    return rules.distinct_patterns(_rules(spark, root))


def rule_priority(spark: SparkSession, root: str) -> DataFrame:
    """Rank of each advertiser's patterns per kind."""
    ranked = rules.prioritise_patterns(rules.distinct_patterns(_rules(spark, root)))
    return ranked.select("kind", "advertiser_id", "eventid", "url", "convday",
                         F.col("rank").cast("int").alias("rank"))


def advertiser_rule_sets(spark: SparkSession, root: str) -> DataFrame:
    """Each advertiser's ordered pattern list per kind."""
    ranked = rules.prioritise_patterns(rules.distinct_patterns(_rules(spark, root)))
    return rules.rule_sets(ranked).select("kind", "advertiser_id", "eventid", "patterns",
                                          F.col("n").cast("int").alias("n"))


def lookback_values(spark: SparkSession, root: str) -> DataFrame:
    """Distinct lookbacks per kind."""
    return rules.lookback_values(_rules(spark, root))


def invalid_pattern_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Active rules set aside for a null or uncompilable pattern."""
    return rules.quarantined_rules(_rules(spark, root))


def pack_rules(spark: SparkSession, root: str) -> DataFrame:
    """Active rules as packed dump entries."""
    return rules.pack_rules(_rules(spark, root))


def unpack_rule_dumps(spark: SparkSession, root: str) -> DataFrame:
    """Dump entries split into pattern, event id and advertiser."""
    return rules.unpack_rules(_table(spark, root, "rule_dumps"))


def rules_or_last_good(spark: SparkSession, root: str) -> DataFrame:
    """Per refresh and kind, the pattern list in use after the short-list fallback."""
    return rules.rules_or_last_good(_table(spark, root, "rule_dumps"))


# --- matching --------------------------------------------------------------

def matching_pageviews(spark: SparkSession, root: str) -> DataFrame:
    """Page views matching at least one active PV rule of their advertiser."""
    pv = _table(spark, root, "pageviews")
    return filter_matching(pv, kind_rule_sets(_rules(spark, root), ["PV"]))


def first_pattern_tags(spark: SparkSession, root: str) -> DataFrame:
    """Matching page views with their winning PV pattern."""
    pv = _table(spark, root, "pageviews")
    return tag_matches(pv, kind_rule_sets(_rules(spark, root), ["PV"])).drop("kind")


def all_pattern_tags(spark: SparkSession, root: str) -> DataFrame:
    """Page views with every distinct PV pattern they match."""
    pv = _table(spark, root, "pageviews")
    return tag_matches(pv, kind_rule_sets(_rules(spark, root), ["PV"]), match="all").drop("kind")


def _attached(spark: SparkSession, root: str, source: str, kind: str, rule_scope: str = "advertiser",
              events: DataFrame | None = None) -> DataFrame:
    ev = _table(spark, root, source) if events is None else events
    book = RuleBook(_rules(spark, root))
    by_event = source == "site_clicks"
    tagged = tag_matches(ev, kind_rule_sets(book, [kind]), by_event=by_event)
    return attach_rules(tagged, book, rule_scope=rule_scope, by_event=by_event).drop("kind")


def rule_attached_matches(spark: SparkSession, root: str) -> DataFrame:
    """Tagged page views with every active PV rule of their advertiser carrying the pattern."""
    return _attached(spark, root, "pageviews", "PV")


def rule_attached_matches_pattern_scope(spark: SparkSession, root: str) -> DataFrame:
    """As rule_attached_matches, joining rules on the pattern text alone."""
    return _attached(spark, root, "pageviews", "PV", rule_scope="pattern")


def matching_site_clicks(spark: SparkSession, root: str) -> DataFrame:
    """On-site clicks matching an active click rule by URL and event id."""
    sc = _table(spark, root, "site_clicks")
    return filter_matching(sc, kind_rule_sets(_rules(spark, root), ["click"]), by_event=True)


def site_click_pattern_tags(spark: SparkSession, root: str) -> DataFrame:
    """Matching on-site clicks with their winning pattern and its rules."""
    return _attached(spark, root, "site_clicks", "click")


def matched_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Order lines matching an active CV rule, with the rules of the winning pattern."""
    return _attached(spark, root, "order_events", "CV")


# --- attribution -----------------------------------------------------------

_ATTRIBUTION_COLUMNS = ["conv_ts", "visit_ts", "adid", "uid", "url", "ip", "sid", "iid", "ua", "ref"]


def _attribution_columns(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("touch_ua", "ua").select(*_ATTRIBUTION_COLUMNS)


def _pv_and_touches(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    pv = _typed(spark, root, "pageviews").select("conv_ts", "adid", "uid", "url", "ip", "sid")
    return pv, feeds.touch_side(_typed(spark, root, "touches"))


def last_touch_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Every page view credited to all touches at its latest strictly earlier second."""
    pv, tk = _pv_and_touches(spark, root)
    return _attribution_columns(asof.last_touch(pv, tk))


def last_touch_one_per_event(spark: SparkSession, root: str) -> DataFrame:
    """Last-touch credit keeping one touch per page view."""
    pv, tk = _pv_and_touches(spark, root)
    return _attribution_columns(asof.last_touch(pv, tk, ties="one", tie_order=feeds.TOUCH_TIE_ORDER))


def attribution_within_one_day(spark: SparkSession, root: str) -> DataFrame:
    """Last-touch credit kept when the touch is from the same or the previous calendar day."""
    pv, tk = _pv_and_touches(spark, root)
    return _attribution_columns(asof.within_lookback(asof.last_touch(pv, tk), 1))


def candidate_touch_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Every page view paired with every earlier touch of its advertiser and visitor."""
    pv, tk = _pv_and_touches(spark, root)
    return asof.candidate_touches(pv.select("conv_ts", "adid", "uid", "url"),
                                  tk.select("visit_ts", "adid", "uid", "iid")).select(
        "conv_ts", "visit_ts", "adid", "uid", "url", "iid")


def latest_touch_times(spark: SparkSession, root: str) -> DataFrame:
    """Latest earlier touch time per advertiser, visitor and conversion time."""
    pv, tk = _pv_and_touches(spark, root)
    return asof.latest_touch_times(pv, tk).select("adid", "uid", "conv_ts", "visit_ts")


def conversion_lag(spark: SparkSession, root: str) -> DataFrame:
    """Seconds and calendar days from the credited touch to the page view."""
    pv, tk = _pv_and_touches(spark, root)
    return asof.conversion_lag(asof.last_touch(pv, tk)).select(
        "conv_ts", "visit_ts", "adid", "uid", "iid", "lag_seconds", "lag_days")


def credited_page_views(spark: SparkSession, root: str, kind: str, days) -> DataFrame:
    """Page views matched to rules of ``kind`` and credited, within ``days`` (None: no lookback)."""
    return _credited_rules(spark, root, kind, days)


def _credited_rules(spark: SparkSession, root: str, kind: str, days) -> DataFrame:
    pv = _typed(spark, root, "pageviews")
    conv = feeds.matched_events(pv, "pageviews", _rules(spark, root), [kind])
    return feeds.credit(conv, _typed(spark, root, "touches"), "all", days)


def attribution_per_rule_lookback(spark: SparkSession, root: str) -> DataFrame:
    """Matched page views credited within each rule's own lookback of convday days."""
    return _credited_rules(spark, root, "PV", "convday").select(
        "conv_ts", "visit_ts", "adid", "uid", "url", "iid", "conversion_id", "convday")


_VISIT_COLUMNS = ["visit_ts", "url", "iid", "uid", "conv_ts", "conversion_id", "adid", "ip"]


def unique_visits_batch(spark: SparkSession, root: str) -> DataFrame:
    """The earliest credited UV conversion per touch time, URL, click id and visitor."""
    credited = _credited_rules(spark, root, "UV", None).select(*_VISIT_COLUMNS)
    return visits.unique_visits(credited)


def unique_visits_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Unique visits counted separately per delivery hour of the page views."""
    credited = _credited_rules(spark, root, "UV", None).select("dt", "hr", *_VISIT_COLUMNS)
    return visits.unique_visits(credited, scope=["dt", "hr"])


# --- geography and routing -------------------------------------------------

def _distinct_ips(spark: SparkSession, root: str) -> DataFrame:
    return _table(spark, root, "pageviews").select("ip").filter(F.col("ip").isNotNull()).distinct()


def ip_geolocation(spark: SparkSession, root: str) -> DataFrame:
    """Ids and operator of each distinct page-view IP."""
    return geo.locate_ips(_distinct_ips(spark, root), _table(spark, root, "ip_ranges")).select(
        "ip", "ip_value", "country_id", "province_id", "city_id", "operator")


def ip_location_labels(spark: SparkSession, root: str) -> DataFrame:
    """Place names and label of each distinct page-view IP."""
    located = geo.ip_locations(_distinct_ips(spark, root), _table(spark, root, "ip_ranges"),
                               _table(spark, root, "geo_names"))
    return located.select("ip", "country", "province", "city", "location")


def advertiser_routing(spark: SparkSession, root: str) -> DataFrame:
    """Export bucket of each page-view advertiser id: itself if listed, else '0'."""
    from ..sources.sinks import route_advertisers
    ids = _table(spark, root, "pageviews").select("adid").distinct()
    return route_advertisers(ids, _table(spark, root, "known_advertisers")).select("adid", "bucket")


# --- feeds -----------------------------------------------------------------

def _feed(spark: SparkSession, root: str, kind: str, **kw) -> DataFrame:
    from ..sources.sinks import write_feed
    from . import runs
    source = {"pv": "pageviews", "uv": "pageviews", "cl": "site_clicks", "cv": "order_events"}[kind]
    rows = feeds.kind_feed(kind, _typed(spark, root, source), _typed(spark, root, "touches"),
                           _rules(spark, root), _table(spark, root, "ip_ranges"),
                           _table(spark, root, "geo_names"), **kw)
    out = runs.work_folder(spark, f"feed-{kind}")
    if kind == "cv":
        casts = reports.load_report(source, _table(spark, root, source)).filter(F.col("column") == "price")
        casts.write.parquet(f"{out}/price-casts")
    return write_feed(rows, f"{out}/feed", f"{out}/staging")


def pv_conversion_feed(spark: SparkSession, root: str) -> DataFrame:
    """The page-view feed: matched, credited within one calendar day, located and stored."""
    return _feed(spark, root, "pv")


def pv_feed_pattern_scope(spark: SparkSession, root: str) -> DataFrame:
    """The page-view feed with rules joined on pattern text alone."""
    return _feed(spark, root, "pv", rule_scope="pattern")


def uv_conversion_feed(spark: SparkSession, root: str) -> DataFrame:
    """The unique-visit feed, deduplicated over the whole input."""
    return _feed(spark, root, "uv")


def click_conversion_feed(spark: SparkSession, root: str) -> DataFrame:
    """The on-site click feed."""
    return _feed(spark, root, "cl")


def order_conversion_feed(spark: SparkSession, root: str) -> DataFrame:
    """The order feed with order number, product and price; failed price casts are counted beside it."""
    return _feed(spark, root, "cv")


# --- runs, exports and storage ---------------------------------------------

def _typed_logs(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: _typed(spark, root, name) for name in LOGS}


def _lookups(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return _table(spark, root, "ip_ranges"), _table(spark, root, "geo_names")


def hourly_conversion_run(spark: SparkSession, root: str) -> DataFrame:
    """All four feeds of one delivery hour, stored by hour and kind and read back."""
    from . import runs
    logs = _typed_logs(spark, root)
    ip_ranges, geo_names = _lookups(spark, root)
    out = runs.work_folder(spark, "hourly")
    stored = runs.run_hours(spark, logs, _rules(spark, root), ip_ranges, geo_names,
                            [DEFAULT_HOUR], f"{out}/feeds", f"{out}/rules")
    return stored.select(*feeds.RUN_COLUMNS)


def hourly_run_pattern_scope(spark: SparkSession, root: str) -> DataFrame:
    """The hourly run with rules joined on pattern text alone, for all four kinds."""
    from . import runs
    logs = _typed_logs(spark, root)
    ip_ranges, geo_names = _lookups(spark, root)
    out = runs.work_folder(spark, "hourly-pattern")
    stored = runs.run_hours(spark, logs, _rules(spark, root), ip_ranges, geo_names,
                            [DEFAULT_HOUR], f"{out}/feeds", f"{out}/rules", rule_scope="pattern")
    return stored.select(*feeds.RUN_COLUMNS)


def conversion_backfill(spark: SparkSession, root: str) -> DataFrame:
    """The hourly run over a week of delivery hours in one job, stored by hour and read back."""
    from . import runs
    logs = _typed_logs(spark, root)
    ip_ranges, geo_names = _lookups(spark, root)
    out = runs.work_folder(spark, "backfill")
    hours = periods.hours_between(*BACKFILL_RANGE)
    stored = runs.run_hours(spark, logs, _rules(spark, root), ip_ranges, geo_names,
                            hours, f"{out}/feeds", f"{out}/rules")
    return stored.select("dt", "hr", *feeds.RUN_COLUMNS)


def conversion_feed_tsv(spark: SparkSession, root: str) -> DataFrame:
    """The page-view feed written as headerless TSV, read back as lines."""
    from ..sources.sinks import write_feed_tsv
    from . import runs
    out = runs.work_folder(spark, "feed-tsv")
    write_feed_tsv(pv_conversion_feed(spark, root), f"{out}/pv", f"{out}/staging", feeds.FEED_COLUMNS)
    return spark.read.text(f"{out}/pv").select(F.col("value").alias("line"))


def _hour_run_rows(spark: SparkSession, root: str) -> DataFrame:
    logs = _typed_logs(spark, root)
    ip_ranges, geo_names = _lookups(spark, root)
    dt, hr = DEFAULT_HOUR
    hour_logs = {k: (v if k == "touches" else periods.select_hour(v, dt, hr)) for k, v in logs.items()}
    return feeds.all_feeds(hour_logs["pageviews"], hour_logs["site_clicks"], hour_logs["order_events"],
                           hour_logs["touches"], _rules(spark, root), ip_ranges, geo_names, visit_scope=None)


def _export_hour(spark: SparkSession, root: str) -> str:
    from . import runs
    out = runs.work_folder(spark, "export")
    dt, hr = DEFAULT_HOUR
    runs.export_hour(_hour_run_rows(spark, root), f"{out}/files", f"{out}/staging", dt, hr)
    return f"{out}/files"


def feed_export(spark: SparkSession, root: str) -> DataFrame:
    """One hour's four feeds exported as gzip files '<day>/<code>_1_<HH>.gz', read back by line."""
    from ..sources.sinks import read_exported
    return read_exported(spark, _export_hour(spark, root))


def export_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Size and MD5 of every file the hourly export wrote."""
    from ..sources.sinks import export_manifest as manifest
    return manifest(spark, _export_hour(spark, root))


def advertiser_feed_export(spark: SparkSession, root: str) -> DataFrame:
    """A day's feeds split into one gzip per kind and advertiser bucket, each with an MD5 file."""
    from ..sources.sinks import read_exported
    from . import runs
    logs = _typed_logs(spark, root)
    ip_ranges, geo_names = _lookups(spark, root)
    out = runs.work_folder(spark, "by-advertiser")
    hours = periods.hours_between(*BACKFILL_RANGE)
    day_rows = runs.backfill_rows(logs, _rules(spark, root), ip_ranges, geo_names, hours) \
                   .filter(F.col("conv_date").startswith("2024-05-15"))
    runs.export_by_advertiser(day_rows, _table(spark, root, "known_advertisers"), "20240515",
                              f"{out}/files", f"{out}/staging")
    return read_exported(spark, f"{out}/files")


def ingest_touch_hour(spark: SparkSession, root: str) -> DataFrame:
    """One delivered hour of ad clicks loaded into the stored touch table, read back."""
    from ..sources.sinks import ingest_touches
    from . import runs
    out = runs.work_folder(spark, "touch-table")
    dt, hr = DEFAULT_HOUR
    hour_rows = periods.select_hour(_typed(spark, root, "touches"), dt, hr)
    return ingest_touches(hour_rows, f"{out}/touches", [(dt, hr)]).filter(
        (F.col("dt") == dt) & (F.col("hr") == hr))


def touch_retention(spark: SparkSession, root: str) -> DataFrame:
    """Touches kept by a 30-day retention, refused if shorter than the longest lookback."""
    as_of, days = RETENTION
    longest = rules.longest_lookback(_rules(spark, root))
    return periods.retain_touches(_table(spark, root, "touches"), as_of, days, longest)


def read_or_empty_period(spark: SparkSession, root: str) -> DataFrame:
    """Typed page views of the requested folders; an absent folder adds nothing."""
    wanted = [("20240515", 10), ("20240720", 3)]
    pv = _typed(spark, root, "pageviews")
    cond = F.lit(False)
    for dt, hr in wanted:
        cond = cond | ((F.col("dt") == dt) & (F.col("hr") == hr))
    return pv.filter(cond)


def rule_snapshot_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Active rules stored as a new versioned snapshot, with the quarantine beside it."""
    from . import runs
    out = runs.work_folder(spark, "rule-snapshots")
    return runs.refresh_rules(spark, _rules(spark, root), f"{out}", "snapshot-0001")


def restate_late_hours(spark: SparkSession, root: str) -> DataFrame:
    """Event hours a late ad click can change; each is recomputed and replaced."""
    from . import runs
    logs = _typed_logs(spark, root)
    ip_ranges, geo_names = _lookups(spark, root)
    out = runs.work_folder(spark, "restate")
    return runs.restate(spark, logs, _rules(spark, root), ip_ranges, geo_names,
                        f"{out}/feeds", f"{out}/rules")


def late_click_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Delivered conversion rows to remove and to add once late ad clicks are known, for all hours."""
    from .corrections import late_click_corrections as corrections
    return corrections(_typed_logs(spark, root), _rules(spark, root), *_lookups(spark, root))


def delivered_text_run(spark: SparkSession, root: str) -> DataFrame:
    """Delivered lines of all logs loaded into typed tables, then the feeds of every hour they hold."""
    from . import runs
    from .delivery import run_delivered
    out = runs.work_folder(spark, "delivered")
    return run_delivered(spark, _table(spark, root, "delivered_lines"), _rules(spark, root), *_lookups(spark, root),
                         f"{out}/logs", f"{out}/feeds", f"{out}/rules")


def _orders_and_touches(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    from ..operators import journeys
    lines = filter_matching(_typed(spark, root, "order_events"), kind_rule_sets(_rules(spark, root), ["CV"]))
    return journeys.order_times(lines), journeys.path_touches(_typed(spark, root, "touches"))


def attribution_model_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Each source's orders by last click, first click and equal shares, per advertiser."""
    from ..operators import journeys
    return journeys.compare_models(*_orders_and_touches(spark, root))


def removal_effect_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Orders each advertiser would lose without each source of ad clicks, and credit in proportion."""
    from ..operators import journeys
    return journeys.removal_effects(journeys.journey_moves(*_orders_and_touches(spark, root)))
