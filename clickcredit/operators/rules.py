"""Conversion rules: selection, priority, pattern lists, dumps and fallbacks.

Rules are a small table refreshed from the rule database each run. Patterns
stay in rows (never packed into one delimited string) so that a pattern with
commas or braces survives unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.rules import is_valid_pattern, pattern_bytes, rule_event_id, rule_kind
from ..sources.schemas import RULE_COLUMNS

# Dump kinds and the rule kinds they hold.
DUMP_KINDS = {"PV": "pv", "UV": "uv", "CV": "cv"}
# Kinds tracked by the refresh fallback; click rules count as one kind.
REFRESH_KINDS = ("PV", "UV", "CV", "UI", "click")
# Kinds of the packed dumps.
PACKED_KINDS = ("pv", "uv", "cv", "click")
# Separators of the packed dump format: pattern{}advertiser, pattern}{event{}advertiser.
ADVERTISER_SEP = "{}"
EVENT_SEP = "}{"


def active_rules(rules: DataFrame) -> DataFrame:
    """Rules with status exactly 1; null and other values are dropped."""
    return rules.filter(F.col("status") == 1)


def rules_of_kind(rules: DataFrame, *kinds: str) -> DataFrame:
    """Active rules whose calcindex equals one of the kinds exactly."""
    return active_rules(rules).filter(F.col("calcindex").isin(list(kinds)))


def click_rules(rules: DataFrame) -> DataFrame:
    """Active click rules (calcindex starting CL) with the event id each must match."""
    return (active_rules(rules).filter(F.col("calcindex").startswith("CL"))
            .withColumn("eventid", rule_event_id("calcindex", "advertiser_id")))


def rules_for_lookback(rules: DataFrame, days: int) -> DataFrame:
    """Active rules of one lookback length; null convday never matches."""
    return active_rules(rules).filter(F.col("convday") == days)


def with_kind(rules: DataFrame) -> DataFrame:
    """Adds kind ('click' for CL rules) and eventid (null unless a click rule)."""
    return (rules.withColumn("kind", rule_kind("calcindex"))
            .withColumn("eventid", F.when(F.col("kind") == "click",
                                          rule_event_id("calcindex", "advertiser_id"))))


def split_valid_patterns(rules: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable rules, quarantined rules with a reason).

    A rule whose pattern is null ('null') or does not compile as a Java
    regular expression as written ('invalid') is set aside, so that one bad
    rule never fails a run and never matches.
    """
    reason = (F.when(F.col("url").isNull(), F.lit("null"))
              .when(~is_valid_pattern("url"), F.lit("invalid")))
    tagged = rules.withColumn("_reason", reason)
    good = tagged.filter(F.col("_reason").isNull()).drop("_reason")
    bad = tagged.filter(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return good, bad


def quarantined_rules(rules: DataFrame) -> DataFrame:
    """Active rules set aside for a null or invalid pattern."""
    _, bad = split_valid_patterns(active_rules(rules))
    return bad.select("conversion_id", "advertiser_id", "calcindex", "url", "reason")


def usable_rules(rules: DataFrame) -> DataFrame:
    """Active rules whose pattern compiles: the only rules any matching step sees."""
    good, _ = split_valid_patterns(active_rules(rules))
    return good


def distinct_patterns(rules: DataFrame) -> DataFrame:
    """Distinct (kind, url, advertiser_id, eventid, convday) of active rules with a url."""
    return (with_kind(active_rules(rules).filter(F.col("url").isNotNull()))
            .select("kind", "url", "advertiser_id", "eventid", "convday").distinct())


def prioritise_patterns(patterns: DataFrame) -> DataFrame:
    """Rank patterns within (kind, advertiser_id, eventid).

    Shortest lookback first, then the longest pattern in UTF-8 bytes, then the
    pattern text in binary order; the rank has no gaps or ties.
    """
    w = (Window.partitionBy("kind", "advertiser_id", "eventid")
         .orderBy(F.col("convday").asc_nulls_last(), pattern_bytes("url").desc(), F.col("url").asc()))
    return patterns.withColumn("rank", F.row_number().over(w))


def rule_sets(prioritised: DataFrame) -> DataFrame:
    """One row per (kind, advertiser_id, eventid): its (url, convday) list in rank order."""
    ordered = F.sort_array(F.collect_list(F.struct("rank", "url", "convday")))
    return (prioritised.groupBy("kind", "advertiser_id", "eventid")
            .agg(ordered.alias("_ranked"))
            .select("kind", "advertiser_id", "eventid",
                    F.transform("_ranked", lambda r: F.struct(r["url"].alias("url"),
                                                              r["convday"].alias("convday"))).alias("patterns"))
            .withColumn("n", F.size("patterns")))


def lookback_values(rules: DataFrame) -> DataFrame:
    """Distinct (kind, convday) over active rules; the largest bounds the touch scan."""
    return (with_kind(active_rules(rules)).filter(F.col("convday").isNotNull())
            .select("kind", "convday").distinct())


def longest_lookback(rules: DataFrame) -> int | None:
    """The largest convday of the active rules (one number to the driver)."""
    row = active_rules(rules).agg(F.max("convday").alias("m")).first()
    return row["m"] if row else None


def pack_rules(rules: DataFrame) -> DataFrame:
    """Active rules as dump entries per kind: pattern{}advertiser or pattern}{event{}advertiser."""
    r = with_kind(active_rules(rules).filter(F.col("url").isNotNull()))
    dump_kind = F.when(F.col("kind") == "click", F.lit("click"))
    for k, v in DUMP_KINDS.items():
        dump_kind = dump_kind.when(F.col("kind") == k, F.lit(v))
    packed = F.when(F.col("kind") == "click",
                    F.concat(F.col("url"), F.lit(EVENT_SEP), F.col("eventid"), F.lit(ADVERTISER_SEP),
                             F.col("advertiser_id"))
                    ).otherwise(F.concat(F.col("url"), F.lit(ADVERTISER_SEP), F.col("advertiser_id")))
    return (r.withColumn("kind", dump_kind).filter(F.col("kind").isNotNull())
            .select("kind", packed.alias("packed"), "convday").filter(F.col("packed").isNotNull())
            .distinct())


def unpack_rules(dumps: DataFrame) -> DataFrame:
    """Split dump entries from the right into pattern, eventid and advertiser_id.

    The advertiser is the text after the last '{}'; for click entries the
    event id is the text after the last '}{' before it. Splitting at the last
    separator keeps commas, braces and bars inside a pattern intact.
    """
    has_adv = F.instr("packed", ADVERTISER_SEP) > 0
    head = F.regexp_extract("packed", r"(?s)^(.*)\{\}", 1)
    is_click = F.col("kind") == "click"
    has_event = F.instr(head, EVENT_SEP) > 0
    click_pattern = F.regexp_extract(head, r"(?s)^(.*)\}\{", 1)
    pattern = (F.when(~has_adv, F.lit(None))
               .when(is_click, F.when(has_event, click_pattern))
               .otherwise(head))
    eventid = F.when(has_adv & is_click & has_event, F.substring_index(head, EVENT_SEP, -1))
    advertiser = F.when(has_adv, F.substring_index("packed", ADVERTISER_SEP, -1))
    return dumps.select("snapshot", "kind", "packed", pattern.alias("pattern"),
                        eventid.alias("eventid"), advertiser.alias("advertiser_id"), "convday")


def rules_or_last_good(dumps: DataFrame, min_rows: int = 2, kinds=PACKED_KINDS) -> DataFrame:
    """Per snapshot and kind, the fresh list unless it is under ``min_rows`` rows.

    A list with enough rows is used and becomes the backup; a short one (a
    kind absent from a snapshot has none) is replaced by the current backup.
    Before any backup exists the fresh list is used. Kinds never borrow from
    each other. ``source`` is the snapshot the rows in use come from.
    """
    snapshots = dumps.select("snapshot").distinct()
    grid = snapshots.withColumn("kind", F.explode(F.array(*[F.lit(k) for k in kinds])))
    counts = dumps.groupBy("snapshot", "kind").agg(F.count(F.lit(1)).alias("_n"))
    w = (Window.partitionBy("kind").orderBy("snapshot")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    choice = (grid.join(counts, ["snapshot", "kind"], "left")
              .withColumn("_good", F.when(F.coalesce("_n", F.lit(0)) >= min_rows, F.col("snapshot")))
              .withColumn("source", F.coalesce(F.last("_good", ignorenulls=True).over(w), F.col("snapshot")))
              .select("snapshot", "kind", "source"))
    rows = dumps.select(F.col("snapshot").alias("source"), "kind", "packed", "convday")
    return choice.join(rows, ["source", "kind"]).select("snapshot", "kind", "packed", "convday", "source")


def refresh_snapshot(fresh: DataFrame | None, previous: DataFrame | None, snapshot_id: str,
                     min_rows: int = 2) -> DataFrame:
    """The rule snapshot of one refresh, with whole previous rows as the per-kind fallback.

    ``fresh`` is the active rule table just read (None when the read failed,
    in which case the previous snapshot stays current). A kind with under
    ``min_rows`` fresh rows takes the previous snapshot's rows of that kind,
    but for rules that the fresh rows in use hold under another kind by now.
    """
    if fresh is None:
        if previous is None:
            raise RuntimeError("rule read failed and no earlier snapshot exists")
        return previous
    fresh = active_rules(fresh).select(*RULE_COLUMNS).withColumn("_kind", rule_kind("calcindex"))
    out_cols = ["snapshot_id", *RULE_COLUMNS]
    if previous is None:
        return fresh.drop("_kind").withColumn("snapshot_id", F.lit(snapshot_id)).select(*out_cols)
    prev = previous.select(*RULE_COLUMNS).withColumn("_kind", rule_kind("calcindex"))
    counts = fresh.groupBy("_kind").agg(F.count(F.lit(1)).alias("_n"))
    short = (prev.select("_kind").distinct().join(counts, "_kind", "left")
             .filter(F.coalesce("_n", F.lit(0)) < min_rows).select("_kind"))
    keep_fresh = fresh.join(short, "_kind", "left_anti")
    take_prev = (prev.join(short, "_kind", "left_semi")
                 .join(keep_fresh.select("conversion_id"), "conversion_id", "left_anti"))
    return (keep_fresh.unionByName(take_prev).drop("_kind")
            .withColumn("snapshot_id", F.lit(snapshot_id)).select(*out_cols))
