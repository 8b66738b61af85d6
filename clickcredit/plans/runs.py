"""The hourly run, backfills, restatements, exports and rule refreshes.

A run reads one rule snapshot for all kinds, computes all four feeds in one
plan and replaces exactly the requested (dt, hr, kind) partitions of the feed
table, so a rerun is idempotent and an hour that became empty is cleared.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import decimal_text, tsv_line
from ..operators import rules as rule_ops
from ..operators.broadcast import shuffled
from ..operators.periods import late_touches
from ..session import work_folder as _work_folder
from ..sources import sinks
from . import feeds

KIND_CODES = ("pv", "uv", "cl", "cv")
EVENT_LOGS = ("pageviews", "site_clicks", "order_events")


def work_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one job under the session's checkpoint folder."""
    return _work_folder(spark, name)


def snapshot_rules(rules: DataFrame, folder: str) -> DataFrame:
    """Store the rules one run uses and read them back, so every kind sees the same rows."""
    rules.write.mode("errorifexists").parquet(folder)
    return rules.sparkSession.read.schema(rules.schema).parquet(folder)


def _hours_frame(spark: SparkSession, hours: Sequence[tuple[str, int]]) -> DataFrame:
    schema = T.StructType([T.StructField("dt", T.StringType()), T.StructField("hr", T.IntegerType())])
    return spark.createDataFrame([(d, int(h)) for d, h in hours], schema)


def select_hours(df: DataFrame, hours: Sequence[tuple[str, int]]) -> DataFrame:
    """Rows delivered in the listed hours: a dt filter for pruning, then a semi join."""
    days = sorted({d for d, _ in hours})
    grid = F.broadcast(_hours_frame(df.sparkSession, hours))
    return df.filter(F.col("dt").isin(days)).join(grid, ["dt", "hr"], "left_semi")


def backfill_rows(logs: dict[str, DataFrame], rules: DataFrame, ip_ranges: DataFrame,
                  geo: DataFrame, hours: Sequence[tuple[str, int]],
                  rule_scope: str = "advertiser") -> DataFrame:
    """Feed rows of the listed delivery hours with dt and hr; unique visits per hour."""
    ev = {k: select_hours(logs[k], hours) for k in EVENT_LOGS}
    return feeds.all_feeds(ev["pageviews"], ev["site_clicks"], ev["order_events"], logs["touches"],
                           rules, ip_ranges, geo, visit_scope=("dt", "hr"), rule_scope=rule_scope,
                           keep_folder=True)


def run_hours(spark: SparkSession, logs: dict[str, DataFrame], rules: DataFrame, ip_ranges: DataFrame,
              geo: DataFrame, hours: Sequence[tuple[str, int]], table: str, snapshot_folder: str,
              rule_scope: str = "advertiser") -> DataFrame:
    """Compute and store the feeds of the listed hours; returns those hours as stored.

    Hours with no events, or kinds with no rows, still replace their
    partitions. The feed table is partitioned by dt, hr and kind. Rules set aside
    for their patterns are stored beside the snapshot, as ``<folder>-quarantine``.
    """
    snap = snapshot_rules(rules, snapshot_folder)
    rule_ops.quarantined_rules(snap).write.mode("errorifexists").parquet(f"{snapshot_folder.rstrip('/')}-quarantine")
    rows = backfill_rows(logs, snap, ip_ranges, geo, hours, rule_scope)
    requested = [(d, h, k) for d, h in hours for k in KIND_CODES]
    stored = sinks.replace_partitions(rows, table, ["dt", "hr", "kind"], requested)
    return select_hours(stored, hours).select("dt", "hr", *feeds.RUN_COLUMNS)


def _export_line(with_orders: bool) -> F.Column:
    cols = feeds.ORDER_FEED_COLUMNS if with_orders else feeds.FEED_COLUMNS
    return tsv_line([decimal_text(c) if c == "price" else c for c in cols])


def feed_file_lines(rows: DataFrame) -> DataFrame:
    """TSV line of each run row: 19 fields for orders, 15 for the other kinds."""
    return rows.withColumn("line", F.when(F.col("kind") == "cv", _export_line(True))
                           .otherwise(_export_line(False)))


def export_hour(rows: DataFrame, root: str, staging: str, dt: str, hr: int) -> list[str]:
    """Write an hour's run rows as '<dt>/<code>_1_<HH>.gz', one gzip per kind (empty kinds too)."""
    name = F.concat(F.lit(f"{dt}/"), F.col("kind"), F.lit(f"_1_{hr:02d}.gz"))
    lines = feed_file_lines(rows).select(name.alias("file"), "line")
    expected = [f"{dt}/{k}_1_{hr:02d}.gz" for k in KIND_CODES]
    return sinks.export_files(lines, root, staging, expected=expected)


def export_by_advertiser(rows: DataFrame, known: DataFrame, day: str, root: str, staging: str) -> DataFrame:
    """Write '<code>/<day>/<bucket>.gz' per kind and advertiser bucket, each with '<file>.md5'.

    Unlisted or empty advertiser ids go to bucket '0'. Returns the digests.
    """
    routed = sinks.route_advertisers(rows, known)
    name = F.concat(F.col("kind"), F.lit(f"/{day}/"), F.col("bucket"), F.lit(".gz"))
    lines = feed_file_lines(routed).select(name.alias("file"), "line")
    sinks.export_files(lines, root, staging)
    digests = sinks.write_md5_files(rows.sparkSession, root)
    digests.count()
    return digests


def refresh_rules(spark: SparkSession, fresh: DataFrame | None, folder: str, snapshot_id: str,
                  previous_id: str | None = None, min_rows: int = 2) -> DataFrame:
    """Store a new versioned rule snapshot and its quarantine; returns the snapshot.

    ``fresh`` is the rule table just read, or None when the read failed, in
    which case the previous snapshot is kept current. A kind with under
    ``min_rows`` fresh rows takes the previous snapshot's whole rule rows. A
    snapshot folder is never overwritten.
    """
    previous = None
    if previous_id is not None:
        previous = spark.read.parquet(f"{folder}/snapshots/snapshot_id={previous_id}") \
                        .withColumn("snapshot_id", F.lit(previous_id))
    snap = rule_ops.refresh_snapshot(fresh, previous, snapshot_id, min_rows)
    if fresh is None:
        return snap
    target = f"{folder}/snapshots/snapshot_id={snapshot_id}"
    snap.drop("snapshot_id").write.mode("errorifexists").parquet(target)
    rule_ops.quarantined_rules(fresh).write.mode("errorifexists").parquet(
        f"{folder}/quarantine/snapshot_id={snapshot_id}")
    stored = spark.read.parquet(target)
    return stored.select(F.lit(snapshot_id).alias("snapshot_id"), *stored.columns)


def affected_hours(logs: dict[str, DataFrame]) -> DataFrame:
    """(source, dt, hr) of event folders whose conversions a late ad click can change.

    A touch is late when delivered more than an hour after its visit hour; an
    event folder is affected when it holds an event of the touch's advertiser
    and visitor that is after the touch and at most one calendar day later.
    Each late touch is offered to its own and the next day. Of those a day is
    offered, the earliest reaches every event that any of them reaches, so the
    join has at most one touch per advertiser, visitor and day.
    """
    late = (late_touches(logs["touches"]).filter(F.col("adid").isNotNull() & F.col("uid").isNotNull()
                                                 & F.col("visit_ts").isNotNull())
            .select("adid", "uid", "visit_ts")
            .withColumn("_day", F.explode(F.array(F.to_date("visit_ts"),
                                                  F.date_add(F.to_date("visit_ts"), 1))))
            .groupBy("adid", "uid", "_day").agg(F.min("visit_ts").alias("visit_ts")))
    out = None
    for source in EVENT_LOGS:
        ev = (logs[source].filter(F.col("conv_ts").isNotNull()).select("adid", "uid", "conv_ts", "dt", "hr")
              .withColumn("_day", F.to_date("conv_ts")))
        hit = (ev.join(shuffled(late), ["adid", "uid", "_day"])
               .filter(F.col("conv_ts") > F.col("visit_ts"))
               .select(F.lit(source).alias("source"), "dt", "hr").distinct())
        out = hit if out is None else out.unionByName(hit)
    return out


def restate(spark: SparkSession, logs: dict[str, DataFrame], rules: DataFrame, ip_ranges: DataFrame,
            geo: DataFrame, table: str, snapshot_folder: str) -> DataFrame:
    """Recompute and replace every hour a late ad click can change; returns those hours."""
    affected = affected_hours(logs)
    hours = [(r["dt"], r["hr"]) for r in affected.select("dt", "hr").distinct().collect()]
    if hours:
        run_hours(spark, logs, rules, ip_ranges, geo, hours, table, snapshot_folder)
    return affected
