"""The run from delivered text: load the lines of all logs, then their feeds.

Lines of the four logs arrive together. One pass splits, types and stores them,
each log as a table partitioned by delivery hour, and counts on the way what
was missing or did not parse. Loading the same hours again replaces them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..functions.numbers import parse_decimal
from ..functions.times import parse_log_time
from ..sources.schemas import LOG_COLUMNS, TIME_COLUMNS, typed_log_schema
from ..sources.sinks import read_stored
from . import feeds, runs

REPORT = "log string, lines long, short_lines long, missing_fields long, failed_times long, failed_prices long"


def split_lines(lines: DataFrame) -> DataFrame:
    """Lines of any log with their fields as text, one column for each field name of any log.

    ``lines`` has log, dt, hr and line. A line is cut at every tab. An empty or
    missing field is null and surplus fields are ignored. Lines of unknown logs go.
    """
    fields = F.split("line", "\t", -1)
    names = dict.fromkeys(c for columns in LOG_COLUMNS.values() for c in columns)

    def field(name: str) -> Column:
        places = [(log, columns.index(name)) for log, columns in LOG_COLUMNS.items() if name in columns]
        return F.nullif(F.get("_fields", F.expr("CASE log " + " ".join(f"WHEN '{log}' THEN {i}" for log, i in places) + " END")), F.lit(""))

    known = lines.filter(F.col("log").isin(*LOG_COLUMNS)).withColumn("_fields", fields)
    return known.select("log", *[field(c).alias(c) for c in names], F.size("_fields").alias("_n_fields"), F.col("dt").cast("string").alias("dt"), F.col("hr").cast("int").alias("hr"))


def load_lines(lines: DataFrame, table: str) -> DataFrame:
    """Store delivered lines under ``table`` as typed logs by log, dt and hr; returns the load report.

    Only the delivery hours that the lines name are replaced. The report counts,
    for each log, lines, lines with too few fields, their missing fields, and
    times and prices that are there but do not parse.
    """
    texts = split_lines(lines)
    times = dict(TIME_COLUMNS.values())
    typed = texts.select("*", *[parse_log_time(raw).alias(parsed) for raw, parsed in times.items()], parse_decimal("price").alias("_price"))
    expected = F.expr("CASE log " + " ".join(f"WHEN '{log}' THEN {len(columns)}" for log, columns in LOG_COLUMNS.items()) + " END")
    missing = F.greatest(expected - F.col("_n_fields"), F.lit(0))
    bad_time = F.lit(False)
    for raw, parsed in times.items():
        bad_time = bad_time | (F.col(raw).isNotNull() & F.col(parsed).isNull())
    counts = {"lines": F.lit(1), "short_lines": (missing > 0).cast("int"), "missing_fields": missing, "failed_times": bad_time.cast("int"),
              "failed_prices": (F.col("price").isNotNull() & F.col("_price").isNull()).cast("int")}
    counted = Observation("load")
    typed = typed.observe(counted, *[F.sum(F.when(F.col("log") == log, n)).alias(f"{log} {name}") for log in LOG_COLUMNS for name, n in counts.items()])
    columns = [c for c in dict.fromkeys(f.name for log in LOG_COLUMNS for f in typed_log_schema(log)) if c not in ("price", "dt", "hr")]
    (typed.select(*columns, F.col("_price").alias("price"), "log", "dt", "hr").hint("rebalance", "log", "dt", "hr").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("log", "dt", "hr").parquet(table))
    got = counted.get
    return lines.sparkSession.createDataFrame([(log, *[got[f"{log} {name}"] or 0 for name in counts]) for log in LOG_COLUMNS], REPORT)


def loaded_logs(spark: SparkSession, table: str) -> dict[str, DataFrame]:
    """The four typed logs as stored; a log that never came is empty."""
    return {log: read_stored(spark, f"{table}/log={log}", typed_log_schema(log)) for log in LOG_COLUMNS}


def run_delivered(spark: SparkSession, lines: DataFrame, rules: DataFrame, ip_ranges: DataFrame, geo: DataFrame,
                  logs_table: str, feeds_table: str, snapshot_folder: str) -> DataFrame:
    """Load delivered lines and store the feeds of every hour the loaded events were delivered in.

    The load report is stored beside the logs, the quarantined rules beside the
    rule snapshot. Returns the feeds of those hours as stored.
    """
    load_lines(lines, f"{logs_table}/rows").write.mode("overwrite").parquet(f"{logs_table}/report")
    logs = loaded_logs(spark, f"{logs_table}/rows")
    delivered = lines.filter(F.col("log").isin(*runs.EVENT_LOGS)).select(F.col("dt").cast("string"), F.col("hr").cast("int")).distinct()
    hours = sorted((r[0], r[1]) for r in delivered.collect())
    return runs.run_hours(spark, logs, rules, ip_ranges, geo, hours, feeds_table, snapshot_folder).select("dt", "hr", *feeds.RUN_COLUMNS)
