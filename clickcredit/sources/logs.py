"""Scans of the hourly logs.

Logs arrive as headerless, unquoted, tab-separated UTF-8 files in delivery
folders ``<root>/dt=<yyyyMMdd>/hr=<h>/``. The folder hour is not the event
hour, so it is kept as its own pair of columns. Short rows are normal and are
padded with nulls; a field that does not parse becomes null and its row stays.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numbers import parse_decimal
from ..functions.times import parse_log_time
from .schemas import LOG_COLUMNS, TIME_COLUMNS, raw_log_schema

# Delivery folder of a file, read from its path.
_DT_IN_PATH = r"/dt=([^/]+)/"
_HR_IN_PATH = r"/hr=([0-9]+)/"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def split_tsv(kind: str, lines: DataFrame) -> DataFrame:
    """Positional text columns of headerless TSV lines (a ``value`` column).

    Fields are split on every tab; a short row gets nulls for its missing
    fields, an empty field stays an empty string, and extra fields are
    ignored. dt and hr come from the file's delivery folder.
    """
    fields = F.split(F.col("value"), "\t", -1)
    cols = [F.get(fields, i).alias(c) for i, c in enumerate(LOG_COLUMNS[kind])]
    path = F.input_file_name()
    dt = F.regexp_extract(path, _DT_IN_PATH, 1)
    hr = F.regexp_extract(path, _HR_IN_PATH, 1)
    return lines.select(*cols, F.when(dt != "", dt).alias("dt"),
                        F.when(hr != "", hr).try_cast("int").alias("hr"))


def read_log_text(spark: SparkSession, kind: str, paths: str | Iterable[str],
                  base_path: str | None = None) -> DataFrame:
    """Raw text rows of a log read from TSV files, with the folder's dt and hr.

    ``paths`` may be folders or globs (brace globs work); ``base_path`` is
    accepted for symmetry with partitioned scans and is not needed, since the
    folder is read from each file's path.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    lines = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(paths)
    return split_tsv(kind, lines)


def typed_log(kind: str, raw: DataFrame) -> DataFrame:
    """Typed rows of a raw log: its time parsed, price as a number, text unchanged.

    The parsed time replaces the 14-digit text in the first column; it is null
    when the text is not a real date-time.
    """
    raw_time, parsed = TIME_COLUMNS[kind]
    cols = []
    for c in LOG_COLUMNS[kind]:
        if c == raw_time:
            cols.append(parse_log_time(F.col(c)).alias(parsed))
        elif c == "price":
            cols.append(parse_decimal(F.col(c)).alias("price"))
        else:
            cols.append(F.col(c))
    return raw.select(*cols, F.col("dt").cast("string").alias("dt"), F.col("hr").cast("int").alias("hr"))


def read_log(spark: SparkSession, kind: str, paths: str | Iterable[str],
             base_path: str | None = None) -> DataFrame:
    """Typed rows of a log read from TSV files."""
    return typed_log(kind, read_log_text(spark, kind, paths, base_path))


def read_pageviews(spark: SparkSession, paths, base_path: str | None = None) -> DataFrame:
    """Both page-view file families, typed, as one table."""
    return read_log(spark, "pageviews", paths, base_path)


def read_site_clicks(spark: SparkSession, paths, base_path: str | None = None) -> DataFrame:
    """On-site click events, typed; the event id stays text."""
    return read_log(spark, "site_clicks", paths, base_path)


def read_orders(spark: SparkSession, paths, base_path: str | None = None) -> DataFrame:
    """Order lines, typed; a price that is not a number is null and the row stays."""
    return read_log(spark, "order_events", paths, base_path)


def read_touches(spark: SparkSession, paths, base_path: str | None = None) -> DataFrame:
    """Ad clicks, typed; nine-field rows keep a null keyword."""
    return read_log(spark, "touches", paths, base_path)


def folder_paths(root: str, hours: Iterable[tuple[str, int]]) -> list[str]:
    """Delivery folder paths of the given (dt, hr) pairs under a log root."""
    return [f"{root.rstrip('/')}/dt={dt}/hr={hr}" for dt, hr in hours]


def existing_paths(spark: SparkSession, paths: Iterable[str]) -> list[str]:
    """The paths (globs allowed) that name at least one file; the rest are absent."""
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    found = []
    for p in paths:
        hpath = jvm.org.apache.hadoop.fs.Path(p)
        fs = hpath.getFileSystem(conf)
        statuses = fs.globStatus(hpath)
        if statuses is not None and len(statuses) > 0:
            found.append(p)
    return found


def read_or_empty(spark: SparkSession, kind: str, paths: Iterable[str],
                  base_path: str | None = None) -> DataFrame:
    """Typed rows of the requested folders that exist; absent ones add nothing.

    When none exists the result is empty with the same columns and types, so a
    quiet hour never fails a run.
    """
    present = existing_paths(spark, paths)
    if present:
        return read_log(spark, kind, present, base_path)
    empty = spark.createDataFrame([], raw_log_schema(kind))
    return typed_log(kind, empty)
