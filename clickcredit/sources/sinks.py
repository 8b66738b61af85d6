"""Sinks: the TSV feed, the hourly and per-advertiser gzip exports, digests and the touch table.

Writes go through Spark's writers. Replacing output uses Spark's overwrite
modes: dynamic partition overwrite for the partitions a result has rows for,
and an explicit overwrite of the requested partitions that came out empty, so
a rerun of an empty hour still replaces it.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Sequence

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import decimal_text, tsv_line
from ..operators.broadcast import checked_broadcast
from ..session import work_folder

GZIP = "gzip"

# The per-file digest functions run in Python workers; ship them by value so
# executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def feed_lines(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One TSV line per row: fields in order, null empty, tab/CR/LF as spaces."""
    kinds = dict(df.dtypes)
    cols = [decimal_text(c) if kinds[c] == "double" else c for c in columns or df.columns]
    return df.select(tsv_line(cols).alias("line"))


def write_text(df: DataFrame, path: str, compression: str | None = None,
               partition_by: Sequence[str] | None = None) -> None:
    """Write a one-column ``line`` frame as text part files, replacing the folder."""
    w = df.write.mode("overwrite")
    if compression:
        w = w.option("compression", compression)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.text(path)


def write_feed_tsv(df: DataFrame, path: str, staging: str, columns: Sequence[str] | None = None) -> None:
    """Replace ``path`` with the feed as headerless TSV part files.

    The lines are first written to a new folder under ``staging``, which must be
    on the same file system. Once that write has succeeded, the folders are
    swapped by renaming; the earlier output is kept under ``staging`` as
    ``replaced-<id>``.
    """
    own = _new_folder(staging)
    write_text(feed_lines(df, columns), own)
    _swap_in(df.sparkSession, own, path, staging)


def write_feed(df: DataFrame, path: str, staging: str) -> DataFrame:
    """Replace ``path`` with the feed as Parquet, as ``write_feed_tsv`` does; returns what is stored."""
    own = _new_folder(staging)
    df.write.mode("errorifexists").parquet(own)
    _swap_in(df.sparkSession, own, path, staging)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _swap_in(spark: SparkSession, own: str, path: str, staging: str) -> None:
    fs, hpath = _jvm_fs(spark, path)
    _, hown = _jvm_fs(spark, own)
    _, earlier = _jvm_fs(spark, f"{staging.rstrip('/')}/replaced-{uuid.uuid4().hex}")
    fs.mkdirs(hpath.getParent())
    replaces = fs.exists(hpath)
    if replaces and not fs.rename(hpath, earlier):
        raise RuntimeError(f"cannot replace {path}")
    if not fs.rename(hown, hpath):
        if replaces:
            fs.rename(earlier, hpath)
        raise RuntimeError(f"cannot move the new feed to {path}")


def _new_folder(parent: str) -> str:
    """A folder name under ``parent`` that no earlier run can have used."""
    return f"{parent.rstrip('/')}/run-{uuid.uuid4().hex}"


def route_advertisers(df: DataFrame, known: DataFrame, adid: str = "adid") -> DataFrame:
    """Adds bucket: the adid when it is non-empty and listed exactly, else '0'.

    One left join to the distinct listed ids gives both the listed and the
    unlisted rows in a single pass; repeats in the list change nothing.
    """
    ids = checked_broadcast(known.select(F.col("adid").alias("_known")).distinct())
    joined = df.join(ids, (df[adid] == ids["_known"]) & (df[adid] != ""), "left")
    return joined.withColumn("bucket", F.coalesce(F.col("_known"), F.lit("0"))).drop("_known")


def _rename_single_parts(spark: SparkSession, staging: str, targets: dict[str, str]) -> list[str]:
    """Move each staging partition's part files to its target name; returns targets written.

    A partition folder with several part files is concatenated by the file
    system only when it holds one; the writer is asked for one file per
    partition, so that is the normal case.
    """
    written = []
    for part_dir, target in targets.items():
        fs, hdir = _jvm_fs(spark, f"{staging}/{part_dir}")
        if not fs.exists(hdir):
            continue
        parts = [s.getPath() for s in fs.listStatus(hdir) if s.getPath().getName().startswith("part-")]
        if len(parts) != 1:
            raise RuntimeError(f"expected one part file in {part_dir}, found {len(parts)}")
        _, htarget = _jvm_fs(spark, target)
        fs.mkdirs(htarget.getParent())
        _move_replacing(spark, parts[0], htarget)
        written.append(target)
    return written


def _move_replacing(spark: SparkSession, src, dst) -> None:
    """Atomic rename that replaces an earlier file of the same name."""
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(dst.toUri(), conf)
    opts = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    opts[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    fc.rename(src, dst, opts)


def _empty_gzip(spark: SparkSession, target: str) -> None:
    fs, htarget = _jvm_fs(spark, target)
    fs.mkdirs(htarget.getParent())
    out = spark._jvm.java.util.zip.GZIPOutputStream(fs.create(htarget, True))
    out.close()


def export_files(lines: DataFrame, root: str, staging: str, file_col: str = "file",
                 expected: Iterable[str] = ()) -> list[str]:
    """Write each distinct ``file`` value's lines as one gzip file ``<root>/<file>``.

    ``lines`` has columns (file, line). Rows are hash-partitioned by file so
    that each file is written by one task, then moved to its name. Every name
    in ``expected`` exists afterwards, as an empty gzip when it has no lines.
    The parts are staged in a new folder of this run under ``staging``, which
    is the only folder removed afterwards.
    """
    spark = lines.sparkSession
    own = _new_folder(staging)
    (lines.repartition(F.col(file_col)).write.mode("errorifexists").option("compression", GZIP)
     .partitionBy(file_col).text(own))
    files = [values[0] for values in _leaf_folders(spark, own, 1)]
    targets = {f"{file_col}={_escape(f)}": f"{root}/{f}" for f in files}
    written = _rename_single_parts(spark, own, targets)
    for f in expected:
        if f"{root}/{f}" not in written:
            _empty_gzip(spark, f"{root}/{f}")
            written.append(f"{root}/{f}")
    fs, hown = _jvm_fs(spark, own)
    fs.delete(hown, True)
    return written


def _escape(value: str) -> str:
    """Folder name Spark gives a partition value (escapes as in Hive paths)."""
    special = set('"#%\'*/:=?\\\x7f{[]^')
    out = []
    for ch in value:
        if ch in special or ord(ch) < 0x20:
            out.append("%{:02X}".format(ord(ch)))
        else:
            out.append(ch)
    return "".join(out)


def read_exported(spark: SparkSession, root: str, pattern: str = "*.gz") -> DataFrame:
    """Lines of exported gzip files under ``root`` with their path relative to it."""
    df = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", pattern)
          .text(root).withColumn("_path", F.input_file_name()))
    return df.select(_relative(spark, root, "_path").alias("file"), F.col("value").alias("line"))


def _relative(spark: SparkSession, root: str, col: str):
    """A file URI column made relative to ``root`` (whatever the scheme spelling)."""
    fs, hpath = _jvm_fs(spark, root)
    root_path = fs.makeQualified(hpath).toUri().getPath().rstrip("/")
    return F.regexp_replace(F.col(col), "^.*?\\Q" + root_path + "\\E/", "")


def _md5_of_files(batches):
    """Stream each listed file through MD5 in fixed-size chunks (any file size)."""
    from pyarrow import fs as pafs
    for pdf in batches:
        digests = []
        for path in pdf["path"]:
            filesystem, inner = pafs.FileSystem.from_uri(path)
            h = hashlib.md5()
            with filesystem.open_input_stream(inner, compression=None) as stream:
                while True:
                    chunk = stream.read(1 << 22)
                    if not chunk:
                        break
                    h.update(chunk)
            digests.append(h.hexdigest())
        yield pd.DataFrame({"path": pdf["path"], "bytes": pdf["length"], "md5": digests})


def file_digests(spark: SparkSession, root: str, pattern: str = "*.gz") -> DataFrame:
    """One row per file under ``root`` matching ``pattern``: path, size and MD5.

    The listing reads no content; each task streams its files through MD5, so
    files larger than 2 GB are digested correctly.
    """
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
               .option("pathGlobFilter", pattern).load(root).select("path", "length"))
    return listing.mapInPandas(_md5_of_files, "path string, bytes long, md5 string")


def export_manifest(spark: SparkSession, root: str, pattern: str = "*.gz") -> DataFrame:
    """file (relative to ``root``), bytes and md5 of every exported file."""
    return file_digests(spark, root, pattern).select(
        _relative(spark, root, "path").alias("file"), "bytes", "md5")


def _write_md5_files(batches):
    from pyarrow import fs as pafs
    for pdf in batches:
        for path, digest in zip(pdf["path"], pdf["md5"]):
            filesystem, inner = pafs.FileSystem.from_uri(path + ".md5")
            with filesystem.open_output_stream(inner, compression=None) as out:
                out.write(digest.encode("ascii"))
        yield pdf


def write_md5_files(spark: SparkSession, root: str, pattern: str = "*.gz") -> DataFrame:
    """Write ``<file>.md5`` (32 lower-case hex digits) beside every matching file."""
    digests = file_digests(spark, root, pattern).mapInPandas(_write_md5_files, "path string, bytes long, md5 string")
    return digests


def _leaf_folders(spark: SparkSession, root: str, depth: int) -> set[tuple[str, ...]]:
    """Partition values of the leaf folders ``c1=v1/.../cN=vN`` under ``root``."""
    fs, hroot = _jvm_fs(spark, root)
    if not fs.exists(hroot):
        return set()
    glob = spark._jvm.org.apache.hadoop.fs.Path(root + "/*" * depth)
    found = set()
    for status in fs.globStatus(glob) or []:
        if not status.isDirectory():
            continue
        parts, p = [], status.getPath()
        for _ in range(depth):
            parts.append(p.getName())
            p = p.getParent()
        values = tuple(_unescape(x.split("=", 1)[1]) for x in reversed(parts) if "=" in x)
        if len(values) == depth:
            found.add(values)
    return found


def _unescape(value: str) -> str:
    from urllib.parse import unquote
    return unquote(value)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str],
                       requested: Iterable[tuple], fmt: str = "parquet") -> DataFrame:
    """Overwrite exactly the ``requested`` partitions of a stored table; returns the table.

    Rows of other partitions are not written. The result is computed once, into
    a work folder of this run, from which the partitions it has rows for are
    replaced by a dynamic overwrite; requested
    partitions that came out empty are then overwritten with no rows, so
    stale output never survives a rerun. Other partitions are untouched. A
    rebalance by the partition columns lets adaptive execution split a large
    partition over several tasks and pack small ones together.
    """
    from pyspark.sql import types as T
    spark = df.sparkSession
    schema = df.schema
    requested = [tuple(str(v) for v in values) for values in requested]
    names = [f"_p{i}" for i in range(len(partition_by))]
    wanted = spark.createDataFrame(requested, ", ".join(f"{n} string" for n in names))
    same = [df[c].cast("string") == wanted[n] for c, n in zip(partition_by, names)]
    own = work_folder(spark, "partitions")
    df.join(wanted, same, "left_semi").write.parquet(own)
    rows = spark.read.schema(schema).parquet(own)
    try:
        present = {tuple(str(v) for v in r) for r in rows.select(*partition_by).distinct().collect()}
        if present:
            (rows.hint("rebalance", *partition_by).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).format(fmt).save(path))
    finally:
        fs, hown = _jvm_fs(spark, own)
        fs.delete(hown, True)
    empty = spark.createDataFrame([], T.StructType([f for f in schema.fields if f.name not in partition_by]))
    for values in requested:
        if values in present:
            continue
        leaf = "/".join(f"{c}={_escape(v)}" for c, v in zip(partition_by, values))
        fs, hleaf = _jvm_fs(spark, f"{path}/{leaf}")
        if fs.exists(hleaf):
            empty.write.mode("overwrite").format(fmt).save(f"{path}/{leaf}")
    return read_stored(spark, path, schema, fmt)


def read_stored(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame:
    """A stored partitioned table read with its own schema (partition types kept)."""
    fs, hpath = _jvm_fs(spark, path)
    if not fs.exists(hpath):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).format(fmt).load(path)


def ingest_touches(typed: DataFrame, table: str, hours: Iterable[tuple[str, int]]) -> DataFrame:
    """Load typed ad clicks into the touch table partitioned by dt and hr.

    Exactly the given hours are replaced (an empty hour still replaces its
    partition), so reloading an hour is idempotent and other hours stay.
    """
    return replace_partitions(typed, table, ["dt", "hr"], hours)
