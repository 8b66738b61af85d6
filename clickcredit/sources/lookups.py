"""Scans of the rule table and the place names.

The rule table lives in a database and is snapshotted each run; dumps and the
place-name table are headerless TSV. Schemas are positional and fixed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .schemas import GEO_SCHEMA, RULE_SCHEMA


def _positional(spark: SparkSession, paths: str | Iterable[str], schema) -> DataFrame:
    paths = [paths] if isinstance(paths, str) else list(paths)
    fields = F.split(F.col("value"), "\t", -1)
    cols = []
    for i, f in enumerate(schema.fields):
        text = F.get(fields, i)
        cols.append((text if f.dataType.simpleString() == "string" else text.try_cast(f.dataType)).alias(f.name))
    return spark.read.text(paths).select(*cols)


def read_rules(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """The 14-column rule table from a headerless TSV dump; bad numbers become null."""
    return _positional(spark, paths, RULE_SCHEMA)


def read_geo(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """The six-column place-name table from headerless TSV, every row kept."""
    return _positional(spark, paths, GEO_SCHEMA)


def read_rules_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
                    active_only: bool = True) -> DataFrame:
    """The rule table read from a database with ``spark.read.jdbc``.

    The status filter is applied in the query so that it runs in the
    database; the caller supplies the driver and credentials in
    ``properties``.
    """
    source = f"(SELECT * FROM {table} WHERE status = 1) active_rules" if active_only else table
    df = spark.read.jdbc(url, source, properties=properties or {})
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in RULE_SCHEMA.fields])
