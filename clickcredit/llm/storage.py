"""Results that later steps read more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clickcredit.session import work_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows of `df`, written once to the shared work folder and read from there."""
    folder = work_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
