"""Unique visits on a stream, in one-hour event-time windows.

Every micro-batch is reduced to the earliest conversion per (window, touch time,
URL, click id, visitor) and stored under its batch id, so a replayed batch
overwrites only itself. Readers take the earliest over all batches. A row that
comes after its window closed thus still corrects the stored visit, and no state
has to be held for windows that may get late rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.times import slice_start
from ..operators.visits import VISIT_KEY, VISIT_ORDER, unique_visits

LATENESS = "4 days"


def store_visits(attributed: DataFrame, table: str, checkpoint: str):
    """Store the unique visits of a stream of credited conversions; returns the query (available-now trigger)."""
    key = ["window_start", *VISIT_KEY]
    rest = [c for c in attributed.columns if c not in (*VISIT_KEY, *VISIT_ORDER)]

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        best = F.min(F.struct(*VISIT_ORDER, *rest)).alias("_best")
        visits = (batch.withColumn("window_start", slice_start("conv_ts")).groupBy(*key)
                  .agg(best, F.max("conv_ts").alias("latest")).select(*key, "_best.*", "latest"))
        visits.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")

    return (attributed.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def read_visits(spark: SparkSession, table: str, schema: T.StructType, finished: bool = False, lateness: str = LATENESS) -> DataFrame:
    """The unique visits of closed windows, or of all windows once the input has ``finished``.

    A window closes when the stream has seen a conversion more than ``lateness``
    after its end. ``schema`` is that of the stream given to ``store_visits``.
    """
    ntz = T.TimestampNTZType()
    stored = spark.read.schema(T.StructType([T.StructField("window_start", ntz), *schema.fields, T.StructField("latest", ntz)])).parquet(table)
    visits = unique_visits(stored.drop("latest"), scope=["window_start"])
    if not finished:
        # One value decides which windows are closed.
        open_from = stored.agg((F.max("latest") - F.expr(f"INTERVAL {lateness}") - F.expr("INTERVAL 1 HOUR")).cast("string")).first()[0]
        visits = visits.filter(F.col("window_start") < F.lit(open_from).cast("timestamp_ntz"))
    return visits.select("window_start", *schema.names)
