"""Size-checked broadcasts.

A lookup is broadcast only when the optimizer's size estimate of its plan
(file sizes for stored tables, carried through filters and aggregates) is
under a limit; above it, or when no estimate exists (a database read), the
join is left to the planner, which shuffles both sides (adaptive execution
may still switch to a broadcast once the real size is measured). The check
runs no job.

Tables that grow with the logs are never broadcast: logs compress so well that
a file of 2 MB can fill the memory of the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Estimated bytes under which a lookup is broadcast. Rules, place names and
# IP blocks are well under 1 MB; the limit leaves room for a hundredfold growth.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate of a DataFrame's plan in bytes, or None when unavailable.

    Sessions that do not expose the plan (a remote client) give None, and
    callers then leave the decision to the planner.
    """
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except AttributeError:
        return None


def checked_broadcast(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """``broadcast(df)`` when its estimated size is at most ``max_bytes``, else ``df`` as is."""
    size = estimated_bytes(df)
    return F.broadcast(df) if size is not None and size <= max_bytes else df


def shuffled(df: DataFrame) -> DataFrame:
    """``df`` for a join that shuffles and sorts both sides, however small their files look."""
    return df.hint("merge")
