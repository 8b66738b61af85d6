"""Unique visits: one conversion per touch time, event URL, click id and visitor."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The unique-visit key. It uses the event URL and leaves out the conversion id
# and advertiser, so two advertisers' conversions on one URL collapse.
VISIT_KEY = ("visit_ts", "url", "iid", "uid")
# Which row of a key survives: earliest conversion, then these, binary text, null lowest.
VISIT_ORDER = ("conv_ts", "conversion_id", "adid", "ip")


def unique_visits(df: DataFrame, scope: Sequence[str] | None = None,
                  key: Sequence[str] = VISIT_KEY, order: Sequence[str] = VISIT_ORDER) -> DataFrame:
    """The first row per key (and per ``scope`` columns, such as the delivery hour).

    Nulls in the key group together. It is a grouped minimum over a struct,
    so the map side keeps one row per key before the shuffle. Idempotent.
    """
    group = [*(scope or []), *key]
    rest = [c for c in df.columns if c not in group and c not in order]
    best = F.min(F.struct(*[F.col(c) for c in (*order, *rest)])).alias("_best")
    return df.groupBy(*group).agg(best).select(*group, "_best.*").select(*df.columns)
