"""Interleaving sources at target weights by Pfair scheduling.

Each source is a row of blocks of equal size. A source of weight w has block i released at (i - 1) / w
and due at i / w, in slots of one block. Taking in every slot the released block that is due first
keeps each source less than one block away from its weight at any time. Weights are whole parts of a
period, so the schedule of one period, which depends on the number of sources only, serves all blocks.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PERIOD = 4096
PART_BYTES = 32 << 20


def shares(weights: dict[str, float], period: int) -> dict[str, int]:
    """Whole parts of a period, one at least, closest to the weights."""
    total = sum(weights.values())
    spare = period - len(weights)
    exact = {s: spare * w / total for s, w in weights.items()}
    out = {s: 1 + int(x) for s, x in exact.items()}
    for s in sorted(exact, key=lambda s: (int(exact[s]) - exact[s], s))[: period - sum(out.values())]:
        out[s] += 1
    return out


def schedule(parts: dict[str, int]) -> list[tuple[str, int, int]]:
    """Source, number within the period and slot of every block of one period."""
    period = sum(parts.values())
    window = lambda s, i: (i * period // parts[s], -(-(i + 1) * period // parts[s]), s, i)
    waiting, ready, out = [window(s, 0) for s in parts], [], []
    heapq.heapify(waiting)
    for slot in range(period):
        while waiting and waiting[0][0] <= slot:
            _, due, s, i = heapq.heappop(waiting)
            heapq.heappush(ready, (due, s, i))
        _, s, i = heapq.heappop(ready)
        out.append((s, i, slot))
        if i + 1 < parts[s]:
            heapq.heappush(waiting, window(s, i + 1))
    return out


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, power: float = 0.5, block_bytes: int = 256 << 10,
                source: str = "source", id_col: str = "doc_id", size: str = "n_bytes") -> DataFrame:
    """Give every document its `block` within its source and the `slot` of that block in the mix.

    `weights` maps sources to target weights; without them, a source weighs its bytes to the `power`,
    which lifts small sources. A source that `weights` lacks weighs as much as the least one given. A
    source's documents follow each other in random but fixed order, and `place` orders those of a slot.
    A document belongs to the block in which it begins. No document is dropped or repeated: when a
    source runs out, its slots stay empty and the others keep their pace. A null source is a source of
    its own (named by null in `weights`), a null size counts as 0. `size` names a column of bytes.
    Returns the columns of `docs` and these three; input columns of those names are replaced.
    """
    spark = docs.sparkSession
    named = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    bytes_of = F.coalesce(F.col(size), F.lit(0)).cast("long")
    totals = {r[0]: r[1] for r in docs.groupBy(named.alias("s")).agg(F.sum(bytes_of)).collect()}
    if weights is None:
        target = {s: max(n, 1) ** power for s, n in totals.items()}
    else:
        given = {"" if s is None else f"={s}": w for s, w in weights.items() if w > 0}
        target = {s: given.get(s, min(given.values(), default=1.0)) for s in totals}
    parts = shares(target, max(PERIOD, 16 * len(target))) if target else {}
    period = sum(parts.values())
    plan = spark.createDataFrame([(s, i, slot, parts[s]) for s, i, slot in schedule(parts)], "s string, i long, at long, n long")

    n_parts = 1 + sum(totals.values()) // PART_BYTES
    order = F.xxhash64(id_col, F.lit(17))
    rows = docs.select(F.struct("*").alias("row"), named.alias("s"), bytes_of.alias("b"), order.alias("h"), F.pmod(order, F.lit(n_parts)).alias("part"), F.col(id_col).alias("id"))
    before = Window.partitionBy("s").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begin = rows.groupBy("s", "part").agg(F.sum("b").alias("b")).select("s", "part", F.coalesce(F.sum("b").over(before), F.lit(0)).alias("begin"))
    within = Window.partitionBy("s", "part").orderBy("h", "id").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("begin") + F.coalesce("ahead", F.lit(0))
    placed = rows.withColumn("ahead", F.sum("b").over(within)).join(begin, ["s", "part"]).select("row", "s", start.alias("place"), F.floor(start / block_bytes).alias("block"))
    sized = spark.createDataFrame(list(parts.items()), "s string, n long")
    numbered = placed.join(F.broadcast(sized), "s").withColumn("i", F.col("block") % F.col("n"))
    slotted = numbered.join(F.broadcast(plan.drop("n")), ["s", "i"])
    new = {"block": F.col("block"), "slot": F.floor(F.col("block") / F.col("n")) * period + F.col("at"), "place": F.col("place")}
    return slotted.select(*[F.col(f"row.`{c}`") for c in docs.columns if c not in new], *[v.cast("long").alias(k) for k, v in new.items()])
