"""Credit models over whole click paths, not just the last click.

An order's path is all of its visitor's earlier ad clicks for the advertiser,
within some calendar days. Pairing orders with their paths would multiply the
rows of a busy visitor, so no pairs are made. For a click, the orders whose
path holds it are those of one stretch of time after it; those whose last or
first click it is are those of a shorter stretch, bounded by the clicks next
to it. Each credit is therefore a sum over a stretch of the visitor's orders,
taken as the difference of two running sums. Running sums, and the clicks next
to each other, are worked out in ten-minute slices with carries between them,
so a visitor with a third of all rows is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.urls import ref_host
from ..sources.storage import stored
from .asof import KEYS

DAY, SLICE = 86400, 600
PATH_DAYS = 30
EPOCH = "1970-01-01 00:00:00"
# Shares of an order, summed exactly so that stretches without orders give zero.
SHARE = "decimal(24,18)"


def seconds(ts: str) -> Column:
    """A zone-less time as seconds."""
    return F.timestamp_diff("SECOND", F.lit(EPOCH).cast("timestamp_ntz"), F.col(ts))


def _day_start(t: Column) -> Column:
    return t - F.pmod(t, F.lit(DAY))


def _slice(t: str) -> Column:
    return F.floor(F.col(t) / SLICE)


def order_times(matched_lines: DataFrame) -> DataFrame:
    """Orders per advertiser, visitor and second ``t``, as ``n``.

    An order is all lines with one advertiser, visitor and order number, none
    null; its time is the earliest that parses.
    """
    named = matched_lines.filter(F.col("adid").isNotNull() & F.col("uid").isNotNull() & F.col("order_number").isNotNull())
    orders = named.groupBy(*KEYS, "order_number").agg(F.min("conv_ts").alias("_ts")).filter(F.col("_ts").isNotNull())
    return orders.groupBy(*KEYS, seconds("_ts").alias("t")).agg(F.count("*").alias("n"))


def path_touches(touches: DataFrame) -> DataFrame:
    """Different touches of known visitors at second ``t``, with the host they came from as ``source``."""
    known = touches.filter(F.col("adid").isNotNull() & F.col("uid").isNotNull() & F.col("visit_ts").isNotNull()).distinct()
    return known.select(*KEYS, seconds("visit_ts").alias("t"), ref_host("ref").alias("source"), "iid", "ref")


def sums_between(points: DataFrame, asked: DataFrame, values: Sequence[str], by: Sequence[str]) -> DataFrame:
    """For each row of ``asked``, known by ``by``, the sums of the points of its keys with lo <= t < hi."""
    none = [F.lit(None).cast(asked.schema[c].dataType).alias(c) for c in by if c not in KEYS]
    names = [c for c in by if c not in KEYS]
    zero = [F.lit(0).cast(points.schema[v].dataType).alias(v) for v in values]
    ends = asked.select(*KEYS, *names, F.explode(F.array(F.struct(F.col("lo").alias("at"), F.lit(-1).alias("sign")),
                                                          F.struct(F.col("hi").alias("at"), F.lit(1).alias("sign")))).alias("end"))
    rows = (points.select(*KEYS, *none, F.col("t").alias("at"), F.lit(0).alias("sign"), *values)
            .union(ends.select(*KEYS, *names, "end.at", "end.sign", *zero)).withColumn("_slice", _slice("at")))
    before = Window.partitionBy(*KEYS, "_slice").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*KEYS).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(*KEYS, "_slice").agg(*[F.sum(v).alias(v) for v in values])
    carries = totals.select(*KEYS, "_slice", *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"_carry_{v}") for v in values])
    running = rows.select("*", *[F.coalesce(F.sum(v).over(before), F.lit(0)).alias(f"_run_{v}") for v in values]).filter(F.col("sign") != 0)
    joined = running.join(carries, [*KEYS, "_slice"])
    until = {v: F.col(f"_run_{v}") + F.col(f"_carry_{v}") for v in values}
    return joined.groupBy(*by).agg(*[F.sum(F.when(F.col("sign") > 0, n).otherwise(-n)).alias(v) for v, n in until.items()])


def _with_neighbours(times: DataFrame) -> DataFrame:
    """Distinct (keys, t) rows with the next earlier and later t of their keys, ``before`` and ``after``."""
    sliced = times.withColumn("_slice", _slice("t"))
    own = Window.partitionBy(*KEYS, "_slice").orderBy("t")
    around = Window.partitionBy(*KEYS).orderBy("_slice")
    edges = sliced.groupBy(*KEYS, "_slice").agg(F.min("t").alias("_first"), F.max("t").alias("_last"))
    edges = edges.select(*KEYS, "_slice", F.lag("_last").over(around).alias("_earlier"), F.lead("_first").over(around).alias("_later"))
    joined = sliced.select("*", F.lag("t").over(own).alias("_prev"), F.lead("t").over(own).alias("_next")).join(edges, [*KEYS, "_slice"])
    return joined.select(*times.columns, F.coalesce("_prev", "_earlier").alias("before"), F.coalesce("_next", "_later").alias("after"))


def compare_models(orders: DataFrame, touches: DataFrame, days: int = PATH_DAYS) -> DataFrame:
    """Credit of each advertiser's sources by the last click, the first click and all clicks alike.

    ``orders`` are those of ``order_times``, ``touches`` those of ``path_touches``. An
    order's path is the touches strictly before it and at most ``days`` calendar
    days back; orders without one do not count. Touches of the same second share
    a first or last place. Sources that are in no path are left out.
    """
    orders = stored(orders, "orders")
    clicks = stored(touches.groupBy(*KEYS, "t", "source").agg(F.count("*").alias("m")), "clicks")
    # How long each order's path is, and so what a touch of it earns.
    paths = orders.select(*KEYS, "t", (_day_start(F.col("t")) - days * DAY).alias("lo"), F.col("t").alias("hi"))
    sizes = sums_between(clicks, paths, ["m"], [*KEYS, "t"]).filter(F.col("m") > 0)
    earned = stored(orders.join(sizes, [*KEYS, "t"]).select(*KEYS, "t", "n", (F.col("n") / F.col("m")).cast(SHARE).alias("share")), "shares")

    times = _with_neighbours(clicks.groupBy(*KEYS, "t").agg(F.sum("m").alias("all")))
    end = _day_start(F.col("t")) + (days + 1) * DAY
    next_one = F.col("t") + 1
    stretches = {
        "last": (next_one, F.least(end, F.col("after") + 1)),
        # Until then an earlier click still is in reach of every order.
        "first": (F.greatest(next_one, _day_start(F.col("before")) + (days + 1) * DAY), end),
        "every": (next_one, end),
    }
    asked = F.explode(F.array(*[F.struct(F.lit(k).alias("model"), lo.alias("lo"), F.greatest(lo, hi).alias("hi")) for k, (lo, hi) in stretches.items()]))
    sums = sums_between(earned, times.select(*KEYS, "t", asked.alias("_a")).select(*KEYS, F.col("t").alias("click"), "_a.*"), ["n", "share"], [*KEYS, "click", "model"])
    of = lambda model, value: F.max(F.when(F.col("model") == model, F.col(value)))
    by_time = sums.groupBy(*KEYS, F.col("click").alias("t")).agg(of("last", "n").alias("last"), of("first", "n").alias("first"), of("every", "n").alias("orders"), of("every", "share").alias("share"))
    part = F.col("m") / F.col("all")
    credited = clicks.join(times.select(*KEYS, "t", "all"), [*KEYS, "t"]).join(by_time.filter(F.col("orders") > 0), [*KEYS, "t"])
    return credited.groupBy("adid", "source").agg(F.sum(part * F.col("last")).alias("last_click"), F.sum(part * F.col("first")).alias("first_click"),
                                                  F.sum(F.col("m") * F.col("share").cast("double")).alias("linear"))


# States of a journey that are no source.
START, ORDER, NONE = "start", "order", "none"


def journey_moves(orders: DataFrame, touches: DataFrame) -> DataFrame:
    """How often visitors' journeys move from one state to the next, per advertiser.

    Touches of a visitor follow each other by time, then click id, then referrer.
    Each order time ends a journey; touches after the last one end in 'none'.
    States are 'start', 'order', 'none' and sources, written '=host', or '' without host.
    """
    state = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    no_text = F.lit(None).cast("string")
    steps = touches.select(*KEYS, "t", F.lit(1).alias("is_touch"), "iid", "ref", state.alias("state"))
    # An order comes before the touches of its second.
    steps = stored(steps.union(orders.select(*KEYS, "t", F.lit(0), no_text, no_text, F.lit(ORDER))).withColumn("_slice", _slice("t")), "journeys")
    place = ["t", "is_touch", "iid", "ref"]
    own = Window.partitionBy(*KEYS, "_slice").orderBy(*place)
    around = Window.partitionBy(*KEYS).orderBy("_slice")
    ends = steps.groupBy(*KEYS, "_slice").agg(F.max(F.struct(*place, "state"))["state"].alias("_last"))
    ends = ends.select(*KEYS, "_slice", "_last", F.lag("_last").over(around).alias("_earlier"), F.lead("_slice").over(around).isNull().alias("_is_end"))
    came_from = F.coalesce("_prev", "_earlier", F.lit(ORDER))
    moves = steps.select("*", F.lag("state").over(own).alias("_prev")).join(ends, [*KEYS, "_slice"]).select(
        "adid", F.when(came_from == ORDER, START).otherwise(came_from).alias("from"), F.col("state").alias("to"))
    moves = moves.filter((F.col("from") != START) | (F.col("to") != ORDER))
    unfinished = ends.filter(F.col("_is_end") & (F.col("_last") != ORDER)).select("adid", F.col("_last"), F.lit(NONE))
    return moves.union(unfinished).groupBy("adid", "from", "to").agg(F.count("*").alias("n"))


def _effects(moves: pa.Table) -> pa.Table:
    """The removal effect of each source of one advertiser.

    With ``visits`` the expected visits to each source from each other, the chance
    of ever reaching s is the visits to s from the start over those from s itself.
    Losing s loses the orders of journeys that pass it.
    """
    came_from, to = moves["from"].to_pylist(), moves["to"].to_pylist()
    sources = sorted(set(came_from) - {START})
    place = {s: i for i, s in enumerate([START, *sources, ORDER, NONE])}
    counts = np.zeros((len(sources) + 1, len(place)))
    counts[[place[s] for s in came_from], [place[s] for s in to]] = moves["n"].to_numpy()
    chances = counts / counts.sum(axis=1, keepdims=True)
    visits = np.linalg.inv(np.eye(len(sources)) - chances[1:, 1:-2])
    from_start, order = chances[0, 1:-2], visits @ chances[1:, -2]
    overall, n_orders = from_start @ order, counts[:, -2].sum()
    effect = (from_start @ visits) / np.diag(visits) * order / overall if n_orders else np.zeros(len(sources))
    credit = n_orders * effect / effect.sum() if n_orders else effect
    out = pa.table({"adid": pa.array([moves["adid"][0].as_py()] * len(sources), pa.string()), "source": pa.array([s[1:] if s else None for s in sources], pa.string()),
                    "effect": pa.array(effect), "credit": pa.array(credit)})
    return out if n_orders else out.slice(0, 0)


def removal_effects(moves: DataFrame) -> DataFrame:
    """Share of an advertiser's orders that would be lost without each source, and credit in proportion.

    An advertiser's moves are counts between its sources, whatever the size of
    its logs. Advertisers without a journey to an order give no rows.
    """
    return moves.groupBy("adid").applyInArrow(_effects, "adid string, source string, effect double, credit double")
