"""Corrections of delivered feeds for ad clicks that arrived late.

An hour's feeds are delivered with the ad clicks known by then. A click that
arrives later can take the credit of an event, earn it for one that had none,
or change which unique visit of an hour counts. The corrections say which
delivered rows to take back and which to add, so that a receiver need not load
whole hours again.

Only events whose final credit goes to a late click can differ: for all
others the click that counts was known at delivery. For those few the latest
click known at delivery is looked up, which must be earlier than the event and
delivered no later. Clicks are therefore offered to blocks of delivery hours,
whose sizes are powers of two, and an event asks the blocks that make up all
hours until its own. So no event meets all clicks of its visitor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.times import folder_hour
from ..operators.asof import last_touch, latest_touch_second, within_lookback
from ..operators.broadcast import shuffled
from ..sources.storage import stored
from . import feeds

EPOCH = "1970-01-01 00:00:00"
# What decides an event's last touch, and whether it was known at delivery.
SPOT = ["adid", "uid", "conv_ts", "dt", "hr"]


def delivery_hour(dt: str = "dt", hr: str = "hr") -> Column:
    """A delivery folder as a number of hours."""
    return F.timestamp_diff("HOUR", F.lit(EPOCH).cast("timestamp_ntz"), folder_hour(dt, hr))


def _blocks_holding(hour: Column, sizes: int) -> Column:
    """The blocks that hold an hour (from 0) and that a range from the first hour can end with."""
    every = F.transform(F.sequence(F.lit(0), F.lit(sizes - 1)), lambda s: F.struct(s.alias("size"), F.call_function("shiftright", hour, s).alias("at")))
    return F.filter(every, lambda b: b["at"] % 2 == 0)


def _blocks_until(hour: Column, sizes: int) -> Column:
    """The blocks that together are all hours from the first to ``hour``, that one included."""
    count = hour + 1
    every = F.transform(F.sequence(F.lit(0), F.lit(sizes - 1)), lambda s: F.struct(s.alias("size"), (F.call_function("shiftright", count, s) - 1).alias("at")))
    return F.filter(every, lambda b: (b["at"] >= 0) & (b["at"] % 2 == 0))


def latest_known_touch(spots: DataFrame, touches: DataFrame, days: int) -> DataFrame:
    """Spots with ``visit_ts``, the latest earlier touch delivered in their own hour or before; others go.

    ``touches`` carry touch_dt and touch_hr. Only touches within ``days``
    calendar days before the event need be found.
    """
    visitors = spots.select("adid", "uid").distinct()
    known = (touches.join(shuffled(visitors), ["adid", "uid"], "left_semi")
             .select("adid", "uid", "visit_ts", delivery_hour("touch_dt", "touch_hr").alias("_hour"))
             .filter(F.col("_hour").isNotNull()).distinct())
    first, last = known.agg(F.min("_hour"), F.max("_hour")).first()
    if first is None:
        return spots.withColumn("visit_ts", F.lit(None).cast("timestamp_ntz")).filter(F.lit(False))
    sizes = (last - first + 1).bit_length()
    # Later hours than the last touch's add nothing.
    own_hour = F.least(delivery_hour(), F.lit(last)) - first
    asked = spots.withColumn("_block", F.explode(_blocks_until(own_hour, sizes)))
    offered = known.select("adid", "uid", "visit_ts", F.explode(_blocks_holding(F.col("_hour") - first, sizes)).alias("_block"))
    found = latest_touch_second(asked, offered, keys=["adid", "uid", "_block"], within_days=days)
    return found.groupBy(*SPOT).agg(F.max("visit_ts").alias("visit_ts"))


def late_click_corrections(logs: dict[str, DataFrame], rules: DataFrame, ip_ranges: DataFrame, geo: DataFrame,
                           days: int = 1) -> DataFrame:
    """Rows to 'remove' from and to 'add' to the feeds as first delivered, once all touches are known.

    Each delivery hour's feeds were made with the touches delivered in that
    hour or before. Returns ``change``, dt, hr and the columns of a run, one row
    for each copy that has to go or to come.
    """
    matched = stored(feeds.matched_logs(logs["pageviews"], logs["site_clicks"], logs["order_events"], rules), "matched")
    touches = feeds.touch_side(logs["touches"], keep_folder=True)
    final = stored(within_lookback(last_touch(matched, touches, within_days=days), days), "credited")
    came_late = delivery_hour("touch_dt", "touch_hr") > delivery_hour()
    spots = stored(final.filter(came_late).select(*SPOT).distinct(), "late-credit")

    earlier = latest_known_touch(spots, touches, days)
    replaced = within_lookback(matched.join(shuffled(earlier), SPOT).join(shuffled(touches), ["adid", "uid", "visit_ts"]), days).filter(~came_late)
    # Unique visits compete within a visitor's hour, so all of its rows are looked at before and after.
    after = final.join(shuffled(spots.select("dt", "hr", "uid").distinct()), ["dt", "hr", "uid"], "left_semi")
    before = after.join(shuffled(spots), SPOT, "left_anti").unionByName(replaced)
    both = after.withColumn("_side", F.lit(1)).unionByName(before.withColumn("_side", F.lit(-1))).drop("touch_dt", "touch_hr")
    rows = feeds.finished_feeds(both, ip_ranges, geo, visit_scope=("_side", "dt", "hr"), keep_folder=True, also=["_side"])
    columns = [c for c in rows.columns if c != "_side"]
    changed = rows.groupBy(*columns).agg(F.sum("_side").alias("_n")).filter(F.col("_n") != 0)
    copies = F.explode(F.sequence(F.lit(1), F.abs("_n").cast("int")))
    return changed.select(F.when(F.col("_n") > 0, "add").otherwise("remove").alias("change"), *columns, copies.alias("_copy")).drop("_copy")
