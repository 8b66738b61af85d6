"""Whom ads bring in: visitors reached over time, and what ad clicks do on their landing pages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .asof import KEYS, latest_touch_second
from .broadcast import shuffled


def reach(touches: DataFrame, spans: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """Different visitors per advertiser over the last ``spans`` days, for every day with ad clicks.

    A visitor counts from each day with a click until the span or the next such day ends it, so the
    counts are running sums of visitors that enter and leave; no click is repeated for the days it
    counts on. ``new_visitors`` had no click for the advertiser before. ``touches`` needs adid, uid
    and visit_ts; rows without one of them are left out.
    """
    days = touches.select("adid", "uid", F.to_date("visit_ts").alias("day")).dropna().distinct()
    mine = Window.partitionBy("adid", "uid").orderBy("day")
    seen = days.withColumn("first", F.lag("day").over(mine).isNull()).withColumn("next", F.lead("day").over(mine))

    def change(day, of: int | None, by: int):
        steps = [F.lit(by if of in (None, s) else 0).cast("long").alias(f"reach_{s}") for s in spans]
        enters = of is None
        return F.struct(day.alias("day"), *steps, (F.col("first") & F.lit(enters)).cast("long").alias("new_visitors"), F.lit(enters).alias("clicked"))

    leaves = [change(F.least(F.date_add("day", s), "next"), s, -1) for s in spans]
    changes = seen.select("adid", F.explode(F.array(change(F.col("day"), None, 1), *leaves)).alias("c")).select("adid", "c.*")
    names = [f"reach_{s}" for s in spans]
    daily = changes.groupBy("adid", "day").agg(*[F.sum(c).alias(c) for c in (*names, "new_visitors")], F.max("clicked").alias("clicked"))
    so_far = Window.partitionBy("adid").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("adid", "day", *[F.sum(c).over(so_far).alias(c) for c in names], "new_visitors", "clicked").where("clicked").drop("clicked")


def landing_pages(touches: DataFrame, pageviews: DataFrame, minutes: int = 30) -> DataFrame:
    """Ad clicks per advertiser and landing page: how many arrive, leave after one page, and how soon they arrive.

    A page view belongs to the visitor's latest click for the advertiser at or before it, if that is at
    most ``minutes`` (under a day) ago. Clicks of one second share their page views. The landing page is
    the click's ``lp`` without query and fragment. Waits are whole seconds, so the exact median keeps
    few different values.
    """
    keys = list(KEYS)
    # The search looks for strictly earlier clicks; log times are whole seconds.
    views = pageviews.select(*keys, (F.col("conv_ts") + F.expr("INTERVAL 1 SECOND")).alias("conv_ts"))
    placed = latest_touch_second(views, touches.select(*keys, "visit_ts"), out="visit_ts", within_days=1)
    wait = F.timestamp_diff("SECOND", F.col("visit_ts"), F.col("conv_ts")) - 1
    visits = placed.withColumn("wait", wait).where(F.col("wait") <= 60 * minutes).groupBy(*keys, "visit_ts").agg(F.count("*").alias("pages"), F.min("wait").alias("wait"))
    clicks = touches.dropna(subset=[*keys, "visit_ts"]).select(*keys, "visit_ts", F.regexp_extract("lp", "^[^?#]*", 0).alias("landing_page"))
    return clicks.join(shuffled(visits), [*keys, "visit_ts"], "left").groupBy("adid", "landing_page").agg(
        F.count("*").alias("clicks"), F.count("pages").alias("arrived"), F.count_if(F.col("pages") == 1).alias("bounced"), F.median("wait").alias("median_wait"))
