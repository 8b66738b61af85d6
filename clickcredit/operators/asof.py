"""Last-touch attribution: a strict, backward, inner as-of join.

Each conversion is credited to the same visitor's latest ad click for the
same advertiser that is strictly earlier, to the second. Every touch at that
latest second gets credit (duplicates included); a conversion without one is
dropped.

Rather than pairing every touch with every conversion of a visitor and taking
the maximum, conversions and touch times are sorted together once. To keep a
visitor with a huge share of the rows (a cookie shared by many devices) from
landing in one task, the sort is split by time slice (ten minutes by default,
so even one delivery hour of a hot visitor is spread over six tasks):

1. Within each (advertiser, visitor, slice), a running maximum over touch
   times, ordered with conversions before touches at the same second, gives
   the latest strictly earlier touch inside the slice.
2. A per-slice summary (one row per advertiser, visitor and slice) gives the
   latest touch of all earlier slices; it is tiny next to the logs.
3. The latest second is then joined back to the touch rows on
   (advertiser, visitor, second), which fans out ties.

When the caller will keep only touches at most ``within_days`` calendar days
before the conversion (the feeds keep one day), the search can stop at that
reach. With day slices each touch time is offered to its own day and the next
``within_days`` days, so one window pass per (advertiser, visitor, day) finds
every touch that can still earn credit. With hour or sub-hour slices a window
per slice is combined with carries: the latest touch of the earlier slices of
the hour and of the earlier hours in reach, built from touch times alone.
Either way a conversion whose latest touch is older finds none, and the
lookback would have dropped it anyway.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.times import calendar_days_between, slice_start
from .broadcast import shuffled

KEYS = ("adid", "uid")
# Calendar units a slice can also be.
TRUNC_UNITS = ("minute", "hour", "day", "week", "month", "quarter", "year")


def _not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def latest_touch_second(events: DataFrame, touches: DataFrame, *, keys: Sequence[str] = KEYS,
                        conv_ts: str = "conv_ts", visit_ts: str = "visit_ts",
                        slice_unit: str = "10 minutes", out: str = "visit_ts",
                        within_days: int | None = None) -> DataFrame:
    """Events with ``out``, the latest touch time strictly before ``conv_ts``.

    Events with a null key or time, or without an earlier touch, are dropped.
    Rows keep all event columns; repeated events stay repeated. With
    ``within_days`` only touches that many calendar days back or fewer are
    considered (the caller applies the same lookback afterwards).
    """
    if slice_unit not in TRUNC_UNITS and _minutes_per_slice(slice_unit) is None:
        raise ValueError(f"slice_unit must be one of {', '.join(TRUNC_UNITS)} or 'N minutes' "
                         f"with N dividing 60, not {slice_unit!r}")
    if within_days is not None and (slice_unit == "hour" or _minutes_per_slice(slice_unit)):
        return _latest_within_days_split(events, touches, keys=list(keys), conv_ts=conv_ts,
                                         visit_ts=visit_ts, out=out, days=within_days, unit=slice_unit)
    if within_days is not None:
        return _latest_within_days(events, touches, keys=list(keys), conv_ts=conv_ts,
                                   visit_ts=visit_ts, out=out, days=within_days)
    keys = list(keys)
    ev = _not_null(events, [*keys, conv_ts])
    tk = _not_null(touches.select(*keys, visit_ts), [*keys, visit_ts])
    payload = F.struct(*[F.col(c) for c in ev.columns])
    conv_side = ev.select(*keys, F.col(conv_ts).alias("_t"), F.lit(0).alias("_is_touch"),
                          payload.alias("_row"))
    row_type = conv_side.schema["_row"].dataType
    touch_side = tk.select(*keys, F.col(visit_ts).alias("_t"), F.lit(1).alias("_is_touch"),
                           F.lit(None).cast(row_type).alias("_row"))
    both = conv_side.unionByName(touch_side).withColumn("_slice", _slice_start("_t", slice_unit))
    in_slice = (Window.partitionBy(*keys, "_slice").orderBy("_t", "_is_touch")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    touch_time = F.when(F.col("_is_touch") == 1, F.col("_t"))
    both = both.withColumn("_in_slice", F.max(touch_time).over(in_slice))
    # Spark plans this branch apart from the conversions' branch (each prunes
    # the payload differently), so the events feeding it are read twice; the
    # summary itself has one narrow row per (advertiser, visitor, slice) and is
    # combined on the map side.
    summary = both.groupBy(*keys, "_slice").agg(
        F.max(touch_time).alias("_slice_max"),
        F.count(F.when(F.col("_is_touch") == 0, F.lit(1))).alias("_events"))
    earlier = (Window.partitionBy(*keys).orderBy("_slice")
               .rowsBetween(Window.unboundedPreceding, -1))
    # Only slices holding conversions need their carry; the count of
    # conversion rows says which, after the running maximum has seen every slice.
    prior = (summary.select(*keys, "_slice", "_events", F.max("_slice_max").over(earlier).alias("_before"))
             .filter(F.col("_events") > 0).drop("_events"))
    convs = both.filter(F.col("_is_touch") == 0).join(shuffled(prior), [*keys, "_slice"], "inner")
    last = F.coalesce(F.col("_in_slice"), F.col("_before"))
    return (convs.select("_row.*", last.alias(out)).filter(F.col(out).isNotNull()))


def _latest_within_days(events: DataFrame, touches: DataFrame, *, keys: list[str], conv_ts: str,
                        visit_ts: str, out: str, days: int) -> DataFrame:
    ev = _not_null(events, [*keys, conv_ts])
    tk = _not_null(touches.select(*keys, visit_ts), [*keys, visit_ts])
    payload = F.struct(*[F.col(c) for c in ev.columns])
    conv_side = ev.select(*keys, F.to_date(conv_ts).alias("_slice"), F.col(conv_ts).alias("_t"),
                          F.lit(0).alias("_is_touch"), payload.alias("_row"))
    row_type = conv_side.schema["_row"].dataType
    offsets = F.sequence(F.lit(0), F.lit(int(days)))
    touch_side = tk.select(*keys, F.explode(F.transform(offsets, lambda i: F.date_add(F.to_date(visit_ts), i)))
                           .alias("_slice"), F.col(visit_ts).alias("_t"), F.lit(1).alias("_is_touch"),
                           F.lit(None).cast(row_type).alias("_row"))
    in_slice = (Window.partitionBy(*keys, "_slice").orderBy("_t", "_is_touch")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    touch_time = F.when(F.col("_is_touch") == 1, F.col("_t"))
    both = conv_side.unionByName(touch_side).withColumn("_last", F.max(touch_time).over(in_slice))
    return (both.filter((F.col("_is_touch") == 0) & F.col("_last").isNotNull())
            .select("_row.*", F.col("_last").alias(out)))


def _trunc(unit: str, c: str) -> Column:
    """Start of the calendar unit holding ``c``, whatever the session's zone."""
    if unit in ("minute", "hour"):
        return slice_start(c, 1 if unit == "minute" else 60)
    day = F.to_date(F.col(c))
    return (day if unit == "day" else F.trunc(day, unit)).cast("timestamp_ntz")


def _later_hours_in_reach(visit_ts: str, days: int) -> Column:
    """The hours after a touch's hour up to the end of its lookback reach.

    The reach ends with the ``days``-th calendar day after the touch's day.
    The hours are laid out from the start of the touch's day and then cut,
    so the sequence bounds are valid for a touch in any hour.
    """
    day_start = F.to_date(visit_ts).cast("timestamp_ntz")
    hours = F.sequence(day_start, day_start + F.expr(f"INTERVAL {(int(days) + 1) * 24 - 1} HOURS"),
                       F.expr("INTERVAL 1 HOUR"))
    own_hour = _trunc("hour", visit_ts)
    return F.filter(hours, lambda h: h > own_hour)


def _minutes_per_slice(unit: str) -> int | None:
    """Width in minutes of a sub-hour slice ('minute' or 'N minutes', N dividing 60), else None."""
    if unit == "minute":
        return 1
    parts = unit.split()
    if len(parts) != 2 or parts[1] != "minutes" or not parts[0].isdigit():
        return None
    width = int(parts[0])
    return width if 0 < width and 60 % width == 0 else None


def _slice_start(c: str, unit: str) -> Column:
    """Start of the time slice holding ``c``: a calendar unit, or a sub-hour width."""
    width = _minutes_per_slice(unit)
    return _trunc(unit, c) if width is None else slice_start(c, width)


def _later_slices_in_hour(visit_ts: str, width: int) -> Column:
    """Starts of the slices of a touch's hour after the touch's own slice."""
    hour_start = _trunc("hour", visit_ts)
    starts = F.sequence(hour_start, hour_start + F.expr(f"INTERVAL {60 - width} MINUTES"),
                        F.expr(f"INTERVAL {width} MINUTES"))
    own = _slice_start(visit_ts, f"{width} minutes")
    return F.filter(starts, lambda m: m > own)


def _latest_within_days_split(events: DataFrame, touches: DataFrame, *, keys: list[str], conv_ts: str,
                              visit_ts: str, out: str, days: int, unit: str) -> DataFrame:
    """Bounded search split by hour or part of an hour: a window per slice plus carries.

    The window sorts the conversions and touches of one (advertiser, visitor,
    slice) together. Touches of earlier slices reach a conversion through
    carries built from touch times alone, each reduced to one row per key and
    slice before it is joined:

    * with sub-hour slices ('minute' or 'N minutes'), the latest touch of the
      earlier slices of the same hour (grouped on the window's keys, so the
      conversions stay in place), and the latest touch of the earlier hours
      in reach, joined on the hour;
    * with hour slices, only the latter, grouped on the window's keys.

    Ten-minute slices spread a visitor holding a large share of one hour's
    events over six tasks while offering each touch to at most five later
    slices; the hour carry is one row per key and hour, so adaptive execution
    can split a hot hour of that join as well.
    """
    width = _minutes_per_slice(unit)
    if width is None and unit != "hour":
        raise ValueError(f"unit must be 'hour', 'minute' or 'N minutes', not {unit!r}")
    ev = _not_null(events, [*keys, conv_ts])
    tk = _not_null(touches.select(*keys, visit_ts), [*keys, visit_ts])
    payload = F.struct(*[F.col(c) for c in ev.columns])
    conv_side = ev.select(*keys, _slice_start(conv_ts, unit).alias("_slice"), F.col(conv_ts).alias("_t"),
                          F.lit(0).alias("_is_touch"), payload.alias("_row"))
    row_type = conv_side.schema["_row"].dataType
    touch_side = tk.select(*keys, _slice_start(visit_ts, unit).alias("_slice"), F.col(visit_ts).alias("_t"),
                           F.lit(1).alias("_is_touch"), F.lit(None).cast(row_type).alias("_row"))
    in_slice = (Window.partitionBy(*keys, "_slice").orderBy("_t", "_is_touch")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    touch_time = F.when(F.col("_is_touch") == 1, F.col("_t"))
    both = conv_side.unionByName(touch_side).withColumn("_in_slice", F.max(touch_time).over(in_slice))
    convs = both.filter(F.col("_is_touch") == 0)
    hour_carry = (tk.select(*keys, F.col(visit_ts).alias("_v"),
                            F.explode(_later_hours_in_reach(visit_ts, days)).alias("_hour"))
                  .groupBy(*keys, "_hour").agg(F.max("_v").alias("_hour_carry")))
    if unit == "hour":
        joined = convs.join(shuffled(hour_carry.withColumnRenamed("_hour", "_slice")), [*keys, "_slice"], "left")
        last = F.greatest(F.col("_in_slice"), F.col("_hour_carry"))
    else:
        hour_part_carry = (tk.select(*keys, F.col(visit_ts).alias("_v"),
                                     F.explode(_later_slices_in_hour(visit_ts, width)).alias("_slice"))
                           .groupBy(*keys, "_slice").agg(F.max("_v").alias("_part_carry")))
        joined = (convs.join(shuffled(hour_part_carry), [*keys, "_slice"], "left")
                  .withColumn("_hour", _trunc("hour", "_t"))
                  .join(shuffled(hour_carry), [*keys, "_hour"], "left"))
        last = F.greatest(F.col("_in_slice"), F.col("_part_carry"), F.col("_hour_carry"))
    return joined.filter(last.isNotNull()).select("_row.*", last.alias(out))


def last_touch(events: DataFrame, touches: DataFrame, *, ties: str = "all",
               keys: Sequence[str] = KEYS, conv_ts: str = "conv_ts", visit_ts: str = "visit_ts",
               slice_unit: str = "10 minutes", tie_order: Sequence[str] | None = None,
               within_days: int | None = None) -> DataFrame:
    """Events joined to their last touches.

    ``touches`` must carry ``keys``, ``visit_ts`` and touch columns whose names
    differ from the event columns. ``ties='all'`` gives one row per tied touch
    row, so n event copies and m tied touches give n*m rows; ``ties='one'``
    keeps the touch greatest by ``tie_order`` (binary text, null lowest).
    """
    keys = list(keys)
    credited = latest_touch_second(events, touches, keys=keys, conv_ts=conv_ts, visit_ts=visit_ts,
                                   slice_unit=slice_unit, out=visit_ts, within_days=within_days)
    tk = _not_null(touches, [*keys, visit_ts])
    rest = [c for c in tk.columns if c not in (*keys, visit_ts)]
    if ties == "one":
        order = list(tie_order or rest)
        order += [c for c in rest if c not in order]
        best = F.max(F.struct(*[F.col(c) for c in order])).alias("_best")
        tk = tk.groupBy(*keys, visit_ts).agg(best).select(*keys, visit_ts, "_best.*")
    elif ties != "all":
        raise ValueError(f"ties must be 'all' or 'one', not {ties!r}")
    return credited.join(shuffled(tk), [*keys, visit_ts], "inner")


def candidate_touches(events: DataFrame, touches: DataFrame, *, keys: Sequence[str] = KEYS,
                      conv_ts: str = "conv_ts", visit_ts: str = "visit_ts") -> DataFrame:
    """Every (event, touch) pair of a key where the touch is strictly earlier.

    This is the full pairing the as-of join avoids; it is kept for audits of
    attribution and fans out with the product of a key's rows.
    """
    keys = list(keys)
    ev = _not_null(events, [*keys, conv_ts])
    tk = _not_null(touches, [*keys, visit_ts])
    return ev.join(tk, keys, "inner").filter(F.col(visit_ts) < F.col(conv_ts))


def latest_touch_times(events: DataFrame, touches: DataFrame, *, keys: Sequence[str] = KEYS,
                       conv_ts: str = "conv_ts", visit_ts: str = "visit_ts") -> DataFrame:
    """One row per distinct (keys, conv_ts) with an earlier touch: the latest touch time."""
    keys = list(keys)
    distinct_convs = _not_null(events, [*keys, conv_ts]).select(*keys, conv_ts).distinct()
    return latest_touch_second(distinct_convs, touches, keys=keys, conv_ts=conv_ts,
                               visit_ts=visit_ts, out=visit_ts)


def within_lookback(df: DataFrame, days: int | str | Column = 1, conv_ts: str = "conv_ts",
                    visit_ts: str = "visit_ts") -> DataFrame:
    """Rows whose touch is at most ``days`` calendar days before the conversion.

    ``days`` is a number or a column name such as 'convday' (each rule's own
    lookback; null keeps nothing). Rows are dropped, never re-credited to an
    older touch: if the latest touch is too old, so are all earlier ones.
    """
    limit = F.col(days) if isinstance(days, str) else (days if isinstance(days, Column) else F.lit(days))
    return df.filter(calendar_days_between(conv_ts, visit_ts) <= limit)


def conversion_lag(df: DataFrame, conv_ts: str = "conv_ts", visit_ts: str = "visit_ts") -> DataFrame:
    """Adds lag_seconds (whole seconds) and lag_days (calendar days) from touch to conversion."""
    seconds = F.timestamp_diff("SECOND", F.col(visit_ts), F.col(conv_ts))
    return (df.withColumn("lag_seconds", seconds.cast("bigint"))
            .withColumn("lag_days", calendar_days_between(conv_ts, visit_ts).cast("int")))
