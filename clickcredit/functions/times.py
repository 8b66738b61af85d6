"""Log times: 14 digits ``yyyyMMddHHmmss``, zone-less, parsed to TIMESTAMP_NTZ."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Output layout of every formatted time in the feeds.
FEED_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_log_time(c: str | Column) -> Column:
    """The time named by exactly 14 ASCII digits forming a real date-time, else null.

    No trimming, no other layouts and no epoch numbers: a short, dashed or
    padded value is null, as is an impossible date such as February 30th or
    hour 24. Digits are cut by position, so no zone or clock is involved.
    """
    s = _col(c)
    def part(start: int, n: int) -> Column:
        return s.substr(start, n).try_cast("int")

    ts = F.try_make_timestamp_ntz(part(1, 4), part(5, 2), part(7, 2),
                                  part(9, 2), part(11, 2), part(13, 2))
    return F.when(s.rlike(r"^[0-9]{14}\z"), ts)


def format_time(c: str | Column, fmt: str = FEED_TIME_FORMAT) -> Column:
    """Render a parsed time as text; null stays null.

    The feed layout is that of a cast to text, which no session zone can shift.
    """
    return _col(c).cast("timestamp_ntz").cast("string") if fmt == FEED_TIME_FORMAT else F.date_format(_col(c), fmt)


def slice_start(c: str | Column, minutes: int = 60) -> Column:
    """Start of the part of an hour that holds a time; ``minutes`` divides 60.

    It is put together from the time's own fields. ``date_trunc`` would read a
    zone-less time in the session's zone and move it where clocks change.
    """
    t = _col(c)
    begin = F.lit(0) if minutes == 60 else F.floor(F.minute(t) / minutes).cast("int") * minutes
    return F.try_make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), begin, F.lit(0))


def calendar_days_between(later: str | Column, earlier: str | Column) -> Column:
    """Calendar-date difference (not 24-hour spans) between two times."""
    return F.datediff(F.to_date(_col(later)), F.to_date(_col(earlier)))


def folder_hour(dt: str | Column = "dt", hr: str | Column = "hr") -> Column:
    """The delivery folder (dt yyyyMMdd, hr 0-23) as the hour it names."""
    day = F.try_to_date(_col(dt), "yyyyMMdd")
    return F.try_make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day),
                                    _col(hr), F.lit(0), F.lit(0))
