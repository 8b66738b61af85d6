"""Places of regular-expression matches in texts, with built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "array<struct<kind: string, first: int, last: int, found: string>>"


def spans(text: Column, pattern: str, kind: str, hint: str | None = None) -> Column:
    """Leftmost matches that do not overlap: kind, first and last + 1 code point, and the match.

    What stands between the matches gives their places. `hint` is a cheaper pattern without which no
    match can be. The matched text must never be empty.
    """
    pairs = F.arrays_zip(F.split(text, pattern).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), 0).alias("found"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("out"))

    def step(a: Column, x: Column) -> Column:
        first = a["at"] + F.length(x["gap"])
        last = first + F.length(x["found"])
        one = F.struct(F.lit(kind).alias("kind"), first.alias("first"), last.alias("last"), x["found"].alias("found"))
        return F.struct(last.alias("at"), F.concat(a["out"], F.array(one)).alias("out"))

    # The last gap has no match after it.
    every = F.aggregate(F.filter(pairs, lambda x: x["found"].isNotNull()), start, step)["out"]
    return F.when(text.rlike(hint or pattern), every).otherwise(F.array().cast(SPAN))
