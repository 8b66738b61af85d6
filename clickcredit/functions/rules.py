"""Expressions over conversion-rule columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The rule kinds a calcindex names; click rules are 'CL' or 'CL:<event id>'.
SIMPLE_KINDS = ("PV", "UV", "CV", "UI")
CLICK_PREFIX = "CL"


def rule_kind(calcindex: str | Column = "calcindex") -> Column:
    """'click' for calcindex starting with CL, otherwise calcindex itself."""
    c = F.col(calcindex) if isinstance(calcindex, str) else calcindex
    return F.when(c.startswith(CLICK_PREFIX), F.lit("click")).otherwise(c)


def rule_event_id(calcindex: str | Column = "calcindex",
                  advertiser_id: str | Column = "advertiser_id") -> Column:
    """The event id a click rule must match: the last len(advertiser_id)+2 characters.

    A calcindex shorter than that is taken whole, so bare 'CL' is the literal
    id 'CL'. Null when the advertiser id is null.
    """
    c = F.col(calcindex) if isinstance(calcindex, str) else calcindex
    a = F.col(advertiser_id) if isinstance(advertiser_id, str) else advertiser_id
    return F.right(c, F.length(a) + 2)


def pattern_bytes(url: str | Column = "url") -> Column:
    """UTF-8 length of a pattern, the second priority key."""
    return F.octet_length(F.col(url) if isinstance(url, str) else url)


def needed_text(pattern: str | Column = "url") -> Column:
    """The longest text that every match of a pattern holds; empty when it isn't plain to see.

    Looking for it is much cheaper than compiling the pattern, which Java does
    for each URL. Patterns with groups, classes, counts or escapes need nothing.
    """
    p = F.col(pattern) if isinstance(pattern, str) else pattern
    # Dots stand for anything, and what a quantifier follows may be missing.
    pieces = F.split(p, r"(?s).[*?+]+|\.")
    longest = F.array_max(F.transform(pieces, lambda x: F.struct(F.length(x).alias("n"), x.alias("text"))))["text"]
    return F.when(p.rlike(r"[|()\[\]{}\\^$]"), F.lit("")).otherwise(longest)


def java_full_match(pattern: Column, text: Column) -> Column:
    """True when the Java regex matches the whole text, false when not, null when invalid.

    ``java.util.regex.Pattern.matches`` is whole-text matching with Java
    semantics, and the ``try_`` form turns a pattern that does not compile into
    null instead of failing the task.
    """
    return F.call_function("try_reflect", F.lit("java.util.regex.Pattern"), F.lit("matches"),
                           pattern, text) == F.lit("true")


def is_valid_pattern(pattern: str | Column = "url") -> Column:
    """True when a pattern compiles as written (before any anchoring)."""
    p = F.col(pattern) if isinstance(pattern, str) else pattern
    return F.call_function("try_reflect", F.lit("java.util.regex.Pattern"), F.lit("matches"),
                           p, F.lit("")).isNotNull()
