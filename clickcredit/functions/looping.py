"""A second matcher for patterns that repeat a group.

Java's matcher calls itself for every repetition of a group such as ``(.|/)*``,
and runs out of stack on long URLs. Such pairs of pattern and URL are matched
by the ``regex`` library, which keeps its own stack.
"""

from __future__ import annotations

import sys

import pandas as pd
import regex
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A group that repeats.
REPEATED_GROUP = r"\)[*+{]"
# Java's stack holds far longer URLs than this.
SAFE_CHARACTERS = 256
SECONDS = 60
# Line ends that a dot does not match in Java, taken for the one it does not match here.
LINE_ENDS = str.maketrans("\r\u0085\u2028\u2029", "\n" * 4)

# Executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _compiled(known: dict, pattern: str) -> regex.Pattern:
    if pattern not in known:
        try:
            # As in Java, classes such as \d are ASCII.
            known[pattern] = regex.compile(pattern, regex.ASCII)
        except regex.error as error:
            raise ValueError(f"the pattern {pattern!r} cannot be evaluated on long URLs: {error}") from error
    return known[pattern]


def _matched(urls: pd.Series, patterns: pd.Series) -> pd.Series:
    """For each URL and its patterns, whether each matches all of it; null for a null pattern."""
    known: dict = {}

    def matches(pattern: str, url: str) -> bool:
        try:
            return _compiled(known, pattern).fullmatch(url.translate(LINE_ENDS), timeout=SECONDS) is not None
        except TimeoutError as error:
            raise ValueError(f"the pattern {pattern!r} cannot be evaluated on {url!r} within {SECONDS} s") from error

    return pd.Series([[None if p is None else matches(p, url) for p in row] for url, row in zip(urls, patterns)], dtype=object)


matched_looping = F.pandas_udf(_matched, T.ArrayType(T.BooleanType()))
