"""Numbers spelled in log text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits, optional fraction and exponent,
# or the words NaN and Infinity.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
SPECIAL_TEXT = r"^(NaN|[+-]?Infinity)\z"


def parse_decimal(c: str | Column) -> Column:
    """The double a text spells, or null: '1,299.00', '12.5.1', '¥128' and '' are null."""
    s = F.col(c) if isinstance(c, str) else c
    ok = s.rlike(DECIMAL_TEXT) | s.rlike(SPECIAL_TEXT)
    return F.when(ok, s.try_cast("double"))
