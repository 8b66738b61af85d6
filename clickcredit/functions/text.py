"""Text fields of the tab-separated feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tsv_field(c: str | Column) -> Column:
    """A value made safe for one TSV field: tab, CR and LF become spaces, null is empty."""
    s = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.regexp_replace(s.cast("string"), "[\t\r\n]", " "), F.lit(""))


def decimal_text(c: str | Column) -> Column:
    """A double as its shortest decimal text, never with an exponent (below 1e20)."""
    s = (F.col(c) if isinstance(c, str) else c).cast("string")
    plain = F.regexp_replace(s.try_cast("decimal(38,18)").cast("string"), r"(\.\d+?)0*$", "$1")
    return F.when(s.contains("E"), F.coalesce(plain, s)).otherwise(s)


def tsv_line(cols: list[str | Column]) -> Column:
    """Fields joined by single tabs; no header, quoting or escaping."""
    return F.concat_ws("\t", *[tsv_field(c) for c in cols])


def location_label(country: str | Column, province: str | Column, city: str | Column) -> Column:
    """'(country,province,city)', or null when any part is null."""
    return F.concat(F.lit("("), F.col(country) if isinstance(country, str) else country, F.lit(","),
                    F.col(province) if isinstance(province, str) else province, F.lit(","),
                    F.col(city) if isinstance(city, str) else city, F.lit(")"))
