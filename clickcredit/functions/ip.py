"""Dotted IPv4 text to its unsigned 32-bit value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

IPV4_TEXT = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\z"


def ip_value(c: str | Column) -> Column:
    """a*2^24 + b*2^16 + c*2^8 + d for exactly four octets 0-255, else null.

    Lists, IPv6, padded text, three octets and octets over 255 are all null.
    """
    s = F.col(c) if isinstance(c, str) else c
    octets = [F.regexp_extract(s, IPV4_TEXT, i).cast("bigint") for i in range(1, 5)]
    valid = s.rlike(IPV4_TEXT)
    for o in octets:
        valid = valid & (o <= 255)
    value = (octets[0] * 16777216 + octets[1] * 65536 + octets[2] * 256 + octets[3])
    return F.when(valid, value)


def ip_block(value: str | Column) -> Column:
    """The /16 block of an IP value: the equi-join key of the range lookup."""
    v = F.col(value) if isinstance(value, str) else value
    return F.shiftright(v, 16)
