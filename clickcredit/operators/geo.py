"""IP geolocation and place names.

IP ranges never overlap, so each range is cut into the /16 blocks it spans and
an address is looked up with an equi-join on its block plus a range check.
That keeps the lookup a hash join (never a nested loop) and the block index is
bounded: at most 65,536 blocks plus one extra row per range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ip import ip_block, ip_value
from ..functions.text import location_label
from .broadcast import checked_broadcast

GEO_IDS = ("country_id", "province_id", "city_id")


def range_index(ip_ranges: DataFrame) -> DataFrame:
    """One row per (range, /16 block it touches)."""
    blocks = F.sequence(ip_block("ip_start"), ip_block("ip_end"))
    return (ip_ranges.filter(F.col("ip_start").isNotNull() & F.col("ip_end").isNotNull()
                             & (F.col("ip_start") <= F.col("ip_end")))
            .select(F.explode(blocks).alias("_block"), "ip_start", "ip_end", *GEO_IDS, "operator"))


def locate_ips(df: DataFrame, ip_ranges: DataFrame, ip_col: str = "ip") -> DataFrame:
    """Adds ip_value and the containing range's ids and operator; all null when none.

    A left join: rows with an invalid address or one in no range are kept.
    """
    idx = checked_broadcast(range_index(ip_ranges).withColumnRenamed("operator", "_operator"))
    with_value = df.withColumn("ip_value", ip_value(F.col(ip_col)))
    cond = ((ip_block(with_value["ip_value"]) == idx["_block"])
            & with_value["ip_value"].between(idx["ip_start"], idx["ip_end"]))
    joined = with_value.join(idx, cond, "left")
    return joined.drop("_block", "ip_start", "ip_end").withColumnRenamed("_operator", "operator")


def name_locations(df: DataFrame, geo: DataFrame) -> DataFrame:
    """Adds country, province, city and the '(country,province,city)' label.

    A left join on all three ids; unknown places keep their row with null
    names, and a place listed twice gives two rows.
    """
    g = checked_broadcast(geo.select(F.col("country_id").alias("_g1"), F.col("province_id").alias("_g2"),
                                     F.col("city_id").alias("_g3"), "country", "province", "city"))
    cond = ((df["country_id"] == g["_g1"]) & (df["province_id"] == g["_g2"]) & (df["city_id"] == g["_g3"]))
    return (df.join(g, cond, "left").drop("_g1", "_g2", "_g3")
            .withColumn("location", location_label("country", "province", "city")))


def ip_locations(df: DataFrame, ip_ranges: DataFrame, geo: DataFrame, ip_col: str = "ip") -> DataFrame:
    """Both lookups: ids from the range, then names and label."""
    return name_locations(locate_ips(df, ip_ranges, ip_col), geo)
