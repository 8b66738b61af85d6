"""Fixed positional schemas of the logs and lookups.

Logs are headerless tab-separated text; a column is known only by its
position, so the schema is applied on read and nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of each log in file order; every one is text as delivered.
LOG_COLUMNS: dict[str, list[str]] = {
    "pageviews": ["conv_date", "ip", "ua", "url", "uid", "sid", "RequestFileName", "adid"],
    "site_clicks": ["conv_date", "ip", "url", "uid", "sid", "adid", "eventid"],
    "order_events": ["conv_date", "ip", "url", "uid", "sid", "adid", "order_number",
                     "product_number", "product_name", "price"],
    "touches": ["visit_date", "ip", "ua", "ref", "uid", "adid", "iid", "lp", "location", "keyword"],
}

# The time column of each log and the name of its parsed form.
TIME_COLUMNS: dict[str, tuple[str, str]] = {
    "pageviews": ("conv_date", "conv_ts"),
    "site_clicks": ("conv_date", "conv_ts"),
    "order_events": ("conv_date", "conv_ts"),
    "touches": ("visit_date", "visit_ts"),
}

# Delivery folder columns: dt is yyyyMMdd text, hr the hour 0-23.
FOLDER_COLUMNS = [T.StructField("dt", T.StringType()), T.StructField("hr", T.IntegerType())]

RULE_SCHEMA = T.StructType([
    T.StructField("conversion_id", T.StringType()),
    T.StructField("advertiser_id", T.StringType()),
    T.StructField("conversion_name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("calcindex", T.StringType()),
    T.StructField("convday", T.IntegerType()),
    T.StructField("revenue", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("lastmodifiledtime", T.StringType()),
    T.StructField("addtime", T.StringType()),
    T.StructField("level", T.IntegerType()),
    T.StructField("original_url", T.StringType()),
    T.StructField("match_type", T.IntegerType()),
])
RULE_COLUMNS = [f.name for f in RULE_SCHEMA.fields]

GEO_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in
                           ["country", "province", "city", "country_id", "province_id", "city_id"]])

IP_RANGE_SCHEMA = T.StructType([
    T.StructField("ip_start", T.LongType()),
    T.StructField("ip_end", T.LongType()),
    T.StructField("country_id", T.StringType()),
    T.StructField("province_id", T.StringType()),
    T.StructField("city_id", T.StringType()),
    T.StructField("operator", T.StringType()),
])

DUMP_SCHEMA = T.StructType([
    T.StructField("snapshot", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("packed", T.StringType()),
    T.StructField("convday", T.IntegerType()),
])


def raw_log_schema(kind: str, with_folder: bool = True) -> T.StructType:
    """All-text schema of a log in file order, plus the folder columns."""
    fields = [T.StructField(c, T.StringType()) for c in LOG_COLUMNS[kind]]
    return T.StructType(fields + (FOLDER_COLUMNS if with_folder else []))


def typed_log_schema(kind: str) -> T.StructType:
    """Schema of a typed log: parsed time first, price as a double."""
    raw_time, parsed = TIME_COLUMNS[kind]
    fields = []
    for c in LOG_COLUMNS[kind]:
        if c == raw_time:
            fields.append(T.StructField(parsed, T.TimestampNTZType()))
        elif c == "price":
            fields.append(T.StructField(c, T.DoubleType()))
        else:
            fields.append(T.StructField(c, T.StringType()))
    return T.StructType(fields + FOLDER_COLUMNS)
