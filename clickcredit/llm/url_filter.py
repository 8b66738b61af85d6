"""Allow and block lists for URLs, looked up through a blocked Bloom filter.

An entry names a host and the start of a path, and covers the host's subdomains. So a URL is on the
list if one of its forms (the host or a parent of it, then a start of the path) is. Nearly all forms are
ruled out by the filter; the rest are joined with the list itself, which removes false hits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcredit.operators.broadcast import checked_broadcast

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Bits that an entry sets in its 64-bit block, and entries for which a block is made.
BITS, PER_BLOCK = 4, 5


def host_of(url: str) -> Column:
    """What follows the first `://`, up to a slash, question mark or hash; A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: str) -> Column:
    """What follows the host, up to a question mark or hash; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def hashed(key: Column, n_blocks: int) -> list[Column]:
    """The block of a key and the bits it sets there."""
    h = F.xxhash64(key, F.lit(1))
    bits = [F.expr(f"shiftleft(1L, cast(shiftrightunsigned(xxhash64(key, 1), {6 * i}) & 63 as int))") for i in range(BITS)]
    return [F.pmod(F.shiftrightunsigned(h, 6 * BITS), F.lit(n_blocks)).alias("block"), reduce(lambda a, b: a.bitwiseOR(b), bits).alias("mask")]


def filter_urls(pages: DataFrame, listed: DataFrame, url: str = "url") -> DataFrame:
    """Judge every URL by the longest entry of `listed` (`host`, `path`, `verdict`) that fits it.

    Returns the columns of `pages`, then `host`, `path`, `rule` (host and path of the entry) and
    `verdict`; without a fitting entry the rule is null and the verdict `allow`. Of entries equally
    long, the longer host wins, then the first verdict in order of text. A null URL, or one without
    `://`, has an empty host and path and fits nothing. Input columns of these names are replaced.
    """
    entries = listed.where("host is not null and path is not null and verdict is not null and host != ''").select("host", "path", "verdict", F.concat("host", "path").alias("key"))
    lengths = [r[0] for r in entries.select(F.length("path")).distinct().collect()]
    n_blocks = max(1, entries.count() // PER_BLOCK)
    bloom = entries.select("key").distinct().select(*hashed(F.col("key"), n_blocks)).groupBy("block").agg(F.bit_or("mask").alias("bits"))

    urls = pages.select(F.col(url).alias("url")).where("url is not null").distinct().select("url", host_of("url").alias("host"), path_of("url").alias("path"))
    labels = F.split("host", r"\.")
    parents = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    starts = F.filter(F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths]).cast("array<string>"), lambda p: p.isNotNull())
    forms = urls.where("host != ''").select("url", F.explode(parents).alias("h"), starts.alias("starts")).select("url", "h", F.explode("starts").alias("p"))
    forms = forms.select("url", "h", "p", F.concat("h", "p").alias("key"))
    possible = forms.select("*", *hashed(F.col("key"), n_blocks)).join(checked_broadcast(bloom), "block").where(F.col("bits").bitwiseAND(F.col("mask")) == F.col("mask"))
    exact = possible.join(entries, (possible.key == entries.key) & (F.col("h") == F.col("host")) & (F.col("p") == F.col("path")))
    best = exact.groupBy("url").agg(F.min(F.struct(-F.length(F.concat("h", "p")), -F.length("h"), "verdict", F.concat("h", "p").alias("rule"))).alias("best"))
    found = best.select(F.col("url").alias("found"), F.col("best.rule").alias("rule"), F.col("best.verdict").alias("verdict"))

    new = {"host": host_of("u"), "path": path_of("u"), "rule": F.col("rule"), "verdict": F.coalesce("verdict", F.lit("allow"))}
    rows = pages.select(F.struct("*").alias("row"), F.col(url).alias("u")).join(found, F.col("u") == F.col("found"), "left")
    return rows.select(*[F.col(f"row.`{c}`") for c in pages.columns if c not in new], *[v.alias(k) for k, v in new.items()])
