"""Named jobs over a folder of stored tables, each applying one operator to a whole table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.llm import context_mixing, decontaminate, licenses, mixing, near_dup, quality, repeats, secrets, surrogates
from clickcredit.llm import line_dedup as line_repeats
from clickcredit.llm import url_filter as url_lists

#: Hosts with all their subdomains, the start of the path, and what to do with such pages.
SITES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("net", "/fr/", "block")]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's secrets: counts and a digest of those of known form, and all spans."""
    found = secrets.find_secrets(table(spark, folder, "documents").select("doc_id", "text"), rate=0.001)
    of = lambda kind: F.filter("secrets", lambda s: s["kind"] == kind)
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select("doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex")],
                        F.sha2(secrets.listed(known), 256).alias("base_sha256"), secrets.listed(F.col("secrets")).alias("spans"))


def pii_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced; in use, the key comes from a vault."""
    return surrogates.replace_personal_data(table(spark, folder, "documents").select("doc_id", "text"), key="documents")


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words inside 10-word windows of the benchmark, and which items they are from."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = decontaminate.find_benchmark(docs, table(spark, folder, "benchmark"), window=10)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def source_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's slot in a mix that weighs sources by the square root of their bytes."""
    docs = table(spark, folder, "documents").select("doc_id", "source", F.octet_length("text").alias("n_bytes"))
    return mixing.mix_sources(docs, power=0.5)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of copies and near copies: five-word shingles, similarity of 0.8 or more."""
    return near_dup.near_duplicates(table(spark, folder, "documents"), threshold=0.8, size=5)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measurements, failure bits and verdict under the current policy."""
    ledger = quality.quality_ledger(table(spark, folder, "documents").select("doc_id", "text"))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~quality.passes("base")).alias("base_failed"), quality.passes("v1").alias("kept"), "failed")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability by a model that has not seen one document in seven."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scored = context_mixing.score_texts(docs, train=~held_out)
    # The end of a text is predicted like a byte.
    bits = -F.col("score") * math.log2(10) / (F.coalesce(F.octet_length("text"), F.lit(0)) + 1)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", bits.alias("bits_per_byte"))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that an earlier line equals but for one word at most."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return line_repeats.remove_repeated_lines(docs, min_words=6)


def url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's URL, judged by the list of allowed and blocked sites."""
    listed = spark.createDataFrame(SITES, "host string, path string, verdict string")
    return url_lists.filter_urls(table(spark, folder, "pages").select("page_id", "url"), listed)


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the 20-word passages that appear earlier, as word counts and a digest of what is left."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return repeats.remove_repeats(docs, window=20).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's licenses: where names stand, the labels of names and notices, and how sure the best is."""
    found = licenses.find_licenses(table(spark, folder, "documents").select("doc_id", "text"))
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    mention = F.when(F.size("mentions") > 0, licenses.MENTION).otherwise(0.0)
    return found.select("doc_id", "n_words", F.size("mentions").cast("long").alias("n_base"), F.array_min("mentions.word").alias("first_word"), F.array_max("mentions.word").alias("last_word"),
                        listed(F.col("mentions.label")).alias("base_labels"), listed(F.concat("mentions.label", "notices.label")).alias("labels"),
                        F.greatest(mention, F.coalesce(F.array_max("notices.similarity"), F.lit(0.0))).alias("score"), "notices")
