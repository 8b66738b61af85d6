"""Quality rules, evaluated once and stored as failure bits beside their measurements.

Policies are masks over the bits. A new policy, or the question what a rule alone costs, needs only
the ledger and no text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcredit.llm.chunks import wrapped

SPACES = r"[\x20\x09-\x0D]+"
#: When each rule fails. A rule's bit is its place in this list; new rules go at the end.
RULES = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "symbols": "100 * n_symbols > 15 * n_words",
    "capitals": "100 * n_capitals > 40 * word_chars",
    "repeated_lines": "n_lines > 3 and 100 * n_dup_lines > 30 * n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
}
#: Versioned policies: the rules that reject a document.
POLICIES = {
    "base": ["few_words", "repeated_words"],
    "v1": list(RULES),
}


def mask(policy: str) -> int:
    return sum(1 << i for i, rule in enumerate(RULES) if rule in POLICIES[policy])


def placed(windows: str) -> Column:
    """Hash and place of each window in order of hash, or null if no hash comes twice."""
    pairs = F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), F.sort_array(pairs))


def in_repeats(ordered: str, size: int) -> Column:
    """How many words lie in windows of `size` words that come twice or more, from `placed` windows."""
    rest = F.size(ordered) - 1
    twice = F.zip_with(F.slice(ordered, 1, rest), F.slice(ordered, 2, rest), lambda x, y: F.when(x["h"] == y["h"], F.array(x["i"], y["i"])))
    at = F.sort_array(F.flatten(F.filter(twice, lambda x: x.isNotNull())))
    counted = F.struct(F.lit(0).alias("n"), F.lit(-size).alias("last"))
    covered = F.aggregate(at, counted, lambda a, i: F.struct((a["n"] + F.least(F.lit(size), i - a["last"])).alias("n"), i.alias("last")))["n"]
    return F.when(F.col(ordered).isNotNull(), covered).otherwise(0)


def quality_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """Measure every text once and note which rules it fails.

    Returns the columns of `docs`, the measurements (longs) and `failed`, whose bit i is set if rule i
    of `RULES` fails. A null or empty text has no words and fails `few_words`. Input columns named
    like the new ones are replaced.
    """
    body = F.coalesce("body", F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    read = docs.select(*wrapped(docs, text)).select(
        "row", "body", F.filter(F.split(body, SPACES), lambda w: w != "").alias("words"), lines.alias("lines"))
    hashed = read.select(
        "row", "body", F.transform("words", lambda w: F.xxhash64(w)).alias("h"), F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length(body) - F.length(F.regexp_replace(body, r"[#*$%&|<>]", ""))).cast("long").alias("n_symbols"),
        (F.length(body) - F.length(F.regexp_replace(body, r"\p{Lu}", ""))).cast("long").alias("n_capitals"),
        F.size("lines").cast("long").alias("n_lines"), (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"))
    at = lambda i, k: F.get("h", i + k)
    window = F.transform(F.sequence(F.lit(0), F.size("h") - 5), lambda i: F.xxhash64(*[at(i, k) for k in range(5)]))
    numbers = [c for c in hashed.columns if c not in ("row", "body", "h")]
    seen = hashed.select("row", "body", *numbers, F.when(F.size("h") >= 5, window).otherwise(F.array().cast("array<long>")).alias("windows"))
    ordered = seen.select("row", "body", *numbers, placed("windows").alias("ordered"))
    measured = ordered.select("row", "body", *numbers, in_repeats("ordered", 5).cast("long").alias("n_repeat_words"))
    failed = reduce(lambda a, b: a.bitwiseOR(b), [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, rule in enumerate(RULES.values())])
    new = [*numbers, "n_repeat_words", "failed"]
    kept = [F.col("body").alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns if c not in new]
    # A filter on the new columns is not pushed below a generator, where it would repeat their expressions.
    one = F.inline(F.array(F.struct(*new)))
    return measured.withColumn("failed", failed).select("row", "body", one).select(*kept, *new)


def passes(policy: str) -> Column:
    """Whether a document of the ledger passes all rules of a policy."""
    return F.col("failed").bitwiseAND(F.lit(mask(policy))) == 0


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy, the documents that fail it and those that only it rejects.

    One row per rule, also over an empty ledger. Documents are first counted by their failure bits.
    """
    counts = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(mask(policy))).alias("bits")).count()
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << list(RULES).index(r)).cast("long").alias("bit")) for r in POLICIES[policy]])).alias("r")
    none = ledger.sparkSession.range(1).select(F.lit(0).cast("long").alias("bits"), F.lit(0).cast("long").alias("count"))
    each = counts.union(none).select("bits", "count", rules)
    some = lambda hit: F.sum(F.when(hit, F.col("count")).otherwise(0))
    return each.groupBy(F.col("r.rule").alias("rule")).agg(some(F.col("bits").bitwiseAND(F.col("r.bit")) != 0).alias("n_failed"), some(F.col("bits") == F.col("r.bit")).alias("n_only"))
