"""Secrets in texts: by their known forms, and by a battery of randomness tests.

Every long token is tested for the alphabet it seems to be written in. Language repeats some letters,
keeps letters and digits apart and lets neighbours depend on each other; keys do none of this. Three
scores, each about standard normal for language, measure by how much a token departs from it: evenness
of its characters (chi-squared), changes between kinds of characters (runs), and the lack of repeated
neighbours (serial correlation). Tokens are accepted by the Benjamini-Hochberg rule within their class
of length, since the short ones are many and look random by chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcredit.llm.chunks import wrapped
from clickcredit.llm.spans import spans

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
KINDS = ["assign", "access", "hex", "random"]
#: Share of characters in language that equal another one picked at random.
LANGUAGE = 0.066
#: Evidence is counted in steps of 1 / STEPS powers of ten, up to a p-value of 1e-30.
STEPS, MOST = 4, 120


def evidence(token: Column) -> Column:
    """Minus log10 of the chance, in steps, that language gives a token as random as this one."""
    n = F.length(token).cast("double")
    chars = F.split(token, "")
    same = F.aggregate(F.array_distinct(chars), F.lit(0.0), lambda a, c: a + F.pow(n - F.length(F.replace(token, c, F.lit(""))), F.lit(2.0)))
    size = (F.when(token.rlike(r"^[0-9]+$"), 10).when(token.rlike(r"^[0-9a-f]+$|^[0-9A-F]+$"), 16).when(token.rlike(r"^[a-z]+$|^[A-Z]+$"), 26)
            .when(token.rlike(r"^[A-Z2-7=]+$"), 32).when(token.rlike(r"^[0-9a-z]+$|^[0-9A-Z]+$"), 36).otherwise(64))
    pairs = n * (n - 1) / 2
    equal = (same - n) / 2
    expected = pairs * F.greatest(F.lit(LANGUAGE), 1.25 / size)
    even = (expected - equal) / F.sqrt(expected)
    runs = n - F.length(F.regexp_replace(token, r"(?<=[a-z])(?=[^a-z])[^a-z]|(?<=[A-Z])(?=[^A-Z])[^A-Z]|(?<=[0-9])(?=[^0-9])[^0-9]", "")) - 0.08 * n
    changes = runs / F.sqrt(0.08 * n)
    twice = n - F.length(F.regexp_replace(token, r"(?<=([aeiouy]))[bcdfghj-np-tvwxz]|(?<=([bcdfghj-np-tvwxz]))[aeiouy]", ""))
    serial = (0.55 * n - twice) / F.sqrt(0.25 * n)
    z = (even + changes + serial) / F.sqrt(F.lit(3.0))
    # Upper tail of the normal distribution, for large z.
    tail = (z * z / 2 + F.log(z + F.lit(2.5))) / F.log(F.lit(10.0))
    return F.when(z > 0, F.least(F.lit(MOST), F.floor(STEPS * tail))).otherwise(0).cast("int")


def length_class(token: Column) -> Column:
    return F.least(F.floor(F.log2(F.length(token) / 20.0) * 2), F.lit(12)).cast("int")


def thresholds(tokens: DataFrame, rate: float) -> dict[int, int]:
    """The least evidence, by class of length, that keeps false discoveries under `rate`."""
    counts = tokens.groupBy("size", "score").count().collect()
    out = {}
    for size in {r["size"] for r in counts}:
        rows = sorted(((r["score"], r["count"]) for r in counts if r["size"] == size), reverse=True)
        total, above = sum(n for _, n in rows), 0
        for score, n in rows:
            above += n
            if total * 10 ** (-score / STEPS) <= rate * above:
                out[size] = score
    return out


def find_secrets(docs: DataFrame, rate: float = 0.001, text: str = "text") -> DataFrame:
    """Add `secrets`, all spans found in each text: kind, first and last + 1 code point, and the match.

    Kinds are `assign` (a value of 12 characters or more given to a password, secret, token or API
    key), `access` (access key ids), `hex` (16 hex digits or more) and `random` (tokens of 20
    characters or more that pass the tests at a false-discovery rate of `rate`). Spans are ordered by
    start, then as the kinds stand here. A null text counts as empty. An input column `secrets` is
    replaced.
    """
    body = F.coalesce("body", F.lit(""))
    found = docs.select(*wrapped(docs, text)).select(
        "row", "body", F.filter(spans(body, ASSIGN, "assign", "(?i)pass|secret|token|api"), lambda s: F.length(F.regexp_extract(s["found"], ASSIGN, 2)) >= 12).alias("assign"),
        spans(body, ACCESS, "access", "AKIA").alias("access"), spans(body, HEX, "hex").alias("hex"), spans(body, TOKEN, "random").alias("tokens"))
    scored = found.withColumn("scores", F.transform("tokens", lambda t: F.struct(length_class(t["found"]).alias("size"), evidence(t["found"]).alias("score"))))
    least = thresholds(scored.select(F.explode("scores").alias("s")).select("s.size", "s.score"), rate)
    limit = F.create_map(*[F.lit(x) for pair in (least or {-1: MOST + 1}).items() for x in pair])
    passed = F.filter(F.arrays_zip("tokens", "scores"), lambda x: x["scores"]["score"] >= F.coalesce(F.try_element_at(limit, x["scores"]["size"]), F.lit(MOST + 1)))
    every = F.concat("assign", "access", "hex", F.transform(passed, lambda x: x["tokens"]))
    rank = lambda s: F.array_position(F.array(*map(F.lit, KINDS)), s["kind"])
    ordered = F.transform(F.sort_array(F.transform(every, lambda s: F.struct(s["first"].alias("first"), rank(s).alias("rank"), s.alias("span")))), lambda x: x["span"])
    kept = [F.col("body").alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns if c != "secrets"]
    return scored.select(*kept, ordered.alias("secrets"))


def listed(found: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["first"], s["last"])), ",")
