"""Merkle proofs against trees built in plain Python, over made-up rows."""

import hashlib
import random

from pyspark.sql import functions as F

from clickcredit.llm import manifest

COLUMNS = ["doc_id", "source", "text"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(level):
    """The top digest and each leaf's siblings, level by level."""
    beside, at = [""] * len(level), list(range(len(level)))
    while len(level) > 1:
        for k, i in enumerate(at):
            first = i // 16 * 16
            beside[k] += "".join(level[first:i] + level[i + 1 : first + 16])
            at[k] = i // 16
        level = [sha("".join(level[i : i + 16])) for i in range(0, len(level), 16)]
    return level[0], beside


def expected(rows):
    groups = {}
    for row in rows:
        leaf = sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [tree([leaf for _, _, leaf in sorted(groups[g])]) for g in names]
    root, above = tree([top for top, _ in trees])
    return sorted((leaf, top, root, own + further) for g, (top, beside), further in zip(names, trees, above) for (_, _, leaf), own in zip(sorted(groups[g]), beside))


def proofs(docs):
    out = manifest.prove_rows(docs, manifest.row_digest(docs, COLUMNS))
    return out.select("leaf", "subroot", "root", manifest.siblings(F.col("path")).alias("beside"), manifest.folded(F.col("leaf"), F.col("path")).alias("again")).collect()


def test_proofs_equal_trees_in_plain_python(frame):
    rng = random.Random(7)
    rows = [(i, rng.choice(["big"] * 40 + [f"s{k}" for k in range(30)] + [None, "", "é"]), rng.choice(["a", "", None, "Straße"])) for i in range(700)]
    rows += [rows[0], rows[0], (None, "big", "x"), (9999, "alone", None)]
    got = proofs(frame(rows, "doc_id long, source string, text string"))
    assert all(r["again"] == r["root"] for r in got)
    assert sorted(tuple(r)[:4] for r in got) == expected(rows)


def test_small_tables(frame):
    for rows in ([(1, None, "x")], [(1, "a", "x"), (2, "a", "y")], [(1, "a", "x"), (2, "b", "y")], [(i, "a", "x") for i in range(17)]):
        got = proofs(frame(rows, "doc_id long, source string, text string"))
        assert sorted(tuple(r)[:4] for r in got) == expected(rows)
    assert proofs(frame([], "doc_id long, source string, text string")) == []


def test_a_changed_row_does_not_fold_to_the_root(frame):
    docs = frame([(i, "a", "Text") for i in range(20)], "doc_id long, source string, text string")
    forged = manifest.row_digest(docs, COLUMNS, text=F.when(F.col("doc_id") == 3, F.lit("text")).otherwise(F.col("text")))
    out = manifest.prove_rows(docs, manifest.row_digest(docs, COLUMNS), shown=forged)
    assert [r[0] for r in out.where(manifest.folded(F.col("shown"), F.col("path")) != F.col("root")).select("doc_id").collect()] == [3]
