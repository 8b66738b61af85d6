"""Removal of lines that repeat with at most one word changed, by a deletion-neighbourhood join.

A line's deletion neighbourhood is the line itself and the line with each one of its words left out.
Two lines are at most one word apart (one word replaced, added or dropped) exactly when they share a
variant that leaves out the same place of both, or that is the whole of one of them. Variants are
joined by hash, and the place each one leaves out is compared, which settles the distance. Only the
earliest line is kept. Short lines go only if an earlier line has the very same words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcredit.llm import chunks, words

INVERSE = np.uint64(pow(int(words.MULTIPLIER), -1, 1 << 64))
PLACE = np.uint64(0xA24BAED4963EE407)
VARIANTS = "bucket long, chunk long, keys binary, out binary, doc binary, place binary, at binary"


class Lines:
    """Lines of a chunk's texts and the hashes of their words."""

    def __init__(self, table: pa.Table, min_words: int):
        self.parts = parts = words.Parts(table["body"])
        self.ends = np.flatnonzero(parts.data[: -words.PAD] == 10)
        self.starts = np.concatenate([[0], self.ends + 1])[: len(self.ends)]
        self.first = np.searchsorted(parts.starts, np.append(self.starts, len(parts.data)))
        self.n_words = np.diff(self.first)
        begin = np.searchsorted(self.starts, parts.begins)
        self.per_text = np.diff(begin)
        self.owner = np.repeat(np.arange(parts.n), self.per_text)
        self.place = np.arange(len(self.ends)) - begin[self.owner]
        self.long = self.n_words >= min_words
        self.doc = chunks.ids(table)[self.owner]

    def sums(self) -> np.ndarray:
        """The running sum of word hashes, each weighted by its place in the line."""
        self.line = np.repeat(np.arange(len(self.ends)), self.n_words)
        self.at = np.arange(len(self.line)) - self.first[self.line]
        weight = np.cumprod(np.full(int(self.n_words.max(initial=0)) + 1, words.MULTIPLIER), dtype=np.uint64)
        total = np.zeros(len(self.at) + 1, dtype=np.uint64)
        np.cumsum(self.parts.hashes * weight[self.at], out=total[1:])
        return total

    def whole(self, total: np.ndarray) -> np.ndarray:
        """Hash of each line."""
        return words.mixed((total[self.first[1:]] - total[self.first[:-1]]) ^ self.n_words.astype(np.uint64))

    def shortened(self, total: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Hash of a line without the given word, equal to the hash of a line that is so."""
        line = self.line[word]
        left = total[word] - total[self.first[line]]
        right = (total[self.first[line + 1]] - total[word + 1]) * INVERSE
        return words.mixed((left + right) ^ (self.n_words[line] - 1).astype(np.uint64))


def later_variants(table: pa.Table) -> pa.Table:
    """For each chunk, the numbers of its lines that another line within one word precedes."""
    keys = [chunks.unpacked_keys(x) for x in table["keys"].to_pylist()]
    out, doc, place, at = (np.concatenate([chunks.unpacked(x) for x in table[c].to_pylist()]) for c in ("out", "doc", "place", "at"))
    every, n = np.concatenate(keys), len(doc)
    by_age = np.lexsort((place, doc))
    age = np.empty(n, dtype=np.int64)
    age[by_age] = np.cumsum(np.concatenate([[0], (np.diff(doc[by_age]) != 0) | (np.diff(place[by_age]) != 0)])[:n])
    order = np.lexsort((age, out, every))
    key_of = np.cumsum(chunks.new_key(every[order])) - 1
    same = np.concatenate([[False], (np.diff(key_of) == 0) & (np.diff(out[order]) == 0)])[:n]
    oldest = np.full((2, key_of[-1] + 1 if n else 0), n)
    cut = (out[order] > 0).astype(np.int64)
    np.minimum.at(oldest, (cut, key_of), age[order])
    later = np.zeros(n, dtype=bool)
    # The oldest line that lacks the same word comes first; a whole line is compared with shortened ones.
    later[order] = same | (oldest[1 - cut, key_of] < age[order])
    cuts = np.cumsum([0, *map(len, keys)])
    return pa.table({"chunk": table["chunk"], "again": pa.array([chunks.packed_order(np.unique(at[i:j][later[i:j]])) for i, j in zip(cuts, cuts[1:])], pa.binary())})


def remove_repeated_lines(docs: DataFrame, min_words: int = 6, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Take out each line that an earlier line equals but for one word at most.

    Lines are compared by their words; what parts the words does not matter. Earlier means in a
    document of smaller id, or further up in the same one, removed or not. Lines of fewer than
    `min_words` words go only as exact copies, as one word is much of them; lines without words stay. Returns the columns of `docs` with the
    lines left, unchanged and in order, as the text, then `n_lines` and `n_removed`. A null text has
    no lines and stays null; an empty one has one empty line. Null ids count as smallest. Rows that
    share an id are taken in the order of their texts. Input columns named like the two counts are
    replaced.
    """
    if min_words < 2:
        raise ValueError("lines of one word are all one word apart")
    size = chunks.text_bytes(docs, text)
    n_buckets = chunks.bucket_count(size // 6)
    rows = chunks.chunked(docs, id_col, text, size).groupBy("chunk")

    def whole_lines(key: tuple, table: pa.Table) -> pa.Table:
        lines = Lines(chunks.in_order(table), min_words)
        at = np.flatnonzero(lines.n_words)
        return chunks.ask_first(key[0].as_py(), lines.whole(lines.sums())[at], at, lines.doc, lines.place, n_buckets)

    def variants(table: pa.Table, answers: pa.Table) -> tuple:
        """Of lines with no earlier copy: the lines, their hashes, the words to leave out, the hashes without."""
        lines = Lines(chunks.in_order(table), min_words)
        fresh = lines.long.copy()
        fresh[chunks.numbers(answers.filter(pa.compute.is_valid(answers["again"])))] = False
        total = lines.sums()
        at = np.flatnonzero(fresh)
        word = np.flatnonzero(fresh[lines.line])
        return lines, at, lines.whole(total)[at], word, lines.shortened(total, word)

    def probe(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        _, _, whole, _, short = variants(table, answers)
        return chunks.ask_seen(key[0].as_py(), chunks.flagged(np.concatenate([whole, short])), n_buckets)

    def compare(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        lines, at, whole, word, short = variants(table, answers)
        keys, at = np.concatenate([whole, short]), np.concatenate([at, lines.line[word]])
        out = np.concatenate([np.zeros(len(whole), dtype=np.int64), lines.at[word] + 1])
        near = np.flatnonzero(chunks.seen(keys, chunks.flagged(keys), answers.filter(pa.compute.is_valid(answers["hits"])), n_buckets))
        near = near[np.argsort(keys[near], kind="stable")]
        keys, at, out = keys[near], at[near], out[near]
        parts = chunks.slices(keys, n_buckets)
        pack = lambda values: pa.array([chunks.packed(values[i:j]) for _, i, j in parts], pa.binary())
        return pa.table({"bucket": pa.array([b for b, _, _ in parts], pa.int64()), "chunk": pa.array([key[0].as_py()] * len(parts), pa.int64()),
                         "keys": pa.array([chunks.packed_keys(keys[i:j]) for _, i, j in parts], pa.binary()),
                         "out": pack(out), "doc": pack(lines.doc[at]), "place": pack(lines.place[at]), "at": pack(at)})

    def cut_out(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        table = chunks.in_order(table)
        lines = Lines(table, min_words)
        kept = np.ones(len(lines.ends), dtype=bool)
        kept[chunks.numbers(answers)] = False
        body = words.texts_of(lines.parts.data, lines.starts[kept], lines.ends[kept], lines.owner[kept], lines.parts.n, b"\n")
        null = table["body"].is_null().combine_chunks()
        removed = np.bincount(lines.owner[~kept], minlength=lines.parts.n)
        count = pa.compute.if_else(null, 0, pa.array(lines.per_text, pa.int64()))
        return pa.table({"row": table["row"], "body": pa.compute.if_else(null, pa.scalar(None, pa.string()), body),
                         "n_lines": count, "n_removed": pa.array(removed, pa.int64())})

    copies = rows.applyInArrow(whole_lines, chunks.COMPARED).groupBy("bucket").applyInArrow(chunks.answer_first, chunks.LATER)
    copies = copies.withColumns({"bucket": F.lit(None).cast("long"), "hits": F.lit(None).cast("binary")})
    probed = rows.cogroup(copies.groupBy("chunk")).applyInArrow(probe, chunks.ASKED).groupBy("bucket")
    shared = probed.applyInArrow(lambda t: chunks.answer_seen(t, chunks.SEVERAL), chunks.ANSWERED)
    known = copies.unionByName(shared.withColumn("again", F.lit(None).cast("binary")))
    near = rows.cogroup(known.groupBy("chunk")).applyInArrow(compare, VARIANTS)
    later = near.groupBy("bucket").applyInArrow(later_variants, chunks.LATER)
    gone = copies.select("chunk", "again").union(later)
    out = rows.cogroup(gone.groupBy("chunk")).applyInArrow(cut_out, chunks.with_row(docs, text, "body string, n_lines long, n_removed long"))
    return chunks.restored(out, docs, text, F.col("body"), n_lines="n_lines", n_removed="n_removed")
