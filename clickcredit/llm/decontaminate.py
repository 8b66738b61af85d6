"""Removal of benchmark passages from training text.

The benchmark's normalised word windows are broadcast as a hash set, in blocks of bounded size, and
every document's windows are looked up in it. A hit counts only if the words themselves are equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcredit.llm import chunks, words

#: Benchmark text that one broadcast set covers; a larger benchmark takes more passes.
BLOCK_BYTES = 32 << 20
FILTER_BITS = np.uint64((1 << 22) - 1)


class Windows:
    """All windows of some benchmark items: hash, words and item, in order of hash, by window length."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.ids = [i for i, _ in items]
        parts = words.Parts(pa.array([t for _, t in items], pa.string()), words.ALNUM, lower=True)
        self.by_length = {}
        lengths = np.minimum(parts.count, window)
        for size in np.unique(lengths[lengths > 0]).tolist():
            at = np.flatnonzero(parts.fits(size) & (lengths[parts.owner] == size)[: len(parts.owner) - size + 1])
            hashed = words.windows(parts.hashes, size)[at]
            order = np.argsort(hashed, kind="stable")
            near = np.zeros(int(FILTER_BITS) + 1, dtype=bool)
            near[hashed & FILTER_BITS] = True
            self.by_length[size] = hashed[order], near, [passage(parts, i, size) for i in at[order]], parts.owner[at[order]]

    def found_in(self, parts: words.Parts) -> Iterator[tuple[int, int, str]]:
        """First word, length and item of every window that occurs."""
        for size, (hashed, near, texts, owner) in self.by_length.items():
            rolling = words.windows(parts.hashes, size)
            at = np.flatnonzero(near[rolling & FILTER_BITS] & parts.fits(size))
            low, high = np.searchsorted(hashed, rolling[at]), np.searchsorted(hashed, rolling[at], side="right")
            for i, first, last in zip(at[high > low].tolist(), low[high > low].tolist(), high[high > low].tolist()):
                own = passage(parts, i, size)
                yield from ((i, size, self.ids[owner[k]]) for k in range(first, last) if texts[k] == own)


def passage(parts: words.Parts, at: int, size: int) -> bytes:
    """The words of a window, one space between them."""
    return b" ".join(parts.data[i:j].tobytes() for i, j in zip(parts.starts[at : at + size], parts.ends[at : at + size]))


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text",
                   item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Find the benchmark's windows of `window` words in every document.

    Words are runs of digits, letters and characters beyond ASCII, with A-Z lower-cased. An item of
    fewer words than `window` is one window; one without words is none. Returns the columns of `docs`
    and `n_words`, `n_hit` (words inside any occurrence), `hit_words` (first and last + 1 word of each
    run of them, counted from 0) and `items` (ids of the items found, as text in order; a null id is
    empty text). A null text has no words. Input columns named like these are replaced.
    """
    items = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("id"), F.coalesce(item_text, F.lit("")).alias("text")).distinct()
    n_blocks = max(1, -(-chunks.text_bytes(items) // BLOCK_BYTES))
    found = "n_words long, n_hit long, hit_words array<struct<first: long, last: long>>, items array<string>"
    schema = chunks.with_row(docs, text, f"body string, {found}")
    out = docs.select(*chunks.wrapped(docs, text), F.lit(None).cast("array<struct<first: long, last: long>>").alias("hit_words"), F.lit(None).cast("array<string>").alias("items"))
    for block in range(n_blocks):
        part = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(n_blocks)) == block)
        known = docs.sparkSession.sparkContext.broadcast(Windows([tuple(r) for r in part.collect()], window))
        out = out.mapInArrow(lambda batches, known=known: (scanned(b, known.value) for b in chunks.small_batches(batches, "body")), schema)
    return chunks.restored(out, docs, text, F.col("body"), **{c: c for c in ("n_words", "n_hit", "hit_words", "items")})


def scanned(batch: pa.RecordBatch, known: Windows) -> pa.RecordBatch:
    """The batch with what this block of the benchmark adds to the hits found before."""
    parts = words.Parts(batch.column("body"), words.ALNUM, lower=True)
    items: list[set] = [set(x or ()) for x in batch.column("items").to_pylist()]
    step = np.zeros(len(parts.starts) + 1, dtype=np.int64)
    for i, before in enumerate(batch.column("hit_words").to_pylist()):
        for run in before or ():
            step[parts.first[i] + run["first"]] += 1
            step[parts.first[i] + run["last"]] -= 1
    for at, size, item in known.found_in(parts):
        step[at] += 1
        step[at + size] -= 1
        items[parts.owner[at]].add(item)
    hit = np.flatnonzero(np.cumsum(step[:-1]) > 0)
    owner = parts.owner[hit]
    new = np.ones(len(hit), dtype=bool)
    new[1:] = (np.diff(hit) != 1) | (np.diff(owner) != 0)
    first, runs = np.flatnonzero(new), owner[new]
    last = np.append(first[1:], len(hit))[: len(first)] - 1
    spans = pa.StructArray.from_arrays([pa.array(parts.place[hit[first]], pa.int64()), pa.array(parts.place[hit[last]] + 1, pa.int64())], ["first", "last"])
    offsets = np.searchsorted(runs, np.arange(parts.n + 1)).astype(np.int32)
    columns = {"row": batch.column("row"), "body": batch.column("body"), "n_words": pa.array(parts.count, pa.int64()),
               "n_hit": pa.array(np.bincount(owner, minlength=parts.n), pa.int64()),
               "hit_words": pa.ListArray.from_arrays(pa.array(offsets), spans), "items": pa.array([sorted(x) for x in items], pa.list_(pa.string()))}
    return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents, with their columns, in which no window of the benchmark occurs."""
    return find_benchmark(docs, benchmark, window).where("n_hit = 0").select(*[f"`{c}`" for c in docs.columns])
