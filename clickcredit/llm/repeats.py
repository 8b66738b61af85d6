"""Removal of passages that repeat across documents, found by fixed-block anchors.

Every text is cut into blocks of half a window's words that do not overlap. A window of `window`
words always covers a whole block of its own text, so wherever it is repeated, a rolling block-sized
window of the copy equals that block. First all rolling windows are probed against the index of
blocks. Hits are then extended: only around them are full windows compared, and each one that also
starts earlier is removed. Runs of such windows are the maximal exact repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcredit.llm import chunks, words


def rolling_blocks(parts: words.Parts, block: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The rolling window at each word, whether it fits its text, and the fitting ones with blocks marked."""
    rolling, fits = words.windows(parts.hashes, block), parts.fits(block)
    return rolling, fits, chunks.flagged(rolling[fits], parts.place[: len(rolling)][fits] % block == 0)


def remove_repeats(docs: DataFrame, window: int = 20, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Take out each word that lies in a window of `window` words seen earlier.

    Earlier means in a document of smaller id, or further up in the same one; windows are judged on
    the input, not on what is left. Returns the columns of `docs`, with the kept words joined by one
    space as the text, then `n_words` and `n_removed`. A null text has no words and comes back empty.
    Null ids count as smallest. Rows that share an id are taken in the order of their texts. Input
    columns named like the two counts are replaced.
    """
    if window < 2:
        raise ValueError("a window needs two words at least")
    block = window // 2
    size = chunks.text_bytes(docs, text)
    n_buckets = chunks.bucket_count(size // 6)
    rows = chunks.chunked(docs, id_col, text, size).groupBy("chunk")

    def probe(key: tuple, table: pa.Table) -> pa.Table:
        flags = rolling_blocks(words.Parts(chunks.in_order(table)["body"]), block)[2]
        return chunks.ask_seen(key[0].as_py(), flags, n_buckets)

    def extend(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        table = chunks.in_order(table)
        parts = words.Parts(table["body"])
        rolling, fits, flags = rolling_blocks(parts, block)
        hits = np.concatenate([[0], np.cumsum(fits & chunks.seen(rolling, flags, answers, n_buckets))])
        full = parts.fits(window)
        near = np.flatnonzero(full & (hits[window - block + 1 :][: len(full)] > hits[: len(full)]))
        return chunks.ask_first(key[0].as_py(), words.windows(parts.hashes, window)[near], near, chunks.ids(table)[parts.owner], parts.place, n_buckets)

    def cut_out(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        table = chunks.in_order(table)
        parts = words.Parts(table["body"])
        step = np.zeros(len(parts.starts) + 1, dtype=np.int64)
        at = chunks.numbers(answers)
        step[at] += 1
        step[at + window] -= 1
        kept = np.cumsum(step[:-1]) == 0
        body = words.texts_of(parts.data, parts.starts[kept], parts.ends[kept], parts.owner[kept], parts.n, b" ")
        removed = np.bincount(parts.owner[~kept], minlength=parts.n)
        return pa.table({"row": table["row"], "body": body, "n_words": pa.array(parts.count, pa.int64()), "n_removed": pa.array(removed, pa.int64())})

    probed = rows.applyInArrow(probe, chunks.ASKED).groupBy("bucket")
    hits = probed.applyInArrow(lambda t: chunks.answer_seen(t, chunks.MARKED | chunks.SEVERAL), chunks.ANSWERED)
    near = rows.cogroup(hits.groupBy("chunk")).applyInArrow(extend, chunks.COMPARED).groupBy("bucket")
    later = near.applyInArrow(chunks.answer_first, chunks.LATER)
    out = rows.cogroup(later.groupBy("chunk")).applyInArrow(cut_out, chunks.with_row(docs, text, "body string, n_words long, n_removed long"))
    return chunks.restored(out, docs, text, F.col("body"), n_words="n_words", n_removed="n_removed")
