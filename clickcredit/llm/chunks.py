"""Look up what other documents hold, without sending every word or window as a row.

Documents are grouped into chunks of a few megabytes. A chunk sends its distinct 64-bit keys, in
order, to the buckets that own their ranges; a bucket sees all chunks' keys of its range and answers
each chunk. A key that a third of all rows hold therefore reaches its bucket once per chunk. Chunks
and buckets keep their size as the input grows; only their number does.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHUNK_BYTES = 8 << 20
BUCKET_KEYS = 1 << 21


def text_bytes(docs: DataFrame, text: str = "text") -> int:
    """UTF-8 bytes of all texts."""
    return docs.agg(F.sum(F.octet_length(text))).first()[0] or 0


def bucket_count(n_keys: int) -> int:
    """How many buckets share about `n_keys` keys."""
    return max(1, -(-n_keys // BUCKET_KEYS))


def chunked(docs: DataFrame, id_col: str, text: str, size: int, **more: Column) -> DataFrame:
    """Columns `chunk`, `doc`, `body` and `row`, which holds every input column but the text, then `more`."""
    chunk = F.pmod(F.xxhash64(id_col, F.octet_length(text), F.substring(text, 1, 200)), F.lit(max(1, -(-size // CHUNK_BYTES))))
    return docs.select(chunk.alias("chunk"), F.col(id_col).cast("long").alias("doc"), *wrapped(docs, text), *[x.alias(name) for name, x in more.items()])


def wrapped(docs: DataFrame, text: str) -> list[Column]:
    """The text as `body` and all other columns as `row`, so that no name of theirs can clash."""
    return [F.col(text).alias("body"), F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text]).alias("row")]


def in_order(chunk: pa.Table) -> pa.Table:
    """The chunk's documents by id, then text, so that every pass over it sees the same order."""
    return chunk.sort_by([("doc", "ascending"), ("body", "ascending")])


def restored(df: DataFrame, docs: DataFrame, text: str, body: Column, **more: str) -> DataFrame:
    """The columns of `docs` in their order with a new text, then `more`; those replace columns of their names."""
    kept = [body.alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns if c not in more]
    return df.select(*kept, *[F.col(c).alias(name) for name, c in more.items()])


def packed(values: np.ndarray) -> bytes:
    """Bytes of 64-bit integers, first all lowest bytes, then the next: high zero bytes compress away."""
    return np.ascontiguousarray(values.astype("<i8", copy=False).view(np.uint8).reshape(-1, 8).T).tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, dtype=np.uint8).reshape(8, -1).T).view("<i8").ravel()


def packed_keys(keys: np.ndarray) -> bytes:
    """Sorted unsigned keys as differences, which are smaller."""
    return packed(np.diff(keys, prepend=np.uint64(0)).view(np.int64))


def unpacked_keys(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked(data).view(np.uint64), dtype=np.uint64)


def slices(keys: np.ndarray, n_buckets: int, bits: int = 64) -> list[tuple[int, int, int]]:
    """Bucket, first and last + 1 index of the sorted keys in each bucket's range that has any."""
    edges = np.array([(b << bits) // n_buckets for b in range(1, n_buckets)], dtype=np.uint64)
    cuts = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
    return [(b, i, j) for b, (i, j) in enumerate(zip(cuts, cuts[1:])) if j > i]


def small_batches(batches: Iterator[pa.RecordBatch], column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold about `limit` bytes of text each, or one longer text."""
    for batch in batches:
        sizes = pa.compute.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes) // limit
        cuts = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), len(part)]
        for i, j in zip(cuts, cuts[1:]):
            if j > i:
                yield batch.slice(i, j - i)


def with_row(docs: DataFrame, text: str, fields: str) -> T.StructType:
    """A schema of `row`, as `chunked` makes it, and further fields."""
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text]).alias("row")).schema[0]
    return T.StructType([row, *T.StructType.fromDDL(fields)])


# First question: which keys do enough documents hold to be worth a closer look? Only 48 bits of a
# key are sent, so a few keys may be taken for others; the second question tells them apart.

PROBE_BITS = 48
SHIFT = np.uint64(64 - PROBE_BITS)
#: Flags in a key's low bits. An operator gives the first its own meaning.
MARKED, SEVERAL = np.uint64(1), np.uint64(2)
ASKED = "bucket long, chunk long, keys binary, flags binary"
ANSWERED = "chunk long, bucket long, hits binary"


def flagged(keys: np.ndarray, marks: np.ndarray | bool = False) -> np.ndarray:
    """Keys in order, with marks in the low bits."""
    out = (keys >> SHIFT << SHIFT) | np.asarray(marks).astype(np.uint64)
    out.sort()
    return out


def merged(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of ordered keys with flags, and the flags that hold for each."""
    keys = flags >> SHIFT
    first = np.flatnonzero(new_key(keys))
    if not len(first):
        return keys, keys
    either = np.bitwise_or.reduceat(flags & (MARKED | SEVERAL), first)
    return keys[first], either | np.where(np.diff(first, append=len(keys)) > 1, SEVERAL, np.uint64(0))


def new_key(keys: np.ndarray) -> np.ndarray:
    """Where an ordered key differs from the one before it."""
    return np.diff(keys, prepend=~keys[:1]) != 0


def member(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which keys are among the ordered known ones."""
    return known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys if len(known) else np.zeros(len(keys), dtype=bool)


def ask_seen(chunk: int, flags: np.ndarray, n_buckets: int) -> pa.Table:
    keys, flags = merged(flags)
    parts = slices(keys, n_buckets, PROBE_BITS)
    return pa.table({"bucket": pa.array([b for b, _, _ in parts], pa.int64()), "chunk": pa.array([chunk] * len(parts), pa.int64()),
                     "keys": pa.array([packed_keys(keys[i:j]) for _, i, j in parts], pa.binary()),
                     "flags": pa.array([flags[i:j].astype(np.uint8).tobytes() for _, i, j in parts], pa.binary())})


def answer_seen(table: pa.Table, wanted: np.uint64) -> pa.Table:
    """For each chunk, a bit for each key it sent: do all flags in `wanted` hold over all chunks?"""
    keys = [unpacked_keys(x) for x in table["keys"].to_pylist()]
    flags = np.concatenate([(k << SHIFT) | np.frombuffer(x, dtype=np.uint8) for k, x in zip(keys, table["flags"].to_pylist())])
    flags.sort()
    known, flags = merged(flags)
    known = known[flags & wanted == wanted]
    return pa.table({"chunk": table["chunk"], "bucket": table["bucket"],
                     "hits": pa.array([np.packbits(member(k, known)).tobytes() for k in keys], pa.binary())})


def seen(keys: np.ndarray, flags: np.ndarray, answers: pa.Table, n_buckets: int) -> np.ndarray:
    """Which of the keys the answers confirm; `flags` as they were sent."""
    sent, bits = merged(flags)[0], dict(zip(answers["bucket"].to_pylist(), answers["hits"].to_pylist()))
    known = [sent[i:j][np.unpackbits(np.frombuffer(bits[b], dtype=np.uint8), count=j - i).astype(bool)] for b, i, j in slices(sent, n_buckets, PROBE_BITS)]
    return member(keys >> SHIFT, np.concatenate([*known, sent[:0]]))


# Second question: which of the chunk's items does an equal one precede? Items are numbered within
# the chunk in order of document and place.

COMPARED = "bucket long, chunk long, keys binary, doc binary, place binary, at binary, again binary"
LATER = "chunk long, again binary"


def packed_order(at: np.ndarray) -> bytes:
    return packed(np.diff(np.sort(at), prepend=0))


def ask_first(chunk: int, keys: np.ndarray, at: np.ndarray, doc: np.ndarray, place: np.ndarray, n_buckets: int) -> pa.Table:
    """Send the first item of each key. `at` rises; `doc` and `place` are by item number."""
    order = np.argsort(keys, kind="stable")
    keys, at = keys[order], at[order]
    first = new_key(keys)
    again, keys, at = at[~first], keys[first], at[first]
    parts = slices(keys, n_buckets)
    pack = lambda values: pa.array([*(packed(values[i:j]) for _, i, j in parts), b""], pa.binary())
    # The last row needs no comparison: these items follow an equal one in their own chunk.
    return pa.table({"bucket": pa.array([*(b for b, _, _ in parts), chunk % n_buckets], pa.int64()),
                     "chunk": pa.array([chunk] * (len(parts) + 1), pa.int64()),
                     "keys": pa.array([*(packed_keys(keys[i:j]) for _, i, j in parts), b""], pa.binary()),
                     "doc": pack(doc[at]), "place": pack(place[at]), "at": pack(at),
                     "again": pa.array([b""] * len(parts) + [packed_order(again)], pa.binary())})


def answer_first(table: pa.Table) -> pa.Table:
    """For each chunk, the numbers of its items that an equal one precedes."""
    keys = [unpacked_keys(x) for x in table["keys"].to_pylist()]
    doc, place, at = (np.concatenate([unpacked(x) for x in table[c].to_pylist()]) for c in ("doc", "place", "at"))
    every = np.concatenate(keys)
    order = np.lexsort((place, doc, every))
    later = np.ones(len(every), dtype=bool)
    later[order[new_key(every[order])]] = False
    cuts = np.cumsum([0, *map(len, keys)])
    again = [x or packed_order(at[i:j][later[i:j]]) for i, j, x in zip(cuts, cuts[1:], table["again"].to_pylist())]
    return pa.table({"chunk": table["chunk"], "again": pa.array(again, pa.binary())})


def numbers(answers: pa.Table) -> np.ndarray:
    """Item numbers in the answers to a chunk."""
    return np.concatenate([np.zeros(0, dtype=np.int64), *(np.cumsum(unpacked(x)) for x in answers["again"].to_pylist())])


def ids(table: pa.Table) -> np.ndarray:
    """Document ids of a chunk, a null one as the smallest."""
    return table["doc"].fill_null(np.iinfo(np.int64).min).to_numpy()
