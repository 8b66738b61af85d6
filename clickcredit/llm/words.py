"""Words, lines and windows of many texts at once, as numpy arrays over their UTF-8 bytes.

Every separator is an ASCII byte, and UTF-8 never uses those inside a longer character, so texts
are cut and hashed without decoding them.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PAD = 8
LONG_WORD = 256
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
MIXER = np.uint64(0xD6E8FEB86659FD93)
MASKS = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [(1 << 64) - 1], dtype=np.uint64)


def byte_table(separators: bytes) -> np.ndarray:
    """Which byte values belong to a piece when `separators` part the pieces."""
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


#: Words are parted by space, tab, line feed, vertical tab, form feed and carriage return.
WORD = byte_table(b" \t\n\x0b\x0c\r")
LINE = byte_table(b"\n")
#: Word characters of the looser reading: digits, ASCII letters and everything beyond ASCII.
ALNUM = np.array([48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122 or b >= 128 for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    h = (h ^ (h >> np.uint64(32))) * MIXER
    h = (h ^ (h >> np.uint64(29))) * MIXER
    return h ^ (h >> np.uint64(32))


def joined(texts: pa.Array | pa.ChunkedArray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one byte array, a line feed after each, and where each text begins.

    A null text counts as empty. Spare zero bytes follow, so that eight bytes can be read anywhere.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], texts.type)
    raw = texts.fill_null("").cast(pa.large_binary())
    lengths = pc.binary_length(raw).to_numpy(zero_copy_only=False).astype(np.int64)
    ended = pc.binary_join_element_wise(raw, pa.scalar(b"\n", pa.large_binary()), pa.scalar(b"", pa.large_binary()))
    begins = np.zeros(len(lengths) + 1, dtype=np.int64)
    np.cumsum(lengths + 1, out=begins[1:])
    data = np.zeros(begins[-1] + PAD, dtype=np.uint8)
    if len(lengths):
        at = np.frombuffer(ended.buffers()[1], dtype=np.int64)[ended.offset]
        data[: begins[-1]] = np.frombuffer(ended.buffers()[2], dtype=np.uint8)[at : at + begins[-1]]
    return (LOWER[data] if lower else data), begins


def pieces(data: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the longest runs of bytes that `kind` marks."""
    inside = kind[data]
    inside[-PAD:] = False
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if len(inside) and inside[0]:
        edges = np.concatenate([[0], edges])
    return edges[0::2], edges[1::2]


def hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each piece, read eight bytes at a time."""
    lengths = ends - starts
    out = mixed(lengths.astype(np.uint64) + MULTIPLIER)
    eight = np.ndarray((len(data) - PAD + 1,), dtype="<u8", buffer=data, strides=(1,))
    live, at, left = slice(None), starts, lengths
    while len(at):
        out[live] = mixed(out[live] * MULTIPLIER + (eight[at] & MASKS[np.minimum(left, 8)]))
        more = (left > 8) & (left <= LONG_WORD)
        live = np.flatnonzero(more) if isinstance(live, slice) else live[more]
        at, left = at[more] + 8, left[more] - 8
    for i in np.flatnonzero(lengths > LONG_WORD):
        digest = hashlib.blake2b(data[starts[i] : ends[i]].tobytes(), digest_size=8).digest()
        out[i] = np.frombuffer(digest, dtype="<u8")[0]
    return out


class Parts:
    """The words (or lines) of a column of texts: their bytes, places and hashes."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray, kind: np.ndarray = WORD, lower: bool = False):
        self.n = len(texts)
        self.data, self.begins = joined(texts, lower)
        self.starts, self.ends = pieces(self.data, kind)
        self.first = np.searchsorted(self.starts, self.begins)
        self.count = np.diff(self.first)
        #: Which text each piece is from, and its place in that text.
        self.owner = np.repeat(np.arange(self.n), self.count)
        self.place = np.arange(len(self.starts)) - self.first[self.owner]
        self.hashes = hashes(self.data, self.starts, self.ends)

    def fits(self, size: int) -> np.ndarray:
        """For each start that `windows` gives, whether the window stays in one text."""
        return self.owner[: max(len(self.owner) - size + 1, 0)] == self.owner[size - 1 :]


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of `size` consecutive words, by the index of its first word."""
    n = max(len(words) - size + 1, 0)
    total = np.zeros(n, dtype=np.uint64)
    for i in range(size):
        total = total * MULTIPLIER + words[i : i + n]
    return mixed(total)


def texts_of(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, owner: np.ndarray, n: int, glue: bytes,
             kind: pa.DataType = pa.string()) -> pa.Array:
    """One text for each of `n` owners: its pieces in order, with `glue` (one byte) between them.

    `data[ends]` must be a separator byte, as it is for every piece of `joined` texts.
    """
    data = data.copy()
    data[ends] = glue[0]
    last = np.ones(len(owner), dtype=bool)
    last[:-1] = owner[1:] != owner[:-1]
    step = np.zeros(len(data) + 1, dtype=np.int8)
    step[starts] += 1
    step[ends + 1] -= 1
    keep = np.cumsum(step[:-1], dtype=np.int8).astype(bool)
    keep[ends[last]] = False
    size = np.bincount(owner, weights=ends - starts + ~last, minlength=n).astype(np.int64)
    offsets = np.zeros(n + 1, dtype=np.int64)
    np.cumsum(size, out=offsets[1:])
    body = data[keep]
    return pa.Array.from_buffers(pa.large_binary(), n, [None, pa.py_buffer(offsets), pa.py_buffer(body)]).cast(kind)
