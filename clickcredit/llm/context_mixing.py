"""A language model by online logistic mixing of hashed-context bit predictors.

Every text is read as running bytes, and every byte is predicted bit by bit. The last one, two, three
and four bytes, across word borders, and the word so far each give a prediction: how often either bit
followed that context in the training texts. Their logits are summed with weights that depend on how
often the two longest contexts were seen (the gate), and a table of outcomes refines the sum. Weights are
learned online over all training texts, each occurrence judged as if it had not been counted, and
averaged over the chunks.

Counts lie in buckets by context hash, whose number follows the corpus. A chunk of texts asks for those
of its own contexts. Places of a chunk with the same contexts and the same next byte are worked out once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcredit.llm import chunks, words
from clickcredit.llm.storage import stored

#: Contexts of one to four bytes, then the word so far.
BYTES = 4
ORDERS, GATES, STEPS = BYTES + 1, 16, 33
#: The symbol that ends a text; UTF-8 has no such byte.
END = 255
STEP_ITEMS, RATE = 8192, 0.2
#: Bits of a context hash and of the symbol after it.
CONTEXT_BITS, SYMBOL_BITS = 40, 8
KEY_BITS = CONTEXT_BITS + SYMBOL_BITS
SYMBOL = np.uint64(SYMBOL_BITS)


def numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different values by first appearance, and which of them each value is. Much faster than sorting."""
    found = pa.array(values).dictionary_encode()
    return found.dictionary.to_numpy(), found.indices.to_numpy()


def word_so_far(symbols: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """A hash of what each place's word has before it."""
    start = np.zeros(len(symbols), dtype=np.int64)
    after = np.concatenate([begins[:-1], np.flatnonzero(~words.WORD[symbols[:-1]]) + 1])
    start[after] = after
    np.maximum.accumulate(start, out=start)
    place = np.arange(len(symbols)) - start
    weight = np.cumprod(np.full(int(place.max(initial=0)) + 1, words.MULTIPLIER), dtype=np.uint64)
    total = np.zeros(len(symbols) + 1, dtype=np.uint64)
    np.cumsum((symbols + np.uint64(1)) * weight[place], out=total[1:])
    return total[:-1] - total[start]


class Running:
    """The different places of a chunk's texts: their contexts with the symbol that follows."""

    def __init__(self, table: pa.Table):
        data, begins = words.joined(table["body"], lower=True)
        self.n, size = len(begins) - 1, int(begins[-1])
        symbols = data[:size]
        symbols[begins[1:] - 1] = END
        past = np.ndarray((size,), dtype="<u8", buffer=np.concatenate([np.zeros(8, dtype=np.uint8), symbols]), strides=(1,)) >> np.uint64(64 - 8 * BYTES)
        for seen in range(BYTES):
            # What lies before the start of a text is no context.
            at = begins[:-1] + seen
            at = at[at < begins[1:]]
            past[at] &= ~np.uint64((1 << 8 * (BYTES - seen)) - 1)
        prefix = word_so_far(symbols, begins)
        #: Which item each byte is.
        self.item = numbered((words.mixed(prefix * words.MULTIPLIER + past) >> SYMBOL << SYMBOL) | symbols)[1]
        first = np.flatnonzero(np.diff(np.maximum.accumulate(self.item), prepend=-1))
        self.owner = np.repeat(np.arange(self.n), np.diff(begins))
        self.times = np.bincount(self.item, weights=table["train"].to_numpy()[self.owner], minlength=len(first))
        contexts = [past[first] >> np.uint64(8 * (BYTES - n)) for n in range(1, BYTES + 1)] + [prefix[first]]
        keys = np.concatenate([words.mixed(words.mixed(c + np.uint64(i + 1)) + np.uint64(i + 1)) >> np.uint64(64 - CONTEXT_BITS) << SYMBOL | symbols[first] for i, c in enumerate(contexts)])
        #: The different keys, in order, and where those of each item are.
        found, at = numbered(keys)
        order = np.argsort(found)
        rank = np.empty(len(order), dtype=np.int64)
        rank[order] = np.arange(len(order))
        self.keys, self.at = found[order], rank[at].reshape(ORDERS, -1)

    def key_times(self) -> np.ndarray:
        """How often the training texts of the chunk have each key."""
        return np.bincount(self.at.ravel(), weights=np.tile(self.times, ORDERS), minlength=len(self.keys)).astype(np.int64)


def coded(counts: np.ndarray) -> np.ndarray:
    """Counts in a byte each, within five percent."""
    return np.round(8 * np.log2(counts + 1.0)).astype(np.uint8)


COUNTS = (2 ** (np.arange(256) / 8) - 1).astype(np.float32)


def followers(keys: np.ndarray, n: np.ndarray) -> np.ndarray:
    """For each ordered key, how often its symbol followed, then how often another left its path at each bit."""
    out, inside = [n], n
    for bit in range(1, SYMBOL_BITS + 1):
        new = chunks.new_key(keys >> np.uint64(bit))
        wider = np.add.reduceat(n, np.flatnonzero(new))[np.cumsum(new) - 1] if len(n) else n
        out.append(wider - inside)
        inside = wider
    return np.stack(out)


def mixed_logits(counts: np.ndarray, at: np.ndarray, weights: np.ndarray, without: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each bit of the items: the logits of what follows, the gate and the mixed logit.

    `without` occurrences of each item are left out of the counts.
    """
    same = np.maximum(COUNTS[counts[0][at]] - without, 0)
    for other in counts[1:]:
        left = COUNTS[other[at]]
        seen = np.minimum(np.log2(same[-2:] + left[-2:] + 1).astype(np.int64), 6) // 2
        logits, gate = np.log((same + 0.2) / (left + 0.2)), seen[0] * 4 + seen[1]
        yield logits, gate, np.clip((weights[gate].T * logits).sum(axis=0), -12, 12)
        same = same + left


def cell(gate: np.ndarray, logit: np.ndarray) -> np.ndarray:
    """Place in the table of outcomes, by how sure the mix is of either bit."""
    return gate * STEPS + np.round(np.abs(logit) * (STEPS - 1) / 12).astype(np.int64)


def learn(running: Running, counts: np.ndarray) -> np.ndarray:
    """A chunk's weights times its steps, its steps, and how often the likelier bit came and did not."""
    weights, outcomes, n_steps = np.full((GATES, ORDERS), 0.3), np.zeros((2, GATES * STEPS)), 0
    trained = np.flatnonzero(running.times)
    parts = -(-len(trained) // STEP_ITEMS)
    for part in range(parts):
        # Common items come first in a chunk, so every step takes some from all over it.
        items = trained[part::parts]
        times, n_steps = running.times[items], n_steps + 1
        for logits, gate, logit in mixed_logits(counts, running.at[:, items], weights, 1):
            miss = times / (1 + np.exp(logit))
            total = np.bincount(gate, weights=times, minlength=GATES) + 1
            for order in range(ORDERS):
                weights[:, order] += RATE * np.bincount(gate, weights=miss * logits[order], minlength=GATES) / total
            where = cell(gate, logit)
            for came in (0, 1):
                outcomes[came] += np.bincount(where, weights=times * ((logit > 0) == came), minlength=GATES * STEPS)
    return np.concatenate([weights.ravel() * n_steps, [n_steps], outcomes.ravel()])


def scores(running: Running, counts: np.ndarray, weights: np.ndarray, outcomes: np.ndarray) -> np.ndarray:
    """Log10 probability of each text, with its end."""
    out = np.zeros(running.at.shape[1])
    for i in range(0, len(out), STEP_ITEMS):
        for _, gate, logit in mixed_logits(counts, running.at[:, i : i + STEP_ITEMS], weights, 0):
            sure = 1 / (1 + np.exp(-np.abs(logit)))
            missed, came = outcomes[:, cell(gate, logit)]
            sure = (sure + (came + 20 * sure) / (missed + came + 20)) / 2
            out[i : i + STEP_ITEMS] += np.log10(np.where(logit > 0, sure, np.where(logit < 0, 1 - sure, 0.5)))
    return np.bincount(running.owner, weights=out[running.item], minlength=running.n)


def score_texts(docs: DataFrame, train: Column, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text by a model of the texts for which `train` is true.

    A-Z are lower-cased. Tokens are words and one end for each text. Returns the columns of `docs`, then `n_tokens`,
    `n_known` (tokens that training texts have), `train_tokens`, `base_score` (log10 probability by the
    tokens' own counts, one added) and `score` (by the mixed model, over all bytes and the end). A null
    text counts as empty. Input columns of these names are replaced.
    """
    size = chunks.text_bytes(docs, text)
    n_buckets = chunks.bucket_count(size // 2)
    trained = F.coalesce(train, F.lit(True))
    n_ends = docs.where(trained).count()
    # Several numbers are held for every byte of a chunk, so chunks are half as large as elsewhere.
    rows = chunks.chunked(docs, id_col, text, 2 * size, train=trained).groupBy("chunk")

    def ask(key: tuple, table: pa.Table) -> pa.Table:
        """The chunk's keys and words with their counts; buckets of words follow those of contexts."""
        table = chunks.in_order(table)
        running, parts = Running(table), words.Parts(table["body"], lower=True)
        known, of = np.unique(parts.hashes, return_inverse=True)
        n = np.bincount(of, weights=table["train"].to_numpy()[parts.owner], minlength=len(known)).astype(np.int64)
        sent = [(b, running.keys[i:j], m[i:j]) for m in [running.key_times()] for b, i, j in chunks.slices(running.keys >> SYMBOL, n_buckets, CONTEXT_BITS)]
        sent += [(n_buckets + b, known[i:j], n[i:j]) for b, i, j in chunks.slices(known, n_buckets)]
        return pa.table({"bucket": pa.array([b for b, _, _ in sent], pa.int64()), "chunk": pa.array([key[0].as_py()] * len(sent), pa.int64()),
                         "keys": pa.array([chunks.packed_keys(k) for _, k, _ in sent], pa.binary()), "n": pa.array([chunks.packed(m) for _, _, m in sent], pa.binary())})

    def answer(key: tuple, table: pa.Table) -> pa.Table:
        """For each chunk, the counts over all chunks; the first row also has the bucket's sums of words."""
        asked = [chunks.unpacked_keys(x) for x in table["keys"].to_pylist()]
        known, of = np.unique(np.concatenate(asked), return_inverse=True)
        n = np.bincount(of, weights=np.concatenate([chunks.unpacked(x) for x in table["n"].to_pylist()]), minlength=len(known)).astype(np.int64)
        of = np.split(of, np.cumsum([len(k) for k in asked])[:-1])
        is_words = key[0].as_py() >= n_buckets
        counts = None if is_words else coded(followers(known, n))
        rest = [0] * (len(asked) - 1)
        return pa.table({"chunk": table["chunk"], "bucket": table["bucket"], "counts": pa.array([chunks.packed(n[i]) if is_words else counts[:, i].tobytes() for i in of], pa.binary()),
                         "n_words": pa.array([int(n.sum()) if is_words else 0, *rest], pa.int64()), "n_distinct": pa.array([int((n > 0).sum()) if is_words else 0, *rest], pa.int64())})

    def answered(answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Counts of the chunk's keys and of its words, in their order."""
        answers = answers.sort_by("bucket")
        both = [[x for b, x in zip(answers["bucket"].to_pylist(), answers["counts"].to_pylist()) if (b >= n_buckets) == is_words] for is_words in (False, True)]
        return (np.concatenate([np.frombuffer(x, dtype=np.uint8).reshape(SYMBOL_BITS + 1, -1) for x in both[0]], axis=1),
                np.concatenate([np.zeros(0, dtype=np.int64), *map(chunks.unpacked, both[1])]))

    def fit(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        learned = learn(Running(chunks.in_order(table)), answered(answers)[0])
        return pa.table({"place": pa.array(np.arange(len(learned))), "value": pa.array(learned)})

    asked = rows.applyInArrow(ask, "bucket long, chunk long, keys binary, n binary")
    answers = stored(asked.groupBy("bucket").applyInArrow(answer, "chunk long, bucket long, counts binary, n_words long, n_distinct long"), "counts")
    n_words, n_distinct = (x or 0 for x in answers.agg(F.sum("n_words"), F.sum("n_distinct")).first())
    n_train, n_distinct = n_words + n_ends, n_distinct + (n_ends > 0)
    by_chunk = answers.select("chunk", "bucket", "counts").groupBy("chunk")
    sums = np.zeros(GATES * ORDERS + 1 + 2 * GATES * STEPS)
    for r in rows.cogroup(by_chunk).applyInArrow(fit, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).collect():
        sums[r["place"]] = r["value"]
    weights, n_steps, outcomes = np.split(sums, [GATES * ORDERS, GATES * ORDERS + 1])
    weights = weights.reshape(GATES, ORDERS) / n_steps if n_steps[0] else np.full((GATES, ORDERS), 1 / ORDERS)
    outcomes = outcomes.reshape(2, -1)

    def total(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        table = chunks.in_order(table)
        counts, n = answered(answers)
        parts = words.Parts(table["body"], lower=True)
        n = n[np.unique(parts.hashes, return_inverse=True)[1]]
        per_text = lambda x, end: np.bincount(parts.owner, weights=x, minlength=parts.n) + end
        base = lambda n: np.log10(n + 1.0) - np.log10(n_train + n_distinct + 1.0)
        return pa.table({"row": table["row"], "body": table["body"], "n_tokens": pa.array(parts.count + 1, pa.int64()), "n_known": pa.array(per_text(n > 0, n_ends > 0).astype(np.int64)),
                         "base_score": pa.array(per_text(base(n), base(n_ends))), "score": pa.array(scores(Running(table), counts, weights, outcomes))})

    out = rows.cogroup(by_chunk).applyInArrow(total, chunks.with_row(docs, text, "body string, n_tokens long, n_known long, base_score double, score double"))
    out = out.withColumn("train_tokens", F.lit(n_train).cast("long"))
    return chunks.restored(out, docs, text, F.col("body"), **{c: c for c in ("n_tokens", "n_known", "train_tokens", "base_score", "score")})
