"""Near-duplicate documents by weighted Jaccard similarity of their word shingles.

Signatures are made by BagMinHash. Every shingle has Poisson processes over the discretised weights
(0, 1], (1, 2], (2, 4], (4, 8], ...; a point at weight u counts for a document that holds the shingle
at least u times, and goes to a random place of the signature, which keeps the earliest point. Two
documents agree at a place with a probability equal to their weighted Jaccard similarity. Only points
that can still lower a signature are drawn. Signatures are cut in bands. Of the documents that share a
band, each is compared with the most popular one, which is the middle of a family of copies, and not
with all others; the comparison is exact, on the shingle counts. Texts that share bands but stay in different
groups are then compared with their neighbours, in a few turns. Last come all pairs that share a band and are still in
different groups, but for those that upper bounds on their common shingles rule out. So no link between texts that share
a band is missed; two texts just at a threshold of 0.8 share none in about 6 of 100,000 cases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcredit.llm import chunks, words
from clickcredit.llm.components import groups
from clickcredit.llm.storage import stored
from clickcredit.operators.broadcast import checked_broadcast

BANDS, ROWS = 32, 6
PLACES = BANDS * ROWS
DRAWS = 1 << 15
#: Turns with neighbours, before all pairs that are left.
TURNS = 3
#: Parts that a text's shingles are counted by, and texts of a band that are compared in one go.
PLACED, BLOCK = 128, 4096
LEVEL, TURN, PAIR = (np.uint64(x) for x in (0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5))
NO_ID = (1 << 63) - 1


def shingles(parts: words.Parts, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, hash and count of each different shingle. A shorter text that has words is one shingle."""
    owner, hashed = [parts.owner[: max(len(parts.owner) - size + 1, 0)][parts.fits(size)]], [words.windows(parts.hashes, size)[parts.fits(size)]]
    for n in range(1, size):
        short = np.flatnonzero(parts.count == n)
        owner.append(short)
        hashed.append(words.windows(parts.hashes, n)[parts.first[short]])
    owner, hashed = np.concatenate(owner), np.concatenate(hashed)
    order = np.lexsort((hashed, owner))
    owner, hashed = owner[order], hashed[order]
    first = np.flatnonzero(np.concatenate([[True], (np.diff(owner) != 0) | (np.diff(hashed) != 0)])[: len(owner)])
    return owner[first], hashed[first], np.diff(first, append=len(owner))


def signatures(owner: np.ndarray, items: np.ndarray, weight: np.ndarray, n: int) -> np.ndarray:
    """The BagMinHash signature of each of `n` documents; infinite for one without items."""
    signature = np.full((n, PLACES), np.inf)
    top = np.ceil(np.log2(weight)).astype(np.int64)
    entry = np.repeat(np.arange(len(items)), top + 1)
    level = np.arange(len(entry)) - np.repeat(np.cumsum(top + 1) - top - 1, top + 1)
    low = np.where(level > 0, 1 << np.maximum(level - 1, 0), 0)
    rate = np.maximum(low, 1)
    seed = words.mixed(items[entry] + LEVEL * (level + 1).astype(np.uint64))
    doc, weight, time, turn = owner[entry], weight[entry], np.zeros(len(entry)), 0
    while len(doc):
        # With few entries left, several points of each are drawn at once.
        turns = np.arange(turn + 1, turn + 1 + min(64, max(1, DRAWS // len(doc))), dtype=np.uint64)
        turn += len(turns)
        draw = words.mixed(seed[:, None] + TURN * turns)
        times = time[:, None] + np.cumsum(-np.log(((draw >> np.uint64(11)) + np.uint64(1)) * 2.0**-53), axis=1) / rate[:, None]
        more = words.mixed(draw)
        at = low[:, None] + 1 + ((more >> np.uint64(40)) % rate[:, None].astype(np.uint64)).astype(np.int64)
        counts = at <= weight[:, None]
        place = doc[:, None] * PLACES + (more % np.uint64(PLACES)).astype(np.int64)
        np.minimum.at(signature.reshape(-1), place[counts], times[counts])
        time, left = times[:, -1], np.unique(doc)
        live = time < signature[left].max(axis=1)[np.searchsorted(left, doc)]
        doc, weight, time, rate, low, seed = (x[live] for x in (doc, weight, time, rate, low, seed))
    return signature


def bands(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Id, a digest of the words and the band keys of each document; no keys without words."""
    for batch in chunks.small_batches(batches, "body", chunks.CHUNK_BYTES // 4):
        parts = words.Parts(batch.column("body"))
        bits = signatures(*shingles(parts, size), parts.n).view(np.uint64).reshape(parts.n, BANDS, ROWS)
        keys = np.zeros((parts.n, BANDS), dtype=np.uint64) + np.arange(1, BANDS + 1, dtype=np.uint64)
        for row in range(ROWS):
            keys = words.mixed(keys * words.MULTIPLIER + bits[:, :, row])
        some = parts.count > 0
        offsets = np.concatenate([[0], np.cumsum(some * BANDS)]).astype(np.int32)
        weighted = np.zeros((2, len(parts.hashes) + 1), dtype=np.uint64)
        for half, step in enumerate((words.MULTIPLIER, PAIR)):
            np.cumsum(words.mixed(parts.hashes + step * parts.place.astype(np.uint64)), out=weighted[half, 1:])
        digest = (weighted[:, parts.first[1:]] - weighted[:, parts.first[:-1]]).view(np.int64)
        yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(digest[0]), pa.array(digest[1]), pa.array(parts.count, pa.int64()),
                                          pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys[some].ravel().view(np.int64)))],
                                         names=["doc", "d1", "d2", "n_words", "keys"])


def similar(batches: Iterator[pa.RecordBatch], size: int, threshold: float) -> Iterator[pa.RecordBatch]:
    """Pairs whose texts have a weighted Jaccard similarity of `threshold` or more."""
    for batch in chunks.small_batches(batches, "body", chunks.CHUNK_BYTES // 4):
        sides = [shingles(words.Parts(batch.column(c)), size) for c in ("body", "other")]
        owner, items, count = (np.concatenate(x) for x in zip(*sides))
        order = np.lexsort((items, owner))
        same = np.flatnonzero((np.diff(owner[order]) == 0) & (np.diff(items[order]) == 0))
        shared = np.bincount(owner[order[same]], weights=np.minimum(count[order[same]], count[order[same + 1]]), minlength=len(batch))
        every = np.bincount(owner, weights=count, minlength=len(batch)) - shared
        yield batch.filter(pa.array(shared >= threshold * every - 1e-9)).select(["a", "b"])


def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From ordered rows, each two that follow each other, share a band key and are in different groups."""
    last = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if last is None else [last, batch])
        key, doc, group = (table[c].to_numpy() for c in ("key", "doc", "group"))
        pair = np.flatnonzero((key[1:] == key[:-1]) & (group[1:] != group[:-1]))
        yield pa.RecordBatch.from_arrays([pa.array(doc[pair]), pa.array(doc[pair + 1])], names=["a", "b"])
        last = batch.slice(len(batch) - 1) if len(batch) else last


def held(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """A row for each shingle of each text, with the number of them; a repeated one has a hash of its own each time."""
    for batch in chunks.small_batches(batches, "body", chunks.CHUNK_BYTES // 4):
        owner, items, count = shingles(words.Parts(batch.column("body")), size)
        every = np.repeat(np.arange(len(items)), count)
        time = np.arange(len(every)) - np.repeat(np.cumsum(count) - count, count)
        owner, hashed = owner[every], words.mixed(items[every] + TURN * time.astype(np.uint64))
        n = np.bincount(owner, minlength=len(batch))[owner]
        yield pa.RecordBatch.from_arrays([*(batch.column(c).take(pa.array(owner)) for c in ("text", "doc", "group")), pa.array(n), pa.array(hashed.view(np.int64))],
                                         names=["text", "doc", "group", "n", "shingle"])


def counted_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many of each text's listed shingles are in each part."""
    for batch in batches:
        places = batch.column("places")
        owner = np.repeat(np.arange(len(batch)), pa.compute.list_value_length(places).to_numpy())
        counts = np.bincount(owner * PLACED + places.flatten().to_numpy(), minlength=len(batch) * PLACED).astype(np.int32).reshape(-1, PLACED)
        yield pa.RecordBatch.from_arrays([batch.column("text"), pa.array(counts.sum(axis=1, dtype=np.int64)), pa.array([x.tobytes() for x in counts], pa.binary())],
                                         names=["text", "common", "counts"])


def possible(key: tuple, table: pa.Table, threshold: float) -> pa.Table:
    """Pairs from two blocks of a band that are in different groups and may have enough shingles in common."""
    _, low, high = (x.as_py() for x in key)
    doc, group, n, most, block = (table[c].to_numpy() for c in ("doc", "group", "n", "most", "block"))
    counts = np.frombuffer(b"".join(table["counts"].to_pylist()), dtype=np.int32).reshape(-1, PLACED)
    others, found = np.flatnonzero(block == high), [np.zeros((2, 0), dtype=np.int64)]
    for i in np.flatnonzero(block == low):
        other = others[others > i] if low == high else others
        other = other[(group[other] != group[i]) & (n[other] <= most[i]) & (n[i] <= most[other])]
        common = np.minimum(counts[other], counts[i]).sum(axis=1)
        other = other[common * (1 + threshold) >= threshold * (n[i] + n[other]) - 1e-6]
        found.append(np.stack([np.full(len(other), doc[i]), doc[other]]))
    a, b = np.concatenate(found, axis=1)
    return pa.table({"a": a, "b": b})


def texts_of(texts: DataFrame, members: DataFrame) -> DataFrame:
    """The texts of stored `members`, a `doc` and `group` each. While those are few, the texts are not shuffled."""
    return texts.join(checked_broadcast(members), "doc")


def possible_pairs(texts: DataFrame, grouped: DataFrame, threshold: float, size: int) -> DataFrame:
    """All pairs `a`, `b` that share a band and are in different groups, but for those that can't be similar.

    `grouped` has the `key`, `doc` and `group` of each text in each band. Similar texts have at least
    threshold / (1 + threshold) of their shingles, taken together, in common. A shingle that only one group
    has can't be common to two; the others are counted by parts, and the smaller counts bound what is common.
    """
    members = stored(grouped.select("doc", "group").distinct(), "group-members")
    every = stored(texts_of(texts, members).withColumn("text", F.xxhash64("doc", "body")).mapInArrow(lambda b: held(b, size), "text long, doc long, group long, n long, shingle long"), "shingles")
    several = every.groupBy("shingle").agg(F.min("group").alias("least"), F.max("group").alias("most")).where("least != most").select("shingle")
    places = every.select("text", "shingle").join(several, "shingle").groupBy("text").agg(F.collect_list(F.pmod("shingle", F.lit(PLACED)).cast("int")).alias("places"))
    most = F.col("common") * ((1 + threshold) / threshold) - F.col("n") + 1e-6
    profiles = (places.mapInArrow(counted_places, "text long, common long, counts binary").join(every.select("text", "doc", "group", "n").distinct(), "text")
                .withColumn("most", most).where(F.col("most") >= threshold * F.col("n")).drop("text", "common"))
    placed = stored(grouped.select("key", "doc").join(profiles, "doc"), "profiles")
    blocks = placed.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"), F.min("group").alias("least"), F.max("group").alias("last")).where("least != last").select("key", "blocks")
    cut = placed.join(blocks, "key").withColumn("block", F.pmod(F.xxhash64("doc"), "blocks")).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    both = cut.select("key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "doc", "group", "n", "most", "block", "counts")
    return both.groupBy("key", "low", "high").applyInArrow(lambda key, table: possible(key, table, threshold), "a long, b long")


def near_duplicates(docs: DataFrame, threshold: float = 0.8, size: int = 5, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document id, with `class_id`: the smallest id among its copies and near copies.

    Documents whose shingles of `size` words, counted with repeats, have a weighted Jaccard similarity
    of `threshold` or more are linked, and linked documents share a class. Texts with the same words
    are one text. A document without words is alone in its class. Rows that share an id give one row,
    with the smallest class of their texts. A null id counts as the largest.
    """
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc"), F.col(text).alias("body"))
    marked = stored(texts.mapInArrow(lambda b: bands(b, size), "doc long, d1 long, d2 long, n_words long, keys array<long>"), "signatures")
    # Equal texts have equal keys; the smallest id stands for all.
    alike = ["d1", "d2", "n_words"]
    distinct = stored(marked.where("n_words > 0").groupBy(*alike).agg(F.min("doc").alias("rep"), F.first("keys").alias("keys")), "texts")
    keyed = distinct.select(F.explode("keys").alias("key"), F.col("rep").alias("doc"))
    counted = keyed.groupBy("key").agg(F.count("*").alias("n"), F.min("doc").alias("low")).where("n > 1")
    shared = stored(keyed.join(counted, "key"), "bands")

    def linked(pairs: DataFrame) -> DataFrame:
        """Of pairs `a`, `b`, those that are similar."""
        ends = pairs.select("a").union(pairs.select("b")).distinct()
        # While the ids are few, texts need not be shuffled to find those that are compared.
        some = stored(texts.join(checked_broadcast(ends), texts.doc == ends.a, "left_semi"), "compared")
        both = pairs.join(some.select(F.col("doc").alias("a"), "body"), "a").join(some.select(F.col("doc").alias("b"), F.col("body").alias("other")), "b")
        return both.select("a", "b", "body", "other").mapInArrow(lambda b: similar(b, size, threshold), "a long, b long")

    def not_yet(pairs: DataFrame) -> DataFrame:
        """Different pairs `a` < `b` that were not compared before."""
        new = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        return stored(new.join(tried, ["a", "b"], "left_anti"), "pairs")

    # First each text is compared with the text in the middle of its family, which shares the most
    # bands with others, and with the smallest id of each band.
    popular = shared.groupBy("doc").agg(F.sum("n").alias("n"))
    middle = shared.select("key", "doc").join(popular, "doc").groupBy("key").agg(F.max(F.struct("n", "doc"))["doc"].alias("middle"))
    group = shared.select(F.col("doc").alias("id"), F.col("doc").alias("group")).distinct()
    bands_of = stored(shared.groupBy(F.col("doc").alias("id")).agg(F.collect_list("key").alias("shared")).join(distinct.select(F.col("rep").alias("id"), "keys"), "id"), "bands-of")
    tried = group.select(F.col("id").alias("a"), F.col("group").alias("b"))
    pairs = not_yet(shared.join(middle, "key").select(F.col("doc").alias("a"), F.explode(F.array("low", "middle")).alias("b")))
    turn = 0
    while True:
        similar_pairs = stored(linked(pairs), "similar")
        tried = tried.union(pairs)
        if not similar_pairs.isEmpty():
            # Only the groups that a turn links are joined anew, not all links so far.
            links = similar_pairs
            for end in ("a", "b"):
                links = links.join(group.select(F.col("id").alias(end), "group"), end).drop(end).withColumnRenamed("group", end)
            wider = groups(links).select(F.col("id").alias("group"), F.col("group").alias("wider"))
            group = stored(group.join(wider, "group", "left").select("id", F.coalesce("wider", "group").alias("group")), "groups")
        if turn > TURNS:
            break
        turn += 1
        # Then, of the texts of a band, those from different groups that agree in further bands too, and so
        # stand next to each other. Each turn takes other bands; the last one takes all pairs that are left.
        # Bands whose texts are all in one group are settled, and left out.
        further = [F.element_at("keys", (turn * step) % BANDS + 1).alias(f"k{i}") for i, step in enumerate((1, 2, 3))]
        # Texts are joined with their groups before their bands become rows.
        placed = group.join(bands_of.select("id", "shared", *further), "id")
        grouped = placed.select(F.explode("shared").alias("key"), F.col("id").alias("doc"), "group", "k0", "k1", "k2")
        several = grouped.groupBy("key").agg(F.min("group").alias("least"), F.max("group").alias("most")).where("least != most").select("key")
        grouped = stored(grouped.join(several, "key", "left_semi"), "open-bands")
        if grouped.isEmpty():
            break
        if turn > TURNS:
            pairs = not_yet(possible_pairs(texts, grouped, threshold, size))
            continue
        ordered = grouped.repartitionByRange("key", "k0", "k1", "k2", "doc").sortWithinPartitions("key", "k0", "k1", "k2", "doc")
        pairs = not_yet(ordered.select("key", "doc", "group").mapInArrow(neighbours, "a long, b long"))
    classes = distinct.select(*alike, "rep").join(group, F.col("rep") == F.col("id"), "left").select(*alike, F.coalesce("group", "rep").alias("class"))
    ids = marked.select("doc", *alike).join(classes, alike, "left").groupBy("doc").agg(F.coalesce(F.min("class"), "doc").alias("class"))
    return ids.select(*[F.when(F.col(c) != NO_ID, F.col(c)).alias(name) for c, name in (("doc", id_col), ("class", "class_id"))])
