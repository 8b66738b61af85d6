"""Search for short license notices, misspelt ones too.

Texts are read as lower-cased words with one space between them. A notice that may have k edits is split
in k + 1 pieces. Wherever it stands with k edits or fewer, one piece at least is untouched (the pigeonhole
principle), so one pass for all pieces of all notices finds every place to look at. There the regular
expression of the notice, with its bound on errors, verifies the edits and tells the span. Mentions of a
license by its plain name are counted apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcredit.llm import chunks, words

#: Names of licenses as consecutive words.
PHRASES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}
#: Sentences by which works are put under a license, or kept from it.
NOTICES = [
    ("mit", "released under the mit license"),
    ("mit", "licensed under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("apache", "licensed under the apache license version 2 0"),
    ("gpl", "licensed under the gnu general public license"),
    ("gpl", "under the terms of the gnu general public license"),
    ("lgpl", "under the terms of the gnu lesser general public license"),
    ("agpl", "under the terms of the gnu affero general public license"),
    ("mpl", "subject to the terms of the mozilla public license"),
    ("bsd", "released under the bsd license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc-by", "licensed under cc by 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-nd", "licensed under cc by nd 4 0"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license"),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license"),
    ("cc0", "to the extent possible under law the author has waived all copyright"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("proprietary", "all rights reserved no part of this publication may be reproduced"),
]
#: One edit is allowed for so many characters of a notice.
EDIT_CHARS = 12
#: What a bare mention of a license's name scores.
MENTION = 0.5
FOUND = "n_words long, mentions array<struct<label: string, word: long>>, notices array<struct<label: string, first: long, last: long, edits: long, similarity: double>>"


class Notices:
    """Pieces and expressions of all notices, made once in each task."""

    def __init__(self, notices: list[tuple[str, str]], edit_chars: int):
        self.labels, self.sizes, self.edits, self.expressions, places = [], [], [], [], {}
        for number, (label, text) in enumerate(notices):
            size, edits = len(text), len(text) // edit_chars
            cuts = [size * i // (edits + 1) for i in range(edits + 2)]
            for i, j in zip(cuts, cuts[1:]):
                places.setdefault(text[i:j], []).append((number, j))
            self.labels.append(label)
            self.sizes.append(size)
            self.edits.append(edits)
            # The flag asks for the fit with the fewest edits at each place.
            self.expressions.append(regex.compile(f"(?e)(?:{regex.escape(text, special_only=True)}){{e<={edits}}}"))
        self.pieces = ahocorasick.Automaton()
        for piece, at in places.items():
            self.pieces.add_word(piece, at)
        self.pieces.make_automaton()

    def windows(self, text: str) -> Iterator[tuple[int, int, int]]:
        """Notice, start and end of each stretch of text that can hold it; those that overlap are one."""
        stretches: dict[int, list[list[int]]] = {}
        for end, at in self.pieces.iter(text):
            for number, piece_end in at:
                start = end + 1 - piece_end
                first, last = max(start - self.edits[number], 0), start + self.sizes[number] + self.edits[number]
                known = stretches.setdefault(number, [])
                if known and first <= known[-1][1]:
                    known[-1][0], known[-1][1] = min(first, known[-1][0]), max(last, known[-1][1])
                else:
                    known.append([first, last])
        for number, known in stretches.items():
            yield from ((number, first, last) for first, last in known)

    def found_in(self, text: str) -> list[tuple[int, int, int, int]]:
        """Start, end, notice and edits of all notices in a text; of those that overlap, the closest."""
        every = []
        for number, first, last in self.windows(text):
            for match in self.expressions[number].finditer(text, first, last):
                edits, size = sum(match.fuzzy_counts), self.sizes[number]
                every.append((edits / size, -size, match.start(), match.end(), number, edits))
        taken: list[tuple[int, int, int, int]] = []
        ends = np.zeros(0, dtype=np.int64)
        starts = np.zeros(0, dtype=np.int64)
        for _, _, start, end, number, edits in sorted(every):
            # Taken spans never overlap, so only the neighbours of the new one can.
            at = int(np.searchsorted(starts, start))
            if (at == 0 or ends[at - 1] <= start) and (at == len(starts) or starts[at] >= end):
                starts, ends = np.insert(starts, at, start), np.insert(ends, at, end)
                taken.append((start, end, number, edits))
        return sorted(taken)


def characters(data: np.ndarray) -> int:
    """Code points in UTF-8 bytes."""
    return int(np.count_nonzero((data & 0xC0) != 0x80))


def searched(batch: pa.RecordBatch, known: Notices, phrases: dict[str, np.ndarray]) -> pa.RecordBatch:
    parts = words.Parts(batch.column("body"), words.ALNUM, lower=True)
    mentions: list[list] = [[] for _ in range(parts.n)]
    for label, phrase in phrases.items():
        n = max(len(parts.hashes) - len(phrase) + 1, 0)
        same = parts.fits(len(phrase))
        for i, word in enumerate(phrase):
            same = same & (parts.hashes[i : i + n] == word)
        for at in np.flatnonzero(same).tolist():
            mentions[parts.owner[at]].append({"label": label, "word": int(parts.place[at])})
    notices: list[list] = []
    for i, text in enumerate(words.texts_of(parts.data, parts.starts, parts.ends, parts.owner, parts.n, b" ").to_pylist()):
        out, seen, word, byte, place = [], 0, parts.first[i], parts.begins[i], 0
        for start, end, number, edits in known.found_in(text):
            # The span covers whole words of the original text, with what stands between them.
            start, end = start + (text[start] == " "), end - (text[end - 1] == " ")
            word, seen = word + text.count(" ", seen, start), start
            place, byte = place + characters(parts.data[byte : parts.starts[word]]), parts.starts[word]
            last = parts.ends[word + text.count(" ", start, end)]
            out.append({"label": known.labels[number], "first": place, "last": place + characters(parts.data[byte:last]), "edits": edits, "similarity": 1 - edits / known.sizes[number]})
        notices.append(out)
    kinds = {"mentions": pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())])),
             "notices": pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64()), ("last", pa.int64()), ("edits", pa.int64()), ("similarity", pa.float64())]))}
    columns = {"row": batch.column("row"), "body": batch.column("body"), "n_words": pa.array(parts.count, pa.int64()),
               "mentions": pa.array(mentions, kinds["mentions"]), "notices": pa.array(notices, kinds["notices"])}
    return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def find_licenses(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, phrases: dict[str, str] = PHRASES, edit_chars: int = EDIT_CHARS, text: str = "text") -> DataFrame:
    """Find license names and notices in every text.

    Words are runs of digits, letters and characters beyond ASCII, with A-Z lower-cased. `phrases` maps
    labels to names, all of whose places are given as `mentions` (label, and the first word's number from
    0). `notices` lists labels and sentences, both as lower-cased words with one space between them; a
    sentence may have one edit (a character more, less or other) for every `edit_chars` of its characters.
    They are given as `notices`: label, first and last + 1 code point in the text, edits and the share of
    characters left alone. Of notices that overlap, the one with the fewest edits by length counts. Returns
    the columns of `docs`, then `n_words` and these two; input columns of those names are replaced. A null
    text has no words, and stays null.
    """
    if any(len(sentence) < edit_chars for _, sentence in notices):
        raise ValueError(f"a notice needs {edit_chars} characters at least")
    names = {label: words.Parts(pa.array([phrase])).hashes for label, phrase in phrases.items()}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Notices(notices, edit_chars)
        for batch in chunks.small_batches(batches, "body"):
            yield searched(batch, known, names)

    found = docs.select(*chunks.wrapped(docs, text)).mapInArrow(search, chunks.with_row(docs, text, f"body string, {FOUND}"))
    return chunks.restored(found, docs, text, F.col("body"), **{c: c for c in ("n_words", "mentions", "notices")})
