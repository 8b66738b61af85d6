"""License names and notices against plain-Python versions, over made-up texts."""

import random
import re

import pytest

from clickcredit.llm import licenses, queries


def edit_distance_within(notice, text):
    """The least edits that turn the notice into some part of the text."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(notice, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def damaged(rng, text, edits):
    for _ in range(edits):
        at = rng.randrange(len(text))
        text = text[:at] + rng.choice(["", "x", "q" + text[at]]) + text[at + 1 :]
    return text


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    some = lambda n: " ".join(rng.choice("the of license under public Straße 東京 general mit apache terms".split()) for _ in range(n))
    out = [some(rng.randrange(12)) + rng.choice([" ", "\n", ". "]) + damaged(rng, rng.choice(licenses.NOTICES)[1], rng.randrange(7)) + rng.choice([" ", "; "]) + some(8) for _ in range(60)]
    return list(enumerate([*out, None, "", "...", "mit", "MIT-License", "General  PUBLIC\nlicense" * 3, out[0] + " " + out[1], " ".join(out)]))


def test_every_notice_within_its_edits_is_found_alone(frame, texts):
    chosen = [licenses.NOTICES[i] for i in (0, 3, 7, 13)]
    for label, notice in chosen:
        found = {r["doc_id"]: r["notices"] for r in licenses.find_licenses(frame(texts), [(label, notice)]).collect()}
        for i, text in texts:
            close = edit_distance_within(notice, " ".join(words_of(text))) <= len(notice) // licenses.EDIT_CHARS
            assert bool(found[i]) == close, (notice, text)


def test_spans_cover_the_notice_in_the_original_text(frame):
    text = "東京 é!  Released under\nthe MIT-Licence, then more. Licensed under CC BY-NC 4.0."
    (row,) = licenses.find_licenses(frame([(1, text)])).collect()
    assert [(n["label"], text[n["first"] : n["last"]], n["edits"]) for n in row["notices"]] == [
        ("mit", "Released under\nthe MIT-Licence", 1), ("cc-by-nc", "Licensed under CC BY-NC 4.0", 0)]


def test_names_equal_brute_force(spark, texts, tmp_path):
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    out = {r["doc_id"]: r for r in queries.license_scan(spark, str(tmp_path)).collect()}
    assert len(out) == len(texts)
    for i, text in texts:
        words = words_of(text)
        places = sorted((k, label) for label, phrase in licenses.PHRASES.items() for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split())
        r = out[i]
        assert (r["n_words"], r["n_base"]) == (len(words), len(places))
        assert (r["first_word"], r["last_word"]) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert r["base_labels"] == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(","))
        assert 0 <= r["score"] <= 1 and (r["score"] > 0) == bool(r["labels"])


def test_other_columns_stay_and_an_empty_table_is_fine(frame):
    docs = frame([(1, "all", 7, "x")], "doc_id long, text string, n_words int, row string")
    (row,) = licenses.find_licenses(docs).collect()
    assert (row["row"], row["n_words"], row["text"]) == ("x", 1, "all")
    assert licenses.find_licenses(docs.limit(0)).count() == 0
