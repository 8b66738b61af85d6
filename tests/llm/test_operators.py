"""Each operator against a plain-Python version over small made-up rows, odd ones included."""

import hashlib
import random
import re
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clickcredit.llm import context_mixing, decontaminate, line_dedup, mixing, near_dup, quality, repeats, secrets, surrogates, url_filter

SPACES = r"[^\x20\x09-\x0D]+"


def texts(seed, n=40):
    """Made-up documents that share passages and lines, with null, empty, odd and long ones."""
    rng = random.Random(seed)
    word = lambda: rng.choice("alpha beta gamma delta Straße 東京 x1 don't a the of".split()) + rng.choice(["", "", str(rng.randrange(99))])
    passages = [" ".join(word() for _ in range(rng.randrange(20, 60))) for _ in range(4)]
    out = []
    for _ in range(n):
        parts = [" ".join(word() for _ in range(rng.randrange(1, 30))) for _ in range(rng.randrange(1, 5))]
        if rng.random() < 0.5:
            parts.insert(rng.randrange(len(parts) + 1), rng.choice(passages))
        out.append(rng.choice(["\n", " ", "\t\n"]).join(parts))
    return [*out, out[0], None, "", " \n\t", "one", " ".join(out) * 3]


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_repeated_passages_equal_brute_force(frame):
    docs = list(enumerate(texts(1)))
    seen, expected = set(), {}
    for i, text in docs:
        words = re.findall(SPACES, text or "")
        gone = set()
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            if window in seen:
                gone.update(range(at, at + 20))
            seen.add(window)
        expected[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    out = by_id(repeats.remove_repeats(frame(docs), window=20))
    assert {i: (r["n_words"], r["n_removed"], r["text"] or "") for i, r in out.items()} == expected


def test_benchmark_windows_equal_brute_force(frame):
    docs = list(enumerate(texts(2)))
    source = re.findall(SPACES, docs[0][1])
    items = [("a", " ".join(source[:14]).upper().replace("SS", "ß")), ("b", docs[3][1]), ("c", "alpha"), ("d", None), ("e", "!?"), ("e", "beta")]
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    expected = {}
    for i, text in docs:
        own, hit, found = words(text), set(), set()
        for item, body in items:
            passage = words(body)
            size = min(10, len(passage))
            windows = {tuple(passage[k : k + size]) for k in range(len(passage) - size + 1)} if size else set()
            for at in range(len(own) - size + 1):
                if tuple(own[at : at + size]) in windows:
                    hit.update(range(at, at + size))
                    found.add(item)
        expected[i] = (len(own), len(hit), sorted(found))
    out = by_id(decontaminate.find_benchmark(frame(docs), frame(items, "item_id string, text string")))
    assert {i: (r["n_words"], r["n_hit"], r["items"]) for i, r in out.items()} == expected


def test_quality_measurements_equal_brute_force(frame):
    docs = list(enumerate(texts(3)))
    expected = {}
    for i, text in docs:
        words = re.findall(SPACES, text or "")
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        count = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if count[w] > 1 for j in range(5)}
        lines = [x for x in (text or "").split("\n") if re.search(SPACES, x)]
        expected[i] = (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
    ledger = quality.quality_ledger(frame(docs))
    out = by_id(ledger)
    assert {i: (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) for i, r in out.items()} == expected
    kept = {r[0] for r in ledger.where(quality.passes("base")).select("doc_id").collect()}
    assert kept == {i for i, (n, _, _, again) in expected.items() if n >= 10 and 100 * again <= 20 * n}


def test_ablations_count_documents_that_only_one_rule_rejects(frame):
    ledger = quality.quality_ledger(frame([(1, "short"), (2, "a b c d e " * 9), (3, None)]))
    out = {r["rule"]: (r["n_failed"], r["n_only"]) for r in quality.ablations(ledger, "base").collect()}
    assert out == {"few_words": (2, 2), "repeated_words": (1, 1)}


def within_one_word(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def test_line_dedup_equals_brute_force(frame):
    rng = random.Random(4)
    base = [[rng.choice("abcdefgh") for _ in range(rng.randrange(5, 9))] for _ in range(12)]

    def line():
        words = list(rng.choice(base))
        at = rng.randrange(len(words))
        words[at : at + 1] = rng.choice([[words[at]], [], ["z"], [words[at], "y"], ["z", "y"]])
        return " ".join(words)

    docs = [(i, "\n".join(line() for _ in range(rng.randrange(1, 5)))) for i in range(25)] + [(90, None), (91, ""), (92, "\n\n")]
    earlier, expected = [], {}
    for i, text in docs:
        kept = []
        for x in (text or "").split("\n"):
            words = x.split()
            if not words or not any(words == y or min(len(words), len(y)) >= 6 and within_one_word(words, y) for y in earlier):
                kept.append(x)
            earlier.append(words)
        expected[i] = None if text is None else "\n".join(kept)
    assert {i: r["text"] for i, r in by_id(line_dedup.remove_repeated_lines(frame(docs))).items()} == expected


def test_short_lines_go_as_exact_copies_only(frame):
    docs = [(1, "All rights reserved.\n\nfirst"), (2, "All  rights reserved.\n\nsecond"), (3, "No rights reserved.\nfirst")]
    assert {i: r["text"] for i, r in by_id(line_dedup.remove_repeated_lines(frame(docs))).items()} == {1: docs[0][1], 2: "\nsecond", 3: "No rights reserved."}


def test_near_duplicates_find_copies_and_leave_others(frame):
    rng = random.Random(5)
    fresh = lambda n: [f"w{rng.randrange(10 ** 6)}" for _ in range(n)]
    body = fresh(200)
    near = [*body[:100], "changed", *body[101:]]
    docs = [(1, " ".join(body)), (2, " ".join(near)), (3, " ".join(body)), *[(i, " ".join(fresh(150))) for i in range(4, 20)], (30, None), (31, "")]
    out = by_id(near_dup.near_duplicates(frame(docs)))
    assert len(out) == len(docs)
    assert {out[i]["class_id"] for i in (1, 2, 3)} == {1}
    assert all(out[i]["class_id"] == i for i in range(4, 20))


def test_near_duplicates_miss_no_link_in_a_dense_family(frame, monkeypatch):
    # Small blocks, so that bands are compared in several.
    monkeypatch.setattr(near_dup, "BLOCK", 40, raising=False)
    rng = random.Random(3)
    base, texts = [f"w{i}" for i in range(160)], []
    for _ in range(300):
        words = list(base)
        for at in rng.sample(range(0, 160, 8), 5):
            words[at] = f"x{rng.randrange(2)}"
        texts.append(" ".join(words))
    held = [Counter(tuple(w[i : i + 5]) for i in range(156)) for w in map(str.split, texts)]
    classes = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        common = sum((held[a] & held[b]).values())
        if classes[a] != classes[b] and common >= 0.8 * (312 - common):
            low, high = sorted((classes[a], classes[b]))
            classes = [low if c == high else c for c in classes]
    assert len(set(classes)) == 161
    out = by_id(near_dup.near_duplicates(frame(list(enumerate(texts)))))
    assert [out[i]["class_id"] for i in range(len(texts))] == classes


def test_near_duplicates_shuffle_no_text_to_look_up_few_groups(spark, frame, monkeypatch):
    steps, stored = {}, near_dup.stored
    monkeypatch.setattr(near_dup, "stored", lambda df, name: stored(steps.setdefault(name, df), name))
    texts = frame([(1, "one two"), (2, "one three"), (3, "four")], "doc long, body string")
    grouped = frame([(7, 1, 1), (7, 2, 2)], "key long, doc long, group long")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        near_dup.possible_pairs(texts, grouped, 0.8, 5)
        plan = steps["shingles"]._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert {r["doc"] for r in steps["shingles"].collect()} == {1, 2}


def test_secrets_of_known_form_and_random_tokens(frame):
    # All credentials here are made up for the test.
    token = "q7Zt0Xk9VbR3mLw8PsY2hNc5JfGd4TaE"
    docs = [(1, "é api_key = 'abcdef123456' and password: short"), (2, "AKIAABCDEFGHIJKLMN 0123456789abcdef0"), (3, None), (4, ""), (5, f"see {token} here"),
            (6, "internationalisation_of_long words-that-are-joined-by-hyphens")]
    found = by_id(secrets.find_secrets(frame(docs)).select("doc_id", secrets.listed(F.col("secrets")).alias("s")))
    assert found[1]["s"] == "assign:2:25"
    assert found[2]["s"] == "access:0:18,hex:19:36"
    assert found[3]["s"] == found[4]["s"] == found[6]["s"] == ""
    assert found[5]["s"] == f"random:4:{4 + len(token)}"


def test_surrogates_are_consistent_distinct_and_keep_their_form(frame):
    # All people and numbers here are made up for the test.
    docs = [(1, "Anna Smith, anna@mail.example.org, 555-123-4567"), (2, "mail ANNA@MAIL.EXAMPLE.ORG or Anna Smith"), (3, "Иван Петров 10.1.2.3"), (4, None), (5, ""), (6, "nobody")]
    out = by_id(surrogates.replace_personal_data(frame(docs), key="k"))
    name, mail, phone = out[1]["text"].split(", ")
    assert name.split()[0] in surrogates.GIVEN["latin f"] and name != "Anna Smith"
    assert mail.endswith(".org") and mail != "anna@mail.example.org"
    assert re.fullmatch(r"\d{3}-\d{3}-\d{4}", phone) and phone != "555-123-4567"
    assert out[2]["text"] == f"mail {mail.upper()} or {name}"
    assert out[3]["text"].split()[0] in surrogates.GIVEN["cyrillic m"]
    assert [out[i]["text"] for i in (4, 5, 6)] == [None, "", "nobody"]


def test_url_rules_by_longest_fit(frame):
    listed = frame([("com", "/", "allow"), ("example.com", "/en/", "block"), ("net", "/fr/", "block")], "host string, path string, verdict string")
    urls = ["http://a.Example.com/en/x?q", "http://example.com/de", "https://b.net/fr/", "https://b.net/frog", "https://notexample.com/en/", "no scheme", "", None, "x://com"]
    out = {r["url"]: (r["rule"], r["verdict"]) for r in url_filter.filter_urls(frame([(u, "extra") for u in urls], "url string, rule string"), listed).collect()}
    assert out == dict(zip(urls, [("example.com/en/", "block"), ("com/", "allow"), ("net/fr/", "block"), (None, "allow"), ("com/", "allow"), *[(None, "allow")] * 4]))


def test_schedule_stays_within_one_block_of_the_weights():
    parts = mixing.shares({"a": 5.0, "b": 3.0, "c": 1.9, "d": 0.1}, 100)
    done = Counter()
    for slot, (source, number, at) in enumerate(mixing.schedule(parts)):
        assert (number, at) == (done[source], slot)
        done[source] += 1
        assert all(abs(done[s] - (slot + 1) * n / 100) < 1 for s, n in parts.items())
    assert done == parts


def test_mix_keeps_every_document_once(frame):
    rows = [(i, "hot" if i % 3 else None, 1000 * (i % 7), "clash") for i in range(60)] + [(60, "b", None, "clash")]
    out = mixing.mix_sources(frame(rows, "doc_id long, source string, n_bytes long, slot string"), {"hot": 2.0}, block_bytes=4000).collect()
    assert sorted(r["doc_id"] for r in out) == list(range(61))
    owners = {}
    assert all(owners.setdefault(r["slot"], r["source"]) == r["source"] for r in out)


def test_language_model_beats_word_counts_on_texts_with_order(frame):
    docs = [(i, "the cat sat on the mat and the dog ran to the park " * 6) for i in range(40)] + [(90, None), (91, ""), (93, "zebra ünknown")]
    out = by_id(context_mixing.score_texts(frame(docs), train=F.col("doc_id") % 7 != 2))
    assert len(out) == len(docs)
    assert out[2]["base_score"] < out[2]["score"] < 0
    assert out[90]["n_tokens"] == out[91]["n_tokens"] == 1
    assert out[93]["n_known"] == 1 and out[93]["score"] < 0


def test_language_model_reads_across_word_borders(frame):
    rng = random.Random(6)
    text = "the cat sat on the mat and the dog ran to the park while a bird sang " * 6
    mixed_up = text.split()
    rng.shuffle(mixed_up)
    docs = [(i, text) for i in range(40)] + [(100, text), (101, " ".join(mixed_up) + " ")]
    out = by_id(context_mixing.score_texts(frame(docs), train=F.col("doc_id") < 100))
    assert out[100]["base_score"] == pytest.approx(out[101]["base_score"])
    assert out[100]["score"] > out[101]["score"] + 10


def test_language_model_keeps_a_count_for_every_context():
    rng = random.Random(7)
    text = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=400_000))
    running = context_mixing.Running(pa.table({"body": [text], "train": [True]}))
    pairs = {text[i - n : i + 1] for n in range(1, 5) for i in range(n, len(text))}
    assert len(running.keys) > len(pairs) > 600_000
    assert running.key_times().sum() == context_mixing.ORDERS * (len(text) + 1)


JOBS = {
    "repeats": lambda d: repeats.remove_repeats(d),
    "benchmark": lambda d: decontaminate.find_benchmark(d, d.select(F.col("doc_id").alias("item_id"), "text")),
    "quality": lambda d: quality.quality_ledger(d),
    "lines": lambda d: line_dedup.remove_repeated_lines(d),
    "near duplicates": lambda d: near_dup.near_duplicates(d),
    "secrets": lambda d: secrets.find_secrets(d),
    "surrogates": lambda d: surrogates.replace_personal_data(d, key="k"),
    "model": lambda d: context_mixing.score_texts(d, train=F.lit(True)),
    "mix": lambda d: mixing.mix_sources(d.withColumns({"source": F.lit("a"), "n_bytes": F.length("text")})),
}


@pytest.mark.parametrize("job", JOBS)
def test_empty_tables_and_clashing_columns(frame, job):
    schema = "doc_id long, text string, row string, body string, n_words string, n_removed string, chunk string, id string"
    assert JOBS[job](frame([], schema)).collect() == []
    row = ("r", "b", "n", "m", "c", "i")
    out = JOBS[job](frame([(None, None, *row), (None, None, *row), (5, "a b", *row)], schema)).collect()
    # Near duplicates are told by document id; all other jobs keep every row.
    assert sorted(str(r["doc_id"]) for r in out) == ["5", "None", "None"][: 2 if job == "near duplicates" else 3]


def test_digest_of_kept_words_is_of_utf8(frame):
    out = repeats.remove_repeats(frame([(1, "ß  東京")])).select(F.sha2("text", 256)).first()[0]
    assert out == hashlib.sha256("ß 東京".encode()).hexdigest()
