"""The language model's base score against plain Python, over made-up texts in mixed case."""

import math
import random
import re
import zlib
from collections import Counter

import pytest

from clickcredit.llm import queries


def test_base_scores_equal_brute_force(spark, tmp_path):
    rng = random.Random(9)
    texts = [" ".join(rng.choice("The the THE cat Cat \u00c4rger \u00e4rger sat.\n on ON x9".split(" ")) for _ in range(rng.randrange(1, 40))) for _ in range(60)]
    docs = list(enumerate([*texts, None, "", " \t", texts[0]]))
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None] for i, text in docs}
    held_out = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i, _ in docs}
    counts = Counter(t for i, ts in tokens.items() if not held_out[i] for t in ts)
    total = sum(counts.values())
    out = {r["doc_id"]: r for r in queries.language_model_scores(spark, str(tmp_path)).collect()}
    assert set(out) == set(tokens) and any(held_out.values())
    for i, ts in tokens.items():
        r = out[i]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (held_out[i], len(ts), sum(counts[t] > 0 for t in ts), total)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in ts))
        assert r["score"] <= 0 <= r["bits_per_byte"]
