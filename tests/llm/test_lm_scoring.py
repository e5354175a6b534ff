"""Backoff scores against a plain computation."""

from collections import Counter
from itertools import pairwise
from math import log

import pandas as pd
import pytest
from pyspark.sql import functions as F

from climetric.llm import lm_scoring
from climetric.llm.lm_scoring import backoff_scores


def test_scores_match_plain_counts(spark):
    texts = {1: "a b a b c", 2: "A b\td", 3: "x", 4: None, 5: "", 6: "a b a b c", 7: "the the the " * 400, 8: "q the the"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("word", F.lit(1))
    split = {d: (t or "").lower().split() for d, t in texts.items()}
    pairs = {d: Counter(zip(["", *w], w, strict=False)) for d, w in split.items()}
    own = {d: Counter([*w, *([""] if w else [])]) for d, w in split.items()}
    total, words = sum(pairs.values(), Counter()), sum(own.values(), Counter())
    size = sum(map(len, split.values()))
    got = {r["doc_id"]: r for r in backoff_scores(docs).collect()}
    for d, counts in pairs.items():
        others, other_words = total - counts, words - own[d]
        expected = sum(n * log(others[p] / other_words[p[0]] if others[p] else
                               0.4 * max(other_words[p[1]], 1) / (size - len(split[d]))) for p, n in counts.items())
        assert got[d]["n_words"] == len(split[d])
        assert got[d]["score"] == (pytest.approx(expected / len(split[d])) if split[d] else None)
    assert backoff_scores(docs.limit(0)).collect() == []


def test_chunks_send_each_pair_once_and_add_up(spark, monkeypatch):
    texts = [f"a b c {'d e ' * (i % 5)}w{i} w{i % 7}" for i in range(60)]
    counts = lm_scoring._chunk_counts(4)((0,), pd.DataFrame({"text": texts}))
    words = [["", *t.split()] for t in texts]
    found = {w for t in words for w in t} | {p for t in words for p in pairwise(t)}
    assert counts["grams"].map(len).sum() == 6 * (len(found) + 1)  # one more stands for starts, which end no pair

    docs = spark.createDataFrame([*enumerate(texts), (None, "a b"), (99, None)], "doc_id long, text string")
    one = {r["doc_id"]: r for r in backoff_scores(docs).collect()}
    monkeypatch.setattr(lm_scoring, "CHUNK_BYTES", 100)
    many = {r["doc_id"]: r for r in backoff_scores(docs).collect()}
    assert one.keys() == many.keys() and [tuple(many[i]) for i in (None, 99)] == [(None, 0, None), (99, 0, None)]
    assert all(many[i]["score"] == pytest.approx(one[i]["score"]) for i in range(60))
