"""Mixing rates on made-up documents with known domains."""

import random

import pytest
from pyspark.sql import functions as F

from climetric.llm.mixing import mix_documents, mixing_rates


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(8)
    pool = [f"w{i}" for i in range(400)]
    insults = ["insultone", "insulttwo", "insultthree"]  # made up for the test
    rows, labels = [], []
    for i in range(1200):
        kind = "toxic" if i % 6 == 0 else "poor" if i % 6 == 1 else "plain"
        words = rng.choices(pool, k=rng.randrange(20, 60))
        if kind == "toxic":
            words += insults
        if kind == "poor":
            words = [f"{w}&" for w in rng.choices(pool[:20], k=30)]
        rows.append((i, " ".join(words), kind))
        if i % 2 == (i // 6) % 2:
            labels.append((i, 0 if kind == "poor" else 1, int(kind == "toxic")))
    rows += [(5000, None, "plain"), (5001, "", "plain")]
    return (spark.createDataFrame(rows, "doc_id long, text string, kind string").withColumn("rate", F.lit("clash")),
            spark.createDataFrame([*labels, (7, None, None), (99_999, 1, 0)], "doc_id long, quality int, toxic int"))


def test_rates_meet_the_targets(corpus):
    docs, labels = corpus
    weights = {"plain": 0.7, "poor": 0.25, "toxic": 0.05}
    rates = mixing_rates(docs, labels, weights).join(docs.select("doc_id", "kind"), "doc_id")
    rows = rates.collect()
    assert len(rows) == 1202
    assert all(r[f"p_{r['kind']}"] > 0.5 and r["rate"] >= 0 for r in rows)
    total = {k: sum(r["rate"] * r["n_tokens"] * r[f"p_{k}"] for r in rows) for k in weights}
    copies = {k: sum(r["copies"] * r["n_tokens"] for r in rows if r["kind"] == k) for k in weights}
    for k, weight in weights.items():
        assert total[k] / sum(total.values()) == pytest.approx(weight, abs=0.01)
        assert copies[k] / sum(copies.values()) == pytest.approx(weight, abs=0.03)


def test_mixing_keeps_plain_documents_only(corpus):
    docs, labels = corpus
    mixed = mix_documents(docs, labels, {"plain": 1.0, "poor": 0.0, "toxic": 0.0})
    assert mixed.columns == docs.columns
    assert sorted(r["doc_id"] for r in mixed.collect()) == sorted(
        r["doc_id"] for r in docs.collect() if r["kind"] == "plain")


def test_copies_can_be_limited(corpus):
    docs, labels = corpus
    weights = {"plain": 0.4, "poor": 0.55, "toxic": 0.05}                # poor text is scarce, so it comes repeatedly
    ids = [r["doc_id"] for r in mix_documents(docs, labels, weights).collect()]
    once = [r["doc_id"] for r in mix_documents(docs, labels, weights, most_copies=1).collect()]
    assert len(set(ids)) < len(ids) and sorted(once) == sorted(set(ids))


def test_empty_tables(corpus):
    docs, labels = corpus
    weights = {"plain": 0.7, "poor": 0.25, "toxic": 0.05}
    assert mixing_rates(docs.limit(0), labels, weights).collect() == []
    assert mixing_rates(docs, labels.limit(0), weights).filter("copies < 1").count() == 0
