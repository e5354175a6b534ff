"""Near-duplicate text pairs against a brute-force all-pairs comparison."""

import itertools
import random
import re

import pyarrow.parquet as pq
import pytest

from climetric.plans import text_similarity
from climetric.plans.text_similarity import near_duplicate_pairs


def shingles(text):
    words = re.split(r"\s+", text.strip(" ").lower())
    return {" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))}


def brute_force(rows, threshold):
    first, copies = {}, {}
    for record_no, text in rows:
        if not text or not text.strip():
            continue
        first[text] = min(first.get(text, record_no), record_no)
        copies[text] = copies.get(text, 0) + 1
    sets = {t: shingles(t) for t in first}
    out = {(first[t], r, 1.0) for r, t in rows if t in first and r != first[t]}
    for a, b in itertools.combinations(sets, 2):
        sa, sb = sets[a], sets[b]
        if min(len(sa), len(sb)) < threshold * max(len(sa), len(sb)):
            continue
        j = len(sa & sb) / len(sa | sb)
        if j >= threshold:
            ra, rb = sorted((first[a], first[b]))
            out.add((ra, rb, round(j, 12)))
    return out


def test_small_cases(spark):
    # Texts made up for the test: a base text, an amended copy, verbatim repeats, odd rows.
    base = "carbon tax on coal power plants with annual review and public reporting"
    rows = [(1, base), (2, base), (3, base.replace("annual", "biennial")), (4, "short text"),
            (5, None), (6, ""), (7, "unrelated words about forests and rivers and lakes today"),
            (8, base + " and extra clause"), (9, "Short  text"), (10, ""), (11, " \n"), (12, base)]
    df = spark.createDataFrame(rows, "record_no bigint, policy_raw string")
    for threshold in (0.5, 0.8):
        got = {(r.record_a, r.record_b, round(r.jaccard, 12))
               for r in near_duplicate_pairs(df, threshold).collect()}
        assert got == brute_force(rows, threshold)
    copies = {r.record_a: r.copies_a for r in near_duplicate_pairs(df, 0.5).collect()}
    assert copies.get(1) == 3


@pytest.mark.parametrize("threshold", [0.8])
def test_matches_brute_force_on_table(spark, data_dir, threshold):
    path = f"{data_dir}/sf0.01/policy_records.parquet"
    table = pq.read_table(path, columns=["record_no", "policy_raw"]).to_pylist()
    rows = [(r["record_no"], r["policy_raw"]) for r in table]
    got = {(r.record_a, r.record_b, round(r.jaccard, 12))
           for r in near_duplicate_pairs(spark.read.parquet(path), threshold).collect()}
    assert got == brute_force(rows, threshold)


def test_chance_phrases_make_few_candidates(spark):
    """Texts of a dozen words in random order, made up for the test: all share some phrase with many others."""
    rng = random.Random(3)
    texts = [" ".join(rng.choices("abcdefghijkl", k=40)) for _ in range(300)]
    texts += [f"{text} end" for text in texts[:10]]
    records = spark.createDataFrame(list(enumerate(texts)), "record_no long, policy_raw string")
    found = {tuple(r) for r in text_similarity.candidate_pairs(text_similarity.text_shingles(records), 0.8).collect()}
    assert {(i, 300 + i) for i in range(10)} <= found
    assert len(found) < 100
