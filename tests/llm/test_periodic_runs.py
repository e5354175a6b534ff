"""Periodic runs against a search of every period from every start."""

import random
from itertools import pairwise

import pytest
from climetric.llm.periodic_runs import collapse, find_runs, periodic_runs


def brute_force(words, shortest, repeats):
    found = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(shortest, repeats * period):
                found.setdefault((start, end), period)  # smaller periods come first
            start = end - period + 1
    return sorted(((s, e - s, p) for (s, e), p in found.items()), key=lambda r: (r[0], r[2]))


def made_up_text(random_numbers):
    """Words made up for the test, with several stretches that repeat themselves."""
    words = []
    for _ in range(random_numbers.randint(1, 5)):
        unit = [random_numbers.choice("abcde") for _ in range(random_numbers.randint(1, 12))]
        length = random_numbers.randint(1, 60)
        words += (unit * length)[:length] + [random_numbers.choice("ab") for _ in range(random_numbers.randint(0, 4))]
    return [w.encode() for w in words]


@pytest.mark.parametrize("shortest, repeats", [(24, 3), (6, 3), (5, 2)])
def test_runs_match_brute_force(shortest, repeats):
    random_numbers = random.Random(5)
    found = 0
    for _ in range(400):
        words = made_up_text(random_numbers)
        runs = find_runs(words, shortest, repeats)
        assert runs == brute_force(words, shortest, repeats), words
        found += len(runs)
    assert found > 200


def test_one_word_many_times():
    assert find_runs([b"a"] * 50_000) == [(0, 50_000, 1)]
    assert collapse([b"a"] * 50, [(0, 50, 1)]) == "a"


def test_limits_are_exact():
    words = [str(k % 9).encode() for k in range(27)]
    assert find_runs(words) == [(0, 27, 9)]
    assert find_runs(words[:-1]) == []                                    # shorter than three periods
    assert find_runs([b"a", b"b"] * 12) == [(0, 24, 2)]
    assert find_runs([b"a", b"b"] * 11 + [b"a"]) == []                    # shorter than 24 words


def test_table_with_odd_rows(spark):
    line = "x " + "b c " * 12 + "d " * 24 + "end"
    docs = spark.createDataFrame(
        [(1, line, 9), (1, line, 9), (2, None, 9), (3, "", 9), (4, " \n\t", 9), (None, "é b  c", 9)],
        "doc_id long, text string, runs int")
    rows = periodic_runs(docs).collect()
    assert len(rows) == 6
    first, again = (r for r in rows if r.doc_id == 1)
    assert first == again and [tuple(r) for r in first.runs] == [(1, 24, 2), (25, 24, 1)]
    assert first.strongest == 1 and first.collapsed == "x b c d end"
    others = {r.doc_id: (r.runs, r.strongest, r.collapsed) for r in rows if r.doc_id != 1}
    assert others == {2: ([], None, ""), 3: ([], None, ""), 4: ([], None, ""), None: ([], None, "é b c")}
    assert periodic_runs(docs.limit(0)).collect() == []


def test_neighbouring_runs_overlap(spark):
    words = [b"a", b"b"] * 12 + [b"b", b"a"] * 12
    runs = find_runs(words)
    assert runs == brute_force(words, 24, 3) and len(runs) == 2
    assert all(a[0] < b[0] for a, b in pairwise(runs))
