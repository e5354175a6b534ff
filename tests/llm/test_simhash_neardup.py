"""SimHash groups against a brute-force comparison of all fingerprints."""

import random

import xxhash
from pyspark.sql import functions as F

from climetric.llm import simhash_neardup as sim
from climetric.llm.components import connected_components


def smallest_reachable(nodes, linked):
    """Plain union-find over all pairs."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {n: find(n) for n in nodes}


def plain_fingerprint(text):
    words = [w for w in (text or "").encode().lower().split() if w]
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_components_of_chains_stars_and_repeats(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(7, i) for i in range(200, 260)]
    links = spark.createDataFrame([*chain, *star, (7, 200), (3, 3)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {**{i: 100 for i in range(100, 141)}, **{i: 7 for i in [7, *range(200, 260)]}}
    assert connected_components(links.limit(0)).collect() == []


def test_groups_match_all_pairs(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(300)]
    rows = []
    for base in range(30):  # made-up texts with edited copies
        text = [rng.choice(words) for _ in range(rng.choice([1, 2, 3, 40, 200]))]
        for _ in range(4):
            copy = list(text)
            if rng.random() < 0.7:
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append((len(rows), " ".join(copy)))
    rows += [(500, None), (501, ""), (502, " \n\t"), (503, "ONE two"), (504, "one\ttwo"), (505, "Ä ä")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("fingerprint", F.lit("x"))
    got = {r["doc_id"]: r for r in sim.simhash_groups(docs).collect()}
    prints = {d: plain_fingerprint(t) for d, t in rows}
    assert {d: int(r["fingerprint"], 16) for d, r in got.items()} == prints
    expected = smallest_reachable(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert {d: r["component_id"] for d, r in got.items()} == expected
    assert sim.simhash_groups(docs.limit(0)).collect() == []


def test_crowded_values_and_unequal_thresholds_lose_no_link(spark):
    rng = random.Random(2)
    near = {rng.getrandbits(64) for _ in range(60)}
    for _ in range(6):  # a dense cloud around one value
        near |= {x ^ (1 << rng.randrange(64)) for x in list(near)[:60]}
    prints = {sim._signed(x): i for i, x in enumerate(sorted(near))}
    frame = spark.createDataFrame([(f, i) for f, i in prints.items()], "fingerprint long, rep long")
    by_rep = {i: f for f, i in prints.items()}
    expected = smallest_reachable(list(by_rep), lambda a, b: ((by_rep[a] ^ by_rep[b]) % 2**64).bit_count() <= 2)
    for crowd in (1, 64):
        found = {r["node"]: r["component"] for r in connected_components(
            sim.similar_fingerprints(frame, 2, crowd=crowd)).collect()}
        assert {n: found.get(n, n) for n in by_rep} == expected


def test_thresholds_avoid_expensive_partitions():
    assert sim.allot_thresholds([[0, 1, 40, 900], [0, 1, 40, 900], [0, 500, 9e4, 9e6], [0, 2, 50, 900]], 3) == [0, 0, -1, 0]
    assert sim.allot_thresholds([[0, 1, 5, 9], [0, 900, 9e4, 9e6]], 3) == [2, -1]
