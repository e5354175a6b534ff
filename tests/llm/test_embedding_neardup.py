"""Embedding links against all cosines; recall of the lattice search."""

import numpy as np
from pyspark.sql import functions as F

from climetric.llm.embedding_neardup import candidates, embedding_groups, nearest_lattice_point


def test_lattice_decoder_finds_the_nearest_point():
    rng = np.random.default_rng(9)
    points = rng.normal(0, 2, (300, 8))
    found = nearest_lattice_point(points)
    doubled = (2 * found).astype(int)
    assert (np.ptp(doubled % 2, axis=1) == 0).all() and (found.sum(axis=1) % 2 == 0).all()
    # No lattice point lies closer than the covering radius allows.
    assert (((points - found) ** 2).sum(axis=1) <= 1 + 1e-9).all()


def test_links_against_brute_force(spark):
    rng = np.random.default_rng(10)
    rows = []
    for _ in range(150):  # made-up clusters around cosines of 0.95 and above
        centre = rng.normal(size=64)
        for _ in range(rng.integers(1, 8)):
            rows.append(centre * rng.uniform(0.5, 2) + rng.normal(size=64) * rng.uniform(0, 0.22))
    rows = [*rows, rows[0], rows[0], rows[5]]
    data = [(i, [float(x) for x in r]) for i, r in enumerate(rows)]
    odd = [None, [], [0.0] * 64, [float("nan")] * 64, [float("inf")] + [1.0] * 63, [None] + [1.0] * 63, [1.0, 2.0], [2.0, 4.0]]
    data += [(10_000 + i, v) for i, v in enumerate(odd)]
    frame = spark.createDataFrame(data, "vec_id long, embedding array<double>").withColumn("size", F.lit("clash"))
    got = {r["vec_id"]: r for r in embedding_groups(frame).collect()}
    assert len(got) == len(data)
    unit = np.array(rows) / np.linalg.norm(rows, axis=1)[:, None]
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    found = np.array([got[i]["n_links"] for i in range(len(rows))])
    assert (found <= links).all() and found.sum() >= 0.97 * links.sum()
    assert [got[10_000 + i]["n_links"] for i in range(8)] == [0] * 6 + [1, 1]
    assert got[10_007]["component_id"] == 10_006 and not got[10_007]["kept"] and got[10_000]["kept"]
    assert embedding_groups(frame.limit(0)).collect() == []


def test_few_unrelated_vectors_are_compared(spark):
    vectors = np.random.default_rng(12).normal(size=(3000, 64))
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    frame = spark.createDataFrame([(i, u.tolist()) for i, u in enumerate(unit)], "id long, unit array<double>")
    assert candidates(frame, 0.95, tables=12, probes=6, scale=1.0).count() < 300  # cells alone bring together over 10,000
