"""Near-duplicate embeddings through lattice hashing.

Each table projects the unit vectors to eight random dimensions and rounds them
to the nearest point of the E8 lattice, the densest packing there, so that its
cells are as round as cells can be.  Every vector is listed in its own cell and
looks into the neighbouring cells it lies closest to.  The more vectors there
are, the more of them share a cell by chance, so each comes with the sides of 64
random planes that it lies on, and only vectors on the same side of most planes
leave a cell together.  They are verified by their cosine in double precision.
Equal vectors are one
from the start and weighted by their number.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climetric.llm.components import connected_components
from climetric.operators.materialize import materialize

DIMENSIONS = 8
SEED = 20
PLANES = 64


def _neighbours() -> np.ndarray:
    """The 240 shortest E8 vectors: integers with two entries +-1, or all +-1/2 with an even number of minuses."""
    whole = [[(a if k == i else b if k == j else 0) for k in range(DIMENSIONS)]
             for i in range(DIMENSIONS) for j in range(i) for a in (1, -1) for b in (1, -1)]
    signs = 1 - 2 * np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
    return np.vstack([np.array(whole, dtype=float), signs[signs.prod(axis=1) == 1] / 2])


def nearest_even(points: np.ndarray) -> np.ndarray:
    """Nearest integer points with an even sum."""
    near = np.rint(points)
    gap = points - near
    rows = np.flatnonzero(near.sum(axis=1) % 2)
    worst = np.abs(gap[rows]).argmax(axis=1)
    near[rows, worst] += np.where(gap[rows, worst] >= 0, 1, -1)
    return near


def nearest_lattice_point(points: np.ndarray) -> np.ndarray:
    """Nearest E8 lattice point of each row."""
    whole, half = nearest_even(points), nearest_even(points - 0.5) + 0.5
    closer = ((points - half) ** 2).sum(axis=1) < ((points - whole) ** 2).sum(axis=1)
    return np.where(closer[:, None], half, whole)


def most_planes_between(cosine: float) -> int:
    """Of ``PLANES`` random planes, as many as lie between two vectors of that cosine in all but a few of a million cases."""
    apart = math.acos(max(-1.0, min(1.0, cosine))) / math.pi
    more = 0.0
    for n in range(PLANES, -1, -1):
        more += math.comb(PLANES, n) * apart ** n * (1 - apart) ** (PLANES - n)
        if more > 5e-6:
            return n
    return PLANES


def _cells(vectors: DataFrame, tables: int, probes: int, scale: float) -> DataFrame:
    """Rows (tab, cell, id, own, sides): each vector's own cell and the nearest others, in every table."""
    around = _neighbours()
    names = np.random.default_rng(SEED).integers(1, 1 << 62, DIMENSIONS) * 2 + 1

    def number(points: np.ndarray) -> np.ndarray:
        return ((2 * points).astype(np.int64) * names).sum(axis=-1)  # wraps around

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            unit = np.stack(batch["unit"].to_numpy())
            planes = np.random.default_rng(SEED + PLANES + unit.shape[1]).normal(size=(unit.shape[1], PLANES))
            sides = np.packbits(unit @ planes > 0, axis=1).view("i8").ravel()
            random = np.random.default_rng(SEED + unit.shape[1])
            for tab in range(tables):
                points = unit @ random.normal(0, scale, (unit.shape[1], DIMENSIONS))
                cell = nearest_lattice_point(points)
                toward = (points - cell) @ around.T
                best = np.argpartition(-toward, probes, axis=1)[:, :probes]
                cells = np.column_stack([number(cell), number(cell[:, None] + around[best])])
                yield pd.DataFrame({
                    "tab": tab, "cell": cells.ravel(), "id": np.repeat(batch["id"].to_numpy(), probes + 1),
                    "own": np.tile(np.arange(probes + 1) == 0, len(batch)), "sides": np.repeat(sides, probes + 1)})

    return vectors.select("id", "unit").mapInPandas(hashed, "tab int, cell long, id long, own boolean, sides long")


def candidates(vectors: DataFrame, cosine: float, tables: int, probes: int, scale: float) -> DataFrame:
    """Pairs ``(a, b)``, a < b, of ``vectors(id, unit)`` that share a cell and lie on the same side of most planes."""
    cells = materialize(_cells(vectors, tables, probes, scale))
    own = cells.filter("own").select("tab", "cell", F.col("id").alias("other"), F.col("sides").alias("other_sides"))
    between = F.bit_count(F.col("sides").bitwiseXOR(F.col("other_sides")))
    return (cells.join(own, ["tab", "cell"])
            .filter((F.col("id") != F.col("other")) & (between <= most_planes_between(cosine)))
            .select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct())


def similar_vectors(vectors: DataFrame, cosine: float, tables: int, probes: int, scale: float) -> DataFrame:
    """Pairs ``(a, b)``, a < b, of ``vectors(id, size, unit)`` with at least the given cosine."""
    met = candidates(vectors, cosine, tables, probes, scale)
    dot = F.aggregate(F.zip_with("unit_a", "unit_b", lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
    return (met.join(vectors.select(F.col("id").alias("a"), F.col("unit").alias("unit_a")), "a")
            .join(vectors.select(F.col("id").alias("b"), F.col("unit").alias("unit_b")), "b")
            .filter((F.size("unit_a") == F.size("unit_b")) & (dot >= cosine)).select("a", "b"))


def embedding_groups(embeddings: DataFrame, cosine: float = 0.95, tables: int = 12, probes: int = 6,
                     scale: float = 1.0) -> DataFrame:
    """Links and group of every vector of ``embeddings(vec_id, embedding)``.

    Returns ``vec_id``, ``n_links`` (other vectors with at least the given
    cosine), ``component_id`` (smallest id reachable by links) and ``kept``
    (whether it is the vector's own).  A vector that is null, zero or holds null
    or non-finite components links with nothing.  ``probes`` neighbouring cells
    are searched in each of ``tables`` tables; more of either raise recall.
    """
    values = F.transform("embedding", lambda x: x.cast("double"))
    length = F.sqrt(F.aggregate("values", F.lit(0.0), lambda total, x: total + x * x))
    usable = (F.size("embedding") > 0) & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (
        F.abs(x) < float("inf")))
    rows = (embeddings.filter(usable).select("vec_id", values.alias("values")).withColumn("length", length)
            .filter((F.col("length") > 0) & (F.col("length") < float("inf")))
            .select("vec_id", F.transform("values", lambda x: x / F.col("length")).alias("unit")))
    by_width = materialize(rows.groupBy("unit").agg(F.min("vec_id").alias("id"), F.count("*").alias("size")))
    widths = [r[0] for r in by_width.select(F.size("unit")).distinct().collect()]  # one as a rule
    links = [similar_vectors(by_width.filter(F.size("unit") == w), cosine, tables, probes, scale) for w in widths]
    found = embeddings.select("vec_id")
    if not links:
        return found.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                            F.lit(True).alias("kept"))
    pairs = links[0]
    for more in links[1:]:
        pairs = pairs.unionByName(more)
    pairs = materialize(pairs)
    sizes = by_width.select(F.col("id").alias("b"), "size")
    linked = (pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
              .join(sizes, "b").groupBy(F.col("a").alias("id")).agg(F.sum("size").alias("others")))
    groups = connected_components(pairs).withColumnRenamed("node", "id")
    classes = (by_width.join(linked, "id", "left").join(groups, "id", "left")
               .select("unit", (F.coalesce("others", F.lit(0)) + F.col("size") - 1).alias("n_links"),
                       F.coalesce("component", "id").alias("component_id")))
    members = rows.join(classes, "unit").drop("unit")
    return found.join(members, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"))
