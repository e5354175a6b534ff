"""Near-duplicate texts by SimHash, found through a generalised pigeonhole search.

Bits that tend to agree with each other are grouped into the same partition of
the fingerprint.  Two fingerprints within ``d`` bits must agree, up to that
partition's own threshold, in one of the partitions as long as the thresholds
plus one add up to ``d + 1``; a small dynamic programme deals out the
thresholds so that the expected number of candidates is least.  Partition
values that are shared by very many fingerprints are not paired off: their
fingerprints meet at the points halfway between them instead, which is exact
as well and grows in proportion to their number.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climetric.llm.components import connected_components
from climetric.operators.materialize import materialize

BITS = 64
HASH_SEED = 42
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Signed 64-bit SimHash of a text's word shingles; zero for a text without words.

    A-Z are lower-cased and words are separated by ASCII white space.  A bit is
    set if more than half of the shingles' hashes have it.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    last = max(1, len(words) - shingle_words + 1)
    votes = np.zeros(BITS, dtype=np.int64)
    for start in range(0, last, SHINGLES_AT_ONCE):
        stop = min(last, start + SHINGLES_AT_ONCE)
        runs = zip(*(words[start + k:stop + k] for k in range(shingle_words)), strict=False)
        shingles = map(b" ".join, runs) if len(words) >= shingle_words else [b" ".join(words)]
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), dtype="<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    packed = np.packbits(2 * votes > last, bitorder="little")
    return int(packed.view("<i8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``(doc_id, fingerprint)`` of every document, as signed longs."""
    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"],
                                "fingerprint": [fingerprint(t, shingle_words) for t in batch["text"]]})

    return docs.select("doc_id", "text").mapInPandas(hashed, "doc_id long, fingerprint long")


def _bit_agreement(prints: DataFrame) -> np.ndarray:
    """Absolute correlation of every two fingerprint bits, over all fingerprints."""
    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((BITS + 1, BITS + 1))
        for batch in batches:
            raw = batch["fingerprint"].to_numpy("<i8").view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(raw, axis=1, bitorder="little").astype(np.float64)
            bits = np.hstack([bits, np.ones((len(bits), 1))])
            total += bits.T @ bits
        yield pd.DataFrame({"cell": np.arange(total.size), "n": total.ravel()})

    cells = (prints.select("fingerprint").mapInPandas(products, "cell int, n double")
             .groupBy("cell").agg(F.sum("n").alias("n")).collect())  # 65 x 65 rows at any size
    counts = np.zeros((BITS + 1) ** 2)
    for row in cells:
        counts[row["cell"]] = row["n"]
    counts = counts.reshape(BITS + 1, BITS + 1)
    share = counts[:BITS, BITS] / max(counts[BITS, BITS], 1)
    joint = counts[:BITS, :BITS] / max(counts[BITS, BITS], 1) - np.outer(share, share)
    spread = np.sqrt(np.maximum(np.diag(joint), 1e-12))
    return np.abs(joint / np.outer(spread, spread))


def group_bits(agreement: np.ndarray, partitions: int) -> list[list[int]]:
    """Deal the bits into equal partitions, each grown around its most correlated bits."""
    free, groups = set(range(len(agreement))), []
    for k in range(partitions):
        size = len(free) // (partitions - k)
        seed = max(free, key=lambda b: (agreement[b, sorted(free)].sum(), -b))
        group = [seed]
        free.remove(seed)
        while len(group) < size:
            best = max(free, key=lambda b: (agreement[b, group].sum(), -b))
            group.append(best)
            free.remove(best)
        groups.append(sorted(group))
    return groups


def allot_thresholds(costs: list[list[float]], total: int) -> list[int]:
    """Thresholds (-1: not searched) with the least cost whose values plus one add up to ``total``.

    ``costs[i][e]`` is the expected number of candidates of partition ``i``
    when ``e`` = threshold + 1.
    """
    best: list[tuple[float, list[int]]] = [(0.0, [])] + [(float("inf"), [])] * total
    for cost in costs:
        best = [min(((best[s - e][0] + cost[e], [*best[s - e][1], e - 1])
                     for e in range(s + 1)), key=lambda x: x[0]) for s in range(total + 1)]
    return best[total][1]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >= 1 << (BITS - 1) else value


def _flips(bits: list[int], most: int) -> list[int]:
    """Masks that flip up to ``most`` of ``bits``."""
    return [_signed(sum(1 << b for b in chosen))
            for n in range(most + 1) for chosen in combinations(bits, n)]


def _values(prints: DataFrame, parts: list[tuple[int, int]]) -> DataFrame:
    """One row for each fingerprint and partition, with the partition's bits."""
    entries = [F.struct(F.lit(k).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("value"))
               for k, mask in parts]
    return prints.select("fingerprint", "rep", F.inline(F.array(*entries)))


def similar_fingerprints(prints: DataFrame, max_bits: int, crowd: int = 64) -> DataFrame:
    """Links ``(a, b)`` that join all fingerprints within ``max_bits`` of each other.

    ``prints(fingerprint, rep)`` has distinct fingerprints.  The links are
    between the ``rep`` ids and connect exactly what all pairs within the
    distance would connect.  ``max_bits`` is even.  A partition value that over
    ``crowd`` fingerprints share is searched by halfway points.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    count = max(prints.count(), 2)
    partitions = min(max(2, BITS // int(np.ceil(np.log2(count)) + 1)), max_bits + 2)
    groups = group_bits(_bit_agreement(prints), partitions)
    masks = [(k, _signed(sum(1 << b for b in bits))) for k, bits in enumerate(groups)]
    repeated = _values(prints, masks).groupBy("part", "value").count()
    # A crowded value costs each of its fingerprints no more than its halfway points.
    met = F.sum(F.col("count").cast("double") * F.least("count", F.lit(crowd + 1)))
    expected = {r["part"]: r["met"] for r in repeated.groupBy("part").agg(met.alias("met")).collect()}
    costs = [[0.0] + [expected.get(k, 0.0) * len(_flips(bits, e)) for e in range(max_bits + 1)]
             for k, bits in enumerate(groups)]
    thresholds = allot_thresholds(costs, max_bits + 1)

    searched = [(k, mask) for k, mask in masks if thresholds[k] >= 0]
    index = _values(prints, searched)
    crowded = materialize(index.groupBy("part", "value").count()
                          .filter(F.col("count") > crowd).select("part", "value", F.lit(True).alias("crowded")))
    probes = index
    if any(t > 0 for t in thresholds):
        flips = F.create_map(*(x for k, _ in searched for x in
                               (F.lit(k), F.array(*map(F.lit, _flips(groups[k], thresholds[k]))))))
        probes = (index.withColumn("flip", F.explode(flips[F.col("part")]))
                  .withColumn("value", F.col("value").bitwiseXOR(F.col("flip"))).drop("flip"))
    probes = materialize(probes.join(crowded, ["part", "value"], "left"))

    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other")))
    other = index.join(crowded, ["part", "value"], "left_anti").select(
        "part", "value", F.col("fingerprint").alias("other"), F.col("rep").alias("b"))
    paired = (probes.filter(F.col("crowded").isNull()).join(other, ["part", "value"])
              .filter((F.col("fingerprint") != F.col("other")) & (distance <= max_bits))
              .select(F.col("rep").alias("a"), "b"))

    halfway = F.array(*map(F.lit, _flips(list(range(BITS)), max_bits // 2)))
    points = (probes.filter("crowded").select("fingerprint", "rep").distinct()
              .select("rep", F.explode(halfway).alias("flip"), "fingerprint")
              .select("rep", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("point")))
    # At most as many fingerprints as there are flips lie around one point.
    met = (points.groupBy("point").agg(F.collect_list("rep").alias("reps")).filter(F.size("reps") > 1)
           .select(F.array_min("reps").alias("a"), F.explode("reps").alias("b")))
    return paired.unionByName(met.filter(F.col("a") != F.col("b")).distinct())


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Returns ``doc_id``, ``fingerprint`` (16 lower-case hex digits) and
    ``component_id``, the smallest ``doc_id`` reachable over links between
    fingerprints that differ in ``max_bits`` bits or fewer.  A null or empty
    text has fingerprint zero and links like any other; a table without rows
    gives none.  Other columns are ignored.
    """
    prints = materialize(with_fingerprints(docs, shingle_words))
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("rep")))
    groups = connected_components(similar_fingerprints(distinct, max_bits))
    joined = materialize(distinct.join(groups.withColumnRenamed("node", "rep"), "rep", "left")
                         .select("fingerprint", F.coalesce("component", "rep").alias("component_id")))
    return prints.join(joined, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
