"""Exact search for the largest inner products with trees of metric nodes (M-trees).

Vectors are sorted by the nearest of a few pivots and their distance from it,
and each batch of neighbours becomes a tree.  A node has a routing vector, the
radius that covers everything below it and its distance from the parent's
routing vector; its leaves are pages of vectors with their own distances.  A
query visits the most promising page first.  With c a routing vector, no
product below its node exceeds q.c + |q| * radius; by the triangle inequality
the parent's product and the stored distance bound q.c itself, so most products
are never computed.  The search ends when no page can improve the result.

Queries are first searched in the tree that holds them, which gives each a
score to beat.  Then every block of queries meets every group of trees, each
pair in a task of its own, so neither queries nor vectors are ever gathered.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from climetric.operators.materialize import materialize

PIVOTS = 64           # they order the vectors; the result doesn't depend on them
PAGE = 256            # most vectors of a leaf
CHILDREN = 8
TREE_GROUP = 20_000   # vectors and queries that meet in one task, about
QUERY_BLOCK = 4_000
SLACK = 0.5           # bounds are rounded, products are whole numbers


class Tree(NamedTuple):
    rows: np.ndarray       # what identifies a vector, even if ids repeat
    ids: np.ndarray
    vectors: np.ndarray    # those below a node stand together
    distances: np.ndarray  # from the routing vector of the leaf
    nodes: np.ndarray      # routing vector, radius, distance from the parent's, first, last, first child, children


class Best(NamedTuple):
    """The best vectors so far: highest scores first, smaller ids first among equals."""
    scores: np.ndarray
    ids: np.ndarray

    def merged(self, scores: np.ndarray, ids: np.ndarray, k: int) -> Best:
        scores, ids = np.append(self.scores, scores), np.append(self.ids, ids)
        order = np.lexsort((ids, -scores))[:k]
        return Best(scores[order], ids[order])


NOTHING = Best(np.empty(0), np.empty(0, dtype=np.int64))


def _halves(vectors: np.ndarray, rows: np.ndarray, times: int) -> list[np.ndarray]:
    """Cut rows into 2 ** times equal parts, each time across the line between two distant vectors."""
    if not times or len(rows) < 2:
        return [rows]
    own = vectors[rows]
    one = own[np.square(own - own.mean(axis=0)).sum(axis=1).argmax()]
    other = own[np.square(own - one).sum(axis=1).argmax()]
    order = rows[np.argsort(own @ (other - one), kind="stable")]
    middle = len(rows) // 2
    return _halves(vectors, order[:middle], times - 1) + _halves(vectors, order[middle:], times - 1)


def build_tree(rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> Tree:
    """The tree over vectors of one length."""
    def routing(part: np.ndarray) -> int:
        return part[np.square(vectors[part] - vectors[part].mean(axis=0)).sum(axis=1).argmin()]

    def away(part: np.ndarray, centre: int) -> np.ndarray:
        return np.sqrt(np.square(vectors[part] - vectors[centre]).sum(axis=1))

    order, distances = np.arange(len(ids)), np.zeros(len(ids))
    centre = routing(order)
    nodes: list[list[float]] = [[centre, away(order, centre).max(), 0.0, 0, len(ids), 0, 0]]
    for node in nodes:  # grows while it is read: level by level, children side by side
        centre, first, last = node[0], node[3], node[4]
        below = order[first:last].copy()
        if len(below) <= PAGE:
            distances[first:last] = away(below, centre)
            continue
        parts = _halves(vectors, below, CHILDREN.bit_length() - 1)
        node[5:] = len(nodes), len(parts)
        for part in parts:
            order[first:first + len(part)] = part
            own = routing(part)
            nodes.append([own, away(part, own).max(), away(np.array([own]), centre)[0],
                          first, first + len(part), 0, 0])
            first += len(part)
    place = np.empty(len(ids), dtype=np.int64)
    place[order] = np.arange(len(ids))
    table = np.array(nodes)
    table[:, 0] = place[table[:, 0].astype(np.int64)]
    return Tree(rows[order], ids[order], vectors[order], distances, table)


def _node_bounds(tree: Tree, queries: np.ndarray, lengths: np.ndarray, lowest: np.ndarray
                 ) -> tuple[np.ndarray, np.ndarray]:
    """For each query and node: the product with its routing vector, and the most that anything below it can reach.

    Where a node above is hopeless, or the stored distances show that this one is, nothing is computed.
    """
    radius, away = tree.nodes[:, 1], tree.nodes[:, 2]
    routing, first_child, children = tree.nodes[:, [0, 5, 6]].astype(np.int64).T
    products = np.full((len(queries), len(tree.nodes)), -np.inf)
    products[:, 0] = queries @ tree.vectors[routing[0]]
    for node in np.flatnonzero(children):
        below = np.arange(first_child[node], first_child[node] + children[node])
        reach = products[:, node] + lengths * (away[below] + radius[below]).max() + SLACK
        asking = np.flatnonzero(reach >= lowest)
        if len(asking):
            products[np.ix_(asking, below)] = queries[asking] @ tree.vectors[routing[below]].T
    return products, products + np.outer(lengths, radius) + SLACK


def search(tree: Tree, rows: np.ndarray, queries: np.ndarray, beat: np.ndarray, best: list[Best], k: int) -> None:
    """Add to each query's ``best`` what the tree has among the ``k`` largest products with other rows.

    Vectors with a product below the query's ``beat`` may be missing.  Queries go
    from page to page, each to its most promising one first; those that meet on
    a page are compared with it together.
    """
    def score_to_beat(query: int) -> float:
        return max(beat[query], best[query].scores[-1]) if len(best[query].scores) == k else beat[query]

    lengths = np.sqrt(np.square(queries).sum(axis=1)) * (1 + 1e-9)
    lowest = np.array([score_to_beat(query) for query in range(len(queries))])
    products, bounds = _node_bounds(tree, queries, lengths, lowest)
    pages = np.flatnonzero(tree.nodes[:, 6] == 0)
    order = pages[np.argsort(-bounds[:, pages], axis=1)]
    for page_of in order.T:
        waiting = np.flatnonzero(bounds[np.arange(len(queries)), page_of] >= lowest)
        if not len(waiting):
            break
        for page in np.unique(page_of[waiting]):
            asking = waiting[page_of[waiting] == page]
            first, last = tree.nodes[page, 3:5].astype(np.int64)
            reach = (lowest[asking] - products[asking, page] - SLACK) / np.maximum(lengths[asking], 1e-300)
            near = first + np.flatnonzero(tree.distances[first:last] >= reach.min())
            scores = queries[asking] @ tree.vectors[near].T
            good = (scores >= lowest[asking, None]) & (tree.rows[near] != rows[asking, None])
            for at in np.flatnonzero(good.any(axis=1)):
                query, chosen = asking[at], good[at]
                best[query] = best[query].merged(scores[at, chosen], tree.ids[near[chosen]], k)
                lowest[query] = score_to_beat(query)


def _trees(vectors: pd.DataFrame) -> Iterator[Tree]:
    """A tree for each label and vector length."""
    for _, rows in vectors.groupby(["tree", vectors["vector"].str.len()]):
        yield build_tree(rows["row"].to_numpy(), rows["vec_id"].to_numpy(),
                         np.stack(rows["vector"].to_numpy()).astype(np.float64))


def _sorted_by_pivot(vectors: DataFrame) -> DataFrame:
    """Spread vectors over partitions so that neighbours mostly stand together."""
    chosen = vectors.orderBy(F.xxhash64("vec_id")).limit(PIVOTS).select("vector").collect()
    pivots: dict[int, list[list[int]]] = {}
    for (vector,) in chosen:
        pivots.setdefault(len(vector), []).append(vector)

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, rows in batch.groupby(batch["vector"].str.len()):
                own = np.stack(rows["vector"].to_numpy()).astype(np.float64)
                near = np.array(pivots.get(width, [[0] * width]), dtype=np.float64)
                squares = np.square(own).sum(axis=1)[:, None] - 2 * own @ near.T + np.square(near).sum(axis=1)
                yield rows.assign(width=width, pivot=squares.argmin(axis=1), away=squares.min(axis=1))

    order = ("width", "pivot", "away", "vec_id")
    return (vectors.mapInPandas(placed, "vec_id long, vector array<long>, is_query boolean,"
                                        " width int, pivot int, away double")
            .repartitionByRange(*order).sortWithinPartitions(*order).select("vec_id", "vector", "is_query"))


def _with_score_to_beat(vectors: DataFrame, k: int) -> DataFrame:
    """Number the vectors, label the tree of each, and search every query in its own tree."""
    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            batch = batch.assign(tree=number, row=number + np.arange(len(batch)), beat=np.nan)
            number += len(batch)
            for tree in _trees(batch) if batch["is_query"].any() else ():
                asked = np.flatnonzero(np.isin(tree.rows, batch["row"][batch["is_query"]]))
                best = [NOTHING] * len(asked)
                search(tree, tree.rows[asked], tree.vectors[asked], np.full(len(asked), -np.inf), best, k)
                batch.loc[tree.rows[asked] - batch["row"].iloc[0], "beat"] = [
                    b.scores[-1] if len(b.scores) == k else -np.inf for b in best]
            yield batch

    return vectors.mapInPandas(searched, "vec_id long, vector array<long>, is_query boolean,"
                                         " tree long, row long, beat double")


def _search_trees(vectors: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """What each query of a block finds in a group of trees."""
    trees, found = list(_trees(vectors)), []
    for width, asked in queries.groupby(queries["vector"].str.len()):
        best = [NOTHING] * len(asked)
        own, rows = np.stack(asked["vector"].to_numpy()).astype(np.float64), asked["row"].to_numpy()
        for tree in trees:
            if tree.vectors.shape[1] == width:
                search(tree, rows, own, asked["beat"].to_numpy(), best, k)
        sizes = [len(b.ids) for b in best]
        found.append(pd.DataFrame({
            "row": np.repeat(rows, sizes), "query_id": np.repeat(asked["vec_id"].to_numpy(), sizes),
            "vec_id": np.concatenate([b.ids for b in best]),
            "score": np.concatenate([b.scores for b in best]).astype(np.int64)}))
    return pd.concat(found) if found else pd.DataFrame(columns=["row", "query_id", "vec_id", "score"], dtype=np.int64)


def largest_products(embeddings: DataFrame, queries: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """The ``k`` largest inner products of each query with all other vectors.

    ``embeddings`` has ``vec_id`` and ``embedding``; rows for which ``queries``
    holds are the queries.  Components are scaled and rounded down to whole
    numbers first, so that products are exact; they must stay below 2 ** 53.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, with
    smaller ids first among equal scores, and fewer rows if there are fewer
    vectors.  A vector that is null, empty or holds null or non-finite
    components takes no part, and vectors of different lengths don't meet.  Each
    row counts by itself: if an id has several rows, each is searched and found.
    """
    usable = (F.size("embedding") > 0) & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (
        F.abs(x) < float("inf")))
    vectors = embeddings.filter(usable & F.col("vec_id").isNotNull()).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
        F.coalesce(queries, F.lit(False)).alias("is_query"))
    planted = materialize(_with_score_to_beat(_sorted_by_pivot(vectors), k))
    asked = planted.filter("is_query")
    groups = 1 + planted.count() // TREE_GROUP
    blocks = 1 + asked.count() // QUERY_BLOCK

    def part(column: str, parts: int) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(parts)).cast("int")

    def each(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    # As many tasks as there are meetings, if the session allows: each takes long for its few bytes.
    tasks = min(groups * blocks, int(planted.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    trees = planted.select("tree", "row", "vec_id", "vector", part("tree", groups).alias("trees"),
                           each(blocks).alias("block")).repartition(tasks, "trees", "block")
    asked = asked.select("row", "vec_id", "vector", "beat", part("row", blocks).alias("block"),
                         each(groups).alias("trees")).repartition(tasks, "trees", "block")
    found = trees.groupBy("trees", "block").cogroup(asked.groupBy("trees", "block")).applyInPandas(
        lambda left, right: _search_trees(left, right, k), "row long, query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("row").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
