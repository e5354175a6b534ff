"""Keyed-table operators: one current row per primary key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F


def latest_by_key(df: DataFrame, keys: Sequence[str], order: str,
                  columns: Sequence[str] | None = None) -> DataFrame:
    """Keep, per key, the whole row with the highest ``order`` (last write wins).

    Implemented as ``max(struct(order, ...))`` per key: an aggregation with a
    partial step in every map task, so a hot key is reduced to one row per task
    before the shuffle instead of being sent whole to one task, as a window
    partitioned by the key would do.  With text in the payload Spark runs the
    aggregation sort-based (the buffer is not fixed-width); it spills instead
    of failing when a task's keys do not fit in memory.
    """
    payload = [c for c in (columns or df.columns) if c not in keys and c != order]
    winner = F.max(F.struct(F.col(order).alias("_order"), *[F.col(c) for c in payload]))
    return (
        df.groupBy(*keys)
        .agg(winner.alias("_w"))
        .select(*keys, *[F.col(f"_w.{c}").alias(c) for c in payload],
                F.col("_w._order").alias(order))
    )
