"""Approximate aggregates for large scans: sketches instead of exact state."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from climetric.functions.text import strip_whitespace
from climetric.operators.temperature import aggregate_kept


GROUP = ["region", "country", "year"]


def approx_distinct_cities_by_country_year(lines: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """Sketched number of distinct (state, city) with kept readings per (region, country, year).

    The sketch lists the values themselves while they are few, so small groups
    are exact and take little memory.
    """
    city = F.concat_ws("\u0001", F.coalesce("state", F.lit("")), F.coalesce("city", F.lit("")))
    sketch = aggregate_kept(
        lines, GROUP, approx_cities=lambda kept: F.hll_sketch_estimate(
            F.hll_sketch_agg(F.when(kept.isNotNull(), city), log2_buckets)))
    return sketch.select(*GROUP, "approx_cities")


def approx_temperature_quantiles_by_country_year(lines: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Median and 90th percentile of kept readings per group from a quantile sketch.

    ``accuracy`` 1000 bounds the rank error by n/1000.
    """
    sketch = aggregate_kept(lines, GROUP, _q=lambda kept: F.percentile_approx(kept, [0.5, 0.9], accuracy))
    return sketch.select(*GROUP, "readings", F.col("_q")[0].alias("median_temp"),
                         F.col("_q")[1].alias("p90_temp"))


def approx_top_event_names(events: DataFrame, top: int = 20, min_share: float = 0.01) -> DataFrame:
    """Most frequent normalised event names.

    Counts per name come from a hash aggregation that combines map-side, so a
    dominant name costs one row per task before the shuffle.  Names below
    ``min_share`` of all named events are never returned.
    """
    names = (
        events.select(F.lower(strip_whitespace("eventname")).alias("name"))
        .filter(F.col("name").isNotNull() & (F.col("name") != ""))
    )
    counts = names.groupBy("name").agg(F.count("*").alias("approx_count"))
    total = names.select(F.count("*")).scalar()
    return (
        counts.filter(F.col("approx_count") >= total * F.lit(min_share))
        .orderBy(F.desc("approx_count"), F.asc("name"))
        .limit(top)
    )
