"""Year-offset operators: previous-year pairing and year-band joins.

Band joins (same key, years within a window) are rewritten as equi-joins on
(key, year) after exploding the smaller side over the few offsets of the band.
Both sides are first reduced to counts per (key, year, label), so a country
with many rows multiplies counts instead of materialising every raw pair.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F


def with_previous_year(df: DataFrame, keys: Sequence[str], measures: Sequence[str],
                       year: str = "year", prefix: str = "prev_") -> DataFrame:
    """Pair each (keys, year) row with the same keys' row of year - 1.

    The input must be unique per (keys, year).  Rows whose keys have no row
    for year - 1 (first years, years after a gap) and rows with NULL keys or
    year are dropped.  ``lag`` over a sorted window reads the input once; the
    gap check keeps it from reaching across missing years.
    """
    w = Window.partitionBy(*keys).orderBy(year)
    not_null = F.col(year).isNotNull()
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    paired = df.filter(not_null).select(
        "*",
        F.lag(year).over(w).alias("_prev_year"),
        *[F.lag(m).over(w).alias(f"{prefix}{m}") for m in measures],
    )
    return paired.filter(F.col("_prev_year") == F.col(year).cast("bigint") - 1).drop("_prev_year")


def with_previous_value(df: DataFrame, keys: Sequence[str], measure: str, year: str = "year",
                        prefix: str = "prev_") -> DataFrame:
    """Add the same keys' ``measure`` of year - 1, NULL when that year is absent; keeps every row.

    The input must be unique per (keys, year) with non-NULL keys and year.
    """
    w = Window.partitionBy(*keys).orderBy(year)
    follows = F.lag(year).over(w) == F.col(year).cast("bigint") - 1
    return df.withColumn(f"{prefix}{measure}", F.when(follows, F.lag(measure).over(w)))


def offsets(lo: int, hi: int):
    """Array column of the integer offsets lo..hi inclusive."""
    return F.sequence(F.lit(lo), F.lit(hi))


def band_weighted_mean(left: DataFrame, right: DataFrame, key: str, lo: int, hi: int,
                       group: Sequence[str], left_weight: str = "n", right_weight: str = "n",
                       residual=None) -> DataFrame:
    """Mean of (right.year - left.year) over all pairs with the same key and lo <= gap <= hi.

    ``left`` and ``right`` hold counts per (key, year, labels) in their weight
    columns; each pair of count rows stands for ``n_left * n_right`` raw pairs.
    ``residual`` is an optional extra predicate on the joined row.
    Returns ``group`` columns plus ``avg_delay_years`` for groups with a pair.
    """
    exploded = left.select("*", F.explode(offsets(lo, hi)).alias("_gap")).withColumn(
        "_target_year", F.col("year").cast("bigint") + F.col("_gap"))
    r = right.withColumnRenamed("year", "_target_year").withColumnRenamed(right_weight, "_rw")
    l = exploded.withColumnRenamed(left_weight, "_lw")
    joined = l.join(r, [key, "_target_year"])
    if residual is not None:
        joined = joined.filter(residual)
    pairs = F.col("_lw") * F.col("_rw")
    return joined.groupBy(*group).agg(
        (F.sum(pairs * F.col("_gap")) / F.sum(pairs)).cast("double").alias("avg_delay_years"))
