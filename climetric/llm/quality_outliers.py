"""Quality rules: plain limits, then robust multivariate outliers per language and source.

Each text gives a vector of transformed statistics.  For every language and
source the minimum-covariance-determinant estimate finds the centre and spread
of the most concentrated part of the documents: starting from medians, it keeps
the share of documents nearest to the centre, computes their mean and
covariance anew, and repeats.  Documents too far away by Mahalanobis distance
are rejected.  Junk therefore can't shift the yardstick it is measured with.

A language and source with so few documents that one outlier would be among
those kept is measured against its whole language, or against all documents if
the language has as few.

A language and source may hold a third of all documents: its sums, medians and
distance limits come from partial aggregates, never from one task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from climetric.operators.materialize import materialize

GROUP = ["lang", "source"]
SPACES = re.compile(r"[ \t-\r]+")
SYMBOLS = re.compile(r"[#*$%&|<>]")
LINE_WORD = re.compile(r"[^ \t-\r]")
STATS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
#: Least spread (standard deviation) of each transformed statistic that counts as normal variation.
FEATURES = {"word_length": 0.08, "symbols": 0.02, "dup_lines": 0.10, "repeats": 0.12}
NAMES = list(FEATURES)


def repeated_words(words: list[str]) -> int:
    """Words that lie in a window of three words found at least twice in the text."""
    if len(words) < 4:
        return 0
    numbers: dict[str, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    pairs = np.unique(ids[:-1] * len(numbers) + ids[1:], return_inverse=True)[1]
    _, window, times = np.unique(pairs[:-1] * len(numbers) + ids[2:], return_inverse=True, return_counts=True)
    again = times[window] > 1
    covered = np.zeros(len(words), dtype=bool)
    for k in range(3):
        covered[k:len(words) - 2 + k] |= again
    return int(covered.sum())


def text_stats(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, repeated lines and repeated words; a null text has none."""
    text = text or ""
    words = [w for w in SPACES.split(text) if w]
    lines = [line for line in text.split("\n") if LINE_WORD.search(line)]
    return (len(words), sum(map(len, words)), len(SYMBOLS.findall(text)),
            len(lines) - len(set(lines)), repeated_words(words))


def with_text_stats(docs: DataFrame) -> DataFrame:
    """``doc_id``, language, source and the statistics of each whole text."""
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in STATS.split(", ")]
        for batch in batches:
            found = pd.DataFrame([text_stats(t) for t in batch["text"]], columns=names)
            yield pd.concat([batch[["doc_id", *GROUP]].reset_index(drop=True), found], axis=1)

    return docs.select("doc_id", *GROUP, "text").mapInPandas(
        measure, f"doc_id long, lang string, source string, {STATS}")


def _features() -> list[Column]:
    words = F.greatest("n_words", F.lit(1))
    share = {"symbols": F.col("n_symbols") / F.greatest("word_chars", F.lit(1)),
             "dup_lines": F.col("n_dup_lines") / words * 10,
             "repeats": F.col("n_repeat_words") / words}
    return [F.log((F.col("word_chars") + 1) / words).alias("word_length"),
            *(F.sqrt(v).alias(k) for k, v in share.items())]


def _distance() -> Column:
    """Squared Mahalanobis distance to ``centre`` under ``precision``, both arrays of the group."""
    gap = [F.col(n) - F.col("centre")[i] for i, n in enumerate(NAMES)]
    size = len(NAMES)
    return sum(((gap[i] * gap[j] * F.col("precision")[i * size + j]) for i in range(size) for j in range(size)),
               F.lit(0.0))


@F.pandas_udf(ArrayType(DoubleType()))
def _precision(covariance: pd.Series) -> pd.Series:
    """Inverse of each covariance, whose spread is at least that of normal variation."""
    floor = np.diag(np.square(list(FEATURES.values())))
    size = len(FEATURES)
    return covariance.map(lambda c: np.linalg.inv(np.reshape(c, (size, size)) + floor).ravel())


def _with_group(rows: DataFrame, groups: DataFrame, how: str = "inner", most_broadcast: int = 10_000) -> DataFrame:
    """Join the estimates of each group: broadcast while they are few, else a join that splits hot groups."""
    few = groups.limit(most_broadcast + 1).count() <= most_broadcast
    return rows.join(F.broadcast(groups) if few else groups, "unit", how)


def _estimate(rows: DataFrame, scale: float) -> DataFrame:
    """Mean and precision of each group's rows."""
    size = len(NAMES)
    means = [F.avg(n).alias(f"m{i}") for i, n in enumerate(NAMES)]
    cross = [F.avg(F.col(NAMES[i]) * F.col(NAMES[j])).alias(f"c{i}_{j}") for i in range(size) for j in range(i, size)]
    covariance = F.array(*((F.col(f"c{min(i, j)}_{max(i, j)}") - F.col(f"m{i}") * F.col(f"m{j}")) * scale
                           for i in range(size) for j in range(size)))
    return materialize(rows.groupBy("unit").agg(*means, *cross).select(
        "unit", F.array(*(F.col(f"m{i}") for i in range(size))).alias("centre"),
        _precision(covariance).alias("precision")))


def robust_estimates(rows: DataFrame, kept_share: float, steps: int) -> DataFrame:
    """Minimum-covariance-determinant centre and precision of each ``unit``.

    Every step keeps the ``kept_share`` of a group's rows that lie nearest, which
    can't raise the determinant of their covariance.
    """
    medians = rows.groupBy("unit").agg(
        F.array(*(F.percentile_approx(n, 0.5, 1000) for n in NAMES)).alias("centre"))
    unit = [float(i == j) / list(FEATURES.values())[i] ** 2 for i in range(len(NAMES)) for j in range(len(NAMES))]
    found = materialize(medians.withColumn("precision", F.array(*map(F.lit, unit))))
    for _ in range(steps):
        measured = _with_group(rows, found).withColumn("distance", _distance()).drop("centre", "precision")
        limits = materialize(measured.groupBy("unit").agg(
            F.percentile_approx("distance", kept_share, 1000).alias("limit")))
        nearest = _with_group(measured, limits).filter(F.col("distance") <= F.col("limit"))
        # Rows near the centre vary less than all rows: scale up to what a normal distribution would have.
        found = _estimate(nearest, scale=1.0 / kept_share ** 2)
    return found


def _wider_units(passed: DataFrame, least: int) -> DataFrame:
    """``unit`` and ``wider`` of each unit under ``least`` rows: its language, or all if that has as few."""
    counts = materialize(passed.groupBy("unit", "language").agg(F.count("*").alias("n")))
    languages = counts.groupBy("language").agg(F.sum("n").alias("n_language"))
    return materialize(counts.filter(F.col("n") < least).join(languages, "language").select(
        "unit", F.when(F.col("n_language") >= least, F.col("language")).otherwise("all").alias("wider")))


def quality_verdicts(docs: DataFrame, kept_share: float = 0.75, steps: int = 3,
                     furthest: float = 60.0) -> DataFrame:
    """Statistics of every document and whether it is kept.

    Returns ``doc_id``, the five statistics of its whole text, ``base_failed``
    (under 50 words, or over half of the words repeated), ``distance`` (squared
    Mahalanobis distance from its language and source, or from its language or
    all documents where those are too few; null where the plain limits already
    failed) and ``kept``.  ``furthest`` is the largest distance
    kept; it is wide, so that only clear outliers go.  A null text is an empty
    one and fails; null languages or sources form groups of their own.
    """
    stats = materialize(with_text_stats(docs).withColumn(
        "base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))))
    unit = F.to_json(F.struct(*GROUP)).alias("unit")
    passed = materialize(stats.filter(~F.col("base_failed")).select(
        "doc_id", unit, F.concat(F.lit("language "), F.to_json(F.struct("lang"))).alias("language"), *_features()))
    wider = _wider_units(passed, ceil(1 / (1 - kept_share) - 1e-9))
    yardstick = passed
    if not wider.isEmpty():
        wanted = wider.select("wider").distinct()
        for name in (F.col("language"), F.lit("all")):
            yardstick = yardstick.unionByName(
                passed.withColumn("unit", name).join(wanted, F.col("unit") == F.col("wider"), "left_semi"))
        passed = _with_group(passed, wider, "left").withColumn("unit", F.coalesce("wider", "unit"))
    far = (_with_group(passed, robust_estimates(yardstick, kept_share, steps))
           .select(F.col("doc_id").alias("measured_id"), _distance().alias("distance")))
    return (stats.join(far, F.col("doc_id") == F.col("measured_id"), "left")
            .select("doc_id", *(c.split()[0] for c in STATS.split(", ")), "base_failed", "distance",
                    (~F.col("base_failed") & (F.col("distance") <= furthest)).alias("kept")))
