"""Full-text search over policies, ranked by relevance (BM25)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from climetric.operators.materialize import materialize

WORD = r"[\p{L}\p{Nd}]+"
SATURATION, LENGTH_WEIGHT = 1.2, 0.75  # k1 and b of BM25


def words(text: Column) -> Column:
    """Lower-cased runs of letters and digits of any script."""
    return F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lower)


def times(term: str) -> Column:
    """How often the column ``words`` holds a word."""
    return F.size(F.filter("words", lambda word: word == term))


def search_policies(policies: DataFrame, search: str, k: int = 20) -> DataFrame:
    """The ``k`` policies that match the words of ``search`` best, best first.

    A word counts more if few policies have it, and less for each repetition and
    in long texts.  Every text is read once; what a score needs from the whole
    table is one number per search word, the number of texts and their mean
    length.  Equal scores go by region, year and index.
    """
    terms = policies.sparkSession.range(1).select(F.array_distinct(words(F.lit(search)))).first()[0]
    split = policies.select("ipcc_region", "year", "index", F.col("pays").alias("country"), "policy_type",
                            words(F.col("policy_raw")).alias("words")).withColumn("length", F.size("words"))
    found = materialize(split.filter(F.col("length") > 0).select(
        "ipcc_region", "year", "index", "country", "policy_type", "length",
        F.array(*map(times, terms)).cast("array<int>").alias("found")))
    holding = [F.count_if(F.col("found")[i] > 0) for i in range(len(terms))]
    number, mean, *held = found.agg(F.count("*"), F.avg("length"), *holding).first()
    score = F.lit(0.0)
    for i, n in enumerate(held):
        f = F.col("found")[i]
        weight = F.log(F.lit(1 + (number - n + 0.5) / (n + 0.5)))
        share = (1 - LENGTH_WEIGHT) + LENGTH_WEIGHT * F.col("length") / F.lit(mean)
        score = score + weight * (SATURATION + 1) * f / (f + SATURATION * share)
    order = [F.desc(F.round("score", 9)), "ipcc_region", "year", "index"]
    best = found.withColumn("score", score).filter(F.col("score") > 0).orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "ipcc_region", "year", "index",
                       "country", "policy_type", "score")
