"""Near-duplicate policy texts: exact Jaccard similarity join with prefix filtering.

Texts are compared as sets of word 3-shingles.  Verbatim copies are first
collapsed to one text (with its number of records), and each is paired with the
first record of that text only, so a text repeated many times never produces a
quadratic number of pairs.  Candidate pairs of different texts then come
from a prefix-filtering join: with all shingles ordered globally by rarity, two
sets with Jaccard similarity >= t must share k shingles among the first
``n - ceil(t * n) + k`` of each, and their sizes must lie within a factor t of
each other.  Usual phrases bring many texts together once, but seldom
``MEETINGS`` times, so few others than near copies are left for the exact
comparison of whole sets.  The result is the complete set of pairs above the
threshold.
"""

from __future__ import annotations

from pyspark.ml.feature import NGram
from pyspark.sql import DataFrame, Window, functions as F

from climetric.operators.materialize import materialize

SHINGLE_WORDS = 3
#: Shingles that two texts must share among their rarest ones; short texts may have fewer.
MEETINGS = 5


def text_shingles(records: DataFrame, text_col: str = "policy_raw", id_col: str = "record_no") -> DataFrame:
    """Distinct texts with their shingle sets: first_record, copies, reissued_text, shingles (hashed, sorted), n.

    ``reissued_text`` is the text itself where several records carry it, else NULL.
    A text of fewer than three words is one shingle; blank texts are left out.
    Word 3-shingles come from Spark ML's ``NGram`` transformer; each shingle is
    hashed to 64 bits so the sets stay compact in joins.
    """
    texts = (
        records.filter(F.col(text_col).rlike(r"\S"))
        .groupBy(F.col(text_col).alias("text"))
        .agg(F.min(id_col).alias("first_record"), F.count("*").alias("copies"))
        .withColumn("words", F.split(F.lower(F.trim(F.col("text"))), r"\s+"))
    )
    grams = NGram(n=SHINGLE_WORDS, inputCol="words", outputCol="grams").transform(texts)
    whole = F.array(F.array_join("words", " "))
    hashed = F.array_sort(F.array_distinct(F.transform(
        F.when(F.size("grams") > 0, F.col("grams")).otherwise(whole), lambda g: F.xxhash64(g))))
    return (
        grams.select("first_record", "copies", F.when(F.col("copies") > 1, F.col("text")).alias("reissued_text"),
                     hashed.alias("shingles"))
        .withColumn("n", F.size("shingles"))
    )


def candidate_pairs(texts: DataFrame, threshold: float) -> DataFrame:
    """Pairs (record_a, record_b) of ``text_shingles`` that share enough of their rarest shingles."""
    exploded = texts.select("first_record", "n", F.explode("shingles").alias("shingle"))
    frequency = exploded.groupBy("shingle").agg(F.count("*").alias("df"))
    rarity = Window.partitionBy("first_record").orderBy("df", "shingle")
    least_shared = F.ceil(F.col("n") * F.lit(threshold) - 1e-9)
    asked = F.greatest(F.least(least_shared, F.lit(MEETINGS)), F.lit(1))
    prefix_len = F.col("n") - least_shared + asked
    prefixes = (
        exploded.join(frequency, "shingle")
        .withColumn("position", F.row_number().over(rarity))
        .filter(F.col("position") <= prefix_len)
        .select("first_record", "n", "shingle", asked.alias("asked"))
    )
    a, b = prefixes.alias("a"), prefixes.alias("b")
    return (
        a.join(b, (F.col("a.shingle") == F.col("b.shingle"))
               & (F.col("a.first_record") < F.col("b.first_record"))
               & (F.col("b.n") >= F.col("a.n") * threshold)
               & (F.col("a.n") >= F.col("b.n") * threshold))
        .groupBy(F.col("a.first_record").alias("record_a"), F.col("b.first_record").alias("record_b"))
        .agg(F.count("*").alias("met"), F.min(F.least("a.asked", "b.asked")).alias("asked"))
        .filter(F.col("met") >= F.col("asked")).select("record_a", "record_b")
    )


def near_duplicate_pairs(records: DataFrame, threshold: float = 0.8,
                         text_col: str = "policy_raw", id_col: str = "record_no") -> DataFrame:
    """Pairs of records whose texts have a shingle Jaccard similarity >= ``threshold``.

    Different texts are paired once, by the lowest record_no of each; every
    record that re-issues a text is paired with the first one that has it.
    Output: record_a, record_b (record_a < record_b), copies_a, copies_b
    (records carrying each text), shared_shingles, jaccard.
    """
    texts = materialize(text_shingles(records, text_col, id_col))
    candidates = candidate_pairs(texts, threshold)
    left = texts.select(F.col("first_record").alias("record_a"), F.col("copies").alias("copies_a"),
                        F.col("shingles").alias("sa"))
    right = texts.select(F.col("first_record").alias("record_b"), F.col("copies").alias("copies_b"),
                         F.col("shingles").alias("sb"))
    shared = F.size(F.array_intersect("sa", "sb"))
    union = F.size("sa") + F.size("sb") - shared
    first = texts.filter(F.col("copies") > 1).select("first_record", "copies", "reissued_text", "n")
    reissues = (
        records.select(F.col(id_col).alias("record_b"), F.col(text_col).alias("reissued_text"))
        .join(first, "reissued_text")
        .filter(F.col("record_b") > F.col("first_record"))
        .select(F.col("first_record").alias("record_a"), "record_b", F.col("copies").alias("copies_a"),
                F.col("copies").alias("copies_b"), F.col("n").alias("shared_shingles"), F.lit(1.0).alias("jaccard"))
        .distinct()
    )
    return reissues.unionByName(
        candidates.join(left, "record_a").join(right, "record_b")
        .select("record_a", "record_b", "copies_a", "copies_b", shared.alias("shared_shingles"),
                (shared / union).alias("jaccard"))
        .filter(F.col("jaccard") >= threshold)
    )
