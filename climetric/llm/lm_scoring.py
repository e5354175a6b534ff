"""How usual each document's wording is, by stupid-backoff scores from the corpus itself.

A document is scored by the words and pairs of all others: its own are taken off
every count.  A word pair that another document has scores its relative
frequency after the first word; any other backs off to the second word's share
of all words, times a constant, where a word that no other document has counts
as found once.

Documents are dealt into chunks.  Each chunk sends the hashes of its distinct
words and pairs to where they are added up, a range of hashes in each place, and
gets the totals back in the same order.  So nothing but the hash of a pair goes
through the shuffle, once for each chunk that has it.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climetric.llm.stored import stored
from climetric.llm.word_hashes import WordHashes

BACKOFF = 0.4
START = 0xC2B2AE3D27D4EB4F  # stands before the first word of a text
MIX = np.uint64(0x1E3779B97F4A7C15)  # any odd number: makes the hash of a pair depend on its order
CHUNK_BYTES = 8_000_000  # of text; also what a range of hashes stands for


def _grams(texts: pd.Series, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the texts' words, then of the pairs that they end, and the number of each word's text.

    A start comes before the first word of each text that has words; 0 stands for the pair that it would end.
    Hashes have 48 bits besides the first ``bits``, which tell where they are added up.
    """
    known, hashes, sizes = WordHashes(), [], []
    for text in texts:
        words = (text or "").lower().encode().split()  # bytes split at ASCII white space only
        if words:
            hashes.append(START)
            hashes.extend(map(known.__getitem__, words))
        sizes.append(len(words) + bool(words))
    word, row = np.array(hashes, dtype="u8"), np.repeat(np.arange(len(sizes)), sizes)
    pair = np.zeros_like(word)
    pair[1:] = np.where(row[1:] == row[:-1], word[:-1] * MIX + word[1:], 0)
    return np.concatenate([word, pair]) >> np.uint64(16 - bits), row


def _chunk_counts(bits: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """Distinct words and pairs of a chunk, ascending, and their counts: a row for each range of hashes."""
    def count(key: tuple, docs: pd.DataFrame) -> pd.DataFrame:
        gram, n = np.unique(_grams(docs["text"], bits)[0], return_counts=True)
        part = (gram >> np.uint64(48)).astype("i8")
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        ranges = list(pairwise([*starts, len(gram)]))
        rest, n = gram.astype("<u8").view("<u2").reshape(-1, 4)[:, :3], n.astype("<u4")
        return pd.DataFrame({"chunk": key[0], "part": part[starts], "grams": [rest[a:b].tobytes() for a, b in ranges],
                             "counts": [n[a:b].tobytes() for a, b in ranges]})

    return count


def _add_up(rows: pd.DataFrame) -> pd.DataFrame:
    """For one range of hashes, the total of every gram in place of each chunk's count."""
    n = np.frombuffer(b"".join(rows["counts"]), "<u4")
    gram = np.zeros((len(n), 4), "<u2")
    gram[:, :3] = np.frombuffer(b"".join(rows["grams"]), "<u2").reshape(-1, 3)
    _, index = np.unique(gram.view("<u8").ravel(), return_inverse=True)
    totals = np.bincount(index, weights=n).astype("<i8")[index]
    ends = np.cumsum(rows["counts"].map(len).to_numpy() // 4)
    return rows[["chunk", "part"]].assign(totals=[t.tobytes() for t in np.split(totals, ends[:-1])])


def _chunk_scores(bits: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Sums over each document of a chunk; what depends on the size of the corpus is left out of ``sum``."""
    def score(docs: pd.DataFrame, totals: pd.DataFrame) -> pd.DataFrame:
        gram, row = _grams(docs["text"], bits)
        total = np.frombuffer(b"".join(totals.sort_values("part")["totals"]), "<i8")
        _, index = np.unique(gram, return_inverse=True)
        _, own, n = np.unique(np.tile(row, 2) * len(total) + index, return_inverse=True, return_counts=True)
        word, pair = np.split(total[index] - n[own], 2)  # found in other documents

        ends = np.flatnonzero(np.diff(row, prepend=-1) == 0)
        row, first, last, both = row[ends], word[ends - 1], word[ends], pair[ends]
        new = both == 0
        term = np.log(np.maximum(np.where(new, last, both), 1)) - np.log(np.where(new, 1, np.maximum(first, 1)))
        return docs[["doc_id", "named"]].assign(
            n_words=np.bincount(row, minlength=len(docs)), n_new=np.bincount(row[new], minlength=len(docs)),
            sum=np.bincount(row, weights=term, minlength=len(docs)))

    return score


def backoff_scores(docs: DataFrame, backoff: float = BACKOFF) -> DataFrame:
    """``doc_id``, ``n_words`` and ``score``, the mean natural logarithm per word.

    Words are lower-cased runs without ASCII white space.  A text without words
    has no score.  ``doc_id`` is unique.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = size // CHUNK_BYTES + 1
    bits = min(max(int(chunks).bit_length(), 4), 16)
    dealt = docs.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)).alias("chunk"),
                        F.coalesce("doc_id", F.lit(0)).alias("doc_id"), F.isnotnull("doc_id").alias("named"), "text")

    counts = dealt.groupBy("chunk").applyInPandas(
        _chunk_counts(bits), "chunk long, part long, grams binary, counts binary")
    totals = counts.groupBy("part").applyInPandas(_add_up, "chunk long, part long, totals binary")
    sums = stored(dealt.groupBy("chunk").cogroup(totals.groupBy("chunk")).applyInPandas(
        _chunk_scores(bits), "doc_id long, named boolean, n_words long, n_new long, sum double"))
    corpus = sums.agg(F.sum("n_words")).first()[0] or 0

    new_pair = F.lit(log(backoff)) - F.log(F.greatest(F.lit(corpus) - F.col("n_words"), F.lit(1)))
    scores = sums.filter("named").withColumn("sum", F.col("sum") + F.col("n_new") * new_pair).groupBy("doc_id").agg(
        F.sum("n_words").alias("n_words"), F.sum("sum").alias("sum"))
    return docs.select("doc_id").join(scores, "doc_id", "left").select(
        "doc_id", F.coalesce("n_words", F.lit(0)).alias("n_words"),
        F.when(F.col("n_words") > 0, F.col("sum") / F.col("n_words")).alias("score"))
