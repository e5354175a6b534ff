"""Periodic runs in texts: stretches of words that repeat with a fixed period.

The suffixes of a text form classes that share their first words.  Going
through common prefixes from the longest down, classes are united, each kept as
an ordered set of positions.  When two positions become neighbours in a set and
lie no farther apart than their common prefix is long, the words between them
repeat: their distance is the smallest period there, and the common prefix ends
where the run ends.  The earliest such pair of a run stands at its start.

Texts are independent of each other, so each is searched where it is read.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

Run = tuple[int, int, int]  # first word, length and period in words
FOUND = "doc_id long, runs array<struct<start: long, length: long, period: long>>, strongest int, collapsed string"
TEXTS_AT_ONCE = 500


def ranked_windows(words: list[bytes], shared: int) -> list[np.ndarray]:
    """Ranks of the windows of 1, 2, 4, ... words at each position, until all differ.

    Empty if no ``shared`` words occur twice in the text.
    """
    numbers: dict[bytes, int] = {}
    ranks = np.array([numbers.setdefault(w, len(numbers)) for w in words], dtype=np.int64)
    levels, width = [ranks], 1
    while ranks.max() + 1 < len(words):
        after = np.zeros_like(ranks)  # 0: the text ends before the second half
        after[:-width] = ranks[width:] + 1
        ranks = np.unique(ranks * (len(words) + 1) + after, return_inverse=True)[1]
        levels.append(ranks)
        width *= 2
    return levels if width > shared else []


def common_prefixes(levels: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the order of their suffixes, and the words each suffix shares with the next one."""
    order = np.argsort(levels[-1])
    left, right, size = order[:-1].copy(), order[1:].copy(), len(order)
    shared = np.zeros(size - 1, dtype=np.int64)
    for level in range(len(levels) - 1, -1, -1):
        ranks = np.append(levels[level], -1)
        same = np.flatnonzero((ranks[left] == ranks[right]) & (left < size) & (right < size))
        for ends in (left, right, shared):
            ends[same] += 1 << level
    return order, shared


def find_runs(words: list[bytes], shortest: int = 24, repeats: int = 3) -> list[Run]:
    """Every run of at least ``shortest`` words and ``repeats`` periods, by start, then period.

    A run is as long as its smallest period allows: no word beside it continues
    the repetition.  ``repeats`` is at least 2.
    """
    if len(words) < shortest:
        return []
    # A run shares all but its first period with itself, which is shortest when both limits meet.
    least = min(max(shortest, repeats * p) - p for p in range(1, shortest + 1))
    levels = ranked_windows(words, least)
    if not levels:
        return []
    order, shared = common_prefixes(levels)
    edges = np.flatnonzero(shared >= least)
    edges = edges[np.argsort(-shared[edges], kind="stable")]
    members: dict[int, list[int]] = {}
    owner: dict[int, int] = {}
    starts: dict[tuple[int, int], int] = {}  # period and end of a run to its earliest position
    for a, b, prefix in zip(order[edges].tolist(), order[edges + 1].tolist(), shared[edges].tolist(), strict=True):
        large, small = owner.get(a, a), owner.get(b, b)
        if len(members.get(large, ())) < len(members.get(small, ())):
            large, small = small, large
        united, added = members.setdefault(large, [large]), members.pop(small, [small])
        for position in added:
            insort(united, position)
        for position in added:
            at = bisect_left(united, position)
            for low, high in ((at - 1, at), (at, at + 1)):
                if low < 0 or high == len(united):
                    continue
                before, after = united[low], united[high]
                other = after if before == position else before
                if after - before <= prefix and owner.get(other, other) != small:
                    run = (after - before, after + prefix)
                    starts[run] = min(before, starts.get(run, before))
        owner.update(dict.fromkeys(added, large))
    runs = [(start, end - start, period) for (period, end), start in starts.items()]
    return sorted((r for r in runs if r[1] >= max(shortest, repeats * r[2])), key=lambda r: (r[0], r[2]))


def collapse(words: list[bytes], runs: list[Run]) -> str:
    """The words joined by single spaces, keeping only the first period of each run."""
    kept = np.ones(len(words), dtype=bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    return b" ".join([words[k] for k in np.flatnonzero(kept)] if runs else words).decode("utf-8")


def periodic_runs(docs: DataFrame, shortest: int = 24, repeats: int = 3) -> DataFrame:
    """Find the periodic runs in every text of ``docs(doc_id, text)``.

    Words are what stands between ASCII white space.  Returns ``doc_id``,
    ``runs`` (structs of first word from 0, length and period, by start, then
    period), ``strongest`` (place in ``runs``, from 0, of the run with the most
    periods; the first of several; null without a run) and ``collapsed`` (the
    text with a single period left of each run, words joined by one space).
    A text that is null, empty or shorter than ``shortest`` words has no runs.
    """
    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                rows = []
                part = batch.iloc[at:at + TEXTS_AT_ONCE]
                for doc_id, text in zip(part["doc_id"], part["text"], strict=True):
                    words = (text or "").encode("utf-8").split()
                    runs = find_runs(words, shortest, repeats)
                    strongest = max(range(len(runs)), key=lambda k: (Fraction(runs[k][1], runs[k][2]), -k), default=None)
                    rows.append((doc_id, runs, strongest, collapse(words, runs)))
                yield pd.DataFrame(rows, columns=["doc_id", "runs", "strongest", "collapsed"]).astype(
                    {"doc_id": "Int64", "strongest": "Int32"})

    return docs.select("doc_id", "text").mapInPandas(searched, FOUND)
