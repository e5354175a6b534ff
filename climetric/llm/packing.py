"""Best-fit packing of tokenized documents into sequences of fixed length.

Documents longer than a sequence are cut into full pieces and a rest.  All
pieces are range-sorted by length.  Pieces of equal length are interchangeable,
and so are gaps of equal size, so a sweep matches whole runs of ranks at once:
from the longest pieces down, each run takes its successor, the smallest gaps
that hold it; if more pieces than gaps meet, lower ranks win; the gaps shrink
and the rest of the run goes on to the next larger ones, then to new
sequences.  The sweep sees only the number of pieces of each length, at most
one number per token of a sequence whatever the size of the corpus; sorting,
ranking and placing the pieces themselves are distributed.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climetric.llm.segments import SegmentMemory, load_tokenizer, tokenizer_folder
from climetric.operators.materialize import materialize

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
WORD_END = "</w>"
WORDS_TOGETHER = 100
MARKS = "!\"#$%&()*+,-./:;=?@[\\]^_`{}~"  # not those that begin a special token or a word's ending
ROWS_OF_PARTITION = 33  # monotonically_increasing_id() counts rows in its lower 33 bits


@lru_cache(maxsize=4)
def _segment_ids(path: str) -> SegmentMemory:
    """Segments to their ids as little-endian unsigned 32-bit numbers."""
    tokenizer = load_tokenizer(path)
    size = tokenizer.get_vocab_size()
    ends_word = np.array([(tokenizer.id_to_token(i) or "").endswith(WORD_END) for i in range(size)])

    def singly(segments: list[str]) -> list[bytes]:
        return [np.array(e.ids, dtype="<u4").tobytes()
                for e in tokenizer.encode_batch_fast(segments, add_special_tokens=False)]

    def encode(segments: list[str]) -> list[bytes]:
        """Plain words are encoded together and told apart by the tokens that end a word.

        The vocabulary cuts a word from the marks behind it, so these are encoded apart.
        """
        odd = [s for s in segments if not s.isalpha()]
        parts = {s: (word, s[len(word):]) for s in odd if (word := s.rstrip(MARKS)).isalpha()}
        words = list({word for word, _ in parts.values()}.union(s for s in segments if s.isalpha()))
        groups = [words[i:i + WORDS_TOGETHER] for i in range(0, len(words), WORDS_TOGETHER)]
        found: dict[str, bytes] = {}
        for group, encoded in zip(groups, tokenizer.encode_batch_fast(
                [" ".join(g) for g in groups], add_special_tokens=False), strict=True):
            ids = np.array(encoded.ids, dtype="<u4")
            ends = (np.flatnonzero(ends_word[ids]) + 1).tolist()
            if len(ends) == len(group):
                own = ids.tobytes()
                found.update((w, own[4 * a:4 * b]) for w, a, b in zip(group, [0, *ends], ends, strict=False))
        rest = {marks for _, marks in parts.values()}.union(s for s in odd if s not in parts)
        rest = [*rest, *(w for w in words if w not in found)]
        found.update(zip(rest, singly(rest), strict=True))
        found.update((s, found[word] + found[marks]) for s, (word, marks) in parts.items())
        return list(map(found.__getitem__, segments))

    return SegmentMemory(encode)


def text_ids(texts: list[str], path: str, end_id: int = 0) -> list[bytes]:
    """The ids of each text followed by ``end_id``, for a vocabulary without capitals or white space."""
    memory, end = _segment_ids(path), np.array([end_id], dtype="<u4").tobytes()
    # Lower-casing A-Z makes more segments alike, but could turn capitals into a special token.
    plain = (text if "<|" in text else text.encode("utf-8").lower().decode("utf-8") for text in texts)
    split = [text.replace("\n", " ").split(" ") for text in plain]
    long = memory.learn(set().union(*split))
    ids_of = memory.__getitem__
    if long:
        def ids_of(segment: str) -> bytes:
            return long[segment] if segment in long else memory[segment]
    return [b"".join(map(ids_of, segments)) + end for segments in split]


def cut_pieces(docs: DataFrame, length: int, path: str) -> DataFrame:
    """One row for each piece of each document, with its length and checksum."""
    size = 4 * length

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                rows = []
                for doc_id, ids in zip(part["doc_id"], text_ids([t or "" for t in part["text"]], path), strict=True):
                    for k, start in enumerate(range(0, len(ids), size)):
                        own = ids[start:start + size]
                        rows.append((doc_id, k, start // 4, len(own) // 4, zlib.crc32(own)))
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInPandas(cut, PIECES)


def sweep(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Match runs of equally long pieces with runs of equally large gaps.

    ``counts`` has the number of pieces of each length.  Returns rows
    (first rank, first sequence, offset), sorted by rank, where ranks number the
    pieces from the longest to the shortest: the piece of rank ``first rank + k``
    goes to sequence ``first sequence + k``.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}  # gap size: runs of (first sequence, number)
    sizes: list[int] = []  # of the gaps, ascending
    placed, rank, sequences = [], 0, 0
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect.bisect_left(sizes, length)
            if at < len(sizes):
                gap = sizes[at]
                first, number = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap], sizes[at]
            else:
                gap, first, number = capacity, sequences, left
                sequences += left
            taken = min(left, number)
            placed.append((rank, first, capacity - gap))
            for size, run in ((gap, (first + taken, number - taken)), (gap - length, (first, taken))):
                if size and run[1]:
                    if size not in gaps:
                        gaps[size] = []
                        bisect.insort(sizes, size)
                    gaps[size].append(run)
            rank, left = rank + taken, left - taken
    return np.array(placed, dtype=np.int64).reshape(-1, 3)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``capacity``."""
    spark = pieces.sparkSession
    ordered = materialize(
        pieces.repartitionByRange(F.desc("length"), "doc_id", "piece")
        .sortWithinPartitions(F.desc("length"), "doc_id", "piece"))
    numbered = ordered.withColumn("row", F.monotonically_increasing_id())
    counts = {r["length"]: r["count"] for r in ordered.groupBy("length").count().collect()}
    held = {r["part"]: r["count"] for r in numbered.groupBy(
        F.shiftright("row", ROWS_OF_PARTITION).alias("part")).count().collect()}
    before = np.zeros(max(held, default=0) + 2, dtype=np.int64)
    for part, number in held.items():
        before[part + 1] = number
    plan = spark.sparkContext.broadcast((np.cumsum(before), sweep(counts, capacity)))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        offsets, runs = plan.value
        for batch in batches:
            row = batch.pop("row").to_numpy()
            rank = offsets[row >> ROWS_OF_PARTITION] + (row & ((1 << ROWS_OF_PARTITION) - 1))
            run = runs[np.searchsorted(runs[:, 0], rank, side="right") - 1]
            yield batch.assign(sequence_id=run[:, 1] + rank - run[:, 0], offset=run[:, 2])

    return numbered.mapInPandas(place, f"{PIECES}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, length: int = 2048, vocabulary: str = "word_bpe_49k.json",
                   folder: str | None = None) -> DataFrame:
    """Pack all documents into as few sequences of at most ``length`` tokens as best fit finds.

    Each document is its ids followed by id 0; a null text is an empty one.
    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids of
    the document before it), ``length``, ``ids_crc32`` (of its ids as
    little-endian unsigned 32-bit numbers), ``sequence_id`` and ``offset``.  The
    pieces of a sequence leave no hole.  Only documents over ``length`` are cut.
    """
    path = f"{tokenizer_folder(folder)}/{vocabulary}"
    return pack_pieces(materialize(cut_pieces(docs, length, path)), length)
