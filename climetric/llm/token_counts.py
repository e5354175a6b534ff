"""Token counts of whole texts through a finite-state transducer over text segments.

A byte-level tokenizer never joins tokens across a single space that stands
between two other characters, except that the space belongs to the word after
it.  So a text is a sequence of segments read by a transducer with two states:
nothing pending (at the start of a text) and a space pending.  Each transition
(state, segment) is annotated with the number of tokens it emits and is
compiled from the tokenizer when its segment first occurs.  Texts are cut into
chunks; every chunk becomes a state map, and the maps of all chunks are
composed with a parallel prefix scan that starts afresh at each document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from climetric.llm.segments import SegmentMemory, load_tokenizer, tokenizer_folder

START, SPACED = 0, 1
SEGMENTS_PER_CHUNK = 1024
#: White space that can touch a space, so that the space is no plain separator.
ODD_SPACE = re.compile(r"(?:^|\s) | (?:\s|$)")
PLAIN_SPACE = re.compile(r"(?<=\S) (?=\S)")


def split_segments(text: str) -> list[str]:
    """Cut a text at every single space between two characters that are not white space."""
    return PLAIN_SPACE.split(text) if ODD_SPACE.search(text) else text.split(" ")


@lru_cache(maxsize=4)
def _transitions(path: str) -> tuple[SegmentMemory, SegmentMemory]:
    """For each state, tokens emitted by a segment; filled as segments occur."""
    tokenizer = load_tokenizer(path)

    def emitted(before: str):
        def encode(segments: list[str]) -> list[int]:
            return [len(e.ids) for e in tokenizer.encode_batch_fast(
                [before + s for s in segments], add_special_tokens=False)]
        return encode

    return SegmentMemory(emitted("")), SegmentMemory(emitted(" "))


def compose(first: np.ndarray, then: np.ndarray) -> np.ndarray:
    """Composition of state maps, arrays of shape (maps, states, 2) with next state and tokens."""
    middle = first[:, :, 0]
    after = np.take_along_axis(then, middle[:, :, None], axis=1)
    return np.stack([after[:, :, 0], first[:, :, 1] + after[:, :, 1]], axis=2)


def prefix_scan(maps: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Composition of each map with all earlier ones of the same owner, in log2 steps."""
    maps, step = maps.copy(), 1
    while step < len(maps):
        joined = np.flatnonzero(owner[step:] == owner[:-step]) + step
        if not len(joined):
            break
        maps[joined] = compose(maps[joined - step], maps[joined])
        step *= 2
    return maps


def count_tokens(texts: list[str], path: str) -> np.ndarray:
    """Number of tokens of each text, as the tokenizer itself counts them."""
    from_start, from_space = _transitions(path)
    chunks, owner = [], []
    for k, text in enumerate(texts):
        segments = split_segments(text)
        for i in range(0, len(segments), SEGMENTS_PER_CHUNK):
            chunks.append(segments[i:i + SEGMENTS_PER_CHUNK])
            owner.append(k)
    long_start = from_start.learn(c[0] for c in chunks)
    long_space = from_space.learn(chain.from_iterable(chunks))
    maps = np.empty((len(chunks), 2, 2), dtype=np.int64)
    maps[:, :, 0] = SPACED
    for k, chunk in enumerate(chunks):
        rest = sum([from_space[s] if s in from_space else long_space[s] for s in chunk[1:]])
        head = chunk[0]
        maps[k, START, 1] = rest + (from_start[head] if head in from_start else long_start[head])
        maps[k, SPACED, 1] = rest + (from_space[head] if head in from_space else long_space[head])
    owners = np.array(owner)
    last = np.append(owners[1:] != owners[:-1], True)
    return prefix_scan(maps, owners)[last, START, 1]


def token_counts(docs: DataFrame, limit: int = 1024, vocabulary: str = "byte_bpe_50k.json",
                 folder: str | None = None) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` of every document.

    A null text counts as an empty one: no bytes, no tokens.  ``vocabulary`` is
    a byte-level vocabulary file in ``folder`` (by default TOKENIZER_DIR).
    Text goes through the tasks once and is never shuffled.
    """
    path = f"{tokenizer_folder(folder)}/{vocabulary}"

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                texts = [t or "" for t in part["text"]]
                tokens = count_tokens(texts, path)
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(),
                                    "n_bytes": [len(t.encode("utf-8")) for t in texts],
                                    "n_tokens": tokens, "over_limit": tokens > limit})

    return docs.select("doc_id", "text").mapInPandas(
        counted, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
