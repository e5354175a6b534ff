"""Alignment of two tokenizers over a corpus: which tokens of one cover which of the other.

Copies of a text align alike, so the corpus is shuffled by full text and every
distinct text is tokenized and aligned once; the counts of its token pairs are
weighted by its number of copies.  In how many documents a pair is linked can
only be told from the whole corpus.  To ask for these numbers, texts are
aligned in blocks of a bounded size: a block asks once for each of its pairs,
however many of its texts hold it, so frequent pairs cross the network once per
block instead of once per text.  The finished measures are joined to the
documents by a digest of their text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climetric.llm.segments import load_tokenizer, tokenizer_folder
from climetric.operators.materialize import materialize
from climetric.session import new_run_folder

BLOCK_CHARACTERS = 2_000_000  # a longer text is a block of its own
# Where byte-level vocabularies cut a text before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MEASURES = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
ALIGNED = ("block long, text string, n_a long, n_b long, n_groups long, n_links long, groups string,"
           " links array<int>, pairs array<long>, documents array<long>")
SCORED = "text string, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


class Vocabulary(NamedTuple):
    """A tokenizer's encoder for whole batches, and the bytes of each of its ids."""
    encode: object
    token_bytes: list[bytes]
    sizes: np.ndarray


def _vocabulary(encode, token_bytes: list[bytes]) -> Vocabulary:
    return Vocabulary(encode, token_bytes, np.array([len(b) for b in token_bytes], dtype=np.int64))


@lru_cache(maxsize=2)
def byte_level_vocabulary(path: str) -> Vocabulary:
    """A byte-level vocabulary file; special tokens inside texts are plain text.

    Merges are numbered in the order in which they apply, so the ids serve as
    ranks for a library that finds the same tokens several times as fast.
    """
    import tiktoken

    tokenizer = load_tokenizer(path)
    # Printable bytes are written as themselves, the others as the characters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
    special = tokenizer.get_added_tokens_decoder()
    token_bytes = [b"" if i in special else bytes(byte_of[c] for c in tokenizer.id_to_token(i))
                   for i in range(tokenizer.get_vocab_size())]
    ranks = {entry: i for i, entry in enumerate(token_bytes) if entry}
    fast = tiktoken.Encoding(os.path.basename(path), pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
    return _vocabulary(lambda texts: [fast.encode_ordinary(" " + t) for t in texts], token_bytes)


@lru_cache(maxsize=2)
def piece_vocabulary(path: str) -> Vocabulary:
    """A sentence-piece model, which puts a space before each text itself."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    token_bytes = [bytes([int(piece[3:-1], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode("utf-8")
                   for i, piece in enumerate(map(model.id_to_piece, range(model.get_piece_size())))]
    return _vocabulary(lambda texts: model.encode(texts, num_threads=1), token_bytes)


def load_vocabulary(path: str) -> Vocabulary:
    return piece_vocabulary(path) if path.endswith(".model") else byte_level_vocabulary(path)


@lru_cache(maxsize=1)
def _id_names(size: int) -> list[str]:
    """Each id in decimal with a comma, then each with a bar, then each with a semicolon behind it."""
    return [f"{i}{mark}" for mark in ",|;" for i in range(size)]


class Alignment(NamedTuple):
    """Tokens of texts laid end to end: links between them, and all ids in the order of their groups."""
    links_a: np.ndarray
    links_b: np.ndarray
    link_ends: np.ndarray   # links up to the end of each text
    group_ends: np.ndarray  # groups up to the end of each text
    ordered: np.ndarray     # positions in the list of id names


def align(ids_a: np.ndarray, ids_b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray,
          text_ends: np.ndarray, names: int) -> Alignment:
    """Link tokens with overlapping bytes, and cut both sides where they end together.

    ``ends`` are the bytes up to the end of each token or text.  Between two
    neighbouring ends of either side lies exactly one overlap of two tokens.
    """
    stops_a, stops_b = np.zeros(text_ends[-1] + 1, dtype=bool), np.zeros(text_ends[-1] + 1, dtype=bool)
    stops_a[ends_a] = stops_b[ends_b] = True

    def before(stops: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How many of ``stops`` lie before each of ``ends``."""
        return (np.cumsum(stops, dtype=np.int32) - stops)[ends]

    either, both = stops_a | stops_b, stops_a & stops_b
    ends, together = np.flatnonzero(either), np.flatnonzero(both)
    closes_a, closes_b = before(stops_a, together), before(stops_b, together)
    ordered = np.empty(len(ids_a) + len(ids_b), dtype=np.int32)
    coded_a, coded_b = ids_a.copy(), ids_b.copy()
    coded_a[closes_a] += names
    coded_b[closes_b] += 2 * names
    ordered[np.arange(len(ids_a)) + np.append(0, closes_b + 1)[before(both, ends_a)]] = coded_a
    ordered[np.arange(len(ids_b)) + closes_a[before(both, ends_b)] + 1] = coded_b
    return Alignment(ids_a[before(stops_a, ends)], ids_b[before(stops_b, ends)],
                     before(either, text_ends) + 1, before(both, text_ends) + 1, ordered)


def _joined(ids: list[list[int]], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All ids in one array, the end of each token in bytes, and the tokens up to the end of each text."""
    flat = np.fromiter(chain.from_iterable(ids), dtype=np.int64, count=sum(map(len, ids)))
    return flat, np.cumsum(vocabulary.sizes[flat]), np.cumsum([len(text) for text in ids])


def align_block(texts: list[str], copies: np.ndarray, first: Vocabulary, second: Vocabulary) -> pd.DataFrame | None:
    """Alignment of each text that both vocabularies reproduce; the first row also lists the block's pairs."""
    wanted = [(" " + t).encode("utf-8") for t in texts]
    ids_a, ids_b = first.encode(texts), second.encode(texts)
    whole = [k for k, text in enumerate(wanted)
             if b"".join(map(first.token_bytes.__getitem__, ids_a[k])) == text
             and b"".join(map(second.token_bytes.__getitem__, ids_b[k])) == text]
    if not whole:
        return None
    flat_a, ends_a, upto_a = _joined([ids_a[k] for k in whole], first)
    flat_b, ends_b, upto_b = _joined([ids_b[k] for k in whole], second)
    size = max(len(first.sizes), len(second.sizes))
    found = align(flat_a, flat_b, ends_a, ends_b, np.cumsum([len(wanted[k]) for k in whole]), size)

    links, pairs = pd.factorize(found.links_a << 32 | found.links_b)
    owner = np.repeat(np.arange(len(whole)), np.diff(found.link_ends, prepend=0))
    held = pd.unique(owner * len(pairs) + links)
    documents = np.bincount(held % len(pairs), weights=copies[whole][held // len(pairs)]).astype(np.int64)

    names, both = _id_names(size), upto_a + upto_b
    groups = ["".join(map(names.__getitem__, found.ordered[a:b].tolist()))[:-1] for a, b in zip([0, *both], both)]
    rest = [None] * (len(whole) - 1)
    return pd.DataFrame({
        "text": [texts[k] for k in whole],
        "n_a": np.diff(upto_a, prepend=0), "n_b": np.diff(upto_b, prepend=0),
        "n_groups": np.diff(found.group_ends, prepend=0), "n_links": np.diff(found.link_ends, prepend=0),
        "groups": groups, "links": np.split(links.astype(np.int32), found.link_ends[:-1]),
        "pairs": [pairs, *rest], "documents": [documents, *rest]})


def _align_texts(texts: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """``texts(text, copies)`` aligned in blocks, one row for each text that has tokens."""
    def aligned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first, second = load_vocabulary(path_a), load_vocabulary(path_b)
        block = TaskContext.get().partitionId() << 33
        for batch in batches:
            sizes = batch["text"].str.len().cumsum().to_numpy() // BLOCK_CHARACTERS
            for _, part in batch.groupby(sizes):
                rows = align_block(part["text"].tolist(), part["copies"].to_numpy(), first, second)
                if rows is not None:
                    yield rows.assign(block=block)
                    block += 1

    return texts.mapInPandas(aligned, ALIGNED)


def _score_block(texts: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
    """Sum the corpus-wide counts of each text's links, and count the links that are their first id's best.

    A pair without an answer is held by one document and isn't the best.
    """
    size = 1 + max((int(links.max()) for links in texts["links"]), default=-1)
    counts, best = np.ones(size, dtype=np.int64), np.zeros(size, dtype=np.int64)
    counts[answers["number"]], best[answers["number"]] = answers["count"], answers["best"]
    return texts.assign(n_best=[best[links].sum() for links in texts["links"]],
                        count_sum=[counts[links].sum() for links in texts["links"]]
                        )[["text", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]]


def _written(table: DataFrame) -> DataFrame:
    """``table`` written to the shared folder in columns, where its many small numbers take little room."""
    path = new_run_folder(table.sparkSession, "token_alignment")
    table.write.option("compression", "zstd").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def align_tokenizers(docs: DataFrame, first: str = "byte_bpe_50k.json", second: str = "piece_bpe_32k.model",
                     folder: str | None = None, groups: Column | None = None) -> DataFrame:
    """Align the tokens of two vocabularies in every text of ``docs(doc_id, text)``.

    Two tokens are linked if their bytes overlap.  Where tokens of both sides
    end together, a group ends.  Returns one row per document: ``doc_id``,
    ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``, ``n_best`` (links
    held by as many documents as any link of their first token's id),
    ``count_sum`` (documents holding the link, summed over links) and
    ``groups``: all groups in order, such as ``1,2|3;4|5,6``.  Groups are longer
    than the text; an expression over the column ``groups`` can replace them.

    A text that is null or empty, or that either vocabulary doesn't reproduce
    byte by byte (such as one with the character U+2581), has no tokens: all
    numbers are 0 and ``groups`` is ''.  Repeated rows each count as a document.
    """
    folder = tokenizer_folder(folder)
    digest = F.sha2("text", 256)
    texts = docs.filter(F.length("text") > 0).groupBy("text").agg(F.count("*").alias("copies"))
    aligned = _written(
        _align_texts(texts, os.path.join(folder, first), os.path.join(folder, second))
        .withColumns({"groups": F.col("groups") if groups is None else groups, "text": digest}))

    asked = aligned.filter(F.col("pairs").isNotNull()).select(F.col("block").alias("asking"), F.posexplode(
        F.arrays_zip("pairs", "documents")).alias("number", "held")).select("asking", "number", "held.*")
    counts = materialize(asked.groupBy(F.col("pairs").alias("pair")).agg(F.sum("documents").alias("count")))
    first_id = F.shiftright("pair", 32)
    highest = counts.groupBy(first_id.alias("id")).agg(F.max("count").alias("highest"))
    best = F.col("count") == F.col("highest")
    telling = (counts.join(highest, first_id == F.col("id")).filter(best | (F.col("count") > 1))
               .select("pair", "count", best.alias("best")))
    answers = (asked.select("asking", "number", F.col("pairs").alias("pair")).join(telling, "pair")
               .select("asking", "number", "count", "best"))
    scored = (aligned.drop("pairs", "documents").groupBy("block").cogroup(answers.groupBy("asking"))
              .applyInPandas(_score_block, SCORED))

    return (docs.select("doc_id", digest.alias("text")).join(scored, "text", "left")
            .select("doc_id", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in MEASURES],
                    F.coalesce("groups", F.lit("")).alias("groups")))
