"""Token counts and packing against the tokenizers applied to whole texts."""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from climetric.llm.packing import pack_documents, sweep
from climetric.llm.token_counts import compose, prefix_scan, token_counts

ODD = [None, "", " ", "  ", "a", " a", "a ", "a  b", "a \n b", "\n\n a", "it's 's 'S", "x\t\ty ", "a  b", "a  b",
       "<|endoftext|>", "a <|endoftext|> b", "a  <|endoftext|>  b<|endoftext|>", "<|startoftext|> q", "A <|ENDOFTEXT|>", "1234 5 ½ ²",
       "é ́x \U0001f600\U0001f600 ÀÉ İstanbul ΑΣ ΑΣ.", "\x1c a\x1cb \x85 c\x00d", "ab" * 3000,
       "word " * 5000, "\r\n \r\n", "!!! ?! ... --- ", "日本語 テキスト 한국어"]


def tokenizer(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module")
def docs(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text")
    odd = spark.createDataFrame([(10_000 + i, t) for i, t in enumerate(ODD)], "doc_id long, text string")
    return table.unionByName(odd).withColumn("length", F.lit("clash")).withColumn("offset", F.lit(1))


def test_token_counts_equal_the_tokenizer(docs):
    plain = tokenizer("byte_bpe_50k.json")
    got = {r["doc_id"]: r for r in token_counts(docs).collect()}
    for row in docs.collect():
        text = row["text"] or ""
        n = len(plain.encode(text, add_special_tokens=False).ids)
        assert tuple(got[row["doc_id"]]) == (row["doc_id"], len(text.encode()), n, n > 1024), text[:50]
    assert token_counts(docs.limit(0)).collect() == []


def test_prefix_scan_equals_step_by_step():
    rng = np.random.default_rng(3)
    maps = np.stack([rng.integers(0, 2, (50, 2)), rng.integers(0, 9, (50, 2))], axis=2)
    owner = np.sort(rng.integers(0, 6, 50))
    got = prefix_scan(maps, owner)
    for i in range(50):
        expected = maps[i:i + 1]
        for j in range(i - 1, -1, -1):
            if owner[j] == owner[i]:
                expected = compose(maps[j:j + 1], expected)
        assert (got[i] == expected[0]).all()


def test_packing_round_trip(docs):
    plain = tokenizer("word_bpe_49k.json")
    rows = pack_documents(docs, length=256).collect()
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r["doc_id"], {})[r["piece"]] = r
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    total = 0
    for row in docs.collect():
        ids = [*plain.encode(row["text"] or "", add_special_tokens=False).ids, 0]
        total += len(ids)
        own = pieces[row["doc_id"]]
        assert sorted(own) == list(range(-(-len(ids) // 256)))
        for k, r in own.items():
            part = np.array(ids[256 * k:256 * k + 256], dtype="<u4")
            assert (r["start"], r["length"], r["ids_crc32"]) == (256 * k, len(part), zlib.crc32(part.tobytes()))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    assert len(sequences) <= 1.02 * total / 256 + 1
    assert pack_documents(docs.limit(0)).collect() == []


def test_sweep_takes_the_smallest_gap_that_fits():
    # 6 and 7 open sequences; 4 fits only beside the 6, 3 fits exactly beside the 7.
    assert sweep({7: 1, 6: 1, 4: 1, 3: 1}, 10).tolist() == [[0, 0, 0], [1, 1, 0], [2, 1, 6], [3, 0, 7]]
    assert sweep({5: 3, 2: 5}, 10).tolist()[0] == [0, 0, 0]
