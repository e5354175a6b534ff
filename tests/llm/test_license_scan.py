"""Licence phrases and notices against a plain scan of every text."""

import random
import re

from pyspark.sql import functions as F

from climetric.llm.license_scan import NOTICES, PHRASES, scan_licences

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
STRIDE = max(len(t.words) for t in (*PHRASES, *NOTICES))


def plain_scan(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places, base, labels = [], set(), set()
    for phrase in PHRASES:
        n = len(phrase.words)
        starts = [i for i in range(len(words)) if words[i:i + n] == phrase.words]
        places += starts
        base |= {phrase.label} if starts else set()
    for notice in NOTICES:
        wanted = set(notice.words)
        for at in range(-STRIDE, len(words), STRIDE):
            block = set(words[max(at, 0):at + 2 * STRIDE])
            if len(block & wanted) >= 0.8 * len(wanted):
                labels.add(notice.label)
    return (len(words), len(places), min(places, default=None), max(places, default=None),
            ",".join(sorted(base)), ",".join(sorted(base | labels)))


def test_scan_matches_every_block(spark, data_dir):
    rng = random.Random(4)
    pool = [w for t in (*PHRASES, *NOTICES) for w in t.words] + ["erha", "ß3", "İx"]
    texts = [None, "", "CC-BY", "cc by cc by", "All rights, reserved. all RIGHTS reserved", "general public  license" * 3,
             "x " * 30_000 + "cc by", *(" ".join(t.words) for t in NOTICES)]
    texts += [" ".join(rng.choices(pool, k=rng.randrange(1, 300))) for _ in range(150)]  # made-up word salad
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").unionByName(
        spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
        .select((F.col("doc_id") + 1000).alias("doc_id"), "text")).withColumn("hits", F.lit(0))
    got = {r["doc_id"]: tuple(r)[1:-1] for r in scan_licences(docs).collect()}
    for row in docs.collect():
        assert got[row["doc_id"]] == plain_scan(row["text"]), row["text"]
    assert scan_licences(docs.limit(0)).collect() == []
