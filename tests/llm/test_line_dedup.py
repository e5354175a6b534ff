"""Line removal against a comparison of all lines with each other."""

import random

import numpy as np
from pyspark.sql import functions as F

from climetric.llm.line_dedup import _meetings, _usual_words, edit_distance, remove_repeated_lines, repeated_lines


def plain_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_edit_distance():
    rng = np.random.default_rng(6)
    for _ in range(200):
        a, b = (rng.integers(0, 5, rng.integers(0, 90)) for _ in range(2))
        assert edit_distance(a, b) == plain_distance(a.tolist(), b.tolist())


def test_one_line_of_each_group_stays(spark):
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(4000)]
    base = [rng.choices(words, k=rng.choice([6, 120, 200])) for _ in range(40)]
    texts, expected, seen = [], [], set()
    for _ in range(120):  # made-up documents that share lines, some with a different word
        lines, left = [], []
        for _ in range(5):
            k = rng.randrange(len(base))
            line = list(base[k])
            if len(line) > 100:
                line[rng.randrange(len(line))] = rng.choice(words)
            shown = " ".join(line).upper() if rng.random() < 0.3 else " ".join(line) + " ..."
            lines.append(shown)
            if k not in seen:
                seen.add(k)
                left.append(shown)
        texts.append("\n".join(["Short line", *lines, ""]))
        expected.append("\n".join(["Short line", *left, ""]))
    rows = [*enumerate(texts), (900, None), (901, ""), (902, "\n\n"), (903, "x " * 50_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("line_no", F.lit("clash"))
    result = remove_repeated_lines(docs)
    assert result.columns == docs.columns
    got = {r["doc_id"]: r["text"] for r in result.collect()}
    assert len(got) == len(rows)
    assert [got[i] for i in (900, 901, 902, 903)] == [None, "", "\n\n", "x " * 50_000]
    assert [got[i] for i in range(120)] == expected
    assert remove_repeated_lines(docs.limit(0)).collect() == []


def test_no_similar_line_is_missed(spark):
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(3000)]
    lines = []
    for size in range(5, 61):  # made-up lines, each with copies that have up to a fifth of their words edited
        for _ in range(3):
            line = rng.choices(words[:20] if rng.random() < 0.3 else words, k=size)
            copy = list(line)
            for _ in range(rng.randint(1, size // 5)):
                at, kind = rng.randrange(len(copy)), rng.choice(["replace", "replace", "insert", "delete"])
                copy[at:at + (kind != "insert")] = [] if kind == "delete" and len(copy) > 5 else [rng.choice(words)]
            lines += [line, copy]
    rng.shuffle(lines)
    group = list(range(len(lines)))
    for b, y in enumerate(lines):
        for a, x in enumerate(lines[:b]):
            most = 0.2 * max(len(x), len(y)) + 1e-9
            if abs(len(x) - len(y)) <= most and group[a] != group[b] and plain_distance(x, y) <= most:
                group = [group[a] if g == group[b] else g for g in group]
    expected = {i for i, g in enumerate(group) if g in group[:i]}
    assert len(expected) > 150
    docs = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(lines)], "doc_id long, text string")
    assert {r["doc_id"] for r in repeated_lines(docs).collect()} == expected


def test_words_of_all_lines_are_counted(spark):
    lines = spark.range(100_002).selectExpr("id AS line", "IF(id % 2 = 0, X'02000000', X'01000000') AS words")
    word, weight = _usual_words(lines)
    assert word.tolist() == [1, 2] and weight.tolist() == [15, 15]  # 50,001 each


def test_a_common_passage_brings_no_two_lines_together(spark):
    lines = [np.r_[1:41, 100 * i:100 * i + 10].astype("<u4").tobytes() for i in range(1, 301)]
    met = _meetings(spark.createDataFrame(list(enumerate(lines)), "line long, words binary"), 0.8).toPandas()
    assert len(met) < 50 * len(lines)  # a row for each line and key, not for each two lines
    assert met["block"].notna().all() and set(met["b"]) == set(range(300))


def test_usual_words_and_phrases_bring_few_lines_together(spark):
    rng = np.random.default_rng(13)
    lines = rng.integers(1, 41, (600, 35))
    lines[:, 10:15] = range(1, 6)  # a phrase of words that are usual elsewhere too
    rows = [(i, x.astype("<u4").tobytes()) for i, x in enumerate(lines)]
    met = _meetings(spark.createDataFrame(rows, "line long, words binary"), 0.8).toPandas()
    assert met["block"].isna().all() and len(met) < 20 * len(lines)
