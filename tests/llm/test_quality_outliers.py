"""Quality statistics against plain counting; outliers on made-up documents."""

import random
import re

from pyspark.sql import functions as F

from climetric.llm.quality_outliers import quality_verdicts


def plain_stats(text):
    words = re.findall("[^\x20\x09-\x0d]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def test_statistics_and_outliers(spark):
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefg", k=rng.randrange(2, 9))) for _ in range(900)]
    clean = [" ".join(rng.choices(vocabulary, k=rng.randrange(60, 200))) for _ in range(300)]
    junk = [" ".join(w + "&&&" for w in t.split()) for t in clean[:60]]
    odd = [None, "", " \n ", "a b c a b c", "a\x1cb \x85 c", "x y " * 40, "one\none\n\n \none " + "z" * 5000]
    rows = [(i, t, "en", "hot" if i % 3 else None) for i, t in enumerate([*clean, *junk, *odd])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn(
        "n_words", F.lit("clash")).withColumn("unit", F.lit("clash"))
    got = {r["doc_id"]: r for r in quality_verdicts(docs).collect()}
    assert len(got) == len(rows)
    for i, text, _, _ in rows:
        stats = plain_stats(text)
        assert tuple(got[i])[1:6] == stats
        assert got[i]["base_failed"] == (stats[0] < 50 or 2 * stats[4] > stats[0])
        assert got[i]["kept"] == (i < len(clean)), text
    assert quality_verdicts(docs.limit(0)).collect() == []


def test_outliers_of_rare_sources(spark):
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("abcdefg", k=rng.randrange(2, 9))) for _ in range(900)]
    clean = [" ".join(rng.choices(vocabulary, k=100)) for _ in range(45)]
    junk = [" ".join(w + "&&&" for w in t.split()) for t in clean[:3]]  # made-up text full of symbols
    places = [*[("en", "web")] * 40, ("en", "rare"), ("en", None), ("fr", "web"), ("fr", "rare"), (None, None),
              ("en", "rare"), ("en", "single"), ("de", "single")]
    rows = [(i, t, *place) for i, (t, place) in enumerate(zip([*clean, *junk], places, strict=True))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = {r["doc_id"]: r["kept"] for r in quality_verdicts(docs).collect()}
    assert got == {i: i < len(clean) for i in range(len(rows))}
