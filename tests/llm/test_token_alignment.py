"""Token alignment against a per-document calculation with plain loops."""

from collections import Counter

import pytest
from climetric.llm.segments import load_tokenizer, tokenizer_folder
from climetric.llm.token_alignment import align_tokenizers, load_vocabulary

SCHEMA = "doc_id long, text string, groups string"
# Texts made up for the test: copies, odd white space, other scripts, special strings, a piece marker.
TEXTS = ["The warming of the sea.", "The warming of the sea.", "The   warming\n\tof the sea. ", "Überschwemmung 2021: früh",
         "<|endoftext|> is <s> plain <0x41> text", "a▁b is not reproduced", "海面水温が上昇した 🌊🌊", "x", " ", "", None,
         "word " * 3000, "unhappiness antidisestablishmentarianism 1234567", "\u0000 zero space"]


def spans(ids, vocabulary):
    found, at = [], 0
    for i in ids:
        found.append((i, at, at + len(vocabulary.token_bytes[i])))
        at = found[-1][2]
    return found


def brute_force(texts):
    first, second = (load_vocabulary(f"{tokenizer_folder()}/{n}") for n in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    aligned = []
    for text in texts:
        if not text:
            aligned.append(None)
            continue
        (ids_a,), (ids_b,) = first.encode([text]), second.encode([text])
        if any(b"".join(v.token_bytes[i] for i in ids) != (" " + text).encode()
               for ids, v in ((ids_a, first), (ids_b, second))):
            aligned.append(None)
            continue
        a, b = spans(ids_a, first), spans(ids_b, second)
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e] if len(text) < 1000 else None
        if links is None:  # the long text repeats one word, so its tokens match one by one
            links = [(i, j) for (i, s, e), (j, t, f) in zip(a, b, strict=True) if s < f and t < e]
        cuts = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups = ["|".join(",".join(str(i) for i, s, e in side if lo < e <= hi) for side in (a, b))
                  for lo, hi in zip([0, *cuts], cuts, strict=False)]
        aligned.append((len(a), len(b), len(cuts), links, ";".join(groups)))
    counts = Counter(pair for one in aligned if one for pair in set(one[3]))
    best = {}
    for (i, _), count in counts.items():
        best[i] = max(count, best.get(i, 0))
    return [(0, 0, 0, 0, 0, 0, "") if one is None else
            (*one[:3], len(one[3]), sum(counts[p] == best[p[0]] for p in one[3]), sum(counts[p] for p in one[3]), one[4])
            for one in aligned]


@pytest.mark.parametrize("characters", [2_000_000, 40])
def test_alignment_matches_plain_loops(spark, monkeypatch, characters):
    monkeypatch.setattr("climetric.llm.token_alignment.BLOCK_CHARACTERS", characters)
    docs = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(TEXTS)], SCHEMA)
    got = {r[0]: tuple(r)[1:] for r in align_tokenizers(docs).collect()}
    assert got == dict(enumerate(brute_force(TEXTS)))
    assert got[5] == (0, 0, 0, 0, 0, 0, "") and got[0][0] > 0 and got[4][0] > 0


def test_groups_can_be_replaced_and_rows_repeat(spark):
    from pyspark.sql import functions as F

    docs = spark.createDataFrame([(1, "sea", ""), (1, "sea", ""), (None, "sea", ""), (2, None, "")], SCHEMA)
    rows = align_tokenizers(docs, groups=F.upper(F.concat("groups", F.lit(" end")))).collect()
    assert sorted((str(r.doc_id), r.count_sum, r.groups[-4:]) for r in rows) == [
        ("1", 3, " END"), ("1", 3, " END"), ("2", 0, ""), ("None", 3, " END")]


def test_empty_table(spark):
    assert align_tokenizers(spark.createDataFrame([], SCHEMA)).collect() == []


def test_ids_are_those_of_the_vocabulary_file():
    path = f"{tokenizer_folder()}/byte_bpe_50k.json"
    texts = [t for t in TEXTS if t is not None and "<|" not in t]
    texts += [f"a{chr(k)}b1{chr(k)}2 {chr(k)}{chr(k)} {chr(k)} x" for k in range(1, 0x3000, 7)]
    expected = load_tokenizer(path).encode_batch([" " + t for t in texts], add_special_tokens=False)
    assert load_vocabulary(path).encode(texts) == [e.ids for e in expected]
