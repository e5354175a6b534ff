"""Cases that lenient parsing, late data or extreme years would get wrong."""

from datetime import datetime

from pyspark.sql import functions as F

from climetric.functions.text import parse_decimal, strict_int
from climetric.operators.energy import clean_documents, document_rejects, with_document
from climetric.operators.temporal import with_previous_year
from climetric.sources.files import read_policy_csv


def test_numbers_end_where_the_text_ends(spark):
    texts = spark.createDataFrame([("2001",), ("2001\n",), ("1.5\n",)], "t string")
    rows = texts.select(strict_int("t"), parse_decimal("t")).collect()
    assert [tuple(r) for r in rows] == [(2001, 2001.0), (None, None), (None, None)]


def test_largest_year_has_a_previous_year(spark):
    top = 2**31 - 1
    years = spark.createDataFrame([("a", top - 1, 1), ("a", top, 2), ("b", -2**31, 3)], "k string, year int, m int")
    assert [tuple(r) for r in with_previous_year(years, ["k"], ["m"]).collect()] == [("a", top, 2, 1)]


def test_only_a_whole_body_counts_as_a_document(spark):
    # Bodies damaged on purpose for the test.
    bodies = ['{"year": 1}', '{"year": 2}\r', '{"year": 3} garbage', '{"year": 4}, {"year": 5}', '{"year": 6}] x', "{", "", None]
    docs = with_document(spark.createDataFrame([(b,) for b in bodies], "body string"))
    assert docs.columns == ["body", "doc"]
    years = docs.select(F.try_variant_get("doc", "$.year", "int")).collect()
    assert [r[0] for r in years] == [1, 2, None, None, None, None, None, None]


def test_policy_records_are_numbered_in_file_order(spark, tmp_path):
    header = "Index;Policy_raw;Year;IPCC_Region;Policy_Type;Sector;bm25_score_first;Short_name\n"
    (tmp_path / "a 1.csv").write_text(header + "1;old;2001;Europe;x;;;A\n")
    (tmp_path / "b 2.csv").write_text(header + "".join(f"{i};new;2001;Europe;x;;;A\n" for i in range(1, 500)))
    rows = read_policy_csv(spark, str(tmp_path)).orderBy("record_no").select("policy_index", "policy_raw").collect()
    assert [tuple(r) for r in rows] == [("1", "old"), *((str(i), "new") for i in range(1, 500))]


def test_one_json_object_is_a_document_even_with_a_repeated_key(spark):
    bodies = ['{"year":1},"end"', '{"year":1,"year":2}', '{"a":{"b":1,"b":2},"year":3}', '{"year":1}{}', '[{"year":1}]']
    docs = spark.createDataFrame([(str(k), b) for k, b in enumerate(bodies)], "doc_id string, body string")
    assert {r.doc_id: r.year for r in clean_documents(docs).collect()} == {"1": 2, "2": 3}
    assert {r.doc_id: r.reason for r in document_rejects(docs).collect()} == dict.fromkeys("034", "not_json")
