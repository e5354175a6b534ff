"""Hand-worked cleaning cases for the three raw feeds."""

import json

import pytest
from pyspark.sql import Row

from climetric.operators import energy, policies, temperature

# Lines made up for the test, one per cleaning rule.
LINES = [
    ("Region,Country,State,City,Month,Day,Year,Temp", "header"),
    ("Europe,Alba,,A,1,1,2000,50.0", None),
    ("Europe , Alba ,,B,1,2,2000, 60.0", None),
    ("Europe,Alba,,A,1,3,2000,0", None),
    ("Europe,Alba,,A,13,00,2000,10", None),
    ("Europe,Alba,,A,1,4,2000,-99", "negative"),
    ("Europe,Alba,,A,1,5,2000,-1.5", "negative"),
    ("Europe,Alba,,A,1,0,2000,70", "date"),
    ("Europe,Alba,,A,1,6,2000,", "reading"),
    ("Europe,Alba,,A,1,7,2000,warm", "reading"),
    ("Regional,Alba,,A,1,8,2000,40", "header"),
    ('Europe,Alba,,"A, B",1,9,2000,40', None),
    ("Europe,Alba,,A,1,10", "short"),
    ("", "short"),
    ("Europe,Alba,,A,1,11,2000,\t45.5\r", None),
    ("Europe,Alba,,A,,12,2000,45", "date"),
]


@pytest.fixture
def lines(spark):
    rows = [(i + 1, "f.csv", text) for i, (text, _) in enumerate(LINES)]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line string")


def test_line_reasons(lines):
    got = {r.line_id: r.reason for r in temperature.classify_lines(lines).collect()}
    assert got == {i + 1: reason for i, (_, reason) in enumerate(LINES)}


def test_yearly_means(lines):
    got = {(r.region, r.country, r.year): r.avgtemperature
           for r in temperature.yearly_temperature(lines).collect()}
    # 2000: 50, 60, 0, 10 and the tab-prefixed 45.5; the shifted quoted line is year 9.
    assert got == {("Europe", "Alba", 2000): pytest.approx((50 + 60 + 0 + 10 + 45.5) / 5),
                   ("Europe", "Alba", 9): 2000.0}


def test_min_value_keeps_subzero(lines):
    got = {(r.year): r.avgtemperature for r in temperature.yearly_temperature(lines, -98).collect()}
    assert got[2000] == pytest.approx((50 + 60 + 0 + 10 - 1.5 + 45.5) / 6)


# Policy records made up for the test.
RECORDS = [
    (1, "1", 'Tax; on "coal"', "2001", "Europe", "Tax", "Energy", "1,5", "Alba"),
    (2, "2", "", "2001", "Europe", "Tax", "", "n/a", "Alba"),
    (3, "3", "x", "2001.0", "Europe", "Tax", "Energy", "1", "Alba"),
    (4, "4", "x", " 2001", "Europe", "Tax", "Energy", "1", "Alba"),
    (5, "5", "x", "2001", "", "Tax", "Energy", "1", "Alba"),
    (6, "1", "new", "2001", "Europe", "Subsidy", "Energy", "2,5", "Alba"),
    (7, "1", "x", "2002", "Europe", "Tax", "Energy", "1.234,5", "Alba"),
    (8, "7", "short", None, None, None, None, None, None),
    (9, "99999999999", "x", "2001", "Europe", "Tax", "Energy", "1", "Alba"),
    (10, "1", "new", "2001", "Europe", "Subsidy", "Energy", "2,5", "Alba"),
]
RECORD_SCHEMA = ("record_no bigint, policy_index string, policy_raw string, policy_year string,"
                 " ipcc_region string, policy_type string, sector string, bm25_score_first string,"
                 " short_name string")


@pytest.fixture
def records(spark):
    return spark.createDataFrame(RECORDS, RECORD_SCHEMA)


def test_policy_rejects(records):
    got = {r.record_no: r.reason for r in policies.policy_record_rejects(records).collect()}
    assert got == {3: "year", 4: "year", 5: "region", 8: "year", 9: "index"}


def test_policy_upsert(records):
    rows = {(r.ipcc_region, r.year, r["index"]): r for r in policies.current_policies(records).collect()}
    assert set(rows) == {("Europe", 2001, 1), ("Europe", 2001, 2), ("Europe", 2002, 1)}
    assert rows[("Europe", 2001, 1)].policy_raw == "new"
    assert rows[("Europe", 2001, 1)].bm25_score_first == 2.5
    assert rows[("Europe", 2001, 2)].policy_raw == "" and rows[("Europe", 2001, 2)].sector == ""
    assert rows[("Europe", 2001, 2)].bm25_score_first is None
    assert rows[("Europe", 2002, 1)].bm25_score_first is None


def test_policy_key_conflicts(records):
    rows = policies.policy_key_conflicts(records).collect()
    assert [(r["index"], r.records, r.distinct_versions, r.winning_record_no) for r in rows] == [(1, 3, 2, 10)]


def _doc(**fields):
    base = {"_id": "d", "_rev": "1-a", "country": "Alba", "region": "Europe", "year": 2000}
    base.update(fields)
    return json.dumps({k: v for k, v in base.items() if v is not _MISSING})


_MISSING = object()

# Energy documents made up for the test, one per typing rule.
DOCS = {
    "text": (_doc(nuclear_twh="4.5"), {"nuclear_twh": 4.5}),
    "na": (_doc(nuclear_twh="N/A"), {"nuclear_twh": None}),
    "null": (_doc(nuclear_twh=None), {"nuclear_twh": None}),
    "true": (_doc(nuclear_twh=True), {"nuclear_twh": 1.0}),
    "pop_float": (_doc(population=12.7), {"population": 12}),
    "pop_text": (_doc(population="12.7"), {"population": None}),
    "pop_big": (_doc(population=3000000000), {"population": 3000000000}),
    "no_group": (_doc(), {"hydro_twh": None, "coal_ton": None}),
    "legacy_only": (_doc(gas_emmissions_ton=7), {"gas_emissions_ton": 7.0}),
    "zero_falls": (_doc(gas_emissions_ton=0, gas_emmissions_ton=7), {"gas_emissions_ton": 7.0}),
    "zero_alone": (_doc(gas_emissions_ton=0), {"gas_emissions_ton": None}),
    "zero_text": (_doc(gas_emissions_ton="0", gas_emmissions_ton=7), {"gas_emissions_ton": 0.0}),
    "na_text": (_doc(gas_emissions_ton="N/A", gas_emmissions_ton=7), {"gas_emissions_ton": None}),
    "year_text": (_doc(year="2001"), {"year": 2001}),
    "year_big": (_doc(year=3000000000), {"year": None}),
    "country_number": (_doc(country=5), {"country": None}),
    "nested": (_doc(renewable={"hydro_twh": " 2 ", "solar_twh": False}), {"hydro_twh": 2.0, "solar_twh": 0.0}),
}
SKIPPED = {
    "bad_null": (_doc(renewable=None), "bad_group"),
    "bad_text": (_doc(fossil="N/A"), "bad_group"),
    "deleted": (json.dumps({"_id": "x", "_rev": "2-b", "_deleted": True}), "deleted"),
    "_design/idx": (json.dumps({"_id": "_design/idx", "views": {}}), "design"),
    "garbage": ("not json", "not_json"),
    "array": ("[1, 2]", "not_json"),
}


@pytest.fixture
def docs(spark):
    rows = [(k, "1-a", body) for k, (body, _) in DOCS.items()]
    rows += [(k, "1-a", body) for k, (body, _) in SKIPPED.items()]
    return spark.createDataFrame(rows, "doc_id string, rev string, body string")


def test_document_values(docs):
    got = {r.doc_id: r.asDict() for r in energy.clean_documents(docs).collect()}
    assert set(got) == set(DOCS)
    for doc_id, (_, expected) in DOCS.items():
        for column, value in expected.items():
            assert got[doc_id][column] == value, (doc_id, column)


def test_document_rejects(docs):
    got = {r.doc_id: r.reason for r in energy.document_rejects(docs).collect()}
    assert got == {k: reason for k, (_, reason) in SKIPPED.items()}


def test_keep_zero(spark):
    rows = [("a", "1", _doc(gas_emissions_ton=0, gas_emmissions_ton=7)),
            ("b", "1", _doc(gas_emissions_ton="N/A", gas_emmissions_ton=7)),
            ("c", "1", _doc(gas_emissions_ton=None, gas_emmissions_ton=7))]
    df = spark.createDataFrame(rows, "doc_id string, rev string, body string")
    got = {r.doc_id: r.gas_emissions_ton for r in energy.clean_documents(df, keep_zero=True).collect()}
    assert got == {"a": 0.0, "b": None, "c": 7.0}


def test_current_documents(spark):
    snap = spark.createDataFrame([
        ("a", "1-a", _doc(_id="a", _rev="1-a", nuclear_twh=1)),
        ("b", "1-b", _doc(_id="b", _rev="1-b", nuclear_twh=1)),
        ("c", "1-c", _doc(_id="c", _rev="1-c", nuclear_twh=1)),
    ], "doc_id string, rev string, body string")
    changes = spark.createDataFrame([
        Row(seq=1, doc_id="a", rev="2-a", deleted=False, body=_doc(_id="a", _rev="2-a", nuclear_twh=2)),
        Row(seq=1, doc_id="a", rev="2-a", deleted=False, body=_doc(_id="a", _rev="2-a", nuclear_twh=2)),
        Row(seq=2, doc_id="b", rev="2-b", deleted=True, body=None),
        Row(seq=3, doc_id="c", rev="2-c", deleted=False, body=None),
        Row(seq=4, doc_id="d", rev="1-d", deleted=False, body=_doc(_id="d", _rev="1-d", nuclear_twh=4)),
    ], "seq bigint, doc_id string, rev string, deleted boolean, body string")
    got = {r.doc_id: (r.rev, r.nuclear_twh) for r in energy.current_documents(snap, changes).collect()}
    assert got == {"a": ("2-a", 2.0), "c": ("1-c", 1.0), "d": ("1-d", 4.0)}
    follow = energy.feed_rows(changes).collect()
    assert sorted(r.seq for r in follow) == [1, 4]
