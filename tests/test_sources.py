"""File and JDBC readers: round trips through temporary folders."""

import json
import os

from climetric.operators.energy import clean_documents
from climetric.operators.policies import current_policies, policy_record_rejects
from climetric.operators.temperature import yearly_temperature
from climetric.sources import files
from climetric.sources.jdbc import read_jdbc_table


# Every file below is made up for the test.


def test_temperature_files(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "temps")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.csv"), "w") as f:
        f.write("Region,Country,State,City,Month,Day,Year,AvgTemperature\n"
                "Europe,Alba,,A,1,1,2000,50\nEurope,Alba,,A,1,2,2000,-99\n")
    with open(os.path.join(folder, "b.csv"), "w") as f:
        f.write("Region,Country,State,City,Month,Day,Year,AvgTemperature\nEurope,Alba,,B,1,1,2000,60\r\n\n")
    lines = files.read_daily_temperature_files(spark, folder)
    assert lines.count() == 6
    assert {r.file_name for r in lines.collect()} == {"a.csv", "b.csv"}
    assert [tuple(r) for r in yearly_temperature(lines).collect()] == [("Europe", "Alba", 2000, 55.0)]


def test_policy_csv(spark, scratch_dir):
    path = os.path.join(scratch_dir, "policies.csv")
    with open(path, "w") as f:
        f.write("Index;Policy_raw;Year;IPCC_Region;Policy_Type;sector;bm25_score_first;Short_name\n"
                '1;"Tax; on ""coal""";2001;Europe;Tax;Energy;1,5;Alba\n'
                "2;;2001;Europe;Tax;;n/a;Alba\n"
                "3;x;2001.0;Europe;Tax;Energy;1;Alba\n"
                "4;x; 2001;Europe;Tax;Energy;1;Alba\n"
                "5;x;2001;;Tax;Energy;1;Alba\n"
                '1;"new\nline";2001;Europe;Subsidy;Energy;2,5;Alba\n'
                "1;x;2002;Europe;Tax;Energy;1.234,5;Alba\n"
                "7;short\n")
    records = files.read_policy_csv(spark, path)
    rows = {(r.ipcc_region, r.year, r["index"]): r for r in current_policies(records).collect()}
    assert set(rows) == {("Europe", 2001, 1), ("Europe", 2001, 2), ("Europe", 2002, 1)}
    assert rows[("Europe", 2001, 1)].policy_raw == "new\nline"
    assert rows[("Europe", 2001, 2)].policy_raw == "" and rows[("Europe", 2001, 2)].sector == ""
    assert policy_record_rejects(records).count() == 4
    first = [r.policy_raw for r in records.orderBy("record_no").collect()][0]
    assert first == 'Tax; on "coal"'


def test_document_envelopes(spark, scratch_dir):
    doc = {"_id": "a", "_rev": "1-x", "country": "Alba", "year": 2000, "nuclear_twh": "4.5"}
    bulk = os.path.join(scratch_dir, "bulk.json")
    with open(bulk, "w") as f:
        json.dump({"docs": [doc, {"_id": "b", "_rev": "1-y", "country": "Brit", "year": 2001}]}, f)
    docs = files.read_bulk_documents(spark, bulk)
    assert sorted(r.doc_id for r in docs.collect()) == ["a", "b"]
    assert clean_documents(docs).filter("doc_id = 'a'").first().nuclear_twh == 4.5

    snap = os.path.join(scratch_dir, "snap.json")
    with open(snap, "w") as f:
        json.dump({"rows": [{"id": "a", "doc": doc}, {"id": "gone"}]}, f)
    assert [r.doc_id for r in files.read_document_snapshot(spark, snap).collect()] == ["a"]

    page = os.path.join(scratch_dir, "page.json")
    with open(page, "w") as f:
        json.dump({"results": [
            {"seq": 5, "id": "a", "changes": [{"rev": "2-z"}], "doc": dict(doc, _rev="2-z")},
            {"seq": 6, "id": "b", "changes": [{"rev": "2-w"}], "deleted": True},
        ], "last_seq": 6}, f)
    changes = {r.seq: r for r in files.read_change_page_files(spark, page).collect()}
    assert changes[5].rev == "2-z" and not changes[5].deleted and json.loads(changes[5].body)["_rev"] == "2-z"
    assert changes[6].deleted and changes[6].body is None


def test_jdbc_partitioned_read(spark, scratch_dir):
    url = f"jdbc:derby:{scratch_dir}/derby;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    events = spark.range(1, 101).selectExpr("id AS disasterid", "CAST(1990 + id % 30 AS INT) AS year")
    events.write.jdbc(url, "DISASTER", properties=props)
    whole = read_jdbc_table(spark, url, "DISASTER", props)
    split = read_jdbc_table(spark, url, "DISASTER", props, partition_column="DISASTERID",
                            lower_bound=1, upper_bound=101, num_partitions=4)
    assert split.rdd.getNumPartitions() == 4
    assert sorted(tuple(r) for r in whole.collect()) == sorted(tuple(r) for r in split.collect())
    assert whole.count() == 100
