"""Streaming jobs: replays, restarts and out-of-order pages against batch results."""

import json
import os
import time

import pytest
from climetric.operators.policies import current_policies
from climetric.operators.temperature import yearly_temperature
from climetric.streaming import policy_stream, temperature_stream

CHANGE_SCHEMA = "seq bigint, doc_id string, rev string, deleted boolean, body string, landed_at timestamp"


def land(spark, rows, schema, folder, name, at):
    """Write one page file into the landing folder with modification time ``at``."""
    staging = f"{folder}-staging/{name}"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(staging)
    part = next(f for f in os.listdir(staging) if f.endswith(".parquet"))
    os.makedirs(folder, exist_ok=True)
    target = os.path.join(folder, f"{name}.parquet")
    os.link(os.path.join(staging, part), target)
    os.utime(target, (at, at))


def doc(doc_id, rev, **fields):
    body = {"_id": doc_id, "_rev": rev, "country": "Alba", "region": "Europe", "year": 2000}
    body.update(fields)
    return json.dumps(body)


def change_pages():
    """Feed pages made up for the test: an edit, a replay, a deletion, a missing body, a re-send."""
    from datetime import datetime
    t = datetime(2024, 1, 1)
    return [
        [(1, "a", "2-a", False, doc("a", "2-a", nuclear_twh=2), t),
         (2, "b", "1-b", False, doc("b", "1-b", nuclear_twh=1), t)],
        [(2, "b", "1-b", False, doc("b", "1-b", nuclear_twh=1), t),          # replayed change
         (3, "c", "2-c", True, None, t),
         (4, "d", "1-d", False, None, t)],
        [(5, "a", "3-a", False, doc("a", "3-a", renewable="N/A"), t),       # skipped body
         (6, "b", "1-b", False, doc("b", "1-b", nuclear_twh=1), t)],        # re-send
    ]


@pytest.fixture
def snapshot(spark):
    return spark.createDataFrame(
        [("a", "1-a", doc("a", "1-a", nuclear_twh=1)), ("c", "1-c", doc("c", "1-c")),
         ("e", "1-e", doc("e", "1-e"))], "doc_id string, rev string, body string")


def batches(checkpoint):
    return sum(n.isdigit() for n in os.listdir(f"{checkpoint}/commits"))


def test_policy_stream_out_of_order(spark, scratch_dir):
    schema = ("record_no bigint, policy_index string, policy_raw string, policy_year string,"
              " ipcc_region string, policy_type string, sector string, bm25_score_first string,"
              " short_name string")
    late = [(5, "1", "new", "2001", "Europe", "Subsidy", "E", "2,5", "Alba"),
            (6, "2", "x", "bad", "Europe", "Tax", "E", "1", "Alba")]
    early = [(1, "1", "old", "2001", "Europe", "Tax", "E", "1,5", "Alba"),
             (2, "3", "y", "2002", "Africa", "Tax", "E", "1", "Brit")]
    landing = f"{scratch_dir}/landing"
    base = time.time() - 1000
    land(spark, late, schema, landing, "p0", base)
    land(spark, early, schema, landing, "p1", base + 1)
    policy_stream.stream_policy_upserts(spark, landing, f"{scratch_dir}/t", f"{scratch_dir}/ckpt").awaitTermination()
    got = sorted(tuple(r) for r in policy_stream.read_policy_table(spark, f"{scratch_dir}/t").collect())
    expected = sorted(tuple(r) for r in current_policies(spark.createDataFrame(late + early, schema)).collect())
    assert got == expected
    assert ("Europe", 2001, 1, 2.5, "new", "Subsidy", "E", "Alba") in got


@pytest.mark.parametrize("files", [{"files_per_batch": 1}, {}])
def test_temperature_stream_with_late_file(spark, scratch_dir, files):
    schema = "line_id bigint, file_name string, line string"
    first = [(1, "a.csv", "Region,Country,State,City,Month,Day,Year,AvgTemperature"),
             (2, "a.csv", "Europe,Alba,,A,1,1,2000,50"), (3, "a.csv", "Europe,Alba,,A,1,1,2001,40")]
    late = [(4, "late.csv", "Europe,Alba,,A,1,2,2000,60"), (5, "late.csv", "Europe,Alba,,A,1,2,2000,-99")]
    landing = f"{scratch_dir}/landing"
    base = time.time() - 1000
    land(spark, first, schema, landing, "p0", base)
    land(spark, late, schema, landing, "p1", base + 1)
    temperature_stream.stream_temperature_yearly_means(
        spark, landing, f"{scratch_dir}/t", f"{scratch_dir}/ckpt", **files).awaitTermination()
    assert batches(f"{scratch_dir}/ckpt") == (2 if files else 1)
    got = sorted(tuple(r) for r in temperature_stream.read_yearly_means(spark, f"{scratch_dir}/t").collect())
    expected = sorted(tuple(r) for r in yearly_temperature(spark.createDataFrame(first + late, schema)).collect())
    assert got == expected == [("Europe", "Alba", 2000, 55.0), ("Europe", "Alba", 2001, 40.0)]
