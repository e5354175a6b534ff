"""Hot keys: one key holding a third of the rows gives the same results as a plain computation."""

import json

from pyspark.sql import functions as F

from climetric.operators.energy import current_documents
from climetric.operators.policies import current_policies


def test_hot_document_in_change_feed(spark):
    # A change feed made up for the test: document "hot" carries a third of all changes.
    snapshot = spark.createDataFrame(
        [(f"d{i}", "1-a", json.dumps({"_id": f"d{i}", "_rev": "1-a", "year": 2000, "nuclear_twh": i}))
         for i in range(200)] + [("hot", "1-a", json.dumps({"_id": "hot", "_rev": "1-a", "year": 2000}))],
        "doc_id string, rev string, body string")
    changes = spark.range(3000).select(
        F.col("id").alias("seq"),
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("d"), (F.col("id") % 200).cast("string"))).alias("doc_id"),
        F.concat(F.lit("2-"), F.col("id").cast("string")).alias("rev"),
        F.lit(False).alias("deleted"),
        F.to_json(F.struct(F.col("id").cast("string").alias("_id"), F.concat(F.lit("2-"), F.col("id").cast("string")).alias("_rev"),
                           F.lit(2001).alias("year"), F.col("id").alias("nuclear_twh"))).alias("body"),
    )
    got = {r.doc_id: r.nuclear_twh for r in current_documents(snapshot, changes).collect()}
    expected = {}
    for seq in range(3000):
        doc = "hot" if seq % 3 == 0 else f"d{seq % 200}"
        expected[doc] = float(seq)
    for i in range(200):
        expected.setdefault(f"d{i}", float(i))
    assert got == expected


def test_hot_policy_key(spark):
    # Policy records made up for the test: a third of them claim the same key.
    rows = []
    for n in range(1, 901):
        index = "1" if n % 3 == 0 else str(n)
        rows.append((n, index, f"text {n}", "2001", "Europe", "Tax", "Energy", "1,5", "Alba"))
    df = spark.createDataFrame(rows, "record_no bigint, policy_index string, policy_raw string, policy_year string,"
                                     " ipcc_region string, policy_type string, sector string,"
                                     " bm25_score_first string, short_name string")
    got = {r["index"]: r.policy_raw for r in current_policies(df).collect()}
    # Record 1 has index "1" too, so the hot key holds 301 records and 600 keys remain.
    assert got[1] == "text 900" and len(got) == 600
