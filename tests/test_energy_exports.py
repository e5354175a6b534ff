"""Exports, document versions and the stored energy table, on rows worked out by hand."""

import json
import os
import time
from datetime import datetime

import pytest

from climetric.operators.energy_exports import export_documents
from climetric.sources.files import read_document_lines

DAY = [datetime(2024, 1, day) for day in range(1, 10)]


def body(doc_id, rev, **fields):
    return json.dumps({"_id": doc_id, "_rev": rev, "country": "Alba", "year": 2000, **fields})


# Export lines damaged on purpose for the test.
LINES = [body("a", "1-a"), "", "  \r", body("a", "2-a") + "\r", body("b", "1-b")[:-4], '{"_id": 5}', "[1]",
         body("_design/x", "1-x"), body("c", "1-c", _deleted=True), body("d", "1-d", fossil="N/A"), body("e", "1-e"),
         body("g", "1-g")]
OUTCOMES = ["repeated", "empty", "empty", "loaded", "not_json", "no_id", "not_json", "design", "deleted", "bad_group",
            "loaded", "loaded"]


def export(spark, as_of_seq=10):
    return spark.createDataFrame([(k, as_of_seq, line) for k, line in enumerate(LINES)],
                                 "line_id bigint, as_of_seq bigint, line string")


def test_one_large_file_is_read_by_several_tasks(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/export")
    for name, first in (("b.json", 300), ("a.json", 0)):
        with open(f"{scratch_dir}/export/{name}", "w") as f:
            f.writelines(body(str(k % 200), f"{k:03}-r") + "\n" for k in range(first, first + 300))
    spark.conf.set("spark.sql.files.maxPartitionBytes", 4000)
    try:
        lines = read_document_lines(spark, f"{scratch_dir}/export")
        assert lines.rdd.getNumPartitions() > 4
        rows = export_documents(lines).filter("outcome = 'loaded'").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert {r.doc_id: r.rev for r in rows} == {str(k % 200): f"{k:03}-r" for k in range(400, 600)}
    assert len(rows) == 200
