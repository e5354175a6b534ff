"""The change feed as JSON pages: every change has an outcome, whatever the delivery."""

import json
import os

import pytest
from pyspark.errors import StreamingQueryException

from climetric.streaming.change_pages import follow_change_pages, read_change_log, read_loaded_changes


def change(seq, doc_id, doc=None, **more):
    return {"seq": seq, "id": doc_id, "changes": [{"rev": f"{seq}-r"}], **({} if doc is None else {"doc": doc}), **more}


def land(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as f:
        f.write(text)


# Pages made up for the test, with one change for each outcome.
FIRST = json.dumps({"results": [
    change(1, "a", {"_id": "a", "year": 2001, "nuclear_twh": "2.5", "country": "Alba"}),
    change(2, "b", {"_id": "b", "_deleted": True}, deleted=True),
    change(3, "c"),
    change(4, "d", "not an object"),
], "last_seq": 4})
SECOND = json.dumps({"results": [
    change(5, "_design/index", {"_id": "_design/index"}),
    change(6, "e", {"_id": "e", "_deleted": True}),
    change(7, "f", {"_id": "f", "renewable": None}),
    change(8, "a", {"_id": "a", "year": None}),
], "last_seq": 8}).replace('"year": null', '"year": 2002, "year": 2003')  # a repeated key
OUTCOMES = {1: "loaded", 2: "deleted", 3: "no_document", 4: "not_json", 5: "design", 6: "deleted", 7: "bad_group",
            8: "loaded"}


def test_every_change_has_one_outcome_through_stops_and_replays(spark, scratch_dir):
    landing, table, checkpoint = (f"{scratch_dir}/{n}" for n in ("landing", "table", "checkpoint"))

    def run():
        follow_change_pages(spark, landing, table, checkpoint).awaitTermination()
        rows = read_change_log(spark, table).collect()
        assert len(rows) == len({r.seq for r in rows})
        return {r.seq: r.outcome for r in rows}

    land(landing, "2.json", SECOND)                       # the later page comes first
    assert run() == {k: v for k, v in OUTCOMES.items() if k > 4}
    land(landing, "1.json", FIRST)
    land(landing, "again.json", SECOND)
    run()
    commits = f"{checkpoint}/commits"
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        os.remove(os.path.join(commits, name))            # as if stopped before the position was saved
    land(landing, "last.json", FIRST)
    assert run() == OUTCOMES
    loaded = {r.seq: r for r in read_loaded_changes(spark, table).collect()}
    assert set(loaded) == {1, 8} and loaded[1].nuclear_twh == 2.5 and loaded[8].year == 2003
    assert loaded[1].rev == "1-r" and loaded[1].country == "Alba"


def test_a_damaged_page_is_not_skipped(spark, scratch_dir):
    landing, table, checkpoint = (f"{scratch_dir}/{n}" for n in ("landing", "table", "checkpoint"))
    land(landing, "1.json", FIRST[:-30])
    with pytest.raises(StreamingQueryException):
        follow_change_pages(spark, landing, table, checkpoint).awaitTermination()
    land(landing, "1.json", FIRST)                        # delivered again
    follow_change_pages(spark, landing, table, checkpoint).awaitTermination()
    assert {r.seq for r in read_change_log(spark, table).collect()} == {1, 2, 3, 4}
