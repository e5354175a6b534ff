"""Revisits worked out by hand on made-up captures."""

from datetime import datetime, timedelta

from climetric.llm.revisits import canonical_url, resolve_revisits

START = datetime(2024, 5, 1, 12)


def test_revisits(spark):
    def row(record, url, minutes, status, headers=None, body=None):
        when = None if minutes is None else START + timedelta(minutes=minutes)
        return record, url, when, status, headers, body, "clash"

    rows = [
        row(1, "http://www.A.org:80/x/?b=2&a=1#top", 0, 200, {"etag": "1", "content-length": "3", "date": "d1"}, "old"),
        row(2, "https://a.org/x?a=1&b=2", 5, 304, {"etag": 'W/1', "content-length": "0", "date": "d2"}),
        row(3, "a.org/x?a=1&b=2", 200, 304, {"last-modified": "m"}),
        row(4, "a.org/x?a=1&b=2", 300, 200, {"etag": "2"}, "new"),
        row(5, "a.org/x?a=1&b=2", 301, 304, {"etag": "1"}),
        row(6, "a.org/x?a=1&b=2", -5, 304, None),
        row(7, "a.org/X", 400, 304, {}),
        row(8, None, 1, 304, {}), row(9, "a.org/x?a=1&b=2", None, 304, {}),
        row(10, None, 0, 200, {}, "no address"),
        row(11, "a.org/x?a=1&b=2", 300, 304, {"vary": "v"}), row(12, "a.org/x?a=1&b=2", 2000, 304, {"etag": "2"}),
    ]
    captures = spark.createDataFrame(
        rows, "record_id long, url string, captured_at timestamp, status int, headers map<string,string>, body string, page string")
    got = {r["record_id"]: (r["source_id"], r["body"], r["headers"]) for r in resolve_revisits(captures).collect()}
    assert got == {
        2: (1, "old", {"etag": "W/1", "content-length": "3", "date": "d2"}),
        3: (1, "old", {"etag": "1", "content-length": "3", "date": "d1", "last-modified": "m"}),
        5: (None, None, {"etag": "1"}), 6: (None, None, {}), 7: (None, None, {}), 8: (None, None, {}), 9: (None, None, {}),
        11: (4, "new", {"etag": "2", "vary": "v"}), 12: (4, "new", {"etag": "2"}),
    }
    assert resolve_revisits(captures.limit(0)).collect() == []
    assert captures.select(canonical_url(captures["url"])).first()[0] == "a.org/x?a=1&b=2"
