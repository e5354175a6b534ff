"""Web captures whose server answered "not modified", completed from earlier ones.

A revisit record has no body.  It stands for the latest full response to the
same canonical URL that was captured before it, provided that the validators
(entity tag, last-modified date) which both carry agree.  Of the revisit's
headers, those that such an answer may renew replace the earlier ones.

The search is an as-of join in two steps: the last full response within an
hour's captures of a URL, else the last one of an earlier hour.  A URL with a
large part of all captures is therefore spread over its hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from climetric.operators.materialize import materialize

#: Headers that a "not modified" answer may renew.
RENEWABLE = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "set-cookie", "vary")
SLICE_SECONDS = 3600


def canonical_url(url: Column) -> Column:
    """Lower-case host, no scheme, ``www.``, default port, fragment or final slash; sorted query."""
    plain = F.regexp_replace(F.trim(url), "#.*$", "")
    bare = F.regexp_replace(plain, "(?i)^https?://(www\\d*\\.)?", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, "^[^/?]*", 0)), ":(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, "^[^/?]*([^?]*)", 1), "/+$", "")
    query = F.array_join(F.array_sort(F.filter(
        F.split(F.regexp_extract(bare, "\\?(.*)$", 1), "&"), lambda x: x != "")), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def _agree(name: str) -> Column:
    """Whether a validator of both records, where both have it, is the same; weak tags count as strong."""
    old, new = (F.regexp_replace(F.element_at(h, F.lit(name)), "^W/", "") for h in ("source.headers", "headers"))
    return F.coalesce(old == new, F.lit(True))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Complete the revisits of ``captures(record_id, url, captured_at, status, headers, body)``.

    ``headers`` maps lower-case names to values; status 304 marks a revisit and
    200 a full response.  Returns each revisit with ``source_id`` (the response
    it stands for), merged ``headers`` and that response's ``body``.  Without an
    earlier response, or if a validator differs, ``source_id`` and ``body`` are
    null and the headers stay its own.  Ties in time go by ``record_id``.  A null
    URL or time resolves to nothing.
    """
    headers = F.coalesce("headers", F.create_map().cast("map<string,string>"))
    light = captures.filter(F.col("status").isin(200, 304)).select(
        "record_id", canonical_url(F.col("url")).alias("page"), "captured_at", "status", headers.alias("headers"))
    light = materialize(light.withColumn("slice", F.floor(F.unix_timestamp("captured_at") / SLICE_SECONDS)))
    full = F.when(F.col("status") == 200, F.struct("captured_at", "record_id", "headers"))

    last_of_slice = light.filter(
        (F.col("status") == 200) & F.col("page").isNotNull() & F.col("slice").isNotNull()).groupBy("page", "slice").agg(
        F.max_by(F.struct("captured_at", "record_id", "headers"), F.struct("captured_at", "record_id")).alias("last"))
    slices = light.select("page", "slice").distinct().join(last_of_slice, ["page", "slice"], "left")
    by_slice = W.partitionBy("page").orderBy("slice").rowsBetween(W.unboundedPreceding, -1)
    earlier = materialize(slices.select("page", "slice", F.last("last", ignorenulls=True).over(by_slice).alias("before"))
                          .filter(F.col("before").isNotNull()))

    within = W.partitionBy("page", "slice").orderBy("captured_at", "record_id").rowsBetween(W.unboundedPreceding, -1)
    asked = (light.withColumn("near", F.last(full, ignorenulls=True).over(within)).filter(F.col("status") == 304)
             .join(earlier, ["page", "slice"], "left")
             .withColumn("source", F.when(F.col("page").isNotNull() & F.col("slice").isNotNull(),
                                          F.coalesce("near", "before")))
             .withColumn("valid", F.col("source").isNotNull() & _agree("etag") & _agree("last-modified")))
    renewed = F.map_filter("headers", lambda k, _: k.isin(*RENEWABLE))
    kept = F.map_filter("source.headers", lambda k, _: ~F.map_contains_key(renewed, k))
    resolved = materialize(asked.select(
        "record_id", "page", "captured_at", F.when(F.col("valid"), F.col("source.record_id")).alias("source_id"),
        F.when(F.col("valid"), F.map_concat(kept, renewed)).otherwise(F.col("headers")).alias("headers")))
    bodies = captures.filter(F.col("status") == 200).select(F.col("record_id").alias("source_id"), "body")
    return resolved.join(bodies, "source_id", "left").select(
        "record_id", "page", "captured_at", "source_id", "headers", "body")
