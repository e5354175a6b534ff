"""Licence notices in whole texts, found by an exact set-similarity join.

A notice is a template, a set of words.  Texts are cut into overlapping blocks
of words, and a block matches a template if it contains at least a given share
of the template's words.  The join looks up only the rarest words of each
template (by their frequency in the whole corpus): a block that lacks them all
can't reach the share.  Block size and the words' places in the common order
rule out further pairs before the sets themselves are compared.  Short phrases
are templates with a share of one, counted wherever their words stand in a row.

Only DataFrame functions are used.  Texts are read once; what is kept of them
are the places of template words.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climetric.operators.materialize import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """Words of a notice, the label it stands for and whether they must stand in a row."""

    label: str
    text: str
    in_a_row: bool = False

    @property
    def words(self) -> list[str]:
        return self.text.split()


PHRASES = (
    Template("cc-by", "cc by", in_a_row=True),
    Template("gpl", "general public license", in_a_row=True),
    Template("reserved", "all rights reserved", in_a_row=True),
)
NOTICES = (
    Template("apache-2.0", "licensed under the apache license version 2 0"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    Template("cc-by-nc-4.0", "licensed under cc by nc 4 0"),
    Template("cc-by-sa-4.0", "licensed under cc by sa 4 0"),
    Template("gpl-3.0", "this work is licensed under the gnu general public license version 3"),
    Template("mit", "released under the mit license"),
    Template("mpl-2.0", "subject to the terms of the mozilla public license v 2 0"),
)


class _Places:
    """Places of template words, each as one long: place in the text times vocabulary size, plus word number."""

    def __init__(self, templates: tuple[Template, ...]) -> None:
        self.words = sorted({w for t in templates for w in t.words})
        self.size = len(self.words)

    def of(self, words: Column) -> Column:
        known = F.array(*map(F.lit, self.words))
        return F.array_compact(F.transform(words, lambda w, i: F.when(
            w.isin(self.words), i.cast("long") * self.size + F.array_position(known, w) - 1)))

    def row_starts(self, hits: Column, template: Template) -> Column:
        """Places in ``hits`` from where the template's words stand in a row."""
        first, *rest = (self.words.index(w) for w in template.words)

        def follows(hit: Column) -> Column:
            found = hit % self.size == first
            for k, number in enumerate(rest, 1):
                found = found & F.array_contains(hits, hit + (k * self.size + number - first))
            return found

        return F.transform(F.filter(hits, follows), lambda hit: F.floor(hit / self.size))


def _needed(template: Template, containment: float) -> int:
    distinct = len(set(template.words))
    return distinct if template.in_a_row else ceil(containment * distinct)


def _prefix_index(spark, templates: tuple[Template, ...], places: _Places, order: dict[int, int],
                  containment: float) -> DataFrame:
    """One row for each of the rarest words of each template that a match can't lack."""
    rows = []
    for k, template in enumerate(templates):
        ranks = sorted(order[places.words.index(w)] for w in set(template.words))
        needed = _needed(template, containment)
        rows += [F.struct(F.lit(k).alias("template"), F.lit(rank).alias("rank"), F.lit(needed).alias("needed"),
                          F.lit(len(ranks) - at).alias("template_left"), F.array(*map(F.lit, ranks)).alias("template_ranks"))
                 for at, rank in enumerate(ranks[:len(ranks) - needed + 1])]
    return spark.range(1).select(F.inline(F.array(*rows)))


def scan_licences(docs: DataFrame, containment: float = 0.8, phrases: tuple[Template, ...] = PHRASES,
                  notices: tuple[Template, ...] = NOTICES) -> DataFrame:
    """Licence labels of every document.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of the phrases),
    ``first_word`` and ``last_word`` (smallest and largest start of a phrase, in
    words from 0; else null), ``base_labels`` and ``labels`` (distinct, sorted,
    comma-joined; empty without any) and ``score``, the largest share of a
    template found.  A null text is an empty one.  The number of templates
    bounds what is broadcast.
    """
    spark = docs.sparkSession
    templates = (*phrases, *notices)
    places = _Places(templates)
    stride = max(len(t.words) for t in templates)

    text = F.translate(F.coalesce("text", F.lit("")), UPPER, LOWER)
    found = materialize(
        docs.select("doc_id", F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"))
        .select("doc_id", F.size("words").cast("long").alias("n_words"), places.of(F.col("words")).alias("hits")))

    counts = {r["word"]: r["count"] for r in found.select(F.explode("hits").alias("hit"))
              .groupBy((F.col("hit") % places.size).cast("int").alias("word")).count().collect()}
    by_frequency = sorted(range(places.size), key=lambda w: (counts.get(w, 0), w))
    order = {word: rank for rank, word in enumerate(by_frequency)}
    index = F.broadcast(_prefix_index(spark, templates, places, order, containment))
    rare = [by_frequency[r["rank"]] for r in index.select("rank").distinct().collect()]
    ranks = F.array(*(F.lit(order[w]) for w in range(places.size)))

    # Blocks start every ``stride`` words and are twice as long, so each notice lies whole in one of them.
    block = F.floor(F.col("hit") / places.size / stride)
    blocks = (found.filter(F.exists("hits", lambda h: (h % places.size).isin(rare)))
              .select("doc_id", F.explode("hits").alias("hit"))
              .select("doc_id", "hit", F.explode(F.array(block, block - 1)).alias("block"))
              .groupBy("doc_id", "block").agg(F.sort_array(F.collect_list("hit")).alias("hits"))
              .withColumn("ranks", F.array_sort(F.array_distinct(F.transform(
                  "hits", lambda h: ranks[(h % places.size).cast("int")])))))
    pairs = (blocks.select("*", F.posexplode("ranks").alias("at", "rank"))
             .join(index, "rank")
             .filter((F.size("ranks") >= F.col("needed"))
                     & (F.least(F.size("ranks") - F.col("at"), F.col("template_left")) >= F.col("needed")))
             .withColumn("shared", F.size(F.array_intersect("ranks", "template_ranks")))
             .filter(F.col("shared") >= F.col("needed"))
             .withColumn("share", F.col("shared") / F.size("template_ranks")))

    starts = F.lit(None).cast("array<bigint>")
    for k, phrase in enumerate(phrases):
        starts = F.when(F.col("template") == k, places.row_starts(F.col("hits"), phrase)).otherwise(starts)
    own = F.filter(starts, lambda s: F.floor(s / stride) == F.col("block"))
    labels = F.array(*(F.lit(t.label) for t in templates))
    # One rare word of a template finds a pair; others may find it again.
    matches = (pairs.select("doc_id", "block", "template", "share", own.alias("starts")).distinct()
               .filter((F.col("template") >= len(phrases)) | (F.size("starts") > 0))
               .withColumn("label", labels[F.col("template")])
               .withColumn("base", F.col("template") < len(phrases)))
    per_doc = matches.groupBy("doc_id").agg(
        F.sum(F.when(F.col("base"), F.size("starts")).otherwise(0)).alias("n_base"),
        F.min(F.array_min("starts")).alias("first_word"), F.max(F.array_max("starts")).alias("last_word"),
        F.collect_set(F.when(F.col("base"), F.col("label"))).alias("base_labels"),
        F.collect_set("label").alias("labels"), F.max("share").alias("score"))

    def joined(name: str) -> Column:
        return F.coalesce(F.array_join(F.sort_array(name), ","), F.lit("")).alias(name)

    return found.select("doc_id", "n_words").join(per_doc, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        joined("base_labels"), joined("labels"), F.coalesce("score", F.lit(0.0)).alias("score"))
