"""Mixing documents to target weights of domains that are only known softly.

A classifier learnt from a labelled table gives every document the probability
of each domain.  Documents then get rates, at least zero, such that the
expected tokens of each domain match their targets: a least-squares problem,
solved by projected gradient from a rate of one for all.  A document's gradient
depends on its probabilities alone, and these are rounded, so the solver works
on a table of distinct probabilities whose size has a fixed bound.

Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climetric.operators.materialize import materialize

DOMAINS = ("plain", "poor", "toxic")
#: Probabilities are rounded to so many decimals.
DECIMALS = 2
#: Least share of the documents with a telling word that belong to the word's domain.
PURITY = 0.9


def label_domain() -> Column:
    """Domain of a row of labels: toxic before poor before plain; null without a quality."""
    return (F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor")
            .when(F.col("quality") == 1, "plain"))


def _words() -> Column:
    return F.filter(F.split(F.lower(F.coalesce("text", F.lit(""))), r"[ \t-\r]+"), lambda w: w != "")


def telling_words(docs: DataFrame, labels: DataFrame, most_labelled: int, most_words: int,
                  least_surprise: float) -> DataFrame:
    """Words that point to a domain: nearly all labelled documents with them belong to it, and not by chance.

    Returns ``word`` and ``weights``, the log odds of each domain.  The labelled
    documents (``most_labelled``, in the order of a hash) and the words are
    bounded, so that both can be broadcast.
    """
    chosen = materialize(
        labels.select("doc_id", label_domain().alias("domain")).filter(F.col("domain").isNotNull())
        .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labelled))
    sizes = {r["domain"]: r["count"] for r in chosen.groupBy("domain").count().collect()}
    total = max(sum(sizes.values()), 1)
    seen = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("domain", F.explode(F.array_distinct(_words())).alias("word"))
            .groupBy("word").agg(F.count("*").alias("n"), *(
                F.count(F.when(F.col("domain") == d, 1)).alias(d) for d in DOMAINS)))
    surprises, weights = [], []
    for d in DOMAINS:
        share = (sizes.get(d, 0) + 1) / (total + len(DOMAINS))
        expected = F.col("n") * share
        surprises.append(F.when(F.col(d) >= PURITY * F.col("n"), (F.col(d) - expected) / F.sqrt(expected + 1)))
        weights.append(F.log((F.col(d) + share) / (F.col("n") + 1) / share))
    return materialize(
        seen.withColumn("surprise", F.greatest(*surprises)).filter(F.col("surprise") >= least_surprise)
        .orderBy(F.desc("surprise"), "word").limit(most_words).select("word", F.array(*weights).alias("weights")))


def domain_posteriors(docs: DataFrame, labels: DataFrame, most_labelled: int = 20_000, most_words: int = 5_000,
                      least_surprise: float = 6.0) -> DataFrame:
    """``doc_id``, ``n_tokens`` (words) and the probability of each domain, from all words of the text."""
    model = telling_words(docs, labels, most_labelled, most_words, least_surprise)
    scores = [F.coalesce(F.sum(F.col("weights")[k]), F.lit(0.0)).alias(f"s_{d}") for k, d in enumerate(DOMAINS)]
    scored = (docs.select("doc_id", _words().alias("words"))
              .select("doc_id", F.size("words").cast("long").alias("n_tokens"),
                      F.explode_outer(F.array_distinct("words")).alias("word"))
              .join(F.broadcast(model), "word", "left")
              .groupBy("doc_id", "n_tokens").agg(*scores))
    # Every document starts as a plain one: it takes evidence to call it anything else.
    start = {"plain": 0.0, "poor": -5.5, "toxic": -5.5}
    logits = [F.col(f"s_{d}") + start[d] for d in DOMAINS]
    top = F.greatest(*logits)
    total = sum((F.exp(x - top) for x in logits), F.lit(0.0))
    return scored.select("doc_id", "n_tokens", *(
        F.round(F.exp(x - top) / total, DECIMALS).alias(f"p_{d}") for x, d in zip(logits, DOMAINS, strict=True)))


def _rate(gradients: list[list[float]]) -> Column:
    """Rate after all projected gradient steps so far."""
    if not gradients:
        return F.lit(1.0)
    steps = F.array(*(F.array(*map(F.lit, g)) for g in gradients))
    return F.aggregate(steps, F.lit(1.0), lambda rate, g: F.greatest(F.lit(0.0), rate - sum(
        (F.col(f"p_{d}") * g[k] for k, d in enumerate(DOMAINS)), F.lit(0.0))))


def mixing_rates(docs: DataFrame, labels: DataFrame, weights: dict[str, float], anchor: str = "plain",
                 steps: int = 40, tolerance: float = 1e-3) -> DataFrame:
    """Rates that bring the domains' expected tokens to the target ``weights``.

    ``weights`` has a share for each of ``DOMAINS``.  The total is set so that
    the ``anchor`` domain keeps the tokens it has.  Returns ``doc_id``,
    ``n_tokens``, the probabilities ``p_*``, ``rate`` and ``copies``, the rate
    rounded up or down by a hash of the id so that the copies add up to it.
    A null text has no tokens and counts as plain; without labels all
    documents do.
    """
    found = materialize(domain_posteriors(docs, labels))
    kinds = [f"p_{d}" for d in DOMAINS]
    profile = materialize(found.groupBy(*kinds).agg(F.sum("n_tokens").alias("tokens")))

    def expected(rate: Column) -> list[float]:
        sums = profile.withColumn("rate", rate).agg(
            *(F.coalesce(F.sum(F.col("rate") * F.col("tokens") * F.col(p)), F.lit(0.0)) for p in kinds))
        return list(sums.first())

    now = expected(F.lit(1.0))
    sizes = [max(x, 1.0) for x in now]
    scale = now[DOMAINS.index(anchor)] / weights[anchor]
    targets = [scale * weights[d] for d in DOMAINS]
    gradients: list[list[float]] = []
    # Misses are measured against each domain's size; then a step length of one always descends.
    while len(gradients) < steps:
        gradient = [(x - t) / size for x, t, size in zip(now, targets, sizes, strict=True)]
        if max(map(abs, gradient)) < tolerance:
            break
        gradients.append(gradient)
        now = expected(_rate(gradients))
    rates = profile.select(*kinds, F.round(_rate(gradients), 2).alias("rate"))
    few = rates.limit(10_001).count() <= 10_000  # (10 ** DECIMALS + 2) ** 2 / 2 at most
    share = F.pmod(F.xxhash64("doc_id"), F.lit(10_000)) / 10_000
    return (found.join(F.broadcast(rates) if few else rates, kinds)
            .select("doc_id", "n_tokens", *kinds, "rate", F.floor(F.col("rate") + share).cast("int").alias("copies")))


def mix_documents(docs: DataFrame, labels: DataFrame, weights: dict[str, float],
                  most_copies: int | None = None) -> DataFrame:
    """The documents, each as often as its rate says; columns stay as they are.

    ``most_copies`` limits how often a document may come: 1 brings no copies into
    a table that was freed of them, at the price of missing the targets by as much.
    """
    rates = mixing_rates(docs, labels, weights)
    if most_copies is not None:
        rates = rates.withColumn("copies", F.least("copies", F.lit(most_copies)))
    changed = (rates.filter(F.col("copies") != 1)
               .select(F.col("doc_id").alias("mixed_id"), F.col("copies").alias("mixed_copies")))
    return (docs.join(changed, F.col("doc_id") == F.col("mixed_id"), "left")
            .withColumn("mixed_copies", F.explode(F.array_repeat(F.lit(1), F.coalesce("mixed_copies", F.lit(1)))))
            .select(*docs.columns))
