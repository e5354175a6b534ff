"""Learned models over the warehouse tables, trained and applied with Spark ML.

* ``energy_mix_clusters``: k-means over each country's renewable, fossil and
  nuclear shares of its recent energy use.
* ``policy_type_classifier``: a text classifier (TF-IDF features, naive Bayes)
  that predicts a policy's type from its text, cross-fitted so that every
  record is labelled by a model trained without it.
* ``disaster_count_forecast``: a linear model of next year's disaster count per
  continent from this year's warming, fossil use and disaster count.

All three fit on distributed DataFrames; only model parameters (a few numbers
per cluster, class or feature) live on the driver.  Each model's input is a
small derived table; it is materialised once before fitting, because fitting
passes over its input several times (k-means once per iteration).
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window, functions as F

from climetric.operators.materialize import materialize

# Approximate energy content used to put fossil quantities in TWh:
# hard coal 7.0 MWh per tonne, natural gas 10.5 kWh per cubic metre,
# crude oil 9.8 MWh per cubic metre.
TWH_PER_COAL_TON = 7.0e-6
TWH_PER_GAS_M3 = 1.05e-8
TWH_PER_OIL_M3 = 9.8e-6


# ------------------------------------------------------------- energy mixes

def energy_mix_shares(energy: DataFrame, recent_years: int = 5) -> DataFrame:
    """Per country, renewable / fossil / nuclear shares of energy over its recent years.

    Recent years are the last ``recent_years`` in which the country has
    documents, so that one wrong year doesn't leave a country without any.
    Fossil quantities are converted to TWh with the factors above; missing
    measures add nothing.
    """
    rows = energy.filter(F.col("country").isNotNull() & F.col("year").isNotNull())
    latest_first = Window.partitionBy("country").orderBy(F.desc("year"))
    recent = rows.withColumn("age", F.dense_rank().over(latest_first)).filter(F.col("age") <= recent_years)

    def total(*cols):
        return sum(F.coalesce(F.col(c), F.lit(0.0)) * factor for c, factor in cols)

    per_country = recent.groupBy("country").agg(
        F.sum(total(("hydro_twh", 1.0), ("solar_twh", 1.0), ("wind_twh", 1.0))).alias("renewable"),
        F.sum(total(("coal_ton", TWH_PER_COAL_TON), ("gas_m3", TWH_PER_GAS_M3),
                    ("oil_m3", TWH_PER_OIL_M3))).alias("fossil"),
        F.sum(total(("nuclear_twh", 1.0))).alias("nuclear"),
    )
    whole = F.col("renewable") + F.col("fossil") + F.col("nuclear")
    return per_country.filter(whole > 0).select(
        "country", *[(F.col(c) / whole).alias(f"{c}_share") for c in ("renewable", "fossil", "nuclear")])


def energy_mix_clusters(energy: DataFrame, k: int = 4, recent_years: int = 5, seed: int = 7) -> DataFrame:
    """Countries grouped by similar energy mix: country, the three shares, cluster."""
    shares = materialize(energy_mix_shares(energy, recent_years))
    features = VectorAssembler(inputCols=["renewable_share", "fossil_share", "nuclear_share"],
                               outputCol="features").transform(shares)
    countries = shares.count()
    model = KMeans(k=max(1, min(k, countries)), seed=seed, featuresCol="features",
                   predictionCol="cluster").fit(features)
    return model.transform(features).select(
        "country", "renewable_share", "fossil_share", "nuclear_share", F.col("cluster").cast("int"))


# --------------------------------------------------------- policy type model

def policy_type_labels(policies: DataFrame) -> DataFrame:
    """Policies with a normalised type label (case and surrounding spaces ignored; NULL without a type)."""
    return policies.withColumn("label_text", F.nullif(F.lower(F.trim("policy_type")), F.lit("")))


def fold_of(folds: int) -> F.Column:
    """Deterministic fold number of a policy, from a hash of its key."""
    return F.pmod(F.xxhash64("ipcc_region", "year", "index"), F.lit(folds)).cast("int")


def policy_type_classifier(policies: DataFrame, folds: int = 5, num_features: int = 1 << 16) -> DataFrame:
    """Label every keyed policy with a type predicted by a model that never saw it.

    Policies are split into ``folds`` folds by key hash; for each fold a naive
    Bayes model is trained on the other folds and labels that fold, so every
    record gets an out-of-sample prediction and none is left out.  Policies
    without a type train no model, but are labelled like the others.  Text
    features (tokens, hashed term frequencies, inverse document frequencies)
    carry no labels and are computed once for all records.
    Returns ipcc_region, year, index, policy_type (normalised), predicted_type,
    correct, fold.
    """
    labelled = policy_type_labels(policies).withColumn("fold", fold_of(folds))
    features = Pipeline(stages=[
        RegexTokenizer(inputCol="policy_raw", outputCol="tokens", pattern=r"\W+"),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="features"),
        StringIndexer(inputCol="label_text", outputCol="label", handleInvalid="keep"),
    ]).fit(labelled.filter(F.col("label_text").isNotNull()))
    prepared = materialize(features.transform(labelled).select(
        "ipcc_region", "year", "index", "label_text", "fold", "features", "label"))
    labels = features.stages[3].labels
    scored = None
    for fold in range(folds):
        model = NaiveBayes(smoothing=1.0, featuresCol="features", labelCol="label").fit(
            prepared.filter((F.col("fold") != fold) & F.col("label_text").isNotNull()))
        part = model.transform(prepared.filter(F.col("fold") == fold))
        scored = part if scored is None else scored.unionByName(part)
    named = IndexToString(inputCol="prediction", outputCol="predicted_type", labels=labels).transform(scored)
    return named.select("ipcc_region", "year", "index", F.col("label_text").alias("policy_type"),
                        "predicted_type", (F.col("label_text") == F.col("predicted_type")).alias("correct"),
                        "fold")


# ------------------------------------------------------ disaster forecasting

FORECAST_FEATURES = ("temp_increase", "total_fossil", "disaster_count")


def forecast_training_rows(by_region: DataFrame, fossil: DataFrame) -> DataFrame:
    """Per (region, year): features and next year's disaster count (NULL for the last year).

    ``by_region`` holds region, year, temp_increase, disaster_count;
    ``fossil`` holds region, year, total_fossil.
    """
    rows = by_region.join(fossil, ["region", "year"], "left")
    w = Window.partitionBy("region").orderBy("year")
    following = F.lead("year").over(w) == F.col("year") + 1
    return rows.withColumn("next_count", F.when(following, F.lead("disaster_count").over(w)))


def disaster_count_forecast(by_region: DataFrame, fossil: DataFrame) -> DataFrame:
    """Forecast of next year's disaster count per continent.

    A least-squares linear model is fitted on every continent-year whose
    features and following-year count are known; each continent's latest
    complete year is then projected one year ahead.
    Returns region, year (the forecast year), based_on_year, disaster_count
    (of that base year) and forecast_disasters.
    """
    rows = materialize(forecast_training_rows(by_region, fossil))
    complete = F.lit(True)
    for c in FORECAST_FEATURES:
        complete = complete & F.col(c).isNotNull()
    assembled = VectorAssembler(inputCols=list(FORECAST_FEATURES), outputCol="features").transform(
        rows.filter(complete))
    train = assembled.filter(F.col("next_count").isNotNull()).withColumn(
        "label", F.col("next_count").cast("double"))
    model = LinearRegression(featuresCol="features", labelCol="label", solver="normal",
                             regParam=0.0, standardization=False).fit(train)
    latest = Window.partitionBy("region").orderBy(F.desc("year"))
    base = assembled.withColumn("_r", F.row_number().over(latest)).filter(F.col("_r") == 1)
    return model.transform(base).select(
        "region", (F.col("year") + 1).alias("year"), F.col("year").alias("based_on_year"),
        "disaster_count", F.col("prediction").alias("forecast_disasters"))


def forecast_coefficients(by_region: DataFrame, fossil: DataFrame) -> list[float]:
    """Intercept and coefficients of the forecast model (for inspection and tests)."""
    rows = forecast_training_rows(by_region, fossil)
    complete = F.col("next_count").isNotNull()
    for c in FORECAST_FEATURES:
        complete = complete & F.col(c).isNotNull()
    assembled = VectorAssembler(inputCols=list(FORECAST_FEATURES), outputCol="features").transform(
        rows.filter(complete)).withColumn("label", F.col("next_count").cast("double"))
    model = LinearRegression(featuresCol="features", labelCol="label", solver="normal",
                             regParam=0.0, standardization=False).fit(assembled)
    return [model.intercept, *model.coefficients.toArray().tolist()]


__all__ = ["energy_mix_clusters", "energy_mix_shares", "policy_type_classifier",
           "disaster_count_forecast", "forecast_coefficients"]
