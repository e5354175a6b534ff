"""Learned models: nearest-centroid consistency, held-out accuracy, least-squares round trip."""

import numpy as np
import pytest

from climetric.plans import jobs, models


def test_energy_mix_clusters(spark, data_dir):
    rows = jobs.energy_mix_clusters(spark, f"{data_dir}/sf0.1").collect()
    assert rows and len({r.country for r in rows}) == len(rows)
    points = np.array([[r.renewable_share, r.fossil_share, r.nuclear_share] for r in rows])
    assert np.allclose(points.sum(axis=1), 1.0)
    labels = np.array([r.cluster for r in rows])
    centers = {c: points[labels == c].mean(axis=0) for c in set(labels)}
    for point, label in zip(points, labels):
        nearest = min(centers, key=lambda c: np.sum((point - centers[c]) ** 2))
        assert np.isclose(np.sum((point - centers[label]) ** 2), np.sum((point - centers[nearest]) ** 2))


def test_policy_type_classifier_learns_signal(spark):
    # Policy texts made up for the test: the type's own keyword appears in its texts.
    keywords = {"Carbon tax": "levy", "Subsidy": "grant", "Regulation": "mandate"}
    filler = "energy plan national review public sector annual programme".split()
    rows = []
    for i in range(600):
        policy_type = list(keywords)[i % 3]
        words = [filler[(i * 7 + j) % len(filler)] for j in range(8)] + [keywords[policy_type]]
        rows.append(("Europe", 2000 + i % 20, i, 1.0, " ".join(words), policy_type, "Energy", "Alba"))
    policies = spark.createDataFrame(rows, "ipcc_region string, year int, index int, bm25_score_first double,"
                                           " policy_raw string, policy_type string, sector string, pays string")
    scored = models.policy_type_classifier(policies).collect()
    assert len(scored) == 600 and {r.fold for r in scored} == set(range(5))
    assert sum(r.correct for r in scored) / len(scored) > 0.95


def test_policy_type_classifier_labels_every_record(spark, data_dir):
    scored = jobs.policy_type_classifier(spark, f"{data_dir}/sf0.01").collect()
    policies = jobs.ingest_policy_records(spark, f"{data_dir}/sf0.01")
    assert len(scored) == policies.count()
    assert all(r.predicted_type is not None for r in scored)


def test_policies_without_a_type_are_labelled(spark):
    # Policy texts made up for the test.
    rows = [("Europe", 2000, i, 1.0, "levy" if i % 2 else "grant", "" if i > 90 else ("Tax" if i % 2 else "Subsidy"), "", "")
            for i in range(100)]
    policies = spark.createDataFrame(rows, "ipcc_region string, year int, index int, bm25_score_first double,"
                                           " policy_raw string, policy_type string, sector string, pays string")
    untyped = [r for r in models.policy_type_classifier(policies).collect() if r.policy_type is None]
    assert len(untyped) == 9 and all(r.correct is None for r in untyped)
    assert {(r["index"] % 2, r.predicted_type) for r in untyped} == {(0, "subsidy"), (1, "tax")}


def test_one_wrong_year_hides_no_country(spark):
    rows = [("Alba", 2000 + y, 1.0 if y > 4 else 9.0) for y in range(10)] + [("Brit", 9999, 2.0), ("Corr", 1990, None)]
    energy = spark.createDataFrame(rows, "country string, year int, hydro_twh double").selectExpr(
        "*", *[f"CAST(1 AS DOUBLE) AS {c}" for c in ("solar_twh", "wind_twh", "nuclear_twh")],
        *[f"CAST(NULL AS DOUBLE) AS {c}" for c in ("coal_ton", "gas_m3", "oil_m3")])
    shares = {r.country: r.renewable_share for r in models.energy_mix_shares(energy).collect()}
    assert shares == {"Alba": pytest.approx(3 / 4), "Brit": pytest.approx(4 / 5), "Corr": pytest.approx(2 / 3)}


def test_forecast_is_least_squares(spark):
    rng = np.random.default_rng(3)
    by_region, fossil = [], []
    for region in ("Asia", "Europe"):
        for year in range(2000, 2020):
            if (region, year) == ("Europe", 2010):
                continue  # a gap: 2009 has no following year
            by_region.append((region, year, float(rng.normal()), int(rng.integers(0, 9))))
            fossil.append((region, year, float(rng.uniform(1, 5))))
    b = spark.createDataFrame(by_region, "region string, year int, temp_increase double, disaster_count bigint")
    f = spark.createDataFrame(fossil, "region string, year int, total_fossil double")
    index = {(r, y): (t, c) for r, y, t, c in by_region}
    fos = {(r, y): v for r, y, v in fossil}
    x, y = [], []
    for (region, year), (t, c) in index.items():
        if (region, year + 1) in index:
            x.append([1.0, t, fos[(region, year)], c])
            y.append(index[(region, year + 1)][1])
    expected, *_ = np.linalg.lstsq(np.array(x), np.array(y, dtype=float), rcond=None)
    got = models.forecast_coefficients(b, f)
    assert np.allclose(got, expected, atol=1e-6)
    forecast = models.disaster_count_forecast(b, f).collect()
    assert sorted((r.region, r.year) for r in forecast) == [("Asia", 2020), ("Europe", 2020)]
    for r in forecast:
        t, c = index[(r.region, 2019)]
        assert r.forecast_disasters == pytest.approx(float(np.dot(expected, [1.0, t, fos[(r.region, 2019)], c])))
