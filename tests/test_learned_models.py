"""Tests that learned models are accurate on held-out data and free of data leakage."""

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from seriesmart.models import anomalies, comovement, neighbours
from seriesmart.models.classifier import classify_series
from seriesmart.models.clusters import cluster_series
from seriesmart.models.early_warning import predict_disruptions
from seriesmart.models.forecast import forecast_year
from seriesmart.models.neighbours import find_nearest_series
from seriesmart.plans.inputs import read_attributes, read_panel, read_staged
from tests.support import (
    assert_same_table,
    make_input_df,
    month,
    make_panel,
    raw_row,
    collect_rows,
    query_series_histories,
    write_tables,
)

STEPS = np.arange(72)


def standardise_complete_series(data_dir) -> pd.DataFrame:
    """Return z-scores for the complete, non-constant series, one column per series."""
    histories = {
        name: v[(t >= 0) & (t < 72)]
        for name, (t, v) in query_series_histories(data_dir).items()
    }
    series_pdf = pd.DataFrame(
        {name: v for name, v in histories.items() if len(v) == 72 and np.ptp(v)}
    )
    return (series_pdf - series_pdf.mean()) / series_pdf.std(ddof=0)


def make_single_market_attributes(spark, names):
    return make_input_df(
        spark, "series_attributes", [(name, None, None, None, "m") for name in names]
    )


def triple_values_from(panel, start_step):
    factor = F.when(F.col("date_id") >= month(start_step), 3).otherwise(1)
    return panel.withColumn("value", F.col("value") * factor)


def test_forecast_covers_series_with_enough_history_without_leakage(spark, data_dirs):
    expected = {}
    for name, (steps, values) in query_series_histories(data_dirs["awkward"]).items():
        actuals = dict(zip(steps, values, strict=True))
        if (steps < 60).sum() >= 24:
            baseline = pytest.approx(values[steps < 60][-12:].mean())
            expected |= {
                (name, month(t)): (baseline, actuals.get(t)) for t in range(60, 72)
            }
    panel = read_panel(spark, data_dirs["awkward"])
    forecasts = forecast_year(panel, 2024)
    assert {row[:2]: row[3:] for row in collect_rows(forecasts)} == expected
    assert np.isfinite(collect_rows(forecasts, "forecast")).all()
    perturbed_forecasts = forecast_year(triple_values_from(panel, 60), 2024)
    assert collect_rows(perturbed_forecasts.drop("actual")) == collect_rows(
        forecasts.drop("actual")
    )


@pytest.mark.parametrize("cutoff", [60, -100])
def test_disruption_predictions_use_only_prior_months(spark, data_dirs, cutoff):
    def predict_through_march(panel):
        predictions = predict_disruptions(panel, month(cutoff))
        return predictions.where(F.col("date_id") <= month(62)).drop("disrupted")

    panel = read_panel(spark, data_dirs["awkward"])
    original = predict_through_march(panel)
    assert (
        original.count()
        == original.where(F.col("probability").between(0, 1)).count()
        > 20
    )
    assert_same_table(predict_through_march(triple_values_from(panel, 62)), original)


def test_training_tolerates_numeric_overflow_in_one_series(spark):
    series = {
        "up": STEPS,
        "down": -STEPS,
        "wave": np.sin(STEPS),
        "absurd": STEPS * 2e306,
    }
    panel = make_panel(spark, series)
    assert cluster_series(panel).count() == 3
    assert (
        predict_disruptions(panel, month(60)).where("probability <= 1").count()
        == 4 * 12
    )


def test_clustering_is_scale_invariant_and_handles_few_series(spark):
    series = {"up": STEPS, "up big": 1024 * STEPS, "down": -STEPS}
    series |= {"flat": [0.1] * 72, "cut": [1, 2]}
    assignments = {
        row.series_id: row
        for row in cluster_series(make_panel(spark, series)).collect()
    }
    assert assignments.keys() == {"up", "up big", "down"}
    assert (
        assignments["up"].cluster_no
        == assignments["up big"].cluster_no
        != assignments["down"].cluster_no
    )
    assert [row.distance for row in assignments.values()] == pytest.approx([0, 0, 0])


@pytest.mark.parametrize(
    ("data", "ring_series", "tolerance"),
    [
        ("awkward", 2048, 0),
        ("medium", 24, 0),
        ("medium", 24, 0.01),
        ("medium", 2048, 0.01),
    ],
)
def test_nearest_neighbours_match_exact_search_within_tolerance(
    spark, data_dirs, data, ring_series, tolerance
):
    exact_corr = standardise_complete_series(data_dirs[data]).corr()
    neighbours_by_series = defaultdict(list)
    panel = read_panel(spark, data_dirs[data])
    for name, *neighbour in collect_rows(
        find_nearest_series(panel, 5, tolerance, ring_series)
    ):
        neighbours_by_series[name].append(neighbour)

    assert neighbours_by_series.keys() == set(exact_corr)
    for name, rows in neighbours_by_series.items():
        ranks, neighbour_ids, correlations = map(list, zip(*rows, strict=True))
        assert ranks == [1, 2, 3, 4, 5] and len(set(neighbour_ids) - {name}) == 5
        assert correlations == sorted(correlations, reverse=True)
        assert correlations == pytest.approx(
            list(exact_corr[name][neighbour_ids]), abs=1e-9
        )
        assert (
            max(exact_corr[name].drop(name).nlargest(5) - correlations)
            < tolerance + 1e-9
        )


def make_clustered_series(
    num_clusters: int, cluster_size: int, noise_std: float
) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(4)
    centroids = rng.normal(size=(num_clusters, 72)).repeat(cluster_size, axis=0)
    return {
        f"s{n}": centroid + rng.normal(0, noise_std, 72)
        for n, centroid in enumerate(centroids)
    }


def test_neighbour_search_prunes_most_rings_for_tight_clusters(spark, monkeypatch):
    original_visit = neighbours._visit
    visited_fractions = []

    def spy(queries, members, *args):
        avg_rings_visited = queries.agg(F.avg(F.size("rings"))).first()[0]
        visited_fractions.append(
            avg_rings_visited / members.select("ring").distinct().count()
        )
        return original_visit(queries, members, *args)

    monkeypatch.setattr(neighbours, "_visit", spy)
    nearest = find_nearest_series(
        make_panel(spark, make_clustered_series(10, 100, 0.2)),
        tolerance=0,
        ring_series=25,
    )
    assert (
        nearest.where("correlation > 0.9").count() == 5000
        and visited_fractions[0] < 0.2
    )


@pytest.mark.parametrize(("copies", "expected"), [(1, 0), (3, 3 * 2), (100, 100 * 5)])
def test_neighbour_search_handles_identical_series(spark, copies, expected):
    panel = make_panel(spark, {f"copy{i}": STEPS for i in range(copies)})
    correlations = collect_rows(
        find_nearest_series(panel, ring_series=12), "correlation"
    )
    assert correlations == [(pytest.approx(1),)] * expected


def test_correlation_uses_only_overlapping_months(spark):
    deltas = np.random.default_rng(1).integers(-9, 9, 30)
    series = {
        "short": deltas.cumsum(),
        "steady, then wild": np.append([3] * 30, STEPS * 1e6).cumsum(),
        "subtle, then wild": np.append(deltas, STEPS * 1e9).cumsum(),
    }
    pairs = comovement.correlate_series(
        make_panel(spark, series), make_single_market_attributes(spark, series)
    )
    assert collect_rows(
        pairs.where("series_a = 'short'"), "series_b", "month_count", "correlation"
    ) == [("subtle, then wild", 29, pytest.approx(1, abs=1e-12))]


def test_classifier_excludes_attributes_of_the_predicted_series(spark, data_dirs):
    staged = read_staged(spark, data_dirs["awkward"])
    attributes = read_attributes(spark, data_dirs["awkward"])

    def predict_categories(training_attributes):
        return dict(
            collect_rows(
                classify_series(staged, training_attributes),
                "series_id",
                "predicted_category",
            )
        )

    baseline = predict_categories(attributes)
    for name in "north_imports_coal", "north_imports_flat", "søuth_transit":
        assert (
            predict_categories(attributes.where(F.col("series") != name))[name]
            == baseline[name]
        )
    single_label_predictions = predict_categories(
        attributes.where(F.col("series") == "north_imports_tea")
    )
    assert single_label_predictions.pop("north_imports_tea") is None and set(
        single_label_predictions.values()
    ) == {"food"}


def test_flags_injected_anomalies_but_not_strong_seasonality(spark):
    rng = np.random.default_rng(2)
    seasonality = 1 + 0.1 * np.sin(2 * np.pi * STEPS / 12)
    series = {
        f"s{n}": 10.0 ** (n % 5) * (seasonality + rng.normal(0, 0.01, 72))
        for n in range(40)
    }
    series["s0"][40] *= 1000
    series["s1"][41] *= -1
    series["s2"][39] /= seasonality[39]
    scores = anomalies.score_anomalies(
        make_panel(spark, series), make_single_market_attributes(spark, series)
    )
    flagged = set(collect_rows(scores.where("is_anomaly"), "series_id", "date_id"))
    assert flagged >= {("s0", month(40)), ("s1", month(41)), ("s2", month(39))}
    assert len(flagged) < 0.01 * 40 * 72


def test_outlier_scores_highest_and_following_months_are_not_flagged(spark):
    rng = np.random.default_rng(3)
    seasonality = 1 + 0.1 * np.sin(2 * np.pi * STEPS / 12)
    series = {
        f"s{n}": 50 * (seasonality + rng.uniform(-0.02, 0.02, 72)) for n in range(40)
    }
    outliers = {
        "s0": (40, 1000),
        "s1": (25, 0.001),
        "s2": (0, 1000),
        "s3": (1, 1000),
        "s4": (50, -1),
    }
    for name, (t, factor) in outliers.items():
        series[name][t] *= factor
    scores = anomalies.score_anomalies(
        make_panel(spark, series), make_single_market_attributes(spark, series)
    )
    by_series = scores.toArrow().sort_by("date_id").to_pandas().groupby("series_id")
    for name, (t, _) in outliers.items():
        series_scores = by_series.get_group(name)
        assert (
            series_scores.anomaly_score.argmax() == t
            and series_scores.is_anomaly.iloc[t]
        )
        assert not series_scores.is_anomaly.iloc[t + 1 : t + 13].any()
