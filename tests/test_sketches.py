"""Tests that sketch estimates stay within their documented error bounds."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from seriesmart.analysis.sketches import estimate_heavy_series, estimate_series_counts
from seriesmart.plans import audits, reports
from tests.support import month, run_sql


@pytest.fixture(params=["medium", "awkward"])
def data_dir(request, data_dirs):
    return data_dirs[request.param]


@pytest.fixture
def crowd(spark):
    """Build many single-row series, plus one with exactly 1% of rows and one just under 0.5%."""
    row_id = F.col("id")
    series_name = (
        F.when(row_id % 100 == 0, "heavy")
        .when(row_id % 202 == 1, "light")
        .otherwise(row_id.cast("string"))
    )
    df = spark.range(300_000, numPartitions=12)
    return df.select(
        series_name.alias("series_name"), F.lit(month(0)).alias("trade_date")
    )


def test_series_counts(spark, data_dir):
    series_by_period = defaultdict(list)
    for row in run_sql("staged", data_dir).to_pylist():
        for label in f"{row['period']:%Y-%m}", f"{row['period']:%Y}", "all":
            series_by_period[label].append(row["series_id"])
    estimates = audits.approx_series_count(spark, data_dir).collect()
    assert sorted(row.time_label for row in estimates) == sorted(series_by_period)
    for label, row_count, estimate in estimates:
        assert row_count == len(series_by_period[label])
        assert estimate == pytest.approx(len(set(series_by_period[label])), rel=0.03)


def test_series_counts_when_cardinality_exceeds_sketch_size(crowd):
    exact_count = crowd.distinct().count()
    for row in estimate_series_counts(crowd).collect():
        assert row.series_estimate == pytest.approx(exact_count, rel=0.03)


def test_deviation_quantiles(spark, data_dir):
    deviations = defaultdict(list)
    for row in run_sql("signals", data_dir).to_pylist():
        if row["deviation_pct"] is not None:
            key = row["commodity_category"] or "unknown", row["date_id"].year
            deviations[key].append(row["deviation_pct"])
    estimates = reports.approx_deviation_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(deviations)
    for category, year, count, *quantiles in estimates:
        sorted_values = sorted(deviations[category, year])
        assert count == len(sorted_values)
        for probability, estimate in zip([0.05, 0.5, 0.95], quantiles, strict=True):
            lower_bound = sorted_values[
                max(math.floor((probability - 0.005) * count), 1) - 1
            ]
            upper_bound = sorted_values[
                min(math.ceil((probability + 0.005) * count), count - 1)
            ]
            assert lower_bound - 1e-9 <= estimate <= upper_bound + 1e-9


def test_heavy_hitters(spark, data_dir):
    exact_counts = Counter(run_sql("staged", data_dir)["series_id"].to_pylist())
    total = exact_counts.total()
    heavy_hitters = {
        row.series_id: row
        for row in audits.approx_heavy_series(spark, data_dir).collect()
    }
    assert heavy_hitters.keys() >= {
        name for name, count in exact_counts.items() if count >= 0.01 * total
    }
    for name, row in heavy_hitters.items():
        assert row.total_rows == total and exact_counts[name] >= 0.005 * total
        assert abs(row.rows_estimate - exact_counts[name]) <= 0.002 * total


def test_heavy_hitters_when_cardinality_exceeds_sketch_size(crowd):
    [(name, estimate, total)] = estimate_heavy_series(crowd).collect()
    assert (name, total) == ("heavy", 300_000) and abs(estimate - 3000) <= 0.002 * total
