"""Tests for per-series model fits against naive reference implementations."""

import itertools

import numpy as np
import pytest

from seriesmart.models.breaks import segment_series
from seriesmart.models.event_effects import fit_event_shocks
from seriesmart.models.trend import calibrate, fit_robust_trend
from seriesmart.plans import scenarios
from seriesmart.schemas import INPUT_SCHEMAS
from tests.support import (
    make_input_df,
    month,
    make_panel,
    collect_rows,
    query_series_histories,
)

STEPS = np.arange(72)
SEASONAL_WAVE = -np.cos(2 * np.pi * STEPS / 12)


@pytest.fixture(params=["small", "awkward"])
def data_dir(request, data_dirs):
    return data_dirs[request.param]


def assert_rows_close(result, num_key_columns: int, expected: dict, **tolerance):
    rows = collect_rows(result)
    assert [row[:num_key_columns] for row in rows] == sorted(expected)
    for row in rows:
        assert row[num_key_columns:] == pytest.approx(
            expected[row[:num_key_columns]], **tolerance
        )


def shock_curve(start, magnitude, decay):
    return np.where(STEPS >= start, magnitude * np.exp(-decay * (STEPS - start)), 0)


def test_segmentation_selects_earliest_breakpoint_on_tie(spark):
    segments = segment_series(
        make_panel(spark, {"ramp": [0.1] * 6 + [0.2] + [0.3] * 6})
    )
    assert collect_rows(segments, "start_month", "month_count") == [
        (month(0), 6),
        (month(6), 7),
    ]


def test_robust_trend_is_unaffected_by_outliers(spark):
    values = 50 + 0.25 * STEPS
    values[[3, 70]] *= [1000, -1]
    fit = fit_robust_trend(make_panel(spark, {"a": values})).first()
    assert (fit.base, fit.trend) == pytest.approx((50, 0.25))


def test_calibration_matches_least_squares_and_writes_params(spark, data_dir, tmp_path):
    expected = {}
    for name, (steps, values) in query_series_histories(data_dir).items():
        in_range = (steps >= 0) & (steps < 72)
        t, values = steps[in_range], values[in_range]
        if len(t) >= 24:
            coefficients, [rss], *_ = np.linalg.lstsq(
                np.column_stack([t**0, t, SEASONAL_WAVE[t]]), values
            )
            expected[name,] = len(t), *coefficients, np.sqrt(rss / (len(t) - 3))
    fitted = scenarios.scenario_calibration(spark, data_dir, tmp_path)
    assert_rows_close(fitted, 1, expected, abs=1e-7)
    stored = spark.read.parquet(f"{tmp_path}/tables/scenario_params.parquet")
    assert ", ".join(map(" ".join, stored.dtypes)) == INPUT_SCHEMAS["scenario_params"]
    assert collect_rows(stored) == collect_rows(fitted.drop("month_count"))


def test_calibration_estimates_zero_noise_for_large_noise_free_values(spark):
    fit = calibrate(
        make_panel(spark, {"a": 1e7 + 1e4 * STEPS - 1e5 * SEASONAL_WAVE})
    ).first()
    assert fit[2:] == pytest.approx((1e7, 1e4, -1e5, 0), abs=1e-6)


def test_noise_free_event_shock_is_recovered_exactly(spark):
    panel = make_panel(spark, {"a": 1e5 + shock_curve(20, -3e4, 0.12345)})
    events = make_input_df(
        spark, "disruption_events", [("E", "", "2020-09-17", "junk", "")]
    )
    assert fit_event_shocks(panel, events).first()[2:] == pytest.approx(
        (1e5, -3e4, 0.12345, 0), abs=1e-6
    )
