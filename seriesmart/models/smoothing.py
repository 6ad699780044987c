"""One-step-ahead monthly forecasts by exponential smoothing of level, trend and seasonality."""

import numpy as np
from pyspark.sql import DataFrame

from seriesmart.functions.dates import step_date
from seriesmart.models.histories import fit_each_series


def smooth(
    panel: DataFrame,
    level_rate: float = 0.3,
    trend_rate: float = 0.03,
    season_rate: float = 0.2,
) -> DataFrame:
    """Apply additive Holt-Winters smoothing; each rate scales the error added to its component.

    ``expected`` is computed before observing the month's value, ``level`` and ``trend`` after.
    Each series is initialised at its first value with zero trend and seasonality. Missing months
    do not advance the state.
    """

    def fit(steps: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, ...]:
        series_idx = np.arange(len(values))
        expected = np.full_like(values, np.nan)
        level = values.copy()
        trend = np.zeros_like(values)
        season = np.zeros((len(values), 12))
        for i in range(1, values.shape[1]):
            month = steps[:, i] % 12
            projected_level = level[:, i - 1] + trend[:, i - 1]
            expected[:, i] = projected_level + season[series_idx, month]
            error = values[:, i] - expected[:, i]
            level[:, i] = projected_level + level_rate * error
            trend[:, i] = trend[:, i - 1] + trend_rate * error
            season[series_idx, month] += season_rate * error
        return series_idx.repeat(values.shape[1]), steps, values, expected, level, trend

    measures = dict.fromkeys(["value", "expected", "level", "trend"], "double")
    smoothed = fit_each_series(panel, fit, {"t": "int", **measures})
    return smoothed.select("series_id", step_date("t").alias("date_id"), *measures)
