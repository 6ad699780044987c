"""One-year forecasts for every series, with a rolling baseline as the benchmark."""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmart.defaults import BASELINE_ROWS
from seriesmart.functions.dates import step_date, step_range
from seriesmart.models.histories import fit_each_series
from seriesmart.models.shocks import fit_shock_model, without_slips


def forecast_year(
    panel: DataFrame,
    year: int,
    actuals_panel: DataFrame | None = None,
    min_months: int = 24,
) -> DataFrame:
    """Forecast ``year`` using only earlier months, and join ``actual`` values where available.

    The forecast averages two seasonal models whose errors partly cancel: one extrapolates the
    trend while past shocks decay, and the other carries forward the last year's median level.
    Passing a separate ``actuals_panel`` lets each of the two scans prune the months it doesn't use.
    """
    year_start = date(year, 1, 1)
    horizon = np.array(step_range(year_start, date(year, 12, 1)))

    def fit(steps: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, ...]:
        future_steps = np.tile(horizon, (len(values), 1))
        cleaned = without_slips(values)
        model = fit_shock_model(steps, cleaned)
        recent_levels = (cleaned - model.season(steps))[:, -BASELINE_ROWS:]
        level_forecast = np.median(recent_levels, axis=1, keepdims=True) + model.season(
            future_steps
        )
        baseline = values[:, -BASELINE_ROWS:].mean(axis=1)
        series_idx = np.arange(len(values)).repeat(len(horizon))
        return (
            series_idx,
            future_steps,
            (model.predict(future_steps) + level_forecast) / 2,
            baseline[series_idx],
        )

    columns = {"t": "int", "forecast": "double", "baseline": "double"}
    history = panel.filter(F.col("date_id") < F.lit(year_start))
    forecasts = fit_each_series(history, fit, columns, min_months).select(
        "series_id", step_date("t").alias("date_id"), "forecast", "baseline"
    )
    actuals = (
        (panel if actuals_panel is None else actuals_panel)
        .filter(F.year("date_id") == year)
        .select("series_id", "date_id", F.col("value").alias("actual"))
    )
    return forecasts.join(actuals, ["series_id", "date_id"], "left")
