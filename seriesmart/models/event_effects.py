"""Impact of known events: decaying shocks per series and jointly estimated effects per category."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmart.analysis.events import (
    MONTHS_BEFORE,
    explode_event_months,
    group_events_by_month,
)
from seriesmart.functions.dates import month_step
from seriesmart.models.histories import as_matrix
from seriesmart.operators.dimensions import build_dim_event, with_series_attributes
from seriesmart.operators.panel import repartition_by_series, series_window

MONTHS_AFTER = 12
MAX_DECAY = 2.0

_DECAY_GRID = np.linspace(0, MAX_DECAY, 201)
_BISECTIONS = 40


def fit_event_shocks(panel: DataFrame, events: DataFrame) -> DataFrame:
    """Fit an exponentially decaying shock per event and series over twelve months from its start.

    The baseline is the mean of the twelve months before the event. All 24 months must be present.
    """
    event_starts = build_dim_event(events).select(
        "event_id", month_step("start_date").alias("first")
    )
    event_windows = event_starts.dropna(subset="first").withColumn(
        "last", F.col("first") + MONTHS_AFTER - 1
    )
    month_offset, value = F.col("age"), F.col("value")
    baseline = F.avg(F.when(month_offset < 0, value))
    excess = [
        F.max(F.when(month_offset == month, value)) - baseline
        for month in range(MONTHS_AFTER)
    ]
    responses = (
        repartition_by_series(panel)
        .join(explode_event_months(event_windows, MONTHS_BEFORE), "date_id")
        .groupBy("event_id", "series_id")
        .agg(
            F.count("*").alias("months"),
            baseline.alias("baseline"),
            F.array(*excess).alias("excess"),
        )
        .filter(F.col("months") == MONTHS_BEFORE + MONTHS_AFTER)
    )
    fit_udf = F.arrow_udf(
        _fit_decay, "magnitude double, decay double, squared_error double"
    )
    return responses.withColumn("fit", fit_udf("excess")).select(
        "event_id", "series_id", "baseline", "fit.*"
    )


def _fit_decay(responses: pa.Array) -> pa.Array:
    """Fit the decay rate by grid search, then bisection; the magnitude is solved in closed form."""
    excess = as_matrix(responses)
    month_offsets = np.arange(excess.shape[1], dtype=float)
    grid_curves = np.exp(-np.outer(month_offsets, _DECAY_GRID))
    best_idx = np.abs(
        excess @ (grid_curves / np.linalg.norm(grid_curves, axis=0))
    ).argmax(axis=1)
    low, high = (_DECAY_GRID.take(best_idx + offset, mode="clip") for offset in (-1, 1))
    for _ in range(_BISECTIONS):
        decay = (low + high) / 2
        curve = np.exp(-np.outer(decay, month_offsets))
        magnitude = np.vecdot(excess, curve) / np.vecdot(curve, curve)
        residuals = excess - magnitude[:, None] * curve
        decay_too_low = magnitude * ((residuals * curve) @ month_offsets) < 0
        low = np.where(decay_too_low, decay, low)
        high = np.where(decay_too_low, high, decay)
    results = [magnitude, decay, np.vecdot(residuals, residuals)]
    return pa.StructArray.from_arrays(results, ["magnitude", "decay", "squared_error"])


def fit_event_effects(
    panel: DataFrame, attributes: DataFrame, events: DataFrame, penalty: float = 1.0
) -> DataFrame:
    """Estimate each event's effect on log trade per category, by ridge regression over all events.

    Event indicators depend only on the month, so Spark pre-aggregates the rows to a count and sum
    per month. The design matrix therefore needs only one row per month.
    """
    log_value = F.log("value")
    targets = panel.filter(F.col("value") > 0).withColumn(
        "target", log_value - F.avg(log_value).over(series_window())
    )
    monthly_totals = (
        with_series_attributes(targets, attributes)
        .filter(F.col("commodity_category").isNotNull())
        .groupBy("commodity_category", "date_id")
        .agg(F.count("*").alias("rows"), F.sum("target").alias("total"))
        .join(group_events_by_month(events), "date_id", "left")
    )

    def fit_ridge(group: pa.Table) -> pa.Table:
        active_events = group["events"].combine_chunks()
        encoded_events = active_events.flatten().dictionary_encode()
        indicators = np.zeros((len(group), len(encoded_events.dictionary)))
        indicators[
            active_events.value_parent_indices().to_numpy(),
            encoded_events.indices.to_numpy(),
        ] = 1
        row_counts = group["rows"].to_numpy()
        totals = group["total"].to_numpy()
        # Centring eliminates the intercept, so it is not regularised.
        centred = indicators - row_counts @ indicators / row_counts.sum()
        gram = (centred.T * row_counts) @ centred + penalty * np.eye(
            indicators.shape[1]
        )
        return pa.table(
            {
                "commodity_category": pa.repeat(
                    group["commodity_category"][0], len(gram)
                ),
                "event_id": encoded_events.dictionary,
                "row_count": row_counts @ indicators.astype(np.int64),
                "effect": np.linalg.solve(gram, totals @ centred),
            }
        )

    schema = (
        "commodity_category string, event_id string, row_count bigint, effect double"
    )
    return monthly_totals.groupBy("commodity_category").applyInArrow(fit_ridge, schema)
