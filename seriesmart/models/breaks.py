"""Change point detection for persistent level shifts, using binary segmentation."""

import numpy as np
from pyspark.sql import DataFrame

from seriesmart.functions.dates import step_date
from seriesmart.models.histories import fit_each_series

# Gains within this relative tolerance differ only by floating-point error and count as ties.
_TIE_TOLERANCE = 1e-12


def segment_series(
    panel: DataFrame, min_months: int = 6, min_gain: float = 0.1
) -> DataFrame:
    """Split each series into segments of constant mean, returning one row per segment.

    A segment's cost is its sum of squared deviations from its mean. It is split at the point that
    reduces the cost most (the earliest on ties), provided both sides have at least ``min_months``
    rows and the reduction exceeds ``min_gain`` times the cost of the whole series.
    """

    def fit(steps: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, ...]:
        series_idx, start, end = _run_binary_segmentation(
            values, min_months, min_gain
        ).T
        positions = np.arange(values.shape[1])
        in_segment = (positions >= start[:, None]) & (positions < end[:, None])
        means = values[series_idx].mean(axis=1, where=in_segment)
        return (
            series_idx,
            steps[series_idx, start],
            steps[series_idx, end - 1],
            end - start,
            means,
        )

    columns = {
        "first": "int",
        "last": "int",
        "month_count": "int",
        "mean_value": "double",
    }
    return fit_each_series(panel, fit, columns).select(
        "series_id",
        step_date("first").alias("start_month"),
        step_date("last").alias("end_month"),
        "month_count",
        "mean_value",
    )


def _run_binary_segmentation(
    values: np.ndarray, min_months: int, min_gain: float
) -> np.ndarray:
    """Return (series, start, end) rows. Each pass is vectorised over all active segments."""
    series_count, length = values.shape
    centred = values - values.mean(axis=1, keepdims=True)
    prefix_sums = np.pad(centred.cumsum(axis=1), ((0, 0), (1, 0)))
    gain_threshold = np.where(
        np.ptp(values, axis=1) > 0, min_gain * (centred**2).sum(axis=1), np.inf
    )
    split_points = np.arange(length + 1)

    segments = np.column_stack(
        [
            np.arange(series_count),
            np.zeros(series_count, int),
            np.full(series_count, length),
        ]
    )
    final_segments = []
    while len(segments):
        series_idx, start, end = segments.T
        left_count = split_points - start[:, None]
        right_count = end[:, None] - split_points
        left_sum = prefix_sums[series_idx] - prefix_sums[series_idx, start][:, None]
        right_sum = prefix_sums[series_idx, end][:, None] - prefix_sums[series_idx]
        gains = np.divide(
            (left_sum * right_count - right_sum * left_count) ** 2,
            left_count * right_count * (left_count + right_count),
            out=np.zeros_like(left_sum),
            where=np.minimum(left_count, right_count) >= min_months,
        )
        best_gain = gains.max(axis=1)
        best_split = (gains >= best_gain[:, None] * (1 - _TIE_TOLERANCE)).argmax(axis=1)
        should_split = best_gain > gain_threshold[series_idx] * (1 + _TIE_TOLERANCE)
        final_segments.append(segments[~should_split])
        children = np.column_stack([series_idx, start, best_split]), np.column_stack(
            [series_idx, best_split, end]
        )
        segments = np.concatenate([child[should_split] for child in children])
    return np.concatenate(final_segments)
