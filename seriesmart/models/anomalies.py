"""Unsupervised anomaly detection on monthly change, baseline deviation and seasonal residual."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesmart.defaults import BASELINE_ROWS
from seriesmart.operators.dimensions import coalesce_unknown, with_series_attributes
from seriesmart.operators.panel import ordered_series_window, series_window
from seriesmart.sources.files import checkpointed

SIGNALS = ("change_z", "deviation_z", "season_z")

# The 99.9th percentile of the score if the three signals are jointly Gaussian.
ANOMALY_SCORE = 4.03

# Signals are clipped to this many standard deviations when estimating means and covariances.
_CLIP = 4.0
# Converts a median absolute deviation (MAD) to a Gaussian standard deviation.
_MAD_TO_SIGMA = 1.4826
# Lower bounds that prevent division by zero for constant series and zero-variance categories.
_MIN_SCALE = 1e-3
_MIN_VARIANCE = 0.01
# The asinh transform is roughly linear below this fraction of a series' median magnitude.
_LINEAR_SHARE = 0.25
# A change is a reversion if it cancels the previous change to within this fraction.
_RETURN_SHARE = 0.2


def anomaly_signals(panel: DataFrame) -> DataFrame:
    """Compute three signals per panel row, each as a robust z-score within its series.

    The signals are the change from the previous row, the deviation from the trailing median, and
    that deviation minus its median for the same calendar month in other years. Medians keep a
    single outlier from affecting other months, and reverting from it does not count as a change.
    Values are asinh-transformed, giving a log-like scale that handles zero and does not saturate.
    """
    window = ordered_series_window()
    level = F.col("level")
    deviation = F.col("deviation_z")
    magnitude = F.median(F.nullifzero(F.abs("value"))).over(series_window())
    levels = panel.withColumn(
        "level", F.zeroifnull(F.asinh(F.col("value") / magnitude / _LINEAR_SHARE))
    )

    # The first rows of a series lack enough history, so fill their window with following rows.
    window_levels = F.collect_list(level).over(
        window.rowsBetween(1 - BASELINE_ROWS, BASELINE_ROWS - 1)
    )
    lag_columns = {
        f"back_{offset}": F.coalesce(
            *(shift(level, offset).over(window) for shift in (F.lag, F.lead))
        )
        for offset in (1, 2)
    }
    sorted_levels = F.sort_array(F.slice(window_levels, 1, BASELINE_ROWS))
    windowed = levels.withColumns({"frame": sorted_levels, **lag_columns})

    baseline = _sorted_median(F.col("frame"))
    lag1_diff, lag2_diff = (level - F.coalesce(name, baseline) for name in lag_columns)
    is_reversion = F.abs(lag2_diff) < _RETURN_SHARE * F.abs(lag1_diff)
    deviations = windowed.withColumns(
        {
            "change_z": F.when(is_reversion, lag2_diff).otherwise(lag1_diff),
            "deviation_z": level - baseline,
        }
    )
    month_window = Window.partitionBy("series_id", F.month("date_id"))
    all_years = F.collect_list(F.struct(deviation, "date_id")).over(month_window)
    other_years = F.array_remove(
        F.sort_array(all_years), F.struct(deviation, "date_id")
    )["deviation_z"]
    seasonal_median = F.when(
        F.array_size("others") > 2, _sorted_median(F.col("others"))
    ).otherwise(0.0)
    signals = deviations.withColumn("others", other_years).withColumn(
        "season_z", deviation - seasonal_median
    )

    def robust_z_score(name: str) -> Column:
        scale = _MAD_TO_SIGMA * F.median(F.abs(name)).over(series_window())
        return (F.col(name) / F.greatest(scale, F.lit(_MIN_SCALE))).alias(name)

    return signals.select(
        "series_id", "date_id", "value", *map(robust_z_score, SIGNALS)
    )


def score_anomalies(panel: DataFrame, attributes: DataFrame) -> DataFrame:
    """Score every panel row by the Mahalanobis distance of its signals within its category.

    The covariance matrix is estimated per category, so an unusual combination of signals can flag
    a month even when no single signal is extreme.
    """
    signals = anomaly_signals(panel)
    categorised = checkpointed(
        with_series_attributes(signals, attributes).select(
            *signals.columns, coalesce_unknown("commodity_category")
        )
    )
    clipped = {name: _clip(F.col(name), _CLIP) for name in SIGNALS}
    moments = categorised.groupBy("commodity_category").agg(
        *[F.avg(clipped[name]).alias(f"mean_{name}") for name in SIGNALS],
        *[
            F.covar_pop(clipped[first], clipped[second]).alias(f"{first}_{second}")
            for first in SIGNALS
            for second in SIGNALS
            if first <= second
        ],
    )
    category_stats = moments.select(
        "commodity_category",
        *[f"mean_{name}" for name in SIGNALS],
        _precision_matrix().alias("precision"),
    )
    centred = [F.col(name) - F.col(f"mean_{name}") for name in SIGNALS]
    products = [left * right for left in centred for right in centred]
    squared_distance = sum(
        F.get("precision", index) * product for index, product in enumerate(products)
    )
    return (
        categorised.join(checkpointed(category_stats), "commodity_category")
        .select(
            *categorised.columns, F.sqrt(F.abs(squared_distance)).alias("anomaly_score")
        )
        .withColumn("is_anomaly", F.col("anomaly_score") > ANOMALY_SCORE)
    )


def _sorted_median(sorted_values: Column) -> Column:
    """Return the median of a sorted array."""
    count = F.array_size(sorted_values)
    return (
        F.get(sorted_values, F.shiftright(count - 1, 1))
        + F.get(sorted_values, F.shiftright(count, 1))
    ) / 2


def _clip(value: Column, limit: float) -> Column:
    return F.greatest(F.least(value, F.lit(limit)), F.lit(-limit))


def _precision_matrix() -> Column:
    """Invert the 3 x 3 covariance matrix using cofactors and return it in row-major order."""

    def covariance(row: int, column: int) -> Column:
        first, second = sorted([SIGNALS[row % 3], SIGNALS[column % 3]])
        return F.col(f"{first}_{second}") + (_MIN_VARIANCE if first == second else 0.0)

    def cofactor(row: int, column: int) -> Column:
        diagonal = covariance(row + 1, column + 1) * covariance(row + 2, column + 2)
        anti_diagonal = covariance(row + 1, column + 2) * covariance(
            row + 2, column + 1
        )
        return diagonal - anti_diagonal

    determinant = sum(
        covariance(0, column) * cofactor(0, column) for column in range(3)
    )
    cofactors = [cofactor(row, column) for row in range(3) for column in range(3)]
    return F.array(*[entry / determinant for entry in cofactors])
