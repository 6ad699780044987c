"""Logistic regression for the probability that a series is disrupted in the next month."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesmart.defaults import BASELINE_ROWS, DISRUPTION_PCT
from seriesmart.functions.numeric import relative_gap
from seriesmart.operators.panel import ordered_series_window, with_baseline
from seriesmart.sources.files import checkpointed


def build_warning_features(
    panel: DataFrame, threshold: float = DISRUPTION_PCT
) -> DataFrame:
    """Build the ``disrupted`` label and lagged ``features`` for rows whose previous month exists.

    Most features measure the distance between a naive forecast and the threshold, normalised by
    the series' monthly volatility. This lets one model handle series of any scale.
    """
    window = ordered_series_window()
    value = F.col("value")

    def lag(column: Column | str, offset: int = 1) -> Column:
        return F.lag(column, offset).over(window)

    def trailing_mean(column: Column | str, window_size: int) -> Column:
        return F.avg(column).over(window.rowsBetween(-window_size, -1))

    labelled = with_baseline(panel).withColumns(
        {
            "disrupted": F.coalesce(F.abs("deviation_pct") > threshold, F.lit(False)),
            "previous": lag(value),
        }
    )
    lagged = labelled.select(
        "series_id",
        "date_id",
        "disrupted",
        "previous",
        (lag("date_id") == F.add_months("date_id", -1)).alias("follows"),
        trailing_mean(value, 3).alias("quarter"),
        trailing_mean(value, BASELINE_ROWS - 1).alias("norm"),
        trailing_mean(F.abs(relative_gap(value, F.col("previous"))), 24).alias(
            "movement"
        ),
        trailing_mean(F.col("disrupted").cast("double"), 24).alias("disrupted_share"),
        lag("disrupted").cast("double").alias("just_disrupted"),
        lag(relative_gap(value, F.col("baseline")), 12).alias("gap_last_year"),
        lag(relative_gap(value, F.col("baseline")), 24).alias("gap_year_before"),
    ).fillna(
        {"movement": threshold / 200, "gap_last_year": 0.0, "gap_year_before": 0.0}
    )

    volatility = F.col("movement") + 0.005
    last_gap = relative_gap(F.col("previous"), F.col("norm"))
    seasonal_gap = (F.col("gap_last_year") + F.col("gap_year_before")) / 2
    naive_forecasts = [
        last_gap,
        relative_gap(F.col("quarter"), F.col("norm")),
        seasonal_gap,
        (last_gap + seasonal_gap) / 2,
    ]
    features = [
        *[
            F.asinh((F.abs(gap) - threshold / 100) / volatility)
            for gap in naive_forecasts
        ],
        F.log(F.abs(last_gap) + 0.05),
        F.log(volatility),
        F.sqrt("disrupted_share"),
        F.col("just_disrupted"),
    ]
    # Replace NaN with 0 so that overflow in one series does not fail the whole training run.
    feature_array = F.array(
        *[F.nanvl(feature, F.lit(0.0)) for feature in features]
    ).alias("features")
    return lagged.filter("follows").select(
        "series_id", "date_id", "disrupted", feature_array
    )


def predict_disruptions(panel: DataFrame, cutoff: date) -> DataFrame:
    """Train on months before ``cutoff`` and predict a ``probability`` for the remaining months."""
    examples = checkpointed(build_warning_features(panel)).withColumns(
        {
            "label": F.col("disrupted").cast("double"),
            "features": array_to_vector(F.col("features")),
        }
    )
    is_train = F.col("date_id") < F.lit(cutoff)
    train = examples.filter(is_train)
    holdout = examples.filter(~is_train)
    train_count, disrupted_count = train.agg(
        F.count("*"), F.count_if("disrupted")
    ).first()
    if 0 < disrupted_count < train_count:
        # Newton's method (IRLS) converges in a few passes, whereas gradient methods need dozens.
        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=1e-4, tol=1e-2, predictionCol="probability"
        )
        scored = estimator.fit(train).transform(holdout)
    else:
        scored = holdout.withColumn(
            "probability", F.lit((disrupted_count + 1) / (train_count + 2))
        )
    return scored.select("series_id", "date_id", "disrupted", "probability")
