"""The date, series and event dimensions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesmart.defaults import UNKNOWN
from seriesmart.functions.dates import (
    calendar_parts,
    classify_period,
    month_name,
    quarter_label,
)
from seriesmart.functions.text import parse_date, trade_direction
from seriesmart.operators.quality import find_key_violations

_EVENT_DATE_COLUMNS = ("start_date", "end_date")


class ConstraintViolationError(ValueError):
    """Raised when a table violates its constraints. No rows are loaded."""


def build_dim_date(staged: DataFrame) -> DataFrame:
    """Build one row per observed date, with its calendar attributes and economic regime."""
    day = F.col("date_id")
    dates = staged.select(F.col("trade_date").alias("date_id")).distinct()
    return dates.withColumns(calendar_parts(day)).select(
        "date_id",
        "year",
        "month_num",
        month_name(day).alias("month_name"),
        "quarter",
        quarter_label(day).alias("quarter_label"),
        classify_period(day).alias("period_label"),
    )


def build_dim_series(staged: DataFrame, attributes: DataFrame) -> DataFrame:
    """Build one row per observed series.

    A series with no matching attributes gets a null label and category, and a weight of 0.
    """
    series = staged.select(F.col("series_name").alias("series_id")).distinct()
    return with_series_attributes(series, attributes).select(
        "series_id",
        "series_label",
        "trade_direction",
        "commodity_category",
        "disruption_risk_weight",
    )


def with_series_attributes(rows: DataFrame, attributes: DataFrame) -> DataFrame:
    """Join series attributes on ``series_id``. Assumes a bounded number of rows per series.

    The attributes table grows with the data, so Spark picks the join strategy based on its size.
    """
    weight = F.coalesce("disruption_risk_weight", F.lit(0)).cast("decimal(3,2)")
    enriched = rows.join(
        attributes.withColumnRenamed("series", "series_id"), "series_id", "left"
    )
    return enriched.withColumns(
        {
            "trade_direction": trade_direction(F.col("series_id")),
            "disruption_risk_weight": weight,
        }
    )


def coalesce_unknown(name: str) -> Column:
    """Replace nulls with the ``UNKNOWN`` report label, keeping the column name."""
    return F.coalesce(name, F.lit(UNKNOWN)).alias(name)


def build_dim_event(events: DataFrame) -> DataFrame:
    """Build the event dimension; unparseable dates become null. See :func:`validate_events`."""
    dates = [
        parse_date(F.col(name).cast("string")).alias(name)
        for name in _EVENT_DATE_COLUMNS
    ]
    return events.select("event_id", "event_name", *dates, "description")


def validate_events(events: DataFrame) -> None:
    """Raise :class:`ConstraintViolationError` for a null or duplicate ID, or an invalid date."""
    bad_keys = find_key_violations(events, ["event_id"]).select("violation", "event_id")
    dates = events.select(
        "event_id", F.explode(F.array(*_EVENT_DATE_COLUMNS)).alias("day")
    )
    is_unparseable = (
        F.col("day").isNotNull() & parse_date(F.col("day").cast("string")).isNull()
    )
    bad_dates = dates.filter(is_unparseable).select(
        F.lit("bad_date").alias("violation"), "event_id"
    )
    by_kind = bad_keys.unionByName(bad_dates).groupBy("violation")
    violations = sorted(
        by_kind.agg(F.count("*"), F.min("event_id")).collect()
    )  # At most 3 rows
    if violations:
        raise ConstraintViolationError(
            "; ".join(
                f"{kind}: {count}, first at {event_id}"
                for kind, count, event_id in violations
            )
        )
