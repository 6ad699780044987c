"""Data profiling for tables before they are modelled."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesmart.functions.numeric import is_finite, nan_to_null, round_half_even
from seriesmart.operators.raw import union_all


def _shape_aggregates(df: DataFrame) -> list[Column]:
    return [
        F.count("*").alias("row_count"),
        F.lit(len(df.columns)).alias("column_count"),
        F.lit(",".join(df.columns)).alias("column_names"),
    ]


def _missing_counts(df: DataFrame, prefix: str = "") -> list[Column]:
    def is_missing(name: str, dtype: str) -> Column:
        return (
            nan_to_null(F.col(name)) if dtype in ("float", "double") else F.col(name)
        ).isNull()

    return [
        F.count_if(is_missing(name, dtype)).alias(prefix + name)
        for name, dtype in df.dtypes
    ]


def _period_range() -> list[Column]:
    return [F.min("period").alias("first_period"), F.max("period").alias("last_period")]


def _series_count() -> Column:
    return F.count_distinct("series").alias("series_count")


def table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, column count and column names of each table."""
    return union_all(
        df.agg(F.lit(name).alias("table_name"), *_shape_aggregates(df))
        for name, df in tables.items()
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Count missing values per column. NaN counts as missing; empty strings do not."""
    counts = df.agg(*_missing_counts(df))
    return counts.unpivot([], df.columns, "column_name", "missing_count")


def period_range(raw: DataFrame) -> DataFrame:
    """Return the earliest and latest periods."""
    return raw.agg(*_period_range())


def series_count(raw: DataFrame) -> DataFrame:
    """Return the exact count of distinct, untrimmed series names."""
    return raw.agg(_series_count())


def profile_raw(raw: DataFrame) -> DataFrame:
    """Compute shape, missing counts, period range and series count as one row in a single scan."""
    missing_counts = _missing_counts(raw, prefix="missing_")
    return raw.agg(
        *_shape_aggregates(raw), *missing_counts, *_period_range(), _series_count()
    )


def series_summary(raw: DataFrame) -> DataFrame:
    """Summarise finite values per series: count, plus mean, min and max in whole millions."""
    finite_value = F.when(is_finite(F.col("value")), F.col("value"))
    return (
        raw.filter(F.col("series").isNotNull())
        .groupBy("series")
        .agg(
            F.count(finite_value).alias("value_count"),
            round_half_even(F.avg(finite_value)).alias("mean_value"),
            round_half_even(F.min(finite_value)).alias("min_value"),
            round_half_even(F.max(finite_value)).alias("max_value"),
        )
    )


def profile_series_spellings(raw: DataFrame) -> DataFrame:
    """List each raw series name with the number of variants that trim to the same ``series_id``."""
    name_counts = raw.groupBy("series").agg(F.count("*").alias("row_count"))
    spelling_count = F.count("*").over(Window.partitionBy("series_id"))
    return name_counts.withColumn("series_id", F.trim("series")).withColumn(
        "spelling_count", spelling_count
    )


def head_sample(df: DataFrame, order_by: Sequence[str], size: int = 10) -> DataFrame:
    """Return the first ``size`` rows in ascending order with nulls last, numbered in ``row_no``."""
    sort_columns = [F.asc_nulls_last(name) for name in order_by]
    row_no = F.row_number().over(Window.orderBy(*sort_columns))
    return df.orderBy(*sort_columns).limit(size).select(row_no.alias("row_no"), "*")
