"""The staging layer: centralises filtering, renaming and surrogate key assignment for raw rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesmart.functions.numeric import is_finite
from seriesmart.operators.ordering import with_global_row_number
from seriesmart.schemas import RAW_COLUMNS

# Surrogate keys are ordered by the raw, untrimmed values. The sort covers every column, so only
# exact duplicates tie and the result is independent of the input row order.
SURROGATE_KEY_ORDER = ("period", "series", "value", "ingested_at", "unit", "source")


def is_complete() -> Column:
    """Return whether a raw row has a period, a series and a finite value."""
    return (
        F.col("period").isNotNull()
        & F.col("series").isNotNull()
        & is_finite(F.col("value"))
    )


def drop_incomplete(raw: DataFrame) -> DataFrame:
    """Drop incomplete raw rows. Duplicates and rows with missing lineage are retained."""
    return raw.filter(is_complete())


def standardise(raw: DataFrame, *keys: str) -> DataFrame:
    """Rename and trim the available raw columns to match the staging schema, with ``keys`` first."""
    column_mapping = {
        "period": F.col("period").alias("trade_date"),
        "series": F.trim("series").alias("series_name"),
        "value": F.col("value").alias("value_gbp_m"),
        "unit": F.trim("unit").alias("unit"),
        "source": F.trim("source").alias("source"),
        "ingested_at": F.col("ingested_at"),
    }
    return raw.select(
        *keys,
        *[column for name, column in column_mapping.items() if name in raw.columns]
    )


def clean_raw(raw: DataFrame, *keys: str) -> DataFrame:
    """Return the staged rows without a surrogate key, which avoids a sort."""
    return standardise(drop_incomplete(raw), *keys)


def build_staging(raw: DataFrame) -> DataFrame:
    """Build the staging table: cleaned rows with the surrogate key ``trade_id`` numbered 1..N."""
    complete_rows = drop_incomplete(raw.select(*RAW_COLUMNS))
    # Count before filtering so that no columns need to be read.
    return standardise(
        with_global_row_number(
            complete_rows, SURROGATE_KEY_ORDER, "trade_id", raw.count()
        ),
        "trade_id",
    )


def build_keyed_values(raw: DataFrame) -> DataFrame:
    """Return ``trade_id``, ``period``, ``series`` and ``value`` for each staging row.

    Rows that differ only in lineage are identical here, so the sort can omit the lineage columns.
    """
    order_by = SURROGATE_KEY_ORDER[:3]
    keyed_rows = with_global_row_number(
        drop_incomplete(raw).select(*order_by), order_by, "trade_id", raw.count()
    )
    return keyed_rows.select("trade_id", *order_by)
