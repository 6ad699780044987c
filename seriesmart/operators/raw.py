"""The raw layer: observations as delivered, with lineage columns."""

from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmart.defaults import UNIT
from seriesmart.functions.numeric import nan_to_null
from seriesmart.functions.text import empty_to_null


def current_ingestion_time() -> str:
    """Return the current UTC time in the ``ingested_at`` format: ISO 8601 without an offset."""
    return datetime.now(UTC).replace(tzinfo=None).isoformat(timespec="microseconds")


def stamp_lineage(
    df: DataFrame, source: str, ingested_at: str | None = None, unit: str = UNIT
) -> DataFrame:
    """Add unit, source and ingestion time. The time is a literal, so it is stable on task retries."""
    lineage = {
        "unit": unit,
        "source": source,
        "ingested_at": ingested_at or current_ingestion_time(),
    }
    return df.withColumns({name: F.lit(value) for name, value in lineage.items()})


def normalise_nulls(df: DataFrame) -> DataFrame:
    """Convert NaN and empty strings to null so missing values have one representation in CSV."""
    normalisers = {"double": nan_to_null, "string": empty_to_null}
    return df.withColumns(
        {
            name: normalisers[dtype](F.col(name))
            for name, dtype in df.dtypes
            if dtype in normalisers
        }
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union feeds by column name, recording each row's feed name in ``feed``."""
    return union_all(
        df.select(F.lit(name).alias("feed"), "*") for name, df in feeds.items()
    )
