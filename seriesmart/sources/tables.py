"""Readers for input tables, stored as ``<name>.parquet`` files or folders in one data directory."""

from pyspark.sql import DataFrame, SparkSession

from seriesmart.schemas import INPUT_SCHEMAS

# Maximum micro-batch input size per cluster core.
BATCH_BYTES_PER_CORE = 256 * 2**20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, resolving columns by name."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int | None = None
) -> DataFrame:
    """Read an input table as a stream of existing and newly arriving files."""
    batch_bytes = (
        batch_bytes or BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    reader = spark.readStream.schema(INPUT_SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # A plain source path must be a directory, but a glob can also match a single file.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))
