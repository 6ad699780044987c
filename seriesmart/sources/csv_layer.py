"""Portable CSV I/O: a header per file, doubled quotes, nulls as empty fields and no trimming."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesmart.functions.text import strict_date, strict_number
from seriesmart.schemas import RAW_COLUMNS
from seriesmart.sizing import get_partition_count
from seriesmart.sources.files import SORTED_PARQUET_OPTIONS, checkpointed

# Cap the file size: multiline CSV isn't splittable, so each file is read by a single task.
RECORDS_PER_FILE = 2_000_000

# Output above this row count, roughly a spreadsheet's row limit, is compressed with gzip.
MAX_PLAIN_ROWS_SETTING = "spark.seriesmart.maxPlainCsvRows"
DEFAULT_MAX_PLAIN_ROWS = 1_000_000
_GZIP = {"compression": "gzip", "zlib.compress.level": "FOUR"}

# Part numbers have five digits; with more parts, file name order would no longer match row order.
MAX_ORDERED_PARTS = 100_000

# Spark reads a quoted empty field as null unless nullValue is set to something else. A random
# sentinel avoids collisions with real values. Unquoted empty fields are still read as null.
_NULL_SENTINEL = uuid.uuid4().hex


def write_csv(rows: DataFrame, path: str, size: int = 0) -> None:
    """Write the rows as CSV to a new directory. File name order preserves any sort order.

    Files are written as ``.csv.gz`` if ``size``, the row count, exceeds the plain-text limit.
    """
    limit = int(
        rows.sparkSession.conf.get(MAX_PLAIN_ROWS_SETTING, str(DEFAULT_MAX_PLAIN_ROWS))
    )
    rows.write.options(
        maxRecordsPerFile=RECORDS_PER_FILE, **(_GZIP if size > limit else {})
    ).csv(
        path,
        header=True,
        escape='"',
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def repartition_for_export(
    rows: DataFrame, sort_keys: Sequence[str], size: int
) -> DataFrame:
    """Range-partition ``size`` rows, capping the partition count so file names sort correctly."""
    num_partitions = min(
        get_partition_count(rows.sparkSession, size), MAX_ORDERED_PARTS
    )
    return rows.repartitionByRange(num_partitions, *sort_keys)


def sort_for_export(rows: DataFrame, sort_keys: Sequence[str], size: int) -> DataFrame:
    """Sort ``size`` rows by a unique key so that file name order matches row order."""
    return repartition_for_export(rows, sort_keys, size).sortWithinPartitions(
        *sort_keys
    )


def read_csv(
    spark: SparkSession, path: str, infer_types: bool = False, delimiter: str = ","
) -> DataFrame:
    """Read CSV files with identical headers, as strings unless ``infer_types`` is set.

    A mismatched header fails the job rather than misaligning columns. Use
    :mod:`seriesmart.sources.deliveries` for directories with mixed column layouts.
    """
    return spark.read.csv(
        path,
        sep=delimiter,
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
        inferSchema=infer_types,
        multiLine=True,
        escape='"',
        # Without this option, the parser drops NUL characters inside quotes.
        charToEscapeQuoteEscaping='"',
        nullValue=_NULL_SENTINEL,
    )


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read raw-layer CSV in either column order. A malformed record fails the job."""
    casts = {
        "period": strict_date(F.col("period")),
        "value": strict_number(F.col("value")),
    }
    return read_csv(spark, path).select(*RAW_COLUMNS).withColumns(casts)


def with_file_position(
    scan: DataFrame, output_col: str, per_file: bool = False
) -> DataFrame:
    """Add ``file_path`` and a 1-based row number in on-disk order to a file scan.

    Numbering continues across files in name order, or restarts for each file with ``per_file``.
    Only one summary row per file split is sorted, to compute that split's starting offset.
    """
    split_keys = ["file_path", "_split_start"]
    indexed = checkpointed(
        scan.select(
            "*",
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_block_start").alias("_split_start"),
            F.monotonically_increasing_id().alias("_slot"),
        ),
        **SORTED_PARQUET_OPTIONS,
    )
    splits = indexed.groupBy(*split_keys).agg(
        F.min("_slot").alias("first"), F.count("*").alias("size")
    )
    window = Window.partitionBy(*(["file_path"] if per_file else [])).orderBy(
        *split_keys
    )
    preceding_rows = F.sum("size").over(window) - F.col("size")
    offsets = checkpointed(
        splits.select(
            *split_keys, (preceding_rows + 1 - F.col("first")).alias("_shift")
        )
    )
    position = F.col("_slot") + F.col("_shift")
    joined = indexed.join(F.broadcast(offsets), split_keys)
    return joined.select(*scan.columns, "file_path", position.alias(output_col))
