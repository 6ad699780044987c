"""Global row numbering without shuffling the table into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesmart.functions.numeric import integer_array
from seriesmart.sizing import get_partition_count
from seriesmart.sources.files import SORTED_PARQUET_OPTIONS, checkpointed

SortOrder = Sequence[Column | str]

# monotonically_increasing_id() stores the row index in these low bits and the partition ID above.
_INDEX_BITS = 33


def range_sort(
    rows: DataFrame, order_by: SortOrder, size: int | None = None
) -> DataFrame:
    """Sort into balanced range partitions. Pass an estimated row count as ``size`` to skip a count.

    The input partition ID is the last range key, so even duplicate rows spread across partitions.
    """
    num_partitions = get_partition_count(
        rows.sparkSession, rows.count() if size is None else size
    )
    return (
        rows.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(num_partitions, *order_by, "_origin")
        .sortWithinPartitions(*order_by)
        .drop("_origin")
    )


def with_global_row_number(
    rows: DataFrame, order_by: SortOrder, output_column: str, size: int | None = None
) -> DataFrame:
    """Add consecutive row numbers 1..N sorted by ``order_by``, breaking ties arbitrarily.

    Rows are range-partitioned, numbered within each partition, then offset by the row count of the
    preceding partitions. The checkpoint keeps the sampled range bounds stable between these steps.
    """
    row_id = F.monotonically_increasing_id()
    sorted_rows = checkpointed(
        range_sort(rows, order_by, size).withColumn("_slot", row_id),
        **SORTED_PARQUET_OPTIONS
    )
    partition_id_col = F.shiftright("_slot", _INDEX_BITS).cast("int")
    partition_sizes = dict(
        sorted_rows.groupBy(partition_id_col).count().collect()
    )  # one row per shuffle partition

    offsets, first_row_number = [], 1
    for partition_id in range(max(partition_sizes, default=0) + 1):
        offsets.append(first_row_number - (partition_id << _INDEX_BITS))
        first_row_number += partition_sizes.get(partition_id, 0)
    row_number = F.col("_slot") + F.get(integer_array(offsets), partition_id_col)
    return sorted_rows.select(*rows.columns, row_number.alias(output_column))
