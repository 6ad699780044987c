"""Row-based partition sizing for cases where Spark's byte-based sizing isn't enough."""

import math

from pyspark.sql import SparkSession

# Groups above this row count are split. For smaller groups, the overhead outweighs the benefit.
MAX_GROUP_ROWS_SETTING = "spark.seriesmart.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 100_000

# A task can sort this many rows in memory, even if it runs several sorts.
MAX_TASK_ROWS = 500_000


def max_group_rows(spark: SparkSession) -> int:
    """Return the row count above which a group is split across tasks."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


def min_block_rows(spark: SparkSession) -> int:
    """Return the minimum number of rows per block when splitting data."""
    return max(max_group_rows(spark) // 4, 1)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_partition_count(spark: SparkSession, rows: int) -> int:
    """Return an explicit partition count for the given row count.

    Adaptive query execution coalesces partitions by compressed size. That can overload a task
    with rows for a hot key, which compress very well, or with rows that are about to expand.
    The result exceeds the session's shuffle partition count only to stay within ``MAX_TASK_ROWS``.
    """
    base_count = min(rows // min_block_rows(spark), shuffle_partitions(spark))
    return max(base_count, math.ceil(rows / MAX_TASK_ROWS), 1)


def small_task_settings(spark: SparkSession, rows: int) -> dict[str, str]:
    """Return settings that keep tasks small when shuffling an unknown fraction of ``rows``."""
    partitions = max(get_partition_count(spark, rows), shuffle_partitions(spark))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    }
