"""Check that row numbering, windows and connected components stay exact with skew handling."""

import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from seriesmart.operators import groups
from seriesmart.operators.components import find_component_roots
from seriesmart.operators.groups import (
    SkewedGroupOps,
    apply_by_group,
    with_group_totals,
    with_rank,
)
from seriesmart.operators.ordering import with_global_row_number
from tests.support import assert_same_table, collect_rows

pytestmark = pytest.mark.usefixtures("split_groups", "many_tasks")


@pytest.fixture
def skewed(spark):
    """Create a DataFrame with a hot key (1/2 of rows), null keys (1/6) and duplicate values."""
    row_id = F.col("id")
    key = F.when(row_id % 2 == 0, "hot").when(
        row_id % 3 != 0, (row_id % 97).cast("string")
    )
    value = (row_id * 7919 % 23).cast("double")
    return spark.range(1200, numPartitions=12).select(
        "id", key.alias("key"), value.alias("value")
    )


def max_partition_share(df) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_global_row_number_matches_unpartitioned_window(skewed):
    sort_cols = [F.col("key"), F.desc("value"), F.col("id")]
    expected = skewed.withColumn(
        "n", F.row_number().over(Window.orderBy(*sort_cols)).cast("bigint")
    )
    assert_same_table(with_global_row_number(skewed, sort_cols, "n"), expected)


def test_global_row_number_distributes_duplicates_across_partitions(spark):
    duplicates_df = spark.range(4000, numPartitions=16).select(
        (F.col("id") * 0).alias("same")
    )
    numbered_df = with_global_row_number(duplicates_df, ["same"], "n")
    assert collect_rows(numbered_df, "n") == [(n,) for n in range(1, 4001)]
    assert max_partition_share(numbered_df) <= 0.25


def test_window_frames_span_block_boundaries(skewed):
    def build_columns(window):
        return {
            "mean": F.avg("value").over(window.rowsBetween(-11, 0)),
            "next": F.lead("id", 3).over(window),
        }

    sort_cols = ["value", "id"]
    windowed_df = apply_by_group(
        skewed, ["key"], lambda df, ops: ops.frames(df, sort_cols, build_columns, 11, 3)
    )
    expected = skewed.withColumns(
        build_columns(Window.partitionBy("key").orderBy(*sort_cols))
    )
    assert_same_table(windowed_df, expected)
    assert max_partition_share(windowed_df.filter("mean >= 0")) < 0.2


def test_medians_are_exact(skewed):
    medians_df = apply_by_group(
        skewed, ["key"], lambda df, ops: ops.median(df, "id", "median")
    )
    rows = skewed.collect()
    expected = {
        key: statistics.median(row.id for row in rows if row.key == key)
        for key in {row.key for row in rows}
    }
    assert dict(collect_rows(medians_df, "key", "median")) == expected
    assert medians_df.count() == len(rows)


def test_only_largest_groups_are_split_and_totals_stay_exact(skewed, monkeypatch):
    monkeypatch.setattr(groups, "MAX_SPLIT_GROUPS", 1)

    def with_split_flag(df, ops):
        return df.withColumn("split", F.lit(isinstance(ops, SkewedGroupOps)))

    assert set(
        collect_rows(
            apply_by_group(skewed, ["key"], with_split_flag).filter("split"), "key"
        )
    ) == {("hot",)}
    expected = skewed.withColumn("total", F.sum("id").over(Window.partitionBy("key")))
    assert_same_table(with_group_totals(skewed, ["key"], total=F.sum("id")), expected)


@pytest.mark.parametrize("within", [[], ["key"]])
def test_ties_share_a_rank(skewed, within):
    rank = (
        F.rank()
        .over(Window.partitionBy(*within).orderBy(F.desc("value")))
        .cast("bigint")
    )
    assert_same_table(
        with_rank(skewed, "value", "r", within), skewed.withColumn("r", rank)
    )


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = list(range(100, 140))
    random.Random(3).shuffle(chain)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:], strict=False)]
    edges += [(60, leaf) for leaf in range(10, 60)] + [(2, 1), (2, 1)]
    roots_df = find_component_roots(spark.createDataFrame(edges, "node int, root int"))
    expected = [
        (2, 1),
        *((n, 10) for n in range(11, 61)),
        *((n, 100) for n in range(101, 140)),
    ]
    assert collect_rows(roots_df) == expected
