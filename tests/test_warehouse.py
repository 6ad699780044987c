"""Tests that a complete table version stays readable when an overwrite fails at any stage."""

import pytest
from pyspark.sql import functions as F

from seriesmart.sources import warehouse as module
from seriesmart.sources.warehouse import Warehouse
from tests.support import make_input_df, raw_row, collect_rows


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path)


def make_raw_version(spark, value):
    return make_input_df(
        spark, "raw_trade", [raw_row("a", t, value) for t in range(40)]
    ).repartition(4)


@pytest.mark.parametrize(
    ("write", "read"),
    [
        (Warehouse.land_raw, Warehouse.read_raw),
        (lambda wh, df: wh.replace("t", df), lambda wh: wh.read("t")),
        (lambda wh, df: wh.export("t", df), lambda wh: wh.read_export("t")),
    ],
)
def test_failed_write_preserves_existing_rows(spark, warehouse, tmp_path, write, read):
    write(warehouse, make_raw_version(spark, 1.0))
    original_rows = collect_rows(read(warehouse))
    failing_expr = F.when(
        F.year("period") == 2022, F.raise_error("disk full")
    ).otherwise(2.0)
    with pytest.raises(Exception, match="disk full"):
        write(warehouse, make_raw_version(spark, 2.0).withColumn("value", failing_expr))
    assert collect_rows(read(warehouse)) == original_rows

    write(warehouse, make_raw_version(spark, 2.0))
    assert [float(value) for (value,) in collect_rows(read(warehouse), "value")] == [
        2.0
    ] * 40
    assert not list(tmp_path.glob("incoming/**/part-*"))
    assert len(list(tmp_path.glob("replaced/**/_SUCCESS"))) == 1


def test_new_version_is_readable_after_interrupted_swap(spark, warehouse, monkeypatch):
    warehouse.replace("t", make_raw_version(spark, 1.0))
    original_move = module.move

    def fail_before_final_rename(session, source, target):
        if target == warehouse.table_path("t"):
            raise ConnectionError("lost the cluster")
        original_move(session, source, target)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(module, "move", fail_before_final_rename)
        warehouse.replace("t", make_raw_version(spark, 2.0))
    assert (
        warehouse.has("t")
        and collect_rows(warehouse.read("t"), "value") == [(2.0,)] * 40
    )

    warehouse.replace("t", warehouse.read("t").withColumn("value", F.col("value") + 1))
    assert collect_rows(warehouse.read("t"), "value") == [(3.0,)] * 40


def test_partition_is_preserved_on_failure_and_cleared_by_empty_overwrite(
    spark, warehouse
):
    df = spark.range(1, 3).selectExpr("id", "int(id + 2022) AS year")
    warehouse.replace_partitioned("t", df, "year")
    failing_df = df.withColumn("id", F.raise_error("disk full").cast("long"))
    with pytest.raises(Exception, match="disk full"):
        warehouse.replace_partition("t", failing_df, "year", 2024)
    assert collect_rows(warehouse.read("t")) == [(1, 2023), (2, 2024)]

    warehouse.replace_partition("t", df.filter("id = 1"), "year", 2024)
    assert collect_rows(warehouse.read("t")) == [(1, 2023)]
