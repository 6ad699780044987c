from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from seriesmart.plans import maintenance
from seriesmart.sources import incremental
from seriesmart.sources.files import (
    checkpointed,
    exists,
    get_scratch_dir,
    temporary_copy,
)
from seriesmart.sources.incremental import TOMBSTONE_COLUMN, KeyedTable
from tests.support import (
    assert_same_table,
    append_input_file,
    part_files,
    raw_row,
    collect_rows,
    run_sql,
    update_row,
    write_tables,
)


def add_up(stored, changes):
    return stored.unionByName(changes).groupBy("key").agg(F.sum("total").alias("total"))


def count_parquet_rows(files) -> int:
    return sum(pq.read_metadata(file).num_rows for file in files)


@pytest.fixture
def table(spark, tmp_path):
    counters = KeyedTable(spark, str(tmp_path / "counters"), ["key"])
    counters.create(spark.range(40).selectExpr("id AS key", "1L AS total"))
    return counters


@pytest.fixture
def change(spark):
    return spark.sql("SELECT 7L AS key, 10L AS total")


def test_merge_processes_and_writes_only_affected_keys(table, change):
    files_before = part_files(table.path)
    captured_rows = []

    def merge_spy(stored, changes):
        captured_rows.extend(collect_rows(stored))
        return add_up(stored, changes)

    table.merge(change, merge_spy)
    assert captured_rows == [(7, 1)]
    assert collect_rows(table.read()) == [
        (key, 11 if key == 7 else 1) for key in range(40)
    ]
    assert (
        files_before < part_files(table.path)
        and count_parquet_rows(part_files(table.path) - files_before) == 1
    )


def test_incremental_refresh_writes_only_changed_rows(spark, tmp_path):
    series_ids = [f"s{i}" for i in range(50)]
    path = tmp_path / "tables" / "panel_metrics.parquet"
    raw_rows = [
        raw_row(series_id, t, 1.0) for series_id in series_ids for t in range(72)
    ]
    data_dir = write_tables(tmp_path / "data", raw_trade=raw_rows)
    maintenance.fact_incremental_refresh(spark, data_dir, tmp_path)

    new_month_rows = [
        update_row(i, series_id, 72, 2.0) for i, series_id in enumerate(series_ids)
    ]
    for updates, expected_count in [
        (new_month_rows, 50),
        ([update_row(99, "s0", 5, 3.0)], 12),
        ([], 0),
    ]:
        files_before = part_files(path)
        append_input_file(data_dir, "trade_updates", updates)
        refreshed_df = maintenance.fact_incremental_refresh(spark, data_dir, tmp_path)
        assert count_parquet_rows(part_files(path) - files_before) == expected_count
        assert_same_table(refreshed_df, run_sql("fact_incremental_refresh", data_dir))


def test_compaction_skips_base_segment_until_deltas_reach_its_size(
    spark, table, change, monkeypatch
):
    monkeypatch.setattr(incremental, "MAX_SEGMENTS", 2)
    initial_df = table.read()
    base_files = set(initial_df.inputFiles())
    table.merge(
        change.selectExpr("3L AS key"),
        lambda stored, _: stored.withColumn(TOMBSTONE_COLUMN, F.lit(True)),
    )
    for _ in range(3):
        table.merge(change, add_up)
    expected = {key: 31 if key == 7 else 1 for key in range(40) if key != 3}
    assert dict(collect_rows(table.read())) == expected and base_files < set(
        table.read().inputFiles()
    )

    table.merge(spark.range(40, 80).selectExpr("id AS key", "1L AS total"), add_up)
    assert dict(collect_rows(table.read())) == expected | dict.fromkeys(
        range(40, 80), 1
    )
    assert base_files.isdisjoint(table.read().inputFiles())

    table.merge(change, add_up)
    assert collect_rows(initial_df) == [(key, 1) for key in range(40)]
    active_segments = {Path(file).parent.name for file in table.read().inputFiles()}
    all_segments = {path.name for path in Path(table.path).glob("segment-*")}
    assert len(active_segments) == 2
    assert {
        Path(path).name for path in table.unused_folders()
    } == all_segments - active_segments


def test_merge_skips_replayed_batch_and_rejects_other_stream(table, change):
    for batch_id in (0, 0, 1):
        table.merge(change, add_up, ("stream", batch_id))
    with pytest.raises(ValueError, match="another stream"):
        table.merge(change, add_up, ("restarted", 1))
    assert dict(collect_rows(table.read()))[7] == 21


def test_merge_failure_before_commit_leaves_table_unchanged(
    spark, table, change, monkeypatch
):
    def fail_commit(*_):
        raise ConnectionError("lost the cluster")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(incremental, "write_note", fail_commit)
        table.merge(change, add_up, ("stream", 0))
    assert collect_rows(table.read()) == [(key, 1) for key in range(40)]

    KeyedTable(spark, table.path, ["key"]).merge(change, add_up, ("stream", 0))
    assert collect_rows(table.read()) == [
        (key, 11 if key == 7 else 1) for key in range(40)
    ]


def test_table_recovers_from_truncated_manifest(table, change):
    table.merge(change, add_up, ("stream", 0))
    Path(table.path, "_manifest.json").write_bytes(b"")
    assert table.exists()
    table.merge(change, add_up, ("stream", 0))
    assert dict(collect_rows(table.read()))[7] == 11


def test_temporary_copy_deletes_only_its_own_directory(spark):
    checkpoint_df = checkpointed(spark.range(3))
    with temporary_copy(checkpoint_df) as temp_df:
        temp_dir = temp_df.inputFiles()[0].rpartition("/")[0]
        assert temp_df.count() == 3
    assert not exists(spark, temp_dir) and checkpoint_df.count() == 3


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        KeyedTable(spark, str(tmp_path), "key").read()


@pytest.mark.parametrize(
    "job", [maintenance.panel_upsert, maintenance.fact_incremental_refresh]
)
def test_incremental_jobs_are_idempotent(spark, data_dirs, tmp_path, job):
    job(spark, data_dirs["awkward"], tmp_path)
    rerun_df = job(spark, data_dirs["awkward"], tmp_path)
    assert_same_table(rerun_df, run_sql(job.__name__, data_dirs["awkward"]))


def test_backfill_overwrites_only_target_year_partition(spark, data_dirs, tmp_path):
    maintenance.fact_year_backfill(spark, data_dirs["awkward"], tmp_path)
    path = tmp_path / "tables" / "baselines_by_year.parquet"
    files_before = part_files(path)
    stored_df = maintenance.fact_year_backfill(
        spark, data_dirs["awkward"], tmp_path, year=2023
    )

    assert {file.parent.name for file in files_before ^ part_files(path)} == {
        "year=2023"
    }
    rebuilt_df = spark.createDataFrame(
        run_sql("fact_incremental_refresh", data_dirs["awkward"])
    )
    refreshed_df = stored_df.filter("year IN (2023, 2024)").drop("year")
    expected = rebuilt_df.filter("year(date_id) IN (2023, 2024)").select(
        refreshed_df.columns
    )
    assert_same_table(refreshed_df, expected)


def fake_cluster_session(**conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    assert (
        get_scratch_dir(fake_cluster_session(**{"spark.checkpoint.dir": "hdfs:/c/"}))
        == "hdfs:/c"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(fake_cluster_session())
