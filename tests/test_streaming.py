"""Tests that streaming output is independent of input order, batching, restarts and replays."""

import random
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from seriesmart.plans import ingestion, steps
from seriesmart.sources import tables
from seriesmart.streaming import jobs, sinks
from tests.awkward_data import edge_case_tables
from tests.support import append_input_file, collect_rows, update_row, write_tables

SOURCES = {
    jobs.stream_payload_ingest: "api_payloads",
    jobs.stream_staging: "trade_updates",
    jobs.stream_latest_values: "trade_updates",
    jobs.stream_fact_metrics: "raw_trade",
    jobs.stream_disruption_alerts: "trade_updates",
    jobs.stream_load_monitor: "raw_trade",
    jobs.stream_fetch_health: "api_payloads",
    jobs.stream_fetch_sessions: "api_payloads",
}


def prepare_source_batches(job, data_dir):
    """Write all tables except the job's source, and return its rows in three random batches."""
    input_tables = edge_case_tables()
    source_rows = input_tables.pop(SOURCES[job])
    write_tables(data_dir, **input_tables)
    random.Random(11).shuffle(source_rows)
    return [source_rows[i::3] for i in range(3)]


def test_late_arriving_fetch_merges_two_sessions(spark, tmp_path):
    def make_fetch_row(fetch_id, offset_minutes, status):
        fetched_at = datetime(2025, 2, 1, tzinfo=UTC) + timedelta(
            minutes=offset_minutes
        )
        return fetch_id, "A", fetched_at, status, ""

    def run_and_collect_sessions():
        sessions = jobs.stream_fetch_sessions(spark, data_dir, tmp_path / "mart")
        return collect_rows(sessions, "attempt_count", "failed_count", "ended_failed")

    data_dir = write_tables(
        tmp_path / "data",
        api_payloads=[make_fetch_row(1, 0, 200), make_fetch_row(2, 60, None)],
    )
    assert run_and_collect_sessions() == [(1, 0, False), (1, 1, True)]
    append_input_file(data_dir, "api_payloads", [make_fetch_row(3, 30, 200)])
    assert run_and_collect_sessions() == [(3, 1, True)]


def test_stream_with_lost_checkpoint_fails_instead_of_skipping_batches(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(
        tmp_path / "data", trade_updates=[update_row(1, "a", 0, 1.0)]
    )
    jobs.stream_latest_values(spark, data_dir, tmp_path / "mart")
    append_input_file(data_dir, "trade_updates", [update_row(2, "b", 0, 1.0)])
    monkeypatch.setattr(
        sinks.Warehouse, "progress_path", lambda *_: str(tmp_path / "blank")
    )
    with pytest.raises(Exception, match="another stream"):
        jobs.stream_latest_values(spark, data_dir, tmp_path / "mart")


def test_polling_stream_ingests_new_files_until_stopped(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", trade_updates=[update_row(1, "a", 0, 1.0)]
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(jobs.stream_staging, spark, data_dir, poll_seconds=1)
        while not spark.streams.active and not future.done():
            time.sleep(0.05)
        [query] = spark.streams.active
        try:
            query.processAllAvailable()
            append_input_file(
                data_dir, "trade_updates", [update_row(n, "a", 0, 1.0) for n in (1, 2)]
            )
            # The first call may return after a trigger that started before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
    assert collect_rows(future.result(), "update_id") == [(1,), (2,)]


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize(
    "job", [jobs.stream_payload_ingest, ingestion.payload_scan, steps.catalogue_lookup]
)
def test_skewed_series_code_is_distributed_across_tasks(spark, tmp_path, job):
    codes = [f"c{i % 999 if i % 3 else 0}" for i in range(6000)]
    fetched_at = datetime.now(UTC)
    fetches = [
        (fetch_id, code, fetched_at, 200, '{"months":[{}]}')
        for fetch_id, code in enumerate(codes)
    ]
    catalogue = [(code, code) for code in set(codes)]
    df = job(
        spark, write_tables(tmp_path, api_payloads=fetches, series_catalogue=catalogue)
    )
    task_column = (
        F.input_file_name()
        if job is jobs.stream_payload_ingest
        else F.spark_partition_id()
    )
    rows_per_task = Counter(
        task_id
        for series, task_id in df.select("series", task_column).collect()
        if series == "c0"
    )
    assert rows_per_task.total() == 2000 and max(rows_per_task.values()) < 700
