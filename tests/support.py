"""Test helpers for building input tables and comparing results."""

import math
import uuid
from collections import defaultdict
from datetime import date
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from seriesmart.plain_sql import load_plain_sql
from seriesmart.schemas import INPUT_SCHEMAS
from seriesmart.sizing import MAX_GROUP_ROWS_SETTING

# Treat every group of more than 20 rows as skewed.
SKEW_SETTINGS = {MAX_GROUP_ROWS_SETTING: "20"}

# Disable AQE partition coalescing and automatic broadcast joins to mimic plans for large inputs.
MANY_TASKS_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

ARROW_TYPES = {
    "bigint": pa.int64(),
    "date": pa.date32(),
    "decimal(3,2)": pa.decimal128(3, 2),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def month(t: int) -> date:
    """Return the first day of the month ``t`` months after January 2019."""
    return date(2019 + t // 12, t % 12 + 1, 1)


def to_month_index(day: date) -> int:
    return (day.year - 2019) * 12 + day.month - 1


def raw_row(series, t, value, ingested_at="2025-01-01T00:00:00"):
    return month(t), series, value, "GBP_million", "TEST_FEED", ingested_at


def update_row(update_id, series, t, value, ingested_at="2025-02-01T00:00:00"):
    return update_id, month(t), value, series, "GBP_million", "TEST_FEED", ingested_at


def make_arrow_table(name: str, rows) -> pa.Table:
    fields = [column.split(" ") for column in INPUT_SCHEMAS[name].split(", ")]
    schema = pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in fields])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def append_input_file(data_dir, name: str, rows) -> None:
    """Append a Parquet file to an input table atomically, so streams never see a partial file."""
    table_dir = Path(data_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(name, rows), table_dir / ".landing")
    (table_dir / ".landing").rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def write_tables(data_dir, **tables) -> str:
    """Write all input tables, empty unless rows are given."""
    for name in INPUT_SCHEMAS:
        append_input_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def part_files(path) -> set[Path]:
    """Return a table's part files. Spark generates new file names on every write."""
    return set(Path(path).rglob("part-*"))


def make_input_df(spark, name: str, rows):
    """Create a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(make_arrow_table(name, rows))


def make_panel(spark, series: dict):
    """Create a panel DataFrame from a mapping of series IDs to values.

    Values are either a sequence starting at month index 0 or a dict keyed by month index.
    """
    rows = [
        {"series_id": series_id, "date_id": month(int(t)), "value": float(value)}
        for series_id, values in series.items()
        for t, value in (
            values.items() if isinstance(values, dict) else enumerate(values)
        )
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def run_sql(name: str, data_dir) -> pa.Table:
    """Run the named reference SQL query in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in INPUT_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            connection.read_parquet(
                f"{path}/*" if path.is_dir() else str(path)
            ).create_view(table)
        return pa.table(connection.sql(load_plain_sql(name)))


def query_series_histories(data_dir) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Return the month indices and values of each panel series, computed without Spark."""
    points = defaultdict(list)
    for row in run_sql("panel", data_dir).sort_by("t").to_pylist():
        points[row["series_id"]].append((row["t"], row["value"]))
    return {
        name: tuple(map(np.array, zip(*pairs, strict=True)))
        for name, pairs in points.items()
    }


def collect_rows(df, *columns) -> list[tuple]:
    """Collect a DataFrame's rows as sorted tuples, nulls last."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def collect_stage_metrics(spark, action) -> list:
    """Run ``action`` and return the metrics of the Spark stages it triggers."""
    jvm_context = spark.sparkContext._jsc.sc()

    def get_tagged_stage_ids() -> set[int]:
        jvm_context.listenerBus().waitUntilEmpty()
        tracker = spark.sparkContext.statusTracker()
        jobs = map(
            tracker.getJobInfo, jvm_context.statusTracker().getJobIdsForTag("measured")
        )
        return {stage_id for job in jobs for stage_id in job.stageIds}

    before = get_tagged_stage_ids()
    spark.sparkContext.addJobTag("measured")
    try:
        action()
    finally:
        spark.sparkContext.removeJobTag("measured")
    stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo, get_tagged_stage_ids() - before
    )
    metrics = [
        jvm_context.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids
    ]
    assert metrics
    return metrics


def assert_same_table(actual, expected) -> None:
    """Assert that schemas and rows match, ignoring row order, with a 1e-9 tolerance for doubles."""
    actual = _normalise_table(actual)
    expected = _normalise_table(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected), strict=True):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def _normalise_table(result) -> pa.Table:
    """Convert a result to an Arrow table with nullable columns and naive UTC timestamps."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*sorted_table.to_pydict().values(), strict=True))


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
