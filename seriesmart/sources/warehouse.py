"""Storage layout for job outputs under a single root directory."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from seriesmart.sources.csv_layer import (
    sort_for_export,
    read_csv,
    read_raw_csv,
    write_csv,
)
from seriesmart.sources.files import (
    TABLE_CODEC,
    exists,
    new_scratch_path,
    move,
    temporary_folder,
)
from seriesmart.sources.tables import table_path

log = logging.getLogger(__name__)


class Warehouse:
    """Storage for a mart's raw layer, tables, CSV exports and reports.

    ::

        raw/trade_timeseries/   the raw layer, as CSV
        tables/<name>.parquet/  stored tables, in the same layout as a data directory
        staging/, marts/        CSV exports, one directory per table
        reports/<name>/         results too large to log, as CSV
        progress/<name>         checkpoints for resuming builds and streams
        incoming/               in-progress writes
        replaced/               archived versions, by replacement timestamp

    A new version is written in full and then committed with two renames, so a failed write leaves
    the last good version intact. Archived versions are never deleted; prune them as needed.

    The root defaults to a new directory under ``spark.checkpoint.dir``.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_scratch_path(spark)
        self.raw_path = f"{self.root}/raw/trade_timeseries"

    def table_path(self, name: str) -> str:
        return table_path(f"{self.root}/tables", name)

    def export_path(self, name: str) -> str:
        return f"{self.root}/{'staging' if name.startswith('stg_') else 'marts'}/{name}"

    def report_path(self, name: str) -> str:
        return f"{self.root}/reports/{name}"

    def progress_path(self, name: str) -> str:
        return f"{self.root}/progress/{name}"

    def land_raw(self, raw: DataFrame) -> DataFrame:
        """Overwrite the raw layer, log its row count and period range, and read it back."""
        observation = Observation()
        observed_df = raw.observe(
            observation,
            F.count("*").alias("rows"),
            F.min("period").cast("string").alias("first"),
            F.max("period").cast("string").alias("last"),
        )
        self._write_csv(observed_df, self.raw_path, raw.count())
        log_fields = {"path": self.raw_path, **observation.get}
        log.info("raw layer %(path)s: %(rows)d rows, %(first)s to %(last)s", log_fields)
        return self.read_raw().select(*raw.columns)

    def has_raw(self) -> bool:
        """Return whether a fully written raw layer exists."""
        return exists(self.spark, f"{self._current(self.raw_path)}/_SUCCESS")

    def read_raw(self) -> DataFrame:
        """Read the raw layer with typed columns."""
        return read_raw_csv(self.spark, self._current(self.raw_path))

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table, log its row count and return the stored table."""
        stored_df, _ = self._store(name, rows)
        return stored_df

    def replace_partitioned(
        self, name: str, rows: DataFrame, partition_column: str
    ) -> None:
        """Overwrite a whole table, partitioning it by an integer column."""
        with self._replacing(self.table_path(name)) as temp_path:
            rows.write.parquet(temp_path, partitionBy=partition_column)

    def replace_partition(
        self, name: str, rows: DataFrame, partition_column: str, value: int
    ) -> None:
        """Overwrite one partition with the rows matching ``value``, even if there are none.

        Other partitions are untouched. If the writer crashes between the two renames, the
        partition is missing until the write is retried.
        """
        with self._replacing(
            f"{self.table_path(name)}/{partition_column}={value:d}"
        ) as temp_path:
            rows.filter(F.col(partition_column) == value).drop(
                partition_column
            ).write.parquet(temp_path)

    def publish(
        self, name: str, rows: DataFrame, order_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table and its CSV export, and return the stored table."""
        stored_df, row_count = self._store(name, rows)
        self.export(
            name,
            sort_for_export(stored_df, order_by, row_count) if order_by else stored_df,
            row_count,
        )
        return stored_df

    def publish_ordered(self, name: str, rows: DataFrame) -> DataFrame:
        """Publish pre-sorted rows like :meth:`publish`, without shuffling them again."""
        rows.persist(StorageLevel.DISK_ONLY)
        try:
            stored_df, row_count = self._store(name, rows)
            self.export(name, rows, row_count)
        finally:
            rows.unpersist()
        return stored_df

    def export(self, name: str, rows: DataFrame, size: int | None = None) -> None:
        """Overwrite a table's CSV export. Pass the row count as ``size`` to skip a ``count()``."""
        self._write_csv(
            rows, self.export_path(name), rows.count() if size is None else size
        )

    def has(self, name: str) -> bool:
        """Return whether a table exists and was fully written."""
        return exists(self.spark, f"{self._current(self.table_path(name))}/_SUCCESS")

    def read(self, name: str) -> DataFrame:
        """Read a table written by this session or an earlier one."""
        return self.spark.read.parquet(self._current(self.table_path(name)))

    def register(self, names: Sequence[str]) -> None:
        """Register tables as temp views, or raise ``FileNotFoundError`` listing missing ones."""
        if missing := [name for name in names if not self.has(name)]:
            raise FileNotFoundError(
                f"not stored under {self.root}: {', '.join(missing)}"
            )
        for name in names:
            self.read(name).createOrReplaceTempView(name)

    def read_export(self, name: str) -> DataFrame:
        """Read a table's CSV export with all columns as strings."""
        return read_csv(self.spark, self._current(self.export_path(name)))

    def report(self, name: str, rows: DataFrame) -> int:
        """Overwrite a report, log its path and return its row count."""
        observed_df, observation = with_row_counter(rows)
        self._write_csv(observed_df, self.report_path(name))
        log.info("report %s: %d rows", self.report_path(name), observation.get["rows"])
        return observation.get["rows"]

    def _store(self, name: str, rows: DataFrame) -> tuple[DataFrame, int]:
        observed_df, observation = with_row_counter(rows)
        with self._replacing(self.table_path(name)) as temp_path:
            observed_df.write.parquet(temp_path, compression=TABLE_CODEC)
        row_count = observation.get["rows"]
        log.info("table %s: %d rows", name, row_count)
        return (
            self.spark.read.schema(rows.schema).parquet(self.table_path(name)),
            row_count,
        )

    def _write_csv(self, rows: DataFrame, path: str, size: int = 0) -> None:
        with self._replacing(path) as temp_path:
            write_csv(rows, temp_path, size)

    @contextmanager
    def _replacing(self, path: str) -> Iterator[str]:
        """Yield a temporary directory that replaces ``path`` if the block succeeds."""
        with temporary_folder(self.spark, f"{self.root}/incoming") as temp_path:
            yield temp_path
            if exists(self.spark, self._ready(path)):
                self._switch(path)
            move(self.spark, temp_path, self._ready(path))
        self._switch(path)

    def _switch(self, path: str) -> None:
        if exists(self.spark, path):
            relative_path = path.removeprefix(self.root)
            timestamp = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
            move(self.spark, path, f"{self.root}/replaced{relative_path}/{timestamp}")
        move(self.spark, self._ready(path), path)

    def _ready(self, path: str) -> str:
        """Return the path that holds a fully written version pending commit."""
        return f"{self.root}/incoming/ready{path.removeprefix(self.root).replace('/', '-')}"

    def _current(self, path: str) -> str:
        """Return ``path``, or its pending version if a writer crashed between the two renames."""
        commit_interrupted = not exists(self.spark, path) and exists(
            self.spark, self._ready(path)
        )
        return self._ready(path) if commit_interrupted else path


def with_row_counter(rows: DataFrame) -> tuple[DataFrame, Observation]:
    """Attach an observation that counts rows during the write, avoiding a second scan."""
    observation = Observation()
    return rows.observe(observation, F.count("*").alias("rows")), observation
