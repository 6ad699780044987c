"""Incremental writes to Parquet tables: merge by key or append new keys.

Every write can be retried after a failure without losing or duplicating rows. Each table supports
only one writer at a time.
"""

import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seriesmart.operators.bloom import BloomFilter
from seriesmart.session import settings
from seriesmart.sizing import max_group_rows, small_task_settings
from seriesmart.sources.files import (
    TABLE_CODEC,
    children,
    exists,
    read_json_marker,
    temporary_copy,
    write_note,
)
from seriesmart.sources.warehouse import with_row_counter

# Takes the existing rows of the affected groups and their changes; returns new or changed rows.
CombineFn = Callable[[DataFrame, DataFrame], DataFrame]

# Optional column in a CombineFn result. When true, the existing row with that key is deleted.
TOMBSTONE_COLUMN = "_deleted"

# Maximum number of segments that a read has to scan.
MAX_SEGMENTS = 8


class KeyedTable:
    """A merge-on-read table with a unique key, where each merge writes only the changed rows.

    The first key column identifies a group of interdependent rows, such as a series. The table
    consists of a few Parquet *segments*, and the latest row for each key takes precedence. A
    segment is committed by rewriting the manifest, so a failed merge leaves the table unchanged.
    Segments are immutable and never deleted; :meth:`unused_folders` lists those safe to prune.

    If ``grouped`` is false, each key is its own group and a merge shuffles fewer rows.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], grouped: bool = True
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self._group_keys = self.keys[:1] if grouped else self.keys
        self._manifest_path = f"{path}/_manifest.json"

    def exists(self) -> bool:
        """Return whether the table has been fully created."""
        return exists(self.spark, self._manifest_path)

    def create(self, rows: DataFrame) -> None:
        """Create the table with the given initial rows."""
        if self.exists():
            raise FileExistsError(f"there is a keyed table at {self.path} already")
        manifest = {
            "schema": rows.schema.toNullable().jsonValue(),
            "stream": None,
            "batch": None,
        }
        self._commit(manifest, [self._write(rows)])

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later merges."""
        manifest = self._manifest()
        return _drop_tombstones(self._latest(manifest, manifest["segments"]))

    def merge(
        self,
        changes: DataFrame,
        combine: CombineFn,
        batch: tuple[str, int] | None = None,
    ) -> None:
        """Upsert ``combine(existing, changes)``, where ``existing`` has only the affected groups.

        If ``combine`` isn't idempotent, pass ``batch`` as ``(stream_id, batch_id)``. Replayed
        batches are then skipped, and batches from any other stream are rejected.
        """
        manifest = self._manifest()
        if batch:
            stream_id, batch_id = batch
            if manifest["stream"] not in (None, stream_id):
                raise ValueError(
                    f"{self.path} is fed by another stream, whose progress is missing"
                )
            if manifest["batch"] is not None and batch_id <= manifest["batch"]:
                return
            manifest |= {"stream": stream_id, "batch": batch_id}
        segments = manifest["segments"]
        row_count = sum(segment["rows"] for segment in segments)
        with temporary_copy(changes) as staged, settings(
            self.spark, small_task_settings(self.spark, row_count)
        ):
            existing = _drop_tombstones(
                self._latest(manifest, segments, staged.select(*self._group_keys))
            )
            new_segment = self._write(combine(existing, staged))
        if new_segment["rows"]:
            segments = self._compacted(manifest, [*segments, new_segment])
        self._commit(manifest, segments)

    def unused_folders(self) -> list[str]:
        """List compacted or uncommitted segment directories. Do not call during a merge."""
        in_use = {
            self._folder(segment["slot"]) for segment in self._manifest()["segments"]
        }
        paths = children(self.spark, self.path)
        return [
            path
            for path in paths
            if path.startswith(self._folder("")) and path not in in_use
        ]

    def _compacted(self, manifest: dict, segments: list[dict]) -> list[dict]:
        """Compact the newest segments into one if there are more than ``MAX_SEGMENTS``.

        An older segment is included only once the newer segments together reach its size, so the
        base segment is rewritten only after an equal number of rows have changed.
        """
        if len(segments) <= MAX_SEGMENTS:
            return segments
        sizes = [segment["rows"] for segment in segments]
        start = len(segments) - 2
        while start and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        rows = self._latest(manifest, segments[start:])
        return [
            *segments[:start],
            self._write(rows if start else _drop_tombstones(rows)),
        ]

    def _latest(
        self, manifest: dict, segments: list[dict], groups: DataFrame | None = None
    ) -> DataFrame:
        """Return the segments' latest row or tombstone per key, optionally only for ``groups``."""
        schema = StructType.fromJson(manifest["schema"]).add(
            TOMBSTONE_COLUMN, "boolean"
        )

        def read_segment(segment: dict) -> DataFrame:
            return self.spark.read.schema(schema).parquet(self._folder(segment["slot"]))

        # The base (oldest) segment holds most of the table. If it is large, apply a Bloom filter
        # so that only rows that may match a join key are shuffled.
        use_prefilter = segments[0]["rows"] > max_group_rows(self.spark)
        base, *deltas = map(read_segment, segments)
        if groups is not None:
            if use_prefilter:
                base = base.filter(_build_key_prefilter(groups, schema))
            keys = self._group_keys
            distinct_groups = groups.distinct()
            base, *deltas = (
                df.join(distinct_groups, keys, "left_semi") for df in (base, *deltas)
            )
        if not deltas:
            return base.select(*schema.names)
        versioned = (
            df.withColumn("_age", F.lit(-index)) for index, df in enumerate(deltas)
        )
        by_key = reduce(DataFrame.union, versioned).groupBy(*self.keys)
        latest = by_key.agg(
            F.min_by(F.struct(*schema.names), "_age").alias("row")
        ).select("row.*")
        changed = deltas[0] if len(deltas) == 1 else latest
        delta_keys = reduce(DataFrame.union, map(read_segment, segments[1:])).select(
            *self.keys
        )
        may_match = (
            _build_key_prefilter(delta_keys, schema) if use_prefilter else F.lit(True)
        )
        unchanged = base.filter(may_match).join(changed, self.keys, "left_anti")
        parts = base.filter(~may_match), unchanged, changed
        return reduce(DataFrame.unionByName, parts).select(*schema.names)

    def _write(self, rows: DataFrame) -> dict:
        slot = uuid.uuid4().hex
        observed_df, observation = with_row_counter(rows)
        observed_df.write.parquet(self._folder(slot), compression=TABLE_CODEC)
        return {"slot": slot, "rows": observation.get["rows"]}

    def _folder(self, slot: str) -> str:
        return f"{self.path}/segment-{slot}"

    def _manifest(self) -> dict:
        manifest = read_json_marker(self.spark, self._manifest_path)
        if manifest is None:
            raise FileNotFoundError(f"no keyed table at {self.path}")
        return manifest

    def _commit(self, manifest: dict, segments: list[dict]) -> None:
        non_empty = [segment for segment in segments if segment["rows"]]
        write_note(
            self.spark,
            self._manifest_path,
            manifest | {"segments": non_empty or segments},
        )


def _build_key_prefilter(keys: DataFrame, schema: StructType) -> Column:
    """Build a Bloom filter predicate from materialised ``keys``, cast to the types in ``schema``.

    The predicate matches every row with one of the keys, plus a few false positives.
    """
    hashes = F.xxhash64(
        *(F.col(name).try_cast(schema[name].dataType) for name in keys.columns)
    )
    return BloomFilter.of(keys, hashes).condition(hashes)


def _drop_tombstones(rows: DataFrame) -> DataFrame:
    return rows.filter(~F.col(TOMBSTONE_COLUMN).eqNullSafe(True)).drop(TOMBSTONE_COLUMN)


def append_new_keys(rows: DataFrame, path: str, key: str) -> None:
    """Append one row for each non-null ``key`` that isn't already in the table.

    Deduplicating against the table itself avoids unbounded streaming state. Only existing keys
    within the range of the incoming keys are read, which skips most files if keys are increasing.
    """
    spark = rows.sparkSession
    with temporary_copy(rows.dropDuplicates([key])) as deduplicated:
        new_rows = deduplicated
        if exists(spark, path):
            in_range = F.col(key).between(
                *deduplicated.agg(F.min(key), F.max(key)).first()
            )
            existing = spark.read.schema(rows.schema).parquet(path).filter(in_range)
            new_rows = deduplicated.join(existing, key, "left_anti").select(
                *rows.columns
            )
        new_rows.write.parquet(path, mode="append")
