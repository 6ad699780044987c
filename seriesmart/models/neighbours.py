"""Approximate nearest-neighbour search by correlation, across all markets, with bounded error.

A correlation is the cosine of the angle between two standardised paths, and angles obey the
triangle inequality. Paths are sorted by their nearest pivot and their angle to it, and partitioned
into *rings* of equal size (after iDistance, Jagadish et al., 2005). Each query series searches its
own ring first, and then every ring whose angle range could contain a better neighbour.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesmart.defaults import SEED
from seriesmart.models.histories import as_matrix, standard_paths
from seriesmart.operators.groups import apply_by_group
from seriesmart.sources.files import checkpointed

SERIES_PER_RING = 2048
# Pivots only affect how much can be pruned, not correctness.
MAX_PIVOTS = 4096
# Each task keeps about this many queries in memory while it streams one shard of the rings.
QUERIES_PER_TASK = 16_384
RING_SHARDS = 4

# Rings are prefiltered in single precision, in chunks of queries sized to fit the CPU cache.
_SCREEN_ROWS, _SCREEN_MARGIN = 256, 1e-4

_PAIR_SCHEMA = "series_id string, neighbour_id string, correlation double"


def find_nearest_series(
    panel: DataFrame,
    neighbours: int = 5,
    tolerance: float = 0.01,
    ring_series: int = SERIES_PER_RING,
    seed: int = SEED,
) -> DataFrame:
    """Return each complete series' ``neighbours`` most correlated series, ranked by ``place``.

    Correlations are exact, and at every rank at most ``tolerance`` below the best possible one.
    Disk usage is linear. Compute cost is near linear when paths form tight clusters, and
    quadratic when they are pure noise.
    """
    paths = checkpointed(standard_paths(panel))
    series_count = paths.count()
    pivot_count = min(math.ceil(series_count / ring_series) + 1, MAX_PIVOTS)
    pivot_sample = (
        paths.orderBy(F.xxhash64(F.lit(seed), "series_id")).limit(pivot_count).toArrow()
    )
    if not pivot_sample:
        return _select_top_neighbours(
            panel.sparkSession.createDataFrame([], _PAIR_SCHEMA), neighbours
        )
    pivots = _normalise_rows(pivot_sample["path"])

    members = checkpointed(_assign_rings(paths, pivots, ring_series))
    rings = members.groupBy("ring")
    local_pairs = rings.applyInArrow(
        lambda ring: _search_within_ring(ring, neighbours), _PAIR_SCHEMA
    )
    local_pairs = checkpointed(local_pairs)
    kth_best = F.when(F.count("*") == neighbours, F.min("correlation")).alias("weakest")
    queries = members.join(
        local_pairs.groupBy("series_id").agg(kth_best), "series_id", "left"
    )
    threshold = F.coalesce(F.col("weakest") + tolerance, F.lit(-math.inf))
    candidates = F.array_remove(
        _candidate_rings(members, pivots, threshold), F.col("ring")
    )
    repartitioned = queries.repartition(
        math.ceil(series_count / QUERIES_PER_TASK), F.xxhash64("series_id")
    )
    queries = repartitioned.select(
        "series_id", "path", "weakest", candidates.alias("rings")
    )
    return _select_top_neighbours(
        local_pairs.union(_visit(queries, members, neighbours)), neighbours
    )


def _normalise_rows(paths: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = as_matrix(paths)
    centred = matrix - matrix.mean(axis=1, keepdims=True)
    return centred / np.linalg.norm(centred, axis=1, keepdims=True)


def _angles_to_pivots(paths: pa.Array, pivots: np.ndarray) -> np.ndarray:
    return np.arccos((_normalise_rows(paths) @ pivots.T).clip(-1, 1))


def _assign_rings(paths: DataFrame, pivots: np.ndarray, ring_series: int) -> DataFrame:
    """Add each path's nearest ``pivot``, its ``angle`` to that pivot, and its ``ring``."""

    def find_nearest_pivot(batch: pa.Array) -> pa.Array:
        angles = _angles_to_pivots(batch, pivots)
        return pa.StructArray.from_arrays(
            [angles.argmin(1), angles.min(1)], ["pivot", "angle"]
        )

    nearest = F.arrow_udf(find_nearest_pivot, "pivot long, angle double")("path").alias(
        "nearest"
    )
    assigned = checkpointed(
        paths.select("*", nearest).select(*paths.columns, "nearest.*")
    )
    order = ["angle", "series_id"]
    numbered = apply_by_group(
        assigned, ["pivot"], lambda rows, ops: ops.numbered(rows, order, "place")
    )
    ring = F.expr(f"(place - 1) div {ring_series}") * len(pivots) + F.col("pivot")
    return numbered.select(*assigned.columns, ring.alias("ring"))


def _candidate_rings(
    members: DataFrame, pivots: np.ndarray, threshold: Column
) -> Column:
    """Return the rings in which a correlation with ``path`` could exceed ``threshold``."""
    ring_bounds = (
        members.groupBy("ring", "pivot").agg(F.min("angle"), F.max("angle")).toArrow()
    )
    rings, ring_pivots, min_angles, max_angles = (
        column.to_numpy() for column in ring_bounds
    )

    def find_candidates(batch: pa.Array, cutoffs: pa.Array) -> pa.Array:
        def prune_rings(angles: np.ndarray, cutoff: float) -> np.ndarray:
            gaps = angles[ring_pivots] - angles[ring_pivots].clip(
                min_angles, max_angles
            )
            return rings[np.cos(gaps) > cutoff]

        return pa.array(
            map(prune_rings, _angles_to_pivots(batch, pivots), cutoffs.to_numpy()),
            pa.list_(pa.int64()),
        )

    return F.arrow_udf(find_candidates, "array<long>")("path", threshold)


def _visit(seekers: DataFrame, members: DataFrame, neighbours: int) -> DataFrame:
    """Search each query's candidate ``rings``; return its top matches above ``weakest`` per shard.

    Each ring and each query batch is serialised into a single row before the cross join, so a
    query path is written once regardless of how many rings it searches.
    """

    def serialise_ring(ring: pa.Table) -> pa.Table:
        return pa.table({"ring": ring["ring"][:1], "hosts": [_serialise_series(ring)]})

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_batches = {}
        for batch in batches:
            for ring, ring_payload, batch_id, query_payload in zip(
                *batch.columns, strict=True
            ):
                if batch_id.as_py() not in query_batches:
                    query_batches[batch_id.as_py()] = _QueryBatch(
                        _deserialise_series(query_payload), neighbours
                    )
                query_batches[batch_id.as_py()].search(
                    ring.as_py(), _deserialise_series(ring_payload)
                )
        yield from (query_batch.found() for query_batch in query_batches.values())

    by_ring = members.select("ring", "series_id", "path").groupBy("ring")
    shards = by_ring.applyInArrow(
        serialise_ring, "ring long, hosts binary"
    ).repartition(RING_SHARDS)
    queries = seekers.mapInArrow(
        lambda batches: map(_QueryBatch.pack, batches), "leader string, visitors binary"
    )
    return (
        shards.hint("shuffle_replicate_nl")
        .crossJoin(queries)
        .mapInArrow(search_partition, _PAIR_SCHEMA)
    )


class _QueryBatch:
    """A batch of query series and their running top-k neighbours."""

    def __init__(self, seekers: pa.Table, neighbours: int):
        self.ids = seekers["series_id"].combine_chunks()
        self.paths = as_matrix(seekers["path"])
        rings = np.frombuffer(seekers.schema.metadata[b"rings"], np.int64)
        self.bit_of = {ring: bit for bit, ring in enumerate(rings.tolist())}
        self.wishes = as_matrix(seekers["wishes"])
        kth_best = seekers["weakest"].fill_null(-math.inf).to_numpy()
        self.correlations = kth_best[:, None].repeat(neighbours, axis=1)
        self.names = np.full(self.correlations.shape, None)

    @staticmethod
    def pack(seekers: pa.RecordBatch) -> pa.RecordBatch:
        """Serialise the queries into one row, encoding each query's ``rings`` as a bitmask."""
        encoded_rings = seekers["rings"].flatten().dictionary_encode()
        bit_indices = np.split(
            encoded_rings.indices.to_numpy(),
            np.cumsum(seekers["rings"].value_lengths())[:-1],
        )
        ring_masks = np.zeros(
            (len(seekers), max(len(encoded_rings.dictionary), 1)), bool
        )
        for mask, indices in zip(ring_masks, bit_indices, strict=True):
            mask[indices] = True
        payload = _serialise_series(
            seekers,
            {"rings": encoded_rings.dictionary.to_numpy().tobytes()},
            weakest=seekers["weakest"],
            wishes=_to_list_array(np.packbits(ring_masks, axis=1, bitorder="little")),
        )
        return pa.record_batch(
            {"leader": seekers["series_id"][:1], "visitors": [payload]}
        )

    def search(self, ring: int, hosts: pa.Table) -> None:
        """Merge a ring's members into the top-k of each query that has it as a candidate."""
        if ring not in self.bit_of:
            return
        byte, bit = divmod(self.bit_of[ring], 8)
        query_rows = np.flatnonzero(self.wishes[:, byte] >> bit & 1)
        paths = as_matrix(hosts["path"]).T
        member_ids = hosts["series_id"].to_numpy()
        paths_f32 = paths.astype(np.float32)
        approx_max = [
            (self.paths[chunk].astype(np.float32) @ paths_f32).max(1)
            for chunk in _chunk_rows(query_rows)
        ]
        rescore_rows = query_rows[
            np.concatenate(approx_max) + _SCREEN_MARGIN
            > self.correlations[query_rows, -1]
        ]
        k = self.correlations.shape[1]
        for chunk in _chunk_rows(rescore_rows):
            indices, scores = _top_k_per_row(
                self.paths[chunk] @ paths, min(k, len(member_ids))
            )
            merged = np.hstack([self.correlations[chunk], scores])
            top_k = np.argsort(-merged, axis=1, kind="stable")[:, :k]
            self.correlations[chunk] = np.take_along_axis(merged, top_k, 1)
            self.names[chunk] = np.take_along_axis(
                np.hstack([self.names[chunk], member_ids[indices]]), top_k, 1
            )

    def found(self) -> pa.RecordBatch:
        """Return the query-neighbour pairs found so far, with their correlations."""
        matches = rows, _ = np.nonzero(np.not_equal(self.names, None))
        return pa.record_batch(
            {
                "series_id": self.ids.take(rows),
                "neighbour_id": pa.array(self.names[matches], self.ids.type),
                "correlation": self.correlations[matches],
            }
        )


def _serialise_series(
    series: pa.Table | pa.RecordBatch, metadata: dict | None = None, **columns: pa.Array
) -> bytes:
    """Serialise series IDs, normalised paths and any extra columns to Arrow IPC bytes."""
    paths = _to_list_array(_normalise_rows(series["path"]))
    table = pa.table(
        {"series_id": series["series_id"], "path": paths} | columns, metadata=metadata
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _deserialise_series(payload: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(payload.as_py()).read_all()


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(matrix.ravel(), matrix.shape[1])


def _chunk_rows(rows: np.ndarray) -> list[np.ndarray]:
    return [
        rows[start : start + _SCREEN_ROWS]
        for start in range(0, len(rows), _SCREEN_ROWS)
    ]


def _top_k_per_row(correlations: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the column indices and values of each row's ``k`` highest correlations, unsorted."""
    indices = np.argpartition(-correlations, k - 1, axis=1)[:, :k]
    return indices, np.take_along_axis(correlations, indices, 1).clip(-1, 1)


def _search_within_ring(ring: pa.Table, neighbours: int) -> pa.Table:
    """Return each series' nearest neighbours within its own ring, excluding itself."""
    paths = _normalise_rows(ring["path"])
    correlations = paths @ paths.T
    np.fill_diagonal(correlations, -np.inf)
    k = min(neighbours, len(ring) - 1)
    indices, scores = _top_k_per_row(correlations, k)
    return pa.table(
        {
            "series_id": ring["series_id"].take(np.arange(len(ring)).repeat(k)),
            "neighbour_id": ring["series_id"].take(indices.ravel()),
            "correlation": scores.ravel(),
        }
    )


def _select_top_neighbours(pairs: DataFrame, neighbours: int) -> DataFrame:
    window = Window.partitionBy("series_id").orderBy(
        F.desc("correlation"), "neighbour_id"
    )
    ranked = pairs.withColumn("place", F.row_number().over(window))
    top_k = ranked.filter(F.col("place") <= neighbours)
    return top_k.select("series_id", "place", "neighbour_id", "correlation")
