"""Build a globally sorted index of archived captures using an external merge sort.

Each task sorts its captures into runs of bounded length and splits them at shared range boundaries.
All run segments in a range are shuffled to one task, which merges them with a loser tree (Knuth,
The Art of Computer Programming, 5.4.1). Boundaries are full sort keys, so the captures of a heavily
skewed URL are distributed across as many tasks as needed.
"""

import math
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seriesmart.sources.files import checkpointed

# The last two columns make the key unique: no two records share an archive and offset.
SORT_KEY = ("url_key", "captured_at", "page_id", "archive", "offset")

_SAMPLES_PER_RANGE = 32


def url_key(url: Column) -> Column:
    """Build a SURT-style sort key that groups URLs by site.

    For example, ``http://Example.org/a/?y&x`` becomes ``org,example)/a?x&y``. Case, scheme, user
    info, ``www``, ports 80 and 443, trailing slashes, query parameter order and the fragment are
    ignored. Unparseable URLs are only trimmed and lowercased; null becomes an empty string.
    """
    normalised = F.lower(F.trim(F.coalesce(url, F.lit(""))))
    pattern = (
        r"^[a-z][a-z0-9+.-]*://(?:[^/?#]*@)?(?:www\d*\.)?(\[[^\]]*\]|[^/?#:]+)"
        r"(?::(?:80|443)\b|(:\d+))?([^?#]*)\??([^#]*)"
    )
    host, port, path, query = (
        F.regexp_extract(normalised, pattern, group) for group in (1, 2, 3, 4)
    )
    reversed_host = F.array_join(F.reverse(F.split(host, r"\.")), ",")
    sorted_query = F.array_join(F.sort_array(F.split(query, "&")), "&")
    base_key = F.concat(reversed_host, port, F.lit(")/"), F.btrim(path, F.lit("/")))
    key = F.concat_ws("?", base_key, F.nullif(sorted_query, F.lit("")))
    return F.when(host == "", normalised).otherwise(key)


def merge_runs(runs: list[Iterable]) -> Iterator:
    """Merge sorted runs using a loser tree (one comparison per level). Items must not be None."""
    iterators = list(map(iter, runs))
    heads = [next(iterator, None) for iterator in iterators]
    n_runs = len(heads)

    def sorts_before(run: int, other: int) -> bool:
        return heads[run] is not None and (
            heads[other] is None or heads[run] < heads[other]
        )

    # Node n has children 2n and 2n + 1; the leaf for run r is at index n_runs + r.
    losers = [0] * n_runs
    winners = [0] * n_runs + list(range(n_runs))
    for node in reversed(range(1, n_runs)):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (right, left) if sorts_before(right, left) else (left, right)
        )

    winner = winners[1] if n_runs else None
    while n_runs and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = n_runs + winner
        while node := node // 2:
            if sorts_before(losers[node], winner):
                losers[node], winner = winner, losers[node]


def build_capture_index(
    captures: DataFrame, run_rows: int = 100_000, range_rows: int = 200_000
) -> DataFrame:
    """Sort the output of :func:`~seriesmart.llm.warc.read_archives` by URL key and capture time.

    Partitions are in global sort order, as are any files written from them.

    Adds ``url_key``, ``position`` (0-based global row number) and ``capture_number`` (1-based row
    number per URL key). Timestamp ties are broken by ``page_id``, then by archive and offset; null
    URLs, timestamps and ids sort first. Each task holds ``run_rows`` captures in memory when
    sorting, and at most about ``range_rows`` when merging.
    """
    keyed = captures.drop("url_key", "position", "capture_number").select(
        F.struct("*").alias("capture"),
        url_key(F.col("url")).alias("url_key"),
        F.coalesce("captured_at", F.lit("")).alias("captured_at"),
        F.coalesce("page_id", F.lit(-(2**63))).alias("page_id"),
        "archive",
        "offset",
    )
    captures = checkpointed(keyed)
    boundaries = _sample_range_boundaries(captures, range_rows)
    run_schema = (
        StructType([*captures.schema])
        .toNullable()
        .add("range", "long")
        .add("run", "long")
    )
    run_schema.add("continuing", "boolean")
    runs = captures.mapInArrow(
        lambda batches: _range_partition_runs(batches, run_rows, boundaries), run_schema
    )
    run_id = F.shiftleft(F.spark_partition_id().cast("long"), 32) + F.col("run")
    segments = checkpointed(
        runs.withColumns({"run": run_id, "place": F.monotonically_increasing_id()})
    )
    offsets = _compute_range_offsets(segments, boundaries)

    schema = StructType(
        [captures.schema["capture"], captures.schema["url_key"]]
    ).toNullable()
    schema.add("position", "long").add("capture_number", "long")
    ranges = segments.repartitionByRange(2 * len(boundaries) + 1, "range").groupBy(
        "range"
    )
    merged = ranges.applyInArrow(
        lambda key, group: _merge_range(group, *offsets[key[0].as_py()]), schema
    )
    return merged.select("capture.*", "url_key", "position", "capture_number")


def _sample_range_boundaries(captures: DataFrame, range_rows: int) -> list[tuple]:
    """Pick evenly spaced range boundaries from a hash-based sample of the sort keys.

    Uses enough ranges to meet the ``range_rows`` size limit and occupy all cores.
    """
    n_rows = captures.count()
    n_cores = captures.sparkSession.sparkContext.defaultParallelism
    n_ranges = max(math.ceil(n_rows / range_rows), n_cores)
    modulus = max(n_rows // (n_ranges * _SAMPLES_PER_RANGE), 1)
    sample = captures.select(*SORT_KEY).filter(
        F.pmod(F.xxhash64(*SORT_KEY), F.lit(modulus)) == 0
    )
    keys = _sort_captures(sample.toArrow())
    return _get_sort_keys(
        keys.take(np.unique(np.arange(n_ranges) * len(keys) // n_ranges)[1:])
    )


def _sort_captures(captures: pa.Table) -> pa.Table:
    return captures.sort_by([(name, "ascending") for name in SORT_KEY])


def _get_sort_keys(captures: pa.Table) -> list[tuple]:
    return list(zip(*(captures[name].to_pylist() for name in SORT_KEY), strict=True))


def _iter_sorted_runs(
    batches: Iterator[pa.RecordBatch], run_rows: int
) -> Iterator[pa.Table]:
    buffer = None
    for batch in batches:
        buffer = (
            pa.table(batch)
            if buffer is None
            else pa.concat_tables([buffer, pa.table(batch)])
        )
        while len(buffer) >= run_rows:
            yield _sort_captures(buffer[:run_rows])
            buffer = buffer[run_rows:]
    if buffer:
        yield _sort_captures(buffer)


def _range_partition_runs(
    batches: Iterator[pa.RecordBatch], run_rows: int, boundaries: list[tuple]
) -> Iterator[pa.RecordBatch]:
    """Tag each capture with its ``run``, ``range`` and whether its URL spans the next boundary."""
    next_url_keys = pa.array([*(key for key, *_ in boundaries), None], pa.string())
    for run_id, run in enumerate(_iter_sorted_runs(batches, run_rows)):
        range_ids = pa.array(
            [bisect_right(boundaries, key) for key in _get_sort_keys(run)]
        )
        tag_columns = {
            "range": range_ids,
            "run": pa.repeat(run_id, len(run)),
            "continuing": pc.equal(run["url_key"], next_url_keys.take(range_ids)),
        }
        columns = dict(zip(run.column_names, run.columns, strict=True))
        yield from pa.table(columns | tag_columns).to_batches()


def _compute_range_offsets(
    segments: DataFrame, boundaries: list[tuple]
) -> list[tuple[int, str | None, int]]:
    """Return (start position, lower-boundary URL key, prior captures of that key) per range."""
    totals = (
        segments.groupBy("range").agg(F.count("*"), F.count_if("continuing")).collect()
    )
    counts_by_range = {
        range_id: (n_rows, n_continuing) for range_id, n_rows, n_continuing in totals
    }
    offsets = [(0, None, 0)]
    for range_id, (key, *_) in enumerate(boundaries):
        position, previous_key, n_prior = offsets[-1]
        n_rows, n_continuing = counts_by_range.get(range_id, (0, 0))
        offsets.append(
            (
                position + n_rows,
                key,
                n_continuing + (n_prior if key == previous_key else 0),
            )
        )
    return offsets


def _merge_range(
    segments: pa.Table, offset: int, boundary_key: str | None, n_prior: int
) -> pa.Table:
    # A shuffle does not guarantee row order, so restore each run's order from its row ids.
    segments = segments.sort_by("place")
    run_starts = np.flatnonzero(np.diff(segments["run"], prepend=-1)).tolist()
    indexed_keys = list(zip(_get_sort_keys(segments), count()))
    runs = [
        indexed_keys[start:end] for start, end in pairwise([*run_starts, len(segments)])
    ]
    merged = segments.take([index for _, index in merge_runs(runs)])

    indices = np.arange(len(merged))
    keys = merged["url_key"]
    is_first = np.append(True, pc.not_equal(keys[1:], keys[:-1]).to_numpy())
    capture_numbers = indices - np.maximum.accumulate(indices * is_first) + 1
    if n_prior:
        capture_numbers += n_prior * pc.equal(keys, boundary_key).to_numpy()
    ordered = merged.select(["capture", "url_key"]).append_column(
        "position", [offset + indices]
    )
    return ordered.append_column("capture_number", [capture_numbers])
