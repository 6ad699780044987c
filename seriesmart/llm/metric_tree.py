"""Exact top-k inner-product search on M-trees (Ciaccia, Patella and Zezula, 1997).

The inner product is not a metric, so each vector is augmented with an extra coordinate that maps
it onto a sphere. On the sphere, a smaller distance to the query means a higher score, and the
triangle inequality holds.

Spark hash-partitions the vectors into blocks, builds one tree per block and stores its pages as
rows. Each query block searches every tree, and the per-tree top-k results are merged. Distance
bounds are used only for pruning; scoring and tie-breaking use exact integers.
"""

import heapq
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesmart.functions.numeric import is_finite
from seriesmart.llm.words import concat_ranges
from seriesmart.sizing import shuffle_partitions
from seriesmart.sources.files import checkpointed

# ``target`` is a vector id in leaf pages and a child page number in internal pages. ``row``
# distinguishes duplicate ids, and ``radius`` is the covering radius of the entry's subtree.
PAGE_SCHEMA = (
    "tree long, page long, is_leaf boolean, sphere double, row array<long>, target array<long>, "
    "vectors array<long>, radius array<double>, to_parent array<double>"
)
_FANOUT = 16
# Upper bound on the floating-point error of distances on the unit sphere.
_DISTANCE_TOLERANCE = 1e-6
_NO_SCORE = np.iinfo(np.int64).min + 1


def quantise(embedding: Column, scale: int) -> Column:
    """Map each component to ``floor(scale * x)``, or null if it is null, non-finite or too large."""

    def quantise_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return F.when(is_finite(scaled) & (F.abs(scaled) < 2.0**62), F.floor(scaled))

    return F.transform(embedding, quantise_component)


@dataclass(frozen=True)
class MetricForest:
    """A persisted M-tree index: the ``vectors`` (row, vec_id, vector) and the tree ``pages``."""

    vectors: DataFrame
    pages: DataFrame
    trees: int

    def search(self, queries: DataFrame, k: int, block_rows: int = 2048) -> DataFrame:
        """Return the top ``k`` matches per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

        Queries need ``vec_id`` and ``vector`` columns and are filtered like indexed vectors.
        Queries taken from ``self.vectors`` never match their own ``row``. Ties go to the smaller
        id, and all candidates are returned if there are fewer than ``k``. Duplicate queries each
        get their own results.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        row_id = (
            F.col("row")
            if ("row", "bigint") in queries.dtypes
            else F.lit(-1).cast("long")
        )
        query_key = F.monotonically_increasing_id().alias("query")
        queries = checkpointed(
            _filter_valid_vectors(queries, row_id.alias("row"), query_key)
        )
        num_blocks = math.ceil(queries.count() / block_rows) or 1

        block_id = F.col("query") % num_blocks
        replicated_queries = queries.withColumns(
            {"block": block_id, "tree": _explode_range(self.trees)}
        )
        replicated_pages = self.pages.withColumn("block", _explode_range(num_blocks))
        num_partitions = min(
            4 * num_blocks * self.trees, shuffle_partitions(queries.sparkSession)
        )
        grouped_pages, grouped_queries = (
            df.repartition(num_partitions, "tree", "block").groupBy("tree", "block")
            for df in (replicated_pages, replicated_queries)
        )
        candidates_df = grouped_pages.cogroup(grouped_queries).applyInArrow(
            lambda pages, query_block: _search_tree(pages, query_block, k),
            "query long, query_id long, vec_id long, score long",
        )
        rank = F.row_number().over(
            Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
        )
        top_k_df = candidates_df.withColumn("rank", rank).filter(F.col("rank") <= k)
        return top_k_df.select("query_id", "rank", "vec_id", "score")


def build_forest(
    vectors: DataFrame, tree_rows: int = 16_384, leaf_rows: int = 256
) -> MetricForest:
    """Index rows of ``vec_id`` and integer ``vector``, with about ``tree_rows`` rows per tree.

    A row is dropped if its id, its vector or any component is null, or if its squared norm is at
    least 2**62, where scores could overflow. Shorter vectors are zero-padded, and duplicate rows
    are indexed as separate candidates.
    """
    valid_df = checkpointed(
        _filter_valid_vectors(vectors, F.monotonically_increasing_id().alias("row"))
    )
    num_trees = math.ceil(valid_df.count() / tree_rows) or 1
    bucketed_df = valid_df.withColumn(
        "tree", F.pmod(F.xxhash64("row"), F.lit(num_trees))
    )
    num_partitions = min(4 * num_trees, shuffle_partitions(vectors.sparkSession))
    blocks = bucketed_df.repartition(num_partitions, "tree").groupBy("tree")
    pages = blocks.applyInArrow(lambda block: bulk_load(block, leaf_rows), PAGE_SCHEMA)
    return MetricForest(valid_df, checkpointed(pages), num_trees)


def _filter_valid_vectors(vectors: DataFrame, *extra_cols: Column) -> DataFrame:
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    valid_df = vectors.filter(F.col("vec_id").isNotNull() & (squared_norm < 2.0**62))
    return valid_df.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"), *extra_cols
    )


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1)))


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    lists = vectors.combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lists), lengths.max(initial=1)), dtype=np.int64)
    matrix.flat[concat_ranges(np.arange(len(lists)) * matrix.shape[1], lengths)] = (
        lists.flatten().to_numpy()
    )
    return matrix


def bulk_load(block: pa.Table, leaf_rows: int) -> pa.Table:
    """Build one tree top-down and return its pages. Page 0 is the root."""
    vectors = _to_matrix(block["vector"])
    row_ids = block["row"].to_numpy()
    vec_ids = block["vec_id"].to_numpy()
    squared_norms = np.square(vectors).sum(axis=1)
    sphere_radius = math.sqrt(squared_norms.max(initial=1))
    points = (
        np.column_stack(
            [vectors, np.sqrt(squared_norms.max(initial=1) - squared_norms)]
        )
        / sphere_radius
    )

    def compute_distances(members: np.ndarray, centre: int) -> np.ndarray:
        return np.linalg.norm(points[members] - points[centre], axis=1)

    pages, queue = [], [(np.arange(len(block)), None)]
    for page_id, (members, parent) in enumerate(queue):
        is_leaf = len(members) <= leaf_rows
        if is_leaf:
            entries = members
            targets = vec_ids[members]
            radii = np.zeros(len(members))
        else:
            num_clusters = min(
                _FANOUT, math.ceil(1.5 * len(members) / leaf_rows), len(members)
            )
            children = [
                (cluster, _find_medoid(points, cluster))
                for cluster in _partition_points(points, members, num_clusters)
            ]
            entries = np.array([centre for _, centre in children])
            targets = len(queue) + np.arange(len(children))
            radii = np.array([compute_distances(*child).max() for child in children])
            queue += children
        pages.append(
            {
                "tree": block["tree"][0].as_py(),
                "page": page_id,
                "is_leaf": is_leaf,
                "sphere": sphere_radius,
                "row": row_ids[entries],
                "target": targets,
                "vectors": vectors[entries].ravel(),
                "radius": radii,
                "to_parent": (
                    np.zeros(len(entries))
                    if parent is None
                    else compute_distances(entries, parent)
                ),
            }
        )
    return pa.Table.from_pylist(pages)


def _partition_points(
    points: np.ndarray, members: np.ndarray, num_clusters: int
) -> list[np.ndarray]:
    """Cluster points with a few k-means iterations; split evenly if one cluster dominates."""
    member_points = points[members]
    centroids = member_points[
        np.linspace(0, len(member_points) - 1, num_clusters, dtype=int)
    ]
    for _ in range(4):
        labels = (
            member_points @ centroids.T - np.square(centroids).sum(axis=1) / 2
        ).argmax(axis=1)
        unique_labels = np.unique(labels)
        centroids = np.array(
            [member_points[labels == label].mean(axis=0) for label in unique_labels]
        )
    if np.bincount(labels).max() > 0.9 * len(member_points):
        return np.array_split(members[np.argsort(labels, kind="stable")], num_clusters)
    return [members[labels == label] for label in unique_labels]


def _find_medoid(points: np.ndarray, members: np.ndarray) -> int:
    return members[(points[members] @ points[members].mean(axis=0)).argmax()]


class BestFirstSearch:
    """Best-first search for a batch of queries that share one priority queue and each page read.

    ``reach`` is each query's search radius: the distance to its current k-th best result.
    ``computed`` counts the inner products evaluated after pruning.
    """

    def __init__(
        self, pages: list[dict], queries: np.ndarray, query_row_ids: np.ndarray, k: int
    ):
        self.pages, self.own_rows = pages, query_row_ids
        self.scale = (
            np.sqrt(np.square(queries).sum(axis=1).clip(1)) * pages[0]["sphere"]
        )
        # Doubles multiply much faster than integers, and are exact below 2**53.
        self.queries = queries.astype(float) if self.scale.max() < 2**52 else queries
        self.scores = np.full((len(queries), k), _NO_SCORE)
        self.ids = np.zeros((len(queries), k), dtype=np.int64)
        self.reach = np.full(len(queries), np.inf)
        self.computed = 0

    def run(self) -> "BestFirstSearch":
        """Visit pages in order of lower-bound distance until none can improve the results."""
        zeros = np.zeros(len(self.queries))
        queue = [(0.0, 0, np.arange(len(self.queries)), zeros, zeros)]
        while queue and queue[0][0] <= self.reach.max():
            _, page_id, query_indices, lower_bound, parent_distance = heapq.heappop(
                queue
            )
            page = self.pages[page_id]
            is_active = lower_bound <= self.reach[query_indices]
            query_indices = query_indices[is_active]
            # Prune entries using their stored distance to the parent, without reading their vectors.
            entry_bounds = (
                np.abs(parent_distance[is_active, None] - page["to_parent"])
                - page["radius"]
            )
            is_candidate = entry_bounds <= self.reach[query_indices, None]
            query_indices = query_indices[is_candidate.any(axis=1)]
            entries = np.flatnonzero(is_candidate.any(axis=0))
            scores = (self.queries[query_indices] @ page["vectors"][entries].T).astype(
                np.int64
            )
            self.computed += scores.size
            if page["is_leaf"]:
                scores[self.own_rows[query_indices, None] == page["row"][entries]] = (
                    _NO_SCORE
                )
                self._keep_best(query_indices, scores, page["target"][entries])
                continue
            for entry, distance in zip(
                entries, self._distance(query_indices, scores.T), strict=True
            ):
                lower_bound = distance - page["radius"][entry]
                if (in_range := lower_bound <= self.reach[query_indices]).any():
                    child = (
                        page["target"][entry],
                        query_indices[in_range],
                        lower_bound[in_range],
                        distance[in_range],
                    )
                    heapq.heappush(queue, (lower_bound[in_range].min(), *child))
        return self

    def _distance(self, query_indices: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(2 - 2 * (scores / self.scale[query_indices]), 0))

    def _keep_best(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        kth_score = self.scores[query_indices, -1:]
        kth_id = self.ids[query_indices, -1:]
        is_improved = (
            (scores > kth_score) | ((scores == kth_score) & (ids < kth_id))
        ).any(axis=1)
        query_indices = query_indices[is_improved]
        scores = scores[is_improved]
        ids = np.hstack([self.ids[query_indices], np.broadcast_to(ids, scores.shape)])
        scores = np.hstack([self.scores[query_indices], scores])
        top_k = np.lexsort((ids, -scores))[:, : self.scores.shape[1]]
        self.scores[query_indices] = np.take_along_axis(scores, top_k, axis=1)
        self.ids[query_indices] = np.take_along_axis(ids, top_k, axis=1)
        self.reach[query_indices] = (
            self._distance(query_indices, self.scores[query_indices, -1])
            + _DISTANCE_TOLERANCE
        )


def load_pages(page_table: pa.Table) -> list[dict]:
    """Load a tree's pages in page order, converting their entries to NumPy arrays."""
    page_table = page_table.sort_by("page")
    pages = page_table.select(["is_leaf", "sphere"]).to_pylist()
    for page_id, page in enumerate(pages):
        for name in ("row", "target", "vectors", "radius", "to_parent"):
            page[name] = page_table[name][page_id].values.to_numpy()
        page["vectors"] = page["vectors"].reshape(len(page["row"]), -1)
    return pages


def _search_tree(page_table: pa.Table, query_block: pa.Table, k: int) -> pa.Table:
    scores = np.full((len(query_block), k), _NO_SCORE)
    ids = np.zeros_like(scores)
    if len(page_table) and len(query_block):
        pages = load_pages(page_table)
        queries = _to_matrix(query_block["vector"])
        num_dims = pages[0]["vectors"].shape[1]
        queries = np.pad(queries, [(0, 0), (0, num_dims)])[:, :num_dims]
        # Batch queries that start in the same subtree, since they visit the same pages first.
        nearest_subtrees = (queries @ pages[0]["vectors"][:_FANOUT].T).argmax(axis=1)
        for subtree in np.unique(nearest_subtrees):
            in_batch = nearest_subtrees == subtree
            search = BestFirstSearch(
                pages, queries[in_batch], query_block["row"].to_numpy()[in_batch], k
            ).run()
            scores[in_batch], ids[in_batch] = search.scores, search.ids
    query_indices, ranks = np.nonzero(scores != _NO_SCORE)
    return pa.table(
        {
            "query": query_block["query"].take(query_indices),
            "query_id": query_block["vec_id"].take(query_indices),
            "vec_id": ids[query_indices, ranks],
            "score": scores[query_indices, ranks],
        }
    )
