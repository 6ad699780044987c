"""Near-duplicate document clustering using min-max hashing (Ji et al., 2013).

Each permutation of the shingles gives two signature values, its minimum and its maximum, so half
as many permutations are needed as for plain MinHash. Documents that share an LSH band are
candidates, and every edge is verified on the full sets. Candidate pairs are never materialised:

1. Documents with identical shingle sets are deduplicated into one *node*.
2. All buckets with the same minimum node form a candidate *pool*. Each pool is partitioned into
   *tiles* of bounded size. A task compares the sets in a tile and returns only a spanning forest.
3. Multi-tile pools get a second pass to find edges between different components. A prefix filter
   prunes nodes that have no such edge, e.g. those that only share boilerplate, and tiles of a
   pool's largest component aren't compared with each other. Neither optimisation reduces recall.
"""

import hashlib
import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesmart.llm.counts import is_frequent
from seriesmart.llm.joins import (
    select_keyed_text,
    join_on_document_key,
    skew_join,
    with_totals,
)
from seriesmart.llm.words import (
    Tokeniser,
    Words,
    combine_hashes,
    factorise,
    map_words,
    non_blanks,
    concat_ranges,
)
from seriesmart.operators.components import find_component_roots
from seriesmart.operators.groups import lookup_join, with_group_totals
from seriesmart.sources.files import checkpointed, checkpoint_narrow_rows

# A node's weight is its shingle count plus this overhead, which caps the short texts per tile.
_NODE_OVERHEAD = 512
_MATRIX_CELLS = 2**22
# Limit on the frequent shingles sent to tasks. Omitted ones only weaken the prefix filter.
_COMMON_SHINGLES = 2**18


@dataclass(frozen=True)
class MinMaxHashing:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of
    at least ``percent``. The number of bands, each of ``band_rows`` values, is chosen so that a
    pair exactly at the threshold is missed with a probability below ``miss_rate``.
    ``tile_weight`` is the approximate number of shingles per tile.
    """

    percent: int = 80
    shingle_words: int = 5
    band_rows: int = 6
    miss_rate: float = 1e-6
    tile_weight: int = 2**17
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.percent <= 100:
            raise ValueError("the similarity must be above 0 and at most 100 percent")

    @property
    def permutations(self) -> int:
        """Number of permutations. Every ``band_rows`` of them give a min band and a max band."""
        band_miss_rate = max(1 - (self.percent / 100) ** self.band_rows, self.miss_rate)
        return self.band_rows * math.ceil(
            math.log(self.miss_rate) / math.log(band_miss_rate) / 2
        )

    def shingle_sets(self, words: Words) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text.

        A non-blank text with fewer than ``shingle_words`` words produces a single shingle.
        """
        width = self.shingle_words
        starts = words.bounds[:-1] + width * np.arange(len(words.counts))
        length = len(words.hashes) + width * len(words.counts)
        padded = np.zeros(length + width, dtype=np.uint64)
        padded[concat_ranges(starts, words.counts)] = words.hashes
        shingles = combine_hashes(
            *(padded[offset : offset + length] for offset in range(width))
        )
        ends = starts + np.maximum(words.counts - width + 1, words.counts > 0)
        return [
            _sorted_unique(shingles[start:end])
            for start, end in zip(starts, ends, strict=True)
        ]

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one signature row per non-empty set: all its minima, then all its maxima."""
        num_perms = self.permutations
        signatures = np.empty((2 * num_perms, len(sets)), dtype=np.uint32)
        if not sets:
            return signatures.T
        values = np.concatenate(sets).astype(np.uint32)
        offsets = np.cumsum([0, *map(len, sets[:-1])])
        # The values are already hashes, so an odd multiplier is a good enough permutation.
        multipliers = (
            np.random.default_rng(self.seed).integers(
                2**32, size=num_perms, dtype=np.uint32
            )
            | 1
        )
        permuted = np.empty_like(values)
        for i, multiplier in enumerate(multipliers):
            np.multiply(values, multiplier, out=permuted)
            signatures[i] = np.minimum.reduceat(permuted, offsets)
            signatures[num_perms + i] = np.maximum.reduceat(permuted, offsets)
        return signatures.T

    def buckets(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one LSH bucket hash per band for each non-empty set."""
        num_bands = 2 * self.permutations // self.band_rows
        bands = (
            self.signatures(sets)
            .astype(np.uint64)
            .reshape(len(sets), num_bands, self.band_rows)
        )
        return combine_hashes(
            *np.moveaxis(bands, 2, 0), np.arange(num_bands, dtype=np.uint64)
        ).view(np.int64)


def find_near_duplicate_groups(
    docs: DataFrame, method: MinMaxHashing = MinMaxHashing()
) -> DataFrame:
    """Assign each document to a connected component of near duplicates.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and
    ``text_hash``.

    Text is split on ASCII whitespace, with A-Z lower-cased. ``component_id`` is the minimum id in
    the component, and the document with that id is marked ``kept``. A null or blank text has no
    shingles and forms its own group. Duplicate rows get the same result. A null id is only used as
    the ``component_id`` if its group has no other id.
    """
    signatures = checkpointed(_compute_signatures(docs, method))
    nodes = checkpointed(_deduplicate_shingle_sets(signatures))
    pools = checkpoint_narrow_rows(_build_candidate_pools(nodes))
    candidates = nodes.join(pools, "node", "left_semi").select(
        "node", "doc_id", "text_hash"
    )
    texts = join_on_document_key(
        docs.select("doc_id", "text"), checkpoint_narrow_rows(candidates), "inner"
    )
    texts = checkpointed(texts.select("node", "text").dropDuplicates(["node"]))

    num_tiles = _tile_count(F.lit(True), method.tile_weight)
    pools = checkpoint_narrow_rows(with_totals(pools, ["pool"], tiles=num_tiles))
    roots = find_component_roots(
        _confirm(_assign_first_pass_tiles(pools), texts, method), with_totals
    )

    multi_tile_pools = pools.filter(F.col("tiles") > 1)
    if not multi_tile_pools.isEmpty():
        assignments = _assign_second_pass_tiles(
            _find_unresolved_nodes(multi_tile_pools, roots, texts, method), method
        )
        second_pass_edges = _confirm(checkpoint_narrow_rows(assignments), texts, method)
        roots = find_component_roots(roots.unionByName(second_pass_edges), with_totals)

    labelled = lookup_join(
        signatures.drop("buckets"),
        _assign_component_ids(nodes, roots),
        ["digest"],
        "left",
    )
    component_id = F.coalesce("least_id", "doc_id")
    return labelled.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame, method: MinMaxHashing = MinMaxHashing()
) -> DataFrame:
    """Keep one document per near-duplicate group, with all columns. Blank texts are all kept."""
    groups = find_near_duplicate_groups(docs, method).filter(F.col("n_shingles") > 0)
    key_counts = groups.groupBy("doc_id", "text_hash", "kept").count()
    duplicate_keys = checkpoint_narrow_rows(
        key_counts.filter(~F.col("kept") | (F.col("count") > 1))
    )
    unique_docs = join_on_document_key(docs, duplicate_keys, "left_anti")
    kept_keys = duplicate_keys.filter("kept")
    if kept_keys.isEmpty():
        return unique_docs
    exact_duplicates = join_on_document_key(docs, kept_keys, "left_semi")
    return unique_docs.union(exact_duplicates.dropDuplicates(["doc_id", "text"]))


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _compute_signatures(docs: DataFrame, method: MinMaxHashing) -> DataFrame:
    def hash_chunk(chunk: pa.RecordBatch, words: Words) -> dict:
        sets = method.shingle_sets(words)
        buckets = method.buckets([shingles for shingles in sets if len(shingles)])
        offsets = np.cumsum([0, *(words.counts > 0)]) * buckets.shape[1]
        return {
            "doc_id": chunk["doc_id"],
            "text_hash": chunk["text_hash"],
            "n_shingles": [len(shingles) for shingles in sets],
            "digest": [hashlib.sha256(shingles).digest()[:16] for shingles in sets],
            "buckets": pa.ListArray.from_arrays(offsets, buckets.ravel()),
        }

    schema = "doc_id long, text_hash long, n_shingles long, digest binary, buckets array<long>"
    return map_words(select_keyed_text(docs), non_blanks, hash_chunk, schema)


def _deduplicate_shingle_sets(signatures: DataFrame) -> DataFrame:
    """Create one node per distinct shingle set, represented by the document with the minimum id."""
    doc = F.struct(F.isnull("doc_id"), "doc_id", "text_hash", "n_shingles", "buckets")
    representatives = (
        signatures.filter(F.col("n_shingles") > 0)
        .groupBy("digest")
        .agg(F.min(doc).alias("it"))
    )
    columns = ("it.doc_id", "it.text_hash", "it.n_shingles", "it.buckets")
    return representatives.select(
        F.monotonically_increasing_id().alias("node"), "digest", *columns
    )


def _build_candidate_pools(nodes: DataFrame) -> DataFrame:
    """Group the nodes of multi-node buckets into pools keyed by each bucket's minimum node."""
    banded = nodes.select("node", "n_shingles", F.explode("buckets").alias("bucket"))
    pooled = with_group_totals(
        banded, ["bucket"], pool=F.min("node"), members=F.count("*")
    )
    return (
        pooled.filter(F.col("members") > 1)
        .select("pool", "node", "n_shingles")
        .distinct()
    )


def _tile_count(condition: Column, tile_weight: int) -> Column:
    weight = F.sum(F.when(condition, F.col("n_shingles") + _NODE_OVERHEAD).otherwise(0))
    return F.least(F.ceil(weight / tile_weight), F.count_if(condition))


def _assign_first_pass_tiles(pools: DataFrame) -> DataFrame:
    """Hash-partition each pool into tiles, replicating its minimum node to every tile."""
    tile = F.pmod(F.xxhash64("node", "pool"), "tiles")
    node_and_leader = F.explode(F.array("node", "pool")).alias("node")
    non_leaders = pools.filter(F.col("node") != F.col("pool"))
    return non_leaders.select(
        F.xxhash64("pool", tile).alias("meeting"), node_and_leader
    ).distinct()


def _find_unresolved_nodes(
    pools: DataFrame, roots: DataFrame, texts: DataFrame, method: MinMaxHashing
) -> DataFrame:
    """Return the pool members that may still match another component, each with its ``root``.

    Pools whose minimum nodes share a component are merged, so their members are compared only once.
    """
    members = pools.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    pool_roots = members.filter(F.col("node") == F.col("pool")).selectExpr(
        "pool", "root AS merged"
    )
    merged = skew_join(
        members, checkpoint_narrow_rows(pool_roots), ["pool"], F.hash("node")
    )
    merged = merged.selectExpr("merged AS pool", "node", "root", "n_shingles")
    members = checkpoint_narrow_rows(merged.distinct())

    primary_pools = members.groupBy("node", "root").agg(F.min("pool").alias("pool"))
    prefixes = checkpointed(
        _build_shingle_prefixes(
            texts.join(primary_pools, "node").orderBy("pool", "node"), method
        )
    )
    spans_components = F.min("root") < F.max("root")
    shared_shingles = with_totals(
        prefixes, ["shingle"], crosses=spans_components
    ).filter("crosses")
    return checkpoint_narrow_rows(
        members.join(shared_shingles.select("node").distinct(), "node")
    )


def _build_shingle_prefixes(texts: DataFrame, method: MinMaxHashing) -> DataFrame:
    """Return each node's prefix-filter shingles: one more than a matching set may be missing.

    All nodes use the same shingle order, so the prefixes of matching nodes must overlap (Chaudhuri,
    Ganti and Kaushik, 2006). Shingles that are frequent among neighbouring rows sort last.
    """

    def count_frequent_shingles(_: pa.RecordBatch, words: Words) -> dict:
        shingles, counts = np.unique(
            np.concatenate(method.shingle_sets(words)), return_counts=True
        )
        return {
            "shingle": shingles[counts > 3].view(np.int64),
            "uses": counts[counts > 3],
        }

    texts = checkpointed(texts)
    partial_counts = map_words(
        texts, non_blanks, count_frequent_shingles, "shingle long, uses long"
    )
    totals = checkpoint_narrow_rows(
        partial_counts.groupBy("shingle").agg(F.sum("uses").alias("uses"))
    )
    frequent = totals.filter(
        is_frequent(totals, F.col("uses"), _COMMON_SHINGLES)
    ).toArrow()
    # Append the maximum hash as a sentinel so that searchsorted always returns a valid index.
    common = np.sort(np.append(frequent["shingle"].to_numpy(), -1).view(np.uint64))

    def select_prefix(shingles: np.ndarray) -> np.ndarray:
        is_common = common[np.searchsorted(common, shingles)] == shingles
        length = len(shingles) * (100 - method.percent) // 100 + 1
        return shingles[np.argsort(is_common, kind="stable")[:length]]

    def explode_prefixes(chunk: pa.RecordBatch, words: Words) -> dict:
        prefixes = list(map(select_prefix, method.shingle_sets(words)))
        row_indices = np.repeat(np.arange(len(prefixes)), list(map(len, prefixes)))
        node_columns = {
            name: chunk[name].take(row_indices) for name in ("node", "root")
        }
        return node_columns | {"shingle": np.concatenate(prefixes).view(np.int64)}

    return map_words(
        texts, non_blanks, explode_prefixes, "node long, root long, shingle long"
    )


def _assign_second_pass_tiles(members: DataFrame, method: MinMaxHashing) -> DataFrame:
    """Pair tiles so that nodes outside a pool's largest component are compared with all others."""

    def count_tiles(condition: Column) -> Column:
        """Use larger tiles once there are many, since a text is replicated for each tile pair."""
        capped_count = F.least(_tile_count(condition, method.tile_weight), F.lit(8))
        return F.greatest(capped_count, _tile_count(condition, 4 * method.tile_weight))

    sizes = members.groupBy("pool", "root").count()
    largest_components = sizes.groupBy("pool").agg(
        F.max(F.struct("count", "root"))["root"].alias("main")
    )
    members = skew_join(
        members, checkpoint_narrow_rows(largest_components), ["pool"], F.hash("node")
    )
    is_outer = F.col("root") != F.col("main")
    tile_counts = {"outer": count_tiles(is_outer), "inner": count_tiles(~is_outer)}
    tiled = with_totals(members, ["pool"], **tile_counts).filter(F.col("outer") > 0)

    node_hash = F.xxhash64("node")
    num_outer = F.col("outer")
    num_inner = F.col("inner")
    tile = F.when(is_outer, F.pmod(node_hash, num_outer)).otherwise(
        num_outer + F.pmod(node_hash, num_inner)
    )
    other_tiles = F.sequence(
        F.lit(0), F.when(is_outer, num_outer + num_inner).otherwise(num_outer) - 1
    )
    tile_pairs = tiled.select(
        "pool", "node", tile.alias("tile"), F.explode(other_tiles).alias("other")
    )
    group_id = F.xxhash64("pool", F.least("tile", "other"), F.greatest("tile", "other"))
    return tile_pairs.select(group_id.alias("meeting"), "node")


def _confirm(seats: DataFrame, texts: DataFrame, method: MinMaxHashing) -> DataFrame:
    """Verify candidates on their full shingle sets and return ``(node, root)`` edges.

    ``seats`` assigns nodes to comparison groups, keyed by ``meeting``. Within a group, each node
    is linked to the minimum node of its connected component.
    """

    def find_edges(batches):
        tokeniser = Tokeniser(non_blanks)
        current_group, sets, edges = None, {}, []
        for batch in batches:
            group_ids = batch["meeting"].to_pylist()
            nodes = batch["node"].to_pylist()
            for rows, words in tokeniser.chunks(batch["text"]):
                records = zip(
                    group_ids[rows],
                    nodes[rows],
                    method.shingle_sets(words),
                    strict=True,
                )
                for group_id, node, shingles in records:
                    if group_id != current_group:
                        edges += _find_spanning_edges(sets, method.percent)
                        current_group, sets = group_id, {}
                    sets[node] = shingles
            yield _edges_to_batch(edges)
            edges = []
        yield _edges_to_batch(_find_spanning_edges(sets, method.percent))

    candidates = lookup_join(seats, texts, ["node"], "inner")
    sorted_candidates = candidates.repartition("meeting").sortWithinPartitions(
        "meeting", "node"
    )
    return sorted_candidates.mapInArrow(find_edges, "node long, root long")


def _edges_to_batch(edges: list[tuple[int, int]]) -> pa.RecordBatch:
    nodes, roots = np.array(edges, dtype=np.int64).reshape(-1, 2).T
    return pa.record_batch({"node": nodes, "root": roots})


def _find_spanning_edges(
    sets: dict[int, np.ndarray], percent: int
) -> list[tuple[int, int]]:
    """Link each node to the minimum node of its local component. Keys must be in ascending order."""
    if len(sets) < 2:
        return []
    nodes = list(sets)
    sizes = np.array([len(shingles) for shingles in sets.values()])
    overlap = _intersection_sizes(np.concatenate(list(sets.values())), sizes)
    # Test 100 * overlap >= percent * union, rearranged to avoid allocating more matrices.
    overlap *= 100 + percent
    overlap -= percent * sizes
    adjacency = overlap >= percent * sizes[:, None]

    labels = np.arange(len(nodes), dtype=np.min_scalar_type(len(nodes)))
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if np.array_equal(min_labels, labels):
            return [
                (nodes[i], nodes[label]) for i, label in enumerate(labels) if i != label
            ]
        labels = min_labels[min_labels]


def _intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes by blockwise multiplication of the 0/1 incidence matrix.

    Only off-diagonal entries are meaningful.
    """
    _, codes = factorise(shingles)
    is_shared = np.bincount(codes) > 1
    entries = np.flatnonzero(is_shared[codes])
    rows = np.repeat(np.arange(len(sizes)), sizes)[entries]
    columns = (np.cumsum(is_shared) - 1)[codes[entries]]

    overlap = np.zeros((len(sizes), len(sizes)), dtype=np.int64)
    width = int(is_shared.sum())
    for start, end in pairwise([*range(0, width, _MATRIX_CELLS // len(sizes)), width]):
        in_block = (columns >= start) & (columns < end)
        incidence = np.zeros((len(sizes), end - start), dtype=np.float32)
        incidence[rows[in_block], columns[in_block] - start] = 1
        np.add(overlap, incidence @ incidence.T, out=overlap, casting="unsafe")
    return overlap


def _assign_component_ids(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Map each shingle set's ``digest`` to the minimum ``doc_id`` in its component."""
    children = nodes.select("node", "doc_id").join(roots, "node")
    min_child_ids = children.groupBy("root").agg(F.min("doc_id").alias("below"))
    root_docs = nodes.select(F.col("node").alias("root"), "doc_id")
    min_id = F.least("below", "doc_id").alias("id")
    ids_by_root = checkpoint_narrow_rows(
        min_child_ids.join(root_docs, "root").select("root", min_id)
    )
    ids_by_node = (
        skew_join(roots, ids_by_root, ["root"], F.hash("node"))
        .select("node", "id")
        .union(ids_by_root)
    )
    labelled = nodes.join(ids_by_node, "node", "left")
    return labelled.select("digest", F.coalesce("id", "doc_id").alias("least_id"))
