"""Which series of a market move together, by the correlation of their monthly changes.

No self-join compares the series of a market. It is cut into tiles of bounded size, and a task
compares two tiles with a few matrix products.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesmart.functions.numeric import round_half_even
from seriesmart.models.histories import histories
from seriesmart.operators.components import find_component_roots
from seriesmart.operators.dimensions import with_series_attributes
from seriesmart.operators.groups import apply_by_group, with_group_totals
from seriesmart.operators.ordering import SortOrder
from seriesmart.operators.panel import with_monthly_change
from seriesmart.sources.files import checkpointed

MIN_SHARED_MONTHS = 24
TILE_SERIES = 512

# Below this share of its sum of squares, a variance from sums has lost too many digits.
_CONDITIONING_THRESHOLD = 1e-4
_PAIR_BATCH_SIZE = 4096
_SIGNATURE_BITS = 32
_ANGLE_TOLERANCE = 1e-6

TileComparator = Callable[[pa.Table], pa.Table]


def correlate_series(
    panel: DataFrame,
    attributes: DataFrame,
    min_correlation: float = -1.0,
    tile_series: int = TILE_SERIES,
) -> DataFrame:
    """One row per comparable pair in a market: enough shared months, and neither constant there.

    The result grows with the square of a market's size. Pairs below ``min_correlation`` never
    leave their task, so set it for large markets, or use :func:`closest_partners`.
    """

    def pairs(block: pa.Table) -> pa.Table:
        return _build_pair_table(
            block,
            *_find_correlated_pairs(block, min_correlation),
            "series_a",
            "series_b",
        )

    schema = "market string, series_a string, series_b string, month_count long, correlation double"
    return _compare_tile_pairs(
        _assign_hash_tiles(_get_comparable_series(panel, attributes), tile_series),
        pairs,
        schema,
    )


def find_top_correlated(
    panel: DataFrame,
    attributes: DataFrame,
    partners: int = 3,
    tile_series: int = TILE_SERIES,
) -> DataFrame:
    """For each series, the most correlated others of its market by ``place``.

    Correlations that agree to nine decimals tie, and the lesser name then comes first.
    """

    def leaders(block: pa.Table) -> pa.Table:
        first, second, months, correlation = _find_correlated_pairs(block, -1.0)
        both_ways = np.r_[first, second], np.r_[second, first]
        own, other, _, strength = columns = (
            *both_ways,
            np.tile(months, 2),
            np.tile(correlation, 2),
        )
        order = np.lexsort((other, -np.rint(strength * 1e9), own))
        place = np.arange(len(order)) - np.searchsorted(own[order], own[order])
        best = (column[order[place < partners]] for column in columns)
        return _build_pair_table(block, *best, "series_id", "partner_id")

    schema = "market string, series_id string, partner_id string, month_count long, correlation double"
    seats = _assign_hash_tiles(_get_comparable_series(panel, attributes), tile_series)
    found = _compare_tile_pairs(seats, leaders, schema)
    strength = round_half_even(F.col("correlation"), 9)
    ranking = Window.partitionBy("series_id").orderBy(strength.desc(), "partner_id")
    return found.withColumn("place", F.row_number().over(ranking)).filter(
        F.col("place") <= partners
    )


def find_comovement_groups(
    panel: DataFrame,
    attributes: DataFrame,
    min_correlation: float = 0.7,
    tile_series: int = TILE_SERIES,
) -> DataFrame:
    """Group series connected by chains of strong correlation; a group's id is its least name.

    First, similar series share a tile and each tile meets only the next, which is linear work and
    finds most links. Markets of several tiles are then tiled again by the groups found so far. Two
    tiles meet unless they lie in one group or their angles rule a link out, so none is lost.
    """

    def links_among(seats: DataFrame) -> DataFrame:
        def link(block: pa.Table) -> pa.Table:
            first, second, _, _ = _find_correlated_pairs(block, min_correlation)
            roots = _label_components(len(block), first, second)
            names = block["series_id"]
            linked = np.flatnonzero(roots != np.arange(len(block)))
            return pa.table(
                {"node": names.take(linked), "root": names.take(roots[linked])}
            )

        return _compare_tile_pairs(seats, link, "node string, root string")

    series = _get_comparable_series(panel, attributes)
    is_small = F.col("members") <= tile_series
    roots = links_among(_assign_hash_tiles(series.filter(is_small), tile_series))
    large = series.filter(~is_small)
    if not large.isEmpty():
        signed = checkpointed(large.withColumn("signature", _simhash_signature()))
        next_door = F.sequence(F.col("tile") - 1, F.col("tile") + 1)
        tiled = _assign_ordered_tiles(signed, ["market"], ["signature"], tile_series)
        chained = tiled.withColumn("others", next_door)
        early = find_component_roots(links_among(chained))
        late = links_among(
            _assign_candidate_tiles(signed, early, min_correlation, tile_series)
        )
        roots = roots.union(find_component_roots(early.union(late)))

    by_series = roots.withColumnRenamed("node", "series_id")
    members = panel.select("series_id").distinct().join(by_series, "series_id", "left")
    named = members.select(
        "series_id", F.coalesce("root", "series_id").alias("group_id")
    )
    return with_group_totals(checkpointed(named), ["group_id"], group_size=F.count("*"))


def _get_comparable_series(panel: DataFrame, attributes: DataFrame) -> DataFrame:
    """The histories of changes that are long enough, with their market's number of ``members``."""
    changes = histories(with_monthly_change(panel).dropna(subset="change"), "change")
    series = checkpointed(
        with_series_attributes(changes, attributes)
        .filter(
            F.col("market").isNotNull() & (F.array_size("steps") >= MIN_SHARED_MONTHS)
        )
        .select("market", *changes.columns)
    )
    return with_group_totals(series, ["market"], members=F.count("*"))


def _assign_hash_tiles(series: DataFrame, tile_series: int) -> DataFrame:
    """Deal each market into tiles by hash; every ``tile`` is to meet all ``others``."""
    tiles = F.ceil(F.col("members") / tile_series)
    dealt = series.withColumn("tile", F.pmod(F.xxhash64("series_id"), tiles))
    return dealt.repartition("market", "tile").withColumn(
        "others", F.sequence(F.lit(0), tiles - 1)
    )


def _assign_ordered_tiles(
    series: DataFrame, keys: list[str], order: SortOrder, tile_series: int
) -> DataFrame:
    """Cut each group, in the given order, into tiles numbered from 0."""
    order = [*order, "series_id"]
    numbered = apply_by_group(
        series, keys, lambda rows, groups: groups.numbered(rows, order, "tile")
    )
    return numbered.withColumn("tile", F.expr(f"(tile - 1) div {tile_series}"))


def _simhash_signature() -> Column:
    """The sides of random planes on which a history lies; correlated ones tend to agree."""

    def sign(steps: pa.Array, values: pa.Array) -> pa.Array:
        months, changes = _pivot_by_month(steps, values)
        seeds = months.view(np.uint32)
        planes = [
            np.random.default_rng(seed).normal(size=_SIGNATURE_BITS) for seed in seeds
        ]
        sides = np.nan_to_num(changes) @ np.array(planes) > 0
        return pa.array(sides @ (1 << np.arange(_SIGNATURE_BITS)))

    return F.arrow_udf(sign, "long")("steps", "values")


def _assign_candidate_tiles(
    series: DataFrame, roots: DataFrame, min_correlation: float, tile_series: int
) -> DataFrame:
    """Tile markets by their known groups, and list the ``others`` that may hold a new link."""
    rooted = series.join(
        roots.withColumnRenamed("node", "series_id"), "series_id", "left"
    )
    rooted = checkpointed(rooted.withColumn("root", F.coalesce("root", "series_id")))
    sized = with_group_totals(rooted, ["root"], size=F.count("*"))
    # Groups too small for tiles of their own share tiles, under a null root.
    is_large = 8 * F.col("size") > tile_series
    grouped = checkpointed(sized.withColumn("root", F.when(is_large, F.col("root"))))
    cut = _assign_ordered_tiles(
        grouped, ["market", "root"], [F.hash("steps"), "signature"], tile_series
    )
    cut = checkpointed(
        cut.withColumn("name", F.struct("market", "root", "tile")).drop("tile")
    )

    schema = "series_id string, centre array<double>, radius double"
    cones = cut.groupBy("name").applyInArrow(_compute_bounding_cone, schema)
    cones = cones.join(
        cut.select("series_id", "name", "market", "root", "steps"), "series_id"
    )
    cones = checkpointed(_assign_ordered_tiles(checkpointed(cones), ["market"], [], 1))
    earlier = cones.select(
        "market", F.struct("*").alias("a"), F.col("tile").alias("low")
    )
    up_to_own = F.explode(F.sequence(F.lit(0), "tile")).alias("low")
    later = cones.select("market", F.struct("*").alias("b"), up_to_own)

    a, b = F.col("a"), F.col("b")
    products = F.zip_with(a.centre, b.centre, lambda x, y: x * y)
    cosine = F.aggregate(products, F.lit(0.0), lambda total, product: total + product)
    gap = (
        F.acos(F.greatest(F.least(cosine, F.lit(1.0)), F.lit(-1.0)))
        - a.radius
        - b.radius
    )
    too_far = (a.steps == b.steps) & (
        gap > np.arccos(min_correlation) + _ANGLE_TOLERANCE
    )
    is_settled = ((a.root == b.root) | too_far).eqNullSafe(True)
    pairs = earlier.join(later, ["market", "low"]).filter(~is_settled)
    ends = pairs.select(
        F.stack(F.lit(2), a["name"], a.tile, b.tile, b["name"], b.tile, a.tile)
    )
    ends = ends.toDF("name", "tile", "other").groupBy("name", "tile")
    return cut.join(ends.agg(F.collect_set("other").alias("others")), "name")


def _compute_bounding_cone(tile: pa.Table) -> pa.Table:
    """A direction, and the angle around it that holds all histories of a tile.

    Correlations are cosines only over equal months, so a tile with mixed ones has no bound.
    """
    _, changes = _pivot_by_month(
        tile["steps"].combine_chunks(), tile["values"].combine_chunks()
    )
    with np.errstate(all="ignore"):
        changes -= changes.mean(axis=1, keepdims=True)
        changes /= np.linalg.norm(changes, axis=1, keepdims=True)
        centre = changes.sum(axis=0) / np.linalg.norm(changes.sum(axis=0))
        radius = np.nan_to_num(
            np.arccos((changes @ centre).clip(-1, 1)).max(), nan=np.inf
        )
    return pa.table(
        {"series_id": tile["series_id"][:1], "centre": [centre], "radius": [radius]}
    )


def _compare_tile_pairs(
    seats: DataFrame, compare: TileComparator, schema: str
) -> DataFrame:
    """Call ``compare`` on each ``tile`` together with each of its ``others``, sorted by name."""
    columns = "market", "series_id", "steps", "values", "tile"
    meetings = seats.select(*columns, F.explode("others").alias("other")).select(
        *columns,
        F.least("tile", "other").alias("low"),
        F.greatest("tile", "other").alias("high"),
    )
    blocks = meetings.groupBy("market", "low", "high")
    return blocks.applyInArrow(
        lambda block: compare(block.sort_by("series_id")), schema
    )


def _build_pair_table(
    block: pa.Table,
    first: np.ndarray,
    second: np.ndarray,
    months: np.ndarray,
    correlation: np.ndarray,
    *names: str,
) -> pa.Table:
    pair = block["series_id"].take(first), block["series_id"].take(second)
    columns = [block["market"].take(first), *pair, months, correlation]
    return pa.table(columns, ["market", *names, "month_count", "correlation"])


def _pivot_by_month(steps: pa.Array, values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The months of some histories, and a matrix of their changes with NaN for the missing."""
    months, column = np.unique(steps.flatten().to_numpy(), return_inverse=True)
    changes = np.full((len(steps), len(months)), np.nan)
    changes[steps.value_parent_indices().to_numpy(), column] = (
        values.flatten().to_numpy()
    )
    # Centring on the median keeps sums small despite outliers, and makes constants exactly 0.
    return months, changes - np.nanmedian(changes, axis=1, keepdims=True)


def _find_correlated_pairs(
    block: pa.Table, min_correlation: float
) -> tuple[np.ndarray, ...]:
    """Lesser row, greater row, shared months and correlation of the block's qualifying pairs."""
    _, changes = _pivot_by_month(
        block["steps"].combine_chunks(), block["values"].combine_chunks()
    )
    tile = block["tile"].to_numpy()
    low = block["low"][0].as_py()
    high = block["high"][0].as_py()
    left = np.flatnonzero(tile == low)
    right = np.flatnonzero(tile == high)
    shared, correlation = _pairwise_correlations(changes[left], changes[right])
    qualifies = correlation >= min_correlation
    i, j = np.nonzero(np.triu(qualifies, 1) if low == high else qualifies)
    first = np.minimum(left[i], right[j])
    second = np.maximum(left[i], right[j])
    return first, second, shared[i, j].astype(np.int64), correlation[i, j]


def _pairwise_correlations(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Shared months and Pearson correlation over them; NaN where two rows aren't comparable."""
    has_x = 1.0 - np.isnan(left)
    has_y = 1.0 - np.isnan(right).T
    x, y = np.nan_to_num(left), np.nan_to_num(right).T
    shared = has_x @ has_y
    sum_x = x @ has_y
    sum_y = has_x @ y
    squares_x, squares_y = x**2 @ has_y, has_x @ y**2
    comparable = (shared >= MIN_SHARED_MONTHS) & (squares_x > 0) & (squares_y > 0)
    with np.errstate(divide="ignore", invalid="ignore"):
        spread_x = squares_x - sum_x**2 / shared
        spread_y = squares_y - sum_y**2 / shared
        correlation = (x @ y - sum_x * sum_y / shared) / np.sqrt(spread_x * spread_y)
        precise = (
            np.minimum(spread_x / squares_x, spread_y / squares_y)
            > _CONDITIONING_THRESHOLD
        )
        doubtful = np.argwhere(comparable & ~precise)
        for start in range(0, len(doubtful), _PAIR_BATCH_SIZE):
            i, j = doubtful[start : start + _PAIR_BATCH_SIZE].T
            correlation[i, j] = _row_correlations(np.stack([left[i], right[j]]))
    return shared, np.where(comparable, correlation.clip(-1, 1), np.nan)


def _row_correlations(pairs: np.ndarray) -> np.ndarray:
    """Row by row between two matrices, centred on the shared months; NaN if either is constant."""
    pairs[:, np.isnan(pairs).any(axis=0)] = np.nan
    pairs -= np.nanmax(pairs, axis=2, keepdims=True)
    x, y = np.nan_to_num(pairs - np.nanmean(pairs, axis=2, keepdims=True))
    return np.vecdot(x, y) / np.sqrt(np.vecdot(x, x) * np.vecdot(y, y))


def _label_components(count: int, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """For each of ``count`` rows, the least row that the links connect it to."""
    roots = np.arange(count)
    while (roots[first] != roots[second]).any():
        lesser = np.minimum(roots[first], roots[second])
        np.minimum.at(roots, first, lesser)
        np.minimum.at(roots, second, lesser)
        roots = roots[roots]
    return roots
