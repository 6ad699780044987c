"""A uniform shuffle into shards of exact sizes, by a communication matrix (Gustedt, 2003).

The input is seen as *blocks* of consecutive rows, and every shard as a few *segments* of fixed
size. How many rows each block sends to each segment is drawn from the distribution that a uniform
permutation would give, the multivariate hypergeometric one. A block permutes its rows to decide
which go where, one shuffle exchanges them, and each segment permutes what it received.

Nobody holds the matrix: a task derives the row of its block from the seed and the block sizes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesmart.sources.files import checkpointed

# A block is an input partition, or about a million rows of a larger one.
_BLOCK_BITS = 20
# Several segments per block keep the tasks even, although segments are dealt to them by hash.
_SEGMENTS_PER_BLOCK = 8


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add to every row its ``shard``, from 0, and its ``slot`` there, gapless from 0.

    Shards differ by one row at most, the first ones being the larger, and every arrangement is
    equally likely. No value is looked at, so nulls, long texts and repeated rows are rows like any
    other; with fewer rows than shards, the last shards stay empty. The same partitions in the same
    order give the same result for a seed. They are stored first, so that a task that has to be
    repeated sees the rows as it did before.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    place = F.monotonically_increasing_id().alias("place")
    pinned = checkpointed(
        rows.drop("shard", "slot").select(F.struct("*").alias("row"), place)
    )
    block = F.shiftright("place", _BLOCK_BITS).alias("block")
    blocks = pinned.groupBy(block).count().toArrow().sort_by("block")

    route = _assign_segment(
        blocks["block"].to_numpy(), blocks["count"].to_numpy(), shards, seed
    )
    routed = pinned.withColumn("to", route).select(
        "row", "place", "to.shard", "to.first_slot"
    )
    second_permutation = F.xxhash64("place", F.lit(seed)), "place"
    segment = Window.partitionBy("shard", "first_slot").orderBy(*second_permutation)
    slot = F.col("first_slot") + F.row_number().over(segment) - 1
    return routed.withColumn("slot", slot).select("row.*", "shard", "slot")


def sample_multivariate_hypergeometric(
    rng: np.random.Generator, urn: np.ndarray, size: int
) -> np.ndarray:
    """A multivariate hypergeometric draw from an urn of any size; NumPy's own ends at 1e9 balls.

    Balls are taken or put back by independent coin flips until the number is right. No step
    favours any ball, so every subset of that size is equally likely.
    """
    taken = np.zeros_like(urn)
    while missing := size - taken.sum():
        pool = urn - taken if missing > 0 else taken
        taken += np.sign(missing) * rng.binomial(pool, abs(missing) / pool.sum())
    return taken


def sample_block_allocation(
    block: int, sizes: np.ndarray, capacities: np.ndarray, seed: int
) -> np.ndarray:
    """How many rows one block sends to each segment.

    The blocks are halved again and again, and each time the first half draws its part of the
    places. A draw is seeded by its range of blocks, so all tasks agree on it.
    """
    first, end, places = 0, len(sizes), capacities
    while end - first > 1:
        middle = (first + end) // 2
        rng = np.random.default_rng([seed, first, end])
        drawn = sample_multivariate_hypergeometric(
            rng, places, sizes[first:middle].sum()
        )
        if block < middle:
            end, places = middle, drawn
        else:
            first, places = middle, places - drawn
    return places


def _split_evenly(totals: np.ndarray, parts: int) -> np.ndarray:
    return totals[..., None] // parts + (np.arange(parts) < totals[..., None] % parts)


def _assign_segment(
    blocks: np.ndarray, sizes: np.ndarray, shards: int, seed: int
) -> Column:
    """The segment of the row at ``place``, as its ``shard`` and ``first_slot``."""
    per_shard = _SEGMENTS_PER_BLOCK * len(blocks) // shards + 1

    def route(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        capacities = _split_evenly(_split_evenly(sizes.sum(), shards), per_shard)
        first_slots = (np.cumsum(capacities, axis=1) - capacities).ravel()
        current, permuted = None, None
        for batch in batches:
            row_blocks, indices = np.divmod(batch.to_numpy(), 1 << _BLOCK_BITS)
            segments = np.empty(len(batch), dtype=np.int64)
            for block in np.searchsorted(blocks, np.unique(row_blocks)):
                if block != current:
                    sent = sample_block_allocation(
                        block, sizes, capacities.ravel(), seed
                    )
                    rng = np.random.default_rng([seed, block, block + 1])
                    current = block
                    permuted = rng.permutation(np.arange(len(sent)).repeat(sent))
                own = row_blocks == blocks[block]
                segments[own] = permuted[indices[own]]
            columns = [(segments // per_shard).astype(np.int32), first_slots[segments]]
            yield pa.StructArray.from_arrays(columns, ["shard", "first_slot"])

    return F.arrow_udf(route, "shard int, first_slot long")("place")
