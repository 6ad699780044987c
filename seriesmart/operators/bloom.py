"""A size-bounded Bloom filter, built with Spark and used to prefilter rows before joins."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One 64-bit cell per hash, capped at 32 MiB. A fuller filter only has a higher false positive
# rate: about 1% at ten million hashes, and a third at a hundred million.
MAX_CELLS = 2**22


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set of 64-bit hashes, with false positives but no false negatives.

    A hash's low bits select a cell, and its two highest six-bit groups each set one bit in it.
    """

    cells: np.ndarray

    @classmethod
    def of(
        cls, table: DataFrame, hashes: Column, max_cells: int = MAX_CELLS
    ) -> "BloomFilter":
        """Build a filter from a non-null hash of each row of a materialised table."""
        num_cells = min(1 << table.count().bit_length(), max_cells)
        bitmask = F.expr(
            "shiftleft(1L, int(hash >>> 58)) | shiftleft(1L, int(hash >>> 52) & 63)"
        )
        cell_index = F.col("hash").bitwiseAND(num_cells - 1).alias("cell")
        by_cell = table.select(hashes.alias("hash")).groupBy(cell_index)
        cell_masks = by_cell.agg(F.bit_or(bitmask).alias("flags")).toArrow()
        cells = np.zeros(num_cells, dtype=np.int64)
        cells[cell_masks["cell"].to_numpy()] = cell_masks["flags"].to_numpy()
        return cls(cells.view(np.uint64))

    def admits(self, hashes: np.ndarray) -> np.ndarray:
        """Return whether the filter might contain each unsigned hash."""
        cells = self.cells.take(hashes.view(np.int64) & (len(self.cells) - 1))
        return (
            (cells >> (hashes >> 58)) & (cells >> ((hashes >> 52) & 63)) & 1
        ).astype(bool)

    def condition(self, hashes: Column) -> Column:
        """Return :meth:`admits` as a boolean column. Only the hashes are sent to Python."""

        def might_contain(batch: pa.Array) -> pa.Array:
            return pa.array(self.admits(batch.to_numpy().view(np.uint64)))

        return F.arrow_udf(might_contain, "boolean")(hashes)
