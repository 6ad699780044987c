"""Bloom filter for the corpus operators, with a separate size limit."""

from pyspark.sql import Column, DataFrame

from seriesmart.operators import bloom

MAX_CELLS = bloom.MAX_CELLS


class BloomFilter(bloom.BloomFilter):
    """A size-limited Bloom filter that shares worker memory with texts and models."""

    @classmethod
    def of(
        cls, df: DataFrame, hashes: Column, max_cells: int | None = None
    ) -> "BloomFilter":
        return super().of(df, hashes, max_cells or MAX_CELLS)
