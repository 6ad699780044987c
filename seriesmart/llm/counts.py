"""Select the most frequent rows of a counts table without a global sort."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_frequent(counts: DataFrame, frequency: Column, max_rows: int) -> Column:
    """Return a predicate for the lowest frequency threshold that keeps at most ``max_rows`` rows.

    ``counts`` should already be materialised.
    """
    # Safe to collect: the number of distinct frequencies is below sqrt(2 * their sum).
    for value, n_rows in sorted(
        counts.groupBy(frequency).count().collect(), reverse=True
    ):
        max_rows -= n_rows
        if max_rows < 0:
            return frequency > value
    return F.lit(True)
