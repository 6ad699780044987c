"""Per-group windows, aggregates and lookups that stay parallel under data skew.

A window sends each group to a single task, and one series or market may hold a third of a table.
:func:`apply_by_group` detects such groups and runs the same transformation twice: with plain
windows over the regular groups, and with :class:`SkewedGroupOps` over the skewed ones. Both
implementations produce the same rows.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F

from seriesmart.operators.ordering import SortOrder, with_global_row_number
from seriesmart.sizing import (
    min_block_rows,
    max_group_rows,
    shuffle_partitions,
    get_partition_count,
)
from seriesmart.sources.files import checkpointed

# Bounds the size of every broadcast in this module. A group outside the largest 10,000 holds less
# than one ten-thousandth of the rows, and is not split.
MAX_SPLIT_GROUPS = 10_000

WindowColumnsFn = Callable[[WindowSpec], dict[str, Column]]


class GroupOps:
    """Per-group operations for groups that fit in one task. They share a single shuffle."""

    def __init__(self, keys: Sequence[str]):
        self.keys = list(keys)

    def subgroups(self, rows: DataFrame, *keys: str) -> GroupedData:
        """Group by additional keys within each group."""
        return rows.repartition(*self.keys).groupBy(*self.keys, *keys)

    def frames(
        self,
        rows: DataFrame,
        order: SortOrder,
        columns: WindowColumnsFn,
        preceding: int,
        following: int = 0,
    ) -> DataFrame:
        """Add window columns whose frames stay within ``preceding`` and ``following`` rows."""
        return rows.withColumns(columns(self._window().orderBy(*order)))

    def blocks(
        self, rows: DataFrame, order: SortOrder, preceding: int, following: int = 0
    ) -> DataFrame:
        """Assign a ``_block`` with complete window frames; ``_own`` is false for overlap rows."""
        return rows.withColumns(
            {"_block": F.lit(0).cast("bigint"), "_own": F.lit(True)}
        )

    def headed(self, blocks: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Put each group's lookup values in the first row of each of its blocks, without a join.

        The lookup rows are unioned in, with nulls in the sort columns so that they sort first.
        """
        header_rows = lookup_df.withColumns({"_block": F.lit(0), "_own": F.lit(False)})
        return blocks.unionByName(header_rows, allowMissingColumns=True)

    def numbered(self, rows: DataFrame, order: SortOrder, name: str) -> DataFrame:
        """Add a 1-based row number within each group."""
        row_number = F.row_number().over(self._window().orderBy(*order))
        return rows.withColumn(name, row_number.cast("bigint"))

    def totals(self, rows: DataFrame, **aggregates: Column) -> DataFrame:
        """Add group-level aggregates to each row."""
        return rows.withColumns(
            {
                name: aggregate.over(self._window())
                for name, aggregate in aggregates.items()
            }
        )

    def lookup(
        self, rows: DataFrame, lookup_df: DataFrame, how: str = "left"
    ) -> DataFrame:
        """Join a lookup table that has at most one row per group."""
        return rows.join(lookup_df, self.keys, how)

    def median(self, rows: DataFrame, column: str, name: str) -> DataFrame:
        """Add the exact median of a non-null column. It is sort-based, so it can spill to disk."""
        ranked = self.totals(self.numbered(rows, [column], "_rank"), _size=F.count("*"))
        is_middle = F.abs(2 * F.col("_rank") - F.col("_size") - 1) <= 1
        median = F.avg(F.when(is_middle, F.col(column)))
        return self.totals(ranked, **{name: median}).drop("_rank", "_size")

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys)


class SkewedGroupOps(GroupOps):
    """Skew-aware :class:`GroupOps` for at most ``MAX_SPLIT_GROUPS`` groups of any size."""

    def __init__(self, keys: Sequence[str], is_member: Column, size: int):
        super().__init__(keys)
        self.is_member = is_member
        self.size = size

    def subgroups(self, rows: DataFrame, *keys: str) -> GroupedData:
        return rows.groupBy(*self.keys, *keys)

    def frames(
        self,
        rows: DataFrame,
        order: SortOrder,
        columns: WindowColumnsFn,
        preceding: int,
        following: int = 0,
    ) -> DataFrame:
        blocks = self.blocks(rows, order, preceding, following)
        repartitioned = blocks.repartition(
            get_partition_count(rows.sparkSession, self.size), "_block"
        )
        window = Window.partitionBy("_block", *self.keys).orderBy("_position")
        return (
            repartitioned.withColumns(columns(window))
            .filter("_own")
            .drop("_block", "_own", "_position")
        )

    def blocks(
        self, rows: DataFrame, order: SortOrder, preceding: int, following: int = 0
    ) -> DataFrame:
        """Split the groups into blocks, replicating rows near a boundary to the adjacent block."""

        def get_block_id(offset: int) -> Column:
            return F.expr(
                f"(_position + {offset}) div {min_block_rows(rows.sparkSession)}"
            )

        numbered = with_global_row_number(
            rows, [*self.keys, *order], "_position", self.size
        )
        block_ids = F.explode(
            F.sequence(get_block_id(-following), get_block_id(preceding))
        )
        replicated = numbered.withColumn("_block", block_ids)
        return replicated.withColumn("_own", F.col("_block") == get_block_id(0))

    def headed(self, blocks: DataFrame, lookup_df: DataFrame) -> DataFrame:
        return self.lookup(blocks, lookup_df).drop("_position")

    def numbered(self, rows: DataFrame, order: SortOrder, name: str) -> DataFrame:
        numbered = with_global_row_number(rows, [*self.keys, *order], name, self.size)
        with_start = self.totals(numbered, _first=F.min(name))
        return with_start.withColumn(name, F.col(name) - F.col("_first") + 1).drop(
            "_first"
        )

    def totals(self, rows: DataFrame, **aggregates: Column) -> DataFrame:
        return self._attach(rows, self._summarise(rows, aggregates))

    def lookup(
        self, rows: DataFrame, lookup_df: DataFrame, how: str = "left"
    ) -> DataFrame:
        return rows.join(F.broadcast(lookup_df.filter(self.is_member)), self.keys, how)

    def median(self, rows: DataFrame, column: str, name: str) -> DataFrame:
        order = [*self.keys, column]
        numbered = with_global_row_number(
            rows.select(*order), order, "_position", self.size
        )
        with_bounds = self.totals(
            numbered, _ends=F.min("_position") + F.max("_position")
        )
        middle = with_bounds.filter(F.abs(2 * F.col("_position") - F.col("_ends")) <= 1)
        return self._attach(
            rows, checkpointed(self._summarise(middle, {name: F.avg(column)}))
        )

    def _summarise(self, rows: DataFrame, aggregates: dict[str, Column]) -> DataFrame:
        agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
        summary = rows.groupBy(*self.keys).agg(*agg_exprs)
        return summary.select(F.struct(*self.keys).alias("_group"), *aggregates)

    def _attach(self, rows: DataFrame, summary: DataFrame) -> DataFrame:
        # Struct equality is null-safe per field, so rows with a null key still match their group.
        join_condition = F.struct(*self.keys) == F.col("_group")
        return rows.join(F.broadcast(summary), join_condition).drop("_group")


def apply_by_group(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, GroupOps], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to regular and skewed groups, each with the matching :class:`GroupOps`.

    The keys are scanned once eagerly, so ``rows`` should be materialised or cheap to compute.
    """
    skewed = find_skewed_groups(rows, keys)
    if skewed is None:
        return transform(rows, GroupOps(keys))
    regular = transform(rows.filter(~skewed.is_member), GroupOps(keys))
    return regular.unionByName(transform(rows.filter(skewed.is_member), skewed))


def find_skewed_groups(
    rows: DataFrame, keys: Sequence[str], weight: int = 1
) -> SkewedGroupOps | None:
    """Find the groups too large for one task, if any. ``weight`` is the relative cost per row."""
    # A hash collision only causes a small group to be treated as skewed; results don't change.
    group_hash = F.xxhash64(*keys)
    counts = rows.groupBy(group_hash).count()
    oversized = counts.filter(
        F.col("count") * weight > max_group_rows(rows.sparkSession)
    )
    sizes = dict(oversized.orderBy(F.desc("count")).limit(MAX_SPLIT_GROUPS).collect())
    return (
        SkewedGroupOps(keys, group_hash.isin(*sizes), sum(sizes.values()))
        if sizes
        else None
    )


def salted_join(
    rows: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    skewed: SkewedGroupOps | None,
    salt_column: str,
    how: str = "inner",
) -> DataFrame:
    """Join, salting the ``skewed`` groups by ``salt_column`` to distribute them across all tasks.

    Unlike :func:`lookup_join`, this reads ``rows`` once, so it can be expensive or streaming.
    """
    if skewed is None:
        return rows.join(right_df, list(keys), how)
    num_salts = F.when(
        skewed.is_member, 4 * shuffle_partitions(rows.sparkSession)
    ).otherwise(1)
    salted = rows.withColumn("_salt", F.pmod(F.hash(salt_column), num_salts))
    replicated = right_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row, handling skewed groups."""
    return apply_by_group(rows, keys, lambda df, ops: ops.totals(df, **aggregates))


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join rows with skewed keys to a lookup table of any size with at most one row per key."""
    return apply_by_group(rows, keys, lambda df, ops: ops.lookup(df, lookup_df, how))


def with_rank(
    rows: DataFrame, score: str, name: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add a rank by descending score, with gaps after ties, globally or within groups."""
    numbered = with_global_row_number(rows, [*within, F.desc(score)], "_place")
    with_offsets = with_group_totals(
        numbered, [*within, score], _tie_start=F.min("_place")
    )
    if within:
        with_offsets = with_group_totals(with_offsets, within, _start=F.min("_place"))
    group_start = F.col("_start") if within else F.lit(1)
    return with_offsets.select(
        *rows.columns, (F.col("_tie_start") - group_start + 1).alias(name)
    )
