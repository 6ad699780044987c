"""Resample a corpus to target word proportions using entropy balancing (Hainmueller, 2012).

Among the sampling rates that meet the targets, those closest to the original corpus (in KL
divergence over words) are exponential tilts: ``min(cap, exp(sum of a document's multipliers))``,
with one multiplier per target. Newton's method finds the multipliers by minimising the convex
dual, and Spark aggregates its gradient and Hessian. Targets may be set on several columns at once,
such as source and language; documents with the same values in all of them form a *cell* (stratum)
and share a sampling rate.

Rates are then rounded to integer copy counts. Every document gets the integer part of its rate,
and extra copies are assigned in a seeded random order until the cell reaches its target word
count. One suitably sized document is then added or removed, so that even a small cell with long
documents ends up close to its target.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesmart.llm.joins import skew_join
from seriesmart.llm.words import non_blanks, apply_text_udf
from seriesmart.sources.files import checkpointed, checkpoint_narrow_rows

# Limit the number of targets because the Newton system is dense, with one row per target.
MAX_TARGETS = 2_000

_ADJUSTMENT_CANDIDATES = 256
_MAX_STEPS = 100
_TOLERANCE, _ROUNDING = 1e-7, 1e-13
# The dual is linear where a rate is capped; a small curvature keeps the Newton step finite.
_CAPPED_CURVATURE = 1e-6

# Keyed by column name, then by column value cast to string. None is a valid column value.
ColumnValueMap = Mapping[str, Mapping[str | None, float]]


def get_distinct_values(docs: DataFrame, column: str) -> list[str | None]:
    """Return a column's distinct values for weighting, sorted by code point with null last."""
    rows = docs.select(F.col(column).cast("string")).distinct().take(MAX_TARGETS + 1)
    if len(rows) > MAX_TARGETS:
        raise ValueError(
            f"{column} has over {MAX_TARGETS} values; group them before mixing"
        )
    return sorted(
        (value for (value,) in rows), key=lambda value: (value is None, value)
    )


def allocate_capped_targets(
    sizes: Mapping, weights: Mapping, total: float, max_copies: int
) -> dict:
    """Allocate ``total`` by weight, redistributing any excess over ``max_copies`` times a size."""
    targets = dict.fromkeys(sizes, 0.0)
    positive_weights = {
        value: Fraction(weights[value]) for value in sizes if weights[value] > 0
    }
    remaining_total = Fraction(total)
    remaining_weight = sum(positive_weights.values())
    for value in sorted(
        positive_weights, key=lambda value: sizes[value] / positive_weights[value]
    ):
        target = min(
            remaining_total * positive_weights[value] / remaining_weight,
            max_copies * sizes[value],
        )
        targets[value] = float(target)
        remaining_total = remaining_total - target
        remaining_weight = remaining_weight - positive_weights[value]
    return targets


@dataclass
class Mix:
    """A fitted sampling plan. ``sizes`` and ``targets`` hold word counts by column and value.

    Null and blank texts have zero words and are sampled at their cell's rate. Cells with no words
    and values without a positive weight get no copies. Duplicate rows share a sampling hash; if
    it falls exactly on the cell's cutoff, extra copies are assigned among them at random.
    """

    sizes: ColumnValueMap
    targets: ColumnValueMap
    _measured: DataFrame
    _plan: DataFrame
    _seed: int

    def decisions(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``rate`` and ``copies`` for each document used in the fit.

        Also includes ``<column>_size`` and ``<column>_target`` for each balanced column.
        """
        total_cols = [
            F.get(
                _flatten_to_array(value_map).cast(f"array<{dtype}>"), F.col("cell")[i]
            ).alias(name)
            for i, column in enumerate(self.targets)
            for name, value_map, dtype in (
                (f"{column}_size", self.sizes, "long"),
                (f"{column}_target", self.targets, "double"),
            )
        ]
        return self._decide(self._measured).select(
            "doc_id", "size", "rate", "copies", *total_cols
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Resample ``docs``, emitting each row once per planned copy with all of its columns."""
        keyed_df = docs.select(
            F.struct("*").alias("row"),
            _target_indices(self.targets),
            _sampling_hash(self._seed),
        )
        exploded_copies = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
        return self._decide(keyed_df).select("row", exploded_copies).select("row.*")

    def _decide(self, df: DataFrame) -> DataFrame:
        sampling_hash = F.col("draw")
        cutoff = F.col("cut")
        within_cutoff = (sampling_hash < cutoff) | (
            (sampling_hash == cutoff) & (F.rand(self._seed) < F.col("share_at_cut"))
        )
        has_extra_copy = within_cutoff != sampling_hash.eqNullSafe(F.col("exception"))
        copies = F.zeroifnull(F.col("whole") + has_extra_copy.cast("int")).cast("int")
        return skew_join(df, self._plan, ["cell"], sampling_hash).withColumn(
            "copies", copies
        )


def fit_mix(
    docs: DataFrame,
    weights: ColumnValueMap,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> Mix:
    """Fit a mix of ``budget`` times the corpus word count, allocated by weight within each column.

    Words are separated by ASCII whitespace. No document is sampled more than ``max_copies`` times.
    Raises ``ValueError`` if targets on multiple columns can't all be met.
    """
    target_keys = [(column, value) for column in weights for value in weights[column]]
    if len(target_keys) > MAX_TARGETS:
        raise ValueError(f"at most {MAX_TARGETS} weights can be balanced")
    word_count = apply_text_udf(
        F.col("text"), non_blanks, lambda words: pa.array(words.counts), "long"
    )
    doc_stats = checkpointed(
        docs.select(
            "doc_id",
            word_count.alias("size"),
            _target_indices(weights),
            _sampling_hash(seed),
        )
    )
    cells = checkpoint_narrow_rows(_count_words_and_rows(doc_stats, "cell"))

    cells_by_target = cells.select(F.explode("cell").alias("target"), "words").groupBy(
        "target"
    )
    words_by_target = dict(cells_by_target.sum("words").collect())
    sizes = {column: {} for column in weights}
    for target_index, (column, value) in enumerate(target_keys):
        sizes[column][value] = words_by_target.get(target_index, 0)
    word_budget = budget * sum(words_by_target.values()) / len(weights)
    targets = {
        column: allocate_capped_targets(
            sizes[column], weights[column], word_budget, max_copies
        )
        for column in weights
    }

    target_words = np.array([targets[column][value] for column, value in target_keys])
    multipliers = _solve_dual(cells, target_words, len(weights), max_copies)
    rate = F.least(F.exp(_sum_multipliers(multipliers)), F.lit(max_copies))
    plan = _round_rates(checkpointed(cells.withColumn("rate", rate)), doc_stats)
    return Mix(sizes, targets, doc_stats, checkpoint_narrow_rows(plan), seed)


def _count_words_and_rows(doc_stats: DataFrame, *keys: str | Column) -> DataFrame:
    return doc_stats.groupBy(*keys).agg(
        F.sum("size").alias("words"), F.count("*").alias("rows")
    )


def _sampling_hash(seed: int) -> Column:
    return F.xxhash64("doc_id", "text", F.lit(seed)).alias("draw")


def _double_array(values) -> Column:
    return F.expr(f"array({','.join(repr(str(float(n))) for n in values)})").cast(
        "array<double>"
    )


def _flatten_to_array(value_map: ColumnValueMap) -> Column:
    return _double_array(
        count for counts in value_map.values() for count in counts.values()
    )


def _target_indices(value_map: ColumnValueMap) -> Column:
    """Build an array of the row's global target index for each column, or -1 if it has none."""
    indices, offset = [], 0
    for column, values in value_map.items():
        values_array = F.lit(list(values)).cast("array<string>")
        null_position = list(values).index(None) + 1 if None in values else 0
        position = F.coalesce(
            F.array_position(values_array, F.col(column).cast("string")),
            F.lit(null_position),
        )
        indices.append(
            F.when(position > 0, offset + position - 1).otherwise(-1).cast("int")
        )
        offset += len(values)
    return F.array(*indices).alias("cell")


def _sum_multipliers(multipliers: np.ndarray) -> Column:
    multiplier_array = _double_array(multipliers)
    neg_inf = F.lit(-math.inf)
    return F.aggregate(
        "cell",
        F.lit(0.0),
        lambda acc, index: acc + F.coalesce(F.get(multiplier_array, index), neg_inf),
    )


def _solve_dual(
    cells: DataFrame, targets: np.ndarray, columns: int, cap: int
) -> np.ndarray:
    """Minimise the dual by Newton's method with step halving. Zero targets keep a -inf multiplier.

    Residuals are measured in log space when that gives a descent direction. This is equivalent
    near the minimum, and further away it avoids overshooting into the flat region beyond the cap.
    """
    is_active = targets > 0
    multipliers = np.where(is_active, 0.0, -math.inf)
    active_targets = targets[is_active]
    best_dual, step = math.inf, np.zeros(len(targets))
    for _ in range(_MAX_STEPS):
        trial = multipliers + step
        potential, expected_words, hessian = _dual_terms(cells, trial, columns, cap)
        dual = potential - trial[is_active] @ active_targets
        if dual > best_dual + _ROUNDING * potential:
            step /= 2
            continue
        multipliers = trial
        best_dual = dual
        expected_words = expected_words[is_active]
        hessian = hessian[np.ix_(is_active, is_active)]
        if np.allclose(expected_words, active_targets, rtol=_TOLERANCE, atol=0):
            return multipliers
        if not expected_words.all():
            break
        # Use the pseudo-inverse: every column's targets have the same sum, so the system is singular.
        scale = np.outer(*[np.diag(hessian) ** -0.5] * 2)
        inverse_hessian = (
            np.linalg.pinv(hessian * scale, rtol=1e-10, hermitian=True) * scale
        )
        step[is_active] = inverse_hessian @ (
            expected_words * np.log(active_targets / expected_words)
        )
        if step[is_active] @ (active_targets - expected_words) <= 0:
            step[is_active] = inverse_hessian @ (active_targets - expected_words)
        step /= max(np.abs(step).max(), 1)
    raise ValueError("the targets can't all be met with this limit on copies")


def _dual_terms(
    cells: DataFrame, multipliers: np.ndarray, columns: int, cap: int
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the dual's sum over all cells, the expected word count per target and the Hessian."""
    tilt = F.col("tilt")
    words = F.col("words")
    log_cap = math.log(cap)
    expected_words = words * F.exp(F.least(tilt, F.lit(log_cap)))
    column_pairs = product(range(columns), repeat=2)
    target_pairs = F.stack(
        F.lit(columns**2), *(F.col("cell")[i] for pair in column_pairs for i in pair)
    )
    tilted_df = cells.withColumn("tilt", _sum_multipliers(multipliers)).filter(
        tilt > -math.inf
    )
    entries_df = tilted_df.select("tilt", "words", target_pairs.alias("row", "column"))
    sums_df = entries_df.groupBy("row", "column").agg(
        F.sum(expected_words * (1 + F.greatest(tilt - log_cap, F.lit(0.0)))).alias(
            "potential"
        ),
        F.sum(expected_words).alias("taken"),
        F.sum(
            expected_words * F.when(tilt > log_cap, _CAPPED_CURVATURE).otherwise(1)
        ).alias("curvature"),
    )
    row_indices, col_indices, potential, word_sums, curvature = (
        column.to_numpy() for column in sums_df.toArrow()
    )
    hessian = np.zeros((len(multipliers), len(multipliers)))
    hessian[row_indices, col_indices] = curvature
    is_diagonal = row_indices == col_indices
    words_by_target = np.bincount(
        row_indices[is_diagonal], word_sums[is_diagonal], len(multipliers)
    )
    return potential[is_diagonal].sum() / columns, words_by_target, hessian


def _round_rates(cells: DataFrame, doc_stats: DataFrame) -> DataFrame:
    """Compute each cell's base copy count (``whole``) and hash cutoff for extra copies (``cut``).

    The cutoff is located in two passes, first across hash ranges and then within one range, so
    that no task sorts much more than the square root of the number of documents.
    """
    target_words = F.round(F.col("rate") * F.col("words")).cast("long")
    quotas = cells.filter(F.col("words") > 0).select(
        "cell", "words", target_words.alias("wanted")
    )
    quotas = quotas.selectExpr(
        "cell", "wanted div words AS whole", "wanted % words AS left"
    )

    def find_cutoff_rows(df: DataFrame, order_col: str) -> DataFrame:
        preceding_words = F.sum("words").over(
            Window.partitionBy("cell").orderBy(order_col)
        ) - F.col("words")
        remaining_df = df.withColumn("left", F.col("left") - preceding_words)
        return remaining_df.filter(
            (F.col("left") >= 0) & (F.col("left") < F.col("words"))
        )

    range_bits = doc_stats.count().bit_length() // 2 + 1
    range_key = F.struct(
        "cell", F.shiftright("draw", 64 - range_bits).alias("range")
    ).alias("part")
    range_counts = _count_words_and_rows(doc_stats, "cell", range_key)
    cutoff_ranges = find_cutoff_rows(range_counts.join(quotas, "cell"), "part.range")
    cutoff_ranges = checkpoint_narrow_rows(
        cutoff_ranges.select("part", "whole", "left")
    )

    docs_in_range = skew_join(
        doc_stats.withColumn("part", range_key), cutoff_ranges, ["part"], F.col("draw")
    )
    cutoffs = find_cutoff_rows(
        _count_words_and_rows(docs_in_range, "cell", "whole", "left", "draw"), "draw"
    )
    rounded_cutoffs = _choose_cutoff_rounding(
        cutoffs, _sample_adjustment_candidates(cells, doc_stats)
    )
    return cells.select("cell", "rate").join(rounded_cutoffs, "cell", "left")


def _sample_adjustment_candidates(cells: DataFrame, doc_stats: DataFrame) -> DataFrame:
    """Sample a few hundred hashes per cell, with word counts, for correcting its rounding error."""
    joined_df = skew_join(
        doc_stats, cells.select("cell", "rows"), ["cell"], F.col("draw")
    )
    sampled_df = joined_df.filter(F.pmod("draw", "rows") < _ADJUSTMENT_CANDIDATES)
    return _count_words_and_rows(sampled_df, "cell", "draw").selectExpr(
        "cell", "draw AS other", "words AS other_words"
    )


def _choose_cutoff_rounding(cutoffs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Minimise the error by rounding the cutoff rows, or taking all or none with one ``exception``."""
    remaining_words = F.col("left")
    words = F.col("words")
    candidate_hash = F.col("other")

    def build_option(
        share: Column, exception: Column, word_adjustment: Column
    ) -> Column:
        error = F.abs(share * words + word_adjustment - remaining_words)
        option = F.struct(
            error.alias("miss"),
            exception.alias("exception"),
            share.alias("share_at_cut"),
        )
        return F.when(error.isNotNull(), option)

    rounded_option = build_option(
        F.round(remaining_words / words * F.col("rows")) / F.col("rows"),
        F.lit(None),
        F.lit(0),
    )
    # Either include the cutoff rows and drop an earlier hash, or exclude them and add a later one.
    is_earlier = F.when(
        candidate_hash != F.col("draw"), candidate_hash < F.col("draw")
    ).cast("double")
    adjusted_option = build_option(
        is_earlier, candidate_hash, (1 - 2 * is_earlier) * F.col("other_words")
    )
    joined_df = cutoffs.join(candidates, "cell", "left")
    options_by_cell = joined_df.groupBy("cell", "whole", F.col("draw").alias("cut"))
    best_df = options_by_cell.agg(
        F.min(F.least(rounded_option, adjusted_option)).alias("best")
    )
    return best_df.select("cell", "whole", "cut", "best.exception", "best.share_at_cut")
