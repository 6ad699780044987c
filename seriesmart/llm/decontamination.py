"""Detect benchmark contamination in training texts using spaced seeds (Ma, Tromp and Li, 2002).

A seed hashes the words at a mask's 1 positions and skips those at its 0 positions. Benchmark and
corpus seeds are joined, and each hit is verified by comparing its context word by word. A
fixed-size Bloom filter of the benchmark seeds prunes nearly all of the corpus before the join.
"""

import warnings
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesmart.llm.bloom import BloomFilter
from seriesmart.llm.joins import select_keyed_text, join_on_document_key, skew_join
from seriesmart.llm.words import (
    Words,
    combine_hashes,
    decode_texts,
    letters_and_digits,
    map_words,
    apply_text_udf,
)
from seriesmart.sources.files import checkpointed, checkpoint_narrow_rows

# Keep chunks small: every word can produce a hit for every mask, each with its own context.
_CHUNK_BYTES = 2**18


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class SpacedSeeds:
    """Overlap criteria and the seed masks guaranteed to detect such overlaps.

    A text overlaps an item if an aligned span of ``window`` consecutive words has at most
    ``substitutions`` mismatches. An item too short for that must match in full. An item with fewer
    than ``min_item_words`` words must match complete lines, since it could match part of a line by
    chance. Case and punctuation are ignored. Masks that could miss an overlap raise ``ValueError``.
    """

    window: int = 14
    substitutions: int = 3
    min_item_words: int = 8
    masks: tuple[str, ...] = ("111111", "11010111", "110100111", "11100010011")

    def __post_init__(self):
        placements = [
            {shift + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(f"no mask avoids substitutions at {mismatches}")
        if min(map(len, self.masks)) > self.min_item_words:
            raise ValueError("no mask fits into the shortest items")

    @property
    def reach(self) -> np.ndarray:
        """Offsets from a seed's first word to all words that can share a window with the seed."""
        return np.arange(min(map(len, self.masks)) - self.window, self.window)

    def seeds(
        self,
        words: Words,
        pad_value: int,
        bloom: BloomFilter | None = None,
        lines: Iterable = (),
    ) -> dict:
        """Return seeds with their text index, span and context, optionally filtered by ``bloom``.

        Context outside a text is padded with ``pad_value``, an even number that cannot equal a word
        fingerprint. ``lines`` supplies extra seeds as arrays of hashes, first-word indices and
        last-word indices.
        """
        n_words = len(words.hashes)
        padded = np.concatenate(
            [words.hashes, np.zeros(max(map(len, self.masks)), np.uint64)]
        )
        seed_batches = []
        for mask in self.masks:
            selected_hashes = (
                padded[offset : offset + n_words] for offset in _mask_offsets(mask)
            )
            seeds = combine_hashes(*selected_hashes, np.uint64(int(mask, 2)))
            first_idx = (
                np.arange(n_words)
                if bloom is None
                else np.flatnonzero(bloom.admits(seeds))
            )
            first_idx = first_idx[
                first_idx + len(mask) <= words.bounds[words.owners[first_idx] + 1]
            ]
            seed_batches.append(
                (seeds[first_idx], first_idx, first_idx + len(mask) - 1)
            )
        for seeds, first_idx, last_idx in lines:
            selected = slice(None) if bloom is None else bloom.admits(seeds)
            seed_batches.append(
                (seeds[selected], first_idx[selected], last_idx[selected])
            )
        seeds, first_idx, last_idx = map(
            np.concatenate, zip(*seed_batches, strict=True)
        )

        text_idx = words.owners[first_idx]
        fingerprints = words.hashes.astype(np.uint32) | 1
        lower = words.bounds[text_idx]
        upper = words.bounds[text_idx + 1]
        context = np.empty((len(first_idx), len(self.reach)), dtype=np.uint32)
        for column, offset in enumerate(self.reach):
            word_idx = first_idx + offset
            in_bounds = (word_idx >= lower) & (word_idx < upper)
            context[:, column] = np.where(
                in_bounds, fingerprints.take(word_idx, mode="clip"), pad_value
            )
        binary_type = pa.binary(context.shape[1] * context.itemsize)
        packed = pa.Array.from_buffers(
            binary_type, len(context), [None, pa.py_buffer(context.ravel())]
        )
        return {
            "owner": text_idx,
            "seed": seeds.view(np.int64),
            "start": words.starts[first_idx] - words.text_starts[text_idx],
            "end": words.ends[last_idx] - words.text_starts[text_idx],
            "context": packed.cast(pa.binary()),
        }

    def agreement(self, context: Column, other_context: Column) -> Column:
        """Return the maximum number of matching words in any window of two seed contexts."""

        def count_max_matches(
            left_contexts: pa.Array, right_contexts: pa.Array
        ) -> pa.Array:
            left, right = (
                np.frombuffer(b"".join(side.to_pylist()), np.uint32).reshape(
                    -1, len(self.reach)
                )
                for side in (left_contexts, right_contexts)
            )
            prefix_sums = np.cumulative_sum(
                left == right, axis=1, dtype=np.int32, include_initial=True
            )
            return pa.array(
                (prefix_sums[:, self.window :] - prefix_sums[:, : -self.window]).max(
                    axis=1
                )
            )

        return F.arrow_udf(count_max_matches, "int")(context, other_context)


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, method: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return one row per overlapping pair of document and benchmark item (``item_id``, ``text``).

    Each row has ``doc_id``, ``text_hash``, ``item_id`` and the code point offsets of the ``start``
    of the first verified seed and the ``end`` of the last. Null and blank texts never match,
    duplicate rows count once, and null ids are treated as regular values. Items with no words are
    skipped, and a warning reports how many.
    """
    items = benchmark.select(F.col("item_id").cast("bigint"), "text").distinct()
    short_item_counts = _count_short_items(items, method)
    if n_empty := short_item_counts.pop(0, 0):
        warnings.warn(
            f"benchmark items left out for having no words: {n_empty}", stacklevel=2
        )
    short_lengths = sorted(short_item_counts)
    item_seeds = checkpointed(_build_item_seeds(items, method, short_lengths))
    bloom = BloomFilter.of(item_seeds, F.col("seed"))

    def extract_doc_seeds(chunk: pa.RecordBatch, words: Words) -> dict:
        seeds = method.seeds(
            words, 0, bloom, _line_seeds(chunk["text"], words, short_lengths)
        )
        text_idx = seeds.pop("owner")
        return {
            name: chunk[name].take(text_idx) for name in ("doc_id", "text_hash")
        } | seeds

    schema = (
        "doc_id long, text_hash long, seed long, start long, end long, context binary"
    )
    doc_seeds = map_words(
        select_keyed_text(docs),
        letters_and_digits,
        extract_doc_seeds,
        schema,
        _CHUNK_BYTES,
    )
    hits = checkpointed(doc_seeds)
    candidates = skew_join(
        hits, item_seeds, ["seed"], F.xxhash64("doc_id", "text_hash", "start")
    )
    n_matches = method.agreement(F.col("context"), F.col("item_context"))
    verified = candidates.filter(n_matches >= F.col("needed"))
    return verified.groupBy("doc_id", "text_hash", "item_id").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, method: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return each document's ``doc_id``, ``contaminated`` flag and matched item count, ``n_items``.

    ``item_id``, ``start`` and ``end`` describe the earliest overlap, and are null if there is none.
    """
    overlaps = find_overlaps(docs, benchmark, method).groupBy("doc_id", "text_hash")
    earliest = F.min(F.struct("start", "end", "item_id")).alias("earliest")
    overlap_stats = checkpoint_narrow_rows(
        overlaps.agg(F.count("*").alias("n_items"), earliest)
    )
    return join_on_document_key(
        docs.select("doc_id", "text"), overlap_stats, "left"
    ).select(
        "doc_id",
        F.isnotnull("n_items").alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        "earliest.item_id",
        "earliest.start",
        "earliest.end",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, method: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop documents that overlap any benchmark item, preserving all columns."""
    overlap_keys = (
        find_overlaps(docs, benchmark, method).select("doc_id", "text_hash").distinct()
    )
    return join_on_document_key(docs, checkpoint_narrow_rows(overlap_keys), "left_anti")


def _count_short_items(items: DataFrame, method: SpacedSeeds) -> dict[int, int]:
    """Count the items shorter than ``min_item_words``, grouped by word count."""
    length = apply_text_udf(
        F.col("text"), letters_and_digits, lambda words: pa.array(words.counts), "long"
    )
    short_items = items.select(length.alias("length")).filter(
        F.col("length") < method.min_item_words
    )
    return dict(short_items.groupBy("length").count().collect())


def _exact_seeds(words: Words, first_idx: np.ndarray, length: int) -> tuple:
    """Hash ``length`` words from each start index; return hashes and first/last word indices."""
    seeds = combine_hashes(
        *(words.hashes[first_idx + offset] for offset in range(length)), np.uint64(0)
    )
    return seeds, first_idx, first_idx + length - 1


def _line_seeds(texts: pa.Array, words: Words, lengths: list[int]) -> Iterator[tuple]:
    """Yield exact seeds for every span of complete lines whose word count is in ``lengths``."""
    if not lengths:
        return
    lines = (
        line
        for text in decode_texts(texts)
        for line in f"{text}\n".splitlines(keepends=True)
    )
    is_line_start = np.zeros(len(words.starts) + 1, dtype=bool)
    is_line_start[np.searchsorted(words.starts, np.cumsum([1, *map(len, lines)]))] = (
        True
    )
    line_starts = np.flatnonzero(is_line_start[:-1])
    for length in lengths:
        first_idx = line_starts[
            line_starts + length <= words.bounds[words.owners[line_starts] + 1]
        ]
        yield _exact_seeds(words, first_idx[is_line_start[first_idx + length]], length)


def _build_item_seeds(
    items: DataFrame, method: SpacedSeeds, short_lengths: list[int]
) -> DataFrame:
    def extract_item_seeds(chunk: pa.RecordBatch, words: Words) -> dict:
        exact_seeds = [
            _exact_seeds(words, words.bounds[:-1][words.counts == length], length)
            for length in short_lengths
        ]
        seeds = method.seeds(words, 2, lines=exact_seeds)
        exact_hashes = np.concatenate(
            [words.hashes[:0], *(hashes for hashes, _, _ in exact_seeds)]
        )
        return {
            "item_id": chunk["item_id"].take(seeds["owner"]),
            "length": words.counts[seeds["owner"]],
            "exact": np.isin(seeds["seed"], exact_hashes.view(np.int64)),
            "seed": seeds["seed"],
            "item_context": seeds["context"],
        }

    schema = "item_id long, length long, exact boolean, seed long, item_context binary"
    seeds = map_words(
        items, letters_and_digits, extract_item_seeds, schema, _CHUNK_BYTES
    )
    min_matches = F.least("length", F.lit(method.window - method.substitutions))
    valid_seeds = seeds.filter(
        F.col("exact") | (F.col("length") >= method.min_item_words)
    )
    return valid_seeds.select(
        "item_id", "seed", "item_context", min_matches.alias("needed")
    )
