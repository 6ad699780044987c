"""Toxicity scoring from the log-likelihoods of two interpolated Kneser-Ney language models.

Each class, toxic and ordinary, has a bigram model that backs off to unigrams and then to a
character n-gram (spelling) model. Counts are continuation counts (the number of distinct words that
precede an n-gram), so duplicate texts have no effect on training. At every level, the mass
discounted from both classes is pooled into shared backoff counts. An n-gram too rare to indicate a
class is thus about equally likely in both, and an unseen insult is scored like the words that share
its prefix.

Spark counts every unigram and bigram in the labelled documents. A word's log-likelihood ratio is
its spelling log-ratio plus three *term* weights: one for the word, one for the preceding word as a
context, and one for the bigram. The terms are stored in a table that grows with the input. The most
frequent terms (the *head*) are broadcast, and each block of texts looks up any others that it needs
(the *tail*) through a shuffle, so the size of the head does not affect scores.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesmart.llm.bloom import BloomFilter
from seriesmart.llm.counts import is_frequent
from seriesmart.llm.joins import fits_broadcast, sparse_skew_join, skew_join
from seriesmart.llm.words import (
    CHUNK_BYTES,
    Words,
    combine_hashes,
    factorise,
    letters_and_digits,
    map_words,
)
from seriesmart.operators.raw import union_all
from seriesmart.session import settings
from seriesmart.sizing import shuffle_partitions, get_partition_count
from seriesmart.sources.files import (
    SHUFFLE_CLEANUP_SETTINGS,
    checkpointed,
    checkpoint_narrow_rows,
    temporary_copy,
)

CLASSES = ("ordinary", "toxic")
PAIR_DISCOUNT = 2
WORD_DISCOUNT = 1
SHARED_DISCOUNT = 0.75
# Keyed by character n-gram order. Low orders are fully discounted, so the classes share their mass.
SPELLING_DISCOUNTS = {1: math.inf, 2: math.inf, 4: math.inf, 12: 2}
# Cap on a word's count in the spelling model, which is meant to model rare words.
_SPELLING_WEIGHT = 8

# A word's log-likelihood ratio has full weight within this range and is down-weighted outside it.
# Lower ratios mostly reflect topic and sampling noise; higher ones let a word dominate a long text.
_TRUSTED_RATIOS = (2.5, 5.5)
_DOUBTED_WEIGHT = 0.005
# Pseudo-count of neutral words added to each text's length to smooth the scores of short texts.
_NEUTRAL_WORDS = 50
# The mean ratio that scores 0.5 (one clear insult in about 500 words), and the sigmoid's scale.
_EVEN_RATIO, _RATIO_SCALE = 0.0055, 0.0018

_UNSEEN_CHARACTER = 1e-3
_LEAST_PROBABILITY = 1e-150
_TERM_KINDS = _WORD, _CONTEXT, _PAIR = range(3)

# A larger tail means more words need a lookup, but each word needs at most three terms.
_TERMS_PER_PASS, _MOST_PASSES = 500_000, 8
# Read small batches: text rows are wide, and a stored block is one row of up to a few megabytes.
_SMALL_BATCH_CONF = {"spark.sql.parquet.columnarReaderBatchSize": "8"}


@dataclass(frozen=True)
class Level:
    """One n-gram order of both models: discounted entry probabilities and context backoff weights.

    Arrays have one column per class, and a final row for unseen keys.
    """

    entries: pd.Index
    own: np.ndarray
    contexts: pd.Index
    backoff: np.ndarray

    @classmethod
    def estimate(
        cls, counts: pa.Table, discount: float, shared_discount: float = SHARED_DISCOUNT
    ) -> "Level":
        """Estimate a level from rows of ``context``, ``entry`` and a count per class.

        A null entry holds the counts pruned from its context, which all go to the backoff weight.
        The discount is scaled up in proportion for the larger class. Otherwise the smaller class
        would back off more at every level, and every rare word would be biased towards it.
        """
        contexts, context_idx = np.unique(
            counts["context"].to_numpy(), return_inverse=True
        )
        has_entry = counts["entry"].is_valid().to_numpy()
        observed = np.column_stack(
            [counts[name].to_numpy() for name in CLASSES]
        ).astype(float)

        def normalise(
            discounted: np.ndarray, raw: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            totals, retained = np.zeros((2, len(contexts), discounted.shape[1]))
            np.add.at(totals, context_idx, raw)
            np.add.at(retained, context_idx, discounted)
            return discounted / totals.clip(1)[context_idx], 1 - retained / totals.clip(
                1
            )

        class_sizes = observed.sum(axis=0).clip(1)
        class_mass = (
            np.maximum(observed - discount * class_sizes / class_sizes.min(), 0)
            * has_entry[:, None]
        )
        class_probs, class_backoff = normalise(class_mass, observed)
        pooled = (observed - class_mass).sum(axis=1, keepdims=True)
        shared_mass = np.maximum(pooled - shared_discount, 0) * has_entry[:, None]
        shared_probs, shared_backoff = normalise(shared_mass, pooled)
        return cls(
            pd.Index(counts["entry"].drop_null().to_numpy()),
            np.vstack(
                [
                    (class_probs + class_backoff[context_idx] * shared_probs)[
                        has_entry
                    ],
                    [0, 0],
                ],
                dtype=np.float32,
            ),
            pd.Index(contexts),
            np.vstack([class_backoff * shared_backoff, [1, 1]], dtype=np.float32),
        )

    def smooth(
        self, contexts: np.ndarray, entries: np.ndarray, lower_probs: np.ndarray
    ) -> np.ndarray:
        """Interpolate the entries' conditional probabilities with their lower-order ones."""
        entry_probs = self.own.take(self.entries.get_indexer(entries), axis=0)
        return (
            entry_probs
            + self.backoff.take(self.contexts.get_indexer(contexts), axis=0)
            * lower_probs
        )


@dataclass(frozen=True)
class Head:
    """In-memory lookup table of the most frequent terms of one kind."""

    entries: pd.Index
    values: np.ndarray

    @classmethod
    def of(cls, terms: DataFrame) -> "Head":
        """Collect terms. Word values include the spelling log-ratio to avoid recomputing it."""
        table = terms.select(
            "key", (F.col("term") + F.col("spelled")).alias("value")
        ).toArrow()
        return cls(
            pd.Index(table["key"].to_numpy()),
            np.append(table["value"].to_numpy(), np.nan),
        )

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or NaN if it is missing."""
        return self.values.take(self.entries.get_indexer(keys))


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted model: in-memory head terms, and a stored ``tail`` with a Bloom filter of its keys.

    ``unseen`` holds each class's backoff weight from the unigram model to the spelling model.
    """

    spelling: dict[int, Level]
    unseen: np.ndarray
    words: Head
    contexts: Head
    pairs: Head
    tail: DataFrame
    tail_keys: BloomFilter

    @property
    def vocabulary(self) -> pd.Index:
        """The hashes of the words that tasks can score without a tail lookup."""
        return self.words.entries

    def scores(self, docs: DataFrame, passes: int | None = None) -> DataFrame:
        """Return a checkpointed table of each distinct text's hash (``_text``) and ``_score``.

        Each of the ``passes`` scores one hash bucket of texts and frees its disk space before the
        next. The pass count does not affect scores, and by default scales with the tail size.
        """
        spark = docs.sparkSession
        texts = _with_text_hash(docs.select("text"))
        passes = passes or min(self.tail.count() // _TERMS_PER_PASS + 1, _MOST_PASSES)
        heads = (self.words, self.contexts, self.pairs)
        pass_scores = []
        broadcast_model = spark.sparkContext.broadcast(
            (self.spelling, self.unseen, heads, self.tail_keys)
        )
        try:
            with settings(spark, SHUFFLE_CLEANUP_SETTINGS | _SMALL_BATCH_CONF):
                for pass_idx in range(passes):
                    pass_texts = texts.where(F.pmod("_text", F.lit(passes)) == pass_idx)
                    with temporary_copy(
                        _build_scoring_blocks(pass_texts, broadcast_model)
                    ) as blocks:
                        scores = _score_blocks(blocks, _fetch_terms(blocks, self.tail))
                        pass_scores.append(checkpoint_narrow_rows(scores))
        finally:
            broadcast_model.destroy()
        return union_all(pass_scores)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_words: int = 2**17,
    max_pairs: int = 2**18,
) -> ToxicityModel:
    """Fit both models on all documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    All words and bigrams are counted. Up to ``max_words`` words and ``max_pairs`` bigrams are
    broadcast, and the rest are looked up in the tail. Null ids and labels are ignored, and a
    document with conflicting labels is toxic. With no labels, every text scores like an empty one.
    """
    labelled = _join_labels(docs, labels)
    is_word = F.col("context") == 0
    # Counting needs the largest shuffle, so run it in two halves to limit peak disk usage.
    with (
        settings(docs.sparkSession, SHUFFLE_CLEANUP_SETTINGS),
        temporary_copy(_continuation_counts(labelled, half=0)) as lower_counts,
        temporary_copy(_continuation_counts(labelled, half=1)) as upper_counts,
    ):
        counts = lower_counts.union(upper_counts)
        unigrams, unigram_backoff = _estimate_level(
            counts.where(is_word), WORD_DISCOUNT, SHARED_DISCOUNT
        )
        backoff_weights = np.array(
            unigram_backoff.select(*_class_columns("backoff")).first() or [1.0, 1.0]
        )
        # A bigram seen once or twice must keep no shared mass, or it would mask a toxic second word.
        bigrams, contexts = _estimate_level(
            counts.where(~is_word), PAIR_DISCOUNT, PAIR_DISCOUNT
        )
        with temporary_copy(
            unigrams.join(_distinct_words(labelled), "entry")
        ) as vocabulary:
            spelling = _fit_spelling_levels(vocabulary.select("text", *CLASSES))
            with temporary_copy(
                _compute_unigram_probabilities(vocabulary, spelling, backoff_weights)
            ) as unigram_probs:
                terms = checkpoint_narrow_rows(
                    _build_term_weights(unigram_probs, contexts, bigrams)
                )

        heads, is_head_term = [], F.lit(False)
        for kind, max_terms in zip(
            _TERM_KINDS, (max_words, max_words, max_pairs), strict=True
        ):
            matches_kind = F.col("kind") == kind
            is_top_term = matches_kind & is_frequent(
                terms.where(matches_kind), F.col("uses"), max_terms
            )
            heads.append(Head.of(terms.where(is_top_term)))
            is_head_term |= is_top_term
        tail = terms.where(~is_head_term).select("key", "kind", "term")
        return ToxicityModel(
            spelling, backoff_weights, *heads, tail, BloomFilter.of(tail, F.col("key"))
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add a document-level ``score``, and ``predicted``: 1 at or above the threshold, else 0.

    Scores range from 0 to 1; higher is more likely toxic. Null and wordless texts score about 0.04.
    """
    scores = model.scores(docs)
    joined = skew_join(
        _with_text_hash(docs), scores, ["_text"], F.xxhash64("doc_id"), "left"
    )
    scored = joined.withColumn("score", F.col("_score")).drop("_text", "_score")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Return the documents that score below the threshold, preserving all columns."""
    toxic_scores = model.scores(docs).where(F.col("_score") >= threshold)
    joined = sparse_skew_join(
        _with_text_hash(docs), toxic_scores, ["_text"], F.xxhash64("doc_id"), "left"
    )
    return joined.where(F.isnull("_score")).drop("_text", "_score")


def _with_text_hash(docs: DataFrame) -> DataFrame:
    return docs.withColumn("_text", F.xxhash64("text"))


def _ratios_to_evidence(ratios: np.ndarray) -> np.ndarray:
    """Convert each word's log-likelihood ratio to its contribution to the toxicity evidence."""
    return ratios.clip(*_TRUSTED_RATIOS) - _TRUSTED_RATIOS[0] + _DOUBTED_WEIGHT * ratios


def _build_scoring_blocks(texts: DataFrame, broadcast_model: Broadcast) -> DataFrame:
    """Partially score texts with the broadcast heads, returning one row of arrays per ``block``.

    ``texts``, ``evidence`` and ``lengths`` have one element per text. ``owners`` (text indices) and
    partial ``ratios`` have one per word that may need tail terms. ``keys`` lists those terms, sorted
    and deduplicated. ``slots`` has an index into ``keys``, or -1, for each term kind and such word.
    """

    def build_block(chunk: pa.RecordBatch, words: Words) -> dict:
        spelling, backoff_weights, heads, tail_keys = broadcast_model.value
        prev_hashes = _lag_within_text(words, words.hashes)
        # As in training, count a bigram once per distinct preceding word. Repeated lines then add
        # nothing, but a phrase that recurs throughout a long text is weighted as a word would be.
        trigrams = combine_hashes(
            _lag_within_text(words, prev_hashes), prev_hashes, words.hashes
        )
        word_idx, _ = factorise(combine_hashes(words.owners.view(np.uint64), trigrams))
        text_idx = words.owners[word_idx]
        first = prev_hashes[word_idx]
        second = words.hashes[word_idx]
        keys = np.stack([second, ~first, (first << 1 | first >> 63) ^ second]).view(
            np.int64
        )
        terms = np.stack(
            [head.get(kind_keys) for head, kind_keys in zip(heads, keys, strict=True)]
        )
        terms[_CONTEXT:, first == 0] = 0
        is_missing = np.isnan(terms)

        rare_idx = word_idx[is_missing[_WORD]]
        unique_idx, inverse_idx = factorise(words.hashes[rare_idx])
        spelling_probs = backoff_weights * _spelling_probabilities(
            spelling, words, rare_idx[unique_idx]
        )
        terms[_WORD, is_missing[_WORD]] = np.log(
            spelling_probs[:, 1] / spelling_probs[:, 0]
        )[inverse_idx]
        ratios = np.nansum(terms, axis=0)

        is_missing[is_missing.copy()] = tail_keys.admits(
            keys[is_missing].view(np.uint64)
        )
        needs_lookup = is_missing.any(axis=0)
        slots = np.full(keys.shape, -1, dtype=np.int32)
        lookup_keys, slots[is_missing] = np.unique(
            keys[is_missing], return_inverse=True
        )
        arrays = {
            "texts": chunk["_text"].to_numpy(),
            "evidence": np.bincount(
                text_idx, _ratios_to_evidence(ratios), len(chunk)
            ).astype(float),
            "lengths": np.bincount(text_idx, minlength=len(chunk)),
            "owners": text_idx[needs_lookup].astype(np.int32),
            "ratios": ratios[needs_lookup].astype(np.float32),
            "slots": slots[:, needs_lookup].ravel(),
            "keys": lookup_keys,
        }
        return {
            name: pa.ListArray.from_arrays([0, len(arr)], arr)
            for name, arr in arrays.items()
        }

    schema = (
        "texts array<long>, evidence array<double>, lengths array<long>, "
        "owners array<int>, ratios array<float>, slots array<int>, keys array<long>"
    )
    blocks = map_words(texts, letters_and_digits, build_block, schema, CHUNK_BYTES // 2)
    return blocks.withColumn("block", F.monotonically_increasing_id())


def _fetch_terms(blocks: DataFrame, tail: DataFrame) -> DataFrame:
    """Look up the ``terms`` for each stored ``block``'s keys, by ``section``; 0 for missing keys.

    Sections are equal-width key ranges. Keys are hashes and are deduplicated within each block, so
    frequent words or texts do not skew the sections.
    """
    num_keys = blocks.agg(F.sum(F.size("keys"))).first()[0] or 0
    num_sections = get_partition_count(blocks.sparkSession, num_keys + tail.count())

    def split_by_section(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, block_keys in zip(batch["block"], batch["keys"], strict=True):
                keys = block_keys.values.to_numpy()
                section_ids, starts = np.unique(
                    (keys >> 32) * num_sections >> 32, return_index=True
                )
                section_keys = pa.ListArray.from_arrays(
                    np.append(starts, len(keys)), keys
                )
                yield pa.record_batch(
                    {
                        "block": pa.repeat(block_id, len(section_keys)),
                        "section": section_ids,
                        "keys": section_keys,
                    }
                )

    def look_up_terms(requests: pa.Table, section_terms: pa.Table) -> pa.Table:
        keys = requests["keys"].combine_chunks()
        weights = (
            section_terms["term"]
            .take(pc.index_in(keys.values, section_terms["key"]))
            .fill_null(0.0)
        )
        terms = pa.ListArray.from_arrays(keys.offsets, weights.combine_chunks())
        return requests.select(["block", "section"]).append_column("terms", terms)

    id_schema = "block long, section long"
    requests = blocks.select("block", "keys").mapInArrow(
        split_by_section, f"{id_schema}, keys array<long>"
    )
    section = F.shiftright(F.shiftright("key", 32) * num_sections, 32).alias("section")
    tail_terms = tail.select(section, "key", "term")
    cogrouped = requests.groupBy("section").cogroup(tail_terms.groupBy("section"))
    return cogrouped.applyInArrow(look_up_terms, f"{id_schema}, terms array<double>")


def _score_blocks(blocks: DataFrame, fetched_terms: DataFrame) -> DataFrame:
    """Add the fetched tail terms and return the final ``_score`` for each distinct ``_text``."""

    def compute_mean_evidence(block: pa.Table, block_terms: pa.Table) -> pa.Table:
        texts, evidence, lengths, text_idx, ratios, slots = (
            block[name][0].values.to_numpy()
            for name in ("texts", "evidence", "lengths", "owners", "ratios", "slots")
        )
        terms = np.append(
            pc.list_flatten(block_terms.sort_by("section")["terms"]).to_numpy(), 0.0
        )
        tail_sums = terms[slots].reshape(len(_TERM_KINDS), -1).sum(axis=0)
        ratios = ratios.astype(float)
        deltas = np.bincount(
            text_idx,
            _ratios_to_evidence(ratios + tail_sums) - _ratios_to_evidence(ratios),
            len(texts),
        )
        return pa.table(
            {"_text": texts, "mean": (evidence + deltas) / (lengths + _NEUTRAL_WORDS)}
        )

    cogrouped = (
        blocks.drop("keys").groupBy("block").cogroup(fetched_terms.groupBy("block"))
    )
    means = cogrouped.applyInArrow(compute_mean_evidence, "_text long, mean double")
    log_odds = (F.max("mean") - _EVEN_RATIO) / _RATIO_SCALE
    return means.groupBy("_text").agg((1 / (1 + F.exp(-log_odds))).alias("_score"))


def _coalesce_partitions(df: DataFrame) -> DataFrame:
    """Coalesce shuffle partitions so that map-side aggregation emits fewer partial sums."""
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    return df.coalesce(max(cores, shuffle_partitions(spark) // 16))


def _class_columns(prefix: str) -> list[Column]:
    return [F.col(f"{prefix}_{name}") for name in CLASSES]


def _join_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Join texts to labels. The result is read twice, so checkpoint it if the join shuffles."""
    doc_id = F.col("doc_id").cast("bigint").alias("doc_id")
    labels_by_doc = labels.where(F.col("toxic").isin(0, 1)).groupBy(doc_id)
    doc_labels = checkpoint_narrow_rows(
        labels_by_doc.agg(F.max("toxic").cast("long").alias("toxic"))
    )
    labelled = sparse_skew_join(
        docs.select(doc_id, "text"), doc_labels, ["doc_id"], F.xxhash64("text")
    )
    return labelled if fits_broadcast(doc_labels) else checkpointed(labelled)


def _lag_within_text(words: Words, values: np.ndarray) -> np.ndarray:
    """Return the previous word's value for each word, or 0 at the start of a text."""
    shifted = np.roll(values, 1)
    shifted[words.bounds[:-1][words.counts > 0]] = 0
    return shifted


def _hash_char_ngrams(
    words: Words, offsets: np.ndarray, min_starts: np.ndarray, order: int
) -> tuple:
    """Return the context hash and full hash of the n-gram ending at each character."""
    starts = np.maximum(offsets - order + 1, min_starts)
    return tuple(
        words.hash_between(starts, ends).view(np.int64)
        for ends in (offsets, offsets + 1)
    )


def _spelling_probabilities(
    spelling: dict[int, Level], words: Words, word_idx: np.ndarray
) -> np.ndarray:
    offsets, min_starts, word_starts = words.spelled(word_idx)
    char_probs = np.float32(_UNSEEN_CHARACTER)
    for order, level in spelling.items():
        char_probs = level.smooth(
            *_hash_char_ngrams(words, offsets, min_starts, order), char_probs
        )
    return (
        np.multiply.reduceat(char_probs, word_starts, dtype=float) + _LEAST_PROBABILITY
    )


def _distinct_words(labelled: DataFrame) -> DataFrame:
    """Return each distinct word as ``text``, with its hash as ``entry``."""

    def list_words(_: pa.RecordBatch, words: Words) -> dict:
        return {"text": words.strings(factorise(words.hashes)[0])}

    def add_hash(chunk: pa.RecordBatch, words: Words) -> dict:
        return {"text": chunk["text"], "entry": words.hashes.view(np.int64)}

    vocabulary = map_words(
        labelled, letters_and_digits, list_words, "text string"
    ).distinct()
    return map_words(
        vocabulary, letters_and_digits, add_hash, "text string, entry long"
    )


def _continuation_counts(labelled: DataFrame, half: int) -> DataFrame:
    """Count the distinct words that precede each unigram and bigram, per class.

    ``entry`` is a word's hash, and ``context`` is the previous word's hash, or 0 for a unigram.
    Only the sum of fully discounted bigrams is needed, so they are aggregated under a null entry.
    Each call covers the entries whose highest bit is ``half``, so a context has one sum per half.
    """

    def extract_continuations(chunk: pa.RecordBatch, words: Words) -> dict:
        prev_hashes = _lag_within_text(words, words.hashes)
        toxic = chunk["toxic"].to_numpy()[words.owners]
        # Pack the word preceding the bigram and the class into one integer to reduce shuffle size.
        packed = _lag_within_text(words, prev_hashes) << 1 | toxic.view(np.uint64)
        half_idx = np.flatnonzero(words.hashes >> 63 == half)
        unique_idx = half_idx[
            factorise(
                combine_hashes(
                    prev_hashes[half_idx], words.hashes[half_idx], packed[half_idx]
                )
            )[0]
        ]
        unique_idx = unique_idx[
            np.argsort(prev_hashes[unique_idx] << 32 | words.hashes[unique_idx] >> 32)
        ]
        columns = {"context": prev_hashes, "entry": words.hashes, "use": packed}
        return {
            name: values[unique_idx].view(np.int64) for name, values in columns.items()
        }

    keys = ["context", "entry"]
    continuations = map_words(
        labelled,
        letters_and_digits,
        extract_continuations,
        "context long, entry long, use long",
    )
    toxic = F.col("use").bitwiseAND(1)
    counts = (
        F.count_if(toxic == label).alias(name) for label, name in enumerate(CLASSES)
    )
    bigrams = continuations.repartition(*keys).distinct().groupBy(*keys).agg(*counts)

    indicators = (F.least(name, F.lit(1)).alias(name) for name in CLASSES)
    unigram = F.struct(F.lit(0).cast("long").alias("context"), "entry", *indicators)
    entry = F.when(F.col("ordinary") + F.col("toxic") > PAIR_DISCOUNT, F.col("entry"))
    bigram = F.struct("context", entry.alias("entry"), *CLASSES)
    levels = F.when(F.col("context") == 0, F.array(unigram)).otherwise(
        F.array(unigram, bigram)
    )
    by_entry = _coalesce_partitions(bigrams).select(F.inline(levels)).groupBy(*keys)
    return _coalesce_partitions(
        by_entry.agg(*(F.sum(name).alias(name) for name in CLASSES))
    )


def _estimate_level(
    counts: DataFrame, discount: float, shared_discount: float
) -> tuple[DataFrame, DataFrame]:
    """Distributed version of :meth:`Level.estimate` for stored counts of any size.

    Returns the entries with ``own`` and ``backoff`` by class, and their contexts with ``backoff``.
    """
    class_sizes = [size or 1 for size in counts.agg(*map(F.sum, CLASSES)).first()]

    def apply_discount(count: Column, amount: float) -> Column:
        return F.when(
            F.isnotnull("entry") & (count > amount), count - amount
        ).otherwise(0.0)

    def clipped_sum(count: Column) -> Column:
        return F.greatest(F.sum(count), F.lit(1))

    class_mass = {
        name: apply_discount(F.col(name), discount * size / min(class_sizes))
        for name, size in zip(CLASSES, class_sizes, strict=True)
    }
    pooled = sum(F.col(name) - class_mass[name] for name in CLASSES)
    shared_mass = apply_discount(pooled, shared_discount)
    total_count = F.col("ordinary") + F.col("toxic")
    aggs = [F.sum(total_count).alias("uses"), clipped_sum(pooled).alias("pooled")]
    entry_columns = {"uses": total_count}
    for name in CLASSES:
        class_backoff = 1 - F.sum(class_mass[name]) / clipped_sum(F.col(name))
        aggs += [
            clipped_sum(F.col(name)).alias(f"total_{name}"),
            class_backoff.alias(f"freed_{name}"),
            (class_backoff * (1 - F.sum(shared_mass) / clipped_sum(pooled))).alias(
                f"backoff_{name}"
            ),
        ]
        shared_prob = F.col(f"freed_{name}") * shared_mass / F.col("pooled")
        entry_columns[f"own_{name}"] = (
            class_mass[name] / F.col(f"total_{name}") + shared_prob
        )
    totals = counts.groupBy("context").agg(F.count("entry").alias("entries"), *aggs)
    contexts = checkpoint_narrow_rows(totals.where(F.col("entries") > 0))
    entries = skew_join(
        counts.dropna(subset="entry"), contexts, ["context"], F.col("entry")
    )
    output_columns = [
        "context",
        "entry",
        "uses",
        *CLASSES,
        *_class_columns("own"),
        *_class_columns("backoff"),
    ]
    return entries.withColumns(entry_columns).select(*output_columns), contexts


def _compute_unigram_probabilities(
    vocabulary: DataFrame, spelling: dict[int, Level], backoff_weights: np.ndarray
) -> DataFrame:
    """Compute each word's unigram probabilities (``alone``) and its log-ratio if it were unseen."""

    def smooth(chunk: pa.RecordBatch, words: Words) -> dict:
        spelling_probs = backoff_weights * _spelling_probabilities(
            spelling, words, words.owners
        )
        unigram_probs = {
            f"alone_{name}": chunk[f"own_{name}"].to_numpy() + spelling_probs[:, label]
            for label, name in enumerate(CLASSES)
        }
        spelling_ratios = np.log(spelling_probs[:, 1] / spelling_probs[:, 0])
        return {
            "entry": chunk["entry"],
            "uses": chunk["uses"],
            "spelled": spelling_ratios,
        } | unigram_probs

    schema = "entry long, uses long, spelled double, alone_ordinary double, alone_toxic double"
    return map_words(vocabulary, letters_and_digits, smooth, schema, CHUNK_BYTES // 8)


def _build_term_weights(
    unigrams: DataFrame, contexts: DataFrame, bigrams: DataFrame
) -> DataFrame:
    """Compute the log-ratio weight of each unigram, context and bigram, by ``kind`` and ``key``."""

    def log_ratio(ordinary: Column, toxic: Column) -> Column:
        return F.log(toxic / ordinary)

    def select_terms(df: DataFrame, kind: int, key: Column, term: Column) -> DataFrame:
        spelling_ratio = F.col("spelled") if kind == _WORD else F.lit(0.0)
        columns = {
            "kind": F.lit(kind),
            "key": key,
            "term": term - spelling_ratio,
            "spelled": spelling_ratio,
        }
        return df.withColumns(columns).select(*columns, "uses")

    entry_probs, backoff, unigram_probs = map(
        _class_columns, ("own", "backoff", "alone")
    )
    lifts = (
        1 + entry_probs[label] / (backoff[label] * unigram_probs[label])
        for label in range(len(CLASSES))
    )
    bigram_key = F.expr(
        "(shiftleft(context, 1) | shiftrightunsigned(context, 63)) ^ entry"
    )
    joined_bigrams = bigrams.join(unigrams.select("entry", *unigram_probs), "entry")
    return (
        select_terms(unigrams, _WORD, F.col("entry"), log_ratio(*unigram_probs))
        .union(
            select_terms(
                contexts, _CONTEXT, F.bitwise_not("context"), log_ratio(*backoff)
            )
        )
        .union(select_terms(joined_bigrams, _PAIR, bigram_key, log_ratio(*lifts)))
    )


def _fit_spelling_levels(vocabulary: DataFrame) -> dict[int, Level]:
    """Fit character n-gram models on all labelled words, pruning n-grams seen in only one word."""

    def count_char_ngrams(chunk: pa.RecordBatch, words: Words) -> dict:
        offsets, min_starts, _ = words.spelled(words.owners)
        lengths, parts = words.ends - words.starts + 1, []
        for order in SPELLING_DISCOUNTS:
            contexts, entries = _hash_char_ngrams(words, offsets, min_starts, order)
            unique_idx, inverse_idx = factorise(entries)
            part = {
                "size": np.full(len(unique_idx), order),
                "context": contexts[unique_idx],
                "entry": entries[unique_idx],
            }
            for name in CLASSES:
                weights = chunk[name].to_numpy().clip(max=_SPELLING_WEIGHT)
                part[name] = np.bincount(inverse_idx, weights.repeat(lengths))
            parts.append(part | {"words": np.bincount(inverse_idx)})
        return {
            name: np.concatenate([part[name] for part in parts]) for name in parts[0]
        }

    schema = (
        "size long, context long, entry long, ordinary double, toxic double, words long"
    )
    partial_counts = map_words(
        vocabulary, letters_and_digits, count_char_ngrams, schema, CHUNK_BYTES // 8
    )
    keys = ["size", "context"]
    sums = [F.sum(name).alias(name) for name in CLASSES]
    retained_entry = F.when(F.sum("words") > 1, F.col("entry")).alias("kept")
    totals = (
        partial_counts.repartition(*keys)
        .groupBy(*keys, "entry")
        .agg(retained_entry, *sums)
    )
    pruned = totals.groupBy(*keys, F.col("kept").alias("entry")).agg(*sums)
    with_entry_count = pruned.withColumn(
        "entries", F.count("entry").over(Window.partitionBy(*keys))
    )
    counts = with_entry_count.where(F.col("entries") > 0).toArrow()
    return {
        order: Level.estimate(
            counts.filter(counts["size"].to_numpy() == order), discount
        )
        for order, discount in SPELLING_DISCOUNTS.items()
    }
