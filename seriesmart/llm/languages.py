"""Detect the languages of a document and their proportions with a mixture model.

Each language is a distribution over hashed character n-grams, estimated from all labelled
documents. Each word is assumed to come from a single language. Expectation-maximisation (EM)
estimates the proportions, and a language is selected for a document only if it improves the
log-likelihood by more than a penalty (based on Lui, Lau and Baldwin, 2014).
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmart.llm.words import (
    CHUNK_BYTES,
    Words,
    factorise,
    letters,
    apply_text_udf,
    tokenise_batches,
)

UNDETERMINED = "und"
ORDERS = (1, 2, 3, 4)
# The model is serialised with each task, so it is limited to this many float32 values. With many
# languages, each gets fewer hash buckets.
MAX_MODEL_CELLS = 2**23

_MAX_BUCKETS, _MIN_BUCKETS = 2**18, 2**10
# Interpolation weight for smoothing each language's distribution with the mean of all languages.
_SMOOTHING = 0.02
# Floor on a word's log-likelihood relative to its best language, so that a single word cannot
# rule a language out.
_MIN_LOG_RATIO = -20.0
_EM_STEPS = 12


@dataclass(frozen=True)
class LanguageModel:
    """Language names and their log-probabilities, with shape (languages, n-gram buckets)."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Fit a language model from the n-gram counts of all documents, grouped by ``lang``.

    Rows with a null language or no letters are ignored. Duplicate rows are counted each time.
    """
    labelled_df = docs.select("lang", "text").dropna()
    max_languages = MAX_MODEL_CELLS // _MIN_BUCKETS
    languages = sorted(
        name
        for (name,) in docs.select("lang").dropna().distinct().take(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise ValueError(f"lang has over {max_languages} values")
    num_buckets = min(
        _MAX_BUCKETS, MAX_MODEL_CELLS >> (len(languages) - 1).bit_length()
    )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_language = defaultdict(lambda: np.zeros(num_buckets))
        for chunk, words in tokenise_batches(batches, letters):
            word_languages = chunk["language"].to_numpy()[words.owners]
            for language_id in np.flatnonzero(np.bincount(word_languages)):
                word_indices = np.flatnonzero(word_languages == language_id)
                unique_indices, word_ids = factorise(words.hashes[word_indices])
                ngrams, word_starts = _ngram_buckets(
                    words, word_indices[unique_indices], num_buckets
                )
                frequencies = np.repeat(
                    np.bincount(word_ids), np.diff(word_starts, append=len(ngrams[0]))
                )
                for bucket_ids in ngrams:
                    counts_by_language[language_id] += np.bincount(
                        bucket_ids, frequencies, num_buckets
                    )
        for language_id, counts in counts_by_language.items():
            used_buckets = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "cell": language_id * num_buckets + used_buckets,
                    "count": counts[used_buckets],
                }
            )

    language_id = (
        F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
    )
    indexed_df = labelled_df.select(language_id.alias("language"), "text")
    counts_df = (
        indexed_df.mapInArrow(count_ngrams, "cell long, count double")
        .groupBy("cell")
        .sum("count")
    )
    cell_indices, cell_counts = (column.to_numpy() for column in counts_df.toArrow())
    counts = np.zeros((len(languages), num_buckets), dtype=np.float32)
    counts.flat[cell_indices] = cell_counts

    observed_ids = np.flatnonzero(counts.any(axis=1))
    probs = counts[observed_ids] / counts[observed_ids].sum(axis=1, keepdims=True)
    background_probs = (probs.sum(axis=0) + 1 / num_buckets) / (len(observed_ids) + 1)
    smoothed_probs = (1 - _SMOOTHING) * probs + _SMOOTHING * background_probs
    return LanguageModel(
        tuple(languages[i] for i in observed_ids), np.log(smoothed_probs)
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 2.0
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``languages``, a list of (lang, share) by descending share.

    Each additional language must improve the log-likelihood by ``penalty`` times the log of the
    text length. ``lang_pred`` is the selected language with the largest share, with ties broken by
    name. ``score`` is its share multiplied by its probability relative to the unselected
    languages. The result is ``und`` with score 0 if the text is null or has no letters, or if the
    model has no languages.
    """

    def predict_batch(words: Words) -> pa.Array:
        shares = np.zeros((len(words.counts), len(model.languages)))
        scores = np.zeros(len(words.counts))
        has_words = words.counts > 0
        if model.languages and has_words.any():
            selected_shares, scores[has_words] = _Evidence.of(
                words, model
            ).select_languages(penalty)
            shares[has_words] = selected_shares.T
        return _build_predictions(shares, scores, model.languages)

    # The likelihood matrix has one value per word and language, so more languages need smaller chunks.
    chunk_bytes = CHUNK_BYTES // (len(model.languages) // 16 + 1)
    schema = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"
    prediction = apply_text_udf(
        F.col("text"), letters, predict_batch, schema, chunk_bytes
    )
    return docs.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "languages")}
    )


def _ngram_buckets(
    words: Words, word_indices: np.ndarray, num_buckets: int
) -> tuple[list, np.ndarray]:
    """Hash the n-grams ending at each character; return buckets by order and word start offsets."""
    char_offsets, min_offsets, word_starts = words.spelled(word_indices)
    ends = char_offsets + 1
    hashes = (
        words.hash_between(np.maximum(ends - order, min_offsets), ends)
        for order in ORDERS
    )
    return [
        order_hashes.view(np.int64) & (num_buckets - 1) for order_hashes in hashes
    ], word_starts


@dataclass
class _Evidence:
    """Likelihoods (one row per language) and weights of distinct words, grouped by document."""

    likelihoods: np.ndarray
    weights: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, words: Words, model: LanguageModel) -> "_Evidence":
        unique_indices, word_ids = factorise(words.hashes)
        ngrams, word_starts = _ngram_buckets(
            words, unique_indices, model.log_probabilities.shape[1]
        )
        char_log_probs = sum(
            model.log_probabilities.take(bucket_ids, axis=1) for bucket_ids in ngrams
        )
        # Each character ends one n-gram of each order, so average the orders to count it only once.
        word_log_probs = np.add.reduceat(char_log_probs, word_starts, axis=1) / len(
            ORDERS
        )
        likelihoods = np.exp(
            np.maximum(word_log_probs - word_log_probs.max(axis=0), _MIN_LOG_RATIO)
        )

        # Use sublinear term frequency to account for word burstiness within a document.
        term_indices, term_ids = factorise(
            words.owners * len(unique_indices) + word_ids
        )
        weights = 1 + np.log(np.bincount(term_ids), dtype=np.float32)
        counts = np.bincount(words.owners[term_indices])
        return cls(
            likelihoods.take(word_ids[term_indices], axis=1),
            weights,
            counts[counts > 0],
        )

    def select_languages(self, penalty: float) -> tuple[np.ndarray, np.ndarray]:
        """Return each document's shares and score, trying languages by unconstrained EM share."""
        monolingual_loglik = self._by_text(np.log(self.likelihoods) * self.weights)
        unconstrained_shares, max_loglik = self._maximise(
            np.ones_like(monolingual_loglik)
        )
        candidates = np.argsort(-unconstrained_shares, axis=0, kind="stable")
        min_gain = penalty * np.log(1 + self._by_text(self.weights))

        doc_indices = np.arange(len(self.counts))
        shares = np.zeros_like(monolingual_loglik)
        loglik = monolingual_loglik[candidates[0], doc_indices]
        shares[candidates[0], doc_indices] = 1
        for candidate in candidates[1:]:
            can_improve = max_loglik - loglik > min_gain
            if not can_improve.any():
                break
            language_mask = np.sign(shares)
            language_mask[candidate, doc_indices] = 1
            trial_shares, trial_loglik = self._only(can_improve)._maximise(
                language_mask[:, can_improve]
            )
            is_better = trial_loglik - loglik[can_improve] > min_gain[can_improve]
            improved_docs = doc_indices[can_improve][is_better]
            shares[:, improved_docs], loglik[improved_docs] = (
                trial_shares[:, is_better],
                trial_loglik[is_better],
            )

        unselected_odds = np.exp(np.minimum(monolingual_loglik - loglik, 0)) * (
            shares == 0
        )
        return shares, shares.max(axis=0) / (1 + unselected_odds.sum(axis=0))

    def _maximise(self, language_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run EM over the languages in ``language_mask`` and return shares and log-likelihoods."""
        shares = language_mask / language_mask.sum(axis=0)
        for _ in range(_EM_STEPS):
            joint = np.repeat(shares, self.counts, axis=1)
            joint *= self.likelihoods
            marginal = joint.sum(axis=0)
            joint *= self.weights / marginal
            # Add an epsilon so that near-zero shares don't become subnormal floats, which are slow.
            expected_counts = self._by_text(joint) + language_mask * 1e-9
            shares = expected_counts / expected_counts.sum(axis=0)
        return shares, self._by_text(np.log(marginal) * self.weights)

    def _by_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, np.cumsum(self.counts) - self.counts, axis=-1)

    def _only(self, doc_mask: np.ndarray) -> "_Evidence":
        word_mask = np.repeat(doc_mask, self.counts)
        likelihoods = self.likelihoods.compress(word_mask, axis=1)
        return _Evidence(likelihoods, self.weights[word_mask], self.counts[doc_mask])


def _build_predictions(
    shares: np.ndarray, scores: np.ndarray, languages: tuple[str, ...]
) -> pa.Array:
    labels = pa.array([*languages, UNDETERMINED])
    doc_indices, language_ids = np.nonzero(shares)
    language_ids = language_ids[
        np.lexsort((-shares[doc_indices, language_ids], doc_indices))
    ]
    offsets = np.searchsorted(doc_indices, np.arange(len(shares) + 1))
    predicted_ids = np.append(language_ids, len(languages))[
        np.where(np.diff(offsets), offsets[:-1], -1)
    ]
    fields = [labels.take(language_ids), shares[doc_indices, language_ids]]
    language_shares = pa.StructArray.from_arrays(fields, ["lang", "share"])
    columns = [
        labels.take(predicted_ids),
        scores,
        pa.ListArray.from_arrays(offsets, language_shares),
    ]
    return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "languages"])
