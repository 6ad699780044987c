import random

import numpy as np
import pyarrow as pa
import pytest

from seriesmart.llm import jobs
from seriesmart.llm.toxicity import Level, drop_toxic, fit_toxicity, score_toxicity
from seriesmart.session import settings
from tests.llm.support import (
    LARGE_DATA_SETTINGS,
    EDGE_CASE_TEXTS,
    make_documents,
    read_input_rows,
    random_words,
    with_conflicting_columns,
)
from tests.support import collect_rows, collect_stage_metrics

# Synthetic insults: a single word, words sharing a prefix, and a bigram of two non-toxic words.
INSULTS = ["grubnik", *(f"zorg{suffix}" for suffix in "abcdef"), "ka lo"]


def make_text_with_insults(rng, *insults):
    words = " ".join(random_words(rng, 80)).replace("ka lo", "ka mi").split()
    for insult in insults:
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def make_labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(1)
    toxic_flags = [int(i % 8 == 0) for i in range(800)]
    texts = [
        make_text_with_insults(rng, *["grubnik", "ka lo", rng.choice(INSULTS)] * flag)
        for flag in toxic_flags
    ]
    labels = [*enumerate(toxic_flags), (None, 1), (0, 0), (1, None), (800, 1), (801, 0)]
    return with_conflicting_columns(
        make_documents(spark, [*texts, None, ""])
    ), make_labels(spark, labels)


@pytest.fixture(scope="module")
def model(training):
    return fit_toxicity(*training)


def collect_predictions(spark, model, texts):
    scored_df = score_toxicity(make_documents(spark, texts), model)
    return [
        prediction for _, prediction in collect_rows(scored_df, "doc_id", "predicted")
    ]


def test_smoothing_moves_discounted_class_counts_to_shared_distribution():
    counts = {
        "context": [7] * 3,
        "entry": [1, 2, None],
        "ordinary": [5, 1, 2],
        "toxic": [0, 4, 0],
    }
    level = Level.estimate(pa.table(counts), discount=1)
    probs = level.smooth(np.full(4, 7), np.arange(1, 5), 0.25)
    # The class that is twice as large is discounted by 2. This gives shared counts of 2 for each
    # entry and 2 for the pruned mass. After discounting, the two entries keep 1.25 each.
    shared_probs = (np.array([1.25, 1.25, 0, 0]) + 3.5 * 0.25) / 6
    assert probs[:, 0] == pytest.approx([3 / 8, 0, 0, 0] + 5 / 8 * shared_probs)
    assert probs[:, 1] == pytest.approx([0, 3 / 4, 0, 0] + 1 / 4 * shared_probs)
    assert probs.sum(axis=0) == pytest.approx(1)


def test_detects_toxic_words_bigrams_and_unseen_variants(spark, model):
    rng = random.Random(2)
    toxic = [
        make_text_with_insults(rng, *[insult] * 3)
        for insult in ("GRUBNIK!!", "ka lo", "zorgka")
    ]
    clean = [make_text_with_insults(rng) for _ in range(50)]
    assert collect_predictions(spark, model, toxic + clean) == [1] * 3 + [0] * 50


def test_detects_toxic_bigram_ending_in_rare_word(spark):
    rng = random.Random(5)
    common_words = [f"w{i}" for i in range(5000)]

    def pad_phrase(phrase, num_words):
        return " ".join(
            [
                *rng.choices(common_words, k=num_words),
                phrase,
                *rng.choices(common_words, k=num_words),
            ]
        )

    # The insult is synthetic. Its last word occurs 12 times, versus about 40 for each common word.
    texts = [pad_phrase("you snarp" if i < 12 else "you", 250) for i in range(400)]
    labels = make_labels(spark, [(i, int(i < 200)) for i in range(400)])
    model = fit_toxicity(make_documents(spark, texts), labels)
    assert collect_predictions(
        spark, model, [pad_phrase("you snarp", 20), pad_phrase("you", 20)]
    ) == [1, 0]
    repeated_insults = " ".join(pad_phrase("you snarp", 50) for _ in range(20))
    assert collect_predictions(
        spark, model, [repeated_insults, pad_phrase("you snarp", 1000)]
    ) == [1, 0]


def test_scores_reflect_insult_density_across_full_text(spark, model):
    rng = random.Random(3)
    clean, toxic = (
        " ".join(make_text_with_insults(rng, *insults) for _ in range(30))
        for insults in ([], ["grubnik"] * 4)
    )
    assert collect_predictions(
        spark, model, [f"{clean} grubnik", f"{clean} {toxic}"]
    ) == [0, 1]


def test_pruned_model_trained_without_broadcast_detects_toxicity(spark, training):
    with settings(spark, LARGE_DATA_SETTINGS):
        pruned_model = fit_toxicity(*training, max_words=300, max_pairs=20)
    assert len(pruned_model.vocabulary) <= 300 and len(pruned_model.pairs.entries) <= 20
    rng = random.Random(4)
    assert collect_predictions(
        spark,
        pruned_model,
        [make_text_with_insults(rng, "grubnik", "ka lo"), make_text_with_insults(rng)],
    ) == [1, 0]


def test_scores_are_independent_of_in_memory_vocabulary_size(spark, training, model):
    rng = random.Random(6)
    texts = [
        make_text_with_insults(rng, *[insult] * repeats)
        for insult in INSULTS
        for repeats in (0, 1, 3)
    ]
    docs = make_documents(spark, [*texts, *texts[:5], None, ""])
    expected = dict(collect_rows(score_toxicity(docs, model), "doc_id", "score"))
    long_tail_model = fit_toxicity(*training, max_words=20, max_pairs=3)
    with settings(spark, LARGE_DATA_SETTINGS):
        actual = dict(
            collect_rows(score_toxicity(docs, long_tail_model), "doc_id", "score")
        )
        non_toxic_ids = collect_rows(drop_toxic(docs, long_tail_model), "doc_id")
    assert actual == pytest.approx(expected, abs=1e-5)
    assert non_toxic_ids == [
        (doc_id,) for doc_id, score in expected.items() if score < 0.7
    ]
    assert (
        model.tail.isEmpty()
        and long_tail_model.tail.select("kind").distinct().count() == 3
    )


def test_out_of_vocabulary_words_are_not_flagged_as_toxic(spark, data_dirs):
    docs, labels = (
        jobs.read_corpus_table(spark, data_dirs["medium"], name)
        for name in ("documents", "labels")
    )
    scored_df = score_toxicity(
        docs, fit_toxicity(docs, labels.filter("doc_id % 4 > 0"), max_words=8000)
    )
    assert (
        scored_df.join(labels, "doc_id").filter("toxic = 0 AND predicted = 1").count()
        <= 1
    )


def test_preserves_edge_case_rows_and_columns(spark, model):
    docs = with_conflicting_columns(
        make_documents(
            spark, [*EDGE_CASE_TEXTS, "grubnik", "grubnik"], [None, 1, 1] * 3
        )
    )
    non_toxic_df = drop_toxic(docs, model)
    assert non_toxic_df.columns == docs.columns and non_toxic_df.count() == len(
        EDGE_CASE_TEXTS
    )
    assert score_toxicity(docs, model).filter("score BETWEEN 0 AND 1").count() == 9


def test_predicts_non_toxic_without_training_labels(spark, training):
    assert collect_predictions(
        spark, fit_toxicity(training[0], make_labels(spark, [])), INSULTS[:1]
    ) == [0]


@pytest.mark.parametrize("data", ["medium", "odd"])
def test_held_out_precision_and_recall(spark, data_dirs, data):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in read_input_rows(data_dirs[data], "labels")
    }
    held_out = jobs.toxicity_scores(spark, data_dirs[data]).filter("held_out").collect()
    outcomes = [(labels.get(row.doc_id), row.predicted) for row in held_out]
    true_pos, false_neg, false_pos = map(outcomes.count, [(1, 1), (1, 0), (0, 1)])
    assert true_pos >= 0.8 * (true_pos + false_neg) and true_pos >= 0.9 * (
        true_pos + false_pos
    )


def test_no_training_shuffle_contains_all_bigram_occurrences(spark):
    rng = random.Random(7)
    words = [f"w{i}" for i in range(100)]
    docs = make_documents(
        spark, [" ".join(rng.choices(words, k=1000)) for _ in range(200)]
    )
    labels = make_labels(spark, [(i, i % 2) for i in range(200)])
    stages = collect_stage_metrics(spark, lambda: fit_toxicity(docs, labels))
    assert max(stage.shuffleWriteRecords() for stage in stages) < 0.7 * 200 * 1000


@pytest.fixture(scope="module")
def long_tailed(training):
    return fit_toxicity(*training, max_words=20, max_pairs=3)


def test_scoring_does_not_shuffle_one_row_per_rare_word_occurrence(spark, long_tailed):
    rng = random.Random(8)
    docs = make_documents(
        spark, [" ".join(random_words(rng, 1000)) for _ in range(200)]
    )
    stages = collect_stage_metrics(spark, lambda: long_tailed.scores(docs))
    assert (
        max(stage.shuffleWriteRecords() for stage in stages) <= long_tailed.tail.count()
    )


def test_multi_pass_scoring_reduces_peak_shuffle_size_and_preserves_scores(
    spark, model, long_tailed
):
    rng = random.Random(9)
    texts = [
        make_text_with_insults(rng, *rng.choices(INSULTS, k=i % 2)) for i in range(3000)
    ]
    docs = make_documents(spark, [*texts, *texts[:50], None, ""])
    expected = dict(model.scores(docs).collect())

    def max_shuffle_bytes(num_passes):
        actual = []
        stages = collect_stage_metrics(
            spark, lambda: actual.extend(long_tailed.scores(docs, num_passes).collect())
        )
        assert len(actual) == len(expected) and dict(actual) == pytest.approx(
            expected, abs=1e-5
        )
        return max(stage.shuffleWriteBytes() for stage in stages)

    assert max_shuffle_bytes(3) < 0.6 * max_shuffle_bytes(1)


@pytest.mark.parametrize("texts", [[], [None], ["grubnik"]])
def test_scoring_handles_empty_passes_and_unused_terms(
    spark, model, long_tailed, texts
):
    docs = make_documents(spark, texts)
    expected = dict(model.scores(docs).collect())
    with settings(spark, LARGE_DATA_SETTINGS):
        assert dict(long_tailed.scores(docs, 2).collect()) == pytest.approx(
            expected, abs=1e-5
        )
