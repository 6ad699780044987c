import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from seriesmart.llm import jobs, near_duplicates
from seriesmart.llm.near_duplicates import (
    MinMaxHashing,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from seriesmart.session import settings
from tests.llm.support import (
    LARGE_DATA_SETTINGS,
    EDGE_CASE_TEXTS,
    make_documents,
    random_words,
    run_corpus_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_table, collect_rows


def brute_force_groups(texts, threshold_pct):
    tokenised = [(text or "").encode().lower().split() for text in texts]
    shingles = [
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))} - {()}
        for tokens in tokenised
    ]
    labels = list(range(len(texts)))
    for (left_id, left), (right_id, right) in combinations(enumerate(shingles), 2):
        if left and 100 * len(left & right) >= threshold_pct * len(left | right):
            low, high = sorted([labels[left_id], labels[right_id]])
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingles[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.randrange(3)}"
    return words


def collect_duplicate_groups(docs, method):
    return collect_rows(find_near_duplicate_groups(docs, method).drop("text_hash"))


@pytest.mark.parametrize("data", ["medium", "odd"])
def test_job_matches_reference_sql(spark, data_dirs, data):
    expected = run_corpus_sql("near_duplicates", data_dirs[data])
    assert_same_table(jobs.near_duplicates(spark, data_dirs[data]), expected)


def test_groups_match_brute_force_when_buckets_are_split(spark):
    rng = random.Random(1)
    base = random_words(rng, 90)
    passage = random_words(rng, 60)
    chain = [random_words(rng, 70)]
    for _ in range(30):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    near_threshold = [
        apply_random_edits(rng, base, rng.randint(1, 3)) for _ in range(150)
    ]
    boilerplate = [passage + random_words(rng, rng.randint(3, 25)) for _ in range(50)]
    texts = [" ".join(words) for words in chain + near_threshold + boilerplate]
    texts += [*EDGE_CASE_TEXTS, *["One two", "one  TWO", "É", "é"] * 12]
    rng.shuffle(texts)
    with settings(spark, LARGE_DATA_SETTINGS):
        actual = collect_duplicate_groups(
            make_documents(spark, texts), MinMaxHashing(85, tile_weight=5000)
        )
    assert actual == brute_force_groups(texts, 85)


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(48)]
    texts = [
        " ".join(part) for part in (words[:24], words[:21], words[24:], words[24:44])
    ]
    assert [
        row[2]
        for row in collect_duplicate_groups(
            make_documents(spark, texts), MinMaxHashing(85)
        )
    ] == [0, 0, 2, 3]


def test_large_duplicate_group_scales_linearly_with_bounded_tiles(spark, monkeypatch):
    base = " ".join(random_words(random.Random(2), 100))
    original_confirm = near_duplicates._confirm
    tile_sizes = []

    def spy(tile_assignments, *args):
        tile_sizes.extend(
            size for _, size in tile_assignments.groupBy("meeting").count().collect()
        )
        return original_confirm(tile_assignments, *args)

    monkeypatch.setattr(near_duplicates, "_confirm", spy)
    docs = make_documents(spark, [f"{base} copy{i}" for i in range(3000)])
    assert {
        row[2]
        for row in collect_duplicate_groups(docs, MinMaxHashing(tile_weight=20_000))
    } == {0}
    assert max(tile_sizes) < 100 and sum(tile_sizes) < 4 * 3000


def test_min_max_hashing_is_unbiased_with_lower_variance_than_minhash():
    rng = np.random.default_rng(3)
    method = MinMaxHashing()
    unions = rng.integers(2**64, size=(4000, 4), dtype=np.uint64)
    left = method.signatures(list(unions[:, :3]))
    right = method.signatures(list(unions[:, 1:]))
    estimates = (left == right).mean(axis=1)
    assert left.shape[1] == 2 * method.permutations
    assert estimates.mean() == pytest.approx(0.5, abs=0.003)
    assert estimates.var() < 0.8 * 0.25 / left.shape[1]


def test_deduplication_keeps_one_row_per_group_and_all_columns(spark):
    rows = [
        (5, "a b c"),
        (5, "a b c"),
        (7, "A b c"),
        (None, "a b c"),
        (None, "d"),
        (7, "e"),
    ]
    ids, texts = zip(*rows, (8, None), (9, ""), strict=True)
    docs = with_conflicting_columns(make_documents(spark, texts, ids))
    deduped_df = drop_near_duplicates(docs)
    assert (
        deduped_df.columns == docs.columns
        and deduped_df.filter(F.col("node") != "mine").isEmpty()
    )
    assert collect_rows(deduped_df, "doc_id", "text") == [
        (5, "a b c"),
        (7, "e"),
        (8, None),
        (9, ""),
        (None, "d"),
    ]
