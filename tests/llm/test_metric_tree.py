import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from seriesmart.llm import jobs
from seriesmart.llm.metric_tree import (
    BestFirstSearch,
    build_forest,
    bulk_load,
    load_pages,
    quantise,
)
from tests.llm.support import run_corpus_sql, with_conflicting_columns
from tests.support import assert_same_table, collect_rows


def brute_force_knn(rows, is_query, k):
    for i, (query_id, query) in enumerate(rows):
        if is_query(query_id):
            candidates = rows[:i] + rows[i + 1 :]
            scored = sorted(
                (-sum(map(int.__mul__, query, vector)), vec_id)
                for vec_id, vector in candidates
            )
            yield from (
                (query_id, rank, neighbour_id, -score)
                for rank, (score, neighbour_id) in enumerate(scored[:k], 1)
            )


def make_vectors(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, vector array<long>")
    )


@pytest.mark.parametrize("data", ["medium", "odd"])
def test_job_matches_reference_sql(spark, data_dirs, data):
    expected = run_corpus_sql("nearest_embeddings", data_dirs[data])
    assert_same_table(jobs.nearest_embeddings(spark, data_dirs[data]), expected)


@pytest.mark.parametrize("largest", [3, 2**27])
def test_deep_tree_search_matches_brute_force(spark, largest):
    rng = np.random.default_rng(1)
    random_vectors = rng.integers(-largest, largest, (600, 4)) * rng.integers(
        1, 6, (600, 1)
    )
    vectors = [
        *random_vectors.tolist(),
        *[[largest] * 4] * 300,
        *[[0] * 4, [], [1], [1] * 6] * 10,
    ]
    rows = [
        (int(vec_id), vector)
        for vec_id, vector in zip(rng.permutation(940), vectors, strict=True)
    ]
    rows += rows[:20]
    invalid_rows = [(None, [1]), (1000, None), (1005, [1, None]), (1010, [2**31, 0])]
    forest = build_forest(
        make_vectors(spark, rows + invalid_rows), tree_rows=400, leaf_rows=8
    )
    result = forest.search(forest.vectors.filter("vec_id % 5 = 0"), k=7, block_rows=60)
    assert collect_rows(result) == sorted(
        brute_force_knn(rows, lambda vec_id: vec_id % 5 == 0, 7)
    )


def test_external_query_returns_all_candidates_when_fewer_than_k(spark):
    forest = build_forest(make_vectors(spark, [(2, [1, 0]), (1, [0, 1])]))
    result = forest.search(make_vectors(spark, [(1, [3, 3])]), 20)
    assert collect_rows(result) == [(1, 1, 1, 3), (1, 2, 2, 3)]


def test_pruning_skips_most_inner_products_on_clustered_vectors():
    rng = np.random.default_rng(2)
    vectors = rng.integers(-60, 60, (40, 16)).repeat(200, axis=0) + rng.integers(
        -3, 4, (8000, 16)
    )
    row_ids = np.arange(len(vectors))
    block = pa.table(
        {
            "tree": row_ids * 0,
            "row": row_ids,
            "vec_id": row_ids,
            "vector": list(vectors),
        }
    )
    search = BestFirstSearch(
        load_pages(bulk_load(block, 32)), vectors[:10], row_ids[:10], 5
    ).run()
    scores = vectors[:10] @ vectors.T
    np.fill_diagonal(scores, 0)
    assert (search.scores == -np.sort(-scores)[:, :5]).all()
    assert search.computed < 0.2 * scores.size


def test_quantise_floors_components_and_nulls_invalid_values(spark):
    embedding = F.lit([0.999, -0.001, -1.0, math.nan, math.inf, 1e30, None])
    assert spark.range(1).select(quantise(embedding, 64)).first()[0] == [
        63,
        -1,
        -64,
        *[None] * 4,
    ]
