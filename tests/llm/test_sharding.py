import math
import zlib
from collections import Counter

import numpy as np
import pytest

from seriesmart.llm import jobs, sharding
from seriesmart.llm.sharding import (
    sample_multivariate_hypergeometric,
    sample_block_allocation,
    shuffle_into_shards,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    read_input_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_table, collect_rows


def expected_shard_positions(num_rows: int, num_shards: int) -> list[tuple[int, int]]:
    return sorted((i % num_shards, i // num_shards) for i in range(num_rows))


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(1)
    population = np.array([3, 2, 4])
    sample_counts = Counter(
        tuple(sample_multivariate_hypergeometric(rng, population, 4))
        for _ in range(6000)
    )
    for sample, count in sample_counts.items():
        probability = math.prod(map(math.comb, population, sample)) / math.comb(9, 4)
        assert count / 6000 == pytest.approx(probability, abs=0.02)


def test_per_block_allocations_match_marginals_for_a_trillion_rows():
    sizes = np.array([1, 4, 3, 2]) * 10**11
    capacities = np.full(10, 10**11)
    matrix = np.array(
        [
            sample_block_allocation(block, sizes, capacities, seed=7)
            for block in range(4)
        ]
    )
    assert (matrix.sum(axis=1) == sizes).all() and (
        matrix.sum(axis=0) == capacities
    ).all()
    assert matrix / sizes[:, None] == pytest.approx(0.1, rel=1e-4)


def test_shuffle_is_balanced_deterministic_and_uncorrelated_with_input_order(
    spark, monkeypatch
):
    monkeypatch.setattr(sharding, "_BLOCK_BITS", 10)
    df = spark.range(0, 20_003, numPartitions=5)
    baseline, same_seed, different_seed = (
        collect_rows(shuffle_into_shards(df, 7, seed)) for seed in (1, 1, 2)
    )
    assert baseline == same_seed != different_seed
    assert sorted(row[1:] for row in baseline) == expected_shard_positions(20_003, 7)

    ids, shards, slots = np.array(baseline).T
    counts, *_ = np.histogram2d(ids, shards * 2858 + slots, bins=20)
    # The chi-squared statistic has 361 degrees of freedom, so its standard deviation is about 27.
    assert 250 < ((counts - counts.mean()) ** 2 / counts.mean()).sum() < 470
    assert np.mean(np.diff(ids[np.lexsort((slots, shards))]) > 0) == pytest.approx(
        0.5, abs=0.01
    )


def test_preserves_edge_case_and_duplicate_rows(spark):
    docs = with_conflicting_columns(
        make_documents(spark, EDGE_CASE_TEXTS * 2, [None, 1] * 7, slot=["old"] * 14)
    )
    sharded_df = shuffle_into_shards(docs, 24)
    assert_same_table(sharded_df.drop("shard", "slot"), docs.drop("slot"))
    assert collect_rows(sharded_df, "shard", "slot") == expected_shard_positions(14, 24)


def test_job_reports_shard_position_and_size_for_every_document(spark, data_dirs):
    docs = read_input_rows(data_dirs["odd"], "documents")
    sharded_df = jobs.shard_assignment(spark, data_dirs["odd"])
    sizes = sorted(
        (doc["doc_id"], len((doc["text"] or "").encode()) + 8) for doc in docs
    )
    assert collect_rows(sharded_df, "doc_id", "size") == sizes
    assert collect_rows(sharded_df, "shard", "slot") == expected_shard_positions(
        len(docs), 24
    )


def test_job_computes_sizes_and_checksums_after_shuffle(spark, tmp_path, monkeypatch):
    def shuffle_and_corrupt(df, num_shards):
        # Simulate data corruption during the shuffle.
        sharded_df = shuffle_into_shards(df, num_shards)
        return sharded_df.replace("intact", "cut", "text")

    make_documents(spark, ["intact", "other"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    monkeypatch.setattr(jobs, "shuffle_into_shards", shuffle_and_corrupt)
    actual = collect_rows(
        jobs.shard_assignment(spark, str(tmp_path)), "doc_id", "size", "text_crc32"
    )
    assert actual == [(0, 11, zlib.crc32(b"cut")), (1, 13, zlib.crc32(b"other"))]
