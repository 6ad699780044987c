import numpy as np
import pytest
from pyspark.sql import functions as F

from seriesmart.llm import bloom
from seriesmart.llm.bloom import BloomFilter
from seriesmart.llm.joins import (
    select_keyed_text,
    join_on_document_key,
    sparse_skew_join,
)
from seriesmart.session import settings
from seriesmart.sources.files import checkpointed
from tests.llm.support import (
    LARGE_DATA_SETTINGS,
    make_documents,
    with_conflicting_columns,
)
from tests.support import collect_rows


def max_shuffle_rows(df) -> int:
    """Execute a DataFrame and return the number of rows written by its largest shuffle."""
    df.collect()
    counts = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange":
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
    return max(counts)


@pytest.mark.parametrize(
    ("cells", "strangers"), [(2**22, 0.005), (2**12, 0.015), (2**3, 1)]
)
def test_bloom_filter_has_no_false_negatives_at_any_load(
    spark, monkeypatch, cells, strangers
):
    monkeypatch.setattr(bloom, "MAX_CELLS", cells)
    bloom_filter = BloomFilter.of(spark.range(10_000), F.xxhash64("id"))
    hashes = spark.range(50_000).select(F.xxhash64("id")).toArrow()[0].to_numpy()
    might_contain = bloom_filter.admits(hashes.view(np.uint64))
    assert len(bloom_filter.cells) <= cells
    assert might_contain[:10_000].all() and might_contain[10_000:].mean() <= strangers


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_document_key_join_matches_with_and_without_broadcast(spark, how):
    texts = ["a", "a", "b", None, "", "c", "d"]
    ids = [1, 1, 1, None, None, 2, 3]
    docs = with_conflicting_columns(
        make_documents(spark, texts, ids).selectExpr("int(doc_id) AS doc_id", "text")
    )
    keyed_df = select_keyed_text(
        make_documents(spark, ["a", None, "gone"], [1, None, 9])
    )
    lookup_df = checkpointed(keyed_df.withColumn("mark", F.lit(7)))
    broadcast_df = join_on_document_key(docs, lookup_df, how)
    with settings(spark, LARGE_DATA_SETTINGS):
        shuffled_df = join_on_document_key(docs, lookup_df, how)
        actual = sorted(shuffled_df.collect(), key=repr)
    assert shuffled_df.dtypes == broadcast_df.dtypes and actual == sorted(
        broadcast_df.collect(), key=repr
    )
    assert len(actual) == {"inner": 3, "left": 7, "left_semi": 3, "left_anti": 4}[how]


def test_sparse_skew_join_preserves_hot_null_and_unmatched_keys(spark):
    df = spark.range(90).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0L WHEN 1 THEN id END AS key"
    )
    lookup_df = checkpointed(spark.range(5).selectExpr("id AS key", "-id AS value"))
    with settings(spark, LARGE_DATA_SETTINGS):
        actual = collect_rows(
            sparse_skew_join(df, lookup_df, ["key"], F.hash("id"), "left")
        )
    assert actual == collect_rows(df.join(lookup_df, "key", "left"))


def test_unmatched_documents_are_not_shuffled(spark):
    docs = checkpointed(
        spark.range(20_000).selectExpr("id AS doc_id", "string(id) AS text")
    )
    lookup_df = checkpointed(
        select_keyed_text(docs.filter("doc_id % 100 = 0")).drop("text")
    )
    with settings(spark, LARGE_DATA_SETTINGS | {"spark.sql.adaptive.enabled": "false"}):
        assert (
            200
            <= max_shuffle_rows(join_on_document_key(docs, lookup_df, "left_anti"))
            < 300
        )
        assert (
            200
            <= max_shuffle_rows(
                sparse_skew_join(docs, lookup_df, ["doc_id"], F.hash("text"))
            )
            < 300
        )
