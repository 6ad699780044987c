import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from seriesmart.llm import jobs
from seriesmart.sources.files import checkpointed
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    read_input_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_table


def test_each_stage_processes_previous_stage_output(spark, data_dirs):
    data_dir = data_dirs["odd"]
    edge_case_docs = make_documents(
        spark, EDGE_CASE_TEXTS * 2, [None, *range(5000, 5006)] * 2
    )
    docs = with_conflicting_columns(
        jobs.read_corpus_table(spark, data_dir).unionByName(edge_case_docs, True)
    )
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(checkpointed(stage(spark, results[-1], data_dir)))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    raw, non_toxic, deduped, decontaminated, mixed = (
        [tuple(row) for row in result.select("doc_id", "text").collect()]
        for result in results[:-1]
    )
    assert set(raw) > set(non_toxic) > set(deduped) > set(decontaminated) > set(mixed)

    labels = {
        row["doc_id"]: row["toxic"] for row in read_input_rows(data_dir, "labels")
    }
    dropped_labels = [labels.get(doc_id) for doc_id, _ in set(raw) - set(non_toxic)]
    assert (
        dropped_labels.count(1) > 0.9 * list(labels.values()).count(1)
        and dropped_labels.count(0) <= 2
    )
    non_blank_texts = [text for _, text in deduped if text and text.strip()]
    assert len(non_blank_texts) == len(set(non_blank_texts))
    benchmark_texts = [
        item["text"] for item in read_input_rows(data_dir, "benchmark") if item["text"]
    ]
    assert not any(
        item in text for _, text in decontaminated if text for item in benchmark_texts
    )
    assert len(mixed) > len(set(mixed)) and len(decontaminated) > 0.65 * len(raw)
    assert_same_table(results[-1].drop("shard", "slot"), results[-2])


@pytest.fixture(scope="module")
def no_rows(data_dirs, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    for name in ("documents", "labels", "benchmark", "embeddings", "pages"):
        schema = pq.read_schema(f"{data_dirs['small']}/{name}.parquet")
        pq.write_table(schema.empty_table(), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("job", [*jobs.JOBS.values(), corpus_pipeline.run])
def test_empty_tables_give_empty_results(spark, no_rows, job, recwarn):
    assert job(spark, no_rows).collect() == []
