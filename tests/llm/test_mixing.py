import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from seriesmart.llm import jobs, mixing
from seriesmart.llm.mixing import allocate_capped_targets, fit_mix
from seriesmart.session import settings
from tests.llm.support import (
    LARGE_DATA_SETTINGS,
    EDGE_CASE_TEXTS,
    make_documents,
    read_input_rows,
    with_conflicting_columns,
)
from tests.support import collect_rows


def count_words_by(df, column):
    word_count = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    return dict(df.groupBy(column).agg(F.sum(word_count)).collect())


def test_excess_is_redistributed_until_no_target_exceeds_cap():
    sizes = {"a": 10, "b": 90, "c": 900, "d": 0}
    weights = {"a": 5, "b": 2, "c": 1, "d": 5}
    assert allocate_capped_targets(sizes, weights, 1000, 3) == {
        "a": 30,
        "b": 270,
        "c": 700,
        "d": 0,
    }


def test_each_source_is_within_half_a_document_of_target(spark, data_dirs):
    docs = {
        doc["doc_id"]: doc for doc in read_input_rows(data_dirs["odd"], "documents")
    }
    mix = jobs.source_mix(spark, data_dirs["odd"])
    by_source = defaultdict(list)
    for row in mix.collect():
        assert row.size == len((docs[row.doc_id]["text"] or "").encode().split())
        assert row.taken == row.copies * row.size
        assert abs(row.copies - row.rate) < 1 and row.copies <= 3
        by_source[docs[row.doc_id]["source"]].append(row)

    sizes = {
        source: sum(row.size for row in rows) for source, rows in by_source.items()
    }
    sorted_sources = [*sorted(sizes.keys() - {None}), None]
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    relative_errors = []
    for source, target in allocate_capped_targets(
        sizes, weights, sum(sizes.values()), 3
    ).items():
        rows = by_source[source]
        assert {(row.source_size, row.target) for row in rows} == {
            (sizes[source], target)
        }
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2 + 1
        )
        relative_errors.append(abs(sum(row.taken for row in rows) / target - 1))
    assert (
        max(relative_errors) < 0.05
        and sum(relative_errors) / len(relative_errors) < 0.01
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        assert collect_rows(jobs.source_mix(spark, data_dirs["odd"])) == collect_rows(
            mix
        )


def test_balances_two_columns_with_multiplicative_weights(spark):
    rng = random.Random(1)
    sources, langs = zip(
        *rng.choices(["ax", "ay", "bx", "by"], [6, 1, 2, 3], k=3000), strict=True
    )
    docs = make_documents(
        spark, ["w " * rng.randint(1, 20) for _ in sources], source=sources, lang=langs
    )
    mix = fit_mix(docs, {"source": {"a": 1, "b": 1}, "lang": {"x": 1, "y": 2}})
    for column, targets in mix.targets.items():
        assert count_words_by(mix.apply(docs), column) == pytest.approx(targets, abs=21)
    rates = {
        sources[row.doc_id] + langs[row.doc_id]: row.rate
        for row in mix.decisions().collect()
    }
    assert rates["ax"] * rates["by"] == pytest.approx(rates["ay"] * rates["bx"])

    capped_mix = fit_mix(
        docs, {"source": {"a": 1, "b": 1}, "lang": {"x": 2, "y": 3}}, max_copies=2
    )
    assert capped_mix.decisions().agg(F.max("rate"), F.max("copies")).first() == (2, 2)
    assert count_words_by(capped_mix.apply(docs), "lang") == pytest.approx(
        capped_mix.targets["lang"], abs=21
    )


def test_solver_converges_on_skewed_sources_with_small_source_near_cap(spark):
    cells = spark.createDataFrame(
        [([0], 1000), ([1], 10**13)], "cell array<int>, words long"
    )
    multipliers = mixing._solve_dual(cells, np.array([2999, 10**12]), columns=1, cap=3)
    assert np.exp(multipliers) == pytest.approx([2.999, 0.1])


def test_rejects_infeasible_targets(spark):
    docs = make_documents(spark, ["w", "w"], source=["a", "b"], lang=["x", "y"])
    with pytest.raises(ValueError, match="can't all be met"):
        fit_mix(docs, {"source": {"a": 1, "b": 2}, "lang": {"x": 2, "y": 1}})


def test_downsamples_duplicate_rows(spark):
    docs = make_documents(
        spark,
        ["w"] * 4000,
        [1] * 3000 + [None] * 1000,
        source=["a"] * 3000 + [None] * 1000,
    )
    mixed_df = fit_mix(docs, {"source": {"a": 1, None: 1}}).apply(docs)
    assert count_words_by(mixed_df, "source") == pytest.approx(
        {"a": 2000, None: 2000}, rel=0.05
    )


def test_preserves_columns_and_drops_empty_or_unweighted_sources(spark):
    sources = ["blank", "blank", "a", "a", "unweighted", "zero", "a"]
    docs = with_conflicting_columns(
        make_documents(spark, EDGE_CASE_TEXTS, source=sources)
    )
    mixed_df = fit_mix(
        docs, {"source": {"a": 1, "blank": 1, "zero": 0}}, budget=5
    ).apply(docs)
    assert mixed_df.columns == docs.columns
    assert Counter(collect_rows(mixed_df, "doc_id", "cell")) == {
        (2, "mine"): 3,
        (3, "mine"): 3,
        (6, "mine"): 3,
    }
