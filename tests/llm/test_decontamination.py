import random
import re

import pytest

from seriesmart.llm import jobs
from seriesmart.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from seriesmart.session import settings
from tests.llm.support import (
    LARGE_DATA_SETTINGS,
    EDGE_CASE_TEXTS,
    make_documents,
    read_input_rows,
    random_words,
    with_conflicting_columns,
)
from tests.support import collect_rows

# A synthetic benchmark question.
BENCHMARK_ITEM = "Which river runs through the old town and feeds the two mills below the northern gate?"


def tokenise(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def has_overlap(doc_tokens: list[str], item_tokens: list[str]) -> bool:
    for offset in range(-len(item_tokens), len(doc_tokens)):
        matches = [
            0 <= offset + i < len(doc_tokens) and doc_tokens[offset + i] == token
            for i, token in enumerate(item_tokens)
        ]
        if any(
            sum(matches[i : i + 14]) >= min(len(item_tokens), 11)
            for i in range(len(item_tokens))
        ):
            return len(item_tokens) >= 8 or doc_tokens == item_tokens
    return False


def make_benchmark(spark, texts, ids=None):
    return make_documents(spark, texts, ids).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize("overrides", [{}, LARGE_DATA_SETTINGS])
def test_spaced_seeds_match_brute_force_alignment(spark, overrides):
    rng = random.Random(1)
    items = [random_words(rng, length) for length in (7, 8, 10, 11, 13, 14, 20, 30)]
    texts = []
    for _ in range(300):
        passage = rng.choice(items)[rng.choice([0, 0, 1, 4]) :]
        mutated = [word if rng.random() > 0.2 else "other" for word in passage]
        texts.append(
            random_words(rng, rng.choice([0, 9]))
            + mutated
            + random_words(rng, rng.choice([0, 9]))
        )
    expected = [
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if has_overlap(text, item)
    ]
    docs_df = make_documents(spark, [*map(" ".join, texts)])
    benchmark_df = make_benchmark(spark, [*map(" ".join, items)])
    with settings(spark, overrides):
        assert (
            collect_rows(find_overlaps(docs_df, benchmark_df), "doc_id", "item_id")
            == expected
        )
    assert 50 < len(expected) < 250


def test_locates_overlap_at_end_of_long_document(spark):
    reformatted_item = BENCHMARK_ITEM.upper().replace(" ", " | ").rstrip("?")
    docs_df = make_documents(
        spark,
        [
            "wörd " * 300_000 + reformatted_item,
            BENCHMARK_ITEM[:40],
            BENCHMARK_ITEM[40:],
        ],
    )
    assert collect_rows(
        flag_contaminated(
            docs_df, make_benchmark(spark, [BENCHMARK_ITEM, BENCHMARK_ITEM], [4, 9])
        )
    ) == [
        (0, True, 2, 4, 1_500_000, 1_500_000 + len(reformatted_item)),
        (1, False, 0, None, None, None),
        (2, False, 0, None, None, None),
    ]


def test_drops_only_contaminated_rows_despite_null_or_duplicate_ids(spark):
    ids = [None, 1, 2, 2, 3, 4, 5, None, 1, 1]
    docs_df = with_conflicting_columns(
        make_documents(
            spark,
            [*EDGE_CASE_TEXTS, BENCHMARK_ITEM, BENCHMARK_ITEM, BENCHMARK_ITEM],
            ids,
        )
    )
    clean_df = drop_contaminated(
        docs_df,
        with_conflicting_columns(
            make_benchmark(spark, [None, "", BENCHMARK_ITEM], [1, 2, None])
        ),
    )
    assert clean_df.columns == docs_df.columns
    assert collect_rows(clean_df, "doc_id") == [
        (1,),
        (2,),
        (2,),
        (3,),
        (4,),
        (5,),
        (None,),
    ]
    assert drop_contaminated(docs_df, make_benchmark(spark, [])).count() == len(ids)


def test_matches_short_items_on_whole_lines_and_warns_on_items_without_tokens(spark):
    # Synthetic benchmark questions.
    items = ["Name the river.", "Why?", "Which mill is older?\nThe upper.", "?!", None]
    texts = [
        "NAME the river",
        "wörds first\r\n  why\r\nand more",
        f"Quiz\n\n{items[2]}\nEnd",
        "so name the river\nwhy not\nask which mill is older the upper",
        "name the",
        "river",
    ]
    with pytest.warns(UserWarning, match="no words: 2"):
        overlaps_df = find_overlaps(
            make_documents(spark, [*texts, *EDGE_CASE_TEXTS]),
            make_benchmark(spark, items),
        )
    expected = [(0, 0, 0, 14), (1, 1, 15, 18), (2, 2, 6, 36)]
    assert collect_rows(overlaps_df, "doc_id", "item_id", "start", "end") == expected


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask avoids"):
        SpacedSeeds(masks=("111111",))


def test_job_flags_documents_containing_benchmark_items(spark, data_dirs):
    def extract_8grams(text):
        tokens = tokenise(text)
        return {tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)}

    items = [item["text"] for item in read_input_rows(data_dirs["medium"], "benchmark")]
    texts = {
        doc["doc_id"]: doc["text"]
        for doc in read_input_rows(data_dirs["medium"], "documents")
    }
    benchmark_ngrams = set().union(*map(extract_8grams, items))
    exact_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    ngram_match_ids = {
        doc_id
        for doc_id, text in texts.items()
        if extract_8grams(text) & benchmark_ngrams
    }
    results = jobs.benchmark_contamination(spark, data_dirs["medium"]).collect()
    assert (
        set()
        < exact_match_ids
        <= {row.doc_id for row in results if row.contaminated}
        <= ngram_match_ids
    )
