"""Helpers for building small test corpora. All text is synthetic."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from seriesmart.llm.joins import BROADCAST_ROWS_SETTING
from seriesmart.plain_sql import load_plain_sql
from tests.support import MANY_TASKS_SETTINGS, SKEW_SETTINGS

# Force the query plans used for large data: disable broadcast joins and treat groups as skewed.
LARGE_DATA_SETTINGS = (
    MANY_TASKS_SETTINGS | SKEW_SETTINGS | {BROADCAST_ROWS_SETTING: "0"}
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "node",
    "seed",
    "size",
    "cell",
    "draw",
    "place",
    "found",
    "toxic",
    "text_hash",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\0",
    "?!",
    "ß İ 𝒳 日本語",
    "long " * 300_000 + "end",
]


def random_words(
    rng: random.Random, word_count: int, syllables: str = "ka lo mi nu pe ra si to vu"
) -> list[str]:
    syllable_pool = syllables.split()
    return [
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4)))
        for _ in range(word_count)
    ]


def make_documents(spark, texts, ids=None, **extra_columns):
    """Build a documents DataFrame with optional extra string columns. IDs default to 0, 1, ..."""
    doc_ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    string_columns = {
        name: pa.array(values, pa.string())
        for name, values in {"text": texts, **extra_columns}.items()
    }
    return spark.createDataFrame(pa.table({"doc_id": doc_ids} | string_columns))


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in (*CONFLICTING_COLUMNS, "a.b"))
    )


def read_input_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_corpus_sql(name: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return pa.table(connection.sql(load_plain_sql(name)))
