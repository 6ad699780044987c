"""All PII in these tests is synthetic."""

import random
import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from seriesmart.llm import jobs
from seriesmart.llm.pseudonyms import (
    FORMATS,
    feistel_permute,
    pseudonymise,
    depseudonymise,
)
from seriesmart.session import settings
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, with_conflicting_columns
from tests.support import assert_same_table, collect_rows

VALID_PII = {
    "email": ["Jo.Doe+42@mail3.example.com", "4111111111111111@example.org"],
    "card": ["4111111111111111", "4111 1111 1111 1111", "3782-822463-10005"],
    "phone": ["+1 (017) 555-7713", "017.555.7713", "+44 20 7946 0958", "+4930123456"],
    "ip": ["192.0.2.44", "255.100.99.10"],
    "ssn": ["078-05-1120", "899-99-9999"],
    "date": ["2000-02-29", "29.02.2000", "02/29/2000", "1900-01-01", "2099-12-31"],
}
INVALID_PII = [
    *(
        "4111111111111112",
        "x4111111111111111",
        "0.4111111111111111",
        "256.1.1.1",
        "1.2.3.4.5",
    ),
    *(
        "01.2.3.4",
        "666-12-3456",
        "123-00-4567",
        "2001-02-29",
        "13/13/2000",
        "1899-12-31",
        "v2.0",
    ),
]


def pseudonymise_texts(spark, texts, key="k"):
    return [
        text
        for _, text in collect_rows(
            pseudonymise(make_documents(spark, texts), key), "doc_id", "text"
        )
    ]


def shape(text):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", text)))


def test_feistel_network_is_an_invertible_permutation(spark):
    symbols = F.expr("array(id % 3, id div 3 % 10, id div 30)").cast("array<int>")
    cipher_args = F.lit([3, 10, 26]), F.lit("tweak"), "key"
    permuted_df = spark.range(780).select(
        symbols.alias("plain"), feistel_permute(symbols, *cipher_args).alias("hidden")
    )
    plaintext, ciphertext, decrypted = zip(
        *permuted_df.select(
            "*", feistel_permute(F.col("hidden"), *cipher_args, True)
        ).collect()
    )
    assert sorted(ciphertext) == sorted(plaintext) and decrypted == plaintext
    assert sum(map(list.__eq__, plaintext, ciphertext)) < 8


def test_pseudonyms_preserve_format_and_round_trip(spark):
    kinds, texts = zip(
        *((kind, f"é ({value}).") for kind in FORMATS for value in VALID_PII[kind])
    )
    pseudonymised_df = pseudonymise(make_documents(spark, texts), "k")
    for row in pseudonymised_df.collect():
        assert row.text != texts[row.doc_id] and shape(row.text) == shape(
            texts[row.doc_id]
        )
        assert row[f"n_{kinds[row.doc_id]}"] == sum(row[2:]) == 1
    assert_same_table(
        depseudonymise(pseudonymised_df, "k").select("doc_id", "text"),
        make_documents(spark, texts),
    )


def test_randomly_concatenated_values_round_trip(spark):
    rng = random.Random(1)
    fragments = [*sum(VALID_PII.values(), INVALID_PII), *" .-@+/(T7" * 3]
    docs = make_documents(
        spark, ["".join(rng.choices(fragments, k=8)) for _ in range(1500)]
    )
    assert_same_table(
        depseudonymise(pseudonymise(docs, "k"), "k").select("doc_id", "text"), docs
    )


def test_pseudonyms_are_consistent_across_formats(spark):
    texts = [
        *VALID_PII["card"][:2],
        *VALID_PII["phone"][:2],
        *VALID_PII["date"][:3],
        "2000-02-29T08:00",
    ]
    pseudonyms = pseudonymise_texts(spark, texts)
    card, spaced_card, phone, local_phone = (
        re.sub(r"\D", "", text) for text in pseudonyms[:4]
    )
    assert card == spaced_card and card[0] == "4" and phone == f"1{local_phone}"
    luhn_terms = (int(digit) * (2 - i % 2) for i, digit in enumerate(card))
    assert sum(term // 10 + term for term in luhn_terms) % 10 == 0
    date_formats = ["%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y", "%Y-%m-%dT08:00"]
    assert len(set(map(datetime.strptime, pseudonyms[4:], date_formats))) == 1
    assert set(pseudonyms).isdisjoint(pseudonymise_texts(spark, texts, "another key"))


def test_invalid_pii_and_edge_case_rows_are_unchanged(spark):
    texts = (EDGE_CASE_TEXTS + INVALID_PII) * 2
    docs = with_conflicting_columns(make_documents(spark, texts, [None] * len(texts)))
    pseudonymised_df = pseudonymise(docs.withColumn("n_ip", F.lit("mine")), "k")
    count_cols = [f"n_{kind}" for kind in FORMATS]
    assert_same_table(pseudonymised_df.drop(*count_cols), docs)
    assert set(collect_rows(pseudonymised_df, *count_cols)) == {(0,) * len(count_cols)}


def test_replaces_all_occurrences_in_long_text(spark):
    [text] = pseudonymise_texts(spark, [("word " * 100 + "192.0.2.44 ") * 2000])
    assert "192.0.2.44" not in text and len(set(text.split())) == 2


def test_job_uses_session_key_and_avoids_python_udfs_and_shuffles(
    spark, data_dirs, capsys
):
    with pytest.warns(UserWarning, match="anyone can undo"):
        jobs.pseudonymised_documents(spark, data_dirs["odd"])
    with settings(spark, {jobs.PSEUDONYM_KEY_SETTING: "k"}):
        pseudonymised_df = jobs.pseudonymised_documents(spark, data_dirs["odd"])
    pseudonymised_df.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
    docs = jobs.read_corpus_table(spark, data_dirs["odd"]).select("doc_id", "text")
    assert pseudonymised_df.filter("n_replaced > 0").count() > 20
    assert_same_table(
        depseudonymise(pseudonymised_df, "k").select("doc_id", "text"), docs
    )
