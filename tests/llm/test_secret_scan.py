"""All credentials in these tests are fake."""

import hashlib
import math
import random
import re
import string

import pytest

from seriesmart.llm import jobs
from seriesmart.llm.automata import learn_automaton
from seriesmart.llm.secret_scan import scan_secrets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    read_input_rows,
    random_words,
    with_conflicting_columns,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def find_pattern_spans(text):
    matches = [
        (
            match.start(group),
            rule_index,
            f"{kind}:{match.start(group)}:{match.end(group)}",
        )
        for rule_index, (kind, pattern, group, min_length) in enumerate(RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def make_fake_key(rng, prefix="zk_live_"):
    return prefix + "".join(rng.choices(string.ascii_uppercase + string.digits, k=20))


def test_pattern_spans_match_reference_regex_search(spark, data_dirs, tmp_path):
    rng = random.Random(1)
    fragments = [
        "token",
        "API_KEY",
        "paſswd",
        "=",
        ": ",
        '"',
        " ",
        "𝒳",
        "AKIA",
        "A1" * 8,
        "ab12" * 3,
        "\n",
    ]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(500)]
    texts += [*EDGE_CASE_TEXTS, "token=token=abcdef", "é " * 500_000 + "f" * 100_000]
    texts += [doc["text"] for doc in read_input_rows(data_dirs["odd"], "documents")]
    with_conflicting_columns(make_documents(spark, texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    findings = jobs.secret_findings(spark, str(tmp_path)).collect()
    assert len(findings) == len(texts)
    for row in findings:
        spans = find_pattern_spans(texts[row.doc_id])
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert re.findall(r"(?:assign|access|hex):\d+:\d+", row.spans) == spans
        assert row[1:4] == tuple(
            sum(span.startswith(rule[0]) for span in spans) for rule in RULES
        )


def test_format_learned_from_assignments_is_detected_without_keyword(spark):
    rng = random.Random(2)
    clean_texts = [
        "".join(random_words(rng, 8)) + f" {rng.randrange(10**15, 10**16)}"
        for _ in range(200)
    ]
    assignments = [f"api_key = {make_fake_key(rng)}" for _ in range(100)]
    bare_key_text = f"né {make_fake_key(rng)}."
    docs = make_documents(
        spark,
        [*clean_texts, *assignments, bare_key_text, bare_key_text],
        [*range(300), None, None],
    )
    spans = scan_secrets(docs).selectExpr("doc_id", "inline(spans)")
    assert spans.filter("kind = 'learned'").collect() == [(None, 3, "learned", 31)] * 2


@pytest.mark.parametrize("layout", ["zk_{}", "zk.live.{}.{}.{}"])
def test_detects_full_span_of_short_and_dotted_formats(spark, layout):
    rng = random.Random(4)
    keys = [
        layout.format(*(rng.randrange(10**5, 10**6) for _ in range(3)))
        for _ in range(201)
    ]
    bare_key = keys.pop()
    clean_texts = [sep.join(random_words(rng, 3)) + "." for sep in ("", " ", ".") * 100]
    docs = make_documents(
        spark, [f"use x={bare_key}.", *clean_texts, *(f"token = {key}" for key in keys)]
    )
    spans = scan_secrets(docs).selectExpr("doc_id", "inline(spans)")
    assert spans.filter("kind = 'learned'").collect() == [
        (0, 6, "learned", 6 + len(bare_key))
    ]


def test_learns_format_from_known_credentials(spark):
    rng = random.Random(3)
    docs = make_documents(spark, [make_fake_key(rng), make_fake_key(rng, "build_no_")])
    credentials_df = spark.createDataFrame(
        [("zk", make_fake_key(rng)) for _ in range(60)], ["kind", "value"]
    )
    assert scan_secrets(docs).filter("size(spans) > 0").isEmpty()
    assert [
        row.doc_id for row in scan_secrets(docs, credentials_df).collect() if row.spans
    ] == [0]


def test_state_merging_recovers_generating_automaton():
    repeats = [
        int(-math.log2(1 - random.Random(seed).random())) for seed in range(4000)
    ]
    automaton = learn_automaton("x" + "ab" * count for count in repeats)
    assert len(automaton.moves) == 3
    assert automaton.log_likelihood("x" + "ab" * 30) == pytest.approx(
        31 * math.log(0.5), rel=0.05
    )
    assert automaton.log_likelihood("xba") < -20
