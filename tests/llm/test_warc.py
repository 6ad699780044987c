import base64
import gzip
import hashlib
import random
from collections import Counter
from datetime import UTC, datetime

import pytest
from hypothesis import given
from hypothesis import settings as test_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from seriesmart.llm import jobs
from seriesmart.llm.capture_index import build_capture_index, merge_runs, url_key
from seriesmart.llm.warc import Record, fetch_record, read_archives, write_archives
from seriesmart.session import settings
from tests.llm.support import (
    LARGE_DATA_SETTINGS,
    EDGE_CASE_TEXTS,
    read_input_rows,
    with_conflicting_columns,
)
from tests.support import collect_rows

NOON = datetime(2025, 3, 30, 12, tzinfo=UTC)


def archive(spark, output_dir, rows, **options):
    pages = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )
    return write_archives(pages, str(output_dir), F.lit(NOON), **options)


def test_payloads_round_trip_via_scan_and_offset_lookup(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS[1:], "x\r\n\r\nWARC/1.1\r\n\r\n"]
    output_dir = tmp_path / "with space"
    rows = [
        (page_id, "http://a.example/é\r\nX: y", text)
        for page_id, text in enumerate(texts)
    ]
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert archive(spark, output_dir, rows, file_bytes=1).count() == len(texts)
    records = (
        read_archives(spark, str(output_dir), with_payloads=True)
        .orderBy("page_id")
        .collect()
    )
    for row, text in zip(records, texts, strict=True):
        assert (row.url, row.captured_at) == (
            "http://a.example/%C3%A9%0D%0AX:%20y",
            "2025-03-30T12:00:00Z",
        )
        fetched = fetch_record(str(output_dir), row.archive, row.offset, row.length)
        assert row.payload == fetched.payload == text.encode()
        assert gzip.decompress((output_dir / row.archive).read_bytes()).startswith(
            b"WARC/1.1\r\n"
        )


@pytest.mark.parametrize("overrides", [{}, LARGE_DATA_SETTINGS])
def test_duplicate_payloads_become_revisits_of_max_page_id(spark, tmp_path, overrides):
    ids = [1, 3, 3, None, 4, 5, 6, 7]
    texts = ["same"] * 4 + [None, "", "other", "Other"]
    with settings(spark, overrides):
        archive(spark, tmp_path, list(zip(ids, [None] * 8, texts, strict=True)))
    records = read_archives(spark, str(tmp_path), with_payloads=True)
    assert collect_rows(
        records, "page_id", "record_type", "refers_to", "payload_bytes", "payload"
    ) == [
        (1, "revisit", 3, 4, b""),
        (3, "response", None, 4, b"same"),
        (3, "response", None, 4, b"same"),
        (4, "revisit", 5, 0, b""),
        (5, "response", None, 0, b""),
        (6, "response", None, 5, b"other"),
        (7, "response", None, 5, b"Other"),
        (None, "revisit", 3, 4, b""),
    ]


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    archive(spark, tmp_path, [(1, "u", "abc"), (2, "u", "abc")], min_revisit_bytes=4)
    assert (
        collect_rows(read_archives(spark, str(tmp_path)), "record_type")
        == [("response",)] * 2
    )


def test_ignores_orphaned_files_and_detects_corruption(spark, tmp_path):
    archive_path = (
        tmp_path / archive(spark, tmp_path, [(1, "u", "some text")]).first().archive
    )
    # These archives are deliberately truncated and corrupted.
    (tmp_path / "abandoned.warc.gz").write_bytes(archive_path.read_bytes()[:-9])
    assert read_archives(spark, str(tmp_path)).count() == 1
    with pytest.raises(ValueError, match="digest"):
        Record.parse(
            gzip.decompress(archive_path.read_bytes()).replace(b"some", b"same")
        )
    archive_path.write_bytes(archive_path.read_bytes()[:-9])
    with pytest.raises(Exception, match="ends inside the record"):
        read_archives(spark, str(tmp_path)).collect()


@test_settings(database=None, deadline=None)
@given(st.lists(st.lists(st.integers(0, 9)).map(sorted), max_size=12))
def test_loser_tree_merges_any_number_of_sorted_runs(runs):
    assert list(merge_runs(runs)) == sorted(sum(runs, []))


def test_url_keys(spark):
    expected_keys = {
        "https://www.Example.org:443/A/?y=1&x=2#top": "org,example)/a?x=2&y=1",
        "http://user@m.example.org:8080": "org,example,m:8080)/",
        "About:Blank": "about:blank",
        None: "",
    }
    actual = (
        spark.range(1).select(*(url_key(F.lit(url)) for url in expected_keys)).first()
    )
    assert list(actual) == list(expected_keys.values())


def test_hot_url_captures_are_numbered_across_runs_and_range_partitions(spark):
    rng = random.Random(1)
    urls = [
        rng.choice(["hot", "hot", None, f"cold{rng.randrange(99)}", "last"])
        for _ in range(3000)
    ]
    rows = [
        (url, f"2025-01-0{rng.randint(1, 9)}", rng.randrange(50), "f", i)
        for i, url in enumerate(urls)
    ]
    captures = spark.createDataFrame(
        rows, ["url", "captured_at", "page_id", "archive", "offset"]
    )
    index = build_capture_index(
        with_conflicting_columns(captures), run_rows=70, range_rows=100
    )

    capture_counts, expected = Counter(), []
    for position, (url, *_, offset) in enumerate(
        sorted((url or "", *rest) for url, *rest in rows)
    ):
        capture_counts[url] += 1
        expected.append((position, offset, capture_counts[url]))
    assert index.select("position", "offset", "capture_number").collect() == expected
    assert (
        index.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 600
    )


def test_job_returns_metadata_for_every_page(spark, data_dirs):
    pages = sorted(
        read_input_rows(data_dirs["odd"], "pages"), key=lambda page: page["page_id"]
    )
    payloads = {page["page_id"]: (page["html"] or "").encode() for page in pages}
    max_id_by_payload = {payload: page_id for page_id, payload in payloads.items()}
    expected = [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if max_id_by_payload[payload] == page_id
            else ("revisit", max_id_by_payload[payload])
        )
        for page_id, payload in payloads.items()
    ]
    index = jobs.page_archive(spark, data_dirs["odd"])
    assert collect_rows(index, *index.columns[:5]) == expected
