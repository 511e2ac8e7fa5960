"""Tests for WARC archives. All pages, URLs and corrupted records are synthetic."""

import gzip
import hashlib
import io
from collections import Counter
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import timestamp_seconds

from castlake.llm import archives
from castlake.llm.merging import loser_tree_merge
from castlake.llm.warc_format import (
    encode_record,
    format_index_line,
    read_records,
    url_key,
)
from tests.llm.samples import generate_text, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string, second long"


def archive(spark, output_dir, rows, **options):
    pages_df = with_conflicting_columns(spark.createDataFrame(rows, PAGE_SCHEMA))
    archives.write_archives(
        pages_df, str(output_dir), timestamp_seconds("second"), **options
    )


@settings(database=None)
@given(st.lists(st.lists(st.text("abc", max_size=3)).map(sorted), max_size=12))
def test_loser_tree_merges_any_number_of_runs(runs):
    assert list(loser_tree_merge(runs)) == sorted(line for run in runs for line in run)


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("HTTPS://user@WWW.Example.org:443/A/?b=2&a=1#top", "org,example)/a?a=1&b=2"),
        ("http://blog.example.org:8080", "org,example,blog:8080)/"),
        ("about:Blank", "about:blank"),
    ],
)
def test_url_key_canonicalizes_urls(url, key):
    assert url_key(url) == key


def test_edge_case_pages_round_trip_exactly(spark, tmp_path):
    duplicate_html = "é" * 50
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"
    expected = [
        (7, "http://a.example/", duplicate_html, 3),
        (3, "http://b.example/ü x\r\nPage-ID: 9", duplicate_html, None),
        (3, "http://b.example/ü x\r\nPage-ID: 9", duplicate_html, None),
        (None, None, duplicate_html, 3),
        (10, "", "x" * 99, None),
        (11, "", "x" * 99, None),
        (12, "no url", None, None),
        (13, "http://a.example/", "", None),
        (14, "http://a.example/", warc_like_html, None),
        (14, "http://a.example/", generate_text(0, 300_000), None),
    ]
    archive(spark, tmp_path, [(*page, None) for *page, _ in expected])
    captures = archives.read_capture_history(spark, str(tmp_path)).collect()

    def read_payload(capture):
        gzip_member = Path(tmp_path, capture.filename).read_bytes()[capture.offset :][
            : capture.length
        ]
        return (
            gzip.decompress(gzip_member)
            .split(b"\r\n\r\n", 2)[2]
            .removesuffix(b"\r\n\r\n")
        )

    def build_expected_capture(page_id, _url, html, original_id):
        payload = (html or "").encode()
        record_type, stored_payload = (
            ("revisit", b"") if original_id else ("response", payload)
        )
        return (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            record_type,
            original_id,
            stored_payload,
        )

    actual = Counter((*capture[:5], read_payload(capture)) for capture in captures)
    assert actual == Counter(build_expected_capture(*page) for page in expected)
    assert {capture.timestamp for capture in captures} == {"19700101000000"}


def test_multi_pass_merge_is_globally_sorted_with_skewed_urls(spark, tmp_path):
    rows = [
        (n, f"http://example.org/{n % 3 and n * 7 % 50}", f"<p>{n}</p>", n * 7919 % 300)
        for n in range(600)
    ]
    archive(spark, tmp_path, rows[:300], archive_records=25)
    archive(spark, tmp_path, rows[300:], archive_records=25)
    (tmp_path / "left-by-a-lost-task.warc.gz").write_bytes(b"half a record")

    captures = (
        archives.read_capture_history(spark, str(tmp_path), fan_in=6, block_lines=3)
        .orderBy("position")
        .collect()
    )
    assert sorted(capture.page_id for capture in captures) == list(range(600))
    expected = sorted(
        (url_key(url), f"1970010100{second // 60:02}{second % 60:02}")
        for _, url, _, second in rows
    )
    assert [(capture.url_key, capture.timestamp) for capture in captures] == expected


def test_rejects_truncated_record_and_digest_mismatch():
    capture = {
        "page_id": 1,
        "url": "http://example.org/",
        "date": "2024-01-01T00:00:00Z",
    }
    record = encode_record(capture, b"payload", hashlib.sha256(b"another").hexdigest())
    with pytest.raises(ValueError, match="ends within"):
        list(read_records(io.BytesIO(record + record[:-5])))
    with pytest.raises(ValueError, match="doesn't match"):
        format_index_line(next(read_records(io.BytesIO(record))), "archive")


def test_empty_input_produces_no_captures(spark, tmp_path):
    archive(spark, tmp_path, [])
    assert archives.read_capture_history(spark, str(tmp_path)).count() == 0
