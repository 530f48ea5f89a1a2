import gzip
import hashlib
import random
from collections import Counter
from datetime import datetime, timezone
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from curul.llm.capture_index import build_capture_index, merge_runs, url_key
from curul.llm.jobs import archived_pages
from curul.llm.warc_files import list_archives, read_archives, write_archives
from tests.comparison import assert_rows
from tests.llm.corpus import (
    collect_checking_passthrough,
    prose,
    collect_records,
    run_llm_sql_file,
    with_conflicting_columns,
)
from tests.side_by_side import run_concurrently

PAGES_SCHEMA = "page_id bigint, url string, html string"


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 20)).map(sorted)))
def test_loser_tree_merges_any_number_of_sorted_runs(runs):
    assert list(merge_runs(runs)) == sorted(item for run in runs for item in run)


@run_concurrently
def test_url_key_canonicalises_urls_to_surt_form(apply):
    expected = {
        "HTTPS://www.Example.org:443/A?b=2&a=1#top": "org,example)/a?a=1&b=2",
        "http://me@news.example.org:8080": "org,example,news:8080)/",
        "http://example.org?q": "org,example)/?q",
        "no url": "no%20url",
        None: "",
    }
    assert apply(lambda name: url_key(col(name)), expected) == expected


@run_concurrently
def test_edge_case_pages_round_trip_exactly(spark, frame, tmp_path):
    # The last page deliberately contains a fake WARC record header.
    large_html = "é" * 500
    small_html = "x" * 999
    fake_header = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
    pages = [
        (1, "http://a/", large_html),
        (9, "http://b/", large_html),
        (9, "http://b/", large_html),
        (None, "http://c/", large_html),
    ]
    pages += [
        (2, None, small_html),
        (3, "", small_html),
        (4, "http://d/", None),
        (5, "http://e/", ""),
        (0, "http://f/", "0"),
    ]
    pages += [
        (6, "http://g/", prose(1, 400_000)),
        (7, "http://h/ é\r\nWARC-Type: revisit", fake_header),
    ]
    archive_dir = str(tmp_path / "new archives")
    write_archives(with_conflicting_columns(frame(PAGES_SCHEMA, pages)), archive_dir)
    actual = collect_records(read_archives(list_archives(spark, archive_dir)))

    def build_expected_row(page_id: int | None, payload: bytes) -> tuple:
        record_fields = (
            ("revisit", 9, None)
            if page_id in (1, None)
            else ("response", None, payload)
        )
        return page_id, len(payload), hashlib.sha1(payload).hexdigest(), *record_fields

    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert Counter(tuple(row[name] for name in columns) for row in actual) == Counter(
        build_expected_row(page_id, (html or "").encode()) for page_id, _, html in pages
    )
    urls = {row["page_id"]: row["url"] for row in actual}
    assert (urls[2], urls[7]) == (
        "about:blank",
        "http://h/%20%C3%A9%0D%0AWARC-Type:%20revisit",
    )
    for row in actual:
        gzip_member = Path(archive_dir, Path(row["path"]).name).read_bytes()[
            row["offset"] :
        ][: row["length"]]
        assert gzip.decompress(gzip_member).startswith(
            f"WARC/1.1\r\nWARC-Type: {row['record_type']}\r\n".encode()
        )
    with pytest.raises(FileExistsError):
        write_archives(frame(PAGES_SCHEMA, pages), archive_dir)


@run_concurrently
def test_timestamps_are_written_in_utc_and_truncated_archive_raises(frame, tmp_path):
    page = (1, "http://a/", "hello", datetime(2024, 7, 1, 23, 30, tzinfo=timezone.utc))
    archives_df = write_archives(
        frame(f"{PAGES_SCHEMA}, captured_at timestamp", [page]), str(tmp_path)
    )
    assert_rows(
        read_archives(archives_df).select("captured_at"), [("2024-07-01T23:30:00Z",)]
    )
    (archive_path,) = tmp_path.glob("*.warc.gz")
    archive_path.write_bytes(archive_path.read_bytes()[:-9])
    with pytest.raises(Exception, match="damaged record at offset 0"):
        read_archives(archives_df).collect()


@run_concurrently
def test_capture_index_is_globally_sorted_with_skewed_urls(frame):
    rng = random.Random(0)
    page_ids = [max(0, rng.randint(-20, 30)) for _ in range(400)]
    rows = [
        (f"http://h/{page_id}", f"20{rng.randint(10, 30)}-01-01", "f", n)
        for n, page_id in enumerate(page_ids)
    ]
    rows += [rows[0], (None, None, None, None)]
    records_df = frame(
        "url string, captured_at string, path string, offset bigint", rows
    ).repartition(5)
    index_df = build_capture_index(
        with_conflicting_columns(records_df), captures_per_range=50
    )
    actual = collect_checking_passthrough(index_df.orderBy("position"))
    sorted_rows = [rows[-1], *sorted(rows[:-1])]
    assert [
        (row["url"], row["captured_at"], row["path"], row["offset"]) for row in actual
    ] == sorted_rows
    urls = [row[0] for row in sorted_rows]
    assert [(row["position"], row["capture"], row["captures"]) for row in actual] == [
        (position, position - urls.index(url) + 1, urls.count(url))
        for position, url in enumerate(urls)
    ]


@run_concurrently
def test_empty_input_produces_no_files_or_captures(frame, tmp_path):
    assert_rows(
        build_capture_index(
            read_archives(write_archives(frame(PAGES_SCHEMA, []), str(tmp_path)))
        ),
        [],
    )
    assert not list(tmp_path.iterdir())


@run_concurrently
def test_sample_matches_reference_sql(spark, sample):
    actual_df = archived_pages(spark, sample).drop("url_key", "position", "capture")
    assert_rows(actual_df, run_llm_sql_file("archived_pages_without_index", sample))
