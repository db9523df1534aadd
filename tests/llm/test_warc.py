"""Tests for WARC handling. All pages and archives are synthetic, some deliberately corrupt."""

from __future__ import annotations

import gzip
from hashlib import sha256
from pathlib import Path

from barloom.llm.warc_normaliser import fetch_records, normalise_archives, read_index
from barloom.llm.warc_records import format_record
from barloom.llm.warc_writer import page_id_in, write_archives
from barloom.runtime.frames import create_small_dataframe
from tests.builders import write_files
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import with_conflicting_columns

BLOCKS = [
    b"",
    b"\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n",
    bytes(range(256)) * 9000,
    b"end",
]
RECORDS = [
    format_record({"warc-TYPE": "resource", "X": "a\r\n b"}, block) for block in BLOCKS
]


def run_normalisation(spark, tmp_path, files):
    source_dir = write_files(tmp_path / "landed files", files)
    paths = [(None,), *((f"{source_dir}/{name}",) for name in [*files, *files])]
    report = normalise_archives(
        create_small_dataframe(spark, paths, "path string"), str(tmp_path / "out")
    )
    return {Path(row.source).name: row for row in report.collect()}


def test_writes_each_record_as_gzip_member_at_indexed_offset(spark, tmp_path):
    warc_bytes = b"".join(RECORDS)
    files = {
        "one stream.warc.gz": gzip.compress(warc_bytes),
        "any members.warc.gz": gzip.compress(warc_bytes[:50])
        + gzip.compress(warc_bytes[50:]),
        "_plain.warc": warc_bytes,
    }
    for _ in range(2):
        reports = run_normalisation(spark, tmp_path, files)
    index = read_index(spark, str(tmp_path / "out"))
    entries = collect_sorted_rows(index, "path", "offset", "length")
    for report in reports.values():
        content = Path(report.path.removeprefix("file:")).read_bytes()
        members = [
            content[offset : offset + length]
            for path, offset, length in entries
            if path == report.path
        ]
        assert (
            list(map(gzip.decompress, members)) == RECORDS
            and b"".join(members) == content
        )
        assert (report.records, report.error) == (4, None)
    fetched = collect_sorted_rows(
        fetch_records(index.repartition(2)), "record_type", "payload"
    )
    assert fetched == sorted(("resource", block) for block in BLOCKS * 3)


def test_recovers_complete_records_before_corruption(spark, tmp_path):
    files = {
        "cut": gzip.compress(b"".join(RECORDS))[:-3000],
        "junk": gzip.compress(RECORDS[0] + b"no record"),
        "no length": b"WARC/1.0\nContent-Length: -1\n\n",
        "empty": b"",
    }
    reports = run_normalisation(spark, tmp_path, files)
    results = [(reports[name].records, bool(reports[name].error)) for name in files]
    assert results == [(2, True), (1, True), (0, True), (0, False)]
    recovered_bytes = Path(reports["cut"].path.removeprefix("file:")).read_bytes()
    assert gzip.decompress(recovered_bytes) == b"".join(RECORDS[:2])


def test_round_trip_preserves_pages_and_deduplicates_payloads(spark, tmp_path):
    min_dedup_html = "é" * 50
    short_html = "x" * 99
    long_html = "<p>long</p>\r\n\r\n" * 200_000
    rows = [
        (5, "http://a/é b\r\nWARC-Type: x", min_dedup_html),
        (-3, None, min_dedup_html),
        (9, "", min_dedup_html),
    ]
    rows += [
        (9, "", min_dedup_html),
        (None, "", min_dedup_html),
        (1, "", short_html),
        (2, "", short_html),
        (7, "", None),
    ]
    pages = create_small_dataframe(
        spark, [*rows, (8, "", long_html)], "page_id bigint, url string, html string"
    )
    pages = with_conflicting_columns(pages.coalesce(2), "payload", "digest")
    archives = write_archives(pages, str(tmp_path / "whole"), archive_bytes=1000)
    assert archives.count() > 2
    normalise_archives(archives, str(tmp_path / "out"))
    records = fetch_records(read_index(spark, str(tmp_path / "out")))
    id_columns = map(page_id_in, ["record_id", "refers_to"])
    result_df = records.select(*id_columns, "payload", "declared_digest")

    def make_expected_row(page_id, html, refers_to=None):
        digest = f"sha256:{sha256(html.encode()).hexdigest()}"
        return page_id, refers_to, b"" if refers_to else html.encode(), digest

    responses = [
        (-3, min_dedup_html),
        (None, min_dedup_html),
        (1, short_html),
        (2, short_html),
        (7, ""),
        (8, long_html),
    ]
    revisits = [make_expected_row(page_id, min_dedup_html, -3) for page_id in (5, 9, 9)]
    assert_same_rows(
        collect_sorted_rows(result_df),
        [make_expected_row(*page) for page in responses] + revisits,
    )
    assert (
        "http://a/%C3%A9%20b%0D%0AWARC-Type:%20x",
        "revisit",
    ) in collect_sorted_rows(records, "url", "record_type")
