"""Test writing WARC archives and reading records back through the index."""

import base64
import gzip
import hashlib
import shutil
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tallyloom.llm import warc
from tallyloom.llm.warc_format import format_record, parse_record, scan_records
from tests.llm.corpora import to_multiset, random_text, with_conflicting_columns

# The injected headers in two of the pages are synthetic test data.
PAGES = [
    (1, "http://a.example/", "<p>same</p>"),
    (3, "http://b.example/é", "<p>same</p>"),
    (None, None, "<p>same</p>"),
    (4, "http://c.example/\r\nWARC-Type: revisit", "😀\r\n\r\nWARC/1.1\r\n\r\n"),
    (5, None, None),
    (6, "", ""),
    (7, "http://d.example/", "twice"),
    (7, "http://d.example/", "twice"),
    (8, "http://e.example/", random_text("long", 700_000)),
]
EXPECTED_ORIGINAL_IDS = [3, None, 3, None, 6, None, None, 7, None]


@pytest.fixture(scope="module")
def pages(spark):
    return with_conflicting_columns(
        spark.createDataFrame(PAGES, ["page_id", "url", "html"])
    )


@pytest.fixture(scope="module")
def folder(pages, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("warc") / "with space")
    warc.write_archives(pages, path)
    return path


def test_pages_round_trip_and_duplicates_become_revisits(spark, folder):
    expected = []
    for (page_id, url, html), original_id in zip(PAGES, EXPECTED_ORIGINAL_IDS):
        payload = (html or "").encode()
        record_type = "revisit" if original_id else "response"
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page_id, url, record_type, digest, payload, original_id))
    records_df = warc.read_records(warc.read_index(spark, folder), folder)
    resolved_df = warc.resolve_revisits(records_df, "payload").drop(
        "record_id", "refers_to_record"
    )
    assert to_multiset(resolved_df) == to_multiset(expected)


def test_index_covers_each_file_with_contiguous_gzip_members(spark, folder):
    index_rows = warc.read_index(spark, folder).orderBy("offset").collect()
    assert len({row.record_id for row in index_rows}) == len(PAGES)
    for file in Path(folder, "archives").glob("*.warc.gz"):
        data = file.read_bytes()
        members = [
            data[row.offset :][: row.length]
            for row in index_rows
            if row.file == file.name
        ]
        assert b"".join(members) == data
        assert all(
            gzip.decompress(member).startswith(b"WARC/1.1\r\n") for member in members
        )


def test_rebuilt_index_matches_original_and_includes_external_records(
    spark, folder, tmp_path
):
    archives_dir = shutil.copytree(f"{folder}/archives", tmp_path / "archives")
    warcinfo_header = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <a>\r\nContent-Length: 6\r\n\r\n"
    (archives_dir / "other.warc.gz").write_bytes(
        gzip.compress(warcinfo_header + b"a\r\n\r\nb\r\n\r\n")
    )
    (archives_dir / "notes.txt").write_text("no archive")
    index_df = warc.index_archives(spark, str(tmp_path))
    page_index_df, external_index_df = (
        index_df.filter(f"record_type {op} 'warcinfo'") for op in ("<>", "=")
    )
    assert to_multiset(page_index_df.drop("url")) == to_multiset(
        warc.read_index(spark, folder).drop("url")
    )
    assert [
        row.payload
        for row in warc.read_records(external_index_df, str(tmp_path)).collect()
    ] == [b"a\r\n\r\nb"]


def test_truncated_archive_raises():
    record = format_record({"WARC-Type": "response"}, 4, b"text")
    scanned_records = scan_records([record[:5], record[5:] + record, record])
    assert [offset for offset, _, _ in scanned_records] == [
        0,
        len(record),
        2 * len(record),
    ]
    with pytest.raises(ValueError, match="ends within"):
        list(scan_records([record, record[:-1]]))


def test_reads_only_selected_records(spark, folder):
    selected_df = warc.read_index(spark, folder).filter(
        "url like 'http://b.%' or page_id = 6"
    )
    records_df = warc.read_records(selected_df, folder, max_gap=0).select(
        "page_id", "payload"
    )
    assert to_multiset(records_df) == to_multiset([(3, b"<p>same</p>"), (6, b"")])


def test_small_payloads_are_not_deduplicated_and_full_files_roll_over(
    pages, tmp_path, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})
    index_rows = warc.write_archives(
        pages, str(tmp_path), min_revisit_bytes=6, file_bytes=1
    ).collect()
    assert {row.page_id for row in index_rows if row.record_type == "revisit"} == {
        1,
        None,
    }
    assert (
        len({row.file for row in index_rows})
        == len({row.record_id for row in index_rows})
        == len(PAGES)
    )


def test_existing_archive_is_not_overwritten(pages, folder):
    with pytest.raises(AnalysisException, match="already exists"):
        warc.write_archives(pages, folder)


def test_coalesce_ranges_respects_max_gap_and_max_read():
    byte_ranges = [(0, 10), (10, 10), (25, 5), (36, 4), (40, 26), (66, 1), (67, 99)]
    entries = [{"offset": offset, "length": length} for offset, length in byte_ranges]
    reads = warc.coalesce_ranges(entries, max_gap=5, max_read=30)
    offsets = [[entry["offset"] for entry in read] for read in reads]
    assert offsets == [[0, 10, 25], [36, 40], [66], [67]]


def test_payload_digest_mismatch_raises():
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": "<x>",
        "WARC-Payload-Digest": "sha1:AAAA",
    }
    with pytest.raises(ValueError, match="digest"):
        parse_record(format_record(headers, 4, b"text"))
