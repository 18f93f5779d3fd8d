"""Tests that pages round-trip through WARC archives and that only the selected records are read."""

import gzip
import hashlib
import os
import re
import zlib

import pytest
from pyspark.errors import AnalysisException

from reelrank.llm.corpus import SCHEMAS
from reelrank.llm.warc_records import WarcRecord, decode, encode
from reelrank.llm.web_archives import Archive, ArchiveSettings, coalesce_ranges
from tests.llm.support import generate_text, collect_sorted, with_conflicting_columns
from tests.support import create_df

# Synthetic pages, including a body that looks like a WARC record and a URL that attempts header injection.
PAGES = [
    (1, "http://a.example/1", "é" * 500),
    (9, "http://a.example/9", "é" * 500),
    (9, "http://a.example/9", "é" * 500),
    (None, None, "é" * 500),
    (2, "http://a.example/ü b\r\nWARC-Type: revisit", "x" * 999),
    (3, "", "x" * 999),
    (4, "http://a.example/4", None),
    (5, "http://a.example/5", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\0"),
    (6, "http://a.example/6", generate_text(0, 200_000)),
]


def test_edge_case_pages_round_trip(either_spark, tmp_path):
    archive = Archive(either_spark, tmp_path.as_uri(), ArchiveSettings(file_bytes=600))
    index = archive.write(
        with_conflicting_columns(
            create_df(either_spark, PAGES, SCHEMAS["pages"])
        ).coalesce(2)
    )
    payloads = {page_id: (html or "").encode() for page_id, _, html in PAGES}
    records = archive.read_records(index).collect()
    assert len(records) == len(PAGES)
    for record in records:
        payload = payloads[record.page_id]
        assert (record.payload_bytes, record.payload_digest) == (
            len(payload),
            hashlib.sha1(payload).hexdigest(),
        )
        expected = (
            ("revisit", 9, None)
            if record.page_id in (1, None)
            else ("response", None, payload)
        )
        assert (record.record_type, record.refers_to, record.payload) == expected
        assert record.refers_to_url == (
            "http://a.example/9" if record.refers_to else None
        )
    pages = [(page_id, url, html or "") for page_id, url, html in PAGES]
    assert sorted(collect_sorted(archive.read_pages(index)), key=repr) == sorted(
        pages, key=repr
    )

    n_records = 0
    for file in (tmp_path / "warc").iterdir():
        data = gzip.decompress(file.read_bytes())
        while data:
            header, _, rest = data.partition(b"\r\n\r\n")
            length = int(re.search(rb"\r\nContent-Length: (\d+)", header)[1])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and rest[length : length + 4] == b"\r\n\r\n"
            )
            data = rest[length + 4 :]
            n_records = n_records + 1
    assert n_records == len(PAGES)


def test_reads_only_selected_records(spark, tmp_path):
    pages = create_df(
        spark,
        [(n, f"http://a.example/{n}", generate_text(n)) for n in range(20)],
        SCHEMAS["pages"],
    ).coalesce(1)
    archive = Archive(spark, str(tmp_path))
    index = archive.write(pages)
    for entry in index.filter("page_id NOT IN (3, 4, 17)").collect():
        with (tmp_path / "warc" / entry.file).open("r+b") as file:
            file.seek(entry.offset)
            file.write(bytes(entry.length))
    selected = archive.read_pages(index.filter("page_id IN (3, 4, 17)"))
    assert collect_sorted(selected.drop("url")) == [
        (n, generate_text(n)) for n in (3, 4, 17)
    ]
    with pytest.raises(AnalysisException):
        archive.write(pages)


def test_files_are_written_next_to_index_and_respect_record_limit(spark, tmp_path):
    pages = [(n, f"http://a.example/{n}", generate_text(0, 300)) for n in range(10)]
    archive_dir = tmp_path / "crawl #1 é"
    archive = Archive(
        spark, os.path.relpath(archive_dir), ArchiveSettings(file_records=4)
    )
    index = archive.write(create_df(spark, pages, SCHEMAS["pages"]).coalesce(1))
    records_per_file = dict(index.groupBy("file").count().collect())
    assert sorted(records_per_file.values()) == [2, 4, 4] and set(
        records_per_file
    ) == set(os.listdir(archive_dir / "warc"))
    assert collect_sorted(archive.read_pages(index)) == pages


def test_coalesces_ranges_across_small_gaps_up_to_read_size():
    ranges = [(0, 10), (10, 20), (25, 30), (36, 40), (40, 90), (90, 300)]
    coalesced = coalesce_ranges(ranges, ArchiveSettings(gap_bytes=5, read_bytes=100))
    assert list(coalesced) == [ranges[:3], ranges[3:5], ranges[5:]]


def test_decode_rejects_corrupt_record():
    gzip_member = encode(
        WarcRecord(1, "u", "response", 1, hashlib.sha1(b"x").hexdigest(), None, b"x"),
        "",
        "",
        1,
    )
    with pytest.raises(zlib.error):
        decode(gzip_member[:-6] + bytes(6))


def test_empty_table(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    assert (
        archive.read_records(
            archive.write(create_df(spark, [], SCHEMAS["pages"]))
        ).collect()
        == []
    )
