"""Tests for WARC round trips, the on-disk format, chunking and corrupt input."""

import gzip
import re
import resource
from collections import defaultdict
from pathlib import Path
from random import Random

import pytest
from pyspark.sql.functions import rand

from shelfmark.llm import jobs, warc
from shelfmark.llm.page_archive import archive_pages, list_archived_pages
from shelfmark.operators import skew
from tests.llm import plain
from tests.llm.rows import load, generate_text, table
from tests.support.compare import assert_rows, records
from tests.support.failures import inject_task_failures

PAGES = [
    (7, "http://a.example/", "<p>twice</p>"),
    (3, None, "<p>twice</p>"),
    (3, None, "<p>twice</p>"),
    (None, "http://no.example/id", "<p>twice</p>"),
    (4, "http://a.example/a b\r\nContent-Length: 1", None),
    (5, "", ""),
    (6, "http://é.example/", "é\0😀\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"),
    (8, "http://long.example/", generate_text(1, 20_000)),
    (9, "http://even.example/", "x" * 2000),
    *((100 + n, f"http://hot.example/{n}", "the same page") for n in range(200)),
]


def record(payload, **header_overrides):
    """Build a synthetic WARC record."""
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:test>",
        "Content-Length": len(payload),
        **header_overrides,
    }
    header_block = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return f"WARC/1.0\r\n{header_block}\r\n".encode() + payload + b"\r\n\r\n"


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory):
    archive_dir = str(tmp_path_factory.mktemp("warc") / "two words%20")
    archive_pages(
        inject_task_failures(table(spark, "pages", PAGES)),
        archive_dir,
        chunk_bytes=1000,
    )
    return archive_dir


def test_supplied_pages_round_trip(spark, supplied_dir):
    assert_rows(
        jobs.archive_and_verify(spark, supplied_dir),
        plain.archived(load(supplied_dir, "pages")),
    )


@pytest.mark.parametrize("read_bytes", [61, warc._READ_BYTES])
def test_edge_case_pages_round_trip(spark, archives, monkeypatch, read_bytes):
    monkeypatch.setattr(warc, "_READ_BYTES", read_bytes)
    assert_rows(
        list_archived_pages(spark, archives, chunk_bytes=777), plain.archived(PAGES)
    )


def test_all_pages_round_trip_when_one_has_multi_megabyte_url(spark, output_dir):
    pages = [
        (n, f"http://a.example/{'x' * (2 << 20 if n == 9 else n)}", f"page {n % 90}")
        for n in range(100)
    ]
    archive_pages(table(spark, "pages", pages, 1), output_dir)
    assert_rows(list_archived_pages(spark, output_dir), plain.archived(pages))


def test_payloads_below_min_revisit_bytes_skip_deduplication_with_broadcast_disabled(
    spark, output_dir, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    archive_pages(
        table(spark, "pages", PAGES), output_dir, min_revisit_bytes=13, chunk_bytes=1000
    )
    assert_rows(list_archived_pages(spark, output_dir), plain.archived(PAGES, 13))


def test_files_contain_well_formed_records(archives):
    n_records = 0
    for file in Path(archives).glob("*.warc.gz"):
        remaining = gzip.decompress(file.read_bytes())
        while remaining:
            header_block, _, remaining = remaining.partition(b"\r\n\r\n")
            version, *lines = header_block.decode().split("\r\n")
            headers = dict(line.split(": ", 1) for line in lines)
            length = int(headers["Content-Length"])
            n_records = n_records + 1
            payload = remaining[:length].partition(b"\r\n\r\n")[2]
            terminator = remaining[length : length + 4]
            remaining = remaining[length + 4 :]
            assert (version, terminator, len(headers)) == (
                "WARC/1.1",
                b"\r\n\r\n",
                len(lines),
            )
            assert re.fullmatch(r"<urn:uuid:[0-9a-f-]{36}>", headers["WARC-Record-ID"])
            if headers["WARC-Type"] == "response":
                assert (
                    headers["WARC-Payload-Digest"]
                    == f"sha1:{plain.sha1_base32(payload)}"
                )
            else:
                assert not payload and headers["WARC-Profile"].endswith(
                    "identical-payload-digest"
                )
    assert n_records == len(PAGES)


def test_chunks_have_running_digest_and_can_be_rewritten_in_any_order(
    spark, archives, output_dir
):
    warc.write_chunks(
        warc.read_chunks(spark, archives, 300).orderBy(rand(1)), output_dir
    )
    payloads = defaultdict(bytes)
    for chunk in records(warc.read_chunks(spark, output_dir, 500).orderBy("chunk_no")):
        assert (
            chunk["chunk_no"] * 500 == len(payloads[chunk["record_id"]])
            and len(chunk["data"]) <= 500
        )
        payload = payloads[chunk["record_id"]] = (
            payloads[chunk["record_id"]] + chunk["data"]
        )
        assert (chunk["bytes_so_far"], chunk["digest_so_far"]) == (
            len(payload),
            plain.sha1_base32(payload),
        )
    assert set(payloads.values()) == {(html or "").encode() for _, _, html in PAGES}


@pytest.mark.parametrize("kept", ["chunk_no != 0", "chunk_no != 1", "chunk_no < 2"])
def test_write_rejects_record_with_missing_chunk(spark, archives, output_dir, kept):
    with pytest.raises(Exception, match="lacks a chunk"):
        warc.write_chunks(
            warc.read_chunks(spark, archives, 300).filter(kept), output_dir
        )


def test_multi_megabyte_record_is_written_intact(spark, tmp_path, output_dir):
    payload = Random(0).randbytes(17 << 20)
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "large.warc").write_bytes(record(payload))
    warc.write_chunks(
        warc.read_chunks(spark, str(tmp_path / "in")), output_dir, in_order=True
    )
    (file,) = Path(output_dir).glob("*.warc.gz")
    assert gzip.decompress(file.read_bytes()) == record(payload)


def test_reading_huge_record_uses_bounded_memory(tmp_path):
    compressed_megabyte = gzip.compress(bytes(1 << 20))
    header_block = record(b"", **{"Content-Length": 1000 << 20})[:-4]
    (tmp_path / "huge").write_bytes(
        gzip.compress(header_block) + compressed_megabyte * 1000
    )
    peak_rss_before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
    with gzip.open(tmp_path / "huge") as stream:
        assert (
            sum(
                len(chunk.data)
                for chunk in warc._iter_archive_chunks("huge", stream, warc.CHUNK_BYTES)
            )
            == 1000 << 20
        )
    assert (
        resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - peak_rss_before < 50 << 10
    )


def test_corruption_is_reported_without_failing_the_read(spark, tmp_path):
    # Synthetic corrupt files.
    files = {
        "cut": record(b"whole") + record(b"0123456789")[:-8],
        "cut_gzip": gzip.compress(record(Random(0).randbytes(500)))[:-100],
        "foreign": b"<html>",
        "no_length": record(b"", **{"Content-Length": "many"}),
        "wrong": record(
            b"abc", **{"WARC-Payload-Digest": f"sha1:{plain.sha1_base32(b'abd')}"}
        ),
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    chunks = records(warc.read_chunks(spark, str(tmp_path)))
    assert sorted(
        Path(chunk["archive"]).name for chunk in chunks if chunk["problem"]
    ) == list(files)
    assert [chunk["data"] for chunk in chunks if not chunk["problem"]] == [b"whole"]


def test_reading_resumes_after_corruption(spark, tmp_path):
    # Synthetic corruption: a bad checksum, a malformed gzip header, non-gzip bytes and an invalid Content-Length.
    valid_members = [gzip.compress(record(f"page {n}".encode())) for n in range(5)]
    invalid_length_member = gzip.compress(
        record(b"lost\nlines", **{"Content-Length": "many"})
    )
    corrupt_segments = [
        valid_members[0][:-8] + bytes(8),
        valid_members[0][:3] + b"\xff" * 30,
        b"foreign",
        invalid_length_member,
        b"",
    ]
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join(map(bytes.__add__, valid_members, corrupt_segments))
    )
    chunks = records(warc.read_chunks(spark, str(tmp_path)))
    assert [chunk["data"] for chunk in chunks[::2]] == [
        f"page {n}".encode() for n in range(5)
    ]
    assert len(chunks) == 9 and all(chunk["problem"] for chunk in chunks[1::2])
