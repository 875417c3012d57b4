"""Read and write WARC 1.1 archives as a table of chunks.

A record is a sequence of rows with the same ``record_id`` and ``chunk_no`` 0, 1, 2 and so on, each holding a bounded
slice of the payload. Archives are compressed, decompressed and hashed one chunk at a time, so a record need not fit in
a task's memory. ``head`` holds the record's WARC headers and ``http_head`` the HTTP headers that precede the payload.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import itertools
import re
import sys
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract
from pyspark.sql.pandas.types import from_arrow_schema

from shelfmark.functions.arrow import Batches, map_batches
from shelfmark.functions.columns import null_if_empty
from shelfmark.sources import storage
from shelfmark.sources.byte_ranges import (
    read_file_range,
    list_files,
    split_into_byte_ranges,
)

CHUNK_BYTES = 1 << 20

_BATCH_BYTES = 4 << 20
_READ_BYTES = 4 << 20
_DEFLATED_AT_ONCE = 1 << 14
_INFLATED_AT_ONCE = 1 << 16
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_RECORD_END = b"\r\n\r\n"
_HEADER_FIELD_PATTERN = re.compile(r"^([\w-]+):[ \t]*([^\r\n]*)", re.MULTILINE)
_BASE32_SHA1 = re.compile("sha1:[A-Z2-7]{32}")
_WRITE_COLUMNS = ["record_id", "chunk_no", "is_last", "head", "http_head", "data"]


class Chunk(NamedTuple):
    """A row of the chunk table. The running size and base32 SHA-1 cover the payload up to the end of ``data``."""

    archive: str
    record_id: str | None = None
    chunk_no: int = 0
    is_last: bool = True
    head: str = ""
    http_head: bytes = b""
    data: bytes = b""
    bytes_so_far: int | None = None
    digest_so_far: str | None = None
    problem: str | None = None


_CHUNK_TYPES = (
    "string string int32 bool string binary binary int64 string string".split()
)
_CHUNK_SCHEMA = pa.schema(zip(Chunk._fields, map(pa.type_for_alias, _CHUNK_TYPES)))


def read_chunks(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read every record from the plain or gzipped archives in ``folder`` as ``Chunk`` rows.

    A record without a payload yields one empty chunk. Corrupt data never fails the job: a payload digest mismatch
    sets ``problem`` on the record's last chunk, and an unreadable section yields a row with a ``problem`` and no data,
    after which reading resumes at the next gzip member or record. Headers are read in full, with no size limit. Each
    task streams its files a few megabytes at a time from any storage system that Spark can read.
    """

    def iter_chunks(batches: Batches) -> Iterator[Chunk]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["path"].to_pylist(), batch["content"])
        )
        for path, file_rows in itertools.groupby(rows, lambda row: row[0]):
            stream = io.BufferedReader(
                _DecompressingStream(content.as_py() for _, content in file_rows),
                _INFLATED_AT_ONCE,
            )
            yield from _iter_archive_chunks(path, stream, chunk_bytes)

    def parse_batches(batches: Batches) -> Batches:
        return _to_record_batches(iter_chunks(batches), _CHUNK_SCHEMA)

    content = read_file_range(spark, col("path"), col("start"), col("stop")).alias(
        "content"
    )
    contents_df = split_into_byte_ranges(list_files(spark, folder), _READ_BYTES).select(
        "path", content
    )
    return map_batches(contents_df, parse_batches, from_arrow_schema(_CHUNK_SCHEMA))


def write_chunks(
    chunks: DataFrame, folder: str, in_order: bool = False, compression_level: int = 1
) -> None:
    """Write a chunk table to a new folder, with one ``.warc.gz`` file per task and one gzip member per record.

    Chunks are repartitioned by record, deduplicated and sorted, unless they are already ``in_order`` within each
    partition. A record with a missing chunk fails the job.

    Output goes through Spark's text sink, so any file system works and failed tasks leave no partial files. The sink
    appends a separator to each row, so the stream is split into rows at zero bytes, which the separator restores.
    """

    def compress_batches(batches: Batches) -> Batches:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        segments = _split_on_zero_bytes(_gzip_members(rows, compression_level))
        return _to_record_batches(zip(segments), pa.schema({"value": pa.binary()}))

    chunks = chunks.select(_WRITE_COLUMNS)
    if not in_order:
        chunks = chunks.repartition("record_id").dropDuplicates(
            ["record_id", "chunk_no"]
        )
        chunks = chunks.sortWithinPartitions("record_id", "chunk_no")
    map_batches(chunks, compress_batches, "value binary").select(
        col("value").cast("string")
    ).write.text(folder, lineSep="\0")
    spark = chunks.sparkSession
    for index, file_uri in enumerate(
        sorted(spark.read.format("binaryFile").load(folder).inputFiles())
    ):
        storage.move(spark, unquote(file_uri), f"{folder}/part-{index:06d}.warc.gz")


def field(name: str) -> Column:
    """Extract a WARC header value from a chunk's ``head``, or null if it is missing or empty."""
    return null_if_empty(
        regexp_extract("head", rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1)
    )


class _DecompressingStream(io.RawIOBase):
    """A stream over a file's byte segments, decompressed if the file starts with the gzip magic bytes.

    A corrupt gzip member raises an error once. The next read resumes at the next occurrence of the magic bytes.
    """

    def __init__(self, segments: Iterator[bytes]) -> None:
        self._pieces = segments
        self._unread = bytearray()
        self._member = None
        self._is_gzip = self._has(len(_GZIP_MAGIC)) and self._unread.startswith(
            _GZIP_MAGIC
        )

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = self._inflate(len(buffer)) if self._is_gzip else self._take(len(buffer))
        buffer[: len(data)] = data
        return len(data)

    def _has(self, n_bytes: int) -> bool:
        while len(self._unread) < n_bytes and (segment := next(self._pieces, None)):
            self._unread += segment
        return len(self._unread) >= n_bytes

    def _take(self, n_bytes: int) -> bytearray:
        data = self._unread[:n_bytes] if self._has(1) else bytearray()
        del self._unread[:n_bytes]
        return data

    def _inflate(self, n_bytes: int) -> bytes:
        while self._has(1) or self._member:
            decompressor, self._member = (
                self._member or zlib.decompressobj(_GZIP_WBITS),
                None,
            )
            compressed = self._unread[:_DEFLATED_AT_ONCE]
            try:
                data = decompressor.decompress(compressed, n_bytes)
            except zlib.error:
                self._skip_to_next_member()
                raise
            del self._unread[
                : len(compressed)
                - len(
                    decompressor.unused_data
                    if decompressor.eof
                    else decompressor.unconsumed_tail
                )
            ]
            if not (compressed or data or decompressor.eof):
                raise EOFError("the last gzip member is cut off")
            self._member = None if decompressor.eof else decompressor
            if data:
                return data
        return b""

    def _skip_to_next_member(self) -> None:
        del self._unread[:1]
        while self._has(len(_GZIP_MAGIC)):
            if (start := self._unread.find(_GZIP_MAGIC)) >= 0:
                del self._unread[:start]
                return
            del self._unread[: 1 - len(_GZIP_MAGIC)]
        self._unread.clear()


def _iter_archive_chunks(
    archive: str, stream: BinaryIO, chunk_bytes: int
) -> Iterator[Chunk]:
    is_resyncing = False
    while True:
        try:
            if not (first_line := stream.readline(_INFLATED_AT_ONCE)):
                return
            if first_line.startswith(b"WARC/"):
                header = first_line + _read_header_block(stream, sys.maxsize)
                yield from _iter_record_chunks(
                    archive, header.decode(errors="replace"), stream, chunk_bytes
                )
                is_resyncing = False
            elif first_line.strip():
                raise ValueError("expected the start of a record")
        except (ValueError, EOFError, zlib.error) as error:
            if not is_resyncing:
                yield Chunk(archive, problem=f"unreadable: {error}")
            is_resyncing = True


def _iter_record_chunks(
    archive: str, header: str, stream: BinaryIO, chunk_bytes: int
) -> Iterator[Chunk]:
    fields = {
        name.lower(): value.strip()
        for name, value in _HEADER_FIELD_PATTERN.findall(header)
    }
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("a record does not state its length")
    remaining = int(fields["content-length"])
    is_http = fields.get("content-type", "").startswith("application/http")
    http_header = _read_header_block(stream, remaining) if is_http else b""
    remaining -= len(http_header)
    # Skip digest validation for revisit records: their digest refers to another record's payload.
    expected_digest = (
        ""
        if fields.get("warc-type") == "revisit"
        else fields.get("warc-payload-digest", "")
    )
    record_id = fields.get("warc-record-id")
    sha1 = hashlib.sha1()
    n_bytes = 0
    for chunk_no in itertools.count():
        data = stream.read(min(remaining, chunk_bytes))
        if len(data) < min(remaining, chunk_bytes):
            raise EOFError(f"record {record_id} is cut off")
        sha1.update(data)
        remaining = remaining - len(data)
        n_bytes = n_bytes + len(data)
        digest = base64.b32encode(sha1.digest()).decode()
        digest_mismatch = (
            not remaining
            and expected_digest != f"sha1:{digest}"
            and _BASE32_SHA1.fullmatch(expected_digest)
        )
        problem = "the payload differs from its digest" if digest_mismatch else None
        yield Chunk(
            archive,
            record_id,
            chunk_no,
            not remaining,
            header,
            http_header,
            data,
            n_bytes,
            digest,
            problem,
        )
        if not remaining:
            return


def _read_header_block(stream: BinaryIO, limit: int) -> bytes:
    lines = []
    while limit and (line := stream.readline(limit)):
        lines.append(line)
        limit -= len(line)
        if line in (b"\r\n", b"\n"):
            break
    return b"".join(lines)


def _gzip_members(chunks: Iterable[tuple], compression_level: int) -> Iterator[bytes]:
    """Yield each chunk's compressed bytes. Flushes and gzip member headers supply the zero bytes to split on."""
    expected_key = None
    for record_id, chunk_no, is_last, header, http_header, data in chunks:
        if (record_id, chunk_no) != (expected_key or (record_id, 0)):
            raise ValueError(f"record {(expected_key or [record_id])[0]} lacks a chunk")
        if chunk_no == 0:
            compressor = zlib.compressobj(compression_level, wbits=_GZIP_WBITS)
            data = header.encode() + http_header + data
        if is_last:
            yield compressor.compress(data + _RECORD_END) + compressor.flush()
        else:
            yield compressor.compress(data) + compressor.flush(zlib.Z_SYNC_FLUSH)
        expected_key = None if is_last else (record_id, chunk_no + 1)
    if expected_key:
        raise ValueError(f"record {expected_key[0]} lacks a chunk")


def _split_on_zero_bytes(segments: Iterable[bytes]) -> Iterator[bytes]:
    """Split a byte stream into rows that reproduce it when each row is terminated by a zero byte.

    A stream that does not end in a zero byte is padded with an empty gzip member, which does.
    """
    remainder = b""
    for segment in segments:
        row, separator, remainder = (remainder + segment).rpartition(b"\0")
        if separator:
            yield row
    if remainder:
        yield remainder + gzip.compress(b"", mtime=0)[:-1]


def _to_record_batches(rows: Iterable[tuple], schema: pa.Schema) -> Batches:
    buffered_rows, n_bytes = [], 0
    for row in rows:
        buffered_rows.append(row)
        n_bytes += sum(len(value) for value in row if type(value) in (bytes, str))
        if n_bytes >= _BATCH_BYTES:
            yield pa.record_batch(list(zip(*buffered_rows)), schema=schema)
            buffered_rows, n_bytes = [], 0
    if buffered_rows:
        yield pa.record_batch(list(zip(*buffered_rows)), schema=schema)
