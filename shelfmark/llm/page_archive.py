"""Store web pages in WARC archives, deduplicated by payload."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    explode,
    greatest,
    isnull,
    length,
    lit,
    lpad,
    md5,
    regexp_replace,
    sequence,
    sha1,
    struct,
    substring,
    translate,
    when,
)

from shelfmark.functions.columns import null_if_empty
from shelfmark.llm import warc
from shelfmark.llm.corpus import text_or_empty
from shelfmark.operators.skew import join_salted, look_up, with_group_aggregates
from shelfmark.sources.storage import materialize

_PAGE_ID_FIELD = "WARC-Page-ID"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_PREFIX = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
# The base-32 alphabets used by Spark's conv() and by RFC 4648.
_SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def archive_pages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = warc.CHUNK_BYTES,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per row of ``pages`` (page_id, url, html) to a new folder.

    The payload is the UTF-8 encoded HTML, or empty if that is null. Among pages with identical payloads of at least
    ``min_revisit_bytes``, the one with the smallest id (nulls last) is a ``response`` record and the rest are
    ``revisit`` records. Rows that match on all three columns count as one capture and produce identical records.
    A missing URL is written as ``about:blank``, and spaces and control characters in a URL as ``%20``. URLs and
    payloads are never truncated. Empty input produces no records, and extra columns are ignored regardless of
    their names.

    Revisits are found by shuffling digests rather than payloads. If there are few revisits, the pages are not shuffled.
    """
    captures = _build_captures(pages)
    revisits = materialize(
        _find_revisits(captures.filter(length("payload") >= min_revisit_bytes))
    )
    records = look_up(captures, revisits, "record_id", "left", salt_by="record_id")
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    warc.write_chunks(
        _split_into_chunks(records, warc_date, chunk_bytes), folder, in_order=True
    )


def list_archived_pages(
    spark: SparkSession, folder: str, chunk_bytes: int = warc.CHUNK_BYTES
) -> DataFrame:
    """List the archived records: page_id, payload_bytes, payload_digest, record_type, refers_to and problem.

    Size and digest are computed from the bytes read. A revisit takes both from its response record, and has that
    record's page id as ``refers_to``. Corruption is reported in ``problem``.
    """
    last_chunks = warc.read_chunks(spark, folder, chunk_bytes).filter("is_last")
    records = materialize(
        last_chunks.select(
            warc.field(_PAGE_ID_FIELD).try_cast("bigint").alias("page_id"),
            col("bytes_so_far").alias("payload_bytes"),
            col("digest_so_far").alias("payload_digest"),
            warc.field("WARC-Type").alias("record_type"),
            coalesce(warc.field("WARC-Refers-To"), "record_id").alias("holder"),
            "problem",
        )
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    originals = records.filter(~is_revisit)
    payloads = originals.select(
        "holder", "payload_bytes", "payload_digest", col("page_id").alias("refers_to")
    )
    revisits = records.filter(is_revisit).drop("payload_bytes", "payload_digest")
    resolved_revisits = join_salted(
        revisits,
        payloads.dropDuplicates(["holder"]),
        "holder",
        "left",
        salt_by="page_id",
    )
    all_records = originals.unionByName(resolved_revisits, allowMissingColumns=True)
    return all_records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "problem",
    )


def _build_captures(pages: DataFrame) -> DataFrame:
    payload = text_or_empty("html").cast("binary")
    url = coalesce(
        null_if_empty(regexp_replace(text_or_empty("url"), r"[\x00-\x20\x7F]", "%20")),
        lit("about:blank"),
    )
    captures = pages.select(
        col("page_id").cast("bigint"),
        url.alias("url"),
        payload.alias("payload"),
        sha1(payload).alias("sha1"),
    )
    capture_hash = md5(concat_ws(" ", "sha1", "url", "page_id"))
    record_id = regexp_replace(
        capture_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    return captures.withColumn("record_id", record_id)


def _find_revisits(captures: DataFrame) -> DataFrame:
    """Return the records with a duplicate payload, each with the id and URL of the original record that stores it."""
    original = F.min(struct(isnull("page_id"), "page_id", "record_id", "url")).alias(
        "first"
    )
    with_original = with_group_aggregates(
        materialize(captures.drop("payload")), ["sha1"], original, salt_by="record_id"
    )
    duplicates = with_original.filter("record_id != first.record_id")
    return duplicates.selectExpr(
        "record_id", "first.record_id AS first_record", "first.url AS first_url"
    ).distinct()


def _split_into_chunks(
    records: DataFrame, warc_date: str, chunk_bytes: int
) -> DataFrame:
    is_revisit = col("first_record").isNotNull()
    http_header = concat(
        lit(_HTTP_HEADER_PREFIX), length("payload").cast("string"), lit("\r\n\r\n")
    )
    stored_payload = when(is_revisit, lit(b"")).otherwise(col("payload"))
    header_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": lit(warc_date),
        "WARC-Target-URI": col("url"),
        _PAGE_ID_FIELD: col("page_id"),
        "WARC-Payload-Digest": concat(lit("sha1:"), _hex_to_base32("sha1")),
        "WARC-Profile": when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": col("first_record"),
        "WARC-Refers-To-Target-URI": col("first_url"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(http_header).cast("bigint") + length(stored_payload),
    }
    header_lines = (
        concat(lit(f"{name}: "), value.cast("string"))
        for name, value in header_fields.items()
    )
    serialized = records.select(
        "record_id",
        concat_ws("\r\n", lit("WARC/1.1"), *header_lines, lit("\r\n")).alias("head"),
        http_header.cast("binary").alias("http_head"),
        stored_payload.alias("stored"),
        greatest(ceil(length(stored_payload) / chunk_bytes) - 1, lit(0))
        .cast("int")
        .alias("last_no"),
    )
    chunk_data = substring("stored", col("chunk_no") * chunk_bytes + 1, chunk_bytes)
    chunks = serialized.withColumn("chunk_no", explode(sequence(lit(0), "last_no")))
    return chunks.withColumns(
        {"is_last": col("chunk_no") == col("last_no"), "data": chunk_data}
    )


def _hex_to_base32(sha1_column: str) -> Column:
    """Convert a 40-digit hex digest to base 32, mapping each group of 10 hex digits to 8 base-32 digits."""
    groups = (
        lpad(conv(substring(sha1_column, start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    )
    return translate(concat(*groups), _SPARK_DIGITS, _BASE32_DIGITS)
