"""Parallel reader for large CSV files whose quoted fields contain line breaks.

A line feed ends a record unless it is inside a quoted field. A task cannot determine this from its own byte range,
because quoted text can look exactly like records. The file is therefore read in two passes (Ge et al., 2019).

1. Each task scans byte ranges. For each of the three possible parser states at the start of a range, it records the
   final state and the last record boundary in the range.
2. A prefix scan combines these results to resolve the actual states, splitting the file into *spans* of whole records.
3. Each span can then be parsed independently.

A quote opens a quoted field only as the field's first byte. Elsewhere in an unquoted field, as in ``27" screen``, it is
a literal character.

The file must be *regular* (well-formed): every quoted field is closed and ends with its closing quote, and a carriage
return outside a quoted field is always followed by a line feed. The first pass also validates this.
"""

from __future__ import annotations

import codecs
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, greatest, least, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfmark.functions.arrow import Batches, map_batches
from shelfmark.sources import storage
from shelfmark.sources.byte_ranges import (
    read_file_range,
    list_files,
    split_into_byte_ranges,
)

STRETCH_BYTES = 4 << 20
TASK_BYTES = 128 << 20
POSITION_COLUMNS = ("start_byte", "n_bytes", "first_line", "n_lines")

_STRETCHES_PER_PERIOD = 1 << 14
_QUOTE, _COMMA, _RETURN, _FEED = b'",\r\n'
_SPANS_SCHEMA = (
    "path string, start bigint, stop bigint, n_feeds_before bigint, is_regular boolean"
)
_CURSOR_TYPE = "struct<state:int,n_feeds:bigint,end:bigint,n_feeds_to_end:bigint,is_regular:boolean>"
_SCAN_SCHEMA = f"path string, start bigint, cases array<{_CURSOR_TYPE}>"
# Parser states: outside a quoted field, inside one, or immediately after a literal quote.
_STATES = _OUTSIDE, _INSIDE, _AFTER_PLAIN_QUOTE = range(3)
_LOOKBACK_BYTES = len(codecs.BOM_UTF8)

_Row = dict[str, Any]


class _Cursor(NamedTuple):
    """Parser state after a scan. ``end`` is the file offset of the last record boundary seen, or 0 if there is none."""

    state: int = _OUTSIDE
    n_feeds: int = 0
    end: int = 0
    n_feeds_to_end: int = 0
    is_regular: bool = True

    def past(self, surveyed: _Row) -> _Cursor:
        """Return the cursor advanced past the next scanned byte range."""
        step = _Cursor(**surveyed["cases"][self.state])
        end = (
            (step.end, self.n_feeds + step.n_feeds_to_end)
            if step.end
            else (self.end, self.n_feeds_to_end)
        )
        return _Cursor(
            step.state,
            self.n_feeds + step.n_feeds,
            *end,
            self.is_regular and step.is_regular,
        )


@dataclass(frozen=True)
class CsvSpans:
    """A materialized index of CSV files, with one metadata row per span."""

    spans: DataFrame

    @classmethod
    def find(
        cls,
        spark: SparkSession,
        path: str | list[str],
        stretch_bytes: int = STRETCH_BYTES,
        keep_in: str | None = None,
    ) -> CsvSpans:
        """Index a file or a folder of files. If ``keep_in`` is set, cache the index there by file fingerprint."""
        files_df = list_files(spark, path)
        if keep_in is None:
            return cls(storage.materialize(_spans(files_df, stretch_bytes)))
        cache_path = (
            f"{keep_in}/spans-{storage.fingerprint_files(spark, files_df.inputFiles())}"
        )
        if not storage.exists(spark, cache_path):
            with storage.publishing(spark, cache_path) as staging_path:
                _spans(files_df, stretch_bytes).write.parquet(staging_path)
        return cls(spark.read.schema(_SPANS_SCHEMA).parquet(cache_path))

    def are_regular(self) -> bool:
        """Return whether all files are well-formed. If not, the spans are invalid."""
        return self.spans.where("NOT is_regular").isEmpty()

    def headers(self) -> list[list[str]]:
        """Return up to two distinct header rows: one if all files have the same header, two otherwise."""
        return [
            cells for (cells,) in self._read(0, 1).select("cells").distinct().take(2)
        ]

    def records(self, start: int = 0, stop: int | None = None) -> DataFrame:
        """Return the data records that start in the byte range ``[start, stop)``, reading only overlapping spans.

        Each row has ``cells`` and the ``POSITION_COLUMNS``: 0-based byte offset, byte length including the line
        terminator, 1-based starting line number, and line feed count. The header and empty lines are skipped.
        """
        return self._read(max(start, 1), stop)

    def _read(self, start: int, stop: int | None) -> DataFrame:
        def parse_spans(batches: Batches) -> Batches:
            for offset, n_feeds, content in (
                span for batch in batches for span in zip(*batch.columns)
            ):
                yield _parse_records(content.as_py(), offset.as_py(), n_feeds.as_py())

        spark = self.spans.sparkSession
        stop = lit(2**63 - 1 if stop is None else stop)
        overlapping_df = _repartition_ranges(
            self.spans.where((col("stop") > start) & (col("start") < stop))
        )
        content = read_file_range(spark, col("path"), col("start"), col("stop"))
        content_df = overlapping_df.select(
            "start", "n_feeds_before", content.alias("content")
        )
        df = map_batches(
            content_df,
            parse_spans,
            f"{' bigint, '.join(POSITION_COLUMNS)} bigint, cells array<binary>",
        )
        in_range_df = df.where(
            (col("start_byte") >= start) & (col("start_byte") < stop)
        )
        return in_range_df.withColumn("cells", col("cells").cast("array<string>"))


def _repartition_ranges(ranges_df: DataFrame) -> DataFrame:
    """Repartition byte ranges to use every core while limiting the bytes per task."""
    n_ranges, n_bytes = ranges_df.selectExpr(
        "count(*)", "zeroifnull(sum(stop - start))"
    ).first()
    n_tasks = max(
        ranges_df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_bytes / TASK_BYTES),
    )
    return ranges_df.repartition(max(min(n_tasks, n_ranges), 1))


def _spans(files_df: DataFrame, stretch_bytes: int) -> DataFrame:
    """Compute spans, each running from the last record boundary before a byte range to the last one within it.

    The prefix scan has two levels, so a task holds either one group of ranges (a ``period``) or one row per group.
    """
    schema = to_arrow_schema(StructType.fromDDL(_SCAN_SCHEMA))

    def scan_ranges(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [_scan_byte_range(**row.as_py()) for row in batch.to_struct_array()],
                schema,
            )

    read_start = greatest(col("start") - _LOOKBACK_BYTES, lit(0))
    read_stop = least(col("stop") + 1, "length")
    window = read_file_range(files_df.sparkSession, col("path"), read_start, read_stop)
    windows_df = _repartition_ranges(
        split_into_byte_ranges(files_df, stretch_bytes)
    ).withColumn("window", window)
    group_id = expr(f"start div {stretch_bytes * _STRETCHES_PER_PERIOD}")
    scans_df = storage.materialize(
        map_batches(windows_df, scan_ranges, _SCAN_SCHEMA)
    ).withColumn("period", group_id)
    groups_df = _in_order(
        scans_df, ["path", "period"], _merge_range_scans, _SCAN_SCHEMA
    )
    entry_df = _in_order(
        groups_df,
        ["path"],
        _resolve_entry_cursors,
        f"path string, start bigint, entry {_CURSOR_TYPE}",
    )
    joined_df = scans_df.join(
        entry_df.select("path", group_id.alias("period"), "entry"), ["path", "period"]
    )
    return _in_order(joined_df, ["path", "period"], _iter_group_spans, _SPANS_SCHEMA)


def _in_order(
    rows: DataFrame,
    keys: list[str],
    scan: Callable[[list[_Row]], Iterable[_Row]],
    schema: str,
) -> DataFrame:
    """Group by ``keys`` and apply ``scan`` to each group's rows in ascending ``start`` order."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def scan_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            list(scan(group.sort_by("start").to_pylist())), arrow_schema
        )

    return rows.groupBy(*keys).applyInArrow(scan_group, schema)


def _merge_range_scans(surveyed: list[_Row]) -> Iterator[_Row]:
    yield surveyed[0] | {
        "cases": [
            reduce(_Cursor.past, surveyed, _Cursor(state))._asdict()
            for state in _STATES
        ]
    }


def _resolve_entry_cursors(periods: list[_Row]) -> Iterator[_Row]:
    cursor = _Cursor()
    for group_scan in periods:
        yield group_scan | {"entry": cursor._asdict()}
        cursor = cursor.past(group_scan)


def _iter_group_spans(surveyed: list[_Row]) -> Iterator[_Row]:
    cursor = _Cursor(**surveyed[0]["entry"])
    for range_scan in surveyed:
        previous, cursor = cursor, cursor.past(range_scan)
        if cursor.end > previous.end:
            span = {
                "start": previous.end,
                "stop": cursor.end,
                "n_feeds_before": previous.n_feeds_to_end,
            }
            yield {"path": range_scan["path"], **span, "is_regular": cursor.is_regular}


def _scan_byte_range(
    path: str, length: int, start: int, stop: int, window: bytes
) -> _Row:
    """Scan a byte range from each possible parser state.

    ``window`` holds the range plus a few lookback bytes and one lookahead byte, where available.
    """
    window = (_mask_bom(window) if start <= _LOOKBACK_BYTES else window)[
        max(min(start, _LOOKBACK_BYTES) - 1, 0) :
    ]
    padded = np.frombuffer(
        b"\n" * (start == 0) + window + b"\n" * (stop == length), np.uint8
    )
    data, next_bytes = padded[1:-1], padded[2:]
    lf_offsets, cr_offsets = (np.flatnonzero(data == byte) for byte in (_FEED, _RETURN))
    quote_runs = _QuoteRunIndex(padded[:-1])
    bare_crs = cr_offsets[next_bytes[cr_offsets] != _FEED]
    missing_header = start == 0 and data[0] in (_RETURN, _FEED)

    def scan_from_state(state: int) -> _Cursor:
        quotes = quote_runs.quoting(state)
        inside = int(state == _INSIDE)
        is_regular = np.isin(
            next_bytes[quotes[1 - inside :: 2]], (_COMMA, _FEED, _QUOTE, _RETURN)
        ).all()
        is_regular = bool(
            is_regular
            and (quotes.searchsorted(bare_crs) % 2 != inside).all()
            and not missing_header
        )
        ends_in_literal_quote = data[-1] == _QUOTE and len(data) - 1 not in quotes[-1:]
        end_state = (
            _AFTER_PLAIN_QUOTE
            if ends_in_literal_quote
            else _OUTSIDE if len(quotes) % 2 == inside else _INSIDE
        )
        if stop == length:
            return _Cursor(
                end_state,
                len(lf_offsets),
                stop,
                len(lf_offsets),
                is_regular and end_state != _INSIDE,
            )
        n_feeds = (
            int(
                np.flatnonzero(quotes.searchsorted(lf_offsets) % 2 == inside).max(
                    initial=-1
                )
            )
            + 1
        )
        end = start + int(lf_offsets[n_feeds - 1]) + 1 if n_feeds else 0
        return _Cursor(end_state, len(lf_offsets), end, n_feeds, is_regular)

    return {
        "path": path,
        "start": start,
        "cases": [scan_from_state(state)._asdict() for state in _STATES],
    }


def _mask_bom(head: bytes) -> bytes:
    """Replace a leading byte order mark with commas, so that the next byte starts a field."""
    return (
        head.replace(codecs.BOM_UTF8, b",,,", 1)
        if head.startswith(codecs.BOM_UTF8)
        else head
    )


class _QuoteRunIndex:
    """An index of runs of consecutive quotes in a buffer. The buffer must start with one lookback byte."""

    def __init__(self, padded: np.ndarray) -> None:
        self._quotes = np.flatnonzero(padded[1:] == _QUOTE)
        run_starts = np.flatnonzero(np.diff(self._quotes, prepend=-2) > 1)
        self._lengths, self._before = (
            np.diff(run_starts, append=len(self._quotes)),
            padded[self._quotes[run_starts]],
        )

    def quoting(self, state: int) -> np.ndarray:
        """Return the offsets of the quotes that belong to quoted fields, for a parser starting in ``state``.

        An even-length run leaves the inside/outside state unchanged. An odd-length run toggles it where a field could
        start, and resets it to outside anywhere else, since the run either closes a field or is literal text. The
        state at each run is therefore the parity of the number of odd-length runs since the last reset.
        """
        may_open = np.isin(
            self._before,
            (_COMMA, _FEED) if state == _AFTER_PLAIN_QUOTE else (_COMMA, _FEED, _QUOTE),
        )
        is_odd = self._lengths % 2 == 1
        inside = int(state == _INSIDE)
        toggles = inside + np.cumsum(is_odd)
        run_states = (
            toggles - np.maximum.accumulate(np.where(is_odd & ~may_open, toggles, 0))
        ) % 2
        return self._quotes[
            np.repeat(
                may_open | (np.append(inside, run_states)[:-1] == 1), self._lengths
            )
        ]


def _parse_records(content: bytes, start: int, n_feeds_before: int) -> pa.RecordBatch:
    """Parse a span into records by splitting on unquoted commas and line feeds and unquoting the fields."""
    data = np.frombuffer(
        content if content.endswith(b"\n") else content + b"\n", np.uint8
    )
    padded = b"\n" + (content if start else _mask_bom(content))
    quotes = _QuoteRunIndex(np.frombuffer(padded, np.uint8)).quoting(_OUTSIDE)
    delimiters = np.flatnonzero((data == _COMMA) | (data == _FEED) | (data == _RETURN))
    lf_offsets = delimiters[data[delimiters] == _FEED]
    delimiters = delimiters[np.searchsorted(quotes, delimiters) % 2 == 0]
    is_text = np.ones(len(data), bool)
    is_text[delimiters] = is_text[quotes] = False
    is_text[quotes[2::2]] = quotes[2::2] == quotes[1:-1:2] + 1
    if start == 0 and content.startswith(codecs.BOM_UTF8):
        is_text[: len(codecs.BOM_UTF8)] = False

    cell_ends = delimiters[data[delimiters] != _RETURN]
    offsets = np.append(
        0, cell_ends - np.searchsorted(np.flatnonzero(~is_text), cell_ends)
    ).astype(np.int32)
    cells = pa.Array.from_buffers(
        pa.binary(),
        len(cell_ends),
        [None, *map(pa.py_buffer, (offsets, data[is_text]))],
    )
    last_cells = np.flatnonzero(data[cell_ends] == _FEED)
    boundaries = np.append(0, np.minimum(cell_ends[last_cells] + 1, len(content)))
    lines = np.searchsorted(lf_offsets, boundaries)
    positions = (
        start + boundaries[:-1],
        np.diff(boundaries),
        n_feeds_before + 1 + lines[:-1],
        np.diff(lines),
    )
    record_cells = pa.ListArray.from_arrays(
        np.append(0, last_cells + 1).astype(np.int32), cells
    )
    is_empty = np.isin(data[boundaries[:-1]], (_RETURN, _FEED))
    return pa.record_batch(
        [*positions, record_cells], [*POSITION_COLUMNS, "cells"]
    ).filter(~is_empty)
