"""A positional inverted index for exact phrase and proximity search over a corpus.

The index is partitioned by document. Each task splits its texts into *segments* of a few megabytes and writes one
posting list per segment and term. As a result, posting lists are bounded by the segment size even for frequent terms,
building the index needs no shuffle, and a search intersects lists one segment at a time, in the task that reads it.
Only segments at a boundary between file splits are shuffled, to co-locate their posting lists.

Terms are runs of letters, digits and non-ASCII characters, with A-Z lowercased. Null text has no terms. Each corpus
row is a separate document, even if its id is null or duplicated.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    concat_ws,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfmark.functions.arrow import Batches, list_offsets, map_batches
from shelfmark.llm.corpus import select_id_and_text, text_or_empty
from shelfmark.llm.words import (
    PUNCTUATION_DELIMITERS,
    TokenizedTexts,
    as_lists,
    bounded_slices,
    in_pieces,
    lengths_to_offsets,
    lookup_indices,
    concat_ranges,
)
from shelfmark.session import ship_package
from shelfmark.sources.storage import materialize, create_scratch_folder

SEGMENT_BYTES = 8 << 20
QUERY_BLOCK_BYTES = 4 << 20

# ``gaps`` holds a term's delta-encoded positions in the segment. The empty term is the end-of-document marker, so
# its gaps are the document lengths, and only its row holds the document ids.
POSTINGS_SCHEMA = "segment bigint, term string, gaps array<int>, doc_ids array<bigint>"
MATCHES_SCHEMA = (
    "segment bigint, doc_no int, doc_id bigint, item_id string, start int, stop int"
)

_DOCUMENT_END = ""
_CANDIDATES_PER_BATCH = 1 << 20
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1


@dataclass(frozen=True)
class PhraseIndex:
    """The stored postings of a corpus. Build it once, and search it for any number of benchmarks."""

    postings: DataFrame

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        folder: str | None = None,
        segment_bytes: int = SEGMENT_BYTES,
    ) -> PhraseIndex:
        """Index every word of ``documents`` (doc_id, text), writing to ``folder`` or a scratch folder by default."""
        spark = documents.sparkSession
        folder = folder or create_scratch_folder(spark, "phrase-index")

        def build_postings(batches: Batches) -> Batches:
            return map(_build_segment_postings, in_pieces(batches, segment_bytes))

        numbered_docs = select_id_and_text(documents).withColumn(
            "row_no", monotonically_increasing_id()
        )
        writer = map_batches(
            numbered_docs, build_postings, POSTINGS_SCHEMA
        ).write.option("parquet.enable.dictionary", False)
        writer.parquet(f"{folder}/postings", compression="zstd")
        return cls.open(spark, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> PhraseIndex:
        """Load an existing index from ``folder``."""
        return cls(spark.read.schema(POSTINGS_SCHEMA).parquet(f"{folder}/postings"))

    def documents(self) -> DataFrame:
        """Return each indexed document's unique key (``segment``, ``doc_no``), ``doc_id`` and ``n_words``."""
        end_markers = self.postings.where(col("term") == _DOCUMENT_END)
        exploded = end_markers.select(
            "segment", posexplode(arrays_zip("doc_ids", "gaps")).alias("doc_no", "end")
        )
        return exploded.selectExpr(
            "segment", "doc_no", "end.doc_ids AS doc_id", "bigint(end.gaps) AS n_words"
        )

    def search(
        self,
        items: DataFrame,
        window: int = 13,
        slop: int = 0,
        block_bytes: int = QUERY_BLOCK_BYTES,
    ) -> DataFrame:
        """Search for the phrases of ``items`` (item_id, text) and return rows in ``MATCHES_SCHEMA``.

        An item's phrases are its n-grams of ``window`` words; a shorter item is a single phrase, and an item with no
        words has none. A phrase matches when its words appear in order in one document with at most ``slop``
        intervening words in total, so 0 means an exact match. Overlapping or adjacent matches of the same item are
        merged into one span of zero-based word offsets, [``start``, ``stop``).

        Items are processed in blocks of about ``block_bytes`` to limit the broadcast size.
        """
        if window < 1 or slop < 0:
            raise ValueError("window must be at least 1, and slop at least 0")
        items = items.select(
            col("item_id").cast("string"), text_or_empty().alias("text")
        )
        n_bytes = items.agg(
            F.sum(octet_length(concat_ws(" ", "item_id", "text")))
        ).first()[0]
        n_blocks = math.ceil((n_bytes or 1) / block_bytes)
        block_id = pmod(xxhash64("item_id", "text"), lit(n_blocks))
        blocks = (
            items.where(block_id == i).distinct().toArrow() for i in range(n_blocks)
        )
        return reduce(
            DataFrame.union,
            (
                self._search_block(_PhraseBlock.of(block, window), slop)
                for block in blocks
            ),
        )

    def _search_block(self, phrases: _PhraseBlock, slop: int) -> DataFrame:
        spark = self.postings.sparkSession
        ship_package(spark)
        broadcast_phrases = spark.sparkContext.broadcast(phrases)

        def search_segment(postings: pa.Table) -> pa.Table:
            return _Segment(postings, broadcast_phrases.value.terms).matches(
                broadcast_phrases.value, slop
            )

        schema = (
            StructType()
            .add("match", StructType.fromDDL(MATCHES_SCHEMA))
            .add("posting", StructType.fromDDL(POSTINGS_SCHEMA))
        )
        arrow_schema = to_arrow_schema(schema)

        def search_partition(batches: Batches) -> Batches:
            for postings, is_complete in _iter_segments(batches):
                field_name, rows = (
                    ("match", search_segment(postings))
                    if is_complete
                    else ("posting", postings)
                )
                for batch in rows.to_batches():
                    columns = {
                        field.name: pa.nulls(len(batch), field.type)
                        for field in arrow_schema
                    }
                    yield pa.record_batch(
                        columns
                        | {
                            field_name: batch.to_struct_array().cast(
                                arrow_schema.field(field_name).type
                            )
                        }
                    )

        terms = spark.createDataFrame(
            pa.table({"term": pa.chunked_array([phrases.terms, [_DOCUMENT_END]])})
        )
        split_expr = "if(_metadata.file_block_start > 0, xxhash64(_metadata.file_path, _metadata.file_block_start), NULL)"
        query_postings = self.postings.withColumn("split", expr(split_expr)).join(
            broadcast(terms), "term", "semi"
        )
        partial_results = materialize(
            map_batches(
                query_postings.select(*self.postings.columns, "split"),
                search_partition,
                schema,
            )
        )
        boundary_segments = (
            partial_results.where("posting IS NOT NULL")
            .select("posting.*")
            .groupBy("segment")
        )
        boundary_matches = materialize(
            boundary_segments.applyInArrow(search_segment, MATCHES_SCHEMA)
        )
        broadcast_phrases.unpersist()
        return (
            partial_results.where("match IS NOT NULL")
            .select("match.*")
            .union(boundary_matches)
        )


def _iter_segments(batches: Batches) -> Iterator[tuple[pa.Table, bool]]:
    """Yield each segment's postings in this partition, and whether they are guaranteed to be complete.

    A segment's rows are contiguous in one file, with the end-of-document marker last. So only the last segment in a
    ``split`` can be missing its end, and only the first can be missing its start, unless the split is at the start of
    the file, in which case ``split`` is null.
    """

    def slice_at_boundaries() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            group_keys = np.stack(
                [batch["segment"].to_numpy(), batch["split"].fill_null(0).to_numpy()]
            )
            boundaries = [
                0,
                *(
                    np.flatnonzero(
                        (group_keys[:, 1:] != group_keys[:, :-1]).any(axis=0)
                    )
                    + 1
                ).tolist(),
                len(batch),
            ]
            yield from (batch[start:stop] for start, stop in pairwise(boundaries))

    previous_split = None
    for (split, _), slices in groupby(
        slice_at_boundaries(),
        lambda rows: (rows["split"][0].as_py(), rows["segment"][0].as_py()),
    ):
        postings = (
            pa.Table.from_batches(list(slices)).drop_columns("split").combine_chunks()
        )
        yield postings, split in (None, previous_split) and postings["term"][
            -1
        ].as_py() == _DOCUMENT_END
        previous_split = split


def _build_segment_postings(documents: pa.RecordBatch) -> pa.RecordBatch:
    words = TokenizedTexts.of(documents["text"], PUNCTUATION_DELIMITERS)
    terms, term_ids = words.encoded()
    positions = np.sort(
        term_ids.astype(np.int64) << _POSITION_BITS | np.arange(len(words))
    ).astype(np.int32)
    offsets = lengths_to_offsets(
        np.append(np.bincount(term_ids, minlength=len(terms)), len(documents))
    )
    gaps = np.diff(positions, prepend=np.int32(0))
    list_starts = offsets[: len(terms)]
    gaps[list_starts] = positions[list_starts]
    return pa.record_batch(
        {
            "segment": pa.repeat(documents["row_no"][0], len(terms) + 1),
            "term": pa.concat_arrays([terms, pa.array([_DOCUMENT_END])]),
            "gaps": as_lists(
                offsets, np.concatenate([gaps, words.counts], dtype=np.int32)
            ),
            "doc_ids": as_lists(
                np.append(np.zeros(len(terms) + 1), len(documents)), documents["doc_id"]
            ),
        }
    )


@dataclass(frozen=True)
class _PhraseBlock:
    """The query phrases for a block of items.

    Phrase ``i`` belongs to item ``items[i]`` and consists of ``term_nos[starts[i] : starts[i] + lengths[i]]``.
    """

    item_ids: pa.Array
    terms: pa.StringArray
    term_nos: np.ndarray
    items: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, block: pa.Table, window: int) -> _PhraseBlock:
        words = TokenizedTexts.of(
            block["text"].combine_chunks(), PUNCTUATION_DELIMITERS
        )
        lengths = np.minimum(words.counts, window)
        n_phrases = np.where(lengths > 0, words.counts - lengths + 1, 0)
        item_idx = np.repeat(np.arange(len(block)), n_phrases)
        starts = concat_ranges(words.offsets[:-1], n_phrases)
        return cls(
            block["item_id"].combine_chunks(),
            *words.encoded(),
            item_idx,
            starts,
            lengths[item_idx],
        )

    def made_of(
        self, is_present: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the phrases whose terms are all present, grouped by length, as item indices and rows of term ids."""
        cumulative_missing = lengths_to_offsets(~is_present[self.term_nos])
        has_all_terms = (
            cumulative_missing[self.starts]
            == cumulative_missing[self.starts + self.lengths]
        )
        for length in np.unique(self.lengths[has_all_terms]):
            mask = has_all_terms & (self.lengths == length)
            yield self.items[mask], self.term_nos[
                self.starts[mask, None] + np.arange(length)
            ].astype(np.int64)


class _Segment:
    """One segment's posting lists for a block's query terms, as a sorted array of packed (term, position) keys."""

    def __init__(self, postings: pa.Table, terms: pa.StringArray) -> None:
        is_end_marker = pc.equal(postings["term"], _DOCUMENT_END)
        end_marker = postings.filter(is_end_marker)
        postings = postings.filter(pc.invert(is_end_marker))
        self.number = end_marker["segment"][0]
        self.doc_ids = end_marker["doc_ids"][0].values
        self.doc_offsets = lengths_to_offsets(end_marker["gaps"][0].values.to_numpy())

        term_ids = lookup_indices(postings["term"].combine_chunks(), terms).astype(
            np.int64
        )
        order = np.argsort(term_ids)
        gaps = postings["gaps"].take(order).combine_chunks()
        offsets = list_offsets(gaps)
        cumulative_gaps = lengths_to_offsets(gaps.flatten().to_numpy())
        base_keys = (term_ids[order] << _POSITION_BITS) - cumulative_gaps[offsets[:-1]]
        # Append a sentinel larger than every key so that binary searches stay in bounds.
        self.keys = np.append(
            cumulative_gaps[1:] + np.repeat(base_keys, np.diff(offsets)),
            np.iinfo(np.int64).max,
        )
        self.list_offsets = np.searchsorted(
            self.keys, np.arange(len(terms) + 1) << _POSITION_BITS
        )
        self.list_sizes = np.diff(self.list_offsets)

    def matches(self, phrases: _PhraseBlock, slop: int) -> pa.Table:
        spans = [np.empty((3, 0), np.int64)]
        for items, terms in phrases.made_of(self.list_sizes > 0):
            for batch_slice in bounded_slices(
                self.list_sizes[terms].min(axis=1), _CANDIDATES_PER_BATCH
            ):
                phrase_idx, start, stop = self._occurrences(terms[batch_slice], slop)
                spans.append(self._spans(items[batch_slice][phrase_idx], start, stop))
        item_idx, start, stop = self._spans(*np.concatenate(spans, axis=1))
        doc_no = self._document_at(start)
        return pa.table(
            {
                "segment": pa.repeat(self.number, len(item_idx)),
                "doc_no": doc_no.astype(np.int32),
                "doc_id": self.doc_ids.take(doc_no),
                "item_id": phrases.item_ids.take(item_idx),
                "start": (start - self.doc_offsets[doc_no]).astype(np.int32),
                "stop": (stop - self.doc_offsets[doc_no]).astype(np.int32),
            }
        )

    def _occurrences(
        self, terms: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find each phrase's occurrences by intersecting its posting lists, rarest term first."""
        frequency_order = np.argsort(self.list_sizes[terms], axis=1, kind="stable")
        anchor_offsets = frequency_order[:, 0]
        rarest_terms = terms[np.arange(len(terms)), anchor_offsets]
        phrase_idx = np.repeat(np.arange(len(terms)), self.list_sizes[rarest_terms])
        position = (
            self.keys[
                concat_ranges(
                    self.list_offsets[rarest_terms], self.list_sizes[rarest_terms]
                )
            ]
            & _POSITION_MASK
        )
        start = position - anchor_offsets[phrase_idx]
        for term_offsets in frequency_order.T[1:]:
            expected = start + term_offsets[phrase_idx]
            within_slop = (
                self._next(terms[phrase_idx, term_offsets[phrase_idx]], expected - slop)
                <= expected + slop
            )
            phrase_idx = phrase_idx[within_slop]
            start = start[within_slop]
        if slop:
            return self._in_order(terms, phrase_idx, start, slop)
        return phrase_idx, start, start + terms.shape[1]

    def _in_order(
        self,
        terms: np.ndarray,
        phrase_idx: np.ndarray,
        latest_start: np.ndarray,
        slop: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Greedily match the terms in order from each start position that ``slop`` allows."""
        matches = []
        for shift in range(slop + 1):
            start = last_position = self._next(
                terms[phrase_idx, 0], latest_start - shift
            )
            for next_terms in terms.T[1:]:
                last_position = self._next(next_terms[phrase_idx], last_position + 1)
            is_match = (last_position < _POSITION_MASK) & (
                last_position - start < terms.shape[1] + slop
            )
            matches.append(
                np.stack([phrase_idx, start, last_position + 1])[:, is_match]
            )
        return tuple(np.concatenate(matches, axis=1))

    def _next(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one, or ``_POSITION_MASK`` if there is none."""
        search_keys = terms << _POSITION_BITS | np.clip(positions, 0, _POSITION_MASK)
        keys = self.keys[np.searchsorted(self.keys, search_keys)]
        return np.where(
            keys >> _POSITION_BITS == terms, keys & _POSITION_MASK, _POSITION_MASK
        )

    def _spans(
        self, item_idx: np.ndarray, start: np.ndarray, stop: np.ndarray
    ) -> np.ndarray:
        """Drop matches that cross a document boundary, and merge overlapping or adjacent ones per item and document."""
        doc_no = self._document_at(start)
        valid_idx = np.flatnonzero(stop <= self.doc_offsets[doc_no + 1])
        order = valid_idx[np.lexsort((start[valid_idx], item_idx[valid_idx]))]
        item_idx = item_idx[order]
        start = start[order]
        doc_no = doc_no[order]
        max_stop_keys = np.maximum.accumulate(item_idx << _POSITION_BITS | stop[order])
        is_span_start = np.ones(len(item_idx), bool)
        is_span_start[1:] = (
            (item_idx << _POSITION_BITS | start)[1:] > max_stop_keys[:-1]
        ) | (doc_no[1:] != doc_no[:-1])
        return np.stack(
            [
                item_idx[is_span_start],
                start[is_span_start],
                max_stop_keys[np.roll(is_span_start, -1)] & _POSITION_MASK,
            ]
        )

    def _document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.doc_offsets, positions, "right") - 1
