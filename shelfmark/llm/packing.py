"""Pack tokenized documents into fixed-length training sequences with little padding.

1. Each document is encoded once and split into full-window pieces and a shorter remainder. The pieces are
   materialized, each with its index among the pieces of the same length in its partition.
2. Only the length histogram is collected to the driver. ``packing_plan`` turns it into a small placement table.
3. Cumulative counts across partitions give each piece its global rank within its length, which determines its
   placement. This avoids shuffling pieces by length, a skewed key: a third of them may share one value.
4. A single shuffle groups the pieces that share a sequence. Full-window pieces become sequences without a shuffle.

Token ids are stored as binary, as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    greatest,
    inline,
    least,
    lit,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    when,
)

from shelfmark.functions.arrow import Batches, map_batches
from shelfmark.llm.bpe import WORD_PATTERN, TrieEncoder, Vocabulary
from shelfmark.llm.corpus import select_id_and_text
from shelfmark.llm.packing_plan import Packing, PlacementRange, plan_placements
from shelfmark.llm.words import in_pieces, lengths_to_offsets, concat_ranges
from shelfmark.operators.skew import look_up
from shelfmark.sources.storage import materialize, materialize_as_parquet

_ID_BYTES = 4
_PROVENANCE_COLUMNS = ("doc_id", "start", "length", "doc_tokens")
_PIECES_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, token_ids binary, nth bigint"


def pack_sequences(
    documents: DataFrame, vocabulary: Vocabulary, config: Packing = Packing()
) -> DataFrame:
    """Pack ``documents`` (doc_id, text) into sequences that contain every token exactly once.

    Each row has a ``sequence_id`` (consecutive from 0), ``n_tokens`` (excluding padding), ``token_ids``, and an
    ordered array of ``pieces``: their ``offset`` in the sequence, ``doc_id``, ``start`` in the document, ``length`` and
    the document's ``doc_tokens``. A sequence is padded to the window size unless its length is a power of two.

    Null or empty text encodes to just the end id, and very long text is split into many pieces. Duplicate rows and
    rows with a null id are all packed. Pieces of equal length are placed in input order. Empty input produces no
    sequences, and extra columns are ignored regardless of their names.
    """
    pieces = _split_into_pieces(documents, vocabulary, config)
    queue_counts = materialize(pieces.groupBy("queue", "length").count())
    histogram = np.zeros(config.window + 1, np.int64)
    for length, n_pieces in queue_counts.groupBy("length").sum("count").collect():
        histogram[length] = n_pieces
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("queue")
    ) - col("count")
    with_offsets = look_up(
        pieces,
        materialize(queue_counts.select("queue", rank_offset.alias("n_before"))),
        "queue",
        salt_by="nth",
    )
    positioned = _assign_positions(
        with_offsets.withColumn("rank", expr("n_before + nth")),
        plan_placements(histogram, config),
    )
    is_full_window = col("length") == config.window
    return _build_single_piece_sequences(
        positioned.filter(is_full_window), config
    ).union(_build_multi_piece_sequences(positioned.filter(~is_full_window), config))


def unpack_pieces(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per piece, with its ``sequence_id`` and its slice of ``token_ids``."""
    pieces = sequences.select("sequence_id", inline("pieces"), "token_ids")
    return pieces.withColumn(
        "token_ids", _slice_token_ids(col("offset"), col("length"))
    )


def _split_into_pieces(
    documents: DataFrame, vocabulary: Vocabulary, config: Packing
) -> DataFrame:
    """Encode documents, split them into pieces and materialize the result.

    ``queue`` identifies a (partition, length) group, and ``nth`` is the piece's index within that group.
    """
    broadcast_vocabulary = documents.sparkSession.sparkContext.broadcast(vocabulary)
    window = config.window
    end_token = config.end_id.to_bytes(_ID_BYTES, "little")

    def encode_and_split(batches: Batches) -> Batches:
        encode = _build_encoder(broadcast_vocabulary.value)
        running_counts = np.zeros(window + 1, np.int64)
        for batch in in_pieces(batches):
            encodings = [encode(text) + end_token for text in batch["text"].to_pylist()]
            doc_lengths = np.fromiter(map(len, encodings), np.int64) // _ID_BYTES
            n_pieces = -(-doc_lengths // window)
            doc_indices = np.repeat(np.arange(len(doc_lengths)), n_pieces)
            starts = concat_ranges(0 * doc_lengths, n_pieces) * window
            lengths = np.minimum(doc_lengths[doc_indices] - starts, window)
            counts = np.bincount(lengths, minlength=window + 1)
            local_ranks = np.empty_like(lengths)
            local_ranks[np.argsort(lengths, kind="stable")] = concat_ranges(
                running_counts, counts
            )
            running_counts += counts
            buffers = map(
                pa.py_buffer,
                [
                    (lengths_to_offsets(lengths) * _ID_BYTES).astype(np.int32),
                    b"".join(encodings),
                ],
            )
            token_ids = pa.Array.from_buffers(
                pa.binary(), len(lengths), [None, *buffers]
            )
            columns = [
                batch["doc_id"].take(doc_indices),
                starts,
                lengths,
                doc_lengths[doc_indices],
                token_ids,
                local_ranks,
            ]
            yield pa.record_batch(columns, [*_PROVENANCE_COLUMNS, "token_ids", "nth"])

    queue_id = spark_partition_id().cast("bigint") * (window + 1) + col("length")
    return materialize_as_parquet(
        map_batches(
            select_id_and_text(documents), encode_and_split, _PIECES_SCHEMA
        ).withColumn("queue", queue_id),
        "pieces",
    )


def _build_encoder(vocabulary: Vocabulary) -> Callable[[str], bytes]:
    """Build an encoder that returns the same ids as ``bpe.encode`` using tiktoken, which is three times as fast.

    tiktoken's regex engine fails on runs of about a million spaces; such texts fall back to the trie encoder.
    """
    ranks = {vocabulary.spellings[token]: token for token in vocabulary.origins}
    pattern = WORD_PATTERN.format(L=r"\p{L}", N=r"\p{N}")
    get_trie_encoder = cache(lambda: TrieEncoder(vocabulary))
    merged_tokens = [
        token for token, (rank, _, _) in vocabulary.origins.items() if rank >= 0
    ]
    # tiktoken uses token ids as merge ranks, so it only works if the ids are in merge order.
    if merged_tokens != sorted(merged_tokens):
        return lambda text: get_trie_encoder().encode_texts([text])[0]
    tiktoken_encoder = tiktoken.Encoding(
        "packing",
        pat_str=pattern,
        mergeable_ranks=ranks,
        special_tokens=vocabulary.added,
    )

    def encode(text: str) -> bytes:
        try:
            return (
                tiktoken_encoder.encode_to_numpy(text, allowed_special="all")
                .astype("<u4", copy=False)
                .tobytes()
            )
        except ValueError:
            return get_trie_encoder().encode_texts([text])[0]

    return encode


def _assign_positions(
    ranked_pieces: DataFrame, placements: list[PlacementRange]
) -> DataFrame:
    """Add each piece's ``position``. There are only a few placement ranges per length, regardless of piece count."""
    placement_table = pa.table(
        list(np.array(placements, np.int64).reshape(-1, len(PlacementRange._fields)).T),
        PlacementRange._fields,
    )
    candidates = ranked_pieces.join(
        broadcast(ranked_pieces.sparkSession.createDataFrame(placement_table)), "length"
    )
    matched = candidates.filter("rank >= first_rank AND rank < stop_rank").withColumn(
        "nth", expr("rank - first_rank")
    )
    position_expr = (
        "position + nth % repeats * stride + nth div repeats * length AS position"
    )
    return matched.selectExpr(*_PROVENANCE_COLUMNS, "token_ids", position_expr)


def _build_single_piece_sequences(positioned: DataFrame, config: Packing) -> DataFrame:
    pieces = array(
        struct(lit(0).cast("bigint").alias("offset"), *_PROVENANCE_COLUMNS)
    ).alias("pieces")
    sequence_id = expr(f"position div {config.window} AS sequence_id")
    return positioned.select(
        sequence_id, col("length").alias("n_tokens"), "token_ids", pieces
    )


def _build_multi_piece_sequences(positioned: DataFrame, config: Packing) -> DataFrame:
    """Group pieces shorter than the window into sequences, splitting any piece that crosses a sequence boundary."""
    window = config.window
    sequence_ids = expr(
        f"explode(sequence(position div {window}, (position + length - 1) div {window}))"
    )
    parts = positioned.withColumn("sequence_id", sequence_ids).withColumn(
        "at", expr(f"position - sequence_id * {window}")
    )
    slice_start = greatest(-col("at"), lit(0))
    length = least("length", window - col("at")) - slice_start
    fields = {
        "offset": col("at") + slice_start,
        "start": col("start") + slice_start,
        "length": length,
    }
    parts = parts.withColumns(
        {**fields, "token_ids": _slice_token_ids(slice_start, length)}
    )
    part = struct(
        struct("offset", *_PROVENANCE_COLUMNS).alias("piece"), "token_ids"
    ).alias("part")
    # Repartition first: map-side aggregation would not help, as parts in one partition rarely share a sequence.
    grouped = (
        parts.select("sequence_id", part)
        .repartition("sequence_id")
        .groupBy("sequence_id")
    )
    sorted_parts = sort_array(collect_list("part"))
    n_tokens = F.sum("part.piece.length")
    token_ids = aggregate(
        sorted_parts["token_ids"], lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded_size = (
        when(bit_count(n_tokens) == 1, n_tokens).otherwise(window).cast("int")
        * _ID_BYTES
    )
    padded_ids = rpad(
        token_ids, padded_size, lit(config.padding_id.to_bytes(_ID_BYTES, "little"))
    )
    return grouped.agg(
        n_tokens.alias("n_tokens"),
        padded_ids.alias("token_ids"),
        sorted_parts["piece"].alias("pieces"),
    )


def _slice_token_ids(offset: Column, length: Column) -> Column:
    return substring(
        "token_ids",
        (offset * _ID_BYTES + 1).cast("int"),
        (length * _ID_BYTES).cast("int"),
    )
