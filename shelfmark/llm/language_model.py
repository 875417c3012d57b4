"""Score texts with a hashed maximum-entropy language model trained on the corpus itself.

Texts are split on ASCII whitespace, A-Z is lower-cased, and an end token is appended to each text. Null is treated
as an empty text, which contains only the end token. Tokens are identified by 64-bit hashes.

Every token is assigned to a bucket called a *cell*. The most frequent tokens get dedicated cells, and the rest are
hashed into shared cells by prefix. The maximum-entropy model predicts the cell, and then the token within a shared
cell, from n-gram and skip-gram features of the preceding tokens (not their cells). All out-of-vocabulary tokens in a
cell share a single pseudocount, so probabilities sum to one over the full vocabulary, which is never truncated.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    inline,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    xxhash64,
    zeroifnull,
)

from shelfmark.functions.arrow import Batches, map_batches
from shelfmark.llm.corpus import select_most_frequent, select_id_and_text
from shelfmark.llm.maxent import (
    N_CELLS,
    CONTEXT_LENGTH,
    MaxEnt,
    WordTree,
    build_token_history,
)
from shelfmark.llm.words import (
    WHITESPACE_DELIMITERS,
    TokenizedTexts,
    as_lists,
    in_pieces,
    lengths_to_offsets,
    lookup_indices,
    concat_ranges,
    mix64,
)
from shelfmark.operators.numbering import number_rows
from shelfmark.operators.skew import join_salted, task_count
from shelfmark.sources.storage import materialize_as_parquet

# The low bits of a token hash encode its shared cell, so the cell can be derived without the original word.
_SHARED_CELLS = N_CELLS // 2
_DEDICATED_CELLS = N_CELLS - _SHARED_CELLS
_CELL_BY_PREFIX = mix64(np.arange(1 << 16, dtype=np.uint64)) % _SHARED_CELLS
_END_TOKEN = 0

# Tokens too rare to be broadcast are joined to the vocabulary, carrying their history in these columns.
_HISTORY_COLUMNS = [f"back{distance}" for distance in range(1, CONTEXT_LENGTH + 1)]
_OCCURRENCE_SCHEMA = ", ".join(
    ["token bigint", *(f"{name} int" for name in _HISTORY_COLUMNS)]
)

_COUNT_BATCH_BYTES = 16 << 20
_TOKENS_PER_TASK = 1 << 21
_TERMS_PER_SLICE = 1 << 12


@dataclass(frozen=True)
class Training:
    """Training settings. Texts are hashed into ``n_batches`` mini-batches, with one update per batch per epoch.

    ``hash_bits`` sets the size of the weight table. Counts for at most ``broadcast_tokens`` tokens are broadcast,
    and the rest are looked up with a join. This limit does not affect scores.
    """

    epochs: int = 1
    n_batches: int = 6
    learning_rate: float = 0.35
    prior: float = 4.0
    hash_bits: int = 16
    broadcast_tokens: int = 1 << 18

    def __post_init__(self) -> None:
        if self.broadcast_tokens < _DEDICATED_CELLS:
            raise ValueError(f"broadcast_tokens must be at least {_DEDICATED_CELLS}")


@dataclass(frozen=True)
class CommonTokens:
    """The most frequent tokens and their counts, by descending count. The first ``n_own`` have dedicated cells.

    ``places`` holds each token's rank in its shared cell (-1 for a dedicated cell), plus a trailing -1 for rare tokens.
    """

    tokens: np.ndarray
    counts: np.ndarray
    places: np.ndarray
    n_own: int

    @classmethod
    def of(cls, vocabulary: DataFrame, limit: int) -> CommonTokens:
        table = (
            select_most_frequent(vocabulary, limit)
            .toArrow()
            .sort_by([("n", "descending"), ("token", "ascending")])
        )
        cell_ranks = table["place"].to_numpy()
        return cls(
            table["token"].to_numpy(),
            table["n"].to_numpy(),
            np.append(cell_ranks, -1),
            int((cell_ranks < 0).sum()),
        )

    def locate(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's frequency rank and cell. Rare tokens get the rank ``len(self.tokens)``."""
        ranks = lookup_indices(tokens, self.tokens)
        return ranks, np.where(ranks < self.n_own, ranks, _get_shared_cells(tokens))


@dataclass(frozen=True)
class LanguageModel:
    """A vocabulary DataFrame (``token``, count ``n``, in-cell rank ``place``) and the broadcastable model state."""

    vocabulary: DataFrame
    n_tokens: int
    n_types: int
    common: CommonTokens
    cell_counts: np.ndarray
    tree: WordTree
    maxent: MaxEnt

    @classmethod
    def fit(cls, documents: DataFrame, config: Training = Training()) -> LanguageModel:
        """Build the vocabulary and train on every token of ``documents`` (doc_id, text), including duplicate rows.

        Each update aggregates its batch's gradient across the cluster as integers, so the model is independent of
        partitioning. With empty input, all shared cells are equally likely.
        """
        texts = select_id_and_text(documents)
        partial_counts = map_batches(
            texts.select("text"), _count_tokens, "token bigint, n bigint"
        )
        vocabulary = _with_cell_ranks(
            materialize_as_parquet(
                partial_counts.groupBy("token").agg(F.sum("n").alias("n")),
                "token-counts",
            )
        )
        count_histogram = (
            vocabulary.filter("place >= 0").groupBy("cell", "n").count().toArrow()
        )
        cells, counts, n_words = (
            column.to_numpy() for column in count_histogram.columns
        )
        common = CommonTokens.of(vocabulary, config.broadcast_tokens)
        tree = WordTree.of(cells, counts, n_words)
        dedicated_counts = common.counts[: common.n_own]
        n_tokens = int(dedicated_counts.sum() + counts @ n_words)
        n_types = int(common.n_own + n_words.sum())
        cell_counts = _compute_cell_counts(
            dedicated_counts, cells, n_words * (counts + 1)
        )
        maxent = MaxEnt.without_history(cell_counts, config.hash_bits)
        vocab_broadcast = texts.sparkSession.sparkContext.broadcast((common, tree))
        n_rare = n_tokens - int(common.counts.sum())

        def select_batch(
            df: DataFrame, batch_index: int, total_tokens: int
        ) -> DataFrame:
            # Each task emits a full table of gradient terms, so coalesce to amortize that cost over many tokens.
            n_tasks = min(
                math.ceil(total_tokens / config.n_batches / _TOKENS_PER_TASK),
                task_count(texts.sparkSession),
            )
            return df.filter(
                pmod("seed", lit(config.n_batches)) == batch_index
            ).coalesce(n_tasks)

        for epoch in range(config.epochs if n_tokens else 0):
            seeded_texts = texts.select(
                xxhash64("doc_id", "text", lit(epoch)).alias("seed"), "text"
            )
            rare_occurrences = (
                _find_rare_occurrences(seeded_texts, vocabulary, vocab_broadcast)
                if n_rare
                else None
            )
            for batch_index in range(config.n_batches):
                rare_batch = (
                    select_batch(rare_occurrences, batch_index, n_rare)
                    if n_rare
                    else None
                )
                text_batch = select_batch(seeded_texts, batch_index, n_tokens)
                maxent = maxent.updated(
                    _compute_gradient_terms(
                        text_batch, rare_batch, vocab_broadcast, maxent
                    ),
                    config.learning_rate,
                    config.prior,
                )
        vocab_broadcast.unpersist()
        return cls(vocabulary, n_tokens, n_types, common, cell_counts, tree, maxent)

    def score(self, documents: DataFrame) -> DataFrame:
        """Return doc_id, n_tokens, n_known, base_score, score and perplexity per row of ``documents`` (doc_id, text).

        ``score`` is the log10 probability of the whole text, and ``base_score`` is the same under a unigram model
        with add-one smoothing. ``n_known`` counts the tokens seen in training. Only rare tokens are shuffled, to
        look up their counts and in-cell ranks.

        Duplicate rows are scored separately, null is treated as an empty text, and long texts are not truncated.
        Empty input returns no rows. Extra columns are ignored regardless of their names.
        """
        model_broadcast = documents.sparkSession.sparkContext.broadcast(
            (self.common, self.cell_counts, self.tree, self.maxent)
        )
        metrics_schema = "doc_id bigint, n_tokens bigint, n_common bigint, counted double, predicted double"
        schema = f"{metrics_schema}, rare array<struct<{_OCCURRENCE_SCHEMA}>>"
        partial_scores = map_batches(
            select_id_and_text(documents),
            lambda batches: _score_common_tokens(batches, model_broadcast),
            schema,
        )
        partial_scores = materialize_as_parquet(
            partial_scores.withColumn("row_no", monotonically_increasing_id()),
            "partial-scores",
        )
        rare_occurrences = partial_scores.select("row_no", inline("rare"))
        rare_matches = join_salted(
            rare_occurrences,
            self.vocabulary.drop("cell"),
            "token",
            "inner",
            salt_by="row_no",
        )
        rare_matches = map_batches(
            rare_matches,
            lambda batches: _score_rare_tokens(batches, model_broadcast),
            "row_no bigint, n bigint, lift double",
        )
        rare_totals = rare_matches.groupBy("row_no").agg(
            count("*").alias("n_rare"),
            F.sum(log10(col("n") + 1)).alias("more"),
            F.sum("lift").alias("lift"),
        )
        log_count_sum = col("counted") + zeroifnull("more")
        scores = partial_scores.join(rare_totals, "row_no", "left").select(
            "doc_id",
            "n_tokens",
            (col("n_common") + zeroifnull("n_rare")).alias("n_known"),
            (
                log_count_sum
                - col("n_tokens") * math.log10(self.n_tokens + self.n_types + 1)
            ).alias("base_score"),
            (log_count_sum + col("predicted") + zeroifnull("lift")).alias("score"),
        )
        return scores.withColumn(
            "perplexity", F.pow(10.0, -col("score") / col("n_tokens"))
        )


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize the texts and return the flattened token hashes and the token count of each text."""
    words = TokenizedTexts.of(texts, WHITESPACE_DELIMITERS)
    prefixes = (
        words.data[words.starts].astype(np.intp) << 8 | words.data[words.starts + 1]
    )
    tokens = words.hashes() & ~np.uint64(_SHARED_CELLS - 1) | _CELL_BY_PREFIX[prefixes]
    return (
        np.insert(tokens.view(np.int64), words.offsets[1:], _END_TOKEN),
        words.counts + 1,
    )


def _count_tokens(batches: Batches) -> Batches:
    for batch in in_pieces(batches, _COUNT_BATCH_BYTES):
        tokens = np.concatenate(
            [_tokens(chunk["text"])[0] for chunk in in_pieces([batch])]
        )
        yield pa.record_batch(
            dict(zip(["token", "n"], np.unique(tokens, return_counts=True)))
        )


def _get_shared_cells(tokens: np.ndarray) -> np.ndarray:
    return _DEDICATED_CELLS + (tokens & (_SHARED_CELLS - 1))


def _with_cell_ranks(counts: DataFrame) -> DataFrame:
    """Add each token's shared ``cell`` and its frequency rank in that cell (``place``, -1 if it has a dedicated cell).

    Rows are numbered globally over balanced ranges to avoid skew: one cell, such as that of URLs, can hold most tokens.
    """
    (min_dedicated_count,) = (
        select_most_frequent(counts, _DEDICATED_CELLS).agg(F.min("n")).first()
    )
    is_dedicated = (
        lit(False) if min_dedicated_count is None else col("n") >= min_dedicated_count
    )
    with_cells = counts.withColumn(
        "cell", _DEDICATED_CELLS + col("token").bitwiseAND(_SHARED_CELLS - 1)
    )
    numbered = number_rows(
        with_cells.filter(~is_dedicated).withColumn("rarity", -col("n")),
        ["cell", "rarity", "token"],
        "number",
    )
    cell_offsets = broadcast(
        numbered.groupBy("cell").agg(F.min("number").alias("start"))
    )
    ranked = numbered.join(cell_offsets, "cell").selectExpr(
        "token", "n", "cell", "int(number - start) AS place"
    )
    return materialize_as_parquet(
        ranked.unionByName(
            with_cells.filter(is_dedicated).withColumn("place", lit(-1))
        ),
        "vocabulary",
    )


def _compute_cell_counts(
    dedicated_counts: np.ndarray, cells: np.ndarray, smoothed_counts: np.ndarray
) -> np.ndarray:
    """Return each cell's smoothed count, from the dedicated token counts and the smoothed counts in shared cells."""
    counts = np.repeat([1e-12, 1.0], [_DEDICATED_CELLS, _SHARED_CELLS]) + np.bincount(
        cells, smoothed_counts, N_CELLS
    )
    counts[: len(dedicated_counts)] = dedicated_counts + 1
    return counts


def _to_occurrences(
    tokens: np.ndarray, history: np.ndarray, mask: np.ndarray
) -> dict[str, np.ndarray]:
    return {
        "token": tokens[mask],
        **{
            name: lagged[mask].view(np.int32)
            for name, lagged in zip(_HISTORY_COLUMNS, history)
        },
    }


def _get_path_and_history(occurrences: pa.RecordBatch, tree: WordTree) -> tuple:
    path = tree.choices(
        _get_shared_cells(occurrences["token"].to_numpy()),
        occurrences["place"].to_numpy(),
    )
    return path, np.stack(
        [occurrences[name].to_numpy() for name in _HISTORY_COLUMNS]
    ).view(np.uint32)


def _find_rare_occurrences(
    texts: DataFrame, vocabulary: DataFrame, vocab_broadcast: Broadcast
) -> DataFrame:
    """Return each occurrence of a non-broadcast token, with its history, its ``place`` and its text's ``seed``."""

    def extract_occurrences(batches: Batches) -> Batches:
        common, _ = vocab_broadcast.value
        for batch in in_pieces(batches):
            (tokens, lengths), seeds = _tokens(batch["text"]), batch["seed"].to_numpy()
            is_rare = lookup_indices(tokens, common.tokens) == len(common.tokens)
            seed_columns = {
                "seed": np.repeat(seeds, lengths)[is_rare],
                "noise": concat_ranges(seeds, lengths)[is_rare],
            }
            yield pa.record_batch(
                seed_columns
                | _to_occurrences(tokens, build_token_history(tokens, lengths), is_rare)
            )

    occurrences = materialize_as_parquet(
        map_batches(
            texts,
            extract_occurrences,
            f"seed bigint, noise bigint, {_OCCURRENCE_SCHEMA}",
        ),
        "rare-uses",
    )
    return materialize_as_parquet(
        join_salted(
            occurrences,
            vocabulary.select("token", "place"),
            "token",
            "inner",
            salt_by="noise",
        ),
        "placed",
    )


def _compute_gradient_terms(
    texts: DataFrame,
    rare_occurrences: DataFrame | None,
    vocab_broadcast: Broadcast,
    maxent: MaxEnt,
) -> np.ndarray:
    """Compute the gradient terms over all texts. Executors sum them by slice, and only the totals are collected."""
    shape = (2, *maxent.weights.shape)
    slice_size = min(_TERMS_PER_SLICE, math.prod(shape))
    maxent_broadcast = texts.sparkSession.sparkContext.broadcast(maxent)

    def serialize_slices(slices: dict[int, np.ndarray]) -> Batches:
        if slices:
            payloads = [terms.tobytes() for terms in slices.values()]
            yield pa.record_batch(
                {"slice": pa.array(slices, pa.int32()), "terms": payloads}
            )

    def emit_nonzero_slices(terms: np.ndarray) -> Batches:
        return serialize_slices(
            {
                slice_id: values
                for slice_id, values in enumerate(terms.reshape(-1, slice_size))
                if values.any()
            }
        )

    def compute_text_terms(batches: Batches) -> Batches:
        (common, tree), terms = vocab_broadcast.value, np.zeros(shape, np.int64)
        for batch in in_pieces(batches):
            (tokens, lengths), seeds = _tokens(batch["text"]), batch["seed"].to_numpy()
            (ranks, cells), history = common.locate(tokens), build_token_history(
                tokens, lengths
            )
            maxent_broadcast.value.add_gradient_terms(
                terms, cells, lengths, seeds, history
            )
            path = tree.choices(cells, common.places[ranks])
            maxent_broadcast.value.add_choice_terms(
                terms, path, history, concat_ranges(seeds, lengths)
            )
        yield from emit_nonzero_slices(terms)

    def compute_rare_terms(batches: Batches) -> Batches:
        (_, tree), terms = vocab_broadcast.value, np.zeros(shape, np.int64)
        for batch in batches:
            maxent_broadcast.value.add_choice_terms(
                terms, *_get_path_and_history(batch, tree), batch["noise"].to_numpy()
            )
        yield from emit_nonzero_slices(terms)

    def sum_slices(batches: Batches) -> dict[int, np.ndarray]:
        sums = {}
        for batch in batches:
            for slice_id, payload in zip(batch["slice"].to_pylist(), batch["terms"]):
                sums[slice_id] = sums.get(slice_id, 0) + np.frombuffer(
                    payload.as_buffer(), np.int64
                )
        return sums

    schema = "slice int, terms binary"
    slices = map_batches(texts, compute_text_terms, schema)
    if rare_occurrences is not None:
        slices = slices.union(map_batches(rare_occurrences, compute_rare_terms, schema))
    totals = map_batches(
        slices.repartition("slice"),
        lambda batches: serialize_slices(sum_slices(batches)),
        schema,
    ).toArrow()
    maxent_broadcast.unpersist()
    terms = np.zeros(shape)
    for slice_id, payload in zip(totals["slice"].to_pylist(), totals["terms"]):
        terms.reshape(-1, slice_size)[slice_id] = np.frombuffer(
            payload.as_buffer(), np.int64
        )
    return terms


def _score_common_tokens(batches: Batches, model_broadcast: Broadcast) -> Batches:
    """Compute partial scores for each text and list its rare tokens, whose counts and lifts are added later.

    ``counted`` is the sum of log10(count + 1). ``predicted`` is the sum of log10(cell probability / cell count)
    and the log10 lift of each token within its cell, given its history.
    """
    common, cell_counts, tree, maxent = model_broadcast.value
    log_counts = np.log10(np.append(common.counts, 0) + 1)
    log_cell_counts = np.log10(cell_counts)
    for batch in in_pieces(batches):
        tokens, lengths = _tokens(batch["text"])
        ranks, cells = common.locate(tokens)
        starts = lengths_to_offsets(lengths)[:-1]
        is_rare = ranks == len(common.tokens)
        n_rare = np.add.reduceat(is_rare, starts, dtype=np.int64)
        history = build_token_history(tokens, lengths)
        lifts = maxent.log_lifts(tree.choices(cells, common.places[ranks]), history)
        rare_occurrences = pa.record_batch(
            _to_occurrences(tokens, history, is_rare)
        ).to_struct_array()
        log_ratios = (
            maxent.log_probabilities(cells, lengths, history) + lifts
        ) / math.log(10) - log_cell_counts[cells]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": lengths,
                "n_common": lengths - n_rare,
                "counted": np.add.reduceat(log_counts[ranks], starts),
                "predicted": np.add.reduceat(log_ratios, starts),
                "rare": as_lists(lengths_to_offsets(n_rare), rare_occurrences),
            }
        )


def _score_rare_tokens(batches: Batches, model_broadcast: Broadcast) -> Batches:
    _, _, tree, maxent = model_broadcast.value
    for batch in batches:
        lifts = maxent.log_lifts(*_get_path_and_history(batch, tree)) / math.log(10)
        yield batch.select(["row_no", "n"]).append_column("lift", pa.array(lifts))
