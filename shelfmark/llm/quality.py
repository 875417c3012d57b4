"""Quality filtering using only built-in Spark functions: heuristic rules and similarity to a trusted corpus.

Similarity is the log-likelihood ratio of a text's hashed n-grams under two multinomials, one fitted on trusted
documents and one on the raw corpus, divided by the number of n-grams. Scoring a document needs no shuffle.

Words are delimited by ASCII whitespace. Null text has no words.
"""

from __future__ import annotations

import json
import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_remove,
    btrim,
    col,
    collect_list,
    concat_ws,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    ln,
    octet_length,
    posexplode_outer,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from shelfmark.functions.columns import bind, with_pushdown_barrier, ratio_or_zero
from shelfmark.llm.corpus import text_or_empty
from shelfmark.sources.storage import materialize, create_scratch_folder, write_file

N_BUCKETS = 1 << 16

_WHITE_SPACE = " \t\n\v\f\r"
_SYMBOLS = "[#*$%&|<>]+"
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_REPEAT_WINDOW = 3
_NGRAMS_PER_WORD = 3
_POSITION_BITS = 31


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet. ``min_log_ratio`` is in nats per n-gram; at 0 both corpora fit equally well."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_log_ratio: float = -0.5


@dataclass(frozen=True)
class LikelihoodRatio:
    """A hashed n-gram model. Each bucket's weight is the log ratio of its probability in trusted versus raw text."""

    weights: list[float]

    @classmethod
    def fit(
        cls,
        raw: DataFrame,
        trusted: DataFrame,
        n_buckets: int = N_BUCKETS,
        prior: float = 2.0,
    ) -> LikelihoodRatio:
        """Fit the weights from the n-gram counts of ``text`` in both DataFrames, collecting only one value per bucket.

        Both multinomials get the same relative smoothing, equivalent to ``prior`` trusted n-grams per bucket. Raw
        counts are reduced by one (leave-one-out), since the document being scored is included in them and would
        otherwise be penalized for its own rare words. If either input has no words, all weights are 0.
        """
        if n_buckets < 1 or n_buckets.bit_count() != 1:
            raise ValueError("n_buckets must be a power of two")
        corpus_counts = _count_buckets(raw, n_buckets, "raw").unionByName(
            _count_buckets(trusted, n_buckets, "trusted"), allowMissingColumns=True
        )
        sums = [zeroifnull(F.sum(name)).alias(name) for name in ("raw", "trusted")]
        bucket_counts = materialize(corpus_counts.groupBy("bucket").agg(*sums))
        n_raw, n_trusted = bucket_counts.agg(*sums).first()
        weights = {}
        if n_raw and n_trusted:
            expected = greatest(col("raw") - 1, lit(0)) * (n_trusted / n_raw)
            weight = F.round(ln((col("trusted") + prior) / (expected + prior)), 4)
            bucket_weights = collect_list(struct("bucket", weight.alias("weight")))
            weights = dict(
                zip(
                    *bucket_counts.agg(
                        bucket_weights["bucket"], bucket_weights["weight"]
                    ).first()
                )
            )
        return cls([weights.get(bucket, 0.0) for bucket in range(n_buckets)])

    def shipped(self, spark: SparkSession) -> Column:
        """Return the weights as a scalar subquery. Tasks receive them as data; a literal would bloat every plan."""
        path = f"{create_scratch_folder(spark, 'quality')}/weights.json"
        write_file(spark, path, json.dumps({"weights": self.weights}).encode())
        return spark.read.json(path, "weights array<double>").scalar()

    def of(self, words: Column, weights: Column) -> Column:
        """Return the mean n-gram weight of ``words``, or 0 if there are none. ``weights`` comes from ``shipped``."""

        def score_word(word: Column, next_word: Column) -> Column:
            buckets = _hash_ngrams(word, next_word, len(self.weights))
            return reduce(operator.add, (get(weights, bucket) for bucket in buckets))

        word_scores = zip_with(words, _drop_first(words, 1), score_word)
        total = aggregate(word_scores, lit(0.0), lambda acc, score: acc + score)
        return ratio_or_zero(total, size(words).cast("bigint") * _NGRAMS_PER_WORD)


def evaluate_quality(
    documents: DataFrame, model: LikelihoodRatio, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics and a verdict for each row of ``documents`` (doc_id, text), based only on its text.

    * ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters in ``#*$%&|<>``);
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    * ``n_repeat_words``: words covered by a repeated trigram, including its first occurrence;
    * ``base_failed``: too few words (including null or empty text) or too many repeated words;
    * ``kept``: not ``base_failed``, and ``log_ratio`` is at least ``rules.min_log_ratio``.

    Duplicate rows and rows with a null id are all evaluated, and very long texts are evaluated in full. Empty input
    produces no rows, and extra columns are ignored regardless of their names.
    """
    return _with_verdict(documents.select("doc_id", "text"), model, rules).select(
        "row.doc_id", "verdict.*"
    )


def drop_low_quality(
    documents: DataFrame, model: LikelihoodRatio, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that pass ``evaluate_quality``, preserving all columns."""
    return _with_verdict(documents, model, rules).filter("verdict.kept").select("row.*")


def _with_verdict(
    documents: DataFrame, model: LikelihoodRatio, rules: QualityRules
) -> DataFrame:
    """Return each input row as a ``row`` struct alongside its ``verdict``.

    Subqueries are not allowed inside higher-order functions, so the weights are projected to a column first.
    """
    weights_subquery = model.shipped(documents.sparkSession).alias("weights")
    with_weights = documents.select(struct("*").alias("row"), "text", weights_subquery)
    verdict = bind(
        col("weights"),
        lambda weights: _compute_verdict(text_or_empty(), model, weights, rules),
    )
    return with_weights.select("row", verdict.alias("found")).select(
        "row", with_pushdown_barrier(verdict=col("found"))
    )


def _compute_verdict(
    text: Column, model: LikelihoodRatio, weights: Column, rules: QualityRules
) -> Column:
    def compute_metrics(words: Column, n_spaces: Column) -> Column:
        n_symbols = octet_length(text) - octet_length(
            regexp_replace(text, _SYMBOLS, "")
        )
        counts = (
            size(words),
            length(text) - n_spaces,
            n_symbols,
            _count_duplicate_lines(text),
            _count_repeated_words(words),
        )
        count_columns = (
            count.cast("bigint").alias(name)
            for name, count in zip(_COUNT_COLUMNS, counts)
        )
        return struct(*count_columns, model.of(words, weights).alias("log_ratio"))

    def compute_metrics_from_tokens(tokens: Column) -> Column:
        return bind(
            array_remove(tokens, ""),
            lambda words: compute_metrics(words, size(tokens) - 1),
        )

    def apply_rules(metrics: Column) -> Column:
        is_repetitive = (
            100 * metrics["n_repeat_words"]
            > rules.max_repeat_percent * metrics["n_words"]
        )
        base_failed = (metrics["n_words"] < rules.min_words) | is_repetitive
        passed = ~base_failed & (metrics["log_ratio"] >= rules.min_log_ratio)
        count_columns = (metrics[name].alias(name) for name in _COUNT_COLUMNS)
        return struct(
            *count_columns,
            base_failed.alias("base_failed"),
            passed.alias("kept"),
            metrics.log_ratio.alias("log_ratio"),
        )

    return bind(bind(_pieces(text), compute_metrics_from_tokens), apply_rules)


def _pieces(text: Column) -> Column:
    """Split text on each whitespace character. Consecutive whitespace produces empty tokens."""
    return split(text, f"[{_WHITE_SPACE}]")


def _drop_first(entries: Column, n: int) -> Column:
    return F.slice(entries, n + 1, size(entries))


def _hash_ngrams(word: Column, next_word: Column, n_buckets: int) -> list[Column]:
    """Hash a word's unigram, bigram and two-character suffix into buckets. The suffix captures stray punctuation."""
    ngrams = [[word], [word, next_word, lit(2)], [substring(word, -2, 2), lit(3)]]
    return [F.hash(*ngram).bitwiseAND(n_buckets - 1) for ngram in ngrams]


def _count_buckets(
    documents: DataFrame, n_buckets: int, count_column: str
) -> DataFrame:
    tokenized = documents.select(
        array_remove(_pieces(text_or_empty()), "").alias("words")
    )
    # With an inner explode, Spark would infer a filter on the array size and split each text a second time.
    exploded = tokenized.select(
        "words", posexplode_outer("words").alias("place", "word")
    ).filter("word IS NOT NULL")
    buckets = _hash_ngrams(col("word"), get("words", col("place") + 1), n_buckets)
    ngram_buckets = exploded.select(
        *(bucket.alias(f"kind_{kind}") for kind, bucket in enumerate(buckets))
    )
    return (
        ngram_buckets.unpivot([], None, "kind", "bucket")
        .groupBy("bucket")
        .agg(F.count("*").alias(count_column))
    )


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: btrim(line, lit(_WHITE_SPACE)) != ""
    )
    return bind(
        non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, in ``O(n log n)`` time.

    Sorting packed (n-gram hash, position) keys finds the few candidate duplicates. Only those candidates are then
    sorted and compared by their text.
    """

    def get_ngram(position: Column) -> list[Column]:
        return [
            get(words, position + offset if offset else position)
            for offset in range(_REPEAT_WINDOW)
        ]

    def encode_key(last_word: Column, position: Column) -> Column:
        return shiftleft(
            xxhash64(*get_ngram(position)[:-1], last_word), _POSITION_BITS
        ).bitwiseOR(position.cast("bigint"))

    def pair_if_same_hash(left: Column, right: Column) -> Column:
        return when(
            shiftright(left.bitwiseXOR(right), _POSITION_BITS) == 0, array(left, right)
        )

    def find_hash_collisions(keys: Column) -> Column:
        return array_distinct(
            flatten(
                array_compact(zip_with(keys, _drop_first(keys, 1), pair_if_same_hash))
            )
        )

    def decode_key(key: Column) -> Column:
        position = key.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(position)).alias("window"),
            position.alias("place"),
        )

    def count_covered_words(positions: Column) -> Column:
        increments = transform(
            positions,
            lambda position, i: least(
                position - get(positions, i - 1), lit(_REPEAT_WINDOW)
            ),
        )
        return aggregate(increments, lit(0), lambda acc, increment: acc + increment)

    candidates = bind(
        sort_array(transform(_drop_first(words, _REPEAT_WINDOW - 1), encode_key)),
        find_hash_collisions,
    )
    duplicates = bind(
        sort_array(transform(candidates, decode_key)), _find_adjacent_duplicates
    )
    return bind(sort_array(duplicates["place"]), count_covered_words)


def _find_adjacent_duplicates(entries: Column) -> Column:
    def matches_neighbor(entry: Column, i: Column) -> Column:
        return entry["window"].isin(
            get(entries, i - 1)["window"], get(entries, i + 1)["window"]
        )

    return F.filter(entries, matches_neighbor)
