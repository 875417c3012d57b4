"""Test quality metrics against a Python reference and predictions against labels. The junk text is synthetic."""

import math
import statistics
from collections import Counter
from itertools import zip_longest
from random import Random

import pytest

from shelfmark.llm import jobs
from shelfmark.llm.quality import LikelihoodRatio, evaluate_quality, drop_low_quality
from tests.llm import plain
from tests.llm.rows import (
    load,
    make_edge_case_documents,
    get_physical_plan,
    generate_text,
    table,
    write,
)
from tests.support.compare import assert_rows, index_by_key, records


def junk(seed):
    return generate_text(seed, 80).replace(" ", "### ")


@pytest.fixture(scope="module")
def likeness(spark):
    raw = [
        (n, junk(n) if n % 10 == 0 else generate_text(n, 80)) for n in range(300)
    ] + make_edge_case_documents()
    trusted = [(n, generate_text(n, 80)) for n in range(1000, 1200)] + [(None, None)]
    return LikelihoodRatio.fit(
        table(spark, "documents", raw), table(spark, "documents", trusted)
    )


def test_metrics_and_held_out_predictions_on_supplied_documents(
    spark, supplied_dir, tmp_path
):
    documents = load(supplied_dir, "documents")
    labels = load(supplied_dir, "labels")
    scored_df = jobs.rate_quality(
        spark, write(tmp_path, documents=documents, labels=labels[::2])
    )
    assert not any(
        node in get_physical_plan(scored_df) for node in ("Exchange", "Python", "Arrow")
    )
    predictions = index_by_key(scored_df, "doc_id")
    assert_rows(
        [dict(list(row.items())[:7]) for row in predictions.values()],
        plain.compute_quality_metrics(documents),
    )
    for doc_id, quality, _ in labels[1::2]:
        assert predictions[doc_id]["kept"] == (
            quality == 1 and not predictions[doc_id]["base_failed"]
        )


def test_metrics_match_reference_on_edge_case_and_repetitive_texts(spark, likeness):
    rng = Random(0)
    fragments = ["a", "b", "A", "<é>", " ", " ", " ", "\n", "\t"]
    documents = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(300)))) for n in range(300)
    ] + make_edge_case_documents()
    scored_df = evaluate_quality(table(spark, "documents", documents), likeness)
    assert_rows(
        scored_df.drop("kept", "log_ratio"), plain.compute_quality_metrics(documents)
    )


def test_log_ratio_is_independent_of_text_length(spark, likeness):
    texts = [
        generate_text(7, 100),
        generate_text(7, 5000),
        junk(7),
        " ".join(map(junk, range(50))),
        None,
    ]
    scored_df = evaluate_quality(table(spark, "documents", enumerate(texts)), likeness)
    ratios = [row["log_ratio"] for row in records(scored_df.orderBy("doc_id"))]
    assert ratios[0] == pytest.approx(ratios[1], abs=0.1) and ratios[
        2
    ] == pytest.approx(ratios[3], abs=0.3)
    assert ratios[0] > -0.2 and ratios[2] < -1 and ratios[4] == 0


def test_quality_filter_preserves_all_columns(spark, likeness):
    valid_rows = [
        (1, generate_text(1, 50)),
        (1, generate_text(1, 50)),
        (None, generate_text(2, 400)),
    ]
    documents_df = table(
        spark,
        "documents",
        [
            *valid_rows,
            (1, junk(1)),
            (2, generate_text(3, 49)),
            (3, generate_text(4, 30) * 3),
            (4, None),
        ],
    )
    filtered_df = drop_low_quality(documents_df, likeness)
    assert filtered_df.columns == documents_df.columns
    assert_rows(filtered_df.select("doc_id", "text"), valid_rows)


def test_weights_are_zero_without_trusted_text(spark):
    model = LikelihoodRatio.fit(
        table(spark, "documents", [(1, junk(1))]), table(spark, "documents", []), 16
    )
    assert model.weights == [0.0] * 16


def test_weights_are_not_inlined_in_query_plan(spark, likeness):
    filtered_df = drop_low_quality(
        table(spark, "documents", [(1, generate_text(1, 80))]), likeness
    )
    assert (
        filtered_df.count() == 1
        and len(filtered_df._jdf.queryExecution().toString()) < 200_000
    )


def test_log_ratio_matches_python_multinomial_reference(spark):
    raw = [junk(n) if n % 3 else generate_text(n, 60) for n in range(9)]
    trusted = [generate_text(n, 60) for n in range(4)]
    bigrams = {
        bigram
        for text in raw + trusted
        for bigram in zip_longest(text.split(), text.split()[1:])
    }
    hashed_df = spark.createDataFrame(
        list(bigrams), "word string, next string"
    ).selectExpr(
        "word",
        "next",
        "array(hash(word), hash(word, next, 2), hash(right(word, 2), 3))",
    )
    hashes = {
        (word, next_word): values for word, next_word, values in hashed_df.collect()
    }

    def get_buckets(*texts):
        return [
            n % 256
            for text in texts
            for bigram in zip_longest(text.split(), text.split()[1:])
            for n in hashes[bigram]
        ]

    raw_counts = Counter(get_buckets(*raw))
    trusted_counts = Counter(get_buckets(*trusted))
    size_ratio = trusted_counts.total() / raw_counts.total()
    weights = {
        bucket: math.log((trusted_counts[bucket] + 2) / ((n - 1) * size_ratio + 2))
        for bucket, n in raw_counts.items()
    }
    raw_df, trusted_df = (
        table(spark, "documents", enumerate(texts)) for texts in (raw, trusted)
    )
    scored_df = evaluate_quality(raw_df, LikelihoodRatio.fit(raw_df, trusted_df, 256))
    expected = [statistics.mean(map(weights.get, get_buckets(text))) for text in raw]
    assert [
        row["log_ratio"] for row in records(scored_df.orderBy("doc_id"))
    ] == pytest.approx(expected, abs=1e-4)
