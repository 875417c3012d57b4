"""Test text cleaning, stemming and TF-IDF against pure Python reference implementations."""

import html
import math
import re
from collections import Counter, defaultdict

import pytest

from shelfmark.operators.tfidf import Vocabulary, fit_vocabulary, with_terms
from shelfmark.plans import text
from shelfmark.sources.storage import materialize
from shelfmark.sources.tables import read_table
from tests.support import plain
from tests.support.compare import assert_rows, index_by_key, records
from tests.support.tables import read_output_json_lines, load, write_tables

WHITE_SPACE = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f"
)


def load_product_terms(input_dir):
    return {
        row["row_id"]: plain.terms(row) for row in load(input_dir, "product_features")
    }


def requests(input_dir):
    return plain.distinct(load(input_dir, "predict_requests"), "request_id")


def test_number_removal_consumes_one_space_on_each_side(spark, tmp_path):
    rows = [
        {"row_id": 1, "designation": "a 1 2 b", "description": "4m² 12\u3000x"},
        {"row_id": 2},
    ]
    cleaned_df = text.clean_product_text(
        spark, write_tables(tmp_path, product_features=rows)
    )
    assert_rows(cleaned_df.drop("combined"), [(1, "a  b m² x"), (2, " ")])


def test_html_stripping_joins_text_fragments(spark, input_dir):
    def strip_html(description):
        fragments = re.split(
            r"<!--.*?-->|<[A-Za-z/][^>]*>", description or "", flags=re.DOTALL
        )
        return " ".join(
            html.unescape(fragment) for fragment in fragments if fragment
        ).strip(WHITE_SPACE)

    expected = [
        (row["row_id"], strip_html(row["description"]))
        for row in load(input_dir, "product_features")
    ]
    assert_rows(text.strip_product_html(spark, input_dir), expected)


def test_html_entities_are_decoded_once_regardless_of_length(spark, tmp_path):
    cases = {
        "&lt;b&gt;": "<b>",
        "&amp;lt;": "&lt;",
        "&#" + "0" * 5000 + "233;": "é",
        "&#" + "9" * 5000 + ";": "\ufffd",
    }
    rows = [
        {"row_id": i, "description": description} for i, description in enumerate(cases)
    ]
    result_df = text.strip_product_html(
        spark, write_tables(tmp_path, product_features=rows)
    )
    assert_rows(result_df, enumerate(cases.values()))


def test_stem_dictionary(spark, input_dir):
    word_counts = Counter(
        word for row in load(input_dir, "product_features") for word in plain.words(row)
    )
    forms_per_stem = Counter(map(plain.stem, word_counts))
    expected = [
        (word, plain.stem(word), count, forms_per_stem[plain.stem(word)])
        for word, count in word_counts.items()
    ]
    assert_rows(text.stem_dictionary(spark, input_dir), expected)


def test_count_vectors(spark, input_dir):
    documents = load_product_terms(input_dir)
    term_index = {term: i for i, term in enumerate(plain.idf(list(documents.values())))}
    expected = [
        (
            row_id,
            len(term_index),
            [term_index[term] for term in sorted(terms)],
            [terms[term] for term in sorted(terms)],
        )
        for row_id, terms in documents.items()
    ]
    assert_rows(text.stemmed_count_vectors(spark, input_dir), expected)


def test_fitted_vocabulary_round_trips_through_json(spark, input_dir, output_dir):
    documents = list(load_product_terms(input_dir).values())
    doc_freq = Counter(term for terms in documents for term in terms)
    expected = [
        (term, i, doc_freq[term], idf)
        for i, (term, idf) in enumerate(plain.idf(documents).items())
    ]
    fitted = records(text.tfidf_fit(spark, input_dir, output_dir))
    assert_rows(fitted, expected)
    assert index_by_key(
        read_output_json_lines(output_dir, "vocabulary"), "term"
    ) == index_by_key(fitted, "term")


def test_tfidf_matches_hand_computed_weights(spark, tmp_path):
    rows = [
        {"row_id": 1, "designation": "Chevaux cheval livre"},
        {"row_id": 2, "description": "livres"},
        {"row_id": 3},
    ]
    cheval_weight = 2 * (math.log(4 / 2) + 1)
    livr_weight = math.log(4 / 3) + 1
    norm = math.hypot(cheval_weight, livr_weight)
    expected = [
        (1, "cheval", cheval_weight / norm),
        (1, "livr", livr_weight / norm),
        (2, "livr", 1.0),
    ]
    assert_rows(
        text.tfidf_vectors(spark, write_tables(tmp_path, product_features=rows)),
        expected,
    )


def test_markup_is_stripped_only_when_enabled(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path, product_features=[{"row_id": 1, "description": "<br>caf&eacute;s"}]
    )
    assert {row.term for row in text.tfidf_vectors(spark, tables_dir).collect()} == {
        "br",
        "caf",
        "eacut",
    }
    assert_rows(
        text.tfidf_vectors(spark, tables_dir, strip_markup=True), [(1, "caf", 1.0)]
    )
    assert_rows(
        text.clean_product_text(spark, tables_dir, strip_markup=True),
        [(1, " cafés", " cafés")],
    )


def test_tfidf_vectors(spark, input_dir):
    documents = load_product_terms(input_dir)
    idf = plain.idf(list(documents.values()))
    expected = [
        (row_id, *pair)
        for row_id, terms in documents.items()
        for pair in plain.compute_unit_vector(terms, idf).items()
    ]
    assert_rows(text.tfidf_vectors(spark, input_dir), expected)


def test_requests_are_vectorized_with_stored_vocabulary(spark, input_dir):
    model, expected = plain.StoredModel(input_dir), []
    for request in requests(input_dir):
        vector = plain.compute_unit_vector(plain.terms(request), model.idf)
        sorted_terms = sorted(vector, key=model.index.get)
        expected.append(
            (
                request["request_id"],
                [model.index[term] for term in sorted_terms],
                [vector[term] for term in sorted_terms],
            )
        )
    assert_rows(text.tfidf_restored(spark, input_dir), expected)


def test_vocabulary_too_large_to_broadcast_gives_the_same_vectors(spark, input_dir):
    documents_df = materialize(
        with_terms(read_table(spark, input_dir, "product_features")).select(
            "row_id", "terms"
        )
    )
    broadcast_vocab = Vocabulary(fit_vocabulary(documents_df))
    non_broadcast_vocab = Vocabulary(
        broadcast_vocab.table, broadcast_bytes=10 * broadcast_vocab.size
    )
    assert broadcast_vocab.fits_broadcast and not non_broadcast_vocab.fits_broadcast
    for vectorize in (
        lambda vocabulary: vocabulary.vectorize(documents_df, "row_id").select(
            "row_id", "vector.*"
        ),
        lambda vocabulary: vocabulary.count_vectors(documents_df, "row_id"),
    ):
        assert_rows(
            vectorize(non_broadcast_vocab),
            (tuple(row.values()) for row in records(vectorize(broadcast_vocab))),
        )


def test_vocabulary_coverage(spark, input_dir):
    known_terms = plain.StoredModel(input_dir).idf
    daily_counts = defaultdict(Counter)
    for request in requests(input_dir):
        terms = plain.terms(request)
        oov_count = sum(
            count for term, count in terms.items() if term not in known_terms
        )
        daily_counts[request["sent_at"].date()].update(
            requests=1,
            terms=terms.total(),
            unknown=oov_count,
            blind=oov_count == terms.total(),
        )
    expected = [
        (
            day,
            n["requests"],
            n["terms"],
            n["unknown"],
            n["unknown"] / n["terms"] if n["terms"] else None,
            n["blind"],
        )
        for day, n in daily_counts.items()
    ]
    assert_rows(text.vocabulary_coverage(spark, input_dir), expected)


def test_approx_vocabulary_sizes_are_within_five_percent(spark, input_dir):
    listings_by_type = defaultdict(list)
    for listing in plain.labelled(input_dir):
        for code in (listing["prdtypecode"], None):
            listings_by_type[code].append(plain.words(listing))
    estimates = index_by_key(
        text.approx_vocabulary_size(spark, input_dir), "prdtypecode"
    )
    assert estimates.keys() == listings_by_type.keys()
    for code, listings in listings_by_type.items():
        assert (estimates[code]["n_listings"], estimates[code]["n_uses"]) == (
            len(listings),
            sum(map(len, listings)),
        )
        assert estimates[code]["approx_words"] == pytest.approx(
            len(set().union(*listings)), rel=0.05, abs=2
        )


@pytest.mark.parametrize(("min_share", "error"), [(0.01, 0.001), (0.1, 0.05)])
def test_approx_frequent_words_are_within_error_bounds(
    spark, input_dir, min_share, error
):
    listings = load(input_dir, "product_features")
    exact_counts = Counter(word for row in listings for word in set(plain.words(row)))
    estimates = dict(
        text.approx_frequent_words(spark, input_dir, min_share, error).collect()
    )
    assert {
        word
        for word, count in exact_counts.items()
        if count >= min_share * len(listings)
    } <= estimates.keys()
    for word, estimate in estimates.items():
        assert (
            (min_share - error) * len(listings)
            <= estimate
            <= exact_counts[word]
            <= estimate + error * len(listings)
        )
