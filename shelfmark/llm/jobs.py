"""Job entry points that run each corpus operator on a directory of tables.

The directory contains ``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic) for a subset of them,
``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding, label), each
stored as ``NAME.parquet``. Each job reads only the tables it needs.
"""

from __future__ import annotations

import os
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, crc32, get, lit, lower, posexplode, sha2

from shelfmark.errors import MissingDataError
from shelfmark.functions.columns import typed_literal
from shelfmark.llm import bpe, sharding
from shelfmark.llm.corpus import (
    select_id_and_text,
    in_fold,
    read_corpus_table,
    text_or_empty,
)
from shelfmark.llm.decontamination import measure_contamination
from shelfmark.llm.jaccard_join import Similarity, find_near_duplicate_groups
from shelfmark.llm.language_model import LanguageModel, Training
from shelfmark.llm.main_text import LineBlocks, extract_main_text
from shelfmark.llm.packing import pack_sequences, unpack_pieces
from shelfmark.llm.packing_plan import Packing
from shelfmark.llm.page_archive import archive_pages, list_archived_pages
from shelfmark.llm.phrase_index import PhraseIndex
from shelfmark.llm.quality import LikelihoodRatio, QualityRules, evaluate_quality
from shelfmark.llm.shard_store import ShardStore
from shelfmark.llm.toxicity import Supervision, ToxicityModel, score_toxicity
from shelfmark.llm.url_filter import ALLOW, BLOCK, Propagation, Rule, filter_urls
from shelfmark.llm.vector_codes import Quantization, compress
from shelfmark.llm.whitening import DistinctVectors, Whitening, whiten
from shelfmark.operators.skew import look_up, with_group_aggregates
from shelfmark.sources.storage import Output, materialize, create_scratch_folder


def find_contamination(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    window: int = 13,
    slop: int = 0,
) -> DataFrame:
    """Index the documents and measure each document's overlap with the benchmark.

    The index is saved in the output directory and can be loaded with ``PhraseIndex.open`` for further searches.
    """
    index = PhraseIndex.build(
        read_corpus_table(spark, input_dir, "documents"), output_dir
    )
    return measure_contamination(
        index, read_corpus_table(spark, input_dir, "benchmark"), window, slop
    ).drop("item_ids")


def archive_and_verify(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Write the pages to WARC archives, read them back, and return each page's record."""
    archive_dir = f"{output_dir or create_scratch_folder(spark, 'warc')}/archives"
    archive_pages(
        read_corpus_table(spark, input_dir, "pages"), archive_dir, min_revisit_bytes
    )
    return list_archived_pages(spark, archive_dir)


def tokenize_and_verify(
    spark: SparkSession, input_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of its token ids and decoded text."""
    documents = read_corpus_table(spark, input_dir, "documents")
    return tokenize_with_digests(documents, tokenizer_file).drop("token_ids")


def rate_toxicity(
    spark: SparkSession, input_dir: str, supervision: Supervision = Supervision()
) -> DataFrame:
    """Score every document for toxicity. Labels for one fifth of the documents are held out for evaluation."""
    documents = read_corpus_table(spark, input_dir, "documents")
    scored = score_toxicity(
        documents, fit_toxicity_model(documents, input_dir, supervision)
    )
    return scored.select(
        "doc_id", _label_is_held_out().alias("held_out"), "score", "predicted"
    )


def judge_urls(
    spark: SparkSession,
    input_dir: str,
    allow: tuple[str, ...] = ("com/", "www.example.com/en/"),
    block: tuple[str, ...] = ("example.com/en/", "net/es/", "net/fr/"),
    propagation: Propagation = Propagation(),
) -> DataFrame:
    """Allow or block each page's URL based on HOST/PATH rules and the host link graph."""
    rules = [
        *(Rule.parse(ALLOW, pattern) for pattern in allow),
        *(Rule.parse(BLOCK, pattern) for pattern in block),
    ]
    return filter_urls(
        read_corpus_table(spark, input_dir, "pages"), rules, propagation=propagation
    )


def rate_quality(
    spark: SparkSession, input_dir: str, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate each document using fixed rules and its similarity to documents labelled as high quality."""
    documents = read_corpus_table(spark, input_dir, "documents")
    return evaluate_quality(documents, fit_quality_model(documents, input_dir), rules)


def shard_documents(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    n_shards: int = 24,
) -> DataFrame:
    """Write the documents to shards of roughly equal byte size and list each shard's contents.

    ``slot`` is a document's position in its shard. Rerunning on the same output directory updates the stored
    slot map and writes the new version's shards alongside the earlier ones. If the documents are unchanged and only
    the shard count differs, ``reshard_documents`` writes far less data.
    """
    shards_dir = output_dir or create_scratch_folder(spark, "shards")
    documents = read_corpus_table(spark, input_dir, "documents")
    slot_map = sharding.rebalance(documents, f"{shards_dir}/slot_maps", n_shards)
    sharded = sharding.write_shards(
        documents, slot_map, f"{shards_dir}/version-{slot_map.version}"
    )
    size = sharding.record_size().alias("size")
    checksum = crc32(text_or_empty()).alias("text_crc32")
    manifest = sharding.with_positions(
        sharded.select("doc_id", size, checksum, "shard", "virtual_slot"),
        n_shards,
        "slot",
    )
    size_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return manifest.select(
        "doc_id",
        "size",
        "text_crc32",
        size_metric,
        "shard",
        "slot",
        grown_shard,
        "virtual_slot",
    )


def reshard_documents(
    spark: SparkSession, shards_dir: str, n_shards: int = 24
) -> DataFrame:
    """Reshard the output of ``shard_documents`` into ``n_shards`` shards, writing only the documents that move.

    Returns the document count and byte size of each non-empty shard. Use ``ShardStore.read`` to read the documents.
    """
    store = ShardStore(spark, shards_dir)
    resharded = store.read(store.reshard(n_shards).version)
    return resharded.groupBy("shard").agg(
        count("*").alias("n_documents"), F.sum(sharding.record_size()).alias("size")
    )


def group_near_duplicates(
    spark: SparkSession,
    input_dir: str,
    similarity: Similarity = Similarity(),
    count_links: bool = False,
) -> DataFrame:
    """Assign each document to a group of exact and near-duplicates, optionally counting its links."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, input_dir, "documents"), similarity, count_links
    )


def rate_fluency(
    spark: SparkSession, input_dir: str, training: Training = Training()
) -> DataFrame:
    """Train a language model on six sevenths of the documents, and score all of them."""
    documents = read_corpus_table(spark, input_dir, "documents")
    held_out = in_fold(7, 2)
    model = LanguageModel.fit(documents.filter(~held_out), training)
    train_tokens = lit(model.n_tokens).cast("bigint").alias("train_tokens")
    return model.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def extract_articles(
    spark: SparkSession, input_dir: str, blocks: LineBlocks = LineBlocks()
) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(read_corpus_table(spark, input_dir, "pages"), blocks)


def compress_embeddings(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    quantization: Quantization = Quantization(),
) -> DataFrame:
    """Quantize each embedding to a short code and report the quantization error per vector and per label.

    Writes ``codes`` and ``codebooks.json``. Rows with a null label are aggregated as one group.
    """
    embeddings = read_corpus_table(spark, input_dir, "embeddings")
    output = Output.at(spark, output_dir)
    codebooks, codes = compress(embeddings, quantization, keep=("vec_id", "label"))
    output.publish({"codes": codes, "codebooks.json": partial(codebooks.save, spark)})
    label_error = F.sum("error").alias("label_error")
    digest = lit(codebooks.sha256()).alias("codebooks_sha256")
    with_errors = with_group_aggregates(
        output.read_latest("codes", codes.schema),
        ["label"],
        label_error,
        salt_by="vec_id",
    )
    return with_errors.select(
        "vec_id", lower(F.hex("code")).alias("code"), "error", "label_error", digest
    )


def whiten_embeddings(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    n_components: int = 4,
    scale: int = 256,
) -> DataFrame:
    """Whiten each embedding and return one row per leading component, numbered from 1.

    ``n`` is the number of distinct vectors, ``explained`` is the component's explained variance ratio, and
    ``identity_error`` is the whitened covariance's deviation from identity. Saves the projection as ``whitening.json``.
    """
    embeddings = read_corpus_table(spark, input_dir, "embeddings")
    vectors = DistinctVectors.of(embeddings, scale)
    model = Whitening.fit(vectors, n_components)
    Output.at(spark, output_dir).publish({"whitening.json": partial(model.save, spark)})
    exploded = whiten(embeddings, model).select(
        "vec_id", "deviation", posexplode("whitened").alias("at", "value")
    )
    return exploded.select(
        "vec_id",
        (col("at") + 1).alias("component"),
        lit(model.n_vectors).cast("bigint").alias("n"),
        "deviation",
        col("value").alias("whitened"),
        get(typed_literal(model.explained.tolist(), "array<double>"), col("at")).alias(
            "explained"
        ),
        lit(model.identity_error(vectors)).alias("identity_error"),
    )


def pack_documents(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
    packing: Packing = Packing(),
) -> DataFrame:
    """Pack all documents into training ``sequences``, write them, and read them back as one row per document chunk."""
    documents = read_corpus_table(spark, input_dir, "documents")
    output = Output.at(spark, output_dir)
    sequences = pack_sequences(documents, _vocabulary(tokenizer_file), packing)
    output.publish({"sequences": partial(sequences.write.parquet, compression="zstd")})
    pieces = unpack_pieces(output.read_latest("sequences", sequences.schema))
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def fit_quality_model(documents: DataFrame, input_dir: str) -> LikelihoodRatio:
    """Fit a likelihood ratio model of the documents labelled ``quality = 1`` against the full corpus."""
    labels = read_corpus_table(documents.sparkSession, input_dir, "labels")
    high_quality_ids = materialize(
        labels.filter("quality = 1").select("doc_id").distinct()
    )
    corpus = select_id_and_text(documents)
    return LikelihoodRatio.fit(
        corpus, look_up(corpus, high_quality_ids, "doc_id", "semi", salt_by="text")
    )


def fit_toxicity_model(
    documents: DataFrame, input_dir: str, supervision: Supervision = Supervision()
) -> ToxicityModel:
    """Fit a toxicity model on the documents and the labels that are not held out."""
    labels = read_corpus_table(documents.sparkSession, input_dir, "labels")
    return ToxicityModel.fit(
        documents, labels.filter(~_label_is_held_out()), supervision=supervision
    )


def tokenize_with_digests(
    documents: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document's packed ``token_ids``, token count, and SHA-256 digests of the ids and decoded text."""
    encoded = bpe.encode(
        documents, _vocabulary(tokenizer_file), packed=True, decoded=True
    )
    digests = sha2("token_ids", 256).alias("ids_sha256"), sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    return encoded.select("doc_id", "n_tokens", *digests, "token_ids")


def _vocabulary(tokenizer_file: str | None) -> bpe.Vocabulary:
    """The tokenizer in a file, or else ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names."""
    if tokenizer_file is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise MissingDataError("name a tokenizer file, or set TOKENIZER_DIR")
        tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return bpe.Vocabulary.load(tokenizer_file)


def _label_is_held_out() -> Column:
    return in_fold(5, 0)


JOBS = {
    job.__name__: job
    for job in (
        archive_and_verify,
        judge_urls,
        extract_articles,
        rate_quality,
        rate_toxicity,
        rate_fluency,
        group_near_duplicates,
        find_contamination,
        tokenize_and_verify,
        shard_documents,
        pack_documents,
        compress_embeddings,
        whiten_embeddings,
    )
}
# All jobs, plus commands that operate on a job's output rather than the input tables.
COMMANDS = {**JOBS, reshard_documents.__name__: reshard_documents}
