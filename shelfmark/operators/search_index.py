"""A persistent inverted index for substring search over page titles, content and tags.

The index has two levels (Kim, Whang, Lee and Lee, 2005). Each lowercased field is split into *tokens*: runs of letters,
whitespace or other characters, or runs of any characters for tags. Character n-grams map to the distinct tokens that
contain them, and tokens map to pages. A word's n-grams are therefore stored once, however many pages use it.

Queries are split into runs the same way, so a run never spans tokens. Each run's rarest n-gram selects candidate
tokens, which are then verified. This resolves single-run queries without reading any pages. For longer queries, pages
that contain every run are verified against their stored text.

Pages are numbered in path order. Each posting covers a *block* of 64 pages, with one bit per page and field. Unions,
intersections and counts become bitwise operations, and a token that appears on every page does not become a hot key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    bit_and,
    bit_count,
    bit_or,
    col,
    collect_list,
    concat,
    contains,
    count,
    exists,
    explode,
    expr,
    flatten,
    greatest,
    lit,
    lower,
    min_by,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from shelfmark.functions import pages as page
from shelfmark.operators.numbering import number_rows
from shelfmark.operators.search import top_hits_per_field, ranked_hits
from shelfmark.operators.skew import look_up, estimate_broadcast_size
from shelfmark.sources import storage
from shelfmark.sources.lookup_table import LookupTable
from shelfmark.sources.storage import Output, materialize
from shelfmark.sources.tables import estimate_total_bytes

GRAM_LENGTH = 4
# Maximum length of a query run. Page runs are split into chunks of twice this length with 50% overlap.
RUN_LENGTH = 32

_FIELDS = ("title", "content", "tags")
_MASKS = [f"in_{field}" for field in _FIELDS]
_BLOCK_PAGES = 64
_TEXT_CLASSES = (r"\p{L}", r"\s", r"[^\p{L}\s]")
_TAG_CLASSES = (r"[\s\S]",)
# Typical number of n-grams per token, used to estimate the size of the n-gram table.
_GRAMS_PER_TOKEN = 16
_SEARCH_COLUMNS = ["search_text", "n_runs", "is_settled"]


@dataclass(frozen=True)
class SearchIndex:
    """Index tables: ``pages`` keyed by block, ``postings`` by token, and ``grams`` and ``gram_counts`` by n-gram."""

    pages: LookupTable
    postings: LookupTable
    grams: LookupTable
    gram_counts: LookupTable

    @classmethod
    def build(cls, published: DataFrame, output: Output) -> SearchIndex:
        """Build and commit an index of page titles, full text and direct tags. Each page is parsed once."""
        spark = output.spark
        input_bytes = estimate_total_bytes(output.spark, published.inputFiles())
        page_numbers = number_rows(
            published.select("file_path"), ["file_path"], "page_no"
        )
        searchable = published.select(
            "file_path",
            "title",
            lower(page.extract_page_text()),
            page.extract_page_tags(),
        )
        numbered = look_up(
            searchable.toDF("file_path", *_FIELDS),
            page_numbers,
            "file_path",
            salt_by="file_path",
        )
        with_blocks = numbered.withColumn("block", expr(f"page_no div {_BLOCK_PAGES}"))
        with output.commit() as folder:

            def write_table(
                name: str, df: DataFrame, key: str, size_bytes: float
            ) -> DataFrame:
                LookupTable.writer(df, key, size_bytes)(f"{folder}/{name}")
                return LookupTable.open(spark, f"{folder}/{name}").rows()

            postings = write_table(
                "postings",
                _build_postings(
                    write_table("pages", with_blocks, "block", input_bytes)
                ),
                "token",
                input_bytes,
            )
            tokens = materialize(postings.select("token").distinct())
            gram_bytes = _GRAMS_PER_TOKEN * estimate_broadcast_size(tokens, "token")[1]
            token_grams = array_distinct(
                concat(
                    *(_ngrams("token", length) for length in range(1, GRAM_LENGTH + 1))
                )
            )
            grams = write_table(
                "grams",
                tokens.select(explode(token_grams).alias("gram"), "token"),
                "gram",
                gram_bytes,
            )
            counts = grams.groupBy("gram").agg(count("*").alias("n_tokens"))
            write_table("gram_counts", counts, "gram", gram_bytes / _GRAMS_PER_TOKEN)
        return cls.open(spark, output.folder)

    @staticmethod
    def is_in(spark: SparkSession, folder: str) -> bool:
        """Return whether ``folder`` contains an index written by ``build``."""
        return storage.exists(
            spark, f"{storage.resolve_current_folder(spark, folder)}/postings"
        )

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> SearchIndex:
        """Open the latest index version in ``folder``. The index is self-contained."""
        folder = storage.resolve_current_folder(spark, folder)
        return cls(
            *(
                LookupTable.open(spark, f"{folder}/{name}")
                for name in cls.__dataclass_fields__
            )
        )

    def suggested_searches(self) -> DataFrame:
        """Return each page's lowercased title words and '#'-prefixed tags as ``search_text``."""
        words = regexp_extract_all(lower("title"), lit(r"\p{L}++"), 0)
        tags = transform("tags", lambda tag: concat(lit("#"), tag))
        return self.pages.rows().select(
            explode(concat(words, tags)).alias("search_text")
        )

    def search(self, queries: DataFrame, limit_per_field: int) -> DataFrame:
        """Return the same results as ``search.search`` for each distinct ``search_text`` in ``queries``."""
        return self._taken(self._matches(queries), limit_per_field)

    def summary(self, queries: DataFrame, limit_per_field: int) -> DataFrame:
        """Return title, content and total match counts, plus the result paths, for each query with a match."""
        matches = materialize(self._matches(queries))
        count_masks = {
            "n_title": "in_title",
            "n_content": "in_content",
            "n_pages": " | ".join(_MASKS),
        }
        counts = (
            F.sum(bit_count(expr(mask))).alias(name)
            for name, mask in count_masks.items()
        )
        paths = sort_array(collect_list(struct("rank_no", "file_path")))[
            "file_path"
        ].alias("result_paths")
        results = (
            self._taken(matches, limit_per_field).groupBy("search_text").agg(paths)
        )
        return matches.groupBy("search_text").agg(*counts).join(results, "search_text")

    def _matches(self, queries: DataFrame) -> DataFrame:
        """Return a bitmask of matching pages for each query, block and searched field."""
        tokens = self._tokens_holding(
            _split_search_runs(queries.select("search_text").distinct())
        )
        postings = look_up(
            self.postings.around(tokens), tokens, "token", salt_by="block"
        )
        by_run = postings.groupBy(*_SEARCH_COLUMNS, "run", "block").agg(
            *(
                when(_is_field_searched(field), bit_or(mask)).otherwise(0).alias(mask)
                for field, mask in zip(_FIELDS, _MASKS)
            )
        )
        by_block = by_run.groupBy(*_SEARCH_COLUMNS, "block").agg(
            count("*").alias("n_found"), *(bit_and(mask).alias(mask) for mask in _MASKS)
        )
        candidates = materialize(
            by_block.filter(f"n_found = n_runs AND ({' | '.join(_MASKS)}) != 0")
        )
        confirmed = candidates.filter("is_settled").select(
            "search_text", "block", *_MASKS
        )
        return confirmed.union(
            self._verified(
                candidates.filter("NOT is_settled").select(confirmed.columns)
            )
        )

    def _tokens_holding(self, runs: DataFrame) -> DataFrame:
        """Join each query run to every token that contains it."""
        grams = materialize(
            runs.withColumn(
                "gram", explode(array_distinct(_ngrams("run", GRAM_LENGTH)))
            )
        )
        with_counts = look_up(
            grams, self.gram_counts.around(grams), "gram", salt_by="search_text"
        )
        rarest_grams = materialize(
            with_counts.groupBy(*_SEARCH_COLUMNS, "run").agg(
                min_by("gram", "n_tokens").alias("gram")
            )
        )
        candidates = look_up(
            self.grams.around(rarest_grams), rarest_grams, "gram", salt_by="token"
        )
        return materialize(candidates.filter(contains("token", "run")).drop("gram"))

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Clear the bits of false positives: pages that contain every query run but not the full query string."""
        contains_query = {
            "title": contains(lower("title"), _normalized_query()),
            "content": contains("content", _normalized_query()),
            "tags": exists("tags", lambda tag: tag.contains(_normalized_query())),
        }
        page_bits = {
            field: col(mask).bitwiseAND(_page_bitmask())
            for field, mask in zip(_FIELDS, _MASKS)
        }
        masks = (
            bit_or(
                when(
                    (page_bits[field] != 0) & contains_query[field], page_bits[field]
                ).otherwise(0)
            )
            for field in _FIELDS
        )
        candidate_pages = look_up(
            self.pages.around(candidates), candidates, "block", salt_by="page_no"
        )
        return candidate_pages.groupBy("search_text", "block").agg(*masks)

    def _taken(self, matches: DataFrame, limit_per_field: int) -> DataFrame:
        """Return ranked results, unpacking only the first matching blocks and looking up only the selected pages."""
        renamed = matches.withColumnsRenamed(dict(zip(_MASKS, _FIELDS)))
        by_field = renamed.unpivot(
            ["search_text", "block"], list(_FIELDS), "matched_in", "mask"
        ).filter("mask != 0")
        set_bits = expr(
            f"explode(filter(sequence(0, {_BLOCK_PAGES - 1}), bit -> getbit(mask, bit) = 1))"
        )
        unpacked = top_hits_per_field(by_field, limit_per_field, "block").withColumn(
            "bit", set_bits
        )
        hits = unpacked.withColumn("page_no", col("block") * _BLOCK_PAGES + col("bit"))
        ranked = materialize(ranked_hits(hits, limit_per_field, "page_no", "block"))
        page_metadata = self.pages.around(ranked).select(
            "page_no", "file_path", "title"
        )
        results = look_up(ranked, page_metadata, "page_no", salt_by="search_text")
        return results.select(
            "search_text", "rank_no", "file_path", "title", "matched_in"
        )


def _build_postings(pages: DataFrame) -> DataFrame:
    """Build page bitmasks per token and block. Every text includes the empty token, so an empty query matches all."""

    def tokenize(text: Column, char_classes: tuple[str, ...]) -> Column:
        overlap_pattern = f"(?=({_run_pattern(char_classes, 2 * RUN_LENGTH)}))(?:{_run_pattern(char_classes, RUN_LENGTH)})"
        return array_append(regexp_extract_all(text, lit(overlap_pattern), 1), "")

    tag_tokens = flatten(transform("tags", lambda tag: tokenize(tag, _TAG_CLASSES)))
    field_tokens = array(
        tokenize(lower("title"), _TEXT_CLASSES),
        tokenize(col("content"), _TEXT_CLASSES),
        tag_tokens,
    )
    by_field = pages.select(
        "block",
        _page_bitmask().alias("bit"),
        posexplode_outer(field_tokens).alias("field_no", "tokens"),
    )
    occurrences = by_field.select(
        "block", "bit", "field_no", explode("tokens").alias("token")
    )
    masks = (
        expr(f"bit_or(IF(field_no = {field_no}, bit, 0)) AS {mask}")
        for field_no, mask in enumerate(_MASKS)
    )
    return occurrences.groupBy("token", "block").agg(*masks)


def _split_search_runs(queries: DataFrame) -> DataFrame:
    """Return one row per query and distinct ``run``. ``is_settled`` marks single-run queries, which skip page checks."""
    tag_runs, text_runs = (
        regexp_extract_all(
            _normalized_query(),
            lit(rf"\A\z|{_run_pattern(char_classes, RUN_LENGTH)}"),
            0,
        )
        for char_classes in (_TAG_CLASSES, _TEXT_CLASSES)
    )
    return queries.withColumn(
        "runs", when(_is_field_searched("tags"), tag_runs).otherwise(text_runs)
    ).selectExpr(
        "search_text",
        "size(array_distinct(runs)) AS n_runs",
        "size(runs) = 1 AS is_settled",
        "explode(array_distinct(runs)) AS run",
    )


def _run_pattern(char_classes: tuple[str, ...], max_length: int) -> str:
    return "|".join(f"{char_class}{{1,{max_length}}}+" for char_class in char_classes)


def _ngrams(column: str, length: int) -> Column:
    """Return the character n-grams of the given length, or the whole string if it is shorter."""
    starts = sequence(lit(1), greatest(F.length(column) - length + 1, lit(1)))
    return transform(starts, lambda start: substring(column, start, length))


def _is_field_searched(field: str) -> Column:
    """Return whether the query searches ``field``: tags if it starts with '#', otherwise title and content."""
    return col("search_text").startswith("#") == (field == "tags")


def _normalized_query() -> Column:
    return lower(regexp_replace("search_text", r"\A#", ""))


def _page_bitmask() -> Column:
    return expr(f"shiftleft(1L, int(page_no % {_BLOCK_PAGES}))")
