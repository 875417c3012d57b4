"""Fitting a vocabulary with inverse document frequencies, and weighting documents with it.

A document is a row with a unique key and a ``terms`` map from ``functions.text.term_counts``. No term is ever
cut, so a vocabulary grows with the catalogue and stays a table; it is broadcast only as far as its measured
size allows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    inline,
    lit,
    log,
    map_keys,
    octet_length,
    sort_array,
    sqrt,
    struct,
)

from shelfmark.functions.arrow import apply_arrow_udf
from shelfmark.functions.columns import with_pushdown_barrier
from shelfmark.functions.text import combined_text, term_counts
from shelfmark.operators.numbering import number_rows
from shelfmark.operators.skew import (
    BROADCAST_BYTES,
    join_salted,
    estimate_broadcast_size,
)
from shelfmark.sources.storage import materialize

VECTOR_TYPE = "struct<indices:array<bigint>,weights:array<double>>"

# What can be listed for each known term of a document.
_ENTRY_FIELDS = {
    "term": "string",
    "term_index": "bigint",
    "n_uses": "bigint",
    "weight": "double",
}
# The longest term that is broadcast among the commonest, and the bytes that its row then takes.
_COMMON_TERM_BYTES = 32
_COMMON_ROW_BYTES = 80


def with_terms(rows: DataFrame, *, stemmed: bool = True) -> DataFrame:
    """Add ``terms``, counted from ``designation`` and ``description``."""
    return rows.withColumn("terms", term_counts(combined_text(), stemmed=stemmed))


def count_terms(documents: DataFrame) -> DataFrame:
    """One row with ``term`` and ``n_uses`` for each term of a document, or a null term if it has none."""
    return documents.select("*", explode_outer("terms").alias("term", "n_uses")).drop(
        "terms"
    )


def fit_idf(documents: DataFrame) -> DataFrame:
    """Each ``term`` with its ``doc_count`` and its smoothed ``idf``, which is never below 1."""
    n_documents = documents.count()
    terms = documents.select(explode(map_keys("terms")).alias("term"))
    counted = terms.groupBy("term").agg(count("*").alias("doc_count"))
    return counted.withColumn(
        "idf", log((1 + n_documents) / (1 + col("doc_count"))) + 1
    )


def fit_vocabulary(documents: DataFrame) -> DataFrame:
    """``fit_idf`` with a ``term_index`` that numbers the terms from 0 in code point order."""
    numbered = number_rows(fit_idf(documents), ["term"], "term_index")
    return numbered.select("term", "term_index", "doc_count", "idf")


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """A written or materialized table of ``term``, ``idf`` and, if vectors are wanted, ``term_index``."""

    table: DataFrame
    broadcast_bytes: int = BROADCAST_BYTES

    @property
    def size(self) -> int:
        """The number of terms."""
        return self._measured[0]

    @property
    def fits_broadcast(self) -> bool:
        """Whether every executor can hold the whole table."""
        return self._measured[1] <= self.broadcast_bytes

    def look_up(self, documents: DataFrame, key: str) -> DataFrame:
        """The documents' ``occurrences`` with the table's columns, which are null for an unknown term.

        Of a vocabulary too large to broadcast, the commonest terms still are. They settle most rows in
        place, and leave only rare and unknown terms to the shuffle.
        """
        if self.fits_broadcast:
            return count_terms(documents).join(broadcast(self.table), "term", "left")
        uses = count_terms(materialize(documents))
        with_common = uses.join(broadcast(self._commonest_terms()), "term", "left")
        settled = col("idf").isNotNull() | col("term").isNull()
        rare = with_common.filter(~settled).select(*uses.columns)
        return with_common.filter(settled).unionByName(
            join_salted(rare, self.table, "term", "left", salt_by=key)
        )

    def weigh(self, documents: DataFrame, key: str) -> DataFrame:
        """One row for each known ``term`` of a document, with its ``weight`` in the unit-length TF-IDF vector."""
        if not self.fits_broadcast:
            return self._weighed_uses(documents, key).select(key, "term", "weight")
        known = self.with_known(
            documents.select(key, with_pushdown_barrier(terms=col("terms"))),
            key,
            "term",
            "weight",
        )
        return known.select(
            key,
            inline(arrays_zip("known.term", "known.weight")).alias("term", "weight"),
        )

    def count_vectors(self, documents: DataFrame, key: str) -> DataFrame:
        """One row for each document: its known terms' ``term_indices``, ascending, and ``term_counts``."""
        return self.with_known(
            documents.select(key, "terms"), key, "term_index", "n_uses"
        ).select(
            key,
            lit(self.size).cast("bigint").alias("vector_size"),
            col("known.term_index").alias("term_indices"),
            col("known.n_uses").alias("term_counts"),
        )

    def vectorize(self, documents: DataFrame, key: str) -> DataFrame:
        """Replace ``terms`` by ``vector``: the ascending ``indices`` and the ``weights`` of ``weigh``."""
        known = self.with_known(documents, key, "term_index", "weight")
        return known.withColumn("vector", col("known").cast(VECTOR_TYPE)).drop("known")

    def vectorizer(self) -> Callable[[pa.MapArray], pa.StructArray]:
        """A function that does the same for a task's batch of ``terms``. The vocabulary must fit a broadcast."""
        shared = self._in_memory
        return lambda terms: _known_terms(terms, shared.value, ("term_index", "weight"))

    def with_known(self, documents: DataFrame, key: str, *fields: str) -> DataFrame:
        """Replace ``terms`` by ``known``: a list for each of the named ``_ENTRY_FIELDS``, ordered by the first.

        With a vocabulary that can be broadcast, documents stay where they are.
        """
        lists = f"struct<{','.join(f'{name}:array<{_ENTRY_FIELDS[name]}>' for name in fields)}>"
        if self.fits_broadcast:
            shared = self._in_memory
            known = apply_arrow_udf(
                lambda terms: _known_terms(terms, shared.value, fields),
                lists,
                col("terms"),
            )
            return documents.withColumn("known", known).drop("terms")
        # A document's list is no longer than the map that it comes from.
        gathered = sort_array(collect_list(struct(*fields))).alias("known")
        entries = self._weighed_uses(documents, key).groupBy(key).agg(gathered)
        known = struct(*(coalesce("known", array())[name] for name in fields)).cast(
            lists
        )
        return (
            documents.drop("terms")
            .join(entries, key, "left")
            .withColumn("known", known)
        )

    def _weighed_uses(self, documents: DataFrame, key: str) -> DataFrame:
        known = self.look_up(documents.select(key, "terms"), key).filter(
            "idf IS NOT NULL"
        )
        product = col("n_uses") * col("idf")
        return known.withColumn(
            "weight",
            product / sqrt(F.sum(product * product).over(Window.partitionBy(key))),
        )

    @cached_property
    def _measured(self) -> tuple[int, int]:
        return estimate_broadcast_size(self.table, "term")

    @cached_property
    def _in_memory(self) -> Broadcast[pa.Table]:
        columns = [
            name for name in ("term_index", "term", "idf") if name in self.table.columns
        ]
        rows = self.table.select(columns).toArrow().sort_by(columns[0])
        return self.table.sparkSession.sparkContext.broadcast(rows.combine_chunks())

    def _commonest_terms(self) -> DataFrame:
        """Short terms of the lowest IDF; they fit the broadcast even at the quantile's greatest error."""
        room = self.broadcast_bytes // _COMMON_ROW_BYTES
        share = min(room / self.size, 1.0)
        (border,) = self.table.approxQuantile("idf", [0.75 * share], 0.25 * share)
        return self.table.filter(
            (col("idf") < border) & (octet_length("term") <= _COMMON_TERM_BYTES)
        )


def _known_terms(
    terms: pa.MapArray, vocabulary: pa.Table, fields: Sequence[str]
) -> pa.StructArray:
    borders = terms.offsets.to_numpy()
    held = slice(borders[0], borders[-1])
    found = pc.index_in(terms.keys[held], vocabulary["term"]).fill_null(-1).to_numpy()
    document = np.repeat(np.arange(len(terms)), np.diff(borders))
    known = np.flatnonzero(found >= 0)
    known = known[np.argsort(document[known] * len(vocabulary) + found[known])]
    document, found, n_uses = (
        document[known],
        found[known],
        terms.items[held].to_numpy()[known],
    )
    products = n_uses * vocabulary["idf"].to_numpy()[found]
    lengths = np.sqrt(np.bincount(document, products * products))
    computed = {
        "n_uses": n_uses.astype(np.int64),
        "weight": products / lengths[document],
    }
    columns = (
        (
            computed[name]
            if name in computed
            else vocabulary[name].take(found).combine_chunks()
        )
        for name in fields
    )
    offsets = np.searchsorted(document, np.arange(len(terms) + 1)).astype(np.int32)
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(offsets, column) for column in columns], fields
    )
