"""Co-partition a text network's first-layer weights with the texts that use them, without a collect or broadcast.

Texts are partitioned into *shards* of bounded size (the ``lane`` column), each processed by one task. A shard
receives the weight row of each of its terms once, so even the most frequent term has at most one copy per shard.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, collect_list, explode
from pyspark.sql.types import StructType

from shelfmark.functions.arrow import Batches, list_offsets, map_batches, to_matrix


def with_shards(term_weights: DataFrame, texts: DataFrame, terms_col: str) -> DataFrame:
    """Add ``lanes``, the shards whose texts contain each row's term in ``terms_col``, or null if there are none."""
    shard_terms = texts.select(
        "lane", explode(terms_col).alias("input_index")
    ).distinct()
    shards_by_term = shard_terms.groupBy("input_index").agg(
        collect_list("lane").alias("lanes")
    )
    # Force a sort-merge join: Spark cannot size weights initialized or trained in tasks and might broadcast them.
    return term_weights.join(shards_by_term.hint("merge"), "input_index", "left")


def map_shards(
    texts: DataFrame,
    term_weights: DataFrame,
    shards: range,
    bias: np.ndarray,
    func: Callable[[Batches, np.ndarray, np.ndarray], Batches],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func(batches, terms, matrix)`` to the texts in each of the given shards.

    ``term_weights`` comes from ``with_shards``. The matrix holds the weight rows for the shard's ``terms`` in
    ascending order, followed by the bias.
    """
    text_cols = texts.drop("lane").columns

    def process_shard(batches: Batches) -> Batches:
        terms, weights = [np.empty(0, np.int32)], []
        for batch in batches:
            n_terms = len(batch) - batch["_term"].null_count
            if n_terms:
                terms.append(batch["_term"][:n_terms].to_numpy())
                weights.append(to_matrix(batch["_weights"][:n_terms]))
            if n_terms < len(batch):
                terms = np.concatenate(terms)
                weights = np.vstack([*weights, bias])
                yield from func(
                    (b.select(text_cols) for b in chain([batch[n_terms:]], batches)),
                    terms,
                    weights,
                )

    replicated = term_weights.selectExpr(
        "explode(lanes) AS lane", "input_index AS _term", "weights AS _weights"
    )
    combined = texts.unionByName(replicated, allowMissingColumns=True).filter(
        col("lane").between(shards[0], shards[-1])
    )
    partitioned = combined.repartitionById(
        len(shards), (col("lane") - shards[0]).cast("int")
    )
    return map_batches(
        partitioned.sortWithinPartitions(asc_nulls_last("_term")), process_shard, schema
    )


def renumbered(vectors: pa.StructArray, terms: np.ndarray) -> pa.StructArray:
    """Reindex TF-IDF vectors for a layer with only the rows for ``terms``, which must be sorted ascending."""
    indices, weights = vectors.flatten()
    local_indices = pa.ListArray.from_arrays(
        list_offsets(indices), np.searchsorted(terms, indices.flatten().to_numpy())
    )
    return pa.StructArray.from_arrays([local_indices, weights], ["indices", "weights"])
