"""Exact similarity self-join of documents on the Jaccard similarity of their word shingles.

1. Exact deduplication: every later step processes each distinct text once.
2. Prefix filtering: similar sets must share one of their rarest shingles (the *prefix*), so other texts are pruned.
3. Blocking: each remaining text is assigned to one bounded *block* by its size band and its most frequent prefix
   shingle, which co-locates most near-duplicates. Two blocks form a *tile* if their set sizes allow a match and
   their prefixes overlap. Each similar pair therefore belongs to exactly one tile.
4. Bitmap filtering: a tile first receives only hashed bitmaps (a few bits per shingle), which upper-bound each overlap.
5. Verification: only texts that still have a candidate are sent to the tile, and their sorted shingles are intersected.

A *link* is a pair that meets the similarity threshold, and a *family* is a large connected cluster of near-duplicates.
Listing or counting a family's links compares all its pairs, in tiles of bounded size. Grouping alone is much cheaper:
a trial pass compares texts with a frequent prefix shingle in two random blocks each, which connects nearly all of a
family. The main join then skips tiles within a family, since their links cannot change any group.

Text is split into words on ASCII whitespace, with A-Z lowercased. A null text or one without words has an empty
shingle set and matches nothing. Rows are compared by text only, regardless of their ids.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import compress, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    ln,
    md5,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shelfmark.functions.arrow import Batches, map_batches
from shelfmark.llm.components import connected_components
from shelfmark.llm.corpus import select_most_frequent, select_id_and_text, text_or_empty
from shelfmark.llm.shingles import (
    ShingleOrder,
    are_similar,
    bitmap,
    intersection_sizes,
    find_candidate_pairs,
    compute_shingle_sets,
)
from shelfmark.llm.words import as_lists, in_pieces, lengths_to_offsets
from shelfmark.operators.skew import (
    join_salted,
    look_up,
    task_count,
    with_group_aggregates,
)
from shelfmark.sources.storage import materialize, materialize_as_parquet

_COUNT_BATCH_BYTES = 8 << 20
_SIGNATURE_BATCH_BYTES = 1 << 20
_NO_FAMILY = -1
_TILE_ASSIGNMENT_COLUMNS = ["low", "high", "block", "node", "family"]
_ASSIGNMENTS_PER_BATCH = 1 << 14


@dataclass(frozen=True)
class Similarity:
    """Join settings. Texts are linked if the intersection of their shingle sets is at least ``percent`` of the union.

    ``block_texts`` and ``block_shingles`` limit block size, and ``common_shingles`` limits how many frequent shingles
    are broadcast so that prefixes can avoid them. These three bound memory use and do not affect results.
    """

    shingle_words: int = 5
    percent: int = 80
    block_texts: int = 256
    block_shingles: int = 1 << 19
    common_shingles: int = 1 << 19

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words must be at least 1, and percent from 1 to 100"
            )

    @property
    def family_texts(self) -> int:
        """Minimum number of connected texts that get dedicated blocks. Also the block size of the trial pass."""
        return max(self.block_texts // 4, min(self.block_texts, 16))


def find_near_duplicate_groups(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    count_links: bool = True,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row of ``documents`` (doc_id, text).

    ``component_id`` is the smallest id in the row's connected component, and is null only if all its ids are null.
    ``n_links`` is the number of other directly linked rows, including exact duplicates. If ``count_links`` is false,
    it is omitted, and the cost of a near-duplicate family is linear in its size rather than quadratic.

    Very long texts are compared in full. Empty input returns no rows, and extra columns are ignored regardless of
    their names.
    """
    grouped = _group_similar_texts(
        documents,
        _build_text_signatures(documents, similarity),
        similarity,
        count_links,
    )
    doc_digests = materialize(
        select_id_and_text(documents).select("doc_id", _text_digest())
    )
    is_empty = col("n_shingles") == 0
    result = join_salted(
        doc_digests, grouped, "digest", "inner", salt_by="doc_id"
    ).select(
        "doc_id",
        "n_shingles",
        when(is_empty, col("doc_id"))
        .otherwise(col("component_id"))
        .alias("component_id"),
        when(is_empty, 0).otherwise(col("n_links")).alias("n_links"),
    )
    return result if count_links else result.drop("n_links")


def find_similar_pairs(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return each similar pair of distinct texts once, as ``doc_id``, ``other_id``, ``n_shared`` and ``n_union``.

    Each text is identified by the smallest id among its exact duplicates, and ``doc_id`` is the smaller of the pair.
    """

    def find_tile_pairs(members: pa.Table) -> pa.Table:
        tile = _Tile(members, similarity)
        pair_chunks = [np.empty((3, 0), np.int64)]
        for index, candidates in tile.candidates():
            matches, n_shared = tile.verified(index, candidates)
            pair_chunks.append([np.full_like(matches, index), matches, n_shared])
        left, right, n_shared = np.concatenate(pair_chunks, axis=1)
        ids = tile.members["first_id"]
        n_union = tile.sizes[left] + tile.sizes[right] - n_shared
        return pa.table(
            {
                "a": ids.take(left),
                "b": ids.take(right),
                "n_shared": n_shared,
                "n_union": n_union,
            }
        )

    schema = "a bigint, b bigint, n_shared bigint, n_union bigint"
    texts = _build_text_signatures(documents, similarity)
    pairs = _map_tiles(
        documents,
        texts,
        _build_all_assignments(texts, _find_shared_prefix_shingles(texts), similarity),
        find_tile_pairs,
        schema,
    )
    return pairs.selectExpr(
        "least(a, b) AS doc_id",
        "if(a <=> least(a, b), b, a) AS other_id",
        "n_shared",
        "n_union",
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns."""
    grouped = _group_similar_texts(
        documents,
        _build_text_signatures(documents, similarity),
        similarity,
        count_links=False,
    )
    duplicates = grouped.filter("n_shingles > 0 AND (n_rows > 1 OR NOT leads)").select(
        "digest", "first_id", "leads"
    )
    rows = documents.select(
        _text_digest(), col("doc_id").cast("bigint"), struct("*").alias("row")
    )
    flagged = look_up(rows, materialize(duplicates), "digest", "left", salt_by="doc_id")
    representatives = flagged.filter("leads AND doc_id <=> first_id").dropDuplicates(
        ["digest"]
    )
    return flagged.filter("leads IS NULL").union(representatives).select("row.*")


def _text_digest() -> Column:
    return md5(text_or_empty()).alias("digest")


def _find_common_shingles(documents: DataFrame, similarity: Similarity) -> np.ndarray:
    """Return the shingles that repeat most often among texts in the same batch, most frequent first.

    Any shingle ordering produces the same links. This one keeps boilerplate out of the prefixes, and computing it
    shuffles only repeated shingles.
    """

    def count_repeated_shingles(batches: Batches) -> Batches:
        for batch in in_pieces(batches, _COUNT_BATCH_BYTES):
            shingles = np.sort(
                np.concatenate(
                    compute_shingle_sets(
                        batch["text"].unique(), similarity.shingle_words
                    )
                )
            )
            repeated, counts = np.unique(
                shingles[1:][shingles[1:] == shingles[:-1]], return_counts=True
            )
            yield pa.record_batch({"shingle": repeated, "n": counts})

    counts = map_batches(
        documents.select("text"), count_repeated_shingles, "shingle bigint, n bigint"
    )
    totals = materialize_as_parquet(
        counts.groupBy("shingle").agg(F.sum("n").alias("n")), "common-shingles"
    )
    common = select_most_frequent(totals, similarity.common_shingles).toArrow()
    return common.sort_by([("n", "descending"), ("shingle", "ascending")])[
        "shingle"
    ].to_numpy()


def _build_text_signatures(documents: DataFrame, similarity: Similarity) -> DataFrame:
    """Materialize one row per distinct text: node, digest, first_id, n_rows, n_shingles, bitmap and prefix.

    The prefix shingles are split into two array columns, ``rare`` and ``common``.
    """
    documents = select_id_and_text(documents)
    common_broadcast = documents.sparkSession.sparkContext.broadcast(
        _find_common_shingles(documents, similarity)
    )

    def compute_signatures(batches: Batches) -> Batches:
        order = ShingleOrder(common_broadcast.value)
        for batch in in_pieces(batches, _SIGNATURE_BATCH_BYTES):
            sets = compute_shingle_sets(batch["text"], similarity.shingle_words)
            sizes = np.array([len(shingles) for shingles in sets])
            flat = np.concatenate(sets)
            offsets, rarities = lengths_to_offsets(sizes), order.of(flat)
            lengths = np.minimum(sizes * (100 - similarity.percent) // 100 + 1, sizes)
            spans = zip(offsets.tolist(), offsets[1:].tolist(), lengths.tolist())
            rarest = [
                start + np.argsort(-rarities[start:stop], kind="stable")[:n]
                for start, stop, n in spans
            ]
            prefix_indices = np.concatenate(rarest)
            columns = {
                "doc_id": batch["doc_id"],
                "digest": batch["digest"],
                "n_shingles": sizes,
            }
            columns["bitmap"], is_rare = (
                list(map(bitmap, sets)),
                rarities[prefix_indices] == order.rarest,
            )
            for name, mask in (("rare", is_rare), ("common", ~is_rare)):
                columns[name] = as_lists(
                    lengths_to_offsets(mask)[lengths_to_offsets(lengths)],
                    flat[prefix_indices[mask]],
                )
            yield pa.record_batch(columns)

    schema = "doc_id bigint, digest string, n_shingles bigint, bitmap binary, rare array<bigint>, common array<bigint>"
    signatures = map_batches(
        documents.select("*", _text_digest()), compute_signatures, schema
    )
    signature_aggs = (first(name).alias(name) for name in ("bitmap", "rare", "common"))
    texts = signatures.groupBy("digest", "n_shingles").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("n_rows"), *signature_aggs
    )
    return materialize_as_parquet(
        texts.withColumn("node", monotonically_increasing_id()), "shingle-prefixes"
    )


def _find_shared_prefix_shingles(texts: DataFrame) -> DataFrame:
    """Return one row per text and prefix shingle, keeping only shingles that occur in more than one prefix.

    Rare shingles, the vast majority, are counted in a single shuffle. Common ones may be hot keys, so they are salted.
    """
    rare, common = (
        texts.select("node", "n_shingles", explode(name).alias("shingle"))
        for name in ("rare", "common")
    )
    counted = rare.withColumn(
        "n_holders", count("*").over(Window.partitionBy("shingle"))
    ).unionByName(
        with_group_aggregates(
            common, ["shingle"], count("*").alias("n_holders"), salt_by="node"
        )
    )
    return materialize_as_parquet(counted.filter("n_holders > 1"), "shared-prefixes")


def _assign_random_blocks(
    rows: DataFrame, keys: list[str], similarity: Similarity, *seed_cols: str
) -> DataFrame:
    """Randomly split texts with the same ``keys`` into bounded blocks and materialize (node, block, family)."""
    load_factor = greatest(
        count("*") / similarity.block_texts,
        F.sum("n_shingles") / similarity.block_shingles,
    )
    sized = with_group_aggregates(
        rows, keys, ceil(load_factor).alias("n_parts"), salt_by="node"
    )
    block = xxhash64(*keys, pmod(xxhash64("node", *seed_cols), "n_parts"))
    blocks = sized.select("node", block.alias("block"), "family")
    return materialize(blocks.distinct() if seed_cols else blocks)


def _assign_blocks(
    shared_shingles: DataFrame, similarity: Similarity, families: DataFrame | None
) -> DataFrame:
    """Assign each text to a block without mixing families. Within a size band, the size filter prunes no pairs."""
    band_width = math.log(100 / min(similarity.percent, 90))
    anchored = shared_shingles.groupBy("node", "n_shingles").agg(
        F.max(struct("n_holders", "shingle")).shingle.alias("anchor")
    )
    banded = anchored.withColumn("band", floor(ln("n_shingles") / band_width))
    if families is None:
        labelled = banded.withColumn("family", lit(_NO_FAMILY).cast("bigint"))
    else:
        labelled = banded.join(families, "node", "left").fillna(_NO_FAMILY, "family")
    return _assign_random_blocks(labelled, ["anchor", "band", "family"], similarity)


def _find_candidate_tiles(
    shared_shingles: DataFrame, blocks: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the block pairs (low, high), including self-pairs, that may contain similar texts not in the same family.

    The join is salted for frequent shingles. Blocks of the same family are never paired.
    """
    size_aggs = [
        F.min("n_shingles").alias("least"),
        F.max("n_shingles").alias("most"),
        count("*").alias("n_texts"),
    ]
    n_salts = least(
        ceil(F.max("n_holders") / similarity.block_texts),
        lit(task_count(shared_shingles.sparkSession)),
    )
    postings = (
        shared_shingles.join(blocks, "node")
        .groupBy("shingle", "block", "family")
        .agg(*size_aggs, n_salts.alias("n_salts"))
    )
    postings = materialize_as_parquet(postings, "prefix-blocks")
    is_unclustered = col("family") == _NO_FAMILY
    unclustered = postings.filter(is_unclustered)
    clustered = postings.filter(~is_unclustered)

    def join_blocks(left: DataFrame, right: DataFrame) -> DataFrame:
        salted = left.withColumn("salt", pmod("block", "n_salts")).alias("a")
        replicated = right.withColumn(
            "salt", expr("explode(sequence(0, n_salts - 1))")
        ).alias("b")
        size_filter = f"100 * a.most >= {similarity.percent} * b.least AND 100 * b.most >= {similarity.percent} * a.least"
        joined = salted.join(replicated, ["shingle", "family", "salt"]).filter(
            size_filter
        )
        return joined.selectExpr("a.block AS one", "b.block AS other")

    shingle_families = clustered.selectExpr("shingle", "family AS later").distinct()
    cross_family = (
        postings.join(shingle_families, "shingle")
        .filter("family < later")
        .withColumn("family", col("later"))
    )
    cross_block_pairs = (
        join_blocks(unclustered, unclustered)
        .filter("one < other")
        .union(join_blocks(cross_family, clustered))
    )
    tiles = cross_block_pairs.union(
        unclustered.filter("n_texts > 1").select("block", "block")
    )
    return tiles.selectExpr(
        "least(one, other) AS low", "greatest(one, other) AS high"
    ).distinct()


def _build_all_assignments(
    texts: DataFrame,
    shared_shingles: DataFrame,
    similarity: Similarity,
    families: DataFrame | None = None,
) -> DataFrame:
    """Build tile assignments that cover each similar pair once, except within one of ``families`` (node, family)."""
    blocks = _assign_blocks(shared_shingles, similarity, families)
    return _assign_to_tiles(
        texts,
        blocks,
        _find_candidate_tiles(shared_shingles, blocks, similarity),
        similarity,
    )


def _build_trial_assignments(
    texts: DataFrame, hot_shingles: DataFrame, similarity: Similarity
) -> DataFrame:
    """Assign each text to at most two tiles: one random block for each of its two most frequent prefix shingles."""
    ranked = sort_array(collect_list(struct("n_holders", "shingle")), asc=False)[
        "shingle"
    ]
    anchors = array(get(ranked, 0), coalesce(get(ranked, 1), get(ranked, 0))).alias(
        "anchors"
    )
    anchored = hot_shingles.groupBy("node", "n_shingles").agg(
        anchors, lit(_NO_FAMILY).cast("bigint").alias("family")
    )
    draws = anchored.select(
        "node", "n_shingles", "family", posexplode("anchors").alias("draw", "anchor")
    )
    blocks = _assign_random_blocks(
        draws,
        ["anchor"],
        replace(similarity, block_texts=similarity.family_texts),
        "draw",
    )
    return _assign_to_tiles(
        texts,
        blocks,
        blocks.selectExpr("block AS low", "block AS high").distinct(),
        similarity,
    )


def _assign_to_tiles(
    texts: DataFrame, blocks: DataFrame, tiles: DataFrame, similarity: Similarity
) -> DataFrame:
    """Materialize (low, high, block, node, family) for each text and tile where a pair passes the bitmap filter."""

    def apply_bitmap_filter(batches: Batches) -> Batches:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        assignments = []
        for (low, _), members in groupby(rows, lambda row: row[:2]):
            *assignment_cols, sizes, bitmaps = zip(*members)
            has_candidate = np.zeros(len(sizes), bool)
            for index, candidates in find_candidate_pairs(
                bitmaps,
                np.array(sizes),
                assignment_cols[2].count(low),
                similarity.percent,
            ):
                has_candidate[index] = has_candidate[candidates] = True
            assignments += compress(zip(*assignment_cols), has_candidate)
            if len(assignments) >= _ASSIGNMENTS_PER_BATCH:
                yield pa.record_batch(list(zip(*assignments)), _TILE_ASSIGNMENT_COLUMNS)
                assignments = []
        if assignments:
            yield pa.record_batch(list(zip(*assignments)), _TILE_ASSIGNMENT_COLUMNS)

    tile_blocks = tiles.withColumn(
        "block", explode(array_distinct(array("low", "high")))
    )
    tiled = (
        texts.join(blocks, "node")
        .join(tile_blocks, "block")
        .select(*_TILE_ASSIGNMENT_COLUMNS, "n_shingles", "bitmap")
    )
    sorted_by_tile = tiled.repartition("low", "high").sortWithinPartitions(
        "low", "high", "block"
    )
    return materialize(
        map_batches(
            sorted_by_tile,
            apply_bitmap_filter,
            tiled.select(_TILE_ASSIGNMENT_COLUMNS).schema,
        )
    )


def _map_tiles(
    documents: DataFrame,
    texts: DataFrame,
    seats: DataFrame,
    work: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Group texts by the tile assignments in ``seats`` and apply ``work`` to each tile."""
    assigned_texts = materialize(
        texts.select("node", "digest", "first_id", "n_rows").join(seats, "node", "semi")
    )
    matched_docs = look_up(
        select_id_and_text(documents).select("*", _text_digest()),
        assigned_texts,
        "digest",
        salt_by="doc_id",
    )
    members = (
        matched_docs.filter("doc_id <=> first_id")
        .dropDuplicates(["node"])
        .join(seats, "node")
    )
    return (
        members.select(*_TILE_ASSIGNMENT_COLUMNS, "first_id", "n_rows", "text")
        .groupBy("low", "high")
        .applyInArrow(work, schema)
    )


def _group_similar_texts(
    documents: DataFrame, texts: DataFrame, similarity: Similarity, count_links: bool
) -> DataFrame:
    """Return the distinct texts with ``component_id``, ``n_links`` and ``leads``, which flags group representatives.

    Each tile emits one row per linked text, with the smallest node connected to it in that tile and its link count.
    Unless ``count_links`` is set, pairs that are already connected are skipped.
    """

    def find_tile_components(members: pa.Table) -> pa.Table:
        tile = _Tile(members, similarity)
        nodes, n_rows, families = (
            tile.members[name].to_numpy() for name in ("node", "n_rows", "family")
        )
        roots = np.where(families == _NO_FAMILY, nodes, families)
        n_links = np.zeros_like(nodes)
        for index, candidates in tile.candidates():
            matches, _ = tile.verified(
                index,
                (
                    candidates
                    if count_links
                    else candidates[roots[candidates] != roots[index]]
                ),
            )
            n_links[index] += n_rows[matches].sum()
            n_links[matches] += n_rows[index]
            if (roots[matches] != roots[index]).any():
                roots_to_merge = np.append(roots[matches], roots[index])
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
        is_linked = n_links > 0
        return pa.table(
            {
                "node": nodes[is_linked],
                "other": roots[is_linked],
                "n_links": n_links[is_linked],
            }
        )

    def compute_edges(seats: DataFrame) -> DataFrame:
        return materialize(
            _map_tiles(
                documents,
                texts,
                seats,
                find_tile_components,
                "node bigint, other bigint, n_links bigint",
            )
        )

    shared_shingles = _find_shared_prefix_shingles(texts)
    hot_shingles = shared_shingles.filter(col("n_holders") > similarity.block_texts)
    if count_links or hot_shingles.isEmpty():
        edges = compute_edges(
            _build_all_assignments(texts, shared_shingles, similarity)
        )
    else:
        trial_components = connected_components(
            compute_edges(
                _build_trial_assignments(texts, hot_shingles, similarity)
            ).drop("n_links")
        )
        sized = with_group_aggregates(
            trial_components, ["root"], count("*").alias("n_texts"), salt_by="node"
        )
        families = sized.filter(col("n_texts") >= similarity.family_texts).selectExpr(
            "node", "root AS family"
        )
        edges = compute_edges(
            _build_all_assignments(
                texts, shared_shingles, similarity, materialize(families)
            )
        )
        edges = edges.union(trial_components.selectExpr("node", "root", "0L"))
    link_counts = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    roots = connected_components(edges.drop("n_links"))
    linked = materialize(
        roots.join(link_counts, "node").join(
            texts.select("node", "first_id", "digest"), "node"
        )
    )
    representative = F.min(struct(isnull("first_id"), "first_id", "digest")).alias(
        "leader"
    )
    with_representative = with_group_aggregates(
        linked, ["root"], representative, salt_by="node"
    ).select("node", "n_links", "leader")
    return texts.join(with_representative, "node", "left").selectExpr(
        "digest",
        "first_id",
        "n_rows",
        "n_shingles",
        "coalesce(leader.first_id, first_id) AS component_id",
        "zeroifnull(n_links) + n_rows - 1 AS n_links",
        "coalesce(leader.digest, digest) = digest AS leads",
    )


class _Tile:
    """The texts of one or two blocks, ordered by block id."""

    def __init__(self, members: pa.Table, similarity: Similarity) -> None:
        blocks = members["block"].to_numpy()
        self._n_low = np.count_nonzero(blocks == blocks.min())
        self._percent = similarity.percent
        self.members = (
            members if self._n_low == len(members) else members.take(np.argsort(blocks))
        )
        self._sets = compute_shingle_sets(
            self.members["text"].combine_chunks(), similarity.shingle_words
        )
        self.sizes = np.array([len(shingles) for shingles in self._sets])

    def candidates(self) -> Iterator[tuple[int, np.ndarray]]:
        return find_candidate_pairs(
            list(map(bitmap, self._sets)), self.sizes, self._n_low, self._percent
        )

    def verified(
        self, index: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidates that meet the threshold against the text at ``index``, and their intersection sizes."""
        if not len(candidates):
            return candidates, candidates
        n_shared = intersection_sizes(
            self._sets[index],
            [self._sets[candidate] for candidate in candidates.tolist()],
        )
        is_similar = are_similar(
            n_shared, self.sizes[index] + self.sizes[candidates], self._percent
        )
        return candidates[is_similar], n_shared[is_similar]
