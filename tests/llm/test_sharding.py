"""Test shard balance, slot map persistence, and data movement during rebalancing."""

import zlib
from collections import Counter, defaultdict

import pytest

from shelfmark.llm import jobs, sharding
from shelfmark.llm.sharding import SlotMap
from tests.llm.rows import load, make_edge_case_documents, generate_text, table
from tests.support.compare import assert_rows, records

DOCUMENTS = [(n, generate_text(n, 5 + n % 40)) for n in range(3000)]


def get_shard_sizes(assigned_df):
    return dict(
        assigned_df.withColumn("size", sharding.record_size())
        .groupBy("shard")
        .sum("size")
        .collect()
    )


def assert_balanced(sizes, n_shards, tolerance):
    mean_size = sum(sizes.values()) / n_shards
    assert sizes == dict.fromkeys(
        range(n_shards), pytest.approx(mean_size, rel=tolerance)
    )


def test_supplied_shards_are_balanced_with_contiguous_positions_and_colocated_duplicates(
    spark, supplied_dir
):
    texts = dict(load(supplied_dir, "documents"))
    assignments = records(jobs.shard_documents(spark, supplied_dir))
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    ]
    assert sorted(tuple(row.values())[:3] for row in assignments) == sorted(expected)
    sizes = Counter()
    positions_by_shard = defaultdict(list)
    for row in assignments:
        sizes[row["shard"]] += row["size"]
        positions_by_shard[row["shard"]].append(row["slot"])
    assert_balanced(dict(sizes), 24, 0.01)
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )
    assert len({(texts[row["doc_id"]], row["shard"]) for row in assignments}) == len(
        set(texts.values())
    )


def test_skewed_duplicate_group_is_split_across_shards(spark, output_dir):
    documents_df = table(
        spark,
        "documents",
        [*DOCUMENTS, *((n, generate_text(0, 30)) for n in range(5000, 6500))],
    )
    slot_map = sharding.rebalance(documents_df, output_dir, 12)
    assert len(slot_map.split_texts) == 1
    assert_balanced(
        get_shard_sizes(sharding.assign_shards(documents_df, slot_map)), 12, 0.01
    )


def test_duplicates_sharing_slot_with_split_text_stay_on_mapped_shard(
    spark, output_dir
):
    duplicates = [(n, text) for n, (_, text) in enumerate(DOCUMENTS[:300] * 3)]
    documents_df = table(
        spark,
        "documents",
        [*duplicates, *((n, generate_text(0, 30)) for n in range(5000, 5600))],
    )
    slot_map = sharding.rebalance(documents_df, output_dir, 4, n_slots=16)
    assigned_df = (
        sharding.assign_shards(documents_df, slot_map)
        .filter("doc_id < 5000")
        .selectExpr("xxhash64(text)", "shard")
    )
    assert all(
        shard == slot_map.shards[text_hash % 16]
        for text_hash, shard in assigned_df.collect()
    )


def test_rebalance_updates_slot_map_with_minimal_data_movement(spark, output_dir):
    documents_df = table(spark, "documents", DOCUMENTS)
    initial_map, unchanged_map, grown_map, shrunk_map = (
        sharding.rebalance(documents_df, output_dir, n, n_slots=2048)
        for n in (9, 9, 10, 8)
    )
    assert [SlotMap.load(spark, output_dir, 0), SlotMap.load(spark, output_dir)] == [
        initial_map,
        shrunk_map,
    ]
    assert (unchanged_map.version, unchanged_map.shards) == (1, initial_map.shards)
    total_bytes = sum(len(text.encode()) + 8 for _, text in DOCUMENTS)
    for old_map, new_map, moved_fraction in (
        (unchanged_map, grown_map, 0.1),
        (grown_map, shrunk_map, 0.2),
    ):
        assert_balanced(
            get_shard_sizes(sharding.assign_shards(documents_df, new_map)),
            new_map.n_shards,
            0.02,
        )
        assert (
            sum(
                get_shard_sizes(
                    sharding.find_moved_documents(documents_df, old_map, new_map)
                ).values()
            )
            < 1.05 * moved_fraction * total_bytes
        )


def test_write_shards_preserves_edge_case_rows_and_columns(spark, tmp_path):
    documents_df = table(spark, "documents", make_edge_case_documents())
    documents_df = documents_df.withColumn("shard", documents_df["size"])
    stored_df = sharding.write_shards(
        documents_df,
        sharding.rebalance(documents_df, str(tmp_path / "map"), 30),
        str(tmp_path / "shards"),
    )
    assert set(stored_df.columns) == {*documents_df.columns, "virtual_slot"}
    positioned_df = sharding.with_positions(stored_df, 30, "place")
    assert positioned_df.columns == [*stored_df.columns, "place"]
    assert_rows(positioned_df.select("doc_id", "text"), make_edge_case_documents())


def test_rebalance_rejects_more_shards_than_slots(spark, output_dir):
    with pytest.raises(ValueError, match="from 1 to 4"):
        sharding.rebalance(table(spark, "documents", []), output_dir, 5, n_slots=4)
