"""Test in-place resharding against direct slot map lookups. All documents are synthetic."""

import pytest

from shelfmark.errors import MissingDataError
from shelfmark.llm import jobs, sharding
from shelfmark.llm.shard_store import ShardStore
from tests.llm.rows import make_edge_case_documents, generate_text, table
from tests.support.compare import assert_rows

DOCUMENTS = [(n, generate_text(n, 5 + n % 20)) for n in range(600)]


def write_shard_store(documents_df, store_dir, n_shards):
    slot_map = sharding.rebalance(
        documents_df, f"{store_dir}/slot_maps", n_shards, n_slots=256
    )
    sharding.write_shards(
        documents_df, slot_map, f"{store_dir}/version-{slot_map.version}"
    )
    return ShardStore(documents_df.sparkSession, store_dir), slot_map


def test_reshard_writes_only_moved_records_and_each_version_matches_its_slot_map(
    spark, output_dir
):
    documents_df = table(spark, "documents", DOCUMENTS)
    slots = {
        doc_id: text_hash % 256
        for doc_id, text_hash in documents_df.selectExpr(
            "doc_id", "xxhash64(text)"
        ).collect()
    }
    store, initial_map = write_shard_store(documents_df, output_dir, 4)
    grown_map = store.reshard(5)
    shrunk_map = store.reshard(4)
    moved = [
        (doc_id,)
        for doc_id, slot in slots.items()
        if initial_map.shards[slot] != grown_map.shards[slot]
    ]
    assert_rows(spark.read.parquet(f"{output_dir}/moved-1").select("doc_id"), moved)
    sizes = {doc_id: len(text.encode()) + 8 for doc_id, text in DOCUMENTS}
    assert sum(sizes[doc_id] for (doc_id,) in moved) < 0.22 * sum(sizes.values())
    assert any(
        initial_map.shards[slot] == shrunk_map.shards[slot] != grown_map.shards[slot]
        for slot in slots.values()
    )
    for slot_map, stored_df in ((grown_map, store.read(1)), (shrunk_map, store.read())):
        expected = [
            (doc_id, slot, slot_map.shards[slot]) for doc_id, slot in slots.items()
        ]
        assert_rows(stored_df.select("doc_id", "virtual_slot", "shard"), expected)


def test_reshard_preserves_edge_case_rows_and_newly_split_text_after_interrupted_run(
    spark, output_dir
):
    documents = [
        *make_edge_case_documents(),
        *((n, generate_text(0, 300)) for n in range(5000, 5300)),
    ]
    documents_df = table(spark, "documents", documents)
    store, initial_map = write_shard_store(documents_df, output_dir, 1)
    sharding.rebalance(documents_df, f"{output_dir}/slot_maps", 3)
    slot_map = store.reshard(12)
    assert slot_map.version == 2 and len(slot_map.split_texts) > len(
        initial_map.split_texts
    )
    stored_df = store.read()
    expected_df = sharding.assign_shards(documents_df, slot_map)
    assert set(stored_df.columns) == set(expected_df.columns)
    assert_rows(
        stored_df.select(expected_df.columns), map(tuple, expected_df.collect())
    )


def test_reshard_handles_empty_corpus_and_raises_on_missing_shards(spark, output_dir):
    with pytest.raises(MissingDataError, match="no shards"):
        jobs.reshard_documents(spark, output_dir)
    write_shard_store(table(spark, "documents", []), output_dir, 2)
    assert jobs.reshard_documents(spark, output_dir, 3).isEmpty()
