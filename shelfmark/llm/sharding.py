"""Partition a corpus into shards of roughly equal byte size using fixed virtual slots.

A record's slot is a hash of its text and is independent of the shard count. A small, versioned map assigns each slot
to a shard. Rebalancing updates that map, so only the records in reassigned slots have to move.

Identical texts share a slot and therefore a shard. A duplicate group so large that its slot alone exceeds the target
shard size is *split*: its records are hashed across all slots by id. The other texts in that slot stay together.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    lit,
    octet_length,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)

from shelfmark.functions.columns import typed_literal
from shelfmark.llm.corpus import text_or_empty
from shelfmark.operators.numbering import number_rows
from shelfmark.sources.storage import Output, write_file

N_SLOTS = 8192
FRAME_BYTES = 8

_MAP_FILE = "slot_map.json"
_MAP_SCHEMA = "version int, n_shards int, shards array<int>, split_texts array<bigint>"


def record_size() -> Column:
    """Return a document's size in a shard: the UTF-8 byte length of its text (0 for null) plus framing overhead."""
    return octet_length(text_or_empty()).cast("bigint") + FRAME_BYTES


@dataclass(frozen=True)
class SlotMap:
    """One version of the slot map: ``shards[slot]`` is a slot's shard; ``split_texts`` holds split text hashes."""

    version: int
    n_shards: int
    shards: list[int]
    split_texts: list[int] = field(default_factory=list)

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, version: int | None = None
    ) -> SlotMap:
        """Load a stored version of the slot map (default: latest)."""
        versions = Output(spark, folder)
        path = versions.latest() if version is None else versions.path(version)
        *fields, split_texts = (
            spark.read.schema(_MAP_SCHEMA).json(f"{path}/{_MAP_FILE}").first()
        )
        return cls(*fields, split_texts or [])

    def slot(self) -> Column:
        """Return the virtual slot of a document (doc_id, text)."""
        id_hash = when(
            _text_hash().isin(self.split_texts), xxhash64(col("doc_id").cast("bigint"))
        )
        return pmod(coalesce(id_hash, _text_hash()), lit(len(self.shards))).cast("int")

    def shard(self) -> Column:
        """Return the shard of a document (doc_id, text)."""
        return get(typed_literal(self.shards, "array<int>"), self.slot())


def rebalance(
    documents: DataFrame,
    folder: str,
    n_shards: int,
    n_slots: int = N_SLOTS,
    tolerance: float = 0.02,
) -> SlotMap:
    """Compute the load of each slot and commit the next version of the slot map to ``folder``.

    The first version fixes ``n_slots``. Later versions move slots only out of shards that no longer exist or that
    exceed the target size by more than ``tolerance`` (or by any amount, if another shard is that far below it). Only
    one aggregate per slot is collected to the driver. Empty input produces an evenly distributed map.
    """
    versions = Output(documents.sparkSession, folder)
    previous_map = (
        SlotMap.load(documents.sparkSession, folder)
        if versions.numbers()
        else SlotMap(-1, 0, [-1] * n_slots)
    )
    if not 0 < n_shards <= len(previous_map.shards):
        raise ValueError(
            f"the number of shards must be from 1 to {len(previous_map.shards)}"
        )
    loads = _compute_slot_loads(documents, previous_map)
    target_load = sum(loads) / n_shards
    if skewed_slots := {slot for slot, load in enumerate(loads) if load > target_load}:
        by_text = documents.filter(previous_map.slot().isin(skewed_slots)).groupBy(
            _text_hash()
        )
        large_groups = by_text.agg(
            ((count("*") > 1) & (F.sum(record_size()) > target_load / 2)).alias(
                "is_large"
            )
        ).filter("is_large")
        previous_map = replace(
            previous_map,
            split_texts=sorted(
                {*previous_map.split_texts, *dict(large_groups.collect())}
            ),
        )
        loads = _compute_slot_loads(documents, previous_map)
    shards = _rebalance_slots(previous_map.shards, loads, n_shards, tolerance)
    slot_map = SlotMap(
        previous_map.version + 1, n_shards, shards, previous_map.split_texts
    )
    with versions.commit(slot_map.version) as staging_path:
        write_file(
            versions.spark,
            f"{staging_path}/{_MAP_FILE}",
            json.dumps(asdict(slot_map)).encode(),
        )
    return slot_map


def assign_shards(documents: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add ``virtual_slot`` and ``shard`` columns, replacing any existing columns with those names."""
    return documents.withColumns(
        {"virtual_slot": slot_map.slot(), "shard": slot_map.shard()}
    )


def find_moved_documents(
    documents: DataFrame, before: SlotMap, after: SlotMap
) -> DataFrame:
    """Return the rows whose shard differs between two map versions, with their assignments under ``after``."""
    return assign_shards(documents.filter(before.shard() != after.shard()), after)


def write_shards(documents: DataFrame, slot_map: SlotMap, folder: str) -> DataFrame:
    """Write all rows to a new folder as Parquet partitioned by ``shard``, and return the written data.

    Adaptive query execution splits a large shard across as many tasks and files as needed.
    """
    sharded_df = assign_shards(documents, slot_map)
    sharded_df.hint("rebalance", "shard").write.parquet(
        folder, partitionBy="shard", compression="zstd"
    )
    return documents.sparkSession.read.schema(sharded_df.schema).parquet(folder)


def with_positions(
    sharded_df: DataFrame, n_shards: int, name: str = "position"
) -> DataFrame:
    """Add consecutive zero-based row numbers within each shard, without loading a whole shard into one task.

    Rows are ordered by slot and id, with ties broken by a hash of all columns. An existing ``name`` column is replaced.
    """
    row = struct(
        *(sharded_df[f"`{column}`"] for column in sharded_df.drop(name).columns)
    )
    keyed_df = sharded_df.select(
        "shard",
        "virtual_slot",
        "doc_id",
        xxhash64(to_json(row)).alias("tie"),
        row.alias("row"),
    )
    numbered_df = number_rows(keyed_df, keyed_df.columns[:-1], "number")
    shard_offsets = dict(numbered_df.groupBy("shard").min("number").collect())
    offset = get(
        typed_literal(
            [shard_offsets.get(shard) for shard in range(n_shards)], "array<bigint>"
        ),
        col("shard"),
    )
    return numbered_df.select("row.*", (col("number") - offset).alias(name))


def _text_hash() -> Column:
    return xxhash64(text_or_empty())


def _compute_slot_loads(documents: DataFrame, slot_map: SlotMap) -> list[int]:
    loads = dict(documents.groupBy(slot_map.slot()).agg(F.sum(record_size())).collect())
    return [loads.get(slot, 0) for slot in range(len(slot_map.shards))]


def _rebalance_slots(
    shards: Sequence[int], loads: Sequence[int], n_shards: int, tolerance: float
) -> list[int]:
    """Keep slots in place where they fit, and greedily assign the rest, largest first, to the least loaded shard."""
    target_load = sum(loads) / n_shards
    current_loads = [0] * n_shards
    for shard, load in zip(shards, loads):
        if 0 <= shard < n_shards:
            current_loads[shard] += load
    capacity = (
        target_load
        if min(current_loads) < (1 - tolerance) * target_load
        else (1 + tolerance) * target_load
    )

    assignments = list(shards)
    retained_loads = [0] * n_shards
    unassigned_slots = []
    for slot in sorted(range(len(loads)), key=lambda slot: -loads[slot]):
        if (
            0 <= shards[slot] < n_shards
            and retained_loads[shards[slot]] + loads[slot] <= capacity
        ):
            retained_loads[shards[slot]] += loads[slot]
        elif loads[slot]:
            unassigned_slots.append(slot)
        else:
            assignments[slot] = slot % n_shards
    load_heap = sorted((load, shard) for shard, load in enumerate(retained_loads))
    for slot in unassigned_slots:
        load, assignments[slot] = load_heap[0]
        heapq.heapreplace(load_heap, (load + loads[slot], assignments[slot]))
    return assignments
