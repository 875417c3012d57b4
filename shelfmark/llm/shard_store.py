"""Versioned shard storage driven by a slot map, so that rebalancing writes only the records that change shard.

The folder contains the ``slot_maps``, a full snapshot of the corpus in ``version-N``, and a delta in ``moved-N`` with
the records that version N of the map reassigned. Each *layer* (snapshot or delta) is partitioned by shard. Files are
immutable: readers skip a record in one layer if a later layer has moved it. Writing a new full snapshot resets the
delta chain.

Null text is treated as empty, very long texts and duplicate rows get no special handling, and all columns are kept.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get

from shelfmark.errors import MissingDataError
from shelfmark.functions.columns import typed_literal
from shelfmark.llm.sharding import SlotMap, rebalance, write_shards
from shelfmark.sources.storage import exists, list_numeric_suffixes, publishing

_EMPTY_STORE_SCHEMA = "doc_id bigint, text string, virtual_slot int, shard int"


@dataclass(frozen=True)
class ShardStore:
    """A sharded corpus stored in one folder. Concurrent writers are not supported."""

    spark: SparkSession
    folder: str

    def read(self, version: int | None = None) -> DataFrame:
        """Read each record once, with its ``virtual_slot`` and ``shard`` as of ``version`` (default: latest).

        Filters on ``shard`` use partition pruning. For an empty corpus, the only other columns are doc_id and text.
        """
        paths = self._layers(version)
        slot_maps = [
            SlotMap.load(self.spark, f"{self.folder}/slot_maps", layer_version)
            for layer_version in paths
        ]
        snapshot_path = paths[slot_maps[0].version]
        schema = (
            self.spark.read.parquet(snapshot_path).schema
            if list_numeric_suffixes(self.spark, snapshot_path, "shard=")
            else _EMPTY_STORE_SCHEMA
        )
        layers = (
            self.spark.read.schema(schema).parquet(path) for path in paths.values()
        )
        return reduce(
            DataFrame.union,
            (_filter_unmoved_rows(df, slot_maps[i:]) for i, df in enumerate(layers)),
        )

    def reshard(self, n_shards: int) -> SlotMap:
        """Rebalance the slot map across ``n_shards`` and write the moved records as a delta layer.

        The layer is published atomically. Until then, readers see the previous version, and a rerun starts from
        that version.
        """
        current_df = self.read()
        slot_map = rebalance(current_df, f"{self.folder}/slot_maps", n_shards)
        with publishing(
            self.spark, f"{self.folder}/moved-{slot_map.version}"
        ) as staging_path:
            write_shards(
                current_df.filter(col("shard") != slot_map.shard()),
                slot_map,
                staging_path,
            )
        return slot_map

    def _layers(self, version: int | None) -> dict[int, str]:
        """Return the paths of the latest complete snapshot and its subsequent deltas, keyed by version."""

        def list_layer_paths(prefix: str) -> dict[int, str]:
            versions = list_numeric_suffixes(self.spark, self.folder, prefix)
            return {
                n: f"{self.folder}/{prefix}{n}"
                for n in versions
                if version is None or n <= version
            }

        snapshots = {
            n: path
            for n, path in list_layer_paths("version-").items()
            if exists(self.spark, f"{path}/_SUCCESS")
        }
        if not snapshots:
            raise MissingDataError(f"no shards have been written in {self.folder}")
        base_version = max(snapshots)
        return {base_version: snapshots[base_version]} | {
            n: path
            for n, path in list_layer_paths("moved-").items()
            if n > base_version
        }


def _filter_unmoved_rows(df: DataFrame, slot_maps: list[SlotMap]) -> DataFrame:
    """Keep the rows written under the first map that no later map moves. Rehash only if ``split_texts`` changed."""
    for before, after in zip(slot_maps, slot_maps[1:]):
        if after.split_texts != before.split_texts:
            df = df.withColumn("virtual_slot", after.slot())
        df = df.filter(
            get(typed_literal(after.shards, "array<int>"), col("virtual_slot"))
            == col("shard")
        )
    return df
