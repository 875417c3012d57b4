"""Read a log as a stream, commit each micro-batch exactly once, and backfill from a stored log."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfmark.session import session_defaults
from shelfmark.sources import storage
from shelfmark.sources.storage import OutputContents, Output
from shelfmark.sources.tables import (
    TABLE_SCHEMAS,
    to_ddl,
    estimate_total_bytes,
    read_table,
)

# Late data is never dropped, so seen ids stay in state indefinitely: on disk in RocksDB, with changelog checkpointing.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_BATCH_MARKER = "_MICRO_BATCH"
_FILES_PER_DELIVERY = 8
# A micro-batch reads whole files, so its byte limit needs some headroom.
_FILE_SKEW_FACTOR = 1.1


@dataclass(frozen=True)
class FileStreamSource:
    """Streaming source over a directory of incoming Parquet log files.

    Without a trigger ``interval``, such as '1 minute', the stream processes the available files and then stops.
    Output is compacted every ``merge_every`` commits, which limits the number of directories a reader opens.
    """

    folder: str
    interval: str | None = None
    bytes_per_batch: int = 64 << 30
    merge_every: int = 32

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Return a streaming DataFrame with the declared schema of ``table``."""
        reader = spark.readStream.options(
            recursiveFileLookup=True, maxBytesPerTrigger=self.bytes_per_batch
        )
        return reader.schema(to_ddl(TABLE_SCHEMAS[table])).parquet(self.folder)

    def start(
        self,
        stream_df: DataFrame,
        output: Output,
        process_batch: Callable[[DataFrame], OutputContents],
        build_compacted: Callable[[], OutputContents],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that commits the result of ``process_batch`` under each batch id, and periodically
        compacts all commits into the result of ``build_compacted``.

        After a failure Spark replays the last batch. If it is already committed, it runs only to update state. A
        commit from another writer must not be mistaken for this stream's own, or the batch's rows would be lost.
        """
        spark = output.spark
        checkpoint_dir = f"{output.folder}/stream"
        conflict_message = (
            f"{output.folder} holds commits that this stream did not make"
        )
        if not storage.exists(spark, checkpoint_dir) and output.numbers():
            raise FileExistsError(conflict_message)

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not storage.exists(spark, output.path(batch_id)):
                output.publish(
                    {
                        **process_batch(batch_df),
                        _BATCH_MARKER: lambda path: storage.write_file(
                            spark, path, b""
                        ),
                    },
                    batch_id,
                )
            elif storage.exists(spark, f"{output.path(batch_id)}/{_BATCH_MARKER}"):
                batch_df.write.format("noop").mode("append").save()
            else:
                raise FileExistsError(conflict_message)
            if len(output.unmerged()) >= self.merge_every:
                output.merge(build_compacted())

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .trigger(**trigger)
            .foreachBatch(commit_batch)
        )
        with session_defaults(
            spark, _STATE_STORE_SETTINGS | _get_state_partition_settings(spark)
        ):
            return writer.start(checkpointLocation=checkpoint_dir)


@dataclass(frozen=True)
class StreamConfig:
    """Input configuration for a streaming job.

    With ``inbox_dir`` the job processes the files there, and keeps polling for more if ``interval`` is also set.
    Otherwise it backfills from the stored log in about ``deliveries`` micro-batches, or more if the size requires it.
    Log files are streamed in place. Only a log with too few files is repartitioned first, and only once.
    """

    inbox_dir: str | None = None
    interval: str | None = None
    deliveries: int = 3

    def __post_init__(self) -> None:
        if self.deliveries < 1 or (self.interval and not self.inbox_dir):
            raise ValueError(
                "deliveries must be at least 1, and an interval needs an inbox_dir"
            )

    def run(
        self,
        start_query: Callable[[FileStreamSource], StreamingQuery],
        output: Output,
        input_dir: str,
        table: str,
    ) -> None:
        """Call ``start_query`` with the configured source and wait for the query to terminate."""
        source = (
            FileStreamSource(self.inbox_dir, self.interval)
            if self.inbox_dir
            else self._backfill(output, input_dir, table)
        )
        start_query(source).awaitTermination()

    def _backfill(self, output: Output, input_dir: str, table: str) -> FileStreamSource:
        spark = output.spark
        log_df = read_table(spark, input_dir, table)
        source_dir = (
            f"{storage.resolve_current_folder(spark, input_dir)}/{table}.parquet"
        )
        files = log_df.inputFiles()
        if len(files) < max(self.deliveries, 2):
            source_dir = f"{output.folder}/inbox"
            files = self._cut_up(
                log_df, f"{source_dir}/{storage.fingerprint_files(spark, files)}"
            )
        target_bytes = math.ceil(
            _FILE_SKEW_FACTOR * estimate_total_bytes(spark, files) / self.deliveries
        )
        return FileStreamSource(
            source_dir,
            bytes_per_batch=min(max(target_bytes, 1), FileStreamSource.bytes_per_batch),
        )

    def _cut_up(self, log_df: DataFrame, path: str) -> list[str]:
        """Rewrite the log as several files per micro-batch. Partitioning is round-robin, not by time or id."""
        spark = log_df.sparkSession
        if not storage.exists(spark, path):
            with storage.publishing(spark, path) as staging_dir:
                log_df.repartition(self.deliveries * _FILES_PER_DELIVERY).write.parquet(
                    staging_dir
                )
        return spark.read.schema(log_df.schema).parquet(path).inputFiles()


def _get_state_partition_settings(spark: SparkSession) -> dict[str, str]:
    """Choose the state partition count. It is fixed at first start, and each partition adds overhead to every batch.

    Use one partition per core, but at least Spark's default of 200 on a cluster, which may scale out later.
    """
    n_cores = spark.sparkContext.defaultParallelism
    return {
        "spark.sql.shuffle.partitions": str(
            n_cores if storage.is_local(spark) else max(n_cores, 200)
        )
    }
