"""Storage utilities for the cluster's shared file system.

Paths use the Hadoop FileSystem API, so any URI scheme that Spark can read is supported. Caller-supplied paths are
never deleted or overwritten: results are published as numbered commits instead.
"""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from functools import partial
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfmark.errors import MissingDataError

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Maps each output name to a DataFrame (written as Parquet) or a writer function that takes the output path.
OutputContents = Mapping[str, DataFrame | Callable[[str], None]]


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _get_file_status(spark: SparkSession, uri: str) -> JavaObject:
    fs, hadoop_path = _resolve_path(spark, getattr(spark._jvm, "java.net.URI")(uri))
    return fs.getFileStatus(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def absolute(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, which is independent of the working directory."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_file_size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given its URI from ``DataFrame.inputFiles``."""
    return _get_file_status(spark, uri).getLen()


def fingerprint_files(spark: SparkSession, uris: Iterable[str]) -> str:
    """Hash the URIs, sizes and modification times of files from ``DataFrame.inputFiles``."""
    statuses = {uri: _get_file_status(spark, uri) for uri in sorted(uris)}
    metadata = [
        (uri, status.getLen(), status.getModificationTime())
        for uri, status in statuses.items()
    ]
    return hashlib.sha256(repr(metadata).encode()).hexdigest()[:16]


def list_numeric_suffixes(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Return the sorted, distinct numbers after ``prefix`` in a folder's entry names, or [] if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    statuses = fs.listStatus(
        hadoop_path,
        getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(f"{prefix}[0-9]*"),
    )
    suffixes = (status.getPath().getName().removeprefix(prefix) for status in statuses)
    return sorted({int(re.match("[0-9]+", suffix)[0]) for suffix in suffixes})


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small new file without the overhead of a Spark job."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read a small file without the overhead of a Spark job."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not exist yet."""
    fs, target_path = _resolve_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.exists(target_path.getParent()):
        fs.mkdirs(target_path.getParent())
    if not fs.rename(_resolve_path(spark, source)[1], target_path):
        raise OSError(f"could not rename {source} to {target}")


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path next to ``path``, and rename it to ``path`` if the block succeeds."""
    staging_path = f"{path.rsplit('/', 1)[0]}/_pending-{uuid.uuid4().hex}"
    yield staging_path
    move(spark, staging_path, path)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session is running in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory used for intermediate data.

    It must be configured on a cluster. In local mode, it defaults to a temporary directory.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise MissingDataError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="shelfmark-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a scratch folder under the checkpoint directory and mark it for deletion when the application exits."""
    fs, hadoop_path = _resolve_path(
        spark, f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"
    )
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage, so that it survives executor loss without being recomputed."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame, purpose: str) -> DataFrame:
    """Like ``materialize``, but write compressed Parquet. Use for large tables or to benefit from column pruning."""
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, purpose)}/rows"
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions as concurrent Spark jobs, so that small ones do not leave the cluster idle."""
    if len(actions) == 1:
        return [actions[0]()]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def write_all(spark: SparkSession, folder: str, contents: OutputContents) -> None:
    """Write all outputs in ``contents`` to a folder concurrently."""
    writers = {
        name: item.write.parquet if isinstance(item, DataFrame) else item
        for name, item in contents.items()
    }
    run_concurrently(
        spark, *(partial(write, f"{folder}/{name}") for name, write in writers.items())
    )


@dataclass(frozen=True)
class Output:
    """An output folder of numbered commits, each atomic and immutable.

    Every write adds a commit. Use ``latest`` to read jobs that write full snapshots, and ``read_all`` for jobs that
    append. For ``read_all``, a compaction created by ``merge`` supersedes all commits it covers. Only one job may
    write to a folder at a time.
    """

    spark: SparkSession
    folder: str

    @classmethod
    def at(cls, spark: SparkSession, folder: str | None) -> Output:
        """Open the output in ``folder``, or in a new scratch folder if none is given."""
        return cls(spark, folder or create_scratch_folder(spark, "output"))

    def numbers(self) -> list[int]:
        """Return the existing commit numbers in ascending order."""
        return list_numeric_suffixes(self.spark, self.folder, "commit-")

    def commit(self, version: int | None = None) -> AbstractContextManager[str]:
        """Yield a staging folder for commit ``version``, which defaults to the next commit number."""
        if version is None:
            version = max(self.numbers(), default=-1) + 1
        return publishing(self.spark, self.path(version))

    def publish(self, contents: OutputContents, version: int | None = None) -> Output:
        """Write ``contents`` as a new commit."""
        with self.commit(version) as folder:
            write_all(self.spark, folder, contents)
        return self

    def latest(self) -> str:
        """Return the path of the latest commit."""
        versions = self.numbers()
        if not versions:
            raise MissingDataError(f"nothing has been published in {self.folder}")
        return self.path(versions[-1])

    def read_latest(self, table: str, schema: StructType | str) -> DataFrame:
        """Read a Parquet table from the latest commit."""
        return self.spark.read.schema(schema).parquet(f"{self.latest()}/{table}")

    def read_all(self, table: str, schema: StructType | str) -> DataFrame:
        """Read the rows appended to a Parquet table across all commits."""
        reader = self.spark.read.schema(schema).option(
            "ignoreInvalidPartitionPaths", True
        )
        return reader.parquet(*self.table_paths(table))

    def table_paths(self, table: str) -> list[str]:
        """Return a table's paths in the latest compaction and in each subsequent commit."""
        folders = [
            *map(self._merge_path, self._merges()[-1:]),
            *map(self.path, self.unmerged()),
        ]
        return [f"{folder}/{table}" for folder in folders]

    def unmerged(self) -> list[int]:
        """Return the numbers of the commits that have not been compacted yet."""
        last_merged = max(self._merges(), default=-1)
        return [version for version in self.numbers() if version > last_merged]

    def merge(self, contents: OutputContents) -> None:
        """Publish ``contents`` as a compaction of all existing commits, which are kept but skipped by ``read_all``."""
        with publishing(self.spark, self._merge_path(self.numbers()[-1])) as folder:
            write_all(self.spark, folder, contents)

    def path(self, version: int) -> str:
        """Return the path of commit ``version``."""
        return f"{self.folder}/commit-{version:06d}"

    def _merges(self) -> list[int]:
        return list_numeric_suffixes(self.spark, self.folder, "merged-")

    def _merge_path(self, version: int) -> str:
        return f"{self.folder}/merged-{version:06d}"


def resolve_current_folder(spark: SparkSession, folder: str) -> str:
    """Return the latest commit's path if ``folder`` is a versioned output, otherwise ``folder`` itself."""
    output = Output(spark, folder)
    return output.latest() if output.numbers() else folder
