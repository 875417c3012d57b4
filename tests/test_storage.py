"""Tests for versioned output commits and intermediate data locations."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from shelfmark.errors import MissingDataError
from shelfmark.session import session_defaults
from shelfmark.sources import storage
from shelfmark.sources.storage import Output


def test_failed_commit_is_not_visible_and_its_version_is_reused(spark, output_dir):
    output = Output(spark, output_dir)
    with pytest.raises(RuntimeError), output.commit() as folder:
        spark.range(5).write.parquet(f"{folder}/rows")
        raise RuntimeError("stopped on purpose")
    assert output.read_all("rows", "id bigint").isEmpty()
    with pytest.raises(MissingDataError):
        output.latest()
    for n_rows in (2, 3):
        with output.commit() as folder:
            spark.range(n_rows).write.parquet(f"{folder}/rows")
    assert output.numbers() == [0, 1]
    assert (
        output.read_latest("rows", "id bigint").count(),
        output.read_all("rows", "id bigint").count(),
    ) == (3, 5)


def test_existing_commit_cannot_be_overwritten(spark, output_dir):
    output = Output(spark, output_dir)
    with output.commit(7) as folder:
        storage.write_file(spark, f"{folder}/note", b"first")
    with pytest.raises(FileExistsError), output.commit(7) as folder:
        storage.write_file(spark, f"{folder}/note", b"second")
    assert Path(output.latest(), "note").read_bytes() == b"first"


def test_scratch_folders_are_created_under_shared_folder(spark):
    shared_folder = storage.absolute(spark, storage.get_shared_folder(spark))
    assert storage.create_scratch_folder(spark, "trial").startswith(
        f"{shared_folder}/trial-"
    )


def test_cluster_requires_checkpoint_dir():
    def make_fake_session(conf):
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda _: None,
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        storage.get_shared_folder(
            make_fake_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(MissingDataError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(make_fake_session({}))


def test_session_defaults_respect_user_config_and_revert_on_exit(spark):
    user_set_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.maxConcurrentOutputFileWriters"
    with session_defaults(spark, {user_set_key: "99", unset_key: "5"}):
        assert (spark.conf.get(user_set_key), spark.conf.get(unset_key)) == ("8", "5")
    assert spark.conf.get(unset_key) == "0"
