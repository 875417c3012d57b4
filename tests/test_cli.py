"""Tests for the command-line interface."""

import pyarrow.parquet as pq
import pytest

from shelfmark import cli
from shelfmark.jobs import get_all_commands
from tests.support.tables import read_output_table


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)


def test_every_job_is_a_subcommand_with_a_description():
    help_text = cli.build_parser().format_help()
    assert all(
        name in help_text and job.__doc__ for name, job in get_all_commands().items()
    )


def test_passes_typed_options_to_job(awkward_dir, output_dir, tmp_path):
    options = "--train-size 10 --test-size 0.5 --by-category --height 6 --width 4 --grayscale --no-keep-ratio".split()
    dir_args = [
        "--input-dir",
        awkward_dir,
        "--output-dir",
        output_dir,
        "--result-dir",
        str(tmp_path / "result"),
    ]
    assert cli.main(["create_datasets", *dir_args, *options]) == 0
    summary = pq.read_table(tmp_path / "result").to_pandas().sum()
    assert summary["n_train"] == 10 and summary["n_test"] > 80
    processed_images = [
        row for row in read_output_table(output_dir, "images") if row["outcome"] == "ok"
    ]
    assert {
        (row["height"], row["width"], row["channels"]) for row in processed_images
    } == {(6, 4, 1)}


def test_prints_result_to_stdout(awkward_dir, capsys):
    assert (
        cli.main(
            [
                "search_pages",
                "--input-dir",
                awkward_dir,
                "--searches",
                "MOT",
                "#a/b",
                "--per-field",
                "1",
            ]
        )
        == 0
    )
    stdout = capsys.readouterr().out
    assert stdout.count("MOT|") == stdout.count("#a/b|") == 1


def test_invalid_input_exits_with_error_message(tmp_path, output_dir, capsys):
    assert (
        cli.main(
            [
                "create_datasets",
                "--input-dir",
                str(tmp_path),
                "--output-dir",
                output_dir,
            ]
        )
        == 1
    )
    assert "lacks features, targets, images" in capsys.readouterr().err
