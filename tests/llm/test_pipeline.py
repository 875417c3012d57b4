"""Test the pipeline end to end on injected bad records, all jobs on empty tables, and the CLI."""

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from shelfmark import cli
from shelfmark.llm.jobs import JOBS
from shelfmark.sources.storage import materialize_as_parquet
from tests.llm import plain
from tests.llm.rows import SCHEMAS, generate_text, table, write
from tests.support.ahead import submit_checks
from tests.support.compare import assert_rows, records

ENTRY_POINTS = {"pipeline": corpus_pipeline.run, **JOBS}


def test_each_stage_removes_only_its_target_rows(spark, tmp_path):
    # The low-quality and toxic texts are synthetic test data.
    clean_rows = [(n, generate_text(n, 120)) for n in range(150)] + [
        (None, generate_text(150, 9000))
    ]
    benchmark_text = generate_text(999, 30)
    bad_rows_by_stage = {
        "quality": [
            (200, None),
            (201, ""),
            *((n, generate_text(n, 90).replace(" ", " | ")) for n in range(202, 215)),
        ],
        "toxicity": [
            (n, f"{generate_text(n, 50)} idiot {generate_text(n * n, 50)} scum trash")
            for n in range(300, 330)
        ],
        "near_duplicates": [
            clean_rows[0],
            (400, clean_rows[1][1]),
            (401, f"{clean_rows[2][1]} ba ke"),
        ],
        "decontamination": [
            (500, f"{generate_text(500, 100)} {benchmark_text}"),
            (3, f"{benchmark_text} {generate_text(501, 100)}"),
        ],
    }
    labels = [(n, 1, int(n >= 300)) for n in (*range(0, 150, 2), *range(300, 330, 2))]
    input_dir = write(tmp_path, labels=labels, benchmark=[(1, benchmark_text)])
    documents_df = table(
        spark, "documents", sum(bad_rows_by_stage.values(), clean_rows)
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize_as_parquet(
            stage(spark, documents_df, input_dir), name
        )
        del bad_rows_by_stage[name]
        assert filtered_df.dtypes == documents_df.dtypes
        assert_rows(
            (documents_df := filtered_df).select("doc_id", "text"),
            sum(bad_rows_by_stage.values(), clean_rows),
        )
    tokenized_rows = records(corpus_pipeline.tokenize(spark, documents_df, input_dir))
    assert {row["doc_id"]: row["decoded_sha256"] for row in tokenized_rows} == {
        n: plain.sha256(text) for n, text in clean_rows
    }
    assert all(
        len(np.frombuffer(row["token_ids"], "<u4")) == row["n_tokens"] > 0
        for row in tokenized_rows
    )


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    input_dir = write(tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, []))
    yield from submit_checks(
        request, lambda name: ENTRY_POINTS[name](spark, input_dir).collect()
    )


@pytest.mark.parametrize("name", ENTRY_POINTS)
def test_empty_tables_produce_no_rows(results, name):
    assert results[name].result() == []


def test_jobs_run_as_cli_subcommands(spark, supplied_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    args = [
        "judge_urls",
        "--input-dir",
        supplied_dir,
        "--result-dir",
        str(tmp_path / "result"),
    ]
    assert cli.main([*args, "--allow", "org/", "--block", "com/", "net/"], JOBS) == 0
    assert set(pq.read_table(tmp_path / "result")["rule"].to_pylist()) == {
        "org/",
        "com/",
        "net/",
    }
