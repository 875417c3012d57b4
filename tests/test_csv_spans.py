"""Tests for reading a single CSV file in parallel. All data, including the malformed files, is synthetic."""

import csv
import io
import itertools
from random import Random

import pytest
from pyspark.sql.functions import spark_partition_id

from shelfmark.errors import SchemaError
from shelfmark.plans.datasets import locate_records, read_byte_range
from shelfmark.sources import csv_spans
from shelfmark.sources.csv_spans import CsvSpans
from shelfmark.sources.datasets import Dataset
from tests.support.compare import assert_rows, records
from tests.support.tables import load

HEADER = ",designation,description,productid,imageid"


def to_csv_line(row, line_ending):
    buffer = io.StringIO()
    csv.writer(buffer).writerow(row)
    return (buffer.getvalue().removesuffix("\r\n") + line_ending).encode()


def write_file(path, rows, line_ending="\n", prefix=""):
    """Write rows as CSV and return the expected records, with empty strings as null and byte and line positions."""
    lines = [
        (prefix + HEADER + line_ending).encode(),
        *(to_csv_line(row, line_ending) for row in rows),
    ]
    path.write_bytes(b"".join(lines))
    sizes = list(map(len, lines))
    n_lines = [line.count(b"\n") for line in lines]
    positions = zip(
        itertools.accumulate(sizes),
        sizes[1:],
        (n + 1 for n in itertools.accumulate(n_lines)),
        n_lines[1:],
    )
    return [
        (*(None if cell == "" else cell for cell in row), *position)
        for row, position in zip(rows, positions)
    ]


@pytest.fixture(scope="module")
def rows():
    rng = Random(0)
    tokens = [
        '"',
        '""',
        ",",
        "\n",
        "\r\n",
        "\r",
        "\\",
        " ",
        "é",
        "\0",
        "﻿",
        "N/A",
        "\n7,a,b,1,2\n",
    ]
    texts = [
        "".join(rng.choices(tokens, k=rng.choice([0, 1, 2, 6, 40]))) for _ in range(240)
    ]
    ids = rng.sample(range(-5, 500), 120)
    return [
        (row_id, texts[n], texts[-n], rng.choice([None, 2**40]), n or None)
        for n, row_id in enumerate(ids)
    ]


@pytest.mark.parametrize(
    ("n_bytes", "ending", "opening"), [(1, "\n", ""), (7, "\r\n", "﻿"), (999, "\n", "")]
)
def test_reads_records_across_split_boundaries(
    spark, tmp_path, monkeypatch, rows, n_bytes, ending, opening
):
    monkeypatch.setattr(csv_spans, "_STRETCHES_PER_PERIOD", 3)
    expected = write_file(tmp_path / "X 1%.csv", rows, ending, opening)
    assert_rows(
        read_byte_range(spark, str(tmp_path / "X 1%.csv"), stretch_bytes=n_bytes),
        expected,
    )


def test_range_reads_filter_by_start_offset_and_cache_spans_per_file_version(
    spark, tmp_path, monkeypatch, rows
):
    csv_path = tmp_path / "X.csv"
    spans_dir = str(tmp_path / "spans")
    expected = write_file(csv_path, rows)
    assert_rows(
        locate_records(spark, str(csv_path), spans_dir, 300),
        [(row[0], *row[5:]) for row in expected],
    )
    with monkeypatch.context() as patch:
        patch.delattr(csv_spans, "_spans")
        for start, stop in itertools.pairwise(
            [0, 5, expected[9][5], expected[9][5] + 1, 3001, 10**9]
        ):
            rows_in_range = [row for row in expected if start <= row[5] < stop]
            assert_rows(
                read_byte_range(spark, str(csv_path), start, stop, spans_dir),
                rows_in_range,
            )
    updated_rows = write_file(csv_path, rows[:0:-1])
    assert_rows(
        read_byte_range(spark, str(csv_path), spans_dir=spans_dir), updated_rows
    )


def test_skips_blank_lines_and_allows_missing_trailing_newline(spark, tmp_path):
    (tmp_path / "X.csv").write_bytes(
        f'{HEADER}\n\n1,"",b,3.0,\n\r\n2,,"c\n",,"4"'.encode()
    )
    expected = [
        (1, None, "b", 3, None, 44, 12, 3, 1),
        (2, None, "c\n", None, 4, 58, 12, 5, 1),
    ]
    assert_rows(
        read_byte_range(spark, str(tmp_path / "X.csv"), stretch_bytes=4), expected
    )


def test_parallel_read_of_large_file_matches_single_task_read(
    spark, input_dir, tmp_path, monkeypatch
):
    write_file(
        tmp_path / "X.csv",
        [tuple(row.values()) for row in load(input_dir, "product_features")],
    )
    serial_df = Dataset.open(spark, str(tmp_path)).features
    monkeypatch.setattr(csv_spans, "STRETCH_BYTES", 2000)
    monkeypatch.setattr(csv_spans, "TASK_BYTES", 50_000)
    parallel_df = Dataset.open(spark, str(tmp_path)).features
    assert parallel_df.dtypes == serial_df.dtypes
    assert_rows(parallel_df, (tuple(row.values()) for row in records(serial_df)))
    n_serial, n_parallel = (
        df.select(spark_partition_id()).distinct().count()
        for df in (serial_df, parallel_df)
    )
    assert n_serial == 1 and n_parallel >= 4


@pytest.mark.parametrize(
    "record",
    ['1,"27" screen",b,1,2', '1,"a"b,c,1,2', '1,a,"unclosed,1,2', "1,a\rb,c,1,2"],
)
def test_detects_malformed_files(spark, tmp_path, record):
    (tmp_path / "X.csv").write_bytes(f"{HEADER}\n{record}\n2,a,b,1,2\n".encode())
    assert not CsvSpans.find(spark, str(tmp_path / "X.csv"), 3).are_regular()


def test_quotes_in_unquoted_fields_are_literal_in_serial_and_parallel_reads(
    spark, tmp_path, monkeypatch, rows
):
    rng = Random(1)
    tokens = ['"', '""', '"""', " ", "x"]
    titles = [
        rng.choice("7 ") + "".join(rng.choices(tokens, k=rng.randrange(5)))
        for _ in rows
    ]
    lines = [
        f"{row[0]},{title},".encode() + to_csv_line(row[2:], "\n")
        for row, title in zip(rows, titles)
    ]
    (tmp_path / "X.csv").write_bytes(
        f"{HEADER}\n".encode() + b"".join(lines).replace(b"\r", b"").replace(b"\0", b"")
    )
    serial_rows = [
        tuple(row.values())
        for row in records(Dataset.open(spark, str(tmp_path)).features)
    ]
    monkeypatch.setattr(csv_spans, "STRETCH_BYTES", 3)
    monkeypatch.setattr(csv_spans, "TASK_BYTES", 1000)
    monkeypatch.setattr(csv_spans, "_STRETCHES_PER_PERIOD", 50)
    parallel_df = Dataset.open(spark, str(tmp_path)).features
    assert [row[1] for row in serial_rows] == titles
    assert_rows(parallel_df, serial_rows)
    assert parallel_df.select(spark_partition_id()).distinct().count() >= 4


@pytest.mark.parametrize("n_bytes", [1, 2, 3, 5, 64])
def test_parsing_matches_csv_module_on_random_input(n_bytes):
    rng, n_valid = Random(n_bytes), 0
    for _ in range(150):
        text = '"h\n"\n' + "".join(
            rng.choices(['"', '"', ",", "\n", "\r\n", "a"], k=rng.randrange(16))
        )
        content = (rng.choice(["", "\ufeff"]) + text).encode()
        ranges = itertools.pairwise([*range(0, len(content), n_bytes), len(content)])
        scans = [
            csv_spans._scan_byte_range(
                "", len(content), a, b, content[max(a - 3, 0) : b + 1]
            )
            for a, b in ranges
        ]
        spans = list(
            csv_spans._iter_group_spans(list(csv_spans._resolve_entry_cursors(scans)))
        )
        try:
            expected = [
                [*map(str.encode, row)]
                for row in csv.reader(io.StringIO(text, ""), strict=True)
                if row
            ]
        except csv.Error:
            assert not spans[-1]["is_regular"], text
            continue
        batches = [
            csv_spans._parse_records(
                content[span["start"] : span["stop"]], span["start"], 0
            )
            for span in spans
        ]
        assert spans[-1]["is_regular"], text
        assert [
            row for batch in batches for row in batch["cells"].to_pylist()
        ] == expected, text
        n_valid += 1
    assert n_valid > 50


def test_malformed_quoting_falls_back_to_single_task_and_fails_locate_records(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_spans, "STRETCH_BYTES", 4)
    monkeypatch.setattr(csv_spans, "TASK_BYTES", 16)
    (tmp_path / "X.csv").write_text(f'{HEADER}\n1,"27"x screen,b,1,2\n2,"a\nb",c,1,2\n')
    assert_rows(
        Dataset.open(spark, str(tmp_path)).features,
        [(1, '"27"x screen', "b", 1, 2), (2, "a\nb", "c", 1, 2)],
    )
    with pytest.raises(SchemaError, match="stray quotes"):
        locate_records(spark, str(tmp_path / "X.csv"))


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        ("a,b\n", "the header 'a,b'"),
        (f"{HEADER}\n1,a,b,2\n", "not have 5 cells"),
        (f"{HEADER}\nx,a,b,1,2\n", "cell 1"),
    ],
)
def test_rejects_schema_mismatch(spark, tmp_path, content, complaint):
    (tmp_path / "X.csv").write_text(content)
    with pytest.raises(Exception, match=complaint):
        locate_records(spark, str(tmp_path / "X.csv")).collect()
