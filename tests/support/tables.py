"""Helpers for reading and writing the service's tables without Spark."""

from __future__ import annotations

import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfmark.sources.tables import TABLE_SCHEMAS, to_ddl


def write_tables(directory: Path, **tables: list[dict]) -> str:
    """Write each keyword argument as a Parquet table of that name, filling missing columns with null."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(to_ddl(TABLE_SCHEMAS[name])))
        pq.write_table(
            pa.Table.from_pylist(rows, schema), directory / f"{name}.parquet"
        )
    return str(directory)


def load(directory: str, name: str) -> list[dict]:
    """Read a Parquet table as a list of dictionaries."""
    return pq.read_table(f"{directory}/{name}.parquet").to_pylist()


def list_commits(output_dir: str) -> list[Path]:
    """List the commit directories in ``output_dir``, oldest first."""
    return sorted(Path(output_dir).glob("commit-*"))


def read_output_table(output_dir: str, name: str) -> list[dict]:
    """Read a Parquet table from the latest commit."""
    return pq.read_table(list_commits(output_dir)[-1] / name).to_pylist()


def read_output_json_lines(output_dir: str, name: str) -> list[dict]:
    """Read a directory of JSON Lines part files from the latest commit."""
    parts = (list_commits(output_dir)[-1] / name).glob("part-*")
    return [
        json.loads(line) for part in parts for line in part.read_bytes().splitlines()
    ]


def snapshot_files(directory: str | Path) -> dict[Path, bytes]:
    """Snapshot the contents of every file under ``directory`` so that later changes can be detected."""
    return {
        path: path.read_bytes() for path in Path(directory).rglob("*") if path.is_file()
    }
