"""Test data helpers for the corpus operators. All text is synthetic."""

from __future__ import annotations

from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMAS = {
    "documents": "doc_id bigint, text string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """_lexicon_entries _range _salt _text_key code digest error first_id host kept key length n_words node
    position queue row rule score segment size start trees vector verdict weights whitened words""".split()

_SYLLABLES = "ba ke li mo nu ra se ti vo zu é ñi".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words, in which short words recur most often."""
    rng = Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Build documents with null, empty, blank and long texts, unusual characters, null ids, and duplicate ids and rows."""
    texts = [
        *(
            None,
            None,
            "",
            " \t\r\n\x0b\x0c",
            "?!",
            "one",
            "ONE",
            "one two\nthree",
            "é É \x00 \x1c\xa0  😀 İ ß",
        ),
        *(
            "x" * 70_000,
            "x" * 69_999 + "y",
            "la " * 3000,
            generate_text(1, 30_000),
            "a\n\na\n \n \nb\na\r\n",
        ),
    ]
    duplicate = (900, generate_text(2, 80))
    return [
        *enumerate(texts, 800),
        duplicate,
        duplicate,
        (900, generate_text(3, 80)),
        (None, generate_text(4, 80)),
        (None, None),
    ]


def make_invalid_embeddings(n_dims: int) -> list[tuple]:
    """Build vectors that are null, empty, the wrong length, or contain a null, NaN or infinity; all ids are negative."""
    invalid_vectors = (
        [value, *[0.5] * (n_dims - 1)]
        for value in (None, float("nan"), float("inf"), float("-inf"))
    )
    return [
        (-10 - n, vector, 1)
        for n, vector in enumerate([None, [], [0.5] * (n_dims + 1), *invalid_vectors])
    ]


def table(spark, name, rows, n_partitions=3):
    """Create a multi-partition DataFrame with extra columns that collide with the operators' internal names."""
    rows = spark.createDataFrame(_to_arrow(name, rows), SCHEMAS[name]).repartition(
        n_partitions
    )
    return rows.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def write(data_dir, **tables) -> str:
    for name, rows in tables.items():
        pq.write_table(_to_arrow(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def load(data_dir, name) -> list[tuple]:
    columns = [column.split()[0] for column in SCHEMAS[name].split(", ")]
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{data_dir}/{name}.parquet", columns=columns
        ).to_pylist()
    ]


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _to_arrow(name, rows) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
