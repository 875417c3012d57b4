"""Read and write dataset folders containing product listing features, targets and images.

Three input layouts are supported:

* Parquet tables: ``product_features.parquet``, ``product_targets.parquet`` and ``product_images.parquet``;
* CSV files: ``X.csv``, ``y.csv`` and ``images``;
* a built dataset: ``X_train.csv``, ``X_test.csv``, ``y_train.csv``, ``y_test.csv`` and ``images``.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    regexp_replace,
    when,
)

from shelfmark.categories import Categories
from shelfmark.errors import MissingDataError, SchemaError
from shelfmark.functions.columns import empty_if_null
from shelfmark.operators.split import TEST, TRAIN
from shelfmark.sources import storage
from shelfmark.sources.csv import csv_writer, read_csv, read_typed_records
from shelfmark.sources.csv_spans import POSITION_COLUMNS, CsvSpans
from shelfmark.sources.pictures import read_images
from shelfmark.sources.tables import (
    TABLE_SCHEMAS,
    to_ddl,
    estimate_total_bytes,
    read_categories,
    read_table,
)

# Strings treated as missing values in the product CSV files.
NA_VALUES = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Image chunk size: small enough to broadcast a chunk's file names and to recompute it cheaply.
CHUNK_BYTES = 64 << 30

_ID_COLUMNS = ("productid", "imageid")
_FEATURE_COLUMNS = dict.fromkeys(("designation", "description", *_ID_COLUMNS), "string")
_LAYOUTS = {
    "features": (
        ["product_features.parquet"],
        ["X.csv"],
        ["X_train.csv", "X_test.csv"],
    ),
    "targets": (["product_targets.parquet"], ["y.csv"], ["y_train.csv", "y_test.csv"]),
    "images": (["product_images.parquet"], ["images"]),
}


@dataclass(frozen=True)
class Dataset:
    """A dataset folder whose parts are loaded lazily on first access."""

    spark: SparkSession
    folder: str
    images_folder: str

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str, images_folder: str | None = None
    ) -> Dataset:
        """Open the dataset in a folder, using the latest commit if the folder is a versioned output.

        Set ``images_folder`` to read the images from a different dataset folder.
        """
        resolved = storage.resolve_current_folder(spark, folder)
        return cls(
            spark,
            resolved,
            (
                storage.resolve_current_folder(spark, images_folder)
                if images_folder
                else resolved
            ),
        )

    def missing_parts(self) -> list[str]:
        """Return which of 'features', 'targets' and 'images' are missing."""
        return [part for part in _LAYOUTS if self._files_of(part) is None]

    @cached_property
    def categories(self) -> Categories:
        """The categories used to validate targets."""
        return read_categories(self.spark, self.folder)

    @cached_property
    def features(self) -> DataFrame:
        """Product features, with one row per listing."""
        return self._read("features", _read_feature_file)

    @cached_property
    def targets(self) -> DataFrame:
        """Manually labeled category codes, keyed by ``row_id``. Built datasets also include ``split_name``."""
        return self._read("targets", _read_target_file)

    @cached_property
    def images(self) -> DataFrame:
        """Images and their backbone features, keyed by ``file_name``."""
        if self._require("images") == ["images"]:
            return read_images(self.spark, f"{self.images_folder}/images")
        return read_table(self.spark, self.images_folder, "product_images")

    @property
    def has_prepared_images(self) -> bool:
        """Whether the images come from a built dataset, in which case they must not be cropped again."""
        return storage.exists(self.spark, f"{self.images_folder}/X_train.csv")

    def image_chunks(self, chunk_bytes: int = CHUNK_BYTES) -> Iterator[DataFrame]:
        """Yield the images in one or more chunks, read from disjoint file sets of about ``chunk_bytes`` each."""
        files = sorted(self.images.inputFiles())
        n_chunks = min(
            math.ceil(estimate_total_bytes(self.spark, files) / chunk_bytes), len(files)
        )
        if n_chunks <= 1:
            yield self.images
            return
        paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(file)) for file in files]
        for chunk_index in range(n_chunks):
            yield read_images(self.spark, *paths[chunk_index::n_chunks])

    def backbones(self, extracted_folder: str | None = None) -> DataFrame:
        """Return ``file_name`` and ``backbone`` from ``extracted_folder`` if given, otherwise from the images."""
        if extracted_folder is None:
            return self.images.select("file_name", "backbone")
        return read_table(self.spark, extracted_folder, "image_backbones")

    def locations(self, part: str) -> dict[str, str]:
        """Map each split to the fully qualified source path of its 'features', 'targets' or 'images'."""
        folder = self.images_folder if part == "images" else self.folder
        names = self._require(part)
        paths = [storage.absolute(self.spark, f"{folder}/{name}") for name in names]
        return {TRAIN: paths[0], TEST: paths[-1]}

    def _files_of(self, part: str) -> list[str] | None:
        folder = self.images_folder if part == "images" else self.folder
        for names in _LAYOUTS[part]:
            if all(storage.exists(self.spark, f"{folder}/{name}") for name in names):
                return names
        return None

    def _require(self, part: str) -> list[str]:
        names = self._files_of(part)
        if names is None:
            raise MissingDataError(f"{self.folder} lacks {part}")
        return names

    def _read(
        self, part: str, read_file: Callable[[SparkSession, str], DataFrame]
    ) -> DataFrame:
        names = self._require(part)
        if names[0].endswith(".parquet"):
            return read_table(
                self.spark, self.folder, names[0].removesuffix(".parquet")
            )
        dfs = [read_file(self.spark, f"{self.folder}/{name}") for name in names]
        if len(dfs) == 1:
            return dfs[0]
        train_df, test_df = (
            df.withColumn("split_name", lit(name))
            for df, name in zip(dfs, (TRAIN, TEST))
        )
        return train_df.union(test_df)


def find_first_complete(*datasets: Dataset) -> Dataset:
    """Return the first dataset with no missing parts, e.g. to prefer the remaining data over the original."""
    errors = []
    for dataset in datasets:
        missing = dataset.missing_parts()
        if not missing:
            return dataset
        errors.append(f"{dataset.folder} lacks {', '.join(missing)}")
    raise MissingDataError("; ".join(errors))


def build_product_files(
    features: DataFrame, targets: DataFrame, suffix: str = ""
) -> storage.OutputContents:
    """Return writers for ``X{suffix}.csv`` and ``y{suffix}.csv``, with the row index as an unnamed first column."""
    return {
        f"{name}{suffix}.csv": csv_writer(
            df.select(*TABLE_SCHEMAS[table]).withColumnRenamed("row_id", "")
        )
        for name, df, table in (
            ("X", features, "product_features"),
            ("y", targets, "product_targets"),
        )
    }


def read_feature_records(
    spans: CsvSpans, start: int = 0, stop: int | None = None
) -> DataFrame:
    """Read the listings that start within a byte range of a features file, with raw text and position columns."""
    if not spans.are_regular():
        raise SchemaError(
            "the file has stray quotes or carriage returns, so its records cannot be told apart in parts"
        )
    df = read_typed_records(
        spans, _build_indexed_schema(_FEATURE_COLUMNS), start, stop
    ).toDF("row_id", *_FEATURE_COLUMNS, *POSITION_COLUMNS)
    return df.withColumns({name: _parse_id(col(name)) for name in _ID_COLUMNS})


def _build_indexed_schema(columns: dict[str, str]) -> str:
    return to_ddl({"``": "bigint", **columns})


def _read_indexed_csv(
    spark: SparkSession, path: str, columns: dict[str, str]
) -> DataFrame:
    return read_csv(
        spark,
        path,
        _build_indexed_schema(columns),
        spans_lines="string" in columns.values(),
    ).toDF("row_id", *columns)


def _read_target_file(spark: SparkSession, path: str) -> DataFrame:
    return _read_indexed_csv(spark, path, {"prdtypecode": "bigint"})


def _read_feature_file(spark: SparkSession, path: str) -> DataFrame:
    column_exprs = {
        name: (_parse_id if name in _ID_COLUMNS else _fill_missing_text)(col(name))
        for name in _FEATURE_COLUMNS
    }
    return _read_indexed_csv(spark, path, _FEATURE_COLUMNS).withColumns(column_exprs)


def _fill_missing_text(cell: Column) -> Column:
    """Replace nulls and ``NA_VALUES`` with an empty string."""
    return when(cell.isin(*NA_VALUES), "").otherwise(empty_if_null(cell))


def _parse_id(cell: Column) -> Column:
    """Parse an ID as a bigint, allowing the '.0' suffix that pandas writes for columns with missing values."""
    parsed = regexp_replace(cell, r"\.0\z", "").try_cast("bigint")
    return when(
        _fill_missing_text(cell) != "",
        coalesce(parsed, raise_error(concat(lit("not an id: "), cell))),
    )
