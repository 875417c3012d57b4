"""Seeded, stratified train/test splits with exact row counts per category.

Within each category, rows are ordered by a hash of their id and assigned to train first, then to test. Only
the hash thresholds at the end of each split need to be computed: a histogram identifies the small bucket that
contains each threshold, and only those buckets are sorted. Rows are then assigned by comparing against the
thresholds, which needs no shuffle regardless of class imbalance.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_contains,
    col,
    explode,
    get,
    lit,
    row_number,
    shiftright,
    when,
    xxhash64,
)

from shelfmark.categories import Categories
from shelfmark.errors import SplitSizeError
from shelfmark.functions.columns import typed_literal

DEFAULT_SEED = 42
TRAIN = "train"
TEST = "test"
REMAINING = "remaining"

_BUCKET_BITS = 12


@dataclass(frozen=True)
class _CategoryAllocation:
    """A category's split sizes, and its maximum hash in train and in train plus test (None if empty)."""

    train_rows: int
    test_rows: int
    train_end: int | None
    test_end: int | None


@dataclass(frozen=True)
class Split:
    """A stratified split that can be applied to any projection of the rows it was computed from."""

    categories: Categories
    seed: int
    shares: tuple[_CategoryAllocation, ...]

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add a ``split_name`` column with each row's assigned split."""
        allocation = self._share()
        row_hash = _sampling_hash(self.seed)
        split_name = when(row_hash <= allocation["train_end"], TRAIN).when(
            row_hash <= allocation["test_end"], TEST
        )
        return rows.withColumn("split_name", split_name.otherwise(REMAINING))

    def with_places(self, rows: DataFrame) -> DataFrame:
        """Add the split sizes of each row's category as ``class_train_rows`` and ``class_test_rows``."""
        sizes = self._share()
        return rows.withColumns(
            {
                "class_train_rows": sizes["train_rows"],
                "class_test_rows": sizes["test_rows"],
            }
        )

    def _share(self) -> Column:
        allocations = typed_literal(
            [asdict(allocation) for allocation in self.shares],
            "array<struct<train_rows:bigint,test_rows:bigint,train_end:bigint,test_end:bigint>>",
        )
        return get(allocations, self.categories.ordinal_of(col("prdtypecode")))


def build_stratified_split(
    labelled: DataFrame,
    categories: Categories,
    train_size: float = 0.8,
    test_size: float | None = None,
    seed: int = DEFAULT_SEED,
) -> Split:
    """Build a stratified split of rows with a unique ``row_id`` and a known ``prdtypecode``.

    Float sizes are fractions and integer sizes are row counts. The test set defaults to all rows not in train.
    """
    hashes = labelled.select(
        categories.ordinal_of(col("prdtypecode")).alias("ordinal"),
        _sampling_hash(seed).alias("draw"),
        (
            shiftright(_sampling_hash(seed), 64 - _BUCKET_BITS)
            + (1 << _BUCKET_BITS - 1)
        ).alias("bucket"),
    )
    histogram = _histogram(hashes, len(categories.codes))
    category_sizes = dict(zip(categories.codes, histogram.sum(axis=1).tolist()))
    n_train, n_test = split_sizes(sum(category_sizes.values()), train_size, test_size)
    train_counts = apportion(n_train, category_sizes)
    test_counts = apportion(
        n_test,
        {code: size - train_counts[code] for code, size in category_sizes.items()},
    )
    boundary_ranks = [
        (train_counts[code], train_counts[code] + test_counts[code])
        for code in categories.codes
    ]
    thresholds = _hashes_at_ranks(hashes, histogram, boundary_ranks)
    allocations = (
        _CategoryAllocation(
            lower,
            upper - lower,
            thresholds.get((ordinal, lower)),
            thresholds.get((ordinal, upper)),
        )
        for ordinal, (lower, upper) in enumerate(boundary_ranks)
    )
    return Split(categories, seed, tuple(allocations))


def split_sizes(
    n_rows: int, train_size: float, test_size: float | None
) -> tuple[int, int]:
    """Return the train and test row counts. Fractional sizes round down for train and up for test."""
    for size in (train_size, test_size):
        if size is not None and not 0 <= size <= (
            1 if isinstance(size, float) else math.inf
        ):
            raise SplitSizeError(
                f"{size} is neither a share from 0 to 1 nor a number of rows"
            )
    n_train = math.floor(_exact_rows(train_size, n_rows))
    n_test = (
        max(n_rows - n_train, 0)
        if test_size is None
        else math.ceil(_exact_rows(test_size, n_rows))
    )
    if n_train + n_test > n_rows:
        raise SplitSizeError(
            f"{n_train} train and {n_test} test rows exceed the {n_rows} labelled listings"
        )
    return n_train, n_test


def apportion(n_rows: int, sizes: Mapping[int, int]) -> dict[int, int]:
    """Allocate ``n_rows`` in proportion to ``sizes`` by the largest remainder method. Ties go to lower codes."""
    total = sum(sizes.values()) or 1
    allocated = {code: n_rows * size // total for code, size in sizes.items()}
    codes_by_remainder = sorted(
        sizes, key=lambda code: (-(n_rows * sizes[code] % total), code)
    )
    for code in codes_by_remainder[: n_rows - sum(allocated.values())]:
        allocated[code] += 1
    return allocated


def _exact_rows(size: float, n_rows: int) -> Fraction:
    return Fraction(str(size)) * n_rows if isinstance(size, float) else Fraction(size)


def _sampling_hash(seed: int) -> Column:
    """Hash ``row_id``. For a fixed seed, xxhash64 is one-to-one on 64-bit ids, so there are no collisions."""
    return xxhash64(lit(seed).cast("bigint"), col("row_id").cast("bigint"))


def _histogram(hashes: DataFrame, n_categories: int) -> np.ndarray:
    counts = hashes.groupBy("ordinal", "bucket").count().toArrow()
    if counts["ordinal"].null_count:
        raise ValueError("only listings with a known prdtypecode can be split")
    histogram = np.zeros((n_categories, 1 << _BUCKET_BITS), dtype=np.int64)
    histogram[counts["ordinal"].to_numpy(), counts["bucket"].to_numpy()] = counts[
        "count"
    ].to_numpy()
    return histogram


def _hashes_at_ranks(
    hashes: DataFrame, histogram: np.ndarray, ranks: list[tuple[int, int]]
) -> dict[tuple[int, int], int]:
    """Return the hashes at each category's 1-based ``ranks``, keyed by ``(ordinal, rank)``."""
    bucket_offsets = histogram.cumsum(axis=1) - histogram
    locations = [
        [_locate_rank(offsets, rank) for rank in pair if rank]
        for offsets, pair in zip(bucket_offsets, ranks)
    ]
    targets = get(
        typed_literal(
            locations, "array<array<struct<rank:bigint,bucket:bigint,place:bigint>>>"
        ),
        "ordinal",
    )
    matches = (
        hashes.filter(array_contains(targets["bucket"], col("bucket")))
        .withColumn(
            "place",
            row_number().over(Window.partitionBy("ordinal", "bucket").orderBy("draw")),
        )
        .withColumn("sought", explode(targets))
        .filter("sought.bucket = bucket AND sought.place = place")
        .select("ordinal", "sought.rank", "draw")
    )
    return {(ordinal, rank): row_hash for ordinal, rank, row_hash in matches.collect()}


def _locate_rank(bucket_offsets: np.ndarray, rank: int) -> dict[str, int]:
    bucket = int(np.searchsorted(bucket_offsets, rank)) - 1
    return {"rank": rank, "bucket": bucket, "place": rank - int(bucket_offsets[bucket])}
