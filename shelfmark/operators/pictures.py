"""Trim, pad, resize and augment images stored in DataFrames.

An image is stored in four columns: ``height``, ``width``, ``channels`` and ``pixels``. Every operator is a narrow
transformation that streams rows through the task, so images are never shuffled and memory use stays bounded even
when a step enlarges them. Non-image columns pass through unchanged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfmark.functions import pixels
from shelfmark.functions.arrow import Batches, map_batches
from shelfmark.functions.images import is_valid_image, is_sound
from shelfmark.functions.pixels import MODEL_INPUT_SIZE

PICTURE_COLUMNS = ("height", "width", "channels", "pixels")
PICTURE_FIELDS = "height int, width int, channels int, pixels binary"

_BATCH_BYTES = 4 << 20

Fields = dict[str, Any]


@dataclass(frozen=True)
class PreprocessingConfig:
    """Preprocessing settings for image model input."""

    height: int = MODEL_INPUT_SIZE
    width: int = MODEL_INPUT_SIZE
    keep_ratio: bool = True
    grayscale: bool = False

    def resize(self, image: np.ndarray) -> np.ndarray:
        """Convert a trimmed image to the configured size and colour mode."""
        padded = pixels.pad(image)[1] if self.keep_ratio else image
        resized = pixels.resize_bicubic(padded, self.height, self.width)
        return pixels.to_gray(resized) if self.grayscale else resized

    @property
    def mean_names(self) -> tuple[str, ...]:
        """Names of the output columns that hold the channel means."""
        return (
            ("mean_gray",)
            if self.grayscale
            else ("mean_red", "mean_green", "mean_blue")
        )


def map_pictures(
    images: DataFrame,
    func: Callable[..., Fields],
    result_ddl: str,
    is_readable: Column | None = None,
    arguments: Sequence[str] = (),
) -> DataFrame:
    """Replace each row's image columns with the fields returned by ``func(image, *arguments)``.

    ``result_ddl`` is the schema of those fields, and any that ``func`` omits are null. ``func`` receives None for
    images that fail ``is_readable``, which defaults to ``is_sound()``.
    """
    result_schema = StructType.fromDDL(result_ddl)
    arrow_schema = to_arrow_schema(result_schema)
    passthrough_fields = [
        field for field in images.schema if field.name not in PICTURE_COLUMNS
    ]
    passthrough_names = [field.name for field in passthrough_fields]

    def process_batches(batches: Batches) -> Batches:
        for batch in batches:
            results = map(
                func,
                _iter_pictures(batch),
                *(batch[name].to_pylist() for name in arguments),
            )
            offset = 0
            for chunk in _chunks_by_size(results):
                passthrough_arrays = (
                    batch.slice(offset, len(chunk)).select(passthrough_names).columns
                )
                result_arrays = [
                    pa.array([row.get(field.name) for row in chunk], field.type)
                    for field in arrow_schema
                ]
                yield pa.RecordBatch.from_arrays(
                    passthrough_arrays + result_arrays,
                    passthrough_names + arrow_schema.names,
                )
                offset += len(chunk)

    validated_images = images.withColumn(
        "pixels",
        when(is_sound() if is_readable is None else is_readable, col("pixels")),
    )
    return map_batches(
        validated_images,
        process_batches,
        StructType(passthrough_fields + result_schema.fields),
    )


def picture_to_fields(image: np.ndarray) -> Fields:
    """Convert an image array to its four column values. Pixels are copied because Arrow would never free a view."""
    return dict(zip(PICTURE_COLUMNS, (*image.shape, image.tobytes())))


def trim(images: DataFrame) -> DataFrame:
    """Crop white margins. ``outcome`` is 'trimmed' or 'untouched', or 'empty' or 'unusable' with a null image."""

    def trim_image(image: np.ndarray | None) -> Fields:
        if image is None:
            return {"outcome": "unusable"}
        result = pixels.trim(image)
        return (
            {**result._asdict(), **picture_to_fields(result.picture)}
            if result.picture.size
            else {"outcome": result.outcome}
        )

    return map_pictures(
        images,
        trim_image,
        f"outcome string, first_row int, first_column int, {PICTURE_FIELDS}",
    )


def trim_and_pad(images: DataFrame) -> DataFrame:
    """Trim each image, then add ``padding`` white rows or columns at both ends of its shorter dimension.

    Images that are invalid or empty after trimming are dropped.
    """

    def trim_and_pad_image(image: np.ndarray) -> Fields:
        trimmed = pixels.trim(image).picture
        padding, padded = pixels.pad(trimmed)
        return {"padding": padding, **picture_to_fields(padded)} if trimmed.size else {}

    padded_images = map_pictures(
        images.where(is_sound()), trim_and_pad_image, f"padding int, {PICTURE_FIELDS}"
    )
    return padded_images.where("pixels IS NOT NULL")


def prepare(
    images: DataFrame, config: PreprocessingConfig = PreprocessingConfig()
) -> DataFrame:
    """Trim, pad and resize in one pass. ``outcome`` is 'ok', or 'empty' or 'unusable' with a null image.

    The output includes the channel means and the first channel's ``diagonal``, so stored results can be validated
    without reading their pixels.
    """

    def preprocess_image(image: np.ndarray | None) -> Fields:
        if image is None:
            return {"outcome": "unusable"}
        trimmed = pixels.trim(image).picture
        if not trimmed.size:
            return {"outcome": "empty"}
        resized = config.resize(trimmed)
        means = dict(zip(config.mean_names, pixels.channel_means(resized)))
        return {
            "outcome": "ok",
            **picture_to_fields(resized),
            **means,
            "diagonal": resized[..., 0].diagonal().astype(np.int32),
        }

    stats_ddl = (
        ", ".join(f"{name} double" for name in config.mean_names)
        + ", diagonal array<int>"
    )
    return map_pictures(
        images, preprocess_image, f"outcome string, {PICTURE_FIELDS}, {stats_ddl}"
    )


def grayscale(images: DataFrame) -> DataFrame:
    """Convert valid images to grayscale and add ``gray_sum``, the sum of their pixel values."""

    def convert_to_grayscale(image: np.ndarray) -> Fields:
        gray = pixels.to_gray(image)
        return {"gray_sum": int(gray.sum()), **picture_to_fields(gray)}

    return map_pictures(
        images.where(is_sound()),
        convert_to_grayscale,
        f"{PICTURE_FIELDS}, gray_sum bigint",
    )


def to_tensors(
    images: DataFrame, size: int = MODEL_INPUT_SIZE, *, keep_values: bool = True
) -> DataFrame:
    """Convert valid 1-, 3- or 4-channel images to ``size`` x ``size`` RGB tensors scaled to [0, 1].

    ``tensor`` is flattened in row, column, channel order. At 600 kB per row, it is best consumed in the same
    stage. Channel means and the red channel's ``diagonal`` are always included; ``keep_values=False`` omits ``tensor``.
    """
    mean_names = PreprocessingConfig().mean_names

    def convert_to_tensor(image: np.ndarray) -> Fields:
        tensor = pixels.to_tensor(image, size)
        means = tensor.mean(axis=0).mean(axis=0)
        diagonal = tensor[..., 0].diagonal().copy()
        result = {**dict(zip(mean_names, means)), "diagonal": diagonal}
        if keep_values:
            result["tensor"] = tensor.astype(np.float32).ravel()
        return result

    stats_ddl = (
        ", ".join(f"{name} double" for name in mean_names) + ", diagonal array<double>"
    )
    is_valid = is_valid_image(1, 3, 4)
    return map_pictures(
        images.where(is_valid),
        convert_to_tensor,
        stats_ddl + ", tensor array<float>" * keep_values,
        is_valid,
    )


def flatten(images: DataFrame) -> DataFrame:
    """Flatten valid images into ``pixel_values``: integers from 0 to 255 in row, column, channel order."""

    def flatten_image(image: np.ndarray) -> Fields:
        height, width, _ = image.shape
        return {
            "height": height,
            "width": width,
            "pixel_values": image.astype(np.int16).ravel(),
        }

    return map_pictures(
        images.where(is_sound()),
        flatten_image,
        "height int, width int, pixel_values array<smallint>",
    )


def augment(images: DataFrame, epochs: int, seed: int) -> DataFrame:
    """Randomly flip, rotate and shift each valid image once per ``epoch`` (1-based), adding the parameters as columns.

    Parameters are derived from a hash of the seed, ``file_name`` and epoch, so task retries produce identical images.
    """
    if epochs < 1:
        raise ValueError("epochs must be at least 1")

    def sample_uniform(param_name: str, low: float, high: float) -> Column:
        hash_bits = xxhash64(lit(seed), "file_name", "epoch", lit(param_name))
        return shiftrightunsigned(hash_bits, 11) * ((high - low) / 2**53) + low

    def augment_image(image: np.ndarray, *params: float) -> Fields:
        augmented = pixels.vary(image[None], pixels.AugmentationParams(*params))[0]
        return picture_to_fields((augmented + 0.5).astype(np.uint8))

    epoch_images = images.where(is_sound()).withColumn(
        "epoch", explode(sequence(lit(1), lit(epochs)))
    )
    images_with_params = epoch_images.withColumns(
        {
            "flip_x": sample_uniform("flip_x", 0, 1) < 0.5,
            "flip_y": sample_uniform("flip_y", 0, 1) < 0.5,
            "turn": sample_uniform("turn", *pixels.ROTATION_RANGE),
            "shift_x": sample_uniform("shift_x", *pixels.SHIFT_RANGE),
            "shift_y": sample_uniform("shift_y", *pixels.SHIFT_RANGE),
        }
    )
    return map_pictures(
        images_with_params,
        augment_image,
        PICTURE_FIELDS,
        arguments=pixels.AugmentationParams._fields,
    )


def _iter_pictures(batch: pa.RecordBatch) -> Iterator[np.ndarray | None]:
    shapes = zip(*(batch[name].to_pylist() for name in ("height", "width", "channels")))
    for shape, pixel_data in zip(shapes, batch["pixels"]):
        yield (
            np.frombuffer(pixel_data.as_buffer(), np.uint8).reshape(shape)
            if pixel_data.is_valid
            else None
        )


def _chunks_by_size(rows: Iterator[Fields]) -> Iterator[list[Fields]]:
    chunk, n_bytes = [], 0
    for row in rows:
        chunk.append(row)
        n_bytes += sum(
            len(value) if isinstance(value, bytes) else getattr(value, "nbytes", 8)
            for value in row.values()
        )
        if n_bytes >= _BATCH_BYTES:
            yield chunk
            chunk, n_bytes = [], 0
    if chunk:
        yield chunk
