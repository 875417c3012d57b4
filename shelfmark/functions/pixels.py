"""NumPy kernels for images stored as uint8 arrays of shape (height, width, channels)."""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np

WHITE = 255
MODEL_INPUT_SIZE = 224

# Training augmentation ranges: rotation as a fraction of a full turn, shift as a fraction of the image size.
ROTATION_RANGE = (-0.2, 0.2)
SHIFT_RANGE = (-0.2, 0.3)

# ITU-R 601 RGB-to-grayscale weights, scaled by 65536.
_LUMA_WEIGHTS = (19595, 38470, 7471)


class TrimResult(NamedTuple):
    """The trim outcome, the crop's top-left offset and the resulting image."""

    outcome: str
    first_row: int
    first_column: int
    picture: np.ndarray


class AugmentationParams(NamedTuple):
    """Augmentation parameters, each given as a single value or one value per image in a batch."""

    flip_x: np.ndarray
    flip_y: np.ndarray
    turn: np.ndarray
    shift_x: np.ndarray
    shift_y: np.ndarray


def trim(image: np.ndarray) -> TrimResult:
    """Crop the white margins plus a one-pixel border of content, which may leave the image 'empty'.

    The image is left 'untouched' if it is all white or if the amount cropped from any edge, including left and
    right, would reach the image height. The production models were trained on images cropped this way.
    """
    height, width, channels = image.shape
    content_mask = image.reshape(height, -1) != WHITE
    rows = np.flatnonzero(content_mask.any(axis=1))
    columns = np.flatnonzero(content_mask.any(axis=0)) // channels
    if len(rows):
        top = int(rows[0]) + 1
        bottom = int(rows[-1])
        left = int(columns[0]) + 1
        right = int(columns[-1])
        if max(top, height - bottom, left, width - right) <= max(1, height - 1):
            cropped = image[top:bottom, left:right]
            return TrimResult(
                "trimmed" if cropped.size else "empty", top, left, cropped
            )
    return TrimResult("untouched", 0, 0, image)


def pad(image: np.ndarray) -> tuple[int, np.ndarray]:
    """Pad the shorter dimension symmetrically with white; an odd difference leaves it one pixel short of square."""
    height, width, channels = image.shape
    padding = abs(width - height) // 2
    top, left = (padding, 0) if width > height else (0, padding)
    padded = np.full((height + 2 * top, width + 2 * left, channels), WHITE, np.uint8)
    padded[top : top + height, left : left + width] = image
    return padding, padded


def to_gray(image: np.ndarray) -> np.ndarray:
    """Convert an RGB image to single-channel grayscale."""
    weighted = sum(
        image[..., channel] * np.uint32(weight)
        for channel, weight in enumerate(_LUMA_WEIGHTS)
    )
    return ((weighted + (1 << 15)) >> 16).astype(np.uint8)[..., None]


def to_rgb(image: np.ndarray) -> np.ndarray:
    """Convert an image to RGB, replicating grayscale across channels and dropping alpha."""
    return image[..., :3] if image.shape[2] >= 3 else image[..., [0, 0, 0]]


def channel_means(image: np.ndarray) -> list[float]:
    """Return the mean of each channel."""
    height, width, _ = image.shape
    return (image.sum(axis=0, dtype=np.uint32).sum(axis=0) / (height * width)).tolist()


def resize_bicubic(image: np.ndarray, height: int, width: int) -> np.ndarray:
    """Resize with antialiased bicubic interpolation. The horizontal pass runs first; each pass rounds to uint8."""
    if image.shape[:2] == (height, width):
        return image
    resized = _bicubic_weights(image.shape[0], height).astype(
        np.float32
    ) @ _bicubic_horizontal_pass(image, width)
    return _to_uint8(resized).reshape(height, width, -1)


def resize_into_tiles(image: np.ndarray, tiles: np.ndarray) -> None:
    """Resize as in ``resize_bicubic``, writing directly into a float32 tile grid.

    ``tiles`` has shape (grid rows, grid columns, tile height, tile width * channels).
    """
    n_rows, n_cols, tile_height, row_length = tiles.shape
    resized_x = _bicubic_horizontal_pass(
        image, n_cols * row_length // image.shape[2]
    ).reshape(-1, n_cols, row_length)
    weights = _bicubic_weights(len(image), n_rows * tile_height).astype(np.float32)
    np.matmul(
        weights.reshape(n_rows, 1, tile_height, -1), resized_x.swapaxes(0, 1), out=tiles
    )
    np.floor(tiles.clip(0, WHITE, out=tiles), out=tiles)


def resize_bilinear(image: np.ndarray, height: int, width: int) -> np.ndarray:
    """Resize with bilinear interpolation, without antialiasing or rounding."""
    resized_x = _resize_width(image, _bilinear_weights(image.shape[1], width))
    return (_bilinear_weights(image.shape[0], height) @ resized_x).reshape(
        height, width, -1
    )


def resize_upload(pixels: np.ndarray, height: int, width: int) -> np.ndarray:
    """Resize bilinearly to the model input size, from a full image or only the pixels needed for interpolation.

    The latter format is one marker byte followed by the 2x2 source neighbourhood of each target pixel.
    """
    if len(pixels) == height * width * 3:
        return resize_bilinear(
            pixels.reshape(height, width, 3), MODEL_INPUT_SIZE, MODEL_INPUT_SIZE
        )
    corners = (
        pixels[1:]
        .reshape(MODEL_INPUT_SIZE, 2, MODEL_INPUT_SIZE, 2, 3)
        .astype(np.float64)
    )
    weight_y, weight_x = (
        _source_positions(size, MODEL_INPUT_SIZE).clip(0, size - 1) % 1
        for size in (height, width)
    )
    rows = _lerp(corners[:, :, :, 0], corners[:, :, :, 1], weight_x)
    return _lerp(rows[:, 0], rows[:, 1], weight_y[:, None])


def to_tensor(image: np.ndarray, size: int = MODEL_INPUT_SIZE) -> np.ndarray:
    """Convert an image to an RGB model input tensor in [0, 1], resized without trimming or padding."""
    tensor = resize_bilinear(to_rgb(image) / WHITE, size, size)
    return np.minimum(tensor, 1, out=tensor)


def vary(images: np.ndarray, params: AugmentationParams) -> np.ndarray:
    """Flip, rotate counter-clockwise and shift a batch of images in one bilinear pass with mirrored borders."""
    batch_size, height, width, channels = images.shape
    flip_x, flip_y, rotation, shift_x, shift_y = (
        np.reshape(values, (-1, 1, 1)) for values in params
    )
    cos = np.cos(2 * np.pi * rotation)
    sin = np.sin(2 * np.pi * rotation)
    x = np.arange(width) - (width - 1) / 2 - shift_x * width
    y = np.arange(height)[:, None] - (height - 1) / 2 - shift_y * height
    left, right, weight_x = _interpolation_neighbours(
        (1 - 2 * flip_x) * (cos * x - sin * y), width
    )
    upper, lower, weight_y = _interpolation_neighbours(
        (1 - 2 * flip_y) * (sin * x + cos * y), height
    )
    planes = images.reshape(-1, channels).T.astype(np.float32, order="C")

    def interpolate_row(row: np.ndarray) -> np.ndarray:
        offset = (np.arange(batch_size)[:, None, None] * height + row) * width
        return _lerp(
            planes.take(offset + left, axis=1),
            planes.take(offset + right, axis=1),
            weight_x,
        )

    return np.stack(
        list(_lerp(interpolate_row(upper), interpolate_row(lower), weight_y)), axis=3
    )


def _lerp(start: np.ndarray, end: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Linearly interpolate from ``start`` to ``end``, overwriting ``end`` with the result."""
    end -= start
    end *= weight
    end += start
    return end


def _interpolation_neighbours(
    centre_offset: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each position's two neighbouring pixel indices, mirrored at the borders, and the second one's weight."""
    position = centre_offset + (size - 1) / 2
    lower_index = np.floor(position).astype(np.intp)
    mirrored = np.concatenate([np.arange(size), np.arange(size)[::-1]])
    weight = (position - lower_index).astype(np.float32)
    return (
        mirrored.take(lower_index, mode="wrap"),
        mirrored.take(lower_index + 1, mode="wrap"),
        weight,
    )


def _to_uint8(values: np.ndarray) -> np.ndarray:
    """Round down and clip to the uint8 range."""
    truncated = values.astype(np.int16)
    return truncated.clip(0, WHITE, out=truncated).astype(np.uint8)


def _bicubic_horizontal_pass(image: np.ndarray, width: int) -> np.ndarray:
    """Resize horizontally and flatten each row. Weights sum to 1, so the 0.5 added here rounds the vertical pass."""
    planes = (
        np.moveaxis(image, 2, 0).astype(np.float64, order="C")
        @ _bicubic_weights(image.shape[1], width).T
    )
    planes += 0.5
    resized_x = np.empty((len(image), width, len(planes)), np.uint8)
    for channel, plane in enumerate(_to_uint8(planes)):
        resized_x[..., channel] = plane
    return resized_x.reshape(len(image), -1) + np.float32(0.5)


def _resize_width(image: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Resize horizontally with the given weights and flatten each row."""
    planes = np.moveaxis(image, 2, 0).astype(np.float64, order="C") @ weights.T
    return np.stack(list(planes), axis=2).reshape(len(image), -1)


def _source_positions(source: int, target: int) -> np.ndarray:
    return (np.arange(target)[:, None] + 0.5) * source / target - 0.5


@lru_cache(maxsize=128)
def _bicubic_weights(source: int, target: int) -> np.ndarray:
    """Build the source-to-target weight matrix for Keys' cubic kernel (a = -0.5), widened when downsampling."""
    distance = np.abs(np.arange(source) - _source_positions(source, target)) / max(
        source / target, 1
    )
    inner = (1.5 * distance - 2.5) * distance**2 + 1
    outer = ((2.5 - 0.5 * distance) * distance - 4) * distance + 2
    weights = np.select([distance < 1, distance < 2], [inner, outer])
    return weights / weights.sum(axis=1, keepdims=True)


@lru_cache(maxsize=128)
def _bilinear_weights(source: int, target: int) -> np.ndarray:
    distance = np.abs(
        np.arange(source) - _source_positions(source, target).clip(0, source - 1)
    )
    return np.maximum(1 - distance, 0)
