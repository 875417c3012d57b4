"""Adapters that convert each type of input column into minibatches for a network's first layer."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa

from shelfmark.functions import pixels
from shelfmark.functions.arrow import list_offsets, to_matrix

PATCH_SIDE = 32
PATCH_VALUES = PATCH_SIDE * PATCH_SIDE * 3
_PATCHES_PER_SIDE = pixels.MODEL_INPUT_SIZE // PATCH_SIDE
_MID_LEVEL = np.float32(pixels.WHITE / 2)

# The input values of a minibatch and the indices of the first-layer weight rows they use.
Minibatch = tuple[np.ndarray, np.ndarray | slice]
ALL_ROWS = slice(None)

# A patch has many correlated values whose weights update together, so scale the inputs down to keep steps small.
_PATCH_SCALE = 1 / 128
_FADING_LEVELS = 32


class Inputs(ABC):
    """Base adapter for one Arrow batch of an input column. The column must not contain nulls."""

    # The maximum training rows a task holds in memory, and the batch size of a forward pass.
    BLOCK_ROWS = 1 << 13
    FORWARD_ROWS = 48

    def __init__(self, column: pa.Array) -> None:
        self.count = len(column)

    @classmethod
    def renumbered(cls, column: pa.Array) -> tuple[np.ndarray | None, pa.Array]:
        """Return the first-layer rows the column uses (None for all) and the column reindexed to those rows."""
        return None, column

    @abstractmethod
    def minibatch(
        self, rows: np.ndarray, rng: np.random.Generator | None = None
    ) -> Minibatch:
        """Build a minibatch from the given rows, with data augmentation if ``rng`` is provided."""

    def through(
        self, forward_fn: Callable[..., np.ndarray], matrices: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Apply ``forward_fn(matrices, values)`` to all rows, one minibatch at a time."""
        results = [np.empty((0, matrices[-1].shape[1]), matrices[-1].dtype)]
        for start in range(0, self.count, self.FORWARD_ROWS):
            values, weight_rows = self.minibatch(
                np.arange(start, min(start + self.FORWARD_ROWS, self.count))
            )
            results.append(
                forward_fn(
                    [matrices[0][weight_rows], *matrices[1:]],
                    np.asarray(values, matrices[0].dtype),
                )
            )
        return np.concatenate(results)


class DenseInputs(Inputs):
    """Fixed-length dense feature vectors."""

    def __init__(self, column: pa.Array) -> None:
        super().__init__(column)
        self.values = to_matrix(column)

    def minibatch(
        self, rows: np.ndarray, rng: np.random.Generator | None = None
    ) -> Minibatch:
        return self.values[rows], ALL_ROWS


class TermInputs(Inputs):
    """Sparse TF-IDF vectors, with one weight row per term. Each minibatch is densified over its own terms only."""

    def __init__(self, column: pa.Array) -> None:
        super().__init__(column)
        indices, weights = column.flatten()
        self.offsets = list_offsets(indices)
        self.indices = indices.flatten().to_numpy()
        self.weights = weights.flatten().to_numpy()

    @classmethod
    def renumbered(cls, column: pa.Array) -> tuple[np.ndarray, pa.Array]:
        vectors = cls(column)
        terms, local_indices = np.unique(vectors.indices, return_inverse=True)
        entries = local_indices.astype(np.int32), vectors.weights.astype(np.float32)
        list_arrays = [
            pa.ListArray.from_arrays(vectors.offsets, values) for values in entries
        ]
        return terms.astype(np.int32), pa.StructArray.from_arrays(
            list_arrays, ["indices", "weights"]
        )

    def minibatch(
        self, rows: np.ndarray, rng: np.random.Generator | None = None
    ) -> Minibatch:
        lengths = self.offsets[rows + 1] - self.offsets[rows]
        entry_indices = np.arange(lengths.sum()) + np.repeat(
            self.offsets[rows + 1] - lengths.cumsum(), lengths
        )
        terms, column_indices = np.unique(
            self.indices[entry_indices], return_inverse=True
        )
        values = np.zeros((len(rows), len(terms)))
        values[np.repeat(np.arange(len(rows)), lengths), column_indices] = self.weights[
            entry_indices
        ]
        return values, np.append(terms, -1)


class PictureInputs(Inputs):
    """Cropped and padded images, resized to the model's input size and split into patches.

    Pixel values are divided by 255 and centered. Patches are attenuated as they approach white, which suppresses
    background noise while preserving pale colors. Only pure white is attenuated to 0.
    """

    BLOCK_ROWS = 1 << 8
    FORWARD_ROWS = 4

    def __init__(self, column: pa.Array) -> None:
        super().__init__(column)
        self.column = column

    def minibatch(
        self, rows: np.ndarray, rng: np.random.Generator | None = None
    ) -> Minibatch:
        patches = np.empty(
            (len(rows), _PATCHES_PER_SIDE * _PATCHES_PER_SIDE, PATCH_VALUES), np.float32
        )
        for row, image_patches in zip(rows.tolist(), patches):
            height, width, values = self.column[row].values()
            tiles = image_patches.reshape(
                _PATCHES_PER_SIDE, _PATCHES_PER_SIDE, PATCH_SIDE, -1
            )
            self._fill(
                tiles,
                np.frombuffer(values.as_buffer(), np.uint8),
                height.as_py(),
                width.as_py(),
                rng,
            )
            distance_from_white = pixels.WHITE / 2 - image_patches.mean(
                axis=1, keepdims=True
            )
            image_patches *= np.minimum(distance_from_white / _FADING_LEVELS, 1) * (
                _PATCH_SCALE / pixels.WHITE
            )
        return patches, ALL_ROWS

    @staticmethod
    def _fill(
        tiles: np.ndarray,
        values: np.ndarray,
        height: int,
        width: int,
        rng: np.random.Generator | None,
    ) -> None:
        image = values.reshape(height, width, 3)
        augmented = image if rng is None else _augment_picture(image, rng)
        if height == width == pixels.MODEL_INPUT_SIZE:
            np.subtract(_split_into_patches(augmented), _MID_LEVEL, out=tiles)
        else:
            pixels.resize_into_tiles(augmented, tiles)
            tiles -= _MID_LEVEL


class UploadInputs(PictureInputs):
    """Uploaded images, which the service loads as tensors without cropping."""

    @staticmethod
    def _fill(
        tiles: np.ndarray,
        values: np.ndarray,
        height: int,
        width: int,
        rng: np.random.Generator | None,
    ) -> None:
        np.subtract(
            _split_into_patches(pixels.resize_upload(values, height, width)),
            _MID_LEVEL,
            out=tiles,
        )


def _split_into_patches(image: np.ndarray) -> np.ndarray:
    return image.reshape(_PATCHES_PER_SIDE, PATCH_SIDE, _PATCHES_PER_SIDE, -1).swapaxes(
        1, 2
    )


def _augment_picture(image: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    params = (
        *(rng.random(2) < 0.5),
        rng.uniform(*pixels.ROTATION_RANGE),
        *rng.uniform(*pixels.SHIFT_RANGE, 2),
    )
    return (
        pixels.vary(image[None], pixels.AugmentationParams(*params))[0] + 0.5
    ).astype(np.uint8)
