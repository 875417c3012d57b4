"""Numerical tests for the classifier networks and their inputs."""

import numpy as np
import pyarrow as pa
import pytest

from shelfmark.functions import pixels
from shelfmark.models import network
from shelfmark.models.inputs import PictureInputs, TermInputs
from shelfmark.operators.pictures import PreprocessingConfig

IMAGE_TYPE = pa.struct(
    {"height": pa.int32(), "width": pa.int32(), "pixels": pa.binary()}
)


@pytest.mark.parametrize("shape", [(6, 5), (6, 3, 5)], ids=["dense", "patches"])
def test_gradients_match_finite_differences(shape, monkeypatch):
    monkeypatch.setattr(network, "DROPOUT", 0.0)
    rng = np.random.default_rng(0)
    matrices = [rng.normal(size=size) for size in ((6, 7), (8, 4), (5, 3))]
    features = rng.normal(size=shape)
    labels = rng.integers(0, 3, 6)

    def compute_loss():
        return (
            -(
                network.smoothed_targets(labels, 3)
                * network.log_probabilities(matrices, features)
            ).sum()
            / 6
        )

    for matrix, gradient in zip(
        matrices, network.compute_gradients(matrices, features, labels, rng)
    ):
        for index in np.ndindex(matrix.shape):
            base_loss = compute_loss()
            matrix[index] += 1e-7
            assert gradient[index] == pytest.approx(
                (compute_loss() - base_loss) / 1e-7, abs=1e-4
            )
            matrix[index] -= 1e-7


def test_adam_step_leaves_unused_rows_unchanged():
    matrix = np.zeros((4, 2), np.float32)
    network.Adam(matrix, 0.5).step(
        np.array([[3, -3], [0, 1]], np.float32), np.array([1, 3])
    )
    assert matrix == pytest.approx(
        np.array([[0, 0], [-0.5, 0.5], [0, 0], [0, -0.5]]), abs=1e-4
    )


def test_dropout_precedes_output_layer_even_without_hidden_layer():
    (gradient,) = network.compute_gradients(
        [np.zeros((5001, 3))],
        np.ones((1, 5000)),
        np.array([0]),
        np.random.default_rng(0),
    )
    assert np.mean(gradient[:-1, 0] == 0) == pytest.approx(0.2, abs=0.02)


def test_each_term_maps_to_distinct_weight_row():
    vectors = [([9], [9.0]), ([0, 1, 1 << 17], [1.0, 2.0, 4.0]), ([], []), ([3], [8.0])]
    column = pa.array(
        [{"indices": indices, "weights": weights} for indices, weights in vectors]
    )[1:]
    terms, reindexed = TermInputs.renumbered(column)
    assert terms.tolist() == [0, 1, 3, 1 << 17]
    for vectors, expected_rows in (
        (column, [0, 1, 3, 1 << 17, -1]),
        (reindexed, [0, 1, 2, 3, -1]),
    ):
        values, active_rows = TermInputs(vectors).minibatch(np.array([2, 1, 0]))
        assert (active_rows.tolist(), values.tolist()) == (
            expected_rows,
            [[0, 0, 8, 0], [0, 0, 0, 0], [1, 2, 0, 4]],
        )


@pytest.mark.parametrize("side", [21, 224])
def test_preprocessed_images_are_split_into_square_patches_with_optional_augmentation(
    side,
):
    image = np.random.default_rng(0).integers(0, 256, (side, side, 3), np.uint8)
    column = pa.array(
        [{"height": side, "width": side, "pixels": image.tobytes()}], IMAGE_TYPE
    )
    inputs = PictureInputs(column)
    row_indices = np.array([0])
    patches, _ = inputs.minibatch(row_indices)
    assert patches.size == 224 * 224 * 3
    resized = PreprocessingConfig().resize(image)
    assert (128 * patches[0, 9] + 0.5) * 255 == pytest.approx(
        resized[32:64, 64:96].ravel(), abs=1e-3
    )
    assert not np.allclose(
        patches, inputs.minibatch(row_indices, np.random.default_rng(0))[0]
    )


def test_pooling_is_applied_after_last_hidden_layer():
    identity = np.array([[1.0], [0.0]])
    subtract_one = np.array([[1.0], [-1.0]])
    assert network.hidden_values(
        [identity, subtract_one], np.array([[[0.0], [2.0]]])
    ).tolist() == [[0.5]]


@pytest.mark.parametrize("shape", [(1, 1), (23, 24), (224, 223), (300, 301)])
def test_resize_into_tiles_matches_bicubic_resize(shape):
    image = np.random.default_rng(0).integers(0, 256, (*shape, 3), np.uint8)
    tiles = np.empty((7, 7, 32, 96), np.float32)
    pixels.resize_into_tiles(image, tiles)
    # Summation order in a matrix product depends on the CPU, so values at a .5 boundary may round either way.
    difference = np.abs(
        tiles.swapaxes(1, 2).reshape(224, 224, 3)
        - pixels.resize_bicubic(image, 224, 224)
    )
    assert difference.max() <= 1 and difference.mean() < 1e-4
