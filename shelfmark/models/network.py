"""Forward and backward passes of a small classifier on one minibatch: dense layers with ReLU, then a softmax.

Each layer is a single matrix with one row per input and the bias as its last row. If the input has a middle axis
of image patches, the hidden layers are applied to every patch and act as convolutions. Global average pooling is
then applied to their final channels.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np

Layers = dict[str, np.ndarray]

DROPOUT = 0.2
LABEL_SMOOTHING = 0.1

_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.999
_EPSILON = 1e-7


def init_layers(n_inputs: int, units: Mapping[str, int], seed: int) -> Layers:
    """Initialize layers of the given names and sizes with Glorot-uniform weights and zero biases."""
    rng = np.random.default_rng(seed)
    layers = {}
    for name, n_outputs in units.items():
        limit = np.sqrt(6 / (n_inputs + n_outputs))
        weights = rng.uniform(-limit, limit, (n_inputs, n_outputs))
        layers[name] = np.vstack([weights, np.zeros(n_outputs)], dtype=np.float32)
        n_inputs = n_outputs
    return layers


def hidden_values(matrices: Sequence[np.ndarray], values: np.ndarray) -> np.ndarray:
    """Return the activations after the given hidden layers, pooled over any patches."""
    for matrix in matrices:
        values = _relu_forward(matrix, values)
    return _global_average_pool(values)


def log_probabilities(matrices: Sequence[np.ndarray], values: np.ndarray) -> np.ndarray:
    """Run a forward pass and return the log-softmax of the output logits."""
    logits = _linear_forward(matrices[-1], hidden_values(matrices[:-1], values))
    logits -= logits.max(axis=1, keepdims=True)
    return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


def smoothed_targets(labels: np.ndarray, n_classes: int) -> np.ndarray:
    """One-hot encode the labels and apply label smoothing."""
    return (
        np.eye(n_classes, dtype=np.float32)[labels] * (1 - LABEL_SMOOTHING)
        + LABEL_SMOOTHING / n_classes
    )


def compute_gradients(
    matrices: Sequence[np.ndarray],
    values: np.ndarray,
    labels: np.ndarray,
    rng: np.random.Generator,
    first: int = 0,
) -> list[np.ndarray]:
    """Compute the gradient of the mean cross-entropy loss for each layer from index ``first`` onward.

    Dropout is applied before the output layer and after every non-convolutional hidden layer.
    """
    forward_cache = []
    for depth, matrix in enumerate(matrices):
        is_last = depth == len(matrices) - 1
        inputs = _global_average_pool(values) if is_last else values
        dropout_mask = np.float32(1)
        if is_last or (depth and inputs.ndim == 2):
            dropout_mask = (
                rng.random(inputs.shape, np.float32) >= DROPOUT
            ) / np.float32(1 - DROPOUT)
            inputs = inputs * dropout_mask
        forward_cache.append((values, dropout_mask, inputs))
        values = (
            np.exp(log_probabilities([matrix], inputs))
            if is_last
            else _relu_forward(matrix, inputs)
        )
    delta = (values - smoothed_targets(labels, values.shape[1])) / len(labels)
    gradients = []
    for matrix in reversed(matrices[first:]):
        activation, dropout_mask, inputs = forward_cache.pop()
        gradient = np.empty_like(matrix)
        flat_delta = _flatten_patches(delta)
        np.matmul(_flatten_patches(inputs).T, flat_delta, out=gradient[:-1])
        gradient[-1] = flat_delta.sum(axis=0)
        gradients.append(gradient)
        if len(forward_cache) > first:
            delta = (flat_delta @ matrix[:-1].T).reshape(inputs.shape) * dropout_mask
            delta = (activation > 0) * (
                delta[:, None] / activation.shape[1]
                if activation.ndim > inputs.ndim
                else delta
            )
    return gradients[::-1]


class Adam:
    """The Adam optimizer (Kingma and Ba) for one layer. Each step updates only the rows its minibatch uses."""

    def __init__(self, matrix: np.ndarray, learning_rate: float) -> None:
        self.matrix = matrix
        self.learning_rate = learning_rate
        self.steps = 0
        self.mean = np.zeros_like(matrix)
        self.square = np.zeros_like(matrix)

    def step(self, gradient: np.ndarray, rows: np.ndarray | slice) -> None:
        """Update the given rows of the layer in place. Overwrites ``gradient`` to reuse its memory."""
        self.steps += 1
        first_moment = _update_moving_average(self.mean, rows, gradient, _MEAN_DECAY)
        second_moment = _update_moving_average(
            self.square, rows, np.square(gradient, out=gradient), _SQUARE_DECAY
        )
        update = np.sqrt(second_moment, out=gradient)
        update += _EPSILON
        np.divide(first_moment, update, out=update)
        update *= (
            self.learning_rate
            * (1 - _SQUARE_DECAY**self.steps) ** 0.5
            / (1 - _MEAN_DECAY**self.steps)
        )
        self.matrix[rows] -= update


def _update_moving_average(
    averages: np.ndarray, rows: np.ndarray | slice, latest: np.ndarray, decay: float
) -> np.ndarray:
    """Update the exponential moving averages of the given rows in place and return them."""
    updated = averages[rows]
    updated -= latest
    updated *= decay
    updated += latest
    averages[rows] = updated
    return updated


def _relu_forward(matrix: np.ndarray, values: np.ndarray) -> np.ndarray:
    outputs = _linear_forward(matrix, values)
    # np.maximum is twice as fast against a row of zeros as against a scalar zero.
    return np.maximum(outputs, np.zeros(matrix.shape[1], outputs.dtype), out=outputs)


def _linear_forward(matrix: np.ndarray, values: np.ndarray) -> np.ndarray:
    outputs = _flatten_patches(values) @ matrix[:-1]
    outputs += matrix[-1]
    return outputs.reshape(*values.shape[:-1], matrix.shape[1])


def _flatten_patches(values: np.ndarray) -> np.ndarray:
    return values.reshape(-1, values.shape[2]) if values.ndim == 3 else values


def _global_average_pool(values: np.ndarray) -> np.ndarray:
    return (
        np.full(values.shape[1], 1 / values.shape[1], values.dtype) @ values
        if values.ndim == 3
        else values
    )
