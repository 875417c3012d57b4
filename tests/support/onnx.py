"""A minimal ONNX model built with hand-written protobuf encoding."""

from __future__ import annotations

import numpy as np

_FLOAT = 1


def build_channel_mixer(weights: np.ndarray) -> bytes:
    """Build a serialized ONNX model that multiplies each pixel's channels by a float32 weight matrix."""
    node = _encode_message(
        (1, b"picture"), (1, b"weights"), (2, b"features"), (4, b"MatMul")
    )
    initializer = _encode_message(
        *((1, dim) for dim in weights.shape),
        (2, _FLOAT),
        (8, b"weights"),
        (9, weights.tobytes()),
    )
    tensor_type = _encode_message((1, _encode_message((1, _FLOAT))))
    input_info, output_info = (
        _encode_message((1, name), (2, tensor_type))
        for name in (b"picture", b"features")
    )
    graph = _encode_message(
        (1, node), (2, b"mixer"), (5, initializer), (11, input_info), (12, output_info)
    )
    return _encode_message((1, 8), (7, graph), (8, _encode_message((2, 13))))


def _encode_message(*fields: tuple[int, int | bytes]) -> bytes:
    return b"".join(
        _encode_field(field_number, value) for field_number, value in fields
    )


def _encode_field(field_number: int, value: int | bytes) -> bytes:
    if isinstance(value, int):
        return _encode_varint(field_number << 3) + _encode_varint(value)
    return _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
