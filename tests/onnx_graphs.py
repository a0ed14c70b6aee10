"""A minimal ONNX encoder, serialized directly to protobuf so the tests do not need a model file."""

import numpy as np

_FLOAT, _INT64 = 1, 7


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )


def _encode_field(field_number: int, value: int | bytes) -> bytes:
    if isinstance(value, int):
        return _encode_varint(field_number << 3) + _encode_varint(value)
    return _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value


def _encode_value_info(name: bytes, element_type: int) -> bytes:
    return _encode_field(1, name) + _encode_field(
        2, _encode_field(1, _encode_field(1, element_type))
    )


def build_lookup_encoder(embeddings: np.ndarray) -> bytes:
    """Build a serialized ONNX model that maps each subword id to its row in `embeddings`, ignoring context."""
    shape = b"".join(_encode_field(1, size) for size in embeddings.shape)
    table = (
        shape
        + _encode_field(2, _FLOAT)
        + _encode_field(8, b"table")
        + _encode_field(9, embeddings.astype(np.float32).tobytes())
    )
    node = (
        _encode_field(1, b"table")
        + _encode_field(1, b"input_ids")
        + _encode_field(2, b"states")
        + _encode_field(4, b"Gather")
    )
    inputs = _encode_field(
        11, _encode_value_info(b"input_ids", _INT64)
    ) + _encode_field(11, _encode_value_info(b"attention_mask", _INT64))
    graph = (
        _encode_field(1, node)
        + _encode_field(2, b"lookup")
        + _encode_field(5, table)
        + inputs
        + _encode_field(12, _encode_value_info(b"states", _FLOAT))
    )
    return (
        _encode_field(1, 8)
        + _encode_field(7, graph)
        + _encode_field(8, _encode_field(2, 17))
    )
