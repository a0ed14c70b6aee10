"""Executor-side Arrow helpers for tokenizing text and converting between list arrays and matrices."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Translation table that maps ASCII token separators to spaces and leaves other bytes unchanged.
_SEPARATORS_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield contiguous row slices with a total size of at most `max_size`. An oversized row gets its own slice."""
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    end_offsets, end_offsets[start] - sizes[start] + max_size, "right"
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def split_tokens(texts: pa.Array) -> pa.ListArray:
    """Tokenize an Arrow array like `word_tokens`, returning null for texts with no tokens.

    A regex is used only for the rare non-ASCII separators, which is several times
    faster than matching every token.
    """
    normalized = pc.replace_substring_regex(texts, r"[^\x00-\x7f\p{L}\p{N}]", " ")
    validity, offsets, data = normalized.buffers()
    translated = pa.py_buffer(data.to_pybytes().translate(_SEPARATORS_TO_SPACE))
    trimmed = pc.ascii_trim_whitespace(
        pa.Array.from_buffers(
            normalized.type, len(normalized), [validity, offsets, translated]
        )
    )
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))


def to_matrix(list_array: pa.ListArray, n_cols: int) -> np.ndarray:
    """Stack equal-length lists as the rows of a matrix."""
    return (
        list_array.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(list_array), n_cols)
    )


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )
