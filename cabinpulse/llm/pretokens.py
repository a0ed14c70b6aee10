"""Pre-tokenization: split text into the spans that a byte-level tokenizer encodes independently."""

import re
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cabinpulse.llm.batches import SLICE_BYTES, unflatten_bytes, flatten_bytes

# The standard split pattern for byte-level vocabularies, and the contraction suffixes it matches after an apostrophe.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
# Whitespace after a visible character always starts a pre-token, regardless of context.
_SAFE_BOUNDARY = re.compile(rb"(?<=[!-~])[ \n]")


def character_classes(keep_matching: Callable[[str, str], str]) -> np.ndarray:
    """Build a lookup table from code point to character class using `keep_matching(character_class, text)`.

    Regex engines support different Unicode versions, so they disagree on what counts as a letter. Using the tokenizer
    library's own engine keeps the splits consistent with that library.
    """
    code_points = np.r_[0:0xD800, 0xE000:0x110000].astype("<u4")
    all_chars = code_points.tobytes().decode("utf-32-le")
    classes = np.full(0x110000, _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}"),
        (_NUMBER, r"\p{N}"),
        (_SPACE, r"\s"),
    ):
        classes[_code_points(keep_matching(pattern, all_chars))] = char_class
    return classes


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def chunk_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split long texts at pre-token boundaries to bound memory use, returning the chunks and per-text offsets."""
    content, offsets = flatten_bytes(texts)
    slice_starts = range(SLICE_BYTES, len(content), SLICE_BYTES)
    matches = (
        _SAFE_BOUNDARY.search(content.data, start, start + SLICE_BYTES)
        for start in slice_starts
    )
    split_offsets = np.array([match.start() for match in matches if match], np.int64)
    chunks = unflatten_bytes(content, np.sort(np.append(offsets, split_offsets)))
    return chunks, np.arange(len(offsets)) + np.searchsorted(split_offsets, offsets)


def split_pretokens(
    texts: pa.Array, classes: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return all `SPLIT_PATTERN` matches as a flat UTF-8 array, along with each text's offsets into it.

    The matches cover a text without gaps, and whether one starts at a character depends only on its neighbours. This
    allows boundary detection to be vectorized, without allocating a string per match.
    """
    content, offsets = flatten_bytes(texts)
    code_points = _code_points(content.tobytes().decode())
    n_chars = len(code_points)
    char_classes = classes[code_points]
    byte_offsets = np.flatnonzero(np.append(content & 0xC0 != 0x80, True))
    is_text_boundary = np.zeros(n_chars + 1, bool)
    is_text_boundary[np.searchsorted(byte_offsets, offsets)] = True

    is_start = is_text_boundary.copy()
    is_start[1:n_chars] |= char_classes[1:] != char_classes[:-1]
    # Split off the last whitespace character before other text. If it is a plain space, attach it to that text.
    is_last_space = (
        (char_classes[:-1] == _SPACE)
        & (char_classes[1:] != _SPACE)
        & ~is_text_boundary[1:n_chars]
    )
    is_start[: len(is_last_space)] |= is_last_space
    is_start[1:n_chars] &= ~(is_last_space & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:n_chars])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for step, letter in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + step]]
            matches = matches[code_points[matches + step] == ord(letter)]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True

    split_offsets = byte_offsets[is_start]
    return unflatten_bytes(content, split_offsets), np.searchsorted(
        split_offsets, offsets
    )


class PretokenCache:
    """LRU cache of `compute` results for up to `capacity` pre-tokens.

    Entries are stored in two Arrow columns, most recent first, which use a fifth of the memory of a dict.
    """

    # Longer pre-tokens rarely recur, and caching them would make the entry size unbounded.
    LONGEST = 64

    def __init__(
        self,
        compute: Callable[[list[bytes]], Sequence[object]],
        kind: pa.DataType,
        capacity: int,
    ):
        self._compute, self._capacity = compute, capacity
        self._entries = pa.schema(
            {"pretoken": pa.binary(), "result": kind}
        ).empty_table()

    def resolve(self, pretokens: pa.Array) -> pa.Array:
        """Return the result for each pre-token, calling `compute` once with the deduplicated cache misses."""
        encoded = pretokens.cast(pa.binary()).dictionary_encode()
        cached = self._entries
        distinct = encoded.dictionary
        request_indices = (
            pc.index_in(cached["pretoken"], value_set=distinct).fill_null(-1).to_numpy()
        )
        indices = np.full(len(distinct), -1)
        indices[request_indices[request_indices >= 0]] = np.flatnonzero(
            request_indices >= 0
        )

        misses = np.flatnonzero(indices < 0)
        computed = self._compute(
            distinct.take(misses).to_numpy(zero_copy_only=False).tolist()
        )
        indices[misses] = len(cached) + np.arange(len(misses))
        results = pa.concat_arrays(
            [*cached["result"].chunks, pa.array(computed, cached["result"].type)]
        ).take(indices)

        is_cacheable = pc.less_equal(pc.binary_length(distinct), self.LONGEST)
        recent = pa.table([distinct, results], schema=cached.schema).filter(
            is_cacheable
        )
        self._entries = pa.concat_tables([recent, cached.filter(request_indices < 0)])[
            : self._capacity
        ].combine_chunks()
        return results.take(encoded.indices)
