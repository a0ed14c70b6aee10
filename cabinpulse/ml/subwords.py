"""Byte-level subword tokenization for transformer inputs.

Spark pre-tokenizes the texts into words. Each distinct word is then encoded once per task, not once per occurrence.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    coalesce,
    concat,
    lit,
    regexp_extract_all,
    size,
    split,
    struct,
)

from cabinpulse.functions.text import TOKEN_PATTERN, word_tokens
from cabinpulse.ml.scoring import MODEL_INPUT_LIMIT
from cabinpulse.workers import cache_per_worker, distribute_table

# Standard byte-pair encoding (BPE) pre-tokenization pattern; (?U) makes \s match Unicode whitespace.
WORD_PATTERN = (
    r"(?U)'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_CACHED_WORDS = 1 << 17
_PIECES_TYPE = pa.list_(pa.struct({"id": pa.int64(), "size": pa.int64()}))
# Conventional names for the start, padding, end and unknown tokens.
_SPECIAL_NAMES = (
    ("<s>", "[CLS]"),
    ("<pad>", "[PAD]"),
    ("</s>", "[SEP]"),
    ("<unk>", "[UNK]"),
)

# Maps a word to the (id, byte length) of each of its subwords.
WordEncoder = Callable[[str], list[tuple[int, int]]]


class SpecialIds(NamedTuple):
    """Ids reserved for special tokens."""

    start: int = 0
    padding: int = 1
    end: int = 2
    unknown: int = 3


@dataclass(frozen=True)
class Tokenizer:
    """A model's special token ids and a `load` factory, called once per task to create the word encoder."""

    load: Callable[[], WordEncoder]
    special: SpecialIds = SpecialIds()


def merge_bytes(word: bytes, vocab: dict[bytes, int]) -> list[bytes]:
    """Apply BPE merges to a word, lowest id first and leftmost on ties, and return the resulting subwords."""
    length = len(word)
    # Indexed by subword start offset: its end offset (0 once merged away) and the previous subword's start offset.
    ends = list(range(1, length + 1))
    prev_starts = list(range(-1, length))
    candidates: list[tuple[int, int, int]] = []

    def push_candidate(start: int) -> None:
        if start >= 0 and ends[start] < length:
            end = ends[ends[start]]
            if (merged_id := vocab.get(word[start:end])) is not None:
                heappush(candidates, (merged_id, start, end))

    for start in range(length):
        push_candidate(start)
    while candidates:
        _, start, end = heappop(candidates)
        middle = ends[start]
        if 0 < middle < length and ends[middle] == end:
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            push_candidate(prev_starts[start])
            push_candidate(start)
    return [word[start:end] for start, end in enumerate(ends) if end]


def vocabulary_tokenizer(
    subwords: DataFrame, special: SpecialIds | None = None
) -> Tokenizer:
    """Build a tokenizer from a table of `piece` and `token_id`, where the id is also the merge rank."""
    get_paths, special = (
        distribute_table(subwords.select("piece", "token_id")),
        special or SpecialIds(),
    )

    def read_vocab() -> dict[bytes, int]:
        return dict(zip(*pq.read_table(get_paths()).to_pydict().values(), strict=True))

    get_vocab = cache_per_worker(subwords.sparkSession, read_vocab)

    def encode(word: str) -> list[tuple[int, int]]:
        return [
            (get_vocab().get(piece, special.unknown), len(piece))
            for piece in merge_bytes(word.encode(), get_vocab())
        ]

    return Tokenizer(lambda: encode, special)


def pretrained_tokenizer(
    tokenizer_json: str, special: SpecialIds | None = None
) -> Tokenizer:
    """A tokenizer from the text of a byte-level model's `tokenizer.json`; needs the `tokenizers` package.

    Unless `special` ids are given, they are those that the file puts around a text, or has under the usual names.
    """
    import tokenizers

    def load() -> WordEncoder:
        model = tokenizers.Tokenizer.from_str(tokenizer_json).model
        pre_tokenize = tokenizers.pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False
        ).pre_tokenize_str

        def encode(word: str) -> list[tuple[int, int]]:
            # Each byte maps to one character, and an unknown token represents a single byte.
            pieces = model.tokenize(pre_tokenize(word)[0][0])
            return [
                (piece.id, 1 if piece.value == model.unk_token else len(piece.value))
                for piece in pieces
            ]

        return encode

    if special is None:
        hf_tokenizer = tokenizers.Tokenizer.from_str(tokenizer_json)
        vocab = hf_tokenizer.get_vocab()
        start, padding, end, unknown = (
            vocab.get(name, vocab.get(fallback)) for name, fallback in _SPECIAL_NAMES
        )
        padding = (hf_tokenizer.padding or {}).get("pad_id", padding)
        hf_tokenizer.no_padding()
        if len(boundary_ids := hf_tokenizer.encode("").ids) == 2:
            start, end = boundary_ids
        if start is None or end is None:
            raise ValueError(
                "this tokenizer declares no start and end ids; pass the model's special ids"
            )
        special = SpecialIds(
            start,
            end if padding is None else padding,
            end,
            end if unknown is None else unknown,
        )
    return Tokenizer(load, special)


def make_tokenizer(
    vocabulary: DataFrame | str, special: SpecialIds | None = None
) -> Tokenizer:
    """A tokenizer from either a table of subwords or the text of a `tokenizer.json`."""
    return (
        pretrained_tokenizer if isinstance(vocabulary, str) else vocabulary_tokenizer
    )(vocabulary, special)


def _offsets(lengths: pa.Array) -> np.ndarray:
    return np.append(0, np.cumsum(lengths.to_numpy(), dtype=np.int64))


def batch_encoder(tokenizer: Tokenizer) -> Callable[[pa.ListArray], pa.ListArray]:
    """Return a function that encodes each text's words as subwords with `id` and `size`. Call inside a task."""
    encode = lru_cache(_CACHED_WORDS)(tokenizer.load())

    def encode_batch(word_lists: pa.ListArray) -> pa.ListArray:
        words = word_lists.flatten().dictionary_encode()
        pieces = pa.array(
            [encode(word) for word in words.dictionary.to_pylist()], _PIECES_TYPE
        ).take(words.indices)
        offsets = _offsets(pieces.value_lengths())[_offsets(word_lists.value_lengths())]
        return pa.ListArray.from_arrays(offsets, pieces.flatten())

    return encode_batch


def _split_words() -> Column:
    return regexp_extract_all(coalesce("text", lit("")), lit(WORD_PATTERN), 0)


def text_segmentations() -> Column:
    """Split `text` in two ways: into pre-tokenized `words`, and into word `tokens` with their surrounding `gaps`."""
    text = coalesce("text", lit(""))
    gaps = split(text, TOKEN_PATTERN)
    return struct(
        _split_words().alias("words"),
        word_tokens(text).alias("tokens"),
        gaps.alias("gaps"),
    )


def covering_pieces(
    segmentations: pa.StructArray, pieces: pa.ListArray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's first and last subword index in the batch, aligned by byte, and per-text token offsets."""
    tokens = segmentations.field("tokens")
    sizes = pc.binary_length(tokens.flatten()).to_numpy()
    # A text with n tokens has n + 1 gaps.
    prev_gap_idx = np.arange(len(sizes)) + np.repeat(
        np.arange(len(tokens)), tokens.value_lengths().to_numpy()
    )
    token_ends = (
        np.cumsum(sizes)
        + _offsets(pc.binary_length(segmentations.field("gaps").flatten()))[
            prev_gap_idx + 1
        ]
    )
    piece_ends = np.cumsum(pieces.values.field("size").to_numpy())
    first = np.searchsorted(piece_ends, token_ends - sizes, "right")
    last = np.searchsorted(piece_ends, token_ends)
    return first, last, _offsets(tokens.value_lengths())


def align_tokens(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add untruncated `input_ids` for `text`, its word `tokens`, and each token's `first_piece` and `last_piece`.

    The last two are indices into `input_ids`, where index 0 is the start id. A subword may overlap several tokens.
    """
    start_id, _, end_id, _ = tokenizer.special

    @arrow_udf("ids array<bigint>, first_piece array<int>, last_piece array<int>")
    def encode_and_align(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode_batch = batch_encoder(tokenizer)
        for segmentations in batches:
            pieces = encode_batch(segmentations.field("words"))
            *bounds, offsets = covering_pieces(segmentations, pieces)
            base_idx = np.repeat(pieces.offsets.to_numpy()[:-1], np.diff(offsets)) - 1
            indices = [
                pa.ListArray.from_arrays(offsets, (bound - base_idx).astype(np.int32))
                for bound in bounds
            ]
            ids = pa.ListArray.from_arrays(pieces.offsets, pieces.values.field("id"))
            yield pa.StructArray.from_arrays(
                [ids, *indices], ["ids", "first_piece", "last_piece"]
            )

    return df.withColumn("_aligned", encode_and_align(text_segmentations())).select(
        *df.columns,
        concat(lit([start_id]), "_aligned.ids", lit([end_id])).alias("input_ids"),
        text_segmentations()["tokens"].alias("tokens"),
        "_aligned.first_piece",
        "_aligned.last_piece",
    )


def encode_tokens(
    df: DataFrame,
    tokenizer: Tokenizer,
    max_length: int = MODEL_INPUT_LIMIT,
    pad: bool = False,
) -> DataFrame:
    """Add `input_ids`, `n_pieces` and `truncated` to a batch or streaming DataFrame, treating null `text` as empty.

    `input_ids` is truncated to `max_length`, including the start and end ids; `n_pieces` is the untruncated count.
    With `pad`, sequences are padded to `max_length` and `attention_mask` is 1 for non-padding ids.
    """
    max_pieces = max_length - 2
    if max_pieces < 0:
        raise ValueError("max_length must leave room for the start and end ids")

    @arrow_udf("array<bigint>")
    def encode_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode_batch = batch_encoder(tokenizer)
        for pieces in map(encode_batch, batches):
            yield pa.ListArray.from_arrays(pieces.offsets, pieces.values.field("id"))

    start_id, pad_id, end_id, _ = tokenizer.special
    encoded_df = df.withColumn("_pieces", encode_words(_split_words())).withColumns(
        {
            "input_ids": concat(
                lit([start_id]), F.slice("_pieces", 1, max_pieces), lit([end_id])
            ),
            "n_pieces": size("_pieces"),
            "truncated": size("_pieces") > max_pieces,
        }
    )
    if pad:
        seq_length = size("input_ids")
        mask = concat(
            array_repeat(lit(1), seq_length),
            array_repeat(lit(0), max_length - seq_length),
        )
        padded_ids = concat(
            "input_ids", array_repeat(lit(pad_id), max_length - seq_length)
        )
        encoded_df = encoded_df.withColumns(
            {"input_ids": padded_ids, "attention_mask": mask}
        )
    return encoded_df.drop("_pieces")
