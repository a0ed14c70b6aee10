"""Byte-level BPE implemented in SQL and run by an in-process DuckDB on each Spark partition.

Encoding is a recursive CTE over (word, position, token) rows, and decoding is an ordered aggregation. Texts are
never shuffled, and each worker caches encoded words, so a distinct word goes through the recursive query only on a
cache miss.
"""

import base64
from collections.abc import Callable
from functools import cache, lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cabinpulse.llm.batches import (
    slice_batches,
    unflatten_bytes,
    flatten_bytes,
    with_computed_columns,
)
from cabinpulse.llm.columns import sanitize_text
from cabinpulse.llm.pretokens import (
    PretokenCache,
    character_classes,
    chunk_texts,
    split_pretokens,
)
from cabinpulse.ml.arrays import slice_by_size
from cabinpulse.sources.files import read_file
from cabinpulse.workers import cache_per_worker

# Two tokens can merge if their concatenated bytes form a token. That token's id is the merge rank.
MERGE_TABLE_SQL = """
CREATE TABLE merges AS
SELECT head.token, tail.token AS successor, whole.token AS merged
FROM (SELECT token, piece, unnest(range(1, octet_length(piece))) AS cut FROM vocabulary) AS whole
JOIN vocabulary AS head ON head.piece = whole.piece[:cut]
JOIN vocabulary AS tail ON tail.piece = whole.piece[cut + 1:]
"""

# Each iteration merges the lowest-ranked pair in every word, taking the leftmost on ties. A word with no pair in
# the merge table has converged and is emitted one last time with `settled` set to true.
ENCODE_SQL = """
WITH RECURSIVE symbols(word, position, token, successor, settled) AS (
    SELECT word, position, token, successor, false FROM word_bytes
    UNION ALL
    SELECT word,
           if(position > pair, position - 1, position),
           if(position = pair + 1, merged, token),
           if(position = pair - 1, merged, successor),
           pair IS NULL
    FROM symbols
    LEFT JOIN (
        SELECT word, min((merged::BIGINT << 32) + position) AS best,
               (best >> 32)::INTEGER AS merged, (best & 4294967295)::INTEGER AS pair
        FROM symbols JOIN merges USING (token, successor)
        WHERE NOT settled
        GROUP BY word
    ) USING (word)
    WHERE NOT settled AND position IS DISTINCT FROM pair
)
SELECT word, token FROM symbols WHERE settled ORDER BY word, position
"""

DECODE_SQL = """
SELECT run, list(piece ORDER BY position) AS pieces
FROM token_rows LEFT JOIN vocabulary USING (token)
GROUP BY run
ORDER BY run
"""

_ROWS_PER_QUERY = 1 << 18
# Recursion depth grows with word length, so longer words are encoded in sliding windows with 50% overlap.
_WINDOW_BYTES = 128
_ID = np.dtype("<u4")


class BytePairCodec:
    """Per-worker BPE codec backed by DuckDB. Token id sequences are packed as little-endian 32-bit integers."""

    def __init__(
        self, ranks: dict[bytes, int], char_classes: np.ndarray, cache_size: int
    ):
        self._ranks, self._classes = ranks, char_classes
        self._byte_tokens = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._sizes[list(ranks.values())] = list(map(len, ranks))
        self._cache = PretokenCache(self._encode_words, pa.binary(), cache_size)
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        vocabulary = pa.table(
            {"token": pa.array(ranks.values(), pa.int32()), "piece": list(ranks)}
        )
        self._database.from_arrow(vocabulary).create("vocabulary")
        self._database.execute(MERGE_TABLE_SQL)

    def encode(self, texts: pa.Array) -> pa.Array:
        chunks, text_offsets = chunk_texts(texts)
        data, offsets = flatten_bytes(
            pa.concat_arrays(map(self._encode_slice, slice_batches([chunks])))
        )
        return unflatten_bytes(data, offsets[text_offsets])

    def _encode_slice(self, texts: pa.Array) -> pa.Array:
        words, text_offsets = split_pretokens(texts, self._classes)
        data, word_offsets = flatten_bytes(self._cache.resolve(words))
        return unflatten_bytes(data, word_offsets[text_offsets])

    def decode(self, sequences: pa.Array) -> pa.Array:
        """Decode each sequence to bytes, or to null if it contains an out-of-vocabulary id."""
        data, offsets = flatten_bytes(sequences)
        tokens = data.view("<i4")
        offsets = offsets // _ID.itemsize
        decoded = [np.empty(0, np.uint8)]
        decoded_offsets = np.zeros(len(offsets), np.int64)
        is_invalid = np.zeros(len(sequences), bool)
        # A long sequence spans several queries, each decoding one contiguous chunk of it.
        for start in range(0, len(tokens), _ROWS_PER_QUERY):
            positions = np.arange(
                start, min(start + _ROWS_PER_QUERY, len(tokens)), dtype=np.int32
            )
            seq_ids = (np.searchsorted(offsets, positions, "right") - 1).astype(
                np.int32
            )
            result = self._query(
                DECODE_SQL,
                "token_rows",
                run=seq_ids,
                position=positions,
                token=tokens[positions],
            )
            pieces = result["pieces"].combine_chunks().flatten()
            is_invalid[seq_ids[pieces.is_null().to_numpy(zero_copy_only=False)]] = True
            piece_bytes, piece_offsets = flatten_bytes(pieces)
            decoded.append(piece_bytes)
            decoded_offsets += piece_offsets[
                np.clip(offsets - start, 0, len(positions))
            ]
        return pc.if_else(
            is_invalid, None, unflatten_bytes(np.concatenate(decoded), decoded_offsets)
        )

    def _query(self, sql: str, view_name: str, **columns: np.ndarray) -> pa.Table:
        self._database.register(view_name, pa.table(columns))
        return self._database.sql(sql).to_arrow_table()

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        # A word in the vocabulary is encoded as a single token, even if no sequence of merges produces it.
        encoded = {
            word: self._ranks[word].to_bytes(_ID.itemsize, "little")
            for word in words
            if word in self._ranks
        }
        long_words = [
            word for word in words if word not in encoded and len(word) > _WINDOW_BYTES
        ]
        short_words = [
            word for word in words if word not in encoded and len(word) <= _WINDOW_BYTES
        ]
        merged = self._contract(
            [
                *short_words,
                *{window for word in long_words for _, window in _windows(word)},
            ]
        )
        encoded |= {word: self._splice(word, merged) for word in long_words}
        return [encoded.get(word) or merged[word] for word in words]

    def _contract(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Apply BPE merges to each word until no mergeable pair remains."""
        encodings = {}
        for batch_slice in slice_by_size(
            np.array(list(map(len, words))), _ROWS_PER_QUERY
        ):
            data, offsets = flatten_bytes(
                pa.array(words[batch_slice], pa.large_binary())
            )
            word_ids = np.repeat(
                np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets)
            )
            positions = (np.arange(len(data)) - offsets[word_ids]).astype(np.int32)
            tokens = self._byte_tokens[data]
            successors = np.roll(tokens, -1)
            successors[offsets[1:] - 1] = -1
            result = self._query(
                ENCODE_SQL,
                "word_bytes",
                word=word_ids,
                position=positions,
                token=tokens,
                successor=successors,
            )
            packed_offsets = (
                np.searchsorted(result["word"].to_numpy(), np.arange(len(offsets)))
                * _ID.itemsize
            )
            packed = unflatten_bytes(
                result["token"].to_numpy().astype(_ID).view(np.uint8), packed_offsets
            )
            encodings.update(
                zip(
                    words[batch_slice],
                    packed.to_numpy(zero_copy_only=False),
                    strict=True,
                )
            )
        return encodings

    def _splice(self, word: bytes, window_encodings: dict[bytes, bytes]) -> bytes:
        """Combine a long word's window encodings into the exact encoding of the whole word.

        A token sequence is the BPE encoding of its bytes if and only if the same holds for every adjacent pair, so two
        encodings can be spliced at any token they share at the same offset. If a window shares no token with the
        preceding output, backtrack to earlier token boundaries and re-encode until it does.
        """
        encode_window = lru_cache(maxsize=256)(
            lambda window: self._contract([window])[window]
        )
        spliced: list[tuple[int, int]] = []
        for start, window in _windows(word):
            end, lookback = start + len(window), _WINDOW_BYTES
            window_tokens = self._place(window_encodings[window], start)
            while start > 0:
                tail = spliced[-lookback:]
                if overlap := set(tail).intersection(window_tokens):
                    splice_point = max(overlap)
                    del spliced[len(spliced) - len(tail) + tail.index(splice_point) :]
                    spliced += window_tokens[window_tokens.index(splice_point) :]
                    break
                start = next(
                    (
                        offset
                        for offset, _ in reversed(spliced)
                        if offset <= end - lookback
                    ),
                    0,
                )
                window_tokens, lookback = (
                    self._place(encode_window(word[start:end]), start),
                    2 * lookback,
                )
            else:
                spliced = window_tokens
        return np.array([token for _, token in spliced], _ID).tobytes()

    def _place(self, encoding: bytes, start: int) -> list[tuple[int, int]]:
        tokens = np.frombuffer(encoding, _ID)
        sizes = self._sizes[tokens]
        return list(
            zip(
                (start + np.cumsum(sizes) - sizes).tolist(),
                tokens.tolist(),
                strict=True,
            )
        )


def _windows(word: bytes) -> list[tuple[int, bytes]]:
    stride = _WINDOW_BYTES // 2
    return [
        (start, word[start : start + _WINDOW_BYTES])
        for start in range(0, len(word) - stride, stride)
    ]


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Read a `.tiktoken` file. Each line has a base64-encoded token and its id, which is also its merge rank."""
    lines = map(bytes.split, filter(bytes.strip, read_file(spark, path).splitlines()))
    ranks = {base64.b64decode(piece): int(rank) for piece, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)) or len(
        set(ranks.values())
    ) < len(ranks):
        raise ValueError(f"{path} must hold all 256 single bytes, and no rank twice")
    return ranks


@cache
def _classes() -> np.ndarray:
    byte_ranks = {bytes([byte]): byte for byte in range(256)}

    def extract_matches(pattern: str, text: str) -> str:
        matcher = tiktoken.Encoding(
            "class", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        return bytes(matcher.encode_ordinary(text)).decode()

    return character_classes(extract_matches)


def _make_codec(
    spark: SparkSession, ranks_path: str, cache_size: int = 1 << 19
) -> Callable[[], BytePairCodec]:
    return cache_per_worker(
        spark, BytePairCodec, read_ranks(spark, ranks_path), _classes(), cache_size
    )


def _id_columns(sequences: pa.Array, packed: bool) -> tuple[pa.Array, np.ndarray]:
    data, offsets = flatten_bytes(sequences)
    offsets = offsets // _ID.itemsize
    ids = (
        sequences.cast(pa.binary())
        if packed
        else pa.ListArray.from_arrays(offsets, data.view("<i4"))
    )
    return ids, np.diff(offsets)


def _id_schema(packed: bool) -> str:
    return f"token_ids {'binary' if packed else 'array<int>'}, n_tokens long"


def encode_texts(
    docs: DataFrame, ranks_path: str, text: str = "text", packed: bool = False
) -> DataFrame:
    """Add `token_ids` and `n_tokens` columns, matching `tiktoken` for the given ranks and the standard split pattern.

    Special token strings are treated as ordinary text. The ids are an array or, if `packed`, a binary of little-endian
    unsigned 32-bit integers (the training shard format). Null and empty texts produce no ids, and words of any length
    are encoded exactly. Duplicate rows are preserved, and existing columns with the output names are overwritten.
    """
    get_codec = _make_codec(docs.sparkSession, ranks_path)
    return with_computed_columns(
        docs,
        sanitize_text(text),
        _id_schema(packed),
        lambda texts: _id_columns(get_codec().encode(texts), packed),
    )


def decode_tokens(
    rows: DataFrame, ranks_path: str, token_ids: str = "token_ids"
) -> DataFrame:
    """Decode each array or packed binary of token ids into a binary `decoded` column, which may not be valid UTF-8.

    Empty input decodes to empty bytes. The result is null if the input is null, contains a null or unknown id, or
    ends with a truncated id.
    """
    get_codec = _make_codec(rows.sparkSession, ranks_path)

    def decode_batch(values: pa.Array) -> list[pa.Array]:
        if pa.types.is_list(values.type):
            is_valid = values.is_valid()
            lengths = pc.list_value_length(values).fill_null(0).to_numpy()
            ids = (
                values.flatten()
                .fill_null(-1)
                .to_numpy()
                .astype(np.int64)
                .clip(-1, 2**31 - 1)
                .astype("<i4")
            )
            sequences = unflatten_bytes(
                ids.view(np.uint8), np.append(0, np.cumsum(lengths)) * _ID.itemsize
            )
        else:
            is_valid = pa.array(
                pc.binary_length(values).fill_null(1).to_numpy() % _ID.itemsize == 0
            )
            sequences = pc.if_else(is_valid, values, b"")
        return [
            pc.if_else(is_valid, get_codec().decode(sequences), None).cast(pa.binary())
        ]

    return with_computed_columns(rows, col(token_ids), "decoded binary", decode_batch)


def encode_and_decode(
    docs: DataFrame, ranks_path: str, text: str = "text", packed: bool = False
) -> DataFrame:
    """Combine `encode_texts` and `decode_tokens` on one worker, to verify that the round trip is lossless."""
    get_codec = _make_codec(docs.sparkSession, ranks_path)

    def round_trip(texts: pa.Array) -> list[object]:
        sequences = get_codec().encode(texts)
        return [
            *_id_columns(sequences, packed),
            get_codec().decode(sequences).cast(pa.binary()),
        ]

    return with_computed_columns(
        docs, sanitize_text(text), f"{_id_schema(packed)}, decoded binary", round_trip
    )
