"""Exact token counting using a map-side, two-tier lookup.

A text's token count is the sum of its pre-tokens' token counts. The first tier is a broadcast hash table of counts for
the corpus's frequent pre-tokens. The second is a per-worker cache that calls the tokenizer on a miss. Pre-tokens are
never exploded into rows, so counting requires no shuffle.
"""

import json
import math
import re
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from tokenizers import Regex, Tokenizer, normalizers, pre_tokenizers

from cabinpulse.llm.batches import (
    slice_batches,
    flatten_bytes,
    segment_sums,
    with_computed_columns,
)
from cabinpulse.llm.columns import sanitize_text
from cabinpulse.llm.pretokens import (
    PretokenCache,
    character_classes,
    chunk_texts,
    split_pretokens,
)
from cabinpulse.sources.files import read_file
from cabinpulse.workers import cache_per_worker

_SKETCH = "pretokens array<binary>, counts array<long>"
_SKETCHES_PER_MERGE = 8
# Unicode whitespace, which unlike Python's `str.isspace` excludes the separators U+001C to U+001F.
_WHITE_SPACE = "".join(
    chr(cp) for cp in range(0x3001) if chr(cp).isspace() and not 0x1C <= cp <= 0x1F
)
_BYTE_MASKS = np.array([(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)


class LengthTable:
    """An open-addressing hash table mapping pre-tokens of up to 15 bytes to their token counts.

    Each key packs the pre-token's bytes and size into two 64-bit words, so lookups have no false positives. A slot
    takes 17 bytes, and a length of 0 marks an empty slot.
    """

    LONGEST = 15

    def __init__(self, heads: np.ndarray, tails: np.ndarray, lengths: np.ndarray):
        self.heads = heads
        self.tails = tails
        self.lengths = lengths

    @classmethod
    def build(cls, pretokens: list[bytes], lengths: list[int]) -> "LengthTable":
        capacity = 1 << (2 * len(pretokens) + 1).bit_length()
        table = cls(
            np.zeros(capacity, np.uint64),
            np.zeros(capacity, np.uint64),
            np.zeros(capacity, np.uint8),
        )
        heads, tails, initial_slots = table._keys(pa.array(pretokens, pa.binary()))
        for head, tail, slot, length in zip(
            heads, tails, initial_slots.tolist(), lengths, strict=True
        ):
            while table.lengths[slot]:
                slot = (slot + 1) % capacity
            table.heads[slot], table.tails[slot], table.lengths[slot] = (
                head,
                tail,
                length,
            )
        return table

    def _keys(self, pretokens: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        content, offsets = flatten_bytes(pretokens)
        starts = offsets[:-1]
        sizes = np.minimum(np.diff(offsets), self.LONGEST + 1)
        padded = np.append(content, np.zeros(16, np.uint8))
        word_view = np.ndarray(len(content) + 9, "<u8", padded, strides=(1,))
        heads = word_view[starts] & _BYTE_MASKS[np.minimum(sizes, 8)]
        tails = (
            word_view[starts + 8] & _BYTE_MASKS[np.clip(sizes - 8, 0, 7)]
            | sizes.astype(np.uint64) << 56
        )
        hashes = (heads + tails * 0xC2B2AE3D27D4EB4F) * 0x9E3779B97F4A7C15
        return (
            heads,
            tails,
            (hashes >> 65 - len(self.lengths).bit_length()).astype(np.int64),
        )

    def look_up(self, pretokens: pa.Array) -> np.ndarray:
        """Return the token count of each pre-token, or 0 if it is not in the table."""
        heads, tails, slots = self._keys(pretokens)
        result = np.zeros(len(pretokens), np.int64)
        indices = np.arange(len(pretokens))
        while len(indices):
            lengths = self.lengths[slots]
            hit = (self.heads[slots] == heads) & (self.tails[slots] == tails)
            result[indices] = lengths * hit
            collisions = np.flatnonzero(~hit & (lengths > 0))
            indices = indices[collisions]
            heads = heads[collisions]
            tails = tails[collisions]
            slots = (slots[collisions] + 1) % len(self.lengths)
        return result


class _TokenCounter:
    """A per-worker token counter backed by the broadcast lookup table and a local cache."""

    def __init__(
        self,
        definition: str,
        char_classes: np.ndarray,
        table: dict[str, np.ndarray],
        cache_size: int,
    ):
        tokenizer = Tokenizer.from_str(definition)
        self._classes = char_classes
        self._table = LengthTable(**table)
        self._cache = PretokenCache(
            lambda pretokens: _encoded_lengths(tokenizer, pretokens),
            pa.int32(),
            cache_size,
        )
        self._added = {
            token.content: token
            for token in tokenizer.get_added_tokens_decoder().values()
        }
        added_pattern = "|".join(
            map(re.escape, sorted(self._added, key=len, reverse=True))
        )
        self._any_added = re.compile(f"({added_pattern or '(?!)'})")

    def count(self, texts: pa.Array) -> np.ndarray:
        # Each added token counts as one token and splits the text into parts that are encoded separately.
        parts = pa.array(
            map(self._between_added, texts.to_pylist()), pa.list_(pa.large_string())
        )
        chunks, offsets = chunk_texts(parts.flatten())
        counts = np.concatenate(
            [self._count_plain(batch) for batch in slice_batches([chunks])]
        )
        return (
            segment_sums(segment_sums(counts, offsets) + 1, parts.offsets.to_numpy())
            - 1
        )

    def _between_added(self, text: str) -> list[str]:
        parts = self._any_added.split(text)
        for i in range(1, len(parts), 2):
            token = self._added[parts[i]]
            parts[i - 1] = parts[i - 1].rstrip(_WHITE_SPACE if token.lstrip else "")
            parts[i + 1] = parts[i + 1].lstrip(_WHITE_SPACE if token.rstrip else "")
        return parts[::2]

    def _count_plain(self, texts: pa.Array) -> np.ndarray:
        pretokens, offsets = split_pretokens(texts, self._classes)
        lengths = self._table.look_up(pretokens)
        misses = np.flatnonzero(lengths == 0)
        lengths[misses] = self._cache.resolve(pretokens.take(misses)).to_numpy()
        return segment_sums(lengths, offsets)


def _encoded_lengths(tokenizer: Tokenizer, pretokens: list[bytes]) -> list[int]:
    """Count tokens in already split pre-tokens by calling the model directly, with one character per byte."""
    map_bytes = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=False
    ).pre_tokenize_str
    chars = "".join(part for part, _ in map_bytes(b"".join(pretokens).decode()))
    tokenize = tokenizer.model.tokenize
    return [
        len(tokenize(chars[start:end]))
        for start, end in pairwise(accumulate(map(len, pretokens), initial=0))
    ]


def _read_tokenizer_definition(spark: SparkSession, path: str) -> str:
    definition = read_file(spark, path).decode()
    config = json.loads(definition)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    if (
        config.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(token["single_word"] for token in config.get("added_tokens", ()))
    ):
        raise ValueError(
            f"{path} is not a byte-level tokenizer that splits unchanged text by the usual pattern"
        )
    return definition


@cache
def _classes() -> np.ndarray:
    return character_classes(
        lambda chars, text: normalizers.Replace(
            Regex(f"[^{chars}]+"), ""
        ).normalize_str(text)
    )


def _build_sketch(
    partial_counts: Iterable[tuple[pa.Array, pa.Array]], size: int
) -> Iterator[pa.RecordBatch]:
    """Merge (pre-tokens, counts) pairs into a single-row Misra-Gries summary of at most `size` entries."""
    schema = pa.schema({"pretoken": pa.binary(), "count": pa.int64()})
    summary = schema.empty_table()
    for partial in partial_counts:
        combined = pa.concat_tables([summary, pa.table(list(partial), schema=schema)])
        totals = combined.group_by("pretoken", use_threads=False).aggregate(
            [("count", "sum")]
        )
        counts = totals["count_sum"].to_numpy()
        threshold = (
            np.partition(counts, -size - 1)[-size - 1] if len(counts) > size else 0
        )
        summary = pa.table(
            [totals["pretoken"], counts - threshold], schema=schema
        ).filter(counts > threshold)
    lists = [
        pa.ListArray.from_arrays([0, len(summary)], column.combine_chunks())
        for column in summary.columns
    ]
    yield pa.record_batch(lists, names=["pretokens", "counts"])


def frequent_pretokens(
    docs: DataFrame, size: int = 1 << 16, text: str = "text"
) -> list[bytes]:
    """Return up to `size` short pre-tokens, including all whose relative frequency in the corpus exceeds 1/`size`.

    Each task summarizes its partition in one fixed-size sketch, and the sketches are merged by tree reduction.
    """
    get_char_classes = cache_per_worker(docs.sparkSession, np.asarray, _classes())

    def count_pretokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.Array, pa.Array]]:
        for texts in slice_batches(
            chunk_texts(batch.column(0))[0] for batch in batches
        ):
            counts = split_pretokens(texts, get_char_classes())[0].value_counts()
            yield counts.filter(
                pc.less_equal(pc.binary_length(counts.field(0)), LengthTable.LONGEST)
            ).flatten()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns, strict=True))
        return _build_sketch(
            ((pretokens.values, counts.values) for pretokens, counts in rows), size
        )

    texts = docs.select(sanitize_text(text))
    num_partitions = texts.rdd.getNumPartitions()
    sketches = texts.mapInArrow(
        lambda batches: _build_sketch(count_pretokens(batches), size), _SKETCH
    )
    while num_partitions > _SKETCHES_PER_MERGE:
        num_partitions = math.ceil(num_partitions / _SKETCHES_PER_MERGE)
        sketches = sketches.repartition(num_partitions).mapInArrow(merge, _SKETCH)
    return (
        sketches.repartition(1)
        .mapInArrow(merge, _SKETCH)
        .toArrow()["pretokens"]
        .combine_chunks()
        .flatten()
        .tolist()
    )


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    limit: int = 512,
    text: str = "text",
    frequent: Iterable[bytes] | None = None,
    cache_size: int = 1 << 19,
) -> DataFrame:
    """Add `n_bytes` (UTF-8 size), `n_tokens` and `over_limit` (whether `n_tokens` exceeds `limit`) for each text.

    Counts match the `tokenizers` library for the byte-level `tokenizer.json` at `tokenizer_path`, without BOS/EOS
    tokens, truncation or padding. A special token that appears in a text counts as one token. Null and empty texts
    count as 0, duplicate rows are counted independently, and existing columns with these three names are replaced.

    `frequent` lists the pre-tokens for the broadcast table, and `cache_size` limits the entries in each worker's cache.
    Both affect only performance. Computing `frequent` takes an extra pass over `docs`, so reuse the pre-tokens from an
    earlier run when available.
    """
    spark = docs.sparkSession
    definition = _read_tokenizer_definition(spark, tokenizer_path)
    pretokens = frequent_pretokens(docs, text=text) if frequent is None else frequent
    short_pretokens = [
        pretoken
        for pretoken in set(pretokens)
        if 0 < len(pretoken) <= LengthTable.LONGEST
    ]
    table = LengthTable.build(
        short_pretokens,
        _encoded_lengths(Tokenizer.from_str(definition), short_pretokens),
    )
    get_counter = cache_per_worker(
        spark, _TokenCounter, definition, _classes(), vars(table), cache_size
    )
    with_counts = with_computed_columns(
        docs,
        sanitize_text(text),
        "n_bytes long, n_tokens long",
        lambda texts: (pc.binary_length(texts).to_numpy(), get_counter().count(texts)),
    )
    return with_counts.withColumn("over_limit", col("n_tokens") > limit)
