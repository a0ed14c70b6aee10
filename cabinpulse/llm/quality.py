"""Text quality filters based on word counts and compression ratio bands.

The compression ratio of prose depends mostly on its length. A text far below the expected band is repetitive, and one
far above it is noise, such as encoded data. Fixed-size chunks are also checked, because a repetitive half and a noisy
half average out to a normal ratio.

The global bands must accept every language and style. One pass over a corpus can fit tighter lower bounds for each
language and length, which also catches prose padded with symbols or separators. These floors are stored in a lookup
table with a few rows per language, which is broadcast when small enough to avoid shuffling the text.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    floor,
    greatest,
    lit,
    log2,
    min_by,
    octet_length,
    percentile,
    sort_array,
    sqrt,
    struct,
    when,
)

from cabinpulse.llm.batches import flatten_bytes, segment_sums, with_computed_columns
from cabinpulse.llm.columns import sanitize_text
from cabinpulse.operators.joins import look_up, unique_column_name
from cabinpulse.session import materialize

# (bytes, min ratio, max ratio) of compressed to raw size at zstandard level 3. The bands leave a margin on both sides
# of legal, technical and narrative prose; short texts compress worse because of frame and table overhead.
PROSE_BANDS = (
    (128, 0.36, 1.08),
    (256, 0.33, 0.90),
    (512, 0.28, 0.79),
    (1024, 0.23, 0.71),
    (2048, 0.21, 0.64),
    (4096, 0.19, 0.585),
    (16384, 0.17, 0.55),
    (65536, 0.15, 0.53),
    (1 << 20, 0.10, 0.53),
)
_COMPRESSION_LEVEL = 3
_BUCKETS_PER_DOUBLING = 4
# Each length bucket is smoothed with one pseudo-observation at the typical standard deviation of prose, which keeps
# the thresholds of small buckets lenient.
_DEFAULT_DEVIATION = 0.06
# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349
# Unrelated texts rarely share a shingle of this length, while near duplicates share almost all of theirs.
_PASSAGE_BYTES = 32
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FLOOR_COLUMNS = ("text_floor", "chunk_floor")
_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_BEGINS_WORD_CHARACTER = ~np.isin(np.arange(256), [*b" \t\n\v\f\r", *range(0x80, 0xC0)])
_REPORT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "kept boolean, reason string, compression_ratio double, n_chunks long, n_repetitive_chunks long, "
    "n_incompressible_chunks long"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a text must meet to pass the quality filter."""

    min_words: int = 50
    max_repeat_percent: int = 50
    # Bounds are interpolated on a log scale between the listed lengths, and clamped outside that range.
    bands: tuple[tuple[int, float, float], ...] = PROSE_BANDS
    # Multibyte scripts are denser, so the upper bound is raised by this times the fraction of continuation bytes.
    multibyte_allowance: float = 0.2
    chunk_bytes: int = 1024
    max_odd_chunk_share: float = 0.25

    def against_band(
        self, sizes: np.ndarray, continuation_bytes: np.ndarray, ratios: np.ndarray
    ) -> np.ndarray:
        """Return -1, 0 or 1 for each ratio that is below, within or above the band for its size."""
        lengths, min_ratios, max_ratios = zip(*self.bands, strict=True)
        sizes = np.maximum(sizes, 1)
        low, high = (
            np.interp(np.log2(sizes), np.log2(lengths), limits)
            for limits in (min_ratios, max_ratios)
        )
        return (
            ratios > high + self.multibyte_allowance * continuation_bytes / sizes
        ).astype(int) - (ratios < low)


@dataclass(frozen=True)
class CompressionFloors:
    """Minimum compression ratios fitted to a corpus, per value of the `group` column and length bucket.

    `table` is keyed by `cell`, which combines the two, and holds the `text_floor` and `chunk_floor` thresholds.
    """

    group: str | None
    table: DataFrame


def _factorize_parts(parts: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and an integer code for each non-blank part. Equal parts within a row share a code."""
    flat = parts.flatten()
    non_blank = pc.and_(pc.not_equal(flat, ""), pc.invert(pc.ascii_is_space(flat)))
    row_ids = pc.list_parent_indices(parts).filter(non_blank).to_numpy()
    codes = flat.filter(non_blank).dictionary_encode().indices.to_numpy()
    return row_ids, _factorize_pairs(row_ids, codes)


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return pd.factorize(
        first.astype(np.int64) * (int(second.max(initial=0)) + 1) + second
    )[0]


def _word_counts(texts: pa.Array) -> tuple[np.ndarray, ...]:
    n_rows = len(texts)
    word_row_ids, words = _factorize_parts(pc.ascii_split_whitespace(texts))
    # Word codes differ between rows, so a trigram that spans two texts is never counted as a repeat.
    trigrams = _factorize_pairs(_factorize_pairs(words[:-2], words[1:-1]), words[2:])
    repeat_starts = np.flatnonzero(np.bincount(trigrams)[trigrams] > 1)
    is_repeated = np.zeros(len(words), bool)
    is_repeated[repeat_starts] = is_repeated[repeat_starts + 1] = is_repeated[
        repeat_starts + 2
    ] = True

    line_row_ids, lines = _factorize_parts(pc.split_pattern(texts, "\n"))
    content, offsets = flatten_bytes(texts)
    return (
        np.bincount(word_row_ids, minlength=n_rows),
        segment_sums(_BEGINS_WORD_CHARACTER[content], offsets),
        segment_sums(_IS_SYMBOL[content], offsets),
        np.bincount(line_row_ids[pd.Index(lines).duplicated()], minlength=n_rows),
        np.bincount(word_row_ids[is_repeated], minlength=n_rows),
    )


def _measure_compression(
    content: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    floors: np.ndarray | float,
    rules: QualityRules,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each byte range's compression ratio and a flag: -1 if too low, 0 if in range, 1 if too high."""
    view = memoryview(content)
    compress = zstandard.ZstdCompressor(level=_COMPRESSION_LEVEL).compress
    compressed_sizes = [
        len(compress(view[start:end]))
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
    ]
    sizes = ends - starts
    continuations = np.flatnonzero(content & 0xC0 == 0x80)
    ratios = np.array(compressed_sizes) / np.maximum(sizes, 1)
    flags = rules.against_band(
        sizes,
        np.searchsorted(continuations, ends) - np.searchsorted(continuations, starts),
        ratios,
    )
    return ratios, np.where(ratios < floors, -1, flags)


def _compression_metrics(
    batch: pa.StructArray, rules: QualityRules
) -> tuple[np.ndarray, ...]:
    """Return each text's compression ratio, band flag and chunk counts (total, below the band, above the band)."""
    texts, (text_floors, chunk_floors) = batch.field("text"), (
        batch.field(name).to_numpy() for name in _FLOOR_COLUMNS
    )
    content, offsets = flatten_bytes(texts)
    sizes = np.diff(offsets)
    chunk_size = rules.chunk_bytes
    n_chunks = np.where(sizes < chunk_size, 0, -(-sizes // chunk_size))
    row_ids = np.repeat(np.arange(len(texts)), n_chunks)
    chunk_indices = np.arange(len(row_ids)) - (np.cumsum(n_chunks) - n_chunks)[row_ids]
    # Align the last chunk with the end of its text, so all chunks are the same size and every byte is covered.
    starts = np.minimum(
        offsets[row_ids] + chunk_indices * chunk_size, offsets[row_ids + 1] - chunk_size
    )
    _, flags = _measure_compression(
        content, starts, starts + chunk_size, chunk_floors[row_ids], rules
    )
    n_below, n_above = (
        np.bincount(row_ids[flags == flag], minlength=len(texts)) for flag in (-1, 1)
    )
    return (
        *_measure_compression(content, offsets[:-1], offsets[1:], text_floors, rules),
        n_chunks,
        n_below,
        n_above,
    )


def _build_report(batch: pa.StructArray, rules: QualityRules) -> dict[str, object]:
    texts = batch.field("text")
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words = _word_counts(texts)
    ratios, flags, n_chunks, n_below, n_above = _compression_metrics(batch, rules)
    too_many_outliers = n_below + n_above > rules.max_odd_chunk_share * n_chunks
    failures = {
        "too_few_words": n_words < rules.min_words,
        "repeated_words": 100 * n_repeat_words > rules.max_repeat_percent * n_words,
        "repetitive": flags < 0,
        "incompressible": flags > 0,
        "repetitive_chunks": too_many_outliers & (n_below >= n_above),
        "incompressible_chunks": too_many_outliers,
    }
    reasons = np.select(list(failures.values()), list(failures), "")
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": n_symbols,
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": n_repeat_words,
        "base_failed": failures["too_few_words"] | failures["repeated_words"],
        "kept": reasons == "",
        "reason": pa.array(reasons, mask=reasons == ""),
        "compression_ratio": pc.if_else(pc.equal(texts, ""), None, ratios),
        "n_chunks": n_chunks,
        "n_repetitive_chunks": n_below,
        "n_incompressible_chunks": n_above,
    }


def _dedup_keys(
    content: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's hash and its MinHash, taken over the full text and its shingles that start at whitespace."""
    view = memoryview(content)
    bounds = pairwise(offsets.tolist())
    digests = np.array(
        [xxhash.xxh3_64_intdigest(view[start:end]) for start, end in bounds], np.uint64
    )
    starts = np.flatnonzero(content <= ord(" "))
    row_ids = np.repeat(
        np.arange(len(digests)), np.diff(np.searchsorted(starts, offsets))
    )
    in_bounds = starts + _PASSAGE_BYTES <= offsets[row_ids + 1]
    min_hashes = digests.copy()
    if in_bounds.any():
        shingles = np.lib.stride_tricks.sliding_window_view(content, _PASSAGE_BYTES)[
            starts[in_bounds]
        ]
        hashes = np.zeros(len(shingles), np.uint64)
        for block in shingles.view(np.uint64).T:
            hashes = (hashes ^ (hashes >> 32) ^ block) * _HASH_MULTIPLIER
        np.minimum.at(min_hashes, row_ids[in_bounds], hashes)
    return digests.view(np.int64), min_hashes.view(np.int64)


def _group_key(group: str | None) -> Column:
    return (lit(None) if group is None else col(group)).cast("string")


def _length_bucket(size: Column) -> Column:
    return floor(log2(greatest(size, lit(1))) * _BUCKETS_PER_DOUBLING)


def _cell(group: Column, length_bucket: Column) -> Column:
    """Build a composite join key. A null group omits the colon, so it cannot collide with a named group."""
    return concat_ws(":", length_bucket.cast("string"), group)


def fit_compression_floors(
    docs: DataFrame,
    group: str | None = "lang",
    rules: QualityRules = QualityRules(),
    n_stddevs: float = 4.0,
    text_col: str = "text",
) -> CompressionFloors:
    """Fit floors `n_stddevs` standard deviations below the median ratio of each group and length bucket in `docs`.

    Exact duplicates and near duplicates with the same MinHash count once per bucket. The standard deviation is
    estimated from the IQR, so it is robust to outliers. Each bucket uses the median floor of itself and its two
    neighbours, so a single low-quality bucket cannot set a floor. Null is its own group, and the number of groups is
    unlimited. Buckets that lack a neighbour, as in an empty or tiny table, fall back to the global bands.
    """

    def compute_metrics(texts: pa.Array) -> tuple[np.ndarray, ...]:
        content, offsets = flatten_bytes(texts)
        ratios, flags = _measure_compression(
            content, offsets[:-1], offsets[1:], 0.0, rules
        )
        return np.diff(offsets), ratios.round(3), flags, *_dedup_keys(content, offsets)

    inputs = docs.select(_group_key(group), sanitize_text(text_col)).toDF(
        "group", "text"
    )
    deduplicated = (
        with_computed_columns(
            inputs,
            col("text"),
            "size long, ratio double, side long, digest long, family long",
            compute_metrics,
        )
        .where("side = 0")
        .groupBy("group", _length_bucket(col("size")).alias("length_class"), "family")
        .agg(min_by("ratio", "digest").alias("ratio"))
    )
    # Rounded ratios have at most a thousand distinct values, which bounds the aggregation state of exact percentiles.
    n_texts = count("*")
    quartiles = percentile("ratio", [0.25, 0.5, 0.75])
    sum_squares = (
        n_texts * ((quartiles[2] - quartiles[0]) / _IQR_PER_STDDEV) ** 2
        + _DEFAULT_DEVIATION**2
    )
    raw_floor = quartiles[1] - n_stddevs * sqrt(sum_squares / (n_texts + 1))
    buckets = deduplicated.groupBy("group", "length_class").agg(raw_floor.alias("own"))
    # A group has at most 125 buckets, since no text exceeds 2 GiB.
    group_window = Window.partitionBy("group")
    length_bucket = col("length_class")
    neighbour_window = group_window.orderBy("length_class").rangeBetween(-1, 1)
    sorted_floors = sort_array(collect_list("own").over(neighbour_window))
    median = when(F.size(sorted_floors) == 3, sorted_floors[1])
    chunk_floor = when(
        length_bucket == _length_bucket(lit(rules.chunk_bytes)), col("text_floor")
    )
    table = buckets.withColumn("text_floor", median).select(
        _cell(col("group"), length_bucket).alias("cell"),
        "text_floor",
        F.max(chunk_floor).over(group_window).alias("chunk_floor"),
    )
    return CompressionFloors(group, materialize(table))


def _with_quality_columns(
    docs: DataFrame,
    floors: CompressionFloors | None,
    text_col: str,
    schema: str,
    compute: Callable[[pa.StructArray], Sequence[object]],
) -> DataFrame:
    """Add the columns in `schema` by applying `compute` to batches of (text, text_floor, chunk_floor) structs."""

    def build_input(*values: Column) -> Column:
        fields = (
            coalesce(value, lit(0.0)).alias(name)
            for name, value in zip(_FLOOR_COLUMNS, values, strict=True)
        )
        return struct(sanitize_text(text_col).alias("text"), *fields)

    if floors is None:
        return with_computed_columns(
            docs, build_input(lit(None), lit(None)), schema, compute
        )
    join_key, *floor_cols = (
        unique_column_name(docs, f"_{name}") for name in ("cell", *_FLOOR_COLUMNS)
    )
    keyed = docs.withColumn(
        join_key,
        _cell(
            _group_key(floors.group),
            _length_bucket(octet_length(sanitize_text(text_col))),
        ),
    )
    # ID and name columns distinguish rows with duplicate text, in case the join needs salting.
    salt_key = struct(
        join_key,
        *(
            col(f"`{name}`")
            for name, dtype in docs.dtypes
            if dtype in ("bigint", "string")
        ),
    )
    joined = look_up(
        keyed, floors.table.toDF(join_key, *floor_cols), join_key, spread_by=salt_key
    )
    return with_computed_columns(
        joined, build_input(*map(col, floor_cols)), schema, compute
    ).drop(join_key, *floor_cols)


def assess_quality(
    docs: DataFrame,
    floors: CompressionFloors | None = None,
    rules: QualityRules = QualityRules(),
    text_col: str = "text",
) -> DataFrame:
    """Add quality metrics, a `kept` flag and the first rejection `reason`, which is null for kept texts.

    Words are delimited by ASCII whitespace. `word_chars` counts their code points, `n_symbols` the characters
    `#*$%&|<>`, `n_dup_lines` the non-blank lines that duplicate an earlier line, and `n_repeat_words` the words in
    trigrams that occur more than once. `base_failed` means too few words or too many repeated ones. Any other text is
    kept unless its `compression_ratio`, or that of too many of its chunks, is outside the band or below the `floors`
    for its group and length.

    A value exactly at a threshold passes. Null and empty texts have no words and a null ratio, and are rejected. A text
    shorter than the chunk size has no chunks. Duplicate rows get identical results. Existing columns with the same
    names as the added columns are overwritten.
    """
    return _with_quality_columns(
        docs,
        floors,
        text_col,
        _REPORT_SCHEMA,
        lambda batch: list(_build_report(batch, rules).values()),
    )


def drop_low_quality(
    docs: DataFrame,
    floors: CompressionFloors | None = None,
    rules: QualityRules = QualityRules(),
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that pass `assess_quality`, with all input columns unchanged regardless of their names."""
    kept_col = unique_column_name(docs, "_kept")
    assessed = _with_quality_columns(
        docs,
        floors,
        text_col,
        f"{kept_col} boolean",
        lambda batch: [_build_report(batch, rules)["kept"]],
    )
    return assessed.where(col(kept_col)).drop(kept_col)
