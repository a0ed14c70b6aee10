"""Approximate aggregations using fixed-size sketches that are built per task and merged by Spark."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bitwise_not,
    call_function,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from cabinpulse.functions.text import word_tokens
from cabinpulse.functions.times import millis_between
from cabinpulse.operators.filters import filter_sentiment
from cabinpulse.operators.messages import decode_messages, to_comments, with_known_time
from cabinpulse.operators.sizing import aggregation_salt

# HyperLogLog with 2^14 registers: at most 8 KiB, with a standard error of 0.8%.
_HLL_PRECISION = 14

# A KLL sketch of this size has a rank error of about 0.1%.
_QUANTILE_SKETCH_SIZE = 2000

# A frequent-items sketch tracking this many terms has a count error below 0.05% of all occurrences.
_MAX_TRACKED_TERMS = 6000
# A 0.45% support threshold therefore keeps all terms at or above 0.5% and none below 0.4%; at most 250 can qualify.
_MIN_TERM_SUPPORT = 0.0045
_MAX_FREQUENT_TERMS = 250

# Split-block Bloom filter: each id sets one bit in each half of the four 64-bit words of one block.
# At 16 ids per block (two bytes per id), the false positive rate is about 0.13%.
_WORDS_PER_BLOCK = 4
_IDS_PER_BLOCK = 16


def daily_comment_sketches(fetched_comments: DataFrame) -> DataFrame:
    """Build an HLL sketch of comment ids per airline and fetch date, along with the exact occurrence count."""
    # Hash the id first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("comment_id"), _HLL_PRECISION)
    return (
        fetched_comments.filter(col("comment_id").isNotNull())
        .groupBy("airline", col("fetched_at").cast("date").alias("fetch_date"))
        .agg(count("*").alias("sightings"), sketch.alias("sketch"))
    )


def estimate_distinct_comments(
    sketches_df: DataFrame, by: Sequence[str] = ("airline",)
) -> DataFrame:
    """Estimate distinct comments by merging daily sketches; a comment fetched on several days counts once."""
    return sketches_df.groupBy(*by).agg(
        F.sum("sightings").alias("sightings"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_comments"),
    )


def delay_quantiles(records: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 latency from comment creation to publication for each airline."""
    percentiles = (50, 90, 99)
    delay_ms = millis_between("event_time", "published_at")
    merged_sketch = kll_merge_agg_bigint("sketch", _QUANTILE_SKETCH_SIZE)
    quantiles = kll_sketch_get_quantile_bigint(
        merged_sketch, lit([pct / 100 for pct in percentiles])
    )
    return (
        with_known_time(to_comments(decode_messages(records), "published_at"))
        .groupBy("airline", aggregation_salt())
        .agg(
            count("*").alias("n"),
            kll_sketch_agg_bigint(delay_ms, _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .groupBy("airline")
        .agg(F.sum("n").alias("n"), quantiles.alias("at"))
        .select(
            "airline",
            "n",
            *[col("at")[i].alias(f"p{pct}_ms") for i, pct in enumerate(percentiles)],
        )
    )


def frequent_complaint_terms(comments: DataFrame) -> DataFrame:
    """Find terms that account for about 0.5% or more of the tokens in each airline's negative comments."""
    sketch = expr(f"approx_top_k_accumulate(lower(token), {_MAX_TRACKED_TERMS})")
    top_terms = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {_MAX_TRACKED_TERMS}), {_MAX_FREQUENT_TERMS})"
    )
    return (
        filter_sentiment(comments)
        .select("airline", explode(word_tokens("text")).alias("token"))
        .groupBy("airline", aggregation_salt())
        .agg(sketch.alias("sketch"), count("*").alias("terms"))
        .groupBy("airline")
        .agg(top_terms.alias("top"), F.sum("terms").alias("total_terms"))
        .select("airline", inline("top").alias("term", "estimate"), "total_terms")
        .filter(col("estimate") >= col("total_terms") * _MIN_TERM_SUPPORT)
    )


def _bloom_block_index(key_col: str, num_blocks: int) -> Column:
    return pmod(xxhash64(key_col), lit(num_blocks))


def _bloom_bit_mask(key_col: str, word_idx: int) -> Column:
    key_hash = xxhash64(key_col, lit(word_idx))
    bit_positions = (
        key_hash.bitwiseAND(31),
        shiftright(key_hash, 5).bitwiseAND(31) + 32,
    )
    low, high = (
        call_function("shiftleft", lit(1).cast("long"), pos.cast("int"))
        for pos in bit_positions
    )
    return low.bitwiseOR(high)


def build_bloom_filter(seen_df: DataFrame, key_col: str = "comment_id") -> DataFrame:
    """Build a Bloom filter of the non-null keys as a DataFrame with one row per block.

    The filter is built by an aggregation and probed by a join, so it does not need to fit in memory.
    """
    keys_df = seen_df.select(key_col).dropna()
    cardinality = keys_df.agg(
        hll_sketch_estimate(hll_sketch_agg(xxhash64(key_col)))
    ).first()[0]
    num_blocks = max(1, ceil(cardinality / _IDS_PER_BLOCK))
    words = array(
        *[
            bit_or(_bloom_bit_mask(key_col, word_idx))
            for word_idx in range(_WORDS_PER_BLOCK)
        ]
    )
    bloom_df = keys_df.groupBy(
        _bloom_block_index(key_col, num_blocks).alias("block")
    ).agg(words.alias("words"))
    return bloom_df.withColumn("blocks", lit(num_blocks))


def exclude_probably_seen(
    df: DataFrame, bloom_df: DataFrame, key_col: str = "comment_id"
) -> DataFrame:
    """Keep rows whose key is definitely not in the Bloom filter. False positives also drop a few unseen keys."""
    first_block = bloom_df.select("blocks").first()
    if first_block is None:
        return df
    might_contain = col("block") == _bloom_block_index(key_col, first_block["blocks"])
    for word_idx in range(_WORDS_PER_BLOCK):
        might_contain &= (
            bitwise_not(col("words")[word_idx]).bitwiseAND(
                _bloom_bit_mask(key_col, word_idx)
            )
            == 0
        )
    return df.join(bloom_df.select("block", "words"), might_contain, "left_anti")
