"""Streaming deduplication across micro-batches."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from cabinpulse.functions.times import to_instant
from cabinpulse.operators.dedup import dedup_first_seen

# Spark's initial watermark is the epoch, so rows at or before it would be late. This offset shifts year 1 past it.
_WATERMARK_OFFSET = "INTERVAL '720000' DAY"


def count_arrivals(
    df: DataFrame, key: str, seen_keys: DataFrame | None = None
) -> DataFrame:
    """Add running counts per key to a stream for `filter_first_arrivals`. Run the result in update mode.

    `dropDuplicates` keeps an arbitrary row within a micro-batch and shuffles all duplicates of a key to one task. Here,
    input rows pass through unchanged and each micro-batch gains one row per key with its running count. Counts are
    partially aggregated before the shuffle and are the only state; keys are never evicted. Keys from the `seen_keys`
    stream seed the state once and are never treated as new.
    """
    keys = (
        df.select(key)
        if seen_keys is None
        else df.select(key).union(seen_keys.select(key))
    )
    running_counts = keys.groupBy(key).agg(count("*").alias("_ever"))
    return df.unionByName(running_counts, allowMissingColumns=True)


def filter_first_arrivals(
    batch: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Return the first row of each previously unseen key in a micro-batch from `count_arrivals`.

    A key is new if its running count equals its row count in this batch. The cost depends only on the batch, not on
    how many keys the stream has seen.
    """
    is_new = F.max("_ever") == count_if(col("_ever").isNull())
    return (
        dedup_first_seen(batch, key, order_by, _new=is_new)
        .filter("_new")
        .drop("_ever", "_new")
    )


def deduplicate_within_batch(
    df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key within each micro-batch, without using state.

    Spark's streaming deduplication keeps an arbitrary row within a micro-batch, and streams cannot be sorted. Each
    Arrow batch is deduplicated before the shuffle, so a hot key shuffles only one row in every few thousand.
    """

    def keep_first_per_key(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        if not batches:
            return []
        sorted_table = pa.Table.from_batches(batches).sort_by(
            [(name, "ascending") for name in order_by]
        )
        key_codes = (
            sorted_table[key]
            .combine_chunks()
            .dictionary_encode(null_encoding="encode")
            .indices.to_numpy()
        )
        return sorted_table.take(
            np.unique(key_codes, return_index=True)[1]
        ).to_batches()

    def deduplicate_map_side(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from keep_first_per_key([batch])

    repartitioned = df.mapInArrow(deduplicate_map_side, df.schema).repartition(key)
    return repartitioned.mapInArrow(
        lambda batches: iter(keep_first_per_key(list(batches))), df.schema
    )


def stream_dedup(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    remember: str | None = None,
    time_col: str = "fetched_at",
) -> DataFrame:
    """Deduplicate a stream, emitting the first row per key. State is retained indefinitely by default.

    Set `remember`, for example to '1 hour', to bound the state: a key is evicted once the watermark is that far past
    its emitted row, and may then be emitted again. The watermark lags `time_col` by the same interval, and rows behind
    it are dropped. `time_col` must be a timezone-naive timestamp column that follows arrival order.
    """
    first_rows = deduplicate_within_batch(df, key, order_by)
    if remember is None:
        return first_rows.dropDuplicates([key])
    timestamped = first_rows.withColumn(
        "_instant", to_instant(col(time_col) + expr(_WATERMARK_OFFSET))
    )
    return (
        timestamped.withWatermark("_instant", remember)
        .dropDuplicatesWithinWatermark([key])
        .drop("_instant")
    )
