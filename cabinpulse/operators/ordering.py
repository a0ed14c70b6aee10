"""Distributed operations over a global ordering that avoid a single-partition shuffle."""

from collections.abc import Sequence
from itertools import accumulate
from math import ceil

import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from cabinpulse.operators.joins import salt_column
from cabinpulse.operators.sizing import get_target_parallelism
from cabinpulse.session import materialize

# `monotonically_increasing_id` stores the row index within the partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1

# Ranges are hash partitioned, so use several per task to reduce skew from collisions.
_RANGES_PER_TASK = 4


def row_index_in_partition() -> Column:
    """Return the zero-based index of each row within its partition."""
    return monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)


def check_limit(limit: int) -> None:
    """Raise ValueError unless `limit` is a positive integer."""
    if not isinstance(limit, int) or limit < 1:
        raise ValueError(f"the limit must be a whole number, at least 1, not {limit!r}")


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], start: int = 1, name: str = "id"
) -> tuple[DataFrame, int]:
    """Prepend a column of consecutive row numbers from `start`, and return the result and its row count.

    Rows are range partitioned and sorted, then offset by the cumulative size of the preceding partitions. Range
    boundaries are sampled, so the data is materialized to shared storage to keep them stable before counting.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    index_cols = {"_range": spark_partition_id(), "_place": row_index_in_partition()}
    indexed_df = materialize(sorted_df.withColumns(index_cols))
    partition_sizes = dict(
        sorted(indexed_df.groupBy("_range").count().collect())
    )  # One row per partition.
    *offsets, end = accumulate(partition_sizes.values(), initial=start)
    if len(partition_sizes) > 1:
        offsets_df = df.sparkSession.createDataFrame(
            pa.table({"_range": list(partition_sizes), "_first": offsets})
        )
        indexed_df = indexed_df.join(broadcast(offsets_df), "_range")
    else:
        indexed_df = indexed_df.withColumn("_first", lit(start))
    return (
        indexed_df.select((col("_first") + col("_place")).alias(name), *df.columns),
        end - start,
    )


def assign_ids(
    df: DataFrame, order_by: Sequence[Column | str], start: int = 1, name: str = "id"
) -> DataFrame:
    """Assign sequential ids with `add_row_numbers`, returning only the DataFrame."""
    return add_row_numbers(df, order_by, start, name)[0]


def rank_aggregated_rows(
    agg_df: DataFrame, order_by: Sequence[Column | str], name: str = "id"
) -> DataFrame:
    """Assign sequential ids to an aggregation result, which AQE usually coalesces into a single partition.

    A single partition is sorted locally, avoiding the sampling, shuffle and count jobs of `assign_ids`.
    """
    materialized_df = materialize(agg_df)
    if materialized_df.rdd.getNumPartitions() > 1:
        return assign_ids(materialized_df, order_by, name=name)
    return materialized_df.sortWithinPartitions(*order_by).select(
        (row_index_in_partition() + 1).alias(name), "*"
    )


def split_partitions(df: DataFrame, block_size: int, max_blocks: int) -> DataFrame:
    """Split partitions by distributing their blocks round-robin, so that none exceeds `max_blocks` blocks.

    A block is `block_size` consecutive rows, or the remainder at the end of a partition. Block boundaries are
    preserved in the new partitions. Row indices are materialized to shared storage so retries are deterministic.
    """
    counts_df = df.groupBy(spark_partition_id()).count()
    if (counts_df.agg(F.max("count")).first()[0] or 0) <= block_size * max_blocks:
        return df
    indexed_df = materialize(
        df.withColumns(
            {"_partition": spark_partition_id(), "_place": row_index_in_partition()}
        )
    )
    partition_sizes = dict(
        sorted(indexed_df.groupBy("_partition").count().collect())
    )  # One row per partition.
    split_counts = [
        ceil(size / (block_size * max_blocks)) for size in partition_sizes.values()
    ]
    *offsets, num_partitions = accumulate(split_counts, initial=0)
    layout = pa.table(
        {
            "_partition": list(partition_sizes),
            "_first": offsets,
            "_shares": split_counts,
        }
    )
    indexed_df = indexed_df.join(
        broadcast(df.sparkSession.createDataFrame(layout)), "_partition"
    )
    partition_id = (
        col("_first") + floor(col("_place") / block_size) % col("_shares")
    ).cast("int")
    return (
        indexed_df.repartitionById(num_partitions, partition_id)
        .sortWithinPartitions("_place")
        .select(*df.columns)
    )


def running_max(df: DataFrame, value_col: str, order_by: str, name: str) -> DataFrame:
    """Add the cumulative maximum of `value_col`, ordered by the unique numeric column `order_by`.

    Rows are bucketed into quantile ranges. A window computes the running maximum within each range, and the
    maximum of the preceding ranges is added by a broadcast join, so the rows are shuffled only once.
    """
    num_ranges = _RANGES_PER_TASK * get_target_parallelism(df)
    bounds = df.approxQuantile(
        order_by, [i / num_ranges for i in range(1, num_ranges)], 0.25 / num_ranges
    ) or [0.0]
    splits = [float("-inf"), *sorted(set(bounds)), float("inf")]
    bucketed_df = Bucketizer(
        splits=splits, inputCol=order_by, outputCol="_range"
    ).transform(df)

    range_max_df = (
        bucketed_df.dropna(subset=value_col)
        .groupBy("_range")
        .agg(F.max(value_col).alias("_carried"))
    )
    max_by_range = dict(range_max_df.collect())  # At most `num_ranges` rows.
    prefix_rows, prefix_max = [], None
    for range_id in range(len(splits) - 1):
        prefix_rows.append({"_range": float(range_id), "_carried": prefix_max})
        prefix_max = max(
            (x for x in (prefix_max, max_by_range.get(range_id)) if x is not None),
            default=None,
        )
    prefix_max_df = df.sparkSession.createDataFrame(
        pa.Table.from_pylist(prefix_rows), range_max_df.schema
    )

    running_window = (
        Window.partitionBy("_range")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        bucketed_df.withColumn("_within", F.max(value_col).over(running_window))
        .join(broadcast(prefix_max_df), "_range", "left")
        .select(*df.columns, greatest("_within", "_carried").alias(name))
    )


def top_k(
    df: DataFrame,
    order_by: Sequence[Column | str],
    k: int,
    per: str,
    spread_by: str = "id",
) -> DataFrame:
    """Return the top `k` rows of each group, with a 1-based `position`.

    Each group is first salted by `spread_by` and limited to the top `k` rows per salt. For any `k`, a skewed group
    is therefore reduced across the cluster before a single task ranks the remaining candidates.
    """
    check_limit(k)

    def rank_and_limit(
        candidates_df: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        position = row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates_df.withColumn("position", position).filter(
            col("position") <= k
        )

    return rank_and_limit(rank_and_limit(df, per, salt_column(df, spread_by)), per)
