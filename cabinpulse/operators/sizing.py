"""Query tuning helpers based on data size and cluster size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    floor,
    lit,
    octet_length,
    spark_partition_id,
)


def fits_broadcast_threshold(df: DataFrame) -> bool:
    """Whether a table of scalar columns, measured in bytes, is within `spark.sql.autoBroadcastJoinThreshold`."""
    row_bytes = lit(8 * (1 + len(df.columns))).cast("long")
    for col_name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            row_bytes += coalesce(octet_length(col_name), lit(0))
    threshold_bytes = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= threshold_bytes


def broadcast_if_small(
    df: DataFrame, size_proxy_df: DataFrame | None = None
) -> DataFrame:
    """Add a broadcast hint if `df` fits the broadcast threshold; otherwise leave it to a shuffle join.

    If given, `size_proxy_df` is measured instead. It should be at least as large as `df` and cheaper to measure.
    """
    return (
        broadcast(df)
        if fits_broadcast_threshold(df if size_proxy_df is None else size_proxy_df)
        else df
    )


def get_target_parallelism(df: DataFrame) -> int:
    """Return the number of tasks needed to fully utilise the cluster."""
    spark = df.sparkSession
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def aggregation_salt() -> Column:
    """Return an extra grouping key for the first stage of a two-stage aggregation with large partial results.

    Each scan task emits one partial aggregate per group. With this salt, no task merges more than 1,000 of them
    for scans of up to a million tasks, and a failed task only reprocesses its own share of the input.
    """
    return floor(spark_partition_id() / 1000).alias("_lane")
