"""Reshape sparse (series, time_bucket, value) rows into dense chart series.

Only buckets present in the input are used; no new buckets are generated. `fill` applies only to missing
data points, so explicit nulls are preserved.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    get,
    lit,
    map_contains_key,
    map_from_entries,
    map_keys,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

# Number of salt values used to distribute each chart's buckets. Must be a power of two.
_NUM_SALTS = 256


def _collect_map(key_col: str, value_col: str) -> Column:
    return map_from_entries(collect_list(struct(key_col, value_col))).alias("_cells")


def _lookup_or_default(key: Column, default: float | None) -> Column:
    return when(map_contains_key("_cells", key), col("_cells")[key]).otherwise(
        lit(default)
    )


def align_series(
    df: DataFrame, axis: Column, series_col: str, value_col: str, fill: float | None = 0
) -> DataFrame:
    """Return an array of values per series, aligned with the `axis` array, which is output as `time_buckets`.

    Intended for a short axis, such as the latest twenty buckets, and any number of series. `first_bucket` is the
    earliest bucket in which the series has a row.
    """
    return (
        df.groupBy(series_col)
        .agg(
            _collect_map("time_bucket", value_col),
            F.min("time_bucket").alias("first_bucket"),
        )
        .withColumns(
            {
                "time_buckets": axis,
                value_col: transform(axis, lambda ts: _lookup_or_default(ts, fill)),
            }
        )
        .drop("_cells")
    )


def densify_series(
    df: DataFrame, axis: Column, series_col: str, value_col: str, fill: float | None = 0
) -> DataFrame:
    """Explode `align_series` into one row per bucket and series; `position` is the 1-based bucket index."""
    points_df = align_series(df, axis, series_col, value_col, fill).select(
        series_col, posexplode(value_col)
    )
    return points_df.select(
        (col("pos") + 1).alias("position"),
        get(axis, "pos").alias("time_bucket"),
        series_col,
        col("col").alias(value_col),
    )


def densify_charts(
    df: DataFrame,
    chart_col: str,
    series_col: str,
    value_col: str,
    fill: float | None = 0,
) -> DataFrame:
    """Return one row per bucket and series combination within each chart; `position` ranks the series by name.

    Intended for a few series, such as the sentiment labels, and any number of buckets. Buckets are salted to keep
    large charts distributed across the cluster, and series names are replicated to every salt for the join.
    """
    buckets_df = (
        df.withColumn("_salt", F.hash("time_bucket").bitwiseAND(_NUM_SALTS - 1))
        .repartition(chart_col, "_salt")
        .groupBy(chart_col, "_salt", "time_bucket")
        .agg(_collect_map(series_col, value_col))
    )
    series_names_df = (
        buckets_df.select(chart_col, explode(map_keys("_cells")).alias(series_col))
        .distinct()
        .withColumn(
            "position",
            row_number().over(Window.partitionBy(chart_col).orderBy(series_col)),
        )
        .withColumn("_salt", explode(sequence(lit(0), lit(_NUM_SALTS - 1))))
    )
    return buckets_df.join(series_names_df, [chart_col, "_salt"]).select(
        chart_col,
        "time_bucket",
        series_col,
        "position",
        _lookup_or_default(col(series_col), fill).alias(value_col),
    )


def collect_series(
    dense_df: DataFrame, series_cols: list[str], value_col: str
) -> DataFrame:
    """Collect each series into the parallel arrays `time_buckets` and `value_col`, in chronological order.

    Arrays have one element per bucket, so their size scales with the time span, not the number of comments.
    """
    points = sort_array(collect_list(struct("time_bucket", value_col)))
    return (
        dense_df.groupBy(*series_cols)
        .agg(points.alias("points"))
        .select(
            *series_cols,
            col("points.time_bucket").alias("time_buckets"),
            col("points")[value_col].alias(value_col)
        )
    )
