"""Queries for the live dashboard panels: comment counts and scores by time bucket, and the latest comments.

The trend and chart functions also accept pre-aggregated input, where column `n` holds each row's comment count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    desc,
    desc_nulls_first,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    window,
)

from cabinpulse.functions.labels import sentiment_weight
from cabinpulse.functions.text import display_label, or_unknown
from cabinpulse.functions.times import check_bucket_width, time_label
from cabinpulse.operators.filters import filter_airline, named_airlines
from cabinpulse.operators.ordering import check_limit, rank_aggregated_rows, top_k
from cabinpulse.operators.series import (
    align_series,
    collect_series,
    densify_charts,
    densify_series,
)

# Live panel defaults: twenty five-second buckets and ten comments.
BUCKET_SECONDS = 5
MAX_CHART_BUCKETS = 20
MAX_FEED_COMMENTS = 10


def with_time_bucket(comments: DataFrame, seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Add a `time_bucket` column, dropping comments with a null `event_time`."""
    check_bucket_width(seconds)
    return comments.withColumn(
        "time_bucket", window("event_time", f"{seconds} seconds")["start"]
    )


def count_measures() -> list[Column]:
    """Return the aggregate `n`, the comment count per group."""
    return [count("*").alias("n")]


def score_measures() -> list[Column]:
    """Return the aggregates `n`, `scored` (count of comments with a valid label) and `score` (their mean weight)."""
    weight = sentiment_weight("sentiment")
    return [
        *count_measures(),
        count(weight).alias("scored"),
        avg(weight).alias("score"),
    ]


def bucket_counts(
    comments: DataFrame,
    seconds: int = BUCKET_SECONDS,
    by: Sequence[str] = ("sentiment",),
) -> DataFrame:
    """Count comments grouped by time bucket and the raw values of the `by` columns."""
    return (
        with_time_bucket(comments, seconds)
        .groupBy("time_bucket", *by)
        .agg(*count_measures())
    )


def bucket_scores(comments: DataFrame, seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Compute sentiment scores grouped by time bucket and raw airline value."""
    return (
        with_time_bucket(comments, seconds)
        .groupBy("time_bucket", "airline")
        .agg(*score_measures())
    )


def latest_buckets(bucketed_df: DataFrame, n: int = MAX_CHART_BUCKETS) -> Column:
    """Return the latest `n` distinct buckets as an array literal, oldest first. They need not be contiguous."""
    check_limit(n)
    latest_df = (
        bucketed_df.select("time_bucket")
        .distinct()
        .orderBy(desc("time_bucket"))
        .limit(n)
    )
    timestamps = [
        row[0] for row in latest_df.select(col("time_bucket").cast("string")).take(n)
    ]
    return lit(timestamps[::-1]).cast("array<timestamp_ntz>")


def filter_latest_buckets(
    df: DataFrame, axis: Column, time_col: str = "time_bucket"
) -> DataFrame:
    """Keep rows whose `time_col` falls within the buckets returned by `latest_buckets`.

    The filter is a constant lower bound, so predicate pushdown lets the scan skip all older row groups.
    """
    return df.filter(col(time_col) >= get(axis, 0))


def _to_bucketed_counts(comments: DataFrame, seconds: int) -> DataFrame:
    return with_time_bucket(
        comments if "n" in comments.columns else comments.withColumn("n", lit(1)),
        seconds,
    )


def _recent(comments: DataFrame, seconds: int, n: int) -> tuple[DataFrame, Column]:
    """Return the comments in the latest `n` buckets and the bucket axis. Only timestamps are read for older rows."""
    bucketed_df = _to_bucketed_counts(comments, seconds)
    axis = latest_buckets(bucketed_df, n)
    return filter_latest_buckets(bucketed_df, axis, "event_time"), axis


def chart_sentiment_counts(counts_df: DataFrame, *by: str) -> DataFrame:
    """Sum `n` per bucket and sentiment display label, so 'NEGATIVE' and 'negative' are counted together."""
    sentiment_label = display_label(or_unknown("sentiment")).alias("sentiment")
    return counts_df.groupBy(*by, "time_bucket", sentiment_label).agg(
        F.sum("n").alias("n")
    )


def chart_airline_scores(counts_df: DataFrame) -> DataFrame:
    """Compute the mean score per bucket and airline, weighted by `n`; missing airline names become 'Unknown'."""
    weight = sentiment_weight("sentiment")
    score = F.sum(weight * col("n")) / F.sum(when(weight.isNotNull(), col("n")))
    return counts_df.groupBy("time_bucket", or_unknown("airline").alias("airline")).agg(
        score.alias("score")
    )


def _bucket_time_label() -> Column:
    return time_label("time_bucket").alias("time_label")


def trending_totals(
    comments: DataFrame, seconds: int = BUCKET_SECONDS, n: int = MAX_CHART_BUCKETS
) -> DataFrame:
    """Count comments per sentiment display label in the latest `n` buckets, filling gaps with 0."""
    recent_df, axis = _recent(comments, seconds, n)
    dense_df = densify_series(chart_sentiment_counts(recent_df), axis, "sentiment", "n")
    return dense_df.select(
        "position", "time_bucket", _bucket_time_label(), "sentiment", "n"
    )


def sentiment_chart_series(
    comments: DataFrame, seconds: int = BUCKET_SECONDS, n: int = MAX_CHART_BUCKETS
) -> DataFrame:
    """Return `trending_totals` as one array of counts per sentiment; `position` ranks the sentiments by name."""
    recent_df, axis = _recent(comments, seconds, n)
    series_df = rank_aggregated_rows(
        align_series(chart_sentiment_counts(recent_df), axis, "sentiment", "n"),
        ["sentiment"],
    )
    return series_df.select(
        col("id").cast("int").alias("position"),
        "sentiment",
        "time_buckets",
        col("n").alias("counts"),
    )


def score_trend(
    comments: DataFrame,
    seconds: int = BUCKET_SECONDS,
    n: int = MAX_CHART_BUCKETS,
    fill: float | None = 0.0,
) -> DataFrame:
    """Score each airline in the latest `n` buckets. Use `fill=None` to distinguish missing data from a score of 0."""
    recent_df, axis = _recent(comments, seconds, n)
    dense_df = densify_series(
        chart_airline_scores(recent_df), axis, "airline", "score", fill
    )
    return dense_df.select(
        "position", "time_bucket", _bucket_time_label(), "airline", "score"
    )


def score_chart_series(
    comments: DataFrame,
    seconds: int = 3600,
    n: int = MAX_CHART_BUCKETS,
    fill: float | None = None,
) -> DataFrame:
    """Return one score array per airline, filling gaps with `fill`; `position` ranks airlines by first appearance."""
    recent_df, axis = _recent(comments, seconds, n)
    aligned_df = align_series(
        chart_airline_scores(recent_df), axis, "airline", "score", fill
    )
    return rank_aggregated_rows(aligned_df, ["first_bucket", "airline"]).select(
        col("id").cast("int").alias("position"),
        "airline",
        "time_buckets",
        col("score").alias("scores"),
    )


def _airline_trends(comments: DataFrame, seconds: int) -> DataFrame:
    counts_df = chart_sentiment_counts(
        _to_bucketed_counts(comments, seconds), "airline"
    )
    return densify_charts(counts_df, "airline", "sentiment", "n")


def trending_by_airline(
    comments: DataFrame, airline: str, seconds: int = BUCKET_SECONDS
) -> DataFrame:
    """Count one airline's comments per sentiment display label in each of its non-empty buckets."""
    if not airline:
        raise ValueError("an airline is required")
    trend_df = _airline_trends(filter_airline(comments, airline), seconds)
    return trend_df.select("time_bucket", _bucket_time_label(), "sentiment", "n")


def trend_chart_series(comments: DataFrame, seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Return `trending_by_airline` for all named airlines, as one array of counts per airline and sentiment."""
    dense_df = _airline_trends(named_airlines(comments), seconds)
    return collect_series(
        dense_df, ["airline", "sentiment", "position"], "n"
    ).withColumnRenamed("n", "counts")


def feed_sort_order() -> list[Column]:
    """Return the comment feed's sort order: `event_time` descending with nulls first, then `id` descending."""
    return [desc_nulls_first("event_time"), desc("id")]


def get_latest_comments(comments: DataFrame, limit: int) -> DataFrame:
    """Return the first `limit` comments in feed order, with a 1-based `position`."""
    check_limit(limit)
    entry = struct(
        col("event_time").isNull(), "event_time", "id", struct("*").alias("comment")
    )
    feed_df = (
        comments.orderBy(*feed_sort_order())
        .limit(limit)
        .agg(collect_list(entry).alias("feed"))
    )
    numbered_df = feed_df.select(posexplode(sort_array("feed", asc=False)))
    return numbered_df.select((col("pos") + 1).alias("position"), "col.comment.*")


def latest_comments(
    comments: DataFrame, airline: str | None = None, limit: int = MAX_FEED_COMMENTS
) -> DataFrame:
    """Return the latest comments, optionally filtered by airline.

    Rows are selected using only the timestamp and id, then looked up by id, to avoid reading every comment's text.
    """
    check_limit(limit)
    filtered_df = filter_airline(comments, airline)
    ids = [
        row["id"]
        for row in filtered_df.orderBy(*feed_sort_order()).select("id").take(limit)
    ]
    latest_df = get_latest_comments(filtered_df.filter(col("id").isin(ids)), limit)
    return latest_df.select(
        "position",
        "id",
        "airline",
        "sentiment",
        "text",
        time_label("event_time").alias("time_label"),
    )


def latest_comments_by_airline(
    comments: DataFrame, limit: int = MAX_FEED_COMMENTS
) -> DataFrame:
    """Return the latest `limit` comments for each named airline."""
    latest_df = top_k(named_airlines(comments), feed_sort_order(), limit, per="airline")
    return latest_df.select(
        "airline",
        "position",
        "id",
        "sentiment",
        "text",
        time_label("event_time").alias("time_label"),
    )
