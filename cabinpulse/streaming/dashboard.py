"""Live dashboard panels, refreshed as comments arrive.

A comment or bucket that drops out of the latest N can never re-enter them. These jobs therefore store only
the latest N, which keeps the cost of a refresh constant however long the stream has run.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from cabinpulse.functions.times import check_bucket_width
from cabinpulse.operators import trends
from cabinpulse.operators.history import append_load, sums
from cabinpulse.operators.ordering import check_limit, top_k
from cabinpulse.operators.series import densify_series
from cabinpulse.schemas import COMMENT_FIELDS
from cabinpulse.session import reused
from cabinpulse.sources.store import Commit, TableStore
from cabinpulse.streaming.runner import StreamSettings, stream_to_store

LATEST_COMMENTS = "latest_comments"
RECENT_CELLS = "recent_cells"
LIVE_PANELS = "live_panels"


def _union_with_retained(commit: Commit, batch: DataFrame) -> DataFrame:
    retained = commit.get(LATEST_COMMENTS)
    incoming = batch.select(*COMMENT_FIELDS)
    return (
        incoming
        if retained is None
        else incoming.unionByName(retained.select(*COMMENT_FIELDS))
    )


def stream_latest_comments(
    comments: DataFrame,
    store: TableStore,
    settings: StreamSettings,
    limit: int = trends.MAX_FEED_COMMENTS,
) -> StreamingQuery:
    """Maintain the `latest_comments` table with the latest `limit` comments per stored airline."""
    check_limit(limit)

    def refresh_comments(commit: Commit, batch: DataFrame) -> None:
        latest_comments = top_k(
            _union_with_retained(commit, batch),
            trends.feed_sort_order(),
            limit,
            per="airline",
        )
        commit.replace(LATEST_COMMENTS, latest_comments)

    return stream_to_store(comments, store, refresh_comments, settings)


def read_latest_comments(
    store: TableStore, limit: int = trends.MAX_FEED_COMMENTS
) -> DataFrame:
    """Read the latest comments per airline, with an `overall_position` for the latest `limit` across all airlines."""
    per_airline = store.read(LATEST_COMMENTS)
    overall = trends.get_latest_comments(per_airline.select("id", "event_time"), limit)
    return per_airline.join(
        overall.select("id", col("position").alias("overall_position")), "id", "left"
    ).select(
        "airline",
        "position",
        "overall_position",
        "id",
        "event_time",
        "sentiment",
        "text",
    )


def live_panels(
    counts: DataFrame, time_axis: Column, latest_comments: DataFrame
) -> DataFrame:
    """Build the 'trend', 'score' and 'latest' panels from recent bucket counts and the latest comments."""

    def build_chart(
        panel: str, sparse_df: DataFrame, series_col: str, value_col: str
    ) -> DataFrame:
        return densify_series(sparse_df, time_axis, series_col, value_col).select(
            lit(panel).alias("panel"),
            col(series_col).alias("series"),
            col("time_bucket").alias("panel_time"),
            lit(None).cast("long").alias("id"),
            col(value_col).cast("double").alias("value"),
        )

    return (
        build_chart("trend", trends.chart_sentiment_counts(counts), "sentiment", "n")
        .union(
            build_chart(
                "score", trends.chart_airline_scores(counts), "airline", "score"
            )
        )
        .union(
            latest_comments.select(
                lit("latest"), "airline", "event_time", "id", lit(None)
            )
        )
    )


def stream_dashboard(
    comments: DataFrame,
    store: TableStore,
    settings: StreamSettings,
    seconds: int = trends.BUCKET_SECONDS,
    buckets: int = trends.MAX_CHART_BUCKETS,
    limit: int = trends.MAX_FEED_COMMENTS,
) -> StreamingQuery:
    """Maintain the `live_panels` table. All three panels always reflect the same input comments."""
    check_bucket_width(seconds)
    check_limit(buckets)
    check_limit(limit)
    by = ["airline", "sentiment"]

    def refresh_panels(commit: Commit, batch: DataFrame) -> None:
        with reused(batch):
            combined_counts = append_load(
                commit.get(RECENT_CELLS), trends.bucket_counts(batch, seconds, by)
            )
            time_axis = trends.latest_buckets(combined_counts, buckets)
            recent_counts = trends.filter_latest_buckets(combined_counts, time_axis)
            counts = commit.replace(
                RECENT_CELLS, recent_counts.groupBy("time_bucket", *by).agg(*sums("n"))
            )
            latest_comments = commit.replace(
                LATEST_COMMENTS,
                trends.get_latest_comments(_union_with_retained(commit, batch), limit),
            )
        commit.replace(LIVE_PANELS, live_panels(counts, time_axis, latest_comments))

    return stream_to_store(comments, store, refresh_panels, settings)
