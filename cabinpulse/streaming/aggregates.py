"""Streaming counts and scores per time bucket, upserted into stored tables.

The aggregations run in update mode, so each micro-batch emits only the buckets that changed. The tables are
partitioned by hour, and only the affected partitions are rewritten.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import window
from pyspark.sql.streaming import StreamingQuery

from cabinpulse.functions.times import check_bucket_width, from_instant, to_instant
from cabinpulse.operators.filters import filter_airline
from cabinpulse.operators.trends import BUCKET_SECONDS, count_measures, score_measures
from cabinpulse.plans.comments import LIVE_CELLS
from cabinpulse.sources.partitions import hour_partition, upsert
from cabinpulse.sources.store import Commit, TableStore
from cabinpulse.streaming.runner import StreamSettings, stream_to_store

BUCKET_COUNTS = "bucket_counts"
BUCKET_SCORES = "bucket_scores"


def with_event_timestamp(comments: DataFrame, lateness: str | None) -> DataFrame:
    """Add the event time as the timezone-aware column `_instant`, with a watermark if `lateness` is set.

    Returns the input unchanged if the column already exists.
    """
    if "_instant" in comments.columns:
        return comments
    timestamped = comments.dropna(subset="event_time").withColumn(
        "_instant", to_instant("event_time")
    )
    return (
        timestamped
        if lateness is None
        else timestamped.withWatermark("_instant", lateness)
    )


def _aggregate_by_bucket(
    comments: DataFrame,
    by: Sequence[str],
    measures: list[Column],
    seconds: int,
    lateness: str | None,
) -> DataFrame:
    check_bucket_width(seconds)
    agg_df = (
        with_event_timestamp(comments, lateness)
        .groupBy(window("_instant", f"{seconds} seconds"), *by)
        .agg(*measures)
    )
    return agg_df.select(from_instant("window.start").alias("time_bucket"), "*").drop(
        "window"
    )


def _start_upsert_stream(
    agg_df: DataFrame,
    by: Sequence[str],
    store: TableStore,
    table: str,
    settings: StreamSettings,
) -> StreamingQuery:
    time_col = agg_df.columns[0]
    # Create the table up front so it can be read before the first comment arrives.
    with store.commit() as commit:
        commit.declare(table, agg_df.schema)

    def upsert_batch(commit: Commit, batch: DataFrame) -> None:
        upsert(commit, table, batch, [time_col, *by], hour_partition(time_col))

    return stream_to_store(agg_df, store, upsert_batch, settings, "update")


def stream_bucket_counts(
    comments: DataFrame,
    store: TableStore,
    settings: StreamSettings,
    seconds: int = BUCKET_SECONDS,
    airline: str | None = None,
    by: Sequence[str] = ("sentiment",),
    lateness: str | None = None,
) -> StreamingQuery:
    """Upsert comment counts per time bucket and `by` columns into `bucket_counts`, optionally for one airline.

    By default, late comments always update their bucket, so state is never evicted. With a `lateness` such as
    '10 minutes', buckets behind the watermark are evicted and late comments for them are dropped.
    """
    counts = _aggregate_by_bucket(
        filter_airline(comments, airline), by, count_measures(), seconds, lateness
    )
    return _start_upsert_stream(counts, by, store, BUCKET_COUNTS, settings)


def stream_bucket_scores(
    comments: DataFrame,
    store: TableStore,
    settings: StreamSettings,
    seconds: int = BUCKET_SECONDS,
    lateness: str | None = None,
) -> StreamingQuery:
    """Upsert the comment count and mean sentiment per time bucket and airline into `bucket_scores`."""
    scores = _aggregate_by_bucket(
        comments, ["airline"], score_measures(), seconds, lateness
    )
    return _start_upsert_stream(scores, ["airline"], store, BUCKET_SCORES, settings)


def stream_live_cells(
    comments: DataFrame, store: TableStore, settings: StreamSettings
) -> StreamingQuery:
    """Maintain the `live_cells` table, which serves live charts of any bucket width.

    It holds the comment count `n` per second of `event_time`, airline and sentiment, including all late comments.
    """
    by = ["airline", "sentiment"]
    counts = _aggregate_by_bucket(
        comments, by, count_measures(), 1, None
    ).withColumnRenamed("time_bucket", "event_time")
    return _start_upsert_stream(counts, by, store, LIVE_CELLS, settings)
