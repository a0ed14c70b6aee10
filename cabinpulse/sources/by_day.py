"""The comments table, partitioned by event date so that time-bounded jobs and queries can prune partitions."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit

from cabinpulse.schemas import COMMENT_FIELDS
from cabinpulse.sources.partitions import (
    list_dated_partitions,
    day_partition,
    partition_for_write,
    get_affected_partitions,
)
from cabinpulse.sources.store import Commit, TableStore

COMMENTS = "stream_comments"


def append_comments(commit: Commit, comments: DataFrame) -> DataFrame:
    """Append comments to their event date partitions, regardless of how late they arrive."""
    return commit.append(
        COMMENTS, partition_for_write(comments, day_partition("event_time"))
    )


def write_comments_by_day(comments: DataFrame, store: TableStore) -> None:
    """Overwrite the event date partitions present in `comments`, leaving other partitions unchanged."""
    with store.commit() as commit:
        commit.drop(
            COMMENTS, get_affected_partitions(comments, day_partition("event_time"))
        )
        append_comments(commit, comments.select(*COMMENT_FIELDS))


def read_comments_by_day(
    store: TableStore, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Read the date partitions from `first` to `last` inclusive. Setting either bound excludes null event times."""
    snapshot = store.snapshot()
    partitions = (
        list_dated_partitions(snapshot, COMMENTS, first, last)
        if first or last
        else None
    )
    return snapshot.read(COMMENTS, partitions).withColumn(
        "event_date", col("event_time").cast("date")
    )


def describe_days(comments: DataFrame) -> DataFrame:
    """Summarize each event date: comment count, id range, time range and total text length."""
    return comments.groupBy("event_date").agg(
        count("*").alias("n"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        F.sum(coalesce(length("text"), lit(0))).alias("text_chars"),
    )
