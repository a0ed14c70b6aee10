"""Streaming jobs over listing responses: comment labelling, edit tracking and the end-to-end live pipeline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from cabinpulse.functions.times import from_instant
from cabinpulse.operators.listings import (
    ARRIVAL_ORDER,
    comment_versions,
    flatten_listings,
    extract_followed_comments,
)
from cabinpulse.operators.messages import decode_messages, to_comments
from cabinpulse.operators.trends import BUCKET_SECONDS
from cabinpulse.plans.crawl import Crawl
from cabinpulse.sources.partitions import hour_partition, upsert
from cabinpulse.sources.store import Commit, TableStore
from cabinpulse.streaming.aggregates import stream_bucket_scores
from cabinpulse.streaming.dedup import (
    count_arrivals,
    filter_first_arrivals,
    stream_dedup,
)
from cabinpulse.streaming.ingest import stream_ingest
from cabinpulse.streaming.runner import (
    StreamSettings,
    commit_once,
    start_stream,
    stream_to_store,
)

COMMENT_VERSIONS = "comment_versions"
DISTINCT_SIGHTINGS = "distinct_sightings"


def stream_label_listings(
    responses: DataFrame, crawl: Crawl, settings: StreamSettings
) -> StreamingQuery:
    """Run a crawl on a stream: label, assign an id to, archive and publish each new comment once.

    Previously seen ids are kept in the checkpoint, which is seeded once from the crawl's store. The id counter is
    kept in the store.
    """

    def record_new_comments(commit: Commit, batch: DataFrame) -> None:
        crawl.record(commit, filter_first_arrivals(batch, "comment_id", ARRIVAL_ORDER))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        commit_once(crawl.store, batch, batch_id, record_new_comments)
        crawl.deliver()

    crawl.deliver()
    sightings = extract_followed_comments(responses, crawl.feeds)
    return start_stream(
        count_arrivals(sightings, "comment_id", crawl.seen_as_stream()),
        process_batch,
        settings,
        "update",
    )


def stream_listings_to_scores(
    responses: DataFrame,
    crawl: Crawl,
    comments: TableStore,
    scores: TableStore,
    settings: StreamSettings,
    seconds: int = BUCKET_SECONDS,
) -> list[StreamingQuery]:
    """Start the end-to-end live pipeline and return its three streaming queries.

    The crawl publishes to its topic; one consumer stores the comments and another updates the scores.
    With `available_now`, the consumers start after the crawl finishes so that they read all its messages.
    """
    if crawl.topic is None:
        raise ValueError("the live path needs a crawl that publishes to a topic")
    crawl_query = stream_label_listings(responses, crawl, settings.stage("crawl"))
    if settings.available_now:
        crawl_query.awaitTermination()

    records = crawl.topic.subscribe(responses.sparkSession, from_earliest=True)
    # A crawl never reuses an id, so messages with the same id are duplicates and it is safe to keep any one.
    unique_comments = (
        to_comments(decode_messages(records)).drop("text").dropDuplicates(["id"])
    )
    return [
        crawl_query,
        stream_ingest(records, comments, settings.stage("ingest")),
        stream_bucket_scores(
            unique_comments, scores, settings.stage("scores"), seconds
        ),
    ]


def upsert_edited_comments(
    responses: DataFrame, store: TableStore, settings: StreamSettings
) -> StreamingQuery:
    """Upsert each source comment's first and latest body into `comment_versions`.

    The table is partitioned by the hour in which a comment was first processed. Polls return the latest comments, so
    each micro-batch rewrites only the last few partitions.
    """

    def upsert_batch(commit: Commit, batch: DataFrame) -> None:
        upsert(
            commit, COMMENT_VERSIONS, batch, ["comment_id"], hour_partition("_met_at")
        )

    # In a stream, current_timestamp() is the micro-batch timestamp, so it stays the same when a batch is replayed.
    sightings = flatten_listings(responses).withColumn(
        "_now", from_instant(current_timestamp())
    )
    return stream_to_store(
        comment_versions(sightings, _met_at=F.min("_now")),
        store,
        upsert_batch,
        settings,
        "update",
    )


def stream_distinct_sightings(
    responses: DataFrame,
    store: TableStore,
    settings: StreamSettings,
    remember: str | None = None,
) -> StreamingQuery:
    """Append the first occurrence of each comment to `distinct_sightings`.

    If `remember` is set, deduplication state expires after that interval of fetch time.
    """
    sightings = flatten_listings(responses).select(
        *ARRIVAL_ORDER, "comment_id", "fetched_at"
    )

    def append_batch(commit: Commit, batch: DataFrame) -> None:
        commit.append(DISTINCT_SIGHTINGS, batch.hint("rebalance"))

    return stream_to_store(
        stream_dedup(sightings, "comment_id", ARRIVAL_ORDER, remember),
        store,
        append_batch,
        settings,
    )
