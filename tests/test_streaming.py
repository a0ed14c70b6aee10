"""Test that streaming results match batch results across micro-batch boundaries, restarts and replays."""

import json
from datetime import datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cabinpulse.ml.scoring import classify_sentiment
from cabinpulse.operators.archive import to_records
from cabinpulse.plans.crawl import MESSAGES
from cabinpulse.queries import models, streams
from cabinpulse.queries.common import create_scratch_store, load_pretrained_scorer
from cabinpulse.queries.listings import SIGHTINGS_SQL, create_scratch_crawl
from cabinpulse.queries.messages import DECODE_MESSAGES_SQL
from cabinpulse.schemas import TABLES
from cabinpulse.sources.archive import read_archive
from cabinpulse.sources.by_day import COMMENTS
from cabinpulse.sources.topics import FolderTopic
from cabinpulse.streaming import aggregates, crawl, dashboard
from cabinpulse.streaming.replay import replay_table
from cabinpulse.streaming.runner import StreamSettings, stream_to_store
from tests.feeds import StreamHarness
from tests.helpers import (
    assert_matches_sql,
    assert_rows,
    at,
    make_df,
    make_listing_payload,
    sort_rows,
    collect_sorted_rows,
    session_settings,
    connect_duckdb,
    stop,
)
from tests.odd_tables import EDGE_CASE_ROWS


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": 3}):
        yield


@pytest.fixture
def feed(spark, tmp_path):
    return partial(StreamHarness, spark, tmp_path)


def test_retains_only_latest_comments_across_restarts(feed, store, odd_dir):
    job = partial(dashboard.stream_latest_comments, store=store)
    feed("stream_comments", job).run_with_a_replay(EDGE_CASE_ROWS["stream_comments"])
    assert_matches_sql(
        dashboard.read_latest_comments(store),
        streams.STREAM_LATEST_COMMENTS_SQL,
        odd_dir,
    )
    assert (
        store.read(dashboard.LATEST_COMMENTS)
        .groupBy("airline")
        .count()
        .agg(F.max("count"))
        .first()[0]
        == 10
    )


def test_end_to_end_outputs_are_consistent_after_replay(spark, feed, odd_dir):
    job = create_scratch_crawl(spark, odd_dir)
    comment_store = create_scratch_store(spark, "comments")
    score_store = create_scratch_store(spark, "scores")
    pipeline = partial(
        crawl.stream_listings_to_scores,
        crawl=job,
        comments=comment_store,
        scores=score_store,
    )
    feed("listing_responses", pipeline).run_with_a_replay(
        EDGE_CASE_ROWS["listing_responses"]
    )

    assert_matches_sql(
        job.store.read(MESSAGES), streams.STREAM_LABEL_LISTINGS_SQL, odd_dir
    )
    published_rows = sort_rows(
        json.loads(record[2]).values()
        for record in collect_sorted_rows(job.topic.read(spark))
    )
    assert published_rows == collect_sorted_rows(
        job.store.read(MESSAGES).drop("comment_id")
    )
    archived_df = read_archive(spark, job.archive)
    assert published_rows == collect_sorted_rows(
        archived_df.withColumn("event_time", col("event_time").cast("string"))
    )
    assert_rows(comment_store.read(COMMENTS), collect_sorted_rows(archived_df))
    scores_df = score_store.read(aggregates.BUCKET_SCORES).select(
        "airline", "time_bucket", "n", "score"
    )
    assert_matches_sql(scores_df, streams.STREAM_LISTINGS_TO_SCORES_SQL, odd_dir)


def test_streaming_crawl_publishes_archived_records_after_crash(
    spark, feed, odd_dir, monkeypatch
):
    job = create_scratch_crawl(spark, odd_dir)
    harness = feed("listing_responses", partial(crawl.stream_label_listings, crawl=job))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped on purpose"
    ):
        patch.setattr(FolderTopic, "publish", stop)
        harness.run((1, "a", at(0), 200, make_listing_payload(("c1", "good"))))
    harness.run(
        (2, "a", at(1), 200, make_listing_payload(("c2", "bad"), ("c1", "good")))
    )
    assert_rows(
        read_archive(spark, job.archive).select("id", "text"), [(1, "good"), (2, "bad")]
    )
    assert [
        json.loads(record[2])["id"]
        for record in collect_sorted_rows(job.topic.read(spark))
    ] == [1, 2]


def test_streaming_classification_matches_batch(spark, feed, store, odd_dir):
    def start_classification(comments, settings):
        labelled_df = classify_sentiment(
            comments, load_pretrained_scorer(spark, odd_dir)
        )
        return stream_to_store(
            labelled_df,
            store,
            lambda commit, batch_df: commit.append("labels", batch_df),
            settings,
        )

    feed("stream_comments", start_classification).run(
        *EDGE_CASE_ROWS["stream_comments"]
    )
    labels_df = store.read("labels").select("id", "logits", "class_id", "predicted")
    assert_matches_sql(labels_df, models.CLASSIFY_SENTIMENT_SQL, odd_dir)


def test_late_event_updates_old_bucket_for_selected_airline(feed, store):
    harness = feed(
        "stream_comments",
        partial(aggregates.stream_bucket_counts, store=store, seconds=60, airline="A"),
    )
    harness.settings = StreamSettings(
        harness.settings.checkpoint, interval="100 milliseconds"
    )
    query = harness.start()
    try:
        assert store.read(aggregates.BUCKET_COUNTS).isEmpty()
        for rows in (
            [(1, at(0), "A"), (2, at(86400), "A")],
            [(3, at(86401), "B")],
            [(4, at(59), "A")],
        ):
            harness.land(rows)
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(
        store.read(aggregates.BUCKET_COUNTS), [(at(0), None, 2), (at(86400), None, 1)]
    )


def test_watermark_evicts_old_buckets_and_counts_all_on_time_comments(feed, store):
    harness = feed(
        "stream_comments",
        partial(aggregates.stream_bucket_counts, store=store, lateness="10 minutes"),
    )
    harness.run((1, at(0)), (2, at(3604)))
    query = harness.run((3, at(1)), (4, at(3004.5)), (5, None))
    assert_rows(
        store.read(aggregates.BUCKET_COUNTS),
        [(at(0), None, 1), (at(3000), None, 1), (at(3600), None, 1)],
    )
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 2


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_watermarked_counts_are_between_on_time_and_total_counts(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    bounds = connect_duckdb(data_dir).sql("""
        SELECT time_bucket(INTERVAL 5 SECOND, event_time), airline, sentiment, count(*),
               count(*) FILTER (event_time > greatest(TIMESTAMP '1970-01-01', newest - INTERVAL 10 MINUTE))
        FROM (SELECT *, max(event_time) OVER (ORDER BY id) AS newest FROM stream_comments)
        WHERE event_time IS NOT NULL GROUP BY ALL""")
    rows = collect_sorted_rows(streams.stream_counts_lateness_limit(spark, data_dir))
    counts_by_key = {row[:3]: row[3] for row in rows}
    assert len(counts_by_key) == len(rows)
    for *group_key, total_count, on_time_count in bounds.fetchall():
        assert on_time_count <= counts_by_key.pop(tuple(group_key), 0) <= total_count
    assert not counts_by_key


def test_dedup_state_survives_restart_and_evicts_expired_ids(feed, store):
    def make_response(fetch_id, minutes, *comment_ids):
        return (
            fetch_id,
            "a",
            at(60 * minutes),
            200,
            make_listing_payload(*[(comment_id,) for comment_id in comment_ids]),
        )

    harness = feed(
        "listing_responses",
        partial(crawl.stream_distinct_sightings, store=store, remember="1 hour"),
    )
    harness.run(make_response(1, 0, "x", None, "x", None))
    harness.run(make_response(2, 59, "x", None))
    query = harness.run(make_response(3, 200, "y"))
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 1
    harness.run(make_response(4, 201, "x", "y"))
    emitted_df = store.read(crawl.DISTINCT_SIGHTINGS).select("fetch_id", "comment_id")
    assert_rows(emitted_df, [(1, "x"), (1, None), (3, "y"), (4, "x")])


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_expiring_dedup_emits_every_id_without_duplicates_within_an_hour(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    sql = f"SELECT fetch_id, child_pos, comment_id, fetched_at FROM {SIGHTINGS_SQL}"
    source_rows = set(connect_duckdb(data_dir).sql(sql).fetchall())
    last_emitted_at = {}
    for row in sorted(
        collect_sorted_rows(streams.stream_dedup_expiring(spark, data_dir)),
        key=lambda row: row[3],
    ):
        assert row in source_rows
        assert (
            row[2] not in last_emitted_at
            or (row[3] - last_emitted_at[row[2]]).total_seconds() >= 3600
        )
        last_emitted_at[row[2]] = row[3]
    assert last_emitted_at.keys() == {row[2] for row in source_rows}


def test_ids_fetched_at_or_before_the_epoch_are_emitted(feed, store):
    harness = feed(
        "listing_responses",
        partial(crawl.stream_distinct_sightings, store=store, remember="1 hour"),
    )
    responses = [
        (year, "a", datetime(year, 1, 1), 200, make_listing_payload((comment_id,)))
        for year, comment_id in [(1950, "old"), (1970, "x")]
    ]
    harness.run(*responses)
    assert_rows(
        store.read(crawl.DISTINCT_SIGHTINGS).select("comment_id"), [("old",), ("x",)]
    )


def test_streaming_crawl_reads_restored_ids_only_once(spark, feed, odd_dir):
    job = create_scratch_crawl(spark, odd_dir)
    seen_ids = [(None,), *((f"old{n}",) for n in range(99))]
    job.restore(
        make_df(spark, seen_ids, TABLES["seen_ids"]),
        make_df(spark, [(41,)], TABLES["stream_comments"]),
    )
    harness = feed("listing_responses", partial(crawl.stream_label_listings, crawl=job))
    first_query = harness.run(
        (1, "a", at(0), 200, make_listing_payload(("old1", "good"), ("new", "good")))
    )
    second_query = harness.run(
        (
            2,
            "a",
            at(1),
            200,
            make_listing_payload(("old2", "bad"), (None, "bad"), ("newer", "bad")),
        )
    )
    assert_rows(
        job.store.read(MESSAGES).select("id", "comment_id"),
        [(42, "new"), (43, "newer")],
    )
    assert first_query.lastProgress["numInputRows"] - second_query.lastProgress[
        "numInputRows"
    ] >= len(seen_ids)


def test_replay_batches_are_independent_of_partitioning(spark):
    def collect_batch_bounds(num_partitions):
        store = create_scratch_store(spark, "batches")

        def append_batch_bounds(commit, batch_df):
            commit.append(
                "batches",
                batch_df.agg(F.min("id").alias("low"), F.max("id").alias("high")),
            )

        job = partial(stream_to_store, store=store, apply=append_batch_bounds)
        replay_table(spark.range(30, numPartitions=num_partitions), "id", job, slices=3)
        return collect_sorted_rows(store.read("batches"))

    assert (
        collect_batch_bounds(1)
        == collect_batch_bounds(7)
        == [(0, 9), (10, 19), (20, 29)]
    )
