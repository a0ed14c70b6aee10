"""Streaming jobs backfilled from stored tables. Each query returns the job's output after all rows are processed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from cabinpulse.ml.stages import WordVectorPooler
from cabinpulse.operators.history import normalize_posts
from cabinpulse.operators.messages import decode_messages, to_comments
from cabinpulse.plans.comments import BAD_MESSAGES
from cabinpulse.plans.crawl import MESSAGES
from cabinpulse.plans.history import FACTS
from cabinpulse.plans.serving import Dashboard
from cabinpulse.plans.training import train_sentiment_model, filter_labelled_posts
from cabinpulse.queries import live
from cabinpulse.queries.common import (
    LABEL_COUNTS_SQL,
    WEIGHT_SQL,
    bucket_sql,
    get_scratch_jdbc_target,
    create_scratch_store,
)
from cabinpulse.queries.history import NUMBER_HISTORY_FACTS_SQL
from cabinpulse.queries.listings import (
    LABEL_LISTINGS_SQL,
    SIGHTINGS_SQL,
    create_scratch_crawl,
)
from cabinpulse.queries.messages import DECODE_MESSAGES_SQL, FIRST_MESSAGES_SQL
from cabinpulse.queries.models import load_pretrained_vectors
from cabinpulse.schemas import COMMENT_FIELDS
from cabinpulse.session import materialize
from cabinpulse.sources.by_day import COMMENTS
from cabinpulse.sources.database import Database, read_jdbc
from cabinpulse.sources.tables import load_table
from cabinpulse.streaming import (
    aggregates,
    crawl,
    dashboard,
    ingest,
    predictions,
    sinks,
)
from cabinpulse.streaming.replay import SLICES, StreamingJobStarter, replay_table


def _replay_comments(
    spark: SparkSession,
    data_dir: str,
    job: StreamingJobStarter,
    with_text: bool = True,
    slices: int = SLICES,
) -> None:
    comments = load_table(spark, data_dir, "stream_comments")
    replay_table(comments if with_text else comments.drop("text"), "id", job, slices)


def _replay_messages(
    spark: SparkSession, data_dir: str, job: StreamingJobStarter
) -> None:
    replay_table(
        load_table(spark, data_dir, "topic_messages", spread=True), "msg_offset", job
    )


def _replay_responses(
    spark: SparkSession, data_dir: str, job: StreamingJobStarter
) -> None:
    replay_table(
        load_table(spark, data_dir, "listing_responses", spread=True), "fetch_id", job
    )


def stream_label_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the crawl as a stream and return the messages it archived and published."""
    job = create_scratch_crawl(spark, data_dir)
    _replay_responses(spark, data_dir, partial(crawl.stream_label_listings, crawl=job))
    return job.store.read(MESSAGES)


STREAM_LABEL_LISTINGS_SQL = LABEL_LISTINGS_SQL


def stream_listings_to_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end streaming pipeline on raw listings and return the score per airline and time bucket."""
    comment_store = create_scratch_store(spark, "comments")
    score_store = create_scratch_store(spark, "scores")
    job = partial(
        crawl.stream_listings_to_scores, crawl=create_scratch_crawl(spark, data_dir)
    )
    _replay_responses(
        spark, data_dir, partial(job, comments=comment_store, scores=score_store)
    )
    return score_store.read(aggregates.BUCKET_SCORES).select(
        "airline", "time_bucket", "n", "score"
    )


STREAM_LISTINGS_TO_SCORES_SQL = f"""
SELECT airline, {bucket_sql(5)} AS time_bucket, count(*) AS n, avg({WEIGHT_SQL}) AS score
FROM (SELECT * REPLACE (event_time::TIMESTAMP AS event_time) FROM ({LABEL_LISTINGS_SQL})) GROUP BY ALL"""


def upsert_edited_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest version of each source comment, capturing the edits and deletions that the crawl skips."""
    store = create_scratch_store(spark, "versions")
    _replay_responses(
        spark, data_dir, partial(crawl.upsert_edited_comments, store=store)
    )
    return store.read(crawl.COMMENT_VERSIONS)


UPSERT_EDITED_COMMENTS_SQL = f"""
SELECT comment_id, min(fetch_id) AS first_fetch_id, first(body ORDER BY fetch_id, child_pos) AS first_body,
       max(fetch_id) AS last_fetch_id, last(body ORDER BY fetch_id, child_pos) AS body,
       count(DISTINCT body) > 1 AS edited
FROM {SIGHTINGS_SQL} WHERE comment_id IS NOT NULL GROUP BY comment_id"""


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the listing stream with unbounded state and return the first occurrence of each comment."""
    store = create_scratch_store(spark, "sightings")
    _replay_responses(
        spark, data_dir, partial(crawl.stream_distinct_sightings, store=store)
    )
    return store.read(crawl.DISTINCT_SIGHTINGS).select(
        "comment_id", "fetch_id", "child_pos"
    )


STREAM_DEDUP_SQL = f"""
SELECT comment_id, fetch_id, child_pos FROM {SIGHTINGS_SQL}
QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY fetch_id, child_pos) = 1"""


def stream_dedup_expiring(
    spark: SparkSession, data_dir: str, remember: str = "1 hour", slices: int = SLICES
) -> DataFrame:
    """Deduplicate the listing stream, expiring comment ids after the `remember` interval, measured in fetch time."""
    store = create_scratch_store(spark, "sightings")
    job = partial(crawl.stream_distinct_sightings, store=store, remember=remember)
    replay_table(
        load_table(spark, data_dir, "listing_responses", spread=True),
        "fetched_at",
        job,
        slices,
    )
    return store.read(crawl.DISTINCT_SIGHTINGS)


def stream_assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream posts into the fact table, assigning gapless sequential ids across micro-batches."""
    store = create_scratch_store(spark, "history")
    facts = normalize_posts(load_table(spark, data_dir, "history_posts"), "post_id")
    replay_table(
        facts,
        "post_id",
        partial(
            sinks.stream_assign_ids, store=store, table=FACTS, order_by=["post_id"]
        ),
    )
    return store.read(FACTS)


STREAM_ASSIGN_IDS_SQL = NUMBER_HISTORY_FACTS_SQL


def stream_ingest_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic into an empty comments table and return that table."""
    store = create_scratch_store(spark, "comments")
    _replay_messages(spark, data_dir, partial(ingest.stream_ingest, store=store))
    return store.read(COMMENTS)


STREAM_INGEST_COMMENTS_SQL = FIRST_MESSAGES_SQL


def stream_airline_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain totals and a score per airline directly from the topic, deduplicating redelivered messages."""
    store = create_scratch_store(spark, "totals")
    _replay_messages(
        spark, data_dir, partial(ingest.stream_airline_totals, store=store)
    )
    return store.read(ingest.AIRLINE_TOTALS)


STREAM_AIRLINE_TOTALS_SQL = f"""
SELECT airline, count(*) AS n, {LABEL_COUNTS_SQL}, avg({WEIGHT_SQL}) AS score
FROM ({FIRST_MESSAGES_SQL}) GROUP BY airline"""


def stream_predict_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model on the posts with valid labels, then run streaming inference on the topic."""
    model_store = create_scratch_store(spark, "model")
    prediction_store = create_scratch_store(spark, "predictions")
    posts = filter_labelled_posts(
        load_table(spark, data_dir, "history_posts", spread=True)
    )
    train_sentiment_model(
        posts, WordVectorPooler(load_pretrained_vectors(spark, data_dir)), model_store
    )
    _replay_messages(
        spark,
        data_dir,
        partial(
            predictions.stream_predict_sentiment,
            models=model_store,
            store=prediction_store,
        ),
    )
    return prediction_store.read(predictions.LIVE_PREDICTIONS)


def stream_bucket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain counts per time bucket and sentiment, updating earlier buckets when late comments arrive."""
    store = create_scratch_store(spark, "counts")
    _replay_comments(
        spark,
        data_dir,
        partial(aggregates.stream_bucket_counts, store=store),
        with_text=False,
    )
    return store.read(aggregates.BUCKET_COUNTS)


STREAM_BUCKET_COUNTS_SQL = live.BUCKET_COUNTS_SQL


def stream_counts_lateness_limit(
    spark: SparkSession,
    data_dir: str,
    lateness: str = "10 minutes",
    slices: int = SLICES,
) -> DataFrame:
    """Count per time bucket, airline and sentiment with bounded state, dropping comments past the allowed lateness."""
    store = create_scratch_store(spark, "counts")
    job = partial(
        aggregates.stream_bucket_counts,
        store=store,
        by=["airline", "sentiment"],
        lateness=lateness,
    )
    _replay_comments(spark, data_dir, job, with_text=False, slices=slices)
    return store.read(aggregates.BUCKET_COUNTS)


def stream_bucket_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the mean sentiment per airline and time bucket, including late-arriving comments."""
    store = create_scratch_store(spark, "scores")
    _replay_comments(
        spark,
        data_dir,
        partial(aggregates.stream_bucket_scores, store=store),
        with_text=False,
    )
    return store.read(aggregates.BUCKET_SCORES).select(
        "airline", "time_bucket", "scored", "score"
    )


STREAM_BUCKET_SCORES_SQL = (
    f"SELECT airline, time_bucket, scored, score FROM ({live.BUCKET_SCORES_SQL})"
)


def stream_latest_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the ten latest comments per airline and rank the ten latest overall."""
    store = create_scratch_store(spark, "latest")
    _replay_comments(
        spark, data_dir, partial(dashboard.stream_latest_comments, store=store)
    )
    return dashboard.read_latest_comments(store)


STREAM_LATEST_COMMENTS_SQL = f"""
SELECT airline, position, CASE WHEN overall <= 10 THEN overall END AS overall_position, id, event_time, sentiment, text
FROM (SELECT *, row_number() OVER (PARTITION BY airline {live.NEWEST_FIRST_SQL})::INT AS position,
             row_number() OVER ({live.NEWEST_FIRST_SQL})::INT AS overall
      FROM stream_comments)
WHERE position <= 10"""


def stream_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the three live dashboard panels together and return their final snapshot."""
    store = create_scratch_store(spark, "dashboard")
    _replay_comments(spark, data_dir, partial(dashboard.stream_dashboard, store=store))
    return store.read(dashboard.LIVE_PANELS)


STREAM_DASHBOARD_REFRESH_SQL = f"""
SELECT 'trend' AS panel, sentiment AS series, time_bucket AS panel_time, NULL::BIGINT AS id, n::DOUBLE AS value
FROM ({live.TRENDING_TOTALS_SQL})
UNION ALL SELECT 'score', airline, time_bucket, NULL, score FROM ({live.SCORE_TREND_SQL})
UNION ALL (SELECT 'latest', airline, event_time, id, NULL FROM stream_comments {live.NEWEST_FIRST_SQL} LIMIT 10)"""


def stream_comments_to_database(
    spark: SparkSession, data_dir: str, target: tuple[Database, str] | None = None
) -> DataFrame:
    """Insert the comment stream into the `target` database and table, or into a new table, and read it back."""
    database, table = target or get_scratch_jdbc_target(spark, "stream_comments")
    _replay_comments(
        spark,
        data_dir,
        partial(sinks.stream_comments_to_database, database=database, table=table),
    )
    return read_jdbc(spark, database, table)


STREAM_COMMENTS_TO_DATABASE_SQL = """
SELECT id, date_trunc('millisecond', event_time) AS event_time, airline, text, sentiment FROM stream_comments"""


def stream_topic_to_database(
    spark: SparkSession, data_dir: str, target: tuple[Database, str] | None = None
) -> DataFrame:
    """Stream the topic into the `target` database and table, or a new table, and return each message's outcome.

    A message is inserted (and returned as stored in the database), a duplicate of an inserted one, or quarantined.
    """
    (database, table), quarantine = target or get_scratch_jdbc_target(
        spark, "comments"
    ), create_scratch_store(spark, "quarantine")
    job = partial(
        ingest.stream_topic_to_database,
        database=database,
        table=table,
        quarantine=quarantine,
    )
    _replay_messages(spark, data_dir, job)

    decoded = decode_messages(
        load_table(spark, data_dir, "topic_messages", spread=True)
    )
    valid = materialize(to_comments(decoded, "msg_offset").select("msg_offset", "id"))
    first_offsets = valid.groupBy("id").agg(F.min("msg_offset").alias("msg_offset"))
    inserted = first_offsets.join(read_jdbc(spark, database, table), "id").withColumn(
        "outcome", lit("inserted")
    )
    duplicates = valid.join(first_offsets, "msg_offset", "left_anti").withColumn(
        "outcome", lit("duplicate")
    )
    invalid = quarantine.read(BAD_MESSAGES).selectExpr(
        "msg_offset", "verdict AS outcome", "hex(value) AS value_hex"
    )
    outcomes = inserted.unionByName(duplicates, allowMissingColumns=True).unionByName(
        invalid, allowMissingColumns=True
    )
    return outcomes.select("msg_offset", "outcome", *COMMENT_FIELDS, "value_hex")


STREAM_TOPIC_TO_DATABASE_SQL = f"""
SELECT msg_offset, CASE WHEN verdict <> 'ok' THEN verdict WHEN is_new THEN 'inserted' ELSE 'duplicate' END AS outcome,
       if(verdict = 'ok', id, NULL) AS id, if(is_new, event_time, NULL) AS event_time,
       if(is_new, airline, NULL) AS airline, if(is_new, text, NULL) AS text, if(is_new, sentiment, NULL) AS sentiment,
       if(verdict <> 'ok', hex(value), NULL) AS value_hex
FROM (SELECT *, verdict = 'ok' AND msg_offset = min(msg_offset) OVER (PARTITION BY verdict, id) AS is_new
      FROM ({DECODE_MESSAGES_SQL}))
JOIN topic_messages USING (msg_offset)"""


def serve_live_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the serving table as comments arrive and serve all live charts from it."""
    store = create_scratch_store(spark, "charts")
    _replay_comments(
        spark,
        data_dir,
        partial(aggregates.stream_live_cells, store=store),
        with_text=False,
    )
    live_dashboard = Dashboard(store)
    return (
        live_dashboard.trend_chart()
        .union(live_dashboard.score_chart())
        .union(live_dashboard.airline_charts())
    )


SERVE_LIVE_CHARTS_SQL = f"""
SELECT chart, airline, series, position, list_transform(time_buckets, lambda t: strftime(t, '%H:%M:%S')) AS labels,
       counts::DOUBLE[] AS data
FROM (SELECT 'trend' AS chart, NULL AS airline, sentiment AS series, position, time_buckets, counts
      FROM ({live.SENTIMENT_CHART_SERIES_SQL})
      UNION ALL SELECT 'airline_trend', * FROM ({live.TREND_CHART_SERIES_SQL})
      UNION ALL SELECT 'score', NULL, airline, position, time_buckets, scores FROM ({live.LIVE_SCORE_SERIES_SQL}))"""
