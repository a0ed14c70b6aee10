"""Queries over the stored live comments in `stream_comments`."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cabinpulse.operators import messages, rollups, sketches, trends
from cabinpulse.operators.history import sums
from cabinpulse.operators.trends import (
    BUCKET_SECONDS,
    MAX_CHART_BUCKETS,
    MAX_FEED_COMMENTS,
)
from cabinpulse.plans import comments as jobs
from cabinpulse.queries.common import (
    WEIGHT_SQL,
    bucket_sql,
    classified_sql,
    create_scratch_store,
    load_pretrained_scorer,
)
from cabinpulse.sources import by_day
from cabinpulse.sources.tables import load_table

_CUTOFFS = (
    datetime(2025, 3, 7, 12),
    datetime(2025, 3, 10, 12),
    datetime(2025, 3, 10, 12),
)
NEWEST_FIRST_SQL = "ORDER BY event_time DESC NULLS FIRST, id DESC"


def _load_comments(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    return load_table(spark, data_dir, "stream_comments", spread)


def _chart_ctes_sql(seconds: int) -> str:
    """Build the CTEs `bucketed`, `kept` (the latest 20 buckets, numbered) and `recent` (their comments)."""
    return f"""
WITH bucketed AS (
    SELECT {bucket_sql(seconds)} AS time_bucket, airline, {WEIGHT_SQL} AS weight,
           coalesce(nullif(airline, ''), 'Unknown') AS shown_airline,
           coalesce(nullif(upper(sentiment[1]) || lower(sentiment[2:]), ''), 'Unknown') AS shown_sentiment
    FROM stream_comments WHERE event_time IS NOT NULL
), kept AS (
    SELECT row_number() OVER (ORDER BY time_bucket)::INT AS position, time_bucket,
           strftime(time_bucket, '%H:%M:%S') AS time_label
    FROM (SELECT DISTINCT time_bucket FROM bucketed ORDER BY time_bucket DESC LIMIT 20)
), recent AS (SELECT * FROM bucketed SEMI JOIN kept USING (time_bucket))"""


def bucket_counts(
    spark: SparkSession, data_dir: str, seconds: int = BUCKET_SECONDS
) -> DataFrame:
    """Count comments per time bucket and raw sentiment value over the full history."""
    return trends.bucket_counts(_load_comments(spark, data_dir), seconds)


BUCKET_COUNTS_SQL = f"""
SELECT {bucket_sql(5)} AS time_bucket, sentiment, count(*) AS n
FROM stream_comments WHERE event_time IS NOT NULL GROUP BY ALL"""


def bucket_scores(
    spark: SparkSession, data_dir: str, seconds: int = BUCKET_SECONDS
) -> DataFrame:
    """Compute the mean sentiment score per time bucket and raw airline value over the full history."""
    return trends.bucket_scores(_load_comments(spark, data_dir), seconds)


BUCKET_SCORES_SQL = f"""
SELECT {bucket_sql(5)} AS time_bucket, airline, count(*) AS n, count({WEIGHT_SQL}) AS scored,
       avg({WEIGHT_SQL}) AS score
FROM stream_comments WHERE event_time IS NOT NULL GROUP BY ALL"""


def trending_totals(
    spark: SparkSession,
    data_dir: str,
    seconds: int = BUCKET_SECONDS,
    buckets: int = MAX_CHART_BUCKETS,
) -> DataFrame:
    """Count comments per sentiment in each of the latest time buckets."""
    return trends.trending_totals(_load_comments(spark, data_dir), seconds, buckets)


TRENDING_TOTALS_SQL = f"""{_chart_ctes_sql(5)}
SELECT position, time_bucket, time_label, shown_sentiment AS sentiment, count(recent.time_bucket) AS n
FROM (SELECT *, unnest((SELECT list(DISTINCT shown_sentiment) FROM recent)) AS shown_sentiment FROM kept)
LEFT JOIN recent USING (time_bucket, shown_sentiment) GROUP BY ALL"""


def sentiment_chart_series(
    spark: SparkSession, data_dir: str, seconds: int = BUCKET_SECONDS
) -> DataFrame:
    """Return the live trend chart series: one array of counts per sentiment, aligned by time bucket."""
    return trends.sentiment_chart_series(_load_comments(spark, data_dir), seconds)


SENTIMENT_CHART_SERIES_SQL = f"""
SELECT row_number() OVER (ORDER BY sentiment)::INT AS position, sentiment,
       list(time_bucket ORDER BY time_bucket) AS time_buckets, list(n ORDER BY time_bucket) AS counts
FROM ({TRENDING_TOTALS_SQL}) GROUP BY sentiment"""


def score_trend(
    spark: SparkSession,
    data_dir: str,
    seconds: int = BUCKET_SECONDS,
    buckets: int = MAX_CHART_BUCKETS,
) -> DataFrame:
    """Compute the mean sentiment score per airline in each of the latest time buckets."""
    return trends.score_trend(_load_comments(spark, data_dir), seconds, buckets)


_SCORE_GRID = """(
    SELECT position, time_bucket, time_label, shown_airline, count(recent.time_bucket) AS n, avg(weight) AS score
    FROM (SELECT *, unnest((SELECT list(DISTINCT shown_airline) FROM recent)) AS shown_airline FROM kept)
    LEFT JOIN recent USING (time_bucket, shown_airline) GROUP BY ALL)"""

SCORE_TREND_SQL = f"""{_chart_ctes_sql(5)}
SELECT position, time_bucket, time_label, shown_airline AS airline, if(n = 0, 0, score) AS score
FROM {_SCORE_GRID}"""


def score_chart_series(
    spark: SparkSession, data_dir: str, seconds: int = rollups.HOUR
) -> DataFrame:
    """Return the score chart series: one array of scores per airline, aligned by time bucket (hourly by default)."""
    return trends.score_chart_series(_load_comments(spark, data_dir), seconds)


SCORE_CHART_SERIES_SQL = f"""{_chart_ctes_sql(3600)}
SELECT row_number() OVER (ORDER BY min(time_bucket) FILTER (n > 0), shown_airline)::INT AS position,
       shown_airline AS airline, list(time_bucket ORDER BY time_bucket) AS time_buckets,
       list(score ORDER BY time_bucket) AS scores
FROM {_SCORE_GRID} GROUP BY shown_airline"""

LIVE_SCORE_SERIES_SQL = f"""{_chart_ctes_sql(5)}
SELECT row_number() OVER (ORDER BY min(time_bucket) FILTER (n > 0), shown_airline)::INT AS position,
       shown_airline AS airline, list(time_bucket ORDER BY time_bucket) AS time_buckets,
       list(if(n = 0, 0, score) ORDER BY time_bucket) AS scores
FROM {_SCORE_GRID} GROUP BY shown_airline"""


def trending_by_airline(
    spark: SparkSession,
    data_dir: str,
    airline: str = "ZorvaneAir",
    seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """Count one airline's comments per time bucket and sentiment over its full history."""
    return trends.trending_by_airline(_load_comments(spark, data_dir), airline, seconds)


_AIRLINE_GRID = """(
    SELECT airline, time_bucket, shown_sentiment AS sentiment, count(bucketed.airline) AS n
    FROM (SELECT DISTINCT airline, time_bucket FROM bucketed)
    JOIN (SELECT DISTINCT airline, shown_sentiment FROM bucketed) USING (airline)
    LEFT JOIN bucketed USING (airline, time_bucket, shown_sentiment) GROUP BY ALL)"""

TRENDING_BY_AIRLINE_SQL = f"""{_chart_ctes_sql(5)}
SELECT time_bucket, strftime(time_bucket, '%H:%M:%S') AS time_label, sentiment, n
FROM {_AIRLINE_GRID} WHERE airline = 'ZorvaneAir'"""


def trend_chart_series(
    spark: SparkSession, data_dir: str, seconds: int = BUCKET_SECONDS
) -> DataFrame:
    """Return each airline's trend chart series: one zero-filled array of counts per sentiment."""
    return trends.trend_chart_series(_load_comments(spark, data_dir), seconds)


TREND_CHART_SERIES_SQL = f"""{_chart_ctes_sql(5)}
SELECT airline, sentiment, row_number() OVER (PARTITION BY airline ORDER BY sentiment)::INT AS position,
       list(time_bucket ORDER BY time_bucket) AS time_buckets, list(n ORDER BY time_bucket) AS counts
FROM {_AIRLINE_GRID} WHERE airline <> '' GROUP BY airline, sentiment"""


def latest_comments(
    spark: SparkSession,
    data_dir: str,
    airline: str | None = None,
    limit: int = MAX_FEED_COMMENTS,
) -> DataFrame:
    """Return the latest comments, optionally filtered by airline."""
    return trends.latest_comments(_load_comments(spark, data_dir), airline, limit)


LATEST_COMMENTS_SQL = f"""
SELECT row_number() OVER ({NEWEST_FIRST_SQL})::INT AS position, id, airline, sentiment, text,
       strftime(event_time, '%H:%M:%S') AS time_label
FROM stream_comments QUALIFY position <= 10"""


def latest_comments_by_airline(
    spark: SparkSession, data_dir: str, limit: int = MAX_FEED_COMMENTS
) -> DataFrame:
    """Return the latest comments for each selectable (non-null, non-empty) airline."""
    return trends.latest_comments_by_airline(_load_comments(spark, data_dir), limit)


LATEST_COMMENTS_BY_AIRLINE_SQL = f"""
SELECT airline, row_number() OVER (PARTITION BY airline {NEWEST_FIRST_SQL})::INT AS position, id, sentiment, text,
       strftime(event_time, '%H:%M:%S') AS time_label
FROM stream_comments WHERE airline <> '' QUALIFY position <= 10"""


def sentiment_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write minute, hour and day rollups of counts and scores, and return the stored table."""
    store = create_scratch_store(spark, "rollups")
    jobs.refresh_rollups(_load_comments(spark, data_dir), store)
    return store.read(jobs.ROLLUPS)


SENTIMENT_ROLLUPS_SQL = " UNION ALL ".join(f"""
    SELECT {grain} AS grain_seconds, time_bucket, grouping(airline) = 1 AS all_airlines, airline, count(*) AS n,
           count(*) FILTER (sentiment = 'positive') AS positive, count(*) FILTER (sentiment = 'negative') AS negative,
           count(*) FILTER (sentiment = 'neutral') AS neutral, avg({WEIGHT_SQL}) AS score
    FROM (SELECT *, {bucket_sql(grain)} AS time_bucket FROM stream_comments WHERE event_time IS NOT NULL)
    GROUP BY time_bucket, ROLLUP (airline)""" for grain in (60, 3600, 86400))


def rolling_airline_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airline's score over a one-hour sliding window with a five-minute slide."""
    return rollups.rolling_airline_score(_load_comments(spark, data_dir))


ROLLING_AIRLINE_SCORE_SQL = f"""
SELECT airline, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS n,
       avg({WEIGHT_SQL}) AS score
FROM (SELECT *, {bucket_sql(300)} - to_minutes(5 * unnest(range(12))) AS window_start
      FROM stream_comments WHERE event_time IS NOT NULL)
GROUP BY airline, window_start"""


def daily_airline_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airlines by daily score and include the previous day's score and rank."""
    return rollups.daily_airline_ranking(_load_comments(spark, data_dir))


DAILY_AIRLINE_RANKING_SQL = f"""
WITH days AS (
    SELECT *, rank() OVER (PARTITION BY event_date ORDER BY score DESC)::INT AS day_rank
    FROM (SELECT event_time::DATE AS event_date, airline, count(*) AS n, avg({WEIGHT_SQL}) AS score
          FROM stream_comments
          WHERE event_time IS NOT NULL AND airline <> '' AND sentiment IN ('positive', 'neutral', 'negative')
          GROUP BY ALL)
)
SELECT today.*, earlier.score AS previous_score, earlier.day_rank AS previous_rank
FROM days today
LEFT JOIN days earlier ON earlier.airline = today.airline AND earlier.event_date = today.event_date - 1"""


def negative_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours when an airline's negative comment count spikes above its trailing 24-hour baseline."""
    return rollups.negative_spikes(_load_comments(spark, data_dir))


NEGATIVE_SPIKES_SQL = f"""
WITH hours AS (
    SELECT airline, date_trunc('hour', event_time) AS hour_start, count(*) AS negatives
    FROM stream_comments WHERE sentiment = 'negative' AND event_time IS NOT NULL GROUP BY ALL
)
SELECT *, previous_negatives / 24 AS baseline
FROM (SELECT h.*, coalesce(sum(p.negatives), 0)::BIGINT AS previous_negatives
      FROM hours h LEFT JOIN hours p ON p.airline IS NOT DISTINCT FROM h.airline
           AND p.hour_start < h.hour_start AND p.hour_start >= h.hour_start - INTERVAL 24 HOUR
      GROUP BY ALL)
WHERE negatives >= 3 AND 8 * negatives >= previous_negatives"""


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lateness of out-of-order comments to show how many a watermark would drop."""
    return messages.arrival_lateness(_load_comments(spark, data_dir))


ARRIVAL_LATENESS_SQL = """
SELECT airline, count(*) AS n, count(*) FILTER (ms > 0) AS late, count(*) FILTER (ms > 600000) AS late_10_minutes,
       max(ms) AS max_lateness_ms
FROM (SELECT airline, (epoch_us(max(event_time) OVER (ORDER BY id)) - epoch_us(event_time)) // 1000 AS ms
      FROM stream_comments WHERE event_time <> TIMESTAMP '1970-01-01')
GROUP BY airline"""


def store_comments_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the comments partitioned by event date and return summary statistics per partition."""
    store = create_scratch_store(spark, "comments-by-day")
    by_day.write_comments_by_day(_load_comments(spark, data_dir), store)
    return by_day.describe_days(by_day.read_comments_by_day(store))


STORE_COMMENTS_BY_DAY_SQL = """
SELECT event_time::DATE AS event_date, count(*) AS n, min(id) AS first_id, max(id) AS last_id,
       min(event_time) AS first_time, max(event_time) AS last_time,
       coalesce(sum(length(text)), 0)::BIGINT AS text_chars
FROM stream_comments GROUP BY ALL"""


def relabel_stored_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relabel a copy of the comments with the pretrained scorer and return label transition counts."""
    store = create_scratch_store(spark, "comments")
    jobs.load_comments(_load_comments(spark, data_dir, spread=True), store)
    return jobs.relabel_comments(store, load_pretrained_scorer(spark, data_dir))


RELABEL_STORED_COMMENTS_SQL = f"""
SELECT airline, sentiment AS old_sentiment, predicted AS new_sentiment, count(*) AS n,
       sentiment IS DISTINCT FROM predicted AS changed
FROM {classified_sql("stream_comments", "id")} GROUP BY ALL"""


def approx_frequent_complaint_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent terms in each airline's negative comments using bounded memory."""
    return sketches.frequent_complaint_terms(
        _load_comments(spark, data_dir, spread=True)
    )


def expire_old_comments(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = _CUTOFFS
) -> DataFrame:
    """Run the retention job on a copy of the comments for each cutoff, then count retained and expired rows."""
    comments_store = create_scratch_store(spark, "comments")
    counts_store = create_scratch_store(spark, "expired")
    jobs.load_comments(_load_comments(spark, data_dir), comments_store)
    for cutoff in cutoffs:
        jobs.expire_comments(comments_store, counts_store, cutoff)
    group_cols = ["event_date", "airline", "sentiment"]
    retained = by_day.read_comments_by_day(comments_store).select(
        *group_cols, lit(1).alias("kept")
    )
    combined_counts = retained.unionByName(
        counts_store.read(jobs.EXPIRED_COUNTS), allowMissingColumns=True
    )
    return combined_counts.groupBy(*group_cols).agg(*sums("kept", "expired")).fillna(0)


EXPIRE_OLD_COMMENTS_SQL = f"""
SELECT event_time::DATE AS event_date, airline, sentiment, count(*) FILTER (is_old IS NOT TRUE) AS kept,
       count(*) FILTER (is_old) AS expired
FROM (SELECT *, event_time < TIMESTAMP '{max(_CUTOFFS)}' AND event_time <> TIMESTAMP '1970-01-01' AS is_old
      FROM stream_comments)
GROUP BY ALL"""
