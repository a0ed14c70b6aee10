"""Queries over the hand-labelled posts in `history_posts`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, json_object_keys, size

from cabinpulse.operators import complaints, history
from cabinpulse.operators.ordering import assign_ids
from cabinpulse.plans import history as jobs
from cabinpulse.queries.common import (
    LABEL_COUNTS_SQL,
    TOKENS_SQL,
    WEIGHT_SQL,
    get_scratch_jdbc_target,
    create_scratch_store,
)
from cabinpulse.session import scratch_path
from cabinpulse.sources.database import Database, read_jdbc
from cabinpulse.sources.tables import load_table
from cabinpulse.sources.topics import FolderTopic
from cabinpulse.streaming.sinks import write_topic

_FACTS = "(SELECT *, airline_sentiment AS sentiment FROM history_posts)"
_COUNTS = f"""(
    SELECT airline, {LABEL_COUNTS_SQL},
           total_positive + total_negative + total_neutral AS volume, avg({WEIGHT_SQL}) AS score
    FROM {_FACTS} GROUP BY airline)"""
_CELLS = f"""(
    SELECT airline, volume, unnest(['Positive', 'Negative', 'Neutral']) AS label,
           unnest([total_positive, total_negative, total_neutral]) AS n
    FROM {_COUNTS})"""


def _load_posts(spark: SparkSession, data_dir: str, spread: bool = False) -> DataFrame:
    return load_table(spark, data_dir, "history_posts", spread)


def _load_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.normalize_posts(_load_posts(spark, data_dir), "post_id")


def sentiment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count positive, negative and neutral posts per airline."""
    return history.sentiment_counts(_load_facts(spark, data_dir))


SENTIMENT_COUNTS_SQL = f"SELECT * EXCLUDE (volume, score) FROM {_COUNTS}"


def reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts per raw complaint reason."""
    return complaints.reason_counts(_load_facts(spark, data_dir))


REASON_COUNTS_SQL = "SELECT negativereason, count(*) AS total FROM history_posts GROUP BY negativereason"


def sentiment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positive, negative and neutral totals for the overall sentiment chart."""
    return history.sentiment_totals(sentiment_counts(spark, data_dir))


SENTIMENT_TOTALS_SQL = f"""
SELECT position, label, sum(n)::BIGINT AS total
FROM (VALUES (1, 'Positive'), (2, 'Negative'), (3, 'Neutral')) slices(position, label)
LEFT JOIN {_CELLS} USING (label) GROUP BY ALL"""


def airlines_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airlines by number of labelled posts."""
    return history.rank_airlines_by_volume(sentiment_counts(spark, data_dir))


AIRLINES_BY_VOLUME_SQL = f"""
SELECT row_number() OVER (ORDER BY volume DESC, airline NULLS LAST) AS position, * EXCLUDE (score)
FROM {_COUNTS}"""


def volume_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-airline bar chart data: one series per sentiment, with airlines ordered by volume."""
    return history.volume_chart(sentiment_counts(spark, data_dir))


VOLUME_CHART_SQL = f"""
SELECT list_position(['Positive', 'Negative', 'Neutral'], label) AS series, label,
       row_number() OVER (PARTITION BY label ORDER BY volume DESC, airline NULLS LAST) AS position, airline, n
FROM {_CELLS}"""


def airline_sentiment_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airline's mean sentiment score, from 0 (all negative) to 1 (all positive)."""
    return history.airline_sentiment_score(sentiment_counts(spark, data_dir))


AIRLINE_SENTIMENT_SCORE_SQL = f"""
SELECT row_number() OVER (ORDER BY airline NULLS LAST) AS position, airline, score FROM {_COUNTS}"""


def sentiment_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each total in the overall sentiment chart by airline."""
    return history.sentiment_drilldown(sentiment_counts(spark, data_dir))


SENTIMENT_DRILLDOWN_SQL = f"""
SELECT label, row_number() OVER (PARTITION BY label ORDER BY volume DESC, airline NULLS LAST) AS position,
       airline, coalesce(n, 0) AS n, coalesce(total, 0) AS total
FROM ({SENTIMENT_TOTALS_SQL}) LEFT JOIN (SELECT * FROM {_CELLS} WHERE n > 0) USING (label)"""


def reasons_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank complaint reasons by descending frequency."""
    return complaints.rank_reasons(reason_counts(spark, data_dir))


REASONS_RANKED_SQL = f"""
SELECT row_number() OVER (ORDER BY total DESC, negativereason NULLS LAST) AS position,
       coalesce(nullif(negativereason, ''), 'Unknown') AS reason, total
FROM ({REASON_COUNTS_SQL})"""


def negative_reasons_by_airline(
    spark: SparkSession, data_dir: str, airline: str | None = None
) -> DataFrame:
    """Rank the complaint reasons in each airline's negative posts."""
    return complaints.negative_reasons_by_airline(_load_facts(spark, data_dir), airline)


_COMPLAINTS = f"(SELECT airline, negativereason, count(*) AS n FROM {_FACTS} WHERE sentiment = 'negative' GROUP BY ALL)"

NEGATIVE_REASONS_BY_AIRLINE_SQL = f"""
SELECT coalesce(nullif(airline, ''), 'Unknown') AS airline,
       list(coalesce(nullif(negativereason, ''), 'Unknown') ORDER BY place) AS reasons,
       list(n ORDER BY place) AS counts
FROM (SELECT *, row_number() OVER (ORDER BY airline NULLS LAST, n DESC, negativereason NULLS LAST) AS place
      FROM {_COMPLAINTS})
GROUP BY 1"""


def reason_lift_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reason's lift: its share of an airline's complaints divided by its overall share."""
    return complaints.reason_lift_by_airline(_load_facts(spark, data_dir))


REASON_LIFT_BY_AIRLINE_SQL = f"""
SELECT *, airline_share / overall_share AS lift
FROM (SELECT *, n / sum(n) OVER (PARTITION BY airline) AS airline_share,
             sum(n) OVER (PARTITION BY reason) / sum(n) OVER () AS overall_share
      FROM (SELECT coalesce(nullif(airline, ''), 'Unknown') AS airline,
                   coalesce(nullif(negativereason, ''), 'Unknown') AS reason, sum(n)::BIGINT AS n
            FROM {_COMPLAINTS} GROUP BY 1, 2))"""


def top_terms_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent terms per complaint reason, among those that occur mostly with that reason."""
    return complaints.top_terms_by_reason(_load_posts(spark, data_dir, spread=True))


# DuckDB lowercases one character at a time, so first replace U+0130, the only letter that lowercases to two.
TOP_TERMS_BY_REASON_SQL = f"""
WITH mentions AS (
    SELECT DISTINCT post_id, negativereason, lower(replace(unnest({TOKENS_SQL}), chr(304), 'i' || chr(775))) AS term
    FROM history_posts WHERE airline_sentiment = 'negative' AND negativereason <> ''
), counted AS (
    SELECT negativereason, term, count(*) AS n, sum(count(*)) OVER (PARTITION BY term)::BIGINT AS n_all
    FROM mentions GROUP BY negativereason, term
)
SELECT negativereason, row_number() OVER (PARTITION BY negativereason ORDER BY n DESC, term)::INT AS position,
       term, n, n_all
FROM counted WHERE 2 * n > n_all QUALIFY position <= 10"""


def history_vs_live_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each airline's live and historical sentiment scores."""
    airline_names, comments = (
        load_table(spark, data_dir, table)
        for table in ("airline_names", "stream_comments")
    )
    return history.history_vs_live_score(
        airline_names, _load_facts(spark, data_dir), comments
    )


HISTORY_VS_LIVE_SCORE_SQL = f"""
SELECT a.airline, history_name, coalesce(h.volume, 0) AS history_n, h.score AS history_score,
       coalesce(l.n, 0) AS live_n, l.score AS live_score
FROM airline_names a
LEFT JOIN {_COUNTS} h ON h.airline = a.history_name
LEFT JOIN (SELECT airline, count({WEIGHT_SQL}) AS n, avg({WEIGHT_SQL}) AS score
           FROM stream_comments GROUP BY airline) l ON l.airline = a.airline"""


def number_history_facts(
    spark: SparkSession, data_dir: str, start: int = 1
) -> DataFrame:
    """Assign gapless sequential ids to the fact rows, ordered by `post_id`."""
    return assign_ids(_load_facts(spark, data_dir), ["post_id"], start)


NUMBER_HISTORY_FACTS_SQL = f"""
SELECT row_number() OVER (ORDER BY post_id) AS id, post_id, airline, sentiment, negativereason FROM {_FACTS}"""


def history_append_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each upload to the history tables in order and return the stored counts per upload and airline."""
    store = create_scratch_store(spark, "history")
    for load_no, posts in jobs.uploads(_load_posts(spark, data_dir)):
        jobs.append_history(posts, store, load_no)
    return store.read(jobs.SENTIMENT_TOTALS).select(
        "id", "load_no", "airline", *history.COUNT_COLUMNS
    )


HISTORY_APPEND_LOADS_SQL = f"""
SELECT row_number() OVER (ORDER BY load_no, airline NULLS LAST) AS id, load_no, airline, {LABEL_COUNTS_SQL}
FROM {_FACTS} GROUP BY load_no, airline"""


def upsert_history_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each upload, replay the last one to exercise idempotency, and return the totals per airline."""
    store = create_scratch_store(spark, "totals")
    for load_no, posts in jobs.uploads(_load_posts(spark, data_dir)):
        jobs.upsert_history_totals(posts, store, load_no)
    jobs.upsert_history_totals(posts, store, load_no)
    return store.read(jobs.SENTIMENT_TOTALS)


UPSERT_HISTORY_TOTALS_SQL = f"""
SELECT airline, {LABEL_COUNTS_SQL}, count(DISTINCT load_no) AS loads, max(load_no) AS last_load
FROM {_FACTS} GROUP BY airline"""


def history_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five history dashboard panels as a single snapshot and return it."""
    store = create_scratch_store(spark, "dashboard")
    jobs.refresh_history_dashboard(_load_posts(spark, data_dir), store)
    return store.read(jobs.HISTORY_PANELS)


HISTORY_DASHBOARD_REFRESH_SQL = f"""
SELECT 'totals' AS panel, NULL::VARCHAR AS airline, label, total::DOUBLE AS value FROM ({SENTIMENT_TOTALS_SQL})
UNION ALL SELECT 'by_airline', airline, label, n FROM {_CELLS}
UNION ALL SELECT 'score', airline, NULL, score FROM {_COUNTS}
UNION ALL SELECT 'reasons', NULL, negativereason, total FROM ({REASON_COUNTS_SQL})
UNION ALL SELECT 'negative_reasons', airline, negativereason, n FROM {_COMPLAINTS}"""


def publish_posts_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the posts as JSON messages and return each message with its deserialized fields."""
    posts = _load_posts(spark, data_dir, spread=True)
    topic = FolderTopic(scratch_path(spark, "topic"))
    write_topic(posts, topic)
    return (
        topic.read(spark)
        .select(col("value").cast("string"))
        .withColumns(
            {
                "members": size(json_object_keys("value")),
                "post": from_json("value", posts.schema),
            }
        )
        .select(
            "post.post_id",
            "value",
            "members",
            *[f"post.{name}" for name in posts.columns if name != "post_id"],
        )
    )


def database_append_and_scan(
    spark: SparkSession, data_dir: str, target: tuple[Database, str] | None = None
) -> DataFrame:
    """Append each upload's facts to the `target` JDBC table (a new table by default) and read it back."""
    database, table = target or get_scratch_jdbc_target(spark, jobs.FACTS)
    for _, posts in jobs.uploads(_load_posts(spark, data_dir)):
        jobs.append_facts_to_database(posts, database, table)
    return read_jdbc(spark, database, table)


DATABASE_APPEND_AND_SCAN_SQL = (
    f"SELECT post_id AS id, airline, sentiment, negativereason FROM {_FACTS}"
)
