"""Shared helpers for the query modules: scratch storage and reusable SQL fragments."""

import os
import uuid

from pyspark.sql import SparkSession

from cabinpulse.ml.scoring import Scorer, token_weight_scorer
from cabinpulse.session import scratch_path
from cabinpulse.sources.database import Database
from cabinpulse.sources.store import TableStore
from cabinpulse.sources.tables import load_table


def create_scratch_store(spark: SparkSession, prefix: str) -> TableStore:
    """Create an empty table store in the shared scratch directory."""
    return TableStore(spark, scratch_path(spark, prefix))


def load_pretrained_scorer(spark: SparkSession, data_dir: str) -> Scorer:
    """Load the linear scorer from the `token_weights` table in `data_dir`."""
    return token_weight_scorer(load_table(spark, data_dir, "token_weights"))


def get_scratch_jdbc_target(spark: SparkSession, prefix: str) -> tuple[Database, str]:
    """Return a JDBC database and a unique table name.

    The URL comes from `spark.cabinpulse.jdbc.url` and the credentials from JDBC_USER and JDBC_PASSWORD. If the URL
    is unset, a local session falls back to an embedded in-memory database visible only to its own process.
    """
    table = f"{prefix}_{uuid.uuid4().hex[:12]}"
    if url := spark.conf.get("spark.cabinpulse.jdbc.url", None):
        return (
            Database(url, os.environ.get("JDBC_USER"), os.environ.get("JDBC_PASSWORD")),
            table,
        )
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.cabinpulse.jdbc.url to a database that all executors can reach"
        )
    return Database("jdbc:derby:memory:cabinpulse;create=true"), table


TOKENS_SQL = r"regexp_extract_all(text, '[\p{L}\p{N}]+')"

WEIGHT_SQL = "CASE sentiment WHEN 'positive' THEN 1 WHEN 'neutral' THEN 0.5 WHEN 'negative' THEN 0 END::DOUBLE"

LABEL_COUNTS_SQL = """
    count(*) FILTER (sentiment = 'positive') AS total_positive,
    count(*) FILTER (sentiment = 'negative') AS total_negative,
    count(*) FILTER (sentiment = 'neutral') AS total_neutral"""


def bucket_sql(seconds: int) -> str:
    """Build SQL that floors `event_time` to a multiple of `seconds`."""
    return f"time_bucket(INTERVAL {seconds} SECOND, event_time, TIMESTAMP '1970-01-01')"


def parsed_time_sql(expr: str) -> str:
    """Build SQL that parses `expr` as a timestamp truncated to milliseconds, yielding null if it is invalid."""
    pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast(left({expr}, 23) AS TIMESTAMP) END"


def classified_sql(table: str, key: str) -> str:
    """Build a subquery that scores every row of `table` with `token_weights`, adding `logits`, `class_id` and `predicted`."""
    return f"""(
    SELECT *, (list_position(logits, list_max(logits)) - 1)::INT AS class_id,
           coalesce(['negative', 'neutral', 'positive'][class_id + 1], 'neutral') AS predicted
    FROM (
        SELECT t.*, CASE WHEN text <> '' THEN coalesce(sums, [0, 0, 0]) END::BIGINT[] AS logits
        FROM {table} t LEFT JOIN (
            SELECT {key}, [sum(w_negative), sum(w_neutral), sum(w_positive)] AS sums
            FROM (SELECT {key}, unnest({TOKENS_SQL}[:128]) AS token FROM {table})
            JOIN token_weights USING (token) GROUP BY {key}
        ) USING ({key})))"""
