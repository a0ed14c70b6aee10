"""Queries over the comment topic records in `topic_messages`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cabinpulse.operators import messages, sketches
from cabinpulse.plans import comments as jobs
from cabinpulse.queries.common import create_scratch_store, parsed_time_sql
from cabinpulse.schemas import COMMENT_FIELDS
from cabinpulse.sources.tables import load_table


def _load_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "topic_messages", spread=True)


def decode_messages(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Decode every record and report its validation status in `verdict`."""
    decoded = messages.decode_messages(_load_topic_records(spark, data_dir), strict)
    return decoded.select("msg_offset", "verdict", *COMMENT_FIELDS)


DECODE_MESSAGES_SQL = f"""
WITH documents AS (
    SELECT msg_offset, CASE WHEN json_valid(try(decode(value))) THEN try(decode(value)) END AS doc
    FROM topic_messages
), fields AS (
    SELECT msg_offset, doc, doc ->> '$.event_time' AS time_text,
           CASE WHEN json_type(doc, '$.id') IN ('BIGINT', 'UBIGINT') THEN try_cast(doc ->> '$.id' AS BIGINT) END AS id,
           {parsed_time_sql("time_text")} AS event_time,
           doc ->> '$.airline' AS airline, doc ->> '$.text' AS text, doc ->> '$.sentiment' AS sentiment
    FROM documents
)
SELECT msg_offset,
       CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json' WHEN id IS NULL THEN 'bad_id'
            WHEN time_text IS NOT NULL AND event_time IS NULL THEN 'bad_time' ELSE 'ok' END AS verdict,
       id, event_time, airline, text, sentiment
FROM fields"""

FIRST_MESSAGES_SQL = f"""
SELECT id, event_time, airline, text, sentiment FROM ({DECODE_MESSAGES_SQL})
WHERE verdict = 'ok' QUALIFY row_number() OVER (PARTITION BY id ORDER BY msg_offset) = 1"""


def message_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids, distinguishing redeliveries from ids reused after a producer restart."""
    return messages.message_id_conflicts(_load_topic_records(spark, data_dir))


MESSAGE_ID_CONFLICTS_SQL = f"""
SELECT id, count(*) AS deliveries, count(DISTINCT (event_time, airline, text, sentiment)) AS versions,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       if(versions = 1, 'redelivered', 'reused') AS kind
FROM ({DECODE_MESSAGES_SQL}) WHERE verdict = 'ok' GROUP BY id HAVING count(*) > 1"""


def merge_messages_into_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the topic into a copy of the comments table and return the result with each row's `origin`."""
    store = create_scratch_store(spark, "comments")
    jobs.load_comments(load_table(spark, data_dir, "stream_comments"), store)
    existing = store.read(jobs.COMMENTS).withColumn("origin", lit("stored"))
    inserted = jobs.merge_messages(
        _load_topic_records(spark, data_dir), store
    ).withColumn("origin", lit("inserted"))
    return existing.unionByName(inserted)


MERGE_MESSAGES_INTO_COMMENTS_SQL = f"""
SELECT id, event_time, airline, text, sentiment, 'stored' AS origin FROM stream_comments
UNION ALL SELECT *, 'inserted' FROM ({FIRST_MESSAGES_SQL}) ANTI JOIN stream_comments USING (id)"""


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each airline's median and tail latency from comment event time to publish time."""
    return sketches.delay_quantiles(_load_topic_records(spark, data_dir))
