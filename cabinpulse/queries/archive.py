"""Queries that write the CSV archive or read its records from `archive_lines`."""

from pyspark.sql import DataFrame, SparkSession

from cabinpulse.operators import archive
from cabinpulse.plans import comments as jobs
from cabinpulse.queries.common import create_scratch_store, parsed_time_sql
from cabinpulse.session import scratch_path
from cabinpulse.sources.archive import read_archive
from cabinpulse.sources.tables import load_table
from cabinpulse.streaming import sinks


def _load_archive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "archive_lines", spread=True)


def archive_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the stored comments to a new archive and return each comment's CSV record."""
    path = scratch_path(spark, "archive")
    sinks.archive_comments(
        load_table(spark, data_dir, "stream_comments", spread=True), path
    )
    return archive.to_records(read_archive(spark, path))


ARCHIVE_COMMENTS_SQL = r"""
SELECT id, array_to_string([
    CASE WHEN regexp_matches(field, '[",\r\n]') THEN '"' || replace(field, '"', '""') || '"'
         ELSE coalesce(field, '') END
    FOR field IN [id::VARCHAR, strftime(event_time, '%Y-%m-%d %H:%M:%S'), airline, text, sentiment]
], ',') AS record
FROM stream_comments"""


def read_comment_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid archive records and return the valid ones as typed comments."""
    return jobs.screen_archive(
        _load_archive_lines(spark, data_dir), create_scratch_store(spark, "quarantine")
    )


_FIVE_FIELDS = ",".join([r'("(?:[^"]|"")*"|[^",\r\n]*)'] * 5)

READ_COMMENT_ARCHIVE_SQL = f"""
WITH matched AS (
    SELECT line_id, regexp_extract(record, '^{_FIVE_FIELDS}$', ['a', 'b', 'c', 'd', 'e']) AS m FROM archive_lines
), unquoted AS (
    SELECT line_id, [nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), '') FOR f IN [m.a, m.b, m.c, m.d, m.e]] AS f
    FROM matched
)
SELECT line_id, CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN try_cast(f[1] AS BIGINT) END AS id,
       {parsed_time_sql("f[2]")} AS event_time, f[3] AS airline, f[4] AS text, f[5] AS sentiment
FROM unquoted WHERE id IS NOT NULL AND event_time IS NOT NULL"""

_FIRST_RECORDS = f"""(
    SELECT * FROM ({READ_COMMENT_ARCHIVE_SQL}) QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_id) = 1)"""


def backfill_comments_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the comments table from the archive and return the recovered comments."""
    store = create_scratch_store(spark, "comments")
    jobs.load_comments(load_table(spark, data_dir, "stream_comments"), store)
    return jobs.backfill_from_archive(_load_archive_lines(spark, data_dir), store)


BACKFILL_COMMENTS_FROM_ARCHIVE_SQL = f"""
SELECT id, event_time, airline, text, sentiment, line_id FROM {_FIRST_RECORDS} ANTI JOIN stream_comments USING (id)"""


def reconcile_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matching, mismatched, archive-only and table-only comments per airline."""
    return archive.reconcile_archive(
        _load_archive_lines(spark, data_dir),
        load_table(spark, data_dir, "stream_comments"),
    )


RECONCILE_ARCHIVE_SQL = f"""
SELECT nullif(if(t.id IS NULL, a.airline, t.airline), '') AS airline,
       CASE WHEN t.id IS NULL THEN 'archive_only' WHEN a.id IS NULL THEN 'table_only'
            WHEN a.event_time = t.event_time AND a.airline IS NOT DISTINCT FROM nullif(t.airline, '')
                 AND a.text IS NOT DISTINCT FROM nullif(t.text, '')
                 AND a.sentiment IS NOT DISTINCT FROM nullif(t.sentiment, '') THEN 'same'
            ELSE 'differs' END AS outcome,
       count(*) AS n
FROM {_FIRST_RECORDS} a FULL JOIN stream_comments t ON a.id = t.id GROUP BY 1, 2"""
