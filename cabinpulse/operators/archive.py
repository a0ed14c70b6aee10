"""Serialize, parse and reconcile comment archive records: headerless CSV with five positional fields.

Each row of `lines` has one `record` and a `line_id` that increases monotonically through the archive.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, count, explode, struct, when

from cabinpulse.functions.csv_codec import csv_fields, csv_record
from cabinpulse.functions.text import empty_to_null
from cabinpulse.functions.times import parse_time
from cabinpulse.operators.dedup import dedup_first_seen
from cabinpulse.operators.messages import to_messages
from cabinpulse.schemas import COMMENT_FIELDS


def to_records(comments: DataFrame) -> DataFrame:
    """Serialize batch or streaming comments to rows of `id` and CSV `record`."""
    return to_messages(comments).select(
        "id", csv_record(*map(col, COMMENT_FIELDS)).alias("record")
    )


def decode_records(lines: DataFrame) -> DataFrame:
    """Parse each record independently, adding the five typed comment fields and a `valid` flag.

    A record is valid if it has exactly five fields, a 64-bit id and a valid timestamp. Header lines fail
    validation, so they never determine field order. The raw `record` is retained only for invalid rows.
    """
    raw_cols = {name: col("_fields")[i] for i, name in enumerate(COMMENT_FIELDS)}
    typed_cols = raw_cols | {
        "id": when(
            raw_cols["id"].rlike(r"\A[+-]?[0-9]+\z"), raw_cols["id"].try_cast("long")
        ),
        "event_time": parse_time(raw_cols["event_time"]),
    }
    fields = csv_fields(col("record"), len(COMMENT_FIELDS))
    # The generator blocks predicate pushdown, so downstream filters do not repeat the CSV parsing.
    return (
        lines.select("*", explode(array(fields)).alias("_fields"))
        .withColumns(typed_cols)
        .withColumn("valid", col("id").isNotNull() & col("event_time").isNotNull())
        .withColumn("record", when(~col("valid"), col("record")))
        .drop("_fields")
    )


def valid_records(decoded_df: DataFrame) -> DataFrame:
    """Return the `line_id` and comment fields of valid records."""
    return decoded_df.filter("valid").select("line_id", *COMMENT_FIELDS)


def invalid_records(decoded_df: DataFrame) -> DataFrame:
    """Return the `line_id` and raw `record` of invalid records."""
    return decoded_df.filter(~col("valid")).select("line_id", "record")


def archived_comments(decoded_df: DataFrame) -> DataFrame:
    """Deduplicate valid records by id, keeping the first occurrence."""
    return dedup_first_seen(valid_records(decoded_df), "id", ["line_id"])


def reconcile_archive(lines: DataFrame, comments: DataFrame) -> DataFrame:
    """Compare the archive with the table, counting ids per airline that match, differ or exist on only one side."""

    def build_content_struct(alias: str) -> Column:
        string_cols = [
            empty_to_null(name).alias(name) for name in ("airline", "text", "sentiment")
        ]
        return struct("event_time", *string_cols).alias(alias)

    archived = col("archived")
    stored = col("stored")
    outcome = (
        when(stored.isNull(), "archive_only")
        .when(archived.isNull(), "table_only")
        .when(stored == archived, "same")
        .otherwise("differs")
    )
    return (
        archived_comments(decode_records(lines))
        .select("id", build_content_struct("archived"))
        .join(comments.select("id", build_content_struct("stored")), "id", "full")
        .groupBy(
            coalesce(stored, archived)["airline"].alias("airline"),
            outcome.alias("outcome"),
        )
        .agg(count("*").alias("n"))
    )
