"""Schemas for the library's inputs and outputs. All timestamps are timezone-naive and interpreted as UTC."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# A hand-labelled historical post.
POSTS = _schema(
    post_id=LongType(),
    load_no=IntegerType(),
    airline=StringType(),
    airline_sentiment=StringType(),
    negativereason=StringType(),
    text=StringType(),
)

# One poll of a forum's latest comments; `payload` is the JSON response body.
RESPONSES = _schema(
    fetch_id=LongType(),
    subreddit=StringType(),
    fetched_at=TimestampNTZType(),
    status=IntegerType(),
    payload=StringType(),
)

# A topic record. Offsets increase within a partition; `partition` may be null for a single-partition topic.
TOPIC_RECORDS = _schema(
    msg_offset=LongType(),
    published_at=TimestampNTZType(),
    value=BinaryType(),
    partition=IntegerType(),
)

# A quarantined record with its rejection reason.
INVALID_MESSAGES = StructType([*TOPIC_RECORDS, StructField("verdict", StringType())])

# A labelled live comment. Messages and archive records have the same fields, with the timestamp as a string.
COMMENTS = _schema(
    id=LongType(),
    event_time=TimestampNTZType(),
    airline=StringType(),
    text=StringType(),
    sentiment=StringType(),
)
COMMENT_FIELDS = tuple(COMMENTS.names)

# Schemas of the tables in a data directory, keyed by table name.
TABLES = {
    "history_posts": POSTS,
    "listing_responses": RESPONSES,
    "topic_messages": TOPIC_RECORDS,
    "stream_comments": COMMENTS,
    "archive_lines": _schema(line_id=LongType(), record=StringType()),
    "seen_ids": _schema(comment_id=StringType()),
    "feeds": _schema(subreddit=StringType(), airline=StringType()),
    "airline_names": _schema(airline=StringType(), history_name=StringType()),
    "token_weights": _schema(
        token=StringType(),
        w_negative=IntegerType(),
        w_neutral=IntegerType(),
        w_positive=IntegerType(),
    ),
    "token_vectors": _schema(token=StringType(), vector=ArrayType(FloatType())),
    "subwords": _schema(token_id=LongType(), piece=BinaryType()),
}
