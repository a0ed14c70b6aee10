"""Parse raw forum listings into comments.

Polls of a forum overlap, so a comment can appear in many responses. Each occurrence is called a *sighting*. Arrival
order is defined by the response's `fetch_id`, then by `child_pos` within its listing.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    posexplode,
    struct,
    when,
)

from cabinpulse.functions.json_codec import parse_json_object
from cabinpulse.functions.text import clean_text
from cabinpulse.functions.times import format_epoch
from cabinpulse.operators.dedup import dedup_first_seen
from cabinpulse.operators.sizing import broadcast_if_small
from cabinpulse.session import materialize

HTTP_OK = 200
# Number of comments requested per poll.
PAGE_SIZE = 5

ARRIVAL_ORDER = ("fetch_id", "child_pos")


def _parse_children(child_schema: str) -> Column:
    """Parse the `children` array from a response payload, returning null if it is missing or malformed."""
    listing_schema = (
        f"data: struct<children: array<struct<data: struct<{child_schema}>>>>"
    )
    return parse_json_object("payload", listing_schema)["data"]["children"]


def successful_responses(responses: DataFrame) -> DataFrame:
    """Filter to responses with HTTP status 200."""
    return responses.filter(col("status") == HTTP_OK)


def count_children(responses: DataFrame) -> DataFrame:
    """Add `n_children`, the number of comments in each response, or null for failed or malformed responses."""
    return responses.withColumn(
        "n_children",
        when(col("status") == HTTP_OK, array_size(_parse_children("id: string"))),
    )


def flatten_listings(responses: DataFrame) -> DataFrame:
    """Explode batch or streaming responses into one row per listed comment, skipping failed and malformed responses.

    A missing or null id stays null, while `body` defaults to '' and `created_utc` to 0.
    """
    children = _parse_children("id: string, body: string, created_utc: double")
    return (
        successful_responses(responses)
        .select("*", posexplode(children).alias("child_pos", "child"))
        .withColumns(
            {
                "comment_id": col("child.data.id"),
                "body": coalesce("child.data.body", lit("")),
                "created_utc": coalesce("child.data.created_utc", lit(0.0)),
            }
        )
        .drop("status", "payload", "child")
    )


def tag_airline(df: DataFrame, feeds: DataFrame) -> DataFrame:
    """Add `airline` by joining on `subreddit`, dropping rows whose forum is not in `feeds`."""
    return df.join(
        broadcast_if_small(feeds.select("subreddit", "airline")), "subreddit"
    )


def extract_followed_comments(responses: DataFrame, feeds: DataFrame) -> DataFrame:
    """Extract raw comments from the forums in `feeds`, selecting only the columns needed to build a comment."""
    raw_comments = flatten_listings(tag_airline(responses, feeds))
    return raw_comments.select(
        *ARRIVAL_ORDER, "airline", "comment_id", "body", "created_utc"
    )


def clean_raw_comments(raw_comments: DataFrame) -> DataFrame:
    """Replace the raw body and epoch time with a single-line `text` and a formatted UTC `event_time`."""
    cleaned_df = raw_comments.withColumns(
        {"text": clean_text("body"), "event_time": format_epoch("created_utc")}
    )
    return cleaned_df.drop("body", "created_utc")


def drop_empty_text(df: DataFrame) -> DataFrame:
    """Drop rows whose `text` is null or empty after cleaning."""
    return df.filter(col("text") != "")


def comment_versions(raw_comments: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Return the first and last body, `edited` flag and `extra_aggs` per non-null comment id (batch or streaming)."""
    version = struct(*ARRIVAL_ORDER, "body")
    return (
        raw_comments.filter(col("comment_id").isNotNull())
        .groupBy("comment_id")
        .agg(
            F.min(version).alias("first"),
            F.max(version).alias("last"),
            (F.min("body") != F.max("body")).alias("edited"),
            *[agg_expr.alias(name) for name, agg_expr in extra_aggs.items()],
        )
        .select(
            "comment_id",
            col("first.fetch_id").alias("first_fetch_id"),
            col("first.body").alias("first_body"),
            col("last.fetch_id").alias("last_fetch_id"),
            "last.body",
            "edited",
            *extra_aggs,
        )
    )


def feed_health(
    responses: DataFrame, feeds: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Compute polling health metrics for each forum.

    A *full page* contains only new comments, which suggests that others were missed since the previous poll.
    """
    succeeded = col("status").eqNullSafe(HTTP_OK)
    ids = when(succeeded, _parse_children("id: string")["data"]["id"])
    # Materialize because both aggregations need the ids, and parsing the payloads dominates the cost.
    polls = materialize(
        responses.select(
            "fetch_id", "subreddit", succeeded.alias("ok"), ids.alias("ids")
        )
    )

    fetch_stats = polls.groupBy("subreddit").agg(
        count("*").alias("fetches"),
        count_if(~col("ok")).alias("failed"),
        count_if(col("ok") & col("ids").isNull()).alias("unreadable"),
        F.sum(array_size("ids")).alias("sightings"),
    )
    polled_comments = polls.select(
        "fetch_id", "subreddit", explode("ids").alias("comment_id")
    )
    new_comment_stats = (
        dedup_first_seen(polled_comments, "comment_id", ["fetch_id"])
        .groupBy("subreddit", "fetch_id")
        .agg(count("*").alias("new"))
        .groupBy("subreddit")
        .agg(
            F.sum("new").alias("new_comments"),
            count_if(col("new") >= page_size).alias("full_pages"),
        )
    )
    feed_stats = fetch_stats.join(new_comment_stats, "subreddit", "left")
    return (
        feeds.select("subreddit", "airline")
        .join(feed_stats, "subreddit", "full")
        .fillna(0)
    )
