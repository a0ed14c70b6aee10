"""Queries over the raw subreddit poll responses in `listing_responses`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from cabinpulse.operators import dedup, listings, sketches
from cabinpulse.operators.listings import ARRIVAL_ORDER
from cabinpulse.plans.crawl import Crawl
from cabinpulse.queries.common import (
    classified_sql,
    create_scratch_store,
    load_pretrained_scorer,
)
from cabinpulse.session import scratch_path
from cabinpulse.sources.tables import load_table
from cabinpulse.sources.topics import FolderTopic

_POLLS = """(
    SELECT *, json_transform(
        CASE WHEN status = 200 AND json_valid(payload) THEN payload END,
        '{"data": {"children": [{"data": {"id": "VARCHAR", "body": "VARCHAR", "created_utc": "DOUBLE"}}]}}'
    ).data.children AS children
    FROM listing_responses)"""

SIGHTINGS_SQL = f"""(
    SELECT fetch_id, child_pos, subreddit, fetched_at, child.data.id AS comment_id,
           coalesce(child.data.body, '') AS body, coalesce(child.data.created_utc, 0) AS created_utc
    FROM (SELECT *, unnest(children) AS child, unnest(range(len(children)))::INT AS child_pos FROM {_POLLS}))"""

_IS_FIRST = (
    "row_number() OVER (PARTITION BY comment_id ORDER BY fetch_id, child_pos) = 1"
)
_IS_UNSEEN = "NOT EXISTS (SELECT 1 FROM seen_ids WHERE seen_ids.comment_id IS NOT DISTINCT FROM s.comment_id)"
_BLANKS = r"[\p{Z}\t-\r\x1c-\x1f\x85]+"


def _load_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "listing_responses", spread=True)


def _load_listing_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.flatten_listings(_load_responses(spark, data_dir))


def create_scratch_crawl(spark: SparkSession, data_dir: str) -> Crawl:
    """Create a crawl with the feeds and scorer from `data_dir` and an empty store, archive and topic."""
    return Crawl(
        feeds=load_table(spark, data_dir, "feeds"),
        scorer=load_pretrained_scorer(spark, data_dir),
        store=create_scratch_store(spark, "crawl"),
        archive=scratch_path(spark, "archive"),
        topic=FolderTopic(scratch_path(spark, "topic")),
    )


def flatten_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten listings from followed subreddits into one cleaned row per listed comment, tagged with its airline."""
    feeds = load_table(spark, data_dir, "feeds")
    return listings.clean_raw_comments(
        listings.extract_followed_comments(_load_responses(spark, data_dir), feeds)
    )


FLATTEN_LISTINGS_SQL = f"""
SELECT fetch_id, child_pos, airline, comment_id,
       replace(regexp_replace(body, '^{_BLANKS}|{_BLANKS}$', '', 'g'), chr(10), ' ') AS text,
       strftime(make_timestamp(floor(created_utc)::BIGINT * 1000000), '%Y-%m-%d %H:%M:%S') AS event_time
FROM {SIGHTINGS_SQL} JOIN feeds USING (subreddit)"""


def dedup_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by `comment_id`, keeping the first occurrence and adding the total occurrence count."""
    comments = _load_listing_comments(spark, data_dir).select(
        "comment_id", *ARRIVAL_ORDER, "subreddit", "body"
    )
    return dedup.dedup_first_seen(
        comments, "comment_id", ARRIVAL_ORDER, sightings=count("*")
    )


DEDUP_FIRST_SEEN_SQL = f"""
SELECT comment_id, fetch_id, child_pos, subreddit, body, count(*) OVER (PARTITION BY comment_id) AS sightings
FROM {SIGHTINGS_SQL} QUALIFY {_IS_FIRST}"""


def exclude_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all occurrences of comments not seen by the previous crawl."""
    comments = _load_listing_comments(spark, data_dir).select(
        *ARRIVAL_ORDER, "comment_id", "body"
    )
    return dedup.exclude_seen(comments, load_table(spark, data_dir, "seen_ids"))


EXCLUDE_SEEN_SQL = f"SELECT fetch_id, child_pos, comment_id, body FROM {SIGHTINGS_SQL} s WHERE {_IS_UNSEEN}"


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed polls, new comments and full pages (a sign of missed comments) per subreddit."""
    return listings.feed_health(
        _load_responses(spark, data_dir), load_table(spark, data_dir, "feeds")
    )


FEED_HEALTH_SQL = f"""
WITH news AS (SELECT fetch_id, count(*) AS fresh FROM ({DEDUP_FIRST_SEEN_SQL}) GROUP BY fetch_id)
SELECT subreddit, airline, count(fetch_id) AS fetches,
       count(fetch_id) FILTER (status IS DISTINCT FROM 200) AS failed,
       count(*) FILTER (status = 200 AND children IS NULL) AS unreadable,
       coalesce(sum(len(children)), 0)::BIGINT AS sightings, coalesce(sum(fresh), 0)::BIGINT AS new_comments,
       count(*) FILTER (fresh >= 5) AS full_pages
FROM {_POLLS} LEFT JOIN news USING (fetch_id) FULL JOIN feeds USING (subreddit) GROUP BY ALL"""


def label_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the crawl over all responses, archiving and publishing each new comment, and return the messages."""
    return create_scratch_crawl(spark, data_dir).run(_load_responses(spark, data_dir))


LABEL_LISTINGS_SQL = f"""
WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY fetch_id, child_pos) AS id, *
    FROM (SELECT * FROM ({FLATTEN_LISTINGS_SQL}) QUALIFY {_IS_FIRST}) WHERE text <> ''
)
SELECT id, comment_id, event_time, airline, text, predicted AS sentiment FROM {classified_sql("numbered", "id")}"""


def resume_label_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the previous crawl, skipping seen comments and continuing its id sequence, and return new messages."""
    crawl = create_scratch_crawl(spark, data_dir)
    crawl.restore(
        load_table(spark, data_dir, "seen_ids"),
        load_table(spark, data_dir, "stream_comments"),
    )
    return crawl.run(_load_responses(spark, data_dir))


RESUME_LABEL_LISTINGS_SQL = f"""
SELECT * REPLACE (row_number() OVER (ORDER BY id) + (SELECT coalesce(max(id), 0) FROM stream_comments) AS id)
FROM ({LABEL_LISTINGS_SQL}) s WHERE {_IS_UNSEEN}"""


def approx_distinct_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per airline and day, then use the sketches to estimate daily and overall distinct counts."""
    comments = listings.tag_airline(
        _load_listing_comments(spark, data_dir), load_table(spark, data_dir, "feeds")
    )
    with create_scratch_store(spark, "sketches").commit() as commit:
        daily_sketches = commit.replace(
            "daily_sketches", sketches.daily_comment_sketches(comments)
        )
    daily_estimates = sketches.estimate_distinct_comments(
        daily_sketches, ["airline", "fetch_date"]
    )
    return daily_estimates.unionByName(
        sketches.estimate_distinct_comments(daily_sketches), allowMissingColumns=True
    )


def approx_exclude_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a Bloom filter of the seen ids and identify new comments using only that filter."""
    with create_scratch_store(spark, "seen").commit() as commit:
        bloom = commit.replace(
            "seen_summary",
            sketches.build_bloom_filter(load_table(spark, data_dir, "seen_ids")),
        )
    comments = (
        _load_listing_comments(spark, data_dir)
        .dropna(subset="comment_id")
        .groupBy("comment_id")
        .agg(F.min("fetch_id").alias("first_fetch_id"), count("*").alias("sightings"))
    )
    return sketches.exclude_probably_seen(comments, bloom)
