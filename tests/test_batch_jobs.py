"""Tests for batch job reruns and crash recovery. The malformed messages and records are synthetic."""

import json
from dataclasses import replace

import pytest
from pyspark.sql.functions import lit
from cabinpulse.plans.crawl import MESSAGES, SEEN_IDS
from cabinpulse.queries.listings import create_scratch_crawl
from cabinpulse.schemas import COMMENTS, POSTS, RESPONSES, TABLES
from cabinpulse.sources.archive import read_archive
from cabinpulse.sources.topics import FolderTopic
from tests.helpers import (
    SimulatedCrash,
    assert_rows,
    at,
    make_df,
    make_listing_payload,
    collect_sorted_rows,
    stop,
)


@pytest.fixture
def posts(spark):
    rows = [
        (30, 1, None, "positive", None),
        (10, 1, "B", "negative", "Late"),
        (20, 1, "B", "mixed", "Late"),
    ]
    return make_df(spark, rows, POSTS)


def collect_tables(store, tables):
    return [collect_sorted_rows(store.read(table)) for table in tables]


def polls(spark, *pages):
    return make_df(
        spark,
        [
            (n, "a", at(n), 200, make_listing_payload(*page))
            for n, page in enumerate(pages)
        ],
        RESPONSES,
    )


def test_crawl_resumes_from_saved_state(spark, odd_dir):
    crawl = create_scratch_crawl(spark, odd_dir)
    crawl.restore(
        make_df(spark, [("old",)], TABLES["seen_ids"]),
        make_df(spark, [(41,)], COMMENTS),
    )
    first_poll_df = polls(spark, [("old", "good"), ("blank", " "), ("new", "bad")])
    assert_rows(
        crawl.run(first_poll_df).select("id", "comment_id", "sentiment"),
        [(42, "new", "negative")],
    )
    assert_rows(crawl.store.read(SEEN_IDS), [("old",), ("blank",), ("new",)])

    assert crawl.run(first_poll_df).isEmpty()
    new_messages_df = crawl.run(
        polls(spark, [("blank", "written at last"), ("newer", "good")])
    )
    assert_rows(
        new_messages_df.select("id", "comment_id", "sentiment"),
        [(43, "newer", "positive")],
    )


def test_next_run_recovers_from_crash_between_archive_and_publish(
    spark, odd_dir, monkeypatch
):
    crawl = create_scratch_crawl(spark, odd_dir)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(FolderTopic, "publish", stop)
        crawl.run(polls(spark, [("c1", 'a "good",\rone', 1741003200.5)]))
    crawl.run(polls(spark, [("c1", "again"), ("c2", "bad", 1741003201)]))

    expected = [
        (1, at(0), "ZorvaneAir", 'a "good",\rone', "positive"),
        (2, at(1), "ZorvaneAir", "bad", "negative"),
    ]
    assert_rows(read_archive(spark, crawl.archive), expected)
    published = [
        json.loads(record[2]) for record in collect_sorted_rows(crawl.topic.read(spark))
    ]
    assert published == [
        dict(zip(COMMENTS.names, (message_id, str(event_time), *rest), strict=True))
        for message_id, event_time, *rest in expected
    ]


def test_crawl_accepts_custom_scorer(spark, odd_dir):
    crawl = replace(
        create_scratch_crawl(spark, odd_dir),
        scorer=lambda df: df.withColumn("logits", lit([0, 1, 2, 9])),
    )
    crawl.run(polls(spark, [("c1", "good")]))
    assert_rows(crawl.store.read(MESSAGES).select("sentiment"), [("neutral",)])
