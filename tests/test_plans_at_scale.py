"""Tests for the physical plan properties that scalability depends on."""

import re

import pytest
from pyspark.sql.functions import col, desc, lit, repeat, sha2, when

from cabinpulse.ml.scoring import classify_sentiment
from cabinpulse.operators import archive, ordering, sizing
from cabinpulse.queries import history, live
from cabinpulse.queries.common import load_pretrained_scorer
from cabinpulse.sources.archive import read_archive_lines
from cabinpulse.sources.tables import load_table
from tests.helpers import assert_rows, final_plan, session_settings


@pytest.fixture(autouse=True)
def whole_scan_details(spark):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": 2000}):
        yield


def make_skewed_df(spark, hot_key):
    key = when(col("id") % 3 == 0, lit(hot_key)).otherwise(col("id").cast("string"))
    body = sha2(col("id").cast("string"), 256)
    return spark.range(0, 60_000, numPartitions=8).withColumns(
        {"comment_id": key, "body": body}
    )


def test_sentiment_counts_prunes_unused_columns(spark, medium_dir):
    plan = final_plan(history.sentiment_counts(spark, medium_dir))
    assert "ReadSchema: struct<airline:string,airline_sentiment:string>" in plan


@pytest.mark.parametrize("query", [live.trending_totals, live.score_trend])
def test_live_queries_push_down_time_filter_and_avoid_joins(spark, medium_dir, query):
    plan = final_plan(query(spark, medium_dir))
    assert "GreaterThanOrEqual(event_time,20" in plan
    assert "Join" not in plan
    assert "text" not in plan


def test_trending_by_airline_scans_once_and_pushes_down_airline_filter(
    spark, medium_dir
):
    plan = final_plan(live.trending_by_airline(spark, medium_dir))
    assert plan.count("FileScan") == 1
    assert "EqualTo(airline,ZorvaneAir)" in plan
    assert not re.search(r"hashpartitioning\(airline#\d+, \d+\)", plan)


def test_latest_comments_applies_limit_before_shuffle(spark, medium_dir):
    global_plan = final_plan(live.latest_comments(spark, medium_dir))
    assert "TakeOrderedAndProject" in global_plan
    assert "PushedFilters: [In(id" in global_plan
    pre_shuffle_plan = final_plan(
        live.latest_comments_by_airline(spark, medium_dir)
    ).split("Exchange")[-1]
    assert re.search(r"WindowGroupLimit .* Partial", pre_shuffle_plan)


def test_scoring_evaluates_udf_once_without_shuffle(spark, small_dir):
    comments = load_table(spark, small_dir, "stream_comments")
    plan = final_plan(
        classify_sentiment(comments, load_pretrained_scorer(spark, small_dir))
    )
    assert plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan


def test_broadcast_threshold_uses_byte_size_not_row_count(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        assert sizing.fits_broadcast_threshold(spark.range(10_000))
        assert not sizing.fits_broadcast_threshold(
            spark.range(2).select(repeat(lit("x"), 600_000).alias("comment_id"))
        )


def test_top_k_salts_groups_before_final_ranking_for_large_k(spark):
    top = ordering.top_k(
        make_skewed_df(spark, "hot"), [desc("id")], 1001, per="comment_id"
    )
    assert "pmod(xxhash64(id" in final_plan(top).split("Exchange")[-1]
    hot_key_df = top.filter("comment_id = 'hot'").select("position", "id")
    assert_rows(
        hot_key_df, [(position, 60_000 - 3 * position) for position in range(1, 1002)]
    )


def test_chart_series_are_not_reshuffled_after_aggregation(spark, small_dir):
    post_shuffle_plan, last_exchange = final_plan(
        live.trend_chart_series(spark, small_dir)
    ).split("Exchange")[:2]
    assert "Window" not in post_shuffle_plan
    assert re.match(r" hashpartitioning\(airline#\d+, sentiment#", last_exchange)


def test_multiline_archive_records_are_reassembled_across_splits_but_not_files(
    spark, tmp_path
):
    # Synthetic data: complete records of one to three lines, plus one record split across two files.
    texts = ["one", "two\nlines", 'three\n""quoted""\nlines']
    complete_records = [
        f'{key},2025-03-01 00:00:00,A,"{texts[key % 3]}",neutral' for key in range(900)
    ]
    fragments = ['900,2025-03-01 00:00:00,A,"cut', 'off",neutral']
    (tmp_path / "a.csv").write_text("\n".join([*complete_records, fragments[0]]))
    (tmp_path / "b.csv").write_text(fragments[1])
    split_conf = {
        "spark.sql.files.maxPartitionBytes": 8192,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with session_settings(spark, split_conf):
        records = read_archive_lines(spark, str(tmp_path)).orderBy("line_id").collect()
    assert [row.record for row in records] == complete_records + fragments
