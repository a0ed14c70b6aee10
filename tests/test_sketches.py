"""Tests that sketch estimates stay within their documented error bounds."""

import math
from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, md5, substring

from cabinpulse.operators import sketches
from cabinpulse.queries import listings, live, messages
from tests.helpers import read_rows, collect_sorted_rows, connect_duckdb, tokens_of


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_comments_is_within_five_percent(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(f"""
        SELECT airline, fetched_at::DATE AS day, count(*), count(DISTINCT comment_id)
        FROM {listings.SIGHTINGS_SQL} JOIN feeds USING (subreddit) WHERE comment_id IS NOT NULL
        GROUP BY airline, ROLLUP (day) ORDER BY airline, day NULLS FIRST""")
    estimates = collect_sorted_rows(listings.approx_distinct_comments(spark, data_dir))
    for estimate, expected in zip(estimates, exact.fetchall(), strict=True):
        assert estimate[:3] == expected[:3]
        assert abs(estimate[3] - expected[3]) <= max(2, 0.05 * expected[3])


def test_daily_sketches_are_compact_and_merge_over_date_range(spark):
    sightings = spark.range(300_000).selectExpr(
        "'A' AS airline",
        "make_timestamp_ntz(2025, 3, 1 + int(id / 100000), 0, 0, 0) AS fetched_at",
        "string(id - 50000 * int(id / 100000)) AS comment_id",
    )
    daily = sketches.daily_comment_sketches(sightings)
    assert daily.agg(F.max(length("sketch"))).first()[0] < 20_000
    estimate = sketches.estimate_distinct_comments(
        daily.filter(col("fetch_date") >= date(2025, 3, 2))
    ).first()
    assert estimate["distinct_comments"] == pytest.approx(150_000, rel=0.03)


def test_delay_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(f"""
        SELECT airline, list_sort(list(floor((epoch_us(published_at) - epoch_us(event_time)) / 1000)::BIGINT))
        FROM ({messages.DECODE_MESSAGES_SQL}) JOIN topic_messages USING (msg_offset)
        WHERE verdict = 'ok' AND event_time <> TIMESTAMP '1970-01-01'
        GROUP BY airline ORDER BY airline NULLS FIRST""")
    estimates = collect_sorted_rows(messages.approx_delay_quantiles(spark, data_dir))
    for (airline, n, *quantiles), (expected_airline, delays) in zip(
        estimates, exact.fetchall(), strict=True
    ):
        assert (airline, n, quantiles) == (
            expected_airline,
            len(delays),
            sorted(quantiles),
        )
        for prob, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert (
                value
                in delays[
                    max(0, math.floor((prob - 0.01) * n) - 1) : math.ceil(
                        (prob + 0.01) * n
                    )
                ]
            )


def assert_frequent_terms(result, comments):
    counts = defaultdict(Counter)
    for comment in comments:
        if comment["sentiment"] == "negative":
            counts[comment["airline"]].update(
                token.lower() for token in tokens_of(comment["text"])
            )
    rows = collect_sorted_rows(result)
    for airline, term, estimate, total in rows:
        assert total == counts[airline].total()
        assert counts[airline][term] >= 0.004 * total
        assert abs(estimate - counts[airline][term]) <= 0.001 * total
    reported = Counter(row[:2] for row in rows)
    for airline, terms in counts.items():
        min_count = 0.005 * terms.total()
        assert all(
            reported[airline, term] == 1
            for term, count in terms.items()
            if count >= min_count
        )


def test_frequent_terms_are_found_with_counts_within_error_bound(spark, data_dir):
    assert_frequent_terms(
        live.approx_frequent_complaint_terms(spark, data_dir),
        read_rows(data_dir, "stream_comments"),
    )


def test_frequent_terms_are_found_when_vocabulary_exceeds_sketch_capacity(spark):
    word_expr = "CASE WHEN id % 200 = 0 THEN 'Just' WHEN id % 256 = 1 THEN 'nearly' ELSE concat('w', id) END"
    comments = spark.range(0, 200_000, numPartitions=6).selectExpr(
        "'A' AS airline", "'negative' AS sentiment", f"{word_expr} AS text"
    )
    result = sketches.frequent_complaint_terms(comments)
    assert_frequent_terms(result, comments.toArrow().to_pylist())
    assert [row["term"] for row in result.collect()] == ["just"]


def test_approx_exclude_seen_drops_all_seen_ids_with_few_false_positives(
    spark, data_dir
):
    exact = connect_duckdb(data_dir).sql(
        f"""
        SELECT comment_id, min(fetch_id), count(*) FROM {listings.SIGHTINGS_SQL}
        ANTI JOIN seen_ids USING (comment_id) WHERE comment_id IS NOT NULL GROUP BY comment_id"""
    )
    expected = Counter(exact.fetchall())
    actual = Counter(collect_sorted_rows(listings.approx_exclude_seen(spark, data_dir)))
    assert actual <= expected
    assert len(expected) - len(actual) <= max(5, 0.02 * len(expected))


def test_stored_bloom_filter_is_smaller_than_ids_and_preserves_false_positive_rate(
    spark, store
):
    ids = spark.range(400_000).select(
        "id", substring(md5(col("id").cast("string")), 1, 12).alias("comment_id")
    )
    seen = ids.filter("id < 200000").select("comment_id")
    with store.commit() as commit:
        commit.replace("ids", seen)
        commit.replace("summary", sketches.build_bloom_filter(seen))
    assert store.root.size("summary") < store.root.size("ids") / 3

    unseen = sketches.exclude_probably_seen(ids, store.read("summary"))
    min_id, count = unseen.agg(F.min("id"), F.count("*")).first()
    assert min_id >= 200_000
    assert count >= 0.997 * 200_000
