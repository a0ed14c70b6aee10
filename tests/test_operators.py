"""Operator tests on hand-written rows, covering parameters and edge cases that the SQL comparisons miss."""

import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import lit

from cabinpulse.operators import complaints, rollups, trends
from cabinpulse.operators.ordering import assign_ids, running_max
from cabinpulse.schemas import COMMENTS
from tests.helpers import (
    assert_rows,
    at,
    make_df,
    collect_sorted_rows,
    session_settings,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def make_comments_df(spark, *rows):
    """Build a comments DataFrame from (seconds after noon, airline, sentiment) tuples, with IDs starting at 1."""
    records = [
        (n, at(seconds), airline, "text", label)
        for n, (seconds, airline, label) in enumerate(rows, 1)
    ]
    return make_df(spark, records, COMMENTS)


@pytest.mark.parametrize("partitions", [1, 7])
def test_assign_ids_follows_global_sort_order_regardless_of_partitioning(
    spark, partitions
):
    keys = [*random.Random(1).sample(range(10**6), 2000), -(2**63), 2**63 - 1]
    with session_settings(spark, NO_COALESCE_CONF):
        df = make_df(spark, [(key,) for key in keys], "key long").repartition(
            partitions
        )
        assert_rows(
            assign_ids(df, ["key"], start=2**40), enumerate(sorted(keys), 2**40)
        )


def test_assign_ids_is_gapless_for_duplicate_sort_keys(spark):
    df = (
        spark.range(0, 1000, numPartitions=9)
        .filter("id < 100 OR id > 700")
        .select(lit("same").alias("key"))
    )
    assert [row[0] for row in collect_sorted_rows(assign_ids(df, ["key"]))] == list(
        range(1, 400)
    )


def test_running_max_carries_across_key_ranges(spark):
    rng = random.Random(2)
    # Range boundaries are computed as doubles, which cannot represent keys this large exactly.
    keys = sorted(rng.sample(range(2**62, 2**62 + 10**5), 1500))
    values = [i + rng.randrange(-400, 400) for i in range(len(keys))]
    df = make_df(
        spark, list(zip(keys, values, strict=True))[::-1], "key long, value int"
    ).repartition(5)
    expected = zip(keys, values, accumulate(values, max), strict=True)
    assert_rows(running_max(df, "value", "key", "top"), expected)


def test_unknown_airlines_share_a_row_but_their_counts_are_not_merged(spark):
    posts = [
        (None, None),
        ("", "Late"),
        ("", None),
        ("", ""),
        ("", ""),
        ("Unknown", "Late"),
        ("A", "Late"),
    ]
    facts = make_df(spark, posts, "airline string, negativereason string").withColumn(
        "sentiment", lit("negative")
    )
    assert_rows(
        complaints.negative_reasons_by_airline(facts, "Unknown"),
        [
            (
                "Unknown",
                ["Unknown", "Late", "Unknown", "Late", "Unknown"],
                [2, 1, 1, 1, 1],
            )
        ],
    )
    assert_rows(complaints.negative_reasons_by_airline(facts, "Nowhere Air"), [])


def test_score_trend_fills_missing_buckets_but_leaves_unscored_buckets_null(spark):
    comments = make_comments_df(
        spark,
        (-600, "Old", "positive"),
        (0, "A", "positive"),
        (59, "A", "neutral"),
        (600, "B", "mixed"),
    )
    for fill in (0.0, None):
        assert_rows(
            trends.score_trend(comments, seconds=60, n=2, fill=fill).drop(
                "time_bucket"
            ),
            [(1, "12:00:00", "A", 0.75), (1, "12:00:00", "B", fill)]
            + [(2, "12:10:00", "A", fill), (2, "12:10:00", "B", None)],
        )


def test_same_time_on_different_days_falls_in_separate_buckets(spark):
    comments = make_comments_df(
        spark,
        (0, "A", "negative"),
        (1, "A", "NEGATIVE"),
        (86400, "A", None),
        (0, "a", "x"),
    )
    assert_rows(
        trends.trending_by_airline(comments, "A"),
        [(at(0), "12:00:00", "Negative", 2), (at(0), "12:00:00", "Unknown", 0)]
        + [
            (at(86400), "12:00:00", "Negative", 0),
            (at(86400), "12:00:00", "Unknown", 1),
        ],
    )


@pytest.mark.parametrize(
    ("airline", "ids"), [(None, [3, 2]), ("", [3, 2]), ("A", [2, 1]), ("C", [])]
)
def test_latest_comments_applies_airline_filter_and_limit(spark, airline, ids):
    comments = make_comments_df(
        spark, (5, "A", "x"), (5, "A", "x"), (9, "B", "x"), (1, "A", "x")
    )
    assert_rows(
        trends.latest_comments(comments, airline, limit=2).select("position", "id"),
        enumerate(ids, 1),
    )


@pytest.mark.parametrize(
    ("operator", "arguments"),
    [
        (trends.latest_comments, {"limit": 0}),
        (trends.trending_totals, {"n": 0}),
        (trends.score_trend, {"seconds": 0}),
        (trends.trending_by_airline, {"airline": ""}),
        (trends.trending_by_airline, {"airline": None}),
        (rollups.rolling_airline_score, {"step": 0}),
    ],
)
def test_invalid_parameters_are_rejected(spark, operator, arguments):
    with pytest.raises(ValueError):
        operator(make_comments_df(spark), **arguments)


def test_negative_spikes_uses_inclusive_threshold_and_24_hour_lookback(spark):
    def burst(airline, hour, size):
        return [(hour * 3600, airline, "negative")] * size

    rows = (
        burst("A", -25, 2)
        + burst("A", -24, 24)
        + burst("A", 0, 3)
        + burst(None, -1, 25)
        + burst(None, 0, 3)
    )
    spikes = rollups.negative_spikes(make_comments_df(spark, *rows)).filter(
        "negatives = 3"
    )
    assert_rows(spikes, [("A", at(0), 3, 24, 1.0)])
