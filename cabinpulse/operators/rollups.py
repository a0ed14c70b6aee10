"""Longer-term aggregations of live comments: rollups, rolling scores, rankings and complaint spikes.

Each operator pre-aggregates comments into counts per airline and period, so downstream steps scale with
the time span rather than the comment volume.
"""

from collections.abc import Sequence
from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    date_sub,
    desc,
    inline,
    lag,
    lit,
    rank,
    struct,
    when,
    window,
)

from cabinpulse.functions.labels import (
    CHART_ORDER,
    CLASSES,
    label_counts,
    score_from_counts,
    sentiment_weight,
)
from cabinpulse.functions.times import (
    check_bucket_width,
    epoch,
    millis_between,
    time_bucket,
)
from cabinpulse.operators.filters import filter_sentiment, named_airlines
from cabinpulse.operators.history import sums
from cabinpulse.operators.trends import bucket_counts, with_time_bucket

MINUTE, HOUR, DAY = 60, 3600, 86400


def _count_by_airline_bucket(comments: DataFrame, seconds: int) -> DataFrame:
    grouped = with_time_bucket(comments, seconds).groupBy("airline", "time_bucket")
    return grouped.agg(count("*").alias("n"), *label_counts(prefix=""))


def sentiment_rollups(
    comments: DataFrame, grains: Sequence[int] = (MINUTE, HOUR, DAY)
) -> DataFrame:
    """Count and score comments at each time grain, per airline and across all airlines."""

    def build_rollup_key(grain: int, all_airlines: bool) -> Column:
        return struct(
            lit(grain).alias("grain_seconds"),
            time_bucket("time_bucket", grain).alias("time_bucket"),
            lit(all_airlines).alias("all_airlines"),
            when(lit(not all_airlines), col("airline")).alias("airline"),
        )

    keys = [
        build_rollup_key(grain, all_airlines)
        for grain in sorted(set(grains))
        for all_airlines in (False, True)
    ]
    return (
        _count_by_airline_bucket(comments, gcd(*grains))
        .select(inline(array(*keys)), "n", *CHART_ORDER)
        .groupBy("grain_seconds", "time_bucket", "all_airlines", "airline")
        .agg(*sums("n", *CHART_ORDER))
        .withColumn("score", score_from_counts(prefix=""))
    )


def rolling_airline_score(
    comments: DataFrame, length: int = HOUR, step: int = 5 * MINUTE
) -> DataFrame:
    """Score each airline over sliding windows of `length` seconds that start every `step` seconds."""
    check_bucket_width(length)
    check_bucket_width(step)
    return (
        _count_by_airline_bucket(comments, gcd(length, step))
        .groupBy(
            "airline", window("time_bucket", f"{length} seconds", f"{step} seconds")
        )
        .agg(*sums("n", *CHART_ORDER))
        .select(
            "airline",
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            "n",
            score_from_counts(prefix="").alias("score"),
        )
    )


def daily_airline_ranking(comments: DataFrame) -> DataFrame:
    """Rank named airlines by daily score, including the previous calendar day's score and rank."""
    airline_window = Window.partitionBy("airline").orderBy("event_date")

    def lag_one_day(col_name: str) -> Column:
        is_consecutive_day = lag("event_date").over(airline_window) == date_sub(
            "event_date", 1
        )
        return when(is_consecutive_day, lag(col_name).over(airline_window))

    return (
        named_airlines(comments)
        .filter(col("event_time").isNotNull() & col("sentiment").isin(*CLASSES))
        .groupBy(col("event_time").cast("date").alias("event_date"), "airline")
        .agg(count("*").alias("n"), avg(sentiment_weight("sentiment")).alias("score"))
        .withColumn(
            "day_rank",
            rank().over(Window.partitionBy("event_date").orderBy(desc("score"))),
        )
        .withColumns(
            {
                "previous_score": lag_one_day("score"),
                "previous_rank": lag_one_day("day_rank"),
            }
        )
    )


def negative_spikes(
    comments: DataFrame, lookback_hours: int = 24, factor: int = 3, min_count: int = 3
) -> DataFrame:
    """Find hours where an airline's complaints reach `factor` times the mean of the preceding `lookback_hours`."""
    hour_ms = HOUR * 1000
    lookback_window = (
        Window.partitionBy("airline")
        .orderBy(millis_between(epoch(), "hour_start"))
        .rangeBetween(-lookback_hours * hour_ms, -hour_ms)
    )
    negatives = col("negatives")
    previous_negatives = col("previous_negatives")
    return (
        bucket_counts(filter_sentiment(comments), HOUR, ["airline"])
        .select(
            "airline",
            col("time_bucket").alias("hour_start"),
            col("n").alias("negatives"),
        )
        .withColumn(
            "previous_negatives",
            coalesce(F.sum(negatives).over(lookback_window), lit(0)),
        )
        .filter(
            (negatives >= min_count)
            & (negatives * lookback_hours >= previous_negatives * factor)
        )
        .withColumn("baseline", previous_negatives / lookback_hours)
    )
