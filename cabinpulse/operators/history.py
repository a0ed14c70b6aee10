"""Sentiment counts, scores and rankings over the hand-labelled historical data.

`facts` has one row per post with airline, sentiment and negativereason. `counts` has one row per airline with
total_positive, total_negative and total_neutral. Names are grouped by exact match; null and empty are separate groups.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    inline,
    lit,
    struct,
)

from cabinpulse.functions.labels import (
    CHART_ORDER,
    label_counts,
    labelled_volume,
    score_from_counts,
)
from cabinpulse.operators.ordering import rank_aggregated_rows

COUNT_COLUMNS = tuple(f"total_{label}" for label in CHART_ORDER)


def normalize_posts(posts: DataFrame, *extra_cols: str) -> DataFrame:
    """Project posts to the fact schema plus `extra_cols`, without dropping any rows."""
    return posts.select(
        *extra_cols,
        "airline",
        col("airline_sentiment").alias("sentiment"),
        "negativereason",
    )


def append_load(existing_df: DataFrame | None, new_df: DataFrame) -> DataFrame:
    """Append a new load to the existing rows, if any, without deduplicating."""
    return new_df if existing_df is None else existing_df.unionByName(new_df)


def sentiment_counts(facts: DataFrame, weight_col: str | None = None) -> DataFrame:
    """Count each airline's positive, negative and neutral posts. Other labels are ignored."""
    return facts.groupBy("airline").agg(*label_counts(weight=weight_col))


def sums(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in columns]


def unpivot_counts(counts: DataFrame, value_col: str = "n") -> DataFrame:
    """Unpivot the three count columns into rows: series 1 'Positive', 2 'Negative' and 3 'Neutral'."""
    series = [
        struct(
            lit(position).alias("series"),
            lit(label.capitalize()).alias("label"),
            col(f"total_{label}").alias(value_col),
        )
        for position, label in enumerate(CHART_ORDER, start=1)
    ]
    return counts.select("*", inline(array(*series))).drop(*COUNT_COLUMNS)


def sentiment_totals(counts: DataFrame) -> DataFrame:
    """Sum counts across airlines into three rows, one per label. Totals are null for empty input."""
    totals = unpivot_counts(counts.agg(*sums(*COUNT_COLUMNS)), "total")
    return totals.withColumnRenamed("series", "position")


def rank_airlines_by_volume(counts: DataFrame) -> DataFrame:
    """Rank airlines by their number of labelled posts, then by name."""
    volumes = counts.select(
        "airline", *COUNT_COLUMNS, labelled_volume().alias("volume")
    )
    return rank_aggregated_rows(
        volumes, [desc("volume"), asc_nulls_last("airline")], name="position"
    )


def volume_chart(counts: DataFrame) -> DataFrame:
    """Return grouped bar chart data: one row per airline and label, with airlines ranked by volume."""
    return unpivot_counts(rank_airlines_by_volume(counts)).select(
        "series", "label", "position", "airline", "n"
    )


def airline_sentiment_score(counts: DataFrame) -> DataFrame:
    """Return each airline's mean sentiment from 0 to 1, ranked by name. The score is null without labelled posts."""
    scores = counts.select("airline", score_from_counts().alias("score"))
    return rank_aggregated_rows(scores, [asc_nulls_last("airline")], name="position")


def sentiment_drilldown(counts: DataFrame) -> DataFrame:
    """Break down each label's total by airline, highest volume first. Labels with no posts get a zero-count row."""
    unpivoted_df = unpivot_counts(
        counts.withColumn("volume", labelled_volume())
    ).filter(col("n") > 0)
    ranked_df = rank_aggregated_rows(
        unpivoted_df, ["label", desc("volume"), asc_nulls_last("airline")], name="place"
    )
    totals = ranked_df.groupBy("label").agg(
        F.min("place").alias("first"), F.sum("n").alias("total")
    )
    position = col("place") - col("first") + 1
    joined_df = ranked_df.join(
        broadcast(totals), "label"
    )  # Safe to broadcast: one row per label.
    drilldown = joined_df.select(
        "label", position.alias("position"), "airline", "n", "total"
    )

    labels = lit([label.capitalize() for label in CHART_ORDER])
    missing_labels = totals.agg(
        array_except(labels, collect_list("label")).alias("labels")
    ).select(
        explode("labels").alias("label"),
        lit(1).alias("position"),
        lit(0).alias("n"),
        lit(0).alias("total"),
    )
    return drilldown.unionByName(missing_labels, allowMissingColumns=True)


def history_vs_live_score(
    airline_names: DataFrame, facts: DataFrame, comments: DataFrame
) -> DataFrame:
    """Join each airline's live and historical scores, using `airline_names` to map names between the sources."""

    def compute_scores(df: DataFrame, join_key: str, prefix: str) -> DataFrame:
        return sentiment_counts(df).select(
            col("airline").alias(join_key),
            labelled_volume().alias(f"{prefix}_n"),
            score_from_counts().alias(f"{prefix}_score"),
        )

    return (
        airline_names.join(
            compute_scores(facts, "history_name", "history"), "history_name", "left"
        )
        .join(compute_scores(comments, "airline", "live"), "airline", "left")
        .fillna(0, ["history_n", "live_n"])
        .select(
            "airline",
            "history_name",
            "history_n",
            "history_score",
            "live_n",
            "live_score",
        )
    )
