"""Measure vocabulary drift between live comments and a model's training data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    log2,
    when,
)

from cabinpulse.functions.text import word_tokens
from cabinpulse.operators.joins import look_up
from cabinpulse.session import materialize


def vocabulary_drift(training_texts: DataFrame, comments: DataFrame) -> DataFrame:
    """Return comment, token and out-of-vocabulary counts per event date, plus `divergence` from the training data.

    This is the Jensen-Shannon divergence of the token distributions, in [0, 1], or null if either side has no tokens.
    Training tokens absent on a date contribute only their probability mass, so no date-vocabulary cross join is needed.
    """

    def count_tokens(df: DataFrame, count_col: str, *group_cols: str) -> DataFrame:
        tokens_df = df.select(*group_cols, explode(word_tokens("text")).alias("token"))
        return materialize(
            tokens_df.groupBy(*group_cols, "token").agg(count("*").alias(count_col))
        )

    dated_df = comments.withColumn("event_date", col("event_time").cast("date"))
    dated_df = dated_df.withColumn(
        "day", coalesce(col("event_date").cast("string"), lit(""))
    )
    train_counts_df = count_tokens(training_texts, "trained")
    live_counts_df = count_tokens(dated_df, "n", "day")
    daily_totals_df = live_counts_df.groupBy("day").agg(F.sum("n").alias("n_tokens"))
    train_total = lit(train_counts_df.agg(F.sum("trained")).first()[0]).cast("long")

    p_live = col("n") / col("n_tokens")
    p_train = col("trained") / train_total
    p_mixture = (p_live + coalesce(p_train, lit(0.0))) / 2
    kl_terms = p_live * log2(p_live / p_mixture) + coalesce(
        p_train * log2(p_train / p_mixture), lit(0.0)
    )
    missing_mass = 1 - coalesce(F.sum("trained"), lit(0)) / train_total
    metrics_df = (
        look_up(live_counts_df, daily_totals_df, "day", spread_by="token")
        .join(train_counts_df, "token", "left")
        .groupBy("day", "n_tokens")
        .agg(
            F.sum(when(isnull("trained"), col("n"))).alias("n_unseen"),
            ((F.sum(kl_terms) + missing_mass) / 2).alias("divergence"),
        )
    )
    comment_counts_df = dated_df.groupBy("day", "event_date").agg(
        count("*").alias("n_comments")
    )
    clamped_divergence = when(
        isnotnull("divergence"), expr("greatest(0D, least(divergence, 1D))")
    )
    report_df = comment_counts_df.join(metrics_df, "day", "left").fillna(
        0, ["n_tokens", "n_unseen"]
    )
    return report_df.withColumn("divergence", clamped_divergence).drop("day")
