"""Complaint aggregations: reason counts overall and per airline, and the terms associated with each reason."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc_nulls_last,
    col,
    collect_list,
    count,
    desc,
    explode,
    lower,
    max_by,
    sort_array,
    struct,
    transform,
)

from cabinpulse.functions.text import or_unknown, word_tokens
from cabinpulse.operators.filters import filter_airline, filter_sentiment
from cabinpulse.operators.ordering import rank_aggregated_rows, top_k


def reason_counts(
    facts: DataFrame, *by: str, weight_col: str | None = None
) -> DataFrame:
    """Count posts per reason, including null reasons, regardless of sentiment."""
    total = F.sum(weight_col) if weight_col else count("*")
    return facts.groupBy(*by, "negativereason").agg(total.alias("total"))


def rank_reasons(counts: DataFrame) -> DataFrame:
    """Rank reasons by count. Null and empty reasons are ranked separately, but both are labelled 'Unknown'."""
    ranked_df = rank_aggregated_rows(
        counts, [desc("total"), asc_nulls_last("negativereason")], name="position"
    )
    return ranked_df.select(
        "position", or_unknown("negativereason").alias("reason"), "total"
    )


def nest_reasons(counts: DataFrame) -> DataFrame:
    """Collect reasons and counts into parallel arrays per airline display name, most frequent reason first.

    Airlines displayed as 'Unknown' share one row; their entries are concatenated and their counts are not merged.
    """
    entry = struct(
        col("airline").isNull().alias("no_airline"),
        "airline",
        (-col("total")).alias("rank"),
        col("negativereason").isNull().alias("no_reason"),
        "negativereason",
        "total",
    )
    return (
        counts.groupBy(or_unknown("airline").alias("shown"))
        .agg(sort_array(collect_list(entry)).alias("entries"))
        .select(
            col("shown").alias("airline"),
            transform("entries.negativereason", or_unknown).alias("reasons"),
            col("entries.total").alias("counts"),
        )
    )


def negative_reasons_by_airline(
    facts: DataFrame, airline: str | None = None
) -> DataFrame:
    """Return the reasons and counts of negative posts per airline, optionally filtered to one airline."""
    return filter_airline(
        nest_reasons(reason_counts(filter_sentiment(facts), "airline")), airline
    )


def reason_lift_by_airline(facts: DataFrame) -> DataFrame:
    """Compute lift: each reason's share of an airline's complaints divided by its share of all complaints."""
    counts = (
        filter_sentiment(facts)
        .groupBy(
            or_unknown("airline").alias("airline"),
            or_unknown("negativereason").alias("reason"),
        )
        .agg(count("*").alias("n"))
    )
    airline_share = col("n") / col("of_airline")
    overall_share = col("of_reason") / counts.agg(F.sum("n")).scalar()
    return (
        counts.join(
            counts.groupBy("airline").agg(F.sum("n").alias("of_airline")), "airline"
        )
        .join(counts.groupBy("reason").agg(F.sum("n").alias("of_reason")), "reason")
        .withColumns({"airline_share": airline_share, "overall_share": overall_share})
        .withColumn("lift", col("airline_share") / col("overall_share"))
        .select("airline", "reason", "n", "airline_share", "overall_share", "lift")
    )


def top_terms_by_reason(posts: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` distinctive terms per reason, ranked by document frequency in negative posts.

    A term is distinctive for a reason if more than half of the posts containing it have that reason. Only its most
    frequent reason can qualify, so one aggregation per term is enough.
    """
    complaints = filter_sentiment(posts, column="airline_sentiment").filter(
        col("negativereason") != ""
    )
    terms = array_distinct(transform(word_tokens("text"), lambda token: lower(token)))
    distinctive_terms = (
        complaints.select("negativereason", explode(terms).alias("term"))
        .groupBy("term", "negativereason")
        .agg(count("*").alias("posts"))
        .groupBy("term")
        .agg(
            max_by("negativereason", "posts").alias("negativereason"),
            F.max("posts").alias("n"),
            F.sum("posts").alias("n_all"),
        )
        .filter(col("n") * 2 > col("n_all"))
    )
    ranked_df = top_k(
        distinctive_terms,
        [desc("n"), "term"],
        k,
        per="negativereason",
        spread_by="term",
    )
    return ranked_df.select("negativereason", "position", "term", "n", "n_all")
