"""Serving layer: dashboard queries over the tables that the jobs maintain in a store or database."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, transform

from cabinpulse.functions.times import time_label
from cabinpulse.operators import complaints, history, trends
from cabinpulse.operators.filters import filter_airline
from cabinpulse.operators.trends import (
    BUCKET_SECONDS,
    MAX_CHART_BUCKETS,
    MAX_FEED_COMMENTS,
)
from cabinpulse.plans.comments import LIVE_CELLS
from cabinpulse.plans.history import FACTS, REASON_TOTALS, SENTIMENT_TOTALS
from cabinpulse.sources.by_day import COMMENTS
from cabinpulse.sources.partitions import read_latest_partitions
from cabinpulse.sources.store import TableStore


def _format_chart_series(
    name: str,
    df: DataFrame,
    series_col: str,
    values_col: str,
    per_airline: bool = False,
) -> DataFrame:
    """Format each series for a charting library as one row with parallel arrays of time `labels` and `data`."""
    return df.select(
        lit(name).alias("chart"),
        (col("airline") if per_airline else lit(None).cast("string")).alias("airline"),
        col(series_col).alias("series"),
        "position",
        transform("time_buckets", time_label).alias("labels"),
        col(values_col).cast("array<double>").alias("data"),
    )


@dataclass(frozen=True)
class Dashboard:
    """One query method per panel, recomputed on each call from a store or a function that loads a table by name.

    Trends and charts use the store's `live_cells` table if it exists and fall back to the comments table. Panels
    showing the latest buckets or comments read only the store's latest hourly or daily partitions.
    """

    source: TableStore | Callable[[str], DataFrame]

    def _read(
        self, table: str, has_enough_data: Callable[[DataFrame], bool] | None = None
    ) -> DataFrame:
        if not isinstance(self.source, TableStore):
            return self.source(table)
        return (
            self.source.read(table)
            if has_enough_data is None
            else read_latest_partitions(self.source.snapshot(), table, has_enough_data)
        )

    def _live_table(self) -> str:
        has_live_cells = (
            isinstance(self.source, TableStore)
            and LIVE_CELLS in self.source.snapshot().tables()
        )
        return LIVE_CELLS if has_live_cells else COMMENTS

    def _recent(self, seconds: int) -> DataFrame:
        def has_enough_buckets(df: DataFrame) -> bool:
            # The oldest bucket may start in an unread partition, so require one more bucket than is displayed.
            return (
                trends.with_time_bucket(df, seconds)
                .select("time_bucket")
                .distinct()
                .count()
                > MAX_CHART_BUCKETS
            )

        return self._read(self._live_table(), has_enough_buckets)

    def totals(self) -> DataFrame:
        return history.sentiment_totals(self._read(SENTIMENT_TOTALS))

    def drilldown(self) -> DataFrame:
        return history.sentiment_drilldown(self._read(SENTIMENT_TOTALS)).orderBy(
            "label", "position"
        )

    def volumes(self) -> DataFrame:
        return history.volume_chart(self._read(SENTIMENT_TOTALS)).orderBy(
            "series", "position"
        )

    def scores(self) -> DataFrame:
        return history.airline_sentiment_score(self._read(SENTIMENT_TOTALS))

    def reasons(self) -> DataFrame:
        return complaints.rank_reasons(self._read(REASON_TOTALS))

    def airline_reasons(self, airline: str | None = None) -> DataFrame:
        return complaints.negative_reasons_by_airline(
            self._read(FACTS), airline
        ).orderBy("airline")

    def live_trend(self, seconds: int = BUCKET_SECONDS) -> DataFrame:
        return trends.trending_totals(self._recent(seconds), seconds).orderBy(
            "position", "sentiment"
        )

    def airline_trend(self, airline: str, seconds: int = BUCKET_SECONDS) -> DataFrame:
        trend_df = trends.trending_by_airline(
            self._read(self._live_table()), airline, seconds
        )
        return trend_df.orderBy("time_bucket", "sentiment")

    def live_scores(self, seconds: int = BUCKET_SECONDS) -> DataFrame:
        return trends.score_trend(self._recent(seconds), seconds).orderBy(
            "position", "airline"
        )

    def trend_chart(self, seconds: int = BUCKET_SECONDS) -> DataFrame:
        return _format_chart_series(
            "trend",
            trends.sentiment_chart_series(self._recent(seconds), seconds),
            "sentiment",
            "counts",
        )

    def score_chart(self, seconds: int = BUCKET_SECONDS) -> DataFrame:
        series_df = trends.score_chart_series(self._recent(seconds), seconds, fill=0.0)
        return _format_chart_series("score", series_df, "airline", "scores")

    def airline_charts(self, seconds: int = BUCKET_SECONDS) -> DataFrame:
        series_df = trends.trend_chart_series(self._read(self._live_table()), seconds)
        return _format_chart_series(
            "airline_trend", series_df, "sentiment", "counts", per_airline=True
        )

    def airline_chart(self, airline: str, seconds: int = BUCKET_SECONDS) -> DataFrame:
        if not airline:
            raise ValueError("an airline is required")
        return filter_airline(self.airline_charts(seconds), airline)

    def latest(
        self, airline: str | None = None, limit: int = MAX_FEED_COMMENTS
    ) -> DataFrame:
        recent_df = self._read(
            COMMENTS, lambda df: filter_airline(df, airline).count() >= limit
        )
        return trends.latest_comments(recent_df, airline, limit)
