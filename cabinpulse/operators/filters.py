"""User-selectable sentiment and airline filters. Both match exactly and are pushed down to the Parquet scan."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cabinpulse.functions.labels import NEGATIVE


def filter_sentiment(
    df: DataFrame, label: str = NEGATIVE, column: str = "sentiment"
) -> DataFrame:
    """Filter to rows whose sentiment exactly matches `label`."""
    return df.filter(col(column) == label)


def filter_airline(df: DataFrame, airline: str | None = None) -> DataFrame:
    """Filter to one airline, or return all rows if `airline` is None or empty."""
    return df.filter(col("airline") == airline) if airline else df


def named_airlines(df: DataFrame) -> DataFrame:
    """Drop rows with a null or empty airline, since only named airlines are selectable."""
    return df.filter(col("airline") != "")
