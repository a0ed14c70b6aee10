"""Helpers for tables partitioned by day or hour, so that reads and writes touch only the relevant partitions."""

import re
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    hour,
    lit,
    lpad,
    regexp_extract,
)

from cabinpulse.session import reused
from cabinpulse.sources.store import PARTITION_COLUMN, Commit, Snapshot

UNDATED_PARTITION = "undated"


def day_partition(time_col: str) -> Column:
    """Return the daily partition value for a timestamp column."""
    return coalesce(col(time_col).cast("date").cast("string"), lit(UNDATED_PARTITION))


def hour_partition(time_col: str) -> Column:
    """Return the hourly partition value for a timezone-naive timestamp column."""
    return concat_ws(
        "T", day_partition(time_col), lpad(hour(time_col).cast("string"), 2, "0")
    )


def partition_for_write(df: DataFrame, part: Column) -> DataFrame:
    """Add the partition column and rebalance, so small partitions get one file and large ones are split by size."""
    return df.withColumn(PARTITION_COLUMN, part).hint("rebalance", PARTITION_COLUMN)


def get_affected_partitions(df: DataFrame, part: Column) -> list[str]:
    """Collect the distinct partition values in `df`. The result size is bounded by the data's time range."""
    return [row[0] for row in df.select(part).distinct().collect()]


def _partition_sort_key(part: str) -> tuple[int, str]:
    """Return the sort key for a day or hour partition, whose year may have a sign or more than four digits."""
    year, suffix = re.fullmatch(r"([+-]?\d+)(.*)", part).groups()
    return int(year), suffix


def list_dated_partitions(
    snapshot: Snapshot, table: str, first: date | None = None, last: date | None = None
) -> list[str]:
    """List day or hour partitions, oldest first, optionally limited to the days from `first` to `last` inclusive."""
    return [
        part
        for part in sorted(
            set(snapshot.tables().get(table, [])) - {UNDATED_PARTITION, ""},
            key=_partition_sort_key,
        )
        if _partition_sort_key(str(first or part))
        <= _partition_sort_key(part)
        <= _partition_sort_key(str(last or part))
    ]


def upsert(
    commit: Commit, table: str, df: DataFrame, keys: Sequence[str], part: Column
) -> None:
    """Upsert `df` into `table` on `keys`, rewriting only the affected partitions.

    Rows must be unique on `keys`, and each key must always map to the same partition.
    """
    commit.declare(table, df.schema)
    with reused(df):
        affected_partitions = get_affected_partitions(df, part)
        existing = commit.read(table, affected_partitions)
        existing = existing.withColumn(
            PARTITION_COLUMN,
            regexp_extract(
                "_metadata.file_path", f"/{PARTITION_COLUMN}=([^/]*)/[^/]*$", 1
            ),
        )
        updates = df.withColumn(PARTITION_COLUMN, part).select(*existing.columns)
        unchanged = existing.join(
            updates,
            [existing[key].eqNullSafe(updates[key]) for key in keys],
            "left_anti",
        )
        commit.drop(table, affected_partitions)
        commit.append(
            table, partition_for_write(unchanged.union(updates), col(PARTITION_COLUMN))
        )


def read_latest_partitions(
    snapshot: Snapshot, table: str, has_enough_data: Callable[[DataFrame], bool]
) -> DataFrame:
    """Read a table's latest partitions, doubling their number until `has_enough_data` is true or all are read.

    Undated and unpartitioned rows are always included.
    """
    dated_partitions = list_dated_partitions(snapshot, table)
    num_partitions = 1
    while True:
        df = snapshot.read(
            table, [UNDATED_PARTITION, "", *dated_partitions[-num_partitions:]]
        )
        if num_partitions >= len(dated_partitions) or has_enough_data(df):
            return df
        num_partitions *= 2
