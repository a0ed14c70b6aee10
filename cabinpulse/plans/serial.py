"""Sequential ids that continue across incremental loads of a stored table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from cabinpulse.operators.ordering import add_row_numbers
from cabinpulse.sources.store import Commit


def last_id(commit: Commit, table: str) -> int | None:
    """Return the last id assigned for `table`, or None if there is none."""
    return commit.notes.get("last_ids", {}).get(table)


def set_last_id(commit: Commit, table: str, value: int) -> None:
    """Set the last assigned id for `table`, so that its sequence resumes at `value + 1`."""
    commit.notes.setdefault("last_ids", {})[table] = value


def assign_next_ids(
    commit: Commit, table: str, df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Assign the table's next ids to `df`. The counter is part of the commit, so a failed run consumes no ids."""
    id_offset = last_id(commit, table) or 0
    numbered_df, row_count = add_row_numbers(df, order_by, start=id_offset + 1)
    set_last_id(commit, table, id_offset + row_count)
    return numbered_df


def append_with_ids(
    commit: Commit, table: str, df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Assign the next sequential ids to `df` and append it to `table`."""
    return commit.append(table, assign_next_ids(commit, table, df, order_by))
