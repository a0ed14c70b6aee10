"""Join helpers for skewed keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

from cabinpulse.operators.sizing import fits_broadcast_threshold, get_target_parallelism


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def salt_column(df: DataFrame, spread_by: Column | str) -> Column:
    """Hash `spread_by` into a salt, with one bucket per parallel task. Deterministic across task retries."""
    return pmod(xxhash64(spread_by), lit(get_target_parallelism(df))).cast("int")


def look_up(
    df: DataFrame, table: DataFrame, join_key: str, spread_by: Column | str
) -> DataFrame:
    """Left-join `df` to `table`, which has one row per key and should be materialized or cheap to compute twice.

    `table` is broadcast if it fits the threshold. Otherwise `df` is salted by `spread_by`, and each lookup row is
    replicated only to the salts its key uses, which splits hot keys without needlessly replicating rare ones.
    """
    if fits_broadcast_threshold(table):
        return df.join(broadcast(table), join_key, "left")
    salt_col = unique_column_name(df, "_salt")
    salted_df = df.withColumn(salt_col, salt_column(df, spread_by))
    salted_lookup = (
        salted_df.select(join_key, salt_col).distinct().join(table, join_key)
    )
    return salted_df.join(salted_lookup, [join_key, salt_col], "left").drop(salt_col)
