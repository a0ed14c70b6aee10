"""Assertion helpers and test data builders."""

import json
import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

NOON = datetime(2025, 3, 3, 12)


def at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after `NOON`."""
    return NOON + timedelta(seconds=seconds)


def arrow_table(rows: Sequence[Sequence], schema: StructType | str) -> pa.Table:
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row, strict=False)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def make_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from literal rows, padding missing trailing fields with nulls."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow_table(rows, spark_schema), spark_schema)


def make_listing_payload(*children: tuple) -> str:
    """Build a JSON listing payload from (id, body, created_utc) tuples. Trailing fields may be omitted."""
    records = [
        dict(zip(("id", "body", "created_utc"), child, strict=False))
        for child in children
    ]
    return json.dumps({"data": {"children": [{"data": record} for record in records]}})


def encode_message(**fields: object) -> bytes:
    return json.dumps(fields).encode()


def _nulls_first_key(value: object) -> tuple:
    if isinstance(value, list | tuple):
        return (1, tuple(map(_nulls_first_key, value)))
    if isinstance(value, float):
        return (1, float(f"{value:.9g}"))
    return (0,) if value is None else (1, value)


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return rows as tuples in a deterministic order, nulls first."""
    return sorted(map(tuple, rows), key=_nulls_first_key)


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float | int):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that `df` contains exactly the expected rows, in any order, within floating-point tolerance."""
    actual_rows = collect_sorted_rows(df)
    expected_rows = sort_rows(expected)
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert _is_close(left, right), f"{left} != {right}"
    assert len(actual_rows) == len(expected_rows)


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that `df` has the same columns, types and rows as the DuckDB result for `sql`."""
    expected = pa.table(connect_duckdb(data_dir).sql(sql).arrow())
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert df.schema.simpleString() == expected_schema.simpleString()
    assert_rows(df, collect_sorted_rows(expected))


def read_rows(data_dir: str, table: str) -> list[dict]:
    """Read a Parquet table from `data_dir` as a list of dicts, without using Spark."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def tokens_of(text: str | None) -> list[str]:
    return regex.findall(r"[\p{L}\p{N}]+", text or "")


def final_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def session_settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override session config values, restoring them on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class SimulatedCrash(Exception):
    """Raised to simulate the job's process being killed."""


def stop(*_: object, **__: object) -> None:
    raise SimulatedCrash("stopped on purpose")
