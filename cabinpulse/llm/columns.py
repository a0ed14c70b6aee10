"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    transform,
)


def sanitize_text(column: str) -> Column:
    """Cast a column to a valid UTF-8 string, replacing null with the empty string."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark does not eliminate common subexpressions inside lambdas."""
    return transform(array(value), lambda x: body(x))[0]


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Compute exact floor division of non-negative integers."""
    return call_function("div", dividend, lit(divisor))
