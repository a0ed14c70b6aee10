"""Utilities for applying Arrow functions to a column in batches of bounded byte size."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, inline
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from cabinpulse.ml.arrays import slice_by_size
from cabinpulse.operators.joins import unique_column_name

# Intermediate arrays use tens of times as much memory as the input text.
SLICE_BYTES = 2 << 20


def slice_batches(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Split batches of strings, binary values or ID lists into slices of about `SLICE_BYTES`.

    Struct arrays are sized by their first field.
    """
    for batch in batches:
        values = batch.field(0) if pa.types.is_struct(batch.type) else batch
        is_list = pa.types.is_list(values.type)
        lengths = (
            (pc.list_value_length if is_list else pc.binary_length)(values)
            .fill_null(0)
            .to_numpy()
        )
        for row_slice in slice_by_size(
            lengths, SLICE_BYTES // 4 if is_list else SLICE_BYTES
        ):
            yield batch[row_slice]


def with_computed_columns(
    df: DataFrame,
    source: Column,
    schema: str,
    compute_fn: Callable[[pa.Array], Sequence[object]],
) -> DataFrame:
    """Add the columns in `schema` by applying `compute_fn` to each slice of `source`.

    `compute_fn` must return the columns in schema order. Only `source` is sent to the Python workers.
    Results are expanded with the `inline` generator, so Spark can push down filters on other columns but not
    filters on the results, which would evaluate the UDF twice.
    """
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_schema))

    @arrow_udf(output_schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_batches(batches):
            columns = [
                pa.array(column, field.type)
                for column, field in zip(compute_fn(batch), fields, strict=True)
            ]
            # Arrow's memory pool would otherwise retain freed pages, which NumPy and DuckDB cannot reuse.
            pa.default_memory_pool().release_unused()
            yield pa.StructArray.from_arrays(columns, fields=fields)

    input_col = unique_column_name(df, "_given")
    input_df = df.withColumn(input_col, source).drop(*output_schema.names)
    return input_df.select("*", inline(array(compute_udf(input_col)))).drop(input_col)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets that delimit its values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array backed by `data`. This is the inverse of `flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between each pair of consecutive offsets."""
    prefix_sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])
