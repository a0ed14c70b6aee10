"""Read and write labelled posts as UTF-8 CSV files with a header and RFC 4180 quoting.

Spark reads each multiline CSV file in a single task and applies one file's column order to all files. This module
splits files into byte ranges instead. A newline ends a record if and only if an even number of quotes precede it, so
each task can find its record boundaries from the cumulative quote counts of the ranges.
"""

import csv
import io
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.csv as arrow_csv
from pyarrow.fs import S3FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    lit,
    nullif,
    sequence,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from cabinpulse.operators.sizing import get_target_parallelism
from cabinpulse.session import materialize
from cabinpulse.sources.files import get_arrow_filesystem

# By default, Spark escapes with a backslash, drops NUL, ends a record at any newline and trims whitespace on write.
RFC_4180 = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

FACT_COLUMNS = ("airline", "airline_sentiment", "negativereason")
# A task holds one range in memory, both raw and parsed.
_MAX_RANGE_BYTES = 32 << 20
_INFERRED_TYPES = ("bigint", "double", "timestamp_ntz")


@dataclass(frozen=True)
class ObjectStore:
    """Connection settings for an S3-compatible store. Uses the cluster's credentials if no keys are given."""

    endpoint: str
    access_key: str | None = None
    secret_key: str | None = field(default=None, repr=False)
    path_style: bool = True
    tls: bool = True

    def options(self) -> dict[str, str]:
        """Return Hadoop S3A options scoped to a single read or write rather than the whole session."""
        options = {
            "fs.s3a.endpoint": self.endpoint,
            "fs.s3a.path.style.access": str(self.path_style).lower(),
            "fs.s3a.connection.ssl.enabled": str(self.tls).lower(),
        }
        if (self.access_key is None) != (self.secret_key is None):
            raise ValueError("give both the access key and the secret key, or neither")
        if self.access_key is not None:
            options |= {
                "fs.s3a.aws.credentials.provider": "org.apache.hadoop.fs.s3a.SimpleAWSCredentialsProvider",
                "fs.s3a.access.key": self.access_key,
                "fs.s3a.secret.key": self.secret_key,
            }
        return options

    def file_system(self) -> S3FileSystem:
        """Return a PyArrow filesystem for this store, used by tasks that read byte ranges."""
        return S3FileSystem(
            endpoint_override=self.endpoint,
            scheme="https" if self.tls else "http",
            access_key=self.access_key,
            secret_key=self.secret_key,
            force_virtual_addressing=not self.path_style,
        )


def _open(uri: str, object_store: ObjectStore | None) -> pa.NativeFile:
    if object_store and uri.startswith("s3"):
        return object_store.file_system().open_input_file(
            unquote(uri.partition("://")[2])
        )
    filesystem, path = get_arrow_filesystem(uri)
    return filesystem.open_input_file(path)


def _find_record_end(file: pa.NativeFile, offset: int, quote_count: int) -> int:
    """Return the end offset of the record containing `offset`, given the number of quotes before `offset`."""
    while offset < file.size():
        chunk = file.read_at(1 << 16, offset)
        for match in re.finditer(rb'["\n]', chunk):
            if match[0] == b'"':
                quote_count += 1
            elif quote_count % 2 == 0:
                return offset + match.end()
        offset += len(chunk)
    return offset


def _read_header(file: pa.NativeFile) -> bytes:
    return file.read_at(_find_record_end(file, 0, 0), 0)


def _compute_byte_ranges(
    files: DataFrame, object_store: ObjectStore | None, range_bytes: int
) -> DataFrame:
    """Split each file into byte ranges and count the quotes before each range's `start` and `end`.

    The first range of a file also has the header's column names in `names`.
    """

    def scan_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, quote_counts = [], []
            for uri, start, end in zip(*batch.to_pydict().values(), strict=True):
                with _open(uri, object_store) as file:
                    header = (
                        _read_header(file).decode("utf-8-sig", "replace")
                        if start == 0
                        else ""
                    )
                    names.append(
                        next(csv.reader(io.StringIO(header, newline="")), None)
                    )
                    # The last range's quote count is never needed, so only the header of a single-range file is read.
                    quote_counts.append(
                        file.read_at(end - start, start).count(b'"')
                        if end < file.size()
                        else 0
                    )
            yield batch.append_column(
                "names", pa.array(names, pa.list_(pa.string()))
            ).append_column("quotes", quote_counts)

    start_offsets = sequence(lit(0).cast("long"), col("length") - 1, lit(range_bytes))
    splits = files.where("length > 0").select(
        "_metadata.file_path", explode(start_offsets).alias("start"), "length"
    )
    ranges = splits.selectExpr(
        "file_path AS file", "start", f"least(start + {range_bytes}, length) AS end"
    )
    scanned = ranges.repartition(get_target_parallelism(files)).mapInArrow(
        scan_ranges,
        "file string, start long, end long, names array<string>, quotes long",
    )
    before_end = F.sum("quotes").over(Window.partitionBy("file").orderBy("start"))
    return materialize(
        scanned.withColumns(
            {"before_start": before_end - col("quotes"), "before_end": before_end}
        )
    )


def _with_inferred_types(df: DataFrame) -> DataFrame:
    columns = [df[f"`{name.replace('`', '``')}`"] for name in df.columns]
    cast_checks = [
        array(
            *(
                count(column.try_cast(dtype)) == nullif(count(column), lit(0))
                for dtype in _INFERRED_TYPES
            )
        )
        for column in columns
    ]
    dtypes = [
        _INFERRED_TYPES[castable.index(True)] if True in castable else "string"
        for castable in df.agg(*cast_checks).first()
    ]
    return df.select(
        *(column.cast(dtype) for column, dtype in zip(columns, dtypes, strict=True))
    ).toDF(*df.columns)


def read_posts_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    required: Sequence[str] = FACT_COLUMNS,
    object_store: ObjectStore | None = None,
) -> DataFrame:
    """Read CSV files, resolving columns by each file's header. Empty fields become null; whitespace is preserved.

    Raises `ValueError` eagerly if a file lacks a `required` column. With a `schema`, returns exactly its columns:
    missing columns are null, and a value that cannot be converted fails the job. Without one, returns all columns with
    inferred types. Byte ranges never exceed `spark.sql.files.maxPartitionBytes`.
    """
    files = (
        spark.read.options(**object_store.options() if object_store else {})
        .format("binaryFile")
        .load(path)
    )
    range_bytes = min(
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes(),
        _MAX_RANGE_BYTES,
    )
    ranges = _compute_byte_ranges(files, object_store, range_bytes)
    agg_exprs = (
        F.min("file").alias("file"),
        count("*").alias("ranges"),
        expr("sum(end - start) AS bytes"),
    )
    range_stats = ranges.groupBy("names").agg(*agg_exprs).collect()
    headers = sorted(
        (row.names, row.file) for row in range_stats if row.names is not None
    )
    if not headers:
        raise ValueError(f"there is no CSV file with a header at {path}")
    for names, first_file in headers:
        if not set(required) <= set(names):
            raise ValueError(
                f"the header of {first_file} does not name all of {', '.join(required)}"
            )
    column_names = dict.fromkeys(name for names, _ in headers for name in names)
    read_schema = schema or StructType(
        [StructField(name, StringType()) for name in column_names]
    )
    arrow_schema = to_arrow_schema(read_schema)

    def parse_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        convert_opts = arrow_csv.ConvertOptions(
            column_types=arrow_schema,
            include_columns=arrow_schema.names,
            include_missing_columns=True,
            null_values=[""],
            strings_can_be_null=True,
            check_utf8=False,
        )
        for split in (row for batch in batches for row in batch.to_pylist()):
            with _open(split["file"], object_store) as file:
                start, end = (
                    _find_record_end(file, split[side], split[f"before_{side}"])
                    for side in ("start", "end")
                )
                content = _read_header(file) + file.read_at(end - start, start)
            if start < end:
                read_opts = arrow_csv.ReadOptions(
                    use_threads=False, block_size=len(content) + 1
                )
                parse_opts = arrow_csv.ParseOptions(newlines_in_values=True)
                yield from arrow_csv.read_csv(
                    pa.BufferReader(content), read_opts, parse_opts, convert_opts
                ).to_batches()

    num_ranges = sum(row.ranges for row in range_stats)
    total_bytes = sum(row.bytes for row in range_stats)
    num_tasks = min(
        num_ranges, max(get_target_parallelism(ranges), total_bytes // _MAX_RANGE_BYTES)
    )
    sorted_ranges = (
        ranges.drop("names")
        .repartitionByRange(num_tasks, "file", "start")
        .sortWithinPartitions("file", "start")
    )
    posts = sorted_ranges.mapInArrow(parse_ranges, read_schema)
    return posts if schema else _with_inferred_types(posts)


def write_posts_csv(
    posts: DataFrame, path: str, object_store: ObjectStore | None = None
) -> None:
    """Write posts to a new folder in the format that `read_posts_csv` expects."""
    options = object_store.options() if object_store else {}
    posts.write.options(**options, **RFC_4180).csv(path, header=True, quoteAll=True)
