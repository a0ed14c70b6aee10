"""The comment archive: an append-only directory of headerless UTF-8 CSV files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    explode,
    isnotnull,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    when,
)

from cabinpulse.functions.csv_codec import (
    begins_inside_quotes,
    csv_fields,
    ends_inside_quotes,
)
from cabinpulse.operators.archive import to_records
from cabinpulse.operators.ordering import assign_ids, running_max
from cabinpulse.operators.sizing import broadcast_if_small
from cabinpulse.schemas import COMMENTS
from cabinpulse.session import materialize
from cabinpulse.sources.files import append_files
from cabinpulse.sources.posts_csv import RFC_4180


def append_to_archive(comments: DataFrame, path: str, part: str | None = None) -> None:
    """Append one record per comment. The write is idempotent when a `part` name is given."""
    writer = to_records(comments).select("record").write.format("text")
    append_files(comments.sparkSession, writer, path, part)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive written by this library, including multiline records. A malformed record fails the job."""
    return spark.read.options(**RFC_4180, timestampNTZFormat="yyyy-MM-dd HH:mm:ss").csv(
        path, schema=COMMENTS, lineSep="\n", mode="FAILFAST", recursiveFileLookup=True
    )


def _strip_trailing_cr(text: Column) -> Column:
    return regexp_replace(text, r"\r\z", "").alias("record")


def _quoted_spans(lines: DataFrame) -> DataFrame:
    """Pair each `line_id` that leaves a quote open with the line in the same file that closes it (`last`).

    Only lines with an odd number of quotes can open or close a span. They are numbered and paired in a distributed
    way, since an archive is often a single file.
    """
    line, position = col("value"), col("place")
    odd_quote_lines = lines.filter(regexp_count(line, lit('"')) % 2 == 1).select(
        "file_path",
        "line_id",
        ends_inside_quotes(line).alias("opens"),
        begins_inside_quotes(line).alias("closes"),
    )
    numbered = assign_ids(odd_quote_lines, ["line_id"], name="place")
    closing_lines = numbered.filter("closes").select(
        "file_path", (position - 1).alias("place"), col("line_id").alias("last")
    )
    run_break = (
        when(col("opens") & isnotnull("last"), 0).otherwise(position).alias("run_break")
    )
    paired = numbered.join(closing_lines, ["file_path", "place"], "left").select(
        position, "line_id", "last", run_break
    )
    # A line that closes one record cannot open the next, so keep every other candidate in a consecutive run.
    return running_max(materialize(paired), "run_break", "place", "before_run").filter(
        "(place - before_run) % 2 = 1"
    )


def _find_multiline_records(lines: DataFrame) -> DataFrame:
    """Reassemble well-formed multiline records, each with its first `line_id` and all its line ids in `lines`."""
    spans = _quoted_spans(lines)
    span_line_ids = spans.select(
        col("line_id").alias("first"),
        explode(sequence("line_id", "last")).alias("line_id"),
    )
    sorted_lines = sort_array(collect_list(struct("line_id", "value")))
    grouped = span_line_ids.join(lines, "line_id").groupBy(
        col("first").alias("line_id")
    )
    records = grouped.agg(
        _strip_trailing_cr(array_join(sorted_lines["value"], "\n")),
        sorted_lines["line_id"].alias("lines"),
    )
    return records.filter(csv_fields(col("record"), len(COMMENTS)).isNotNull())


def read_archive_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a possibly corrupt archive as `line_id` and `record`, so each record can be validated independently.

    Lines that form a well-formed multiline record are merged, so quoted text is never mistaken for a separate comment.
    Every other line is returned as its own record, so an unclosed quote cannot consume the next line. Lines are
    numbered in order of file modification time, then file path.
    """
    raw_lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        "value",
        "_metadata.file_modification_time",
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("place"),
    )
    lines = assign_ids(raw_lines, raw_lines.columns[1:], name="line_id")
    multiline_records = materialize(_find_multiline_records(lines))
    single_lines = lines.join(
        broadcast_if_small(multiline_records.select(explode("lines").alias("line_id"))),
        "line_id",
        "left_anti",
    )
    return single_lines.select("line_id", _strip_trailing_cr(col("value"))).union(
        multiline_records.drop("lines")
    )
