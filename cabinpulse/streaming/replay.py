"""Backfill a streaming job by replaying the rows of a stored table in their original order."""

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import TimestampNTZType

from cabinpulse.session import scratch_path
from cabinpulse.sources.files import Folder, read_folder
from cabinpulse.streaming.runner import StreamSettings, await_streams

SLICES = 2
# A slice of a sorted table is written by only a few tasks. Small row groups let all cores read its files in parallel.
_ROW_GROUP_BYTES = 4 << 20


class StreamingJobStarter(Protocol):
    """A callable that starts one or more streaming queries on the given rows."""

    def __call__(
        self, rows: DataFrame, /, *, settings: StreamSettings
    ) -> StreamingQuery | list[StreamingQuery]: ...


def replay_table(
    rows: DataFrame, order_by: str, start_job: StreamingJobStarter, slices: int = SLICES
) -> None:
    """Run a streaming job over `rows` and block until all of them are processed.

    Rows are split into equal-width ranges of the non-null column `order_by`, without a shuffle. The slices are
    moved into the stream's source folder one at a time, and the job resumes from its checkpoint for each.
    Each slice is one micro-batch, which bounds the work lost on failure. Batch boundaries determine which rows a
    watermark drops, so the number of slices is set by the caller and never derived from the cluster size.
    """
    spark = rows.sparkSession
    bounds = rows.agg(
        struct(F.min(order_by).alias("low"), F.max(order_by).alias("high"))
    ).scalar()
    low, high = col("_bounds.low"), col("_bounds.high")
    if not isinstance(rows.schema[order_by].dataType, TimestampNTZType):
        low = low.cast("decimal(38, 0)")
    offset, span = (
        (end - low).cast("decimal(38, 6)").cast("double")
        for end in (col(order_by), high)
    )
    sliced = rows.withColumn("_bounds", bounds).withColumn(
        "slice", floor(offset * slices / (span + 1))
    )

    folder = Folder(spark, scratch_path(spark, "replay"))
    writer = sliced.drop("_bounds").write.option("parquet.block.size", _ROW_GROUP_BYTES)
    writer.partitionBy("slice").parquet(folder.path("waiting"))
    slice_ids = sorted(
        int(name.split("=")[1])
        for name in folder.names("waiting")
        if name.startswith("slice=")
    )
    if not slice_ids:
        # Run one empty batch so the job still creates its tables.
        rows.write.parquet(folder.path("waiting/slice=0"))
        slice_ids = [0]

    folder.create("arrived")
    settings = StreamSettings(folder.path("checkpoint"), available_now=True)
    for slice_id in slice_ids:
        folder.rename(f"waiting/slice={slice_id}", f"arrived/{slice_id}")
        stream = read_folder(spark, folder.path("arrived"), rows.schema, streaming=True)
        await_streams(start_job(stream, settings=settings))
    folder.remove("arrived")
