"""Distribute models and tables to the executors' Python workers and cache them across tasks."""

from collections.abc import Callable
from typing import TypeVar

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from cabinpulse.session import scratch_path
from cabinpulse.sources.files import Folder

Built = TypeVar("Built")


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args: object
) -> Callable[[], Built]:
    """Return a getter for use in tasks that lazily evaluates `factory(*args)` once per worker.

    The arguments are broadcast, so they must be plain data of bounded size. A worker caches the result for as
    long as it holds the broadcast variable. If a worker is lost, its replacement rebuilds the result.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create


def distribute_file(spark: SparkSession, path: str) -> Callable[[], str]:
    """Distribute a file or directory of any size to the executors and return a getter for its executor-local path."""
    # Spark identifies added files by base name only, so distribute a uniquely named copy to avoid collisions.
    parent, _, name = scratch_path(spark, "shipped").rpartition("/")
    folder = Folder(spark, parent)
    folder.copy_from(path, name)
    spark.sparkContext.addFile(folder.full_uri(name), recursive=True)
    return lambda: SparkFiles.get(name)


def distribute_table(table: DataFrame) -> Callable[[], list[str]]:
    """Distribute a table to the executors as Parquet files and return a getter for their executor-local paths."""
    spark = table.sparkSession
    folder = Folder(spark, scratch_path(spark, "shipped"))
    table.write.parquet(folder.uri)
    file_names = sorted(name for name in folder.names() if name.endswith(".parquet"))
    for name in file_names:
        spark.sparkContext.addFile(folder.full_uri(name))
    return lambda: [SparkFiles.get(name) for name in file_names]
