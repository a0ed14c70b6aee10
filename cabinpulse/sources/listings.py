"""Read and write listing responses in a poller's landing directory."""

from pyspark.sql import DataFrame, SparkSession

from cabinpulse.functions.json_codec import encode_json
from cabinpulse.schemas import RESPONSES
from cabinpulse.sources.files import read_folder


def read_listings(
    spark: SparkSession,
    path: str,
    streaming: bool = False,
    file_format: str = "parquet",
    batch_limit: int | None = None,
) -> DataFrame:
    """Read one row per poll from Parquet or JSON Lines files, as a batch or streaming DataFrame."""
    return read_folder(spark, path, RESPONSES, streaming, file_format, batch_limit)


def write_listings(responses: DataFrame, path: str) -> None:
    """Append responses to a directory as JSON Lines readable by `read_listings`, preserving fractional seconds."""
    responses.select(encode_json(RESPONSES)).write.mode("append").text(path)
