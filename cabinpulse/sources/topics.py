"""Topics of keyless messages, backed by Kafka or a folder of Parquet files."""

import time
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit, spark_partition_id

from cabinpulse.functions.times import from_instant
from cabinpulse.operators.messages import encode_rows
from cabinpulse.operators.ordering import row_index_in_partition
from cabinpulse.schemas import TOPIC_RECORDS
from cabinpulse.sources.files import Folder, append_files, read_folder


def from_kafka_columns(records: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the library's record schema."""
    return records.select(
        col("offset").alias("msg_offset"),
        from_instant("timestamp").alias("published_at"),
        "value",
        "partition",
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic accessed through the `spark-sql-kafka` connector.

    Streams read at most `batch_limit` records per micro-batch. `options` are passed through to the connector.
    """

    servers: str
    name: str
    batch_limit: int | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def source_options(self, from_earliest: bool = False) -> dict[str, str]:
        base_options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest" if from_earliest else "latest",
        }
        if self.batch_limit is not None:
            base_options["maxOffsetsPerTrigger"] = str(self.batch_limit)
        return base_options | dict(self.options)

    def sink_options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, "topic": self.name} | dict(
            self.options
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records currently in the topic as a batch."""
        reader = spark.read.format("kafka").options(
            **self.source_options(from_earliest=True)
        )
        return from_kafka_columns(reader.load())

    def subscribe(self, spark: SparkSession, from_earliest: bool = False) -> DataFrame:
        """Read the topic as a stream. Without a checkpoint, it starts at the latest offset by default."""
        reader = spark.readStream.format("kafka").options(
            **self.source_options(from_earliest)
        )
        return from_kafka_columns(reader.load())

    def publish(self, df: DataFrame, part: str | None = None) -> None:
        """Publish each row as JSON. Republishing a `part` creates duplicates, so consumers deduplicate by id."""
        encode_rows(df).write.format("kafka").options(**self.sink_options()).save()


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a folder of Parquet files. Streams read at most `batch_limit` files per micro-batch."""

    path: str
    batch_limit: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records currently in the folder as a batch."""
        return read_folder(spark, self.path, TOPIC_RECORDS)

    def subscribe(self, spark: SparkSession, from_earliest: bool = True) -> DataFrame:
        """Read the folder, which may still be empty, as a stream. Always starts from the earliest record."""
        Folder(spark, self.path).create()
        return read_folder(
            spark,
            self.path,
            TOPIC_RECORDS,
            streaming=True,
            batch_limit=self.batch_limit,
        )

    def publish(self, df: DataFrame, part: str | None = None) -> None:
        """Append each row as JSON. Writes with a named `part` are idempotent.

        Each task acts as a topic partition. Offsets start from the current time, so they increase across calls
        without reading earlier records.
        """
        records = encode_rows(df).select(
            (lit(time.time_ns()) + row_index_in_partition()).alias("msg_offset"),
            from_instant(current_timestamp()).alias("published_at"),
            "value",
            spark_partition_id().alias("partition"),
        )
        append_files(df.sparkSession, records.write.format("parquet"), self.path, part)


Topic = KafkaTopic | FolderTopic
