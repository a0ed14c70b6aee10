"""Streaming query helpers with exactly-once micro-batch writes to a table store."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cabinpulse.session import is_local
from cabinpulse.sources.store import Commit, TableStore


@dataclass(frozen=True)
class StreamSettings:
    """Checkpoint location and trigger settings for a streaming query.

    With `available_now`, the query processes all available data and stops, which suits scheduled jobs and backfills.
    """

    checkpoint: str
    interval: str = "5 seconds"
    available_now: bool = False

    def stage(self, name: str) -> "StreamSettings":
        """Return a copy with its own checkpoint subdirectory, for queries that share a checkpoint root."""
        return replace(self, checkpoint=f"{self.checkpoint.rstrip('/')}/{name}")


def stream_id(batch_df: DataFrame) -> str:
    """Return the micro-batch's streaming query ID, which is stable for the lifetime of the checkpoint."""
    return batch_df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")


def _stream_defaults(spark: SparkSession) -> dict[str, str]:
    """Return the streaming config defaults to use where the session has no explicit value.

    RocksDB keeps state on disk, so its size is not limited by the heap. AQE never coalesces state partitions, so the
    partition count follows the core count. Clusters may still be scaling up, so they get at least Spark's default 200.
    """
    state_store_prefix = "spark.sql.streaming.stateStore"
    cores = spark.sparkContext.defaultParallelism
    return {
        f"{state_store_prefix}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        f"{state_store_prefix}.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.shuffle.partitions": str(
            cores if is_local(spark) else max(cores, 200)
        ),
    }


def start_stream(
    rows: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    settings: StreamSettings,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `on_batch` with each micro-batch and its ID. A restart may replay the last batch."""

    def process_batch_with_aqe(batch_df: DataFrame, batch_id: int) -> None:
        # A stateful query disables AQE for its own plan, which is already fixed at this point. The batch handler
        # needs AQE to split skewed partitions and to size output files by bytes.
        batch_conf = batch_df.sparkSession.conf
        aqe_key = "spark.sql.adaptive.enabled"
        previous_value = batch_conf.get(aqe_key)
        batch_conf.set(aqe_key, "true")
        try:
            on_batch(batch_df, batch_id)
        finally:
            batch_conf.set(aqe_key, previous_value)

    trigger = (
        {"availableNow": True}
        if settings.available_now
        else {"processingTime": settings.interval}
    )
    writer = (
        rows.writeStream.outputMode(output_mode)
        .trigger(**trigger)
        .foreachBatch(process_batch_with_aqe)
    )

    # The query copies the session config when it starts, so the defaults can be unset afterwards.
    conf = rows.sparkSession.conf
    defaults = _stream_defaults(rows.sparkSession)
    unset_keys = [key for key in defaults if conf.get(key, None) is None]
    for key in unset_keys:
        conf.set(key, defaults[key])
    try:
        return writer.option("checkpointLocation", settings.checkpoint).start()
    finally:
        for key in unset_keys:
            conf.unset(key)


def await_streams(queries: StreamingQuery | list[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and propagate its error."""
    active_queries = queries if isinstance(queries, list) else [queries]
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()


def commit_once(
    store: TableStore,
    batch_df: DataFrame,
    batch_id: int,
    apply: Callable[[Commit, DataFrame], object],
) -> None:
    """Write a micro-batch to the store with `apply`, skipping it if it is already committed.

    The batch ID is committed atomically with the data, so the write stays idempotent after a crash.
    """
    with store.commit() as commit:
        last_committed = commit.notes.get(
            "stream", {"id": stream_id(batch_df), "batch": -1}
        )
        if last_committed["id"] != stream_id(batch_df):
            raise ValueError(
                f"{store.root.uri} was written under another checkpoint; "
                "resume from that one, or write to a new location"
            )
        if batch_id > last_committed["batch"]:
            apply(commit, batch_df)
            commit.notes["stream"] = {"id": last_committed["id"], "batch": batch_id}
        else:
            # Force evaluation: streaming state only advances when the batch is computed.
            batch_df.write.format("noop").mode("append").save()
            commit.cancel()


def stream_to_store(
    rows: DataFrame,
    store: TableStore,
    apply: Callable[[Commit, DataFrame], object],
    settings: StreamSettings,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that uses `apply` to write each micro-batch to the store exactly once, in a single commit."""
    return start_stream(
        rows,
        lambda batch_df, batch_id: commit_once(store, batch_df, batch_id, apply),
        settings,
        output_mode,
    )
