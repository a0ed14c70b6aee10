"""Test harness for running a streaming job one micro-batch at a time."""

from pathlib import Path

import pyarrow.parquet as pq

from cabinpulse.schemas import TABLES
from cabinpulse.sources.files import read_folder
from cabinpulse.streaming.runner import StreamSettings, await_streams
from tests.helpers import arrow_table


class StreamHarness:
    """Writes test rows to a landing directory and restarts a streaming job to process them."""

    def __init__(self, spark, base_dir, table, job):
        self._spark = spark
        self._schema = TABLES[table]
        self._job = job
        self._landing = base_dir / "landing"
        self._landing.mkdir(parents=True)
        self.settings = StreamSettings(str(base_dir / "checkpoint"), available_now=True)

    def land(self, rows):
        file_index = len(list(self._landing.iterdir()))
        pq.write_table(arrow_table(rows, self._schema), self._landing / "_draft")
        (self._landing / "_draft").rename(self._landing / f"{file_index}.parquet")

    def start(self):
        stream_df = read_folder(
            self._spark, str(self._landing), self._schema, streaming=True
        )
        return self._job(stream_df, settings=self.settings)

    def run(self, *rows):
        if rows:
            self.land(rows)
        queries = self.start()
        await_streams(queries)
        return queries

    def forget_last_batch(self):
        """Delete each checkpoint's latest commit to simulate a crash after the sink writes and force a replay."""
        for commit_log in Path(self.settings.checkpoint).rglob("commits"):
            last_batch_id = max(
                (int(entry.name) for entry in commit_log.glob("[0-9]*")), default=None
            )
            for entry in (
                commit_log / str(last_batch_id),
                commit_log / f".{last_batch_id}.crc",
            ):
                entry.unlink(missing_ok=True)

    def run_with_a_replay(self, rows):
        """Sort rows by their first field and process them in three uneven batches, replaying the second."""
        rows = sorted(rows, key=lambda row: row[0])
        self.run(*rows[:1])
        self.run(*rows[1:4])
        self.forget_last_batch()
        self.run(*rows[4:])
