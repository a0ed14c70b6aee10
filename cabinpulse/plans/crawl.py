"""Crawl job: convert raw listing responses to labelled messages with sequential ids, then archive and publish them."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabinpulse.ml.scoring import Scorer, classify_sentiment
from cabinpulse.operators.dedup import dedup_first_seen, exclude_seen
from cabinpulse.operators.listings import (
    ARRIVAL_ORDER,
    clean_raw_comments,
    drop_empty_text,
    extract_followed_comments,
)
from cabinpulse.operators.messages import to_messages
from cabinpulse.plans.serial import last_id, set_last_id, assign_next_ids
from cabinpulse.schemas import COMMENT_FIELDS, TABLES
from cabinpulse.session import reused
from cabinpulse.sources.archive import append_to_archive
from cabinpulse.sources.files import read_folder
from cabinpulse.sources.store import Commit, TableStore
from cabinpulse.sources.topics import Topic

MESSAGES = "messages"
SEEN_IDS = "seen_ids"


@dataclass(frozen=True)
class Crawl:
    """A crawl job and its output sinks.

    Each run updates the store's `messages` table, `seen_ids` table and last assigned id in a single commit.
    New messages are delivered to the archive and the topic only after that commit. An interrupted delivery
    is completed by the next run, so the two sinks are eventually consistent.
    """

    feeds: DataFrame
    scorer: Scorer
    store: TableStore
    archive: str | None = None
    topic: Topic | None = None

    def restore(self, seen_ids: DataFrame, comments: DataFrame) -> None:
        """Restore state from another crawl: import its seen ids and resume the id sequence after its comments."""
        with self.store.commit() as commit:
            commit.append(SEEN_IDS, seen_ids.select("comment_id").distinct())
            max_ids = [last_id(commit, MESSAGES), comments.agg(F.max("id")).first()[0]]
            set_last_id(
                commit,
                MESSAGES,
                max((max_id for max_id in max_ids if max_id is not None), default=0),
            )

    def run(self, responses: DataFrame) -> DataFrame:
        """Process a batch of responses and return the messages for previously unseen comments.

        A comment is marked as seen on its first occurrence, even if it was blank and produced no message.
        """
        self.deliver()
        with self.store.commit() as commit:
            if "stream" in commit.notes:
                raise ValueError(
                    f"{self.store.root.uri} belongs to a stream, whose checkpoint has the seen ids"
                )
            deduped_df = dedup_first_seen(
                extract_followed_comments(responses, self.feeds),
                "comment_id",
                ARRIVAL_ORDER,
            )
            seen_ids = commit.get(SEEN_IDS)
            with reused(
                deduped_df if seen_ids is None else exclude_seen(deduped_df, seen_ids)
            ) as new_comments:
                commit.append(
                    SEEN_IDS, new_comments.select("comment_id").hint("rebalance")
                )
                messages = self.record(commit, new_comments)
        self.deliver()
        return messages

    def seen_as_stream(self) -> DataFrame:
        """Return the store's seen ids as a streaming DataFrame that reads each file once."""
        folders = [
            folder
            for folder in self.store.snapshot().folders()
            if folder.startswith(f"{SEEN_IDS}/")
        ]
        folder_names = (
            ",".join(sorted(folder.partition("/")[2] for folder in folders)) or "none"
        )
        glob_pattern = self.store.root.path(f"{SEEN_IDS}/{{{folder_names}}}")
        return read_folder(
            self.store.spark, glob_pattern, TABLES[SEEN_IDS], streaming=True
        )

    def deliver(self) -> None:
        """Deliver the latest batch of messages to the archive and the topic, if it is still pending."""
        with self.store.commit() as commit:
            batch_id = commit.notes.pop("undelivered", None)
            if batch_id is None:
                commit.cancel()
                return
            messages = to_messages(commit.read_last_write(MESSAGES))
            if self.archive is not None:
                append_to_archive(messages, self.archive, batch_id)
            if self.topic is not None:
                self.topic.publish(messages, batch_id)

    def record(self, commit: Commit, new_comments: DataFrame) -> DataFrame:
        """Store and return the messages for new, deduplicated comments."""
        first_id = (last_id(commit, MESSAGES) or 0) + 1
        numbered_df = assign_next_ids(
            commit,
            MESSAGES,
            drop_empty_text(clean_raw_comments(new_comments)),
            ARRIVAL_ORDER,
        )
        if last_id(commit, MESSAGES) >= first_id:
            commit.notes["undelivered"] = f"{first_id:019d}-{uuid.uuid4().hex[:12]}"
        # Score last so the model runs once per message and never on duplicates.
        labelled_df = classify_sentiment(numbered_df, self.scorer).withColumnRenamed(
            "predicted", "sentiment"
        )
        return commit.append(
            MESSAGES, labelled_df.select("id", "comment_id", *COMMENT_FIELDS[1:])
        )
