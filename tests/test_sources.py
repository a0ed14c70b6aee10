"""Round-trip tests for files, topics and databases. All keys, addresses and texts are synthetic."""

import csv
import json
import shutil
from datetime import date, datetime
from itertools import product
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import spark_partition_id
from cabinpulse.queries.history import publish_posts_json
from cabinpulse.schemas import COMMENTS, POSTS
from cabinpulse.session import scratch_path, get_checkpoint_dir
from cabinpulse.sources.archive import (
    append_to_archive,
    read_archive,
    read_archive_lines,
)
from cabinpulse.sources.by_day import (
    append_comments,
    read_comments_by_day,
    write_comments_by_day,
)
from cabinpulse.sources.files import Folder
from cabinpulse.sources.listings import read_listings
from cabinpulse.sources.posts_csv import ObjectStore, read_posts_csv, write_posts_csv
from cabinpulse.sources.topics import FolderTopic, KafkaTopic, from_kafka_columns
from tests.helpers import (
    SimulatedCrash,
    assert_rows,
    at,
    make_df,
    read_rows,
    collect_sorted_rows,
    session_settings,
    stop,
)
from tests.odd_tables import TEXTS

EDGE_CASE_POSTS = [
    (n, 1, " A ", "NA", "", text)
    for n, text in enumerate([*TEXTS, "\\", '""', "\r", "\n", "a\0b"])
]
EXPECTED_POSTS = [
    tuple(None if value == "" else value for value in post) for post in EDGE_CASE_POSTS
]
SPECIAL_CHAR_TEXTS = [
    "".join(chars)
    for length in range(1, 5)
    for chars in product('a",\\ \r\n\0', repeat=length)
]
SPECIAL_CHAR_POSTS = [
    (n, 1, text, "NA", None, text) for n, text in enumerate(SPECIAL_CHAR_TEXTS)
]


def write_csv(path, columns, rows, encoding="utf-8", **dialect):
    with open(path, "w", newline="", encoding=encoding) as file:
        writer = csv.DictWriter(file, columns, extrasaction="ignore", **dialect)
        writer.writeheader()
        writer.writerows(dict(zip(POSTS.names, row, strict=True)) for row in rows)


def test_posts_round_trip_through_csv(spark, tmp_path):
    write_posts_csv(
        make_df(spark, EDGE_CASE_POSTS + SPECIAL_CHAR_POSTS, POSTS),
        str(tmp_path / "posts"),
    )
    assert_rows(
        read_posts_csv(spark, str(tmp_path / "posts"), POSTS),
        EXPECTED_POSTS + SPECIAL_CHAR_POSTS,
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_read_posts_csv_preserves_special_characters(
    spark, tmp_path, line_end, quoting
):
    write_csv(
        tmp_path / "posts.csv",
        POSTS.names,
        SPECIAL_CHAR_POSTS,
        lineterminator=line_end,
        quoting=quoting,
    )
    assert_rows(read_posts_csv(spark, str(tmp_path), POSTS), SPECIAL_CHAR_POSTS)


def test_read_posts_csv_handles_per_file_headers_and_line_endings(spark, tmp_path):
    write_csv(
        tmp_path / "crlf [1] a+b 100%.csv", POSTS.names, EDGE_CASE_POSTS, "utf-8-sig"
    )
    write_csv(
        tmp_path / "lf.csv",
        ["extra", *reversed(POSTS.names)],
        EDGE_CASE_POSTS,
        lineterminator="\n",
    )
    write_csv(
        tmp_path / "facts.csv",
        ["negativereason", "airline", "airline_sentiment"],
        EDGE_CASE_POSTS[:1],
    )
    (tmp_path / "empty.csv").touch()
    expected = [*EXPECTED_POSTS, *EXPECTED_POSTS, (None, None, " A ", "NA", None, None)]
    assert_rows(read_posts_csv(spark, str(tmp_path), POSTS), expected)


def test_types_are_inferred_only_without_a_schema(spark, tmp_path):
    write_csv(
        tmp_path / "posts.csv",
        [*POSTS.names, "extra"],
        [(1, 1, "007", "neutral", "", "x")],
    )
    assert read_posts_csv(spark, str(tmp_path), POSTS).first()["airline"] == "007"
    inferred = read_posts_csv(spark, str(tmp_path / "posts.csv"))
    assert (inferred.first()["airline"], inferred.columns[-1]) == (7, "extra")


@pytest.mark.parametrize("range_bytes", [61, 4096])
def test_multiline_csv_file_is_split_across_partitions(spark, tmp_path, range_bytes):
    posts = [
        *SPECIAL_CHAR_POSTS,
        (-1, 1, "A", "neutral", None, '7,1,"looks",like,a,post\r\n' * 500),
    ]
    write_csv(tmp_path / "posts.csv", POSTS.names, posts)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": range_bytes}):
        df = read_posts_csv(spark, str(tmp_path), POSTS)
    assert df.select(spark_partition_id()).distinct().count() > 5
    assert_rows(df, posts)


@pytest.mark.parametrize("missing", ["airline", "negativereason"])
def test_missing_required_column_fails_fast_with_file_name(spark, tmp_path, missing):
    write_csv(tmp_path / "good.csv", POSTS.names, EDGE_CASE_POSTS)
    write_csv(
        tmp_path / "short.csv",
        [name for name in POSTS.names if name != missing],
        EDGE_CASE_POSTS,
    )
    with pytest.raises(ValueError, match=r"short\.csv"):
        read_posts_csv(spark, str(tmp_path), POSTS)


def test_object_store_builds_s3a_options_from_settings(spark, tmp_path):
    store = ObjectStore(
        "http://store.invalid:9000",
        "made-up-key",
        "made-up-secret",
        path_style=True,
        tls=False,
    )
    assert store.options() == {
        "fs.s3a.endpoint": "http://store.invalid:9000",
        "fs.s3a.path.style.access": "true",
        "fs.s3a.connection.ssl.enabled": "false",
        "fs.s3a.aws.credentials.provider": "org.apache.hadoop.fs.s3a.SimpleAWSCredentialsProvider",
        "fs.s3a.access.key": "made-up-key",
        "fs.s3a.secret.key": "made-up-secret",
    }
    assert "made-up-secret" not in repr(store)
    assert "fs.s3a.access.key" not in ObjectStore("store.invalid").options()
    with pytest.raises(ValueError, match="both"):
        ObjectStore("store.invalid", "made-up-key").options()

    write_csv(tmp_path / "posts.csv", POSTS.names, EDGE_CASE_POSTS)
    assert_rows(
        read_posts_csv(spark, str(tmp_path), POSTS, object_store=store), EXPECTED_POSTS
    )


def test_listings_are_read_from_json_lines_with_the_declared_schema(spark, tmp_path):
    poll = {
        "fetch_id": 1,
        "subreddit": "a",
        "fetched_at": "2025-03-03T12:00:01.5",
        "status": 200,
        "payload": "{}",
    }
    (tmp_path / "polls.json").write_text(json.dumps(poll | {"extra": 1}))
    assert_rows(
        read_listings(spark, str(tmp_path), file_format="json"),
        [(1, "a", at(1.5), 200, "{}")],
    )


def test_archive_stores_plain_csv_and_is_append_only(spark, tmp_path):
    def read_part_files():
        return {path: path.read_bytes() for path in tmp_path.rglob("part-*")}

    first_batch = make_df(
        spark,
        [(1, at(0.9), " é ", 'a "b",\r\\', ""), (2, None, None, "#", "x")],
        COMMENTS,
    )
    append_to_archive(first_batch.coalesce(1), str(tmp_path))
    initial_files = read_part_files()
    assert list(initial_files.values()) == [
        '1,2025-03-03 12:00:00, é ,"a ""b"",\r\\",\n2,,,#,x\n'.encode()
    ]

    for _ in range(2):
        append_to_archive(
            make_df(spark, [(3,)], COMMENTS), str(tmp_path), part="offered-twice"
        )
    assert initial_files.items() < read_part_files().items()
    assert [
        content
        for path, content in read_part_files().items()
        if path not in initial_files
    ] == [b"3,,,,\n"]


def test_comments_round_trip_through_archive(spark, tmp_path):
    comments = [
        (n, at(n), text, text, text) for n, text in enumerate(SPECIAL_CHAR_TEXTS)
    ]
    append_to_archive(make_df(spark, comments, COMMENTS), str(tmp_path))
    assert_rows(read_archive(spark, str(tmp_path)), comments)


def test_unclosed_quote_does_not_consume_next_archive_line(spark, tmp_path):
    (tmp_path / "archive.csv").write_bytes(
        b'1,"open\r\n\r\n2,"inner\rreturn"\r\n3,last'
    )
    expected = ['1,"open', "", '2,"inner\rreturn"', "3,last"]
    assert_rows(read_archive_lines(spark, str(tmp_path)), enumerate(expected, 1))


def test_date_partition_is_read_and_written_without_touching_other_partitions(
    spark, store
):
    def list_other_partition_files():
        return {
            file
            for file in read_comments_by_day(store).inputFiles()
            if str(day) not in file
        }

    day = date(2025, 3, 4)
    for _ in range(2):
        write_comments_by_day(
            make_df(spark, [(1, at(0)), (2, at(86400)), (3, None)], COMMENTS), store
        )
    initial_files = list_other_partition_files()

    write_comments_by_day(make_df(spark, [(4, at(86401))], COMMENTS), store)
    assert list_other_partition_files() == initial_files
    assert_rows(read_comments_by_day(store).select("id"), [(1,), (3,), (4,)])
    assert_rows(read_comments_by_day(store, last=day).select("id"), [(1,), (4,)])
    partition_df = read_comments_by_day(store, day, day)
    assert_rows(partition_df.select("id", "event_date"), [(4, day)])
    assert len(partition_df.inputFiles()) == 1

    with store.commit() as commit:
        append_comments(commit, make_df(spark, [(5, at(86402))], COMMENTS))
    assert list_other_partition_files() == initial_files
    assert_rows(read_comments_by_day(store, day, day).select("id"), [(4,), (5,)])


@pytest.mark.parametrize("step", ["write_bytes", "read_bytes"])
def test_archive_part_is_invisible_after_crash_and_written_once_on_retry(
    spark, tmp_path, monkeypatch, step
):
    comments = make_df(spark, [(1,), (2,), (3,)], COMMENTS)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Folder, step, stop)
        append_to_archive(comments, str(tmp_path), "part")
    assert read_archive(spark, str(tmp_path)).isEmpty()
    append_to_archive(comments, str(tmp_path), "part")
    assert_rows(read_archive(spark, str(tmp_path)), collect_sorted_rows(comments))


def test_retry_completes_partially_moved_archive_part(spark, tmp_path, monkeypatch):
    comments = make_df(spark, [(1,), (2,), (3,)], COMMENTS).repartition(3)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Folder, "read_bytes", stop)
        append_to_archive(comments, str(tmp_path), "part")
    (tmp_path / "part").mkdir()
    shutil.copy(min(tmp_path.rglob("part-*.txt")), tmp_path / "part")
    append_to_archive(comments, str(tmp_path), "part")
    assert_rows(read_archive(spark, str(tmp_path)), collect_sorted_rows(comments))


def test_published_posts_decode_to_source_rows(spark, odd_dir):
    published = {
        row.pop("post_id"): row
        for row in publish_posts_json(spark, odd_dir).toArrow().to_pylist()
    }
    posts = read_rows(odd_dir, "history_posts")
    assert len(published) == len(posts)
    for post in posts:
        row = published[post["post_id"]]
        assert json.loads(row.pop("value")) == post
        assert row.pop("members") == 6
        assert row | {"post_id": post["post_id"]} == post


def test_folder_topic_offsets_increase_across_published_batches(spark, tmp_path):
    topic = FolderTopic(str(tmp_path))
    topic.publish(spark.range(0, 3, numPartitions=1))
    for _ in range(2):
        topic.publish(spark.range(3, 5, numPartitions=1), part="offered-twice")
    assert [
        json.loads(record[2])["id"] for record in collect_sorted_rows(topic.read(spark))
    ] == [0, 1, 2, 3, 4]


def test_kafka_topic_defaults_to_latest_offset_and_uses_utc_timestamps(spark):
    topic = KafkaTopic(
        "broker.invalid:9092", "comments", options={"kafka.security.protocol": "SSL"}
    )
    common_options = {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "kafka.security.protocol": "SSL",
    }
    assert topic.source_options() == common_options | {
        "subscribe": "comments",
        "startingOffsets": "latest",
    }
    rate_limited = KafkaTopic(
        "broker.invalid:9092", "comments", batch_limit=50
    ).source_options(from_earliest=True)
    assert (rate_limited["startingOffsets"], rate_limited["maxOffsetsPerTrigger"]) == (
        "earliest",
        "50",
    )
    assert topic.sink_options() == common_options | {"topic": "comments"}

    kafka_df = spark.sql(
        "SELECT 7L AS offset, TIMESTAMP '2025-03-09 02:30:00Z' AS timestamp, X'7b7d' AS value, 2 AS partition"
    )
    assert_rows(
        from_kafka_columns(kafka_df), [(7, datetime(2025, 3, 9, 2, 30), b"{}", 2)]
    )


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert scratch_path(spark, "job").startswith(spark.conf.get("spark.checkpoint.dir"))
    assert scratch_path(spark, "job") != scratch_path(spark, "job")


def test_checkpoint_dir_is_required_on_a_cluster():
    yarn_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match=r"spark\.checkpoint\.dir"):
        get_checkpoint_dir(yarn_session)
