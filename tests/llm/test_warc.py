import base64
import gzip
import hashlib

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from cabinpulse.llm import queries
from cabinpulse.llm.warc import (
    ByteRange,
    coalesce_ranges,
    read_index,
    read_warc,
    write_warc,
)
from tests.helpers import assert_rows, make_df, read_rows, session_settings

SCHEMA = "page_id long, url string, html string"
# Synthetic pages, including a URL and a payload that attempt WARC header injection.
PAGES = [
    (7, "http://a.example/é x", "<p>copied \U0001f600</p>"),
    (3, "http://b.example/\r\nWARC-Type: forged", "<p>copied \U0001f600</p>"),
    (None, None, "<p>copied \U0001f600</p>"),
    (4, "http://c.example/", "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"),
    (4, "http://c.example/", "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"),
    (5, "", None),
    (6, "http://d.example/", ""),
    (8, "http://e.example/", "long " * 4_000_000),
]


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_warc_round_trip_preserves_all_pages(spark, small_dir):
    payloads = {
        row["page_id"]: row["html"].encode() for row in read_rows(small_dir, "pages")
    }
    expected = [
        (page_id, len(payload), digest(payload), "response", None)
        for page_id, payload in payloads.items()
    ]
    assert_rows(queries.warc_round_trip(spark, small_dir), expected)


@pytest.mark.parametrize(
    "least, broadcast_bytes, originals",
    [(0, -1, {7: 3, None: 3, 6: 5}), (1, 1 << 20, {7: 3, None: 3})],
)
def test_edge_case_pages_round_trip_and_revisit_records_reference_smallest_id(
    spark, tmp_path, least, broadcast_bytes, originals
):
    path, expected = str(tmp_path / "with space"), []
    for page_id, url, html in PAGES:
        payload = (html or "").encode()
        record_type = "revisit" if page_id in originals else "response"
        expected.append(
            (
                page_id,
                url,
                record_type,
                originals.get(page_id),
                digest(payload),
                payload,
            )
        )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}
    ):
        write_warc(
            make_df(spark, PAGES, SCHEMA).withColumn("payload", lit(1)),
            path,
            min_revisit_bytes=least,
        )
        assert_rows(read_warc(spark, path), expected)
        assert_rows(read_warc(spark, path, "page_id = 7"), expected[:1])


def test_index_locates_valid_records_and_only_selected_records_are_read(
    spark, tmp_path
):
    pages_df = make_df(
        spark,
        [
            (page_id, f"http://a.example/{page_id}", f"page {page_id}")
            for page_id in range(9)
        ],
        SCHEMA,
    ).coalesce(1)
    write_warc(pages_df, str(tmp_path), file_bytes=1000)
    entries = read_index(spark, str(tmp_path)).orderBy("page_id").collect()
    assert len({entry.file for entry in entries}) > 1
    for entry in entries:
        archive = (tmp_path / "archives" / entry.file).read_bytes()
        assert gzip.decompress(archive).startswith(
            b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
        )
        record = gzip.decompress(
            archive[entry.offset : entry.offset + entry.length]
        ).decode()
        assert (
            f"WARC-Target-URI: {entry.url}\r\nWARC-Payload-Digest: sha1:{entry.payload_digest}\r\n"
            in record
        )
        assert record.endswith(f"\r\n\r\npage {entry.page_id}\r\n\r\n")

    # Deliberately corrupt one record and simulate a partial file left by a failed task.
    with open(tmp_path / "archives" / entries[1].file, "r+b") as archive_file:
        archive_file.seek(entries[1].offset + 20)
        archive_file.write(b"\x00" * 8)
    (tmp_path / "archives" / "part-00000-lost.warc.gz").write_bytes(b"\x1f\x8b")
    assert read_warc(spark, str(tmp_path), "page_id != 1").count() == 8
    with pytest.raises(PythonException):
        read_warc(spark, str(tmp_path)).count()
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(tmp_path))


def test_nearby_ranges_in_same_file_are_coalesced_up_to_max_read():
    a, b, c, d, e = map(
        ByteRange._make,
        [("f", 0, 9), ("f", 12, 9), ("f", 21, 9), ("f", 34, 1), ("g", 35, 1)],
    )
    assert coalesce_ranges([e, c, a, d, b], max_gap=3, max_read=25) == [
        [a, b],
        [c],
        [d],
        [e],
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_warc(make_df(spark, [], SCHEMA), str(tmp_path))
    assert read_warc(spark, str(tmp_path)).collect() == []
