"""Indexed WARC 1.1 archives, written in parallel and read by byte range to avoid full scans.

A collection is a directory containing `archives/*.warc.gz`, with one gzip member per record, and a Parquet `index`
of record locations. Each task attempt writes uniquely named files, and Spark commits index entries only for
successful attempts. Losing an executor can therefore leave orphaned files, but never an incorrect record.
"""

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cabinpulse.ml.arrays import slice_by_size
from cabinpulse.operators.joins import look_up
from cabinpulse.operators.sizing import get_target_parallelism
from cabinpulse.session import materialize
from cabinpulse.sources.files import Folder, get_arrow_filesystem

_METADATA_FIELDS = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "record_type": pa.string(),
    "refers_to": pa.int64(),
    "payload_digest": pa.string(),
}
_RECORD_SCHEMA = pa.schema(_METADATA_FIELDS | {"payload": pa.binary()})
_INDEX_SCHEMA = pa.schema(
    _METADATA_FIELDS
    | {
        "payload_bytes": pa.int64(),
        "record_id": pa.string(),
        "original_id": pa.string(),
    }
    | {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
)
# Standard WARC profile for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_PUNCTUATION = "%!#$&'()*+,/:;=?@[]"
_BLANK_LINE = b"\r\n\r\n"
_ROWS_PER_BATCH = 1024
_BYTES_PER_BATCH = 16 << 20


class ByteRange(NamedTuple):
    file: str
    offset: int
    length: int


def _digest(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def _record_id(*key_parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts))}>"


def _target_uri(url: str | None) -> str:
    return quote(url, _URL_PUNCTUATION) if url else "about:blank"


def _member(fields: dict[str, object], block: bytes) -> bytes:
    headers = {name: value for name, value in fields.items() if value is not None} | {
        "Content-Length": len(block)
    }
    header_text = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items())]
    )
    return gzip.compress(
        b"".join([header_text.encode(), _BLANK_LINE, block, _BLANK_LINE]),
        compresslevel=4,
        mtime=0,
    )


def _file_header(name: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(name),
        "WARC-Date": date,
        "WARC-Filename": name,
    }
    warcinfo = b"software: cabinpulse\r\nformat: WARC File Format 1.1\r\n"
    return _member(fields | {"Content-Type": "application/warc-fields"}, warcinfo)


def _page_record(page: dict, date: str) -> tuple[bytes, dict]:
    """Serialize a page and return its gzip member and index entry, without the location fields."""
    payload = page["payload"]
    digest = _digest(page["payload"])
    entry = {
        "page_id": page["page_id"],
        "url": page["url"],
        "record_type": "revisit" if page["is_revisit"] else "response",
        "payload_digest": digest,
        "payload_bytes": len(payload),
        "record_id": _record_id(page["page_id"], page["url"], digest, date),
    }
    fields = {
        "WARC-Type": entry["record_type"],
        "WARC-Record-ID": entry["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if not page["is_revisit"]:
        return _member(fields, http_header + payload), entry
    original_id = _record_id(page["first_id"], page["first_url"], digest, date)
    fields |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": original_id,
        "WARC-Refers-To-Target-URI": _target_uri(page["first_url"]),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": page["first_id"],
    }
    return _member(fields, http_header), entry | {
        "refers_to": page["first_id"],
        "original_id": original_id,
    }


def _write_files(
    batches: Iterator[pa.RecordBatch], uri: str, date: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    fs, archive_dir = get_arrow_filesystem(uri)
    records = (
        _page_record(page, date) for batch in batches for page in batch.to_pylist()
    )
    for first_record in records:
        filename = (
            f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
        )
        entries = []
        with fs.open_output_stream(
            f"{archive_dir}/{filename}", compression=None, buffer_size=1 << 20
        ) as archive:
            offset = archive.write(_file_header(filename, date))
            for member, entry in chain([first_record], records):
                entries.append(
                    entry | {"file": filename, "offset": offset, "length": len(member)}
                )
                offset += archive.write(member)
                if len(entries) == _ROWS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(entries, _INDEX_SCHEMA)
                    entries = []
                if offset >= file_bytes:
                    break
        yield pa.RecordBatch.from_pylist(entries, _INDEX_SCHEMA)


def _mark_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Flag duplicate payloads as revisits, shuffling only hashes. Uses SHA-256, as SHA-1 is not collision-resistant."""
    hashed_df = pages.withColumn("content", unhex(sha2("payload", 256)))
    original = F.min(struct(isnull("page_id"), "page_id", "url"))
    duplicates_df = (
        hashed_df.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            original["page_id"].alias("first_id"),
            original["url"].alias("first_url"),
            count("*").alias("copies"),
        )
        .where("copies > 1")
    )
    joined_df = look_up(
        hashed_df,
        materialize(duplicates_df),
        "content",
        spread_by=struct("page_id", "url"),
    )
    is_revisit = expr(
        "copies IS NOT NULL AND NOT (page_id <=> first_id AND url <=> first_url)"
    )
    return joined_df.withColumn("is_revisit", is_revisit).drop("content", "copies")


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    file_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
) -> None:
    """Write a collection with one record per (`page_id`, `url`, `html`) row. Fails if one already exists at `path`.

    Payloads of at least `min_revisit_bytes` are deduplicated: the first page by ID (nulls last) and then URL is
    written as a response, as are exact duplicates of that row, and the rest as revisits. Null HTML becomes an empty
    payload. The target URI is the percent-encoded URL, or `about:blank` if missing; the index keeps the original URL.
    Other columns are ignored, and empty input produces an empty index. Files roll over once they reach `file_bytes`.
    """
    folder = Folder(pages.sparkSession, path)
    if folder.exists("index"):
        raise FileExistsError(f"{path} already holds a collection")
    folder.create("archives")
    uri = folder.full_uri("archives")
    date = f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    payloads_df = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8(col("url").cast("string")).alias("url"),
        coalesce(col("html").cast("binary"), lit(b"")).alias("payload"),
    )
    index_df = _mark_revisits(payloads_df, min_revisit_bytes).mapInArrow(
        lambda batches: _write_files(batches, uri, date, file_bytes),
        from_arrow_schema(_INDEX_SCHEMA),
    )
    index_df.write.parquet(folder.path("index"))


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the index: one row per record with its `file`, `offset`, `length`, `url`, `payload_digest`, etc."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        Folder(spark, path).path("index")
    )


def coalesce_ranges(
    ranges: Iterable[ByteRange], max_gap: int, max_read: int = _BYTES_PER_BATCH
) -> list[list[ByteRange]]:
    """Sort byte ranges and group them into reads of at most `max_read` bytes, with no gap larger than `max_gap`."""
    groups: list[list[ByteRange]] = []
    for byte_range in sorted(ranges):
        group = groups[-1] if groups else None
        if (
            group
            and group[0].file == byte_range.file
            and byte_range.offset - (group[-1].offset + group[-1].length) <= max_gap
            and byte_range.offset + byte_range.length - group[0].offset <= max_read
        ):
            group.append(byte_range)
        else:
            groups.append([byte_range])
    return groups


def _fetch_ranges(
    uri: str, ranges: set[ByteRange], max_gap: int
) -> Iterator[tuple[ByteRange, tuple[dict[str, str], bytes]]]:
    """Yield each byte range with the header fields and stored payload of its record."""
    fs, archive_dir = get_arrow_filesystem(uri)
    for filename, groups in groupby(
        coalesce_ranges(ranges, max_gap), key=lambda group: group[0].file
    ):
        with fs.open_input_file(f"{archive_dir}/{filename}") as archive:
            for group in groups:
                start = group[0].offset
                data = archive.read_at(
                    group[-1].offset + group[-1].length - start, start
                )
                for byte_range in group:
                    record = gzip.decompress(
                        data[
                            byte_range.offset
                            - start : byte_range.offset
                            - start
                            + byte_range.length
                        ]
                    )
                    header, _, body = record.partition(_BLANK_LINE)
                    fields = dict(
                        line.split(": ", 1)
                        for line in header.decode().split("\r\n")[1:]
                    )
                    yield byte_range, (
                        fields,
                        body[: int(fields["Content-Length"])].partition(_BLANK_LINE)[2],
                    )


def _read_records(
    batches: Iterator[pa.RecordBatch], uri: str, max_gap: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_by_size(batch["payload_bytes"].to_numpy(), _BYTES_PER_BATCH):
            urls, record_ranges, payload_ranges = (
                batch[name][chunk].to_pylist() for name in ("url", "own", "holder")
            )
            record_ranges, payload_ranges = (
                [ByteRange(**loc) for loc in locs]
                for locs in (record_ranges, payload_ranges)
            )
            fetched = dict(
                _fetch_ranges(uri, {*record_ranges, *payload_ranges}, max_gap)
            )
            records = []
            for url, record_range, payload_range in zip(
                urls, record_ranges, payload_ranges, strict=True
            ):
                fields, payload = fetched[record_range][0], fetched[payload_range][1]
                digest = _digest(payload)
                if fields["WARC-Payload-Digest"] != f"sha1:{digest}":
                    raise ValueError(
                        f"the payload of the record at {record_range} does not match its digest"
                    )
                page_id, refers_to = (
                    int(fields[name]) if name in fields else None
                    for name in ("Page-ID", "Refers-To-Page-ID")
                )
                records.append(
                    (page_id, url, fields["WARC-Type"], refers_to, digest, payload)
                )
            yield pa.record_batch(
                list(zip(*records, strict=True)), schema=_RECORD_SCHEMA
            )


def read_warc(
    spark: SparkSession, path: str, where: Column | str = "true", max_gap: int = 1 << 16
) -> DataFrame:
    """Read records whose index entries match `where`, fetching only their byte ranges and gaps of up to `max_gap`.

    Returns `page_id`, `url`, `record_type`, `refers_to`, `payload_digest` and the full `payload`. A revisit's payload
    is read from the original response, even if `where` excludes that response. A digest mismatch fails the job.
    """
    index_df = read_index(spark, path)
    range_cols = ByteRange._fields
    selected_df = index_df.where(where)
    originals_df = (
        index_df.select(
            col("record_id").alias("original_id"),
            *(col(name).alias(f"at_{name}") for name in range_cols),
        )
        .join(selected_df.select("original_id").distinct(), "original_id", "left_semi")
        .dropDuplicates(["original_id"])
    )
    requests_df = look_up(
        selected_df,
        materialize(originals_df),
        "original_id",
        spread_by=struct("file", "offset"),
    ).select(
        "url",
        "payload_bytes",
        struct(*range_cols).alias("own"),
        struct(
            *(coalesce(f"at_{name}", name).alias(name) for name in range_cols)
        ).alias("holder"),
    )
    # Partition by record location, not payload location, to avoid skew from heavily duplicated payloads.
    sorted_df = requests_df.repartitionByRange(
        get_target_parallelism(index_df), "own"
    ).sortWithinPartitions("own")
    uri = Folder(spark, path).full_uri("archives")
    return sorted_df.mapInArrow(
        lambda batches: _read_records(batches, uri, max_gap),
        from_arrow_schema(_RECORD_SCHEMA),
    )
