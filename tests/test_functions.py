"""Tests for column expressions against their Python equivalents. Malformed inputs are synthetic."""

import csv
import io
import json
from datetime import datetime, timedelta

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from cabinpulse.functions import labels, text, times
from cabinpulse.functions.csv_codec import csv_fields, csv_record
from cabinpulse.functions.json_codec import (
    decode_message,
    encode_json,
    parse_json_object,
)
from cabinpulse.ml.arrays import split_tokens
from cabinpulse.operators.trends import with_time_bucket
from tests.helpers import make_df, encode_message, tokens_of

EPOCH = datetime(1970, 1, 1)
ALPHABET = (
    "aZ9_'\",\\# \t\n\r\x00\x0b\x1c\x1f\x85\xa0 \u200b \u3000é\u0301½最\U0001f621"
)
TEXTS = st.lists(st.text(ALPHABET, max_size=12), min_size=60, max_size=60)
hypothesis_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def apply(spark, column_fn, values, data_type="string"):
    df = make_df(spark, [(value,) for value in values], f"x {data_type}")
    return df.select(column_fn(col("x"))).toArrow()[0].to_pylist()


@hypothesis_settings
@given(TEXTS)
def test_clean_text_strips_whitespace_and_replaces_newlines(spark, texts):
    assert apply(spark, text.clean_text, texts) == [
        value.strip().replace("\n", " ") for value in texts
    ]


@hypothesis_settings
@given(TEXTS)
def test_spark_and_arrow_tokenizers_extract_alphanumeric_tokens(spark, texts):
    expected = [tokens_of(value) for value in texts]
    assert apply(spark, text.word_tokens, texts) == expected
    sliced = pa.array(["left out", None, *texts]).slice(1)
    assert [tokens or [] for tokens in split_tokens(sliced).to_pylist()] == [
        [],
        *expected,
    ]


def test_split_tokens_returns_nulls_for_batch_without_text():
    assert split_tokens(pa.array([None, ""], pa.string())).to_pylist() == [None, None]
    assert split_tokens(pa.array([None], pa.large_string())).to_pylist() == [None]


def test_display_labels_are_capitalised_and_untrimmed(spark):
    raw_labels = ["very POSITIVE", " neutral", "élan", "", None]
    display_labels = apply(
        spark, lambda label: text.display_label(text.or_unknown(label)), raw_labels
    )
    assert display_labels == ["Very positive", " neutral", "Élan", "Unknown", "Unknown"]


@hypothesis_settings
@given(
    st.lists(st.datetimes(datetime(1900, 1, 1), datetime(2100, 1, 1)), max_size=40),
    st.integers(1, 90_000),
)
def test_timestamps_are_floored_to_epoch_aligned_buckets(spark, timestamps, seconds):
    timestamps = [
        *timestamps,
        datetime(2025, 3, 9, 2, 30),
        datetime(1969, 12, 31, 23, 59, 59, 1),
    ]
    expected = [ts - (ts - EPOCH) % timedelta(seconds=seconds) for ts in timestamps]
    assert (
        apply(
            spark,
            lambda ts: times.time_bucket(ts, seconds),
            timestamps,
            "timestamp_ntz",
        )
        == expected
    )
    df = make_df(
        spark, [(ts,) for ts in [*timestamps, None]], "event_time timestamp_ntz"
    )
    assert (
        with_time_bucket(df, seconds).toArrow()["time_bucket"].to_pylist() == expected
    )
    assert (
        apply(
            spark,
            lambda ts: times.from_instant(times.to_instant(ts)),
            timestamps,
            "timestamp_ntz",
        )
        == timestamps
    )


@pytest.mark.parametrize("width", [0, -5, 2.5])
def test_time_bucket_requires_positive_integer_width(spark, width):
    with pytest.raises(ValueError, match="bucket width"):
        times.time_bucket("event_time", width)


def test_epoch_seconds_are_floored_and_formatted_in_utc(spark):
    formatted = apply(
        spark, times.format_epoch, [0.0, 1741487400.99, -0.5, 1e30, None], "double"
    )
    assert formatted == [
        "1970-01-01 00:00:00",
        "2025-03-09 02:30:00",
        "1969-12-31 23:59:59",
        None,
        None,
    ]


def test_parse_time_truncates_to_milliseconds_and_returns_null_for_invalid_input(spark):
    assert apply(
        spark,
        times.parse_time,
        ["2024-02-29 23:59:59.9999999999", "2025-03-09 02:30:00.5"],
    ) == [
        datetime(2024, 2, 29, 23, 59, 59, 999_000),
        datetime(2025, 3, 9, 2, 30, 0, 500_000),
    ]
    bad_times = [
        "24:00:00",
        "12:60:00",
        "23:59:60",
        "1:00:00",
        "12:00",
        "12:00:00.",
        "12:00:00 ",
        "12:00:00\n",
    ]
    invalid = [
        "2025-02-29 00:00:00",
        "0000-01-01 00:00:00",
        "now",
        *[f"2025-03-09 {time}" for time in bad_times],
    ]
    assert apply(spark, times.parse_time, invalid) == [None] * len(invalid)


def test_argmax_breaks_ties_by_lowest_index_and_unknown_classes_are_neutral(spark):
    assert apply(
        spark, labels.argmax_class, [[1, 3, 3], [0, 0, 0], None], "array<int>"
    ) == [1, 0, None]
    class_labels = apply(spark, labels.class_label, [0, 1, 2, 7, -1, None], "int")
    assert class_labels == [
        "negative",
        "neutral",
        "positive",
        "neutral",
        "neutral",
        "neutral",
    ]


def test_sentiment_weight_requires_exact_label_match(spark):
    raw_labels = ["positive", "neutral", "negative", "Positive", "", None]
    assert apply(spark, labels.sentiment_weight, raw_labels) == [
        1.0,
        0.5,
        0.0,
        None,
        None,
        None,
    ]


def is_json_object(document):
    try:
        return isinstance(json.loads(document, parse_constant=int), dict)
    except ValueError:
        return False


def test_parse_json_object_accepts_only_a_single_valid_object(spark):
    valid = '{"a": "x\\u00e9\\"", "b": [1.5e3, {"c": null}], "d": true}'
    positions = range(len(valid) + 1)
    documents = [
        *(valid[:pos] for pos in positions),
        *(valid[:pos] + valid[pos + 1 :] for pos in positions),
        *(
            valid[:pos] + char + valid[pos:]
            for pos in positions
            for char in "\"\\,}]{0 \t'"
        ),
        '{"_end": [1], "corrupt": "no", "items": 2}',
        *[
            "{'a': 'x'}",
            '{"b": NaN}',
            "{},{}",
            "{}]}",
            '{},{"_end":0}]}',
            "[{}]",
            "null",
            "\ufeff{}",
            "{} // no",
        ],
    ]
    accepted = apply(
        spark,
        lambda document: parse_json_object(document, "a: string").isNotNull(),
        documents,
    )
    assert [
        d for d, ok in zip(documents, accepted, strict=True) if ok != is_json_object(d)
    ] == []


def test_decode_message_reports_first_validation_error_and_keeps_valid_fields(spark):
    values = [
        encode_message(id="1", event_time="soon", text="kept"),
        encode_message(id=1, event_time="soon"),
        b'{"id": 1,',
    ]
    decoded = apply(spark, decode_message, values, "binary")
    assert [
        (message["verdict"], message["id"], message["text"]) for message in decoded
    ] == [
        ("bad_id", None, "kept"),
        ("bad_time", 1, None),
        ("bad_json", None, None),
    ]


def test_nulls_and_nans_are_encoded_as_explicit_nulls(spark):
    nan = float("nan")
    row = (
        nan,
        "",
        None,
        [1.5, nan],
        {"inner": nan},
        [("k", nan)],
        datetime(2025, 3, 9, 2, 30, 0, 1),
    )
    schema = (
        "`a.b` double, empty string, absent string, list array<float>, nested struct<inner: double>, "
        "pairs map<string, double>, time timestamp_ntz"
    )
    df = make_df(spark, [row], schema)
    assert json.loads(df.select(encode_json(df.schema)).first()[0]) == {
        "a.b": None,
        "empty": "",
        "absent": None,
        "list": [1.5, None],
        "nested": {"inner": None},
        "pairs": {"k": None},
        "time": "2025-03-09 02:30:00.000001",
    }


@hypothesis_settings
@given(TEXTS)
def test_csv_records_match_python_csv_writer_and_round_trip(spark, texts):
    def reference_csv_record(value):
        buffer = io.StringIO()
        csv.writer(buffer).writerow([value, None, value])
        return buffer.getvalue().removesuffix("\r\n")

    records = apply(spark, lambda value: csv_record(value, lit(None), value), texts)
    assert records == [reference_csv_record(value) for value in texts]
    fields = apply(spark, lambda record: csv_fields(record, 3), records)
    assert fields == [[value or None, None, value or None] for value in texts]


def test_large_quoted_field_does_not_overflow_the_stack(spark):
    quoted = '"' + 'a""' * 100_000
    fields = apply(
        spark, lambda record: csv_fields(record, 2), [f'1,{quoted}"', f"1,{quoted}"]
    )
    assert fields == [["1", 'a"' * 100_000], None]
