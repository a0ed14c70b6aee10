"""A small dataset of edge-case rows. All names and texts are synthetic, and malformed values are intentional."""

from datetime import datetime
from itertools import cycle
from pathlib import Path

import pyarrow.parquet as pq

from cabinpulse.schemas import TABLES
from tests.helpers import arrow_table, at, make_listing_payload, encode_message

AIRLINES = [
    "ZorvaneAir",
    None,
    "",
    "Unknown",
    " ZorvaneAir",
    "Ölvair",
    "ZorvaneAir",
    "Ａir",
    "\U0001d400ir",
]
LABELS = [
    "negative",
    "positive",
    "neutral",
    "negative",
    None,
    "",
    "NEGATIVE",
    " neutral",
    "négatif",
    "negative",
]
REASONS = ["Late", None, "", "Unknown", "Lost, Found", "late ", "Late"]
TEXTS = [
    "good crew",
    "bad bad seat, good tea",
    None,
    "",
    '  "quoted", back\\slash\\',
    "#first\r\nsecond\rthird\nfourth",
    "null",
    "İstanbul café ½ 最悪 \U0001f621 don't snake_case",
    "pad " * 128 + "good",
    "\u3000 \x1f",
    "so-so " + "x" * 40_000,
]
TIMES = [
    datetime(
        2025, 3, 9, 2, 30, 4, 999_999
    ),  # This hour does not exist in New York (DST gap).
    datetime(2025, 3, 9, 2, 30, 5),
    None,
    datetime(1970, 1, 1),
    datetime(1969, 12, 31, 23, 59, 59, 500_000),
    datetime(2025, 3, 10, 23, 59, 58),
    datetime(2025, 3, 11, 0, 0, 1),
    datetime(2025, 3, 12, 0, 0, 1),
    *[at(seconds) for seconds in range(0, 161, 7)],
]

_COMMENTS = list(
    zip(range(5, 1300, 7), cycle(TIMES), cycle(AIRLINES), cycle(TEXTS), cycle(LABELS))
)
_TIMESTAMP = "2025-03-09 02:30:00"

_PAYLOADS = [
    (
        "a",
        200,
        make_listing_payload(
            ("c1", " \n ", 1741487400.75), ("c2", "good\nflight\t!", 1741487405)
        ),
    ),
    (
        "a",
        200,
        make_listing_payload(
            ("c1", "no longer blank", 1),
            ("c2", "edited", 2),
            ("c2", "good\nflight\t!", 2),
        ),
    ),
    (
        "b",
        200,
        make_listing_payload(
            ("c2", "in a second forum"),
            (None, "bad, without id"),
            ("", "empty id", -0.5),
        ),
    ),
    ("elsewhere", 200, make_listing_payload(("c3", "not followed", 5))),
    (
        "b",
        200,
        make_listing_payload(
            ("c3", "followed", 5), (None, "no id again"), ("C3", None, None)
        ),
    ),
    (
        "b",
        200,
        make_listing_payload(
            *[(f"n{i}", text, 1741000000 + i) for i, text in enumerate(TEXTS)]
        ),
    ),
    ("a", 203, make_listing_payload(("c4", "wrong status", 5))),
    ("a", None, None),
    ("a", 200, make_listing_payload(("c5", "cut off", 5))[:-1]),
    ("a", 200, make_listing_payload(("c6", "followed by junk", 5)) + "<html>"),
    *[
        ("a", 200, text)
        for text in (None, "", "<html>", "[]", "{}", '{"data": {"children": null}}')
    ],
    ("b", 200, '{"data": {"children": []}}'),
    ("b", 200, '{"data": {"children": [{"kind": "more"}, {"data": null}, null]}}'),
]

_MESSAGE_VALUES = [
    encode_message(
        id=2**40,
        event_time=_TIMESTAMP + ".123999",
        airline="A",
        text="first",
        sentiment="positive",
    ),
    encode_message(
        sentiment="positive",
        text="first",
        airline="A",
        event_time=_TIMESTAMP + ".123",
        id=2**40,
        extra={"id": 1},
    ),
    encode_message(id=1, event_time="soon", airline="A"),
    encode_message(
        id=1, event_time=_TIMESTAMP, airline="", text="", sentiment="negative"
    ),
    encode_message(id=1, event_time=_TIMESTAMP, airline="", sentiment="negative"),
    encode_message(id=5, event_time=_TIMESTAMP, text="differs from the stored row"),
    encode_message(id=-3),
    encode_message(id=2**63 - 1, event_time=None, text=TEXTS[7]),
    *[
        encode_message(id=invalid_id, event_time=_TIMESTAMP)
        for invalid_id in ("7", 7.0, 2**63, None, True)
    ],
    *[
        encode_message(id=9, event_time=invalid_time)
        for invalid_time in (
            "",
            "2025-02-30 00:00:00",
            "2025-03-09T02:30:00",
            _TIMESTAMP + "Z",
        )
    ],
    *[
        None,
        b"",
        b"null",
        b"[]",
        b'[{"id": 9}]',
        b'{"id": 9',
        b'{"id": 9} x',
        b'{"id": 9, "text": "\xff"}',
    ],
    encode_message(
        id=2**40,
        event_time=_TIMESTAMP + ".123",
        airline="A",
        text="first",
        sentiment="positive",
    ),
]

_ARCHIVE_RECORDS = [
    "id,sentiment,airline,text,event_time",
    "",
    "5,2025-03-09 02:30:04.999,ZorvaneAir,good crew,negative",
    '12,2025-03-09 02:30:05,"","bad bad seat, good tea",positive',
    f'"6",{_TIMESTAMP}, A ,"say ""hi""\r\n, \\",',
    f"6,{_TIMESTAMP},A,the id again,neutral",
    f'7,{_TIMESTAMP},A,"never closed,neutral',
    f'7,{_TIMESTAMP},A,stray " quote,neutral',
    f'7,{_TIMESTAMP},A,"closed" early,neutral',
    f"7,{_TIMESTAMP},A,four fields",
    f"7,{_TIMESTAMP},A,six,fields,",
    f" 7,{_TIMESTAMP},A,padded id,neutral",
    f"{2**63},{_TIMESTAMP},A,huge id,neutral",
    "7,,A,no time,neutral",
    f"-7,{_TIMESTAMP},,,",
]

EDGE_CASE_ROWS = {
    "history_posts": list(
        zip(
            range(2**40, 2**40 - 1300, -13),
            cycle([3, 1, 1, 7]),
            *map(cycle, (AIRLINES, LABELS, REASONS, TEXTS)),
        )
    )
    + [(-4, 7, "No valid label", "mixed", None, "good")],
    "stream_comments": _COMMENTS[::-1],
    "listing_responses": [
        (9 * n, forum, at(n), *rest) for n, (forum, *rest) in enumerate(_PAYLOADS)
    ][::-1],
    "topic_messages": [
        (3 * n, at(n), value) for n, value in enumerate(_MESSAGE_VALUES)
    ][::-1],
    "archive_lines": [(2 * n, record) for n, record in enumerate(_ARCHIVE_RECORDS)][
        ::-1
    ],
    "seen_ids": [("c2",), ("c2",), (None,), ("older",)],
    "feeds": [("a", "ZorvaneAir"), ("b", "Ölvair"), ("never polled", "ZorvaneAir")],
    "airline_names": [
        ("ZorvaneAir", "ZorvaneAir"),
        ("Ölvair", "ZorvaneAir"),
        ("", None),
        ("Silent", "Gone"),
    ],
    "token_weights": [
        ("good", -1, 0, 2),
        ("bad", 2, 0, -1),
        ("so", 0, 1, 1),
        ("最悪", 5, 0, 0),
    ],
    "token_vectors": [
        (token, [(n + 1) * (dim - 7) / 8 for dim in range(16)])
        for n, token in enumerate(["good", "bad", "so"])
    ],
    "subwords": list(
        enumerate(
            [*(bytes([byte]) for byte in range(200)), b"oo", b"go", b"goo", b"xx"],
            start=4,
        )
    ),
}


def write_tables(data_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write each table to `data_dir` as Parquet. Tables missing from `rows_by_table` are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            arrow_table(rows_by_table.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)
