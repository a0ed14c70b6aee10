"""Tests for secret scanning and redaction. All credentials in this file are fake."""

import hashlib
import random
import re
from dataclasses import replace

from pyspark.sql.functions import lit

from cabinpulse.llm import queries
from cabinpulse.llm.secret_scan import (
    SECRET_PATTERNS,
    STRONG_PATTERNS,
    redact_secrets,
    scan_secrets,
)
from tests.helpers import assert_rows, final_plan, make_df, read_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by,
    generate_prose,
)

ACCESS = "AKIA" + "MADEUP00" * 2
KEY = "MadeUp/Key+" * 3 + "ForTest"
STRONG_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def strong_spans(text, whole_matches=False):
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in STRONG_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_detected_secrets(spark, texts, **options):
    rows = collect_sorted_by(scan_secrets(documents(spark, texts), **options))
    return [
        [
            (span["kind"], row["text"][span["start"] : span["end"]])
            for span in row["secrets"]
        ]
        for row in rows
    ]


def test_secret_findings_match_reference_regexes_without_python_udfs(spark, medium_dir):
    expected = []
    for row in read_rows(medium_dir, "documents"):
        spans = strong_spans(row["text"], whole_matches=True)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [sum(span[0] == kind for span in spans) for kind, *_ in STRONG_RULES]
        expected.append(
            (
                row["doc_id"],
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
            )
        )
    findings_df = queries.secret_findings(spark, medium_dir)
    assert_rows(findings_df.drop("spans"), expected)
    assert not re.search("Python|Arrow|Pandas", final_plan(findings_df))


def test_assignment_findings_start_at_key_name(spark, tmp_path):
    # These credentials are fake.
    cases = [
        (None, (0, 0, 0), "", ""),
        ("password = short", (0, 0, 0), "", ""),
        (
            f'\U0001f600 "API_key": "{ACCESS}"',
            (1, 1, 0),
            "assign:3:34,access:14:34",
            "",
        ),
        (
            f"token={'0a' * 12} user=ann",
            (1, 0, 1),
            "assign:0:30,hex:6:30",
            ",login:36:39",
        ),
        (f"{'0' * 23}apikey=madeup", (1, 0, 1), "hex:0:24,assign:23:36", ""),
    ]
    documents(spark, [text for text, *_ in cases]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = [
        (doc_id, *counts, hashlib.sha256(strong.encode()).hexdigest(), strong + weak)
        for doc_id, (_, counts, strong, weak) in enumerate(cases)
    ]
    assert_rows(queries.secret_findings(spark, str(tmp_path)), expected)


def test_strong_spans_match_reference_for_edge_case_texts(spark):
    fragments = [
        "token",
        "API_key",
        "paſſwd",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "abcdef012345",
        "AKIA",
        "Z9" * 4,
        "\U0001f600",
    ]
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "token=token: abcdefg",
        *("".join(rng.choices(fragments, k=60)) for _ in range(300)),
    ]
    rows = collect_sorted_by(
        scan_secrets(
            documents(spark, texts).withColumn("secrets", lit(0)), STRONG_PATTERNS
        )
    )
    assert [[tuple(span.values()) for span in row["secrets"]] for row in rows] == list(
        map(strong_spans, texts)
    )


def test_prefilter_hints_do_not_drop_findings(spark):
    fragments = [
        "Pwd",
        "pin",
        "passphrase",
        "secret_key",
        "user",
        "=",
        ":",
        "://",
        "@",
        "'",
        " ",
        "\n",
        "x",
        KEY[:16],
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=9)) for _ in range(20_000)]
    texts += [f"{'é' * offset}{ACCESS}" for offset in range(45)] + [
        generate_prose(300_000) + ACCESS
    ]
    detected = collect_detected_secrets(spark, texts)
    assert detected == collect_detected_secrets(
        spark, texts, kinds=[replace(pattern, hint="") for pattern in SECRET_PATTERNS]
    )
    assert {kind for spans in detected for kind, _ in spans} >= {
        "access",
        "password",
        "url_password",
        "key",
    }


def test_weak_matches_are_reported_only_near_complementary_matches(spark):
    cases = {
        f"see {KEY} there": [],
        f"{ACCESS} and {KEY}": [("access", ACCESS), ("key", KEY)],
        f"{ACCESS}\n \n{KEY}": [("access", ACCESS)],
        f"https://files.example/?id={KEY}": [],
        "user=ann host=db.example": [],
        "pin: 1234": [],
        "[a]\nuser=ann\n[b]\npwd=x!y\n": [],
        "Server=db.test:54;Uid=ann;Pwd=x!y;": [
            ("endpoint", "db.test:54"),
            ("login", "ann"),
            ("password", "x!y"),
        ],
        "db://ann:x!y@db.example/a": [
            ("url_login", "ann"),
            ("url_password", "x!y"),
            ("endpoint", "db.example"),
        ],
        "login: ann\npassword: madeup1": [("login", "ann"), ("assign", "madeup1")],
        "user=ann password=${PASSWORD}": [],
    }
    assert collect_detected_secrets(spark, list(cases)) == list(cases.values())


def test_proximity_limit_is_exact_across_bin_boundaries(spark):
    layouts = [
        (offset, gap, order)
        for offset in range(0, 45, 3)
        for gap in (19, 20, 21, 39)
        for order in (1, -1)
    ]
    parts = ["uid=a", "pin=1"]
    texts = [
        " " * offset + "".join(part.ljust(gap) for part in parts[::order])
        for offset, gap, order in layouts
    ]
    assert list(map(len, collect_detected_secrets(spark, texts, reach=20))) == [
        2 * (gap <= 20) for _, gap, _ in layouts
    ]


def test_credential_parts_separated_by_long_token_are_all_redacted(spark):
    def format_aws_profile(values, order):
        names = ["aws_access_key_id", "aws_session_token", "aws_secret_access_key"]
        return "\n".join(
            [f"{name}={value}" for name, value in zip(names, values)][::order]
        )

    # These credentials are fake.
    layouts = [
        (token, order)
        for token in ("madeup00" * 100, "madeup00" * 5000)
        for order in (1, -1)
    ]
    texts = [
        format_aws_profile([ACCESS, token, KEY], order) for token, order in layouts
    ]
    unrelated_text = f"{' word' * 100} {KEY}"
    rows = collect_sorted_by(
        redact_secrets(
            documents(spark, [text + unrelated_text for text in texts]), placeholder="#"
        )
    )
    assert [row["text"] for row in rows] == [
        format_aws_profile("###", order) + unrelated_text for _, order in layouts
    ]


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    filler = generate_prose(2000) + " \U0001f600 "
    hex_secret = "0123456789abcdef" * 2
    cases = {
        None: None,
        "": "",
        filler: filler,
        hex_secret: "#",
        f'é token = "{hex_secret}-x" {ACCESS}{hex_secret}.': 'é token = "#" #.',
        f"{filler}{ACCESS} {filler}secret=madeup1": f"{filler}# {filler}secret=#",
        "uid=a pin=1 " * 5000: "uid=# pin=# " * 5000,
    }
    docs_df = make_df(
        spark,
        [(None, text, "mine") for text in cases] * 2,
        "doc_id long, text string, _doc string",
    )
    assert_rows(
        redact_secrets(docs_df, placeholder="#"),
        [(None, text, "mine") for text in cases.values()] * 2,
    )


def test_empty_input_returns_no_rows(spark):
    assert redact_secrets(documents(spark, [])).collect() == []
