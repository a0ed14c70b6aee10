"""Test queries on a small synthetic dataset against hand-calculated results."""

from datetime import date, datetime

import pytest

from cabinpulse.queries import archive, history, listings, live, messages, models
from tests.helpers import assert_rows, at, make_listing_payload, encode_message
from tests.odd_tables import write_tables

SECONDS_PER_DAY = 86400
ROWS = {
    "history_posts": [
        (1, 1, "B", "positive", None, "fine"),
        (2, 1, "B", "negative", "Late", "Late late bag"),
        (3, 1, "B", "negative", "Bags", "bag lost"),
        (4, 1, "A", "negative", "Late", "late"),
        (5, 1, None, "mixed", "", "fine"),
    ],
    "airline_names": [("Alpha", "B"), ("Beta", None), ("Silent", "A")],
    "stream_comments": [
        (1, at(SECONDS_PER_DAY), "Alpha", "fine", "positive"),
        (2, at(SECONDS_PER_DAY + 7), "Beta", "", "neutral"),
        (3, at(SECONDS_PER_DAY + 6), "Alpha", None, "negative"),
        (4, at(0), "Beta", "unheard words", "positive"),
        (5, None, "Alpha", None, "mixed"),
    ],
    "feeds": [("a", "Alpha"), ("quiet", "Beta")],
    "listing_responses": [
        (
            1,
            "a",
            at(0),
            200,
            make_listing_payload(*[(comment_id,) for comment_id in "vwxyz"]),
        ),
        (2, "a", at(1), 200, make_listing_payload(("u",), ("v",))),
        (3, "a", at(2), 429, make_listing_payload(("t",))),
        (4, "stray", at(3), 200, "<html>"),
    ],
    "topic_messages": [
        (1, at(0), encode_message(id=1, text="same")),
        (2, at(0), encode_message(id=2, text="")),
        (3, at(0), encode_message(text="same", id=1, airline=None)),
        (4, at(0), encode_message(id=2)),
        (5, at(0), encode_message(id=3)),
    ],
    "archive_lines": [
        (1, f"2,{at(SECONDS_PER_DAY + 7)},Beta,,neutral"),
        (2, f"1,{at(SECONDS_PER_DAY)},Other,fine,positive"),
        (3, f"9,{at(0)},,lost,neutral"),
        (4, f"2,{at(0)},Beta,reused,neutral"),
    ],
}
FIRST, SECOND = date(2025, 3, 3), date(2025, 3, 4)
BUCKETS = [at(0), at(SECONDS_PER_DAY), at(SECONDS_PER_DAY + 5)]

EXPECTED = {
    history.airline_sentiment_score: [(1, "A", 0.0), (2, "B", 1 / 3), (3, None, None)],
    history.airlines_by_volume: [
        (1, "B", 1, 2, 0, 3),
        (2, "A", 0, 1, 0, 1),
        (3, None, 0, 0, 0, 0),
    ],
    history.reasons_ranked: [
        (1, "Late", 2),
        (2, "Unknown", 1),
        (3, "Bags", 1),
        (4, "Unknown", 1),
    ],
    history.sentiment_drilldown: [
        ("Positive", 1, "B", 1, 1),
        ("Negative", 1, "B", 2, 3),
        ("Negative", 2, "A", 1, 3),
        ("Neutral", 1, None, 0, 0),
    ],
    history.reason_lift_by_airline: [
        ("A", "Late", 1, 1.0, 2 / 3, 1.5),
        ("B", "Late", 1, 0.5, 2 / 3, 0.75),
        ("B", "Bags", 1, 0.5, 1 / 3, 1.5),
    ],
    history.top_terms_by_reason: [("Late", 1, "late", 2, 2), ("Bags", 1, "lost", 1, 1)],
    history.history_vs_live_score: [
        ("Alpha", "B", 3, 1 / 3, 2, 0.5),
        ("Beta", None, 0, None, 2, 0.75),
        ("Silent", "A", 1, 0.0, 0, None),
    ],
    live.daily_airline_ranking: [
        (FIRST, "Beta", 1, 1.0, 1, None, None),
        (SECOND, "Alpha", 2, 0.5, 1, None, None),
        (SECOND, "Beta", 1, 0.5, 1, 1.0, 1),
    ],
    live.rolling_airline_score: [
        (
            airline,
            at(event_seconds - offset),
            at(event_seconds - offset + 3600),
            n,
            score,
        )
        for airline, event_seconds, n, score in [
            ("Alpha", SECONDS_PER_DAY, 2, 0.5),
            ("Beta", SECONDS_PER_DAY, 1, 0.5),
            ("Beta", 0, 1, 1.0),
        ]
        for offset in range(0, 3600, 300)
    ],
    live.sentiment_rollups: [
        (
            grain,
            (
                at(event_seconds)
                if grain < SECONDS_PER_DAY
                else datetime.combine(at(event_seconds), datetime.min.time())
            ),
            *rest,
        )
        for grain in (60, 3600, SECONDS_PER_DAY)
        for event_seconds, *rest in [
            (0, False, "Beta", 1, 1, 0, 0, 1.0),
            (0, True, None, 1, 1, 0, 0, 1.0),
            (SECONDS_PER_DAY, False, "Alpha", 2, 1, 1, 0, 0.5),
            (SECONDS_PER_DAY, False, "Beta", 1, 0, 0, 1, 0.5),
            (SECONDS_PER_DAY, True, None, 3, 1, 1, 1, 0.5),
        ]
    ],
    live.arrival_lateness: [
        ("Alpha", 2, 1, 0, 1000),
        ("Beta", 2, 1, 1, (SECONDS_PER_DAY + 7) * 1000),
    ],
    live.sentiment_chart_series: [
        (1, "Negative", BUCKETS, [0, 0, 1]),
        (2, "Neutral", BUCKETS, [0, 0, 1]),
        (3, "Positive", BUCKETS, [1, 1, 0]),
    ],
    live.score_chart_series: [
        (1, "Beta", BUCKETS[:2], [1.0, 0.5]),
        (2, "Alpha", BUCKETS[:2], [None, 0.5]),
    ],
    live.trend_chart_series: [
        ("Alpha", "Negative", 1, BUCKETS[1:], [0, 1]),
        ("Alpha", "Positive", 2, BUCKETS[1:], [1, 0]),
        ("Beta", "Neutral", 1, BUCKETS[::2], [0, 1]),
        ("Beta", "Positive", 2, BUCKETS[::2], [1, 0]),
    ],
    listings.feed_health: [
        ("a", "Alpha", 3, 1, 0, 7, 6, 1),
        ("quiet", "Beta", 0, 0, 0, 0, 0, 0),
        ("stray", None, 1, 0, 1, 0, 0, 0),
    ],
    messages.message_id_conflicts: [
        (1, 2, 1, 1, 3, "redelivered"),
        (2, 2, 2, 2, 4, "reused"),
    ],
    archive.reconcile_archive: [
        ("Alpha", "differs", 1),
        ("Alpha", "table_only", 2),
        ("Beta", "same", 1),
        ("Beta", "table_only", 1),
        (None, "archive_only", 1),
    ],
    # 'fine' is a quarter of the training tokens: (log2(1.6) + 0.25 * log2(0.4) + 0.75) / 2.
    models.vocabulary_drift: [
        (FIRST, 1, 2, 2, 1.0),
        (SECOND, 3, 1, 0, 0.5487949406953987),
        (None, 1, 0, 0, None),
    ],
}


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("example"), ROWS)


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(spark, example_dir, query):
    assert_rows(query(spark, example_dir), EXPECTED[query])
