"""End-to-end tests that chain CLI commands as an operator would."""

import shutil
import uuid
from pathlib import Path

import pytest

from cabinpulse.cli import main
from cabinpulse.queries import history, listings, live, streams
from cabinpulse.sources.store import TableStore
from tests.helpers import (
    assert_matches_sql,
    assert_rows,
    collect_sorted_rows,
    session_settings,
)


@pytest.fixture
def run(spark, tmp_path, odd_dir):
    """Yield a CLI runner that replaces OUT with the test's temp directory and DATA with the edge-case data directory."""
    with session_settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield lambda command: main(
            [
                arg.replace("OUT", str(tmp_path)).replace("DATA", odd_dir)
                for arg in command.split()
            ]
        )


@pytest.fixture
def stored(spark, tmp_path):
    return lambda store, table: TableStore(spark, str(tmp_path / store)).read(table)


@pytest.fixture
def landed(tmp_path, odd_dir):
    for table, landing_dir in (
        ("listing_responses", "polls"),
        ("topic_messages", "records"),
    ):
        (tmp_path / landing_dir).mkdir()
        shutil.copy(Path(odd_dir, f"{table}.parquet"), tmp_path / landing_dir)


def test_panels_from_stored_tables_match_reference_sql(spark, run, tmp_path, odd_dir):
    run(
        "load-history --input DATA/history_posts.parquet --format parquet --output OUT/store"
    )
    run("load-comments --input DATA/stream_comments.parquet --output OUT/store")
    sql_by_panel = {
        "totals": history.SENTIMENT_TOTALS_SQL,
        "drilldown": history.SENTIMENT_DRILLDOWN_SQL,
        "volumes": history.VOLUME_CHART_SQL,
        "scores": history.AIRLINE_SENTIMENT_SCORE_SQL,
        "reasons": history.REASONS_RANKED_SQL,
        "airline_reasons": history.NEGATIVE_REASONS_BY_AIRLINE_SQL,
        "live_trend": live.TRENDING_TOTALS_SQL,
        "airline_trend --airline ZorvaneAir": live.TRENDING_BY_AIRLINE_SQL,
        "live_scores --seconds 5": live.SCORE_TREND_SQL,
        "score_chart": f"FROM ({streams.SERVE_LIVE_CHARTS_SQL}) WHERE chart = 'score'",
        "airline_chart --airline ZorvaneAir": f"FROM ({streams.SERVE_LIVE_CHARTS_SQL}) WHERE airline = 'ZorvaneAir'",
        "latest": live.LATEST_COMMENTS_SQL,
    }
    for i, (panel, sql) in enumerate(sql_by_panel.items()):
        run(f"panel {panel} --store OUT/store --save OUT/{i}")
        assert_matches_sql(spark.read.parquet(str(tmp_path / str(i))), sql, odd_dir)
    with pytest.raises(SystemExit, match="missing a required argument: 'airline'"):
        run("panel airline_trend --store OUT/store")


def test_csv_missing_required_column_fails_before_writing(run, tmp_path):
    (tmp_path / "posts.csv").write_text("airline,text\nA,x\n")
    with pytest.raises(ValueError, match="negativereason"):
        run("load-history --input OUT/posts.csv --output OUT/history")
    assert not (tmp_path / "history").exists()


def test_dashboards_rollups_and_queries_match_reference_sql(
    spark, run, stored, tmp_path, odd_dir
):
    run(
        "history-dashboard --input DATA/history_posts.parquet --format parquet --output OUT/panels"
    )
    assert_matches_sql(
        stored("panels", "history_panels"),
        history.HISTORY_DASHBOARD_REFRESH_SQL,
        odd_dir,
    )
    run("load-comments --input DATA/stream_comments.parquet --output OUT/comments")
    run("rollups --store OUT/comments --output OUT/rollups")
    assert_matches_sql(
        stored("rollups", "sentiment_rollups"), live.SENTIMENT_ROLLUPS_SQL, odd_dir
    )
    run("expire --output OUT/comments --counts OUT/expired --cutoff 2025-03-10T12:00")
    expired_sql = (
        f"SELECT * EXCLUDE kept FROM ({live.EXPIRE_OLD_COMMENTS_SQL}) WHERE expired > 0"
    )
    assert_matches_sql(stored("expired", "expired_counts"), expired_sql, odd_dir)

    run("query latest_comments --data DATA --limit 3 --save OUT/latest")
    top_three_sql = f"SELECT * FROM ({live.LATEST_COMMENTS_SQL}) WHERE position <= 3"
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "latest")), top_three_sql, odd_dir
    )
    with pytest.raises(SystemExit, match="unexpected keyword argument 'limit'"):
        run("query sentiment_totals --data DATA --limit 3")


@pytest.mark.usefixtures("landed")
@pytest.mark.parametrize(
    "command", ["crawl", "stream-crawl --checkpoint OUT/checkpoint --available-now"]
)
def test_crawl_archive_and_topic_rebuild_same_comments_table(
    run, stored, odd_dir, command
):
    run(
        f"{command} --input OUT/polls --feeds DATA/feeds.parquet --weights DATA/token_weights.parquet "
        "--output OUT/crawl --archive OUT/archive --topic OUT/topic"
    )
    assert_matches_sql(
        stored("crawl", "messages"), listings.LABEL_LISTINGS_SQL, odd_dir
    )
    run("merge-messages --topic OUT/topic --output OUT/merged")
    run("backfill --archive OUT/archive --output OUT/recovered")
    assert (
        stored("merged", "stream_comments").count()
        == stored("crawl", "messages").count()
    )
    assert_rows(
        stored("merged", "stream_comments"),
        collect_sorted_rows(stored("recovered", "stream_comments")),
    )


@pytest.mark.usefixtures("landed")
def test_stream_live_runs_pipeline_end_to_end(run, stored, odd_dir):
    run(
        "stream-live --input OUT/polls --feeds DATA/feeds.parquet --weights DATA/token_weights.parquet "
        "--output OUT/crawl --topic OUT/topic --comments OUT/comments --scores OUT/scores "
        "--checkpoint OUT/checkpoint --available-now"
    )
    scores_df = stored("scores", "bucket_scores").select(
        "airline", "time_bucket", "n", "score"
    )
    assert_matches_sql(scores_df, streams.STREAM_LISTINGS_TO_SCORES_SQL, odd_dir)


@pytest.mark.usefixtures("landed")
@pytest.mark.parametrize(
    ("command", "table", "rows"),
    [
        ("stream-ingest --topic OUT/records", "stream_comments", 5),
        ("stream-totals --topic OUT/records", "airline_totals", 3),
        ("stream-counts --topic OUT/records --airline A", "bucket_counts", 1),
        ("stream-scores --topic OUT/records --seconds 60", "bucket_scores", 3),
        ("stream-charts --topic OUT/records", "live_cells", 3),
        ("stream-latest --topic OUT/records", "latest_comments", 5),
        ("stream-dashboard --topic OUT/records", "live_panels", 3 + 2 + 5),
        ("stream-edits --input OUT/polls", "comment_versions", 16),
    ],
)
def test_stream_command_populates_output_table(run, stored, command, table, rows):
    run(f"{command} --output OUT/store --checkpoint OUT/checkpoint --available-now")
    assert stored("store", table).count() == rows


@pytest.mark.usefixtures("landed")
def test_model_trained_without_pretrained_vectors_labels_stream_and_stored_comments(
    run, stored, small_dir
):
    run(
        f"train --input {small_dir}/history_posts.parquet --format parquet --output OUT/model --epochs 5"
    )
    run(
        "stream-predict --topic OUT/records --model OUT/model --output OUT/live --checkpoint OUT/c --available-now"
    )
    assert stored("live", "live_predictions").count() == 18

    run("load-comments --input DATA/stream_comments.parquet --output OUT/comments")
    run("relabel --model OUT/model --output OUT/comments")
    labels = {
        row[0]
        for row in collect_sorted_rows(
            stored("comments", "stream_comments").select("sentiment")
        )
    }
    assert labels <= {"negative", "neutral", "positive"}
