"""CLI commands for streaming jobs, which run until stopped."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from cabinpulse.cli import options
from cabinpulse.cli.options import Command, option, required_option
from cabinpulse.operators.trends import BUCKET_SECONDS
from cabinpulse.sources.by_day import COMMENTS
from cabinpulse.sources.listings import read_listings
from cabinpulse.sources.store import TableStore
from cabinpulse.streaming import aggregates, crawl, dashboard, ingest, predictions
from cabinpulse.streaming.runner import StreamSettings, await_streams


def _read_responses(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_listings(
        spark,
        args.input,
        streaming=True,
        file_format=args.format,
        batch_limit=args.batch_limit,
    )


def _read_topic_records(spark: SparkSession, args: Namespace) -> DataFrame:
    return options.make_topic(args).subscribe(spark, args.from_earliest)


def _read_comments(spark: SparkSession, args: Namespace) -> DataFrame:
    return ingest.comments_from_topic(
        _read_topic_records(spark, args), vars(args).get("lateness")
    )


def _make_sink(
    spark: SparkSession, args: Namespace
) -> tuple[TableStore, StreamSettings]:
    return TableStore(spark, args.output), options.make_stream_settings(args)


def stream_crawl(spark: SparkSession, args: Namespace) -> None:
    """Label, assign IDs to, archive and publish new comments as listings arrive."""
    job = options.make_crawl(spark, args)
    await_streams(
        crawl.stream_label_listings(
            _read_responses(spark, args), job, options.make_stream_settings(args)
        )
    )


def stream_live(spark: SparkSession, args: Namespace) -> None:
    """Run the live pipeline end to end: crawl listings, then update the comments and score tables."""
    job = options.make_crawl(spark, args)
    settings = options.make_stream_settings(args)
    stores = TableStore(spark, args.comments), TableStore(spark, args.scores)
    await_streams(
        crawl.stream_listings_to_scores(
            _read_responses(spark, args), job, *stores, settings, args.seconds
        )
    )


def stream_edits(spark: SparkSession, args: Namespace) -> None:
    """Track the first and latest body of each source comment."""
    await_streams(
        crawl.upsert_edited_comments(
            _read_responses(spark, args), *_make_sink(spark, args)
        )
    )


def stream_ingest(spark: SparkSession, args: Namespace) -> None:
    """Insert a topic's messages into the comments table."""
    await_streams(
        ingest.stream_ingest(
            _read_topic_records(spark, args), *_make_sink(spark, args), args.strict
        )
    )


def stream_to_database(spark: SparkSession, args: Namespace) -> None:
    """Insert a topic's comments into a database table and quarantine invalid messages."""
    sink_args = (
        options.make_database(args),
        args.table,
        TableStore(spark, args.quarantine),
    )
    settings = options.make_stream_settings(args)
    await_streams(
        ingest.stream_topic_to_database(
            _read_topic_records(spark, args), *sink_args, settings, args.strict
        )
    )


def stream_totals(spark: SparkSession, args: Namespace) -> None:
    """Maintain running sentiment totals and a score per airline."""
    await_streams(
        ingest.stream_airline_totals(
            _read_topic_records(spark, args), *_make_sink(spark, args)
        )
    )


def stream_counts(spark: SparkSession, args: Namespace) -> None:
    """Maintain comment counts per time bucket and sentiment."""
    kwargs = {
        "seconds": args.seconds,
        "airline": args.airline,
        "lateness": args.lateness,
    }
    await_streams(
        aggregates.stream_bucket_counts(
            _read_comments(spark, args), *_make_sink(spark, args), **kwargs
        )
    )


def stream_scores(spark: SparkSession, args: Namespace) -> None:
    """Maintain sentiment scores per airline and time bucket."""
    kwargs = {"seconds": args.seconds, "lateness": args.lateness}
    await_streams(
        aggregates.stream_bucket_scores(
            _read_comments(spark, args), *_make_sink(spark, args), **kwargs
        )
    )


def stream_charts(spark: SparkSession, args: Namespace) -> None:
    """Maintain the table that backs the panel command's live trends and charts."""
    await_streams(
        aggregates.stream_live_cells(
            _read_comments(spark, args), *_make_sink(spark, args)
        )
    )


def stream_latest(spark: SparkSession, args: Namespace) -> None:
    """Maintain the ten latest comments per airline."""
    await_streams(
        dashboard.stream_latest_comments(
            _read_comments(spark, args), *_make_sink(spark, args)
        )
    )


def stream_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Continuously update the three live dashboard panels."""
    await_streams(
        dashboard.stream_dashboard(
            _read_comments(spark, args), *_make_sink(spark, args), args.seconds
        )
    )


def stream_predict(spark: SparkSession, args: Namespace) -> None:
    """Label a topic's messages with a saved model."""
    store = TableStore(spark, args.model)
    await_streams(
        predictions.stream_predict_sentiment(
            _read_topic_records(spark, args), store, *_make_sink(spark, args)
        )
    )


_TOPIC_TO_STORE = [options.topic(), options.output, options.stream]
_SECONDS = option("--seconds", "the bucket width", type=int, default=BUCKET_SECONDS)
_STRICT = option("--strict", "fail on bad JSON or times", action="store_true")
_LATENESS = option("--lateness", "give up on comments this late, such as '10 minutes'")

COMMANDS = [
    Command(
        stream_crawl, [options.crawl, options.topic(is_required=False), options.stream]
    ),
    Command(
        stream_live,
        [
            options.crawl,
            options.topic(),
            required_option(
                "--comments", "root folder of the store for the comments table"
            ),
            required_option("--scores", "root folder of the store for the score table"),
            options.stream,
            _SECONDS,
        ],
    ),
    Command(stream_edits, [options.listings_input, options.output, options.stream]),
    Command(stream_ingest, [*_TOPIC_TO_STORE, _STRICT]),
    Command(
        stream_to_database,
        [
            options.topic(),
            options.database,
            option("--table", "its table", default=COMMENTS),
            required_option(
                "--quarantine", "root folder of the store for invalid messages"
            ),
            options.stream,
            _STRICT,
        ],
    ),
    Command(stream_totals, _TOPIC_TO_STORE),
    Command(
        stream_counts,
        [
            *_TOPIC_TO_STORE,
            _SECONDS,
            _LATENESS,
            option("--airline", "count only this airline"),
        ],
    ),
    Command(stream_scores, [*_TOPIC_TO_STORE, _SECONDS, _LATENESS]),
    Command(stream_charts, _TOPIC_TO_STORE),
    Command(stream_latest, _TOPIC_TO_STORE),
    Command(stream_dashboard, [*_TOPIC_TO_STORE, _SECONDS]),
    Command(
        stream_predict,
        [
            *_TOPIC_TO_STORE,
            required_option("--model", "store in which the train job saved a model"),
        ],
    ),
]
