"""CLI commands for batch jobs."""

from argparse import Namespace
from datetime import datetime

from pyspark.sql import SparkSession

from cabinpulse.cli import options
from cabinpulse.cli.options import Command, option, required_option
from cabinpulse.ml.stages import ContextPooler, WordVectorPooler
from cabinpulse.ml.token_table import TokenTable
from cabinpulse.ml.transformer import OnnxModel
from cabinpulse.plans import comments, history, training
from cabinpulse.sources.archive import read_archive_lines
from cabinpulse.sources.listings import read_listings
from cabinpulse.sources.store import TableStore
from cabinpulse.streaming.sinks import write_topic


def load_history(spark: SparkSession, args: Namespace) -> None:
    """Rebuild and overwrite the three history tables from the input posts."""
    history.build_history(
        options.read_posts(spark, args), TableStore(spark, args.output)
    )


def append_history(spark: SparkSession, args: Namespace) -> None:
    """Append an upload's facts and counts to the history tables."""
    history.append_history(
        options.read_posts(spark, args), TableStore(spark, args.output), args.load_no
    )


def upsert_history(spark: SparkSession, args: Namespace) -> None:
    """Upsert an upload into the running history totals, skipping it if already applied."""
    history.upsert_history_totals(
        options.read_posts(spark, args), TableStore(spark, args.output), args.load_no
    )


def export_history(spark: SparkSession, args: Namespace) -> None:
    """Export the stored history tables to a serving database, overwriting the existing ones."""
    history.export_history(TableStore(spark, args.store), options.make_database(args))


def history_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Write the five history panels as a single snapshot."""
    history.refresh_history_dashboard(
        options.read_posts(spark, args), TableStore(spark, args.output)
    )


def publish_posts(spark: SparkSession, args: Namespace) -> None:
    """Publish each post as a JSON message."""
    write_topic(options.read_posts(spark, args), options.make_topic(args))


def crawl(spark: SparkSession, args: Namespace) -> None:
    """Label, assign IDs to, archive and publish previously unseen comments from landed listings."""
    job = options.make_crawl(spark, args)
    if args.take_over:
        job.restore(*map(spark.read.parquet, args.take_over))
    job.run(read_listings(spark, args.input, file_format=args.format))


def load_comments(spark: SparkSession, args: Namespace) -> None:
    """Insert comments from a Parquet table into the comments table, skipping existing ones."""
    comments.load_comments(
        spark.read.parquet(args.input), TableStore(spark, args.output)
    )


def merge_messages(spark: SparkSession, args: Namespace) -> None:
    """Replay all messages from a topic into the comments table."""
    comments.merge_messages(
        options.make_topic(args).read(spark), TableStore(spark, args.output)
    )


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill missing rows in the comments table from the CSV archive."""
    comments.backfill_from_archive(
        read_archive_lines(spark, args.archive), TableStore(spark, args.output)
    )


def relabel(spark: SparkSession, args: Namespace) -> None:
    """Relabel all stored comments with another scorer and print the most frequent label transitions."""
    transitions_df = comments.relabel_comments(
        TableStore(spark, args.output), options.make_scorer(spark, args)
    )
    transitions_df.filter("changed").orderBy("n", ascending=False).show(truncate=False)


def expire(spark: SparkSession, args: Namespace) -> None:
    """Delete comments older than a cutoff, retaining their daily counts."""
    comments.expire_comments(
        TableStore(spark, args.output), TableStore(spark, args.counts), args.cutoff
    )


def rollups(spark: SparkSession, args: Namespace) -> None:
    """Write count and score rollups of the stored comments by minute, hour and day."""
    comments_df = TableStore(spark, args.store).read(comments.COMMENTS)
    comments.refresh_rollups(comments_df, TableStore(spark, args.output))


def train(spark: SparkSession, args: Namespace) -> None:
    """Fit and save a sentiment model. Without pretrained embeddings, word vectors are learned from the posts."""
    posts_df = options.read_posts(spark, args, ["text", "airline_sentiment"])
    store = TableStore(spark, args.output)
    if args.onnx:
        encoder = OnnxModel(spark, args.onnx, args.providers)
        pooler = ContextPooler(spark, encoder, *options.read_vocabulary(spark, args))
    else:
        vectors_df = (
            spark.read.parquet(args.vectors)
            if args.vectors
            else training.learn_word_vectors(posts_df, store)
        )
        pooler = WordVectorPooler(TokenTable(vectors_df))
    training.train_sentiment_model(
        posts_df, pooler, store, epochs=args.epochs, learning_rate=args.learning_rate
    )


_POSTS_TO_STORE = [options.posts_input, options.output]
_LOAD_NO = required_option("--load-no", "number of the upload", type=int)

COMMANDS = [
    Command(load_history, _POSTS_TO_STORE),
    Command(append_history, [*_POSTS_TO_STORE, _LOAD_NO]),
    Command(upsert_history, [*_POSTS_TO_STORE, _LOAD_NO]),
    Command(export_history, [options.store, options.database]),
    Command(history_dashboard, _POSTS_TO_STORE),
    Command(publish_posts, [options.posts_input, options.topic()]),
    Command(
        crawl,
        [
            options.crawl,
            options.topic(is_required=False),
            option(
                "--take-over",
                "Parquet tables of an earlier crawl",
                nargs=2,
                metavar=("SEEN_IDS", "COMMENTS"),
            ),
        ],
    ),
    Command(
        load_comments,
        [required_option("--input", "Parquet table of comments"), options.output],
    ),
    Command(merge_messages, [options.topic(), options.output]),
    Command(
        backfill,
        [required_option("--archive", "folder of the CSV archive"), options.output],
    ),
    Command(relabel, [options.scorer, options.output]),
    Command(
        expire,
        [
            options.output,
            required_option("--counts", "root folder of the store for the counts"),
            required_option(
                "--cutoff",
                "a time in UTC, such as 2025-03-07T12:00",
                type=datetime.fromisoformat,
            ),
        ],
    ),
    Command(rollups, [options.store, options.output]),
    Command(
        train,
        [
            *_POSTS_TO_STORE,
            option("--vectors", "Parquet table of token and vector"),
            option("--onnx", "ONNX file of a transformer encoder"),
            options.transformer,
            option("--epochs", "most passes over the posts", type=int, default=20),
            option(
                "--learning-rate",
                "use gradient descent at this rate instead of L-BFGS",
                type=float,
            ),
        ],
    ),
]
