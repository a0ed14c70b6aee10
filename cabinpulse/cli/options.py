"""Shared CLI options and factories for the objects they configure.

Secrets are read from environment variables to keep them out of process listings.
"""

import os
from argparse import ArgumentParser, Namespace, _SubParsersAction
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cabinpulse.ml.classifiers import load_model, pipeline_scorer
from cabinpulse.ml.scoring import Scorer, token_weight_scorer
from cabinpulse.ml.subwords import SpecialIds, make_tokenizer
from cabinpulse.ml.transformer import OnnxModel, transformer_scorer
from cabinpulse.plans.crawl import Crawl
from cabinpulse.schemas import POSTS
from cabinpulse.sources.database import Database
from cabinpulse.sources.files import read_file
from cabinpulse.sources.posts_csv import FACT_COLUMNS, ObjectStore, read_posts_csv
from cabinpulse.sources.store import TableStore
from cabinpulse.sources.topics import FolderTopic, KafkaTopic, Topic
from cabinpulse.streaming.runner import StreamSettings

Options = Callable[[ArgumentParser], object]


@dataclass(frozen=True)
class Command:
    """A subcommand whose name and help text come from the name and docstring of its `run` function."""

    run: Callable[[SparkSession, Namespace], None]
    options: Sequence[Options]

    def add_to(self, subparsers: _SubParsersAction) -> None:
        name = self.run.__name__.replace("_", "-")
        summary = self.run.__doc__
        parser = subparsers.add_parser(name, help=summary, description=summary)
        parser.set_defaults(run=self.run)
        for add_options in self.options:
            add_options(parser)


def option(name: str, description: str, **kwargs: object) -> Options:
    return lambda parser: parser.add_argument(name, help=description, **kwargs)


def required_option(name: str, description: str, **kwargs: object) -> Options:
    return option(name, description, required=True, **kwargs)


store = required_option("--store", "root folder of the store to read")
output = required_option("--output", "root folder of the store that the job writes")


def posts_input(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--input", required=True, help="file or folder of labelled posts"
    )
    parser.add_argument("--format", choices=["csv", "parquet"], default="csv")
    parser.add_argument(
        "--s3-endpoint",
        help="S3 store of the CSV; keys: AWS_ACCESS_KEY_ID, AWS_SECRET_ACCESS_KEY",
    )
    parser.add_argument(
        "--s3-no-tls", action="store_true", help="talk plain HTTP to the store"
    )
    parser.add_argument(
        "--s3-virtual-hosts",
        action="store_true",
        help="put the bucket in the host, not the path",
    )


def read_posts(
    spark: SparkSession, args: Namespace, required_columns: Sequence[str] = FACT_COLUMNS
) -> DataFrame:
    if args.format == "parquet":
        return spark.read.parquet(args.input)
    object_store = None
    if args.s3_endpoint:
        credentials = os.environ.get("AWS_ACCESS_KEY_ID"), os.environ.get(
            "AWS_SECRET_ACCESS_KEY"
        )
        object_store = ObjectStore(
            args.s3_endpoint,
            *credentials,
            not args.s3_virtual_hosts,
            not args.s3_no_tls
        )
    return read_posts_csv(spark, args.input, POSTS, required_columns, object_store)


def topic(is_required: bool = True) -> Options:
    return option(
        "--topic",
        "kafka://HOST:PORT/NAME, or a folder of records",
        required=is_required,
    )


def make_topic(args: Namespace) -> Topic | None:
    if args.topic is None:
        return None
    batch_limit = vars(args).get("batch_limit")
    if not args.topic.startswith("kafka://"):
        return FolderTopic(args.topic, batch_limit)
    servers, _, name = args.topic.removeprefix("kafka://").partition("/")
    return KafkaTopic(servers, name, batch_limit)


def database(parser: ArgumentParser, or_store: bool = False) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--jdbc-url", help="the database; login: JDBC_USER, JDBC_PASSWORD"
    )
    if or_store:
        source_group.add_argument("--store", help="root folder of the store to read")
    parser.add_argument(
        "--jdbc-class", help="JDBC class to load, if the URL does not find it"
    )
    parser.add_argument(
        "--connections",
        type=int,
        default=Database.connections,
        help="most connections at once",
    )


def make_database(args: Namespace) -> Database:
    credentials = os.environ.get("JDBC_USER"), os.environ.get("JDBC_PASSWORD")
    return Database(args.jdbc_url, *credentials, args.jdbc_class, args.connections)


def transformer(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--vocabulary",
        help="with --onnx: a tokenizer.json, or a Parquet table of token_id and piece",
    )
    parser.add_argument(
        "--special-ids",
        type=int,
        nargs=4,
        metavar=SpecialIds._fields,
        help="in place of those of the vocabulary",
    )
    parser.add_argument(
        "--providers",
        nargs="+",
        help="ONNX Runtime's providers, such as CUDAExecutionProvider",
    )


def read_vocabulary(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame | str, SpecialIds | None]:
    if args.vocabulary is None:
        raise SystemExit("--onnx needs --vocabulary")
    special_ids = args.special_ids and SpecialIds(*args.special_ids)
    if args.vocabulary.endswith(".json"):
        return read_file(spark, args.vocabulary).decode(), special_ids
    return spark.read.parquet(args.vocabulary), special_ids


def scorer(parser: ArgumentParser) -> None:
    scorer_group = parser.add_mutually_exclusive_group(required=True)
    scorer_group.add_argument(
        "--weights", help="Parquet table of token, w_negative, w_neutral and w_positive"
    )
    scorer_group.add_argument(
        "--model", help="store in which the train job saved a model"
    )
    scorer_group.add_argument(
        "--onnx", help="ONNX file of a fine-tuned sequence classifier"
    )
    transformer(parser)


def make_scorer(spark: SparkSession, args: Namespace) -> Scorer:
    if args.weights:
        return token_weight_scorer(spark.read.parquet(args.weights))
    if args.model:
        return pipeline_scorer(load_model(TableStore(spark, args.model)))
    tokenizer = make_tokenizer(*read_vocabulary(spark, args))
    return transformer_scorer(OnnxModel(spark, args.onnx, args.providers), tokenizer)


def listings_input(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--input", required=True, help="folder in which listing responses are landed"
    )
    parser.add_argument("--format", choices=["parquet", "json"], default="parquet")


def crawl(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--feeds", required=True, help="Parquet table of subreddit and airline"
    )
    parser.add_argument("--archive", help="folder of the CSV archive")
    for add_options in (listings_input, scorer, output):
        add_options(parser)


def make_crawl(spark: SparkSession, args: Namespace) -> Crawl:
    feeds_df = spark.read.parquet(args.feeds)
    store = TableStore(spark, args.output)
    return Crawl(
        feeds_df, make_scorer(spark, args), store, args.archive, make_topic(args)
    )


def stream(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--checkpoint",
        required=True,
        help="folder in which the stream keeps its progress",
    )
    parser.add_argument(
        "--interval", default=StreamSettings.interval, help="time between batches"
    )
    parser.add_argument(
        "--available-now",
        action="store_true",
        help="work off what has arrived, then stop",
    )
    parser.add_argument(
        "--batch-limit", type=int, help="most files, or Kafka records, in one batch"
    )
    parser.add_argument(
        "--from-earliest",
        action="store_true",
        help="begin a Kafka topic at its oldest record",
    )


def make_stream_settings(args: Namespace) -> StreamSettings:
    return StreamSettings(args.checkpoint, args.interval, args.available_now)
