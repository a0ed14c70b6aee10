"""Command-line interface with one subcommand per job."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from cabinpulse.cli import batch, reports, streams
from cabinpulse.session import build_session


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cabinpulse", description="Airline sentiment analytics on Spark."
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine, not on a cluster",
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for command in (*batch.COMMANDS, *streams.COMMANDS, *reports.COMMANDS):
        command.add_to(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job, reusing the active SparkSession if there is one."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cabinpulse").setLevel(logging.INFO)
    active_session = SparkSession.getActiveSession()
    spark = active_session or build_session(f"cabinpulse {args.job}", args.local)
    try:
        args.run(spark, args)
    finally:
        if active_session is None:
            spark.stop()
