"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes (spark, docs, data directory) and processes the full output of the previous stage. All but the last
preserve their input columns, regardless of name. Texts are never truncated, any column may contain nulls, and empty
input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cabinpulse.llm.bpe import encode_and_decode
from cabinpulse.llm.columns import sanitize_text
from cabinpulse.llm.mixing import mix_sources, tempered_targets
from cabinpulse.llm.quality import drop_low_quality, fit_compression_floors
from cabinpulse.llm.queries import ENCODING_RANKS, tokenizer_file
from cabinpulse.llm.secret_scan import redact_secrets
from cabinpulse.llm.simhash import drop_near_duplicates
from cabinpulse.session import build_session, scratch_path
from cabinpulse.sources.tables import load_table


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, or too repetitive or incompressible for their language and length.

    Null and empty texts count as too short. Duplicate rows are either all kept or all dropped.
    """
    return drop_low_quality(docs, fit_compression_floors(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each group of exact and near-duplicates.

    Null IDs sort last, identical rows collapse to one, and all texts without words form a single group.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and update `n_chars` to match.

    No rows are dropped. Rows with no detected secrets, including null and empty texts, are unchanged.
    """
    return redact_secrets(docs, length="n_chars")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and interleave sources so that any contiguous range of rows follows the target weights.

    Null sources form one additional source. Duplicate rows count separately, and ties are broken by source name.
    """
    return mix_sources(docs, tempered_targets(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids`, `n_tokens` and a `lossless` flag for whether the IDs decode back to the text.

    Null and empty texts produce no tokens. No rows are dropped, and outputs overwrite input columns of the same name.
    """
    encoded_df = encode_and_decode(docs, tokenizer_file(ENCODING_RANKS))
    return encoded_df.withColumn(
        "lossless", col("decoded") == sanitize_text("text").cast("binary")
    ).drop("text", "decoded")


STAGES = [
    ("quality_rules", keep_quality),
    ("simhash_near_dedup", deduplicate),
    ("secret_scan", redact),
    ("source_mixing", mix),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage is materialized as Parquet under its name in `output_dir` (default: the shared scratch directory) and
    read back, so losing an executor only reruns its in-flight tasks.
    """
    base_dir = output_dir or scratch_path(spark, "corpus")
    docs = load_table(spark, sf_dir, "documents", spread=True)
    for name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        stage_df.write.parquet(f"{base_dir}/{name}")
        docs = spark.read.schema(stage_df.schema).parquet(f"{base_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into the token ids of a training mix."
    )
    parser.add_argument(
        "--data", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for each stage's result as Parquet"
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine, not on a cluster",
    )
    args = parser.parse_args()
    with build_session("corpus pipeline", args.local) as spark:
        run(spark, args.data, args.output)


if __name__ == "__main__":
    main()
