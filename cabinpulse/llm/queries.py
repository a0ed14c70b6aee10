"""Predefined corpus queries over a data directory. Each applies one operator to a full table."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    format_string,
    length,
    sha2,
    size,
    transform,
)

from cabinpulse.llm.bpe import encode_and_decode
from cabinpulse.llm.html_text import extract_main_text, fit_token_weights
from cabinpulse.llm.mixing import schedule_sources, tempered_targets
from cabinpulse.llm.quality import assess_quality, fit_compression_floors
from cabinpulse.llm.search import top_k_neighbours
from cabinpulse.llm.secret_scan import STRONG_PATTERNS, scan_secrets
from cabinpulse.llm.simhash import near_duplicate_groups
from cabinpulse.llm.token_counts import count_tokens
from cabinpulse.llm.warc import read_warc, write_warc
from cabinpulse.session import scratch_path
from cabinpulse.sources.tables import load_table

COUNTING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_RANKS = "byte_bpe_multi_50k.tiktoken"


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the URI of a vocabulary file in `directory` (default `TOKENIZER_DIR`). Paths with no scheme are local."""
    directory = directory or os.environ["TOKENIZER_DIR"]
    return (
        f"{directory}/{name}"
        if ":/" in directory
        else f"file://{os.path.abspath(directory)}/{name}"
    )


def _load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "documents", spread=True).select(
        "doc_id", "text"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 512-token context window."""
    return count_tokens(
        _load_texts(spark, data_dir), tokenizer_file(COUNTING_TOKENIZER, tokenizer_dir)
    ).drop("text")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token IDs and decoded bytes."""
    encoded = encode_and_decode(
        _load_texts(spark, data_dir),
        tokenizer_file(ENCODING_RANKS, tokenizer_dir),
        packed=True,
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts, compression metrics, filter result and rejection reason."""
    docs = load_table(spark, data_dir, "documents", spread=True).select(
        "doc_id", "text", "lang"
    )
    return assess_quality(docs, fit_compression_floors(docs)).drop("text", "lang")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hexadecimal, and the smallest ID in its near-duplicate group."""
    groups = near_duplicate_groups(
        _load_texts(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def source_mix_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's slot in a source mix that downsamples large sources with square-root size weighting."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "source")
    return schedule_sources(docs, tempered_targets(docs))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret count per strong pattern, a digest of those spans, and all reported spans.

    A strong pattern's span covers the full match, so for an assignment it starts at the variable name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    strong_kinds = [pattern.name for pattern in STRONG_PATTERNS]
    return scan_secrets(
        load_table(spark, data_dir, "documents").select("doc_id", "text"),
        whole_matches=True,
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(name)).cast("long").alias(f"n_{name}")
            for name in strong_kinds
        ),
        sha2(format_spans(filter_by_kind(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours by inner product for every hundredth embedding, excluding self-matches."""
    embeddings = load_table(spark, data_dir, "embeddings")
    return top_k_neighbours(
        embeddings.filter(col("vec_id") % 100 == 0), embeddings, k=10, scale=1024
    )


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS v
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON c.vec_id <> q.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= 10
"""


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, using weights fitted on pages that explicitly mark it up."""
    pages = load_table(spark, data_dir, "pages", spread=True)
    return extract_main_text(pages, fit_token_weights(pages)).select(
        "page_id", "url", "text", "n_chars"
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC to the shared scratch directory, read them back and return each record's metadata."""
    path = scratch_path(spark, "warc")
    write_warc(load_table(spark, data_dir, "pages"), path, min_revisit_bytes=0)
    payload_bytes = length("payload").cast("long").alias("payload_bytes")
    return read_warc(spark, path).select(
        "page_id", payload_bytes, "payload_digest", "record_type", "refers_to"
    )
