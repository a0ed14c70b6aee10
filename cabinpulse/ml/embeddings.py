"""Tokenization, token embeddings and sentence embeddings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    col,
    greatest,
    lit,
    posexplode,
    transform,
)

from cabinpulse.functions.text import word_tokens
from cabinpulse.ml.scoring import MODEL_INPUT_LIMIT
from cabinpulse.ml.subwords import Tokenizer
from cabinpulse.ml.token_table import TokenTable
from cabinpulse.ml.transformer import Model, context_vectors


def prepare_training(
    posts: DataFrame, label_col: str = "airline_sentiment"
) -> DataFrame:
    """Drop posts with a null text or label, and add `label_col` as the string `label`. Empty strings are kept."""
    is_valid = col("text").isNotNull() & col(label_col).isNotNull()
    return posts.filter(is_valid).withColumn("label", col(label_col).cast("string"))


def tokenize_words(df: DataFrame) -> DataFrame:
    """Tokenize `text` without truncation, adding the `tokens` and `n_tokens` columns."""
    return df.withColumn("tokens", word_tokens("text")).withColumn(
        "n_tokens", array_size("tokens")
    )


def embed_tokens(
    df: DataFrame, vectors: TokenTable, key_col: str = "post_id"
) -> DataFrame:
    """Return one row per token occurrence with its `vector`, which is all zeros when `known` is false."""
    tokens_df = df.select(
        key_col, posexplode(word_tokens("text")).alias("token_pos", "token")
    )
    return tokens_df.withColumn("_entry", vectors.entry_of("token")).select(
        *tokens_df.columns, "_entry.*"
    )


def embed_tokens_in_context(
    df: DataFrame,
    model: Model,
    tokenizer: Tokenizer,
    key_col: str = "post_id",
    max_length: int = MODEL_INPUT_LIMIT,
) -> DataFrame:
    """Return one row per token occurrence with its contextual embedding (`vector`) from a transformer encoder."""
    embedded_df = df.select(
        key_col,
        "text",
        context_vectors(model, tokenizer, max_length).alias("embeddings"),
    )
    pairs = arrays_zip(
        word_tokens("text").alias("token"), col("embeddings").alias("vector")
    )
    return embedded_df.select(
        key_col, posexplode(pairs).alias("token_pos", "pair")
    ).select(key_col, "token_pos", "pair.*")


def mean_pool(
    df: DataFrame,
    model: Model,
    tokenizer: Tokenizer,
    max_length: int = MODEL_INPUT_LIMIT,
) -> DataFrame:
    """Add `embedding`: the mean of the encoder's token vectors for `text`, or zeros if there are no tokens."""
    return df.withColumn(
        "embedding", context_vectors(model, tokenizer, max_length, pooled=True)
    )


def sentence_embeddings(df: DataFrame, vectors: TokenTable) -> DataFrame:
    """Add `n_tokens`, `n_known` and `embedding`: the mean vector of in-vocabulary tokens in `text`, or zeros if none.

    Vectors are summed during lookup, so the per-token list is never materialized.
    """
    sums_df = vectors.with_sums(df)
    divisor = greatest("_sums.known", lit(1))
    return sums_df.withColumns(
        {
            "n_tokens": col("_sums.tokens"),
            "n_known": col("_sums.known"),
            "embedding": transform("_sums.total", lambda value: value / divisor),
        }
    ).drop("_sums")
