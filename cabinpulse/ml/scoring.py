"""Classify texts with a scorer and evaluate the predictions against human labels."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    get,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from cabinpulse.functions.labels import CLASSES, argmax_class, class_label
from cabinpulse.functions.text import has_text
from cabinpulse.ml.token_table import TokenTable

# Maximum number of input tokens for a sentiment model.
MODEL_INPUT_LIMIT = 128

# Takes a DataFrame with a nullable `text` column and adds `logits`, an array with one score per class ID.
Scorer = Callable[[DataFrame], DataFrame]


def token_weight_scorer(
    weights: DataFrame, max_tokens: int = MODEL_INPUT_LIMIT
) -> Scorer:
    """Build a linear scorer that sums w_negative, w_neutral and w_positive over a text's first `max_tokens` words."""
    vectors_df = weights.select(
        "token", array(*[f"w_{label}" for label in CLASSES]).alias("vector")
    )
    token_table = TokenTable(vectors_df)

    def score(df: DataFrame) -> DataFrame:
        sums_df = token_table.with_sums(df, max_tokens)
        logits = [
            coalesce(get("_sums.total", class_id).cast("long"), lit(0))
            for class_id in range(len(CLASSES))
        ]
        return sums_df.withColumn("logits", array(*logits)).drop("_sums")

    return score


def classify_sentiment(df: DataFrame, scorer: Scorer) -> DataFrame:
    """Add `logits`, `class_id` and `predicted` to a batch or streaming DataFrame with a `text` column.

    Null or empty text gets null logits and the label 'neutral'. Unknown class IDs also map to 'neutral'.
    """
    return (
        scorer(df)
        .withColumn("logits", when(has_text("text"), col("logits")))
        .withColumn("class_id", argmax_class("logits"))
        .withColumn("predicted", class_label("class_id"))
    )


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Return raw and normalized counts for all nine (`actual`, `predicted`) label pairs.

    On the diagonal, `share_of_actual` is the recall and `share_of_predicted` is the precision.
    """
    cells = [
        struct(
            lit(actual).alias("actual"),
            lit(predicted).alias("predicted"),
            count_if((col("actual") == actual) & (col("predicted") == predicted)).alias(
                "n"
            ),
        )
        for actual in CLASSES
        for predicted in CLASSES
    ]
    share_cols = {
        f"share_of_{label_col}": try_divide(
            "n", F.sum("n").over(Window.partitionBy(label_col))
        )
        for label_col in ("actual", "predicted")
    }
    return (
        predictions.agg(array(*cells).alias("cells"))
        .select(inline("cells"))
        .withColumns(share_cols)
    )


def evaluate_scorer(posts: DataFrame, scorer: Scorer) -> DataFrame:
    """Return the scorer's confusion matrix on posts whose human label is one of the three classes."""
    labelled_df = posts.select(col("airline_sentiment").alias("actual"), "text").filter(
        col("actual").isin(*CLASSES)
    )
    return confusion_matrix(classify_sentiment(labelled_df, scorer))
