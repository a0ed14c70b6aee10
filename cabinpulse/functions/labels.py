"""Sentiment labels, class IDs and score expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    col,
    create_map,
    lit,
    try_divide,
    try_element_at,
    when,
)

NEGATIVE = "negative"
NEUTRAL = "neutral"
POSITIVE = "positive"

# Labels indexed by zero-based class ID.
CLASSES = (NEGATIVE, NEUTRAL, POSITIVE)
# Display order in tables and charts.
CHART_ORDER = (POSITIVE, NEGATIVE, NEUTRAL)
# Weight of each label in the sentiment score.
WEIGHTS = {NEGATIVE: 0.0, NEUTRAL: 0.5, POSITIVE: 1.0}


def _map_lookup(table: dict, key: Column | str) -> Column:
    return try_element_at(
        create_map(*[lit(part) for entry in table.items() for part in entry]), key
    )


def sentiment_weight(label: Column | str) -> Column:
    """Return 1 for 'positive', 0.5 for 'neutral', 0 for 'negative' and null for any other label."""
    return _map_lookup(WEIGHTS, label)


def label_counts(prefix: str = "total_", weight: str | None = None) -> list[Column]:
    """Build one count aggregate per label, matching `sentiment` exactly.

    `weight` optionally names a column of pre-aggregated counts to sum.
    """
    row_weight = col(weight) if weight else lit(1)
    return [
        F.sum(when(col("sentiment") == label, row_weight).otherwise(0)).alias(
            prefix + label
        )
        for label in CHART_ORDER
    ]


def labelled_volume(prefix: str = "total_") -> Column:
    """Sum the three `label_counts` columns."""
    return col(prefix + POSITIVE) + col(prefix + NEGATIVE) + col(prefix + NEUTRAL)


def score_from_counts(prefix: str = "total_") -> Column:
    """Compute the mean sentiment weight from the `label_counts` columns, or null if all three are 0."""
    weighted_sum = col(prefix + POSITIVE) + col(prefix + NEUTRAL) * WEIGHTS[NEUTRAL]
    return try_divide(weighted_sum, labelled_volume(prefix))


def argmax_class(logits: Column | str) -> Column:
    """Return the zero-based index of the largest logit, breaking ties by lowest index."""
    return (array_position(logits, array_max(logits)) - 1).cast("int")


def class_label(class_id: Column | str) -> Column:
    """Map a class ID to its label, defaulting to 'neutral' for null or unknown IDs."""
    return coalesce(_map_lookup(dict(enumerate(CLASSES)), class_id), lit(NEUTRAL))
