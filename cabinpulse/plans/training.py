"""Training jobs. Each fits a model on labelled posts or comments and saves it to a table store."""

import logging
from collections.abc import Sequence
from statistics import fmean

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_position,
    broadcast,
    col,
    count,
    lit,
    pmod,
    when,
    zip_with,
)

from cabinpulse.functions.labels import CLASSES, NEUTRAL
from cabinpulse.functions.text import UNKNOWN
from cabinpulse.ml import classifiers
from cabinpulse.ml.embeddings import prepare_training, sentence_embeddings
from cabinpulse.ml.softmax import fit_softmax
from cabinpulse.ml.stages import Pooler
from cabinpulse.ml.token_table import TokenTable
from cabinpulse.ml.word_vectors import train_word_vectors
from cabinpulse.operators.filters import filter_sentiment
from cabinpulse.session import materialize
from cabinpulse.sources.store import TableStore

log = logging.getLogger(__name__)

PREDICTIONS = "predictions"
HOLDOUT_REPORT = "holdout_report"
COEFFICIENTS = "coefficients"
CENTRES = "centres"
WORD_VECTORS = "word_vectors"


def train_sentiment_model(
    posts: DataFrame, pooler: Pooler, store: TableStore, **hyperparams: object
) -> PipelineModel:
    """Fit a neural network on all posts with text and a label, passing `hyperparams` to `fit_pipeline`."""
    model = classifiers.fit_pipeline(prepare_training(posts), pooler, **hyperparams)
    classifiers.save_model(model, store)
    return model


def filter_labelled_posts(posts: DataFrame) -> DataFrame:
    """Return posts that have text and one of the three sentiment labels."""
    return prepare_training(posts).filter(col("label").isin(*CLASSES))


def is_held_out() -> Column:
    """Return a predicate that selects the 20% holdout set by `post_id`."""
    return pmod("post_id", lit(5)) == 0


def _fit_and_predict(
    posts: DataFrame, max_labels: int, default_label: str | None, store: TableStore
) -> DataFrame:
    """Train on labelled posts outside the holdout set and save predictions for all other posts.

    If the training set is empty, every prediction is `default_label`.
    """
    is_train = col("label").isNotNull() & ~is_held_out()
    posts_to_score = posts.filter(~is_train).select(
        "post_id", col("label").alias("actual"), "text"
    )
    if labels := classifiers.most_frequent_labels(posts.filter(is_train), max_labels):
        model = classifiers.fit_word_classifier(posts.filter(is_train), labels)
        classifiers.save_model(model, store)
        scored_posts = classifiers.predict(model, posts_to_score)
    else:
        scored_posts = posts_to_score.withColumn(
            "predicted", lit(default_label).cast("string")
        )
    with store.commit() as commit:
        predictions = commit.replace(PREDICTIONS, scored_posts.drop("text"))
        report = commit.replace(
            HOLDOUT_REPORT, classifiers.holdout_report(predictions)
        ).first()
    log.info("%d posts held out: accuracy %s, share of the commonest label %s", *report)
    return predictions


def train_holdout_classifier(posts: DataFrame, store: TableStore) -> DataFrame:
    """Train a sentiment classifier on word features only and return predictions for the holdout set."""
    return _fit_and_predict(filter_labelled_posts(posts), len(CLASSES), NEUTRAL, store)


def predict_complaint_reasons(
    posts: DataFrame, store: TableStore, max_reasons: int = 32
) -> DataFrame:
    """Train a complaint reason classifier on negative posts and score those that are held out or lack a reason.

    Classes are limited to the `max_reasons` most frequent reasons; the long tail has too few training examples.
    """
    reason = when(~col("negativereason").isin("", UNKNOWN), col("negativereason"))
    complaints = filter_sentiment(posts, column="airline_sentiment").filter(
        col("text").isNotNull()
    )
    return _fit_and_predict(
        complaints.withColumn("label", reason), max_reasons, None, store
    )


def _softmax_examples(posts: DataFrame, vectors: TokenTable, fold: Column) -> DataFrame:
    class_id = array_position(lit(list(CLASSES)), col("label")) - 1
    return sentence_embeddings(filter_labelled_posts(posts), vectors).withColumns(
        {"class_id": class_id, "fold": fold}
    )


def fit_softmax_classifier(
    posts: DataFrame, vectors: TokenTable, store: TableStore, penalty: float = 0.01
) -> DataFrame:
    """Fit a softmax classifier on sentence embeddings and return class probabilities for every post with text."""
    [fit] = fit_softmax(
        _softmax_examples(posts, vectors, lit(0)), vectors.width, [penalty]
    )
    with store.commit() as commit:
        commit.replace(COEFFICIENTS, fit.coefficients(posts.sparkSession))
    posts_to_score = posts.filter(col("text").isNotNull() & lit(fit.n_train > 0))
    return fit.with_probabilities(sentence_embeddings(posts_to_score, vectors)).select(
        "post_id", *[f"p_{label}" for label in CLASSES]
    )


def cross_validate_classifier(
    posts: DataFrame,
    vectors: TokenTable,
    store: TableStore,
    exponents: Sequence[int] = (-1, -2, -3),
    folds: int = 3,
) -> DataFrame:
    """Return the log loss per fold and penalty (10^exponent), and save the best penalty's model fit on all folds."""
    exponent_by_penalty = {10.0**exponent: exponent for exponent in exponents}
    examples = _softmax_examples(posts, vectors, pmod("post_id", lit(folds)))
    fits = fit_softmax(
        examples, vectors.width, list(exponent_by_penalty), [*range(folds), None]
    )
    cv_fits = [fit for fit in fits if fit.held_out is not None]

    def compute_mean_loss(penalty: float) -> float:
        losses = [
            fit.test_loss
            for fit in cv_fits
            if fit.penalty == penalty and fit.test_loss is not None
        ]
        return fmean(losses) if losses else float("inf")

    best_fit = min(
        (fit for fit in fits if fit.held_out is None),
        key=lambda fit: compute_mean_loss(fit.penalty),
    )
    with store.commit() as commit:
        commit.replace(COEFFICIENTS, best_fit.coefficients(posts.sparkSession))
    results = {
        "penalty_exponent": pa.array(
            [exponent_by_penalty[fit.penalty] for fit in cv_fits], pa.int32()
        ),
        "fold": pa.array([fit.held_out for fit in cv_fits], pa.int32()),
        "n_train": [fit.n_train for fit in cv_fits],
        "n_test": [fit.n_test for fit in cv_fits],
        "log_loss": pa.array([fit.test_loss for fit in cv_fits], pa.float64()),
    }
    return posts.sparkSession.createDataFrame(pa.table(results))


def cluster_complaints(
    comments: DataFrame,
    vectors: TokenTable,
    store: TableStore,
    k: int = 10,
    seed: int = 7,
) -> DataFrame:
    """Run k-means on the sentence embeddings of negative comments with at least one in-vocabulary token.

    Each saved centroid is the mean of its cluster, and `distance` is a comment's squared Euclidean distance to it.
    """
    embeddings = sentence_embeddings(filter_sentiment(comments), vectors).select(
        "id", "n_known", "embedding"
    )
    points = (
        materialize(embeddings)
        .filter(col("n_known") > 0)
        .withColumn("features", array_to_vector("embedding"))
    )
    if points.isEmpty():
        assignments = points.withColumn("cluster", lit(0))
    else:
        assignments = (
            KMeans(k=k, predictionCol="cluster", maxIter=30, seed=seed)
            .fit(points)
            .transform(points)
        )

    centroid = vector_to_array(Summarizer.mean(col("features"))).alias("centre")
    with store.commit() as commit:
        centroids = commit.replace(
            CENTRES,
            assignments.groupBy("cluster").agg(count("*").alias("members"), centroid),
        )
    squared_diffs = zip_with("embedding", "centre", lambda x, y: (x - y) * (x - y))
    distance = aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
    return assignments.join(broadcast(centroids), "cluster").select(
        "id", "cluster", distance.alias("distance")
    )


def learn_word_vectors(
    corpus: DataFrame, store: TableStore, vector_size: int = 16
) -> DataFrame:
    """Train word vectors on the `text` column and save them in the schema that `TokenTable` expects."""
    with store.commit() as commit:
        return commit.replace(WORD_VECTORS, train_word_vectors(corpus, vector_size))
