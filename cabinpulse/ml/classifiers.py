"""Train, save, load and apply text classifiers as MLlib pipelines.

`examples` must have a `text` column and a string `label` column. Fitted pipelines require only `text`.
"""

import logging
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
    NaiveBayes,
)
from pyspark.ml.feature import HashingTF, IndexToString, NGram, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    when,
)

from cabinpulse.functions.labels import CLASSES, NEUTRAL
from cabinpulse.functions.text import has_text
from cabinpulse.ml.scoring import Scorer
from cabinpulse.ml.stages import Pooler, document_assembler, word_tokenizer
from cabinpulse.operators.ordering import split_partitions
from cabinpulse.operators.sizing import aggregation_salt
from cabinpulse.sources.store import TableStore

log = logging.getLogger(__name__)

_HASHED_FEATURES = 1 << 16
# MLlib stacks each partition's examples into blocks of this size and averages the network's loss over all blocks.
_BLOCK_ROWS = 1024


def most_frequent_labels(examples: DataFrame, limit: int | None = None) -> list[str]:
    """Return labels in descending order of frequency, up to `limit` if given."""
    counts_df = examples.groupBy("label").count().orderBy(desc("count"), "label")
    return [
        row["label"]
        for row in (counts_df.collect() if limit is None else counts_df.take(limit))
    ]


def _with_class_ids(examples: DataFrame, labels: Sequence[str]) -> DataFrame:
    if not labels:
        raise ValueError("there are no labelled texts to train on")
    class_id = array_position(lit(list(labels)), col("label")) - 1
    return examples.filter(col("label").isin(*labels)).select(
        "text", class_id.cast("double").alias("label")
    )


def _label_decoder(labels: Sequence[str]) -> IndexToString:
    return IndexToString(
        inputCol="prediction", outputCol="predicted", labels=list(labels)
    )


def train_classifier(
    features_df: DataFrame,
    layers: Sequence[int],
    epochs: int,
    learning_rate: float | None = None,
    seed: int = 7,
) -> MultilayerPerceptronClassificationModel:
    """Fit a multilayer perceptron on the `features` and numeric `label` columns, logging the loss per epoch.

    Uses L-BFGS, which chooses its own step sizes, unless `learning_rate` is set to select plain gradient descent.
    """
    estimator = MultilayerPerceptronClassifier(
        layers=list(layers), maxIter=epochs, blockSize=_BLOCK_ROWS, seed=seed
    )
    if learning_rate is not None:
        estimator.setSolver("gd").setStepSize(learning_rate)
    model = estimator.fit(features_df)
    for epoch, loss in enumerate(model.summary().objectiveHistory):
        log.info("epoch %d: training loss %.6f", epoch, loss)
    return model


def fit_pipeline(
    examples: DataFrame,
    pooler: Pooler,
    hidden_sizes: Sequence[int] = (16,),
    epochs: int = 20,
    learning_rate: float | None = None,
    bytes_per_task: int = 64 << 20,
) -> PipelineModel:
    """Fit a neural network on pooled token embeddings, with one class per distinct label.

    Embeddings can be much larger than the source text, and each task rereads its partition every epoch. The texts are
    therefore repartitioned first, limiting each task to `bytes_per_task` of embeddings or one block, if that is larger.
    """
    labels = most_frequent_labels(examples)
    max_blocks = max(
        1, bytes_per_task // (_BLOCK_ROWS * 8 * (pooler.width + len(labels)))
    )
    texts_df = split_partitions(
        _with_class_ids(examples, labels), _BLOCK_ROWS, max_blocks
    )
    features_df = pooler.transform(texts_df).select("features", "label")
    classifier = train_classifier(
        features_df, [pooler.width, *hidden_sizes, len(labels)], epochs, learning_rate
    )
    return PipelineModel([pooler, classifier, _label_decoder(labels)])


def fit_word_classifier(examples: DataFrame, labels: Sequence[str]) -> PipelineModel:
    """Fit naive Bayes for `labels` on hashed unigrams and bigrams, in a single pass and without pretrained data.

    Bigrams let the model distinguish 'not bad' from 'bad'.
    """
    feature_stages = [
        document_assembler(),
        word_tokenizer().setToLowercase(True),
        NGram(n=2, inputCol="tokens", outputCol="pairs"),
        SQLTransformer(
            statement="SELECT *, concat(tokens, pairs) AS terms FROM __THIS__"
        ),
        HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=_HASHED_FEATURES,
            binary=True,
        ),
    ]
    features_df = PipelineModel(feature_stages).transform(
        _with_class_ids(examples, labels)
    )
    # Naive Bayes only sums features, so examples can be pre-aggregated into means weighted by row count.
    means_df = features_df.groupBy("label", aggregation_salt()).agg(
        Summarizer.mean(col("features")).alias("features"), count("*").alias("examples")
    )
    return PipelineModel(
        [
            *feature_stages,
            NaiveBayes(smoothing=0.1, weightCol="examples").fit(means_df),
            _label_decoder(labels),
        ]
    )


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add a `predicted` label for each `text` in a batch or streaming DataFrame."""
    return model.transform(df).select(*df.columns, "predicted")


def predict_sentiment(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Run `predict`, overriding the label with 'neutral' for null or empty text."""
    label = when(has_text("text"), col("predicted")).otherwise(NEUTRAL)
    return predict(model, df).withColumn("predicted", label)


def pipeline_scorer(model: PipelineModel) -> Scorer:
    """Wrap a fitted sentiment model as a scorer that outputs the three class probabilities, ordered by class ID."""
    labels = model.stages[-1].getLabels()

    def score(df: DataFrame) -> DataFrame:
        probs = vector_to_array("probability")
        logits = [
            probs[labels.index(label)] if label in labels else lit(0.0)
            for label in CLASSES
        ]
        return model.transform(df).select(*df.columns, array(*logits).alias("logits"))

    return score


def holdout_report(predictions: DataFrame) -> DataFrame:
    """Return a single row with the holdout size, accuracy and majority-class baseline."""
    n_correct = count_if(col("actual") == col("predicted"))
    counts_df = (
        predictions.dropna(subset="actual")
        .groupBy("actual")
        .agg(count("*").alias("n"), n_correct.alias("right"))
    )
    return counts_df.agg(
        coalesce(F.sum("n"), lit(0)).alias("held_out"),
        (F.sum("right") / F.sum("n")).alias("accuracy"),
        (F.max("n") / F.sum("n")).alias("commonest_share"),
    )


def save_model(model: PipelineModel, store: TableStore) -> None:
    """Save a pipeline as the store's current model. The previous model stays active until the save completes."""
    with store.commit() as commit:
        commit.notes["model"] = commit.new_folder("model")
        model.save(store.root.path(commit.notes["model"]))


def model_path(store: TableStore) -> str:
    """Return the path of the store's current model. Later saves do not overwrite this path."""
    metadata = store.snapshot().notes
    if "model" not in metadata:
        raise LookupError(f"no model has been saved in {store.root.uri}")
    return store.root.path(metadata["model"])


def load_model(store: TableStore) -> PipelineModel:
    """Load the store's current model."""
    return PipelineModel.load(model_path(store))
