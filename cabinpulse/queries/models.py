"""Queries for text feature extraction, model training and inference."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabinpulse.ml import classifiers, drift, embeddings, scoring, subwords
from cabinpulse.ml.stages import WordVectorPooler
from cabinpulse.ml.token_table import TokenTable
from cabinpulse.plans import training
from cabinpulse.queries.common import (
    TOKENS_SQL,
    classified_sql,
    create_scratch_store,
    load_pretrained_scorer,
)
from cabinpulse.sources.tables import load_table


def _load_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "history_posts", spread=True)


def _load_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "stream_comments", spread=True)


def load_pretrained_vectors(spark: SparkSession, data_dir: str) -> TokenTable:
    """Load the pretrained word vectors from the data directory."""
    return TokenTable(load_table(spark, data_dir, "token_vectors"))


def tokenize_training_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the posts that are eligible for training into word tokens."""
    posts = embeddings.prepare_training(_load_posts(spark, data_dir))
    return embeddings.tokenize_words(posts).select(
        "post_id", "label", "tokens", "n_tokens"
    )


TOKENIZE_TRAINING_POSTS_SQL = f"""
SELECT post_id, airline_sentiment AS label, {TOKENS_SQL} AS tokens, len(tokens)::INT AS n_tokens
FROM history_posts WHERE text IS NOT NULL AND airline_sentiment IS NOT NULL"""


def encode_subwords(spark: SparkSession, data_dir: str, pad: bool = False) -> DataFrame:
    """Encode each comment as subword ids for transformer input."""
    tokenizer = subwords.vocabulary_tokenizer(load_table(spark, data_dir, "subwords"))
    return subwords.encode_tokens(
        _load_comments(spark, data_dir).select("id", "text"), tokenizer, pad=pad
    ).drop("text")


def align_tokens_to_subwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's subword ids and word-to-subword alignment. Special token ids follow the vocabulary's ids."""
    vocabulary = load_table(spark, data_dir, "subwords")
    max_id = vocabulary.agg(F.max("token_id")).first()[0] or 0
    special_ids = subwords.SpecialIds(
        start=max_id + 1, end=max_id + 2, unknown=max_id + 3, padding=max_id + 4
    )
    posts = _load_posts(spark, data_dir).select("post_id", "text").dropna(subset="text")
    return subwords.align_tokens(
        posts, subwords.vocabulary_tokenizer(vocabulary, special_ids)
    ).drop("text")


def vocabulary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily vocabulary drift between live comments and training posts, to indicate when to retrain."""
    return drift.vocabulary_drift(
        embeddings.prepare_training(_load_posts(spark, data_dir)),
        _load_comments(spark, data_dir),
    )


VOCABULARY_DRIFT_SQL = f"""
WITH base AS (
    SELECT token, count(*) / sum(count(*)) OVER () AS q
    FROM (SELECT unnest({TOKENS_SQL}) AS token FROM history_posts WHERE airline_sentiment IS NOT NULL) GROUP BY token
), live AS (
    SELECT event_date, token, count(*) AS n, n / sum(count(*)) OVER (PARTITION BY event_date) AS p
    FROM (SELECT event_time::DATE AS event_date, unnest({TOKENS_SQL}) AS token FROM stream_comments)
    GROUP BY event_date, token
), days AS (
    SELECT event_time::DATE AS event_date, count(*) AS n_comments FROM stream_comments GROUP BY ALL
), shares AS (
    SELECT event_date AS day, token, sum(n) AS n, sum(p) AS p, sum(q) AS q
    FROM (SELECT event_date, token, n, p, 0 AS q FROM live UNION ALL SELECT event_date, token, 0, 0, q FROM days, base)
    GROUP BY ALL
)
SELECT event_date, n_comments, coalesce(sum(n), 0)::BIGINT AS n_tokens,
       coalesce(sum(n) FILTER (q = 0), 0)::BIGINT AS n_unseen,
       CASE WHEN sum(p) > 0 AND sum(q) > 0
            THEN sum(p * log2(if(p > 0, 2 * p / (p + q), 1)) + q * log2(if(q > 0, 2 * q / (p + q), 1))) / 2
       END AS divergence
FROM days LEFT JOIN shares ON day IS NOT DISTINCT FROM event_date GROUP BY event_date, n_comments"""


def classify_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each comment's logits and predicted label from the pretrained scorer."""
    classified = scoring.classify_sentiment(
        _load_comments(spark, data_dir), load_pretrained_scorer(spark, data_dir)
    )
    return classified.select("id", "logits", "class_id", "predicted")


CLASSIFY_SENTIMENT_SQL = f"SELECT id, logits, class_id, predicted FROM {classified_sql('stream_comments', 'id')}"


def evaluate_scorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pretrained scorer's confusion matrix, recall and precision on the hand-labelled posts."""
    return scoring.evaluate_scorer(
        _load_posts(spark, data_dir), load_pretrained_scorer(spark, data_dir)
    )


EVALUATE_SCORER_SQL = f"""
WITH pairs AS (
    SELECT actual, unnest(['negative', 'neutral', 'positive']) AS predicted
    FROM (VALUES ('negative'), ('neutral'), ('positive')) labels(actual)
), cells AS (
    SELECT pairs.*, count(post_id) AS n
    FROM pairs LEFT JOIN {classified_sql("history_posts", "post_id")} posts
         ON posts.airline_sentiment = pairs.actual AND posts.predicted = pairs.predicted
    GROUP BY ALL
)
SELECT *, n / nullif(sum(n) OVER (PARTITION BY actual), 0) AS share_of_actual,
       n / nullif(sum(n) OVER (PARTITION BY predicted), 0) AS share_of_predicted
FROM cells"""


def embed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the pretrained word vector for each token in each post."""
    return embeddings.embed_tokens(
        _load_posts(spark, data_dir), load_pretrained_vectors(spark, data_dir)
    )


EMBED_TOKENS_SQL = f"""
SELECT post_id, token_pos, token, vector IS NOT NULL AS known, coalesce(vector, repeat([0::FLOAT], 16)) AS vector
FROM (SELECT post_id, unnest(tokens) AS token, unnest(range(len(tokens)))::INT AS token_pos
      FROM (SELECT post_id, {TOKENS_SQL} AS tokens FROM history_posts))
LEFT JOIN token_vectors USING (token)"""


def sentence_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each post by mean-pooling its word vectors."""
    posts = _load_posts(spark, data_dir).dropna(subset="text")
    pooled = embeddings.sentence_embeddings(
        posts, load_pretrained_vectors(spark, data_dir)
    )
    return pooled.select("post_id", "n_tokens", "n_known", "embedding")


SENTENCE_EMBEDDINGS_SQL = f"""
SELECT post_id, count(token)::INT AS n_tokens, (count(*) FILTER (known))::INT AS n_known,
       [{", ".join(f"coalesce(avg(vector[{dim}]::DOUBLE) FILTER (known), 0)" for dim in range(1, 17))}] AS embedding
FROM history_posts LEFT JOIN ({EMBED_TOKENS_SQL}) USING (post_id) WHERE text IS NOT NULL GROUP BY post_id"""


def train_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a neural classifier on the posts and save it, then load it and label the live comments."""
    store = create_scratch_store(spark, "model")
    pooler = WordVectorPooler(load_pretrained_vectors(spark, data_dir))
    training.train_sentiment_model(_load_posts(spark, data_dir), pooler, store)
    texts = _load_comments(spark, data_dir).select("id", "text").dropna(subset="text")
    return classifiers.predict(classifiers.load_model(store), texts)


def train_holdout_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier using only the posts' words as features and return its predictions on the holdout set."""
    return training.train_holdout_classifier(
        _load_posts(spark, data_dir), create_scratch_store(spark, "model")
    )


def predict_complaint_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a complaint reason classifier and predict a reason for each negative post outside the training set."""
    return training.predict_complaint_reasons(
        _load_posts(spark, data_dir), create_scratch_store(spark, "model")
    )


def fit_softmax_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a softmax classifier to convergence and return each post's class probabilities."""
    vectors = load_pretrained_vectors(spark, data_dir)
    return training.fit_softmax_classifier(
        _load_posts(spark, data_dir), vectors, create_scratch_store(spark, "model")
    )


def cross_validate_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the softmax classifier's log loss on each of three folds at each of three regularization strengths."""
    vectors = load_pretrained_vectors(spark, data_dir)
    return training.cross_validate_classifier(
        _load_posts(spark, data_dir), vectors, create_scratch_store(spark, "model")
    )


def cluster_complaints(
    spark: SparkSession, data_dir: str, themes: int = 10
) -> DataFrame:
    """Cluster the negative live comments, which have no reason label, into themes."""
    vectors = load_pretrained_vectors(spark, data_dir)
    return training.cluster_complaints(
        _load_comments(spark, data_dir),
        vectors,
        create_scratch_store(spark, "themes"),
        themes,
    )


def train_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train word vectors on all post and comment texts and return the saved table."""
    texts = (
        _load_posts(spark, data_dir)
        .select("text")
        .unionByName(_load_comments(spark, data_dir).select("text"))
    )
    return training.learn_word_vectors(texts, create_scratch_store(spark, "vectors"))
