"""Streaming sentiment prediction with a saved model."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from cabinpulse.functions.json_codec import BAD_JSON
from cabinpulse.ml.classifiers import model_path, predict_sentiment
from cabinpulse.operators.messages import decode_messages
from cabinpulse.sources.store import Commit, TableStore
from cabinpulse.streaming.runner import StreamSettings, stream_to_store

LIVE_PREDICTIONS = "live_predictions"


def stream_predict_sentiment(
    records: DataFrame, models: TableStore, store: TableStore, settings: StreamSettings
) -> StreamingQuery:
    """Predict the sentiment of each message that is a JSON object and append it to `live_predictions`.

    The stream pins the current model in `models` and reuses it after a restart, even if a newer one has been
    saved, so a table never mixes predictions from different models.
    """
    pinned_model_path = store.snapshot().notes.get("labelled_by") or model_path(models)
    model = PipelineModel.load(pinned_model_path)
    messages = (
        decode_messages(records)
        .filter(col("verdict") != BAD_JSON)
        .select("msg_offset", "text")
    )

    def append_predictions(commit: Commit, batch: DataFrame) -> None:
        commit.notes["labelled_by"] = pinned_model_path
        commit.append(LIVE_PREDICTIONS, predict_sentiment(model, batch))

    return stream_to_store(messages, store, append_predictions, settings)
