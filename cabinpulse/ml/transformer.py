"""Inference with a user-supplied transformer, loaded once per worker and run on padded batches."""

import os
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, octet_length, when

from cabinpulse.ml.arrays import slice_by_size, to_lists
from cabinpulse.ml.scoring import MODEL_INPUT_LIMIT, Scorer
from cabinpulse.ml.subwords import (
    Tokenizer,
    batch_encoder,
    covering_pieces,
    encode_tokens,
    text_segmentations,
)
from cabinpulse.workers import cache_per_worker, distribute_file

# Maps input id and attention mask matrices to an array with one output per row.
Network = Callable[[np.ndarray, np.ndarray], np.ndarray]
# Network factory, called once per task.
Model = Callable[[], Network]

# Spark config key listing ONNX Runtime execution providers, such as CUDAExecutionProvider, in priority order.
PROVIDERS_SETTING = "spark.cabinpulse.onnx.providers"
_SEQUENCES_PER_CALL = 64
# Hidden states are far larger than the input text, so cap the bytes, and thus subwords, encoded per batch.
_BYTES_PER_BATCH = 1 << 15


class OnnxModel:
    """A model backed by an ONNX graph with `input_ids` and `attention_mask` inputs. Requires `onnxruntime`.

    `path` is a file, or a directory containing `model.onnx` and its external weights. Each executor fetches it once,
    regardless of size. `providers` defaults to the session's `PROVIDERS_SETTING`, falling back to the CPU.
    """

    def __init__(
        self, spark: SparkSession, path: str, providers: Sequence[str] | None = None
    ):
        self.path = path
        self.providers = list(
            providers
            or spark.conf.get(PROVIDERS_SETTING, "CPUExecutionProvider").split(",")
        )
        get_path = distribute_file(spark, path)

        def open_session(execution_providers: list[str], num_threads: int) -> object:
            import onnxruntime

            options = onnxruntime.SessionOptions()
            options.intra_op_num_threads = num_threads
            model_path = (
                os.path.join(get_path(), "model.onnx")
                if os.path.isdir(get_path())
                else get_path()
            )
            return onnxruntime.InferenceSession(
                model_path, options, providers=execution_providers
            )

        self._session = cache_per_worker(
            spark,
            open_session,
            self.providers,
            int(spark.conf.get("spark.task.cpus", "1")),
        )

    def __call__(self) -> Network:
        return lambda ids, mask: self._session().run(
            None, {"input_ids": ids, "attention_mask": mask}
        )[0]


def _run_inference(
    network: Network, sequences: Sequence[np.ndarray], pad_id: int
) -> list[np.ndarray]:
    """Return the network's output for each sequence, batching sequences by length to reduce padding."""
    lengths = np.array([len(sequence) for sequence in sequences])
    sorted_idx = np.argsort(lengths, kind="stable")
    outputs = {}
    for start in range(0, len(sequences), _SEQUENCES_PER_CALL):
        batch_idx = sorted_idx[start : start + _SEQUENCES_PER_CALL]
        mask = np.arange(lengths[batch_idx].max()) < lengths[batch_idx, None]
        ids = np.full(mask.shape, pad_id, np.int64)
        ids[mask] = np.concatenate([sequences[i] for i in batch_idx])
        outputs.update(
            zip(batch_idx.tolist(), network(ids, mask.astype(np.int64)), strict=True)
        )
    return [outputs[i] for i in range(len(sequences))]


def transformer_scorer(
    model: Model, tokenizer: Tokenizer, max_length: int = MODEL_INPUT_LIMIT
) -> Scorer:
    """Build a scorer from a sequence classifier that outputs one logit per class. Empty texts skip inference."""

    @arrow_udf("array<float>")
    def predict_logits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        network = model()
        for batch in batches:
            outputs = iter(
                _run_inference(
                    network,
                    batch.drop_null().to_numpy(zero_copy_only=False),
                    tokenizer.special.padding,
                )
            )
            logits = [
                next(outputs).tolist() if is_valid else None
                for is_valid in batch.is_valid().to_pylist()
            ]
            yield pa.array(logits, pa.list_(pa.float32()))

    def score(df: DataFrame) -> DataFrame:
        nonempty_ids = when(col("n_pieces") > 0, col("input_ids"))
        return encode_tokens(df, tokenizer, max_length).select(
            *df.columns, predict_logits(nonempty_ids).alias("logits")
        )

    return score


def _hidden_states(
    network: Network, pieces: pa.ListArray, tokenizer: Tokenizer, window_size: int
) -> np.ndarray:
    """Return each subword's hidden state. Texts over the input limit are encoded in consecutive windows."""
    start_id, pad_id, end_id, _ = tokenizer.special
    ids = pieces.values.field("id").to_numpy()
    windows = [
        np.concatenate(
            (
                [start_id],
                ids[window_start : min(window_start + window_size, text_end)],
                [end_id],
            )
        )
        for text_start, text_end in pairwise(pieces.offsets.to_pylist())
        for window_start in range(text_start, text_end, window_size)
    ] or [np.array([start_id, end_id])]
    outputs = zip(_run_inference(network, windows, pad_id), windows, strict=True)
    return np.concatenate([output[1 : len(window) - 1] for output, window in outputs])


def context_vectors(
    model: Model,
    tokenizer: Tokenizer,
    max_length: int = MODEL_INPUT_LIMIT,
    pooled: bool = False,
) -> Column:
    """Embed each word token in the untruncated `text` as the mean hidden state of its overlapping subwords.

    The encoder receives the tokenizer's ids unchanged, including punctuation and emoji. With `pooled`, embeddings
    are mean-pooled within the task into one vector per text, or zeros if the text has no tokens.
    """
    if max_length < 3:
        raise ValueError(
            "max_length must leave room for a subword between the start and end ids"
        )

    def mean_pool(
        values: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        prefix_sums = np.concatenate(
            [np.zeros((1, values.shape[1])), np.cumsum(values, axis=0, dtype=float)]
        )
        return (prefix_sums[stops] - prefix_sums[starts]) / np.maximum(
            stops - starts, 1
        )[:, None]

    @arrow_udf("array<double>" if pooled else "array<array<float>>")
    def embed_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        network = model()
        encode_batch = batch_encoder(tokenizer)
        for batch in batches:
            for row_slice in slice_by_size(
                pc.fill_null(batch.field("bytes"), 0).to_numpy() + 1, _BYTES_PER_BATCH
            ):
                pieces = encode_batch(batch[row_slice].field("words"))
                first, last, offsets = covering_pieces(batch[row_slice], pieces)
                token_vectors = mean_pool(
                    _hidden_states(network, pieces, tokenizer, max_length - 2),
                    first,
                    last + 1,
                )
                if pooled:
                    yield to_lists(mean_pool(token_vectors, offsets[:-1], offsets[1:]))
                else:
                    yield pa.ListArray.from_arrays(
                        offsets, to_lists(token_vectors.astype(np.float32))
                    )

    return embed_texts(text_segmentations().withField("bytes", octet_length("text")))
