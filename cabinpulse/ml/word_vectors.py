"""Train word vectors from co-occurrence counts.

Skip-gram vectors implicitly factorise the positive pointwise mutual information (PPMI) of words and their
contexts (Levy and Goldberg, 2014). Factorising it directly needs only grouped counts: the texts are scanned
once, and no single machine holds the full vocabulary. Context words are hashed into a fixed number of buckets
(slots), so each word's co-occurrence profile and the matrix to decompose have a fixed size.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, collect_list, inline, lit, struct

from cabinpulse.ml.arrays import split_tokens, to_lists, to_matrix
from cabinpulse.session import materialize

_SLOTS = 512
_BYTES_PER_BATCH = 4 << 20
# Context distribution smoothing exponent; keeps rare contexts from dominating.
_SMOOTHING = 0.75


def _count_pairs(texts: pa.Array, window: int) -> pa.RecordBatch:
    tokens = split_tokens(texts)
    encoded = tokens.flatten().dictionary_encode()
    word_ids = encoded.indices.to_numpy().astype(np.int64)
    text_idx = pc.list_parent_indices(tokens).to_numpy()
    hashes = [
        zlib.crc32(word.lower().encode()) for word in encoded.dictionary.to_pylist()
    ]
    slots = np.array(hashes, np.int64)[word_ids] % _SLOTS
    pairs = []
    for offset in range(1, window + 1):
        left = np.flatnonzero(text_idx[:-offset] == text_idx[offset:])
        pairs += [
            word_ids[left] * _SLOTS + slots[left + offset],
            word_ids[left + offset] * _SLOTS + slots[left],
        ]
    keys, counts = np.unique(np.concatenate(pairs), return_counts=True)
    return pa.record_batch(
        {
            "token": encoded.dictionary.take(keys // _SLOTS),
            "slot": keys % _SLOTS,
            "n": counts,
        }
    )


def neighbour_counts(texts: DataFrame, window: int) -> DataFrame:
    """Count co-occurrences of each `token` with each context `slot` within `window` positions.

    Each word produces `2 * window` pairs, so counts are pre-aggregated over a few megabytes of text at a time
    before being emitted as rows.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = 1 + len(batch) * _BYTES_PER_BATCH // (1 + batch.nbytes)
            for start in range(0, len(batch), step):
                yield _count_pairs(batch["text"].slice(start, step), window)

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "token string, slot long, n long"
    )
    return partial_counts.groupBy("token", "slot").agg(F.sum("n").alias("n"))


def _unit_ppmi(
    profiles: pa.ListArray, slot_probs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalised PPMI vector and total co-occurrence count of each word in a batch."""
    counts = np.zeros((len(profiles), _SLOTS))
    entries = profiles.flatten()
    counts[pc.list_parent_indices(profiles), entries.field("slot")] = entries.field("n")
    row_totals = counts.sum(axis=1, keepdims=True)
    ppmi = np.log(np.maximum(counts / row_totals / slot_probs, 1))
    return (
        ppmi / np.maximum(np.linalg.norm(ppmi, axis=1, keepdims=True), 1e-12),
        row_totals,
    )


def _principal_axes(
    profiles: DataFrame, slot_probs: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean PPMI vector and the top `width` principal components, weighting words by frequency."""

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((_SLOTS + 1, _SLOTS + 1))
        for batch in batches:
            ppmi, weights = _unit_ppmi(batch["profile"], slot_probs)
            augmented = np.column_stack([ppmi, np.ones(len(batch))])
            moments += (augmented * weights).T @ augmented
        yield pa.record_batch(
            {"row": np.arange(len(moments)), "sums": to_lists(moments)}
        )

    moment_sums = (
        profiles.mapInArrow(compute_moments, "row long, sums array<double>")
        .groupBy("row")
        .agg(vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums"))
    )
    matrix = to_matrix(
        moment_sums.toArrow().sort_by("row")["sums"].combine_chunks(), _SLOTS + 1
    )
    matrix = matrix / matrix[-1, -1]
    mean = matrix[-1, :-1]
    variances, axes = np.linalg.eigh(matrix[:-1, :-1] - np.outer(mean, mean))
    variances = variances[::-1][:width]
    axes = axes[:, ::-1][:, :width]
    # Eigenvector signs are arbitrary; fix them so that runs are reproducible.
    signs = np.sign(axes[np.abs(axes).argmax(axis=0), range(width)])
    return mean, axes * signs / np.sqrt(max(variances.mean(), 1e-12))


def train_word_vectors(texts: DataFrame, width: int = 16, window: int = 5) -> DataFrame:
    """Train a `vector` for each `token` that has a context word in any `text`. Values are scaled to unit variance."""
    if not 1 <= width <= _SLOTS:
        raise ValueError(f"the width must be from 1 to {_SLOTS}")
    profile = collect_list(struct("slot", "n")).alias("profile")
    profiles = materialize(
        neighbour_counts(texts, window).groupBy("token").agg(profile)
    )
    slot_totals = dict(
        profiles.select(inline("profile")).groupBy("slot").sum("n").collect()
    )
    if not slot_totals:
        return profiles.select("token", lit(None).cast("array<float>").alias("vector"))
    slot_probs = (
        np.array([slot_totals.get(slot, 1) for slot in range(_SLOTS)]) ** _SMOOTHING
    )
    slot_probs /= slot_probs.sum()
    mean, axes = _principal_axes(profiles, slot_probs, width)

    @arrow_udf("array<float>")
    def project(batch: pa.Array) -> pa.Array:
        return to_lists(
            ((_unit_ppmi(batch, slot_probs)[0] - mean) @ axes).astype(np.float32)
        )

    return profiles.select("token", project("profile").alias("vector"))
