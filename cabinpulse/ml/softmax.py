"""Multinomial logistic regression on sentence embeddings, trained to full convergence.

The objective is mean cross-entropy plus an L2 term, penalty / 2 * ||weights||^2; intercepts are not regularized.
Each pass over the data aggregates only losses and gradients, for all cross-validation models at once, so the data
shuffled and collected grows linearly with the embedding dimension. The optimizer is a Hessian-free subsampled
Newton method (Byrd et al., 2011), which estimates curvature from a bounded sample of the examples. The sample
affects the steps but not the optimum. Convergence takes about ten passes, compared with about a hundred for plain
L-BFGS.

`examples` must have `embedding`, `class_id` and `fold` columns.
"""

import logging
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, exp, greatest, lit, zip_with

from cabinpulse.functions.labels import CLASSES
from cabinpulse.ml.arrays import to_lists, to_matrix
from cabinpulse.session import materialize

log = logging.getLogger(__name__)

_MAX_PASSES = 300
_MIN_STEP = 1e-9
# Increases in the objective below this threshold are treated as floating-point noise.
_TOLERANCE = 1e-12


@dataclass
class SoftmaxFit:
    """A model fitted with L2 `penalty` on all folds except `held_out`. Intercepts are the last column of `weights`."""

    penalty: float
    held_out: int | None
    class_sizes: np.ndarray
    n_test: int
    weights: np.ndarray
    test_loss: float | None = None

    @property
    def n_train(self) -> int:
        return int(self.class_sizes.sum())

    def with_probabilities(self, df: DataFrame) -> DataFrame:
        """Add p_negative, p_neutral and p_positive for each `embedding`. Classes with no training examples get 0."""

        def compute_logit(weights: np.ndarray) -> Column:
            products = zip_with(
                "embedding", lit(weights[:-1]), lambda value, weight: value * weight
            )
            return aggregate(products, lit(weights[-1]), lambda acc, x: acc + x)

        prob_cols = [f"p_{label}" for label in CLASSES]
        classes = zip(prob_cols, self.weights, self.class_sizes, strict=True)
        return (
            df.withColumns(
                {
                    name: compute_logit(weights) if size else lit(-np.inf)
                    for name, weights, size in classes
                }
            )
            .withColumns(
                {name: exp(col(name) - greatest(*prob_cols)) for name in prob_cols}
            )
            .withColumns(
                {name: col(name) / sum(map(col, prob_cols)) for name in prob_cols}
            )
        )

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return the model coefficients as a DataFrame with one row per class."""
        columns = {
            "label": CLASSES,
            "examples": self.class_sizes,
            "penalty": [self.penalty] * len(CLASSES),
            "intercept": self.weights[:, -1],
            "weights": self.weights[:, :-1].tolist(),
        }
        return spark.createDataFrame(pa.table(columns))


def _log_probabilities(fit: SoftmaxFit, features: np.ndarray) -> np.ndarray:
    logits = np.where(fit.class_sizes[:, None] > 0, fit.weights @ features, -np.inf)
    logits -= logits.max(axis=0)
    return logits - np.log(np.exp(logits).sum(axis=0))


def _training_mask(fit: SoftmaxFit, folds: np.ndarray) -> np.ndarray:
    return np.ones(len(folds), bool) if fit.held_out is None else folds != fit.held_out


def _losses_and_gradient(
    fit: SoftmaxFit, features: np.ndarray, class_ids: np.ndarray, folds: np.ndarray
) -> np.ndarray:
    """Return the training loss, holdout loss and gradient, summed over a block and concatenated into a flat array."""
    log_probs = _log_probabilities(fit, features)
    train_mask = _training_mask(fit, folds)
    one_hot = class_ids == np.arange(len(CLASSES))[:, None]
    losses = -np.where(one_hot, log_probs, 0).sum(axis=0)
    gradient = ((np.exp(log_probs) - one_hot) * train_mask) @ features.T
    return np.concatenate(
        [[losses[train_mask].sum(), losses[~train_mask].sum()], gradient.ravel()]
    )


def _as_matrix(batch: pa.RecordBatch, n_features: int) -> np.ndarray:
    """Convert a batch to a matrix with one column per example: embedding, 1 for the intercept, class ID and fold."""
    columns = [
        to_matrix(batch["embedding"], n_features),
        np.ones(len(batch)),
        batch["class_id"],
        batch["fold"],
    ]
    return np.column_stack(columns).T


def _pack_blocks(examples: DataFrame, n_features: int) -> DataFrame:
    """Materialize the examples as serialized matrix blocks to avoid converting them on every pass."""

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"matrix": [_as_matrix(batch, n_features).tobytes()]})

    return materialize(
        examples.select("embedding", "class_id", "fold").mapInArrow(
            to_blocks, "matrix binary"
        )
    )


def _sample(blocks_df: DataFrame, n_features: int, fraction: float) -> np.ndarray:
    """Collect a deterministic sample of approximately `fraction` of the examples into one matrix."""

    def sample_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block.as_py() for batch in batches for block in batch["matrix"]):
            matrix = np.frombuffer(block).reshape(n_features + 3, -1)
            sample_mask = (
                np.random.default_rng(crc32(block)).random(matrix.shape[1]) < fraction
            )
            yield pa.record_batch({"example": to_lists(matrix.T[sample_mask])})

    sample_table = blocks_df.mapInArrow(
        sample_blocks, "example array<double>"
    ).toArrow()
    return to_matrix(sample_table["example"].combine_chunks(), n_features + 3).T


def _sum_over_blocks(
    blocks_df: DataFrame, fits: Sequence[SoftmaxFit], n_features: int
) -> np.ndarray:
    """Sum `_losses_and_gradient` over all blocks in a single pass, returning one row per fit."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = None
        for block in (block for batch in batches for block in batch["matrix"]):
            matrix = np.frombuffer(block.as_py()).reshape(n_features + 3, -1)
            features, class_ids, folds = matrix[:-2], matrix[-2], matrix[-1]
            block_sums = np.concatenate(
                [_losses_and_gradient(fit, features, class_ids, folds) for fit in fits]
            )
            total = block_sums if total is None else total + block_sums
        if total is not None:
            yield pa.record_batch({"place": np.arange(len(total)), "value": total})

    partial_sums_df = blocks_df.mapInArrow(
        compute_partial_sums, "place long, value double"
    )
    totals = (
        partial_sums_df.groupBy("place")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("place")
    )
    return totals["value"].to_numpy().reshape(len(fits), -1)


class _NewtonSearch:
    """Newton optimizer for a single fit. Backtracks by halving any step that increases the objective."""

    def __init__(self, fit: SoftmaxFit, sample: np.ndarray):
        self.fit = fit
        self._inputs = sample[:-2]
        train_mask = _training_mask(fit, sample[-1])
        self._shares = train_mask / max(train_mask.sum(), 1)
        self._penalties = np.append(np.full(len(self._inputs) - 1, fit.penalty), 0)
        self._best = np.inf
        self._gradient = None
        self._step = np.zeros_like(fit.weights)
        # L-BFGS-style (step, gradient delta) pairs correct the curvature estimate when the sample is only a subset.
        self._history = deque(maxlen=0 if train_mask.sum() == fit.n_train else 10)

    def advance(self, sums: np.ndarray) -> bool:
        """Take one step using the loss and gradient sums at the current weights. Return False on convergence."""
        fit = self.fit
        objective = sums[0] / fit.n_train + (self._penalties * fit.weights**2).sum() / 2
        if objective > self._best + _TOLERANCE:
            self._step /= 2
            fit.weights = fit.weights - self._step
            return True

        gradient = (
            sums[2:].reshape(fit.weights.shape) / fit.n_train
            + self._penalties * fit.weights
        )
        if (
            self._gradient is not None
            and np.vdot(self._step, gradient - self._gradient) > 0
        ):
            self._history.append((self._step, gradient - self._gradient))
        self._best, self._gradient, self._step = (
            objective,
            gradient,
            -self._corrected(gradient, list(self._history)),
        )
        if np.abs(self._step).max() >= _MIN_STEP:
            fit.weights = fit.weights + self._step
            return True
        if fit.n_test and fit.class_sizes.all():
            fit.test_loss = float(sums[1] / fit.n_test)
        return False

    def _corrected(
        self, gradient: np.ndarray, history: list[tuple[np.ndarray, np.ndarray]]
    ) -> np.ndarray:
        if not history:
            return self._over_curvature(gradient)
        step, gradient_delta = history[-1]
        alpha = np.vdot(step, gradient) / np.vdot(step, gradient_delta)
        direction = self._corrected(gradient - alpha * gradient_delta, history[:-1])
        return (
            direction
            + (
                alpha
                - np.vdot(gradient_delta, direction) / np.vdot(step, gradient_delta)
            )
            * step
        )

    def _over_curvature(self, gradient: np.ndarray) -> np.ndarray:
        """Solve the Newton system on the sample using the conjugate gradient method."""
        probs = np.exp(_log_probabilities(self.fit, self._inputs))
        # Softmax is invariant to adding the same vector to all classes, so project out rounding errors in that direction.
        has_examples = self.fit.class_sizes > 0
        residual = (gradient - gradient[has_examples].mean(axis=0)) * has_examples[
            :, None
        ]
        solution = np.zeros_like(gradient)
        direction = residual
        sq_norm = np.vdot(residual, residual)
        tolerance = sq_norm * 1e-8
        for _ in range(2 * gradient.size):
            logit_deltas = direction @ self._inputs
            prob_deltas = (
                probs
                * (logit_deltas - (probs * logit_deltas).sum(axis=0))
                * self._shares
            )
            hessian_product = prob_deltas @ self._inputs.T + self._penalties * direction
            if (
                sq_norm <= tolerance
                or (curvature := np.vdot(direction, hessian_product)) <= 0
            ):
                break
            solution = solution + sq_norm / curvature * direction
            residual = residual - sq_norm / curvature * hessian_product
            prev_sq_norm = sq_norm
            sq_norm = np.vdot(residual, residual)
            direction = residual + sq_norm / prev_sq_norm * direction
        return solution if solution.any() else residual


def fit_softmax(
    examples: DataFrame,
    n_features: int,
    penalties: Sequence[float],
    holdout_folds: Sequence[int | None] = (None,),
    hessian_sample_size: int = 8192,
) -> list[SoftmaxFit]:
    """Fit one model per combination of penalty and holdout fold. A fold of None trains on all examples.

    About `hessian_sample_size` examples are collected to the driver to estimate curvature.
    """
    blocks_df = _pack_blocks(examples, n_features)
    fold_class_counts = examples.groupBy("fold", "class_id").count().collect()

    def init_fit(penalty: float, holdout_fold: int | None) -> SoftmaxFit:
        class_sizes = np.zeros(len(CLASSES), np.int64)
        n_test = 0
        for fold, class_id, count in fold_class_counts:
            if fold == holdout_fold:
                n_test += count
            else:
                class_sizes[class_id] += count
        return SoftmaxFit(
            penalty,
            holdout_fold,
            class_sizes,
            n_test,
            np.zeros((len(CLASSES), n_features + 1)),
        )

    fits = [init_fit(penalty, fold) for penalty in penalties for fold in holdout_folds]
    sample = _sample(
        blocks_df,
        n_features,
        hessian_sample_size / max(sum(row["count"] for row in fold_class_counts), 1),
    )
    optimizers = [_NewtonSearch(fit, sample) for fit in fits if fit.n_train]
    for n_passes in range(_MAX_PASSES):
        if not optimizers:
            log.info("fitted %d softmax models in %d passes", len(fits), n_passes)
            return fits
        sums = _sum_over_blocks(blocks_df, [opt.fit for opt in optimizers], n_features)
        optimizers = [
            opt
            for opt, fit_sums in zip(optimizers, sums, strict=True)
            if opt.advance(fit_sums)
        ]
    raise ArithmeticError(f"the softmax fit did not converge in {_MAX_PASSES} passes")
