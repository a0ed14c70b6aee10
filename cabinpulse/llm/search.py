"""Exact top-k search by inner product, with columnar branch-and-bound (de Vries et al., 2002).

Queries and candidates are partitioned into blocks of bounded size, and each task processes one pair of blocks. It
stores the candidates by dimension and accumulates scores a few dimensions at a time. The contribution of the remaining
dimensions is bounded by the product of the two vectors' suffix norms. Candidates whose upper bound is below the k-th
best score are pruned, and the rest are compacted before the next dimensions are read.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

_MAX_COMPONENT = 2.0**52
# Widen the bounds by a margin well above the floating-point rounding error in the norms.
_MARGIN = 1 + 1e-9
_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.decimal128(38, 0)}
)


def _quantize_vectors(vectors: pa.ListArray, num_dims: int, scale: int) -> np.ndarray:
    """Quantize vectors to an integer-valued matrix of shape (dimensions, vectors), zero-padding short vectors."""
    truncated = pc.list_slice(vectors, 0, num_dims)
    present = np.arange(num_dims) < truncated.value_lengths().to_numpy()[:, None]
    matrix = np.zeros(present.shape)
    matrix[present] = truncated.flatten().to_numpy()
    return np.floor(
        matrix.T.clip(-_MAX_COMPONENT / scale, _MAX_COMPONENT / scale) * scale
    )


def _suffix_norms(matrix: np.ndarray, step: int) -> np.ndarray:
    """Return each vector's suffix norms from dimensions 0, `step`, 2 * `step`, ..., ending with the empty suffix."""
    sq_norms = [
        np.square(matrix[start : start + step]).sum(axis=0)
        for start in range(0, len(matrix) + step, step)
    ]
    return np.sqrt(np.cumsum(sq_norms[::-1], axis=0)[::-1]) * _MARGIN


def _prune_candidates(
    query: np.ndarray,
    candidates: np.ndarray,
    norms: np.ndarray,
    active_idx: np.ndarray,
    k: int,
    step: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices in `active_idx` that may still rank in the top `k`, in input order, and their scores."""
    query_norms = _suffix_norms(query.astype(float), step)
    scores = np.zeros(len(active_idx), candidates.dtype)
    threshold = -math.inf
    for steps_done, stop in enumerate(range(step, len(candidates) + step, step), 1):
        scores += query[stop - step : stop] @ candidates[stop - step : stop].take(
            active_idx, axis=1
        )
        if len(active_idx) > k:
            # Fully scoring the current top k gives a lower bound on the final k-th best score.
            top_k = np.argpartition(scores, -k)[-k:]
            threshold = max(
                threshold,
                (
                    scores[top_k] + query[stop:] @ candidates[stop:, active_idx[top_k]]
                ).min(),
            )
            viable = (threshold - scores).astype(float) <= query_norms[
                steps_done
            ] * norms[steps_done, active_idx]
            active_idx = active_idx[viable]
            scores = scores[viable]
    return active_idx, scores


def _search_block(
    queries: pa.Table,
    candidates: pa.Table,
    k: int,
    scale: int,
    step: int,
    exclude_self: bool,
) -> pa.Table:
    if not len(queries) or not len(candidates):
        return _HITS_SCHEMA.empty_table()
    candidates = candidates.sort_by("id")
    ids = candidates["id"].to_numpy()
    vector_arrays = [
        table["vector"].combine_chunks() for table in (queries, candidates)
    ]
    num_dims = max(
        1, min(pc.max(vectors.value_lengths()).as_py() for vectors in vector_arrays)
    )
    query_matrix, candidate_matrix = (
        _quantize_vectors(vectors, num_dims, scale) for vectors in vector_arrays
    )
    dim_order = np.argsort(
        -np.square(query_matrix).sum(axis=1) * np.square(candidate_matrix).sum(axis=1)
    )
    query_matrix, candidate_matrix = query_matrix[dim_order], np.ascontiguousarray(
        candidate_matrix[dim_order]
    )
    norms = _suffix_norms(candidate_matrix, step)
    if norms.max() * _suffix_norms(query_matrix, num_dims).max() >= 2.0**52:
        # Integer sums may lose precision in float64 at this size, so use Python's arbitrary-precision integers.
        query_matrix, candidate_matrix = (
            m.astype(np.int64).astype(object) for m in (query_matrix, candidate_matrix)
        )

    query_ids, hit_ids, hit_scores = [], [], []
    for query_id, query in zip(queries["id"].to_pylist(), query_matrix.T, strict=True):
        eligible_idx = (
            np.flatnonzero(ids != query_id) if exclude_self else np.arange(len(ids))
        )
        active_idx, scores = _prune_candidates(
            query, candidate_matrix, norms, eligible_idx, k, step
        )
        top_k = np.argsort(-scores, kind="stable")[:k]
        query_ids += [query_id] * len(top_k)
        hit_ids += ids[active_idx[top_k]].tolist()
        hit_scores += map(int, scores[top_k])
    return pa.table([query_ids, hit_ids, hit_scores], schema=_HITS_SCHEMA)


def top_k_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    scale: int = 1024,
    exclude_self: bool = True,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    block_components: int = 1 << 22,
    dimensions_per_step: int = 16,
) -> DataFrame:
    """Return up to `k` best candidates per query as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Each component x is quantized to floor(`scale` * x), so scores are exact on every machine. Results are ranked by
    descending inner product, with ties broken by the smaller id. With `exclude_self`, a query skips its own id.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter vectors are zero-padded.
    Duplicate candidates are kept; queries are deduplicated by id, keeping the greatest vector. Quantized values are
    clipped to +/-2**52, and a score that overflows a long is ranked exactly but returned as null. Other columns are
    ignored. A block holds about `block_components` components, which bounds task memory without affecting the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def select_valid(df: DataFrame) -> DataFrame:
        is_finite = forall("vector", lambda component: F.abs(component) < math.inf)
        return (
            df.select(col(vec_id).cast("long"), vector)
            .toDF("id", "vector")
            .filter(isnotnull("id") & is_finite)
        )

    def count_blocks(df: DataFrame) -> int:
        return (
            1 + (df.agg(F.sum(size("vector") + 1)).first()[0] or 0) // block_components
        )

    def hash_to_block(num_blocks: int) -> Column:
        return pmod(xxhash64("id"), lit(num_blocks)).cast("int")

    def explode_blocks(num_blocks: int) -> Column:
        return explode(sequence(lit(0), lit(num_blocks - 1)))

    query_df = select_valid(queries).groupBy("id").agg(F.max("vector").alias("vector"))
    cand_df = select_valid(candidates)
    grid_rows = count_blocks(query_df)
    grid_cols = max(
        count_blocks(cand_df),
        math.ceil(cand_df.sparkSession.sparkContext.defaultParallelism / grid_rows),
    )
    query_df = query_df.select(
        "*",
        hash_to_block(grid_rows).alias("row"),
        explode_blocks(grid_cols).alias("column"),
    )
    cand_df = cand_df.select(
        "*",
        explode_blocks(grid_rows).alias("row"),
        hash_to_block(grid_cols).alias("column"),
    )
    hits = (
        query_df.groupBy("row", "column")
        .cogroup(cand_df.groupBy("row", "column"))
        .applyInArrow(
            lambda left, right: _search_block(
                left, right, k, scale, dimensions_per_step, exclude_self
            ),
            "query_id long, vec_id long, score decimal(38,0)",
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = hits.select(
        "query_id",
        rank.alias("rank"),
        "vec_id",
        col("score").try_cast("long").alias("score"),
    )
    return ranked.filter(col("rank") <= k)
