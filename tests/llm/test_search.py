import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from cabinpulse.llm import queries, search
from tests.helpers import assert_matches_sql, assert_rows, make_df

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(rows, k):
    quantized = [
        (vec_id, [max(-(2**52), min(math.floor(1024 * x), 2**52)) for x in vector])
        for vec_id, vector in rows
        if vec_id is not None
        and vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    for query_id, query in dict(quantized).items():
        scored = sorted(
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in quantized
            if vec_id != query_id
        )
        for rank, (neg_score, vec_id) in enumerate(scored[:k], 1):
            yield query_id, rank, vec_id, (
                -neg_score if -(2**63) < neg_score <= 2**63 else None
            )


def test_nearest_vectors_matches_brute_force_sql(spark, medium_dir):
    assert_matches_sql(
        queries.nearest_vectors(spark, medium_dir),
        queries.NEAREST_VECTORS_SQL,
        medium_dir,
    )


@pytest.mark.parametrize("k, block_components", [(4, 150), (500, 10**6)])
def test_top_k_is_exact_for_ties_and_edge_case_vectors_across_block_sizes(
    spark, k, block_components
):
    rng = np.random.default_rng(0)
    vectors = [
        *rng.integers(-2, 3, (40, 7)) / 2,
        *rng.normal(size=(20, 7)),
        *[np.ones(7)] * 30,
    ]
    rows = [(i - 10, vector.tolist()) for i, vector in enumerate(vectors)]
    large_vectors = [[3e5 + 1 / 1024] * 7, [3e5] * 7, [-1e30] * 7]
    edge_cases = [
        None,
        [],
        [0.5],
        [1.0] * 12,
        [1.0, None],
        [math.nan],
        [-math.inf],
        *large_vectors,
    ]
    rows += [*enumerate(edge_cases, 100), (None, [9.0]), rows[0]]
    vectors_df = make_df(spark, rows, SCHEMA).withColumns(
        {"id": lit(0), "row": lit(0), "score": lit(0)}
    )
    neighbours_df = search.top_k_neighbours(
        vectors_df,
        vectors_df,
        k,
        block_components=block_components,
        dimensions_per_step=2,
    )
    assert_rows(neighbours_df, brute_force_top_k(rows, k))


def test_bounds_prune_most_candidates_before_reading_all_dimensions():
    class ReadCountingArray(np.ndarray):
        def take(self, indices, **kwargs):
            read_counts.append(len(indices))
            return np.asarray(self).take(indices, **kwargs)

    read_counts, rng = [], np.random.default_rng(0)
    columns = np.floor(
        rng.normal(size=(64, 2000)) * 1024 * 0.9 ** np.arange(64)[:, None]
    )
    norms = search._suffix_norms(columns, 16)
    candidates, _ = search._prune_candidates(
        columns[:, 0], columns.view(ReadCountingArray), norms, np.arange(2000), 10, 16
    )
    assert set(candidates) == set(np.argsort(columns[:, 0] @ columns)[-10:])
    assert read_counts[0] == 2000 and max(read_counts[1:]) < 200


def test_empty_input_or_self_match_returns_no_rows(spark):
    empty_df = make_df(spark, [], SCHEMA)
    single_row_df = make_df(spark, [(1, [1.0])], SCHEMA)
    for query_df, corpus_df in [
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ]:
        assert search.top_k_neighbours(query_df, corpus_df).collect() == []
