"""Connected components of a graph with 64-bit integer node ids."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from cabinpulse.operators.joins import look_up
from cabinpulse.session import materialize

EDGE_SCHEMA = "node long, root long"
ROWS_PER_TASK = 1_000_000


def checkpoint_and_compact(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint and count a narrow DataFrame, then coalesce it so that later passes avoid near-empty tasks.

    Shuffle partitions are sized for the texts, which are a hundred times larger than their fingerprints and edges.
    """
    checkpointed_df = materialize(df)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_rows = checkpointed_df.coalesce(parallelism).count()
    return (
        checkpointed_df.coalesce(max(parallelism, 1 + n_rows // ROWS_PER_TASK)),
        n_rows,
    )


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Contract edges in memory to stars: one edge from each non-root `node` to its component's minimum, `root`."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = node_indices.reshape(2, len(src))
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = roots != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_child], "root": nodes[roots[is_child]]})


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if buffered_batches := list(batches):
        edges = pa.Table.from_batches(buffered_batches)
        yield to_star_edges(edges["node"].to_numpy(), edges["root"].to_numpy())


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes that have multiple roots or are both a child and a root, as `root` with their minimum `parent`."""
    endpoints = edges.selectExpr(
        "stack(2, node, root, root, CAST(NULL AS BIGINT)) AS (root, parent)"
    )
    parents = endpoints.groupBy("root").agg(
        F.min("parent").alias("parent"), count("*").alias("links")
    )
    return parents.filter("parent IS NOT NULL AND links > 1").drop("links")


def connected_components(
    edges: DataFrame, links_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Map each `node` in `edges` to its `root`, the smallest node in its component. Roots get no row of their own.

    `edges` point from a `node` to a smaller `root`, as produced by `to_star_edges`: many may share a root, but few
    should share a node. Two steps alternate, as in the large-star/small-star algorithm of Kiveris et al. (2014). Each
    partition of about `links_per_task` edges is contracted to stars, then pointer jumping redirects every edge to its
    root's root. The number of iterations is logarithmic in the longest path, and each iteration is checkpointed.
    """
    edges, n_edges = checkpoint_and_compact(edges)
    while True:
        n_tasks = 1 + n_edges // links_per_task
        edges, n_edges = checkpoint_and_compact(
            edges.repartition(n_tasks, "node").mapInArrow(_contract, EDGE_SCHEMA)
        )
        parents, n_unconverged = checkpoint_and_compact(_find_unconverged_nodes(edges))
        if not n_unconverged:
            return edges
        joined_df = look_up(edges, parents, "root", spread_by="node")
        edges = joined_df.select("node", coalesce("parent", "root").alias("root"))
