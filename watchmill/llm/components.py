"""Distributed connected components. Each task contracts its partition of the edges, then alternating
large-star and small-star steps (Kiveris et al., 2014) merge components that span partitions.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchmill.llm.workspace import Workspace
from watchmill.toolkit.ranking import skew_join_grouping_key

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame,
    max_edges: int,
    workspace: Workspace,
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Map each ``node`` in ``edges`` (two id columns) to ``root``, its component's minimum id.

    Roots have no row of their own. ``max_edges`` is an upper bound that sets the partition count.
    Edges are partitioned round-robin rather than by node, so high-degree nodes need no extra
    memory. No step increases the edge count.
    """
    num_partitions = max_edges // edges_per_task + 1
    while True:
        partitioned = edges.toDF("node", "root").repartition(num_partitions)
        contracted = workspace.store(
            partitioned.mapInArrow(_contract_local_components, "node long, root long")
        )
        if num_partitions == 1 or _is_star_forest(contracted):
            return contracted
        edges = _small_star(_large_star(contracted).distinct()).distinct()


def _contract_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Contract each component within a partition to a star rooted at its minimum id."""
    pairs = [
        np.array([batch["node"].to_numpy(), batch["root"].to_numpy()])
        for batch in batches
    ]
    ids, endpoints = np.unique(
        np.hstack([np.empty((2, 0), np.int64), *pairs]), return_inverse=True
    )
    roots = np.arange(len(ids))
    endpoints = endpoints.reshape(2, -1)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    nodes = np.flatnonzero(roots != np.arange(len(ids)))
    yield pa.record_batch([ids[nodes], ids[roots[nodes]]], ["node", "root"])


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, has_root)")
    violation_flags = endpoints.groupBy("id").agg(
        F.expr("bool_or(has_root) AND count(*) > 1 AS tangled")
    )
    return violation_flags.filter("tangled").count() == 0


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    by_node = edges.groupBy(*map(F.expr, skew_join_grouping_key("node")))
    return by_node.agg(F.min("root").alias("lowest")).select("node", "lowest")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum id in its neighbourhood."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("node", "root")
    return edges.join(min_neighbours, "root", "left").selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum id among them."""
    joined = edges.join(_get_min_neighbours(edges), "node")
    return joined.selectExpr("IF(root = lowest, node, root) AS node", "lowest AS root")
