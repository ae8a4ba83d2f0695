"""Connected components of a large graph, using alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each task also
merges components locally, which eliminates most iterations. A step is correct for any partitioning
of the edges, so Spark may split the edges of a high-degree node across partitions.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, greatest, least, posexplode

from fleettally.llm.frames import materialize
from fleettally.sources.folder import Folder

EDGES_PER_BATCH = 500_000


def connected_components(edges: DataFrame, folder: Folder) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has two integer columns and is undirected. Self-loops and duplicates are allowed.
    """
    endpoint_cols = edges.columns
    edges = edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    edges = materialize(edges.filter("node != root"), folder)
    while not _is_star_forest(edges):
        symmetric_edges = edges.union(edges.select("root", "node"))
        edges = materialize(
            _run_star_step(_run_star_step(symmetric_edges, large=True), large=False),
            folder,
        )
    return edges


def find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component for an in-memory graph."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node that points to a root appears in exactly one edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("points", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), count("*").alias("uses")
    )
    return degrees.filter("points = 1 AND uses > 1").count() == 0


def _run_star_step(edges: DataFrame, large: bool) -> DataFrame:
    """Link each node and its neighbours (only larger ones if ``large``) to their local root."""

    def contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _coalesce_edge_batches(batches):
            endpoints = np.concatenate(
                [table["node"].to_numpy(), table["root"].to_numpy()]
            )
            nodes, indices = np.unique(endpoints, return_inverse=True)
            src, dst = indices.reshape(2, -1)
            roots = find_component_roots(len(nodes), src, dst)
            relinked = np.union1d(src, dst[dst > src] if large else dst)
            relinked = relinked[roots[relinked] != relinked]
            yield pa.record_batch(
                {"node": nodes[relinked], "root": nodes[roots[relinked]]}
            )

    return edges.hint("rebalance", "node").mapInArrow(
        contract_edges, "node long, root long"
    )


def _coalesce_edge_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, n_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        n_edges += len(batch)
        if n_edges >= EDGES_PER_BATCH:
            yield pa.Table.from_batches(buffer)
            buffer, n_edges = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
