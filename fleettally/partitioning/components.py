"""Connected components of a graph whose edges connect nearby integer node IDs.

Links between nearby timestamps form such a graph, with paths so long that label propagation
would take thousands of iterations. Instead, nodes are bucketed into ID ranges of width
``stretch``, and each bucket is solved with union-find in a single task. Only components that
cross a bucket boundary are merged recursively, using much wider buckets at each level.
"""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor

from fleettally.sources.scratch import materialize


def label_components(edges: DataFrame, stretch: int = 4096) -> DataFrame:
    """Return ``node`` and ``component`` for each endpoint of distinct edges (``low`` < ``high``).

    Two nodes get the same component if and only if a path connects them.
    """
    return _label_recursively(edges, stretch, widening=stretch)


def _label_recursively(edges: DataFrame, stretch: int, widening: int) -> DataFrame:
    local_labels = materialize(_label_local_components(edges, stretch))
    is_in_own_bucket = floor(col("node") / stretch) == col("stretch")
    if local_labels.where(~is_in_own_bucket).isEmpty():
        return local_labels.select("node", col("root").alias("component"))

    # A boundary node has one root per bucket it appears in; these roots must be merged.
    nodes = local_labels.groupBy("node").agg(F.max("root").alias("high"))
    boundary_edges = (
        local_labels.join(nodes, "node")
        .where(col("root") < col("high"))
        .select(col("root").alias("low"), "high")
        .distinct()
    )
    merged = _label_recursively(
        boundary_edges, stretch * widening, widening
    ).withColumnRenamed("node", "high")
    return nodes.join(merged, "high", "left").select(
        "node", coalesce("component", "high").alias("component")
    )


def _label_local_components(edges: DataFrame, stretch: int) -> DataFrame:
    """Bucket edges by ``low`` and label each node with its smallest reachable node per bucket."""

    def union_find(edges_pdf: pd.DataFrame) -> pd.DataFrame:
        parent: dict[int, int] = {}

        def find_root(node: int) -> int:
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for low, high in zip(edges_pdf["low"].tolist(), edges_pdf["high"].tolist()):
            min_root, max_root = sorted((find_root(low), find_root(high)))
            parent[max_root] = min_root
        roots = pd.DataFrame(
            {"node": list(parent), "root": [find_root(node) for node in parent]}
        )
        return roots.assign(stretch=edges_pdf["stretch"].iloc[0])

    return (
        edges.select("low", "high", floor(col("low") / stretch).alias("stretch"))
        .groupBy("stretch")
        .applyInPandas(union_find, "node long, root long, stretch long")
    )
