"""Connected components by local contraction.

The method follows Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local
Contractions" (2018). Every node merges into its lowest-hash neighbour, which shrinks the graph by
a constant fraction per iteration and collapses a clique in one. Nothing is collected to the driver.
Once a count shows that the remaining graph is small enough, a single task solves it.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from oddbeat.llm.tables import broadcast_if_small, stored
from oddbeat.settings import MAX_GROUP_ROWS


def connected_components(
    edges: DataFrame, scratch_dir: str, step: int = 0
) -> DataFrame:
    """Return a materialized ``node`` to ``component`` mapping for materialized ``edges`` (a, b).

    Each component is identified by the id of one of its nodes.
    """
    if edges.count() <= MAX_GROUP_ROWS.of(edges.sparkSession):
        components = edges.coalesce(1).mapInArrow(
            _compute_local_components, "node long, component long"
        )
        return stored(components, scratch_dir)

    symmetric_edges = "inline(array((a AS node, b AS other), (b AS node, a AS other)))"
    ranks = [
        f"struct(xxhash64({col}, {step}) AS draw, {col} AS id)"
        for col in ("node", "other")
    ]
    min_hash_node = expr(f"min(least({', '.join(ranks)})).id AS component")
    labels = stored(
        edges.selectExpr(symmetric_edges).groupBy("node").agg(min_hash_node),
        scratch_dir,
    )

    relabeled = edges
    for col in ("a", "b"):
        relabeled = (
            with_component(relabeled, labels, col)
            .drop(col)
            .withColumnRenamed("component", col)
        )
    contracted = (
        relabeled.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    final_labels = connected_components(
        stored(contracted, scratch_dir), scratch_dir, step + 1
    )
    targets = labels.withColumnRenamed("component", "target")
    return stored(
        with_component(targets, final_labels, "target").drop("target"), scratch_dir
    )


def with_component(df: DataFrame, components: DataFrame, node_col: str) -> DataFrame:
    """Add the ``component`` of each row's node. An isolated node is its own component."""
    lookup_df = broadcast_if_small(components.withColumnRenamed("node", node_col))
    component = coalesce("component", node_col).alias("component")
    return df.join(lookup_df, node_col, "left").select(*df.columns, component)


def _compute_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edge_arrays = [np.column_stack([batch["a"], batch["b"]]) for batch in batches]
    if not edge_arrays:
        return
    nodes, edges = np.unique(np.concatenate(edge_arrays), return_inverse=True)
    parent = np.arange(len(nodes))
    while len(edges := edges[edges[:, 0] != edges[:, 1]]):
        np.minimum.at(parent, edges.max(axis=1), edges.min(axis=1))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        edges = parent[edges]
    yield pa.record_batch({"node": nodes, "component": nodes[parent]})
