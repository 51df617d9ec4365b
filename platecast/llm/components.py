"""Connected components of a graph given as an edge list."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, when, xxhash64

from platecast.operators.joins import skew_join
from platecast.sources.storage import MaterializeFn

EDGES_PER_TASK = 200_000


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the lowest node id in each node's component, given edges between ``src`` and ``dst``."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots


def connected_components(
    edges: DataFrame, materialize: MaterializeFn, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` with a representative node id as ``component``, given ``node`` and ``other`` edge columns.

    Each iteration contracts every node into its minimum neighbour under an ordering that varies by iteration, which
    shrinks any graph geometrically (Lacki, Mirrokni and Wlodarczyk 2018). Iterations use only aggregations and joins,
    so a node's edges are never collected in one task. Once at most ``edges_per_task`` edges remain, a single task
    computes their components. Nodes with no edge to another node are omitted.
    """
    edges = materialize(edges.select("node", "other").where("node != other").distinct())
    contractions = []
    while edges.count() > edges_per_task:
        contractions.append(
            materialize(_select_min_neighbours(edges, len(contractions)))
        )
        for _ in range(2):
            relabelled = skew_join(edges, contractions[-1], ["node"], spread_by="other")
            edges = relabelled.select(
                col("other").alias("node"), col("component").alias("other")
            )
        edges = materialize(edges.where("node != other").distinct())

    components = materialize(
        edges.coalesce(1).mapInArrow(
            _compute_local_components, "node long, component long"
        )
    )
    for contraction in reversed(contractions):
        final_labels = components.toDF("component", "final")
        joined = skew_join(
            contraction, final_labels, ["component"], "left", spread_by="node"
        )
        components = materialize(
            joined.select("node", coalesce("final", "component").alias("component"))
        )
    return components


def min_per_component(
    components: DataFrame, nodes: DataFrame, value: Column
) -> DataFrame:
    """Return each ``node`` of ``components`` with the minimum ``value`` over its component's ``nodes`` as ``lowest``."""
    min_values = (
        nodes.join(components, "node")
        .groupBy("component")
        .agg(F.min(value).alias("lowest"))
    )
    return skew_join(components, min_values, ["component"], spread_by="node").select(
        "node", "lowest"
    )


def _select_min_neighbours(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node to the minimum of itself and its neighbours, alternating between id order and hash order.

    Id order collapses a star around its lowest node in one iteration; hash order breaks up long chains.
    """

    def rank(col_name: str) -> Column:
        return xxhash64(col_name, lit(iteration)) if iteration % 2 else col(col_name)

    symmetric_edges = edges.union(edges.select("other", "node"))
    min_neighbours = symmetric_edges.groupBy("node").agg(
        min_by("other", rank("other")).alias("other")
    )
    return min_neighbours.select(
        "node",
        when(rank("other") < rank("node"), col("other"))
        .otherwise(col("node"))
        .alias("component"),
    )


def _compute_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.column_stack([batch["node"], batch["other"]]) for batch in batches
    ]
    if edge_arrays:
        nodes, indices = np.unique(
            np.concatenate(edge_arrays).ravel(), return_inverse=True
        )
        yield pa.record_batch(
            {
                "node": nodes,
                "component": nodes[
                    find_component_roots(len(nodes), indices[::2], indices[1::2])
                ],
            }
        )
