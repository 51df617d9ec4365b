"""Embedding deduplication by blocked cosine similarity within spherical k-means cells (Abbas et al. 2023)."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    when,
    xxhash64,
)

from platecast.llm.buffers import lists_to_matrix
from platecast.llm.components import (
    connected_components,
    min_per_component,
    find_component_roots,
)
from platecast.llm.steps import (
    repartition_for_compute,
    explode_range,
    sample_by_hash,
    stored_steps,
)
from platecast.operators.batches import as_lists, dense
from platecast.operators.joins import lookup_join, skew_join
from platecast.sources.storage import materialize

_SAMPLES_PER_CELL = 16
_KMEANS_ITERATIONS = 8
_PRODUCTS_PER_STEP = 1 << 21
_TILE_KEYS = ("cell", "low", "high")


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    *,
    probes: int = 4,
    block_rows: int = 1024,
    max_sample: int = 200_000,
) -> DataFrame:
    """Group rows whose ``embedding`` cosine similarity is at least ``threshold``, and flag one per group to keep.

    Returns, per row, ``vec_id``, ``n_links`` (the number of other rows linked directly), ``component_id`` (the lowest
    id in its connected component) and ``kept``. There are no false positives, and a link is missed only if its two
    vectors share no cell.

    Identical vectors are deduplicated before the search. The number of cells is about the square root of the vector
    count, and centroids are fitted on 16 vectors per cell, up to ``max_sample`` in total. Each vector is assigned to
    its ``probes`` nearest cells, and a pair is counted only in the lowest-numbered cell it shares. Cells are split into
    blocks of about ``block_rows``; a task multiplies two blocks and emits a count and one edge per vector, never the
    full list of pairs.

    A vector that is null, empty or zero, or contains a null or non-finite component, has no links. Short vectors are
    zero-padded. Duplicate rows link to each other and get the same result. A row with a null id is linked like any
    other but is never kept. Other columns are ignored, and empty input returns no rows.
    """
    vectors_df = embeddings.select(
        col("vec_id").cast("long"),
        _valid_vector_or_null(col("embedding")).alias("vector"),
    )
    with stored_steps(embeddings.sparkSession) as store:
        by_vector = vectors_df.dropna(subset="vector").groupBy("vector")
        nodes = by_vector.agg(
            count("*").alias("copies"), F.min("vec_id").alias("first_id")
        )
        nodes = materialize(nodes.withColumn("node", monotonically_increasing_id()))
        centroids = _fit_centroids(nodes, max_sample)
        assignments = store(
            nodes.select(
                "node",
                "copies",
                "vector",
                _assign_nearest_cells(centroids, probes).alias("cells"),
            )
        )

        members = assignments.withColumn("cell", explode("cells"))
        block_counts = store(
            members.groupBy("cell").agg(ceil(count("*") / block_rows).alias("blocks"))
        )
        members = lookup_join(members, block_counts, "cell", spread_by="node")
        members = members.withColumns(
            {
                "block": pmod(xxhash64("node"), "blocks"),
                "facing": explode_range("blocks"),
            }
        )
        tiles = members.withColumns(
            {"low": least("block", "facing"), "high": greatest("block", "facing")}
        )
        dim = centroids.shape[1]
        edges = store(
            repartition_for_compute(tiles, *_TILE_KEYS)
            .groupBy(*_TILE_KEYS)
            .applyInArrow(
                lambda tile: _compare_tile(tile, dim, threshold),
                "node long, other long, linked long",
            )
        )
        components = min_per_component(
            connected_components(edges, store), nodes, col("first_id")
        )
        linked_nodes = materialize(
            edges.groupBy("node")
            .agg(F.sum("linked").alias("linked"))
            .join(components, "node")
        )

    results = skew_join(
        vectors_df,
        nodes.join(linked_nodes, "node", "left"),
        ["vector"],
        "left",
        spread_by="vec_id",
    )
    component_id = coalesce("lowest", "first_id", "vec_id")
    return results.select(
        "vec_id",
        (coalesce("copies", lit(1)) - 1 + coalesce("linked", lit(0))).alias("n_links"),
        component_id.alias("component_id"),
        coalesce(component_id == col("vec_id"), lit(False)).alias("kept"),
    )


def _valid_vector_or_null(vector: Column) -> Column:
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return when(is_finite & exists(vector, lambda x: x != 0), vector)


def _to_scaled_matrix(column: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert vectors to a matrix, scaling each by a power of two to keep its squares in range without rounding error."""
    matrix = lists_to_matrix(column, dim, np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _find_nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray, k: int
) -> np.ndarray:
    batch_size = max(_PRODUCTS_PER_STEP // len(centroids), 1)
    nearest = np.empty((len(vectors), k), np.int32)
    for start in range(0, len(vectors), batch_size):
        similarities = vectors[start : start + batch_size] @ centroids.T
        nearest[start : start + batch_size] = np.argpartition(similarities, -k)[:, -k:]
    return nearest


def _fit_centroids(nodes: DataFrame, max_sample: int) -> np.ndarray:
    num_vectors, dim = nodes.agg(count("*"), F.max(size("vector"))).first()
    if not num_vectors:
        return np.ones((1, 1))
    num_cells = max(min(math.isqrt(num_vectors), max_sample // _SAMPLES_PER_CELL), 1)
    sample = _to_scaled_matrix(
        sample_by_hash(nodes, "vector", num_cells * _SAMPLES_PER_CELL).toArrow()[
            "vector"
        ],
        dim,
    )
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    centroids = sample[:num_cells].copy()
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _find_nearest_centroids(sample, centroids, 1)[:, 0], sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids


def _assign_nearest_cells(centroids: np.ndarray, probes: int) -> Column:
    @arrow_udf("array<int>")
    def assign_cells(vectors: pa.Array) -> pa.Array:
        return as_lists(
            _find_nearest_centroids(
                _to_scaled_matrix(vectors, centroids.shape[1]),
                centroids,
                min(probes, len(centroids)),
            )
        )

    return assign_cells("vector")


def _compare_tile(tile: pa.Table, dim: int, threshold: float) -> pa.Table:
    cell, low_block, high_block = (tile[name][0].as_py() for name in _TILE_KEYS)
    vectors = _to_scaled_matrix(tile["vector"], dim)
    cells = dense(tile["cells"])
    block_ids = tile["block"].to_numpy()
    norms = np.linalg.norm(vectors, axis=1)
    rows = np.flatnonzero(block_ids == low_block)
    columns = np.flatnonzero(block_ids == high_block)
    is_similar = (
        vectors[rows] @ vectors[columns].T / np.outer(norms[rows], norms[columns])
        >= threshold
    )
    left, right = np.nonzero(
        np.triu(is_similar, 1) if low_block == high_block else is_similar
    )
    left, right = rows[left], columns[right]
    for probe in range(cells.shape[1]):
        probed_cells = cells[left, probe]
        keep_mask = (probed_cells >= cell) | (
            cells[right] != probed_cells[:, None]
        ).all(axis=1)
        left, right = left[keep_mask], right[keep_mask]

    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    link_counts = np.zeros(len(tile), np.int64)
    np.add.at(link_counts, left, copies[right])
    np.add.at(link_counts, right, copies[left])
    edges = pa.table(
        {
            "node": nodes,
            "other": nodes[find_component_roots(len(tile), left, right)],
            "linked": link_counts,
        }
    )
    return edges.filter(link_counts > 0)
