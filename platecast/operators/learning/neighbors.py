"""Approximate nearest neighbour search over dense vectors, implemented as a join on k-means cells."""

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit

from platecast.operators.batches import dense, map_dense
from platecast.operators.learning.tiles import nearest_in_blocks
from platecast.operators.ordering import top_k_per_group
from platecast.operators.splits import SEED
from platecast.sources.storage import materialize

DEFAULT_PROBES = 16

_CELL_COUNT_FACTOR = 2
_SAMPLES_PER_CELL = 32
_ITERATIONS = 6
_DISTANCES_PER_BATCH = 1 << 22


def nearest_neighbors(
    queries: DataFrame, candidates: DataFrame, k: int, num_probes: int = DEFAULT_PROBES
) -> DataFrame:
    """Find the ``k`` nearest candidates for each query.

    Both inputs have ``id`` and ``features``. The result has ``id``, ``neighbor``, Euclidean ``distance`` and a 1-based
    ``position``. Each query searches the ``num_probes`` cells with the nearest centroids, so true neighbours in more
    distant cells are missed. At most ``k`` candidates are kept for each distinct feature vector.
    """
    deduplicated = materialize(
        top_k_per_group(candidates, ["features"], ["id"], k).select("id", "features")
    )
    assignments = materialize(
        assign_to_cells(queries, deduplicated, max(num_probes, k))
    )
    return top_k_per_group(
        nearest_in_blocks(assignments, _feature_distances, k),
        ["id"],
        ["distance", "neighbor"],
        k,
    )


def assign_to_cells(
    queries: DataFrame, candidates: DataFrame, num_probes: int
) -> DataFrame:
    """Assign each candidate to its nearest cell and each query to its ``num_probes`` nearest non-empty cells.

    ``candidates`` should be materialized. The cell ID is returned in ``block``. The number of cells, and therefore the
    number of comparisons per query, grows with the square root of the candidate count. Centroids are fitted on a
    sample of about 32 rows per cell, then every row is assigned.
    """
    num_candidates = candidates.count()
    num_cells, centroids = _CELL_COUNT_FACTOR * math.isqrt(num_candidates), None
    if num_candidates:
        sample = candidates.sample(
            min(num_cells * _SAMPLES_PER_CELL / num_candidates, 1.0), SEED
        )
        kmeans = KMeans(k=num_cells, initMode="random", maxIter=_ITERATIONS, seed=SEED)
        model = kmeans.fit(
            materialize(
                sample.select(array_to_vector(col("features")).alias("features"))
            )
        )
        centroids = np.array(model.clusterCenters())[
            np.flatnonzero(model.summary.clusterSizes)
        ]

    def assign_blocks(df: DataFrame, is_query: bool, max_cells: int) -> DataFrame:
        block = (
            lit(0)
            if centroids is None
            else explode(_nearest_cells(centroids, min(max_cells, len(centroids))))
        )
        return df.select(
            "id", "features", lit(is_query).alias("is_query"), block.alias("block")
        )

    return assign_blocks(queries, True, num_probes).union(
        assign_blocks(candidates, False, 1)
    )


def _nearest_cells(centroids: np.ndarray, k: int) -> Column:
    def find_nearest(rows: np.ndarray) -> np.ndarray:
        chunks = np.array_split(
            rows, len(rows) * len(centroids) // _DISTANCES_PER_BATCH + 1
        )
        return np.vstack(
            [
                np.argpartition(_pairwise_distances(chunk, centroids), k - 1)[:, :k]
                for chunk in chunks
            ]
        )

    return map_dense(find_nearest, "features", "bigint")


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(
        np.maximum(
            (left**2).sum(axis=1)[:, None]
            + (right**2).sum(axis=1)
            - 2 * left @ right.T,
            0,
        )
    )


def _feature_distances(queries: pa.Table, candidates: pa.Table) -> np.ndarray:
    return _pairwise_distances(
        dense(queries["features"]), dense(candidates["features"])
    )
