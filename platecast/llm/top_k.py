"""Exact top-k search by inner product over norm-sorted blocks (Teflioudi et al. 2015; Li et al. 2017)."""

import io
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
)

from platecast.functions.arrays import l2_norm
from platecast.llm.buffers import lists_to_matrix, find_run_offsets
from platecast.llm.products import (
    MIN_SCORE,
    TopKAccumulator,
    checked_score,
    exact_inner_products,
    downcast_integers,
)
from platecast.llm.steps import repartition_for_compute, integer_divide
from platecast.operators.ordering import top_k_per_group, with_row_index
from platecast.sources.storage import materialize

# Fraction of a block's energy (squared norm) covered by the partial inner products; the remainder is upper-bounded.
_HEAD_ENERGY_FRACTION = 0.9
# Bounds are computed in floating point and relaxed by this tolerance so that rounding cannot prune a true result.
_TOLERANCE = 1e-9
_ITEMS_PER_STEP = 512
_PAIRS_PER_STEP = 8192
_TILE_KEYS = ("query_block", "item_block")
_PACKED_ITEMS_SCHEMA = "item_block long, position long, content binary"
_RESULT_SCHEMA = "query_row long, query_id long, vec_id long, score long"


def top_k_inner_products(
    queries: DataFrame,
    items: DataFrame,
    k: int = 20,
    *,
    query_rows: int = 8192,
    item_rows: int = 16_384,
) -> DataFrame:
    """Return the top ``k`` items by inner product for each query, excluding items with the query's own id.

    Both inputs have ``vec_id`` and ``vector``, an array of integer values. Returns ``query_id``, a 1-based ``rank``,
    ``vec_id`` and the exact ``score``. Ties are broken by the lower id.

    Items are sorted by descending norm and split into blocks of ``item_rows``. Searching the first block gives each
    query a score threshold, which prunes the remaining blocks whose norms are too small to reach it. Each task holds
    one item block and about ``query_rows`` queries. It projects both onto the block's singular vectors, computes
    partial inner products over the leading coordinates, bounds the remainder by Cauchy-Schwarz, and computes exact
    scores only for pairs whose upper bound reaches the threshold.

    Rows are dropped if the id or vector is null, or if a component is null or non-finite. Vectors of any magnitude are
    accepted; an error is raised only if a returned score overflows 64 bits. Short and empty vectors are zero-padded.
    Duplicate rows are treated as separate items or queries. Other columns are ignored, and empty input returns no rows.
    """
    if k < 1:
        raise ValueError("k must be positive")
    ranked = with_row_index(_filter_valid_vectors(items), [desc("norm"), "vec_id"])
    items = ranked.withColumn("item_block", integer_divide("position", item_rows))
    block_stats = sorted(
        items.groupBy("item_block")
        .agg(F.max("norm"), F.max(F.size("vector")))
        .collect()
    )
    max_norms = np.array([norm for _, norm, _ in block_stats])

    queries = materialize(
        _filter_valid_vectors(queries).withColumn(
            "query_row", monotonically_increasing_id()
        )
    )
    num_queries, width = queries.agg(count("*"), F.max(F.size("vector"))).first()
    width = max([width or 1, *(size for _, _, size in block_stats)])
    num_query_blocks = lit(max(math.ceil(num_queries / query_rows), 1))
    queries = queries.withColumn(
        "query_block", pmod(xxhash64("query_row"), num_query_blocks)
    )
    packed_items = materialize(
        items.mapInArrow(
            lambda batches: _pack_items(batches, width), _PACKED_ITEMS_SCHEMA
        )
    )

    def search_blocks(query_df: DataFrame, first_block: int) -> DataFrame:
        """Search from ``first_block`` to each query's ``last_block``, replicating items only to tiles with queries."""
        item_block = explode(
            sequence(lit(first_block).cast("long"), "last_block")
        ).alias("item_block")
        last_blocks = query_df.groupBy("query_block").agg(
            F.max("last_block").alias("last_block")
        )
        tiles = repartition_for_compute(
            last_blocks.select("query_block", item_block), "item_block"
        )
        tile_items = tiles.join(packed_items.hint("merge"), "item_block").select(
            *_TILE_KEYS, "position", "content"
        )
        sides = query_df.select("*", item_block), tile_items.toDF(*tile_items.columns)
        left, right = (
            repartition_for_compute(side, *_TILE_KEYS).groupBy(*_TILE_KEYS)
            for side in sides
        )
        return left.cogroup(right).applyInArrow(
            lambda query_table, item_table: _search_tile(
                query_table, item_table, width, k
            ),
            _RESULT_SCHEMA,
        )

    @arrow_udf("long")
    def find_last_candidate_block(norm: pa.Array, threshold: pa.Array) -> pa.Array:
        min_item_norm = (
            threshold.to_numpy() / np.maximum(norm.to_numpy(), 1) * (1 - _TOLERANCE)
        )
        return pa.array(np.searchsorted(-max_norms, -min_item_norm, "right") - 1)

    candidates = materialize(
        search_blocks(
            queries.withColumns({"last_block": lit(0), "to_beat": lit(MIN_SCORE)}), 0
        )
    )
    thresholds = candidates.groupBy("query_row").agg(
        when(count("*") >= k, F.min("score")).alias("to_beat")
    )
    pending = queries.join(thresholds, "query_row", "left").withColumn(
        "to_beat", coalesce("to_beat", lit(MIN_SCORE))
    )
    pending = materialize(
        pending.withColumn("last_block", find_last_candidate_block("norm", "to_beat"))
    )
    candidates = candidates.union(search_blocks(pending.where("last_block > 0"), 1))
    top_k = top_k_per_group(
        candidates, ["query_row"], [desc("score"), "vec_id"], k, "rank"
    )
    return top_k.select("query_id", "rank", "vec_id", checked_score("score"))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(col("vec_id").cast("long"), col("vector").cast("array<double>"))
    df = df.withColumn("norm", l2_norm("vector"))
    return df.where(col("vec_id").isNotNull() & (col("norm") < math.inf))


def _pack_items(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Serialize each run of consecutive items in a block into one row, downcasting the components to save space."""
    for batch in filter(len, batches):
        offsets = find_run_offsets(
            batch["item_block"].to_numpy(),
            batch["position"].to_numpy() - np.arange(len(batch)),
        )
        for start, stop in zip(offsets, offsets[1:]):
            run, content = batch[start:stop], io.BytesIO()
            np.savez(
                content,
                run["vec_id"],
                run["norm"],
                downcast_integers(lists_to_matrix(run["vector"], width, float)),
            )
            yield run.select(["item_block", "position"])[:1].append_column(
                "content", pa.array([content.getvalue()])
            )


def _project_for_upper_bound(
    queries: np.ndarray, items: np.ndarray
) -> list[np.ndarray]:
    """Reduce both sides to leading coordinates plus a residual norm, so their product upper-bounds the exact score."""
    _, energy, axes = np.linalg.svd(items.T @ items)
    head_dims = (
        int(np.searchsorted(np.cumsum(energy), _HEAD_ENERGY_FRACTION * energy.sum()))
        + 1
    )
    rotated = (queries @ axes.T, items @ axes.T)
    return [
        np.column_stack(
            [side[:, :head_dims], np.linalg.norm(side[:, head_dims:], axis=1)]
        )
        for side in rotated
    ]


def _search_tile(
    queries: pa.Table, packed_items: pa.Table, width: int, k: int
) -> pa.Table:
    runs = [
        np.load(io.BytesIO(content.as_buffer())).values()
        for content in packed_items.sort_by("position")["content"]
    ]
    item_ids, item_norms, items = map(np.concatenate, zip(*runs))
    query_matrix = lists_to_matrix(queries["vector"], width, float)
    item_matrix = items.astype(float)
    query_ids = queries["vec_id"].to_numpy()
    query_norms = queries["norm"].to_numpy()
    query_bounds, item_bounds = _project_for_upper_bound(query_matrix, item_matrix)
    top_k = TopKAccumulator(queries["to_beat"].to_numpy(), k)
    start = 0

    while start < len(items):
        max_scores = query_norms * item_norms[start]
        active = np.flatnonzero(max_scores * (1 + _TOLERANCE) >= top_k.to_beat)
        if not len(active):
            break
        # Start with small steps to raise the pruning thresholds before evaluating many pairs.
        stop = start + min(start + 2 * k, _ITEMS_PER_STEP)
        thresholds = np.where(
            top_k.to_beat > MIN_SCORE, top_k.to_beat - _TOLERANCE * max_scores, -np.inf
        )
        rows, columns = np.nonzero(
            query_bounds[active] @ item_bounds[start:stop].T >= thresholds[active, None]
        )
        for chunk in (
            slice(offset, offset + _PAIRS_PER_STEP)
            for offset in range(0, len(rows), _PAIRS_PER_STEP)
        ):
            query_idx = active[rows[chunk]]
            item_idx = start + columns[chunk]
            scores = exact_inner_products(
                query_matrix[query_idx, None], item_matrix[item_idx, None]
            ).ravel()
            not_self = query_ids[query_idx] != item_ids[item_idx]
            top_k.offer(
                query_idx[not_self], scores[not_self], item_ids[item_idx[not_self]]
            )
        start = stop

    query_indices, scores, matched_ids = top_k.entries()
    query_rows = queries["query_row"].take(query_indices)
    return pa.table(
        {
            "query_row": query_rows,
            "query_id": query_ids[query_indices],
            "vec_id": matched_ids,
            "score": scores,
        }
    )
