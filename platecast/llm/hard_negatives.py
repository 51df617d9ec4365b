"""Training triples for retrieval: an anchor, a positive, and a negative that scores nearly as high as the positive."""

import io
import itertools
import math
from dataclasses import asdict, dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    lit,
    map_from_entries,
    sequence,
    struct,
    transform,
    try_element_at,
)

from platecast.functions.arrays import l2_norm
from platecast.llm.buffers import lists_to_matrix
from platecast.llm.cover_tree import LEAF_ROWS, CoverTree
from platecast.llm.products import (
    MAX_SCORE,
    MIN_SCORE,
    TopKAccumulator,
    checked_score,
    exact_inner_products,
    downcast_integers,
)
from platecast.llm.steps import repartition_for_compute, integer_divide, stored_steps
from platecast.operators.joins import skew_join
from platecast.operators.ordering import top_k_per_group, with_row_index
from platecast.sources.storage import MaterializeFn, materialize

# Each wave of a search brings the number of trees visited to this many times what it was.
ROUND_GROWTH_FACTOR = 8

_TILE_KEYS = ("anchor_block", "tree")
_RESULT_SCHEMA = "anchor long, window int, vec_id long, score long"


def mine_hard_negatives(
    anchors: DataFrame,
    candidates: DataFrame,
    positives: int = 5,
    negatives: int = 10,
    shares: tuple[float, float] = (0.3, 0.9),
    *,
    anchor_rows: int = 4096,
    tree_rows: int = 16_384,
    leaf_rows: int = LEAF_ROWS,
    wave_growth: int = ROUND_GROWTH_FACTOR,
) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` that score within ``shares`` of it.

    Both tables have ``vec_id``, an integer ``label`` and a ``vector`` of whole numbers. A candidate's score is its
    exact inner product with the anchor; higher is better, and ties go to the lower id. Positives have the anchor's
    label and another id. Negatives have another label, and a score from the lower to the higher share of the
    positive's, both included: those above are likely mislabelled, and those below teach nothing. Returns ``anchor_id``,
    ``positive_id``, the negative's ``rank`` from 1, ``negative_id``, ``positive_score`` and ``negative_score``.

    The candidates are sorted by label and cut into cover trees of ``tree_rows``, so a common label fills many. A task
    searches one tree for ``anchor_rows`` anchors. Positives are sought only in the trees that hold the label. The trees
    are visited in waves that grow by ``wave_growth``, and a tree reports only what rivals the best of earlier waves.
    So the rows that an anchor gets back grow with the logarithm of the number of trees, and the result stays exact.

    Rows take no part if the id, the label or the vector is null, or a component is null or not finite. Short and empty
    vectors count as padded with zeros. A repeated row is a candidate, or an anchor, of its own. A positive that scores
    below zero has no negatives, and one whose score does not fit 64 bits is an error. Other columns are ignored, and an
    empty table gives no rows.
    """
    lowest, highest = (Fraction(str(share)) for share in shares)
    if min(positives, negatives) < 1 or not 0 <= lowest < highest <= 1:
        raise ValueError(
            "need at least one positive and one negative, and ascending shares from 0 to 1"
        )
    if wave_growth < 2:
        raise ValueError("wave_growth must be at least 2")
    with stored_steps(candidates.sparkSession) as store:
        candidates = _assign_blocks(candidates, "tree", tree_rows)
        anchors = _assign_blocks(
            anchors, "anchor_block", anchor_rows
        ).withColumnRenamed("position", "anchor")
        forest = _Forest.of(candidates, leaf_rows, wave_growth, store)

        homes = store(
            candidates.groupBy("label").agg(
                F.min("tree").alias("first"), F.max("tree").alias("last")
            )
        )
        at_home = skew_join(anchors, homes, ["label"], spread_by="anchor")
        from_zero = {
            "floors": array(lit(0).cast("long")),
            "ceilings": array(lit(MAX_SCORE)),
        }
        found = forest.search(
            at_home.withColumns(from_zero), positives, same_label=True
        )
        listed = collect_list(struct("vec_id", checked_score("score")))
        best = store(found.groupBy("anchor").agg(listed.alias("best")))

        windows = {
            "floors": transform(
                "best.score",
                lambda score: score - _floor_score_fraction(score, 1 - lowest),
            ),
            "ceilings": transform(
                "best.score", lambda score: _floor_score_fraction(score, highest)
            ),
            "first": lit(0),
            "last": lit(forest.size - 1).cast("long"),
        }
        asking = anchors.join(best, "anchor")
        found = forest.search(asking.withColumns(windows), negatives, same_label=False)
        positive = col("best")[col("window")]
        return materialize(
            found.join(
                asking.select("anchor", col("vec_id").alias("anchor_id"), "best"),
                "anchor",
            ).select(
                "anchor_id",
                positive["vec_id"].alias("positive_id"),
                "rank",
                col("vec_id").alias("negative_id"),
                positive["score"].alias("positive_score"),
                col("score").alias("negative_score"),
            )
        )


@dataclass(frozen=True)
class _Forest:
    """A stored table with one cover tree and its candidates in each of its ``size`` rows."""

    trees: DataFrame
    size: int
    wave_growth: int
    store: MaterializeFn

    @classmethod
    def of(
        cls,
        candidates: DataFrame,
        leaf_rows: int,
        wave_growth: int,
        store: MaterializeFn,
    ) -> "_Forest":
        def plant(block: pa.Table) -> pa.Table:
            vectors = _to_vector_matrix(block)
            content = io.BytesIO()
            rows = {
                "ids": block["vec_id"],
                "labels": block["label"],
                "vectors": downcast_integers(vectors),
            }
            np.savez(content, **rows, **asdict(CoverTree.of(vectors, leaf_rows)))
            return pa.table(
                {"tree": block["tree"][:1], "content": [content.getvalue()]}
            )

        trees = store(
            repartition_for_compute(candidates, "tree")
            .groupBy("tree")
            .applyInArrow(plant, "tree long, content binary")
        )
        return cls(trees, trees.count(), wave_growth, store)

    def search(self, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
        """The ``k`` best candidates of each ``window`` of an anchor, from its ``first`` to its ``last`` tree.

        A window is a place in the anchor's ``floors`` and ``ceilings``.
        """

        def leading(found: DataFrame) -> DataFrame:
            return top_k_per_group(
                found, ["anchor", "window"], [desc("score"), "vec_id"], k, "rank"
            )

        strides = [1]
        while strides[0] * self.wave_growth < self.size:
            strides.insert(0, strides[0] * self.wave_growth)
        best = leading(
            self._visit(anchors, _tree_ids_at_stride(strides[0]), k, same_label)
        )
        for wider, stride in itertools.pairwise(strides):
            best = self.store(best)
            unvisited = array_except(
                _tree_ids_at_stride(stride), _tree_ids_at_stride(wider)
            )
            found = self._visit(
                _raise_score_thresholds(anchors, best, k), unvisited, k, same_label
            )
            best = leading(found.unionByName(best.drop("rank")))
        return best

    def _visit(
        self, anchors: DataFrame, trees: Column, k: int, same_label: bool
    ) -> DataFrame:
        """Each window's ``k`` best in each of an anchor's ``trees``. A tree goes only where an anchor awaits it."""
        visited = explode(trees).alias("tree")
        visits = anchors.select(
            "anchor_block",
            visited,
            "anchor",
            "vec_id",
            "label",
            "vector",
            "floors",
            "ceilings",
        )
        ends = anchors.groupBy("anchor_block").agg(
            F.min("first").alias("first"), F.max("last").alias("last")
        )
        tiles = repartition_for_compute(
            ends.select("anchor_block", visited).toDF(*_TILE_KEYS), "tree"
        )
        copies = tiles.join(self.trees.hint("merge"), "tree").select(
            *_TILE_KEYS, "content"
        )
        left, right = (
            repartition_for_compute(side, *_TILE_KEYS).groupBy(*_TILE_KEYS)
            for side in (visits, copies)
        )
        return left.cogroup(right).applyInArrow(
            lambda asking, tree: _search_tile(asking, tree, k, same_label),
            _RESULT_SCHEMA,
        )


def _tree_ids_at_stride(stride: int) -> Column:
    """The multiples of ``stride`` from ``first`` to ``last``. Trees at even distances hold a fair mix of the labels."""
    return F.filter(sequence("first", "last"), lambda tree: tree % stride == 0)


def _raise_score_thresholds(anchors: DataFrame, best: DataFrame, k: int) -> DataFrame:
    """Lift each full window's floor to its last leader's score, which a tie with a lower id may still displace."""
    by_window = map_from_entries(collect_list(struct("window", "score")))
    bars = best.where(col("rank") == k).groupBy("anchor").agg(by_window.alias("bars"))
    floors = transform(
        "floors", lambda floor, window: greatest(floor, try_element_at("bars", window))
    )
    return anchors.join(bars, "anchor", "left").withColumn("floors", floors)


def _assign_blocks(rows: DataFrame, name: str, size: int) -> DataFrame:
    """The usable rows in the order of their labels, each with its ``position`` and the number of its block."""
    typed = rows.selectExpr(
        "cast(vec_id as long)", "cast(label as long)", "cast(vector as array<double>)"
    )
    usable = typed.dropna().where(l2_norm("vector") < math.inf)
    return with_row_index(usable, ["label", "vec_id"]).withColumn(
        name, integer_divide("position", size)
    )


def _floor_score_fraction(score: Column, share: Fraction) -> Column:
    """A share of a score that is not negative, rounded down without any error."""
    return integer_divide(
        score.cast("decimal(19, 0)") * share.numerator, share.denominator
    )


def _to_vector_matrix(rows: pa.Table, width: int = 0) -> np.ndarray:
    return lists_to_matrix(
        rows["vector"],
        max(pc.max(pc.list_value_length(rows["vector"])).as_py(), width),
        float,
    )


def _search_tile(
    anchors: pa.Table, stored: pa.Table, k: int, same_label: bool
) -> pa.Table:
    if not len(anchors):
        return pa.table({})
    content = dict(np.load(io.BytesIO(stored["content"][0].as_buffer())))
    ids = content.pop("ids")
    labels = content.pop("labels")
    vectors = content.pop("vectors").astype(float)
    own_ids = anchors["vec_id"].to_numpy()
    own_labels = anchors["label"].to_numpy()
    queries = _to_vector_matrix(anchors, vectors.shape[1])[:, : vectors.shape[1]]

    counts = pc.list_value_length(anchors["floors"]).to_numpy()
    floors, ceilings = (
        lists_to_matrix(anchors[name], counts.max(), np.int64)
        for name in ("floors", "ceilings")
    )
    unused = np.arange(counts.max()) >= counts[:, None]
    floors[unused], ceilings[unused] = MAX_SCORE, MIN_SCORE
    leaders = TopKAccumulator(floors.ravel(), k)
    floors = leaders.to_beat.reshape(floors.shape)

    for asking, rows in CoverTree(**content).descend(
        vectors, queries, floors, ceilings
    ):
        scores = exact_inner_products(queries[asking], vectors[rows])
        fits = (own_labels[asking, None] == labels[rows]) == same_label
        if same_label:
            fits &= own_ids[asking, None] != ids[rows]
        askers, places = np.nonzero(
            fits & (scores >= floors[asking].min(axis=1, keepdims=True))
        )
        scores = scores[askers, places]
        askers = asking[askers]
        hits, windows = np.nonzero(
            (scores[:, None] >= floors[askers]) & (scores[:, None] <= ceilings[askers])
        )
        leaders.offer(
            askers[hits] * floors.shape[1] + windows,
            scores[hits],
            ids[rows[places[hits]]],
        )

    searches, scores, found = leaders.entries()
    askers, windows = np.divmod(searches, floors.shape[1])
    return pa.table(
        {
            "anchor": anchors["anchor"].take(askers),
            "window": windows.astype(np.int32),
            "vec_id": found,
            "score": scores,
        }
    )
