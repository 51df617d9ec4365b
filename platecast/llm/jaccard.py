"""Exact Jaccard self-join on word shingles, using size-banded tiles and bitmap filters (Sandes et al. 2020)."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from platecast.llm.buffers import Texts, chunk_batches, rebatch_by_group
from platecast.llm.components import connected_components, min_per_component
from platecast.llm.shingles import ShingleSets, Tile, compute_frequency_levels
from platecast.llm.steps import (
    DOCUMENT_KEYS,
    repartition_for_compute,
    explode_range,
    with_document_keys,
    integer_divide,
    restore_original_columns,
    stored_steps,
)
from platecast.operators.batches import as_lists, dense
from platecast.operators.joins import skew_join
from platecast.operators.ordering import first_per_key
from platecast.sources.storage import MaterializeFn, materialize

# Two independent hashes that together form a text's fingerprint.
_TEXT_KEYS = ["text_key", "text_check"]
_TILE_KEYS = ["leader", "probe_block", "block"]
_BLOCK_WORDS = 1 << 20
_COUNTER_SLICES = 64


@dataclass(frozen=True)
class NearDuplicates:
    """Near-duplicate groups of ``documents``. ``texts`` has one row per distinct text, with its first document's keys."""

    documents: DataFrame
    texts: DataFrame

    def components(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (lowest reachable id) and, if counted, ``n_links``."""
        fingerprints = _with_fingerprints(self.documents).select("doc_id", *_TEXT_KEYS)
        joined = skew_join(
            fingerprints,
            self.texts.drop("id_key", "leads"),
            _TEXT_KEYS,
            spread_by="doc_id",
        ).drop(*_TEXT_KEYS)
        component_id = when(col("size") > 0, col("component_id")).otherwise(
            col("doc_id")
        )
        return joined.withColumn("component_id", component_id).withColumnRenamed(
            "size", "n_shingles"
        )

    def representatives(self) -> DataFrame:
        """Return the full row with the lowest id in each group, plus the distinct rows that have no words."""
        representative_keys = self.texts.where("size > 0 AND leads").select(
            *DOCUMENT_KEYS, "leads"
        )
        flagged_docs = (
            with_document_keys(self.documents)
            .select(*DOCUMENT_KEYS, "original")
            .join(representative_keys, DOCUMENT_KEYS, "left")
        )
        has_words = coalesce(col("original.text").rlike(r"\S"), lit(False))
        return restore_original_columns(
            flagged_docs.where(col("leads") | ~has_words).dropDuplicates(DOCUMENT_KEYS)
        )


def find_near_duplicates(
    documents: DataFrame,
    *,
    width: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
    block_rows: int = 512,
    counters: int = 1 << 18,
) -> NearDuplicates:
    """Link documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    The join is exact, with shingles compared by their 64-bit hashes. Identical texts are deduplicated before the join.

    1. Count all shingles in a fixed number of hash buckets (``counters``), used only to identify frequent shingles.
    2. Apply prefix and size filters: sets go to the same tile only if they share a size band and one of their rarest
       shingles, as similar sets always do.
    3. Prune nearly all pairs by bit counts, in tiles that hold only bitmaps. The remaining pairs form clusters.
    4. Tile each cluster's sorted shingle arrays, and intersect the pairs that pass the bitmap filter.

    A tile holds up to two blocks of about ``block_rows`` sets and emits one link per set rather than every pair. With
    ``count_links``, each row also gets the number of rows it is directly linked to. Grouping needs about one
    comparison per text, whereas counting needs one per pair of distinct texts in a cluster.

    A text with fewer than ``width`` words is a single shingle. A null or blank text has no shingles and no links.
    Duplicate rows count as copies of each other. A row with a null id is linked as usual, but represents its group only
    if no member has an id. Other columns are ignored, and empty input produces empty results.
    """
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError("need a threshold above 0 and up to 1, and a positive width")
    similarity = Fraction(threshold).limit_denominator(10_000)
    keyed_docs = _with_fingerprints(documents).select(
        "id_key", *_TEXT_KEYS, "doc_id", "text"
    )
    with stored_steps(documents.sparkSession) as materialize_fn:
        signature_fn = partial(
            _compute_signatures,
            compute_frequency_levels(_count_shingles(keyed_docs, width, counters)),
            similarity,
        )
        signatures = _with_shingle_features(
            keyed_docs,
            width,
            signature_fn,
            "size long, bitmap binary, keys array<long>",
        )
        nodes = materialize_fn(
            first_per_key(signatures, _TEXT_KEYS, ["id_key"]).withColumn(
                "node", monotonically_increasing_id()
            )
        )

        candidates = _build_candidate_groups(nodes, similarity, materialize_fn).join(
            nodes.select("node", "size", "bitmap"), "node"
        )
        clusters = connected_components(
            _link_similar_sets(
                materialize_fn(candidates), similarity, block_rows, materialize_fn
            ),
            materialize_fn,
        )

        members = nodes.select(*DOCUMENT_KEYS, "node", "size", "bitmap").join(
            clusters.toDF("node", "leader"), "node"
        )
        members = (
            keyed_docs.select(*DOCUMENT_KEYS, "text")
            .join(members, DOCUMENT_KEYS)
            .dropDuplicates(DOCUMENT_KEYS)
            .drop(*DOCUMENT_KEYS)
        )
        members = _with_shingle_features(
            members,
            width,
            lambda sets: [_to_binary_array(sets.values, sets.offsets)],
            "shingles binary",
        )
        members = materialize_fn(members)
        components = connected_components(
            _link_similar_sets(members, similarity, block_rows, materialize_fn),
            materialize_fn,
        )

        doc_key = struct("id_key", "text_key", "doc_id")
        representative_key = coalesce("lowest", doc_key)
        texts = nodes.join(
            min_per_component(components, nodes, doc_key), "node", "left"
        )
        result_columns = {
            "component_id": representative_key["doc_id"],
            "leads": representative_key == doc_key,
        }
        if count_links:
            copy_counts = (
                keyed_docs.groupBy(*_TEXT_KEYS)
                .agg(count("*").alias("copies"))
                .join(nodes, _TEXT_KEYS)
            )
            copy_counts = materialize_fn(
                copy_counts.where("size > 0").select("node", "copies")
            )
            link_counts = _count_links(
                members.join(copy_counts, "node"),
                similarity,
                block_rows,
                materialize_fn,
            )
            texts = texts.join(copy_counts, "node", "left").join(
                link_counts, "node", "left"
            )
            result_columns["n_links"] = coalesce("linked", "copies", lit(1)) - 1
        return NearDuplicates(
            documents,
            materialize(
                texts.withColumns(result_columns).select(
                    "id_key", *_TEXT_KEYS, "size", *result_columns
                )
            ),
        )


def _with_fingerprints(documents: DataFrame) -> DataFrame:
    return with_document_keys(documents).withColumn(
        "text_check", xxhash64(lit("check"), "text")
    )


def _to_binary_array(words: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(8 * offsets), pa.py_buffer(words)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def _compute_signatures(
    commonness: np.ndarray, similarity: Fraction, sets: ShingleSets
) -> list[pa.Array]:
    keys, offsets = sets.prefix_keys(commonness, similarity)
    return [
        pa.array(sets.sizes),
        _to_binary_array(*sets.bitmaps()),
        pa.ListArray.from_arrays(offsets, keys),
    ]


def _arrays(column: pa.Array) -> list[np.ndarray]:
    packed = Texts.of(column)
    return np.split(packed.data.view(np.uint64), packed.offsets[1:-1] // 8)


def _count_shingles(df: DataFrame, width: int, num_buckets: int) -> np.ndarray:
    """Count the shingles in each hash bucket. Each task computes partial counts, which are then summed by slice."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(
            (_COUNTER_SLICES, -(-num_buckets // _COUNTER_SLICES)), np.int64
        )
        for chunk in chunk_batches(batches, "text"):
            shingles = ShingleSets.of(Texts.of(chunk["text"]), width).values
            np.add.at(
                counts.reshape(-1),
                (shingles % np.uint64(num_buckets)).view(np.int64),
                1,
            )
        yield pa.record_batch(
            {"slice": np.arange(_COUNTER_SLICES), "counts": as_lists(counts)}
        )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for slice_id, counts in zip(
                batch["slice"].to_pylist(), dense(batch["counts"])
            ):
                totals[slice_id] = totals.get(slice_id, 0) + counts
        if totals:
            yield pa.record_batch(
                {"slice": list(totals), "counts": list(totals.values())}
            )

    schema = "slice long, counts array<long>"
    totals = (
        df.select("text")
        .mapInArrow(count_partition, schema)
        .repartition("slice")
        .mapInArrow(merge_counts, schema)
        .toArrow()
    )
    return (
        dense(totals.sort_by("slice")["counts"]).ravel()[:num_buckets]
        if len(totals)
        else np.zeros(1)
    )


def _with_shingle_features(
    df: DataFrame,
    width: int,
    feature_fn: Callable[[ShingleSets], list],
    feature_schema: str,
) -> DataFrame:
    """Replace ``text`` with the ``feature_schema`` columns that ``feature_fn`` computes from its shingle set."""
    passthrough_df = df.drop("text")
    output_names = [
        *passthrough_df.columns,
        *(field.split()[0] for field in feature_schema.split(", ")),
    ]

    def compute_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, "text"):
            sets = ShingleSets.of(Texts.of(chunk["text"]), width)
            yield pa.record_batch(
                [*chunk.drop_columns("text").columns, *feature_fn(sets)], output_names
            )

    return df.mapInArrow(
        compute_features,
        ", ".join([*map(" ".join, passthrough_df.dtypes), feature_schema]),
    )


def _build_candidate_groups(
    nodes: DataFrame, similarity: Fraction, materialize_fn: MaterializeFn
) -> DataFrame:
    """Group each ``node`` by ``leader``, a prefix key's lowest node. Near duplicates share many keys but few leaders.

    Applies a positional filter (Xiao et al. 2008): two sets have no overlap before their first shared key, so its
    position bounds their overlap and gives ``max_match_size``, the size of the largest set that could still match. A set
    is excluded from a group if every member exceeds its bound, or if it exceeds every member's bound. Texts that share
    a template but have too much unique content are therefore never compared.
    """
    size, (numerator, denominator) = col("size"), similarity.as_integer_ratio()
    prefix_position = col("number") % (
        integer_divide(size * (denominator - numerator), denominator) + 1
    )
    max_match_size = (
        integer_divide((size - prefix_position) * (numerator + denominator), numerator)
        - size
    )
    postings = nodes.select("node", "size", posexplode("keys").alias("number", "key"))
    key_bounds = postings.groupBy("key").agg(
        F.min("node"), F.max("node"), F.min(size), F.max(max_match_size)
    )
    key_bounds = key_bounds.toDF("key", "leader", "last", "smallest", "farthest")
    shared_keys = materialize_fn(
        key_bounds.where("leader < last AND smallest <= farthest").drop("last")
    )
    candidates = skew_join(
        postings, shared_keys.hint("shuffle_hash"), ["key"], spread_by="node"
    )
    return (
        candidates.where(
            (max_match_size >= col("smallest")) & (size <= col("farthest"))
        )
        .select("leader", "node")
        .distinct()
    )


def _link_similar_sets(
    members: DataFrame,
    similarity: Fraction,
    block_rows: int,
    materialize_fn: MaterializeFn,
) -> DataFrame:
    """Return (``node``, ``other``) links with the same connectivity as the similar pairs in each ``leader``'s group.

    Large groups are split into blocks. The first pass searches each block together with the leader and the smallest
    set, which is the most likely match for texts that extend a template. Members it connects to the leader need not be
    compared with each other, so the second pass probes every block with only the remaining members.
    """
    members, has_large_groups = _with_block_counts(members, block_rows, materialize_fn)
    all_blocks = sequence(lit(0), col("blocks") - 1)
    initial_block = explode(
        when(expr("node IN (leader, smallest)"), all_blocks).otherwise(
            array(_hash_block_id("blocks"))
        )
    )
    links = materialize_fn(
        _search_tiles(
            _assign_tiles(members, lit(0), initial_block, probes=True), similarity
        )
    )
    if not has_large_groups:
        return links

    large_groups = members.where("blocks > 1")
    unmatched = materialize_fn(
        large_groups.join(
            links.where("other = leader"), ["leader", "node"], "left_anti"
        ).where("node != leader")
    )
    probe_block_counts = materialize_fn(
        unmatched.groupBy("leader").agg(
            ceil(F.sum(col("blocks") / col("rows"))).alias("probe_blocks")
        )
    )
    probe_side, build_side = (
        skew_join(side, probe_block_counts, ["leader"], spread_by="node")
        for side in (unmatched, large_groups)
    )
    probe_side = _assign_tiles(
        probe_side, _hash_block_id("probe_blocks"), explode_range("blocks"), probes=True
    )
    build_side = _assign_tiles(
        build_side,
        explode_range("probe_blocks"),
        _hash_block_id("blocks"),
        probes=False,
    )
    return links.union(_search_tiles(probe_side.unionByName(build_side), similarity))


def _count_links(
    members: DataFrame,
    similarity: Fraction,
    block_rows: int,
    materialize_fn: MaterializeFn,
) -> DataFrame:
    """Compute ``linked`` for each ``node``: the sum of ``copies`` over the similar sets in its group, including itself."""
    members, _ = _with_block_counts(members, block_rows, materialize_fn)
    probe_side = _assign_tiles(
        members, _hash_block_id("blocks"), explode_range("blocks"), probes=True
    )
    build_side = _assign_tiles(
        members, explode_range("blocks"), _hash_block_id("blocks"), probes=False
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in rebatch_by_group(batches, _TILE_KEYS):
            copy_counts = batch["copies"].to_numpy()
            link_counts = np.zeros(len(batch), np.int64)
            for row_slice, tile, num_probes in _iter_tiles(batch, offsets, similarity):
                link_counts[row_slice][:num_probes] = tile.linked_weights(
                    num_probes, copy_counts[row_slice]
                )
            yield pa.record_batch(
                {"node": batch["node"], "linked": link_counts}
            ).filter(link_counts > 0)

    partial_counts = _partition_by_tile(probe_side.unionByName(build_side)).mapInArrow(
        count_partition, "node long, linked long"
    )
    return partial_counts.groupBy("node").agg(F.sum("linked").alias("linked"))


def _with_block_counts(
    members: DataFrame, block_rows: int, materialize_fn: MaterializeFn
) -> tuple[DataFrame, bool]:
    """Add each group's number of ``blocks`` and ``smallest`` node, and report whether any group spans multiple blocks."""
    num_words = col("size") if "shingles" in members.columns else length("bitmap") / 8
    required_blocks = greatest(
        count("*") / block_rows, least(F.sum(num_words) / _BLOCK_WORDS, count("*") / 2)
    )
    group_stats = members.groupBy("leader").agg(
        ceil(required_blocks), count("*"), min_by("node", "size")
    )
    large_groups = materialize_fn(
        group_stats.toDF("leader", "blocks", "rows", "smallest").where("blocks > 1")
    )
    return (
        skew_join(members, large_groups, ["leader"], "left", spread_by="node").fillna(
            {"blocks": 1}
        ),
        not large_groups.isEmpty(),
    )


def _hash_block_id(num_blocks_col: str) -> Column:
    return pmod(xxhash64("node"), num_blocks_col)


def _assign_tiles(
    members: DataFrame, probe_block: Column, block: Column, probes: bool
) -> DataFrame:
    return members.withColumns(
        {"probe_block": probe_block, "block": block, "probes": lit(probes)}
    )


def _partition_by_tile(tiles: DataFrame) -> DataFrame:
    """Repartition by tile and sort each tile's rows: the leader first, then the other probe rows, then the rest."""
    partitioned = repartition_for_compute(
        tiles.drop("blocks", "probe_blocks", "rows", "smallest"), *_TILE_KEYS
    )
    return partitioned.sortWithinPartitions(
        *_TILE_KEYS, ~col("probes"), col("node") != col("leader")
    )


def _iter_tiles(
    batch: pa.RecordBatch, offsets: np.ndarray, similarity: Fraction
) -> Iterator[tuple[slice, Tile, int]]:
    """Yield the row slice, ``Tile`` and number of probe rows for each tile in a batch."""
    sizes = batch["size"].to_numpy()
    is_probe = batch["probes"].to_numpy(zero_copy_only=False)
    bitmaps = _arrays(batch["bitmap"])
    shingle_arrays = (
        _arrays(batch["shingles"]) if "shingles" in batch.schema.names else []
    )
    for row_slice in map(slice, offsets[:-1].tolist(), offsets[1:].tolist()):
        yield row_slice, Tile(
            sizes[row_slice], bitmaps[row_slice], shingle_arrays[row_slice], similarity
        ), is_probe[row_slice].sum()


def _search_tiles(tiles: DataFrame, similarity: Fraction) -> DataFrame:
    """Link each set to the first set of its connected component within the tile."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in rebatch_by_group(batches, _TILE_KEYS):
            batch_tiles = _iter_tiles(batch, offsets, similarity)
            roots = np.concatenate(
                [
                    row_slice.start + tile.groups(num_probes)
                    for row_slice, tile, num_probes in batch_tiles
                ]
            )
            links = batch.select(["leader", "node"]).append_column(
                "other", batch["node"].take(roots)
            )
            yield links.filter(roots != np.arange(len(batch)))

    return _partition_by_tile(tiles).mapInArrow(
        search_partition, "leader long, node long, other long"
    )
