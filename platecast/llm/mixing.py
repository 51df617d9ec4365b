"""Mix sources to target weights by sampling blocks, using only DataFrame functions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    flatten,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    sort_array,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from platecast.functions.arrays import evaluate_once
from platecast.functions.numbers import coalesce_zero
from platecast.llm.steps import (
    DOCUMENT_KEYS,
    WHITESPACE_CLASS,
    WORD_PATTERN,
    repartition_for_compute,
    with_document_keys,
    integer_divide,
    restore_original_columns,
    stored_steps,
)
from platecast.operators.joins import lookup_join
from platecast.operators.ordering import with_row_index, with_running_total
from platecast.sources.storage import MaterializeFn, materialize

_SHUFFLE_ROUNDS = 32
_SORT_KEY_RANGES = 4096
# Decimal sums, unlike double sums, do not depend on task completion order.
_WEIGHT_TYPE = "decimal(38, 18)"


@dataclass(frozen=True)
class Mixture:
    """The documents and word spans sampled for a mixture.

    ``documents`` has a unique ``row`` id, ``doc_id``, ``source``, ``size``, ``source_size`` and ``target`` for each
    input row. ``spans`` describes the contents of each ``slot`` of each ``shard``: at ``offset``, ``length`` words from
    that ``row`` and ``doc_id``, starting at ``first_word``, sampled in the given ``epoch`` of its source.
    """

    documents: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return each document with the number of words sampled from it (``taken``), including repeats."""
        sampled_counts = self.spans.groupBy("row").agg(F.sum("length").alias("taken"))
        return self.documents.join(sampled_counts, "row", "left").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
            "source",
        )

    def texts(self, documents: DataFrame) -> DataFrame:
        """Return one row per sampled document and epoch, with ``text`` reduced to the sampled words."""
        join_keys = [*DOCUMENT_KEYS, "source_key"]
        epoch_spans = self.spans.groupBy(*join_keys, "row", "size", "epoch").agg(
            F.sum("length").alias("taken"),
            sort_array(collect_list(struct("first_word", "length"))).alias("spans"),
        )

        def extract_spans(words: Column) -> Column:
            slices = transform(
                "spans",
                lambda span: F.slice(words, span["first_word"] + 1, span["length"]),
            )
            return array_join(flatten(slices), "")

        partial_text = evaluate_once(
            regexp_extract_all(
                "original.text", lit(f"{WORD_PATTERN}[{WHITESPACE_CLASS}]*"), 0
            ),
            extract_spans,
        )
        distinct_docs = (
            _with_source_key(with_document_keys(documents))
            .select(*join_keys, "original")
            .dropDuplicates(join_keys)
        )
        text = when(col("taken") == col("size"), col("original.text")).otherwise(
            partial_text
        )
        return restore_original_columns(
            distinct_docs.join(epoch_spans, join_keys), text=text
        )


def cyclic_weights(weights: Sequence[float]) -> Column:
    """Return a weight expression that cycles through ``weights`` in ``source_rank`` order."""
    return get(
        array(*map(lit, weights)), (col("source_rank") % len(weights)).cast("int")
    )


def mix_sources(
    documents: DataFrame,
    weight: Column,
    *,
    max_epochs: int = 3,
    block_words: int = 2048,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> Mixture:
    """Sample as many words as the corpus contains, allocated across its sources by ``weight``.

    ``weight`` is an expression over ``source`` and ``source_rank``, the source's zero-based rank in code point order,
    nulls last. Each source is capped at ``max_epochs`` times its size, and any excess is redistributed by weight.

    Each source's words are packed into blocks of ``block_words``. Every shard draws multinomial source counts for its
    ``shard_blocks`` slots. A per-epoch permutation maps a source's n-th draw to a block index, which is used to join
    blocks to their documents. To keep sampling noise out of the totals, a source stops being sampled at its target and
    trailing shards make up any shortfall, so each source contributes exactly its target word count. All randomness
    comes from hashes of ``seed`` and the data, so results are deterministic regardless of input partitioning.
    Documents, sources and shards are all indexed using range partitioning, so there can be as many sources as documents.
    Weights have a precision of 18 decimal places.

    Null and blank texts have size 0 and contribute nothing; a long text spans multiple blocks. Null is treated as a
    separate source, and a source with a null or non-positive weight contributes nothing. Rows with a null or duplicate
    id are treated as ordinary documents. Other columns are ignored, and empty input produces empty results.
    """
    with stored_steps(documents.sparkSession) as materialize_fn:
        word_count = regexp_count("text", lit(WORD_PATTERN)).cast("long")
        doc_sizes = _with_source_key(with_document_keys(documents)).select(
            *DOCUMENT_KEYS, "doc_id", "source_key", word_count.alias("size")
        )
        sort_columns = {
            "order": xxhash64(*DOCUMENT_KEYS, lit(seed)),
            "row": monotonically_increasing_id(),
        }
        doc_sizes = materialize_fn(doc_sizes.withColumns(sort_columns))
        sources = materialize_fn(
            _with_quotas(
                _with_targets(doc_sizes, weight, max_epochs, materialize_fn),
                block_words,
            )
        )
        doc_offsets = with_running_total(
            doc_sizes, ["source_key"], list(sort_columns), col("size"), "start"
        )
        source_metadata = sources.select(
            "source_key", "source", "source_size", "target"
        )
        doc_offsets = materialize(
            lookup_join(doc_offsets, source_metadata, "source_key", spread_by="row")
        )
        draws = _assign_draws_to_shards(sources, shard_blocks, seed, materialize_fn)
        blocks = materialize(
            _map_draws_to_blocks(
                lookup_join(draws, sources, "source_key", spread_by="draw"),
                block_words,
                seed,
            )
        )

    doc_start = col("start")
    doc_end = col("start") + col("size")
    block_start = col("block") * block_words
    block_index = explode(
        sequence(
            integer_divide(doc_start, block_words),
            integer_divide(doc_end - 1, block_words),
        )
    )
    doc_blocks = doc_offsets.where("size > 0").withColumn("block", block_index)
    span_start = greatest(doc_start, block_start)
    spans = doc_blocks.join(blocks, ["source_key", "block"]).select(
        "shard",
        "slot",
        (span_start - block_start).cast("int").alias("offset"),
        (least(doc_end, block_start + col("block_length")) - span_start)
        .cast("int")
        .alias("length"),
        (span_start - doc_start).cast("int").alias("first_word"),
        "epoch",
        "row",
        "doc_id",
        "size",
        "source_key",
        *DOCUMENT_KEYS,
    )
    return Mixture(doc_offsets, spans.where("length > 0"))


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of ``[0, size)`` determined by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway 2012), which works on a range of any size.
    """

    def swap_or_not(position: Column, round_number: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_number), size) - position, size)
        return when(
            xxhash64(key, round_number, greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return aggregate(sequence(lit(1), lit(_SHUFFLE_ROUNDS)), index, swap_or_not)


def _with_source_key(df: DataFrame) -> DataFrame:
    """Add ``source_key``, a null-safe join key for the source that sorts nulls last."""
    prefixed_source = concat(lit("0"), col("original.source").cast("string"))
    return df.withColumn("source_key", coalesce(prefixed_source, lit("1")))


def _with_preceding_sum(sources: DataFrame, value_col: str) -> DataFrame:
    """Add ``<value_col>_before``, the sum of ``value_col`` over all preceding sources."""
    return with_running_total(
        sources, [], ["source_key"], col(value_col), f"{value_col}_before"
    )


def _with_targets(
    doc_sizes: DataFrame, weight: Column, max_epochs: int, materialize_fn: MaterializeFn
) -> DataFrame:
    """Compute each source's ``target`` as ``min(limit, scale * weight)``, scaled so the targets sum to the corpus size."""
    source_sizes = doc_sizes.groupBy("source_key").agg(
        F.sum("size").alias("source_size")
    )
    source_name = when(col("source_key") != "1", substr("source_key", lit(2)))
    sources = with_row_index(source_sizes, ["source_key"], "source_rank").withColumn(
        "source", source_name
    )
    sources = sources.withColumn(
        "weight", greatest(weight.cast("double"), lit(0.0)).cast(_WEIGHT_TYPE)
    )
    sources = materialize_fn(
        sources.withColumn("limit", col("source_size") * max_epochs)
    )
    return sources.withColumn(
        "target", least("limit", col("weight") * _solve_words_per_weight(sources))
    )


def _solve_words_per_weight(sources: DataFrame) -> float:
    """Solve for the number of words per unit of weight. Each iteration redistributes the excess of capped sources.

    This is Newton's method on a concave, piecewise linear sum: the estimate only increases and ends at the exact value.
    """
    scale = 0.0
    while True:
        is_capped = col("limit") <= col("weight") * scale
        remaining_words_expr = F.sum("source_size") - coalesce_zero(
            F.sum(when(is_capped, col("limit")))
        )
        remaining_words, uncapped_weight = sources.agg(
            remaining_words_expr, F.sum(when(~is_capped, col("weight")))
        ).first()
        if not uncapped_weight or remaining_words / float(uncapped_weight) <= scale:
            return scale
        scale = remaining_words / float(uncapped_weight)


def _with_quotas(sources: DataFrame, block_words: int) -> DataFrame:
    """Add each source's word ``quota``, its number of ``blocks``, and the number of ``draws`` needed to fill the quota."""
    source_size = greatest("source_size", lit(1))
    quota = F.round("target").cast("long")
    num_blocks = integer_divide(source_size + (block_words - 1), block_words)
    num_draws = integer_divide(quota, source_size) * num_blocks + integer_divide(
        quota % source_size + (block_words - 1), block_words
    )
    return sources.withColumns(
        {"quota": quota, "blocks": num_blocks, "draws": num_draws}
    )


def _assign_draws_to_shards(
    sources: DataFrame, shard_blocks: int, seed: int, materialize_fn: MaterializeFn
) -> DataFrame:
    """Assign each source's draws to shards, returning ``source_key``, a zero-based ``draw`` index and ``shard``."""
    active_sources = sources.where("draws > 0").select("source_key", "draws")
    num_slots = active_sources.agg(F.sum("draws")).first()[0] or 0

    # Each source covers one index per draw, and each slot samples an index. Binning turns this range join into an equi-join.
    bin_width = num_slots // _SORT_KEY_RANGES + 1
    first_index = col("draws_before")
    last_index = col("draws_before") + col("draws") - 1
    bin_id = explode(
        sequence(
            integer_divide(first_index, bin_width),
            integer_divide(last_index, bin_width),
        )
    )
    source_bins = materialize_fn(
        _with_preceding_sum(active_sources, "draws").withColumn("range", bin_id)
    )
    sampled_index = pmod(xxhash64("id", lit(seed)), lit(max(num_slots, 1)))
    samples = sources.sparkSession.range(num_slots).withColumn(
        "range", integer_divide(sampled_index, bin_width)
    )
    samples = lookup_join(samples, source_bins, "range", spread_by="id").where(
        sampled_index.between(first_index, last_index)
    )
    shard_counts = materialize_fn(
        samples.groupBy(
            "source_key", "draws", integer_divide("id", shard_blocks).alias("shard")
        ).count()
    )

    cumulative_counts = with_running_total(
        shard_counts, ["source_key"], ["shard"], col("count"), "so_far"
    )
    draw_index = explode(sequence("so_far", col("so_far") + col("count") - 1))
    sampled_draws = (
        repartition_for_compute(cumulative_counts, "source_key", "shard")
        .withColumn("draw", draw_index)
        .where("draw < draws")
    )

    source_totals = shard_counts.groupBy("source_key").agg(
        F.sum("count").alias("drawn")
    )
    shortfalls = (
        active_sources.join(source_totals, "source_key", "left")
        .fillna({"drawn": 0})
        .withColumn("owed", expr("draws - drawn"))
    )
    trailing_draws = _with_preceding_sum(
        materialize_fn(shortfalls.where("owed > 0")), "owed"
    )
    trailing_draws = trailing_draws.withColumn(
        "draw", explode(sequence("drawn", col("draws") - 1))
    )
    trailing_shard = -(-num_slots // shard_blocks) + integer_divide(
        expr("owed_before + draw - drawn"), shard_blocks
    )
    return sampled_draws.select("source_key", "draw", "shard").union(
        trailing_draws.select("source_key", "draw", trailing_shard)
    )


def _map_draws_to_blocks(draws: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Map each draw to a ``block``. A source's partial block comes last in each epoch, and its final draw is truncated."""
    source_size = col("source_size")
    index = col("draw") % col("blocks")
    epoch = integer_divide("draw", col("blocks"))
    num_full_blocks = integer_divide(source_size, block_words)
    draws = draws.withColumns(
        {"epoch": epoch, "key": xxhash64("source_key", epoch, lit(seed))}
    )
    block = when(
        index < num_full_blocks, permute_index(index, num_full_blocks, col("key"))
    ).otherwise(index)
    remaining_words = (
        least(source_size, col("quota") - epoch * source_size) - index * block_words
    )
    shard_window = Window.partitionBy("shard").orderBy(
        xxhash64("key", "draw"), "source_key", "draw"
    )
    return draws.select(
        "shard",
        (row_number().over(shard_window) - 1).alias("slot"),
        "source_key",
        "epoch",
        block.alias("block"),
        least(remaining_words, lit(block_words)).alias("block_length"),
    )
