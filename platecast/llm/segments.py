"""Segment-based blocking keys for edit-distance joins on lines, and splitting of oversized candidate groups."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_position,
    call_function,
    ceil,
    col,
    count,
    count_if,
    floor,
    greatest,
    least,
    lit,
    log2,
    overlay,
    posexplode,
    reverse,
    split,
    struct,
    substr,
    when,
    xxhash64,
    zip_with,
)

from platecast.functions.numbers import coalesce_zero, total
from platecast.llm.steps import integer_divide
from platecast.operators.joins import lookup_join
from platecast.sources.storage import MaterializeFn

# A split may increase comparisons by this factor, because it still shortens the remaining text for the next split.
_MAX_GROWTH_FACTOR = 1.1
_PIECES_PER_SEGMENT = 3


def with_segments(
    df: DataFrame, column: str, max_edits: int, *, with_rest: bool = False
) -> DataFrame:
    """Add ``segments``: hashes of a line's own ``max_edits + 1`` segments, then of the substrings to probe with.

    The probes are the substrings that may equal a shorter line's segments. Segments are as wide as the line's length
    bucket allows, and the last one is anchored at the end. If any segment is unedited, then so is one whose index equals
    the number of edits before it, which limits the shifts to probe. With ``with_rest``, each element is a struct of the
    hash, ``key``, and the line with that substring removed, ``rest``.
    """
    text, length, own_width, shorter_width = map(
        col, (column, "_length", "_own_width", "_shorter_width")
    )

    def get_segment_width(line_length: Column) -> Column:
        max_width = integer_divide(line_length, max_edits + 1).cast("int")
        dropped_bits = greatest(floor(log2(max_width)).cast("int") - 3, lit(0))
        return call_function(
            "shiftleft",
            call_function("shiftright", max_width, dropped_bits),
            dropped_bits,
        )

    def build_segment(index: int, start: Column, width: Column) -> Column:
        key = xxhash64(lit(index), substr(text, start, width))
        remainder = overlay(text, lit(""), start, width)
        return struct(key.alias("key"), remainder.alias("rest")) if with_rest else key

    def build_probes(width: Column) -> list[Column]:
        starts = [(index, index * width) for index in range(max_edits)] + [
            (max_edits, length - width)
        ]
        for index in range(max_edits):
            shifts = range(-min(index, max_edits - index), index + 1)
            starts += [(index, index * width + shift) for shift in shifts if shift]
        return [build_segment(index, start + 1, width) for index, start in starts]

    widths = {
        "_own_width": get_segment_width(length),
        "_shorter_width": get_segment_width(length - max_edits),
    }
    segments = when(
        own_width == shorter_width, array(*build_probes(own_width))
    ).otherwise(array(*build_probes(own_width), *build_probes(shorter_width)))
    with_widths = df.withColumn("_length", F.length(text)).withColumns(widths)
    return with_widths.select(*df.columns, segments.alias("segments"))


def passes_edit_prefilter(
    text: Column, length: Column, other_text: Column, max_edits: int
) -> Column:
    """Apply a cheap prefilter with no false negatives: an edit changes one piece and only slightly shifts the rest."""
    n_pieces = _PIECES_PER_SEGMENT * (max_edits + 1)
    width = integer_divide(length, n_pieces).cast("int")

    def is_piece_unmatched(start: Column) -> Column:
        search_window = substr(
            other_text, greatest(start - max_edits, lit(1)), width + 2 * max_edits
        )
        return ~search_window.contains(substr(text, start, width))

    return (
        total(
            is_piece_unmatched(index * width + 1).cast("int")
            for index in range(n_pieces)
        )
        <= max_edits
    )


def split_oversized_groups(
    candidates: DataFrame, max_edits: int, lines_per_block: int, store: MaterializeFn
) -> DataFrame:
    """Split large groups of lines sharing a ``segment`` so that every near-duplicate pair still shares some group.

    Input rows have a ``line``, its ``line_text``, the number of ``blocks`` in their group, and a ``seeking`` flag for
    lines that need a match. Near-duplicates stay within the edit distance after removing their shared segment and their
    group's common prefix and suffix. So when a group has more than ``lines_per_block`` ``seeking`` lines, the remaining
    text is segmented again, which groups templated lines by their variable parts. A group is left unsplit if its
    subgroups would need over :data:`_MAX_GROWTH_FACTOR` times as many comparisons. ``is_part`` marks rows of subgroups.
    """
    columns = [*candidates.columns, "is_part"]
    final_groups = []
    matching_segments = _explode_segments(
        candidates, col("line_text"), max_edits
    ).where("cut.key = segment")
    groups = matching_segments.withColumn("is_part", lit(False)).select(
        *columns, "cut.rest"
    )
    while not (
        oversized := store(_find_oversized_groups(groups, lines_per_block))
    ).isEmpty():
        members = lookup_join(
            groups, oversized, "segment", spread_by="line"
        ).withColumnRenamed("segment", "parent")
        trimmed_text = substr(
            "rest", col("head") + 1, F.length("rest") - col("head") - col("tail")
        )
        subgroups = _explode_segments(members, trimmed_text, max_edits).withColumn(
            "segment", xxhash64("parent", "cut.key")
        )

        n_blocks = ceil(count("*") / lines_per_block).alias("blocks")
        subgroup_stats = subgroups.groupBy("parent", "segment").agg(
            n_blocks, _count_comparisons(), F.min("number").alias("number")
        )
        subgroup_stats = store(
            subgroup_stats.where(
                (col("comparisons") > 0) & (col("number") <= max_edits)
            )
        )
        split_costs = subgroup_stats.groupBy(col("parent").alias("segment")).agg(
            F.sum("comparisons").alias("after")
        )
        should_split = coalesce_zero("after") <= _MAX_GROWTH_FACTOR * col("comparisons")
        split_keys = store(
            oversized.join(split_costs, "segment", "left")
            .where(should_split)
            .select("segment")
        )

        final_groups.append(
            lookup_join(groups, split_keys, "segment", "left_anti", spread_by="line")
        )
        selected_subgroups = store(
            lookup_join(
                subgroup_stats, split_keys.toDF("parent"), "parent", spread_by="segment"
            ).select("segment", "blocks")
        )
        subgroups = lookup_join(
            subgroups.drop("blocks"), selected_subgroups, "segment", spread_by="line"
        )
        groups = store(
            subgroups.withColumn("is_part", lit(True)).select(*columns, "cut.rest")
        )
    return reduce(
        DataFrame.union, (df.select(columns) for df in (*final_groups, groups))
    )


def _explode_segments(df: DataFrame, text: Column, max_edits: int) -> DataFrame:
    """Explode a text into one row per ``cut``, indexed by ``number``; the first ``max_edits + 1`` are its own segments."""
    segmented = with_segments(
        df.withColumn("uncut", text), "uncut", max_edits, with_rest=True
    )
    return segmented.select(
        *df.columns, posexplode(array_distinct("segments")).alias("number", "cut")
    )


def _count_comparisons() -> Column:
    """Return an aggregate that counts comparisons between ``seeking`` lines and the other lines in their group."""
    return (count_if("seeking") * (count("*") - 1.0)).alias("comparisons")


def _find_oversized_groups(groups: DataFrame, lines_per_block: int) -> DataFrame:
    """Find groups with over a block of ``seeking`` lines, and the common prefix and suffix lengths of their ``rest``."""
    min_max_pairs = [
        array(F.min(text), F.max(text)) for text in (col("rest"), reverse("rest"))
    ]
    summary = groups.groupBy("segment").agg(
        _count_comparisons(),
        count_if("seeking"),
        F.min(F.length("rest")),
        *min_max_pairs,
    )
    summary = summary.toDF(
        "segment", "comparisons", "seeking", "shortest", "forwards", "backwards"
    )
    oversized = summary.where(col("seeking") > lines_per_block).withColumn(
        "head", _common_prefix_length(col("forwards"))
    )
    suffix_length = least(
        _common_prefix_length(col("backwards")), col("shortest") - col("head")
    )
    return oversized.select(
        "segment", "comparisons", "head", suffix_length.alias("tail")
    )


def _common_prefix_length(pair: Column) -> Column:
    """Return the length of two strings' common prefix, which every string that sorts between them also shares."""
    char_matches = zip_with(
        split(pair[0], ""),
        split(pair[1], ""),
        lambda left, right: left.eqNullSafe(right),
    )
    return least(
        array_position(array_append(char_matches, False), False) - 1, F.length(pair[0])
    ).cast("int")
