"""Remove exact and near-duplicate lines using a segment-partition edit-distance join (Li et al. 2011)."""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    ceil,
    col,
    collect_list,
    count,
    expr,
    greatest,
    inline,
    lit,
    ltrim,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from platecast.functions.arrays import evaluate_once, coalesce_empty_array
from platecast.llm.edit_distance import within_edit_distance
from platecast.llm.segments import (
    passes_edit_prefilter,
    split_oversized_groups,
    with_segments,
)
from platecast.llm.steps import (
    DOCUMENT_KEYS,
    repartition_for_compute,
    explode_range,
    with_document_keys,
    restore_original_columns,
    stored_steps,
)
from platecast.operators.joins import skew_join
from platecast.operators.reshape import union_by_name
from platecast.sources.storage import MaterializeFn, materialize

_POSITION_KEYS = [*DOCUMENT_KEYS, "line_no"]
_BLOCK_KEYS = ["segment", "block"]


def remove_repeated_lines(
    documents: DataFrame,
    max_edits: int = 2,
    *,
    chars_per_edit: int = 10,
    block_lines: int = 256,
) -> DataFrame:
    """Remove each line that is within a small edit distance of an earlier line anywhere in the corpus.

    Two lines may differ by one edit per ``chars_per_edit`` characters of the longer line, up to ``max_edits``. Lines
    are split on ``\\n`` and ordered by ``doc_id``, then by position. Matching runs against the input, so a line is
    removed even if the line it matches is also removed. Blank lines are always kept. Returns every row with the
    remaining ``text``, the original line count ``n_lines``, and the zero-based indices of the ``removed_lines``. Other
    columns are preserved unless they have one of those names.

    Identical lines are deduplicated first. Each distinct line is split into one more segment than its allowed edits,
    so any match must contain one segment unchanged at nearly the same position. Only lines that share a segment have
    their text shuffled and compared, using semi-joins that stop at the first match and never emit pairs. Lines that
    share a frequent segment are hashed into blocks of about ``block_lines``. Only lines with no match in their own
    block probe the other blocks; if there are many, :func:`~platecast.llm.segments.split_oversized_groups` regroups
    them first.

    A null text stays null and has no lines. Texts and lines of any length are compared in full, in linear time. Rows
    with a null id sort last, rows that share an id are ordered by a hash of the text, and duplicate rows are treated as
    one document and get the same result. Empty input produces no rows.
    """
    if chars_per_edit < 4:
        raise ValueError(
            "chars_per_edit must be at least 4, so that no segment is empty"
        )
    keyed_docs = with_document_keys(documents)
    bands = [
        _EditBand(edits, chars_per_edit, edits == max_edits)
        for edits in range(1, max_edits + 1)
    ]
    with stored_steps(documents.sparkSession) as materialize_fn:
        first_occurrences = materialize_fn(_get_first_occurrences(keyed_docs, bands))
        if bands:
            members = union_by_name(
                _find_segment_candidates(
                    first_occurrences, band, block_lines, materialize_fn
                )
                for band in bands
            )
            candidates = materialize_fn(
                _join_line_text(materialize_fn(members), keyed_docs)
            )
            near_duplicates = union_by_name(
                _find_near_duplicate_lines(
                    candidates, band, block_lines, materialize_fn
                )
                for band in bands
            )
            first_occurrences = first_occurrences.join(
                near_duplicates, "line", "left_anti"
            )
        retained_lines = materialize(
            first_occurrences.groupBy(*DOCUMENT_KEYS).agg(
                collect_list("line_no").alias("kept")
            )
        )

    result = keyed_docs.select(*DOCUMENT_KEYS, "original").join(
        retained_lines, DOCUMENT_KEYS, "left"
    )
    result = result.select(
        "original",
        inline(array(evaluate_once(split("original.text", "\n"), _build_dedup_result))),
    )
    return restore_original_columns(
        result, **{name: col(name) for name in ("text", "n_lines", "removed_lines")}
    )


def is_blank(text: Column) -> Column:
    """Return whether the text is empty or contains only ASCII whitespace."""
    return ltrim(text, lit(string.whitespace)) == ""


@dataclass(frozen=True)
class _EditBand:
    """Length band of line pairs whose edit limit is ``edits``. The longer line has at least ``shortest`` characters."""

    edits: int
    chars_per_edit: int
    is_last: bool

    @property
    def shortest(self) -> int:
        return self.edits * self.chars_per_edit

    @property
    def column(self) -> str:
        return f"segments_{self.edits}"

    def admits(self, length: Column) -> Column:
        """Return whether a line can be either side of a pair in this band. Adjacent bands overlap, so no pair is missed."""
        return (length >= self.shortest - self.edits) & (
            (length < self.shortest + self.chars_per_edit) | self.is_last
        )


def _get_first_occurrences(documents: DataFrame, bands: list[_EditBand]) -> DataFrame:
    """Return each distinct line's unique ``line`` id, earliest position and per-band segments, without its text."""
    text = col("line_text")
    segment_cols = [band.column for band in bands]
    lines = documents.select(
        *DOCUMENT_KEYS, posexplode(split("text", "\n")).alias("line_no", "line_text")
    )
    lines = lines.where(~is_blank(text)).withColumns(
        {"length": F.length(text), "hash": xxhash64(text)}
    )
    for band in bands:
        band_segments = when(band.admits(col("length")), col("segments"))
        lines = (
            with_segments(lines, "line_text", band.edits)
            .withColumn(band.column, band_segments)
            .drop("segments")
        )
    first_occurrences = lines.groupBy("hash", "length", *segment_cols).agg(
        F.min(struct(*_POSITION_KEYS)).alias("place")
    )
    return first_occurrences.select(
        monotonically_increasing_id().alias("line"), "place.*", "length", *segment_cols
    )


def _find_segment_candidates(
    first_occurrences: DataFrame,
    band: _EditBand,
    block_lines: int,
    materialize_fn: MaterializeFn,
) -> DataFrame:
    """Return the lines of each ``segment`` that one line indexes and another probes, with its number of ``blocks``."""
    postings = first_occurrences.select(
        "line", posexplode(band.column).alias("number", "segment")
    )
    segment_counts = postings.groupBy("segment").agg(
        count("*").alias("lines"), F.min("number").alias("number")
    )
    shared_segments = segment_counts.where(
        (col("lines") > 1) & (col("number") <= band.edits)
    )
    shared_segments = materialize_fn(
        shared_segments.select(
            "segment", ceil(col("lines") / block_lines).alias("blocks")
        )
    )
    # Detect hot segments from one row per block to avoid another scan of all postings.
    segment_blocks = shared_segments.select(
        "segment", explode_range("blocks")
    ).withColumn("line", xxhash64("*"))
    members = skew_join(
        postings,
        shared_segments.hint("shuffle_hash"),
        ["segment"],
        spread_by="line",
        count_on=segment_blocks,
    )
    line_metadata = first_occurrences.select(
        "line", *_POSITION_KEYS, "length", lit(band.edits).alias("edits")
    )
    return members.drop("number").join(line_metadata, "line")


def _join_line_text(members: DataFrame, documents: DataFrame) -> DataFrame:
    line_entries = collect_list(
        struct("line_no", "line", "length", "edits", "segment", "blocks")
    )
    entries_by_doc = members.groupBy(*DOCUMENT_KEYS).agg(line_entries.alias("wanted"))

    def add_line_text(lines: Column) -> Column:
        return transform(
            "wanted",
            lambda entry: entry.withField("line_text", lines[entry["line_no"]]),
        )

    candidate_docs = (
        documents.select(*DOCUMENT_KEYS, "text")
        .join(entries_by_doc, DOCUMENT_KEYS)
        .dropDuplicates(DOCUMENT_KEYS)
    )
    lines = candidate_docs.select(
        *DOCUMENT_KEYS, inline(evaluate_once(split("text", "\n"), add_line_text))
    )
    return lines.select(
        "edits",
        "segment",
        "blocks",
        "line",
        struct(*_POSITION_KEYS).alias("place"),
        "length",
        "line_text",
    )


def _find_near_duplicate_lines(
    candidates: DataFrame,
    band: _EditBand,
    block_lines: int,
    materialize_fn: MaterializeFn,
) -> DataFrame:
    """Return the ``line`` id of each candidate in the band that is a near duplicate of an earlier line."""
    edits = band.edits
    assigned_block = pmod(xxhash64("line"), "blocks")
    candidates = candidates.where(col("edits") == edits).drop("edits")

    def find_matches(probe_side: DataFrame, build_side: DataFrame) -> DataFrame:
        later = repartition_for_compute(probe_side, *_BLOCK_KEYS).alias("later")
        earlier = repartition_for_compute(
            build_side.withColumn("block", assigned_block), *_BLOCK_KEYS
        ).alias("earlier")
        join_condition = (
            expr(
                "later.segment = earlier.segment AND later.block = earlier.block AND later.place > earlier.place"
            )
            & (F.abs(col("later.length") - col("earlier.length")) <= edits)
            & (greatest("later.length", "earlier.length") >= band.shortest)
            & passes_edit_prefilter(
                col("later.line_text"),
                col("later.length"),
                col("earlier.line_text"),
                edits,
            )
            & within_edit_distance(
                col("later.line_text"), col("earlier.line_text"), edits
            )
        )
        return materialize_fn(
            later.join(earlier, join_condition, "left_semi").select("line").distinct()
        )

    same_block_matches = find_matches(
        candidates.withColumn("block", assigned_block), candidates
    )
    oversized_groups = candidates.where("blocks > 1")
    if oversized_groups.isEmpty():
        return same_block_matches
    oversized_groups = oversized_groups.join(
        same_block_matches.withColumn("seeking", lit(False)), "line", "left"
    ).fillna({"seeking": True})
    groups = split_oversized_groups(
        materialize_fn(oversized_groups), edits, block_lines, materialize_fn
    )
    probe_rows = groups.where("seeking").withColumn("block", explode_range("blocks"))
    return same_block_matches.union(
        find_matches(
            probe_rows.where(col("is_part") | (col("block") != assigned_block)), groups
        )
    )


def _build_dedup_result(lines: Column) -> Column:
    line_indices = transform(coalesce_empty_array(lines), lambda _, i: i)
    duplicate_indices = F.filter(
        array_except(line_indices, coalesce_empty_array("kept")),
        lambda i: ~is_blank(lines[i]),
    )

    def build_struct(removed_indices: Column) -> Column:
        remaining_text = array_join(
            transform(array_except(line_indices, removed_indices), lambda i: lines[i]),
            "\n",
        )
        text = when(size(removed_indices) > 0, remaining_text).otherwise(
            col("original.text")
        )
        return struct(
            text.alias("text"),
            size(line_indices).alias("n_lines"),
            removed_indices.alias("removed_lines"),
        )

    return evaluate_once(duplicate_indices, build_struct)
