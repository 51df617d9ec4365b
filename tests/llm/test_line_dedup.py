"""Tests for line deduplication, checked against a brute-force comparison of each line with all earlier lines."""

import random
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, levenshtein, lit, md5, repeat

from platecast.llm import queries
from platecast.llm.edit_distance import within_edit_distance
from platecast.llm.line_dedup import remove_repeated_lines
from platecast.llm.segments import split_oversized_groups, with_segments
from platecast.sources.storage import scratch
from tests.llm.support import (
    create_documents_df,
    generate_text,
    read_rows,
    get_dataset_dir,
)


def apply_random_edits(
    text: str, edits: int, rng: random.Random, alphabet: str = "abé😀"
) -> str:
    for _ in range(edits):
        position = rng.choice(
            [0, len(text), *(rng.randint(0, len(text)) for _ in range(6))]
        )
        text = (
            text[:position]
            + rng.choice(["", *alphabet])
            + text[position + rng.randint(0, 1) :]
        )
    return text


@cache
def is_within(one: str, other: str, edits: int) -> bool:
    if not edits or abs(len(one) - len(other)) > edits:
        return one == other
    prefix_len = next(
        (n for n, (a, b) in enumerate(zip(one, other)) if a != b),
        min(len(one), len(other)),
    )
    return any(
        is_within(one[prefix_len + a :], other[prefix_len + b :], edits - 1)
        for a, b in ((1, 1), (0, 1), (1, 0))
    )


def brute_force_line_dedup(texts: list[str], edits: int) -> list[tuple]:
    seen_by_length, results = defaultdict(set), []
    for text in texts:
        lines, removed_indices = text.split("\n"), []
        for index, line in enumerate(lines):
            candidates = (
                other
                for length in range(len(line) - edits, len(line) + edits + 1)
                for other in seen_by_length[length]
            )
            if any(
                is_within(line, other, min(edits, max(len(line), len(other)) // 10))
                for other in candidates
            ):
                removed_indices.append(index)
            if line.strip(" \t\r"):
                seen_by_length[len(line)].add(line)
        deduped_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        )
        results.append((deduped_text, len(lines), tuple(removed_indices)))
    return results


@pytest.mark.parametrize("edits", [0, 2, 5])
def test_bit_parallel_edit_distance_matches_levenshtein(edits, table):
    rng = random.Random(edits)
    texts = ["".join(rng.choices("ab😀"[: 2 + n % 2], k=n % 60)) for n in range(4000)]
    edited_texts = [
        apply_random_edits(text, rng.randint(0, 2 * edits + 2), rng) for text in texts
    ]
    pairs_df = table("one string, other string", *zip(texts, edited_texts))
    results_df = pairs_df.select(
        within_edit_distance(col("one"), col("other"), edits),
        levenshtein("one", "other") <= edits,
    )
    counts = Counter(map(tuple, results_df.collect()))
    assert set(counts) == {(True, True), (False, False)} and min(counts.values()) > 400


def test_compares_long_lines_differing_at_both_ends_in_linear_time(spark):
    middle = repeat(lit("\ufeffwörd "), 150_000)
    left = concat(lit("a"), middle, col("id").cast("string"))
    right = concat(middle, lit("b"))
    assert spark.range(1).select(
        within_edit_distance(left, right, 2), within_edit_distance(left, right, 1)
    ).first() == (True, False)


@pytest.mark.parametrize("edits", [2, 3])
def test_removed_lines_match_brute_force(edits, shuffling):
    rng = random.Random(edits)
    lengths = [
        *range(1, 110),
        *[8, 9, 10, 18, 19, 20, 28, 29, 30] * 3,
        143,
        144,
        191,
        192,
        193,
        255,
        256,
    ]
    originals = [generate_text(n, 60)[:length] for n, length in enumerate(lengths)]
    lines = [
        apply_random_edits(line, rng.randint(0, edits + 2), rng)
        for line in originals * 4
    ]
    lines += [
        f"Page {rng.randint(0, 99_999)} of the same long footer, made up for the test"
        for _ in range(120)
    ]
    lines += [generate_text("banner", 9)] * 250 + ["", " \t", "\r", "ok", "OK"] * 3
    lines += [generate_text("long", 9000), generate_text("long", 9000) + "!"]
    rng.shuffle(lines)
    texts = [
        "\n".join(lines[start : start + 7]) for start in range(0, len(lines), 7)
    ] + ["", "\n\n", "x\n" * 3000]
    expected = [
        (n, *result) for n, result in enumerate(brute_force_line_dedup(texts, edits))
    ]
    expected += [expected[0], (500, None, 0, ()), (None, "last", 2, (0,))]

    documents_df = create_documents_df(
        shuffling, [*enumerate(texts), (0, texts[0]), (500, None), (None, "ok\nlast")]
    )
    deduped_df = remove_repeated_lines(documents_df, edits, block_lines=10)
    assert deduped_df.columns == [*documents_df.columns, "n_lines", "removed_lines"]
    assert Counter(
        (r.doc_id, r.text, r.n_lines, tuple(r.removed_lines))
        for r in deduped_df.collect()
    ) == Counter(expected)


def test_finds_near_duplicates_after_splitting_oversized_groups(shuffling):
    rng = random.Random(7)
    alphabet = "abcdefghijklmné😀"

    def random_string(length: int) -> str:
        return "".join(rng.choices(alphabet, k=length))

    # Synthetic templates that vary at the end, in the middle, at both ends, and by only a few characters.
    templates = [
        lambda: f"This page was last changed by the user {random_string(12)}",
        lambda: f"Parcel number {random_string(rng.randint(7, 10))} has left our depot",
        lambda: f"{random_string(8)} wrote a short reply to {random_string(8)}",
        lambda: f"The same long notice with a short mark: {random_string(rng.randint(0, 5))}",
    ]
    lines = [template() for template in templates for _ in range(70)]
    lines += [
        apply_random_edits(line, rng.randint(1, 3), rng, alphabet)
        for line in lines[::2]
    ]
    rng.shuffle(lines)
    actual = sorted(
        remove_repeated_lines(
            create_documents_df(shuffling, enumerate(lines)), block_lines=8
        ).collect()
    )
    assert [
        (row.text, row.n_lines, tuple(row.removed_lines)) for row in actual
    ] == brute_force_line_dedup(lines, 2)


def test_avoids_all_pairs_comparison_of_templated_lines(spark):
    text = concat(
        lit("Your ticket, made up for the test, is "), md5(col("id").cast("string"))
    )
    num_lines = 20_000
    lines_df = spark.range(num_lines).select(
        col("id").alias("line"), F.left(text, lit(50)).alias("line_text")
    )
    oversized_df = with_segments(lines_df, "line_text", 2).select(
        *lines_df.columns, col("segments")[0].alias("segment")
    )
    oversized_df = oversized_df.withColumns(
        {"blocks": lit(num_lines // 250), "seeking": lit(True)}
    )
    with scratch(spark) as store:
        group_sizes = (
            split_oversized_groups(store(oversized_df), 2, 250, store)
            .groupBy("segment")
            .count()
            .toPandas()["count"]
        )
    assert (
        group_sizes.max() < 250
        and (group_sizes * (group_sizes - 1)).sum() < 0.005 * num_lines**2
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(create_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark):
    documents = sorted(
        read_rows(get_dataset_dir("sf0.001"), "documents"),
        key=lambda row: row["doc_id"],
    )
    actual = sorted(queries.line_dedup(spark, get_dataset_dir("sf0.001")).collect())
    expected = brute_force_line_dedup([row["text"] for row in documents], 2)
    assert [
        (row.text, row.n_lines, tuple(row.removed_lines)) for row in actual
    ] == expected
