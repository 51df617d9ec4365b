"""Tests for collocation mining, checked against a brute-force n-gram count."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from platecast.llm import collocations, phrase_counts, queries
from platecast.llm.collocations import top_collocations, mine_collocations
from platecast.operators.bounded import create_small_table
from tests.llm.support import (
    generate_text,
    run_reference_query,
    get_dataset_dir,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

TEXTS_SCHEMA = "lang string, text string"


def brute_force_collocations(
    rows: list[tuple], max_words: int, min_count: int
) -> list[tuple]:
    counts, word_totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^ \t]+", segment)
            word_totals[lang] += len(words)
            for size in range(1, max_words + 1):
                counts.update(
                    (lang, phrase)
                    for phrase in zip(*(words[offset:] for offset in range(size)))
                )
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    subsumed = {
        (lang, words[start:stop])
        for (lang, words), count in candidates.items()
        for start in range(len(words))
        for stop in range(start + 1, len(words) + (start > 0))
        if 100 * count >= 80 * counts[lang, words[start:stop]]
    }
    results = []
    for lang, words in candidates.keys() - subsumed:
        count = counts[lang, words]
        split_counts = [
            (counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        weakest_split = min(
            (2_000_000 * count // sum(pair), split, *pair)
            for split, pair in enumerate(split_counts, start=1)
        )
        results.append(
            (lang, " ".join(words), count, word_totals[lang], *weakest_split)
        )
    return sorted(results)


@pytest.mark.parametrize(("longest", "min_count"), [(4, 3), (3, 1)])
def test_phrases_match_brute_force_across_batches_and_blocks(
    longest, min_count, spark, monkeypatch
):
    session = spark.newSession()
    rng = random.Random(longest)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 23)
    monkeypatch.setattr(phrase_counts, "_WINDOWS_PER_STEP", 5000)
    words = [
        "the",
        "The",
        "a",
        "a\x01",
        "ab",
        "É",
        "é",
        "😀",
        "new york",
        "x\u00a0y",
        "\x00",
        "%20",
    ]
    separators = [" "] * 12 + ["\t", "  ", ". ", ",", "\r\n", "\v", "?!"]

    def random_text(num_words: int) -> str:
        return "".join(
            rng.choices(words, range(12, 0, -1))[0] + rng.choice(separators)
            for _ in range(num_words)
        ).rstrip()

    rows = [
        (rng.choice(["en", "en", "e", "en gb", "", None, "und"]), random_text(n % 40))
        for n in range(300)
    ]
    rows += [("en", "as a matter of fact")] * 40 + [
        ("en", "ha " * 60_000 + generate_text("long", 300)),
        ("lone", "word"),
    ]
    rows += [("en", None), ("en", ""), (None, None), ("en", "... \t")]
    documents_df = with_conflicting_columns(
        create_small_table(session, rows, TEXTS_SCHEMA)
    )
    actual_df = mine_collocations(documents_df, longest, min_count, block_rows=7)
    expected = brute_force_collocations(rows, longest, min_count)
    assert sorted(actual_df.collect()) == expected

    ranked = sorted(
        (row for row in expected if row[0] == "en"),
        key=lambda row: (-row[4], -row[2], row[1].encode()),
    )
    top_df = (
        top_collocations(actual_df, 50).where("lang = 'en'").select("rank", "phrase")
    )
    assert sorted(top_df.collect()) == [
        (rank, row[1]) for rank, row in enumerate(ranked[:50], start=1)
    ]


def test_scores_are_exact_when_products_overflow_64_bits(table):
    count = 2**62 - 1
    left = 2**63 - 1
    right = 2**63 - 3
    phrase_df = table(
        "a long, size int, lefts array<long>, rights array<long>",
        (count, 2, [0, left], [0, right]),
    )
    assert (
        phrase_df.select(collocations._score_split(lit(1))["score"]).first()[0]
        == 2_000_000 * count // (left + right)
        == 500_000
    )
    decremented_df = phrase_df.withColumn("a", col("a") - 1)
    assert (
        decremented_df.select(collocations._score_split(lit(1))["score"]).first()[0]
        == 499_999
    )


def test_empty_input_returns_no_rows(table):
    assert top_collocations(mine_collocations(table(TEXTS_SCHEMA)), 5).collect() == []


def test_query_matches_reference_sql(spark):
    data_dir = get_dataset_dir("sf0.01")
    assert_same_rows(
        queries.phrase_collocations(spark, data_dir).toArrow(),
        run_reference_query(data_dir, "top_collocations"),
    )
