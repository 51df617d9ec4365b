"""Collocation mining from two sorted streams of n-gram counts.

In *prefix order*, a phrase sorts after all its prefixes and immediately before its right extensions. *Suffix order* is
the same with the words reversed. One scan of each stream therefore provides every count needed to score a phrase.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_remove,
    call_function,
    col,
    concat,
    concat_ws,
    desc,
    explode,
    greatest,
    inline,
    lit,
    regexp_count,
    reverse,
    rtrim,
    sequence,
    split,
    struct,
    transform,
    url_decode,
)

from platecast.llm.phrase_counts import WINDOWS_PER_RANGE, count_phrases
from platecast.llm.steps import repartition_for_compute, integer_divide, stored_steps
from platecast.operators.batches import as_lists
from platecast.operators.ordering import with_row_index
from platecast.sources.storage import materialize

SCORE_SCALE = 1_000_000

_EXACT_DECIMAL_TYPE = "decimal(20, 0)"


def mine_collocations(
    documents: DataFrame,
    max_words: int = 4,
    min_count: int = 30,
    cover_percent: int = 80,
    *,
    block_rows: int = WINDOWS_PER_RANGE,
) -> DataFrame:
    """Score each ``phrase`` of 2 to ``max_words`` words that occurs at least ``min_count`` times, per ``lang``.

    Texts are lower-cased (ASCII only), split into segments at ``.,;:!?`` and line breaks, and tokenised on spaces and
    tabs. Phrases never cross segment boundaries, and overlapping occurrences are all counted. ``a`` is the phrase count
    and ``n`` is the total word count of its language. For a two-way split of the phrase, ``l`` and ``r`` are the counts
    of the two parts, and ``score`` is the Dice coefficient ``2a / (l + r)`` in integer millionths. The lowest-scoring
    split is used, with ties going to the earliest, and ``cut`` is the number of words before it. A phrase is dropped if
    a longer phrase accounts for at least ``cover_percent`` percent of its occurrences.

    All arithmetic is exact. Each task holds about ``block_rows`` rows of a stream, however many phrases share a word.

    Null text is treated as empty, a null language becomes ``und``, and invalid UTF-8 bytes are replaced. Very long
    texts are read in full and counted in chunks. Duplicate rows are each counted. Only ``text`` and ``lang`` are read,
    and empty input returns no rows.
    """
    if max_words < 2 or min_count < 1:
        raise ValueError("a phrase needs at least two words and one occurrence")
    with stored_steps(documents.sparkSession) as store:
        counts = store(count_phrases(documents, max_words, min_count, block_rows))
        prefix_stats = _scan_sorted_phrases(counts, max_words, block_rows).toDF(
            "key", "size", "a", "lefts", "extended_right"
        )
        suffix_stats = _mirrored(
            _scan_sorted_phrases(_mirrored(counts), max_words, block_rows)
        )
        suffix_stats = suffix_stats.select(
            "key", col("parts").alias("rights"), col("extended").alias("extended_left")
        )
        phrases = prefix_stats.join(suffix_stats.hint("merge"), "key")

        # Checking one-word extensions is enough: any longer phrase containing this one also contains such an
        # extension, which is at least as frequent.
        max_extension_count = greatest("extended_left", "extended_right").cast(
            _EXACT_DECIMAL_TYPE
        )
        unsubsumed = phrases.where(
            (max_extension_count == 0)
            | (
                max_extension_count * 100
                < col("a").cast(_EXACT_DECIMAL_TYPE) * cover_percent
            )
        )
        language, phrase = _split_language_and_phrase()
        min_score_split = array_min(
            transform(sequence(lit(1), col("size") - 1), _score_split)
        )
        scored = unsubsumed.select(
            url_decode(language),
            phrase,
            "a",
            col("lefts")[0],
            inline(array(min_score_split)),
        )
        return materialize(
            scored.toDF("lang", "phrase", "a", "n", "score", "cut", "l", "r")
        )


def top_collocations(collocations: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` collocations per language with a 1-based ``rank``, by score, then count, then byte order."""
    ranked = with_row_index(
        collocations, [desc("score"), desc("a"), "phrase"], "rank", within=["lang"]
    )
    return ranked.withColumn("rank", col("rank") + 1).where(col("rank") <= top_n)


def _scan_sorted_phrases(
    counts: DataFrame, max_words: int, block_rows: int
) -> DataFrame:
    """For each multi-word phrase, return its prefix counts by length and the count of its most frequent extension.

    The sorted stream is partitioned into blocks. A block depends on earlier rows only for the prefixes of its first
    phrase, so those are replicated into it.
    """
    indexed = with_row_index(counts, ["key"]).withColumn(
        "block", integer_divide("position", block_rows)
    )
    size = regexp_count("key", lit(" ")) - 1
    prefixes = transform(
        sequence(lit(1), size),
        lambda words: concat(
            call_function("substring_index", "key", lit(" "), words), lit(" ")
        ),
    )
    block_starts = indexed.where((col("position") % block_rows == 0) & (size > 0))
    replicated = block_starts.select("block", explode(prefixes).alias("key")).join(
        counts.hint("merge"), "key"
    )
    stream = indexed.drop("position").unionByName(replicated).withColumn("size", size)

    def scan_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("key").select(["key", "size", "count"])
        sizes = block["size"].to_numpy()
        phrase_counts = block["count"].to_numpy()
        prefix_counts = np.zeros((len(block), max_words), np.int64)
        extension_counts = np.zeros(len(block), np.int64)
        for words in range(max_words):
            prefix_rows = np.maximum.accumulate(
                np.where(sizes == words, np.arange(len(block)), 0)
            )
            prefix_counts[:, words] = np.where(
                sizes > words, phrase_counts[prefix_rows], 0
            )
            np.maximum.at(
                extension_counts,
                prefix_rows[sizes == words + 1],
                phrase_counts[sizes == words + 1],
            )
        enriched = block.append_column("parts", as_lists(prefix_counts)).append_column(
            "extended", pa.array(extension_counts)
        )
        return enriched.filter(sizes > 1)

    schema = "key string, size int, count long, parts array<long>, extended long"
    scanned = (
        repartition_for_compute(stream, "block")
        .groupBy("block")
        .applyInArrow(scan_block, schema)
    )
    return scanned.groupBy("key").agg(
        *(F.max(name).alias(name) for name in scanned.columns[1:])
    )


def _split_language_and_phrase() -> tuple[Column, Column]:
    key_parts = split("key", " ", 2)
    return key_parts[0], rtrim(key_parts[1])


def _mirrored(phrases: DataFrame) -> DataFrame:
    """Reverse the word order of the phrase in each key."""
    language, phrase = _split_language_and_phrase()
    words = reverse(array_remove(split(phrase, " "), ""))
    return phrases.withColumn("key", concat_ws(" ", language, words, lit("")))


def _score_split(words: Column) -> Column:
    left = col("lefts")[words]
    right = col("rights")[col("size") - words]
    score = integer_divide(
        col("a").cast(_EXACT_DECIMAL_TYPE) * (2 * SCORE_SCALE),
        left.cast(_EXACT_DECIMAL_TYPE) + right,
    )
    return struct(
        score.alias("score"), words.alias("cut"), left.alias("l"), right.alias("r")
    )
