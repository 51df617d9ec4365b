"""Tokenisation, lemmatisation, sentence splitting, stemming and spelling correction."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    left,
    lit,
    min_by,
    posexplode,
    posexplode_outer,
    sequence,
    sha2,
    size,
    struct,
    substr,
    transform,
    unhex,
    when,
)

from platecast.functions import strings
from platecast.operators.batches import filter_list_elements
from platecast.operators.bounded import create_small_table
from platecast.operators.joins import (
    fits_tasks,
    lookup_join,
    skew_join,
    collect_table_if_small,
)
from platecast.operators.ordering import collect_ordered
from platecast.sources.storage import materialize

DEFAULT_KEY = "evidence_id"
STEM_RULES_SCHEMA = "ending string, replacement string, min_stem int"


def split_into_words(texts: DataFrame, words: Column | None = None) -> DataFrame:
    """Tokenise ``text``, replacing it with a ``words`` array."""
    return texts.withColumn(
        "words", strings.words("text") if words is None else words
    ).drop("text")


def tokens(documents: DataFrame) -> DataFrame:
    """Explode ``words`` into one row per ``word`` and ``position``. Empty documents keep a row of nulls."""
    return documents.select(
        "*", posexplode_outer("words").alias("position", "word")
    ).drop("words")


def with_lookup_columns(
    texts: DataFrame,
    compute_columns: Callable[[DataFrame, list[str]], DataFrame],
    *lookup_tables: DataFrame,
    key: str = DEFAULT_KEY,
) -> DataFrame:
    """Add the columns that ``compute_columns`` derives from ``text`` using the materialized ``lookup_tables``.

    ``compute_columns`` also receives the names of the columns to pass through alongside ``key``. If the lookup tables
    are small enough to broadcast, all other columns pass through and no shuffle is needed. Otherwise the texts are
    exploded, so no columns pass through and the result is joined back on ``key``.
    """
    if not all(map(fits_tasks, lookup_tables)):
        return texts.join(compute_columns(texts.select(key, "text"), []), key)
    with_text_copy = texts.withColumn("_text", col("text"))
    return compute_columns(
        with_text_copy, with_text_copy.drop(key, "text").columns
    ).withColumnRenamed("_text", "text")


def replace_words(
    documents: DataFrame, replacements: DataFrame, key: str = DEFAULT_KEY
) -> DataFrame:
    """Replace ``words`` found in the materialized ``replacements`` table, dropping those with a null ``replacement``.

    A small table is applied directly to the arrays, which avoids exploding and regrouping every document. A larger
    table is joined. The remaining columns must uniquely identify a document.
    """
    lookup = collect_table_if_small(replacements.select("word", "replacement"))
    if lookup is None:
        joined = skew_join(
            tokens(documents),
            replacements.withColumn("_listed", lit(True)),
            ["word"],
            "left",
            spread_by=key,
        )
        replaced_words = collect_ordered(
            when(col("_listed"), col("replacement")).otherwise(col("word"))
        )
        return (
            joined.groupBy(*documents.drop("words").columns)
            .agg(replaced_words.alias("words"))
            .select(*documents.columns)
        )

    @arrow_udf("array<string>")
    def apply_replacements(word_lists: pa.Array) -> pa.Array:
        words = word_lists.flatten()
        indices = pc.index_in(words, lookup["word"].combine_chunks())
        replaced = pc.if_else(
            indices.is_valid(),
            lookup["replacement"].combine_chunks().take(indices),
            words,
        )
        return filter_list_elements(word_lists, replaced, replaced.is_valid())

    return documents.withColumn("words", apply_replacements("words"))


def drop_words(
    documents: DataFrame, excluded_words: DataFrame, key: str = DEFAULT_KEY
) -> DataFrame:
    """Drop ``words`` that appear in the ``word`` column of ``excluded_words``, such as stop words or proper names."""
    return replace_words(
        documents, excluded_words.selectExpr("word", "string(null) as replacement"), key
    )


def extract_content_words(
    texts: DataFrame, lexicon: DataFrame, key: str = DEFAULT_KEY
) -> DataFrame:
    """Replace ``text`` with a ``words`` array that excludes stop words."""
    return drop_words(split_into_words(texts), lexicon.where("is_stop"), key)


def lemma_table(lexicon: DataFrame, keep_stop_words: bool = False) -> DataFrame:
    """Map each lexicon ``word`` to a ``replacement``: its lemma, or the word itself if it has none.

    Stop words map to null unless ``keep_stop_words`` is set.
    """
    lemma = coalesce("lemma", "word")
    return lexicon.select(
        "word",
        (lemma if keep_stop_words else when(~col("is_stop"), lemma)).alias(
            "replacement"
        ),
    )


def lemmatise(
    texts: DataFrame,
    lexicon: DataFrame,
    key: str = DEFAULT_KEY,
    pattern: str = strings.LETTER_RUN_PATTERN,
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Return each text's ``lemma_text`` without stop words, ``n_words``, ``n_lemmas`` and ``passthrough_columns``."""
    tokenised = split_into_words(
        texts.select(key, *passthrough_columns, "text"), strings.words("text", pattern)
    )
    with_counts = tokenised.withColumn("n_words", size("words"))
    lemmas = replace_words(with_counts, lemma_table(lexicon), key)
    return lemmas.select(
        key,
        *passthrough_columns,
        array_join("words", " ").alias("lemma_text"),
        "n_words",
        size("words").alias("n_lemmas"),
    )


def distinct_sentences(texts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return each distinct lemmatised ``sentence``, including stop words, with ``n_words`` and its distinct text count."""
    unique_texts = texts.select(
        unhex(sha2("text", 256)).alias("digest"), "text"
    ).dropDuplicates(["digest"])
    raw_sentences = unique_texts.select(
        "digest", posexplode(strings.sentences("text")).alias("sentence_no", "text")
    )
    lemmas = replace_words(
        split_into_words(raw_sentences),
        lemma_table(lexicon, keep_stop_words=True),
        "digest",
    )
    sentences = lemmas.select(
        "digest",
        array_join("words", " ").alias("sentence"),
        size("words").alias("n_words"),
    )
    return (
        sentences.distinct()
        .groupBy("sentence", "n_words")
        .agg(count("*").alias("n_texts"))
    )


def default_stem_rules(spark: SparkSession) -> DataFrame:
    """Return rules that strip one common English suffix, provided at least three characters remain."""
    return create_small_table(
        spark, [(suffix, "", 3) for suffix in strings.STEM_SUFFIXES], STEM_RULES_SCHEMA
    )


def with_stems(
    vocabulary: DataFrame, column: str, rules: DataFrame | None = None
) -> DataFrame:
    """Add the ``stem`` of a word column in a materialized table, using ``rules`` with :data:`STEM_RULES_SCHEMA`.

    A rule substitutes ``replacement`` for an ``ending`` preceded by at least ``min_stem`` characters. Among matching
    rules, the longest ending wins, then the highest ``min_stem``, so a no-op rule protects words from shorter rules.
    A null ``replacement`` defaults to an empty string and a null ``min_stem`` to 1. A word with no matching rule is its
    own stem. Words are joined to rules on their suffixes, so both tables can be arbitrarily large.
    """
    rules = default_stem_rules(vocabulary.sparkSession) if rules is None else rules
    rules = rules.select("ending", "replacement", "min_stem").fillna(
        {"replacement": "", "min_stem": 1}
    )
    word, length = col("word"), F.length("word")
    max_suffix_length = lit(rules.agg(F.max(F.length("ending"))).first()[0] or 0)
    splits = vocabulary.select(col(column).alias("word")).distinct()
    splits = splits.withColumn(
        "left", explode(sequence(greatest(length - max_suffix_length, lit(0)), length))
    )
    matches = lookup_join(
        splits.withColumn("ending", substr(word, col("left") + 1)),
        rules,
        "ending",
        spread_by="word",
    )
    candidate = struct(
        "left",
        -col("min_stem"),
        concat(left(word, "left"), "replacement").alias("stem"),
    )
    stems = (
        matches.where(col("left") >= col("min_stem"))
        .groupBy("word")
        .agg(F.min(candidate)["stem"])
    )
    return vocabulary.join(stems.toDF(column, "stem"), column, "left").withColumn(
        "stem", coalesce("stem", column)
    )


def stem_table(
    texts: DataFrame, key: str = DEFAULT_KEY, rules: DataFrame | None = None
) -> DataFrame:
    """Return each word's count and ``stem``, plus the stem's total count and first word in key order (``display_word``)."""

    def aggregate_word_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Pre-aggregate each batch to one row per word, with its count and first occurrence.

        Spark would otherwise sort every occurrence to find the minimum of a string key.
        """
        for batch in batches:
            keys = batch[key].unique().sort()
            word_lists = batch["words"]
            encoded = word_lists.flatten().dictionary_encode()
            offsets = word_lists.offsets.to_numpy()
            codes = encoded.indices.to_numpy()
            key_ranks = pc.index_in(batch[key], keys).to_numpy().astype(np.int64)
            packed_positions = np.repeat(
                (key_ranks << 32) - offsets[:-1], np.diff(offsets)
            ) + np.arange(offsets[0], offsets[-1])
            min_positions = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
            np.minimum.at(min_positions, codes, packed_positions)
            first_occurrence = {
                key: keys.take(min_positions >> 32),
                "position": min_positions & 0xFFFFFFFF,
            }
            yield pa.record_batch(
                {
                    **first_occurrence,
                    "word": encoded.dictionary,
                    "n": np.bincount(codes),
                }
            )

    tokenised = split_into_words(texts.select(key, "text").dropna())
    batch_stats = tokenised.mapInArrow(
        aggregate_word_occurrences,
        f"{tokenised.select(key).schema.toDDL()}, position long, word string, n long",
    )
    word_stats = batch_stats.groupBy("word").agg(
        F.sum("n").alias("n"), F.min(struct(key, "position")).alias("first")
    )
    # Window partitions stay small because a stem has at most one word per rule.
    stem_window = Window.partitionBy("stem")
    return with_stems(materialize(word_stats), "word", rules).select(
        "word",
        "stem",
        "n",
        F.sum("n").over(stem_window).alias("stem_n"),
        min_by("word", "first").over(stem_window).alias("display_word"),
    )


def find_spelling_corrections(
    counts: DataFrame, lexicon: DataFrame, min_length: int = 4, min_ratio: int = 10
) -> DataFrame:
    """Map each unknown word to the most frequent word at edit distance 1, if at least ``min_ratio`` times as frequent.

    ``counts`` is a materialized table of ``word`` and ``n``. Two words are one edit apart if and only if they share a
    single-wildcard pattern. Only the most frequent word per pattern can be chosen, which avoids a pairwise self-join.
    """
    with_length = counts.withColumn("length", F.length("word"))
    unknown_words = lookup_join(
        with_length.where(col("length") >= min_length),
        lexicon,
        "word",
        "left_anti",
        spread_by="word",
    )
    candidates = with_length.where(col("n") >= min_ratio)
    # A word with thousands of letters generates thousands of patterns, so prune words with no possible match by length.
    min_counts = _group_by_similar_length(unknown_words).agg(F.min("n").alias("rarest"))
    max_counts = _group_by_similar_length(candidates).agg(F.max("n").alias("commonest"))
    candidates = candidates.join(min_counts, "length").where(
        col("n") >= min_ratio * col("rarest")
    )
    unknown_words = unknown_words.join(max_counts, "length").where(
        col("commonest") >= min_ratio * col("n")
    )

    sort_key = struct((-col("n")).alias("rarity"), "word")
    best_by_pattern = (
        candidates.select(_wildcard_patterns(), sort_key.alias("best"))
        .groupBy("pattern")
        .agg(F.min("best").alias("best"))
    )
    matches = unknown_words.select("word", "n", _wildcard_patterns()).join(
        best_by_pattern, "pattern"
    )
    valid_matches = matches.where(
        (-col("best.rarity") >= min_ratio * col("n"))
        & (col("best.word") != col("word"))
    )
    corrections = valid_matches.groupBy("word", "n").agg(F.min("best").alias("best"))
    return corrections.select(
        "word",
        col("best.word").alias("correction"),
        "n",
        (-col("best.rarity")).alias("correction_n"),
    )


def _group_by_similar_length(words: DataFrame) -> GroupedData:
    """Group each word under its own length and the two adjacent lengths."""
    similar_lengths = explode(sequence(col("length") - 1, col("length") + 1))
    return words.select(similar_lengths.alias("length"), "n").groupBy("length")


def _wildcard_patterns() -> Column:
    """Return a generator column of patterns with ``*`` substituted for each letter or inserted at each position."""

    def build_patterns(n_replaced: int) -> Column:
        positions = sequence(lit(0), col("length") - n_replaced)
        return transform(
            positions,
            lambda pos: concat(
                left("word", pos), lit("*"), substr("word", pos + 1 + n_replaced)
            ),
        )

    return explode(concat(build_patterns(1), build_patterns(0))).alias("pattern")
