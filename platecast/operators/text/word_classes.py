"""Context-based part-of-speech (POS) tagging and POS-aware lemmatisation, driven by lookup tables."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    get,
    length,
    lit,
    map_from_entries,
    max_by,
    posexplode_outer,
    struct,
    transform,
    when,
)

from platecast.functions.arrays import evaluate_once
from platecast.operators.batches import filter_list_elements
from platecast.operators.bounded import create_small_table
from platecast.operators.joins import (
    lookup_join,
    collect_table_if_small,
    collect_vocabulary_if_small,
)
from platecast.operators.ordering import collect_ordered
from platecast.operators.text.words import DEFAULT_KEY
from platecast.sources.storage import materialize

# Fallback order of word classes for untagged words.
CLASS_PRIORITY = ("noun", "verb", "adjective", "adverb")
# English inflectional suffixes by word class.
CLASS_SUFFIXES = {
    "noun": ("s", "es"),
    "verb": ("s", "es", "ed", "ing"),
    "adjective": ("er", "est"),
}


def tag_words(
    documents: DataFrame,
    word_classes: DataFrame,
    key: str = DEFAULT_KEY,
    default: str = CLASS_PRIORITY[0],
) -> DataFrame:
    """Explode ``words`` into one row per ``word`` with its ``position``, POS ``tag`` and ``is_guess`` flag.

    The materialized ``word_classes`` table maps each known ``word`` to its ``word_class``; its other columns are also
    joined. An unknown word gets the most frequent class of known words that follow the same previous word across all
    documents, with ties broken by code-point order, or ``default`` if there is none. Empty documents keep a row of nulls.
    """
    bigrams = evaluate_once(
        col("words"),
        lambda words: arrays_zip(
            words.alias("word"), _previous_words(words).alias("previous")
        ),
    )
    exploded = documents.select(
        "*", posexplode_outer(bigrams).alias("position", "_pair")
    )
    exploded = exploded.select(*documents.drop("words").columns, "position", "_pair.*")
    classified = lookup_join(exploded, word_classes, "word", "left", spread_by=key)

    counts = (
        classified.dropna(subset=["previous", "word_class"])
        .groupBy("previous", "word_class")
        .count()
    )
    context_classes = _most_frequent_classes(counts)
    tag_columns = {
        "tag": coalesce("word_class", "_usual", lit(default)),
        "is_guess": col("word_class").isNull(),
    }
    tag_columns = {
        name: when(col("word").isNotNull(), value)
        for name, value in tag_columns.items()
    }
    with_context = lookup_join(
        classified, context_classes, "previous", "left", spread_by=key
    )
    return with_context.withColumns(tag_columns).drop(
        "previous", "word_class", "_usual"
    )


def with_lemmas(
    tagged: DataFrame,
    dictionary: DataFrame,
    key: str = DEFAULT_KEY,
    priority: Sequence[str] = CLASS_PRIORITY,
) -> DataFrame:
    """Add the ``lemma`` for each ``word`` and ``tag``. The tags may come from any tagger.

    ``dictionary`` maps ``word`` and ``word_class`` to a ``lemma``; duplicates resolve to the first in code-point order.
    An entry with a null class is the fallback for tags with no entry of their own. An untagged word uses the first
    class in ``priority`` that has an entry. A word with no matching entry is its own lemma.
    """
    is_fallback = col("word_class").isNull()
    lemmas_by_word = (
        _entries(dictionary)
        .groupBy("word")
        .agg(
            map_from_entries(
                collect_list(when(~is_fallback, struct("word_class", "lemma")))
            ).alias("_by_class"),
            F.min(when(is_fallback, col("lemma"))).alias("_general"),
        )
    )
    lemma_by_class = col("_by_class")
    untagged_lemmas = (
        when(col("tag").isNull(), lemma_by_class[word_class]) for word_class in priority
    )
    lemma = coalesce(lemma_by_class[col("tag")], *untagged_lemmas, "_general", "word")
    joined = lookup_join(
        tagged, materialize(lemmas_by_word), "word", "left", spread_by=key
    )
    return joined.select(*tagged.drop("lemma").columns, lemma.alias("lemma"))


def tag_and_lemmatise(
    documents: DataFrame,
    word_classes: DataFrame,
    dictionary: DataFrame,
    tags: DataFrame | None = None,
    key: str = DEFAULT_KEY,
) -> DataFrame:
    """Return each document's ``lemmas``, ``tags`` and number of inferred tags (``n_guessed``), excluding stop words.

    Combines :func:`tag_words` and :func:`with_lemmas`; ``word_classes`` must also have an ``is_stop`` column. The
    optional ``tags`` table, keyed by ``key`` and ``position``, overrides the assigned tags. Without it, lookup tables
    small enough to broadcast are applied directly to the arrays, which avoids exploding and regrouping every document.
    """
    if (
        tags is None
        and (
            broadcast_result := _tag_with_broadcast(
                documents, word_classes, dictionary, key
            )
        )
        is not None
    ):
        return broadcast_result
    tagged = tag_words(documents, word_classes, key)
    if tags is not None:
        tag_overrides = tags.groupBy(key, "position").agg(F.min("tag").alias("given"))
        override_columns = {
            "tag": coalesce("given", "tag"),
            "is_guess": col("is_guess") & col("given").isNull(),
        }
        tagged = tagged.join(tag_overrides, [key, "position"], "left").withColumns(
            override_columns
        )
    is_content_word = expr("word is not null and is_stop is not true")
    return (
        with_lemmas(tagged, dictionary, key)
        .groupBy(key)
        .agg(
            collect_ordered(when(is_content_word, col("lemma"))).alias("lemmas"),
            collect_ordered(when(is_content_word, col("tag"))).alias("tags"),
            count_if(is_content_word & col("is_guess")).cast("int").alias("n_guessed"),
        )
    )


def build_inflection_dictionary(
    lexicon: DataFrame, suffixes_by_class: Mapping[str, Sequence[str]] = CLASS_SUFFIXES
) -> DataFrame:
    """Build a dictionary for :func:`with_lemmas` from class-agnostic lexicon entries and per-class regular inflections.

    A regular inflection is a lemma plus one of its suffixes in ``suffixes_by_class``. If several lemmas produce the same
    form, the longest suffix wins. Words that already have a lemma in the lexicon are never treated as inflections.
    """
    entries = lexicon.dropna(subset=["lemma"]).select("word", "word_class", "lemma")
    suffix_rows = [
        (word_class, suffix)
        for word_class, class_suffixes in suffixes_by_class.items()
        for suffix in class_suffixes
    ]
    suffixes = create_small_table(
        lexicon.sparkSession, suffix_rows, "word_class string, ending string"
    )
    forms = entries.join(broadcast(suffixes), "word_class").withColumn(
        "word", concat("lemma", "ending")
    )
    inflections = forms.groupBy("word", "word_class").agg(
        max_by("lemma", length("ending")).alias("lemma")
    )
    fallback_entries = entries.withColumn("word_class", lit(None).cast("string"))
    return fallback_entries.unionByName(
        inflections.join(fallback_entries.select("word"), "word", "left_anti")
    )


def _most_frequent_classes(counts: DataFrame) -> DataFrame:
    """Materialize the ``word_class`` with the highest ``count`` for each ``previous`` word."""
    top_class = F.min(struct(-col("count"), "word_class"))["word_class"]
    return materialize(counts.groupBy("previous").agg(top_class.alias("_usual")))


def _entries(dictionary: DataFrame) -> DataFrame:
    return (
        dictionary.dropna(subset=["word", "lemma"])
        .groupBy("word", "word_class")
        .agg(F.min("lemma").alias("lemma"))
    )


def _tag_with_broadcast(
    documents: DataFrame, word_classes: DataFrame, dictionary: DataFrame, key: str
) -> DataFrame | None:
    """Run :func:`tag_and_lemmatise` with broadcast lookups.

    Returns ``None`` if a lookup table is too large or ``word_classes`` has duplicate words.
    """
    class_lookup = collect_table_if_small(
        word_classes.select("word", "word_class", "is_stop")
    )
    if class_lookup is None or len(class_lookup["word"].unique()) < len(class_lookup):
        return None
    if (entries := collect_table_if_small(materialize(_entries(dictionary)))) is None:
        return None

    def annotate_words(word_lists: pa.Array) -> pa.Table:
        """Flatten a batch to one row per word with its ``previous`` word, ``word_class`` and ``is_stop`` flag."""
        words = word_lists.flatten()
        offsets = word_lists.offsets.to_numpy()
        is_first = np.isin(np.arange(len(words)), offsets - offsets[0])
        previous = words.take(pa.array(np.arange(len(words)) - 1, mask=is_first))
        attributes = class_lookup.select(["word_class", "is_stop"]).take(
            pc.index_in(words, class_lookup["word"].combine_chunks())
        )
        return attributes.append_column("word", words).append_column(
            "previous", previous
        )

    def count_context_classes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = (
                annotate_words(batch["words"])
                .select(["previous", "word_class"])
                .drop_null()
            )
            yield from pairs.group_by(pairs.column_names, use_threads=False).aggregate(
                [([], "count_all")]
            ).to_batches()

    partial_counts = documents.select("words").mapInArrow(
        count_context_classes, "previous string, word_class string, count_all long"
    )
    counts = partial_counts.groupBy("previous", "word_class").agg(
        F.sum("count_all").alias("count")
    )
    context_classes = _most_frequent_classes(counts)
    if (
        context_lookup := collect_table_if_small(context_classes)
        or collect_vocabulary_if_small(context_classes, documents)
    ) is None:
        return None

    @arrow_udf("struct<lemmas: array<string>, tags: array<string>, n_guessed: int>")
    def tag_batch(word_lists: pa.Array) -> pa.Array:
        annotated = annotate_words(word_lists)
        words, known_classes, previous = (
            annotated[name].combine_chunks()
            for name in ("word", "word_class", "previous")
        )
        # Build the hash set from the batch's words, since the context lookup may be many times larger.
        batch_contexts = context_lookup.filter(
            pc.is_in(context_lookup["previous"], previous.unique())
        )
        inferred_classes = (
            batch_contexts["_usual"]
            .take(pc.index_in(previous, batch_contexts["previous"].combine_chunks()))
            .combine_chunks()
        )
        tags = pc.coalesce(known_classes, inferred_classes).fill_null(CLASS_PRIORITY[0])
        lemmas = words
        for tag in [None, *tags.unique().to_pylist()]:
            entry_classes = entries["word_class"]
            tag_entries = entries.filter(
                entry_classes.is_null() if tag is None else pc.equal(entry_classes, tag)
            )
            matched_lemmas = (
                tag_entries["lemma"]
                .take(pc.index_in(words, tag_entries["word"].combine_chunks()))
                .combine_chunks()
            )
            is_match = (
                matched_lemmas.is_valid()
                if tag is None
                else pc.and_(matched_lemmas.is_valid(), pc.equal(tags, tag))
            )
            lemmas = pc.if_else(is_match, matched_lemmas.cast(words.type), lemmas)
        is_content_word = pc.and_(
            words.is_valid(),
            pc.invert(annotated["is_stop"].combine_chunks().fill_null(False)),
        )
        n_guessed = filter_list_elements(
            word_lists, words, pc.and_(is_content_word, known_classes.is_null())
        ).value_lengths()
        fields = [
            filter_list_elements(word_lists, lemmas, is_content_word),
            filter_list_elements(word_lists, tags, is_content_word),
            n_guessed,
        ]
        return pa.StructArray.from_arrays(fields, ["lemmas", "tags", "n_guessed"])

    return documents.select(key, tag_batch("words").alias("_row")).select(key, "_row.*")


def _previous_words(words: Column) -> Column:
    return transform(words, lambda _, index: get(words, index - 1))
