"""End-to-end tokenization. Each step runs on the distinct words, and the result is joined back to the texts once."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, when

from platecast.functions import strings
from platecast.operators.joins import lookup_join
from platecast.operators.ordering import collect_ordered
from platecast.operators.text.words import (
    DEFAULT_KEY,
    find_spelling_corrections,
    tokens,
    with_stems,
    split_into_words,
)
from platecast.sources.storage import materialize

# Maps each normalization step's output column to the column that counts the words it changed.
_STEP_COUNT_COLUMNS = {
    "corrected": "n_corrected",
    "lemma": "n_lemmatised",
    "stem": "n_stemmed",
}


def tokenize(
    texts: DataFrame,
    lexicon: DataFrame,
    key: str = DEFAULT_KEY,
    *,
    lower: bool = True,
    spell: bool = True,
    lemmas: bool = True,
    stems: bool = True,
    drop_stop_words: bool = True,
    stem_rules: DataFrame | None = None,
    pattern: str = strings.LETTER_RUN_PATTERN,
) -> DataFrame:
    """Tokenize ``text``, returning per ``key`` the ordered ``tokens``, ``n_words`` and the words changed by each step.

    Enabled steps run once each, in this order: lowercasing, spelling correction fitted on these texts (see
    :func:`~platecast.operators.text.words.find_spelling_corrections`), lemmatization with the lexicon, stemming with
    ``stem_rules`` (see :func:`~platecast.operators.text.words.with_stems`), and stop word removal. Without ``lower``,
    lookups are case-sensitive. A change is counted even if the word is later removed. A null text has no words.
    """
    words = tokens(
        split_into_words(
            texts.select(key, "text"), strings.words("text", pattern, lower)
        )
    )
    word_counts = materialize(
        words.dropna(subset=["word"]).groupBy("word").agg(count("*").alias("n"))
    )

    def apply_mapping(
        df: DataFrame, mapping_df: DataFrame | None, input_col: str, output_col: str
    ) -> DataFrame:
        if mapping_df is None:
            return df.withColumn(output_col, col(input_col))
        return df.join(
            mapping_df.toDF(input_col, output_col), input_col, "left"
        ).withColumn(output_col, coalesce(output_col, input_col))

    corrections = (
        find_spelling_corrections(word_counts, lexicon).select("word", "correction")
        if spell
        else None
    )
    word_forms = apply_mapping(
        word_counts.select("word"), corrections, "word", "corrected"
    )
    word_forms = apply_mapping(
        word_forms,
        lexicon.select("word", "lemma") if lemmas else None,
        "corrected",
        "lemma",
    )
    word_forms = (
        with_stems(materialize(word_forms), "lemma", stem_rules)
        if stems
        else apply_mapping(word_forms, None, "lemma", "stem")
    )
    stop_words = lexicon.where(col("is_stop") & drop_stop_words).select(
        col("word").alias("stem"), "is_stop"
    )
    change_flags = [
        (col(previous) != col(step)).alias(step)
        for previous, step in zip(["word", *_STEP_COUNT_COLUMNS], _STEP_COUNT_COLUMNS)
    ]
    token = when(col("is_stop").isNull(), col("stem")).alias("token")
    vocabulary = materialize(
        word_forms.join(stop_words, "stem", "left").select("word", token, *change_flags)
    )

    return (
        lookup_join(words, vocabulary, "word", "left", spread_by=key)
        .groupBy(key)
        .agg(
            collect_ordered(col("token")).alias("tokens"),
            count("word").cast("int").alias("n_words"),
            *(
                count_if(step).cast("int").alias(name)
                for step, name in _STEP_COUNT_COLUMNS.items()
            ),
        )
    )
