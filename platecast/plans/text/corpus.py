"""Preprocess the review and tip corpus: cleaning, lemmatisation, sentence splitting, stemming and spell checking."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, count, octet_length

from platecast.functions import strings
from platecast.operators.joins import repartition_by_size
from platecast.operators.text import word_classes, words
from platecast.operators.text.tokenizer import tokenize
from platecast.plans.records.evidence import raw_posts
from platecast.sources.storage import materialize
from platecast.sources.tables import Tables


def all_texts(tables: Tables) -> DataFrame:
    """Return ``evidence_id`` and ``text`` of the deduplicated reviews and tips, partitioned by id for later steps.

    Partitions are small enough for a task to explode its texts into words and reaggregate them in memory.
    """
    # Ids are never null, but the explicit check gives all consumers in a plan the same filter, so they reuse one shuffle.
    posts = raw_posts(tables).where(col("evidence_id").isNotNull())
    return repartition_by_size(
        posts.select("evidence_id", "text"), "evidence_id"
    ).dropDuplicates(["evidence_id"])


def texts(tables: Tables) -> DataFrame:
    """Return the :func:`all_texts` rows with non-null text. Identical texts with different ids are all kept."""
    return all_texts(tables).where(col("text").isNotNull())


def review_texts(tables: Tables, *columns: str) -> DataFrame:
    """Return ``review_id``, the requested columns and ``text`` of the deduplicated reviews with non-null text."""
    reviews = tables["reviews"].where(col("text").isNotNull())
    return repartition_by_size(
        reviews.select("review_id", *columns, "text"), "review_id"
    ).dropDuplicates(["review_id"])


def clean_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text NFKD-normalised and trimmed, an ASCII-only copy, and the original's byte and full stop counts."""
    cleaned_df = all_texts(Tables(spark, data_dir)).withColumn(
        "clean_text", strings.strip_whitespace(strings.normalise_unicode(col("text")))
    )
    return cleaned_df.select(
        "evidence_id",
        "clean_text",
        strings.remove_non_ascii("clean_text").alias("ascii_text"),
        octet_length("text").alias("n_bytes"),
        strings.full_stops("text").alias("n_sentences"),
    )


def lemma_texts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rule: str = "letter_runs",
) -> DataFrame:
    """Convert each text to lower-case lemmas and remove stop words. Writes ``lemma_texts`` for downstream jobs.

    ``rule`` selects the tokenization regex from :data:`~platecast.functions.strings.TOKEN_PATTERNS`.
    """
    tables = Tables(spark, data_dir)
    lemmas = words.lemmatise(
        texts(tables), tables["lexicon"], pattern=strings.TOKEN_PATTERNS[rule]
    )
    return tables.workspace("corpus", out_dir).save("lemma_texts", lemmas)


def sentence_corpus(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract the distinct lemmatised sentences of all texts for training word vectors. Writes ``sentences``."""
    tables = Tables(spark, data_dir)
    return tables.workspace("corpus", out_dir).save(
        "sentences", corpus_sentences(tables)
    )


def corpus_sentences(tables: Tables) -> DataFrame:
    """Build the :func:`sentence_corpus` table without writing it."""
    return words.distinct_sentences(
        raw_posts(tables).select("text").dropna(), tables["lexicon"]
    )


def tagged_lemmas(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tags: DataFrame | None = None,
    dictionary: DataFrame | None = None,
) -> DataFrame:
    """Return each text's part-of-speech ``tags`` and matching ``lemmas``, without stop words. Writes ``tagged_lemmas``.

    A word's tag comes from the lexicon or, failing that, is inferred from the preceding word and counted in
    ``n_guessed``. A ``tags`` table keyed by ``evidence_id`` and ``position`` overrides both. A ``dictionary`` with one
    ``lemma`` per ``word`` and ``word_class`` replaces the lexicon's lemmas and their regular inflections.
    """
    tables = Tables(spark, data_dir)
    lexicon = tables["lexicon"]
    dictionary = (
        word_classes.build_inflection_dictionary(lexicon)
        if dictionary is None
        else dictionary
    )
    pos_lookup = lexicon.select("word", "word_class", "is_stop")
    tagged_df = word_classes.tag_and_lemmatise(
        words.split_into_words(texts(tables)), pos_lookup, dictionary, tags
    )
    return tables.workspace("corpus", out_dir).save("tagged_lemmas", tagged_df)


def tokenize_texts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    description: str = "standard",
    **tokenizer_options,
) -> DataFrame:
    """Tokenize each text, applying spelling correction, lemmatisation, stemming and stop word removal.

    ``tokenizer_options`` are the flags and stemming rules of :func:`~platecast.operators.text.tokenizer.tokenize`.
    Writes ``tokens_<description>``, so that multiple variants can coexist.
    """
    tables = Tables(spark, data_dir)
    tokens = tokenize(texts(tables), tables["lexicon"], **tokenizer_options)
    return tables.workspace("corpus", out_dir).save(f"tokens_{description}", tokens)


def stem_vocabulary(
    spark: SparkSession, data_dir: str, rules: DataFrame | None = None
) -> DataFrame:
    """Map each word in the reviews to its stem and a display form, the first word that occurs with that stem.

    ``rules`` overrides the default stemming rules, as in :func:`~platecast.operators.text.words.with_stems`.
    """
    return words.stem_table(review_texts(Tables(spark, data_dir)), "review_id", rules)


def spelling_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word missing from the lexicon to a corpus word at edit distance 1 that is ten times as frequent."""
    tables = Tables(spark, data_dir)
    counts = (
        words.tokens(words.split_into_words(texts(tables)))
        .dropna()
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    return words.find_spelling_corrections(materialize(counts), tables["lexicon"])


def corrected_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply :func:`spelling_corrections` and return each text as space-separated lower-case words."""
    corrections = materialize(
        spelling_corrections(spark, data_dir).select(
            "word", col("correction").alias("replacement")
        )
    )
    corrected_df = words.replace_words(
        words.split_into_words(texts(Tables(spark, data_dir))), corrections
    )
    return corrected_df.select(
        "evidence_id", array_join("words", " ").alias("corrected_text")
    )
