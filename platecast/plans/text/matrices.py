"""Word counts, TF-IDF weights and LSA components for every review and tip.

Vocabularies are fitted on the source texts, before any join with inspections duplicates them.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length, split

from platecast.functions import strings
from platecast.functions.arrays import scale_array
from platecast.operators.learning.lsa import block_count, in_blocks, latent_components
from platecast.operators.parallel import run_concurrently
from platecast.operators.text.terms import (
    NgramConfig,
    PruningConfig,
    fit_vocabulary,
    explode_term_vectors,
    vectorize_documents,
    tfidf_weights,
)
from platecast.operators.text.words import extract_content_words, lemmatise
from platecast.plans.text.corpus import review_texts, texts
from platecast.sources.storage import StageFn, materialize, scratch_stage
from platecast.sources.tables import Tables
from platecast.sources.workspace import Workspace

WORDS = NgramConfig(longest=1)
NGRAMS = NgramConfig(longest=3)
WORD_PRUNING = PruningConfig(min_docs=2, max_share=0.9)
NGRAM_PRUNING = PruningConfig(min_docs=2, max_share=0.9, max_terms=2_000_000)
LSA_COMPONENTS = 100

SUBJECT_PRUNING = PruningConfig(min_docs=50)
SUBJECT_WEIGHT, BODY_WEIGHT = 0.8, 0.5
BODY_COMPONENTS = 50


@dataclass
class NgramPipeline:
    """Pipeline from raw texts to LSA components, with each stage built lazily.

    ``derived`` controls where the per-document tables are stored, and ``fitted`` does the same for the vocabulary
    and the LSA basis vectors. Either can be :meth:`Workspace.stage`.
    """

    tables: Tables
    derived: StageFn = scratch_stage
    fitted: StageFn = scratch_stage

    @cached_property
    def lemmas(self) -> DataFrame:
        """The lemmatised text of every document."""
        return self.derived(
            "lemma_texts", lambda: lemmatise(texts(self.tables), self.tables["lexicon"])
        )

    @cached_property
    def vocabulary(self) -> DataFrame:
        """The pruned vocabulary of lemma 1- to 3-grams."""
        return self.fitted("ngram_vocabulary", self.fit_vocabulary)

    @cached_property
    def rows(self) -> DataFrame:
        """The sparse TF-IDF vector of every document."""
        return self.derived(
            "tfidf_rows", lambda: ngram_tfidf_vectors(self.lemmas, self.vocabulary)
        )

    def fit_vocabulary(self) -> DataFrame:
        """Fit :attr:`vocabulary` without storing it."""
        return fit_vocabulary(_split_lemmas(self.lemmas), NGRAMS, NGRAM_PRUNING)

    def components(self) -> DataFrame:
        """Return ``n_terms`` and the LSA ``components`` of every document."""
        return latent_components(self.rows, LSA_COMPONENTS, self.fitted)

    def grouped_components(self, groups: DataFrame) -> DataFrame:
        """Return :meth:`components` for a materialized table of ``evidence_id`` and group keys, co-located by group.

        The lemmas are range-partitioned by group before vectorization, because they are several times smaller than
        their TF-IDF vectors or components. A large group spans several partitions.
        """
        group_keys = groups.drop("evidence_id").columns
        keyed_lemmas = self.lemmas.select("evidence_id", "lemma_text").join(
            groups, "evidence_id"
        )
        partitioned = keyed_lemmas.repartitionByRange(
            block_count(groups.sparkSession, groups.count()), *group_keys, "evidence_id"
        )
        vectors = ngram_tfidf_vectors(partitioned, self.vocabulary, *group_keys)
        return latent_components(self.rows, LSA_COMPONENTS, self.fitted, asked=vectors)


def ngram_tfidf_vectors(
    lemmas: DataFrame, vocabulary: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Compute sublinear TF-IDF vectors for lemmatised texts, keeping ``passthrough_cols``."""
    return vectorize_documents(
        _split_lemmas(lemmas, *passthrough_cols), vocabulary, NGRAMS, sublinear=True
    )


def words_and_vocabulary(tables: Tables) -> tuple[DataFrame, DataFrame]:
    """Return each text's materialized ``words`` (stop words removed, not lemmatised) and their pruned vocabulary."""
    documents = materialize(extract_content_words(texts(tables), tables["lexicon"]))
    return documents, fit_vocabulary(documents, WORDS, WORD_PRUNING)


def ngram_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lemma 1- to 3-grams in at least two and at most 90% of texts, capped at the top two million."""
    return NgramPipeline(Tables(spark, data_dir)).fit_vocabulary()


def build_tfidf_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the sparse TF-IDF matrix of lemma 1- to 3-grams, with sublinear term frequency and L2-normalized rows.

    Writes ``lemma_texts``, ``ngram_vocabulary`` and ``tfidf_matrix``; a restart reuses the completed stages.
    :func:`compute_tfidf_for_new_texts` applies the vocabulary to new texts.
    """
    tables = Tables(spark, data_dir)
    workspace = tables.workspace("tfidf", out_dir)
    pipeline = NgramPipeline(tables, workspace.stage, workspace.stage)
    return workspace.stage(
        "tfidf_matrix", lambda: _ngram_weights(pipeline.lemmas, pipeline.vocabulary)
    )


def compute_tfidf_for_new_texts(
    new_texts: DataFrame, lexicon: DataFrame, out_dir: str
) -> DataFrame:
    """Compute TF-IDF weights for new ``evidence_id`` and ``text`` rows using the vocabulary saved in ``out_dir``."""
    return _ngram_weights(
        lemmatise(new_texts, lexicon),
        Workspace(new_texts.sparkSession, out_dir).load("ngram_vocabulary"),
    )


def bag_of_words(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the occurrences of each vocabulary word in each text. Writes ``word_vocabulary`` and ``word_counts``."""
    tables = Tables(spark, data_dir)
    workspace = tables.workspace("bag_of_words", out_dir)
    documents, vocabulary = words_and_vocabulary(tables)
    return workspace.save(
        "word_counts",
        _word_counts(documents, workspace.save("word_vocabulary", vocabulary)),
    )


def count_words_in_new_texts(
    new_texts: DataFrame, lexicon: DataFrame, out_dir: str
) -> DataFrame:
    """Count words in new ``evidence_id`` and ``text`` rows using the vocabulary saved in ``out_dir``."""
    vocabulary = Workspace(new_texts.sparkSession, out_dir).load("word_vocabulary")
    return _word_counts(extract_content_words(new_texts, lexicon), vocabulary)


def text_lsa(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reduce each text's TF-IDF vector to 100 LSA components, most significant first. Writes ``text_components``."""
    tables = Tables(spark, data_dir)
    workspace = tables.workspace("lsa", out_dir)
    return workspace.stage(
        "text_components",
        NgramPipeline(tables, workspace.stage, workspace.stage).components,
    )


def weighted_text_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build separately weighted feature blocks per review: email-style subject TF-IDF, body LSA and body size."""
    subject, body = strings.split_subject_and_body(col("text"))
    review_parts = materialize(
        review_texts(Tables(spark, data_dir)).select(
            "review_id", subject.alias("subject"), body.alias("body")
        )
    )

    def tokenize(column: str) -> DataFrame:
        return review_parts.select("review_id", strings.words(column).alias("words"))

    subject_vocabulary, body_vocabulary = run_concurrently(
        spark,
        lambda: fit_vocabulary(tokenize("subject"), WORDS, SUBJECT_PRUNING),
        lambda: fit_vocabulary(tokenize("body"), WORDS, PruningConfig()),
    )
    # Add each feature block as columns on the review's row to avoid joining the wide blocks.
    subject_vectors = vectorize_documents(
        review_parts.withColumn("words", strings.words("subject")),
        subject_vocabulary,
        WORDS,
        ["terms", "values"],
    )
    size_cols = {
        "body_bytes": octet_length("body"),
        "body_stops": strings.full_stops("body"),
    }
    subject_cols = {
        "subject_terms": col("terms"),
        "subject_weights": scale_array("values", SUBJECT_WEIGHT),
    }
    bodies = subject_vectors.withColumns(
        {**subject_cols, **size_cols, "words": strings.words("body")}
    ).drop("body", "terms", "values")
    body_vectors = materialize(vectorize_documents(bodies, body_vocabulary, WORDS))
    features = latent_components(
        body_vectors, BODY_COMPONENTS, asked=in_blocks(body_vectors)
    )
    components = scale_array("components", BODY_WEIGHT).alias("body_components")
    return features.select(
        "review_id", "subject", *subject_cols, components, *size_cols
    )


def _word_counts(documents: DataFrame, vocabulary: DataFrame) -> DataFrame:
    vectors = vectorize_documents(
        documents, vocabulary, WORDS, ["terms", "indices", "counts"]
    )
    return explode_term_vectors(vectors, terms="word", indices="word_index", counts="n")


def _split_lemmas(lemmas: DataFrame, *passthrough_cols: str) -> DataFrame:
    return lemmas.select(
        "evidence_id", *passthrough_cols, split("lemma_text", " ").alias("words")
    )


def _ngram_weights(lemmas: DataFrame, vocabulary: DataFrame) -> DataFrame:
    return tfidf_weights(_split_lemmas(lemmas), vocabulary, NGRAMS, sublinear=True)
