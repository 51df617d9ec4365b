"""N-grams, vocabulary pruning, term counts and TF-IDF. Vocabularies are DataFrames, so they can be saved and reused."""

import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    inline,
    inline_outer,
    length,
    lit,
    log,
    size,
    sort_array,
    sqrt,
    struct,
    when,
)

from platecast.functions.arrays import unit_length
from platecast.operators.bounded import collect_at_most
from platecast.operators.joins import (
    lookup_join,
    repartition_for_fanout,
    repartition_by_size,
    collect_vocabulary_if_small,
)
from platecast.operators.ordering import with_row_index
from platecast.sources.storage import materialize

# Fields available for each row of the document-term matrix, as parallel arrays in vocabulary order.
ROW_FIELDS = ("terms", "indices", "counts", "values")

_MAX_COMMON_WORDS = 1_000_000


@dataclass(frozen=True)
class NgramConfig:
    """Defines terms as n-grams of 1 to ``longest`` words, built after dropping words shorter than ``min_letters``.

    ``only`` is an optional allowlist: n-grams containing any other word are excluded.
    """

    longest: int = 1
    min_letters: int = 2
    only: tuple[str, ...] | None = None

    def occurrences(self, word_lists: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return the row index and text of every term occurrence in a batch of word lists."""
        is_long_enough = (
            pc.utf8_length(word_lists.flatten()).to_numpy() >= self.min_letters
        )
        words = word_lists.flatten().filter(is_long_enough)
        row_indices = np.repeat(
            np.arange(len(word_lists)), np.diff(word_lists.offsets.to_numpy())
        )[is_long_enough]
        segment_ids = row_indices
        if self.only is not None:
            allowed = np.asarray(pc.is_in(words, pa.array(self.only, words.type)))
            words, row_indices, segment_ids = (
                words.filter(allowed),
                row_indices[allowed],
                (row_indices + np.cumsum(~allowed))[allowed],
            )
        term_row_indices, terms = [row_indices], [words]
        for last_offset in range(1, self.longest):
            starts = np.flatnonzero(
                segment_ids[:-last_offset] == segment_ids[last_offset:]
            )
            term_row_indices.append(row_indices[starts])
            parts = (words.take(starts + offset) for offset in range(last_offset + 1))
            terms.append(
                pc.binary_join_element_wise(*parts, pa.scalar(" ", words.type))
            )
        return np.concatenate(term_row_indices), pa.concat_arrays(terms)

    def counts(self, words_col: str = "words") -> Column:
        """Return a document's distinct terms as structs of ``term``, count ``n`` and ``is_first`` (first array entry)."""

        @arrow_udf("array<struct<term: string, n: int, is_first: boolean>>")
        def count_terms(word_lists: pa.Array) -> pa.Array:
            row_indices, terms = self.occurrences(word_lists)
            encoded = terms.dictionary_encode()
            packed_keys, counts = np.unique(
                row_indices << 32 | encoded.indices.to_numpy(), return_counts=True
            )
            is_first = np.diff(packed_keys >> 32, prepend=-1) > 0
            columns = [
                encoded.dictionary.take(packed_keys.astype(np.int32)),
                counts.astype(np.int32),
                is_first,
            ]
            entries = pa.StructArray.from_arrays(columns, ["term", "n", "is_first"])
            return pa.ListArray.from_arrays(
                _row_offsets(packed_keys >> 32, len(word_lists)), entries
            )

        return count_terms(words_col)

    def exploded(self, documents: DataFrame, key: str) -> DataFrame:
        """Return one row of ``key`` and ``term`` per occurrence. Unlike a Python UDF, this preserves partitioning."""
        filtered = documents.select(
            key,
            F.filter("words", lambda word: length(word) >= self.min_letters).alias(
                "words"
            ),
        )
        word_cols = [f"word_{offset}" for offset in range(self.longest)]
        shifted = (
            F.slice("words", offset + 1, size("words")).alias(name)
            for offset, name in enumerate(word_cols)
        )
        words = [
            word if self.only is None else when(word.isin(*self.only), word)
            for word in map(col, word_cols)
        ]
        ngram_exprs = itertools.accumulate(
            words, lambda acc, word: concat(acc, lit(" "), word)
        )
        word_windows = filtered.select(key, inline_outer(arrays_zip(*shifted)))
        return word_windows.select(
            key, explode(array(*ngram_exprs)).alias("term")
        ).dropna(subset=["term"])


@dataclass(frozen=True)
class PruningConfig:
    """Vocabulary limits: filter terms by document frequency, then keep the ``max_terms`` most frequent."""

    min_docs: int = 1
    min_share: float = 0.0
    max_share: float = 1.0
    max_terms: int | None = None

    def doc_bounds(self, n_docs: int) -> tuple[int, int]:
        """Return the inclusive min and max document counts, computed without floating-point error."""
        min_count = max(
            self.min_docs, math.ceil(Fraction(str(self.min_share)) * n_docs)
        )
        return min_count, math.floor(Fraction(str(self.max_share)) * n_docs)


def fit_vocabulary(
    documents: DataFrame, ngrams: NgramConfig, pruning: PruningConfig
) -> DataFrame:
    """Count the terms in the documents' ``words`` column and apply :func:`prune_vocabulary`."""
    return prune_vocabulary(*_count_terms(documents, ngrams, pruning.min_docs), pruning)


def restrict_to_frequent_words(
    documents: DataFrame, ngrams: NgramConfig, pruning: PruningConfig
) -> NgramConfig:
    """Restrict ``ngrams`` to words that meet the minimum document frequency. The resulting vocabulary is unchanged.

    An n-gram cannot appear in more documents than any of its words. With a high ``min_share``, this avoids generating
    nearly all n-grams.
    """
    word_counts, n_docs = _count_terms(
        documents, replace(ngrams, longest=1), pruning.min_docs
    )
    frequent_words = word_counts.where(
        col("doc_count") >= pruning.doc_bounds(n_docs)[0]
    )
    return replace(
        ngrams,
        only=tuple(
            row.term
            for row in collect_at_most(
                frequent_words, _MAX_COMMON_WORDS, "common words"
            )
        ),
    )


def prune_vocabulary(
    term_counts: DataFrame, n_docs: int, pruning: PruningConfig
) -> DataFrame:
    """Prune materialized term counts into a vocabulary with ``term_index`` (code-point order), both counts and ``idf``."""
    pruned = term_counts.where(col("doc_count").between(*pruning.doc_bounds(n_docs)))
    if pruning.max_terms is not None and pruned.count() > pruning.max_terms:
        # A plain sort and limit would merge millions of terms from every partition in one task.
        ranked = with_row_index(pruned, [desc("total_count"), "term"], "_rank")
        pruned = ranked.where(col("_rank") < pruning.max_terms).drop("_rank")
    idf = 1 + log((1 + n_docs) / (1 + col("doc_count")))
    indexed = with_row_index(pruned, ["term"], "term_index")
    return indexed.select(
        "term",
        col("term_index").cast("int"),
        "doc_count",
        "total_count",
        idf.alias("idf"),
    )


def vectorize_documents(
    documents: DataFrame,
    vocabulary: DataFrame,
    ngrams: NgramConfig,
    fields: Sequence[str] = ("indices", "values"),
    sublinear: bool = False,
) -> DataFrame:
    """Replace each document's ``words`` with the requested :data:`ROW_FIELDS` for its in-vocabulary terms.

    ``values`` are TF-IDF weights: the count, or ``1 + ln count`` if ``sublinear``, times ``idf``, L2-normalized per
    row. A materialized vocabulary of up to a few million terms is looked up map-side, which avoids shuffling or
    sorting terms. A larger one is joined. The first column must uniquely identify a document.
    """
    passthrough_cols = documents.drop("words").columns
    if (
        vocabulary_table := collect_vocabulary_if_small(
            vocabulary.select("term", "term_index", "idf"), documents
        )
    ) is not None:
        return _vectorize_with_broadcast(
            documents, vocabulary_table, ngrams, fields, sublinear
        )
    term_counts = documents.select(*passthrough_cols, inline_outer(ngrams.counts()))
    joined = lookup_join(
        term_counts,
        vocabulary.select("term", "term_index", "idf"),
        "term",
        "left",
        spread_by=passthrough_cols[0],
    )
    field_exprs = {
        "indices": col("term_index"),
        "terms": col("term"),
        "counts": col("n"),
        "values": _raw(sublinear),
    }
    entry = struct(
        *(field_exprs[name].alias(name) for name in dict.fromkeys(["indices", *fields]))
    )
    entries = sort_array(collect_list(when(col("term_index").isNotNull(), entry)))
    # Keep each document's first entry even if it is out of vocabulary, so that no document is dropped.
    grouped = (
        joined.where("term_index is not null or is_first is not false")
        .groupBy(*passthrough_cols)
        .agg(entries.alias("_cells"))
    )
    vectors = grouped.select(*passthrough_cols, *(f"_cells.{name}" for name in fields))
    return (
        vectors.withColumn("values", unit_length("values"))
        if "values" in fields
        else vectors
    )


def tfidf_weights(
    documents: DataFrame,
    vocabulary: DataFrame,
    ngrams: NgramConfig,
    sublinear: bool = False,
) -> DataFrame:
    """Return the TF-IDF matrix in long format: one row per document and ``term``, with count ``n`` and ``weight``.

    The vocabulary is looked up map-side as in :func:`vectorize_documents`, or broadcast joined. Terms are shuffled
    only if it is too large for both.
    """
    key = documents.columns[0]
    unindexed_vocabulary = vocabulary.select("term", lit(0).alias("term_index"), "idf")
    if (
        vocabulary_table := collect_vocabulary_if_small(unindexed_vocabulary, documents)
    ) is not None:
        vectors = _vectorize_with_broadcast(
            documents.select(key, "words"),
            vocabulary_table,
            ngrams,
            ["terms", "counts", "values"],
            sublinear,
        )
        return explode_term_vectors(vectors, terms="term", counts="n", values="weight")
    terms = ngrams.exploded(repartition_for_fanout(documents, key), key)
    matched_terms = lookup_join(
        terms, vocabulary.select("term", "idf"), "term", spread_by=key
    )
    term_counts = matched_terms.groupBy(key, "term", "idf").agg(
        count("*").cast("int").alias("n")
    )
    raw_weights = term_counts.select(key, "term", "n", _raw(sublinear).alias("weight"))
    l2_norm = sqrt(F.sum(col("weight") * col("weight")).over(Window.partitionBy(key)))
    return raw_weights.withColumn("weight", col("weight") / l2_norm)


def explode_term_vectors(vectors: DataFrame, **aliases: str) -> DataFrame:
    """Explode :func:`vectorize_documents` output to one row per document and term. Keywords map fields to column names."""
    entries = arrays_zip(*(col(field).alias(name) for field, name in aliases.items()))
    return vectors.select(*vectors.drop(*aliases).columns, inline(entries))


def _vectorize_with_broadcast(
    documents: DataFrame,
    vocabulary: pa.Table,
    ngrams: NgramConfig,
    fields: Sequence[str],
    sublinear: bool,
) -> DataFrame:
    """Implement :func:`vectorize_documents` with an in-memory vocabulary that is sent to every task."""
    vocab_terms, term_indices, idf = (
        column.combine_chunks() for column in vocabulary.sort_by("term_index").columns
    )
    field_types = dict(zip(ROW_FIELDS, ["string", "int", "int", "double"]))

    @arrow_udf(
        f"struct<{', '.join(f'`{name}`: array<{field_types[name]}>' for name in fields)}>"
    )
    def vectorize_batch(word_lists: pa.Array) -> pa.Array:
        row_indices, terms = ngrams.occurrences(word_lists)
        encoded = terms.dictionary_encode()
        # Build the hash table on the batch's terms, since the vocabulary may be many times larger.
        codes = pc.index_in(vocab_terms, encoded.dictionary)
        vocab_positions = np.full(len(encoded.dictionary), -1)
        vocab_positions[codes.drop_null().to_numpy()] = np.flatnonzero(codes.is_valid())
        vocab_positions = vocab_positions[encoded.indices.to_numpy()]
        packed_keys, counts = np.unique(
            (row_indices << 32 | vocab_positions)[vocab_positions >= 0],
            return_counts=True,
        )
        row_indices = packed_keys >> 32
        vocab_positions = packed_keys & 0xFFFFFFFF
        raw_weights = (1 + np.log(counts) if sublinear else counts) * idf.to_numpy()[
            vocab_positions
        ]
        values = (
            raw_weights
            / np.sqrt(np.bincount(row_indices, raw_weights * raw_weights))[row_indices]
        )
        entries = dict(
            zip(
                ROW_FIELDS,
                [
                    vocab_terms.take(vocab_positions),
                    term_indices.take(vocab_positions),
                    counts.astype(np.int32),
                    values,
                ],
            )
        )
        offsets = _row_offsets(row_indices, len(word_lists))
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(offsets, entries[name]) for name in fields],
            fields,
        )

    passthrough_cols = documents.drop("words").columns
    return documents.select(
        *passthrough_cols, vectorize_batch("words").alias("_row")
    ).select(*passthrough_cols, "_row.*")


def _raw(sublinear: bool) -> Column:
    return (1 + log("n") if sublinear else col("n")) * col("idf")


def _count_terms(
    documents: DataFrame, ngrams: NgramConfig, min_docs: int
) -> tuple[DataFrame, int]:
    """Return materialized term counts and the number of documents. Batches are pre-aggregated before the shuffle."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, terms = ngrams.occurrences(batch["words"])
            encoded = terms.dictionary_encode()
            codes = encoded.indices.to_numpy().astype(np.int64)
            term_doc_pairs, _ = np.unique(
                codes * len(batch) + row_indices, return_counts=True
            )
            counts = {
                "doc_count": np.bincount(term_doc_pairs // len(batch)),
                "total_count": np.bincount(codes),
            }
            yield pa.record_batch({"term": encoded.dictionary, **counts})
            # The empty string is a sentinel term counted once per document, which gives the document total.
            yield pa.record_batch(
                {
                    "term": pa.array([""], terms.type),
                    **dict.fromkeys(counts, [len(batch)]),
                }
            )

    partial_counts = documents.select("words").mapInArrow(
        count_batches, "term string, doc_count bigint, total_count bigint"
    )
    if ngrams.longest > 1 and ngrams.only is None:
        # Most n-grams are rare, so map-side aggregation over a whole task would spill while merging few rows.
        partial_counts = repartition_by_size(partial_counts, "term")
    totals = partial_counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in ("doc_count", "total_count"))
    )
    term_counts = materialize(totals.where(col("doc_count") >= min_docs))
    return (
        term_counts.where("term != ''"),
        term_counts.agg(F.max("doc_count")).first()[0] or 0,
    )


def _row_offsets(sorted_row_indices: np.ndarray, n_rows: int) -> np.ndarray:
    return np.searchsorted(sorted_row_indices, np.arange(n_rows + 1)).astype(np.int32)
