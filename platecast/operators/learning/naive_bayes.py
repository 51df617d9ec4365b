"""Multinomial naive Bayes implemented as two aggregations and a join.

The model is a table with one row per term, so unlike MLlib's it never has to fit in the memory of one process.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, coalesce, col, expr, log, struct, zip_with

from platecast.functions.arrays import array_literal, zeros_array
from platecast.operators.bounded import collect_class_sizes
from platecast.operators.joins import lookup_join, skew_join
from platecast.operators.text.terms import explode_term_vectors
from platecast.sources.storage import materialize


@dataclass(frozen=True)
class NaiveBayes:
    """A fitted multinomial naive Bayes model.

    ``classes`` holds the ``level``, ``label`` and ``log_prior`` of each class. ``terms`` has one row per ``term``,
    with its per-class log-likelihoods in ``log_shares``.
    """

    classes: list[dict]
    terms: DataFrame

    @classmethod
    def fit(
        cls,
        labels: DataFrame,
        doc_parts: DataFrame,
        term_counts: DataFrame,
        vocabulary: DataFrame,
        targets: Mapping[int, str],
    ) -> "NaiveBayes":
        """Fit one model per target, with Laplace smoothing over the full materialized ``vocabulary``.

        A document consists of parts, which may be shared between documents, and each part is split into pieces.
        ``term_counts`` has one row per ``piece`` with its ``part``, ``terms`` and ``counts``. ``doc_parts`` has one
        row per training document and part, with the document's targets. ``labels`` has the targets of each document.
        Term vectors are exploded only after the join's shuffle.
        """
        classes = collect_class_sizes(labels, targets)
        n_docs = sum(size for _, _, size in classes) / len(targets)
        docs_per_class = _double_array(
            [f"count_if(`{targets[level]}` = {label})" for level, label, _ in classes]
        )
        joined = skew_join(
            term_counts,
            doc_parts.groupBy("part").agg(docs_per_class.alias("held")),
            ["part"],
            spread_by="piece",
        )
        counts_per_class = _double_array(
            [f"sum(n * held[{c}])" for c in range(len(classes))]
        )
        observed_counts = (
            _entries(joined).groupBy("term").agg(counts_per_class.alias("counts"))
        )
        vocab_counts = materialize(
            vocabulary.select("term").join(observed_counts, "term", "left")
        )

        smoothed_totals = _double_array(
            [f"coalesce(sum(counts[{c}]), 0) + count(*)" for c in range(len(classes))]
        )
        (totals,) = vocab_counts.agg(smoothed_totals).first()
        counts = coalesce("counts", zeros_array(len(classes)))
        log_likelihoods = zip_with(
            counts, array_literal(totals), lambda count, total: log((count + 1) / total)
        )
        priors = [
            {"level": level, "label": label, "log_prior": math.log(size / n_docs)}
            for level, label, size in classes
        ]
        return cls(
            priors,
            materialize(
                vocab_counts.select("term", log_likelihoods.alias("log_shares"))
            ),
        )

    def predict(
        self,
        documents: DataFrame,
        doc_parts: DataFrame,
        term_counts: DataFrame,
        key: str,
    ) -> DataFrame:
        """Add the ``predicted`` class and its ``log_score`` to each ``key`` and ``level`` row of ``documents``.

        Ties go to the lowest label. ``doc_parts`` maps each ``key`` to its parts. Only those parts are scored, and
        each is scored once.
        """
        class_ids = range(len(self.classes))
        pieces = skew_join(
            term_counts,
            doc_parts.select("part").distinct(),
            ["part"],
            "left_semi",
            spread_by="piece",
        )
        matched_terms = lookup_join(
            _entries(pieces), self.terms, "term", spread_by="piece"
        )
        part_scores = matched_terms.groupBy("part").agg(
            _double_array([f"sum(n * log_shares[{c}])" for c in class_ids]).alias(
                "_sums"
            )
        )
        joined = skew_join(
            doc_parts.select(key, "part"), part_scores, ["part"], spread_by=key
        )
        doc_scores = joined.groupBy(key).agg(
            _double_array([f"sum(_sums[{c}])" for c in class_ids]).alias("_sums")
        )
        class_costs = zip_with(
            array_literal(
                self.classes, "struct<level: int, label: int, log_prior: double>"
            ),
            coalesce("_sums", zeros_array(len(self.classes))),
            lambda prior, score: struct(
                (-prior["log_prior"] - score).alias("cost"), prior.alias("class")
            ),
        )
        best = array_min(
            F.filter(class_costs, lambda entry: entry["class"]["level"] == col("level"))
        )
        predictions = documents.join(doc_scores, key, "left").withColumn("_best", best)
        return predictions.select(
            *documents.columns,
            col("_best.class.label").alias("predicted"),
            (-col("_best.cost")).alias("log_score"),
        )


def _entries(term_vectors: DataFrame) -> DataFrame:
    return explode_term_vectors(term_vectors, terms="term", counts="n")


def _double_array(expressions: list[str]) -> Column:
    return expr(f"cast(array({', '.join(expressions)}) as array<double>)")
