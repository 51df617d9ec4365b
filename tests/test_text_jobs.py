"""Test text jobs that cannot be expressed in SQL against brute-force reference implementations."""

import unicodedata
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from platecast.plans.records.evidence import column_profile
from platecast.plans.text import corpus, matrices
from platecast.sources.tables import Tables
from tests.support import job, stem_of, tfidf, tokenize_words


def compute_cosine_similarities(expected, ids) -> np.ndarray:
    """Return the pairwise dot products of the TF-IDF vectors for the given evidence IDs."""
    entries = expected["tfidf_matrix"].query("evidence_id in @ids")
    row_indices = pd.Index(ids).get_indexer(entries.evidence_id)
    col_indices = pd.factorize(entries.term)[0]
    similarities = np.zeros((len(ids), len(ids)))
    for block_id in np.unique(col_indices // 4000):
        dense_block = np.zeros((len(ids), 4000))
        in_block = col_indices // 4000 == block_id
        dense_block[row_indices[in_block], col_indices[in_block] % 4000] = (
            entries.weight[in_block]
        )
        similarities += dense_block @ dense_block.T
    return similarities


def assert_leading_components(components: np.ndarray, gram_matrix: np.ndarray) -> None:
    """Assert that the components are projections onto orthonormal directions capturing near-maximal energy."""
    squared_norms = (components**2).sum(axis=0)
    assert (np.diff(squared_norms) <= 1e-5).all()
    assert (
        squared_norms.sum()
        >= 0.93 * np.linalg.eigvalsh(gram_matrix)[-components.shape[1] :].sum()
    )
    assert np.linalg.eigvalsh(gram_matrix - components @ components.T).min() > -1e-6


def compute_review_tfidf(expected) -> pd.DataFrame:
    stems = expected.review_words().map(lambda words: list(map(stem_of, words)))
    ngram_counts = [
        Counter(
            " ".join(s[i : i + n]) for n in (1, 2, 3) for i in range(len(s) - n + 1)
        )
        for s in stems
    ]
    doc_freqs = Counter(term for document in ngram_counts for term in document)
    terms = sorted(
        term
        for term, n in doc_freqs.items()
        if len(ngram_counts) <= 5 * n <= 4 * len(ngram_counts)
    )
    return pd.DataFrame(tfidf(ngram_counts, terms), stems.index, terms)


@job(corpus.clean_texts)
def test_clean_texts(run, expected):
    def compute_cleaned_fields(text: str) -> list:
        normalized = unicodedata.normalize("NFKD", text).strip(" \t\n\r")
        return [
            normalized,
            normalized.encode("ascii", "ignore").decode(),
            len(text.encode()),
            text.count("."),
        ]

    posts = sorted(expected["posts"][["evidence_id", "text"]].itertuples(index=False))
    expected_rows = [
        [key, *([None] * 4 if text is None else compute_cleaned_fields(text))]
        for key, text in posts
    ]
    assert [
        list(row.values()) for row in run.table.sort_by("evidence_id").to_pylist()
    ] == expected_rows


@job(column_profile)
def test_column_profile(run, expected):
    stages = {
        "after": expected["evidence_union"],
        "before": expected["posts"].merge(expected["business_owners"], "left"),
    }
    profile_pdf = run.by("stage", "column_name")
    assert len(profile_pdf) == 20
    for (stage, column_name), row in profile_pdf.iterrows():
        values = stages[stage][column_name]
        assert (row.n_rows, row.n_filled) == (len(values), values.count())
        assert row.n_distinct == pytest.approx(values.nunique(), rel=0.04, abs=2)


@job(matrices.weighted_text_blocks)
def test_weighted_text_blocks(run, expected):
    def split_subject_and_body(text: str) -> tuple[str, str]:
        header, separator, body = text.partition("\n\n")
        subjects = [
            line[8:]
            for line in header.split("\n")
            if separator and line.startswith("Subject:")
        ]
        return (subjects[0], body) if subjects else ("", text)

    result_pdf = run.by("review_id")
    texts = (
        expected["reviews"]
        .drop_duplicates("review_id")
        .set_index("review_id")
        .text.dropna()
        .sort_index()
    )
    subjects, bodies = zip(*map(split_subject_and_body, texts))
    assert list(result_pdf.subject) == list(subjects)
    assert list(zip(result_pdf.body_bytes, result_pdf.body_stops)) == [
        (len(body.encode()), body.count(".")) for body in bodies
    ]

    subject_counts, body_counts = (
        [Counter(w for w in tokenize_words(t) if len(w) > 1) for t in section]
        for section in (subjects, bodies)
    )
    terms = np.array(
        sorted(
            term
            for term, n in Counter(t for c in subject_counts for t in c).items()
            if n >= 50
        )
    )
    assert len(terms) > 0
    for weights, row in zip(tfidf(subject_counts, terms), result_pdf.itertuples()):
        assert list(row.subject_terms) == list(terms[weights > 0])
        assert row.subject_weights == pytest.approx(0.8 * weights[weights > 0])
    body_tfidf = tfidf(body_counts, sorted(set().union(*body_counts)))
    assert_leading_components(
        2 * np.stack(result_pdf.body_components), body_tfidf @ body_tfidf.T
    )


@job(matrices.build_tfidf_matrix, shuffle=True)
def test_new_texts_are_weighted_with_saved_vocabulary(run, expected, spark, table):
    post = (
        expected["posts"]
        .set_index("evidence_id")
        .loc[run.table["evidence_id"][0].as_py()]
    )
    new_texts_df = table(
        "evidence_id string, text string",
        ("new", post.text.upper() + " unheardofword"),
        ("none", "?"),
    )
    weights_pdf = matrices.compute_tfidf_for_new_texts(
        new_texts_df, Tables(spark, expected.folder)["lexicon"], run.workspace.folder
    ).toPandas()
    assert set(weights_pdf.evidence_id) == {"new"}
    assert dict(zip(weights_pdf.term, weights_pdf.weight)) == pytest.approx(
        run.by("evidence_id", "term").weight[post.name].to_dict()
    )
