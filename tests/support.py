"""Test helpers for comparing tables and computing reference results with DuckDB and NumPy."""

import math
import re
from collections import Counter
from collections.abc import Sequence

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from platecast.plans.features.numeric import FEATURES
from platecast.plans.statements import build_statement
from platecast.sources.tables import SCHEMAS, SCORE_COLUMNS

X, Y = list(FEATURES), list(SCORE_COLUMNS)

# Marker specifying the job and arguments whose result the ``run`` fixture provides to a test.
job = pytest.mark.job.with_args


def parametrize_datasets(job_fn) -> pytest.MarkDecorator:
    """Parametrize ``data`` to test a job on the ``town`` dataset and, as a slow test, on ``sf0.1``."""
    large_case = pytest.param(
        "sf0.1", marks=[job(job_fn, data="sf0.1"), pytest.mark.slow]
    )
    return pytest.mark.parametrize(
        "data", [pytest.param("town", marks=job(job_fn)), large_case]
    )


class DuckDBReference:
    """Reference results computed by DuckDB from the source tables in a directory."""

    def __init__(self, folder: str):
        self.folder = folder
        self._connection = duckdb.connect()
        self._results = {}
        for name in SCHEMAS:
            self._connection.execute(
                f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'"
            )

    def sql(self, query: str) -> pa.Table:
        """Run a SQL query and return the result as an Arrow table."""
        return self._connection.sql(query).to_arrow_table()

    def __getitem__(self, name: str) -> pd.DataFrame:
        """Return a source table or the result of a named SQL statement."""
        if name not in self._results:
            self._results[name] = self.sql(
                f"FROM {name}" if name in SCHEMAS else build_statement(name)
            ).to_pandas()
        return self._results[name].copy()

    def features(self) -> pd.DataFrame:
        """Return scores, features, bucket and folds, indexed by inspection ID."""
        return (
            self["inspection_features"]
            .merge(self["holdout_split"])
            .set_index("inspection_id")
            .sort_index()
        )

    def train_and_test(
        self, standardise: bool = False
    ) -> tuple[pd.DataFrame, pd.DataFrame]:
        """Split :meth:`features` into training and holdout sets."""
        df = self.features()
        if standardise:
            train_df = df[~df.held_out]
            df[X] = ((df[X] - train_df[X].mean()) / train_df[X].std(ddof=0)).fillna(0)
        return df[~df.held_out], df[df.held_out]

    def review_words(self, lower: bool = True) -> pd.Series:
        """Return each review's tokens with stop words removed, indexed by review ID."""
        stop_words = set(self["lexicon"].query("is_stop").word)
        texts = (
            self["reviews"]
            .drop_duplicates("review_id")
            .set_index("review_id")
            .text.dropna()
            .sort_index()
        )
        return texts.map(
            lambda text: [
                word for word in tokenize_words(text, lower) if word not in stop_words
            ]
        )


def tokenize_words(text: str, lower: bool = True) -> list[str]:
    """Split text into alphabetic tokens."""
    return "".join(
        char if char.isalpha() else " " for char in (text.lower() if lower else text)
    ).split()


def stem_of(word: str) -> str:
    """Stem a word by stripping its longest removable suffix."""
    return re.sub(r"^(.{3,}?)(ing|ed|es|ly|s)$", r"\1", word)


def tfidf(
    documents: Sequence[Counter],
    terms: Sequence[str],
    fitted_on: Sequence[Counter] | None = None,
) -> np.ndarray:
    """Compute a dense, L2-normalised TF-IDF matrix from per-document term counts."""
    fitted_on, term_index = documents if fitted_on is None else fitted_on, {
        term: n for n, term in enumerate(terms)
    }
    doc_freq = Counter(term for counts in fitted_on for term in counts)
    weights = np.zeros((len(documents), len(terms)))
    for row, counts in zip(weights, documents):
        for term in counts.keys() & term_index.keys():
            row[term_index[term]] = counts[term] * (
                1 + math.log((1 + len(fitted_on)) / (1 + doc_freq[term]))
            )
    return weights / np.maximum(np.linalg.norm(weights, axis=1, keepdims=True), 1e-300)


def add_intercept(matrix) -> np.ndarray:
    """Prepend an intercept column to a design matrix."""
    return np.column_stack([np.ones(len(matrix)), matrix]).astype(float)


def least_squares(design, target) -> np.ndarray:
    """Return the coefficients of a least-squares fit."""
    return np.linalg.lstsq(np.asarray(design, float), np.asarray(target, float))[0]


def top_singular_vectors(matrix: np.ndarray, count: int = 2) -> np.ndarray:
    """Return the top right singular vectors as columns, each signed so its largest-magnitude entry is positive."""
    vectors = np.linalg.svd(matrix, full_matrices=False)[2][:count].T
    return vectors * np.sign(vectors[np.abs(vectors).argmax(axis=0), range(count)])


def weighted_log_error(predicted, actual) -> float:
    """Compute the weighted RMSLE used to rank submissions."""
    counts = np.rint(np.maximum(predicted, 0))
    return math.sqrt(
        np.mean(
            (np.log1p(counts @ [1, 2, 5]) - np.log1p(np.asarray(actual) @ [1, 2, 5]))
            ** 2
        )
    )


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that two tables have the same columns and rows, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    sort_columns = [
        field.name
        for field in actual.schema
        if not (pa.types.is_floating(field.type) or pa.types.is_nested(field.type))
    ]
    left, right = (
        table.sort_by([(name, "ascending") for name in sort_columns])
        for table in (actual, expected)
    )
    for name in actual.column_names:
        if not left[name].equals(right[name]):
            for i, (actual_value, expected_value) in enumerate(
                zip(left[name].to_pylist(), right[name].to_pylist())
            ):
                assert _close(actual_value, expected_value, tolerance), (
                    name,
                    expected_value,
                    left.slice(i, 1).to_pylist(),
                )


def _close(left, right, tolerance: float) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(
            _close(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right
