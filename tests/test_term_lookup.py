"""Test that map-side vocabulary lookup gives the same results as a join."""

from platecast.operators import joins
from platecast.operators.text import terms
from platecast.sources.storage import materialize
from tests.support import assert_same_rows
from tests.test_scale import get_physical_plan


def test_map_side_term_lookup_matches_join_without_shuffle(table, monkeypatch):
    token_lists = (
        ["aa", "bb", "aa", "bb", "é", "éé"],
        ["zz"],
        [],
        None,
        ["bb", "aa", "éé", "yy"],
        ["aa"],
    )
    documents_df = materialize(
        table("key int, words array<string>", *enumerate(token_lists))
    )
    ngram_config = terms.NgramConfig(longest=3)
    vocabulary_df = terms.fit_vocabulary(
        documents_df, ngram_config, terms.PruningConfig(min_docs=2)
    )

    def build_results() -> list:
        return [
            terms.vectorize_documents(
                documents_df,
                vocabulary_df,
                ngram_config,
                terms.ROW_FIELDS,
                sublinear=True,
            ),
            terms.vectorize_documents(
                documents_df, vocabulary_df.where("false"), ngram_config
            ),
            terms.tfidf_weights(documents_df, vocabulary_df, ngram_config),
        ]

    join_results = build_results()
    monkeypatch.setattr(joins, "_SMALLEST_SHARE_BYTES", 1)
    for actual_df, expected_df in zip(build_results(), join_results):
        assert "Exchange" not in get_physical_plan(actual_df)
        assert_same_rows(actual_df.toArrow(), expected_df.toArrow())
