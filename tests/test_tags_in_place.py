"""Test that part-of-speech tags and lemmas are computed directly on each text's word array."""

from platecast.operators.text.word_classes import (
    build_inflection_dictionary,
    tag_and_lemmatise,
)
from platecast.sources.storage import materialize


def test_in_place_tagging_matches_join_path_without_explode(table):
    base_entries = [
        ("tree", "noun", "tree"),
        ("runs", "verb", "run"),
        ("ax", "noun", "ax"),
        ("axe", "verb", "axe"),
    ]
    lexicon_rows = [
        *((*row, False) for row in base_entries),
        ("hatchet", "noun", "axe", False),
        ("the", None, None, True),
    ]
    lexicon_df = materialize(
        table(
            "word string, word_class string, lemma string, is_stop boolean",
            *lexicon_rows
        )
    )
    texts = {
        "a": "it runs the tree it axes the axes it",
        "b": "axes so runs so tree so axes",
        "c": "",
        "d": "the",
    }
    documents_df = table(
        "evidence_id string, words array<string>",
        *((key, text.split()) for key, text in texts.items())
    )
    args = (
        materialize(documents_df.coalesce(1)),
        lexicon_df.drop("lemma"),
        build_inflection_dictionary(lexicon_df),
    )
    in_place_df = tag_and_lemmatise(*args)
    joined_df = tag_and_lemmatise(
        *args, table("evidence_id string, position int, tag string")
    )
    assert sorted(in_place_df.collect()) == sorted(joined_df.collect())
    plan = in_place_df._jdf.queryExecution().executedPlan().toString()
    assert "Generate" not in plan and "Aggregate" not in plan
