"""Test part-of-speech (POS) lemmatization, rule-based stemming and tokenizer options on small examples."""

from platecast.operators.text.tokenizer import tokenize
from platecast.operators.text.word_classes import (
    build_inflection_dictionary,
    tag_words,
    with_lemmas,
)
from platecast.operators.text.words import STEM_RULES_SCHEMA, with_stems
from platecast.plans.text import corpus
from platecast.sources.workspace import Workspace
from tests.town import write_tables

DICTIONARY_SCHEMA = "word string, word_class string, lemma string"
AMBIGUOUS_WORD_ENTRIES = [("leaves", "noun", "leaf"), ("leaves", "verb", "leave")]


def test_lemmatizes_ambiguous_words_with_and_without_pos_tag(table):
    dictionary = table(
        DICTIONARY_SCHEMA,
        *AMBIGUOUS_WORD_ENTRIES,
        ("better", "adverb", "well"),
        ("better", None, "good")
    )
    expected = {
        ("leaves", "noun"): "leaf",
        ("leaves", "verb"): "leave",
        ("leaves", "adverb"): "leaves",
        ("leaves", None): "leaf",
        ("better", "adjective"): "good",
        ("better", None): "well",
        ("unlisted", "noun"): "unlisted",
        (None, None): None,
    }
    tagged = table(
        "evidence_id string, word string, tag string",
        *(("t", *pair) for pair in expected)
    )
    assert {
        (row.word, row.tag): row.lemma
        for row in with_lemmas(tagged, dictionary).collect()
    } == expected
    verbs_first = with_lemmas(
        tagged.where("word = 'leaves' and tag is null"),
        dictionary,
        priority=["verb", "noun"],
    )
    assert verbs_first.first().lemma == "leave"


def test_tags_unknown_words_from_previous_word_and_strips_suffix(table):
    entries = [
        ("tree", "noun", "tree"),
        ("runs", "verb", "run"),
        ("ax", "noun", "ax"),
        ("axe", "verb", "axe"),
    ]
    lexicon = table(DICTIONARY_SCHEMA, *entries, ("hatchet", "noun", "axe"))
    texts = {
        "a": "it runs the tree it axes the axes",
        "b": "axes so runs so tree so axes",
        "c": "",
    }
    documents = table(
        "evidence_id string, words array<string>",
        *((key, text.split()) for key, text in texts.items())
    )
    tagged = with_lemmas(
        tag_words(documents, lexicon.drop("lemma")),
        build_inflection_dictionary(lexicon),
    )
    result = (
        tagged.where("word = 'axes' or word is null")
        .orderBy("evidence_id", "position")
        .select("tag", "lemma")
    )
    assert result.collect() == [
        ("verb", "axe"),
        ("noun", "ax"),
        ("noun", "ax"),
        ("noun", "ax"),
        (None, None),
    ]


def test_stemming_applies_longest_matching_rule(table):
    rules = [
        ("s", None, None),
        ("ss", "ss", 0),
        ("sses", "ss", 1),
        ("ies", "y", 2),
        ("ies", "ie", 1),
        ("ée", "é", 1),
    ]
    expected = {
        "cats": "cat",
        "glass": "glass",
        "glasses": "glass",
        "flies": "fly",
        "pies": "pie",
        "s": "s",
        "": "",
    }
    expected |= {"purée": "puré", "rice": "rice"}
    words = table("word string", *((word,) for word in expected))
    assert (
        dict(with_stems(words, "word", table(STEM_RULES_SCHEMA, *rules)).collect())
        == expected
    )


def test_each_tokenizer_step_can_be_disabled(table):
    lexicon = table(
        "word string, lemma string, is_stop boolean",
        ("the", None, True),
        ("mice", "mouse", False),
    )
    texts = table(
        "evidence_id string, text string",
        ("a", "The mice, the tabels"),
        ("b", "tabers " * 10),
        ("c", None),
    )

    def tokenize_first(**options) -> tuple:
        rows = sorted(tokenize(texts, lexicon, **options).collect())
        assert rows[2] == ("c", [], 0, 0, 0, 0)
        return rows[0][1:]

    assert tokenize_first() == (["mouse", "taber"], 4, 1, 1, 1)
    assert tokenize_first(spell=False, stems=False, lower=False) == (
        ["The", "mouse", "tabels"],
        4,
        0,
        1,
        0,
    )
    assert tokenize_first(spell=False, lemmas=False, drop_stop_words=False) == (
        ["the", "mice", "the", "tabel"],
        4,
        0,
        0,
        1,
    )


def test_jobs_accept_custom_tags_dictionary_and_stem_rules(spark, table, tmp_path):
    review = {
        "review_id": "a",
        "business_id": "b",
        "type": "review",
        "text": "She leaves; leaves fall.",
    }
    data_dir = write_tables(tmp_path, {"reviews": [review]})
    out_dir = str(tmp_path / "out")
    tags = table("evidence_id string, position int, tag string", ("r:a", 1, "verb"))
    (row,) = corpus.tagged_lemmas(
        spark,
        data_dir,
        out_dir,
        tags,
        table(DICTIONARY_SCHEMA, *AMBIGUOUS_WORD_ENTRIES),
    ).collect()
    assert row == (
        "r:a",
        ["she", "leave", "leaf", "fall"],
        ["noun", "verb", "noun", "noun"],
        3,
    )

    rules = table(STEM_RULES_SCHEMA, ("ves", "f", 2))
    assert {
        row.stem for row in corpus.stem_vocabulary(spark, data_dir, rules).collect()
    } == {"she", "leaf", "fall"}
    corpus.tokenize_texts(
        spark, data_dir, out_dir, "plurals", spell=False, stem_rules=rules
    )
    assert Workspace(spark, out_dir).load("tokens_plurals").first().tokens == [
        "she",
        "leaf",
        "leaf",
        "fall",
    ]
