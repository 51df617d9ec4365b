"""Test that each word's first occurrence is found without exploding to one row per occurrence."""

from platecast.operators.text import words
from tests.test_scale import get_physical_plan


def test_first_occurrences_are_computed_per_batch(table, monkeypatch):
    plans = []
    original_materialize = words.materialize
    monkeypatch.setattr(
        words,
        "materialize",
        lambda df: plans.append(get_physical_plan(df)) or original_materialize(df),
    )
    rows = (
        ("é", "walk"),
        ("b", "so so walks"),
        ("b", "so walked walks"),
        (None, "walking"),
        ("a", None),
        ("A", "!"),
    )
    stems_df = words.stem_table(
        table("evidence_id string, text string", *rows).coalesce(1)
    )
    assert sorted(stems_df.collect()) == [
        ("so", "so", 3, 3, "so"),
        ("walk", "walk", 1, 4, "walked"),
        ("walked", "walk", 1, 4, "walked"),
        ("walks", "walk", 2, 4, "walked"),
    ]
    assert "Generate" not in plans[0]
