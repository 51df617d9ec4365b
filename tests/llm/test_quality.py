"""Tests for the quality classifier, including holdout accuracy."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from platecast.llm import queries
from platecast.llm.boosting import fit_boosted_trees
from platecast.llm.buffers import Texts
from platecast.llm.quality import fit_quality_model, compute_text_statistics
from tests.llm.support import (
    create_documents_df,
    generate_text,
    read_rows,
    get_dataset_dir,
    with_conflicting_columns,
    write_dataset,
)

LABELS_SCHEMA = "doc_id long, quality int"


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def generate_quality_sample(seed: int) -> str:
    """Return clean text for odd seeds and deliberately corrupted text for even seeds."""
    text = generate_text(seed, 30 + seed % 90)
    corrupted = (
        text.upper().replace(" ", "!! "),
        " ".join(text.split()[:2] * 40),
        text.replace(" ", " | "),
    )
    return text if seed % 2 else corrupted[seed % 3]


def test_boosted_trees_learn_interaction_and_match_manual_traversal():
    features = np.random.default_rng(0).normal(size=(4000, 5))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 3] > -0.2)).astype(float)
    model = fit_boosted_trees(features[:3000], labels[:3000], trees=30, depth=3)
    scores = model.probabilities(features[3000:])
    assert ((scores >= 0.5) == labels[3000:]).mean() > 0.97

    def traverse(row: np.ndarray, tree: int) -> float:
        node = 1
        while node < 8:
            node = 2 * node + (
                row[model.features[tree, node]] > model.thresholds[tree, node]
            )
        return model.leaves[tree, node - 8]

    margins = np.array(
        [
            model.prior + sum(traverse(row, tree) for tree in range(30))
            for row in features[3000:3050]
        ]
    )
    assert scores[:50] == pytest.approx(1 / (1 + np.exp(-margins)))


def test_boosting_matches_exhaustive_split_search():
    rng = np.random.default_rng(1)
    features = rng.integers(0, 9, size=(500, 4)).astype(float)
    labels = (
        features[:, 0] * features[:, 1] + features[:, 2] + rng.normal(size=500) * 9 > 20
    ).astype(float)
    margins = np.full(500, np.log((labels.sum() + 1) / (501 - labels.sum())))

    def compute_leaf_values(node_mask: np.ndarray, depth: int) -> np.ndarray:
        def score_node(mask: np.ndarray) -> float:
            return (labels - probs)[mask].sum() ** 2 / (hessians[mask].sum() + 1)

        splits = [
            (node_mask & (column <= threshold), node_mask & (column > threshold))
            for column in features.T[feature_subset]
            for threshold in range(8)
        ]
        valid_splits = [
            split
            for split in splits
            if depth and min(hessians[mask].sum() for mask in split) >= 0.25
        ]
        best_split = max(
            valid_splits, key=lambda split: sum(map(score_node, split)), default=()
        )
        if sum(map(score_node, best_split)) > score_node(node_mask):
            return sum(compute_leaf_values(mask, depth - 1) for mask in best_split)
        return (
            node_mask
            * (labels - probs)[node_mask].sum()
            / (hessians[node_mask].sum() + 1)
        )

    for tree in range(6):
        probs, feature_subset = (
            1 / (1 + np.exp(-margins)),
            np.random.default_rng(tree).permutation(4)[::2],
        )
        hessians = probs * (1 - probs)
        margins += 0.15 * compute_leaf_values(np.ones(500, bool), 3)
    model = fit_boosted_trees(features, labels, trees=6, depth=3)
    assert model.probabilities(features) == pytest.approx(1 / (1 + np.exp(-margins)))


def test_text_statistics_are_independent_of_other_texts_in_batch():
    texts = ["go go", "go Go on.\n\ngo Go on.", "", "on.", " ", ""]
    batch_stats = compute_text_statistics(Texts.of(pa.array(texts)))
    for i, text in enumerate(texts):
        single_stats = compute_text_statistics(Texts.of(pa.array([text])))
        assert {
            name: values[i] for name, values in batch_stats.items()
        } == pytest.approx({name: values[0] for name, values in single_stats.items()})
    expected = dict(
        words=6,
        lines=2,
        distinct_words=0.5,
        distinct_lines=0.5,
        upper_case=0.1,
        closed_lines=1,
    )
    assert {name: batch_stats[name][1] for name in expected} == pytest.approx(expected)


def test_holdout_labels_do_not_leak_and_edge_case_rows_are_scored(
    spark, table, tmp_path
):
    text_with_spam_suffix = generate_text("start", 300) + " spam" * 200_000
    edge_cases = [
        (1000, None),
        (1001, ""),
        (None, generate_quality_sample(1)),
        (3, generate_quality_sample(3)),
        (1002, text_with_spam_suffix, None),
    ]
    documents = create_documents_df(
        spark, [*((n, generate_quality_sample(n)) for n in range(300)), *edge_cases]
    )
    labels = [
        (n, n % 2 ^ is_held_out(n))
        for n in range(300)
        for _ in range(1 + 3 * is_held_out(n))
    ]
    labels = with_conflicting_columns(
        table(LABELS_SCHEMA, *labels, (1000, None), (None, 1), (5000, 0))
    )
    scored = queries.quality_classifier(
        spark, write_dataset(tmp_path, documents=documents, labels=labels)
    ).collect()
    by_id = {row.doc_id: row for row in scored}
    assert len(scored) == 305 and all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )
    assert all(
        by_id[n].held_out == is_held_out(n) and abs(by_id[n].score - n % 2) < 0.1
        for n in range(300)
    )
    assert (
        by_id[1000].score == by_id[1001].score and by_id[None].score == by_id[1].score
    )
    assert by_id[1002].predicted == 0 and by_id[None].held_out is False


def test_training_sample_size_is_capped(spark, table):
    documents = create_documents_df(
        spark, ((n, generate_quality_sample(n)) for n in range(100))
    )
    model = fit_quality_model(
        documents, table(LABELS_SCHEMA, *((n, 1) for n in range(100))), max_labelled=9
    )
    assert model.prior == pytest.approx(np.log(10))


@pytest.mark.parametrize("rows", [[], [(1, "some text")]])
def test_score_defaults_to_one_half_without_labels(rows, spark, table, tmp_path):
    data_dir = write_dataset(
        tmp_path,
        documents=create_documents_df(spark, rows),
        labels=table(LABELS_SCHEMA),
    )
    assert [
        row.score for row in queries.quality_classifier(spark, data_dir).collect()
    ] == [0.5] * len(rows)


def test_holdout_accuracy_on_supplied_labels(spark):
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_rows(get_dataset_dir("sf0.1"), "labels")
    }
    scored = (
        queries.quality_classifier(spark, get_dataset_dir("sf0.1"))
        .where("held_out")
        .collect()
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in scored
                    if labels.get(row.doc_id) == label
                ]
            )
            > 0.7
        )
    assert (
        np.mean(
            [
                row.predicted == labels[row.doc_id]
                for row in scored
                if row.doc_id in labels
            ]
        )
        > 0.94
    )
