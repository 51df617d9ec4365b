"""Tests for top-k search, embedding deduplication and connected components against brute-force references."""

import math
from collections import Counter

import numpy as np
import pytest

from platecast.llm import queries, top_k
from platecast.llm.components import connected_components
from platecast.llm.embedding_dedup import find_near_duplicate_vectors
from platecast.operators.bounded import create_small_table
from platecast.sources.storage import scratch
from tests.llm.support import (
    find_connected_components,
    read_rows,
    run_reference_query,
    get_dataset_dir,
    with_conflicting_columns,
    write_dataset,
)
from tests.support import assert_same_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"
INVALID_VECTORS = [None, [1.0, None], [math.nan, 1.0], [math.inf, 1.0]]


def brute_force_top_k(query_vectors: list, items: list, k: int) -> Counter:
    results = Counter()
    for query_id, query in query_vectors:
        scores = sorted(
            (-sum(a * b for a, b in zip(query, item)), key)
            for key, item in items
            if key != query_id
        )
        results.update(
            (query_id, rank, key, -score)
            for rank, (score, key) in enumerate(scores[:k], start=1)
        )
    return results


def test_top_k_is_exact_across_blocks_of_unequal_lengths(shuffling):
    rng = np.random.default_rng(0)
    vectors = (
        rng.normal(size=(700, 6)) * [9, 5, 3, 1, 1, 1] * rng.lognormal(size=(700, 1))
    ).astype(int)
    vectors[::3], vectors[5] = vectors[0], 0
    items = [
        *enumerate(vectors.tolist()),
        (800, [2**30, -(2**30)]),
        (805, []),
        (810, [-3]),
        (810, [-3]),
    ]
    items += [(910, [0, 0, 2**40]), (911, [0, 0, 0, 2**52 + 1, -(2**52)])]
    invalid_rows = [(None, [5, 5]), (900, None), (905, [1, None])]
    df = with_conflicting_columns(
        create_small_table(
            shuffling, items + invalid_rows, "vec_id long, vector array<long>"
        )
    )
    actual_df = top_k.top_k_inner_products(
        df.where("vec_id % 5 = 0"), df, 7, query_rows=60, item_rows=90
    )
    assert Counter(map(tuple, actual_df.collect())) == brute_force_top_k(
        [r for r in items if r[0] % 5 == 0], items, 7
    )


def test_projection_upper_bounds_inner_products_and_prunes_most_candidates():
    vectors = np.random.default_rng(1).normal(size=(400, 32)) * 0.8 ** np.arange(32)
    left, right = top_k._project_for_upper_bound(vectors[:50], vectors)
    products = vectors[:50] @ vectors.T
    assert left.shape[1] < 10 and (left @ right.T >= products - 1e-9).all()
    assert (left @ right.T >= np.sort(products)[:, [-5]]).mean() < 0.1


def test_top_k_query_skips_invalid_vectors_and_may_return_fewer_than_k(
    spark, table, tmp_path
):
    valid_rows = [(0, [0.5, -0.01]), (1, [-1.0, 0.0]), (20, [0.0, 0.0])]
    invalid_rows = [(40 + 20 * n, vector) for n, vector in enumerate(INVALID_VECTORS)]
    data_dir = write_dataset(
        tmp_path,
        embeddings=with_conflicting_columns(
            table(EMBEDDINGS_SCHEMA, *valid_rows, *invalid_rows)
        ),
    )
    actual = sorted(queries.exact_top_k(spark, data_dir).collect())
    assert actual == [(0, 1, 20, 0), (0, 2, 1, -2048), (20, 1, 0, 0), (20, 2, 1, 0)]


def test_top_k_query_accepts_large_values_and_raises_only_on_score_overflow(
    spark, table, tmp_path
):
    rows = [(0, [0.5, 0.0]), (1, [1e8, 0.0]), (2, [0.25, 1e30])]
    actual_df = queries.exact_top_k(
        spark,
        write_dataset(tmp_path / "fits", embeddings=table(EMBEDDINGS_SCHEMA, *rows)),
    )
    assert sorted(actual_df.collect()) == [
        (0, 1, 1, 32 * 64 * 10**8),
        (0, 2, 2, 32 * 16),
    ]
    data_dir = write_dataset(
        tmp_path / "overflows",
        embeddings=table(EMBEDDINGS_SCHEMA, *rows, (3, [-1e30, 0.0])),
    )
    with pytest.raises(Exception, match="does not fit 64 bits"):
        queries.exact_top_k(spark, data_dir).collect()


def test_top_k_query_matches_reference_sql(spark):
    data_dir = get_dataset_dir("sf0.01")
    assert_same_rows(
        queries.exact_top_k(spark, data_dir).toArrow(),
        run_reference_query(data_dir, "exact_top_k"),
    )


def test_near_duplicate_vectors_match_brute_force(shuffling):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(600, 24))
    vectors[:150] = vectors[0] + 0.02 * rng.normal(size=(150, 24))
    vectors[150:350] = vectors[150]
    angles = np.radians(12 * np.arange(8))
    vectors[350:358] = 7 * np.pad(
        np.column_stack([np.cos(angles), np.sin(angles)]), ((0, 0), (0, 22))
    )
    vectors = rng.permutation(vectors).astype(np.float32)
    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    is_similar = unit_vectors @ unit_vectors.T >= 0.95
    components = find_connected_components(
        len(vectors), np.argwhere(is_similar).tolist()
    )
    expected = [
        (n, is_similar[n].sum() - 1, components[n], components[n] == n)
        for n in range(len(vectors))
    ]

    invalid_rows = list(
        enumerate([*INVALID_VECTORS, *INVALID_VECTORS, [], [0.0], [0.0]], start=700)
    )
    short_vector_rows = [(800, [-1.0]), (800, [-1.0]), (None, [-2.0, 0.0])]
    expected += (
        [(n, 0, n, True) for n, _ in invalid_rows]
        + [(800, 2, 800, True)] * 2
        + [(None, 2, 800, False)]
    )
    df = with_conflicting_columns(
        create_small_table(
            shuffling,
            [*enumerate(vectors.tolist()), *invalid_rows, *short_vector_rows],
            EMBEDDINGS_SCHEMA,
        )
    )
    assert Counter(
        map(tuple, find_near_duplicate_vectors(df, block_rows=40).collect())
    ) == Counter(expected)


def test_dedup_query_matches_brute_force(spark):
    rows = sorted(
        read_rows(get_dataset_dir("sf0.1"), "embeddings"), key=lambda row: row["vec_id"]
    )
    ids = [row["vec_id"] for row in rows]
    vectors = np.array([row["embedding"] for row in rows])
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    is_similar = unit_vectors @ unit_vectors.T >= 0.95
    components = find_connected_components(len(ids), np.argwhere(is_similar).tolist())
    expected = [
        (ids[n], is_similar[n].sum() - 1, ids[components[n]], components[n] == n)
        for n in range(len(ids))
    ]
    assert (
        sorted(queries.embedding_near_dedup(spark, get_dataset_dir("sf0.1")).collect())
        == expected
    )


def test_high_recall_and_no_false_positives_near_similarity_threshold(table):
    rng = np.random.default_rng(3)
    bases = np.linalg.qr(rng.normal(size=(3000, 64, 2)))[0]
    cosines = np.where(np.arange(3000) % 2, 0.9495, 0.9505)[:, None]
    vectors = np.vstack(
        [
            bases[..., 0],
            bases[..., 0] * cosines + bases[..., 1] * np.sqrt(1 - cosines**2),
        ]
    )
    actual = find_near_duplicate_vectors(
        table(EMBEDDINGS_SCHEMA, *enumerate(vectors.tolist()))
    ).toPandas()
    assert actual.n_links[actual.vec_id % 2 == 1].sum() == 0
    assert actual.n_links[actual.vec_id % 2 == 0].mean() >= 0.98


def test_empty_input_returns_no_rows(spark, table, tmp_path):
    data_dir = write_dataset(tmp_path, embeddings=table(EMBEDDINGS_SCHEMA))
    assert queries.exact_top_k(spark, data_dir).collect() == []
    assert queries.embedding_near_dedup(spark, data_dir).collect() == []


@pytest.mark.parametrize("links_per_task", [30, 1000])
def test_connected_components_on_path_and_star_graphs(links_per_task, spark, table):
    edges = (
        [(n, n + 1) for n in range(120)]
        + [(170, n) for n in range(130, 200)]
        + [(205, 204), (204, 205), (9, 9)]
    )
    with scratch(spark) as store:
        actual = dict(
            connected_components(
                table("node long, other long", *edges), store, links_per_task
            ).collect()
        )
    expected = find_connected_components(206, edges)
    assert set(actual) == {node for edge in edges for node in edge}
    assert (
        len({(actual[node], expected[node]) for node in actual})
        == len(set(actual.values()))
        == 3
    )
