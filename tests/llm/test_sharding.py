"""Tests for Hilbert sharding: curve indexing, shard balance and data skipping."""

import itertools
import zlib
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date

import numpy as np
import pyarrow.parquet as pq
import pytest

from platecast.llm import queries
from platecast.llm.sharding import hilbert_index, assign_hilbert_shards, write_shards
from tests.llm.support import (
    create_documents_df,
    generate_text,
    read_rows,
    get_dataset_dir,
    with_conflicting_columns,
    write_dataset,
)


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 1), (2, 5), (3, 3), (5, 2)]
)
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_filter_on_either_dimension_skips_most_files(spark, tmp_path):
    df = spark.range(16_000).selectExpr(
        "id", "exp(hash(id) / 2e8) as amount", "md5(string(id)) as name"
    )
    sharded_df = assign_hilbert_shards(
        with_conflicting_columns(df), ["amount", "name"], 16, tie_break=["id"]
    )
    assert set(sharded_df.columns) == {
        *with_conflicting_columns(df).columns,
        "curve_index",
    }
    write_shards(sharded_df, str(tmp_path / "shards"))
    shards = [
        pq.read_table(shard_dir).sort_by("slot").to_pandas()
        for shard_dir in (tmp_path / "shards").glob("shard=*")
    ]
    assert [len(shard) for shard in shards] == [1000] * 16
    assert all(
        list(shard.slot) == list(range(1000))
        and shard.curve_index.is_monotonic_increasing
        for shard in shards
    )
    for column, value in (("amount", 20.0), ("name", "2")):
        assert (
            sum(shard[column].min() <= value <= shard[column].max() for shard in shards)
            <= 6
        )


def test_dimensions_support_mixed_types_and_nulls(table):
    df = table(
        "day date, share double, flag boolean",
        (date(2020, 1, 2), float("nan"), None),
        (None, 0.5, None),
    )
    assert sorted(
        row.shard for row in assign_hilbert_shards(df, df.columns, 2).collect()
    ) == [0, 1]


@pytest.mark.parametrize("count", [0, 3, 203])
def test_query_balances_shards_with_edge_cases_and_duplicates(
    count, shuffling, tmp_path
):
    edge_cases = [(None, None, None), (1, "", "a"), (2, "é" * 300_000, "b")]
    rows = [
        *edge_cases,
        *[(3, "copy", "hot")] * 100,
        *((n, generate_text(n, n), f"s{n % 7}") for n in range(4, 104)),
    ][:count]
    data_dir = write_dataset(tmp_path, documents=create_documents_df(shuffling, rows))
    actual = (
        queries.hilbert_sharding(shuffling, data_dir).orderBy("shard", "slot").collect()
    )
    encoded = [(key, (text or "").encode()) for key, text, _ in rows]
    assert Counter(row[:4] for row in actual) == Counter(
        (k, len(t) + 1, zlib.crc32(t), "rows") for k, t in encoded
    )
    sizes = [sum(row.shard == shard for row in actual) for shard in range(8)]
    assert max(sizes) - min(sizes) <= 1 and [row.slot for row in actual] == [
        n for size in sizes for n in range(size)
    ]
    assert [row.curve_index for row in actual] == sorted(
        row.curve_index for row in actual
    )


def test_query_matches_reference_sort_by_hilbert_index(spark):
    documents = read_rows(get_dataset_dir("sf0.01"), "documents")
    columns = [[row[name] or "" for row in documents] for name in ("source", "lang")]
    columns.append([len((row["text"] or "").encode()) + 1 for row in documents])

    def bucket_by_rank(values: list) -> list[int]:
        sorted_values = sorted(values)
        return [
            (bisect_left(sorted_values, value) + bisect_right(sorted_values, value))
            * 32
            // len(values)
            for value in values
        ]

    indices = hilbert_index(np.array(list(map(bucket_by_rank, columns))).T, 6)
    actual = (
        queries.hilbert_sharding(spark, get_dataset_dir("sf0.01"))
        .orderBy("shard", "slot")
        .collect()
    )
    assert {row.doc_id: row.curve_index for row in actual} == dict(
        zip((row["doc_id"] for row in documents), indices)
    )
    assert [(row.curve_index, row.shard) for row in actual] == [
        (index, position * 8 // len(documents))
        for position, index in enumerate(sorted(indices))
    ]
