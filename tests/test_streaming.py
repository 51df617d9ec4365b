"""Test that streaming results match batch results regardless of arrival order or restarts."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from platecast.operators import joins
from platecast.plans.statements import build_statement
from platecast.sources.tables import Tables
from platecast.sources.workspace import Workspace
from platecast.streaming.area_year_means import AreaYearMeans
from platecast.streaming.arrivals import ParquetFileSource
from platecast.streaming.evidence_store import EvidenceStore
from platecast.streaming.lookback_features import LookbackFeatures
from tests.support import assert_same_rows

STREAMS = {
    "evidence_store": (EvidenceStore, ["reviews"]),
    "lookback_features": (LookbackFeatures, ["reviews", "tips"]),
    "current_area_year_means": (AreaYearMeans, ["inspections"]),
}


@pytest.mark.parametrize(
    ("name", "session"),
    [*((name, "spark") for name in STREAMS), ("lookback_features", "shuffling")],
)
def test_stream_matches_batch_result_after_micro_batch_replay(
    name, session, request, expected, tmp_path
):
    (stream_cls, source_tables), spark = STREAMS[name], request.getfixturevalue(session)
    stream = stream_cls(
        Tables(spark, expected.folder), Workspace(spark, str(tmp_path / "out"))
    )

    def write_parts_and_run(*parts: int) -> None:
        for source in source_tables:
            arrow_table = pq.read_table(f"{expected.folder}/{source}.parquet")
            (tmp_path / source).mkdir(exist_ok=True)
            for part in parts:
                shuffled_indices = np.random.default_rng(0).permutation(
                    len(arrow_table)
                )
                pq.write_table(
                    arrow_table.take(shuffled_indices[part::3]),
                    tmp_path / source / f"{part}.parquet",
                )
        stream.start(
            ParquetFileSource(spark, str(tmp_path), files_per_batch=1)
        ).awaitTermination()

    write_parts_and_run(0, 1)
    # Simulate a crash after writing the second micro-batch but before committing it to the checkpoint.
    (commits_dir,) = Path(stream.workspace.folder).glob("*/checkpoint/commits")
    for commit_file in [*commits_dir.glob("1*"), *commits_dir.glob(".1*")]:
        commit_file.unlink()
    write_parts_and_run(2)
    assert_same_rows(stream.read().toArrow(), expected.sql(build_statement(name)))


def test_each_micro_batch_salts_only_its_own_hot_key_proportionally(
    shuffling, expected_in, tmp_path, monkeypatch
):
    expected = expected_in("sf0.01")
    salt_bucket_counts = []
    original_salted = joins._salted
    business_ids = sorted(expected["business_owners"].business_id)[:100]
    reviews = pq.read_table(f"{expected.folder}/reviews.parquet").take([0] * 1000)
    (tmp_path / "reviews").mkdir()
    for part, n_hot_rows in enumerate([0, 240, 740]):
        batch_business_ids = [
            business_ids[part if i < n_hot_rows else i % 100] for i in range(1000)
        ]
        column_overrides = {
            "review_id": [f"{part}-{i}" for i in range(1000)],
            "business_id": batch_business_ids,
        }
        batch_table = pa.table(
            dict(zip(reviews.column_names, reviews.columns)) | column_overrides
        )
        pq.write_table(batch_table, tmp_path / "reviews" / f"{part}.parquet")

    def spy_salted(skewed_df, replicated_df, key_hash, hot_keys, spread_by, name):
        if spread_by == "review_id":
            salt_bucket_counts.append([key.n for key in hot_keys])
        return original_salted(
            skewed_df, replicated_df, key_hash, hot_keys, spread_by, name
        )

    monkeypatch.setattr(joins, "_salted", spy_salted)
    store = EvidenceStore(
        Tables(shuffling, expected.folder), Workspace(shuffling, str(tmp_path / "out"))
    )
    assert store.read().isEmpty()
    store.start(
        ParquetFileSource(shuffling, str(tmp_path), files_per_batch=1)
    ).awaitTermination()
    assert sorted(salt_bucket_counts) == [[8], [24]]
    assert (
        store.read().count()
        == store.read().select("review_id").distinct().count()
        == 3000
    )
