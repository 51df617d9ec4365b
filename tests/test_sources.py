"""Test file round trips, stage recovery after a restart, and idempotent writes to keyed tables."""

import json
import os
import re
from datetime import date
from pathlib import Path

import pytest
from platecast.operators.parallel import parallel_map
from platecast.plans.history import training_tables
from platecast.plans.reports.areas import area_year_export
from platecast.plans.text.matrices import build_tfidf_matrix
from platecast.sources import storage
from platecast.sources.appended_table import AppendOnlyTable
from platecast.sources.keyed_table import KeyedTable
from platecast.sources.tables import Tables
from platecast.sources.word_vectors import load_vector_text
from platecast.sources.workspace import Workspace
from tests.support import assert_same_rows, job
from tests.town import write_tables


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path / "out"))


def test_scratch_tables_use_session_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert all(
        str(tmp_path) in path
        for path in storage.materialize(session.range(3)).inputFiles()
    )


def test_restart_reuses_completed_stages_only_if_inputs_are_unchanged(spark, tmp_path):
    tables = Tables(spark, write_tables(tmp_path / "data", {}))
    build_calls = []

    def run_stage(sql_expr: str) -> int:
        def build():
            build_calls.append(sql_expr)
            return spark.range(1).selectExpr(f"{sql_expr} as n")

        return (
            tables.workspace("job", str(tmp_path / "out"))
            .stage("stage", build)
            .first()
            .n
        )

    with pytest.raises(Exception, match="stopped"):
        run_stage("int(raise_error('stopped'))")
    assert [run_stage("1"), run_stage("2")] == [1, 1]
    os.utime(tmp_path / "data" / "reviews.parquet", (0, 0))
    assert run_stage("3") == 3 and build_calls[1:] == ["1", "3"]


def test_keyed_table(workspace, table):
    store = KeyedTable(
        workspace, "store", ["key"], "key int, value string", compact_every=2
    )
    assert store.read().collect() == []
    store.seed(table(store.schema, (1, "old"), (2, "old")))
    store.seed(table(store.schema, (9, "ignored")))
    for batch_id, rows in [
        (0, [(2, "a"), (3, "a")]),
        (0, [(2, "a"), (3, "a")]),
        (1, [(3, None)]),
        (2, [(1, "c")]),
    ]:
        store.upsert_from_stream(table(store.schema, *rows), batch_id)
    assert sorted(store.read().collect()) == [(1, "c"), (2, "a"), (3, None)]
    assert store.read(before=2, matching=table("key int", (1,), (7,))).collect() == [
        (1, "old")
    ]
    assert store.next_batch() == 3 and not any(
        "batch=1" in path for path in store.read().inputFiles()
    )


def test_partitioned_keyed_table_prunes_partitions(workspace, table):
    store = KeyedTable(
        workspace,
        "store",
        ["key", "month"],
        "key int, value string, month int",
        2,
        "month",
    )
    for batch_id, rows in enumerate(
        [[(1, "a", 1), (2, "a", 2)], [], [(2, "b", 2), (3, "b", 3)]]
    ):
        store.upsert_from_stream(table(store.schema, *rows), batch_id)
    matched_df = store.read(matching=table("key int, month int", (2, 2)))
    assert matched_df.collect() == [(2, "b", 2)] and store.read().count() == 3
    partition_filters = re.findall(
        r"PartitionFilters: \[(.*?)\]",
        matched_df._jdf.queryExecution().executedPlan().toString(),
    )
    assert partition_filters and all(
        "month" in condition for condition in partition_filters
    )


def test_append_only_table_reads_each_committed_batch_once(workspace, table):
    store = AppendOnlyTable(workspace, "log", "key int")
    assert store.read().collect() == []
    # Simulate a crash after writing a batch but before committing it.
    table(store.schema, (3,)).write.parquet(f"{workspace.folder}/log/rows/10-cut-off")
    for batch_id, rows in [(0, [(1,), (1,)]), (0, [(1,), (1,)]), (1, []), (10, [(3,)])]:
        store.append(table(store.schema, *rows), batch_id)
    assert sorted(store.read().collect()) == [(1,), (1,), (3,)]


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with storage.scratch(spark) as materialize_scratch:
        paths = materialize_scratch(spark.range(3)).inputFiles()
        assert paths and all(storage.exists(spark, path) for path in paths)
    assert not any(storage.exists(spark, path) for path in paths)


def test_scratch_scope_deletes_tables_materialized_by_worker_threads(spark):
    with storage.scratch_scope(spark):
        scoped_paths = parallel_map(
            spark,
            lambda size: storage.materialize(spark.range(size)).inputFiles()[0],
            [1, 2],
        )
    unscoped_df = storage.materialize(spark.range(3))
    assert (
        not any(storage.exists(spark, path) for path in scoped_paths)
        and unscoped_df.count() == 3
    )


def test_load_vector_text(workspace, tmp_path):
    (tmp_path / "vectors").write_text("2 2\nCafé 3 4 \n7 1e-2 0\n")
    vectors_df = load_vector_text(workspace, str(tmp_path / "vectors"))
    assert {row.word: (*row.vector, row.norm) for row in vectors_df.collect()} == {
        "Café": (3, 4, 5),
        "7": pytest.approx((0.01, 0, 0.01)),
    }


# These malformed files are synthetic test data.
@pytest.mark.parametrize(
    "content", ["a 1 2\n", "2 2\na 1 2\n", "1 2\na 1 2 3\n", "1 2\na 1 x\n"]
)
def test_load_vector_text_rejects_header_mismatch(content, workspace, tmp_path):
    (tmp_path / "vectors").write_text(content)
    with pytest.raises(ValueError, match="header|declares"):
        load_vector_text(workspace, str(tmp_path / "vectors"))
    assert workspace.find("word_vectors") is None


@job(training_tables.build_training_tables, shuffle=True)
def test_training_tables_reload_and_mask_future_evidence(run, spark):
    selected_df = training_tables.load_training_table(
        spark, run.workspace.folder, "test", ["wi_fi", "monday_open", "gap_days"]
    )
    assert {"inspection_id", "age_days", "score_lvl_1"} < set(selected_df.columns)
    assert selected_df.columns[-2:] == ["wi_fi", "monday_open"]
    train_df = training_tables.load_training_table(spark, run.workspace.folder, "train")
    masked_df = train_df.where("evidence_id is null").select(
        *run.workspace.load("evidence").drop("restaurant_id").columns
    )
    assert masked_df.count() > 0 and masked_df.dropna(how="all").count() == 0
    assert spark.read.text(run.workspace.path("manifest")).count() == len(
        train_df.columns
    )


@job(training_tables.build_flat_documents, shuffle=True, part_bytes=3000)
def test_flat_documents_store_full_text_in_numbered_parts(run, spark):
    documents_df = training_tables.load_flat_documents(
        spark, run.workspace.folder, "test"
    )
    checksums = sorted(documents_df.selectExpr("inspection_id", "md5(text)").collect())
    assert checksums == list(
        run.by("split", "inspection_id").document_md5["test"].items()
    )
    parts_pdf = (
        run.workspace.load("flat_test").drop("text").toPandas().sort_values("part")
    )
    by_document = parts_pdf.groupby("inspection_id").part
    assert (parts_pdf.part == by_document.cumcount()).all() and (
        parts_pdf.n_parts == by_document.transform("size")
    ).all()
    assert parts_pdf.n_parts.min() == 1 and parts_pdf.n_parts.max() > 5


@pytest.mark.parametrize(
    ("pipeline", "first", "last"),
    [
        pytest.param(pipeline, first, last, marks=job(pipeline, data="sf0.001"))
        for pipeline, first, last in [
            (training_tables.build_training_tables, "evidence", "test"),
            (build_tfidf_matrix, "ngram_vocabulary", "tfidf_matrix"),
        ]
    ],
)
def test_restarted_pipeline_reruns_only_incomplete_stage(
    pipeline, first, last, run, expected, spark
):
    # Simulate a crash just before the last stage completes.
    Path(run.workspace.path(last), "_FINISHED").unlink()
    assert_same_rows(
        pipeline(spark, expected.folder, run.workspace.folder).toArrow(), run.table
    )
    assert [
        len(os.listdir(f"{run.workspace.folder}/{stage}")) for stage in (first, last)
    ] == [1, 2]


@job(area_year_export, shuffle=True)
def test_map_json_contains_every_location(run):
    (json_file,) = (
        path
        for path in Path(run.workspace.path("map_json")).glob("part-*")
        if path.stat().st_size
    )
    assert json.loads(json_file.read_text()) == run.by("location")[
        ["level_1", "level_2", "level_3"]
    ].to_dict("index")
