"""End-to-end tests for the corpus pipeline, using documents with injected data quality issues."""

from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from platecast.sources.storage import materialize
from platecast.sources.workspace import Workspace
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    create_documents_df,
    generate_text,
    split_on_whitespace,
    write_dataset,
)

LABELS_SCHEMA = "doc_id long, quality int"
CLEAN, JUNK = range(120), range(120, 180)
EXACT_COPY, NEAR_COPY = 200, 201
BANNER = generate_text("banner", 10)


def clean_text(doc_id: int) -> str:
    banner = [BANNER + "!" * (doc_id % 3)] if doc_id % 4 == 1 else []
    return "\n".join(
        [
            generate_text(doc_id, 60),
            *banner,
            generate_text(-doc_id - 1, 6000 if doc_id == 7 else 60),
        ]
    )


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory) -> tuple[str, str]:
    rows = [(n, clean_text(n), [None, "a", "b", "hot", "hot"][n % 5]) for n in CLEAN]
    rows += [(n, " ".join([generate_text(n, 1).upper() + "!!"] * 90)) for n in JUNK]
    rewrapped_text = clean_text(2).replace("\n", " ").replace(",", ",\n", 3) + " extra"
    rows += [(EXACT_COPY, clean_text(0)), (NEAR_COPY, rewrapped_text)]
    rows += [rows[3], (202, None), (203, ""), (None, clean_text(4))]
    labels_df = spark.createDataFrame(
        [(n, int(n in CLEAN)) for n in (*CLEAN, *JUNK)], LABELS_SCHEMA
    )
    data_dir = write_dataset(
        tmp_path_factory.mktemp("corpus"),
        documents=create_documents_df(spark, rows),
        labels=labels_df,
    )
    out_dir = str(tmp_path_factory.mktemp("stages"))
    corpus_pipeline.run(spark, data_dir, out_dir)
    return data_dir, out_dir


def test_each_stage_consumes_previous_stage_output(spark, finished):
    stage_dfs = [
        Workspace(spark, finished[1]).load(name)
        for name, _ in corpus_pipeline.PIPELINE_STAGES
    ]
    filtered, line_deduped, doc_deduped, mixed, packed = (
        df.collect() for df in stage_dfs
    )
    assert all(
        df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        for df in stage_dfs[:-1]
    )

    def count_nonempty_docs(rows: list) -> Counter:
        return Counter(row.doc_id for row in rows if row.text)

    assert count_nonempty_docs(filtered) == Counter(
        [*CLEAN, EXACT_COPY, NEAR_COPY, 3, None]
    )
    assert count_nonempty_docs(line_deduped) == Counter([*CLEAN, NEAR_COPY, 3])
    assert [row.doc_id for row in line_deduped if BANNER in (row.text or "")] == [1]
    assert all(
        row.text == clean_text(row.doc_id)
        for row in line_deduped
        if row.doc_id in CLEAN and row.doc_id % 4 != 1
    )
    assert count_nonempty_docs(doc_deduped) == Counter(CLEAN)
    words_before, words_after = (
        sum(len(split_on_whitespace(row.text)) for row in rows)
        for rows in (doc_deduped, mixed)
    )
    assert (
        words_after == pytest.approx(words_before, abs=2)
        and max(count_nonempty_docs(mixed).values()) == 3
    )
    assert all(row.n_chars == len(row.text) for row in mixed)
    assert Counter(
        row.doc_id for row in packed if row.piece == 0
    ) == count_nonempty_docs(mixed)


def test_near_duplicate_with_same_line_breaks_is_dropped_or_keeps_only_changed_lines(
    spark,
):
    lines = [generate_text(("line", n), 8 if n == 0 else 150) for n in range(4)]
    edited_lines = [line.replace(" ", " edited ", 1) for line in lines]
    rows = [
        (0, lines),
        (1, [lines[0], *edited_lines[1:]]),
        (2, [*lines[:3], lines[3] + " and so on"]),
    ]
    documents_df = create_documents_df(
        spark, [(doc_id, "\n".join(doc_lines)) for doc_id, doc_lines in rows]
    )
    for stage in (
        corpus_pipeline.drop_repeated_lines,
        corpus_pipeline.drop_near_copies,
    ):
        documents_df = materialize(stage(spark, documents_df, ""))
    assert dict(documents_df.select("doc_id", "text").collect()) == {
        0: "\n".join(lines),
        2: lines[3] + " and so on",
    }


@pytest.mark.parametrize("name", dict(corpus_pipeline.PIPELINE_STAGES))
def test_stage_handles_edge_case_rows_in_isolation(name, spark, finished):
    long_text = generate_text("very long", 30_000)
    duplicate_text = clean_text(2)
    null_id_text = clean_text(4)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, duplicate_text),
        (4, duplicate_text),
        (None, null_id_text),
    ]
    result = dict(corpus_pipeline.PIPELINE_STAGES)[name](
        spark, create_documents_df(spark, rows), finished[0]
    ).collect()
    if name == "best_fit_packing":
        assert Counter(row.doc_id for row in result if row.piece == 0) == Counter(
            doc_id for doc_id, _ in rows
        )
        assert [row.length for row in result if row.doc_id in (1, 2)] == [1, 1]
        assert max(row.offset + row.length for row in result) == 4096
    elif name == "source_mixing":
        sampled_words = Counter(
            (row.doc_id, word)
            for row in result
            for word in split_on_whitespace(row.text)
        )
        assert sampled_words == Counter(
            (doc_id, word)
            for doc_id, text in rows
            for word in split_on_whitespace(text)
        )
    elif name == "quality_classifier":
        doc_counts = Counter(row.doc_id for row in result)
        assert doc_counts[1] == doc_counts[2] and (
            doc_counts[3],
            doc_counts[4],
            doc_counts[None],
        ) == (1, 2, 1)
    else:
        assert Counter(row[:2] for row in result) == Counter(
            rows if name == "line_dedup" else set(rows)
        )


def test_restart_reuses_completed_stages(spark, finished):
    paths_before = sorted(Path(finished[1]).glob("*/*"))
    assert corpus_pipeline.run(spark, *finished).count() > 0
    assert sorted(Path(finished[1]).glob("*/*")) == paths_before


def test_empty_corpus_runs_through_all_stages(spark, table, tmp_path):
    data_dir = write_dataset(
        tmp_path, documents=table(DOCUMENTS_SCHEMA), labels=table(LABELS_SCHEMA)
    )
    assert corpus_pipeline.run(spark, data_dir).collect() == []
