"""Tests for JSON feed parsing, validation and upserts, using Python's ``json`` module as the reference."""

import json

import pytest
from pyspark.sql import types

from platecast.plans.ingest.deliveries import ingest_json_drop, merge_review_drop
from platecast.sources.json_feeds import FEEDS, read_delivery
from platecast.sources.tables import SCHEMAS, VOTES
from tests.support import assert_same_rows, job


def fits(value, data_type) -> bool:
    if value is None or isinstance(data_type, types.StringType):
        return True
    if isinstance(data_type, types.StructType):
        return isinstance(value, dict) and all(
            fits(value.get(field.name), field.dataType) for field in data_type
        )
    if isinstance(data_type, types.MapType):
        return isinstance(value, dict) and all(
            fits(item, data_type.valueType) for item in value.values()
        )
    if isinstance(data_type, types.ArrayType):
        return isinstance(value, list) and all(
            fits(item, data_type.elementType) for item in value
        )
    if isinstance(data_type, types.IntegralType):
        return type(value) is int and abs(value) < 2 ** (
            31 if isinstance(data_type, types.IntegerType) else 63
        )
    return type(value) in (
        (bool,) if isinstance(data_type, types.BooleanType) else (int, float)
    )


def parse_expected_lines(expected) -> list[tuple[dict, str, dict]]:
    """Return each input line with its validation status and, if valid, its non-null schema fields."""
    schemas = {
        feed: types.StructType.fromDDL(SCHEMAS[spec.table])
        for feed, spec in FEEDS.items()
    }
    results = []
    for line in expected.sql("FROM drop_lines ORDER BY line_no").to_pylist():
        schema = schemas[line["feed"]]
        try:
            record = json.loads(line["raw_line"])
        except ValueError:
            record = None
        if not isinstance(record, dict):
            results.append((line, "malformed", {}))
        elif not fits(record, schema):
            results.append((line, "bad_type", {}))
        elif any(record.get(key) is None for key in FEEDS[line["feed"]].keys):
            results.append((line, "no_key", {}))
        else:
            fields = {
                name: value
                for name, value in record.items()
                if name in schema.names and value is not None
            }
            results.append(
                (
                    line,
                    "ok",
                    fields
                    | ({"date": str(fields["date"])} if "date" in fields else {}),
                )
            )
    return results


@pytest.mark.parametrize(
    "_",
    [pytest.param(d, marks=job(ingest_json_drop, data=d)) for d in ("town", "sf0.01")],
)
def test_every_line_has_expected_status_and_fields(_, run, expected):
    rows = {row["line_no"]: row for row in run.table.to_pylist()}
    assert len(rows) == len(run.table) == len(expected["drop_lines"])
    for line, status, record in parse_expected_lines(expected):
        assert rows[line["line_no"]] == {
            "line_no": line["line_no"],
            "feed": line["feed"],
            "status": status,
            **{
                name: record.get(name)
                for name in (
                    "review_id",
                    "business_id",
                    "user_id",
                    "date",
                    "stars",
                    "text",
                )
            },
            "useful": record.get("likes", record.get("votes", {}).get("useful")),
            "n_attributes": (
                len(record["attributes"]) if "attributes" in record else None
            ),
            "n_checkins": (
                sum(filter(None, record["checkin_info"].values()))
                if "checkin_info" in record
                else None
            ),
        }, line


@job(ingest_json_drop, data="town")
def test_feeds_are_flattened_and_invalid_lines_are_quarantined_verbatim(run, expected):
    assert {"votes_useful", "compliments_writer", "elite"} < set(
        run.workspace.load("reviewers").columns
    )
    assert {("parking_lot", "boolean"), ("monday_open", "string")} < set(
        run.workspace.load("businesses").dtypes
    )
    assert (
        dict(run.workspace.load("checkins").dtypes)["checkin_info"]
        == "map<string,bigint>"
    )
    quarantined = {
        (row.raw_line, row.status) for row in run.workspace.load("quarantine").collect()
    }
    assert quarantined == {
        (line["raw_line"], status)
        for line, status, _ in parse_expected_lines(expected)
        if status != "ok"
    }


@job(merge_review_drop)
def test_merge_upserts_last_valid_record_per_review(run, expected):
    def flatten_review(record: dict, action: str) -> dict:
        fields = {
            name: record.get(name)
            for name in ("review_id", "business_id", "user_id", "date", "stars", "text")
        }
        return (
            fields
            | {vote: (record.get("votes") or {}).get(vote) for vote in VOTES}
            | {"action": action}
        )

    existing = {
        row["review_id"]: flatten_review(row, "kept")
        for row in expected.sql("FROM reviews").to_pylist()
    }
    upserts = {
        record["review_id"]: flatten_review(
            record, "updated" if record["review_id"] in existing else "inserted"
        )
        for line, status, record in parse_expected_lines(expected)
        if status == "ok" and line["feed"] == "review"
    }
    assert run.table.sort_by("review_id").to_pylist() == [
        row for _, row in sorted((existing | upserts).items())
    ]


@job(merge_review_drop)
def test_merge_is_idempotent(run, expected, spark):
    rerun_result = merge_review_drop(
        spark, expected.folder, run.workspace.folder
    ).toArrow()
    assert "inserted" not in rerun_result["action"].to_pylist()
    assert_same_rows(
        rerun_result.drop_columns("action"), run.table.drop_columns("action")
    )


def test_line_numbers_follow_file_order_across_partitions(spark, tmp_path):
    lines = [f'{{"n": {number}}}' if number % 50 else "" for number in range(1, 3000)]
    (tmp_path / "tips.json").write_text("\n".join(lines))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 4000)
    rows = read_delivery(session, {"tip": str(tmp_path / "tips.json")}).collect()
    assert sorted(rows) == [(number, "tip", line) for number, line in enumerate(lines)]
