"""Small exports for users and external tools: reports, manifests, the experiment log and keyed JSON."""

import json
import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp

from platecast.operators.bounded import collect_at_most, create_small_table
from platecast.sources.workspace import Workspace

_log = logging.getLogger("platecast.report")

_MAX_REPORT_ROWS = 1000
_MAX_JSON_KEYS = 1_000_000


def report(title: str, metrics_df: DataFrame) -> None:
    """Log a table of summary figures, a row per line, on the ``platecast.report`` logger."""
    for row in collect_at_most(
        metrics_df, _MAX_REPORT_ROWS, f"rows to report for {title}"
    ):
        log_metrics(title, **row.asDict())


def log_metrics(title: str, **metrics: object) -> None:
    """Log named figures on the ``platecast.report`` logger."""
    _log.info(
        "%s: %s", title, ", ".join(f"{name}={value}" for name, value in metrics.items())
    )


def write_lines(workspace: Workspace, name: str, lines: Sequence[str]) -> None:
    """Write a short text file."""
    df = create_small_table(
        workspace.spark, [(line,) for line in lines], "value string"
    )
    workspace.write(name, df.coalesce(1).write.text)


def write_manifest(workspace: Workspace, name: str, df: DataFrame) -> None:
    """Write a DataFrame's column names and types to a text file."""
    write_lines(
        workspace, name, [f"{column} - {data_type}" for column, data_type in df.dtypes]
    )


def append_to_log(path: str, results: DataFrame) -> None:
    """Append a small DataFrame of experiment results to a CSV log, with a timestamp.

    Each run writes its own partition of the log, so runs cannot overwrite or conflict with each other.
    """
    timestamped = results.select(current_timestamp().alias("logged_at"), "*")
    timestamped.coalesce(1).write.csv(f"{path}/run={uuid.uuid4()}", header=True)


def write_keyed_json(
    workspace: Workspace, name: str, df: DataFrame, key: str, fields: Sequence[str]
) -> None:
    """Write a small DataFrame as one JSON object mapping each ``key`` to its ``fields``. Raises on too many keys."""
    rows = sorted(
        collect_at_most(
            df.select(key, *fields), _MAX_JSON_KEYS, "keys for one JSON object"
        )
    )
    write_lines(
        workspace,
        name,
        [
            json.dumps(
                {row[0]: dict(zip(fields, row[1:])) for row in rows}, ensure_ascii=False
            )
        ],
    )
