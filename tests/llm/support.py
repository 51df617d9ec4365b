"""Synthetic corpus builders and reference implementations for the operator tests."""

import os
import random
import re
from collections.abc import Hashable, Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from platecast.operators.bounded import create_small_table
from platecast.plans.statements import build_statement

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "id_key text_key original row node other leader size count key block blocks position rank score shard slot start "
    "length line kept spans component cell copies label order index vector target taken weight _range _slice"
).split()

_SYLLABLES = "ba ko mi ru te lan sor vi né qua dro ñe pü lo fen".split()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names may collide with an operator's own, and repartition into three partitions."""
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    ).repartition(3)


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame, with conflicting extra columns, from ``(doc_id, text[, source])`` rows."""
    full_rows = [
        (doc_id, text, "xx", (*rest, "web")[0], text and len(text) or 0)
        for doc_id, text, *rest in rows
    ]
    return with_conflicting_columns(
        create_small_table(spark, full_rows, DOCUMENTS_SCHEMA)
    )


def generate_text(seed: Hashable, num_words: int) -> str:
    """Generate a line of synthetic words, deterministic for a given seed."""
    rng = random.Random(str(seed))
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(word + rng.choice(["", "", "", "", "", ",", "."]) for word in words)


def split_on_whitespace(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Label each node with the smallest node ID in its connected component."""
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def get_dataset_dir(name: str) -> str:
    """Return the directory of a dataset under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read all rows of a Parquet table as dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_reference_query(data_dir: str, query_name: str) -> pa.Table:
    """Run a named SQL statement in DuckDB against the corpus tables in ``data_dir``."""
    connection = duckdb.connect()
    for table_name in ("documents", "embeddings"):
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
        )
    return connection.sql(build_statement(query_name)).to_arrow_table()


def write_dataset(data_dir: Path, **tables: DataFrame) -> str:
    """Write the given tables to ``data_dir`` as Parquet and return the directory path."""
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)
