"""Pipeline from raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage takes a Spark session, the output of the previous stage, and the data directory. All but the last return the
``documents`` schema, with ``n_chars`` recomputed. Every stage ignores extra columns, passes through null ids, languages
and sources, reads very long texts without truncation, and returns no rows for empty input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size

from platecast.llm import queries
from platecast.llm.jaccard import find_near_duplicates
from platecast.llm.line_dedup import is_blank, remove_repeated_lines
from platecast.llm.packing import pack_pieces
from platecast.llm.quality import quality_score
from platecast.sources.storage import new_scratch_path, scratch_scope
from platecast.sources.workspace import Workspace


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality classifier. Null, empty and duplicate texts are scored like any other."""
    model = queries.fit_default_quality_model(spark, sf_dir)
    return _to_document_schema(
        docs.where(quality_score(model) >= queries.QUALITY_THRESHOLD)
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that are near-duplicates of earlier lines.

    A document that loses all its lines is dropped, while one that was already blank is kept. Duplicate rows are kept
    and cleaned identically.
    """
    cleaned = remove_repeated_lines(docs)
    return _to_document_schema(
        cleaned.where((size("removed_lines") == 0) | ~is_blank(col("text")))
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster, using a Jaccard threshold of 0.8 on five-word shingles.

    Similarity is computed on the previous stage's output. A near-duplicate that has lost the lines it shared with its
    original is dropped if the remainder still meets the threshold, and is otherwise kept with only its changed lines.
    Texts without words never match and are kept. Duplicate rows are reduced to one.
    """
    return _to_document_schema(
        find_near_duplicates(docs, width=5, threshold=0.8).representatives()
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per mixture draw, truncated to the sampled length. Texts without words are dropped."""
    return _to_document_schema(queries.build_default_mixture(docs).texts(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each piece's token ids and position in a sequence. Duplicate rows are kept; null text counts as empty."""
    return pack_pieces(
        queries.build_default_token_pieces(docs).withColumn("ids_crc32", crc32("ids")),
        queries.SEQUENCE_TOKENS,
    )


PIPELINE_STAGES = [
    ("quality_classifier", drop_poor_documents),
    ("line_dedup", drop_repeated_lines),
    ("ngram_jaccard_join", drop_near_copies),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the pipeline on ``documents``, checkpointing each stage's output to Parquet for the next stage to read.

    Outputs are written to ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. To resume an
    interrupted run, pass the same ``out_dir``: stages that completed on the same input files are reused.
    """
    input_paths = [f"{sf_dir}/{name}.parquet" for name in ("documents", "labels")]
    workspace = Workspace.of(
        spark, out_dir or new_scratch_path(spark, "corpus"), input_paths
    )
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        with scratch_scope(spark):
            docs = workspace.stage(name, partial(stage, spark, docs, sf_dir))
    return docs


def _to_document_schema(df: DataFrame) -> DataFrame:
    return df.select(
        "doc_id", "text", "lang", "source", length("text").cast("long").alias("n_chars")
    )
