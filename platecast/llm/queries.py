"""Queries that run each corpus operator with production settings on a full table from a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
    xxhash64,
)

from platecast.llm.boosting import BoostedTrees
from platecast.llm.collocations import top_collocations, mine_collocations
from platecast.llm.embedding_dedup import find_near_duplicate_vectors
from platecast.llm.html_text import main_text_column
from platecast.llm.jaccard import find_near_duplicates
from platecast.llm.line_dedup import remove_repeated_lines
from platecast.llm.mixing import Mixture, cyclic_weights, mix_sources
from platecast.llm.packing import pack_pieces
from platecast.llm.products import quantise_vector
from platecast.llm.quality import fit_quality_model, quality_score
from platecast.llm.secret_ledger import SecretLedger
from platecast.llm.secret_rules import BASE_RULES
from platecast.llm.sharding import assign_hilbert_shards
from platecast.llm.steps import text_or_empty
from platecast.llm.suffix_dedup import remove_repeated_passages
from platecast.llm.tokens import tokenize_to_pieces
from platecast.llm.top_k import top_k_inner_products
from platecast.sources.storage import materialize, new_scratch_path

QUALITY_THRESHOLD = 0.5
SOURCE_WEIGHTS = (5, 2, 1)
SEQUENCE_TOKENS = 4096
EOS_TOKEN_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, after quantising to steps of 1/64."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantise_vector("embedding", 64).alias("vector")
    )
    return top_k_inner_products(vectors.where("vec_id % 20 = 0"), vectors, 20)


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's matches at a cosine similarity threshold of 0.95, its cluster, and whether it is kept."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"), 0.95)


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the mixture uses from each document, with its source's size and target."""
    return build_default_mixture(read_table(spark, data_dir, "documents")).usage()


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label, and whether it was held out from training."""
    score = quality_score(fit_default_quality_model(spark, data_dir))
    documents = read_table(spark, data_dir, "documents")
    scored = documents.select(
        "doc_id", _is_holdout().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def hilbert_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards with equal row counts, clustered by source, language and size."""
    derived_columns = {
        "size": octet_length(text_or_empty()).cast("long") + 1,
        "text_crc32": crc32(text_or_empty()),
        "text_key": xxhash64("text"),
    }
    documents = read_table(spark, data_dir, "documents").withColumns(derived_columns)
    metadata = materialize(
        documents.select("doc_id", "source", "lang", *derived_columns)
    )
    sharded = assign_hilbert_shards(
        metadata, ["source", "lang", "size"], 8, tie_break=["text_key", "doc_id"]
    )
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_table(spark, data_dir, "pages").select(
        "page_id", "url", main_text_column("html").alias("text")
    )
    return pages.withColumn("n_chars", length("text").cast("long"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, allowing one edit per ten characters and at most two edits."""
    return remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.85 on four-word shingles."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), width=4, threshold=0.85
    ).components()


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into 4,096-token sequences, returning each piece's position and token id checksum."""
    pieces = build_default_token_pieces(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of 400 bytes or more, reporting removal counts and a digest of the remaining bytes."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), 400
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        "text",
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language among phrases of two to four words seen at least 30 times."""
    top_phrases = top_collocations(
        mine_collocations(read_table(spark, data_dir, "documents"), 4, 30, 80), 2000
    )
    return top_phrases.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def secret_scan(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Return each document's secret spans as ``kind:start:end``, with counts and a digest of the base rule findings.

    Reuse a ``ledger_dir`` to scan incrementally, skipping texts already scanned. If omitted, a new ledger is created.
    """
    ledger = SecretLedger(spark, ledger_dir or new_scratch_path(spark, "secret-ledger"))
    scanned = ledger.scan(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        return array_join(
            transform(
                findings,
                lambda finding: concat_ws(
                    ":", finding.kind, finding.start, finding.end
                ),
            ),
            ",",
        )

    return scanned.select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``embeddings``, ``labels`` or ``pages`` table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fit_default_quality_model(spark: SparkSession, data_dir: str) -> BoostedTrees:
    """Train the quality classifier on the labelled documents in ``data_dir``, excluding the one-third holdout set."""
    labels = read_table(spark, data_dir, "labels").where(~_is_holdout())
    return fit_quality_model(read_table(spark, data_dir, "documents"), labels)


def build_default_mixture(documents: DataFrame) -> Mixture:
    """Build a mixture with source weights cycling through 5, 2 and 1, capped at three epochs per source."""
    return mix_sources(documents, cyclic_weights(SOURCE_WEIGHTS), max_epochs=3)


def build_default_token_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces. ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return tokenize_to_pieces(
        documents, path, end_id=EOS_TOKEN_ID, max_length=SEQUENCE_TOKENS, by_word=True
    )


def _is_holdout() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
