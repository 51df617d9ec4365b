"""Build training data in two layouts: one row per inspection-evidence pair, or one document per inspection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit

from platecast.functions.dates import CALENDAR_PARTS, extract_calendar_parts
from platecast.operators import documents
from platecast.operators.joins import skew_join
from platecast.operators.parallel import parallel_map, run_concurrently
from platecast.operators.quantiles import fill_missing
from platecast.operators.reshape import union_with_label
from platecast.operators.temporal import join_masked_evidence, with_gap_days
from platecast.plans.history.inspections import (
    inspections_by_split,
    first_inspection_per_day,
)
from platecast.plans.records import restaurants
from platecast.plans.records.evidence import (
    AUTHOR_COLUMNS,
    evidence,
    stars_or_zero,
    with_tenure,
)
from platecast.sources.exports import report, write_manifest
from platecast.sources.listings import HOURS
from platecast.sources.storage import materialize
from platecast.sources.tables import SCORE_COLUMNS, VOTES, Tables
from platecast.sources.workspace import Workspace

_INSPECTION_COLUMNS = (
    "inspection_id",
    "inspection_date",
    "restaurant_id",
    *SCORE_COLUMNS,
    "gap_days",
)
_REQUIRED_COLUMNS = (*_INSPECTION_COLUMNS, "evidence_id", "age_days")
_OVERVIEW_COLUMNS = (
    *_INSPECTION_COLUMNS,
    "restaurant_stars",
    "zipcode",
    "ambience",
    "evidence_id",
    "evidence_date",
    "user_id",
    "useful",
    "stars",
    "tenure_days",
    "age_days",
)


def build_training_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join each inspection to all enriched evidence for its restaurant, masking future evidence.

    Writes the ``train`` and ``test`` tables with all evidence, author, attribute and opening-hour columns, plus a
    ``manifest`` of those columns. Texts remain in the source tables, keyed by ``evidence_id``. Rerunning with the same
    ``out_dir`` and data reuses completed stages. Returns the main columns of both tables.
    """
    tables = Tables(spark, data_dir)
    workspace = tables.workspace("training_tables", out_dir)
    splits = inspections_by_split(tables)
    evidence_df, restaurants_df = run_concurrently(
        spark,
        lambda: workspace.stage("evidence", lambda: _evidence_with_authors(tables)),
        lambda: workspace.stage(
            "restaurants", lambda: _restaurant_records(spark, data_dir)
        ),
    )

    def build_split(split: str) -> DataFrame:
        inspections_df = skew_join(
            with_gap_days(splits[split]),
            restaurants_df,
            ["restaurant_id"],
            "left",
            spread_by="inspection_id",
        )
        return join_masked_evidence(materialize(inspections_df), evidence_df)

    split_dfs = parallel_map(
        spark, lambda split: workspace.stage(split, lambda: build_split(split)), splits
    )
    write_manifest(workspace, "manifest", split_dfs[0])
    return union_with_label(
        {split: df.select(*_OVERVIEW_COLUMNS) for split, df in zip(splits, split_dfs)},
        "split",
    )


def load_training_table(
    spark: SparkSession, out_dir: str, split: str, features: Sequence[str] = ()
) -> DataFrame:
    """Load ``train`` or ``test`` with IDs, day counts, scores and ``features``, or all columns if none are given."""
    df = Workspace(spark, out_dir).load(split)
    return (
        df.select(*dict.fromkeys([*_REQUIRED_COLUMNS, *features])) if features else df
    )


def build_flat_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    part_bytes: int = documents.PART_BYTES,
) -> DataFrame:
    """Build one document per restaurant and inspection day from all texts up to that day.

    Texts are concatenated oldest first, separated by spaces. Writes ``flat_train`` and ``flat_test`` with the full
    text, keyed by inspection and part, for :func:`load_flat_documents`, and reports row counts before and after
    flattening. Returns each document's size and checksum.
    """
    tables = Tables(spark, data_dir)
    workspace = tables.workspace("flat_documents", out_dir)
    splits = inspections_by_split(tables)
    texts_df = materialize(
        evidence(tables, "text").dropna(subset=["text", "evidence_date"])
    )
    days_df = union_with_label(
        {split: first_inspection_per_day(df) for split, df in splits.items()}, "split"
    )
    parts_df, sizes_df = run_concurrently(
        spark,
        lambda: documents.scroll_parts(texts_df, part_bytes=part_bytes),
        lambda: materialize(
            documents.with_document_size(days_df, texts_df).select(
                *days_df.columns, "n_texts", "n_bytes"
            )
        ),
    )

    def write_split(split: str) -> None:
        workspace.save(
            f"flat_{split}",
            documents.with_document_text(
                sizes_df.where(col("split") == split), parts_df
            ),
        )

    parallel_map(spark, write_split, splits)
    rows_before = F.sum(greatest("n_texts", lit(1)))
    report(
        "flattening",
        sizes_df.groupBy("split").agg(
            rows_before.alias("rows_before"), count("*").alias("rows_after")
        ),
    )
    return documents.with_document_md5(sizes_df, parts_df)


def load_flat_documents(spark: SparkSession, out_dir: str, split: str) -> DataFrame:
    """Load ``train`` or ``test`` with one row per document. Filter on ``n_bytes`` to exclude documents over 2 GB."""
    return documents.joined_text(Workspace(spark, out_dir).load(f"flat_{split}"))


def _evidence_with_authors(tables: Tables) -> DataFrame:
    evidence_df = with_tenure(
        tables, evidence(tables, "kind", "user_id", stars_or_zero(), *VOTES)
    )
    enriched_df = evidence_df.withColumns(extract_calendar_parts(col("evidence_date")))
    evidence_columns = (
        "restaurant_id",
        "evidence_id",
        "kind",
        "evidence_date",
        "user_id",
        "stars",
        *VOTES,
    )
    return enriched_df.select(
        *evidence_columns,
        *CALENDAR_PARTS,
        *AUTHOR_COLUMNS,
        "signup_date",
        "tenure_days",
    )


def _restaurant_records(spark: SparkSession, data_dir: str) -> DataFrame:
    listings_df = restaurants.merged_listings(spark, data_dir, hours=True)
    listings_df = fill_missing(
        listings_df, {"price_range": restaurants.median_price_range(listings_df)}
    )
    attribute_columns = (
        *restaurants.ATTRIBUTE_FLAGS,
        *restaurants.ATTRIBUTE_LABELS,
        "price_range",
    )
    restaurants_df = listings_df.select(
        "restaurant_id",
        "restaurant_stars",
        "city",
        "zipcode",
        *attribute_columns,
        *HOURS,
    )
    return restaurants_df.join(
        restaurants.restaurant_checkins(spark, data_dir), "restaurant_id", "full"
    )
