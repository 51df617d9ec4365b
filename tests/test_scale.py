"""Test that code paths for large or skewed data give the same results and produce the expected query plans."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    explode,
    expr,
    lit,
    randn,
    sequence,
    spark_partition_id,
)

from platecast.operators import batches, joins, ordering, quantiles
from platecast.operators.learning.moments import Moments
from platecast.operators.learning.neighbors import (
    DEFAULT_PROBES,
    assign_to_cells,
    nearest_neighbors,
)
from platecast.operators.text import terms, words
from platecast.plans.features.numeric import features_with_nulls
from platecast.plans.history import inspections
from platecast.plans.models import forests
from platecast.sources.storage import materialize
from platecast.sources.tables import Tables
from tests.support import Y, assert_same_rows


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(how, shuffling):
    facts_df = shuffling.range(3000).selectExpr(
        "id", "int(case when id % 2 = 0 then 0 when id % 3 > 0 then id % 50 end) as key"
    )
    right_df = shuffling.range(60).selectExpr("id % 40 as key", "id as value")
    salted_df = joins.skew_join(facts_df, right_df, ["key"], how, spread_by="id")
    assert "_slice" in get_physical_plan(salted_df)
    assert_same_rows(salted_df.toArrow(), facts_df.join(right_df, "key", how).toArrow())


def test_skew_join_can_salt_both_sides(shuffling):
    facts_df = shuffling.range(300).selectExpr(
        "id", "if(id % 2 = 0, 0, id % 50) as key"
    )
    right_df = shuffling.range(200).selectExpr(
        "id as value", "if(id % 3 < 2, id % 3, id) as key"
    )
    salted_df = joins.skew_join(
        facts_df, right_df, ["key"], spread_by="id", spread_other_by="value"
    )
    assert "_other_slice" in get_physical_plan(salted_df)
    assert_same_rows(salted_df.toArrow(), facts_df.join(right_df, "key").toArrow())


@pytest.mark.parametrize("counted_in_full_bytes", [1, 1 << 30])
def test_hot_key_is_spread_across_partitions(counted_in_full_bytes, spark, monkeypatch):
    monkeypatch.setattr(joins, "_COUNTED_IN_FULL_BYTES", counted_in_full_bytes)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    facts_df = session.range(20_000).selectExpr("id", "if(id % 4 > 0, 0, id) as key")
    joined_df = joins.skew_join(
        facts_df, session.range(20_000).toDF("key"), ["key"], spread_by="id"
    )
    assert (
        joined_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 6000
    )


def test_row_index_and_running_total_span_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    df = session.range(5000).selectExpr(
        "if(id % 3 > 0, 0, id % 7) as key", "md5(string(id)) as value"
    )
    indexed_pdf = (
        ordering.with_row_index(df, ["value"], within=["key"])
        .toPandas()
        .sort_values("value")
    )
    assert (
        indexed_pdf.position == indexed_pdf.groupby("key").cumcount()
    ).all() and len(indexed_pdf) == 5000
    assert ordering.with_row_index(df.where("key < 0"), ["value"]).count() == 0
    totals_pdf = (
        ordering.with_running_total(df, ["key"], ["value"], lit(3), "before")
        .toPandas()
        .sort_values("value")
    )
    assert list(totals_pdf.before) == list(3 * indexed_pdf.position)


def test_medians_are_exact_after_range_narrowing(spark):
    df = spark.range(30_000).selectExpr(
        "hash(id) / 7 as spread",
        "if(id % 9 = 0, null, id) as odd",
        "id % 2 as halves",
        "if(id < 15000, 0, id) as step",
        "double(null) as empty",
    )
    expected_medians = df.toPandas().median().replace(np.nan, None).to_dict()
    assert (
        quantiles.exact_medians(df, df.columns, values_per_task=50) == expected_medians
    )


def test_group_medians_are_exact_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    df = session.range(4001).selectExpr(
        "if(id < 2000, 0, id % 40) as key",
        "case when id % 7 > 0 then if(id % 40 > 30, id % 3, hash(id)) end as value",
    )
    expected_medians = df.toPandas().groupby("key").value.median().to_dict()
    assert (
        dict(quantiles.exact_group_medians(df, ["key"], "value").collect())
        == expected_medians
    )


def test_moments_are_tree_aggregated_over_many_partitions(spark):
    df = (
        spark.range(0, 90, 1, batches.FAN_IN + 3)
        .where("id > 9")
        .selectExpr("array(1e9d + id, 0.1d) as row")
    )
    moments = Moments.of(df, "row")
    assert (moments.n, moments.mean[1], moments.scatter[1, 1]) == (80, 0.1, 0)
    assert moments.deviation[0] == pytest.approx(np.arange(80).std())


def test_capped_vocabulary_keeps_most_frequent_terms(table):
    documents_df = table(
        "words array<string>", (["bb", "dd", "dd", "cc"],), (["cc", "bb", "aa"],), ([],)
    )
    vocabulary_df = terms.fit_vocabulary(
        documents_df, terms.NgramConfig(), terms.PruningConfig(max_terms=2)
    )
    assert sorted(vocabulary_df.collect()) == [
        ("bb", 0, 2, 2, 1 + np.log(4 / 3)),
        ("cc", 1, 2, 2, 1 + np.log(4 / 3)),
    ]


def test_nearest_neighbors_are_exact_across_cells_and_with_duplicates(table):
    rng = np.random.default_rng(3)
    references = rng.normal(size=(600, 3)).round(1)
    queries = rng.normal(size=(80, 3))
    references[:200], queries[:30] = references[0], references[0]
    dfs = (
        table("id bigint, features array<double>", *enumerate(points.tolist()))
        for points in (queries, references)
    )
    neighbors_pdf = (
        nearest_neighbors(*dfs, k=5)
        .toPandas()
        .pivot(index="id", columns="position", values="neighbor")
    )
    distances = np.linalg.norm(queries[:, None] - references, axis=2)
    assert np.take_along_axis(
        distances, neighbors_pdf.to_numpy(), axis=1
    ) == pytest.approx(np.sort(distances)[:, :5])
    assert (neighbors_pdf.nunique(axis=1) == 5).all()


def test_candidates_per_query_grow_sublinearly(spark):
    def make_points(count: int, seed: int):
        coordinates = (randn(seed + 100 * axis) for axis in range(12))
        return materialize(
            spark.range(count).withColumn("features", array(*coordinates))
        )

    def count_candidates_per_query(n_references: int) -> float:
        blocks = assign_to_cells(
            make_points(100, 5000), make_points(n_references, 0), DEFAULT_PROBES
        ).groupBy("block")
        pair_counts_df = blocks.agg(
            expr("count_if(is_query) * count_if(not is_query) as pairs")
        )
        return pair_counts_df.agg(F.sum("pairs")).first()[0] / 100

    candidates_small = count_candidates_per_query(4000)
    candidates_large = count_candidates_per_query(64_000)
    assert candidates_large < 5 * candidates_small and candidates_large < 0.05 * 64_000


def test_one_hot_encoding_keeps_rare_categories(spark):
    df = spark.range(9000).selectExpr(
        "id as inspection_id",
        "id = 0 as held_out",
        "if(id < 300, string(id), if(id = 300, null, 'common')) as street",
    )
    df = df.withColumns(dict.fromkeys([*forests.BASE_FEATURES, *Y], lit(2)))
    encoded_df = forests.with_candidate_feature(df, "street", "one_hot")
    totals = np.sum([row.features.toArray() for row in encoded_df.collect()], axis=0)
    assert sorted(totals) == [1] * 299 + [8699] + [18_000] * 3


def test_broadcast_hint_applies_only_to_materialized_tables(spark):
    facts_df = materialize(spark.range(10).toDF("key"))
    materialized_df = materialize(spark.range(10).toDF("key"))
    exploded_df = materialized_df.withColumn(
        "copy", explode(sequence(lit(1), lit(1000)))
    )

    def has_broadcast_hint(right_df) -> bool:
        joined_df = joins.skew_join(facts_df, right_df, ["key"], spread_by="key")
        return "broadcast" in joined_df._jdf.queryExecution().analyzed().toString()

    assert (
        has_broadcast_hint(materialized_df.where("key > 1"))
        and not has_broadcast_hint(exploded_df)
        and not has_broadcast_hint(materialized_df.join(facts_df, "key"))
    )


def test_stream_joins_are_salted(shuffling):
    stream_df = shuffling.readStream.format("rate").load().withColumn("key", lit(0))
    joined_df = joins.skew_join(
        stream_df, shuffling.range(9).toDF("key"), ["key"], spread_by="value"
    )
    assert (
        "_slice" in joined_df._jdf.queryExecution().analyzed().toString()
        and "_slice" not in joined_df.columns
    )


def test_stream_join_salts_hot_keys_from_historical_data(
    shuffling, tmp_path, monkeypatch
):
    history_df = shuffling.range(4000).selectExpr(
        "id", "if(id % 4 > 0, 0, 1 + id % 199) as key"
    )
    history_df.write.parquet(str(tmp_path / "arrivals"))
    stream_df = shuffling.readStream.schema(history_df.schema).parquet(
        str(tmp_path / "arrivals")
    )
    right_df = shuffling.range(200).selectExpr("id as key", "-id as value")
    original_salted = joins._salted
    replicated_counts = []

    def spy_salted(skewed_df, *args):
        join_sides = original_salted(skewed_df, *args)
        if skewed_df is stream_df:
            replicated_counts.append(join_sides[1].count())
        return join_sides

    monkeypatch.setattr(joins, "_salted", spy_salted)
    joined_df = joins.skew_join(
        stream_df, right_df, ["key"], spread_by="id", count_on=history_df
    )
    assert replicated_counts == [24 + 199]

    writer = joined_df.writeStream.trigger(availableNow=True).option(
        "checkpointLocation", str(tmp_path / "state")
    )
    writer.start(str(tmp_path / "joined")).awaitTermination()
    assert_same_rows(
        shuffling.read.parquet(str(tmp_path / "joined")).toArrow(),
        history_df.join(right_df, "key").toArrow(),
    )


def test_vocabulary_is_broadcast_joined_in_the_jvm(table):
    documents_df = table(
        "key int, words array<string>", (1, ["aa", "bb", "aa"]), (2, ["zz"]), (3, [])
    )
    vocabulary_df = terms.fit_vocabulary(
        documents_df.where("key = 1"), terms.NgramConfig(), terms.PruningConfig()
    )
    vectors_df = terms.vectorize_documents(
        documents_df, vocabulary_df, terms.NgramConfig(), ["indices", "counts"]
    )
    assert re.search(r"BroadcastHashJoin \[term", get_physical_plan(vectors_df))
    assert sorted(vectors_df.collect()) == [
        (1, [0, 1], [2, 1]),
        (2, [], []),
        (3, [], []),
    ]


def test_tfidf_weights_do_not_shuffle_terms(table):
    documents_df = table(
        "key int, words array<string>", (1, ["aa", "bb", "aa"]), (2, []), (3, ["zz"])
    )
    vocabulary_df = materialize(
        table("term string, idf double", ("aa", 1.5), ("bb", 4.0))
    )
    weights_df = terms.tfidf_weights(documents_df, vocabulary_df, terms.NgramConfig())
    assert (
        "Exchange"
        not in get_physical_plan(weights_df).partition("BroadcastHashJoin")[0]
    )
    assert sorted(weights_df.collect()) == [(1, "aa", 2, 0.6), (1, "bb", 1, 0.8)]


def test_numeric_features_prune_text_columns(spark, folder_of):
    tables = Tables(spark, folder_of("sf0.001"))
    assert not re.search(
        r"\b(text|attributes|hours)#",
        get_physical_plan(features_with_nulls(tables, tables["inspections"])),
    )
