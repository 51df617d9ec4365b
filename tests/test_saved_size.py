"""Test that saved tables dictionary-encode repeated scores."""

from pathlib import Path

from platecast.sources.workspace import Workspace


def test_repeated_scores_are_saved_smaller_than_raw_size(spark, tmp_path):
    scores_df = spark.range(2_000_000, numPartitions=1).selectExpr(
        "sin(if(id < 4e4, id % 9, hash(id) % 1e5)) as score"
    )
    workspace = Workspace(spark, str(tmp_path))
    saved_df = workspace.save("scores", scores_df)
    assert (
        sum(
            file.stat().st_size
            for file in Path(workspace.path("scores")).glob("*.parquet")
        )
        < 4 * 2_000_000
    )
    assert (
        saved_df.selectExpr("bit_xor(xxhash64(score))").first()
        == scores_df.selectExpr("bit_xor(xxhash64(score))").first()
    )
