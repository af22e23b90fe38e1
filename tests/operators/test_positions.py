"""Tests that selecting materialized rows by position matches the equivalent plain joins."""

import pytest

from nightload.operators import positions
from nightload.sources.scratch import materialize
from tests.support import count_rows, settings


@pytest.mark.parametrize("broadcast_blocks", [100, 0], ids=["broadcast", "shuffled"])
def test_split_by_keys_matches_semi_and_anti_joins(
    spark, monkeypatch, broadcast_blocks
):
    monkeypatch.setattr(positions, "_BROADCAST_BLOCKS", broadcast_blocks)
    source_df = spark.range(18_000, numPartitions=2).selectExpr(
        "id", "nullif(id % 7001, 3) AS key"
    )
    materialized_df = materialize(source_df).where("id % 11 > 0")
    keys_df = spark.range(0, 9000, 3).selectExpr("nullif(id % 6000, 6) AS key")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        for split_df, how in zip(
            positions.split_by_keys(materialized_df, keys_df, "key"), ["semi", "anti"]
        ):
            assert count_rows(split_df) == count_rows(
                materialized_df.join(keys_df, "key", how), "id", "key"
            )
