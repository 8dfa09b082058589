"""Tests for joins on skewed keys."""

import pytest
from pyspark.sql import functions as F

from musterline.llm.frames import SkewSpec, attach, pick
from tests.support import to_multiset

SKEW = SkewSpec(size="count", spread_by="id")


@pytest.fixture
def rows(spark):
    key_expr = "CASE WHEN id < 3000 THEN 0 WHEN id < 3990 THEN id % 50 END AS key"
    return spark.range(0, 4000, 1, 2).selectExpr("id", key_expr, "'extra' AS _salt")


@pytest.mark.parametrize("join", [attach, pick])
def test_hot_key_is_spread_across_all_partitions(at_scale, rows, join):
    joined_df = join(rows, rows.groupBy("key").count(), ["key"], skew=SKEW)
    partition_sizes = to_multiset(joined_df.select(F.spark_partition_id()))
    assert len(partition_sizes) == 4 and max(partition_sizes.values()) < 1200


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join_despite_wrong_key_counts(
    spark, at_scale, rows, how
):
    key_counts = [
        (0, 7),
        (1, 0),
        (2, -5),
        (3, 20),
        (4, 20),
        (5, 20),
        (6, 900),
        (77, 3),
        (None, 10),
    ]
    lookup_df = spark.createDataFrame(key_counts, "key long, count long")
    salted_df = attach(rows, lookup_df, ["key"], how, SKEW)
    plain_df = rows.join(lookup_df, ["key"], how)
    assert salted_df.columns == plain_df.columns and to_multiset(
        salted_df
    ) == to_multiset(plain_df)
