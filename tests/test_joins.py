"""Tests that skew-resistant joins match standard joins and spread hot keys across partitions."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows
from tonnecast.operators.joins import lookup_join, cross_join_scenarios, salted_join

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame where half the rows have join key 0 and a few have a null key."""
    return spark.range(4000).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id > 9 THEN id % 50 END AS k", "id"
    )


@pytest.fixture
def lookup(spark):
    return spark.createDataFrame(
        [(0, "a"), (0, "b"), (3, "c"), (99, "d"), (None, "e")], "k bigint, v string"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_standard_join(rows, lookup, how):
    assert_same_rows(
        salted_join(rows, lookup, ["k"], "id", how), rows.join(lookup, "k", how)
    )


def test_salted_join_spreads_hot_key_across_partitions(rows, lookup):
    joined_df = salted_join(rows, lookup, ["k"], "id")
    partition_sizes = [
        row[1] for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


@pytest.mark.parametrize(
    ("limit", "salted"), [("-1", True), ("20b", True), ("1KB", False), ("10m", False)]
)
def test_lookup_join_broadcasts_only_within_threshold(
    rows, lookup, configure, capsys, limit, salted
):
    configure({"spark.sql.autoBroadcastJoinThreshold": limit})
    joined_df = lookup_join(rows, lookup, ["k"], "id", "left")
    assert_same_rows(joined_df, rows.join(lookup, "k", "left"))
    joined_df.explain()
    assert ("salt" in capsys.readouterr().out) == salted


def test_cross_join_scenarios_returns_cartesian_product(spark):
    scenarios_df = spark.createDataFrame([("a",), ("b",)], "name string")
    expected = [(row_id, name) for row_id in range(100) for name in "ab"]
    assert_same_rows(
        cross_join_scenarios(spark.range(100), scenarios_df, "id"), expected
    )
