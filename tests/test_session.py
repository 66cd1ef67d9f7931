"""Tests for size-based repartitioning of scans using only the DataFrame API."""

import pytest

from tonnecast.session import materialize, repartition_small_scan, get_conf_bytes


@pytest.mark.parametrize(
    ("written", "n_bytes"),
    [("77", 77), ("20b", 20), ("1KB", 1024), ("16m", 16 * 2**20)],
)
def test_get_conf_bytes_parses_size_units(spark, configure, written, n_bytes):
    configure({"spark.sql.files.maxPartitionBytes": written})
    assert get_conf_bytes(spark, "spark.sql.files.maxPartitionBytes") == n_bytes


@pytest.mark.parametrize(("split", "shuffled"), [("128m", True), ("1k", False)])
def test_repartitions_only_scans_with_too_few_splits(
    spark, configure, capsys, split, shuffled
):
    scan_df = materialize(spark.range(100_000).selectExpr("xxhash64(id) AS value"))
    configure({"spark.sql.files.maxPartitionBytes": split})
    repartition_small_scan(scan_df).explain()
    assert ("Exchange" in capsys.readouterr().out) == shuffled
