"""Tests that stored tables, runs, checkpoints and models stay consistent across reruns and interruptions."""

import os
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import assert_same_rows, snapshot_mtimes
from tonnecast import session
from tonnecast.plans import maintenance
from tonnecast.sources import files
from tonnecast.sources.experiment import Experiment
from tonnecast.sources.model_store import ModelStore
from tonnecast.sources.progress import ForecastCheckpoint
from tonnecast.sources.run_store import RunStore, run_folder
from tonnecast.sources.tables import read_table
from tonnecast.sources.versioned import CommitLog, VersionedTable

JANUARY, FEBRUARY, MARCH = (date(2019, month, 1) for month in (1, 2, 3))


def panel(spark, *rows):
    return spark.createDataFrame(
        list(rows), "product_id bigint, period date, tn double"
    )


def fail_before_commit(monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    monkeypatch.setattr(CommitLog, "append", raise_interrupted)


def test_table_can_be_replaced_from_query_on_itself(spark, tmp_path):
    table = VersionedTable(spark, tmp_path / "a folder")
    table.replace(spark.range(10))
    table.replace(table.read().filter("id < 3"))
    assert_same_rows(table.read(), [(0,), (1,), (2,)])
    assert len(table.superseded_folders()) == 1


@pytest.mark.parametrize("partition_by", [[], ["period"]])
def test_failed_write_leaves_table_unchanged(spark, tmp_path, partition_by):
    table = VersionedTable(spark, tmp_path, partition_by)
    panel_df = panel(spark, (1, JANUARY, 1.0), (2, FEBRUARY, 2.0))
    table.replace(panel_df)
    with pytest.raises(PySparkException):
        table.replace(
            panel_df.withColumn(
                "tn", F.expr("IF(product_id = 2, raise_error('stop'), 9D)")
            )
        )
    assert_same_rows(table.read(), panel_df)


def test_delivery_upsert_rewrites_only_affected_partitions_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    initial_df = panel(spark, (1, JANUARY, 1.0), (1, FEBRUARY, 2.0), (2, FEBRUARY, 3.0))
    updates_df = panel(spark, (1, FEBRUARY, 20.0), (3, MARCH, 30.0))
    maintenance.merge_panel_delivery(initial_df, tmp_path)
    january_partition = tmp_path / "delivered_panel" / "period=2019-01-01"
    mtimes_before = snapshot_mtimes(january_partition)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        fail_before_commit(patch)
        maintenance.merge_panel_delivery(updates_df, tmp_path)
    expected = [
        (1, JANUARY, 1.0),
        (1, FEBRUARY, 20.0),
        (2, FEBRUARY, 3.0),
        (3, MARCH, 30.0),
    ]
    for _ in range(2):
        assert_same_rows(
            maintenance.merge_panel_delivery(updates_df, tmp_path), expected
        )
    assert snapshot_mtimes(january_partition) == mtimes_before


def test_restricted_panel_can_be_queried_by_name(spark, awkward_data, tmp_path):
    counts_by_stage = {
        row.stage: row
        for row in maintenance.restrict_panel_in_place(
            spark, awkward_data, tmp_path
        ).collect()
    }
    assert (
        spark.sql("SELECT count(*) FROM target_panel").first()[0]
        == counts_by_stage["after"].n_rows
    )


def test_each_run_has_own_directory_and_is_overwritten_independently(
    spark, awkward_data, tmp_path
):
    submitted_df = read_table(spark, awkward_data, "submitted_forecasts")
    store = RunStore(spark, tmp_path)
    store.write_runs(submitted_df)
    runs = submitted_df.select("experiment", "variant").distinct().collect()
    mtimes_before = {run: snapshot_mtimes(tmp_path / run_folder(*run)) for run in runs}
    assert len({run_folder(*run).lower() for run in runs}) == len(runs)

    store.write_run(submitted_df.limit(0), "plan_a", "plain")
    assert {
        run: snapshot_mtimes(tmp_path / run_folder(*run)) for run in runs
    } == mtimes_before
    assert_same_rows(
        store.read().select(submitted_df.columns),
        submitted_df.filter("experiment <> 'plan_a'"),
    )


def test_uncommitted_checkpoint_is_ignored(spark, tmp_path, monkeypatch):
    checkpoint = ForecastCheckpoint(spark, tmp_path)
    targets_df = spark.range(1, 4).toDF("product_id")
    saved_df = spark.createDataFrame(
        [(1, 0.0), (2, None), (9, 5.0)], "product_id bigint, tn double"
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        fail_before_commit(patch)
        checkpoint.adopt(saved_df)
    assert checkpoint.work_list(targets_df).filter("pending").count() == 3

    checkpoint.adopt(saved_df)
    mtimes_before = snapshot_mtimes(tmp_path)
    work_list_df = checkpoint.work_list(targets_df).select(
        "product_id", "tn", "pending"
    )
    assert_same_rows(work_list_df, [(1, 0.0, False), (2, None, True), (3, None, True)])
    assert checkpoint.work_list(targets_df, restart=True).filter("pending").count() == 3
    assert snapshot_mtimes(tmp_path) == mtimes_before


def test_model_is_reused_only_if_committed_with_same_params(
    spark, tmp_path, monkeypatch
):
    store = ModelStore(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        fail_before_commit(patch)
        store.reuse_or_train({"lags": (1, 2)}, lambda: "unfinished")
    assert store.reuse_or_train({"lags": (1, 2)}, lambda: "first") == (
        "first",
        "trained",
    )
    assert store.reuse_or_train({"lags": (1, 2)}, pytest.fail) == ("first", "reused")
    assert store.reuse_or_train({"lags": (1,)}, lambda: "second") == (
        "second",
        "trained",
    )


def test_same_size_edit_changes_input_fingerprint(spark, tmp_path):
    part_file = tmp_path / "periodo=201901" / "part"
    part_file.parent.mkdir()
    part_file.write_text("1.0")
    os.utime(part_file, (0, 0))
    original_fingerprint = files.fingerprint(spark, str(tmp_path))
    assert files.fingerprint(spark, str(tmp_path)) == original_fingerprint
    part_file.write_text("2.0")
    assert files.fingerprint(spark, str(tmp_path)) != original_fingerprint


def test_failed_rerun_leaves_forecast_file_unchanged(spark, tmp_path):
    experiment = Experiment(spark, tmp_path)
    forecast_df = panel(spark, (1, JANUARY, 1.0), (2, JANUARY, 2.0))
    experiment.write_forecast(forecast_df, "plan")
    with pytest.raises(PySparkException):
        experiment.write_forecast(
            forecast_df.withColumn(
                "tn", F.expr("IF(product_id = 2, raise_error('stop'), 9D)")
            ),
            "plan",
        )
    assert_same_rows(experiment.read_forecast("plan"), [(1, 1.0), (2, 2.0)])
    assert_same_rows(
        experiment.write_forecast(
            experiment.read_forecast("plan").filter("tn > 1"), "plan"
        ),
        [(2, 2.0)],
    )


def test_commit_log_returns_latest_record(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    for number in range(20):
        log.append({"number": number})
        assert log.latest() == {"number": number}


def test_metrics_are_reported_when_output_is_empty(spark, tmp_path):
    experiment = Experiment(spark, tmp_path)
    with experiment.measuring("rows", spark.range(5), n=F.count("*")) as observed_df:
        experiment.table("none").replace(
            observed_df.filter("id > 9").groupBy("id").count()
        )
    assert experiment.read_report("rows") == {"n": 5}


def test_materialized_tables_are_stored_in_shared_directory(spark):
    shared_dir = Path(session.get_shared_folder(spark).removeprefix("file:"))
    file_paths = session.materialize(spark.range(3)).inputFiles()
    assert file_paths and all(
        Path(path.removeprefix("file:")).is_relative_to(shared_dir)
        for path in file_paths
    )


def test_cluster_requires_configured_checkpoint_directory():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.get_shared_folder(mock_spark)


def test_interruption_between_renames_leaves_previous_forecast_readable(
    spark, tmp_path, monkeypatch
):
    def fail_unless_backup_rename(spark, path, new_path, original_rename=files.rename):
        if "replaced" not in new_path:
            raise InterruptedError
        original_rename(spark, path, new_path)

    experiment = Experiment(spark, tmp_path)
    for tn in (1.0, 2.0):
        experiment.write_forecast(panel(spark, (1, JANUARY, tn)), "plan")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "rename", fail_unless_backup_rename)
        experiment.write_forecast(panel(spark, (1, JANUARY, 3.0)), "plan")
    assert_same_rows(experiment.read_forecast("plan"), [(1, 2.0)])
    assert_same_rows(
        experiment.write_forecast(panel(spark, (1, JANUARY, 4.0)), "plan"), [(1, 4.0)]
    )
