"""Tests for checkpoint recovery: a run interrupted mid-pass loses only its uncommitted chunk."""

from dataclasses import replace

import pytest
from pyspark.errors import PySparkException

from tests.support import assert_same_rows
from tonnecast.operators import per_series
from tonnecast.plans import arima
from tonnecast.plans.passes import Run, run_passes
from tonnecast.sources.experiment import Experiment
from tonnecast.sources.progress import ForecastCheckpoint


def test_resumed_run_matches_uninterrupted_run(spark, sample_data, tmp_path):
    rows = arima.interrupted_pass_job(spark, sample_data, tmp_path).collect()
    assert_same_rows(
        [row[:4] for row in rows], arima.arima_two_pass_job(spark, sample_data)
    )
    seasonal_runs = [row.run for row in rows if row.model == "seasonal"]
    assert 0.3 < seasonal_runs.count(1) / len(seasonal_runs) < 0.7
    assert {(row.model, row.run) for row in rows} == {
        ("seasonal", 1),
        ("seasonal", 2),
        ("plain", 2),
        (None, None),
    }

    n_run1, n_run2, n_unresolved = (
        [row.run for row in rows].count(run) for run in (1, 2, None)
    )
    experiment = Experiment(spark, tmp_path)
    assert experiment.read_report("arima_run_1") == {
        "reused": 0,
        "fitted": n_run1,
        "unresolved": n_run2 + n_unresolved,
    }
    assert experiment.read_report("arima_run_2") == {
        "reused": n_run1,
        "fitted": n_run2,
        "unresolved": n_unresolved,
    }
    assert_same_rows(
        experiment.read_forecast("arima"), [(row.product_id, row.tn) for row in rows]
    )
    assert not (tmp_path / "replaced").exists()


def test_resume_fits_only_pending_products_regardless_of_chunk_count(
    spark, tmp_path, monkeypatch
):
    def interrupt_on_second_chunk(model: str, chunk: int) -> None:
        if chunk == 2:
            raise InterruptedError

    series_df = spark.range(60).selectExpr("id AS product_id", "array(7D) AS history")
    targets_df = series_df.drop("history")
    run = Run(Experiment(spark, tmp_path), "trial", 201912, 2, [])
    with pytest.raises(InterruptedError):
        interrupted_run = replace(run, chunks=3, on_fitted=interrupt_on_second_chunk)
        run_passes(
            interrupted_run, series_df, run.checkpoint.work_list(targets_df), ["plain"]
        )
    assert (
        run.checkpoint.work_list(targets_df, restart=True).filter("pending").count()
        == 60
    )
    assert (
        replace(run, seed=1).checkpoint.work_list(targets_df).filter("pending").count()
        == 60
    )

    # Stub the model with a different value to distinguish new fits from checkpointed ones.
    monkeypatch.setattr(
        per_series,
        "auto_arima",
        lambda batch, **_: {"forecast": [[9.0, 9.0]] * batch.shape[1]},
    )
    actual = run_passes(
        run, series_df, run.checkpoint.work_list(targets_df), ["plain"]
    ).select("product_id", "tn", "run")
    in_first_chunk = "pmod(xxhash64(product_id), 3) = 0"
    assert_same_rows(
        actual,
        targets_df.selectExpr(
            "product_id", f"IF({in_first_chunk}, 7D, 9D)", f"IF({in_first_chunk}, 1, 2)"
        ),
    )


def test_checkpoint_ignores_partial_chunks_and_resets_on_restart(spark, tmp_path):
    checkpoint = ForecastCheckpoint(spark, str(tmp_path))
    targets_df = spark.range(4).toDF("product_id")
    checkpoint.save(checkpoint.work_list(targets_df))
    checkpoint.add_chunk(
        targets_df.filter("product_id = 0").selectExpr("*", "1D AS tn")
    )
    with pytest.raises(PySparkException):
        checkpoint.add_chunk(
            targets_df.selectExpr(
                "*", "IF(product_id = 3, raise_error('stop'), 2D) AS tn"
            )
        )
    (chunks_dir,) = tmp_path.glob("chunks/*")
    targets_df.selectExpr("*", "3D AS tn").write.parquet(
        str(chunks_dir / "scratch-left-by-a-killed-run")
    )
    assert_same_rows(
        checkpoint.work_list(targets_df)
        .filter("NOT pending")
        .select("product_id", "tn"),
        [(0, 1.0)],
    )

    checkpoint.save(checkpoint.work_list(targets_df, restart=True))
    assert checkpoint.work_list(targets_df).filter("pending").count() == 4
