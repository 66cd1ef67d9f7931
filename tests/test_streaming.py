"""Tests that streaming results are independent of arrival order, micro-batch boundaries and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests import awkward
from tests.support import (
    add_rows,
    assert_matches_sql,
    assert_same_rows,
    make_sale_row,
    snapshot_mtimes,
    sql_rows,
    write_tables,
)
from tonnecast.plans import ingestion_sql, maintenance_sql
from tonnecast.session import get_shared_folder
from tonnecast.sources.experiment import Experiment
from tonnecast.sources.tables import SCHEMAS
from tonnecast.sources.versioned import VersionedTable
from tonnecast.streaming import batches, deliveries, results_sql, sales


def fail_after_batch_write(monkeypatch, module, failing_batch_id: int) -> None:
    """Make the stream fail after a micro-batch is written but before Spark commits it to the checkpoint."""

    def process_stream(stream, experiment, name, handler, poll_seconds):
        def failing_handler(batch_df, batch_id):
            handler(batch_df, batch_id)
            if batch_id == failing_batch_id:
                raise InterruptedError

        batches.process_stream(stream, experiment, name, failing_handler, poll_seconds)

    monkeypatch.setattr(module, "process_stream", process_stream)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (sales.stream_monthly_panel, maintenance_sql.MONTHLY_PANEL),
        (sales.stream_naive_forecasts, results_sql.LATEST_FORECASTS),
        (sales.stream_submission_scores, results_sql.RUNNING_SCORES),
    ],
    ids=["panel", "forecasts", "scores"],
)
def test_sales_are_counted_exactly_once_across_restarts_and_late_files(
    spark, tmp_path, monkeypatch, job, sql
):
    tables = awkward.build_edge_case_tables()
    output = tmp_path / "output"
    rows = tables["sell_in"]
    data = write_tables(tmp_path / "data", **tables | {"sell_in": rows[0::3]})
    add_rows(data, "sell_in", rows[1::3])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        fail_after_batch_write(patch, sales, 1)
        job(spark, data, output, files_per_batch=1)

    add_rows(data, "sell_in", rows[2::3])
    assert_matches_sql(job(spark, data, output, files_per_batch=1), data, sql)
    assert_matches_sql(job(spark, data, output), data, sql)


def test_late_row_rewrites_only_its_month_partition(spark, tmp_path):
    data = write_tables(
        tmp_path / "data",
        sell_in=[make_sale_row(201701, 1, 1.0), make_sale_row(201912, 1, 2.0)],
    )
    sales.stream_monthly_panel(spark, data, tmp_path)
    december_mtimes = snapshot_mtimes(tmp_path / "live_panel" / "period=2019-12-01")
    add_rows(data, "sell_in", [make_sale_row(201701, 1, 5.0)])
    assert_matches_sql(
        sales.stream_monthly_panel(spark, data, tmp_path),
        data,
        maintenance_sql.MONTHLY_PANEL,
    )
    assert (
        snapshot_mtimes(tmp_path / "live_panel" / "period=2019-12-01")
        == december_mtimes
    )


def test_batch_rewrites_only_affected_panel_partition_and_forecast_buckets(
    spark, tmp_path
):
    rows = [
        make_sale_row(month, product, 1.0)
        for product in range(100)
        for month in (201701, 201911, 201912)
    ]
    data = write_tables(
        tmp_path / "data", sell_in=rows, forecast_targets=zip(range(100))
    )
    output = tmp_path / "output"
    sales.stream_naive_forecasts(spark, data, output, buckets=4)
    for month, products, n_buckets in ((202001, [7], 1), (201911, range(100), 4)):
        paths_before = set(output.glob("live_*/*=*/version=*"))
        add_rows(
            data,
            "sell_in",
            [make_sale_row(month, product, 5.0) for product in products],
        )
        forecasts_df = sales.stream_naive_forecasts(spark, data, output, buckets=4)
        assert_matches_sql(forecasts_df, data, results_sql.LATEST_FORECASTS)
        *buckets, period = sorted(
            path.parent.name
            for path in set(output.glob("live_*/*=*/version=*")) - paths_before
        )
        assert (len(buckets), period) == (
            n_buckets,
            f"period={month // 100}-{month % 100:02d}-01",
        )


def test_polling_stream_processes_new_files_until_stopped(spark, tmp_path):
    data = write_tables(tmp_path / "data", sell_in=[make_sale_row(201912, 1, 2.0)])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            sales.stream_monthly_panel, spark, data, tmp_path, poll_seconds=1
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            query.processAllAvailable()
            add_rows(data, "sell_in", [make_sale_row(201912, 1, 3.0)])
            query.processAllAvailable()
        finally:
            query.stop()
    assert_same_rows(future.result(), [(1, date(2019, 12, 1), 5.0, 2)])


def test_stream_reads_sales_partitioned_by_month(spark, tmp_path):
    sales_df = spark.createDataFrame(
        [make_sale_row(201911, 1, 1.0), make_sale_row(201912, 1, 2.0)],
        SCHEMAS["sell_in"],
    )
    sales_df.write.partitionBy("periodo").parquet(str(tmp_path / "sell_in.parquet"))
    expected = [(1, date(2019, 11, 1), 1.0, 1), (1, date(2019, 12, 1), 2.0, 1)]
    assert_same_rows(sales.stream_monthly_panel(spark, tmp_path), expected)


def test_lines_are_ingested_exactly_once_regardless_of_header_arrival_order(
    spark, tmp_path, monkeypatch
):
    lines = awkward.build_edge_case_tables()["landed_lines"]
    output = tmp_path / "output"
    headers = [line for line in lines if line[1] == 1]
    body = [line for line in lines if line[1] > 1]
    data = write_tables(tmp_path / "data", landed_lines=body[0::3])
    assert_matches_sql(
        deliveries.stream_sales_files(spark, data, output),
        data,
        results_sql.SALES_FILE_TOTALS,
    )

    add_rows(data, "landed_lines", body[1::3] + headers)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        fail_after_batch_write(patch, deliveries, 1)
        deliveries.stream_sales_files(spark, data, output)
    add_rows(data, "landed_lines", body[2::3])
    assert_matches_sql(
        deliveries.stream_sales_files(spark, data, output),
        data,
        results_sql.SALES_FILE_TOTALS,
    )

    stored_df = deliveries.SalesLineStore(Experiment(spark, output)).read()
    accepted_df = stored_df.filter("outcome = 'accepted'").select(
        "file_name", "line_no", *SCHEMAS["sell_in"].names
    )
    rejected_df = stored_df.filter(
        "outcome = 'quarantine' OR file_name = 'headless.txt'"
    )
    assert_same_rows(accepted_df, sql_rows(data, ingestion_sql.ACCEPTED_SALES_LINES))
    assert_same_rows(
        rejected_df.select("file_name", "line_no", "line_text", "reason"),
        sql_rows(data, ingestion_sql.QUARANTINED_SALES_LINES),
    )


def test_batch_cost_does_not_grow_with_ingestion_history(spark, tmp_path, monkeypatch):
    header = "\t".join(SCHEMAS["sell_in"].names)
    line = "201901\t1\t1\t0\t1\t2.0\t2.0"
    data = write_tables(tmp_path / "data", landed_lines=[("a", 1, "sell_in", header)])
    output = tmp_path / "output"
    for line_no in range(2, 6):
        add_rows(data, "landed_lines", [("a", line_no, "sell_in", line)])
    folder_counts = []
    original_load = VersionedTable._load

    def load_spy(table, record):
        folder_counts.append(len(record["folders"]))
        return original_load(table, record)

    monkeypatch.setattr(VersionedTable, "_load", load_spy)
    scratch_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    paths_before = set(scratch_dir.iterdir())
    assert_same_rows(
        deliveries.stream_sales_files(spark, data, output, files_per_batch=1),
        [("a", 4, 0, 8.0)],
    )
    assert max(folder_counts) == 1 and set(scratch_dir.iterdir()) == paths_before
    assert len(list(output.glob("*_open/bucket=*/version=*"))) <= 2


def test_failure_between_batch_writes_creates_no_duplicates(
    spark, awkward_data, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(VersionedTable, "replace_partitions", None)
        deliveries.stream_sales_files(spark, awkward_data, tmp_path)
    mtimes_before = snapshot_mtimes(tmp_path / "live_sales_lines")
    resumed_df = deliveries.stream_sales_files(spark, awkward_data, tmp_path)
    assert_matches_sql(resumed_df, awkward_data, results_sql.SALES_FILE_TOTALS)
    assert snapshot_mtimes(tmp_path / "live_sales_lines") == mtimes_before
