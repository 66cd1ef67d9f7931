"""Tests for bucketed catalog tables and the forecast jobs that read a stored panel."""

from datetime import date

import pytest
from pyspark.sql import DataFrame

from tests import awkward
from tests.support import (
    assert_same_rows,
    make_monthly_sales,
    snapshot_mtimes,
    target_series,
    write_tables,
)
from tests.test_regression import forecasts
from tonnecast import cli
from tonnecast.operators.lags import with_lags
from tonnecast.operators.panel import collect_histories, filter_by_keys
from tonnecast.plans import arima, automatic, baselines, inputs
from tonnecast.plans.stored_panel import refresh_panel, store_panel, stored_panel_job
from tonnecast.sources.catalog import (
    BucketSpec,
    register_table,
    save_table,
    get_table_location,
    unique_name,
)
from tonnecast.sources.experiment import Experiment


def count_exchanges(df: DataFrame) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange")


@pytest.fixture(scope="module")
def panel(spark, awkward_data) -> str:
    store_panel(
        spark, awkward_data, name=(table_name := unique_name("panel")), buckets=4
    )
    return table_name


@pytest.fixture(scope="module")
def without_sales(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("no_sales"),
        **awkward.build_edge_case_tables() | {"sell_in": []},
    )


def test_stored_panel_job_builds_four_forecasts_from_one_panel(
    spark, any_data, tmp_path
):
    series, expected = target_series(any_data), []
    for product, regression_forecast, _ in forecasts(series, any_data):
        tn_by_month = series[product]
        tn_2019 = [tn for month, tn in tn_by_month.items() if month // 100 == 2019]
        mean = sum(tn_2019) / len(tn_2019)
        expected.append(
            (
                product,
                tn_by_month.get(201912),
                mean,
                tn_by_month.get(201902, mean),
                float(regression_forecast),
            )
        )
    assert_same_rows(stored_panel_job(spark, any_data, tmp_path), expected, 1e-8)
    table_name = Experiment(spark, tmp_path).read_report("stored_panel")["table"]
    assert_same_rows(
        spark.sql(f"SELECT * FROM {table_name}"), inputs.product_panel(spark, any_data)
    )


@pytest.mark.usefixtures("as_if_large")
def test_bucketing_avoids_shuffles_for_lags_histories_and_target_join(
    spark, awkward_data, panel, tmp_path
):
    bucket_spec = BucketSpec(["product_id"], buckets=4)
    targets_df = save_table(
        inputs.targets(spark, awkward_data),
        unique_name("targets"),
        str(tmp_path),
        bucket_spec,
    )
    for df in (
        spark.table(panel),
        register_table(spark, unique_name("again"), get_table_location(spark, panel)),
    ):
        assert (
            count_exchanges(with_lags(filter_by_keys(df, targets_df)))
            == count_exchanges(collect_histories(df))
            == 0
        )
    for file_path in spark.table(panel).inputFiles():
        stored_rows = (
            spark.read.parquet(file_path).select("product_id", "period").collect()
        )
        assert stored_rows == sorted(stored_rows)


def test_save_table_requires_explicit_replace_and_preserves_existing_files(
    spark, tmp_path
):
    table_name = unique_name("numbers")
    managed_table = unique_name("managed")
    original_df = save_table(spark.range(3), table_name, str(tmp_path))
    mtimes_before = snapshot_mtimes(tmp_path)
    with pytest.raises(ValueError, match="already"):
        save_table(original_df, table_name, str(tmp_path))
    assert snapshot_mtimes(tmp_path) == mtimes_before
    save_table(
        spark.table(table_name).filter("id > 1"),
        table_name,
        str(tmp_path),
        replace=True,
    )
    assert (spark.table(table_name).count(), original_df.count()) == (1, 3)

    spark.range(1).write.saveAsTable(managed_table)
    for rejected_name, error_pattern in (
        (managed_table, "would delete"),
        ("a; DROP", "not a table name"),
    ):
        with pytest.raises(ValueError, match=error_pattern):
            save_table(original_df, rejected_name, str(tmp_path), replace=True)


@pytest.mark.parametrize(
    ("job", "options"),
    [
        (arima.arima_two_pass_job, {}),
        (automatic.auto_forecast_job, {"candidates": ["theta"]}),
    ],
)
def test_jobs_run_from_stored_panel_without_raw_sales(
    spark, awkward_data, without_sales, panel, job, options
):
    assert_same_rows(
        job(spark, inputs.WithPanel(without_sales, panel), **options),
        job(spark, awkward_data, **options),
    )


def test_cli_loads_panel_by_path(spark, awkward_data, without_sales, panel, tmp_path):
    cli.main(
        [
            "naive_mean_job",
            without_sales,
            "--panel",
            get_table_location(spark, panel),
            "--output",
            str(tmp_path),
        ]
    )
    forecast_df = Experiment(spark, tmp_path).read_forecast("naive_mean")
    assert_same_rows(forecast_df, baselines.naive_mean_job(spark, awkward_data))


def test_refresh_replaces_open_months_and_preserves_closed_months_and_bucketing(
    spark, tmp_path
):
    old_data = write_tables(
        tmp_path / "earlier",
        sell_in=make_monthly_sales(1, [1, 2, 3]) + make_monthly_sales(2, [4]),
    )
    new_data = write_tables(
        tmp_path / "later",
        sell_in=make_monthly_sales(1, [10, 20, 30, 40, 50], 202002)
        + make_monthly_sales(3, [6]),
    )
    table_name = unique_name("panel")
    output = tmp_path / "our panel"
    original_df = store_panel(spark, old_data, output, table_name, buckets=3)
    refreshed_df = refresh_panel(spark, new_data, output, through=202001)
    months = [date(2019, 10, 1), date(2019, 11, 1), date(2019, 12, 1), date(2020, 1, 1)]
    expected = [
        *((1, month, tn) for month, tn in zip(months, [1.0, 20.0, 30.0, 40.0])),
        (3, months[2], 6.0),
    ]
    assert_same_rows(spark.table(table_name), expected)
    assert count_exchanges(with_lags(refreshed_df)) == 0 and original_df.count() == 4

    # Simulate another application that has the path but no catalog entry.
    spark.sql(f"DROP TABLE {table_name}")
    cli.main(["refresh_panel", new_data, "--output", str(output), "--open-months", "0"])
    assert_same_rows(spark.table(table_name), [*expected, (1, date(2020, 2, 1), 50.0)])
    assert (
        Experiment(spark, output).read_report("stored_panel")["summed_from"] == 202002
    )


def test_refresh_backfills_empty_panel_and_rejects_table_name_conflict(
    spark, empty_data, awkward_data, tmp_path
):
    store_panel(spark, empty_data, tmp_path, table_name := unique_name("panel"))
    assert_same_rows(
        refresh_panel(spark, awkward_data, tmp_path),
        inputs.product_panel(spark, awkward_data),
    )
    save_table(spark.range(1), table_name, str(tmp_path / "elsewhere"), replace=True)
    with pytest.raises(ValueError, match="not the panel"):
        refresh_panel(spark, awkward_data, tmp_path)
