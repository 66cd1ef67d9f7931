"""Tests for the physical plan properties that the jobs need in order to scale."""

import re

import pytest

from tonnecast.operators import quality, shares
from tonnecast.plans import (
    baselines,
    exploration,
    features,
    ingestion,
    products,
    submissions,
    validation,
)
from tonnecast.session import materialize
from tonnecast.sources.experiment import Experiment
from tonnecast.sources.versioned import VersionedTable

pytestmark = pytest.mark.usefixtures("as_if_large")


def final_plan(df) -> str:
    """Run the query and return its executed plan, without the initial plans that AQE also prints."""
    df.collect()
    plan_lines, initial_plan_indent = [], None
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        indent = len(re.match("[ :]*", line)[0])
        if initial_plan_indent is None or indent <= initial_plan_indent:
            initial_plan_indent = indent if "== Initial Plan ==" in line else None
            plan_lines.append(line)
    return "\n".join(plan_lines)


@pytest.mark.parametrize(
    "job",
    [
        ingestion.validate_sales,
        exploration.sales_trend,
        exploration.product_trends,
        exploration.top_customers,
        exploration.bottom_customers,
        products.basket_series,
        products.seasonality_profile,
        products.launch_curves,
        products.launch_shape_by_category,
        features.calendar_lag_matrix,
        features.noisy_panel,
        baselines.forecast_seasonal_naive,
        validation.backtest_baselines,
        validation.baseline_leaderboard,
        submissions.score_submissions,
    ],
)
def test_reports_scan_sales_once_without_python_udfs_or_cross_joins(
    spark, configure, sample_data, job
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = final_plan(job(spark, sample_data))
    assert not re.search("Python|InPandas|InArrow|CartesianProduct|NestedLoop", plan)
    assert len(re.findall("FileScan.*sell_in", plan)) == 1


def test_scan_pushes_down_month_filter_and_prunes_columns(
    spark, configure, sample_data
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    [scan] = re.findall(
        "FileScan.*sell_in.*", final_plan(exploration.top_customers(spark, sample_data))
    )
    assert (
        "GreaterThanOrEqual(periodo,201901)" in scan
        and "LessThanOrEqual(periodo,201912)" in scan
    )
    assert "ReadSchema: struct<periodo:int,customer_id:bigint,tn:double>" in scan


def test_target_join_grid_and_lags_share_one_panel_shuffle(spark, sample_data):
    plan = final_plan(features.calendar_lag_matrix(spark, sample_data))
    # One shuffle each for the partial sums, the panel, and the target list.
    assert plan.count("Exchange hashpartitioning") == 3


def test_active_customers_are_sketched_per_category_in_one_sales_scan(
    spark, configure, sample_data
):
    configure(
        {
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.autoBroadcastJoinThreshold": "1m",
        }
    )
    plan = final_plan(products.approx_active_customers(spark, sample_data))
    assert not re.search("Python|InPandas|InArrow|CartesianProduct|NestedLoop", plan)
    assert len(re.findall("FileScan.*sell_in", plan)) == 1
    [keys] = re.findall(r"keys=\[(.*?)\], functions=\[partial_hll_sketch_agg", plan)
    assert (
        re.findall(r"(\w+)#", keys) == ["cat3", "period"]
        and "hashpartitioning(product_id" not in plan
    )


def test_validation_shuffles_only_key_columns_of_full_fact_table(
    spark, configure, sample_data, monkeypatch
):
    configure(
        {
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.autoBroadcastJoinThreshold": "1m",
        }
    )
    materialized_dfs = []
    monkeypatch.setattr(
        quality,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    second_pass_plan = final_plan(ingestion.validate_sales(spark, sample_data))
    shuffles = re.findall(
        r"Exchange hashpartitioning\((.*?)\)", final_plan(*materialized_dfs)
    )
    [keys] = [keys for keys in shuffles if "periodo" in keys]
    assert re.findall(r"(\w+)#", keys) == ["periodo", "customer_id", "product_id"]
    # Full rows are shuffled only after a broadcast semi join on the duplicate keys has filtered them.
    assert re.search(
        r"BroadcastHashJoin.*LeftSemi((?!Exchange)[\s\S])*FileScan.*sell_in",
        second_pass_plan,
    )


def test_exploration_job_scans_raw_sales_once_and_prunes_year_partitions(
    spark, configure, sample_data, tmp_path, monkeypatch
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plans = []
    original_replace = VersionedTable.replace

    def record_plan_and_replace(table, df):
        plans.append(final_plan(df))
        return original_replace(table, df)

    monkeypatch.setattr(VersionedTable, "replace", record_plan_and_replace)
    plans.append(final_plan(exploration.exploration_job(spark, sample_data, tmp_path)))
    assert len(re.findall("FileScan.*sell_in", "\n".join(plans))) == 1

    totals_df = shares.compute_report_totals(
        Experiment(spark, tmp_path).table("sales", ["sales_year"]).read(), 2019
    )
    report_year_scan, other_years_scan = sorted(
        re.findall("FileScan.*", final_plan(totals_df)), key=lambda scan: "NOT" in scan
    )
    assert re.search(r"PartitionFilters: \[.*sales_year#\d+ = 2019", report_year_scan)
    assert "ReadSchema: struct<period:date,tn:double>" in other_years_scan
