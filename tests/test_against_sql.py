"""Tests that every job expressible in SQL matches its reference query on typical and edge-case data."""

import pytest

from tests.support import assert_matches_sql
from tonnecast.plans import (
    baselines,
    baselines_sql,
    experiments,
    experiments_sql,
    exploration,
    exploration_sql,
    features,
    features_sql,
    ingestion,
    ingestion_sql,
    maintenance,
    maintenance_sql,
    products,
    products_sql,
    regression,
    regression_sql,
    scripts,
    scripts_sql,
    stored_panel,
    stored_panel_sql,
    submissions,
    submissions_sql,
    validation,
    validation_sql,
)
from tonnecast.streaming import deliveries, results_sql, sales

JOBS = [
    (ingestion.parse_sales_files, ingestion_sql.ACCEPTED_SALES_LINES),
    (ingestion.quarantine_sales_lines, ingestion_sql.QUARANTINED_SALES_LINES),
    (ingestion.parse_catalog_files, ingestion_sql.ACCEPTED_CATALOG_LINES),
    (ingestion.parse_stock_files, ingestion_sql.ACCEPTED_STOCK_LINES),
    (ingestion.parse_target_files, ingestion_sql.LISTED_TARGETS),
    (ingestion.detect_file_schemas, ingestion_sql.FILE_SCHEMAS),
    (ingestion.load_sales_table, ingestion_sql.LOADED_SALES),
    (ingestion.validate_sales, ingestion_sql.SALES_QUALITY_ISSUES),
    (maintenance.monthly_panel, maintenance_sql.MONTHLY_PANEL),
    (maintenance.restrict_panel_in_place, maintenance_sql.PANEL_SIZES),
    (maintenance.merge_forecast_updates, maintenance_sql.UPDATED_FORECASTS),
    (maintenance.store_runs_by_experiment, maintenance_sql.STORED_RUNS),
    (maintenance.load_checkpoint, maintenance_sql.WORK_LISTS),
    (scripts.sql_exploration_job, scripts_sql.CATEGORY_SHARES),
    (scripts.sql_forecast_job, scripts_sql.DRIFT_FORECASTS),
    (scripts.sql_naive_job, scripts_sql.NAIVE_FORECASTS),
    (stored_panel.refreshed_panel_job, stored_panel_sql.CURRENT_PANEL),
    (exploration.exploration_job, exploration_sql.EXPLORATION_REPORT),
    (exploration.monthly_totals, exploration_sql.MONTHLY_TOTALS),
    (exploration.yearly_totals, exploration_sql.YEARLY_TOTALS),
    (exploration.sales_trend, exploration_sql.SALES_TREND),
    (exploration.product_trends, exploration_sql.PRODUCT_TRENDS),
    (exploration.panel_head, exploration_sql.PANEL_HEAD),
    (exploration.customer_series, exploration_sql.CUSTOMER_SERIES),
    (exploration.active_customers, exploration_sql.ACTIVE_CUSTOMERS),
    (exploration.customer_pareto, exploration_sql.CUSTOMER_PARETO),
    (exploration.product_pareto, exploration_sql.PRODUCT_PARETO),
    (exploration.top_customers, exploration_sql.TOP_CUSTOMERS),
    (exploration.bottom_customers, exploration_sql.BOTTOM_CUSTOMERS),
    (exploration.customer_concentration, exploration_sql.CUSTOMER_CONCENTRATION),
    (products.find_products, products_sql.PRODUCT_SEARCH_RESULTS),
    (products.labelled_product_series, products_sql.LABELLED_PRODUCT_SERIES),
    (products.basket_member_series, products_sql.BASKET_MEMBER_SERIES),
    (products.basket_series, products_sql.BASKET_SERIES),
    (products.seasonality_profile, products_sql.SEASONALITY_PROFILE),
    (products.launch_curves, products_sql.LAUNCH_CURVES),
    (products.launch_shape_by_category, products_sql.LAUNCH_SHAPE_BY_CATEGORY),
    (products.cannibalization, products_sql.CANNIBALIZATION),
    (products.discontinued_replacements, products_sql.DISCONTINUED_REPLACEMENTS),
    (features.series_coverage, features_sql.SERIES_COVERAGE),
    (features.regular_month_grid, features_sql.REGULAR_MONTH_GRID),
    (features.lag_matrix, features_sql.LAG_MATRIX),
    (features.calendar_lag_matrix, features_sql.CALENDAR_LAG_MATRIX),
    (baselines.naive_last_value_job, baselines_sql.LAST_VALUE_FORECAST),
    (baselines.naive_mean_job, baselines_sql.MEAN_FORECAST),
    (baselines.naive_same_month_job, baselines_sql.SAME_MONTH_FORECAST),
    (baselines.files_to_forecast_job, baselines_sql.FORECAST_FROM_FILES),
    (baselines.forecast_seasonal_naive, baselines_sql.SEASONAL_NAIVE_FORECAST),
    (baselines.forecast_customer_products, baselines_sql.CUSTOMER_PRODUCT_FORECASTS),
    (experiments.run_experiments, experiments_sql.BASELINE_EXPERIMENTS),
    (validation.backtest_baselines, validation_sql.BASELINE_BACKTEST),
    (validation.baseline_leaderboard, validation_sql.BASELINE_LEADERBOARD),
    (validation.forecast_quantiles, validation_sql.MEAN_FORECAST_QUANTILES),
    (validation.quantile_calibration, validation_sql.QUANTILE_CALIBRATION),
    (regression.regression_training_set, regression_sql.TRAINING_SET),
    (submissions.validate_submissions, submissions_sql.SUBMISSION_QUALITY_ISSUES),
    (submissions.complete_submissions, submissions_sql.COMPLETED_SUBMISSIONS),
    (submissions.score_submissions, submissions_sql.SUBMISSION_SCORES),
    (submissions.error_by_category, submissions_sql.ERROR_BY_CATEGORY),
    (deliveries.stream_sales_files, results_sql.SALES_FILE_TOTALS),
    (sales.stream_monthly_panel, maintenance_sql.MONTHLY_PANEL),
    (sales.stream_naive_forecasts, results_sql.LATEST_FORECASTS),
    (sales.stream_submission_scores, results_sql.RUNNING_SCORES),
]


@pytest.mark.parametrize(("job", "sql"), JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_job_matches_reference_sql(spark, any_data, job, sql):
    assert_matches_sql(job(spark, any_data), any_data, sql)
