"""Tests for panels, naive forecasts and parsers against hand-computed results on small inputs."""

import math
from datetime import datetime

import pytest

from tests.support import (
    assert_same_rows,
    make_sale_row,
    make_monthly_sales,
    write_tables,
)
from tests.test_worked_reports import NAN, month
from tonnecast.plans import (
    baselines,
    experiments,
    exploration,
    features,
    ingestion,
    maintenance,
    products,
    regression,
    validation,
)

# Product 1 is a forecast target with gaps and two customers. Product 2 is not a target, and its sales net to zero.
SALES = [
    *(
        make_sale_row(periodo, 1, tn)
        for periodo, tn in [(201902, 2.0), (201908, 4.0), (201909, 6.0), (201910, 12.0)]
    ),
    *(
        make_sale_row(201912, 1, tn, customer)
        for tn, customer in [(4.0, 1), (4.0, 1), (8.0, 2)]
    ),
    *(
        make_sale_row(201912, 2, 0.5, 3),
        make_sale_row(201912, 2, -0.5, None),
        make_sale_row(202001, 1, 2.5, 4),
    ),
    *(
        make_sale_row(201913, 1, 9.0, 5),
        make_sale_row(201912, 1, NAN, 6),
        make_sale_row(201912, None, 1.0, 7),
    ),
]
FIRST_PRODUCT_SERIES = {
    month(2): 2.0,
    month(8): 4.0,
    month(9): 6.0,
    month(10): 12.0,
    month(12): 16.0,
    month(1, 2020): 2.5,
}

# Synthetic input files, including deliberately malformed lines.
RAW_FILES = {
    ("sales", "sell_in"): [
        "\ufefftn product_id periodo customer_id plan_precios_cuidados cust_request_qty cust_request_tn",
        "1.5e1 7 201903  0 2 -3\r",
        "5 7 201904 1 1 1 5",
        "1,5 7 201902 1 0 1 1",
        "1 7 201913 1 0 1 1",
        "1 7 201902",
    ],
    ("list", "targets"): ["product_id", "7", "007", "8 9", "product_id", ""],
    ("more", "targets"): ["5", "7\r", "-2"],
    ("items", "catalog"): [
        "cat1;cat2;cat3;brand;sku_size;descripcion;product_id",
        'A;;Tea;"x;""y""";big;d;7',
        "A;B;C;D;1;d;x",
    ],
    ("stock", "stocks"): [
        "stock_final|periodo|product_id",
        "-0.5|201901|7",
        "1|201901",
    ],
}


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    landed_lines = [
        (file_name, line_no, dataset, line.replace(" ", "\t"))
        for (file_name, dataset), lines in RAW_FILES.items()
        for line_no, line in enumerate(lines, 1)
    ]
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        sell_in=SALES,
        forecast_targets=[(1,), (1,), (9,)],
        product_catalog=[
            (1, "b", None, None, None, None, None),
            (1, "B", "", None, "x", 5, None),
        ],
        product_baskets=[(10, 2), (10, 2), (11, 2), (11, 9)],
        forecast_checkpoint=[(1, None), (2, 7.0), (2, 7.0), (9, None)],
        landed_lines=landed_lines,
    )


def test_aggregates_by_product_month_and_year(spark, data):
    panel = [
        *((1, period, tn) for period, tn in FIRST_PRODUCT_SERIES.items()),
        (2, month(12), 0.0),
    ]
    panel_with_counts = [(*row, n) for row, n in zip(panel, [1, 1, 1, 1, 3, 1, 2])]
    assert_same_rows(maintenance.monthly_panel(spark, data), panel_with_counts)
    assert_same_rows(
        exploration.panel_head(spark, data),
        [(n, *row) for n, row in enumerate(panel, 1)],
    )
    assert_same_rows(
        exploration.monthly_totals(spark, data),
        (FIRST_PRODUCT_SERIES | {month(12): 17.0}).items(),
    )
    assert_same_rows(
        exploration.yearly_totals(spark, data), [(2019, 41.0), (2020, 3.0)]
    )
    assert_same_rows(exploration.active_customers(spark, data), [(4,)])


def test_duplicate_keys_do_not_fan_out_labels_baskets_or_updates(spark, data):
    labelled = [
        *(
            (1, period, tn, "1, B, , x, 5")
            for period, tn in FIRST_PRODUCT_SERIES.items()
        ),
        (2, month(12), 0.0, None),
    ]
    assert_same_rows(products.labelled_product_series(spark, data), labelled)
    assert_same_rows(
        products.basket_member_series(spark, data),
        [(10, 2, month(12), 0.0), (11, 2, month(12), 0.0)],
    )
    updated = [(1, 2.0, True), (2, 7.0, False), (9, None, False)]
    assert_same_rows(maintenance.merge_forecast_updates(spark, data), updated)


def test_month_grid_has_null_zero_filled_and_forward_filled_gaps(spark, data):
    values = zip(
        range(2, 13),
        [2.0, *[None] * 5, 4.0, 6.0, 12.0, None, 16.0],
        [2.0] * 6 + [4.0, 6.0, 12.0, 12.0, 16.0],
    )
    expected = [
        (1, datetime(2019, month_no, 1), tn, tn or 0.0, tn_ffill)
        for month_no, tn, tn_ffill in values
    ]
    assert_same_rows(features.regular_month_grid(spark, data), expected)


def test_baseline_backtest_leaderboard_and_quantiles(spark, data):
    # At the August cut-off the last value is 4 and the mean is 3; at the October cut-off they are 12 and 6.
    cases = [(8, 1, 4.0, 3.0, 6.0), (8, 2, 4.0, 3.0, 12.0), (10, 2, 12.0, 6.0, 16.0)]
    backtest = [
        (model, 1, month(cutoff), step, month(cutoff + step), tn, actual)
        for cutoff, step, last, mean, actual in cases
        for model, tn in (("last", last), ("mean", mean), ("same_month", mean))
    ]
    assert_same_rows(validation.backtest_baselines(spark, data), backtest)
    mean_scores = (3, math.sqrt(190 / 3), 22 / 3, 22 / 34)
    leaderboard = [
        ("last", 3, math.sqrt(28), 14 / 3, 14 / 34, 1),
        ("mean", *mean_scores, 2),
        ("same_month", *mean_scores, 3),
    ]
    assert_same_rows(validation.baseline_leaderboard(spark, data), leaderboard)
    # The scaled errors are 1 at step 1, and 5/3 and 3 at step 2. At the forecast origin, mean and scale are both 8.
    quantiles = [
        (1, 1, month(1, 2020), 8.0, *[16.0] * 9),
        (1, 2, month(2, 2020), 8.0, *[64 / 3] * 5, *[32.0] * 4),
    ]
    assert_same_rows(validation.forecast_quantiles(spark, data), quantiles)


def test_naive_forecasts_by_customer_and_by_experiment(spark, data):
    assert_same_rows(
        baselines.forecast_customer_products(spark, data),
        [(1, 1, 8.0, 6.4, 2.0), (2, 1, 8.0, 8.0, 8.0)],
    )
    runs = [
        ("last", 1, month(2, 2020), 16.0),
        ("mean", 1, month(7), 2.0),
        ("same_month", 1, month(1, 2020), 6.0),
    ]
    assert_same_rows(experiments.run_experiments(spark, data), runs)


def test_parsers_map_fields_to_columns_by_header(spark, data):
    sales_rows = [
        ("sales", 2, 201903, None, 7, 0, 2, -3.0, 15.0),
        ("sales", 3, 201904, 1, 7, 1, 1, 5.0, 5.0),
    ]
    assert_same_rows(ingestion.parse_sales_files(spark, data), sales_rows)
    assert_same_rows(ingestion.parse_target_files(spark, data), [(7, 3, 2), (-2, 1, 1)])
    catalog_rows = [("items", 2, 7, "A", None, "Tea", 'x;"y"', None, "d")]
    assert_same_rows(ingestion.parse_catalog_files(spark, data), catalog_rows)
    assert_same_rows(
        ingestion.parse_stock_files(spark, data), [("stock", 2, 201901, 7, -0.5)]
    )
    assert_same_rows(baselines.files_to_forecast_job(spark, data), [(7, 10.0)])


def test_training_row_requires_twelve_lags_and_two_later_observations(spark, tmp_path):
    series = {
        1: [*range(1, 13), None, 20, 30],
        2: range(14),
        3: [*range(13), None, None],
        4: range(15),
    }
    data = write_tables(
        tmp_path,
        sell_in=[
            row
            for product, values in series.items()
            for row in make_monthly_sales(product, values, 201903)
        ],
        forecast_targets=zip(series),
        training_cohorts=[
            (1, "main"),
            (1, "main"),
            (2, "main"),
            (3, "main"),
            (4, "Main"),
        ],
    )
    assert_same_rows(
        regression.regression_training_set(spark, data),
        [(1, 30.0, *map(float, range(12, 0, -1)))],
    )
