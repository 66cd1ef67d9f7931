"""Tests for reports against hand-computed results, each covering a tie or a boundary condition."""

from datetime import date

from tests.support import (
    assert_same_rows,
    make_sale_row,
    make_monthly_sales,
    write_tables,
)
from tonnecast.plans import (
    exploration,
    features,
    ingestion,
    products,
    submissions,
    validation,
)
from tonnecast.sources.experiment import Experiment

NAN = float("nan")


def month(month_no: int, year: int = 2019) -> date:
    return date(year, month_no, 1)


def listed(
    category: str | None, *product_ids: int, description: str | None = None
) -> list[tuple]:
    return [
        (product, None, None, category, None, None, description)
        for product in product_ids
    ]


def test_seasonality_handles_tied_peaks_and_net_zero_category(spark, tmp_path):
    rows = [
        make_sale_row(201811, 1, 2.0),
        make_sale_row(201911, 1, 4.0),
        make_sale_row(201911, 2, 2.0),
        make_sale_row(201912, 2, 4.0),
    ]
    rows += [
        make_sale_row(201903, 1, 1.0),
        make_sale_row(201901, 3, 1.0),
        make_sale_row(201902, 3, -1.0),
    ]
    data = write_tables(
        tmp_path,
        sell_in=rows,
        product_catalog=listed("Tea", 1, 1, 2) + listed("tea", 3),
    )
    expected = [
        ("Tea", 11, 2, 4.0, 4 / 3, True, 1),
        ("Tea", 12, 1, 4.0, 4 / 3, True, 2),
        ("Tea", 3, 1, 1.0, 1 / 3, False, 5),
        ("tea", 1, 1, 1.0, None, True, 3),
        ("tea", 2, 1, -1.0, None, False, 4),
    ]
    assert_same_rows(products.seasonality_profile(spark, data), expected)


def test_launch_curves_allow_zero_sales_and_gaps_but_exclude_first_month_products(
    spark, tmp_path
):
    data = write_tables(
        tmp_path,
        sell_in=make_monthly_sales(1, [9] * 5, 201905)
        + make_monthly_sales(2, [0, 3, None, -1], 201905),
    )
    expected = [
        (2, 0, month(2), 0.0, 0.0),
        (2, 1, month(2), 3.0, 3.0),
        (2, 3, month(2), -1.0, 2.0),
    ]
    assert_same_rows(products.launch_curves(spark, data), expected)


def test_launch_shape_requires_twelve_elapsed_months(spark, tmp_path):
    rows = [
        make_sale_row(201801, 1, 9.0),
        make_sale_row(201812, 2, 2.0),
        make_sale_row(201912, 2, 50.0),
        make_sale_row(201902, 4, 70.0),
    ]
    rows += [make_sale_row(201901, 3, 4.0), make_sale_row(201912, 3, 2.0)]
    data = write_tables(
        tmp_path, sell_in=rows, product_catalog=listed("Tea", 1, 2, 3, 4)
    )
    expected = [("Tea", 0, 2, 3.0, 0.75), ("Tea", 11, 2, 1.0, 0.25)]
    expected += [("Tea", age, 2, 0.0, 0.0) for age in range(1, 11)]
    assert_same_rows(products.launch_shape_by_category(spark, data), expected)


def test_cannibalization_requires_three_months_before_and_after_launch(spark, tmp_path):
    series = {
        1: [6, 6, 6, 3, 3, 3],
        2: [3, None, None, None],
        3: [3, 3, 3],
        4: [6, None, None],
        5: [8, 8],
    }
    rows = [
        row
        for product, values in series.items()
        for row in make_monthly_sales(product, values, 201906)
    ]
    data = write_tables(tmp_path, sell_in=rows, product_catalog=listed("Tea", *series))
    expected = [
        ("Tea", month(4), 1, 6.0, 3.0, 2, 5.0),
        ("Tea", month(4), 2, 1.0, 0.0, 2, 5.0),
    ]
    assert_same_rows(products.cannibalization(spark, data), expected)


def test_replacement_is_nearest_launch_within_three_months_with_lowest_id_tiebreak(
    spark, tmp_path
):
    spans = {
        1: (1, 5),
        8: (4, 12),
        7: (6, 12),
        2: (1, 9),
        3: (1, 10),
        4: (1, 2),
        9: (6, 12),
        5: (1, 1),
    }
    rows = [
        make_sale_row(201900 + month_no, product, 1.0)
        for product, span in spans.items()
        for month_no in span
    ]
    data = write_tables(
        tmp_path,
        sell_in=rows,
        product_catalog=listed("Tea", 1, 2, 3, 7, 8) + listed("Jam", 4, 9),
    )
    expected = [
        (1, month(5), 7, month(6), 1),
        (2, month(9), 7, month(6), -3),
        (4, month(2), None, None, None),
        (5, month(1), None, None, None),
    ]
    assert_same_rows(products.discontinued_replacements(spark, data), expected)


def test_customer_concentration_handles_exact_half_share_and_net_negative_year(
    spark, tmp_path
):
    rows = [
        make_sale_row(201901, 1, 400.0, 0),
        make_sale_row(201901, 1, 77.0, None),
        make_sale_row(201812, 1, -1.0, 0),
    ]
    rows += [make_sale_row(201902, 1, 1.0, customer) for customer in range(1, 401)]
    expected = [(2019, 401, 800.0, 1, 37.5), (2018, 1, -1.0, None, None)]
    assert_same_rows(
        exploration.customer_concentration(spark, write_tables(tmp_path, sell_in=rows)),
        expected,
    )


def test_trends_regress_on_days_and_handle_constant_and_single_point_series(
    spark, tmp_path
):
    # These months start 0, 31 and 90 days after the Unix epoch.
    rows = (
        make_monthly_sales(1, [5, 36, None, 95], 197004)
        + make_monthly_sales(2, [2, 2, None, 2], 197004)
        + [make_sale_row(197002, 3, 4.0)]
    )
    data = write_tables(
        tmp_path,
        sell_in=[
            *rows,
            make_sale_row(197002, None, -4.0),
            make_sale_row(197003, 1, NAN),
        ],
    )
    by_product = [
        (1, 3, 1.0, 5.0, 1.0),
        (2, 3, 0.0, 2.0, None),
        (3, 1, None, None, None),
    ]
    assert_same_rows(exploration.product_trends(spark, data), by_product)
    overall = [
        (month(month_no, 1970), tn, tn, 1.0, 7.0, 1.0)
        for month_no, tn in ((1, 7.0), (2, 38.0), (4, 97.0))
    ]
    assert_same_rows(exploration.sales_trend(spark, data), overall)


def test_validate_sales_counts_overlapping_issues_and_null_or_nan_duplicates(
    spark, tmp_path
):
    rows = (
        [make_sale_row(201901, 1, 1.0)] * 2
        + [make_sale_row(201901, 1, -1.0)]
        + [make_sale_row(None, None, NAN, None)] * 3
    )
    data = write_tables(
        tmp_path,
        sell_in=[*rows, make_sale_row(201913, 2, -float("inf"))],
        product_catalog=listed(None, 1, 1),
    )
    assert dict(ingestion.validate_sales(spark, data).collect()) == {
        "all": 7,
        "null_period": 3,
        "null_customer": 3,
        "null_product": 3,
        "invalid_period": 1,
        "unknown_product": 1,
        "unusable_tn": 4,
        "negative_tn": 1,
        "repeated_row": 3,
        "repeated_key": 4,
    }


def test_submissions_are_validated_and_errors_computed_per_product(spark, tmp_path):
    runs = {
        "a": [(1, 12.0), (2, 8.0), (3, -1.0)],
        "A": [(1, 4.0), (1, 8.0), (1, NAN), (2, None), (9, 1.0)],
    }
    data = write_tables(
        tmp_path,
        sell_in=[
            make_sale_row(202002, 1, 10.0),
            make_sale_row(202002, 2, 10.0),
            make_sale_row(202001, 3, 5.0),
        ],
        forecast_targets=[(1,), (1,), (2,), (3,)],
        product_catalog=listed("Tea", 1, 2) + listed("Jam", 3),
        submitted_forecasts=[
            (product, name, "v", tn)
            for name, forecasts in runs.items()
            for product, tn in forecasts
        ],
    )
    validation_results = [
        ("a", "v", 3, 0, 0, 0, 0, 1, True),
        ("A", "v", 5, 1, 1, 1, 2, 0, False),
    ]
    assert_same_rows(submissions.validate_submissions(spark, data), validation_results)
    errors = [
        ("a", "v", "Tea", 2, 20.0, 20.0, 0.2),
        ("a", "v", "Jam", 1, -1.0, 0.0, None),
    ]
    errors += [("A", "v", "Tea", 1, 6.0, 10.0, 0.4)]
    assert_same_rows(submissions.error_by_category(spark, data), errors)


def test_schema_inference_handles_separator_tie_and_bigint_overflow(spark, tmp_path):
    # The malformed lines are synthetic test data.
    lines = [
        "\ufeffa;b,c,d;e\r",
        '9223372036854775807,9223372036854775808,""',
        "-1,,",
        "x,y",
        '"x,y,z',
    ]
    rows = [("f", line_no, "stocks", line) for line_no, line in enumerate(lines, 1)] + [
        ("headless", 2, "stocks", "1")
    ]
    expected = [
        ("f", 1, ",", "a;b", 2, "bigint"),
        ("f", 2, ",", "c", 1, "double"),
        ("f", 3, ",", "d;e", 0, "string"),
    ]
    assert_same_rows(
        ingestion.detect_file_schemas(spark, write_tables(tmp_path, landed_lines=rows)),
        expected,
    )


def test_stored_baskets_id_lists_and_selections_deduplicate_members(spark, tmp_path):
    data = write_tables(
        tmp_path / "data",
        sell_in=make_monthly_sales(1, [1, 2])
        + make_monthly_sales(2, [10])
        + make_monthly_sales(3, [100]),
        product_baskets=[(7, 1), (7, 1), (7, 2), (8, 2), (9, 4)],
        product_catalog=listed("Tea", 1, 1, 2, 4, description="green")
        + listed("tea ", 1, description="Zest"),
    )
    expected_baskets = [
        (7, month(11), 1.0, 1),
        (7, month(12), 12.0, 2),
        (8, month(12), 10.0, 1),
    ]
    assert_same_rows(products.basket_series(spark, data), expected_baskets)
    assert_same_rows(
        products.basket_series(spark, data, ids=[2, 3, 3]), [(0, month(12), 110.0, 2)]
    )
    matched_df = products.find_products(spark, data, ["tea "], ids=[2, 2, 3])
    assert_same_rows(
        matched_df.select("matched_by", "product_id"), [("category", 1), ("id", 2)]
    )

    expected = [
        ("Tea", 1, month(11), "Zest", 1.0, 1.0),
        ("Tea", 1, month(12), "Zest", 2.0, 12.0),
        ("Tea", 2, month(12), "green", 10.0, 12.0),
        ("list", 2, month(12), "green", 10.0, 110.0),
        ("list", 3, month(12), None, 100.0, 110.0),
    ]
    assert_same_rows(
        products.product_selection_report(
            spark, data, tmp_path, ["Tea", "Jam"], [2, 3, 3, 5]
        ),
        expected,
    )
    assert Experiment(spark, tmp_path).read_report("selection_catalog") == {
        "rows": {"Tea": 5, "Jam": 0, "list": 1}
    }


def test_calibration_counts_error_equal_to_threshold_as_covered(spark, tmp_path):
    # The mean is 10 at every cut-off. The scaled errors are -0.2, 0.4 and -0.2 at step 1, and 0.2 and -0.4 at step 2.
    data = write_tables(
        tmp_path,
        sell_in=make_monthly_sales(1, [10, 8, 12, 14, 6, 8], 202001),
        forecast_targets=[(1,)],
    )
    levels = range(10, 100, 10)
    expected = [(1, level, -0.2 if level <= 50 else 0.4, 1, 1.0) for level in levels]
    expected += [(2, level, -0.4 if level <= 50 else 0.2, 0, None) for level in levels]
    assert_same_rows(validation.quantile_calibration(spark, data), expected)


def test_series_coverage_counts_observations_in_origin_year(spark, tmp_path):
    data = write_tables(
        tmp_path, sell_in=make_monthly_sales(1, [1] * 24), forecast_targets=[(1,)]
    )
    row = features.series_coverage(spark, data, origin=201906).first()
    assert (row.n_obs, row.n_2019) == (18, 6)
