"""Tests for SQL scripts over the loaded tables and the models they call."""

import gzip
from datetime import date

import pytest
from pyspark.errors import AnalysisException, PySparkException

from tests.support import (
    assert_same_rows,
    make_sale_row,
    make_monthly_sales,
    snapshot_mtimes,
    write_tables,
)
from tonnecast import cli
from tonnecast.plans import inputs, scripts
from tonnecast.sources.experiment import Experiment
from tonnecast.sources.tables import SCHEMAS
from tonnecast.sql.scripts import split_statements


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    rows = (
        make_monthly_sales(1, [10, None, 13, 16])
        + make_monthly_sales(2, [39])
        + make_monthly_sales(3, [20, 2])
        + make_monthly_sales(4, [50])
    )
    catalog = [
        (product, "Food", "Sauces", "Mayonesa", brand, 1, None)
        for product in (1, 2, 3, 4)
        for brand in "ab"
    ]
    return write_tables(
        tmp_path_factory.mktemp("sql"),
        sell_in=[
            *rows[::-1],
            make_sale_row(201913, 1, 5.0),
            make_sale_row(201912, 1, float("nan")),
            make_sale_row(202001, 1, 99.0, 2),
        ],
        forecast_targets=[(1,), (1,), (2,), (3,), (9,)],
        product_catalog=catalog,
    )


@pytest.fixture
def session(spark, data, tmp_path):
    models = {
        "oldest": lambda values, horizon: [values[0]] * horizon,
        "one_step": lambda values, horizon: [1.0],
    }
    return scripts.sql_session(Experiment(spark, tmp_path), data, models)


def test_split_statements_ignores_semicolons_in_quotes_and_comments():
    script = r"""SELECT ';', 'it\'s;', `a;b`, r'\'; -- don't; stop
        ;; /* nor; here */ SELECT /*+ MERGE(t) */ "--;" """
    assert split_statements(script) == [
        r"SELECT ';', 'it\'s;', `a;b`, r'\'",
        'SELECT /*+ MERGE(t) */ "--;"',
    ]


def test_sql_exploration_job_handles_tied_shares(spark, data):
    expected = [
        (1, 1, 39.0, 39.0, 78.0),
        (1, 2, 39.0, 39.0, 78.0),
        (1, 3, 22.0, 22.0, 100.0),
    ]
    assert_same_rows(scripts.sql_exploration_job(spark, data), expected)


def test_sql_forecast_job_reports_row_counts_and_failures_and_writes_forecast(
    spark, data, tmp_path
):
    result_df = scripts.sql_forecast_job(spark, data, tmp_path).select(
        "product_id", "step", "n_obs", "status", "tn"
    )
    expected_ok_rows = [
        (1, 1, 3, "ok", 19.0),
        (1, 2, 3, "ok", 22.0),
        (3, 1, 2, "ok", -16.0),
        (3, 2, 2, "ok", -34.0),
    ]
    assert_same_rows(
        result_df,
        [*expected_ok_rows, (2, 1, 1, "failed", None), (2, 2, 1, "failed", None)],
    )
    experiment = Experiment(spark, tmp_path)
    assert_same_rows(
        experiment.read_forecast("sql_forecast"), [(1, 22.0), (2, None), (3, -34.0)]
    )
    assert experiment.read_report("series_rows") == {"before": 7, "after": 6}
    assert experiment.read_report("sql_forecast_failures")["failed"] == 1


def test_comma_join_is_planned_as_equi_join_and_matches_semi_join(spark, data, session):
    aggregate_sql, filter_sql = split_statements(scripts.TARGET_SERIES)
    session.run(aggregate_sql, {"through": 201912})
    plan = session.run("EXPLAIN " + filter_sql.partition(" AS\n")[2]).first().plan
    assert "Inner" in plan and "Cartesian" not in plan and "NestedLoop" not in plan
    result_df = session.run(
        f"{filter_sql}; SELECT product_id, month_to_date(periodo), tn FROM monthly_sales"
    )
    assert_same_rows(result_df, inputs.target_panel(spark, data))


def test_table_replacement_is_explicit_and_atomic(spark, data, session):
    session.run("CREATE TABLE t AS SELECT :n AS n; INSERT INTO t VALUES (2)", {"n": 1})
    session.run("create or replace table t as(select n * 10 n from t)")
    with pytest.raises(ValueError, match="already") as exc_info:
        session.run("SELECT 1; CREATE TABLE t AS SELECT 0 AS n")
    assert exc_info.value.__notes__ == [
        "in statement 2 of the script: CREATE TABLE t AS SELECT 0 AS n"
    ]
    with pytest.raises(PySparkException):
        session.run("CREATE OR REPLACE TABLE t AS SELECT n DIV (n - 20) AS n FROM t")
    assert_same_rows(session.run("SELECT * FROM t"), [(10,), (20,)])
    assert (
        not spark.catalog.tableExists("t")
        and spark.table(f"{session.database}.t").count() == 2
    )


def test_script_cannot_write_to_inputs_or_outside_output_directory(
    data, session, tmp_path
):
    mtimes_before = snapshot_mtimes(tmp_path / data)
    with pytest.raises(AnalysisException):
        session.run("INSERT OVERWRITE forecast_targets VALUES (5)")
    with pytest.raises(ValueError, match="name of a file"):
        session.run("COPY forecast_targets TO '../targets.csv'")
    deduplicated_df = session.run(
        "CREATE OR REPLACE TABLE forecast_targets AS SELECT DISTINCT * FROM forecast_targets"
    )
    assert (
        deduplicated_df.count() == 4
        and snapshot_mtimes(tmp_path / data) == mtimes_before
    )


def test_model_udtf_takes_keys_order_value_and_horizon_from_query(session):
    query = """SELECT * FROM oldest(
        TABLE(SELECT * FROM sell_in WHERE product_id = 1 AND is_finite(tn)) PARTITION BY (customer_id, product_id)
        ORDER BY periodo DESC, horizon => 1, keys => 'customer_id, product_id', value => 'cust_request_tn')"""
    assert_same_rows(
        session.run(query),
        [(1, 1, 1, 4, "ok", 5.0, None), (2, 1, 1, 1, "ok", 99.0, None)],
    )
    short_forecast_df = session.run(
        "SELECT DISTINCT status FROM one_step(TABLE(sell_in) PARTITION BY product_id ORDER BY periodo)"
    )
    assert_same_rows(short_forecast_df, [("failed",)])


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (" WITH SINGLE PARTITION", "PARTITION BY"),
        (", horizon => 0", "positive"),
        (", keys => 'sku'", "lacks"),
    ],
)
def test_model_udtf_rejects_invalid_arguments(session, arguments, complaint):
    with pytest.raises(PySparkException, match=complaint):
        session.run(f"SELECT * FROM oldest(TABLE(sell_in){arguments})").collect()


def test_cli_runs_script_file(spark, data, tmp_path):
    (tmp_path / "ask.sql").write_text(
        """SELECT :label AS label, month_to_date(:month) AS period, clip_non_negative(tn) AS tn
        FROM line(
            TABLE(SELECT * FROM sell_in WHERE product_id = 3) PARTITION BY product_id ORDER BY periodo, horizon => 1)"""
    )
    path_args = [
        "--script-file",
        str(tmp_path / "ask.sql"),
        "--save-to",
        str(tmp_path / "out"),
    ]
    binding_args = [
        "--parameters",
        "label=it's",
        "month=202001",
        "--models",
        "line=tonnecast.models.drift:drift_forecast",
    ]
    cli.main(["run_sql", data, *path_args, *binding_args])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")), [("it's", date(2020, 1, 1), 0.0)]
    )


def test_delivered_file_is_reparsed_only_when_changed(spark, tmp_path):
    prices_path = tmp_path / "prices.txt"
    output_dir = tmp_path / "out"
    script = "SELECT sum(price) FROM prices WHERE array_contains(:ids, product_id)"

    def query_total_price(table_name: str = "Prices") -> float:
        kwargs = {
            "parameters": ["ids=[1, 3]"],
            "delivered": [f"{table_name}={prices_path}"],
        }
        return scripts.run_sql(
            spark, str(tmp_path), output_dir, script, **kwargs
        ).first()[0]

    prices_path.write_text("price;product_id\n1.5;1\n20;2\n3;3\n")
    assert query_total_price() == 4.5
    staged_mtimes = snapshot_mtimes(output_dir / "delivered_prices")
    assert (
        query_total_price() == 4.5
        and snapshot_mtimes(output_dir / "delivered_prices") == staged_mtimes
    )
    prices_path.write_text("product_id|price\n3|0.25\n")
    assert query_total_price() == 0.25
    with pytest.raises(ValueError, match="not a table name"):
        query_total_price("x/../../prices")


def test_sql_naive_job_writes_three_forecasts_from_delivered_files(
    spark, data, tmp_path
):
    sales = [
        make_sale_row(201806, 1, 90.0),
        make_sale_row(201807, 1, 2.0),
        make_sale_row(201906, 1, 3.0),
        make_sale_row(201906, 1, 3.0),
    ]
    sales += [
        make_sale_row(201907, 1, 90.0),
        make_sale_row(201901, 2, 5.0),
        make_sale_row(201806, 3, 7.0),
        make_sale_row(201906, 4, 8.0),
    ]
    lines = (
        "\t".join(map(str, row[::-1])) for row in [SCHEMAS["sell_in"].names, *sales]
    )
    (tmp_path / "sales.txt.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    delivered = [f"sell_in={tmp_path / 'sales.txt.gz'}"]
    result_df = scripts.sql_naive_job(
        spark, data, tmp_path / "out", origin=201906, horizon=1, delivered=delivered
    )
    assert_same_rows(result_df, [(1, 6.0, 4.0, 2.0), (2, None, 5.0, 5.0)])
    experiment = Experiment(spark, tmp_path / "out")
    assert_same_rows(experiment.read_forecast("naive_last"), [(1, 6.0)])
    assert_same_rows(experiment.read_forecast("naive_mean"), [(1, 4.0), (2, 5.0)])
    assert_same_rows(experiment.read_forecast("naive_same_month"), [(1, 2.0), (2, 5.0)])
    assert experiment.read_report("series_rows") == {"before": 6, "after": 5}
