"""Helpers for building small tables and comparing results."""

import math
import statistics
from collections import defaultdict
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tonnecast.functions.periods import shift_month
from tonnecast.plans.inputs_sql import SERIES
from tonnecast.sources.tables import SCHEMAS

_SQL_TYPES = {"int": "INTEGER", "string": "VARCHAR", "timestamp_ntz": "TIMESTAMP"}


def make_sale_row(periodo, product_id, tn, customer_id=1) -> tuple:
    return periodo, customer_id, product_id, 0, 1, tn, tn


def make_monthly_sales(
    product_id: int, values: Sequence, last: int = 201912
) -> list[tuple]:
    """Build sales rows for consecutive months ending in ``last``, skipping months whose value is None."""
    months = (
        shift_month(last, index + 1 - len(values)) for index in range(len(values))
    )
    return [
        make_sale_row(month, product_id, float(tn))
        for month, tn in zip(months, values)
        if tn is not None
    ]


def add_rows(folder: Path | str, table_name: str, rows: Iterable[tuple]) -> None:
    """Append rows to an input table as a new Parquet part file."""
    schema = SCHEMAS[table_name]
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path = table_dir / f"part-{len(list(table_dir.iterdir())):05d}.parquet"
    # Write to a temporary file and rename it so a streaming reader never sees a partial file.
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), table_dir / "_draft"
    )
    (table_dir / "_draft").rename(path)


def write_tables(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write all input tables to ``folder`` and return its path. Tables not provided are empty."""
    for table_name in SCHEMAS:
        add_rows(folder, table_name, tables.get(table_name, []))
    return str(folder)


def _execute(data_dir: str, sql: str):
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        source = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{source}')"
        )
    return connection.execute(sql)


def sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return _execute(data_dir, sql).fetchall()


def target_series(data_dir: str) -> dict[int, dict[int, float]]:
    """Return each target product's tonnes by YYYYMM month, in order, including months after the forecast origin."""
    month_expr = "year(period) * 100 + month(period)"
    sql = f"WITH {SERIES} SELECT product_id, {month_expr}, tn FROM whole_series ORDER BY 1, 2"
    series = defaultdict(dict)
    for product, periodo, tn in sql_rows(data_dir, sql):
        series[product][periodo] = tn
    return dict(series)


def values_through_month(
    tonnes_by_month: dict[int, float], last: int = 201912
) -> list[float]:
    return [tn for month, tn in tonnes_by_month.items() if month <= last]


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [
        repr(round(value, 6) + 0.0) for value in row if isinstance(value, float)
    ]


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that two DataFrames or lists of rows are equal as multisets."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for left, right in zip(actual, expected):
        pairs = zip(left, right, strict=True)
        assert all(
            _values_match(*pair, tolerance) for pair in pairs
        ), f"found {left}, expected {right}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match the result of running ``sql`` in DuckDB."""
    cursor = _execute(data_dir, sql)
    columns = [
        (name, _SQL_TYPES.get(dtype, dtype.upper())) for name, dtype in result_df.dtypes
    ]
    expected_columns = [(name, str(dtype)) for name, dtype, *_ in cursor.description]
    assert columns == expected_columns, f"found {columns}, expected {expected_columns}"
    assert_same_rows(result_df, cursor.fetchall())


def snapshot_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time of every file under ``folder``, which must contain at least one file."""
    mtimes = {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }
    assert mtimes, f"nothing in {folder}"
    return mtimes


def error_relative_to_naive(forecast: dict[int, float], data_dir: str) -> float:
    """Return the median relative error for February 2020, divided by that of the naive last-value forecast."""
    series = target_series(data_dir)
    sold_products = [
        product
        for product, tn in forecast.items()
        if tn is not None and series[product].get(202002, 0) > 0
    ]
    assert len(sold_products) >= 300

    def median_error(predict) -> float:
        return statistics.median(
            abs(predict(product) / series[product][202002] - 1)
            for product in sold_products
        )

    return median_error(forecast.get) / median_error(
        lambda product: values_through_month(series[product])[-1]
    )
