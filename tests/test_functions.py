"""Tests for the period, tonnage and text column expressions."""

import csv
import io
import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType

from tests.awkward import INF, NAN
from tonnecast.functions import periods, text, tonnes


def evaluate(spark, expression, values, data_type):
    df = spark.createDataFrame(list(enumerate(values)), f"place int, x {data_type}")
    return [row[1] for row in sorted(df.select("place", expression).collect())]


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Kiritimati", "America/Asuncion"])
def test_month_to_date_returns_first_day_in_any_time_zone(spark, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    months = [201710, 100001, 999912, 201913, 201900, 0, -201905, 20190215, None]
    dates = evaluate(spark, periods.month_to_date("x"), months, "int")
    assert dates == [
        date(2017, 10, 1),
        date(1000, 1, 1),
        date(9999, 12, 1),
        *[None] * 6,
    ]


def test_month_parameters_shift_across_years():
    assert [periods.shift_month(201912, n) for n in (2, -10, -12, 0)] == [
        202002,
        201902,
        201812,
        201912,
    ]
    assert periods.validation_cutoffs(201912, 2, 2) == [201908, 201910]


@pytest.mark.parametrize("month", [201913, 201900, 20191, "201912", None])
def test_month_start_date_rejects_invalid_month(month):
    with pytest.raises(ValueError, match="YYYYMM"):
        periods.month_start_date(month)


def test_clip_non_negative_preserves_null_and_maps_nan_to_zero(spark):
    clipped = evaluate(
        spark,
        tonnes.clip_non_negative("x"),
        [-1.0, 0.0, 2.5, NAN, -INF, None],
        "double",
    )
    assert clipped == [0.0, 0.0, 2.5, 0.0, 0.0, None]


def test_is_finite_is_false_for_nan_and_infinity(spark):
    finite = evaluate(
        spark, tonnes.is_finite("x"), [-1e308, NAN, INF, -INF, None], "double"
    )
    assert finite == [True, False, False, False, None]


@pytest.mark.parametrize("partitions", [1, 7])
def test_exact_sum_has_no_rounding_error_at_five_decimals(spark, partitions):
    rng = random.Random(partitions)
    amounts = [Decimal(rng.randint(-(10**9), 10**9)).scaleb(-5) for _ in range(3000)]
    df = spark.createDataFrame([(float(amount),) for amount in amounts], "x double")
    assert df.repartition(partitions).agg(tonnes.exact_sum("x")).first()[0] == float(
        sum(amounts)
    )


@pytest.mark.parametrize("values", [[1e-9, 2e-12], [1e305, 1e305], [0.123456789, 7.0]])
def test_exact_sum_preserves_extreme_and_high_precision_values(spark, values):
    df = spark.createDataFrame([(value,) for value in values], "x double")
    assert df.agg(tonnes.exact_sum("x")).first()[0] == pytest.approx(
        sum(values), rel=1e-14, abs=0
    )


@pytest.mark.parametrize("separator", text.SEPARATORS)
def test_split_fields_round_trips_csv_writer_output(spark, separator):
    rng = random.Random(1)
    records = [
        [
            "".join(rng.choices('ab "\t,;|\\é', k=rng.randint(0, 4)))
            for _ in range(rng.randint(2, 5))
        ]
        for _ in range(400)
    ]
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=separator).writerows(records)
    fields = text.split_fields(F.col("x"), F.lit(separator))
    assert evaluate(spark, fields, buffer.getvalue().splitlines(), "string") == records


def test_split_fields_returns_null_for_malformed_quotes(spark):
    # Synthetic, deliberately malformed lines.
    lines = ['a,"b', 'a,b"', '"a"b,c', '"a" ,b', '"""']
    assert (
        evaluate(spark, text.split_fields(F.col("x"), F.lit(",")), lines, "string")
        == [None] * 5
    )


def test_parse_field_parses_numbers_strictly(spark):
    fields = [
        "-07",
        "1.5",
        "2E-1",
        "2147483648",
        "1e999",
        " 1",
        "1\n",
        "+1",
        "1,5",
        "NaN",
        "1d",
        "",
    ]
    as_double = evaluate(
        spark, text.parse_field(F.col("x"), DoubleType()), fields, "string"
    )
    as_integer = evaluate(
        spark, text.parse_field(F.col("x"), IntegerType()), fields, "string"
    )
    assert as_double == [-7.0, 1.5, 0.2, 2147483648.0, *[None] * 8]
    assert as_integer == [-7, *[None] * 11]
