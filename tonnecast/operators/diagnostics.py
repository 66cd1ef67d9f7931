"""Diagnostic tests for a fitted lag regression: significance, residual normality and multicollinearity.

Tail probabilities are computed in log space, since they underflow double precision on large samples.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonnecast.operators.joins import lookup_join
from tonnecast.operators.lags import LABEL
from tonnecast.operators.regression import FEATURES, TERMS, prediction

STATISTICS = ("f", "jarque_bera", "omnibus", "condition_number")

# Z-scores for skewness and kurtosis, following D'Agostino (1970) and Anscombe and Glynn (1983).
# Each step may reference columns computed in earlier steps.
_NORMALITY_Z_SCORE_SQL = (
    {
        "skew_scaled": "skew * sqrt((n + 1) * (n + 3) / (6 * (n - 2)))",
        "w2": "sqrt(6 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9)) - 2) - 1",
        "excess_scaled": "(excess + 6 / (n + 1)) * (n + 1) * sqrt((n + 3) * (n + 5) / (24 * n * (n - 2) * (n - 3)))",
        "lean": "6 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))",
    },
    {"freedom": "6 + 8 / lean * (2 / lean + sqrt(1 + 4 / (lean * lean)))"},
    {
        "z_skew": "asinh(skew_scaled * sqrt((w2 - 1) / 2)) / sqrt(ln(w2) / 2)",
        "z_excess": "(1 - 2 / (9 * freedom) - cbrt(try_divide(1 - 2 / freedom, "
        "1 + excess_scaled * sqrt(2 / (freedom - 4))))) * sqrt(4.5 * freedom)",
    },
)


def _log_f_tail_sql(unexplained_ratio: str, half_dof: str) -> str:
    """Build SQL for the log of the F-test p-value, which is a finite sum for an even number of features."""
    series = "1"
    for term in range(len(FEATURES) // 2 - 1, 0, -1):
        series = f"1 + ({half_dof} + {term - 1}) / {term} * (1 - {unexplained_ratio}) * ({series})"
    return f"{half_dof} * ln({unexplained_ratio}) + ln({series})"


def run_diagnostic_tests(train: DataFrame, fits: DataFrame, by: str) -> DataFrame:
    """Return ``value``, ``p_value`` and ``log10_p`` per ``statistic`` for each materialized, unique fit with SSR > 0."""
    valid_fits = fits.filter("ssr > 0")
    with_models = lookup_join(train, valid_fits.select(by, "coefs"), [by], "product_id")
    residuals = with_models.select(by, (F.col(LABEL) - prediction()).alias("residual"))
    moments = residuals.groupBy(by).agg(
        F.skewness("residual").alias("skew"), F.kurtosis("residual").alias("excess")
    )
    stats = moments.join(valid_fits, by).withColumn(
        "n", F.col("n_train").cast("double")
    )
    for step in _NORMALITY_Z_SCORE_SQL:
        stats = stats.withColumns({name: F.expr(sql) for name, sql in step.items()})

    residual_dof = f"(n - {len(TERMS)})"
    chi_squared = [
        "n / 6 * (skew * skew + excess * excess / 4)",
        "z_skew * z_skew + z_excess * z_excess",
    ]
    tests = [
        (
            f"(sst - ssr) / {len(FEATURES)} / (ssr / {residual_dof})",
            _log_f_tail_sql("(ssr / sst)", f"({residual_dof} / 2)"),
        ),
        *((value, f"-({value}) / 2") for value in chi_squared),
        ("condition", "double(NULL)"),
    ]
    stack_args = ", ".join(
        f"'{name}', {value}, {log_p}" for name, (value, log_p) in zip(STATISTICS, tests)
    )
    stacked = stats.selectExpr(
        by, f"stack({len(tests)}, {stack_args}) AS (statistic, value, log_p)"
    )
    return stacked.selectExpr(
        by,
        "statistic",
        "value",
        "round(exp(log_p), 3) AS p_value",
        "log_p / ln(10) AS log10_p",
    )
