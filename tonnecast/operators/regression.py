"""Pooled least-squares regression on the lag features of many series, with standard OLS diagnostics.

Fitting uses a tall-and-skinny QR factorization: each task reduces its rows to a small triangular R
factor, and the factors are merged. Unlike the normal equations, this stays accurate when a few
products are much larger than the rest, and reliably detects rank deficiency. Any number of models
can be fitted in one pass.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonnecast.defaults import HORIZON, LAGS, SEASON
from tonnecast.functions.periods import month_start_date, month_diff
from tonnecast.functions.tonnes import array_mean
from tonnecast.models.student import critical_t, two_sided_p_value
from tonnecast.operators.lags import LABEL, lag_names
from tonnecast.operators.panel import explode_cutoffs
from tonnecast.operators.ranking import squared_steps
from tonnecast.session import (
    materialize,
    register_package_pickle_by_value,
    create_local_dataframe,
)

FEATURES = lag_names()
TERMS = ["const", *FEATURES]
_COEFFICIENT_STATS = ("coef", "std_err", "t_value", "p_value", "ci_low", "ci_high")

# Relative floating-point tolerance for detecting linearly dependent columns and perfect fits.
_TOLERANCE = 1e-11


@dataclass(frozen=True)
class LinearFit:
    """A fitted linear model. Only ``n_train`` is set if the training data is too small or rank deficient."""

    n_train: int = 0
    coefs: list[float] | None = None
    # The diagonal of the inverse of X'X, and the residual and total sums of squares.
    variance_factors: list[float] | None = None
    ssr: float | None = None
    sst: float | None = None
    # The condition number of X: the ratio of its largest to its smallest singular value.
    condition: float | None = None


def build_regression_rows(
    panel: DataFrame, cutoffs: Sequence[int], horizon: int = HORIZON
) -> DataFrame:
    """Build and materialize lag feature rows, at most two per product and ``cutoff``.

    ``trains`` flags a complete row one year before the cutoff. ``latest`` flags a product's last row,
    which is also flagged ``predicts`` if it is in the cutoff month and has all lags. Each row includes
    the product's twelve-month mean, ``tn_mean``, and its ``actual`` ``horizon`` months after the cutoff.
    """
    sorted_history = F.sort_array(F.collect_list(F.struct("period", "tn"))).alias(
        "months"
    )
    prior_year_sql = f"add_months(cutoff, -{SEASON})"
    histories = explode_cutoffs(
        panel.groupBy("product_id").agg(sorted_history), cutoffs
    ).selectExpr(
        "product_id",
        "cutoff",
        "filter(months, m -> m.period <= cutoff).tn AS seen",
        f"filter(months, m -> m.period > {prior_year_sql} AND m.period <= cutoff).tn AS recent",
        f"get(filter(months, m -> m.period = add_months(cutoff, {horizon})).tn, 0) AS actual",
        f"int(array_position(months.period, {prior_year_sql})) - 1 AS anchor",
        "array_contains(months.period, cutoff) AS current",
    )
    # Indexing two positions per series is far cheaper than computing lags for every row in a window.
    positions = F.expr("explode(array_distinct(array(anchor, size(seen) - 1)))")
    rows = histories.withColumn("tn_mean", array_mean("recent")).withColumn(
        "at", positions
    )
    feature_rows = rows.selectExpr(
        "product_id",
        "cutoff",
        "actual",
        "tn_mean",
        f"at = anchor AND at >= {LAGS - 1} AND at + {horizon} < size(seen) AS trains",
        "at = size(seen) - 1 AND at >= 0 AS latest",
        f"at = size(seen) - 1 AND at >= {LAGS - 1} AND current AS predicts",
        f"get(seen, at + {horizon}) AS {LABEL}",
        *[f"get(seen, at - {lag}) AS {name}" for lag, name in enumerate(FEATURES)],
    )
    return materialize(feature_rows.where("trains OR latest"))


def build_calendar_lag_rows(
    panel: DataFrame, keys: Sequence[str], origin: int, horizon: int = HORIZON
) -> DataFrame:
    """Build calendar-based lag rows at ``origin`` and one year earlier, filling missing months with 0.

    A row is emitted only if the series has an observation in its lag window. The earlier rows are
    flagged ``trains`` and labeled with the value ``horizon`` months ahead.
    """
    if not 1 <= horizon <= SEASON:
        raise ValueError(
            f"the horizon must lie between 1 and {SEASON} months, got {horizon}"
        )
    age_months = month_diff(F.lit(month_start_date(origin)), "period")
    series = panel.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct(age_months, "tn"))).alias("by_age")
    )
    anchored = series.withColumn("anchor", F.explode(F.lit([0, SEASON])))
    return anchored.where(
        f"exists(map_keys(by_age), age -> age >= anchor AND age < anchor + {LAGS})"
    ).selectExpr(
        *keys,
        "anchor > 0 AS trains",
        f"coalesce(by_age[anchor - {horizon}], 0) AS {LABEL}",
        *[
            f"coalesce(by_age[anchor + {lag}], 0) AS {name}"
            for lag, name in enumerate(FEATURES)
        ],
    )


def _solve_from_triangular_factor(triangle: np.ndarray, n_train: int) -> LinearFit:
    """Solve the least-squares problem from the R factor of the matrix (constant, features, label)."""
    if n_train <= len(TERMS):
        return LinearFit(n_train)
    r_design = triangle[:-1, :-1]
    r_label = triangle[:, -1]
    column_norms = np.linalg.norm(r_design, axis=0)
    if (
        not column_norms.all()
        or np.linalg.cond(r_design / column_norms) > 1 / _TOLERANCE
    ):
        return LinearFit(n_train)
    is_perfect_fit = abs(r_label[-1]) <= _TOLERANCE * np.linalg.norm(r_label)
    return LinearFit(
        n_train,
        coefs=np.linalg.solve(r_design, r_label[:-1]).tolist(),
        variance_factors=(np.linalg.inv(r_design) ** 2).sum(axis=1).tolist(),
        ssr=0.0 if is_perfect_fit else r_label[-1] ** 2,
        sst=r_label[1:] @ r_label[1:],
        condition=np.linalg.cond(r_design),
    )


def fit_by_group(train: DataFrame, group_col: str) -> DataFrame:
    """Fit a model per group on complete lag rows, returning one row of :class:`LinearFit` fields each."""
    register_package_pickle_by_value()

    def factorize_partition(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state_by_key = {}
        for chunk in chunks:
            for key, rows in chunk.groupby(group_col)["row"]:
                count, r_factor = state_by_key.get(key, (0, []))
                state_by_key[key] = count + len(rows), np.linalg.qr(
                    np.array([*r_factor, *rows]), "r"
                )
        for key, (count, r_factor) in state_by_key.items():
            yield pd.DataFrame(
                {group_col: [key], "count": [count], "triangle": [r_factor.ravel()]}
            )

    def merge_and_solve(key: tuple, partial_factors: pd.DataFrame) -> pd.DataFrame:
        stacked = np.concatenate(partial_factors["triangle"].tolist()).reshape(
            -1, len(TERMS) + 1
        )
        fit = _solve_from_triangular_factor(
            np.linalg.qr(stacked, "r"), int(partial_factors["count"].sum())
        )
        return pd.DataFrame([{group_col: key[0], **vars(fit)}])

    key_field = f"{group_col} {train.schema[group_col].dataType.simpleString()}"
    fit_fields = "n_train bigint, coefs array<double>, variance_factors array<double>"
    return (
        train.select(group_col, F.array(F.lit(1.0), *FEATURES, LABEL).alias("row"))
        .mapInPandas(
            factorize_partition, f"{key_field}, count bigint, triangle array<double>"
        )
        .groupBy(group_col)
        .applyInPandas(
            merge_and_solve,
            f"{key_field}, {fit_fields}, ssr double, sst double, condition double",
        )
    )


def fit_one(train: DataFrame) -> LinearFit:
    """Fit a single model on complete lag rows."""
    fits = (
        fit_by_group(train.withColumn("model", F.lit("only")), "model")
        .drop("model")
        .collect()
    )
    return LinearFit(**fits[0].asDict()) if fits else LinearFit()


def with_coefs(rows: DataFrame, fit: LinearFit) -> DataFrame:
    """Add a single model's ``coefs`` to lag rows, as a join with :func:`fit_by_group` does for several."""
    return rows.withColumn("coefs", F.lit(fit.coefs).cast("array<double>"))


def prediction() -> Column:
    """Return the linear prediction from ``coefs`` and the lag features; null if ``coefs`` is null."""
    terms = (f"coefs[{index}] * {name}" for index, name in enumerate(FEATURES, 1))
    return F.expr("coefs[0] + " + " + ".join(terms))


def predict_with_mean_fallback(rows: DataFrame, fit: LinearFit) -> DataFrame:
    """Predict for products with all lags, falling back to the twelve-month mean otherwise.

    ``model`` records which method was used.
    """
    latest_rows = with_coefs(rows.where("latest AND tn_mean IS NOT NULL"), fit)
    return latest_rows.withColumn(
        "predicted", F.when(F.col("predicts"), prediction())
    ).selectExpr(
        "product_id",
        "coalesce(predicted, tn_mean) AS tn",
        "nvl2(predicted, 'regression', 'mean') AS model",
    )


def iter_coefficient_rows(fit: LinearFit, confidence: float = 0.95) -> Iterator[tuple]:
    """Yield each term with its estimate, standard error, t-statistic, two-sided p-value and confidence bounds."""
    if fit.coefs is None:
        yield from ((term, *[None] * 6) for term in TERMS)
        return
    degrees_of_freedom = fit.n_train - len(TERMS)
    critical_value = critical_t(confidence, degrees_of_freedom)
    for term, coef, variance_factor in zip(TERMS, fit.coefs, fit.variance_factors):
        std_err = math.sqrt(variance_factor * fit.ssr / degrees_of_freedom)
        t, p = (
            (
                coef / std_err,
                round(two_sided_p_value(coef / std_err, degrees_of_freedom), 3),
            )
            if std_err
            else (None, None)
        )
        yield term, coef, std_err, t, p, coef - critical_value * std_err, coef + critical_value * std_err


def build_coefficient_table(spark: SparkSession, fit: LinearFit) -> DataFrame:
    ddl = ", ".join(["term string", *(f"{name} double" for name in _COEFFICIENT_STATS)])
    return create_local_dataframe(spark, iter_coefficient_rows(fit), ddl)


def summarize_fit(fit: LinearFit) -> dict:
    """Return the main fit statistics as a dictionary for job reports."""
    terms = {
        term: dict(zip(_COEFFICIENT_STATS, stats))
        for term, *stats in iter_coefficient_rows(fit)
    }
    return {
        "n_train": fit.n_train,
        "r2": 1 - fit.ssr / fit.sst if fit.sst else None,
        "terms": terms,
    }


def build_fit_report(train: DataFrame, fit: LinearFit) -> DataFrame:
    """Return one row of goodness-of-fit metrics and residual diagnostics, null for a missing or perfect fit."""
    residuals = with_coefs(train, fit).withColumn(
        "residual", F.col(LABEL) - prediction()
    )
    k = len(TERMS)
    metric_exprs = {
        "r2": "1 - ssr / sst",
        "adj_r2": f"1 - ssr / sst * (n_train - 1) / (n_train - {k})",
        "f_stat": f"(sst - ssr) / {k - 1} / (ssr / (n_train - {k}))",
        "log_lik": "-deviance / 2",
        "aic": f"{2 * k} + deviance",
        "bic": f"{k} * ln(n_train) + deviance",
        "durbin_watson": "steps / ssr",
        "skew": "asymmetry",
        "kurtosis": "excess + 3",
        "jarque_bera": "n_train / 6 * (asymmetry * asymmetry + excess * excess / 4)",
    }
    moments = residuals.selectExpr(
        "count(*) AS n_train",
        "skewness(residual) AS asymmetry",
        "kurtosis(residual) AS excess",
    )
    return (
        moments.withColumns(
            {name: F.lit(vars(fit)[name]).cast("double") for name in ("ssr", "sst")}
        )
        .withColumn(
            "steps", squared_steps(residuals, "residual", "product_id").scalar()
        )
        .withColumn(
            "deviance",
            F.expr("n_train * (ln(2 * pi() * try_divide(ssr, n_train)) + 1)"),
        )
        .selectExpr(
            "n_train",
            *[
                f"IF(ssr > 0, {sql}, NULL) AS {name}"
                for name, sql in metric_exprs.items()
            ],
        )
    )
