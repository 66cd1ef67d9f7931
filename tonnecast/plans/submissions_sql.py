"""DuckDB SQL queries that validate, impute and score submitted forecasts."""

from tonnecast.plans.inputs_sql import CATEGORIES, SERIES, TARGETS

SUBMISSION_QUALITY_ISSUES = f"""
WITH {TARGETS},
marked AS (
    SELECT *, product_id IN (SELECT * FROM targets) AS wanted,
           count(*) OVER (PARTITION BY experiment, variant, product_id) AS copies
    FROM submitted_forecasts
),
counts AS (
    SELECT experiment, variant, count(*) AS n_rows,
           (SELECT count(*) FROM targets) - count(DISTINCT product_id) FILTER (wanted) AS n_absent,
           count(DISTINCT product_id) FILTER (NOT wanted) AS n_foreign,
           count(DISTINCT product_id) FILTER (copies > 1) AS n_repeated,
           count(*) FILTER (tn IS NULL OR NOT isfinite(tn)) AS n_unresolved,
           count(*) FILTER (isfinite(tn) AND tn < 0) AS n_negative
    FROM marked GROUP BY 1, 2
)
SELECT *, greatest(n_absent, n_foreign, n_repeated, n_unresolved) = 0 AS complete FROM counts
"""

_RUN_TARGET_GRID = f"""{SERIES},
runs AS (SELECT DISTINCT experiment, variant FROM submitted_forecasts),
slots AS (SELECT * FROM runs, targets)
"""

COMPLETED_SUBMISSIONS = f"""
WITH {_RUN_TARGET_GRID},
clipped AS (SELECT * REPLACE (IF(isnan(tn) OR tn < 0, 0, tn) AS tn) FROM submitted_forecasts),
own AS (
    SELECT experiment, variant, product_id, avg(tn) AS figure
    FROM clipped WHERE isfinite(tn) GROUP BY ALL
),
means AS (SELECT product_id, avg(tn) AS mean FROM series WHERE year(period) = 2019 GROUP BY 1)
SELECT slots.*, coalesce(figure, mean) AS tn,
       CASE WHEN figure IS NOT NULL THEN 'submitted' WHEN mean IS NOT NULL THEN 'mean'
            ELSE 'unresolved' END AS source
FROM slots LEFT JOIN own USING (experiment, variant, product_id) LEFT JOIN means USING (product_id)
"""

FORECASTS_WITH_ACTUALS = f"""{_RUN_TARGET_GRID},
figures AS (
    SELECT experiment, variant, product_id, avg(tn) AS figure
    FROM submitted_forecasts WHERE isfinite(tn) GROUP BY ALL
),
outcomes AS (
    SELECT slots.*, figure, coalesce(exact, 0) AS actual
    FROM slots LEFT JOIN figures USING (experiment, variant, product_id)
    LEFT JOIN (SELECT * FROM panel WHERE period = DATE '2020-02-01') USING (product_id)
)
"""

SUBMISSION_SCORES = f"""
WITH {FORECASTS_WITH_ACTUALS}
SELECT experiment, variant, count(figure) AS n_scored, count(actual) - count(figure) AS n_missing,
       coalesce(sum(abs(figure - actual)), 0) / nullif(sum(actual), 0) AS total_error_rate,
       sum(abs(coalesce(figure, 0) - actual)) / nullif(sum(actual), 0) AS strict_error_rate,
       sqrt(avg((figure - actual) ** 2)) AS rmse
FROM runs LEFT JOIN outcomes USING (experiment, variant) GROUP BY 1, 2
"""

ERROR_BY_CATEGORY = f"""
WITH {FORECASTS_WITH_ACTUALS}, {CATEGORIES}
SELECT experiment, variant, cat3, count(*) AS n_scored, sum(figure) AS forecast_tn,
       sum(actual)::DOUBLE AS actual_tn,
       sum(abs(figure - actual)) / nullif(sum(actual), 0) AS total_error_rate
FROM outcomes JOIN categories USING (product_id) WHERE figure IS NOT NULL GROUP BY 1, 2, 3
"""
