"""DuckDB SQL equivalents of the naive forecast backtests."""

from tonnecast.plans.inputs_sql import SERIES

_BACKTEST_CTES = f"""{SERIES},
cutoffs(cutoff) AS (VALUES (DATE '2019-08-01'), (DATE '2019-10-01'), (DATE '2019-12-01')),
steps(step) AS (VALUES (1), (2)),
levels(level) AS (SELECT range::INT FROM range(10, 100, 10)),
spread AS (SELECT *, datediff('month', cutoff, period) AS ahead FROM whole_series, cutoffs, steps),
replay AS (
    SELECT product_id, cutoff, step, (cutoff + to_months(step))::DATE AS period,
           max(tn) FILTER (ahead = 0) AS last,
           avg(tn) FILTER (ahead BETWEEN -11 AND 0) AS mean,
           coalesce(max(tn) FILTER (ahead = step - 12), mean) AS same_month,
           avg(abs(tn)) FILTER (ahead BETWEEN -11 AND 0) AS scale,
           max(tn) FILTER (ahead = step) AS actual,
           (actual - mean) / nullif(scale, 0) AS miss
    FROM spread GROUP BY product_id, cutoff, step
),
past AS (SELECT * FROM replay WHERE cutoff < DATE '2019-12-01' AND actual IS NOT NULL),
present AS (SELECT * FROM replay WHERE cutoff = DATE '2019-12-01'),
pools AS (SELECT step, list(miss ORDER BY miss) AS pool FROM past WHERE miss IS NOT NULL GROUP BY 1)
"""

BASELINE_BACKTEST = f"""
WITH {_BACKTEST_CTES}
SELECT model, product_id, cutoff, step, period, tn, actual
FROM (UNPIVOT past ON last, mean, same_month INTO NAME model VALUE tn)
"""

VALIDATION_CASES = f"""
WITH {_BACKTEST_CTES} SELECT last, mean, same_month, actual FROM past WHERE last IS NOT NULL
"""

BASELINE_LEADERBOARD = f"""
WITH cases AS ({VALIDATION_CASES}), models(model) AS (VALUES ('last'), ('mean'), ('same_month'))
SELECT model, count(tn) AS n_cases, sqrt(avg((tn - actual) ** 2)) AS rmse,
       avg(abs(tn - actual)) AS mae,
       sum(abs(tn - actual)) / nullif(round(sum(actual), 9), 0) AS total_error_rate,
       (row_number() OVER (ORDER BY rmse, model))::INT AS position
FROM models
LEFT JOIN (UNPIVOT cases ON last, mean, same_month INTO NAME model VALUE tn) USING (model)
GROUP BY model
"""

_QUANTILES = ", ".join(
    f"mean + scale * pool[({level} * len(pool) + 99) // 100] AS q{level}"
    for level in range(10, 100, 10)
)

MEAN_FORECAST_QUANTILES = f"""
WITH {_BACKTEST_CTES}
SELECT product_id, step, period, mean AS mean_tn, {_QUANTILES}
FROM present LEFT JOIN pools USING (step) WHERE mean IS NOT NULL
"""

QUANTILE_CALIBRATION = f"""
WITH {_BACKTEST_CTES},
thresholds AS (
    SELECT step, level, round(pool[(level * len(pool) + 99) // 100], 6) AS threshold
    FROM (SELECT * FROM steps, levels) LEFT JOIN pools USING (step)
)
SELECT step, level, threshold, count(miss) AS n_test,
       avg((round(miss, 6) <= threshold)::INT) AS coverage
FROM thresholds LEFT JOIN present USING (step) GROUP BY 1, 2, 3
"""

ALL_SCALED_ERRORS = f"""
WITH {SERIES},
origins AS (
    SELECT product_id, period AS cutoff, avg(tn) OVER past AS mean, avg(abs(tn)) OVER past AS scale
    FROM series
    WINDOW past AS (PARTITION BY product_id ORDER BY period RANGE INTERVAL 11 MONTH PRECEDING)
)
SELECT datediff('month', cutoff, period) AS step, round((tn - mean) / scale, 6) AS miss
FROM origins JOIN series USING (product_id) WHERE step IN (1, 2) AND scale > 0
"""
