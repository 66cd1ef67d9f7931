"""DuckDB SQL equivalents of the feature preparation for the target product series."""

from tonnecast.plans.inputs_sql import SERIES

SERIES_COVERAGE = f"""
WITH {SERIES}
SELECT product_id, count(tn)::INT AS n_obs, (count(tn) FILTER (year(period) = 2019))::INT AS n_2019,
       min(period) AS first_period, max(period) AS last_period,
       coalesce(datediff('month', min(period), max(period)) + 1 - count(tn), 0)::INT AS n_gaps,
       count(tn) >= 24 AS seasonal_ready,
       count(tn) >= 12 AND max(period) = DATE '2019-12-01' AS regression_ready
FROM targets LEFT JOIN series USING (product_id) GROUP BY product_id
"""

_GRID = f"""{SERIES},
calendar AS (
    SELECT product_id,
           unnest(generate_series(min(period), DATE '2019-12-01', INTERVAL 1 MONTH))::DATE AS period
    FROM series GROUP BY 1
),
grid AS (SELECT * FROM calendar LEFT JOIN series USING (product_id, period))
"""

_MONTH_WINDOW = "WINDOW months AS (PARTITION BY product_id ORDER BY period)"
_LAGS = ", ".join(f"lag(tn, {lag}) OVER months AS tn_{lag}" for lag in range(12))

REGULAR_MONTH_GRID = f"""
WITH {_GRID}
SELECT product_id, period::TIMESTAMP AS month_start, tn, coalesce(tn, 0) AS tn_zero,
       last_value(tn IGNORE NULLS) OVER months AS tn_forward
FROM grid {_MONTH_WINDOW}
"""

LAG_MATRIX = f"""
WITH {SERIES}
SELECT product_id, period, lead(tn, 2) OVER months AS clase, {_LAGS} FROM series {_MONTH_WINDOW}
"""

CALENDAR_LAG_MATRIX = f"""
WITH {_GRID}
SELECT product_id, period, lead(tn, 2) OVER months AS clase, {_LAGS} FROM grid {_MONTH_WINDOW}
"""
