"""DuckDB SQL equivalents of the naive baseline forecasts."""

from tonnecast.plans.ingestion_sql import ACCEPTED_SALES_LINES, LISTED_TARGETS
from tonnecast.plans.inputs_sql import SALES, SERIES, TARGETS

LAST_VALUE_FORECAST = f"""
WITH {SERIES} SELECT product_id, tn FROM series WHERE period = DATE '2019-12-01'
"""

MEAN_FORECAST = f"""
WITH {SERIES} SELECT product_id, avg(tn) AS tn FROM series WHERE year(period) = 2019 GROUP BY 1
"""

SAME_MONTH_FORECAST = f"""
WITH {SERIES}
SELECT product_id, coalesce(max(tn) FILTER (month(period) = 2), avg(tn)) AS tn,
       IF(bool_or(month(period) = 2), 'same_month', 'mean') AS model
FROM series WHERE year(period) = 2019 GROUP BY 1
"""

FORECAST_FROM_FILES = f"""
SELECT product_id, coalesce(max(tn) FILTER (periodo = 201902), avg(tn)) AS tn
FROM (
    SELECT product_id, periodo, sum(tn) AS tn
    FROM ({ACCEPTED_SALES_LINES}) JOIN ({LISTED_TARGETS}) USING (product_id)
    WHERE tn IS NOT NULL AND periodo // 100 = 2019 GROUP BY 1, 2
)
GROUP BY 1
"""

SEASONAL_NAIVE_FORECAST = f"""
WITH {SERIES},
coming AS (
    SELECT product_id, unnest([DATE '2020-01-01', DATE '2020-02-01']) AS period, latest
    FROM (SELECT product_id, arg_max(tn, period) AS latest FROM series GROUP BY 1)
)
SELECT coming.product_id, coming.period, coalesce(series.tn, latest) AS tn,
       IF(series.tn IS NULL, 'last', 'season') AS source
FROM coming LEFT JOIN series
  ON coming.product_id = series.product_id AND series.period = coming.period - INTERVAL 1 YEAR
"""

CUSTOMER_PRODUCT_FORECASTS = f"""
WITH {SALES}, {TARGETS},
sums AS (
    SELECT customer_id, product_id, periodo, sum(tn)::DOUBLE AS tn
    FROM sales JOIN targets USING (product_id)
    WHERE customer_id IS NOT NULL AND year(period) = 2019 GROUP BY 1, 2, 3
)
SELECT customer_id, product_id, max(tn) FILTER (periodo = 201912) AS tn_last, avg(tn) AS tn_mean,
       coalesce(max(tn) FILTER (periodo = 201902), avg(tn)) AS tn_same_month
FROM sums GROUP BY 1, 2
"""
