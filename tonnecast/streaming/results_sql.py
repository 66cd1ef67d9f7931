"""DuckDB reference queries for the streaming jobs' results after all input has been processed."""

from tonnecast.plans.ingestion_sql import VALIDATED_SALES_LINES
from tonnecast.plans.inputs_sql import SERIES
from tonnecast.plans.submissions_sql import FORECASTS_WITH_ACTUALS

SALES_FILE_TOTALS = f"""
WITH {VALIDATED_SALES_LINES},
delivered AS (SELECT DISTINCT file_name FROM landed_lines WHERE dataset = 'sell_in')
SELECT file_name, count(line_no) - count(reason) AS n_accepted, count(reason) AS n_rejected,
       sum(tn) FILTER (reason IS NULL) AS tn
FROM delivered LEFT JOIN judged USING (file_name) GROUP BY 1
"""

LATEST_FORECASTS = f"""
WITH {SERIES},
aged AS (
    SELECT product_id, tn, max(period) OVER (PARTITION BY product_id) AS origin,
           datediff('month', period, origin) AS age
    FROM whole_series
)
SELECT product_id, origin, (origin + INTERVAL 2 MONTH)::DATE AS period,
       max(tn) FILTER (age = 0) AS tn_last, avg(tn) AS tn_mean,
       coalesce(max(tn) FILTER (age = 10), avg(tn)) AS tn_same_month
FROM aged WHERE age < 12 GROUP BY 1, 2
"""

RUNNING_SCORES = f"""
WITH {FORECASTS_WITH_ACTUALS}
SELECT experiment, variant, coalesce(sum(actual), 0)::DOUBLE AS actual_tn,
       coalesce(sum(abs(figure - actual)), 0) AS abs_error_tn,
       abs_error_tn / nullif(actual_tn, 0) AS total_error_rate
FROM runs LEFT JOIN outcomes USING (experiment, variant) GROUP BY 1, 2
"""
