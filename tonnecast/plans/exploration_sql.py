"""DuckDB SQL equivalents of the exploratory sales analysis."""

from tonnecast.plans.inputs_sql import PANEL, SALES

EXPLORATION_REPORT = f"""
WITH {SALES}
SELECT 'month' AS section, periodo::BIGINT AS item, sum(tn)::DOUBLE AS tn, NULL::DOUBLE AS tn_pct
FROM sales GROUP BY 2
UNION ALL
SELECT 'year', year(period), round(sum(tn))::DOUBLE, NULL FROM sales GROUP BY 2
UNION ALL
SELECT 'customer', customer_id, sum(tn)::DOUBLE, sum(tn) / nullif(sum(sum(tn)) OVER (), 0) * 100
FROM sales WHERE year(period) = 2019 GROUP BY 2
UNION ALL
SELECT 'product', product_id, sum(tn)::DOUBLE, sum(tn) / nullif(sum(sum(tn)) OVER (), 0) * 100
FROM sales WHERE year(period) = 2019 GROUP BY 2
"""

MONTHLY_TOTALS = (
    f"WITH {SALES} SELECT period, sum(tn)::DOUBLE AS tn FROM sales GROUP BY period"
)

YEARLY_TOTALS = f"""
WITH {SALES}
SELECT year(period)::INT AS sales_year, round(sum(tn))::DOUBLE AS tn FROM sales GROUP BY 1
"""

_TREND = """
    CASE WHEN count(*) = 1 THEN NULL WHEN count(DISTINCT round(tn, 5)) = 1 THEN 0
         ELSE regr_slope(tn, period - DATE '1970-01-01') END AS slope,
    CASE WHEN count(*) = 1 THEN NULL WHEN count(DISTINCT round(tn, 5)) = 1 THEN avg(tn)
         ELSE regr_intercept(tn, period - DATE '1970-01-01') END AS intercept,
    CASE WHEN count(DISTINCT round(tn, 5)) > 1
         THEN regr_r2(tn, period - DATE '1970-01-01') END AS r2
"""

SALES_TREND = f"""
WITH months AS ({MONTHLY_TOTALS}), line AS (SELECT {_TREND} FROM months)
SELECT period, tn, intercept + slope * (period - DATE '1970-01-01') AS fitted, line.*
FROM months, line
"""

PRODUCT_TRENDS = f"""
WITH {PANEL}
SELECT product_id, count(*)::INT AS n_months, {_TREND} FROM panel GROUP BY product_id
"""

PANEL_HEAD = f"""
WITH {PANEL}
SELECT (row_number() OVER (ORDER BY product_id, period))::INT AS position, product_id, period, tn
FROM panel ORDER BY 1 LIMIT 13
"""

CUSTOMER_SERIES = f"""
WITH {SALES}
SELECT customer_id, period, sum(tn)::DOUBLE AS tn
FROM sales WHERE customer_id IS NOT NULL GROUP BY 1, 2
"""

ACTIVE_CUSTOMERS = f"""
WITH {SALES} SELECT count(DISTINCT customer_id) AS n_customers FROM sales WHERE year(period) = 2019
"""

_PARETO = f"""
WITH {SALES},
totals AS (SELECT {{key}}, round(sum(tn), 5) AS t FROM sales WHERE year(period) = 2019 GROUP BY 1)
SELECT row_number() OVER (ORDER BY t DESC, {{key}} NULLS LAST) AS position, {{key}},
       t::DOUBLE AS tn,
       t / nullif(sum(t) OVER (), 0) * 100 AS tn_pct,
       sum(t) OVER (ORDER BY t DESC) / nullif(sum(t) OVER (), 0) * 100 AS cum_pct
FROM totals
"""

CUSTOMER_PARETO = _PARETO.format(key="customer_id")
PRODUCT_PARETO = _PARETO.format(key="product_id")
TOP_CUSTOMERS = f"{CUSTOMER_PARETO} ORDER BY 1 LIMIT 20"
BOTTOM_CUSTOMERS = f"{CUSTOMER_PARETO} ORDER BY 1 DESC LIMIT 300"

CUSTOMER_CONCENTRATION = f"""
WITH {SALES},
totals AS (
    SELECT year(period)::INT AS sales_year, customer_id, round(sum(tn), 5) AS t
    FROM sales WHERE customer_id IS NOT NULL GROUP BY 1, 2
),
ranked AS (
    SELECT *, row_number() OVER down AS place, sum(t) OVER down AS running,
           sum(t) OVER (PARTITION BY sales_year) AS total,
           row_number() OVER (PARTITION BY sales_year ORDER BY t) AS from_bottom
    FROM totals WINDOW down AS (PARTITION BY sales_year ORDER BY t DESC, customer_id)
)
SELECT sales_year, count(*) AS n_customers, total::DOUBLE AS tn,
       CASE WHEN total > 0 THEN min(place) FILTER (running * 2 >= total) END AS n_half,
       CASE WHEN total > 0 THEN sum(t) FILTER (from_bottom <= 300) / total * 100 END AS tail_pct
FROM ranked GROUP BY sales_year, total
"""
