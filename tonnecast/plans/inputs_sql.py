"""Common table expressions shared by the jobs' DuckDB queries."""

VALID_MONTH = "periodo BETWEEN 100000 AND 999999 AND periodo % 100 BETWEEN 1 AND 12"

# Sum tonnes as decimals so that ties and zeros are exact.
SALES = f"""
dated AS (
    SELECT try(make_date(periodo // 100, periodo % 100, 1)) AS period, *
    FROM sell_in WHERE {VALID_MONTH}
),
sales AS (SELECT * REPLACE (tn::DECIMAL(30, 10) AS tn) FROM dated WHERE isfinite(tn))
"""

PANEL = f"""{SALES},
panel AS (
    SELECT product_id, period, sum(tn) AS exact, sum(tn)::DOUBLE AS tn, count(*) AS n_rows
    FROM sales WHERE product_id IS NOT NULL GROUP BY product_id, period
)
"""

TARGETS = "targets AS (SELECT DISTINCT product_id FROM forecast_targets)"

SERIES = f"""{PANEL}, {TARGETS},
whole_series AS (SELECT product_id, period, tn FROM panel JOIN targets USING (product_id)),
series AS (SELECT * FROM whole_series WHERE period <= DATE '2019-12-01')
"""

CATEGORIES = """
categories AS (SELECT DISTINCT product_id, cat3 FROM product_catalog WHERE cat3 IS NOT NULL)
"""
