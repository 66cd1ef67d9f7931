"""DuckDB SQL queries for the product analyses."""

from tonnecast.plans.inputs_sql import CATEGORIES, PANEL, SALES

PRODUCT_SEARCH_RESULTS = """
SELECT 'category' AS matched_by, * FROM product_catalog WHERE cat3 IN ('Mayonesa', 'Sopas')
UNION ALL
SELECT 'id', * FROM product_catalog WHERE product_id IN (SELECT product_id FROM product_baskets)
"""

LABELLED_PRODUCT_SERIES = f"""
WITH {PANEL},
titles AS (
    SELECT product_id,
           min(concat_ws(', ', product_id, cat1, cat2, cat3, brand, sku_size, descripcion)) AS label
    FROM product_catalog GROUP BY 1
)
SELECT product_id, period, tn, label FROM panel LEFT JOIN titles USING (product_id)
"""

BASKET_MEMBER_SERIES = f"""
WITH {PANEL}
SELECT basket_id, product_id, period, tn
FROM (SELECT DISTINCT * FROM product_baskets) JOIN panel USING (product_id)
"""

BASKET_SERIES = f"""
SELECT basket_id, period, sum(tn) AS tn, count(*) AS n_products
FROM ({BASKET_MEMBER_SERIES}) GROUP BY 1, 2
"""

SEASONALITY_PROFILE = f"""
WITH {PANEL}, {CATEGORIES},
totals AS (
    SELECT cat3, period, sum(exact) AS t FROM panel JOIN categories USING (product_id) GROUP BY 1, 2
),
profile AS (
    SELECT cat3, month(period)::INT AS calendar_month, count(*)::INT AS n_years,
           avg(t)::DOUBLE AS mean_tn
    FROM totals GROUP BY 1, 2
)
SELECT *, mean_tn / nullif(avg(mean_tn) OVER category, 0) AS season_index,
       round(mean_tn, 5) = max(round(mean_tn, 5)) OVER category AS is_peak,
       (calendar_month + 1) % 12 + 1 AS consumer_month
FROM profile WINDOW category AS (PARTITION BY cat3)
"""

EXACT_ACTIVE_CUSTOMERS = f"""
WITH {SALES}, {CATEGORIES},
spans AS (
    SELECT cat3, unnest([periodo::VARCHAR, year(period)::VARCHAR, 'all']) AS span, customer_id
    FROM sales JOIN categories USING (product_id) WHERE customer_id IS NOT NULL
)
SELECT cat3, span, count(DISTINCT customer_id) AS n_customers FROM spans GROUP BY 1, 2
"""

_LAUNCHES = f"""{PANEL}, {CATEGORIES},
launches AS (
    SELECT product_id, min(period) AS launch_period FROM panel
    GROUP BY 1 HAVING min(period) > (SELECT min(period) FROM panel)
),
aged AS (
    SELECT *, datediff('month', launch_period, period)::INT AS age
    FROM panel JOIN launches USING (product_id)
)
"""

LAUNCH_CURVES = f"""
WITH {_LAUNCHES}
SELECT product_id, age, launch_period, tn,
       sum(tn) OVER (PARTITION BY product_id ORDER BY age) AS cum_tn
FROM aged
"""

LAUNCH_SHAPE_BY_CATEGORY = f"""
WITH {_LAUNCHES},
slots AS (
    SELECT cat3, product_id, unnest(range(12))::INT AS age
    FROM launches JOIN categories USING (product_id)
    WHERE datediff('month', launch_period, (SELECT max(period) FROM panel)) >= 11
),
totals AS (
    SELECT cat3, age, count(*) AS n_products, sum(coalesce(exact, 0)) AS t
    FROM slots LEFT JOIN aged USING (product_id, age) GROUP BY 1, 2
)
SELECT cat3, age, n_products, t / n_products AS mean_tn,
       t / nullif(sum(t) OVER (PARTITION BY cat3), 0) AS year_share
FROM totals
"""

CANNIBALIZATION = f"""
WITH {_LAUNCHES},
entries AS (
    SELECT cat3, launch_period, count(DISTINCT product_id) AS n_entrants, sum(tn) / 3 AS entrant_tn
    FROM aged JOIN categories USING (product_id)
    WHERE age < 3
      AND datediff('month', (SELECT min(period) FROM panel), launch_period) >= 3
      AND datediff('month', launch_period, (SELECT max(period) FROM panel)) >= 2
    GROUP BY 1, 2
)
SELECT cat3, launch_period, product_id,
       sum(tn) FILTER (period < launch_period) / 3 AS tn_before,
       coalesce(sum(tn) FILTER (period >= launch_period), 0) / 3 AS tn_after,
       n_entrants, entrant_tn
FROM entries JOIN categories USING (cat3) JOIN panel USING (product_id)
WHERE datediff('month', launch_period, period) BETWEEN -3 AND 2
GROUP BY ALL HAVING tn_before IS NOT NULL
"""

DISCONTINUED_REPLACEMENTS = f"""
WITH {PANEL}, {CATEGORIES},
lives AS (
    SELECT product_id, min(period) AS first_period, max(period) AS last_period
    FROM panel WHERE period <= DATE '2019-12-01' GROUP BY 1
),
listed AS (SELECT * FROM lives JOIN categories USING (product_id)),
best AS (
    SELECT gone.product_id, fresh.product_id AS replacement_id, fresh.first_period AS launch_period,
           datediff('month', gone.last_period, fresh.first_period)::INT AS gap_months
    FROM listed gone JOIN listed fresh USING (cat3)
    WHERE gone.product_id <> fresh.product_id AND abs(gap_months) <= 3
      AND fresh.first_period > (SELECT min(first_period) FROM lives)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY gone.product_id ORDER BY abs(gap_months), fresh.product_id
    )
)
SELECT product_id, last_period, replacement_id, launch_period, gap_months
FROM lives LEFT JOIN best USING (product_id) WHERE last_period <= DATE '2019-09-01'
"""
