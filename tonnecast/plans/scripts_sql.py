"""DuckDB SQL equivalents of the SQL script jobs."""

from tonnecast.plans.inputs_sql import PANEL, SERIES, TARGETS

CATEGORY_SHARES = f"""
WITH {PANEL}, {TARGETS},
runs(run, category, sold_in) AS (VALUES (1, 'Mayonesa', 2019), (2, 'Sopas', 2018), (3, 'x'' OR ''1''=''1', 2019)),
totals AS (
    SELECT run, product_id, round(sum(exact), 5) AS total
    FROM panel JOIN targets USING (product_id) JOIN runs ON year(period) = sold_in
    WHERE EXISTS (FROM product_catalog c WHERE c.product_id = panel.product_id AND cat3 = category)
    GROUP BY run, product_id
)
SELECT run, product_id, total::DOUBLE AS tn,
       100 * total::DOUBLE / nullif(sum(total) OVER whole, 0)::DOUBLE AS tn_pct,
       100 * (sum(total) OVER (whole ORDER BY total DESC))::DOUBLE / nullif(sum(total) OVER whole, 0)::DOUBLE AS cum_pct
FROM totals WINDOW whole AS (PARTITION BY run)
"""

DRIFT_FORECASTS = f"""
WITH {SERIES},
ends AS (
    SELECT product_id, count(*)::INT AS n_obs, arg_min(tn, period) AS oldest, arg_max(tn, period) AS latest
    FROM series GROUP BY product_id
)
SELECT product_id, step, n_obs, IF(n_obs > 1, 'ok', 'failed') AS status,
       latest + step * (latest - oldest) / nullif(n_obs - 1, 0) AS tn,
       IF(n_obs = 1, 'ValueError: a line needs two values, got 1', NULL) AS error
FROM ends, (VALUES (1), (2)) steps(step)
"""

NAIVE_FORECASTS = f"""
WITH {SERIES},
means AS (SELECT product_id, avg(tn) AS tn FROM series WHERE year(period) = 2019 GROUP BY product_id)
SELECT product_id, december.tn AS tn_last, means.tn AS tn_mean, coalesce(february.tn, means.tn) AS tn_same_month
FROM means
LEFT JOIN (FROM series WHERE period = DATE '2019-12-01') december USING (product_id)
LEFT JOIN (FROM series WHERE period = DATE '2019-02-01') february USING (product_id)
"""
