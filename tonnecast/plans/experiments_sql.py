"""DuckDB SQL equivalent of the default baseline experiments."""

from tonnecast.plans.inputs_sql import SERIES

BASELINE_EXPERIMENTS = f"""
WITH {SERIES}
SELECT 'last' AS experiment, product_id, DATE '2020-02-01' AS period, tn
FROM series WHERE series.period = DATE '2019-12-01'
UNION ALL
SELECT 'mean', product_id, DATE '2019-07-01', avg(tn)
FROM series WHERE period BETWEEN DATE '2018-07-01' AND DATE '2019-06-01' GROUP BY product_id
UNION ALL
SELECT 'same_month', product_id, DATE '2020-01-01',
       coalesce(max(tn) FILTER (period = DATE '2019-01-01'), avg(tn))
FROM series WHERE period BETWEEN DATE '2018-11-01' AND DATE '2019-10-01' GROUP BY product_id
"""
