"""DuckDB SQL equivalents of the table maintenance jobs."""

from tonnecast.plans.inputs_sql import PANEL, SERIES, TARGETS

MONTHLY_PANEL = f"WITH {PANEL} SELECT product_id, period, tn, n_rows FROM panel"

PANEL_SIZES = f"""
WITH {SERIES}
SELECT 'before' AS stage, count(*) AS n_rows, count(DISTINCT product_id) AS n_products,
       sum(tn) AS tn
FROM panel
UNION ALL
SELECT 'after', count(*), count(DISTINCT product_id), sum(tn) FROM whole_series
"""

UPDATED_FORECASTS = f"""
WITH {PANEL}, updates AS (SELECT * FROM panel WHERE period = DATE '2019-02-01')
SELECT product_id, coalesce(updates.tn, base.tn) AS tn, updates.tn IS NOT NULL AS updated
FROM (SELECT DISTINCT * FROM forecast_checkpoint) base LEFT JOIN updates USING (product_id)
"""

STORED_RUNS = """
SELECT experiment, variant, product_id, tn FROM submitted_forecasts
WHERE NOT (experiment = 'plan_a' AND variant = 'plain')
UNION ALL
SELECT 'plan_a', 'plain', product_id, tn FROM forecast_checkpoint
"""

WORK_LISTS = f"""
WITH {TARGETS},
lists AS (
    SELECT 'resume' AS mode, product_id, tn
    FROM targets LEFT JOIN (SELECT DISTINCT * FROM forecast_checkpoint) USING (product_id)
    UNION ALL
    SELECT unnest(['restart', 'absent']), product_id, NULL FROM targets
)
SELECT *, tn IS NULL AS pending FROM lists
"""
