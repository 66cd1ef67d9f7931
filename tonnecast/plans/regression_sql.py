"""DuckDB SQL query for the lag regression training set."""

from tonnecast.plans.features_sql import LAG_MATRIX

TRAINING_SET = f"""
SELECT * EXCLUDE (period) FROM ({LAG_MATRIX})
WHERE period = DATE '2018-12-01' AND clase IS NOT NULL AND tn_11 IS NOT NULL
  AND product_id IN (SELECT product_id FROM training_cohorts WHERE cohort = 'main')
"""
