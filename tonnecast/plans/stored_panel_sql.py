"""DuckDB SQL query for the expected contents of the stored panel."""

from tonnecast.plans.inputs_sql import PANEL

CURRENT_PANEL = f"WITH {PANEL} SELECT product_id, period, tn FROM panel"
