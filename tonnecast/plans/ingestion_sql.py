"""DuckDB SQL for ingesting and validating delivered data."""

from tonnecast.plans.inputs_sql import SALES, VALID_MONTH

_INTEGER = "'-?[0-9]+'"
_NUMBER = r"'-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?'"
_MONTH = "'[1-9][0-9]{3}(0[1-9]|1[0-2])'"


def _field(name: str) -> str:
    return f"fields[list_position(names, '{name}')]"


def _cast_field(name: str, sql_type: str) -> str:
    pattern = _NUMBER if sql_type == "DOUBLE" else _INTEGER
    cast_expr = f"TRY_CAST({_field(name)} AS {sql_type})"
    is_valid = f"regexp_full_match({_field(name)}, {pattern}) AND isfinite({cast_expr}::DOUBLE)"
    return f"CASE WHEN {is_valid} THEN {cast_expr} END AS {name}"


def _parse_failed(name: str) -> str:
    return f"({name} IS NULL AND {_field(name)} <> '')"


LOADED_SALES = f"WITH {SALES} SELECT * EXCLUDE (periodo) FROM dated"

SALES_QUALITY_ISSUES = f"""
UNPIVOT (
    SELECT count(*) AS "all",
           count(*) - count(periodo) AS null_period,
           count(*) - count(customer_id) AS null_customer,
           count(*) - count(product_id) AS null_product,
           count(*) FILTER (NOT ({VALID_MONTH})) AS invalid_period,
           count(product_id) FILTER (
               product_id NOT IN (SELECT product_id FROM product_catalog)
           ) AS unknown_product,
           count(*) FILTER (tn IS NULL OR NOT isfinite(tn)) AS unusable_tn,
           count(*) FILTER (isfinite(tn) AND tn < 0) AS negative_tn,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sell_in)) AS repeated_row,
           count(*) - (
               SELECT count(*) FROM (SELECT DISTINCT periodo, customer_id, product_id FROM sell_in)
           ) AS repeated_key
    FROM sell_in
) ON COLUMNS(*) INTO NAME check_name VALUE n_rows
"""

_STRIPPED = r"""
stripped AS (
    SELECT *, regexp_replace(regexp_replace(line_text, '^\x{FEFF}', ''), '\r$', '') AS line
    FROM landed_lines
),
body AS (
    SELECT later.*, opening.line AS header
    FROM stripped later LEFT JOIN stripped opening
      ON later.file_name = opening.file_name AND opening.line_no = 1
    WHERE later.line_no > 1
)
"""

_SALES_COLUMN_TYPES = {
    "periodo": "INT",
    "customer_id": "BIGINT",
    "product_id": "BIGINT",
    "plan_precios_cuidados": "INT",
    "cust_request_qty": "BIGINT",
    "cust_request_tn": "DOUBLE",
    "tn": "DOUBLE",
}

VALIDATED_SALES_LINES = f"""{_STRIPPED},
typed AS (
    SELECT *, string_split(header, chr(9)) AS names, string_split(line, chr(9)) AS fields,
           {", ".join(_cast_field(*column) for column in _SALES_COLUMN_TYPES.items())}
    FROM body WHERE dataset = 'sell_in'
),
judged AS (
    SELECT *, CASE WHEN list_sort(names) IS DISTINCT FROM {sorted(_SALES_COLUMN_TYPES)} THEN 'header'
                   WHEN len(fields) <> 7 THEN 'field_count'
                   WHEN NOT regexp_full_match({_field("periodo")}, {_MONTH}) THEN 'period'
                   WHEN {" OR ".join(map(_parse_failed, _SALES_COLUMN_TYPES))} THEN 'number' END AS reason
    FROM typed
)
"""

ACCEPTED_SALES_LINES = f"""
WITH {VALIDATED_SALES_LINES}
SELECT file_name, line_no, {", ".join(_SALES_COLUMN_TYPES)} FROM judged WHERE reason IS NULL
"""

QUARANTINED_SALES_LINES = f"""
WITH {VALIDATED_SALES_LINES}
SELECT file_name, line_no, line_text, reason FROM judged WHERE reason IS NOT NULL
"""

LISTED_TARGETS = f"""
WITH {_STRIPPED}
SELECT TRY_CAST(line AS BIGINT) AS product_id, count(*) AS n_lines,
       count(DISTINCT file_name) AS n_files
FROM body WHERE dataset = 'targets' AND regexp_full_match(line, {_INTEGER})
GROUP BY 1 HAVING product_id IS NOT NULL
"""

ACCEPTED_HISTORY_LINES = f"""
WITH {_STRIPPED},
typed AS (
    SELECT *, string_split(header, ',') AS names, string_split(line, ',') AS fields,
           {_cast_field("product_id", "BIGINT")}, {_cast_field("periodo", "INT")}, {_cast_field("tn", "DOUBLE")}
    FROM body WHERE dataset = 'history'
)
SELECT parse_filename(file_name, 'forward_slash') AS file_name, product_id,
       make_date(periodo // 100, periodo % 100, 1) AS period, tn
FROM typed
WHERE list_sort(names) = ['periodo', 'product_id', 'tn'] AND len(fields) = 3
  AND product_id IS NOT NULL AND regexp_full_match({_field("periodo")}, {_MONTH})
  AND NOT {_parse_failed("tn")}
"""

_QUOTED_FIELDS = """
    CASE WHEN regexp_full_match({0} || separator, '(' || one_field || ')+') THEN [
        IF(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)
        FOR f IN regexp_extract_all({0} || separator, one_field, 1)
    ] END
"""

_DETECTED = f"""{_STRIPPED},
separators AS (
    SELECT file_name, line AS header, [chr(9), ',', ';', '|'] AS choices,
           [len(string_split(line, choice)) FOR choice IN [chr(9), ',', ';', '|']] AS uses,
           choices[list_position(uses, list_max(uses))] AS separator,
           '("(?:[^"]|"")*"|[^"' || separator || ']*)[' || separator || ']' AS one_field
    FROM stripped WHERE line_no = 1
),
formats AS (
    SELECT * EXCLUDE (header),
           coalesce({_QUOTED_FIELDS.format("header")}, string_split(header, separator)) AS names
    FROM separators
),
split AS (
    SELECT *, {_QUOTED_FIELDS.format("line")} AS fields FROM body JOIN formats USING (file_name)
),
whole AS (SELECT * FROM split WHERE len(fields) = len(names))
"""

ACCEPTED_CATALOG_LINES = f"""
WITH {_DETECTED}
SELECT file_name, line_no, {_cast_field("product_id", "BIGINT")},
       {", ".join(f"nullif({_field(n)}, '') AS {n}" for n in ("cat1", "cat2", "cat3", "brand"))},
       {_cast_field("sku_size", "BIGINT")}, nullif({_field("descripcion")}, '') AS descripcion
FROM whole
WHERE dataset = 'catalog' AND product_id IS NOT NULL
  AND list_sort(names) = ['brand', 'cat1', 'cat2', 'cat3', 'descripcion', 'product_id', 'sku_size']
"""

ACCEPTED_STOCK_LINES = f"""
WITH {_DETECTED}
SELECT file_name, line_no, {_cast_field("periodo", "INT")}, {_cast_field("product_id", "BIGINT")},
       {_cast_field("stock_final", "DOUBLE")}
FROM whole
WHERE dataset = 'stocks' AND list_sort(names) = ['periodo', 'product_id', 'stock_final']
  AND product_id IS NOT NULL AND regexp_full_match({_field("periodo")}, {_MONTH})
  AND NOT {_parse_failed("stock_final")}
"""

FILE_SCHEMAS = f"""
WITH {_DETECTED},
named AS (
    SELECT file_name, generate_subscripts(names, 1)::INT AS position, separator,
           unnest(names) AS column_name
    FROM formats
),
cells AS (
    SELECT file_name, generate_subscripts(fields, 1)::INT AS position,
           nullif(unnest(fields), '') AS cell
    FROM whole
)
SELECT named.*, count(cell) AS n_values,
       CASE WHEN bool_and(regexp_full_match(cell, {_INTEGER}))
                 AND count(TRY_CAST(cell AS BIGINT)) = count(cell) THEN 'bigint'
            WHEN bool_and(regexp_full_match(cell, {_NUMBER})) THEN 'double'
            ELSE 'string' END AS data_type
FROM named LEFT JOIN cells USING (file_name, position) GROUP BY ALL
"""
