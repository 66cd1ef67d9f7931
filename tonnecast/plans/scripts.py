"""Jobs that run SQL scripts, either user-supplied or built-in examples."""

import json
import pkgutil
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tonnecast.defaults import HORIZON, ORIGIN, SEASON
from tonnecast.functions.periods import MAX_MONTH, shift_month
from tonnecast.models.drift import drift_forecast
from tonnecast.operators.joins import union_with_label
from tonnecast.plans import inputs
from tonnecast.sources import files
from tonnecast.sources.delimited import Delivery, read_delimited
from tonnecast.sources.experiment import Experiment
from tonnecast.sources.tables import SCHEMAS, has_table, read_table
from tonnecast.sql.models import SeriesModel
from tonnecast.sql.scripts import SqlSession

TARGET_SERIES = """
CREATE OR REPLACE TABLE monthly_sales CLUSTERED BY (product_id) SORTED BY (periodo) AS
SELECT product_id, periodo, sum(tn) AS tn
FROM sell_in
WHERE product_id IS NOT NULL AND periodo <= :through AND is_valid_month(periodo) AND is_finite(tn)
GROUP BY product_id, periodo;

CREATE OR REPLACE TABLE monthly_sales CLUSTERED BY (product_id) SORTED BY (periodo) AS
SELECT sales.*
FROM monthly_sales AS sales, (SELECT DISTINCT product_id FROM forecast_targets) AS targets
WHERE sales.product_id = targets.product_id;
"""

CATEGORY_SHARES = """
CREATE OR REPLACE TABLE totals AS
SELECT product_id, round(sum(tn), 5) AS tn
FROM monthly_sales
WHERE periodo BETWEEN :first AND :last
  AND product_id IN (SELECT product_id FROM product_catalog WHERE cat3 = :category)
GROUP BY product_id;

-- One window over all products would be one task. So equal totals are added up, each narrow band of
-- totals has its own window, and only the bands' sums are ordered as a whole.
WITH levels AS (SELECT tn, floor(256 * asinh(1000 * tn)) AS band, sum(tn) AS mass FROM totals GROUP BY tn),
bands AS (
    SELECT band,
           sum(sum(mass)) OVER (ORDER BY band DESC) - sum(mass) AS above,
           round(sum(sum(mass)) OVER (), 5) AS total
    FROM levels GROUP BY band
),
reached AS (
    SELECT tn, total, above + sum(mass) OVER (PARTITION BY band ORDER BY tn DESC) AS through
    FROM levels JOIN bands USING (band)
)
SELECT product_id, tn, 100 * try_divide(tn, total) AS tn_pct, 100 * try_divide(round(through, 5), total) AS cum_pct
FROM totals JOIN reached USING (tn);
"""

FORECAST_BY_MODEL = f"""{TARGET_SERIES}
CREATE OR REPLACE TABLE forecasts AS
SELECT * FROM series_model(TABLE(monthly_sales) PARTITION BY product_id ORDER BY periodo, horizon => :horizon);

COPY (SELECT product_id, tn FROM forecasts WHERE step = :horizon) TO 'sql_forecast.csv' (HEADER, DELIMITER ',');

SELECT * FROM forecasts;
"""

NAIVE_FORECASTS = f"""{TARGET_SERIES}
CREATE OR REPLACE TABLE naive AS
SELECT product_id,
       max(tn) FILTER (WHERE periodo = :through) AS tn_last,
       avg(tn) AS tn_mean,
       coalesce(max(tn) FILTER (WHERE periodo = :same_month), avg(tn)) AS tn_same_month
FROM monthly_sales
WHERE periodo >= :first
GROUP BY product_id;

COPY (SELECT product_id, tn_last AS tn FROM naive WHERE tn_last IS NOT NULL) TO 'naive_last.csv';
COPY (SELECT product_id, tn_mean AS tn FROM naive) TO 'naive_mean.csv';
COPY (SELECT product_id, tn_same_month AS tn FROM naive) TO 'naive_same_month.csv';
"""

# Default parameters for the category report. The last entry shows that bound values cannot inject SQL.
CATEGORY_RUNS = (
    {"category": "Mayonesa", "first": 201901, "last": 201912},
    {"category": "Sopas", "first": 201801, "last": 201812},
    {"category": "x' OR '1'='1", "first": 201901, "last": 201912},
)


def _stage_file(experiment: Experiment, name: str, path: str) -> DataFrame:
    """Stage a delimited file as a table in the experiment folder, re-parsing it only if its fingerprint changed."""
    if not re.fullmatch(r"\w+", name, re.ASCII):
        raise ValueError(f"{name!r} is not a table name")
    table = experiment.table(f"delivered_{name}")
    metadata = {"source": files.fingerprint(experiment.spark, path)}
    if table.notes() != metadata:
        table.replace(
            read_delimited(experiment.spark, Delivery(path, SCHEMAS.get(name))),
            metadata,
        )
    return table.read()


def sql_session(
    experiment: Experiment,
    data_dir: str,
    models: Mapping[str, SeriesModel] | None = None,
    delivered: Mapping[str, str] | None = None,
) -> SqlSession:
    """Create a SQL session exposing the input tables in ``data_dir`` by name and any stored panel as ``monthly_panel``.

    ``delivered`` maps table names to delimited files, plain or gzipped. An entry named after an input table overrides
    that table and must have its columns. For other entries, the schema is inferred.
    """
    spark = experiment.spark
    tables = {
        name: read_table(spark, data_dir, name)
        for name in SCHEMAS
        if has_table(spark, data_dir, name)
    }
    if isinstance(data_dir, inputs.WithPanel):
        tables["monthly_panel"] = inputs.product_panel(spark, data_dir)
    for name, path in (delivered or {}).items():
        tables[name.lower()] = _stage_file(experiment, name.lower(), str(path))
    return SqlSession(experiment, tables, models)


def _report_series_rows(experiment: Experiment, session: SqlSession) -> None:
    rows_before, rows_after = (
        entry["rows"] for entry in session.made if entry["table"] == "monthly_sales"
    )
    experiment.report("series_rows", before=rows_before, after=rows_after)


def _parse_assignments(assignments: Sequence[str]) -> dict[str, str]:
    if not all("=" in assignment for assignment in assignments):
        raise ValueError(f"expected NAME=VALUE, got {list(assignments)}")
    return dict(assignment.split("=", 1) for assignment in assignments)


def _value(text: str):
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return text


def run_sql(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    script: str | None = None,
    script_file: str | None = None,
    parameters: Sequence[str] = (),
    models: Sequence[str] = (),
    delivered: Sequence[str] = (),
) -> DataFrame:
    """Run the SQL in ``script`` or ``script_file`` against the input tables and return the last statement's result.

    ``parameters`` entries are NAME=VALUE. Values are parsed as JSON, falling back to plain strings.
    ``models`` entries are NAME=MODULE:FUNCTION. Each function takes a series and a horizon and is registered as NAME.
    ``delivered`` entries are NAME=PATH. Each delimited file is registered as the table NAME.
    """
    if (script is None) == (script_file is None):
        raise ValueError("give either script or script_file")
    functions = {
        name: pkgutil.resolve_name(import_path)
        for name, import_path in _parse_assignments(models).items()
    }
    bind_values = {
        name: _value(text) for name, text in _parse_assignments(parameters).items()
    }
    session = sql_session(
        Experiment(spark, output), data_dir, functions, _parse_assignments(delivered)
    )
    return session.run(
        files.read_text(spark, script_file) if script_file else script, bind_values
    )


def sql_exploration_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    script: str = CATEGORY_SHARES,
    runs: Sequence[Mapping[str, object]] = CATEGORY_RUNS,
) -> DataFrame:
    """Aggregate target product sales into ``monthly_sales`` once, then run ``script`` with each parameter set.

    The default script returns each target's tonnes, share and cumulative share within a category and month range.
    """
    experiment = Experiment(spark, output)
    session = sql_session(experiment, data_dir)
    session.run(TARGET_SERIES, {"through": MAX_MONTH})
    results = {
        run: session.run(script, parameters) for run, parameters in enumerate(runs, 1)
    }
    return experiment.table("sql_report").replace(union_with_label("run", results))


def sql_forecast_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    origin: int = ORIGIN,
    horizon: int = HORIZON,
    model: SeriesModel = drift_forecast,
) -> DataFrame:
    """Run a SQL script that builds the target series, applies ``model`` to each and writes ``sql_forecast.csv``.

    Returns one row per series and forecast step, with ``error`` populated where the model failed.
    """
    experiment = Experiment(spark, output)
    session = sql_session(experiment, data_dir, {"series_model": model})
    session.run(FORECAST_BY_MODEL, {"through": origin, "horizon": horizon})
    _report_series_rows(experiment, session)
    forecasts = spark.table(f"{session.database}.forecasts")
    failures = forecasts.filter("step = 1 AND status = 'failed'").select("error")
    experiment.report_failures("sql_forecast_failures", failures)
    return forecasts


def sql_naive_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    origin: int = ORIGIN,
    horizon: int = HORIZON,
    delivered: Sequence[str] = (),
) -> DataFrame:
    """Write the last-value, mean and same-month forecast files using one SQL script that scans the sales once.

    Returns one column per method for targets with sales in the 12 months ending at ``origin``. To read from
    delimited files, pass ``sell_in=PATH`` and ``forecast_targets=PATH`` in ``delivered``.
    """
    if horizon < 1:
        raise ValueError(
            f"the horizon must be a positive number of steps, got {horizon!r}"
        )
    start_month = shift_month(origin, 1 - SEASON)
    same_month = shift_month(origin, horizon - SEASON)
    experiment = Experiment(spark, output)
    session = sql_session(experiment, data_dir, delivered=_parse_assignments(delivered))
    session.run(
        NAIVE_FORECASTS,
        {"first": start_month, "through": origin, "same_month": same_month},
    )
    _report_series_rows(experiment, session)
    return spark.table(f"{session.database}.naive")
