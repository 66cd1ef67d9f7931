"""Run SQL scripts against named tables.

Statements are executed as Spark SQL. Two statement types that Spark's built-in catalog does not support are
translated into a query followed by a write:

    CREATE [OR REPLACE] TABLE name [CLUSTERED BY (keys) [SORTED BY (order)] [INTO n BUCKETS]] AS query
    COPY name | (query) TO 'file.csv' [(HEADER, DELIMITER ',')]

The query in a CREATE statement may read from the table it replaces.
"""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tonnecast.functions.periods import MIN_MONTH, MAX_MONTH
from tonnecast.sources import files
from tonnecast.sources.catalog import (
    BucketSpec,
    save_table,
    get_table_location,
    unique_name,
)
from tonnecast.sources.delimited import CSV_DIALECT
from tonnecast.sources.experiment import Experiment
from tonnecast.sql.models import SeriesModel, create_model_udtf

# Comments, strings, quoted identifiers and hints are single tokens, so semicolons and comment markers in them are ignored.
_TOKEN_PATTERN = re.compile(
    r"""(?P<comment>--[^\n]*|/\*(?!\+).*?\*/) | /\*.*?\*/ | r'[^']*' | r"[^"]*"
    | '(?:\\.|[^'\\])*' | "(?:\\.|[^"\\])*" | `[^`]*` | \w+ | .""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_CREATE_PATTERN = re.compile(
    r"""CREATE \s+ (?P<replace>OR \s+ REPLACE \s+)? TABLE \s+ `?(?P<name>\w+)`? \s+ (?:USING \s+ parquet \s+)?
    (?:CLUSTERED \s+ BY \s* \((?P<keys>[^)]*)\) \s* (?:SORTED \s+ BY \s* \((?P<order>[^)]*)\) \s*)?
    (?:INTO \s+ (?P<buckets>\d+) \s+ BUCKETS \s+)?)? AS\b (?P<query>.*)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_COPY_PATTERN = re.compile(
    r"""COPY\b \s* (?P<rows>.+?) \s* \bTO \s+ '(?P<file>[^']*)'
    \s* (?:\( \s* HEADER \s* (?:, \s* DELIMITER \s* '(?P<separator>.)' \s*)? \))?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)

# The library's month and tonnage helpers, defined as SQL functions that Spark inlines.
FUNCTIONS = {
    "is_finite(tn DOUBLE)": "abs(tn) < double('inf')",
    "is_valid_month(month BIGINT)": f"month >= {MIN_MONTH} AND month <= {MAX_MONTH} AND (month - 1) % 100 < 12",
    "month_to_date(periodo BIGINT)": "try_to_date(string(periodo), 'yyyyMM')",
    "clip_non_negative(tn DOUBLE)": "IF(isnan(tn) OR tn < 0, 0, tn)",
}


def split_statements(script: str) -> list[str]:
    """Split a script on semicolons, stripping comments and dropping empty statements."""
    statement_tokens = [[]]
    for token in _TOKEN_PATTERN.finditer(script):
        if token[0] == ";":
            statement_tokens.append([])
        else:
            statement_tokens[-1].append(" " if token["comment"] else token[0])
    return [
        statement
        for tokens in statement_tokens
        if (statement := "".join(tokens).strip())
    ]


class SqlSession:
    """An isolated session for running SQL scripts, with ``tables`` and ``models`` registered by name.

    It inherits the settings, views and functions of the experiment's Spark session but has its own namespace, so
    names never collide between sessions. Tables created by scripts are stored in the experiment's folder and are visible
    to other sessions in the schema ``database``. ``reports/sql_tables.json`` lists their row counts and locations.
    """

    def __init__(
        self,
        experiment: Experiment,
        tables: Mapping[str, DataFrame],
        models: Mapping[str, SeriesModel] | None = None,
    ):
        parent_session = experiment.spark
        self._experiment = experiment
        self.spark = SparkSession(
            parent_session.sparkContext, parent_session._jsparkSession.cloneSession()
        )
        self.database = unique_name("script")
        self.made = []
        self._folder = files.qualify_path(parent_session, experiment.path("tables"))
        self.spark.sql(
            f"CREATE DATABASE {self.database} LOCATION :folder",
            {"folder": self._folder},
        )
        self.spark.catalog.setCurrentDatabase(self.database)
        for signature, body in FUNCTIONS.items():
            self.spark.sql(
                f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}"
            )
        for name, df in tables.items():
            self.offer_table(name, df)
        for name, model in (models or {}).items():
            self.spark.udtf.register(name, create_model_udtf(model))

    def offer_table(self, name: str, df: DataFrame) -> None:
        """Register ``df`` as the temp view ``name``. The projection prevents an INSERT from modifying its source files."""
        temp_view_name = unique_name("offered")
        df.select("*").createGlobalTempView(temp_view_name)
        global_temp_db = self.spark.conf.get("spark.sql.globalTempDatabase")
        self.spark.table(f"{global_temp_db}.{temp_view_name}").createOrReplaceTempView(
            name
        )
        self.spark.catalog.dropGlobalTempView(temp_view_name)

    def run(
        self, script: str, parameters: Mapping[str, object] | None = None
    ) -> DataFrame:
        """Execute the statements in order and return the result of the last one.

        ``:name`` markers are bound to values in ``parameters``, which are never parsed as SQL. Errors are annotated
        with the failing statement; tables created by earlier statements are not rolled back.
        """
        statements = split_statements(script)
        if not statements:
            raise ValueError("the script has no statement")
        for number, statement in enumerate(statements, 1):
            try:
                result_df = self._execute(statement, dict(parameters or {}))
            except Exception as error:
                error.add_note(f"in statement {number} of the script: {statement}")
                raise
        return result_df

    def _execute(self, statement: str, parameters: dict) -> DataFrame:
        if create_match := _CREATE_PATTERN.fullmatch(statement):
            bucket_columns, sort_columns = (
                re.findall(r"\w+", create_match[group] or "")
                for group in ("keys", "order")
            )
            bucket_spec = (
                BucketSpec(
                    bucket_columns, sort_columns, int(create_match["buckets"] or 0)
                )
                if bucket_columns
                else None
            )
            df = self.spark.sql(create_match["query"], parameters)
            return self._create(
                create_match["name"], df, bucket_spec, bool(create_match["replace"])
            )
        if copy_match := _COPY_PATTERN.fullmatch(statement):
            df = self.spark.sql(f"SELECT * FROM {copy_match['rows']}", parameters)
            return self._export(df, copy_match["file"], copy_match["separator"] or ",")
        return self.spark.sql(statement, parameters)

    def _create(
        self, name: str, df: DataFrame, bucket_spec: BucketSpec | None, replace: bool
    ) -> DataFrame:
        stored_df = save_table(df, name, self._folder, bucket_spec, replace)
        self.made.append(
            {
                "table": name,
                "rows": stored_df.count(),
                "folder": get_table_location(self.spark, name),
            }
        )
        self._experiment.report("sql_tables", database=self.database, made=self.made)
        return stored_df

    def _export(self, df: DataFrame, file_name: str, separator: str) -> DataFrame:
        if not re.fullmatch(r"\w[\w -]*\.[\w.]+", file_name):
            raise ValueError(
                f"{file_name!r} is not the name of a file in the experiment's folder"
            )
        with self._experiment.replacing(file_name) as temp_path:
            df.write.options(**CSV_DIALECT).csv(temp_path, sep=separator)
        return df
