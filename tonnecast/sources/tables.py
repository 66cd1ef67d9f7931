"""Schemas and readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tonnecast.sources import files
from tonnecast.sources.versioned import VersionedTable


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TEXT = StringType()

SCHEMAS = {
    "sell_in": _build_schema(
        periodo=_INT,
        customer_id=_LONG,
        product_id=_LONG,
        plan_precios_cuidados=_INT,
        cust_request_qty=_LONG,
        cust_request_tn=_DOUBLE,
        tn=_DOUBLE,
    ),
    "product_catalog": _build_schema(
        product_id=_LONG,
        cat1=_TEXT,
        cat2=_TEXT,
        cat3=_TEXT,
        brand=_TEXT,
        sku_size=_LONG,
        descripcion=_TEXT,
    ),
    "forecast_targets": _build_schema(product_id=_LONG),
    "stock_levels": _build_schema(periodo=_INT, product_id=_LONG, stock_final=_DOUBLE),
    "training_cohorts": _build_schema(product_id=_LONG, cohort=_TEXT),
    "product_baskets": _build_schema(basket_id=_LONG, product_id=_LONG),
    "ideal_history": _build_schema(product_id=_LONG, periodo=_INT, tn=_DOUBLE),
    "ideal_truth": _build_schema(product_id=_LONG, tn_real=_DOUBLE),
    "forecast_checkpoint": _build_schema(product_id=_LONG, tn=_DOUBLE),
    "submitted_forecasts": _build_schema(
        product_id=_LONG, experiment=_TEXT, variant=_TEXT, tn=_DOUBLE
    ),
    "landed_lines": _build_schema(
        file_name=_TEXT, line_no=_LONG, dataset=_TEXT, line_text=_TEXT
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, either a single Parquet file or a folder of Parquet files."""
    return files.join(data_dir, f"{name}.parquet")


def _find_staged_table(
    spark: SparkSession, data_dir: str, name: str
) -> VersionedTable | None:
    """Return the staged table in ``data_dir``, or None if it is missing or a plain Parquet table takes precedence."""
    table = VersionedTable(spark, files.join(data_dir, name))
    return (
        table
        if not files.exists(spark, table_path(data_dir, name)) and table.exists()
        else None
    )


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return (
        files.exists(spark, table_path(data_dir, name))
        or _find_staged_table(spark, data_dir, name) is not None
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, from plain Parquet or from a staged table."""
    if staged := _find_staged_table(spark, data_dir, name):
        return staged.read().to(SCHEMAS[name])
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def table_fingerprint(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a fingerprint that changes whenever the table's files change."""
    staged = _find_staged_table(spark, data_dir, name)
    return files.fingerprint(
        spark, staged.path if staged else table_path(data_dir, name)
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 0
) -> DataFrame:
    """Read an input table as a file stream. By default, each micro-batch includes all available files."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if not files.is_folder(spark, table_path(data_dir, name)):
        # The file source requires a folder or a glob. The braces turn a single file path into a glob.
        name = "{" + name + "}"
    return reader.parquet(table_path(data_dir, name))
