"""Ingest delivered files into typed tables and quarantine invalid records."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonnecast.functions.periods import month_to_date
from tonnecast.operators.panel import filter_period_range
from tonnecast.operators.quality import check_sales_quality
from tonnecast.session import run_concurrently, create_local_dataframe
from tonnecast.sources import files, lines
from tonnecast.sources.delimited import Delivery, stage_once
from tonnecast.sources.experiment import Experiment
from tonnecast.sources.tables import SCHEMAS, read_table

# Default source file name for each input table.
DELIVERED_FILES = {
    "sell_in": "sell_in.txt.gz",
    "product_catalog": "product_catalog.txt",
    "stock_levels": "stock_levels.txt",
    "forecast_targets": "forecast_targets.txt",
}
_DECLARED_SCHEMA_TABLES = ("sell_in", "forecast_targets")


def build_deliveries(
    folder: str, file_names: Mapping[str, str] = DELIVERED_FILES
) -> dict[str, Delivery]:
    """Map each table name to its ``Delivery``. Sales and targets are tab-separated; other layouts are inferred."""
    return {
        name: Delivery(
            files.join(folder, file_name),
            *((SCHEMAS[name], "\t") if name in _DECLARED_SCHEMA_TABLES else ()),
        )
        for name, file_name in file_names.items()
        if file_name
    }


def stage_inputs(
    spark: SparkSession,
    delivery_dir: str,
    output: str | None = None,
    sales_file: str = DELIVERED_FILES["sell_in"],
    catalog_file: str = DELIVERED_FILES["product_catalog"],
    stock_file: str = DELIVERED_FILES["stock_levels"],
    targets_file: str = DELIVERED_FILES["forecast_targets"],
) -> DataFrame:
    """Stage each delivered file as a typed table, unless already staged, and return a summary per table.

    Pass an empty file name to skip a file. ``output`` can be used as the input directory of any batch job.
    """
    experiment = Experiment(spark, output)
    file_names = dict(
        zip(DELIVERED_FILES, (sales_file, catalog_file, stock_file, targets_file))
    )

    def stage_table(name: str, delivery: Delivery) -> tuple:
        table = experiment.table(name)
        action = stage_once(delivery, table)
        return (
            name,
            action,
            *table.read().agg(F.count("*"), F.count_distinct("product_id")).first(),
        )

    summary_rows = run_concurrently(
        spark,
        [
            partial(stage_table, *item)
            for item in build_deliveries(delivery_dir, file_names).items()
        ],
    )
    return create_local_dataframe(
        spark,
        summary_rows,
        "dataset string, action string, n_rows bigint, n_products bigint",
    )


def store_sales(experiment: Experiment, raw_df: DataFrame) -> DataFrame:
    """Write raw sales to the ``sales`` table in a single pass, partitioned by ``sales_year``.

    Rows with a null or invalid ``periodo`` get a null ``period`` and go to the ``quarantine`` partition.
    """
    sales_year = F.coalesce(F.year("period").cast("string"), F.lit(lines.QUARANTINE))
    sales_df = raw_df.select(month_to_date().alias("period"), "*").withColumn(
        "sales_year", sales_year
    )
    sorted_df = sales_df.sortWithinPartitions(
        "sales_year", "product_id", "period", "customer_id"
    )
    return experiment.table("sales", ["sales_year"]).replace(sorted_df)


def load_sales_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Create or replace the ``sales`` table, with the month as a date and rows sorted within each file.

    Rows with a null or invalid month go to the quarantine partition instead of failing the load.
    """
    stored_df = store_sales(
        Experiment(spark, output), read_table(spark, data_dir, "sell_in")
    )
    return stored_df.filter(F.col("sales_year") != lines.QUARANTINE).drop(
        "periodo", "sales_year"
    )


def validate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues in the sales fact table that would distort totals and forecasts."""
    catalog_df = read_table(spark, data_dir, "product_catalog")
    return check_sales_quality(read_table(spark, data_dir, "sell_in"), catalog_df)


def _read_landed_lines(
    spark: SparkSession, data_dir: str, dataset: str
) -> tuple[DataFrame, DataFrame]:
    landed_df = read_table(spark, data_dir, "landed_lines").filter(
        F.col("dataset") == dataset
    )
    return lines.split_headers_and_body(landed_df.drop("dataset"))


def _store_lines(
    experiment: Experiment, dataset: str, parsed_df: DataFrame, layout: lines.FileLayout
) -> tuple[DataFrame, DataFrame]:
    """Write parsed lines to ``accepted`` and ``quarantine`` partitions in a single pass and report both counts."""
    table_name = f"{dataset}_lines"
    is_accepted = F.col("outcome") == lines.ACCEPTED
    validated_df = lines.with_outcome(parsed_df, layout).drop("has_header")
    with experiment.measuring(
        table_name,
        validated_df,
        accepted=F.count_if(is_accepted),
        rejected=F.count_if(~is_accepted),
    ) as observed_df:
        stored_df = experiment.table(table_name, ["outcome"]).replace(observed_df)
    return (
        stored_df.filter(is_accepted).select(
            "file_name", "line_no", *layout.schema.names
        ),
        stored_df.filter(~is_accepted).select(
            "file_name", "line_no", "line_text", "reason"
        ),
    )


def _load_landed(
    experiment: Experiment, data_dir: str, dataset: str, layout: lines.FileLayout
) -> tuple[DataFrame, DataFrame]:
    parsed_df = lines.parse_lines(
        *_read_landed_lines(experiment.spark, data_dir, dataset), layout
    )
    return _store_lines(experiment, dataset, parsed_df, layout)


def parse_sales_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse and store the delivered sales lines, and return the valid ones as typed rows."""
    accepted_df, _ = _load_landed(
        Experiment(spark, output), data_dir, "sell_in", lines.SALES_LAYOUT
    )
    return accepted_df


def quarantine_sales_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store and return rejected sales lines, and write rejection counts by file and reason."""
    experiment = Experiment(spark, output)
    _, rejected_df = _load_landed(experiment, data_dir, "sell_in", lines.SALES_LAYOUT)
    counts_df = rejected_df.groupBy("file_name", "reason").agg(
        F.count("*").alias("n_lines")
    )
    experiment.table("rejections").replace(counts_df)
    return rejected_df


def parse_catalog_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store and return delivered catalog rows, detecting each file's delimiter and column order."""
    accepted_df, _ = _load_landed(
        Experiment(spark, output), data_dir, "catalog", lines.CATALOG_LAYOUT
    )
    return accepted_df


def parse_stock_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store and return delivered stock rows, detecting each file's delimiter and column order."""
    accepted_df, _ = _load_landed(
        Experiment(spark, output), data_dir, "stocks", lines.STOCK_LAYOUT
    )
    return accepted_df


def parse_target_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store and return the distinct product IDs in the delivered target lists, with line and file counts."""
    experiment = Experiment(spark, output)
    _, body_df = _read_landed_lines(spark, data_dir, "targets")
    accepted_df, _ = _store_lines(
        experiment, "targets", lines.parse_id_lines(body_df), lines.TARGETS_LAYOUT
    )
    targets_df = accepted_df.groupBy("product_id").agg(
        F.count("*").alias("n_lines"), F.count_distinct("file_name").alias("n_files")
    )
    return experiment.table("targets").replace(targets_df)


def load_history_files(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Store and return the monthly series from the CSV files under a filesystem URI."""
    parsed_df = lines.parse_lines(
        *lines.read_text_files(spark, location), lines.HISTORY_LAYOUT
    )
    accepted_df, _ = _store_lines(
        Experiment(spark, output), "history", parsed_df, lines.HISTORY_LAYOUT
    )
    return (
        filter_period_range(accepted_df)
        .withColumn("file_name", lines.base_name("file_name"))
        .drop("line_no")
    )


def detect_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the delimiter, column names and column types of each delivered file."""
    landed_df = read_table(spark, data_dir, "landed_lines").drop("dataset")
    return lines.infer_schemas(*lines.split_headers_and_body(landed_df))
