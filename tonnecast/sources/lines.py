"""Parse raw text lines into typed rows, mapping columns by each file's header.

Lines are rows of ``file_name``, ``line_no`` and ``line_text``. Headers are joined onto the lines, so
parsing stays distributed and a file never has to fit in a single partition, however large it is.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from tonnecast.functions import text
from tonnecast.operators.joins import lookup_join
from tonnecast.session import materialize, repartition_small_scan
from tonnecast.sources.tables import SCHEMAS

ACCEPTED, QUARANTINE = "accepted", "quarantine"


@dataclass(frozen=True)
class FileLayout:
    """Schema and parsing options for one file type. A ``periodo`` column must always hold a valid month."""

    schema: StructType
    separators: tuple[str, ...]
    quoted: bool = False
    # Required columns must not be empty. In lenient columns, invalid values become null without rejecting the line.
    required: tuple[str, ...] = ()
    lenient: tuple[str, ...] = ()


SALES_LAYOUT = FileLayout(SCHEMAS["sell_in"], ("\t",))
HISTORY_LAYOUT = FileLayout(SCHEMAS["ideal_history"], (",",), required=("product_id",))
CATALOG_LAYOUT = FileLayout(
    SCHEMAS["product_catalog"],
    text.SEPARATORS,
    quoted=True,
    required=("product_id",),
    lenient=("sku_size",),
)
TARGETS_LAYOUT = FileLayout(
    SCHEMAS["forecast_targets"], ("\t",), required=("product_id",)
)
STOCK_LAYOUT = FileLayout(
    SCHEMAS["stock_levels"], text.SEPARATORS, quoted=True, required=("product_id",)
)


def split_headers_and_body(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split lines, numbered from 1, into header lines and data lines."""
    body = repartition_small_scan(lines.filter("line_no > 1"), "file_name", "line_no")
    return lines.filter("line_no = 1"), body


def read_text_files(spark: SparkSession, location: str) -> tuple[DataFrame, DataFrame]:
    """Read the plain or compressed files under a file system URI, and return their header lines and all lines.

    ``file_name`` is a file's full URI. Large uncompressed files are read in splits, so ``line_no`` is
    unique but only orders lines within a split; the split at offset 0 begins with the header.
    """
    raw_df = spark.read.text(location, lineSep="\n", recursiveFileLookup=True)
    lines = materialize(
        raw_df.selectExpr(
            "_metadata.file_path AS file_name",
            "_metadata.file_block_start = 0 AS opens_file",
            "monotonically_increasing_id() AS line_no",
            "value AS line_text",
        )
    )
    first_line = F.min_by(F.struct("line_no", "line_text"), "line_no").alias("first")
    headers = (
        lines.filter("opens_file")
        .groupBy("file_name")
        .agg(first_line)
        .select("file_name", "first.*")
    )
    return headers, lines.drop("opens_file")


def base_name(uri_col: str) -> Column:
    """Extract the URL-decoded base file name from a URI column."""
    return F.url_decode(
        F.replace(F.substring_index(uri_col, "/", -1), F.lit("+"), F.lit("%2B"))
    )


def _read_headers(
    headers: DataFrame, separators: tuple[str, ...], quoted: bool
) -> DataFrame:
    """Return each file's ``separator`` and column ``names``. Malformed quotes are treated as literal text."""
    header = F.col("header")
    separator = F.col("separator")
    names = [
        text.split_fields(header, separator, separators, mode)
        for mode in (quoted, False)
    ]
    return (
        headers.withColumn("header", text.strip_bom_and_cr("line_text"))
        .withColumn("separator", text.detect_separator(header, separators))
        .withColumn("names", F.coalesce(*names))
        .selectExpr("file_name", "line_no AS header_no", "separator", "names")
    )


def _with_fields(
    body: DataFrame, formats: DataFrame, separators: tuple[str, ...], quoted: bool
) -> DataFrame:
    fields = text.split_fields(
        F.col("stripped"), F.col("separator"), separators, quoted
    )
    return (
        lookup_join(body, formats, ["file_name"], "line_no", "left")
        .filter("NOT line_no <=> header_no")
        .withColumn("stripped", text.strip_bom_and_cr("line_text"))
        .withColumn("fields", fields)
    )


def _rejection_reason(layout: FileLayout) -> Column:
    """Return the first rejection reason that applies to a line, or null if it is valid."""
    reason = F.when(F.isnull("positions"), "header")
    reason = reason.when(F.isnull("fields"), "quotes")
    reason = reason.when(F.size("fields") != len(layout.schema), "field_count")
    if "periodo" in layout.schema.names:
        reason = reason.when(~F.col("periodo_text").rlike(text.MONTH_PATTERN), "period")
    invalid_conditions = [
        (
            f"{name} IS NULL"
            if name in layout.required
            else f"({name} IS NULL AND {name}_text <> '')"
        )
        for name in layout.schema.names
        if name not in layout.lenient and layout.schema[name].dataType != StringType()
    ]
    return reason.when(F.expr(" OR ".join(invalid_conditions)), "number")


def parse_lines(headers: DataFrame, body: DataFrame, layout: FileLayout) -> DataFrame:
    """Parse the non-header lines of ``body``, adding the layout's typed columns, ``has_header`` and ``reason``.

    A header must list exactly the layout's columns, in any order. ``reason`` is null for a valid line,
    otherwise the first failed check: ``header``, ``quotes``, ``field_count``, ``period`` or ``number``.
    """
    names = layout.schema.names
    positions = F.array(
        *[F.array_position("names", name).cast("int") for name in names]
    )
    formats = _read_headers(headers, layout.separators, layout.quoted).select(
        "file_name",
        "header_no",
        "separator",
        F.when(F.sort_array("names") == F.lit(sorted(names)), positions).alias(
            "positions"
        ),
    )
    raw_cols = {
        f"{name}_text": F.expr(f"get(fields, positions[{i}] - 1)")
        for i, name in enumerate(names)
    }
    typed_cols = {
        field.name: text.parse_field(F.col(f"{field.name}_text"), field.dataType)
        for field in layout.schema
    }
    return (
        _with_fields(body, formats, layout.separators, layout.quoted)
        .withColumns(raw_cols)
        .withColumns(typed_cols)
        .withColumns(
            {
                "has_header": F.isnotnull("separator"),
                "reason": _rejection_reason(layout),
            }
        )
        .select(*body.columns, *names, "has_header", "reason")
    )


def with_outcome(parsed_df: DataFrame, layout: FileLayout) -> DataFrame:
    """Add the ``outcome`` column, keeping parsed values only for valid lines and raw text only for rejected ones."""
    is_valid = F.isnull("reason")
    return parsed_df.withColumns(
        {
            **{name: F.when(is_valid, F.col(name)) for name in layout.schema.names},
            "line_text": F.when(~is_valid, F.col("line_text")),
            "outcome": F.when(is_valid, ACCEPTED).otherwise(QUARANTINE),
        }
    )


def parse_id_lines(body: DataFrame) -> DataFrame:
    """Parse a single-column list of product IDs. Unlike :func:`parse_lines`, this needs no header."""
    parsed_df = body.withColumn(
        "product_id", text.parse_field(text.strip_bom_and_cr("line_text"), LongType())
    )
    return parsed_df.withColumn("reason", F.when(F.isnull("product_id"), "number"))


def infer_schemas(headers: DataFrame, body: DataFrame) -> DataFrame:
    """Return the separator, name, value count and narrowest matching type for each column of each file.

    Inference uses every well-formed line whose field count matches the header, without sampling.
    """
    formats = materialize(_read_headers(headers, text.SEPARATORS, quoted=True))
    field_counts = formats.select(
        "file_name", "header_no", "separator", F.size("names").alias("width")
    )
    valid_fields = F.when(F.size("fields") == F.col("width"), F.col("fields"))
    column_stats = (
        _with_fields(body, field_counts, text.SEPARATORS, quoted=True)
        .select("file_name", F.posexplode(valid_fields).alias("index", "field"))
        .filter("field <> ''")
        .groupBy("file_name", "index")
        .agg(
            F.count("*").alias("n_values"),
            F.max(text.type_rank(F.col("field"))).alias("rank"),
        )
    )
    columns = formats.select("*", F.posexplode("names").alias("index", "column_name"))
    return columns.join(column_stats, ["file_name", "index"], "left").select(
        "file_name",
        (F.col("index") + 1).alias("position"),
        "separator",
        "column_name",
        F.coalesce("n_values", F.lit(0)).alias("n_values"),
        text.type_name(F.col("rank")).alias("data_type"),
    )
