"""Read well-formed delimited files, plain or compressed, with Spark's CSV source and stage them once.

Malformed lines, or files with different column orders, make the read fail. For deliveries that may
contain either, see :mod:`tonnecast.sources.lines`.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tonnecast.functions import text
from tonnecast.sources.versioned import VersionedTable

# Preserve whitespace, escape quotes by doubling them, and parse infinities as Spark writes them.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
}

# An unquoted empty field is always null. A sentinel that never occurs in the data keeps "" an empty string.
_NO_NULL_MARKER = "\0null\0"


@dataclass(frozen=True)
class Delivery:
    """An input file, or directory of files, with a header. Schema and separator are inferred if omitted."""

    path: str
    schema: StructType | None = None
    separator: str | None = None


def _has_one_row_per_line(spark: SparkSession, path: str) -> bool:
    """Check, with a parallel scan, whether an uncompressed file is splittable at any line boundary.

    It is not if a line has an unclosed quote, or contains only tabs, since the line reader would skip that row.
    """
    lines = spark.read.text(path)
    if all(name.endswith(".gz") for name in lines.inputFiles()):
        return False
    has_unclosed_quote = (
        F.length("value") - F.length(F.replace("value", F.lit('"')))
    ) % 2 == 1
    return lines.filter(
        has_unclosed_quote | F.col("value").rlike(r"\A[\x00-\x20]+\z")
    ).isEmpty()


def _detect_separator(spark: SparkSession, path: str) -> str:
    header = spark.read.text(path).filter("_metadata.file_block_start = 0").limit(1)
    row = header.select(text.detect_separator(F.col("value"))).first()
    return row[0] if row else text.SEPARATORS[0]


def _cast_to_inferred_types(raw_df: DataFrame) -> DataFrame:
    """Cast each column to the narrowest type that fits all its values. Zero-padded codes remain strings."""
    columns = [F.col("`" + name.replace("`", "``") + "`") for name in raw_df.columns]
    ranks = [
        F.when(column.isin("NaN", "Infinity", "-Infinity"), 1)
        .when(column.rlike(r"\A-?0[0-9]"), 2)
        .when(column.isNotNull(), text.type_rank(column))
        for column in columns
    ]
    types = raw_df.agg(*[text.type_name(F.max(rank)) for rank in ranks]).first()
    return raw_df.select(
        *[column.cast(data_type) for column, data_type in zip(columns, types)]
    )


def read_delimited(spark: SparkSession, delivery: Delivery) -> DataFrame:
    """Read a delivery into a typed DataFrame, matching columns by header name rather than position."""
    reader = spark.read.options(
        **CSV_DIALECT,
        sep=delivery.separator or _detect_separator(spark, delivery.path),
        multiLine=not _has_one_row_per_line(spark, delivery.path),
        nullValue=_NO_NULL_MARKER,
        enforceSchema=False,
        mode="FAILFAST",
    )
    raw_df = reader.csv(delivery.path)
    declared_schema = delivery.schema
    if declared_schema is None:
        return _cast_to_inferred_types(raw_df)
    if sorted(raw_df.columns) != sorted(declared_schema.names):
        raise ValueError(
            f"{delivery.path} has columns {raw_df.columns}, not {declared_schema.names}"
        )
    read_schema = StructType([declared_schema[name] for name in raw_df.columns])
    return reader.schema(read_schema).csv(delivery.path).select(*declared_schema.names)


def stage_once(delivery: Delivery, table: VersionedTable) -> str:
    """Load a delivery into ``table`` and return ``landed``, or return ``kept`` if a complete table exists."""
    if table.exists():
        return "kept"
    table.replace(read_delimited(table.spark, delivery))
    return "landed"
