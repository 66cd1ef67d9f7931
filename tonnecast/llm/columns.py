"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"
# In Spark regexes, \s matches exactly these six characters and is twice as fast as an explicit character class.
WORD_PATTERN = r"\S+"


def sanitize_text(column: str = "text") -> Column:
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def extract_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def document_key() -> Column:
    """Build a non-null join key that matches only rows with the same document ID and text."""
    digest = F.xxhash64(F.isnull("doc_id"), sanitize_text())
    return F.struct(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id"),
        digest.alias("digest"),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once per row no matter how often it is referenced.

    Otherwise, Spark re-evaluates an expression inside a higher-order array function for every element.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def nest_columns(rows: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add ``temp_columns`` alongside it, avoiding name collisions."""
    return rows.select(
        F.struct("*").alias("row"),
        *(expr.alias(name) for name, expr in temp_columns.items())
    )


def unnest_columns(rows: DataFrame, **output_columns: Column) -> DataFrame:
    """Flatten the ``row`` struct. ``output_columns`` replace columns of the same name or are appended."""
    columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in rows.schema["row"].dataType.names
    }
    columns |= {name: expr.alias(name) for name, expr in output_columns.items()}
    return rows.select(*columns.values())
