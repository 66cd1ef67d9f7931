"""Column expressions for splitting delimited text and strictly parsing numeric fields."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, LongType, StringType

from tonnecast.functions.tonnes import finite_or_null

# Separators supported in input files, in order of preference.
SEPARATORS = ("\t", ",", ";", "|")

# Patterns that must match the entire field. Casts alone would also accept whitespace, plus signs and words like NaN.
INTEGER = r"\A-?[0-9]+\z"
NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?\z"
MONTH_PATTERN = r"\A[1-9][0-9]{3}(0[1-9]|1[0-2])\z"

# Candidate types for schema inference, narrowest first.
DETECTED_TYPES = ("bigint", "double", "string")


def strip_bom_and_cr(column: str) -> Column:
    """Strip a leading byte-order mark and a trailing carriage return from a line."""
    line = F.col(column)
    has_bom_or_cr = line.startswith("\ufeff") | line.endswith("\r")
    return F.when(
        has_bom_or_cr, F.regexp_replace(line, r"\A\x{FEFF}|\r\z", "")
    ).otherwise(line)


def detect_separator(header: Column, separators: Sequence[str] = SEPARATORS) -> Column:
    """Return the most frequent separator in a header, breaking ties by order in ``separators``."""
    counts = F.array(*[F.regexp_count(header, F.lit(f"[{sep}]")) for sep in separators])
    max_position = F.array_position(counts, F.array_max(counts)).cast("int")
    return F.element_at(F.lit(list(separators)), max_position)


def _split_quoted(line: Column, separator: str) -> Column:
    # Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
    field_pattern = f'("(?:[^"]++|"")*+"|[^"{separator}]*+)[{separator}]'
    terminated_line = F.concat(line, F.lit(separator))
    fields = F.regexp_extract_all(terminated_line, F.lit(field_pattern), 1)
    unquoted = F.transform(
        fields, lambda text: F.regexp_replace(text, r'\A"|"\z|"(")', "$1")
    )
    return F.when(terminated_line.rlike(rf"\A(?:{field_pattern})++\z"), unquoted)


def _split(line: Column, separator: str, quoted: bool) -> Column:
    simple_split = F.split(line, "\\" + separator)
    if not quoted:
        return simple_split
    return F.when(line.contains('"'), _split_quoted(line, separator)).otherwise(
        simple_split
    )


def split_fields(
    line: Column,
    separator: Column,
    separators: Sequence[str] = SEPARATORS,
    quoted: bool = True,
) -> Column:
    """Split a line into fields on its per-row ``separator``, which must be one of ``separators``.

    If ``quoted`` is true, fields may be enclosed in double quotes with inner quotes escaped by
    doubling, and lines with malformed quoting return null. Each separator has its own branch with
    literal patterns, so Spark compiles them only once.
    """
    return F.coalesce(
        *[F.when(separator == sep, _split(line, sep, quoted)) for sep in separators]
    )


def parse_field(text: Column, data_type: DataType) -> Column:
    """Parse a field as ``data_type``, returning null if it is empty, malformed or out of range."""
    if isinstance(data_type, StringType):
        return F.nullif(text, F.lit(""))
    if isinstance(data_type, DoubleType):
        return F.when(
            text.rlike(NUMBER_PATTERN), finite_or_null(text.try_cast(data_type))
        )
    return F.when(text.rlike(INTEGER), text.try_cast(data_type))


def type_rank(text: Column) -> Column:
    """Return the index in ``DETECTED_TYPES`` of the narrowest type that fits a non-empty field."""
    is_integer = parse_field(text, LongType()).isNotNull()
    return F.when(is_integer, 0).when(text.rlike(NUMBER_PATTERN), 1).otherwise(2)


def type_name(max_rank: Column) -> Column:
    """Return a column's type name from its fields' maximum rank, or ``string`` if it has no values."""
    return F.coalesce(F.get(F.lit(list(DETECTED_TYPES)), max_rank), F.lit("string"))
