"""Strict CSV field parsing.

Spark's CSV reader matches columns by position, repairs malformed quotes and trims numbers. These
stricter rules are needed for exports whose headers vary and whose malformed lines must be
quarantined verbatim.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

from duecast.functions.columns import ColumnLike, array_literal, as_column

# Strings that represent null in the exports.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "null")

# Accepted value formats.
INTEGER = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*|\.[0-9]+)"
SCIENTIFIC_PATTERN = DECIMAL_PATTERN + r"(?:[eE][+-]?[0-9]+)?"
DATETIME_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2})?"

# Possessive quantifiers keep matching linear-time and avoid stack overflows on very long lines.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        matches(line, f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"), quoted_fields
    )


def unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def column_names(header: ColumnLike) -> Column:
    """Parse the column names from a header line. Return null if the quoting is malformed."""
    return F.transform(split_fields(as_column(header)), unquote)


def extract_field_value(field: Column) -> Column:
    """Return the unquoted field value, or null if it is one of ``NULL_TOKENS``."""
    null_tokens = [*NULL_TOKENS, *(f'"{token}"' for token in NULL_TOKENS)]
    # Using ``isin`` on every column would generate so much code that the JVM stops compiling the stage.
    return F.when(
        ~F.array_contains(array_literal(null_tokens, "string"), field), unquote(field)
    )


def parse_value(
    text: Column, data_type: DataType, number_format: str = DECIMAL_PATTERN
) -> Column:
    """Parse text as ``data_type``, returning null if it does not match the expected format."""
    type_patterns = (
        (IntegralType, INTEGER),
        (FractionalType, number_format),
        ((DateType, TimestampType, TimestampNTZType), DATETIME_PATTERN),
    )
    for type_classes, pattern in type_patterns:
        if isinstance(data_type, type_classes):
            return F.when(matches(text, pattern), text.try_cast(data_type))
    return text.try_cast(data_type)
