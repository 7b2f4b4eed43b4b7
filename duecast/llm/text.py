"""Column expressions for document text. Null text is treated as an empty string."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from duecast.functions.columns import ColumnLike, as_column

# ASCII whitespace, equivalent to \s in Spark regular expressions.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def coalesce_text(text: ColumnLike) -> Column:
    return F.coalesce(as_column(text), F.lit(""))


def to_utf8_bytes(text: ColumnLike) -> Column:
    return coalesce_text(text).cast("binary")


def text_key(text: ColumnLike) -> Column:
    """Return a 16-byte content hash. An 8-byte hash would collide across billions of documents."""
    return F.substring(F.unhex(F.sha2(to_utf8_bytes(text), 256)), 1, 16)


def matches(text: ColumnLike, pattern: str) -> Column:
    return F.regexp_extract_all(coalesce_text(text), F.lit(pattern), 0)


def words(text: ColumnLike) -> Column:
    return matches(text, r"\S+")


def word_count(text: ColumnLike) -> Column:
    return F.size(words(text)).cast("long")
