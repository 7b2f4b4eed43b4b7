"""Cleaning and tokenizing transaction descriptions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from duecast.functions.columns import ColumnLike, as_column

# Regex character class contents that match Unicode whitespace in Spark and Arrow, respectively.
WHITE_SPACE = r"\p{IsWhite_Space}"
ARROW_WHITE_SPACE = r"\t-\r\x85\pZ"
# The file, group, record and unit separators, which Python's str.split also treats as whitespace.
ASCII_SEPARATORS = r"\x1c-\x1f"
# Non-whitespace characters preserved by cleaning: lowercase Russian and Latin letters, and digits.
ALLOWED_CHARACTERS = "а-яa-z0-9"


def lowered(text: ColumnLike) -> Column:
    """Lowercase text using Unicode rules, treating null as an empty string."""
    return F.lower(F.coalesce(as_column(text), F.lit("")))


def words(text: ColumnLike, ascii_separators: bool = False) -> Column:
    """Split text on whitespace and, optionally, ``ASCII_SEPARATORS``, without normalizing the words."""
    return F.array_remove(
        F.split(as_column(text), f"[{_get_whitespace_chars(ascii_separators)}]"), ""
    )


def tokens(text: ColumnLike, ascii_separators: bool = False) -> Column:
    """Tokenize text into lowercase ``words``, preserving punctuation."""
    return words(lowered(text), ascii_separators)


def remove_special_characters(
    text: ColumnLike, ascii_separators: bool = False
) -> Column:
    """Remove all characters except ``ALLOWED_CHARACTERS`` and the delimiters used by ``words``."""
    return F.regexp_replace(
        as_column(text),
        f"[^{ALLOWED_CHARACTERS}{_get_whitespace_chars(ascii_separators)}]",
        "",
    )


def clean_text(
    text: ColumnLike, lowercase: bool = True, remove_special: bool = True
) -> Column:
    """Normalize text to ``ALLOWED_CHARACTERS`` and single spaces.

    Other characters are removed rather than replaced with spaces, so "Web-Shop №7" becomes "webshop 7".
    This includes uppercase letters when ``lowercase`` is false. ``ASCII_SEPARATORS`` are treated as whitespace.
    """
    cleaned = lowered(text) if lowercase else F.coalesce(as_column(text), F.lit(""))
    if remove_special:
        cleaned = remove_special_characters(cleaned, ascii_separators=True)
    return F.array_join(words(cleaned, ascii_separators=True), " ")


def estimate_row_bytes(text: ColumnLike) -> Column:
    """Estimate the size in bytes of a row containing this text and a key."""
    return 16 + F.coalesce(F.octet_length(as_column(text)), F.lit(0))


def _get_whitespace_chars(ascii_separators: bool) -> str:
    return WHITE_SPACE + ASCII_SEPARATORS if ascii_separators else WHITE_SPACE
