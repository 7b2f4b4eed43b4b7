"""Extract the URL components that identify a site."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from duecast.functions.columns import ColumnLike, as_column

# Capture groups: (1) the host without credentials or port, (2) the first directory in the path.
URL_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)[^/?#]*(?:/([^/?#]*)/)?"


def host(url: ColumnLike) -> Column:
    """Return the lowercase host, or null if the URL has none."""
    return F.nullif(
        F.lower(F.regexp_extract(as_column(url), URL_PATTERN, 1)), F.lit("")
    )


def extract_url_section(url: ColumnLike) -> Column:
    """Return the first directory in the URL path, or an empty string for a top-level page."""
    return F.regexp_extract(as_column(url), URL_PATTERN, 2)
