"""Offer features, passed to the classifier alongside the encoded history."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from duecast.functions.columns import ColumnLike, as_column, integer_divide

# History lengths are bucketed in steps of 50 transactions; bucket 10 also holds all longer histories.
SIZE_BUCKET_WIDTH = 50
MAX_SIZE_BUCKET = 10


def offer_month(offer_date: ColumnLike) -> Column:
    """Return the zero-based month (0-11), or 0 if the date is null or unparseable."""
    return F.coalesce(
        F.month(as_column(offer_date).try_cast("timestamp_ntz")) - 1, F.lit(0)
    )


def history_size_bucket(history_length: ColumnLike) -> Column:
    return F.least(
        integer_divide(history_length, SIZE_BUCKET_WIDTH), F.lit(MAX_SIZE_BUCKET)
    ).cast("int")


def offer_vector(offer_date: ColumnLike, history_length: ColumnLike) -> Column:
    return F.array(offer_month(offer_date), history_size_bucket(history_length)).cast(
        "array<bigint>"
    )
