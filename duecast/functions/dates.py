"""Wall-clock time arithmetic that is independent of the session time zone."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from duecast.functions.columns import ColumnLike, as_column, integer_divide

MICROS_PER_DAY = 86_400_000_000
_NULLS_LAST_SORT_KEY = 2**63 - 1
_MAX_DATE_RANGE_DAYS = 366 * 10_000


def timestamp(moment: date | str) -> Column:
    return F.lit(str(moment)).cast("timestamp_ntz")


def epoch_micros(moment: ColumnLike) -> Column:
    elapsed = as_column(moment).cast("timestamp_ntz") - F.expr(
        "TIMESTAMP_NTZ '1970-01-01'"
    )
    return integer_divide(elapsed, F.expr("INTERVAL '0.000001' SECOND"))


def from_epoch_micros(micros: int | None) -> datetime | None:
    """Convert a collected ``epoch_micros`` value to a naive datetime."""
    return (
        None
        if micros is None
        else datetime(1970, 1, 1) + timedelta(microseconds=micros)
    )


def timestamp_sort_key(moment: ColumnLike) -> Column:
    """Return a numeric sort key for a timestamp, with nulls last."""
    return F.coalesce(epoch_micros(moment), F.lit(_NULLS_LAST_SORT_KEY))


def age_days(moment: ColumnLike, now: ColumnLike) -> Column:
    """Return the number of elapsed 24-hour days, floored: two hours ago is 0, two hours ahead is -1."""
    # Division truncates toward zero, so add an offset that makes the interval positive for any dates.
    shifted_interval = (
        as_column(now)
        - as_column(moment).cast("timestamp_ntz")
        + F.expr(f"INTERVAL {_MAX_DATE_RANGE_DAYS} DAYS")
    )
    return (
        integer_divide(shifted_interval, F.expr("INTERVAL 1 DAY"))
        - _MAX_DATE_RANGE_DAYS
    )


def month_start(moment: ColumnLike) -> Column:
    return F.trunc(as_column(moment).cast("date"), "month")


def week_start(moment: ColumnLike) -> Column:
    """Truncate a timestamp to the Monday of its week."""
    return F.trunc(as_column(moment).cast("date"), "week")
