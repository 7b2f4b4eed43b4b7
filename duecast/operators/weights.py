"""Sample weights that favour recent rows, rare classes or both."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecast.operators.buckets import age_in_days, max_timestamp
from duecast.operators.joins import Lookup

METHODS = ("temporal", "balanced", "combined")
SCALES = ("unit", "row_count")

# The raw recency weight decays toward a floor by a factor of e per year.
DECAY_DAYS = 365
RECENCY_FLOOR = 0.5
# Coefficients for combining the recency and class weights.
RECENCY_SHARE, CLASS_SHARE = 0.7, 0.3


def with_recency_weight(
    df: DataFrame, date_column: str, decay: float = 1.0
) -> DataFrame:
    """Add ``age_days``, relative to the latest date, and ``recency_weight``. Both are null for null dates.

    The weights sum to the row count. A larger ``decay`` makes them decay more slowly.
    """
    with_age_df = df.withColumn("age_days", age_in_days(df, date_column))
    raw_weight = F.exp(-F.col("age_days") / (DECAY_DAYS * decay)) + RECENCY_FLOOR
    scale_factor = with_age_df.agg(F.count("*") / F.sum(raw_weight)).collect()[0][0]
    return with_age_df.withColumn("recency_weight", raw_weight * F.lit(scale_factor))


def with_class_weight(df: DataFrame, target_column: str = "target") -> DataFrame:
    """Add a balanced ``class_weight`` with mean 1 and an equal total per class; null if the class is missing."""
    class_counts_df = (
        df.dropna(subset=[target_column])
        .groupBy(target_column)
        .agg(F.count("*").alias("_class_rows"))
    )
    class_lookup = Lookup.build(class_counts_df)
    row_count = class_lookup.table.agg(F.sum("_class_rows")).collect()[0][0] or 0
    weight = row_count / (F.col("_class_rows") * class_lookup.rows)
    return (
        class_lookup.join(df, [target_column])
        .withColumn("class_weight", weight)
        .drop("_class_rows")
    )


def blended_weight(
    recency_share: float = RECENCY_SHARE, class_share: float = CLASS_SHARE
) -> Column:
    """Return the weighted average of ``recency_weight`` and ``class_weight``, which also has mean 1."""
    weighted_sum = (
        F.col("recency_weight") * recency_share + F.col("class_weight") * class_share
    )
    return weighted_sum / (recency_share + class_share)


def with_sample_weight(
    df: DataFrame,
    method: str = "temporal",
    date_column: str | None = None,
    target_column: str = "target",
    scale: str = "unit",
) -> DataFrame:
    """Add ``weight``, keeping its ``recency_weight`` and ``class_weight`` components.

    The mean weight is 1 with scale 'unit' and the row count with scale 'row_count'. Drop rows
    missing a value that the method requires first, or they get a null weight.
    """
    if method not in METHODS:
        raise ValueError(f"Unknown weighting method {method!r}; choose from {METHODS}")
    if scale not in SCALES:
        raise ValueError(f"Unknown weight scale {scale!r}; choose from {SCALES}")
    if method != "balanced" and date_column is None:
        raise ValueError(f"Weighting method {method!r} needs a date column")

    weighted_df = df
    if method != "balanced":
        weighted_df = with_recency_weight(weighted_df, date_column)
    if method != "temporal":
        weighted_df = with_class_weight(weighted_df, target_column)
    scale_factor = df.count() if scale == "row_count" else 1
    return weighted_df.withColumn("weight", unit_weight(method) * scale_factor)


def unit_weight(method: str) -> Column:
    """Return the method's weight with mean 1, using the columns added by ``with_sample_weight``."""
    weight_by_method = {
        "temporal": F.col("recency_weight"),
        "balanced": F.col("class_weight"),
    }
    return weight_by_method[method] if method in weight_by_method else blended_weight()


def fill_null_dates_with_latest(df: DataFrame, date_column: str) -> Column:
    """Return the date column with nulls replaced by the DataFrame's latest date."""
    return F.coalesce(date_column, max_timestamp(df, date_column))
