"""Class balancing of defaults and non-defaults by resampling one of the two classes."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecast.functions.columns import seeded_hash
from duecast.operators.ordering import with_position
from duecast.operators.splits import SEED
from duecast.runtime import get_shuffle_partitions

log = logging.getLogger(__name__)

METHODS = ("oversample", "undersample")


def count_classes(
    df: DataFrame, target: str = "target", allow_one_class: bool = False
) -> tuple[int, int]:
    """Count rows with target 0 and 1. Raise if a class is empty, or only if both are with ``allow_one_class``."""
    counts = df.agg(
        *[F.count_if(F.col(target) == label) for label in (0, 1)]
    ).collect()[0]
    if not (any(counts) if allow_one_class else all(counts)):
        raise ValueError(
            f"Both classes are needed, but {counts[0]} rows have target 0 and {counts[1]} have 1"
        )
    return tuple(counts)


def rebalance(
    df: DataFrame,
    id_column: str,
    method: str,
    target: str = "target",
    replace: bool = True,
    seed: int = SEED,
) -> DataFrame:
    """Resample to equal class sizes, dropping rows whose target is not 0 or 1.

    'oversample' resamples the minority class up to the majority's size; 'undersample' resamples the majority
    class down to the minority's size. On a tie, class 0 is treated as the minority. Sampling is with replacement
    by default; only undersampling supports ``replace=False``.
    """
    if method not in METHODS:
        raise ValueError(f"Unknown balancing method {method!r}; choose from {METHODS}")
    if method == "oversample" and not replace:
        raise ValueError("Oversampling has to draw with replacement")
    counts = count_classes(df, target)
    minority_label = int(counts[1] < counts[0])
    label = minority_label if method == "oversample" else 1 - minority_label
    class_df = df.filter(F.col(target) == label)
    num_rows = counts[label]
    sample_size = counts[1 - label]
    log.info("Class sizes %s become %s", counts, (sample_size, sample_size))

    if replace:
        sampled_df = _sample_with_replacement(
            class_df, id_column, num_rows, sample_size, seed
        )
    else:
        order = [seeded_hash(seed, "draw", id_column), id_column]
        sampled_df = (
            with_position(class_df, order, name="_place", rows=num_rows)
            .filter(f"_place < {sample_size}")
            .drop("_place")
        )
    return df.filter(F.col(target) == 1 - label).unionByName(sampled_df)


def _sample_with_replacement(
    df: DataFrame, id_column: str, num_rows: int, sample_size: int, seed: int
) -> DataFrame:
    """Sample by generating random join keys across the cluster and joining them to the keyed rows."""
    spark = df.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    # Salt small inputs with several keys per row so that a row's samples do not all land in one task.
    keys_per_row = max(1, 16 * num_partitions // num_rows)
    keyed_df = with_position(df, [id_column], name="_place", rows=num_rows).withColumn(
        "_ticket",
        F.expr(
            f"explode(sequence(_place * {keys_per_row}, (_place + 1) * {keys_per_row} - 1))"
        ),
    )
    sample_key = F.pmod(seeded_hash(seed, "draw", "id"), F.lit(num_rows * keys_per_row))
    sample_keys_df = spark.range(sample_size, numPartitions=num_partitions).select(
        sample_key.alias("_ticket")
    )
    return sample_keys_df.join(keyed_df, "_ticket").drop("_ticket", "_place")
