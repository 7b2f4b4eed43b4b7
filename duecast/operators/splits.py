"""Train, validation and test splits. Each adds a column instead of returning several DataFrames.

Sizes are exact, and membership depends only on the rows and the seed, never on the file layout.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecast.functions.columns import (
    ColumnLike,
    multiply_exact,
    seeded_hash,
    integer_divide,
)
from duecast.functions.dates import (
    epoch_micros,
    from_epoch_micros,
    timestamp_sort_key,
    timestamp,
)
from duecast.operators.ordering import get_keys_at_positions, sort_key, with_position
from duecast.runtime import limit_sketch_partitions, materialize

log = logging.getLogger(__name__)

SEED = 42
TRAIN, VAL, TEST = "train", "val", "test"


@dataclass(frozen=True)
class SplitRatios:
    """Fractions of rows assigned to the train, validation and test sets."""

    train: float = 0.6
    val: float = 0.2
    test: float = 0.2

    def __post_init__(self):
        ratios = (self.train, self.val, self.test)
        if min(ratios) < 0 or not math.isclose(sum(ratios), 1, abs_tol=1e-9):
            raise ValueError(
                f"Split ratios must be non-negative and add up to 1, not {ratios}"
            )

    def exact(self) -> list[Fraction]:
        """Return the ratios as fractions without floating-point error, such as 3/5 for 0.6."""
        return [
            Fraction(ratio).limit_denominator(10**6)
            for ratio in (self.train, self.val, self.test)
        ]


DEFAULT_RATIOS = SplitRatios()


def split_in_order(
    df: DataFrame, order_by: Sequence[ColumnLike], ratios: SplitRatios = DEFAULT_RATIOS
) -> DataFrame:
    """Add a ``split`` column based on each row's position in the sort order.

    The first ``floor(n * train)`` rows go to train, the next ``floor(n * val)`` to validation and
    the remainder to test. With a test ratio of 0, the remainder goes to validation instead.

    Only the sort keys at the two split boundaries are looked up. Rows are then labelled by
    comparing their key to those, so the table itself is neither sorted nor shuffled.
    """
    row_count = df.count()
    train_ratio, val_ratio, test_ratio = ratios.exact()
    train_count = math.floor(row_count * train_ratio)
    boundaries = [
        train_count,
        train_count + math.floor(row_count * val_ratio) if test_ratio else row_count,
    ]
    boundary_keys = get_keys_at_positions(
        df, order_by, [pos for pos in boundaries if pos < row_count], row_count
    )

    key = sort_key(order_by)
    key_type = df.select(key).dtypes[0][1]

    def get_key_at(pos: int) -> Column:
        return sort_key([F.lit(value) for value in boundary_keys[pos].values]).cast(
            key_type
        )

    is_before = [
        key < get_key_at(pos) if pos < row_count else F.lit(True) for pos in boundaries
    ]
    labelled_df = df.withColumn("split", _split_name(*is_before))

    # A boundary may fall among rows with the same key, such as duplicates, which key comparison cannot separate.
    tied_keys = {
        entry.rows_before: get_key_at(pos)
        for pos, entry in boundary_keys.items()
        if entry.rows_before < pos
    }
    for rows_before, tied_key in tied_keys.items():
        tied_df = _split_tied_rows(
            df.filter(key == tied_key), [pos - rows_before for pos in boundaries]
        )
        labelled_df = labelled_df.filter(key != tied_key).unionByName(tied_df)
    return labelled_df


def _split_tied_rows(tied_df: DataFrame, boundaries: Sequence[int]) -> DataFrame:
    """Split rows with equal sort keys, breaking ties with generated ids that are materialized to stay stable."""
    materialized_df = materialize(
        tied_df.withColumn("_copy", F.monotonically_increasing_id())
    )
    ranked_df = with_position(materialized_df, ["_copy"], name="_place")
    return ranked_df.withColumn(
        "split", _split_name(*[F.col("_place") < pos for pos in boundaries])
    ).drop("_copy", "_place")


def _split_name(in_train: Column, in_train_or_val: Column) -> Column:
    return F.when(in_train, TRAIN).when(in_train_or_val, VAL).otherwise(TEST)


def split_temporal(
    df: DataFrame,
    date_column: str,
    id_column: str,
    ratios: SplitRatios = DEFAULT_RATIOS,
) -> DataFrame:
    """Assign the oldest rows to train and the newest to test. Null dates count as newest; ids break ties."""
    return split_in_order(df, [timestamp_sort_key(date_column), id_column], ratios)


def split_random(
    df: DataFrame,
    id_column: str,
    ratios: SplitRatios = DEFAULT_RATIOS,
    seed: int = SEED,
) -> DataFrame:
    """Split rows uniformly at random, using a seeded hash of the id."""
    return split_in_order(
        df, [seeded_hash(seed, "split", id_column), id_column], ratios
    )


def split_stratified(
    df: DataFrame,
    id_column: str,
    class_column: str = "target",
    ratios: SplitRatios = DEFAULT_RATIOS,
    seed: int = SEED,
) -> DataFrame:
    """Split rows at random while preserving class proportions. Rows without a class are dropped.

    Rows are ordered by class and randomly within each class, and the holdout set is drawn by
    systematic sampling. This keeps every class within one row of its proportional allocation,
    regardless of the number of classes. Test rows are sampled from the holdout set in the same way.
    """
    valid_df = df.dropna(subset=[class_column])
    row_count = valid_df.count()
    _, val_ratio, test_ratio = ratios.exact()
    holdout_count = math.ceil(row_count * (val_ratio + test_ratio))
    test_count = (
        math.ceil(holdout_count * test_ratio / (val_ratio + test_ratio))
        if holdout_count
        else 0
    )

    def count_sampled_before(position: Column, sample_size: int, total: int) -> Column:
        return integer_divide(multiply_exact(position, sample_size), max(total, 1))

    def is_unsampled(position: Column, sample_size: int, total: int) -> Column:
        return count_sampled_before(
            position + 1, sample_size, total
        ) == count_sampled_before(position, sample_size, total)

    order_by = [class_column, seeded_hash(seed, "stratify", id_column), id_column]
    row_position = F.col("_place")
    split_label = _split_name(
        is_unsampled(row_position, holdout_count, row_count),
        is_unsampled(
            count_sampled_before(row_position, holdout_count, row_count),
            test_count,
            holdout_count,
        ),
    )
    ranked_df = with_position(valid_df, order_by, name="_place", rows=row_count)
    return ranked_df.withColumn("split", split_label).drop("_place")


def split_by_date(
    df: DataFrame, date_column: str, cutoff: date | str | None = None
) -> DataFrame:
    """Add a ``side`` column: 'before' for dates before the cutoff, otherwise 'after'.

    The cutoff defaults to the exact median date. Rows with a null date are dropped.
    """
    dated_df = df.dropna(subset=[date_column])
    date_micros = epoch_micros(date_column)
    if cutoff is not None:
        cutoff_micros = epoch_micros(timestamp(cutoff))
    else:
        # No date lies between the two middle values, so the upper one gives the same split as the median.
        row_count = dated_df.count()
        median_keys = get_keys_at_positions(
            dated_df, [date_micros], [row_count // 2] if row_count else [], row_count
        )
        cutoff_micros = F.lit(median_keys[row_count // 2].values[0] if row_count else 0)
    return dated_df.withColumn(
        "side", F.when(date_micros < cutoff_micros, "before").otherwise("after")
    )


def split_temporal_approx(
    df: DataFrame,
    date_column: str,
    ratios: SplitRatios = DEFAULT_RATIOS,
    accuracy: int = 5000,
) -> DataFrame:
    """Split at two cutoffs from a single-pass quantile sketch, and log the cutoffs and split sizes.

    Each cutoff is within ``1 / accuracy`` of its target quantile. Rows with equal dates stay in the
    same split, and rows with a null date go to test.
    """
    date_micros = epoch_micros(date_column)
    quantiles = [ratios.train, min(ratios.train + ratios.val, 1.0)]
    cutoffs_df = limit_sketch_partitions(df).agg(
        F.percentile_approx(date_micros, quantiles, accuracy)
    )
    cutoffs = cutoffs_df.collect()[0][0] or [None, None]
    labelled_df = df.withColumn(
        "split", _split_name(*[date_micros <= F.lit(cutoff) for cutoff in cutoffs])
    )
    split_sizes = dict(labelled_df.groupBy("split").count().collect())
    log.info("Cut at %s and %s into %s", *map(from_epoch_micros, cutoffs), split_sizes)
    return labelled_df


def only(df: DataFrame, split: str) -> DataFrame:
    """Return the rows assigned to the given split."""
    return df.filter(F.col("split") == split)
