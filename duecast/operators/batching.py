"""Grouping examples into batches and padding their sequences to a common length.

Each example has ``steps``, an array of vectors of equal dimension. Padding is always applied
last, after all shuffles, so it is never transferred between executors.
"""

import math
from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duecast.functions.columns import ColumnLike, array_literal, seeded_hash
from duecast.functions.sequences import (
    length,
    take_last,
    collect_ordered_list,
    pad_steps,
    padding_mask,
)
from duecast.operators.buckets import NUM_BUCKETS, count_edges_below, fit_discrete_edges
from duecast.operators.histories import MAX_LENGTH
from duecast.operators.ordering import with_position
from duecast.operators.splits import SEED
from duecast.runtime import materialize, create_local_dataframe, repartition_by_keys

BATCH_SIZE = 128
PAD_MODES = ("variable", "fixed", "bucket")

# Maps per-example column names to their names after collation into a batch.
_STACKED_NAMES = {"seq_length": "lengths", "target": "targets", "weight": "weights"}


def length_bucket(
    seq_length: ColumnLike, edges: Sequence[float], wrap_shortest: bool = True
) -> Column:
    """Return the bucket index for a sequence length: the number of edges below it, minus one.

    The shortest length has no edge below it and wraps around to the last bucket. With
    ``wrap_shortest=False`` it goes to the first bucket, where it needs less padding.
    """
    index = count_edges_below(seq_length, edges) - 1
    return (
        F.pmod(index, F.lit(max(len(edges) - 1, 1)))
        if wrap_shortest
        else F.greatest(index, F.lit(0))
    )


def with_length_bucket(
    examples: DataFrame, num_buckets: int = NUM_BUCKETS, wrap_shortest: bool = True
) -> DataFrame:
    """Add a ``bucket`` column based on quantiles of ``seq_length``."""
    edges = fit_discrete_edges(examples, "seq_length", num_buckets)
    return examples.withColumn(
        "bucket", length_bucket("seq_length", edges, wrap_shortest)
    )


def batch_in_order(
    examples: DataFrame,
    order: Sequence[ColumnLike],
    batch_size: int = BATCH_SIZE,
    by: Sequence[str] = (),
    num_rows: int | None = None,
) -> DataFrame:
    """Split each group into ordered batches, adding ``batch_id`` (zero-based per group) and ``batch_pos``."""
    if batch_size < 1:
        raise ValueError(f"A batch holds at least one example, not {batch_size}")
    indexed_df = with_position(examples, order, by, "_place", num_rows)
    batch_exprs = (
        f"_place div {batch_size} AS batch_id",
        f"int(_place % {batch_size}) AS batch_pos",
    )
    return indexed_df.selectExpr("*", *batch_exprs).drop("_place")


def batch_by_bucket(
    bucketed_df: DataFrame,
    id_column: str,
    batch_size: int = BATCH_SIZE,
    drop_last: bool = False,
    seed: int = SEED,
) -> DataFrame:
    """Batch each ``bucket``'s rows in random order, numbering batches consecutively across buckets.

    Only a bucket's last batch can be incomplete, in which case ``drop_last`` drops it.
    """
    bucket_sizes = _bucket_sizes(bucketed_df)
    order = [seeded_hash(seed, "batch", id_column), id_column]
    batched_df = batch_in_order(
        bucketed_df, order, batch_size, ["bucket"], sum(bucket_sizes)
    )

    def get_by_bucket(values: Iterable[int]) -> Column:
        return F.get(array_literal(values, "bigint"), F.col("bucket"))

    batch_counts = [
        size // batch_size if drop_last else math.ceil(size / batch_size)
        for size in bucket_sizes
    ]
    filtered_df = batched_df.filter(F.col("batch_id") < get_by_bucket(batch_counts))
    return filtered_df.withColumn(
        "batch_id",
        F.col("batch_id") + get_by_bucket(accumulate(batch_counts, initial=0)),
    )


def count_batches(
    bucketed_df: DataFrame, batch_sizes: Sequence[int], num_buckets: int = NUM_BUCKETS
) -> DataFrame:
    """Count total batches, full batches and leftover examples for each batch size and bucket."""
    report = [
        (
            batch_size,
            bucket,
            num_rows,
            math.ceil(num_rows / batch_size),
            num_rows // batch_size,
            num_rows % batch_size,
        )
        for bucket, num_rows in enumerate(_bucket_sizes(bucketed_df, num_buckets))
        for batch_size in batch_sizes
    ]
    schema = (
        "batch_size int, bucket int, example_count bigint, batch_count bigint,"
        " full_batches bigint, leftover_examples bigint"
    )
    return create_local_dataframe(bucketed_df.sparkSession, report, schema)


def _bucket_sizes(bucketed_df: DataFrame, min_buckets: int = 0) -> list[int]:
    counts = dict(bucketed_df.groupBy("bucket").count().collect())
    return [
        counts.get(bucket, 0)
        for bucket in range(max(min_buckets, max(counts, default=-1) + 1))
    ]


def with_padded_length(
    batched_df: DataFrame, keys: Sequence[str] = ("batch_id",)
) -> DataFrame:
    """Co-locate and sort each batch's rows, and add its maximum sequence length as ``padded_length``."""
    batch_window = (
        Window.partitionBy(*keys)
        .orderBy("batch_pos")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return repartition_by_keys(batched_df, keys).withColumn(
        "padded_length", F.max("seq_length").over(batch_window)
    )


def pad(
    examples: DataFrame, size: Column, width: int, pad_value: float = 0.0
) -> DataFrame:
    """Right-pad ``steps`` to ``size`` and add ``mask``, which is true for non-padding steps."""
    padded_columns = {
        "steps": pad_steps("steps", size, width, pad_value),
        "mask": padding_mask(length("steps"), size),
    }
    return examples.withColumns(padded_columns)


def pad_to_batch(
    examples: DataFrame,
    plan_df: DataFrame,
    id_column: str,
    width: int,
    pad_value: float = 0.0,
) -> DataFrame:
    """Pad each example to the longest sequence in its batch, without truncation.

    ``plan_df`` maps each id to its ``seq_length``, ``batch_id`` and ``batch_pos``. Assigning batches on these
    narrow rows means the sequences themselves are shuffled only once.
    """
    batched_df = repartition_by_keys(examples, [id_column]).join(
        with_padded_length(plan_df).drop("seq_length"), id_column
    )
    return pad(batched_df, F.col("padded_length"), width, pad_value)


def truncate_to_length(examples: DataFrame, max_length: int = MAX_LENGTH) -> DataFrame:
    """Keep the latest ``max_length`` steps, adding the resulting ``seq_length`` and a ``dropped_steps`` count."""
    seq_len = F.least(length("steps"), F.lit(max_length))
    return examples.withColumns(
        {
            "steps": take_last("steps", max_length),
            "seq_length": seq_len,
            "dropped_steps": length("steps") - seq_len,
        }
    )


def pad_to_length(
    examples: DataFrame,
    width: int,
    max_length: int = MAX_LENGTH,
    pad_value: float = 0.0,
) -> DataFrame:
    """Left-truncate or right-pad to exactly ``max_length`` steps, without a shuffle."""
    truncated_df = truncate_to_length(examples, max_length).withColumn(
        "seq_length", F.col("seq_length").cast("long")
    )
    return pad(truncated_df.drop("dropped_steps"), F.lit(max_length), width, pad_value)


def collate(
    examples: DataFrame,
    id_column: str,
    width: int,
    mode: str = "variable",
    batch_size: int = BATCH_SIZE,
    max_length: int = MAX_LENGTH,
    pad_value: float = 0.0,
    seed: int = SEED,
) -> DataFrame:
    """Collate examples into one row per batch, where each column is an array with one element per example.

    'variable' batches in id order and pads to each batch's longest sequence. 'fixed' truncates or pads
    to ``max_length`` instead. 'bucket' pads like 'variable', but randomly batches sequences of similar length.
    """
    if mode not in PAD_MODES:
        raise ValueError(f"Unknown padding mode {mode!r}; choose from {PAD_MODES}")
    if mode == "fixed":
        examples = examples.withColumn("steps", take_last("steps", max_length))
    examples = examples.withColumn("seq_length", length("steps").cast("long"))
    if mode == "bucket":
        lengths_df = materialize(examples.select(id_column, "seq_length"))
        plan_df = batch_by_bucket(
            with_length_bucket(lengths_df), id_column, batch_size, seed=seed
        )
        batched_df = examples.join(plan_df.drop("seq_length"), id_column)
    else:
        batched_df = batch_in_order(examples, [id_column], batch_size)

    aliases = {id_column: f"{id_column}s", **_STACKED_NAMES}
    collated_df = (
        repartition_by_keys(batched_df, ["batch_id"])
        .groupBy("batch_id")
        .agg(
            collect_ordered_list("batch_pos", F.struct(*examples.columns)).alias("rows")
        )
        .select(
            "batch_id",
            *[
                F.col("rows")[name].alias(aliases.get(name, name))
                for name in examples.columns
            ],
        )
        .withColumn(
            "_size", F.lit(max_length) if mode == "fixed" else F.array_max("lengths")
        )
    )
    padded_length = F.col("_size")
    return collated_df.withColumns(
        {
            "steps": F.transform(
                "steps", lambda steps: pad_steps(steps, padded_length, width, pad_value)
            ),
            "mask": F.transform(
                "lengths", lambda seq_length: padding_mask(seq_length, padded_length)
            ),
        }
    ).drop("_size")


def compute_padding_costs(
    bucketed_df: DataFrame,
    id_column: str,
    batch_size: int = BATCH_SIZE,
    max_length: int = MAX_LENGTH,
) -> DataFrame:
    """Count the retained, padding and truncated steps for each padding mode, batching in id order."""
    # Each example is batched twice: once globally (bucket -1) and once within its own bucket.
    exploded_df = bucketed_df.withColumn(
        "bucket", F.explode(F.array(F.lit(-1), "bucket"))
    )
    batch_stats_df = (
        batch_in_order(exploded_df, [id_column], batch_size, by=["bucket"])
        .groupBy("bucket", "batch_id")
        .agg(
            F.count("*").alias("rows"),
            F.max("seq_length").alias("longest"),
            F.sum("seq_length").alias("steps"),
            F.sum(F.least("seq_length", F.lit(max_length))).alias("steps_within_limit"),
        )
    )
    modes = F.expr(
        "explode(if(bucket < 0, array('fixed', 'variable'), array('bucket')))"
    )
    is_fixed = F.col("pad_mode") == "fixed"
    retained_steps = F.when(is_fixed, F.col("steps_within_limit")).otherwise(
        F.col("steps")
    )
    padded_size = F.col("rows") * F.when(is_fixed, max_length).otherwise(
        F.col("longest")
    )
    costs_df = batch_stats_df.withColumn("pad_mode", modes).select(
        "pad_mode",
        F.lit(1),
        retained_steps,
        padded_size - retained_steps,
        F.col("steps") - retained_steps,
    )
    count_columns = ["batch_count", "real_steps", "padding_steps", "cut_steps"]
    schema = ", ".join(
        ["pad_mode string", *(f"{name} bigint" for name in count_columns)]
    )
    zeros_df = create_local_dataframe(
        bucketed_df.sparkSession, [(mode, 0, 0, 0, 0) for mode in PAD_MODES], schema
    )
    return (
        zeros_df.union(costs_df)
        .groupBy("pad_mode")
        .agg(*[F.sum(name).alias(name) for name in count_columns])
        .withColumn(
            "padding_share",
            F.expr("try_divide(padding_steps, real_steps + padding_steps)"),
        )
    )
