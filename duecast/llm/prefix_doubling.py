"""Sort the suffixes of many sequences using distributed prefix doubling (Manber and Myers, 1993).

Suffixes that share their first ``span`` symbols form one interval of the suffix array, and intervals
are ordered by ``rank``. Sorting the pairs (rank at position, rank at position + span) ranks prefixes up
to twice as long. A suffix in a singleton interval is fully sorted and cannot start a longer repeat,
so it is discarded (Dementiev et al., 2008) and each iteration processes fewer rows.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duecast.llm.scratch import Scratch
from duecast.operators.joins import HotKeys

SUFFIX_LOCATION_EXPR = "struct(seq, position)"


def find_repeated_prefixes(
    symbols_df: DataFrame,
    location: Column,
    scratch: Scratch,
    threshold: int | None = None,
) -> DataFrame:
    """Return one row per suffix and ``span`` at which its prefix is shared with another suffix.

    ``symbols_df`` must be cheap to scan twice. It has one row per ``seq`` and contiguous ``position``, with
    the ``symbol`` and the ``start`` and ``stop`` of the range it represents. The result contains the
    prefix's ``start``, ``stop`` and ``rank``, plus ``first``, the minimum ``location`` in its interval.

    Spans double from 1. A prefix is extended until it is unique, reaches the sequence end, or covers ``threshold``.
    """
    sequence_window = Window.partitionBy("seq").orderBy("position")
    position_columns = ["seq", "position", "start", "stop"]
    suffixes_df = symbols_df
    join_keys = ["symbol"]
    levels = []
    while True:
        span = 2 ** len(levels)
        intervals_df = scratch.store(
            suffixes_df.groupBy(*join_keys)
            .agg(F.count("*").alias("count"), F.min(location).alias("first"))
            .filter("count > 1")
            .orderBy(*join_keys)
            .withColumn("rank", F.monotonically_increasing_id())
        )
        can_extend = (
            F.lead("position", span).over(sequence_window) == F.col("position") + span
        )
        if threshold is not None:
            can_extend &= F.col("stop") - F.col("start") < threshold
        lead_columns = [
            F.when(can_extend, F.lead(name, span).over(sequence_window)).alias(
                f"next_{name}"
            )
            for name in ("rank", "stop")
        ]
        level_df = scratch.store(
            _salted_join_intervals(suffixes_df, intervals_df, join_keys).select(
                *position_columns, "rank", "first", *lead_columns
            )
        )
        scratch.release(intervals_df)
        levels.append(
            level_df.select(
                F.lit(span).alias("span"), *position_columns, "rank", "first"
            )
        )

        join_keys = ["head", "tail"]
        suffixes_df = level_df.filter("next_rank IS NOT NULL").selectExpr(
            "seq",
            "position",
            "start",
            "next_stop AS stop",
            "rank AS head",
            "next_rank AS tail",
        )
        if suffixes_df.isEmpty():
            return reduce(DataFrame.union, levels)


def find_longest_previous_prefixes(levels_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the ``length`` and earliest ``source`` of each suffix's longest common prefix with any earlier one.

    ``levels_df`` is the output of ``find_repeated_prefixes`` with ``SUFFIX_LOCATION_EXPR`` as the location. It gives
    the highest set bit of each length. Lower bits are resolved one at a time: suffixes that share a prefix are
    grouped by the rank of the next span, and the match is extended for all but the earliest in each group.
    """
    location = F.expr(SUFFIX_LOCATION_EXPR)
    join_keys = ["length", "source", "rank"]

    def select_longest_matches(matches_df: DataFrame) -> DataFrame:
        longest_df = matches_df.groupBy("seq", "position").agg(
            F.expr("max(struct(length, source)) AS best")
        )
        return longest_df.select("seq", "position", "best.*")

    repeats_df = levels_df.filter(location != F.col("first")).selectExpr(
        "seq", "position", "span AS length", "first AS source"
    )
    lower_bounds_df = scratch.store(select_longest_matches(repeats_df))
    step = lower_bounds_df.agg(F.max("length")).first()[0] or 1
    matches_df = lower_bounds_df.filter(F.col("length") == step)
    while step := step // 2:
        sources_df = matches_df.select("source.*", "length", "source").distinct()
        next_ranks_df = levels_df.filter(F.col("span") == step).selectExpr(
            "seq", "position AS after", "rank"
        )
        members_df = matches_df.union(sources_df).withColumn(
            "after", F.col("position") + F.col("length")
        )
        ranked_df = scratch.store(
            members_df.join(next_ranks_df, ["seq", "after"], "left")
        )
        candidates_df = ranked_df.filter("rank IS NOT NULL")
        groups_df = candidates_df.groupBy(join_keys).agg(
            F.count("*").alias("count"), F.min(location).alias("first")
        )
        joined_df = _salted_join_intervals(
            candidates_df, scratch.store(groups_df), join_keys
        )
        can_extend = f"first < {SUFFIX_LOCATION_EXPR}"
        matches_df = (
            joined_df.unionByName(
                ranked_df.filter("rank IS NULL"), allowMissingColumns=True
            )
            .filter(location != F.col("source"))
            .selectExpr(
                "seq",
                "position",
                f"if({can_extend}, length + {step}, length)",
                f"if({can_extend}, first, source)",
            )
        )
        matches_df = lower_bounds_df.filter(F.col("length") == step).union(matches_df)
    return matches_df


def _salted_join_intervals(
    suffixes_df: DataFrame, intervals_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    hot_keys = HotKeys.from_counts(intervals_df, join_keys)
    return hot_keys.scatter(suffixes_df, F.xxhash64("seq", "position")).join(
        hot_keys.replicate(intervals_df), [*join_keys, "_salt"]
    )
