"""Exact positions, running aggregates and order statistics without a single-task sort.

A window over a whole table, or over a group that holds a third of it, runs in one task. Here the
sort order ``(group, order)`` is cut into ranges at sampled keys, windows run inside each range,
and the few groups that straddle a cut get a carry from their other ranges. The sample only
decides where the cuts fall: every row is ranked, and results never depend on it.

These operators read their input several times, so materialize an input that is costly to
compute. Orders are ascending with nulls first. Rows with equal keys share a range, so the key
should be unique or aggregated beforehand; only ``keys_at`` takes any number of ties.
"""

import json
import operator
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from duecast.functions.columns import ColumnLike, array_literal, as_column
from duecast.runtime import get_shuffle_partitions

RANGES_PER_PARTITION = 4
RANGES_PER_POSITION = 16
SAMPLES_PER_RANGE = 4
MIN_RANGE_ROWS = 16
MAX_RANGE_ROWS = 1_000_000
MAX_RANGES = 65_536


def sort_key(columns: Sequence[ColumnLike]) -> Column:
    """One comparable value for several columns, with fields ``k0``, ``k1`` and so on."""
    return F.struct(
        *[as_column(part).alias(f"k{number}") for number, part in enumerate(columns)]
    )


@dataclass(frozen=True)
class KeyRanges:
    """Sorted cuts on a frame's ``_key``. Range ``i`` is above cut ``i - 1``, up to cut ``i``."""

    cuts: list[dict]

    @classmethod
    def fit(cls, keyed: DataFrame, rows: int, at_least: int) -> "KeyRanges":
        ranges = min(
            max(at_least, rows // MAX_RANGE_ROWS), rows // MIN_RANGE_ROWS, MAX_RANGES
        )
        if ranges < 2:
            return cls([])
        samples = ranges * SAMPLES_PER_RANGE
        drawn = (
            keyed.select("_key")
            .sample(samples / rows, seed=0)
            .orderBy("_key")
            .limit(2 * samples)
        )
        keys = drawn.selectExpr("to_json(_key)").collect()
        places = [len(keys) * cut // ranges for cut in range(1, ranges)] if keys else []
        return cls([json.loads(keys[place][0]) for place in places])

    def assign(self, keyed: DataFrame) -> DataFrame:
        """Add ``_range`` by a binary search that is unrolled into one projection per bit.

        Each projection holds only the cuts that its step can meet, and all of them compile into
        the scan's generated code.
        """
        key_type = keyed.schema["_key"].dataType.simpleString()
        # The cast only makes the key's fields nullable like the cuts', once instead of at every step.
        ranged = keyed.withColumns(
            {"_key": F.col("_key").cast(key_type), "_range": F.lit(0)}
        )
        found = F.col("_range")
        for bit in reversed(range(len(self.cuts).bit_length())):
            candidates = array_literal(
                self.cuts[2**bit - 1 :: 2 ** (bit + 1)], key_type
            )
            is_beyond = F.equal_null(
                F.get(candidates, found) < F.col("_key"), F.lit(True)
            )
            ranged = ranged.withColumn(
                "_range", F.shiftleft(found, 1) + is_beyond.cast("int")
            )
        return ranged


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate whose partial results can be merged, both as numbers and as columns."""

    aggregate: Column
    merge_numbers: Callable
    merge_columns: Callable[[Column, Column], Column]

    def carries(
        self, groups: Iterable[Iterable[Row]], name: str, range_count: int
    ) -> list:
        """For each range, the aggregate of the pieces that its group has before it in the walk."""
        carries = [None] * range_count
        for pieces in groups:
            carry = None
            for piece in pieces:
                if carry is not None:
                    carries[piece["_range"]] = carry
                if piece[name] is not None:
                    carry = (
                        piece[name]
                        if carry is None
                        else self.merge_numbers(carry, piece[name])
                    )
        return carries


def running_sum(value: ColumnLike) -> RunningAggregate:
    def add(local: Column, carry: Column) -> Column:
        return local + F.coalesce(carry, F.lit(0))

    return RunningAggregate(
        F.sum(F.coalesce(as_column(value), F.lit(0))), operator.add, add
    )


def running_max(value: ColumnLike) -> RunningAggregate:
    return RunningAggregate(F.max(as_column(value)), max, F.greatest)


def with_running_aggregates(
    frame: DataFrame,
    order: Sequence[ColumnLike],
    aggregates: Mapping[str, RunningAggregate],
    by: Sequence[str] = (),
    rows: int | None = None,
    totals: bool = False,
    min_range_rows: int = MIN_RANGE_ROWS,
) -> DataFrame:
    """Add each aggregate over the group's rows up to and including this one.

    With ``totals``, ``<name>_total`` is the aggregate over the whole group. A caller who knows
    roughly how many ``rows`` there are saves the pass that counts them.
    """
    keyed = frame.withColumn("_key", sort_key([*by, *order]))
    rows = frame.count() if rows is None else rows
    wanted = min(
        RANGES_PER_PARTITION * get_shuffle_partitions(frame.sparkSession),
        rows // min_range_rows,
    )
    ranges = KeyRanges.fit(keyed, rows, wanted)
    ranged = _mark_boundary_groups(ranges.assign(keyed).drop("_key"), ranges, by)

    # At most two groups per range touch a cut, so this table is bounded by the number of ranges.
    straddler = F.when(F.expr("_enters OR _leaves"), sort_key([F.lit(0), *by])).alias(
        "_group"
    )
    partials = ranged.groupBy("_range", straddler).agg(
        *[running.aggregate.alias(name) for name, running in aggregates.items()]
    )
    groups = defaultdict(list)
    if ranges.cuts:
        pieces = partials.withColumn("_group", F.to_json("_group")).collect()
        for piece in sorted(pieces, key=operator.itemgetter("_range")):
            groups[piece["_group"]].append(piece)
        groups.pop(None, None)

    def carry(name: str, walk: Callable, applies: str) -> Column:
        values = aggregates[name].carries(
            map(walk, groups.values()), name, len(ranges.cuts) + 1
        )
        literal = array_literal(values, partials.schema[name].dataType.simpleString())
        return F.when(F.col(applies), F.get(literal, F.col("_range")))

    cell = Window.partitionBy("_range", *by).orderBy(*map(as_column, order))
    so_far = cell.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = cell.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    added = {}
    for name, running in aggregates.items():
        merge = running.merge_columns
        before = carry(name, iter, "_enters")
        added[name] = merge(running.aggregate.over(so_far), before)
        if totals:
            up_to_here = merge(running.aggregate.over(whole), before)
            added[f"{name}_total"] = merge(up_to_here, carry(name, reversed, "_leaves"))
    return ranged.withColumns(added).drop("_range", "_enters", "_leaves")


def _mark_boundary_groups(
    ranged: DataFrame, ranges: KeyRanges, by: Sequence[str]
) -> DataFrame:
    """Add whether the row's group is that of its range's lower cut, and of its upper cut."""
    if not by:
        return ranged.selectExpr("*", "true AS _enters", "true AS _leaves")
    group = sort_key(by)
    cut_groups = array_literal(
        ranges.cuts, ranged.select(group).schema[0].dataType.simpleString()
    )
    return ranged.withColumns(
        {
            "_enters": F.equal_null(group, F.get(cut_groups, F.expr("_range - 1"))),
            "_leaves": F.equal_null(group, F.get(cut_groups, F.col("_range"))),
        }
    )


def with_position(
    frame: DataFrame,
    order: Sequence[ColumnLike],
    by: Sequence[str] = (),
    name: str = "position",
    rows: int | None = None,
) -> DataFrame:
    """Number the rows of each group from 0 without gaps."""
    counted = with_running_aggregates(
        frame, order, {name: running_sum(F.lit(1))}, by, rows
    )
    return counted.withColumn(name, F.col(name) - 1)


@dataclass(frozen=True)
class RankedKey:
    """The values of a sort key and the number of rows with a smaller key."""

    values: tuple
    rows_before: int


def get_keys_at_positions(
    frame: DataFrame, order: Sequence[ColumnLike], positions: Iterable[int], rows: int
) -> dict[int, RankedKey]:
    """The sort keys at a few zero-based positions among the frame's ``rows`` rows.

    Ranges are counted first, and only those that hold a wanted position are sorted.
    """
    positions = sorted(set(positions))
    if not positions:
        return {}
    keyed = frame.select(sort_key(order).alias("_key"))
    ranged = KeyRanges.fit(keyed, rows, RANGES_PER_POSITION * len(positions)).assign(
        keyed
    )

    offsets, starts, start = {}, {}, 0
    for index, size in sorted(ranged.groupBy("_range").count().collect()):
        inside = [
            position - start
            for position in positions
            if start <= position < start + size
        ]
        if inside:
            offsets[index], starts[index] = inside, start
        start += size

    by_range = array_literal(
        [offsets.get(index) for index in range(max(offsets) + 1)], "array<bigint>"
    )
    wanted = F.get(by_range, F.col("_range"))
    # A filter would be pushed below the search and repeat it; exploding keeps the same rows.
    kept_range = F.explode(F.when(wanted.isNotNull(), F.array("_range"))).alias(
        "_range"
    )
    parts = [f"k{number}" for number in range(len(order))]
    so_far = (
        Window.partitionBy("_range")
        .orderBy(*parts)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    hits = (
        ranged.select(kept_range, "_key.*")
        .groupBy("_range", *parts)
        .count()
        .withColumn("_end", F.sum("count").over(so_far))
        .withColumn("_offset", F.explode(wanted))
        .filter("_end - count <= _offset AND _offset < _end")
        .selectExpr("_range", "_offset", "_end - count", *parts)
    )
    return {
        starts[index] + offset: RankedKey(tuple(values), starts[index] + before)
        for index, offset, before, *values in hits.collect()
    }
