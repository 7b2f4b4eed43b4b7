"""Mix data sources to target weights by allocating a token budget across a hierarchy of groups."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duecast.functions.columns import ColumnLike, as_column, seeded_hash
from duecast.llm.rows import pack_columns, unpack_columns
from duecast.llm.scratch import Scratch, skew_aware_join, keep
from duecast.llm.text import word_count
from duecast.operators.ordering import running_sum, with_running_aggregates

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the mixture hierarchy, such as domain, language or source.

    ``weights`` are relative among siblings. Each key is either a value of ``column`` or a tuple with the
    full path from the root, which takes precedence. All other values, including null, use ``default``.
    """

    column: ColumnLike
    weights: Mapping[str | tuple[str, ...], float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self):
        if not all(weight >= 0 for weight in (self.default, *self.weights.values())):
            raise ValueError("Weights must not be negative")

    def weight_of(self, path: Column) -> Column:
        weight = F.lit(float(self.default))
        for key, value in sorted(
            self.weights.items(), key=lambda item: isinstance(item[0], tuple)
        ):
            matches_key = (
                path == F.lit(list(key))
                if isinstance(key, tuple)
                else F.element_at(path, -1) == key
            )
            weight = F.when(matches_key, float(value)).otherwise(weight)
        return weight


def mix_sources(
    documents: DataFrame,
    levels: Sequence[MixtureLevel],
    budget: int | None = None,
    corpus_share: float = 1.0,
    max_epochs: int = 1,
    token_count: ColumnLike | None = None,
    identity_columns: Sequence[ColumnLike] = ("doc_id", "text"),
    seed: int = 42,
    on_report: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Sample a mixture with one row per document and ``epoch``, adding ``n_tokens`` and ``draw``.

    ``allocate_budget`` distributes ``budget`` tokens, or ``corpus_share`` of all tokens if no budget is set.
    Each leaf samples its documents one epoch at a time, ordered by the seeded hash ``draw``, and stops at
    the document boundary nearest to its quota. ``token_count`` defaults to the word count of ``text``.
    Only a cutoff is computed per leaf, so the texts themselves are never sorted. ``on_report`` receives
    the output of ``build_share_report``, which shows where limited supply caused a target to be missed.

    Null is treated as a regular group. Documents without tokens are never sampled, and long documents
    are never truncated. Rows with equal ``identity_columns`` have the same draw and are sampled together.
    Empty input yields empty output. The three output columns overwrite input columns of the same names.
    """
    if not levels or max_epochs < 1 or corpus_share < 0 or (budget or 0) < 0:
        raise ValueError(
            "A mixture needs a level, at least one epoch and a budget that is not negative"
        )
    packed_df = pack_columns(
        documents,
        path=F.array(*[as_column(level.column).cast("string") for level in levels]),
        identity=F.xxhash64(*map(as_column, identity_columns)),
        tokens=F.greatest(
            (
                word_count("text")
                if token_count is None
                else as_column(token_count).cast("long")
            ),
            F.lit(0),
        ),
    )

    def sampling_hash(epoch_column: str) -> Column:
        return seeded_hash(seed, "mix", epoch_column, "identity")

    with Scratch(documents.sparkSession) as scratch:
        sizes_df = scratch.store(packed_df.drop("row")).filter("tokens > 0")
        leaves_df = scratch.store(
            sizes_df.groupBy("path").agg(
                F.count("*").alias("count"), F.sum("tokens").alias("supply")
            )
        )
        if budget is None:
            budget = round(
                corpus_share * (leaves_df.agg(F.sum("supply")).first()[0] or 0)
            )
        quotas_df = scratch.store(
            allocate_budget(leaves_df, levels, budget, max_epochs).selectExpr(
                "path",
                "count",
                "int(quota div supply) AS whole_epochs",
                "quota % supply AS rest",
                "quota",
            )
        )
        partial_epoch_df = scratch.store(
            skew_aware_join(
                sizes_df, quotas_df.filter("rest > 0"), ["path"], ["identity"]
            )
            .groupBy("path", "rest", sampling_hash("whole_epochs").alias("draw"))
            .agg(F.sum("tokens").alias("tokens"))
        )
        cutoffs_df = (
            with_running_aggregates(
                partial_epoch_df, ["draw"], {"read": running_sum("tokens")}, by=["path"]
            )
            .filter("2 * read - tokens <= 2 * rest")
            .groupBy("path")
            .agg(F.max("draw").alias("last_draw"), F.max("read").alias("read"))
        )
        plan_df = keep(quotas_df.join(cutoffs_df, "path", "left"))
    if on_report:
        on_report(
            build_share_report(
                plan_df.selectExpr(
                    "path", "quota", "quota - rest + coalesce(read, 0) AS taken"
                ),
                levels,
            )
        )

    num_epochs = F.col("whole_epochs") + F.when(
        sampling_hash("whole_epochs") <= F.col("last_draw"), 1
    ).otherwise(0)
    epoch_index = F.explode(
        F.when(
            (F.col("tokens") > 0) & (num_epochs > 0),
            F.sequence(F.lit(0), num_epochs - 1),
        )
    )
    mixed_df = skew_aware_join(packed_df, plan_df, ["path"], ["identity"]).withColumn(
        "epoch", epoch_index
    )
    return unpack_columns(
        mixed_df,
        {"n_tokens": "tokens", "epoch": "epoch", "draw": sampling_hash("epoch")},
    )


def allocate_budget(
    leaves_df: DataFrame,
    levels: Sequence[MixtureLevel],
    budget: int,
    max_epochs: int = 1,
) -> DataFrame:
    """Add a token ``quota`` to leaves that have a ``path`` and a positive token ``supply``.

    A node's capacity is ``max_epochs`` times the supply of its leaves. Excess budget is redistributed to
    its siblings by weight, and overflows to the parent's siblings only once they are all at capacity.
    Leaves under a zero weight are excluded. A budget above the total capacity uses all of that capacity.
    """

    def path_prefix(depth: int) -> Column:
        return F.slice("path", 1, depth)

    eligible_df = leaves_df.filter(
        reduce(
            and_,
            [level.weight_of(path_prefix(i + 1)) > 0 for i, level in enumerate(levels)],
        )
    )
    shares_df = None
    for depth, level in enumerate(levels):
        nodes_df = (
            eligible_df.groupBy(path_prefix(depth + 1).alias("path"))
            .agg((F.sum("supply") * max_epochs).alias("capacity"))
            .withColumns(
                {"parent": path_prefix(depth), "weight": level.weight_of(F.col("path"))}
            )
        )
        if shares_df is None:
            shares_df = _allocate_to_children(
                nodes_df.withColumn("budget", F.lit(float(budget)))
            )
        else:
            shares_df = _allocate_to_children(
                nodes_df.join(shares_df.toDF("parent", "budget"), "parent")
            )
    return eligible_df.join(
        shares_df.select("path", F.round("share").cast("long").alias("quota")), "path"
    )


def build_share_report(
    leaves_df: DataFrame, levels: Sequence[MixtureLevel]
) -> DataFrame:
    """Roll up allocated (``quota``) and sampled (``taken``) tokens for each leaf ``path`` and its ancestors.

    ``target_share`` is a node's fraction of the mixture based on weights alone, among nodes with any supply.
    ``reached_share`` is its actual fraction.
    """
    total_tokens = leaves_df.agg(F.sum("taken")).first()[0]
    reports = []
    for depth, level in enumerate(levels):
        nodes_df = (
            leaves_df.groupBy(F.slice("path", 1, depth + 1).alias("path"))
            .agg(F.sum("quota").alias("quota"), F.sum("taken").alias("taken"))
            .withColumns(
                {
                    "parent": F.slice("path", 1, depth),
                    "weight": level.weight_of(F.col("path")),
                }
            )
        )
        normalizers_df = nodes_df.groupBy("parent").agg(
            F.expr("1 / sum(weight) AS share")
        )
        if reports:
            parents_df = reports[-1].selectExpr("path AS parent", "target_share")
            normalizers_df = normalizers_df.join(parents_df, "parent").selectExpr(
                "parent", "share * target_share AS share"
            )
        share_columns = F.expr("weight * share AS target_share"), F.try_divide(
            "taken", F.lit(total_tokens)
        ).alias("reached_share")
        reports.append(
            nodes_df.join(normalizers_df, "parent").select(
                "path", "quota", "taken", *share_columns
            )
        )
    return reduce(DataFrame.union, reports)


def warn_of_missed_shares(report: DataFrame, tolerance: float = 0.02) -> None:
    """Log ``build_share_report`` nodes off target by more than ``tolerance`` (at most 2 / tolerance per level)."""
    for node in report.filter(
        F.abs(F.col("reached_share") - F.col("target_share")) > tolerance
    ).collect():
        log.warning(
            "%s got %.3f of the mixture for a target of %.3f",
            node.path,
            node.reached_share,
            node.target_share,
        )


def _allocate_to_children(nodes_df: DataFrame) -> DataFrame:
    """Allocate each parent's ``budget`` to its children by ``weight``, capped at their ``capacity``.

    Uses water-filling: children saturate in order of capacity per weight. Each child gives a candidate
    rate of tokens per weight, assuming all preceding children are saturated. The maximum is the true rate.
    """
    sibling_window = Window.partitionBy("parent")
    saturation_window = sibling_window.orderBy(F.expr("capacity / weight"), "path")
    preceding_capacity = F.sum("capacity").over(saturation_window) - F.col("capacity")
    remaining_weight = F.sum("weight").over(
        sibling_window.orderBy(F.expr("capacity / weight").desc(), F.desc("path"))
    )
    rates_df = nodes_df.withColumn(
        "rate", (F.col("budget") - preceding_capacity) / remaining_weight
    )
    return rates_df.select(
        "path",
        F.least("capacity", F.col("weight") * F.max("rate").over(sibling_window)).alias(
            "share"
        ),
    )
