"""Quality of predicted default probabilities, overall or per group.

Input rows have a ``score`` and a ``target``. Only rows with a finite score and a target of 0 or 1
count. Ranking metrics are exact, count ties as half, and are null for a group that lacks a class.
They work on the number of positives and negatives per distinct score, so tied scores are merged
before any shuffle, and on ranges of scores, so a large group is shared among tasks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duecast.functions.columns import array_literal, multiply_exact
from duecast.functions.losses import cross_entropy, focal
from duecast.functions.missing import finite_or_null, is_finite, is_labelled
from duecast.operators.buckets import NUM_BUCKETS, bucket_by_rank
from duecast.operators.ordering import (
    MIN_RANGE_ROWS,
    running_sum,
    with_running_aggregates,
)
from duecast.runtime import limit_sketch_partitions, materialize

THRESHOLD = 0.5
# A model is evaluated after every epoch, where cutting fewer scores than this into ranges only adds jobs.
MIN_EVALUATION_RANGE = 10_000
FOCAL_ALPHA, FOCAL_GAMMA = 0.25, 2.0


def filter_valid_scores(scored: DataFrame, output: str = "score") -> DataFrame:
    return scored.filter(is_finite(output) & is_labelled())


def score_summary(column: str = "score") -> list[Column]:
    """Aggregates that describe the finite scores and count the others."""
    score = finite_or_null(column)
    return [
        F.count(score).alias("score_count"),
        F.count_if(score.isNull()).alias("missing_count"),
        F.avg(score).alias("mean_score"),
        F.stddev_pop(score).alias("std_score"),
        F.min(score).alias("min_score"),
        F.max(score).alias("max_score"),
    ]


def threshold_metrics(
    scored: DataFrame, by: Sequence[str] = (), threshold: float = THRESHOLD
) -> DataFrame:
    """Confusion counts, accuracy, precision, recall and F1 when ``score >= threshold`` says 1."""
    flagged = F.col("score") >= threshold
    positive = F.col("target") == 1
    counts = (
        filter_valid_scores(scored)
        .groupBy(*by)
        .agg(
            F.count_if(flagged & positive).alias("tp"),
            F.count_if(flagged & ~positive).alias("fp"),
            F.count_if(~flagged & positive).alias("fn"),
            F.count_if(~flagged & ~positive).alias("tn"),
        )
    )
    return counts.selectExpr(
        "*",
        "try_divide(tp + tn, tp + fp + fn + tn) AS accuracy",
        "coalesce(try_divide(tp, tp + fp), 0) AS precision_value",
        "coalesce(try_divide(tp, tp + fn), 0) AS recall_value",
        "coalesce(try_divide(2 * tp, 2 * tp + fp + fn), 0) AS f1",
    )


def aggregate_by_score(
    scored: DataFrame,
    by: Sequence[str] = (),
    min_range_rows: int = MIN_RANGE_ROWS,
    also: Sequence[Column] = (),
) -> DataFrame:
    """One row per group and distinct score, with any aggregates that are ``also`` wanted.

    ``pos`` and ``neg`` count the rows at that score, ``tp`` and ``fp`` those at or above it, and
    ``tp_total`` and ``fp_total`` those of the whole group.
    """
    levels = materialize(
        filter_valid_scores(scored)
        .groupBy(*by, "score")
        .agg(
            F.expr("count_if(target = 1) AS pos"),
            F.expr("count_if(target = 0) AS neg"),
            *also,
        )
    )
    counts = {"tp": running_sum("pos"), "fp": running_sum("neg")}
    return with_running_aggregates(
        levels,
        [-F.col("score")],
        counts,
        by,
        totals=True,
        min_range_rows=min_range_rows,
    )


def ranking_metrics(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per group: class counts, ``mean_score``, ``auc``, ``gini``, ``ks`` and ``ks_threshold``.

    ``ks`` is the widest gap between the two classes' score distributions, and ``ks_threshold``
    the highest score at which that gap occurs.
    """
    return _summarize_score_counts(aggregate_by_score(scored, by), by)


def _summarize_score_counts(levels: DataFrame, by: Sequence[str]) -> DataFrame:
    # Gaps are compared as whole numbers over a common denominator, so that true ties stay ties.
    gap = F.abs(
        multiply_exact("tp", F.col("fp_total"))
        - multiply_exact("fp", F.col("tp_total"))
    )
    totals = levels.groupBy(*by).agg(
        F.expr("coalesce(sum(pos), 0) AS positives"),
        F.expr("coalesce(sum(neg), 0) AS negatives"),
        F.expr("sum(score * (pos + neg)) / sum(pos + neg) AS mean_score"),
        F.expr("sum(neg * (tp - pos / 2)) AS pairs_in_order"),
        F.expr("nullif(double(sum(pos)) * sum(neg), 0) AS pairs"),
        F.max(F.struct(gap.alias("gap"), "score")).alias("widest"),
    )
    return totals.select(
        *by,
        "positives",
        "negatives",
        "mean_score",
        F.expr("pairs_in_order / pairs AS auc"),
        F.expr("(2 * pairs_in_order - pairs) / pairs AS gini"),
        F.expr("double(widest.gap) / pairs AS ks"),
        F.expr("if(pairs IS NULL, NULL, widest.score) AS ks_threshold"),
    )


def evaluate_probabilities(
    scored: DataFrame, by: Sequence[str] = (), sums: Mapping[str, Column] | None = None
) -> DataFrame:
    """``row_count``, ``accuracy``, ``recall``, ``f1``, exact ``auc`` and ``gini``, and any named ``sums`` over rows.

    The scores are computed once, so they may come straight from a model.
    """
    sums = sums or {}
    levels = aggregate_by_score(
        scored,
        by,
        MIN_EVALUATION_RANGE,
        [F.sum(value).alias(name) for name, value in sums.items()],
    )
    totals = levels.groupBy(*by).agg(
        *[F.sum(name).alias(name) for name in sums],
        F.expr("coalesce(sum(pos), 0) AS pos"),
        F.expr("coalesce(sum(neg), 0) AS neg"),
        F.expr(f"coalesce(sum(if(score >= {THRESHOLD}, pos, 0)), 0) AS tp"),
        F.expr(f"coalesce(sum(if(score >= {THRESHOLD}, neg, 0)), 0) AS fp"),
        F.expr(
            "try_divide(sum(neg * (tp - pos / 2)), double(sum(pos)) * sum(neg)) AS auc"
        ),
    )
    return totals.selectExpr(
        *by,
        "pos + neg AS row_count",
        "try_divide(tp + neg - fp, pos + neg) AS accuracy",
        "coalesce(try_divide(tp, pos), 0) AS recall",
        "coalesce(try_divide(2 * tp, tp + fp + pos), 0) AS f1",
        "auc",
        "2 * auc - 1 AS gini",
        *sums,
    )


def sketch_ranking_metrics(
    scored: DataFrame, by: Sequence[str] = (), points: int = 1000
) -> DataFrame:
    """AUC, Gini and KS from one pass; AUC and KS are within ``1.2 / points`` of the exact values.

    Each class's scores are replaced by ``points`` evenly spaced quantiles from a sketch, and the
    metrics are those of the two short lists. The class counts are exact.
    """
    shares = array_literal([(at + 0.5) / points for at in range(points)], "double")
    positive, negative = (
        F.when(F.col("target") == label, F.col("score")) for label in (1, 0)
    )
    sketches = (
        limit_sketch_partitions(filter_valid_scores(scored))
        .groupBy(*by)
        .agg(
            F.count(positive).alias("_positives"),
            F.count(negative).alias("_negatives"),
            F.array(
                *[
                    F.percentile_approx(scores, shares, 10 * points)
                    for scores in (negative, positive)
                ]
            ).alias("quantiles"),
        )
    )
    group = [*by, "_positives", "_negatives"]
    falling = Window.partitionBy(*group).orderBy(F.desc("score"))
    whole = falling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    levels = (
        sketches.select(*group, F.posexplode("quantiles").alias("target", "scores"))
        .select(*group, "target", F.explode("scores").alias("score"))
        .groupBy(*group, "score")
        .agg(
            F.expr("count_if(target = 1) AS pos"), F.expr("count_if(target = 0) AS neg")
        )
        .withColumns(
            {
                "tp": F.sum("pos").over(falling),
                "fp": F.sum("neg").over(falling),
                "tp_total": F.sum("pos").over(whole),
                "fp_total": F.sum("neg").over(whole),
            }
        )
    )
    return _summarize_score_counts(levels, group).select(
        *by,
        F.col("_positives").alias("positives"),
        F.col("_negatives").alias("negatives"),
        "auc",
        "gini",
        "ks",
    )


def threshold_curves(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The full ROC and precision-recall curves: one point per distinct score."""
    return aggregate_by_score(scored, by).select(
        *by,
        F.col("score").alias("threshold"),
        "tp",
        "fp",
        F.expr("try_divide(tp, tp_total) AS tpr"),
        F.expr("try_divide(fp, fp_total) AS fpr"),
        F.expr("tp / (tp + fp) AS precision_value"),
    )


def calibration_table(
    scored: DataFrame, by: Sequence[str] = (), num_buckets: int = NUM_BUCKETS
) -> DataFrame:
    """Predicted against observed default rates in each group's own score quantiles."""
    rows = F.expr("tp_total + fp_total")
    rows_below = F.expr("tp_total + fp_total - tp - fp")
    return (
        aggregate_by_score(scored, by)
        .groupBy(*by, bucket_by_rank(rows_below, rows, num_buckets).alias("bucket"))
        .agg(
            F.expr("sum(pos + neg) AS row_count"),
            F.expr("sum(pos) AS defaults"),
            F.expr("sum(pos) / sum(pos + neg) AS default_rate"),
            F.expr("min(score) AS min_score"),
            F.expr("max(score) AS max_score"),
            F.expr("sum(score * (pos + neg)) / sum(pos + neg) AS mean_score"),
        )
    )


def log_losses(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Cross-entropy from ``logit``: plain, scaled by the mean weight, and truly weighted.

    A missing or infinite ``weight`` counts as 1.
    """
    rows = filter_valid_scores(scored, "logit").withColumns(
        {
            "loss": cross_entropy("logit", "target"),
            "weight": F.coalesce(finite_or_null("weight"), F.lit(1.0)),
        }
    )
    return rows.groupBy(*by).agg(
        F.expr("count(*) AS row_count"),
        F.expr("avg(loss) AS plain_loss"),
        F.expr("avg(loss) * avg(weight) AS scaled_loss"),
        F.expr("try_divide(sum(weight * loss), sum(weight)) AS weighted_loss"),
    )


def imbalance_losses(
    scored: DataFrame,
    by: Sequence[str] = (),
    alpha: float = FOCAL_ALPHA,
    gamma: float = FOCAL_GAMMA,
) -> DataFrame:
    """Focal loss, and cross-entropy with defaults weighted up to the other class's total."""
    rows = filter_valid_scores(scored, "logit").withColumn(
        "loss", cross_entropy("logit", "target")
    )
    pos_weight = F.expr("try_divide(count_if(target = 0), count_if(target = 1))")
    weighted_sum = F.expr("sum(loss * (1 - target))") + pos_weight * F.expr(
        "sum(loss * target)"
    )
    return rows.groupBy(*by).agg(
        F.avg(focal("loss", "target", alpha, gamma)).alias("focal_loss"),
        pos_weight.alias("pos_weight"),
        (weighted_sum / F.count("*")).alias("pos_weighted_loss"),
    )
