"""Per-row binary classification losses, computed from logits."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from duecast.functions.columns import ColumnLike, as_column


def cross_entropy(logit: ColumnLike, target: ColumnLike) -> Column:
    """Compute numerically stable binary cross-entropy that stays finite for extreme logits."""
    z, y = as_column(logit), as_column(target)
    return F.greatest(z, F.lit(0.0)) - z * y + F.log1p(F.exp(-F.abs(z)))


def focal(loss: ColumnLike, target: ColumnLike, alpha: float, gamma: float) -> Column:
    """Compute focal loss (Lin et al., 2017) from per-row cross-entropy, down-weighting easy examples."""
    loss = as_column(loss)
    class_weight = F.when(as_column(target) == 1, alpha).otherwise(1 - alpha)
    return class_weight * F.pow(-F.expm1(-loss), gamma) * loss
