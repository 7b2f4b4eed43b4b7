"""The losses that a model can be trained under, for batches in a task and for columns of a table."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from duecast.functions.losses import cross_entropy
from duecast.models.network import sigmoid
from duecast.models.settings import TrainingSettings


@dataclass(frozen=True)
class Loss:
    """A row's cross-entropy ``L``, times its class's factor and ``(1 - exp(-L)) ** gamma``."""

    negative_factor: float = 1.0
    positive_factor: float = 1.0
    gamma: float = 0.0

    @classmethod
    def of(cls, settings: TrainingSettings, negatives: int, positives: int) -> "Loss":
        """The loss that the settings name, for training rows with these class sizes."""
        if settings.loss == "focal":
            return cls(
                1 - settings.focal_alpha, settings.focal_alpha, settings.focal_gamma
            )
        if settings.loss == "weighted_bce":
            return cls(
                positive_factor=settings.pos_weight
                or max(negatives, 1) / max(positives, 1)
            )
        return cls()

    def with_slopes(
        self, logits: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Each row's loss, and its derivative by the logit."""
        plain = np.logaddexp(0, logits * (1 - 2 * targets))
        factors = (
            np.where(targets, self.positive_factor, self.negative_factor)
            * (-np.expm1(-plain)) ** self.gamma
        )
        through_factor = self.gamma * np.exp(-plain) * plain * (1 - 2 * targets)
        return factors * plain, factors * (sigmoid(logits) - targets + through_factor)

    def column(self) -> Column:
        """The loss of a row with ``logit`` and ``target``."""
        plain = cross_entropy("logit", "target")
        factor = F.when(F.col("target") == 1, self.positive_factor).otherwise(
            self.negative_factor
        )
        return factor * F.pow(-F.expm1(-plain), self.gamma) * plain
