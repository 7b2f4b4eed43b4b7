"""Model and training settings, and config file loading."""

import json
import math
import tomllib
from dataclasses import asdict, dataclass, field
from importlib import resources

from pyspark.sql import SparkSession

from duecast.operators.histories import MAX_LENGTH
from duecast.operators.metrics import FOCAL_ALPHA, FOCAL_GAMMA
from duecast.operators.splits import SEED
from duecast.operators.tensors import POOLINGS
from duecast.operators.tfidf import VOCABULARY_SIZE
from duecast.operators.transactions import MIN_TRANSACTIONS
from duecast.operators.weights import METHODS as WEIGHTING_METHODS
from duecast.sources.storage import Storage

CATEGORY_SIZINGS = ("sqrt", "log2", "fixed")
SCHEDULES = ("constant", "cosine", "cyclical")
STOPPING_METRICS = ("gini", "auc", "accuracy", "f1", "loss")
LOSSES = ("bce", "focal", "weighted_bce")
TEXT_EMBEDDINGS = ("words", "tfidf")


@dataclass(frozen=True)
class ModelSettings:
    """Input features and architecture of a model.

    When ``recurrent_layers`` is 0, the text vectors are pooled directly, once, before training.
    ``step_categories`` lists transaction fields; ``categories`` and ``numbers`` list columns
    of the client or application being scored. ``clean_text`` first normalizes descriptions to letters and
    digits. ``bucket_shares`` adds the fraction of the history in each amount decile and age decile.
    ``ascii_separators`` also treats U+001C to U+001F as token delimiters.

    A column's embedding dimension comes from ``category_widths`` or is derived from its cardinality.
    Embeddings of its ``resident_categories`` most frequent values are distributed with the network, and the rest
    are stored in a partitioned table. This limit affects where computation runs, not what the model learns.

    Setting ``text_embedding`` to 'tfidf' replaces the word vectors and all layers with a logistic
    model on each history's mean TF-IDF vector, of dimension ``vocabulary_size``.
    """

    text_embedding: str = "words"
    recurrent_layers: int = 1
    hidden_size: int = 64
    bidirectional: bool = False
    pooling: str = "both"
    dense_sizes: tuple[int, ...] = (128, 64)
    clean_text: bool = False
    ascii_separators: bool = False
    use_tfidf: bool = False
    vocabulary_size: int = VOCABULARY_SIZE
    step_categories: tuple[str, ...] = ()
    categories: tuple[str, ...] = ()
    numbers: tuple[str, ...] = ()
    bucket_shares: bool = False
    category_sizing: str = "sqrt"
    max_category_width: int = 50
    category_widths: tuple[tuple[str, int], ...] = ()
    resident_categories: int = 32_768
    min_transactions: int = MIN_TRANSACTIONS
    max_length: int = MAX_LENGTH

    def __post_init__(self):
        _validate_choice("pooling", self.pooling, tuple(POOLINGS))
        _validate_choice("category_sizing", self.category_sizing, CATEGORY_SIZINGS)
        _validate_choice("text_embedding", self.text_embedding, TEXT_EMBEDDINGS)
        if self.text_embedding == "tfidf" and (
            self.all_categories or self.numbers or self.bucket_shares
        ):
            raise ValueError("A model on TF-IDF vectors reads nothing but descriptions")
        if any(
            name not in self.all_categories or width < 1
            for name, width in self.category_widths
        ):
            raise ValueError(
                f"{self.category_widths} must give positive widths to some of {self.all_categories}"
            )
        if len(set(self.all_categories)) < len(self.all_categories):
            raise ValueError(
                f"A category column is named twice in {self.all_categories}"
            )
        if self.step_categories and not self.recurrent_layers:
            raise ValueError("step_categories need at least one recurrent layer")

    @property
    def all_categories(self) -> tuple[str, ...]:
        return self.step_categories + self.categories

    @property
    def transaction_fields(self) -> tuple[str, ...]:
        """The transaction fields the model requires, in addition to the date."""
        return tuple(
            dict.fromkeys(
                [
                    "description",
                    *self.step_categories,
                    *(["amount"] if self.bucket_shares else []),
                ]
            )
        )

    def category_width(self, cardinality: int, column: str | None = None) -> int:
        """Return the embedding dimension for a categorical column with the given cardinality."""
        sizing_fn = {"sqrt": math.sqrt, "log2": math.log2}.get(self.category_sizing)
        uncapped_width = (
            math.ceil(sizing_fn(max(cardinality, 2)))
            if sizing_fn
            else self.max_category_width
        )
        return dict(self.category_widths).get(
            column, min(uncapped_width, self.max_category_width)
        )


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters.

    Examples are partitioned into ``shards`` that train in parallel, one task each, in batches of ``batch_size``.
    Their parameters are averaged about every ``shard_rows`` examples per shard, and at the end of each epoch.
    ``sample_weights`` is a weighting method, 'none', or 'given' to use the existing ``weight``
    column. Single-class training data raises an error unless ``allow_one_class`` is set.
    Validation runs every ``validate_every`` epochs and after the last one; ``patience`` counts validation runs.

    ``loss`` is cross-entropy ('bce'), focal loss with ``focal_alpha`` and ``focal_gamma``, or cross-entropy with
    the positive class (defaults) weighted by ``pos_weight`` ('weighted_bce'), which balances the classes if unset.
    ``l1_weight`` and ``weight_decay`` are the L1 and L2 penalties. A model on TF-IDF vectors is fitted to
    convergence, so only those two penalties and ``sample_weights`` apply to it.
    """

    epochs: int = 50
    patience: int = 10
    validate_every: int = 1
    stopping_metric: str = "gini"
    loss: str = "bce"
    focal_alpha: float = FOCAL_ALPHA
    focal_gamma: float = FOCAL_GAMMA
    pos_weight: float | None = None
    batch_size: int = 128
    learning_rate: float = 1e-3
    schedule: str = "constant"
    cycle_epochs: int = 4
    weight_decay: float = 1e-4
    l1_weight: float = 0.0
    dropout: float = 0.3
    clip_norm: float = 1.0
    sample_weights: str = "temporal"
    seed: int = SEED
    shards: int = 4
    shard_rows: int = 32_768
    allow_one_class: bool = False

    def __post_init__(self):
        _validate_choice("schedule", self.schedule, SCHEDULES)
        _validate_choice("stopping_metric", self.stopping_metric, STOPPING_METRICS)
        _validate_choice("loss", self.loss, LOSSES)
        _validate_choice(
            "sample_weights", self.sample_weights, ("none", "given", *WEIGHTING_METHODS)
        )
        if (
            min(
                self.epochs,
                self.patience,
                self.validate_every,
                self.batch_size,
                self.shard_rows,
                self.shards,
            )
            < 1
        ):
            raise ValueError(
                "Epochs, patience, validation interval, batch size and shard sizes must be positive"
            )
        if (
            not 0 < self.focal_alpha < 1
            or self.focal_gamma < 0
            or not (self.pos_weight is None or self.pos_weight > 0)
        ):
            raise ValueError(
                "focal_alpha lies between 0 and 1, focal_gamma is not negative and pos_weight is positive"
            )
        if min(self.l1_weight, self.weight_decay) < 0:
            raise ValueError("A penalty cannot be negative")
        if not 0 <= self.dropout < 1:
            raise ValueError(f"Dropout is a share below 1, not {self.dropout}")

    def rate(self, epoch: int) -> float:
        """Return the scheduled learning rate for a 1-based epoch; ``learning_rate`` is the peak value."""
        if self.schedule == "cosine":
            return (
                self.learning_rate
                * (1 + math.cos(math.pi * (epoch - 1) / self.epochs))
                / 2
            )
        if self.schedule == "cyclical":
            distance_from_peak = abs(
                2 * ((epoch - 1) % self.cycle_epochs) / self.cycle_epochs - 1
            )
            return self.learning_rate * (1 - 0.9 * distance_from_peak)
        return self.learning_rate


@dataclass(frozen=True)
class Config:
    """The model and training sections of a config file. Omitted settings use their defaults."""

    model: ModelSettings = field(default_factory=ModelSettings)
    training: TrainingSettings = field(default_factory=TrainingSettings)

    def __post_init__(self):
        if self.model.text_embedding == "tfidf" and self.training.loss != "bce":
            raise ValueError(
                "A model on TF-IDF vectors is fitted by cross-entropy; balance it with sample_weights"
            )

    @classmethod
    def from_dict(cls, sections: dict) -> "Config":
        section_types = {"model": ModelSettings, "training": TrainingSettings}
        try:
            return cls(
                **{
                    name: section_types[name](**_freeze_settings(values))
                    for name, values in sections.items()
                }
            )
        except (KeyError, TypeError) as error:
            raise ValueError(f"Unknown section or setting: {error}") from error

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Config":
        """Load a TOML, JSON or YAML config based on its file extension. YAML requires PyYAML."""
        text = Storage(spark).read(path).decode()
        if path.endswith((".yaml", ".yml")):
            try:
                import yaml
            except ImportError as error:
                raise ValueError(
                    f"Install PyYAML to read {path}, or use TOML or JSON"
                ) from error
            return cls.from_dict(yaml.safe_load(text) or {})
        return cls.from_dict(
            json.loads(text) if path.endswith(".json") else tomllib.loads(text)
        )

    @classmethod
    def preset(cls, name: str) -> "Config":
        """Load a preset config bundled with the package."""
        _validate_choice("preset", name, list_presets())
        return cls.from_dict(
            tomllib.loads(_presets_dir().joinpath(f"{name}.toml").read_text())
        )

    def to_json(self) -> bytes:
        return json.dumps(asdict(self), indent=2).encode()


def list_presets() -> tuple[str, ...]:
    return tuple(
        sorted(entry.name.removesuffix(".toml") for entry in _presets_dir().iterdir())
    )


def _presets_dir():
    return resources.files("duecast").joinpath("presets")


def _freeze_settings(settings: dict) -> dict:
    """Convert list values to tuples and dict values to tuples of key-value pairs."""

    def freeze(value):
        items = value.items() if isinstance(value, dict) else value
        return tuple(map(freeze, items)) if isinstance(value, (dict, list)) else value

    return {name: freeze(value) for name, value in settings.items()}


def _validate_choice(setting: str, value: str, choices: tuple[str, ...]) -> None:
    if value not in choices:
        raise ValueError(f"Unknown {setting} {value!r}; choose from {choices}")
