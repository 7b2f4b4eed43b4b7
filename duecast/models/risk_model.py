"""A saved default risk model and its input preprocessing."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duecast.models import features, rare_vectors, scoring
from duecast.models.checkpoints import read_network
from duecast.models.features import InputReader
from duecast.models.model_folder import ModelFolder
from duecast.models.network import Network
from duecast.models.settings import ModelSettings
from duecast.operators.buckets import Edges
from duecast.operators.embedding import StepReader, TextEmbedder
from duecast.runtime import create_local_dataframe


@dataclass(frozen=True)
class RiskModel:
    """Computes scores, embeddings and attributions for subjects (see ``features``).

    ``score``, ``embed`` and ``explain`` each return ``id``, the ``keep`` columns and their output columns.
    """

    embedder: TextEmbedder
    reader: InputReader
    network: Network
    rare: DataFrame | None = None
    edges: Edges = field(default_factory=dict)

    @classmethod
    def from_layers(
        cls,
        layers: DataFrame,
        word_vectors: DataFrame,
        settings: ModelSettings | None = None,
    ) -> "RiskModel":
        """Build a model from a standalone table of layer weights, which must match ``settings``."""
        settings = settings or ModelSettings()
        if settings.use_tfidf or settings.all_categories or settings.bucket_shares:
            raise ValueError(
                "These settings need fitted tables; load the model's whole folder"
            )
        embedder = TextEmbedder(
            word_vectors, ascii_separators=settings.ascii_separators
        )
        reader = InputReader(
            settings,
            embedder.reader,
            len(features.get_numeric_feature_names(settings, embedder.width)),
        )
        return cls(embedder, reader, read_network(layers, reader.architecture()))

    @classmethod
    def from_folder(
        cls, spark: SparkSession, path: str, word_vectors: DataFrame | None = None
    ) -> "RiskModel":
        """Load a trained model's best epoch. ``word_vectors`` is required unless the model trained its own."""
        folder = ModelFolder(spark, path)
        settings = folder.config().model
        embedder = folder.embedder(settings, word_vectors)
        reader = folder.reader(settings, embedder.reader)
        return cls(
            embedder, reader, *folder.best_network(reader), folder.edges(settings)
        )

    @property
    def settings(self) -> ModelSettings:
        return self.reader.settings

    def score(
        self,
        subjects: DataFrame,
        keep: tuple[str, ...] = (),
        batch_size: int = scoring.SCORING_BATCH_SIZE,
    ) -> DataFrame:
        """Compute each subject's ``logit`` and ``score``, the probability of default."""
        return scoring.predict(
            self._examples(subjects, keep), self.reader, self.network, batch_size
        )

    def embed(self, subjects: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
        """Compute ``embedding``, the encoder output for each subject's history."""
        return scoring.embed(self._examples(subjects, keep), self.reader, self.network)

    def explain(
        self,
        subjects: DataFrame,
        keep: tuple[str, ...] = (),
        path_points: int = scoring.PATH_POINTS,
    ) -> DataFrame:
        """Compute ``score`` and attribute its logit to each transaction's text and each feature.

        ``step_importance`` is in history order and ``feature_importance`` is aligned with ``feature_names``.
        ``unexplained`` is the residual of ``logit - blank_logit`` after subtracting both; it shrinks as
        ``path_points`` increases. Models that pool their text before training are not supported.
        """
        if not self.settings.recurrent_layers:
            raise ValueError(
                "This model has no encoder, so its logit cannot be shared among transactions"
            )
        attributions = scoring.compute_attributions(
            self._examples(subjects, keep), self.reader, self.network, path_points
        )
        total_attribution = F.aggregate(
            F.concat("step_importance", "feature_importance"),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )
        return attributions.withColumns(
            {
                "feature_names": F.lit(
                    features.get_numeric_feature_names(
                        self.settings, self.embedder.width
                    )
                ),
                "unexplained": F.col("logit")
                - F.col("blank_logit")
                - total_attribution,
            }
        )

    def category_vectors(self, codes: DataFrame) -> DataFrame:
        """Return the learned ``vector`` for each ``column_name`` and ``code``, given the model's ``codes`` table."""
        columns = self.settings.all_categories
        rows = [
            (name, *pair)
            for name in columns
            for pair in enumerate(self.network.category_table(name))
        ]
        resident_embeddings = create_local_dataframe(
            codes.sparkSession,
            rows,
            "column_name string, code bigint, vector array<float>",
        )
        if self.rare is None:
            return resident_embeddings
        rare_embeddings = rare_vectors.drop_optimizer_moments(self.rare).withColumn(
            "column_name", F.lit([*columns])[F.col("column_no")]
        )
        hashed_codes = codes.withColumn(
            "hash", features.category_hash(F.col("category"))
        )
        return resident_embeddings.union(
            hashed_codes.join(rare_embeddings, ["column_name", "hash"]).select(
                "column_name", "code", "state"
            )
        )

    def _examples(self, subjects: DataFrame, keep: tuple[str, ...]) -> DataFrame:
        examples = features.to_examples(
            subjects, self.settings, self.embedder, keep, self.edges
        )
        return rare_vectors.attach_rare_vectors(examples, self.settings, self.rare)


def score_assembled(
    assembled: DataFrame, id_column: str, path: str, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Score preassembled examples or stored batches with the model saved at ``path`` (see ``RiskModel.score``)."""
    folder = ModelFolder(assembled.sparkSession, path)
    reader = folder.reader(folder.config().model, StepReader.for_vectors(assembled))
    examples = features.assembled_to_examples(
        assembled, id_column, reader.settings, reader.steps, keep
    )
    network, rare_embeddings = folder.best_network(reader)
    return scoring.predict(
        rare_vectors.attach_rare_vectors(examples, reader.settings, rare_embeddings),
        reader,
        network,
    )
