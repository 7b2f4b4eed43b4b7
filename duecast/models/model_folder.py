"""Storage layout for a trained model's artifacts.

* ``config.json``: the model's settings;
* ``input``: fingerprints of the training inputs;
* ``word_vectors``, ``vocabulary``, ``edges``, ``codes``, ``scaling``: preprocessing tables fitted on
  the training data, where applicable;
* ``checkpoints``: checkpoints of the best and the latest epoch;
* ``metrics``: one CSV row per epoch.

A TF-IDF model stores a single ``terms`` table instead of fitted tables and checkpoints.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duecast.functions.columns import as_column
from duecast.models.checkpoints import CheckpointFolder
from duecast.models.features import InputReader, collect_known_categories
from duecast.models.network import Network
from duecast.models.rare_vectors import RARE_EMBEDDING_SCHEMA
from duecast.models.settings import Config, ModelSettings
from duecast.operators.buckets import HISTORY_FEATURES, Edges, edges_from_table
from duecast.operators.embedding import StepReader, TextEmbedder
from duecast.operators.scaling import Normalizer
from duecast.runtime import create_local_dataframe
from duecast.sources.files import read_parquet
from duecast.sources.outputs import publish
from duecast.sources.storage import Storage


def fingerprint(df: DataFrame) -> str:
    """Return the row count and a checksum of all values that is independent of row order."""
    row_hash = F.xxhash64(*map(as_column, sorted(df.columns))).cast("decimal(20,0)")
    return "{} rows, checksum {}".format(*df.agg(F.count("*"), F.sum(row_hash)).first())


@dataclass(frozen=True)
class ModelFolder:
    spark: SparkSession
    path: str

    def exists(self) -> bool:
        """Check for the config file, which is written after all fitted tables and marks them as complete."""
        return Storage(self.spark).exists(self._config_path)

    def continues(self, config: Config, fingerprints: Sequence[str]) -> bool:
        """Return whether there is a run to resume, raising if its settings or input data differ."""
        if not self.exists():
            return False
        if self.config() != config:
            raise ValueError(
                f"{self.path} holds a run with other settings; choose another folder"
            )
        if self.table("input").first()["fingerprints"] != list(fingerprints):
            raise ValueError(
                f"{self.path} holds a run on other data; choose another folder"
            )
        return True

    def begin(self, config: Config, fingerprints: Sequence[str]) -> None:
        self.save_table(
            "input",
            create_local_dataframe(
                self.spark, [(list(fingerprints),)], "fingerprints array<string>"
            ),
        )
        Storage(self.spark).create(self._config_path, config.to_json())

    def config(self) -> Config:
        return Config.load(self.spark, self._config_path)

    def save_table(self, name: str, df: DataFrame) -> DataFrame:
        return publish(df, f"{self.path}/{name}")

    def table(self, name: str) -> DataFrame:
        return read_parquet(self.spark, f"{self.path}/{name}")

    def word_vectors(self, external_vectors: DataFrame | None) -> DataFrame:
        """Return the model's saved word vectors or ``external_vectors``; exactly one must be available."""
        has_vectors = Storage(self.spark).exists(f"{self.path}/word_vectors")
        if has_vectors == (external_vectors is not None):
            raise ValueError(
                f"The model in {self.path} {'has its own' if has_vectors else 'needs'} word vectors"
            )
        return self.table("word_vectors") if has_vectors else external_vectors

    def embedder(
        self, settings: ModelSettings, word_vectors: DataFrame | None
    ) -> TextEmbedder:
        vocabulary = self.table("vocabulary") if settings.use_tfidf else None
        return TextEmbedder(
            self.word_vectors(word_vectors), vocabulary, settings.ascii_separators
        )

    def edges(self, settings: ModelSettings) -> Edges:
        return (
            edges_from_table(self.table("edges"), HISTORY_FEATURES)
            if settings.bucket_shares
            else {}
        )

    def reader(self, settings: ModelSettings, steps: StepReader) -> InputReader:
        means, stddevs = Normalizer.from_table(self.table("scaling")).as_arrays()
        hashes, counts = (
            collect_known_categories(self.table("codes"), settings)
            if settings.all_categories
            else ({}, {})
        )
        return InputReader(settings, steps, len(means), hashes, means, stddevs, counts)

    def best_network(self, reader: InputReader) -> tuple[Network, DataFrame | None]:
        """Load the best epoch's network and its rare-category embedding table, if any."""
        checkpoints = CheckpointFolder(self.spark, self.path, reader.architecture())
        best = checkpoints.best()
        return best.network, (
            checkpoints.table(best.rare_table, RARE_EMBEDDING_SCHEMA)
            if best.rare_table
            else None
        )

    @property
    def _config_path(self) -> str:
        return f"{self.path}/config.json"
