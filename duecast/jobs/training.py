"""Model training and hyperparameter search jobs."""

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duecast.functions.dates import timestamp
from duecast.functions.missing import is_labelled
from duecast.jobs.prediction import load_network
from duecast.models import search
from duecast.models.features import (
    build_application_subjects,
    build_client_subjects,
    fit_history_vocabulary,
)
from duecast.models.fitting import fit_on_assembled, fit_on_subjects, fit_on_tfidf
from duecast.models.logistic import TOLERANCE
from duecast.models.settings import Config, ModelSettings, list_presets
from duecast.models.training import metric_history
from duecast.models.transfer import fit_new_classifier
from duecast.operators.splits import SEED, TRAIN, VAL, only, split_temporal
from duecast.operators.transactions import standardize_columns
from duecast.runtime import materialize
from duecast.sources.files import read_data, read_parquet
from duecast.sources.outputs import publish


def train(
    spark: SparkSession,
    config: str,
    train_data: str,
    val_data: str,
    word_vectors: str | None,
    output: str,
) -> DataFrame:
    """Train a client model from training and validation transactions and return its per-epoch metrics.

    ``config`` is a settings file or the name of a preset. Without ``word_vectors`` the model learns
    its own. Rerunning the job with the same data and ``output`` resumes an interrupted run.
    A TF-IDF model uses neither word vectors nor epochs, and produces a single row of metrics.
    """
    run_config = _config(spark, config)
    subjects = _build_labelled_clients(
        read_data(spark, train_data), read_data(spark, val_data), run_config.model
    )
    return _train_model(subjects, word_vectors, run_config, output)


def train_on_applications(
    spark: SparkSession,
    config: str,
    applications: str,
    data: str,
    word_vectors: str | None,
    output: str,
) -> DataFrame:
    """Train a model on loan applications using a temporal split and return its per-epoch metrics."""
    run_config = _config(spark, config)
    transactions = standardize_columns(
        read_data(spark, data), required=("client_id", "txn_date")
    )
    subjects = split_applications(
        read_data(spark, applications), transactions, run_config.model
    )
    return _train_model(subjects, word_vectors, run_config, output)


def split_applications(
    applications: DataFrame, transactions: DataFrame, settings: ModelSettings
) -> DataFrame:
    """Build a subject for every application, with its split assigned by ``split_labelled``."""
    split_df = split_labelled(applications, "applied_at", "application_id")
    return materialize(build_application_subjects(split_df, transactions, settings))


def split_labelled(df: DataFrame, date_column: str, id_column: str) -> DataFrame:
    """Split the labelled rows by time and assign the rest to the 'unlabelled' split."""
    has_label = is_labelled().eqNullSafe(True)
    unlabelled_df = df.filter(~has_label).withColumn("split", F.lit("unlabelled"))
    return split_temporal(df.filter(has_label), date_column, id_column).unionByName(
        unlabelled_df
    )


def transfer_encoder(
    spark: SparkSession,
    model: str,
    word_vectors: str,
    data: str,
    applications: str,
    output: str,
    before: date | str | None = None,
    config: str | None = None,
) -> None:
    """Fit a loan outcome classifier on top of a saved model's encoder, and save both as a new model.

    If ``before`` is given, only applications made before that cutoff are used for training.
    """
    pretrained = load_network(spark, model, word_vectors, config)
    train_applications = read_data(spark, applications).filter(
        is_training_application(before)
    )
    transactions = standardize_columns(
        read_data(spark, data), required=("client_id", "txn_date")
    )
    train_df = train_applications.select(
        "application_id", "client_id", "applied_at", "target"
    )
    fit_new_classifier(
        pretrained,
        build_application_subjects(train_df, transactions, pretrained.settings),
        output,
    )


def is_training_application(before: date | str | None) -> Column:
    """Return a predicate that selects the applications ``transfer_encoder`` trains on."""
    is_before_cutoff = (
        F.lit(True) if before is None else F.col("applied_at") < timestamp(before)
    )
    return (is_labelled() & is_before_cutoff).eqNullSafe(True)


def train_on_batches(
    spark: SparkSession, config: str, batches: str, output: str
) -> DataFrame:
    """Train a client model on stored batches, using their sample weights, and return its per-epoch metrics."""
    run_config = _config(spark, config)
    run_config = replace(
        run_config, training=replace(run_config.training, sample_weights="given")
    )
    return metric_history(
        spark,
        fit_on_assembled(read_parquet(spark, batches), "client_id", run_config, output),
    )


def search_settings(
    spark: SparkSession,
    train_data: str,
    val_data: str,
    output: str,
    search_type: str = "grid",
    word_vectors: str | None = None,
    trials: int = 8,
    seed: int = SEED,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Run a 'grid' or 'random' hyperparameter search, save the best model, and return one row per trial.

    The inputs are precomputed examples or, if ``word_vectors`` is given, transactions. ``output`` can
    then be passed to the prediction jobs as their model.
    """
    train_df = read_data(spark, train_data)
    val_df = read_data(spark, val_data)
    if word_vectors:
        clients = _build_labelled_clients(train_df, val_df, ModelSettings())
        examples, layout = build_client_search_features(
            clients, read_parquet(spark, word_vectors), output
        )
    else:
        examples, layout = search.build_example_features(
            _union_splits(train_df, val_df), "example_id", ["split"]
        )
    candidates = search.generate_candidates(search_type, layout, trials, seed)
    return search.trials_to_table(
        spark,
        search.run_search(examples, layout, candidates, f"{output}/model", tolerance),
    )


def build_client_search_features(
    clients: DataFrame, word_vectors: DataFrame, output: str
) -> tuple[DataFrame, search.FeatureLayout]:
    """Build search features from client histories, and save the word vectors and training vocabulary."""
    publish(word_vectors, f"{output}/word_vectors")
    vocabulary = publish(
        fit_history_vocabulary(only(clients, TRAIN), ModelSettings()),
        f"{output}/vocabulary",
    )
    return search.build_history_features(
        clients, word_vectors, vocabulary, ["split", "target"]
    )


def _config(spark: SparkSession, name_or_path: str) -> Config:
    return (
        Config.preset(name_or_path)
        if name_or_path in list_presets()
        else Config.load(spark, name_or_path)
    )


def _train_model(
    subjects: DataFrame, word_vectors: str | None, config: Config, output: str
) -> DataFrame:
    spark = subjects.sparkSession
    if config.model.text_embedding == "tfidf":
        return fit_on_tfidf(subjects, config, output)
    vectors = read_parquet(spark, word_vectors) if word_vectors else None
    return metric_history(spark, fit_on_subjects(subjects, vectors, config, output))


def _build_labelled_clients(
    train_df: DataFrame, val_df: DataFrame, settings: ModelSettings
) -> DataFrame:
    splits = [
        build_client_subjects(standardize_columns(df), settings, labelled=True)
        for df in (train_df, val_df)
    ]
    return materialize(_union_splits(*splits).filter(is_labelled()))


def _union_splits(train_df: DataFrame, val_df: DataFrame) -> DataFrame:
    return train_df.withColumn("split", F.lit(TRAIN)).unionByName(
        val_df.withColumn("split", F.lit(VAL))
    )
