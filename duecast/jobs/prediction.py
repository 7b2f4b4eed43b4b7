"""Batch inference jobs that apply a saved model to a table of transactions."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duecast.functions import text
from duecast.functions.missing import is_labelled
from duecast.jobs.ingest import load_ledger_folder
from duecast.models.features import build_application_subjects, build_client_subjects
from duecast.models.model_folder import ModelFolder
from duecast.models.risk_model import RiskModel
from duecast.models.scoring import PATH_POINTS, SCORING_BATCH_SIZE
from duecast.models.search import SearchedModel
from duecast.models.settings import Config
from duecast.models.sparse import SparseModel
from duecast.models.transfer import SETTINGS_FILE
from duecast.operators.metrics import evaluate_probabilities, score_summary
from duecast.operators.tensors import limit_arrow_batch_size
from duecast.operators.transactions import standardize_columns
from duecast.sources.files import CSV_SUFFIXES, read_data, read_parquet
from duecast.sources.outputs import resolve_current_version, publish
from duecast.sources.storage import Storage

log = logging.getLogger(__name__)

_REQUIRED_SCORING_COLUMNS = ("client_id", "txn_date")


def load_model(
    spark: SparkSession,
    model: str,
    word_vectors: str | None = None,
    config: str | None = None,
) -> RiskModel | SearchedModel | SparseModel:
    """Load a model from a training folder, a hyperparameter search folder or a table of layers.

    The model must match the ``config`` file if one is given. Otherwise, a table of layers must match
    the settings saved alongside it, or the default settings if there are none.
    ``word_vectors`` is used for models that were saved without their own.
    """
    vectors = read_parquet(spark, word_vectors) if word_vectors else None
    settings = Config.load(spark, config).model if config else None
    if SearchedModel.is_saved_in(spark, model):
        loaded_model = SearchedModel.load(spark, model, vectors)
    elif (folder := ModelFolder(spark, model)).exists():
        is_sparse = folder.config().model.text_embedding == "tfidf"
        loaded_model = (
            SparseModel.load(spark, model)
            if is_sparse
            else RiskModel.from_folder(spark, model, vectors)
        )
    else:
        settings_path = f"{resolve_current_version(spark, model)}/{SETTINGS_FILE}"
        if vectors is None:
            raise ValueError(f"The layers in {model} need word vectors")
        if not config and Storage(spark).exists(settings_path):
            settings = Config.load(spark, settings_path).model
        return RiskModel.from_layers(read_parquet(spark, model), vectors, settings)
    if settings not in (None, loaded_model.settings):
        raise ValueError(f"The model in {model} does not fit the settings in {config}")
    return loaded_model


def load_network(
    spark: SparkSession, model: str, word_vectors: str | None, config: str | None = None
) -> RiskModel:
    """Load a model with ``load_model``, raising ``ValueError`` if it has no encoder."""
    loaded_model = load_model(spark, model, word_vectors, config)
    if not isinstance(loaded_model, RiskModel):
        raise ValueError(f"The model in {model} is a linear one and has no encoder")
    return loaded_model


def predict(
    spark: SparkSession,
    model: str,
    word_vectors: str | None,
    data: str,
    output: str,
    config: str | None = None,
    batch_size: int = SCORING_BATCH_SIZE,
    multi_line: bool = False,
) -> DataFrame:
    """Write every active client's default probability, log a summary, and return the predictions.

    The output is CSV with a header if its name ends in ``.csv``, and Parquet otherwise.
    ``multi_line`` allows quoted fields in CSV input to span multiple lines.
    """
    scorer = load_model(spark, model, word_vectors, config)
    clients = build_client_subjects(
        _read_transactions(spark, data, multi_line=multi_line), scorer.settings
    )
    scored = scorer.score(clients, batch_size=batch_size)
    predictions = scored.selectExpr(
        "id", "score AS prediction", "score AS default_probability"
    )
    return _publish_predictions(predictions, output)


def predict_folder(
    spark: SparkSession,
    model: str,
    word_vectors: str | None,
    folder: str,
    output: str,
    pattern: str = "*",
    clean_text: bool = False,
    config: str | None = None,
) -> DataFrame:
    """Score every active client in a folder of CSV exports and Parquet files, and return the predictions.

    Rejected records are written to the output's quarantine. ``clean_text`` reduces descriptions to letters
    and digits before scoring. ``csv_rows`` counts the rows in each history that came from CSV exports.
    """
    scorer = load_model(spark, model, word_vectors, config)
    ledger = load_ledger_folder(spark, folder, pattern)
    df = (
        ledger.rows.withColumn("description", text.clean_text("description"))
        if clean_text
        else ledger.rows
    )
    # Ids may repeat across files, so break remaining ties by content to stay independent of file order.
    df = df.withColumn("txn_id", F.struct("txn_id", "description", "source_format"))
    clients = build_client_subjects(df, scorer.settings, fields=("source_format",))
    with_counts = clients.withColumn(
        "csv_rows",
        F.array_size(F.array_remove("transactions.source_format", "parquet")),
    )
    predictions = scorer.score(with_counts, ("seq_length", "csv_rows")).selectExpr(
        "id AS client_id", "seq_length", "csv_rows", "score AS default_probability"
    )
    return _publish_predictions(predictions, output, ledger.rejected)


def predict_applications(
    spark: SparkSession,
    model: str,
    word_vectors: str | None,
    data: str,
    applications: str,
    output: str,
    config: str | None = None,
    batch_size: int = SCORING_BATCH_SIZE,
) -> DataFrame:
    """Write every loan application's default probability, using only the transactions that precede it."""
    scorer = load_model(spark, model, word_vectors, config)
    settings = scorer.settings
    applications_df = read_data(spark, applications).select(
        "application_id",
        "client_id",
        "applied_at",
        *settings.categories,
        *settings.numbers,
    )
    subjects = build_application_subjects(
        applications_df, _read_transactions(spark, data), settings
    )
    predictions = scorer.score(subjects, ("seq_length",), batch_size).selectExpr(
        "id AS application_id",
        "seq_length AS history_rows",
        "score AS default_probability",
    )
    return _publish_predictions(predictions, output)


def evaluate(
    spark: SparkSession,
    model: str,
    word_vectors: str | None,
    data: str,
    config: str | None = None,
) -> DataFrame:
    """Return one row of metrics over all active clients whose last transaction has a label."""
    scorer = load_model(spark, model, word_vectors, config)
    clients = build_client_subjects(
        _read_transactions(spark, data, "target"), scorer.settings, labelled=True
    )
    return evaluate_probabilities(
        scorer.score(clients.filter(is_labelled()), ("target",))
    )


def export_embeddings(
    spark: SparkSession,
    model: str,
    word_vectors: str | None,
    data: str,
    output: str,
    config: str | None = None,
) -> DataFrame:
    """Write and return the embedding of each client's transaction history."""
    scorer = load_network(spark, model, word_vectors, config)
    embeddings = scorer.embed(
        build_client_subjects(_read_transactions(spark, data), scorer.settings),
        ("seq_length",),
    )
    with limit_arrow_batch_size(spark):
        return publish(embeddings.withColumnRenamed("id", "client_id"), output)


def explain(
    spark: SparkSession,
    model: str,
    word_vectors: str | None,
    data: str,
    output: str,
    config: str | None = None,
    path_points: int = PATH_POINTS,
) -> DataFrame:
    """Write each client's default probability with per-transaction and per-feature logit attributions.

    ``txn_importance`` is aligned with ``txn_ids``; positive values raise the default probability. ``unexplained``
    is each row's exact attribution error, typically under 0.01 logits, and decreases with more ``path_points``.
    """
    scorer = load_network(spark, model, word_vectors, config)
    clients = build_client_subjects(
        _read_transactions(spark, data), scorer.settings, fields=("txn_id",)
    )
    explained = scorer.explain(
        clients.withColumn("txn_ids", F.col("transactions.txn_id")),
        ("txn_ids",),
        path_points,
    )
    report = explained.selectExpr(
        "id AS client_id",
        "score AS default_probability",
        "logit",
        "blank_logit",
        "txn_ids",
        "step_importance AS txn_importance",
        "feature_names",
        "feature_importance",
        "unexplained",
    )
    with limit_arrow_batch_size(spark):
        return publish(report, output)


def _read_transactions(
    spark: SparkSession, data: str, *also_required: str, multi_line: bool = False
) -> DataFrame:
    return standardize_columns(
        read_data(spark, data, multi_line),
        required=(*_REQUIRED_SCORING_COLUMNS, *also_required),
    )


def _publish_predictions(
    predictions: DataFrame, output: str, quarantine: DataFrame | None = None
) -> DataFrame:
    file_format = "csv" if output.rstrip("/").endswith(CSV_SUFFIXES) else "parquet"
    with limit_arrow_batch_size(predictions.sparkSession):
        published = publish(predictions, output, file_format, quarantine=quarantine)
    summary = published.agg(*score_summary("default_probability")).collect()[0]
    log.info("Wrote predictions to %s: %s", output, summary.asDict())
    return published
