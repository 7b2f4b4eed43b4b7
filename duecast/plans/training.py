"""Training and hyperparameter tuning for default-risk models."""

import logging
from dataclasses import replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duecast.functions.missing import is_labelled
from duecast.functions.sequences import length
from duecast.jobs import prediction
from duecast.jobs.training import (
    build_client_search_features,
    is_training_application,
    split_applications,
    split_labelled,
    transfer_encoder,
)
from duecast.models import logistic, search
from duecast.models.features import build_client_subjects
from duecast.models.fitting import (
    fit_on_assembled,
    fit_on_examples,
    fit_on_subjects,
    fit_on_tfidf,
)
from duecast.models.model_folder import ModelFolder
from duecast.models.risk_model import RiskModel, score_assembled
from duecast.models.settings import LOSSES, Config, ModelSettings, TrainingSettings
from duecast.models.training import metric_history
from duecast.operators import splits
from duecast.operators.categories import category_rows
from duecast.operators.embedding import StepReader
from duecast.operators.joins import Lookup
from duecast.operators.metrics import evaluate_probabilities
from duecast.plans.features import FIT_BEFORE
from duecast.runtime import (
    run_concurrently,
    materialize,
    create_local_dataframe,
    work_folder,
)
from duecast.sources.outputs import publish
from duecast.sources.storage import Storage
from duecast.sources.tables import read_table, table_path

log = logging.getLogger(__name__)

WITHOUT_TEST = splits.SplitRatios(train=0.6, val=0.4, test=0.0)
POOLED_EXAMPLE_MODEL = Config(
    ModelSettings(recurrent_layers=0, dense_sizes=(16,)),
    TrainingSettings(
        batch_size=32, learning_rate=0.02, dropout=0.0, sample_weights="none"
    ),
)


def train_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train dense layers on pooled client histories, and score all clients with the best epoch."""
    return _train_on_clients(spark, data_dir, Config.preset("pooled"))


def train_recurrent_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a bidirectional recurrent encoder with category embeddings and dense layers, and score all clients."""
    return _train_on_clients(spark, data_dir, Config.preset("recurrent"))


def train_from_raw_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model with its own text cleaning, word vectors and bin edges, then score all clients."""
    config = Config.preset("raw_ledger")
    folder = work_folder(spark, "ledger-model")
    clients = _load_all_client_splits(spark, data_dir, config.model)
    fit_on_subjects(clients, None, config, folder)
    scored = _predict_with_saved_model(clients, folder, data_dir)
    _log_held_out_metrics(scored.withColumnRenamed("default_probability", "score"))
    return scored.select("client_id", "split", "default_probability")


def train_sparse_tfidf_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an L1-penalized logistic model on TF-IDF vectors, and score all clients with the saved model."""
    config = Config.preset("sparse_tfidf")
    folder = work_folder(spark, "sparse-model")
    clients = _load_all_client_splits(spark, data_dir, config.model)
    fit_on_tfidf(clients, config, folder)
    scored = _predict_with_saved_model(clients, folder, data_dir)
    _log_held_out_metrics(scored.withColumnRenamed("default_probability", "score"))
    return scored.select("client_id", "split", "default_probability")


def train_with_imbalance_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with standard, focal and positive-weighted cross-entropy, and score the labelled examples with each.

    Each run stops early based on its own validation loss. ``val_loss`` and the scores come from its ``best_epoch``.
    """
    labelled = read_table(spark, data_dir, "prepared_examples").filter(
        is_labelled() & (length("steps") > 0)
    )
    examples = splits.split_in_order(labelled, ["example_id"])
    preset = Config.preset("imbalanced")

    def train_with_loss(loss: str) -> DataFrame:
        config = replace(preset, training=replace(preset.training, loss=loss))
        folder = work_folder(spark, loss)
        final_state = fit_on_assembled(examples, "example_id", config, folder)
        return score_assembled(examples, "example_id", folder, keep=("split",)).select(
            F.lit(loss).alias("loss_type"),
            F.col("id").alias("example_id"),
            "split",
            F.col("score").alias("default_probability"),
            F.lit(final_state.best["epoch"]).alias("best_epoch"),
            F.lit(final_state.epoch).alias("epochs_run"),
            F.lit(final_state.best["val_loss"]).alias("val_loss"),
        )

    return reduce(
        DataFrame.union,
        run_concurrently(spark, [partial(train_with_loss, loss) for loss in LOSSES]),
    )


def score_with_searched_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run eight random search trials, save the best model, and score all clients through the prediction job."""
    clients = _load_all_client_splits(spark, data_dir, ModelSettings())
    folder = work_folder(spark, "searched-model")
    trials = _run_random_search(
        clients.filter(F.col("split").isin(splits.TRAIN, splits.VAL)), data_dir, folder
    )
    trial_rows = publish(
        search.trials_to_table(spark, trials).coalesce(1), f"{folder}/trials", "csv"
    ).collect()
    log.info("Trials: %s", [row.asDict() for row in trial_rows])
    best_trial = next(row for row in trial_rows if row["is_best"])
    trial_columns = [
        F.lit(best_trial[name]).alias(name) for name in ("trial", "val_gini")
    ]
    return _predict_with_saved_model(clients, folder, data_dir).select(
        "client_id", "split", *trial_columns, "default_probability"
    )


def transfer_saved_encoder(
    spark: SparkSession, data_dir: str, fit_before: date = FIT_BEFORE
) -> DataFrame:
    """Reuse the saved encoder to fit loan outcomes of applications before ``fit_before``, and score all applications."""
    folder = work_folder(spark, "transferred-model")
    input_paths = [
        table_path(data_dir, name)
        for name in ("word_vectors", "bank_txns", "loan_applications")
    ]
    Storage(spark).create(
        config := f"{folder}/encoder.json",
        Config(ModelSettings(ascii_separators=True)).to_json(),
    )
    transfer_encoder(
        spark,
        table_path(data_dir, "model_layers"),
        *input_paths,
        f"{folder}/layers",
        fit_before,
        config,
    )
    scored = prediction.predict_applications(
        spark, f"{folder}/layers", *input_paths, f"{folder}/predictions"
    )
    applications = read_table(spark, data_dir, "loan_applications")
    training_flags = applications.select(
        "application_id", is_training_application(fit_before).alias("in_fit")
    )
    return training_flags.join(scored.drop("history_rows"), "application_id")


def train_on_prepared_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a recurrent network on the prepared examples, split by id, and score all labelled examples."""
    labelled = read_table(spark, data_dir, "prepared_examples").filter(is_labelled())
    examples = splits.split_in_order(labelled, ["example_id"])
    folder = work_folder(spark, "example-model")
    fit_on_assembled(examples, "example_id", Config.preset("prepared"), folder)
    scored = score_assembled(examples, "example_id", folder, keep=("split", "target"))
    return scored.selectExpr(
        "id AS example_id", "split", "target", "score AS default_probability"
    )


def fit_application_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the earlier loan applications, score all applications, and log the held-out metrics."""
    config = Config.preset("application")
    folder = work_folder(spark, "application-model")
    subjects = _load_application_splits(spark, data_dir, config.model)
    word_vectors = read_table(spark, data_dir, "word_vectors")
    scored = publish(
        _fit_and_score(subjects, word_vectors, config, folder), f"{folder}/scores"
    )
    _log_held_out_metrics(scored)
    return scored.selectExpr(
        "id AS application_id", "split", "score AS default_probability"
    )


def fit_entity_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the application model and return its embedding for each product, region and employer.

    Categories not seen in training get code 0 and the learned unknown-category embedding.
    """
    config = Config.preset("application")
    folder = work_folder(spark, "entity-vectors")
    subjects = _load_application_splits(spark, data_dir, config.model)
    word_vectors = read_table(spark, data_dir, "word_vectors")
    fit_on_subjects(subjects, word_vectors, config, folder)
    model = RiskModel.from_folder(spark, folder, word_vectors)
    train_codes = ModelFolder(spark, folder).table("codes")
    codes = (
        category_rows(subjects, model.settings.categories)
        .unionByName(train_codes, allowMissingColumns=True)
        .groupBy("column_name", "category")
        .agg(
            *[
                F.coalesce(F.max(name), F.lit(0)).alias(name)
                for name in ("code", "train_rows")
            ]
        )
    )
    embeddings = Lookup.measure(model.category_vectors(train_codes)).join(
        codes, ["column_name", "code"]
    )
    return publish(
        embeddings.select("column_name", "category", "code", "train_rows", "vector"),
        f"{folder}/vectors",
    )


def fit_description_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a recurrent client model and return its embedding for each distinct training description.

    Cardinality grows with the ledger, so all but the most frequent descriptions are trained in a partitioned table.
    """
    config = Config.preset("descriptions")
    folder = work_folder(spark, "description-vectors")
    word_vectors = read_table(spark, data_dir, "word_vectors")
    fit_on_subjects(
        _load_labelled_client_splits(spark, data_dir, config.model, WITHOUT_TEST),
        word_vectors,
        config,
        folder,
    )
    codes = ModelFolder(spark, folder).table("codes")
    vectors = RiskModel.from_folder(spark, folder, word_vectors).category_vectors(codes)
    embeddings = codes.join(vectors, ["column_name", "code"])
    return publish(
        embeddings.selectExpr(
            "category AS description", "code", "train_rows", "vector"
        ),
        f"{folder}/vectors",
    )


def resume_training(
    spark: SparkSession, data_dir: str, halt_after: int = 5
) -> DataFrame:
    """Halt a training run, resume it from its checkpoint, and return the per-epoch metrics."""
    examples, layout = _load_split_examples(spark, data_dir, WITHOUT_TEST)
    examples = examples.withColumnRenamed("features", "numbers")
    folder = work_folder(spark, "resumed-run")
    step_reader = StepReader(layout.step_width)
    fit_on_examples(examples, step_reader, POOLED_EXAMPLE_MODEL, folder, halt_after)
    final_state = fit_on_examples(examples, step_reader, POOLED_EXAMPLE_MODEL, folder)
    return metric_history(spark, final_state).select(
        "epoch", "resumed", "train_loss", "val_gini", "is_best"
    )


def fit_logistic_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a weighted logistic baseline. Return its coefficients, or no rows unless both classes exist."""
    prepared = read_table(spark, data_dir, "prepared_examples").fillna({"weight": 1.0})
    examples, layout = search.build_example_features(
        prepared, "example_id", keep=["weight"]
    )
    terms = []
    if examples.select("target").distinct().count() == 2:
        model = logistic.fit_logistic(
            examples, layout.positions(), weight_column="weight"
        )
        settings = {"weight_decay": logistic.WEIGHT_DECAY, "features": layout.names}
        logistic.save_logistic(
            spark, model, settings, work_folder(spark, "logistic-model")
        )
        terms = [*zip(layout.names, model.coefficients), ("intercept", model.intercept)]
    return create_local_dataframe(spark, terms, "term string, coefficient double")


def tune_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a grid search over pooling and weight decay, evaluating only the best model on the test split."""
    examples, layout = _load_split_examples(spark, data_dir, splits.DEFAULT_RATIOS)
    trials = search.run_search(
        examples,
        layout,
        search.generate_candidates("grid", layout),
        work_folder(spark, "grid-search"),
    )
    best_model = next(trial.model for trial in trials if trial.is_best)
    (test_metrics,) = logistic.evaluate_logistic(
        splits.only(examples, splits.TEST), [best_model]
    )
    test_gini = F.when(F.col("is_best"), test_metrics["gini"]).alias("test_gini")
    return search.trials_to_table(spark, trials).select(
        "pooling", "weight_decay", "val_gini", "is_best", test_gini
    )


def tune_random_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run eight random search trials over pooling, text weighting and weight decay for the client model."""
    clients = _load_labelled_client_splits(
        spark, data_dir, ModelSettings(), WITHOUT_TEST
    )
    trials = _run_random_search(clients, data_dir, work_folder(spark, "random-search"))
    split_counts = dict(clients.groupBy("split").count().collect())
    count_columns = [
        F.lit(split_counts.get(split, 0)).cast("long").alias(f"{split}_rows")
        for split in (splits.TRAIN, splits.VAL)
    ]
    return search.trials_to_table(spark, trials).select(
        "trial",
        "pooling",
        "use_tfidf",
        "weight_decay",
        *count_columns,
        "val_gini",
        "is_best",
    )


def compare_balancing_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare models trained with no balancing, class weights, oversampling and undersampling."""
    return search.compare_balancing(
        *_load_split_examples(spark, data_dir, WITHOUT_TEST)
    )


def _load_split_examples(
    spark: SparkSession, data_dir: str, ratios: splits.SplitRatios
) -> tuple[DataFrame, search.FeatureLayout]:
    examples, layout = search.build_example_features(
        read_table(spark, data_dir, "prepared_examples"), "example_id"
    )
    return splits.split_in_order(examples, ["id"], ratios), layout


def _load_labelled_client_splits(
    spark: SparkSession,
    data_dir: str,
    settings: ModelSettings,
    ratios: splits.SplitRatios,
) -> DataFrame:
    clients = build_client_subjects(
        read_table(spark, data_dir, "bank_txns"), settings, labelled=True
    )
    return splits.split_temporal(
        materialize(clients.filter(is_labelled())), "scoring_date", "id", ratios
    )


def _load_all_client_splits(
    spark: SparkSession, data_dir: str, settings: ModelSettings
) -> DataFrame:
    clients = build_client_subjects(
        read_table(spark, data_dir, "bank_txns"), settings, labelled=True
    )
    return split_labelled(materialize(clients), "scoring_date", "id")


def _run_random_search(
    clients: DataFrame, data_dir: str, folder: str
) -> list[search.Trial]:
    word_vectors = read_table(clients.sparkSession, data_dir, "word_vectors")
    examples, layout = build_client_search_features(clients, word_vectors, folder)
    return search.run_search(
        examples,
        layout,
        search.generate_candidates("random", layout),
        f"{folder}/model",
    )


def _predict_with_saved_model(
    clients: DataFrame, folder: str, data_dir: str
) -> DataFrame:
    """Run the prediction job on the raw ledger with the saved model, and join each client's split and target."""
    ledger_path = table_path(data_dir, "bank_txns")
    predictions = prediction.predict(
        clients.sparkSession, folder, None, ledger_path, f"{folder}/predictions"
    )
    return (
        clients.select("id", "split", "target")
        .join(predictions, "id")
        .withColumnRenamed("id", "client_id")
    )


def _log_held_out_metrics(scored: DataFrame) -> None:
    held_out = scored.filter(F.col("split").isin(splits.VAL, splits.TEST))
    for split_metrics in evaluate_probabilities(held_out, ["split"]).collect():
        log.info("Held-out metrics: %s", split_metrics.asDict())


def _load_application_splits(
    spark: SparkSession, data_dir: str, settings: ModelSettings
) -> DataFrame:
    applications = read_table(spark, data_dir, "loan_applications")
    return split_applications(
        applications, read_table(spark, data_dir, "bank_txns"), settings
    )


def _train_on_clients(spark: SparkSession, data_dir: str, config: Config) -> DataFrame:
    clients = _load_labelled_client_splits(
        spark, data_dir, config.model, splits.DEFAULT_RATIOS
    )
    word_vectors = read_table(spark, data_dir, "word_vectors")
    folder = work_folder(spark, "client-model")
    scored = _fit_and_score(clients, word_vectors, config, folder)
    return scored.selectExpr(
        "id AS client_id",
        "split",
        "int(target) AS target",
        "score AS default_probability",
    )


def _fit_and_score(
    subjects: DataFrame, word_vectors: DataFrame, config: Config, folder: str
) -> DataFrame:
    """Train a model, allowing single-class data, and score with the best epoch reloaded from ``folder``.

    Empty input skips training and returns no rows. Non-empty input with no training rows raises an error.
    """
    if subjects.isEmpty():
        log.warning("No model was trained, as there is nobody to score")
        return subjects.select(
            "id", "split", "target", F.lit(None).cast("double").alias("score")
        )
    fit_config = replace(
        config, training=replace(config.training, allow_one_class=True)
    )
    fit_on_subjects(subjects, word_vectors, fit_config, folder)
    return RiskModel.from_folder(subjects.sparkSession, folder, word_vectors).score(
        subjects, ("split", "target")
    )
