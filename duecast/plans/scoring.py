"""Batch inference with the recurrent model saved in the ``model_layers`` table."""

from pyspark.sql import DataFrame, SparkSession

from duecast.jobs import prediction
from duecast.runtime import work_folder
from duecast.sources.tables import table_path


def predict_default_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each active client's default probability and write the predictions to CSV."""
    output_path = f"{work_folder(spark, 'predictions')}.csv"
    return prediction.predict(spark, **_input_paths(data_dir), output=output_path)


def score_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict and save each application's default probability, using only its prior transactions."""
    input_path = table_path(data_dir, "loan_applications")
    output_dir = work_folder(spark, "application-scores")
    return prediction.predict_applications(
        spark, **_input_paths(data_dir), applications=input_path, output=output_dir
    )


def evaluate_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overall accuracy, F1, AUC and Gini across all labelled clients."""
    metrics = prediction.evaluate(spark, **_input_paths(data_dir))
    return metrics.selectExpr(
        "row_count AS client_count", "accuracy", "f1", "auc", "gini"
    )


def export_history_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and save the model's embedding of each client's history."""
    return prediction.export_embeddings(
        spark, **_input_paths(data_dir), output=work_folder(spark, "embeddings")
    )


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's probability with the logit contribution of each transaction and offer feature."""
    return prediction.explain(
        spark, **_input_paths(data_dir), output=work_folder(spark, "explanations")
    )


def _input_paths(data_dir: str) -> dict[str, str]:
    tables = {
        "model": "model_layers",
        "word_vectors": "word_vectors",
        "data": "bank_txns",
    }
    return {
        arg_name: table_path(data_dir, table_name)
        for arg_name, table_name in tables.items()
    }
