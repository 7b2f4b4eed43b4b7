"""Transfer learning: fit a new logistic classifier on top of a saved model's frozen encoder."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecast.functions.offers import offer_vector
from duecast.functions.sequences import length
from duecast.models.logistic import WEIGHT_DECAY, fit_logistic
from duecast.models.risk_model import RiskModel
from duecast.models.settings import Config
from duecast.operators.balancing import count_classes
from duecast.operators.tensors import limit_arrow_batch_size
from duecast.runtime import materialize, create_local_dataframe
from duecast.sources.outputs import new_version
from duecast.sources.storage import Storage
from duecast.sources.tables import SCHEMAS

# Optional sidecar file holding the settings that match a layers table.
SETTINGS_FILE = "_config.json"


def fit_new_classifier(
    model: RiskModel,
    labelled_df: DataFrame,
    output_path: str,
    weight_decay: float = WEIGHT_DECAY,
) -> None:
    """Fit a classifier on the subjects' embeddings and offer features, and save it with the frozen encoder.

    The output is a standard layers table whose only dense layer is the logistic model.
    """
    settings = model.settings
    spark = labelled_df.sparkSession
    if (
        settings.use_tfidf
        or settings.all_categories
        or settings.numbers
        or settings.bucket_shares
    ):
        raise ValueError(
            "Only the encoder of a model that reads nothing but plain text vectors can be reused"
        )
    input_df = labelled_df.withColumn(
        "offer", offer_vector("scoring_date", length("transactions"))
    )
    features = F.concat(
        F.col("embedding").cast("array<double>"), F.col("offer").cast("array<double>")
    )
    with limit_arrow_batch_size(spark):
        examples = materialize(
            model.embed(input_df, ("target", "offer")).select(
                "target", features.alias("features")
            )
        )
        count_classes(examples)
        classifier = fit_logistic(
            examples, range(model.network.layers["d1"][0].shape[1]), weight_decay
        )

    layers = [
        (name, weights.tolist(), bias.tolist())
        for name, (weights, bias) in model.network.layers.items()
        if not name.startswith("d")
    ]
    layers.append(("d1", [classifier.coefficients], [classifier.intercept]))
    with new_version(spark, output_path) as path:
        create_local_dataframe(spark, layers, SCHEMAS["model_layers"]).coalesce(
            1
        ).write.parquet(path)
        Storage(spark).create(
            f"{path}/{SETTINGS_FILE}",
            Config(replace(settings, dense_sizes=())).to_json(),
        )
