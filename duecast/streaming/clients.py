"""Streaming updates to each client's transaction history and default probability.

State is kept in a history store rather than a per-key stateful operator. This lets a micro-batch truncate
a high-volume client's history map-side, and requires no watermark, so late rows are never dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from duecast.jobs.histories import HistoryStore
from duecast.models.risk_model import RiskModel
from duecast.sources.incremental import KeyedTable
from duecast.streaming import feeds

_ORDER_COLUMNS = ("client_id", "txn_date", "txn_id")


class HistoryUpdater:
    """Upserts the clients of each micro-batch into ``store``."""

    def __init__(self, spark: SparkSession, output: str, **store_options):
        self._output = output
        self.store = HistoryStore(spark, f"{output}/histories", **store_options)

    def start(
        self, transactions_df: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        projected_df = transactions_df.select(*_ORDER_COLUMNS, *self.store.fields)
        return feeds.start(projected_df, self.store_batch, self._output, every)

    def store_batch(self, transactions_df: DataFrame, batch_id: int) -> None:
        self.store.merge(transactions_df, batch_id)


class ClientRescorer(HistoryUpdater):
    """Updates histories, then rescores only the clients in each micro-batch and upserts into ``predictions``."""

    def __init__(self, spark: SparkSession, output: str, model: RiskModel):
        settings = model.settings
        if settings.categories or settings.numbers:
            raise ValueError(
                "A stream can only be scored by a model that reads nothing but histories"
            )
        fields = ", ".join(
            f"{name} {'double' if name == 'amount' else 'string'}"
            for name in settings.transaction_fields
        )
        limits = {
            "min_transactions": settings.min_transactions,
            "max_length": settings.max_length,
        }
        super().__init__(spark, output, fields=fields, **limits)
        self._model = model
        schema = "client_id bigint, seq_length int, default_probability double"
        self.predictions = KeyedTable(
            spark, f"{output}/predictions", schema, ["client_id"]
        )

    def store_batch(self, transactions_df: DataFrame, batch_id: int) -> None:
        super().store_batch(transactions_df, batch_id)
        updated_histories_df = self.store.histories(touched_by=batch_id)
        model_input_df = updated_histories_df.withColumnsRenamed(
            {"client_id": "id", "last_date": "scoring_date"}
        )
        scored_df = self._model.score(model_input_df, ("seq_length",))
        self.predictions.add(
            scored_df.withColumnsRenamed(
                {"id": "client_id", "score": "default_probability"}
            ),
            batch_id,
        )
