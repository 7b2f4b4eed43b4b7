"""Streaming monitors for the ledger feed, the score log and the metric log.

None of them uses a watermark: a row counts toward its event-time day or week however late it arrives.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from duecast.functions.dates import epoch_micros, week_start
from duecast.functions.missing import finite_or_null, nan_to_null
from duecast.operators import metrics, run_logs
from duecast.runtime import create_local_dataframe
from duecast.sources.incremental import AppendTable, KeyedTable
from duecast.sources.tables import SCHEMAS
from duecast.streaming import feeds

_MISSING_VALUE_COLUMNS = (
    "missing_client",
    "missing_description",
    "missing_amount",
    "missing_target",
)
_COUNTER_COLUMNS = ("row_count", "duplicate_rows", *_MISSING_VALUE_COLUMNS)


class DailyQualityMonitor:
    """Maintains ``report`` with row, duplicate and missing-value counts per transaction day.

    Duplicates are detected against the ids of earlier batches. A duplicate is an exact copy, including
    ``loaded_at``, so only batches whose load times overlap the current batch's need to be read back.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._output = output
        counters_ddl = ", ".join(f"{name} bigint" for name in _COUNTER_COLUMNS)
        self.report = KeyedTable(
            spark, f"{output}/report", f"txn_day date, {counters_ddl}", ["txn_day"]
        )
        flags_ddl = ", ".join(f"{name} boolean" for name in _MISSING_VALUE_COLUMNS)
        seen_schema = f"txn_id bigint, loaded_at timestamp_ntz, txn_day date, {flags_ddl}, count bigint"
        self._seen = AppendTable(spark, f"{output}/seen", seen_schema)
        self._spans = KeyedTable(
            spark,
            f"{output}/spans",
            "batch_id bigint, first bigint, last bigint",
            ["batch_id"],
        )

    def start(
        self, transactions_df: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        flagged_df = transactions_df.select(
            "txn_id",
            "loaded_at",
            F.col("txn_date").cast("date").alias("txn_day"),
            F.isnull("client_id").alias("missing_client"),
            F.isnull("description").alias("missing_description"),
            F.isnull(nan_to_null("amount")).alias("missing_amount"),
            F.isnull(nan_to_null("target")).alias("missing_target"),
        )
        return feeds.start(flagged_df, self.store_batch, self._output, every)

    def store_batch(self, flagged_df: DataFrame, batch_id: int) -> None:
        self._seen.add(flagged_df.groupBy(flagged_df.columns).count(), batch_id)
        batch_df = self._seen.read_loads(batch_id)
        previous_df = self._seen.read_loads(
            *self._overlapping_batches(batch_df, batch_id)
        )
        seen_ids_df = previous_df.selectExpr("txn_id", "true AS known").distinct()
        increments_df = batch_df.join(seen_ids_df, "txn_id", "left").selectExpr(
            "txn_day",
            "count AS row_count",
            "if(known, count, count - 1) AS duplicate_rows",
            *[f"if({name}, count, 0) AS {name}" for name in _MISSING_VALUE_COLUMNS],
            "true AS changed",
        )
        totals_df = (
            increments_df.unionByName(self.report.read(), allowMissingColumns=True)
            .groupBy("txn_day")
            .agg(
                F.max("changed").alias("changed"),
                *[F.sum(name).alias(name) for name in _COUNTER_COLUMNS],
            )
        )
        self.report.add(totals_df.filter("changed"), batch_id)

    def _overlapping_batches(self, batch_df: DataFrame, batch_id: int) -> list[int]:
        """Record the batch's ``loaded_at`` range and return the ids of earlier batches that overlap it."""
        loaded_at_micros = epoch_micros("loaded_at")
        min_micros, max_micros = batch_df.agg(
            F.min(loaded_at_micros), F.max(loaded_at_micros)
        ).collect()[0]
        if min_micros is None:
            return []
        overlapping_df = self._spans.read().filter(
            f"batch_id < {batch_id} AND first <= {max_micros} AND {min_micros} <= last"
        )
        overlapping_ids = [row["batch_id"] for row in overlapping_df.collect()]
        self._spans.add(
            create_local_dataframe(
                batch_df.sparkSession,
                [(batch_id, min_micros, max_micros)],
                self._spans.schema,
            ),
            batch_id,
        )
        return overlapping_ids


class ScoreMonitor:
    """Maintains ``report`` with score counts and summary statistics per model and week."""

    def __init__(
        self, spark: SparkSession, output: str, threshold: float = metrics.THRESHOLD
    ):
        self._output, self._threshold = output, threshold
        schema = (
            "model_name string, week_start date, score_count bigint, missing_count bigint,"
            " flagged_count bigint, mean_score double, std_score double, min_score double,"
            " max_score double"
        )
        self.report = KeyedTable(
            spark, f"{output}/report", schema, ["model_name", "week_start"]
        )

    def start(self, scores_df: DataFrame, every: str | None = None) -> StreamingQuery:
        weekly_df = scores_df.groupBy(
            "model_name", week_start("scored_at").alias("week_start")
        ).agg(
            *metrics.score_summary(),
            F.count_if(finite_or_null("score") >= self._threshold).alias(
                "flagged_count"
            ),
        )
        return feeds.start(
            weekly_df, self.store_batch, self._output, every, mode="update"
        )

    def store_batch(self, updated_weeks_df: DataFrame, batch_id: int) -> None:
        if self.report.has_load(batch_id):
            # Spark commits the aggregation state only when the batch is fully consumed.
            updated_weeks_df.write.format("noop").mode("append").save()
        self.report.add(updated_weeks_df, batch_id)


class EarlyStoppingMonitor:
    """Appends one row to ``signals`` per training run that exhausts its early-stopping patience."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        patience: int = run_logs.DEFAULT_PATIENCE,
    ):
        self._spark = spark
        self._output = output
        self._patience = patience
        self._runs = KeyedTable(
            spark, f"{output}/runs", run_logs.RUN_PROGRESS_SCHEMA, ["run_id"]
        )
        schema = "run_id bigint, stop_entry_id bigint, stop_epoch int, best_entry_id bigint, best_gini double"
        self.signals = AppendTable(spark, f"{output}/signals", schema)

    def start(self, folder: str, every: str | None = None) -> StreamingQuery:
        """Stream the metric log's Parquet files from ``folder``, with no limit on micro-batch size.

        Entries may arrive in any order within a batch. An entry that precedes one from an earlier batch
        fails the query, because it would change an early-stopping decision already made.
        """
        metric_log_df = feeds.read_feed(
            self._spark, folder, SCHEMAS["metric_log"], max_batch_bytes=None
        )
        return feeds.start(
            run_logs.get_validation_entries(metric_log_df),
            self.store_batch,
            self._output,
            every,
        )

    def store_batch(self, entries_df: DataFrame, batch_id: int) -> None:
        if not self._runs.has_load(batch_id):
            previous_progress_df = self._runs.read(only=entries_df)
            self._runs.add(
                run_logs.update_run_progress(
                    entries_df, previous_progress_df, self._patience
                ),
                batch_id,
            )
        stopped_runs_df = self._runs.read_loads(batch_id).filter(
            F.col("stop_entry_id").isNotNull()
        )
        self.signals.add(
            stopped_runs_df.withColumnRenamed("best", "best_gini"), batch_id
        )
