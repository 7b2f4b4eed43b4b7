"""Start a streaming job on an input directory by job name."""

from pyspark.sql import SparkSession

from duecast.jobs.prediction import load_model
from duecast.sources.tables import SCHEMAS
from duecast.streaming.clients import ClientRescorer, HistoryUpdater
from duecast.streaming.exports import ExportLoader
from duecast.streaming.feeds import read_feed
from duecast.streaming.monitors import (
    DailyQualityMonitor,
    ScoreMonitor,
    EarlyStoppingMonitor,
)

# Jobs whose only input is a Parquet file stream: job name -> (job class, source table).
_FEED_JOBS = {
    "histories": (HistoryUpdater, "bank_txns"),
    "quality": (DailyQualityMonitor, "bank_txns"),
    "score-monitor": (ScoreMonitor, "score_log"),
}
WATCH_KINDS = ("exports", "predictions", "stop-signals", *_FEED_JOBS)


def watch(
    spark: SparkSession,
    kind: str,
    folder: str,
    output: str,
    every: str | None = None,
    model: str | None = None,
    word_vectors: str | None = None,
) -> None:
    """Incrementally update the output tables from new files in ``folder``.

    If ``every`` specifies a trigger interval, run until stopped. Otherwise, process the files
    added since the last run and return, which is suitable for scheduled jobs.
    """
    if kind == "exports":
        query = ExportLoader(spark, output).start(folder, every=every)
    elif kind == "stop-signals":
        query = EarlyStoppingMonitor(spark, output).start(folder, every)
    elif kind == "predictions":
        if not model:
            raise ValueError("Keeping predictions current needs a model")
        rescorer = ClientRescorer(spark, output, load_model(spark, model, word_vectors))
        query = rescorer.start(read_feed(spark, folder, SCHEMAS["bank_txns"]), every)
    elif kind in _FEED_JOBS:
        job_cls, table_name = _FEED_JOBS[kind]
        query = job_cls(spark, output).start(
            read_feed(spark, folder, SCHEMAS[table_name]), every
        )
    else:
        raise ValueError(f"Unknown kind of stream {kind!r}; choose from {WATCH_KINDS}")
    query.awaitTermination()
