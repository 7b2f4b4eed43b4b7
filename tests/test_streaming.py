"""Test streaming job recovery after stops between input batches and failures that leave a batch partially written."""

import time
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from duecast.jobs.prediction import load_model
from duecast.runtime import create_local_dataframe
from duecast.sources import tables
from duecast.streaming.monitors import EarlyStoppingMonitor
from tests.plain_python import SavedModel, client_histories, read_rows
from tests.support import collect_sorted_tuples


@pytest.fixture(scope="module")
def unordered_ledger(awkward_dir):
    """Return three batches that are out of event-time order, with one row duplicated across all three."""
    rows = read_rows(awkward_dir, "bank_txns")
    return [rows[:2000], rows[2000:-40], rows[-40:]]


def test_monitor_accepts_unordered_batch_and_rejects_late_entry(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    monitor = EarlyStoppingMonitor(spark, str(tmp_path / "output"), patience=2)

    def append_metric(run_id: int, entry_id: int, value: float) -> None:
        row = (entry_id, run_id, "val", "gini", entry_id, value, datetime(2024, 1, 1))
        create_local_dataframe(spark, [row], tables.SCHEMAS["metric_log"]).write.mode(
            "append"
        ).parquet(input_dir)

    for entry_id, value in ((5, 0.9), (4, 0.1), (3, 0.2), (1, 0.1), (2, 0.5)):
        append_metric(1, entry_id, value)
    append_metric(2, 8, 0.3)
    monitor.start(input_dir).awaitTermination()
    assert collect_sorted_tuples(monitor.signals.read()) == [(1, 4, 4, 2, 0.5)]
    append_metric(2, 7, 0.4)
    with pytest.raises(StreamingQueryException, match="out of order"):
        monitor.start(input_dir).awaitTermination()
