"""Export the metric log of multiple training runs as a single wide CSV table."""

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duecast.functions.columns import as_column
from duecast.operators.run_logs import Series, find_series, pivot_metric_history
from duecast.sources.files import read_data
from duecast.sources.outputs import publish


@dataclass(frozen=True)
class ExportedHistory:
    rows: DataFrame
    headings: dict[Series, str]

    def series(self, stage: str, metric: str) -> Column:
        """Return the column for a metric series, or a null column if no run logged it."""
        column_name = self.headings.get((stage, metric))
        return as_column(column_name) if column_name else F.lit(None).cast("double")


def export_history(
    spark: SparkSession,
    data: str,
    output: str,
    stage: str | None = None,
    max_series: int | None = None,
) -> ExportedHistory:
    """Write one row per run and epoch, with a ``stage/metric`` column for each series in the log.

    ``stage`` filters the log to a single stage. If ``max_series`` is set, a log with more series is rejected.
    """
    metric_log = read_data(spark, data)
    if stage is not None:
        metric_log = metric_log.filter(F.col("stage") == stage)

    # Spark cannot write columns whose names differ only in case, so add a numeric suffix to later duplicates.
    column_names, name_counts = {}, Counter()
    for series in find_series(metric_log, max_series):
        name = "/".join(series)
        name_counts[name.lower()] += 1
        column_names[series] = (
            name
            if name_counts[name.lower()] == 1
            else f"{name} ({name_counts[name.lower()]})"
        )
    history = pivot_metric_history(
        metric_log,
        {column_name: series for series, column_name in column_names.items()},
    )
    return ExportedHistory(publish(history, output, "csv"), column_names)
