"""Metric log analysis across training runs.

A run's entries are ordered by ``entry_id``. The reported epoch is only a label, because
a restarted run logs the same epochs again.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecast.functions.missing import finite_or_null, nan_to_null
from duecast.operators.joins import Lookup
from duecast.operators.ordering import (
    running_max,
    running_sum,
    with_position,
    with_running_aggregates,
)
from duecast.runtime import materialize

DEFAULT_PATIENCE = 10
RUN_PROGRESS_SCHEMA = (
    "run_id bigint, best double, best_entry_id bigint, improved_at bigint, last_number bigint,"
    " stop_entry_id bigint, stop_epoch int, last_entry_id bigint"
)

Series = tuple[str, str]


def find_series(
    metric_log_df: DataFrame, max_series: int | None = None
) -> list[Series]:
    """Return the distinct ``(stage, metric)`` pairs. Raise ``ValueError`` if ``max_series`` is set and exceeded."""
    series_df = metric_log_df.select("stage", "metric").distinct()
    series_rows = (
        series_df.collect() if max_series is None else series_df.take(max_series + 1)
    )
    if max_series is not None and len(series_rows) > max_series:
        raise ValueError(f"The log has over {max_series} series")
    return sorted(map(tuple, series_rows))


def pivot_metric_history(
    metric_log_df: DataFrame, columns: dict[str, Series]
) -> DataFrame:
    """Pivot to one column per series and one row per run and ``epoch`` (the position within a series)."""
    entries_df = metric_log_df.select(
        "run_id", "stage", "metric", "entry_id", "metric_value"
    )
    numbered_df = with_position(
        entries_df, ["entry_id"], ["run_id", "stage", "metric"], "epoch"
    )
    pivot_exprs = [
        F.max(F.when(_is_series(*series), nan_to_null("metric_value"))).alias(name)
        for name, series in columns.items()
    ]
    by_epoch = numbered_df.groupBy("run_id", F.col("epoch").cast("int").alias("epoch"))
    return by_epoch.agg(F.count("*").alias("_entries"), *pivot_exprs).drop("_entries")


def _is_series(stage: str, metric: str) -> Column:
    return (F.col("stage") == stage) & (F.col("metric") == metric)


def get_validation_entries(metric_log_df: DataFrame, metric: str = "gini") -> DataFrame:
    """Return the validation entries monitored by early stopping. A non-finite ``value`` becomes null."""
    validation_df = metric_log_df.filter(_is_series("val", metric))
    return validation_df.select(
        "run_id", "entry_id", "epoch", finite_or_null("metric_value").alias("value")
    )


def _with_running_best(entries_df: DataFrame) -> DataFrame:
    """Add each validation's one-based ``number`` and the running maximum ``best`` within its run."""
    aggregates = {"number": running_sum(F.lit(1)), "best": running_max("value")}
    return with_running_aggregates(entries_df, ["entry_id"], aggregates, by=["run_id"])


def _find_plateaus(running_best_df: DataFrame) -> DataFrame:
    """Return one row per run and plateau, which spans from an improvement to just before the next one.

    ``improved_at`` is the number of the improving validation, and ``last_number`` that of the
    last one. Validations before any finite value form a plateau with ``improved_at`` 0.
    """

    def null_unless_improved(value: Column) -> Column:
        return F.when(F.col("best").isNotNull(), value)

    return running_best_df.groupBy("run_id", "best").agg(
        F.coalesce(null_unless_improved(F.min("number")), F.lit(0)).alias(
            "improved_at"
        ),
        null_unless_improved(F.min("entry_id")).alias("best_entry_id"),
        null_unless_improved(F.min_by("epoch", "number")).alias("best_epoch"),
        F.max("number").alias("last_number"),
    )


def _select_stopping_plateau(plateaus_df: DataFrame) -> DataFrame:
    """Select each run's first plateau that exhausts its ``patience``, falling back to the last plateau.

    ``stop_number`` is the validation at which the run stops, or null if it does not stop early.
    """
    stop_number = F.col("improved_at") + F.col("patience")
    candidates_df = plateaus_df.withColumn(
        "stop_number", F.when(stop_number <= F.col("last_number"), stop_number)
    )
    precedence = F.struct(
        F.col("stop_number").isNull(), "stop_number", -F.col("last_number")
    )
    plateau_struct = F.struct(
        *[name for name in candidates_df.columns if name != "run_id"]
    )
    selected_df = candidates_df.groupBy("run_id").agg(
        F.min_by(plateau_struct, precedence).alias("plateau")
    )
    return selected_df.select("run_id", "plateau.*")


def replay_early_stopping(
    metric_log_df: DataFrame, runs_df: DataFrame, patience: int = DEFAULT_PATIENCE
) -> DataFrame:
    """Replay early stopping on validation Gini to find each run's stopping point and best checkpoint.

    Only a finite value strictly above all earlier ones is an improvement. A positive per-run
    ``patience`` in ``runs_df`` overrides the ``patience`` argument.
    """
    overrides_df = runs_df.filter(F.col("patience") >= 1).select("run_id", "patience")
    plateaus_df = Lookup.measure(overrides_df).join(
        _find_plateaus(_with_running_best(get_validation_entries(metric_log_df))),
        ["run_id"],
    )
    return _select_stopping_plateau(
        plateaus_df.fillna({"patience": patience})
    ).selectExpr(
        "run_id",
        "patience",
        "stop_number IS NOT NULL AS stopped_early",
        "int(coalesce(stop_number, last_number)) AS validations_used",
        "int(nullif(improved_at, 0)) AS best_validation",
        "best_epoch",
        "best AS best_gini",
    )


def update_run_progress(
    entries_df: DataFrame, state_df: DataFrame, patience: int = DEFAULT_PATIENCE
) -> DataFrame:
    """Incrementally update each run's early stopping state with new validation entries.

    State rows follow ``RUN_PROGRESS_SCHEMA``. The result has one for every run in ``state_df`` or
    ``entries_df`` that had not already stopped. An entry no newer than its run's state raises ``ValueError``.
    """
    state_lookup = Lookup.build(
        state_df.select("run_id", F.struct("*").alias("earlier"))
    )
    first_entries_df = entries_df.groupBy("run_id").agg(
        F.min("entry_id").alias("entry_id")
    )
    is_late = "entry_id <= coalesce(earlier.stop_entry_id, earlier.last_entry_id)"
    if (
        late_entry := state_lookup.join(first_entries_df, ["run_id"], "inner")
        .filter(is_late)
        .first()
    ):
        raise ValueError(
            f"Entry {late_entry['entry_id']} of run {late_entry['run_id']} arrived out of order"
        )
    active_entries_df = materialize(
        state_lookup.join(_with_running_best(entries_df), ["run_id"])
        .filter("earlier.stop_entry_id IS NULL")
        .selectExpr(
            "run_id",
            "entry_id",
            "epoch",
            "number + coalesce(earlier.last_number, 0) AS number",
            "greatest(best, earlier.best) AS best",
        )
    )
    # Restore each run's current plateau as two synthetic rows: its first and latest validations.
    plateau_bounds_df = (
        state_lookup.table.select("earlier.*")
        .filter("stop_entry_id IS NULL")
        .selectExpr(
            "run_id",
            "best_entry_id AS entry_id",
            "explode(array(improved_at, last_number)) AS number",
            "best",
        )
    )
    plateaus_df = _find_plateaus(
        active_entries_df.unionByName(plateau_bounds_df, allowMissingColumns=True)
    )
    stop_candidates_df = active_entries_df.selectExpr(
        "run_id",
        "number AS stop_number",
        "entry_id AS stop_entry_id",
        "epoch AS stop_epoch",
    )
    last_entries_df = (
        active_entries_df.select("run_id", "entry_id")
        .union(state_lookup.table.select("run_id", "earlier.last_entry_id"))
        .groupBy("run_id")
        .agg(F.max("entry_id").alias("last_entry_id"))
    )
    stopping_plateaus_df = _select_stopping_plateau(
        plateaus_df.withColumn("patience", F.lit(patience))
    )
    return stopping_plateaus_df.join(last_entries_df, "run_id").join(
        stop_candidates_df, ["run_id", "stop_number"], "left"
    )


def compare_settings(
    runs_df: DataFrame, metric_log_df: DataFrame, setting_cols: Sequence[str]
) -> DataFrame:
    """Summarize the runs' peak validation Gini for each combination of values in ``setting_cols``."""
    peaks_df = (
        get_validation_entries(metric_log_df)
        .groupBy("run_id")
        .agg(F.max("value").alias("peak"))
    )
    ranking_key = F.when(F.col("peak").isNotNull(), F.struct(-F.col("peak"), "run_id"))
    return (
        runs_df.join(peaks_df, "run_id", "left")
        .groupBy(*setting_cols)
        .agg(
            F.count("*").alias("run_count"),
            F.count("peak").alias("scored_runs"),
            F.avg("peak").alias("mean_gini"),
            F.max("peak").alias("top_gini"),
            F.min(ranking_key)["run_id"].alias("top_run_id"),
        )
    )
