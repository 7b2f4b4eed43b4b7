"""DuckDB reference SQL for the exact queries in ``evaluation``."""

from duecast.plans.common_sql import finite_or_null, nan_to_null

_SCORES = "SELECT * FROM score_log WHERE isfinite(score) AND target IN (0, 1)"

_LOSSES = """
    SELECT *, greatest(logit, 0) - logit * target + ln(1 + exp(-abs(logit))) AS loss
    FROM score_log WHERE isfinite(logit) AND target IN (0, 1)"""

PREDICTION_SUMMARY = f"""
    SELECT model_name, count(v) AS score_count, count(*) - count(v) AS missing_count,
           avg(v) AS mean_score, stddev_pop(v) AS std_score, min(v) AS min_score, max(v) AS max_score
    FROM (SELECT model_name, {finite_or_null("score")} AS v FROM score_log) GROUP BY model_name"""

THRESHOLD_METRICS = f"""
    SELECT model_name,
           count(*) FILTER (score >= 0.5 AND target = 1) AS tp,
           count(*) FILTER (score >= 0.5 AND target = 0) AS fp,
           count(*) FILTER (score < 0.5 AND target = 1) AS fn,
           count(*) FILTER (score < 0.5 AND target = 0) AS tn,
           (tp + tn) / count(*) AS accuracy,
           tp / greatest(tp + fp, 1) AS precision_value,
           tp / greatest(tp + fn, 1) AS recall_value,
           2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
    FROM ({_SCORES}) GROUP BY model_name"""


def _curve_sql(scores_sql: str, group_by: str) -> str:
    return f"""
    SELECT *, (sum(pos) OVER falling)::BIGINT AS tp, (sum(neg) OVER falling)::BIGINT AS fp,
           sum(pos) OVER (PARTITION BY {group_by}) AS p, sum(neg) OVER (PARTITION BY {group_by}) AS n
    FROM (
        SELECT {group_by}, score, count(*) FILTER (target = 1) AS pos, count(*) FILTER (target = 0) AS neg
        FROM ({scores_sql}) GROUP BY ALL)
    WINDOW falling AS (PARTITION BY {group_by} ORDER BY score DESC)"""


def _ranking_metrics_sql(scores_sql: str, group_by: str) -> str:
    return f"""
    SELECT {group_by}, sum(pos)::BIGINT AS positives, sum(neg)::BIGINT AS negatives,
           sum(score * (pos + neg)) / sum(pos + neg) AS mean_score,
           sum(pos * (n - fp + neg / 2)) / nullif(positives * negatives, 0) AS auc,
           2 * auc - 1 AS gini,
           max(abs(tp * n - fp * p)) / nullif(positives * negatives, 0) AS ks,
           last(score ORDER BY abs(tp * n - fp * p), score) FILTER (p * n > 0) AS threshold
    FROM ({_curve_sql(scores_sql, group_by)}) GROUP BY {group_by}"""


ROC_AUC_GINI = f"""
    SELECT model_name, positives, negatives, auc, gini FROM ({_ranking_metrics_sql(_SCORES, "model_name")})"""

KS_STATISTIC = f"""SELECT model_name, ks, threshold FROM ({_ranking_metrics_sql(_SCORES, "model_name")})"""

THRESHOLD_CURVES = f"""
    SELECT model_name, score AS threshold, tp, fp, tp / nullif(p, 0) AS tpr,
           fp / nullif(n, 0) AS fpr, tp / (tp + fp) AS precision_value
    FROM ({_curve_sql(_SCORES, "model_name")})"""

GINI_BY_SEGMENT = f"""
    WITH segmented AS (
        SELECT scores.*, product, year(applied_at)::INTEGER AS applied_year
        FROM ({_SCORES}) scores JOIN loan_applications USING (application_id))
    SELECT model_name, product, applied_year, positives, negatives, auc, gini
    FROM ({_ranking_metrics_sql("FROM segmented", "model_name, product, applied_year")})"""

OUT_OF_TIME_BACKTEST = f"""
    WITH halves AS (
        SELECT *, CASE WHEN epoch_us(scored_at) < median(epoch_us(scored_at)) OVER ()
                       THEN 'before' ELSE 'after' END AS side
        FROM ({_SCORES}) WHERE scored_at IS NOT NULL)
    SELECT model_name, side, positives + negatives AS row_count,
           positives / row_count AS default_rate, mean_score, gini, ks
    FROM ({_ranking_metrics_sql("FROM halves", "model_name, side")})"""

DEFAULT_RATE_BY_SCORE_BUCKET = f"""
    WITH scores AS ({_SCORES}),
    edges AS (
        SELECT model_name, list_transform(
            range(1, 10), lambda edge: sorted[edge * (len(sorted) - 1) // 10 + 1]) AS lower_values
        FROM (SELECT model_name, list(score ORDER BY score) AS sorted FROM scores GROUP BY ALL))
    SELECT model_name, len(list_filter(lower_values, lambda low: low < score))::INTEGER AS bucket,
           count(*) AS row_count, count(*) FILTER (target = 1) AS defaults,
           avg(target) AS default_rate, min(score) AS min_score, max(score) AS max_score,
           avg(score) AS mean_score
    FROM scores JOIN edges USING (model_name) GROUP BY ALL"""

LOG_LOSS = f"""
    SELECT model_name, count(*) AS row_count, avg(loss) AS plain_loss,
           avg(loss) * avg(w) AS scaled_loss, sum(w * loss) / nullif(sum(w), 0) AS weighted_loss
    FROM (SELECT *, coalesce({finite_or_null("weight")}, 1) AS w FROM ({_LOSSES})) GROUP BY model_name"""

IMBALANCE_LOSSES = f"""
    SELECT model_name,
           avg((0.75 - 0.5 * target) * (1 - exp(-loss)) ** 2 * loss) AS focal_loss, pos_weight,
           avg(loss * (1 + (pos_weight - 1) * target)) AS pos_weighted_loss
    FROM (
        SELECT *, sum(1 - target) OVER model / nullif(sum(target) OVER model, 0) AS pos_weight
        FROM ({_LOSSES}) WINDOW model AS (PARTITION BY model_name))
    GROUP BY model_name, pos_weight"""

_SERIES_COLUMNS = ", ".join(
    f"max(v) FILTER (stage = '{stage}' AND metric = '{metric}') AS {stage}_{metric}"
    for stage, metrics in (
        ("train", ["loss"]),
        ("val", ["loss", "accuracy", "auc", "gini", "f1"]),
    )
    for metric in metrics
)

EXPORT_METRIC_HISTORY = f"""
    SELECT run_id, place::INTEGER AS epoch, {_SERIES_COLUMNS}
    FROM (
        SELECT *, {nan_to_null("metric_value")} AS v,
               row_number() OVER (PARTITION BY run_id, stage, metric ORDER BY entry_id) - 1 AS place
        FROM metric_log)
    GROUP BY run_id, place"""

_VALIDATIONS = f"""
    SELECT run_id, entry_id, epoch, {finite_or_null("metric_value")} AS v
    FROM metric_log WHERE stage = 'val' AND metric = 'gini'"""

# Each validation's sequence number, improvement flag and count of consecutive non-improving validations.
VALIDATION_STREAKS = f"""
    SELECT *, number - coalesce(max(number) FILTER (improves) OVER (
               PARTITION BY run_id ORDER BY entry_id), 0) AS waited
    FROM (
        SELECT *, row_number() OVER run AS number,
               coalesce(v > coalesce(max(v) OVER (
                   run ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), '-inf'), false) AS improves
        FROM ({_VALIDATIONS}) WINDOW run AS (PARTITION BY run_id ORDER BY entry_id))"""

BEST_EPOCH = f"""
    WITH patient AS (
        SELECT streaks.*, CASE WHEN patience >= 1 THEN patience ELSE 10 END AS patience
        FROM ({VALIDATION_STREAKS}) streaks LEFT JOIN training_runs USING (run_id)),
    used AS (
        SELECT *, min(number) FILTER (waited >= patience) OVER (PARTITION BY run_id) AS stop
        FROM patient QUALIFY stop IS NULL OR number <= stop)
    SELECT run_id, patience, stop IS NOT NULL AS stopped_early,
           count(*)::INTEGER AS validations_used,
           (max(number) FILTER (improves))::INTEGER AS best_validation,
           last(epoch ORDER BY number) FILTER (improves) AS best_epoch, max(v) AS best_gini
    FROM used GROUP BY run_id, patience, stop"""

COMPARE_CONFIGURATIONS = f"""
    WITH peaks AS (SELECT run_id, max(v) AS peak FROM ({_VALIDATIONS}) GROUP BY run_id)
    SELECT rnn_type, hidden_size, optimizer, scheduler, count(*) AS run_count,
           count(peak) AS scored_runs, avg(peak) AS mean_gini, max(peak) AS top_gini,
           first(run_id ORDER BY peak DESC, run_id) FILTER (peak IS NOT NULL) AS top_run_id
    FROM training_runs LEFT JOIN peaks USING (run_id) GROUP BY ALL"""
