"""DuckDB reference SQL for the ``examples`` queries that do not involve random shuffling."""

from duecast.plans.common_sql import (
    HISTORY_ROWS,
    PRIOR_ROWS,
    ZERO_TEXT_VECTOR,
    category_codes,
    decile_edges,
    encoded_applications,
    nan_to_null,
    text_vectors,
)
from duecast.plans.text_sql import WEIGHTED_WORDS

ASSEMBLE_APPLICATION_EXAMPLES = f"""
    WITH lists AS (
        SELECT application_id, list(vector ORDER BY recency DESC) AS vectors
        FROM ({PRIOR_ROWS}) JOIN ({text_vectors()}) USING (txn_id) GROUP BY application_id)
    SELECT application_id, coalesce(vectors, [{ZERO_TEXT_VECTOR}])::FLOAT[][] AS steps,
           found AS categorical_features,
           [coalesce(month(applied_at) - 1, 0), least(coalesce(len(vectors), 0) // 50, 10)]
               AS offer_features,
           coalesce(len(vectors), 1) AS seq_length, ({nan_to_null("target")})::FLOAT AS target
    FROM loan_applications LEFT JOIN lists USING (application_id)
    JOIN ({encoded_applications(category_codes())}) USING (application_id)"""

ASSEMBLE_CLIENT_EXAMPLES = f"""
    WITH history AS ({HISTORY_ROWS}),
    lists AS (
        SELECT client_id, list(vector ORDER BY recency DESC)::FLOAT[][] AS steps
        FROM history JOIN ({text_vectors(WEIGHTED_WORDS)}) USING (txn_id) GROUP BY client_id),
    codes AS (
        SELECT channel, row_number() OVER (ORDER BY min(txn_id)) - 1 AS code FROM bank_txns GROUP BY channel)
    SELECT client_id, steps, [code] AS categorical_features,
           [coalesce(month(txn_date) - 1, 0), least(len(steps) // 50, 10)] AS offer_features,
           len(steps) AS seq_length, ({nan_to_null("target")})::FLOAT AS target
    FROM lists JOIN history USING (client_id) JOIN codes ON codes.channel IS NOT DISTINCT FROM history.channel
    WHERE recency = 1"""

CONFORM_EXAMPLES = """
    SELECT example_id, steps::FLOAT[][] AS steps,
           categorical_features::BIGINT[] AS categorical_features,
           offer_features::BIGINT[] AS offer_features, target::FLOAT AS target,
           coalesce(stated_length, 1)::BIGINT AS seq_length, coalesce(weight, 1)::FLOAT AS weight
    FROM prepared_examples WHERE steps IS NOT NULL AND target IS NOT NULL"""

_EXAMPLES = """
    SELECT example_id, coalesce(steps, []) AS real_steps, len(real_steps) AS v,
           categorical_features::BIGINT[] AS categorical_features,
           offer_features::BIGINT[] AS offer_features, target::FLOAT AS target,
           coalesce(weight, 1)::FLOAT AS weight
    FROM prepared_examples"""

_TRUNCATED_STEPS = "real_steps[greatest(v - 549, 1):]"

TRUNCATE_SEQUENCES = f"""
    SELECT example_id, {_TRUNCATED_STEPS} AS steps, least(v, 550)::INTEGER AS seq_length,
           (v - least(v, 550))::INTEGER AS dropped_steps
    FROM ({_EXAMPLES})"""

LENGTH_BUCKETS = f"""
    WITH examples AS ({_EXAMPLES}), edges AS ({decile_edges("SELECT v FROM examples")})
    SELECT example_id, v::INTEGER AS seq_length,
           ((9 + (SELECT count(*) FROM edges WHERE lower_value < v)) % 10)::INTEGER AS bucket
    FROM examples"""

COUNT_BATCHES = f"""
    WITH sizes AS (
        SELECT bucket::INTEGER AS bucket, count(example_id) AS n
        FROM range(10) buckets(bucket) LEFT JOIN ({LENGTH_BUCKETS}) USING (bucket) GROUP BY ALL)
    SELECT batch_size, bucket, n AS example_count, (n + batch_size - 1) // batch_size AS batch_count,
           n // batch_size AS full_batches, n % batch_size AS leftover_examples
    FROM (SELECT *, unnest([64, 128]) AS batch_size FROM sizes)"""


def _padded_columns_sql(steps: str, seq_length: str, padded_length: str) -> str:
    return f"""
    list_resize({steps}, {padded_length}, [0, 0, 0, 0])::FLOAT[][] AS steps,
    list_transform(range({padded_length}), lambda place: place < {seq_length}) AS mask,
    {seq_length} AS seq_length, categorical_features, offer_features, target, weight"""


def _pad_in_id_order_sql(batch_size: int) -> str:
    return f"""
    WITH placed AS (
        SELECT *, row_number() OVER (ORDER BY example_id) - 1 AS position FROM ({_EXAMPLES})),
    batched AS (SELECT *, max(v) OVER (PARTITION BY position // {batch_size}) AS size FROM placed)
    SELECT example_id, position // {batch_size} AS batch_id,
           (position % {batch_size})::INTEGER AS batch_pos, {_padded_columns_sql("real_steps", "v", "size")}
    FROM batched"""


PAD_VARIABLE = _pad_in_id_order_sql(256)

PAD_FIXED = f"""
    SELECT example_id, {_padded_columns_sql(_TRUNCATED_STEPS, "least(v, 550)", "550")} FROM ({_EXAMPLES})"""

COLLATE_BATCHES = f"""
    SELECT batch_id, list(example_id ORDER BY batch_pos) AS example_ids,
           list(steps ORDER BY batch_pos) AS steps, list(mask ORDER BY batch_pos) AS mask,
           list(seq_length ORDER BY batch_pos) AS lengths,
           list(categorical_features ORDER BY batch_pos) AS categorical_features,
           list(offer_features ORDER BY batch_pos) AS offer_features,
           list(target ORDER BY batch_pos) AS targets, list(weight ORDER BY batch_pos) AS weights
    FROM ({_pad_in_id_order_sql(128)}) GROUP BY batch_id"""


def _padding_cost_sql(
    mode: str, partition_key: str, retained_length: str, padded_length: str
) -> str:
    return f"""
    SELECT '{mode}' AS pad_mode, count(*) AS batch_count,
           coalesce(sum(kept), 0)::BIGINT AS real_steps,
           coalesce(sum(slots - kept), 0)::BIGINT AS padding_steps,
           coalesce(sum(steps - kept), 0)::BIGINT AS cut_steps,
           sum(slots - kept) / nullif(sum(slots), 0) AS padding_share
    FROM (
        SELECT sum({retained_length}) AS kept, count(*) * {padded_length} AS slots, sum(seq_length) AS steps
        FROM (
            SELECT *, {partition_key} AS part,
                   (row_number() OVER (PARTITION BY {partition_key} ORDER BY example_id) - 1) // 128 AS batch
            FROM bucketed)
        GROUP BY part, batch)"""


PADDING_WASTE = f"""
    WITH bucketed AS ({LENGTH_BUCKETS})
    {_padding_cost_sql("fixed", "0", "least(seq_length, 550)", "550")}
    UNION ALL {_padding_cost_sql("variable", "0", "seq_length", "max(seq_length)")}
    UNION ALL {_padding_cost_sql("bucket", "bucket", "seq_length", "max(seq_length)")}"""
