import logging
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from duecast.jobs.histories import HistoryStore, prepare_histories
from duecast.operators.histories import aggregate_histories, get_latest_rows
from duecast.operators.prior_history import with_prior_transactions
from duecast.operators.transactions import keep_active_clients, normalize
from duecast.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    largest_partition_share,
    physical_plan,
    collect_sorted_tuples,
)

SCHEMA = "txn_id long, client_id long, txn_date timestamp_ntz, target double"


def day(offset: int) -> datetime:
    return datetime(2024, 1, 1) + timedelta(days=offset)


def test_min_transactions_is_checked_before_truncation(spark):
    rows = [(i, 1, day(i), 0.0) for i in range(9)]
    rows += [(20 + i, 2, day(0), 1.0) for i in range(8)]
    histories_df = aggregate_histories(
        spark.createDataFrame(rows, SCHEMA), ["txn_id"], max_length=3
    )
    assert collect_sorted_tuples(
        histories_df, "client_id", "transactions.txn_id", "seq_length"
    ) == [(1, [6, 7, 8], 3)]


def test_label_comes_from_last_row_even_with_null_date_and_target(spark):
    rows = [(5, 1, day(1), 1.0), (1, 1, None, None), (3, 1, day(1), 1.0)]
    histories_df = aggregate_histories(
        spark.createDataFrame(rows, SCHEMA), ["txn_id"], min_transactions=1
    )
    assert collect_sorted_tuples(
        histories_df, "transactions.txn_id", "last_date", "target"
    ) == [([3, 5, 1], None, None)]


def test_aggregation_applies_partial_limit_before_single_shuffle(spark, bank_dir):
    plan = physical_plan(
        aggregate_histories(
            read_table(spark, bank_dir, "bank_txns"), ["amount"], carry=()
        )
    )
    assert plan.count("Exchange") == 1
    assert "550, Partial" in plan
    assert "description" not in plan and "target" not in plan


def test_salting_large_inputs_does_not_change_latest_rows(spark, awkward_dir):
    transactions_df = read_table(spark, awkward_dir, "bank_txns").select(
        "client_id", "txn_date", "txn_id"
    )
    salted_df = get_latest_rows(
        transactions_df.repartition(9, "txn_id"), 20, input_bytes=2**50
    )
    assert "_salt" in physical_plan(salted_df)
    assert_same_rows(salted_df, get_latest_rows(transactions_df, 20))


def test_normalize_and_filter_are_idempotent(spark, awkward_dir):
    cleaned_df = keep_active_clients(
        normalize(read_table(spark, awkward_dir, "bank_txns"))
    )
    assert_same_rows(keep_active_clients(normalize(cleaned_df)), cleaned_df)


@pytest.mark.parametrize(
    ("max_length", "page_rows", "broadcast"),
    [(1, 0, False), (4, 10, True), (7, 10_000, True)],
)
def test_prior_transactions_match_python_reference_for_any_page_size(
    spark, request, max_length, page_rows, broadcast
):
    if not broadcast:
        request.getfixturevalue("no_broadcasts")
    # Client 1 has enough applications to be a hot key; the others have long or typical histories.
    rng = random.Random(3)
    client_ids = [1] * 12 + [2] * 3 + list(range(3, 12)) + [None]

    def make_event(event_id: int) -> tuple:
        return (
            event_id,
            rng.choice(client_ids),
            rng.choice([day(rng.randrange(25))] * 9 + [None]),
        )

    transactions, applications = [make_event(i) for i in range(300)], [
        make_event(i) for i in range(150)
    ]
    transactions += transactions[:30] + [(1000 + i, 99, day(i)) for i in range(20)]
    result_df = with_prior_transactions(
        spark.createDataFrame(
            applications,
            "application_id long, client_id long, applied_at timestamp_ntz",
        ),
        spark.createDataFrame(
            transactions, "txn_id long, client_id long, txn_date timestamp_ntz"
        ),
        max_length=max_length,
        page_rows=page_rows,
    )

    def get_prior_txn_ids(
        client_id: int | None, applied_at: datetime | None
    ) -> list[int]:
        client_txns = [
            (txn_date, txn_id)
            for txn_id, txn_client_id, txn_date in transactions
            if client_id and txn_client_id == client_id and txn_date
        ]
        return [
            txn_id
            for txn_date, txn_id in sorted(client_txns)
            if applied_at and txn_date < applied_at
        ][-max_length:]

    expected = [
        (application_id, get_prior_txn_ids(client_id, applied_at))
        for application_id, client_id, applied_at in applications
    ]
    assert (
        collect_sorted_tuples(result_df, "application_id", "transactions.txn_id")
        == expected
    )


@pytest.mark.parametrize("days_with_applications", [1, 3000])
def test_skewed_client_is_distributed_across_partitions(spark, days_with_applications):
    day_expr = "TIMESTAMP_NTZ '2000-01-01' + make_dt_interval(int({}))".format
    transactions_df = spark.range(3000).selectExpr(
        "id AS txn_id", "1L AS client_id", f"{day_expr('id')} AS txn_date"
    )
    applications_df = spark.range(3000).selectExpr(
        "id AS application_id",
        "1L AS client_id",
        f"{day_expr(f'3000 - id % {days_with_applications}')} AS applied_at",
    )
    result_df = with_prior_transactions(applications_df, transactions_df, max_length=20)
    assert largest_partition_share(result_df) < 0.35
    cutoffs = [
        3000 - application_id % days_with_applications for application_id in range(3000)
    ]
    assert [
        ids
        for _, ids in collect_sorted_tuples(
            result_df, "application_id", "transactions.txn_id"
        )
    ] == [list(range(max(cutoff - 20, 0), cutoff)) for cutoff in cutoffs]


def test_prepare_histories_supports_column_mapping_and_missing_optional_columns(
    spark, tmp_path, caplog
):
    source = tmp_path / "ledger.csv"
    source.write_text(
        "account,date,sum,target\nA,2024-01-02,2,1\nA,2024-01-01,NaN,0\nB,2024-01-01,5,0\n"
    )
    with caplog.at_level(logging.INFO, "duecast"):
        histories_df = prepare_histories(
            spark,
            str(source),
            str(tmp_path / "out"),
            {"client_id": "account", "amount": "sum"},
            min_transactions=2,
        )
    (history,) = histories_df.collect()
    assert [tuple(row) for row in history.transactions] == [
        (day(0), "", None, "unknown"),
        (day(1), "", 2.0, "unknown"),
    ]
    assert (history.client_id, history.target) == ("A", 1.0)
    assert "Kept 1 clients with 2 transactions" in caplog.text


def test_prepare_histories_fails_on_missing_file_or_column(spark, tmp_path):
    source = tmp_path / "ledger.csv"
    with pytest.raises(FileNotFoundError):
        prepare_histories(spark, str(source), str(tmp_path / "out"))
    source.write_text("client_id,date,amount\n1,2024-01-01,5\n")
    with pytest.raises(ValueError, match="target"):
        prepare_histories(spark, str(source), str(tmp_path / "out"))


class TestHistoryStore:
    @pytest.fixture
    def store(self, spark, tmp_path):
        store = HistoryStore(spark, str(tmp_path), min_transactions=2, max_length=2)
        rows = [
            (1, 1, day(5), 0.0),
            (2, 1, day(6), 0.0),
            (3, 2, day(5), 0.0),
            (4, 2, day(7), 0.0),
            (5, 3, day(1), 0.0),
        ]
        store.merge(spark.createDataFrame(rows, SCHEMA), "first")
        return store

    @pytest.fixture
    def late_rows(self, spark):
        return spark.createDataFrame(
            [(6, 1, day(0), 1.0), (7, 2, day(6), 1.0), (8, 3, day(2), 1.0)], SCHEMA
        )

    def test_merges_late_arriving_rows_idempotently(self, store, late_rows):
        for _ in range(2):
            store.merge(late_rows, "second")
            assert collect_sorted_tuples(
                store.outcomes("second"),
                "client_id",
                "rows_seen",
                "transactions.txn_id",
                "outcome",
            ) == [
                (1, 3, [1, 2], "unchanged"),
                (2, 3, [7, 4], "updated"),
                (3, 2, [5, 8], "inserted"),
            ]

    def test_failed_merge_leaves_table_unchanged(self, store, late_rows):
        failing_df = late_rows.withColumn(
            "target", F.expr("if(txn_id = 8, raise_error('lost'), target)")
        )
        with pytest.raises(Exception, match="lost"):
            store.merge(failing_df, "second")
        assert collect_sorted_tuples(store.histories(), "client_id", "rows_seen") == [
            (1, 2),
            (2, 2),
        ]
        store.merge(late_rows, "second")
        assert collect_sorted_tuples(store.histories(), "client_id", "rows_seen") == [
            (1, 3),
            (2, 3),
            (3, 2),
        ]
