"""Small bank tables covering the edge cases that their data contracts allow.

All data is synthetic, including the deliberately malformed text and CSV lines.
Rows are heavily skewed toward one client, one timestamp, one duplicated row, one model and one run.
"""

import random
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

SKEWED_CLIENT_ID = 7
START_TIME = datetime(2023, 1, 1)
TIED_TIMESTAMP = datetime(2023, 9, 1)
EDGE_CASE_TIMESTAMPS = [
    None,
    datetime(1969, 12, 31, 23, 59, 59, 1),
    datetime(2024, 3, 10, 2, 30),
    TIED_TIMESTAMP,
]
IN_VOCAB_WORDS = ["оплата", "кофе", "ёлка", "займ", "taxi", "café", "rent", "42"]
NOISY_WORDS = [
    "ОПЛАТА",
    "Taxi,",
    "№7",
    "web-shop",
    "🎁",
    "支付",
    "cafe\u0301",
    '"rent"',
    "RENT",
]
WHITESPACE_SEPARATORS = [" ", " \t", "\x1f", "\n", "\u00a0", "\u2009", "\u3000"]

_LONG = pa.int64()
_INT = pa.int32()
_REAL = pa.float64()
_TEXT = pa.string()
_TIME = pa.timestamp("us")
_VECTOR_TYPE = pa.list_(pa.float32())


def write(output_dir: Path, empty: bool = False) -> str:
    """Write the tables as Parquet. If ``empty`` is set, only the vector and model tables have rows."""
    rng = random.Random(5)
    for builder in (
        bank_txns,
        loan_applications,
        prepared_examples,
        score_log,
        training_runs,
        metric_log,
        export_lines,
    ):
        table = builder(rng)
        row_indices = [] if empty else rng.sample(range(len(table)), len(table))
        pq.write_table(
            table.take(pa.array(row_indices, _LONG)),
            output_dir / f"{builder.__name__}.parquet",
        )
    for builder in (word_vectors, entity_vectors, model_layers):
        pq.write_table(
            builder(np.random.default_rng(5)),
            output_dir / f"{builder.__name__}.parquet",
        )
    return str(output_dir)


def _table(rows: list[tuple], **types: pa.DataType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(types, row, strict=True)) for row in rows], pa.schema(types)
    )


def _random_timestamp(chance: random.Random) -> datetime | None:
    if chance.random() < 0.05:
        return chance.choice(EDGE_CASE_TIMESTAMPS)
    return START_TIME + timedelta(
        days=chance.randrange(700),
        hours=chance.choice([0, 0, 23.5, 24 * chance.random()]),
    )


def _random_number(chance: random.Random, scale: float) -> float | None:
    if chance.random() < 0.1:
        return chance.choice([None, nan, inf, -inf, 0.0, -0.0])
    return round(chance.gauss(scale, scale), 2)


def _random_target(chance: random.Random) -> float | None:
    return chance.choice([0.0] * 8 + [1.0] * 4 + [2.0, None, nan])


def _random_description(chance: random.Random) -> str | None:
    n_words = chance.choice([0, 1, 2, 3, 3, 5]) if chance.random() < 0.998 else 900
    text = "".join(
        chance.choice(WHITESPACE_SEPARATORS)
        + chance.choice(IN_VOCAB_WORDS + NOISY_WORDS)
        for _ in range(n_words)
    )
    return chance.choice([text, text.lstrip(), text.lstrip(), text + " ", None])


def bank_txns(chance: random.Random) -> pa.Table:
    txn_counts = {SKEWED_CLIENT_ID: 1700, None: 40, -3: 551, 0: 8, 1: 9, 2: 1}
    txn_counts |= {
        100 + i: chance.choice([3, 9, 10, 12, 12, 20, 55]) for i in range(70)
    }
    events = [
        (client_id, _random_timestamp(chance))
        for client_id, count in txn_counts.items()
        for _ in range(count)
    ]
    events += [(SKEWED_CLIENT_ID, TIED_TIMESTAMP)] * 600 + [(3, None)] * 10
    txn_ids = chance.sample(range(-1000, 20_000), len(events))
    rows = [
        (
            txn_id,
            client_id,
            txn_date,
            _random_description(chance),
            _random_number(chance, 500),
            chance.choice(["in", "out", "OUT", "out ", "", None]),
            chance.choice(["pos", "POS", "app", "qr", None]),
            _random_target(chance),
            max(txn_date or START_TIME, START_TIME)
            + timedelta(days=chance.choice([0, 0, 0, 300])),
        )
        for txn_id, (client_id, txn_date) in zip(txn_ids, events)
    ]
    duplicate_row = (
        2**62,
        4,
        datetime(2023, 11, 20),
        "taxi",
        1.5,
        "in",
        "pos",
        1.0,
        datetime(2024, 8, 1),
    )
    return _table(
        rows + chance.sample(rows[:1700], 60) + [duplicate_row] * 2100,
        txn_id=_LONG,
        client_id=_LONG,
        txn_date=_TIME,
        description=_TEXT,
        amount=_REAL,
        send_flag=_TEXT,
        channel=_TEXT,
        target=_REAL,
        loaded_at=_TIME,
    )


def loan_applications(chance: random.Random) -> pa.Table:
    client_ids = (
        [SKEWED_CLIENT_ID] * 12 + [4] * 4 + [-3, 3, None, None, 999] + [101] * 110
    )
    client_ids += [100 + chance.randrange(70) for _ in range(200)]
    rows = [
        (
            3 * i - 50,
            client_id,
            _random_timestamp(chance),
            chance.choice(["car", "cash", "Cash", None]),
            chance.choice(["north", "north ", "", "=", None]),
            chance.choice(
                [
                    None,
                    "",
                    f"firm {chance.randrange(150)}",
                    f"firm {chance.randrange(150)}",
                ]
            ),
            _random_number(chance, 1e5),
            chance.choice([None, 6, 12, 60]),
            _random_number(chance, 4e4),
            chance.choice([250.0, 250.0, None]),
            _random_target(chance),
        )
        for i, client_id in enumerate(chance.sample(client_ids, len(client_ids)))
    ]
    return _table(
        rows,
        application_id=_LONG,
        client_id=_LONG,
        applied_at=_TIME,
        product=_TEXT,
        home_region=_TEXT,
        employer=_TEXT,
        requested_amount=_REAL,
        term_months=_INT,
        monthly_income=_REAL,
        filing_fee=_REAL,
        target=_REAL,
    )


def prepared_examples(chance: random.Random) -> pa.Table:
    rows = []
    for i in range(700):
        seq_len = (
            [550, 551, 600][i]
            if i < 3
            else chance.choice([None, 0, 1, 2, 5, 5, 5, 5, 9, 30])
        )
        target = chance.choice([0, 0, 0, 1, None])
        steps = [
            chance.choice(
                [
                    [0.0] * 4,
                    [round(chance.gauss(target or 0, 1), 1) for _ in range(3)] + [0.0],
                ]
            )
            for _ in range(seq_len or 0)
        ]
        rows.append(
            (
                i**3 - 1000,
                None if seq_len is None else steps,
                [chance.randrange(9) for _ in range(3)],
                [chance.randrange(12), chance.randrange(3)],
                target,
                chance.choice([None, seq_len, -4]),
                chance.choice([None, 0.1, 2.5]),
            )
        )
    return _table(
        rows,
        example_id=_LONG,
        steps=pa.list_(pa.list_(_REAL)),
        categorical_features=pa.list_(_INT),
        offer_features=pa.list_(_INT),
        target=_INT,
        stated_length=_INT,
        weight=_REAL,
    )


def score_log(chance: random.Random) -> pa.Table:
    score_samplers = {
        "main": lambda: chance.choice(
            [chance.random(), round(chance.random(), 1), None, nan, inf]
        ),
        "Main": lambda: 0.5,
        'a "quoted" name': lambda: chance.gauss(0, 3),
        "silent": lambda: None,
        "no defaults": chance.random,
    }
    rows = []
    for score_id, model in enumerate(
        chance.choices(list(score_samplers), [12, 2, 3, 1, 1], k=1500)
    ):
        target = 0.0 if model == "no defaults" else _random_target(chance)
        logit = chance.choice(
            [_random_number(chance, 1), _random_number(chance, 1), 800.0, -800.0]
        )
        weight = (
            0.0 if model == "Main" else chance.choice([None, nan, inf, 0.0, 0.5, 3.0])
        )
        application_id = chance.choice(
            [None, -50, -50, chance.randrange(-50, 900), chance.randrange(-50, 900)]
        )
        rows.append(
            (
                score_id,
                model,
                application_id,
                _random_timestamp(chance),
                logit,
                score_samplers[model](),
                target,
                weight,
            )
        )
    rows.append((-1, "single", -50, START_TIME, 0.3, 0.6, 1.0, 1.0))
    return _table(
        rows + rows[:40],
        score_id=_LONG,
        model_name=_TEXT,
        application_id=_LONG,
        scored_at=_TIME,
        logit=_REAL,
        score=_REAL,
        target=_REAL,
        weight=_REAL,
    )


def training_runs(chance: random.Random) -> pa.Table:
    rows = [
        (
            run_id,
            START_TIME,
            chance.choice(["GRU", "gru", None]),
            chance.choice([64, None]),
            "adamw",
            chance.choice(["cosine", ""]),
            0.001,
            chance.choice([None, -1, 0, 1, 3, 10, 2**31 - 1]),
        )
        for run_id in range(5, 45)
    ]
    return _table(
        rows,
        run_id=_LONG,
        started_at=_TIME,
        rnn_type=_TEXT,
        hidden_size=_INT,
        optimizer=_TEXT,
        scheduler=_TEXT,
        learning_rate=_REAL,
        patience=_INT,
    )


def metric_log(chance: random.Random) -> pa.Table:
    stage_metrics = [("val", "gini")] * 6 + [
        ("train", "loss"),
        ("val", "f1"),
        ("Val", "gini"),
        ("test", "f0.5"),
    ]
    rows = []
    for entry_id in range(2400):
        run_id = 0 if chance.random() < 0.4 else chance.randrange(1, 40)
        # Run 0 improves over many entries before it plateaus, and run 1 only logs NaN.
        baseline = min(entry_id, 1900) / 100 if run_id == 0 else 0
        value = chance.choice(
            [round(baseline + chance.random() / 10, 2)] * 7 + [None, nan, inf]
        )
        epoch = chance.choice([None, entry_id % 9])
        rows.append(
            (
                2 * entry_id,
                run_id,
                *chance.choice(stage_metrics),
                epoch,
                nan if run_id == 1 else value,
                START_TIME,
            )
        )
    return _table(
        rows,
        entry_id=_LONG,
        run_id=_LONG,
        stage=_TEXT,
        metric=_TEXT,
        epoch=_INT,
        metric_value=_REAL,
        logged_at=_TIME,
    )


EXPORT_FILES = {
    "usual.csv": [
        "txn_id,client_id,date,description,amount,send_flag,target",
        '1,10,2024-01-02 03:04:05,"кофе, ""с собой""",-1.5,out,0',
        "2,10,2024-03-10T02:30:00, kept blanks ,.5,,1.",
        "2,10,2024-03-10T02:30:00, kept blanks ,.5,,1.",
        '+3,NA,N/A,"null",NaN,"",',
        "4,11",
        "",
        "   ",
        "txn_id,client_id,date,description,amount,send_flag,target",
        "txn_id,client_id,date,description,amount,send_flag,target",
        '5,10,2024-01-02,"cut, short',
        '6,10,2024-01-02,stray " quote,1,in,0',
        '7,10,2024-01-02,"closed"early,1,in,0',
        "8,10,2024-01-02,surplus,1,in,0,",
        "9,10,2023-02-29,no such day,1,in,0",
        "10,10,2024-1-2,short date,1,in,0",
        "11,10,2024-01-02 24:00:00,no such hour,1,in,0",
        '12,10,2024-01-02,decimal comma,"1,5",in,0',
        "13,10,2024-01-02,exponent,1e3,in,0",
        "14, 10,2024-01-02,blank in a number,1,in,0",
        "15.0,10,2024-01-02,fractional id,1,in,0",
        "99999999999999999999,10,2024-01-02,id too large,1,in,0",
        ",10,2024-01-02,no id,1,in,0",
        '16,10,2024-01-02,"' + 'very ""long"", ' * 3000 + '",1,in,0',
        "17,10,2024-01-02,back\\slash\\,1,in,0",
    ],
    "re ordered+50% [a].csv": [
        'amount,"txn_id",channel,Date,note',
        "2,20,qr,x,1",
        "1e2,21,qr,y,2",
        "3,22,,z,2.5",
    ],
    "header only.csv": ["txn_id,date"],
    "without_ids.csv": ["client_id,amount", "1,2", "client_id,amount"],
    "usual.csv.bak": ["txn_id", "30"],
    "notes.txt": ["not an export"],
}


def export_lines(chance: random.Random) -> pa.Table:
    rows = []
    for file_name, lines in EXPORT_FILES.items():
        delivered_at = START_TIME + timedelta(days=chance.randrange(400))
        rows += [
            (file_name, line_no, line, delivered_at)
            for line_no, line in enumerate(lines)
        ]
    return _table(
        rows, file_name=_TEXT, line_no=_LONG, line_text=_TEXT, delivered_at=_TIME
    )


def word_vectors(chance: np.random.Generator) -> pa.Table:
    rows = [
        (word, chance.uniform(-1, 1, 50).tolist())
        for word in [*IN_VOCAB_WORDS, "unused"]
    ]
    return _table(rows, token=_TEXT, vector=_VECTOR_TYPE)


def entity_vectors(chance: np.random.Generator) -> pa.Table:
    embedding_specs = {
        "send_flag": (2, ["out", "unknown", "in"]),
        "channel": (3, ["mail", "pos", "app"]),
    }
    rows = [
        (feature, code, category, chance.uniform(-1, 1, dim).tolist())
        for feature, (dim, categories) in embedding_specs.items()
        for code, category in enumerate(categories)
    ]
    return _table(rows, feature=_TEXT, code=_LONG, category=_TEXT, vector=_VECTOR_TYPE)


def model_layers(chance: np.random.Generator) -> pa.Table:
    shapes = {f"x{gate}": (64, 50) for gate in "rzn"} | {
        f"h{gate}": (64, 64) for gate in "rzn"
    }
    shapes |= {"d1": (128, 130), "d2": (64, 128), "d3": (1, 64)}
    rows = [
        (
            name,
            chance.normal(0, 0.15, shape).tolist(),
            chance.normal(0, 0.1, shape[0]).tolist(),
        )
        for name, shape in shapes.items()
    ]
    return _table(
        rows, layer_name=_TEXT, weights=pa.list_(_VECTOR_TYPE), bias=_VECTOR_TYPE
    )
