"""Input tables dominated by edge cases. All data, including the malformed lines, is synthetic."""

import math
import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import (
    CSV_HEADER,
    START_TIME,
    TABLE_SCHEMAS,
    to_arrow_table,
    csv_line,
    make_payment_lines,
    make_payment,
)

# The last two IDs sort in opposite orders as UTF-8 bytes and as UTF-16 code units.
_ACCOUNT_IDS = [f"{number:03d}" for number in range(44)] + [
    "1E5",
    "",
    " 001",
    "é",
    "é",
    "～",
    "\U0001f600",
]
_CURRENCIES = ["Crown"] * 12 + ["Mark", "crown", "", None]
_PAYMENT_FORMATS = [
    "Wire",
    "Card",
    "wire",
    "Wire, urgent",
    'Giro "same day"',
    "",
    "振替",
    "x" * 2000,
    None,
]
_BANKS = ["001", "1", "002", "003", "004", "unknown", None]
# Nearby amounts differ by exactly 10%, or by slightly less or more.
_AMOUNTS = [1000.0, 900.0, 899.99, 810.0, 800.0, 729.0, 700.0] * 4 + [0.001, 2e12]
_INVALID_AMOUNTS = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -5.0]
_LABELS = [0] * 20 + [1] * 3 + [2, -1, None]
_MALFORMED_FIELDS = ["n/a", "NaN", '"1,204.50"', "1.25E4", "yes", " 1"]
_MALFORMED_FIELDS += ["2024/02/30 10:00", "2024-03-09 10:00", '""', "1,1"]


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate all five tables. Timestamps use six-hour intervals so that many are equal or exactly a day apart."""
    rng = random.Random(seed)
    pairs = [(rng.choice(_ACCOUNT_IDS), rng.choice(_ACCOUNT_IDS)) for _ in range(70)]
    pairs += [("000", counterparty) for counterparty in _ACCOUNT_IDS[:14]] + [
        (counterparty, "000") for counterparty in _ACCOUNT_IDS[9:17]
    ]
    pairs += [("000", "009")] * 15 + [
        ("～", "\U0001f600"),
        ("\U0001f600", "～"),
        ("alone", "alone"),
    ]
    pairs += [(None, "001"), ("002", None), ("lost", None), (None, None)]

    history = [_generate_edge_case_payment(rng, *rng.choice(pairs)) for _ in range(700)]
    history += rng.sample(history, 20) + [history[0]] * 3
    payments = [row | {"tx_id": 2**60 + 3 * index} for index, row in enumerate(history)]
    rng.shuffle(payments)

    pairs += [
        (rng.choice(_ACCOUNT_IDS), rng.choice([*_ACCOUNT_IDS, "new"]))
        for _ in range(10)
    ]
    lines = [
        _generate_edge_case_line(
            rng, _generate_edge_case_payment(rng, *rng.choice(pairs))
        )
        for _ in range(400)
    ]
    files = {
        "a.csv": lines[:250],
        "A.csv": lines[240:300],
        "only header.csv": [],
        "b.csv": lines[300:],
    }

    accounts = [
        (
            account,
            rng.choice(_BANKS),
            rng.choice([None, 2**62 + 1, *range(25)]),
            rng.choice(_PAYMENT_FORMATS),
            "Company",
        )
        for account in rng.choices([*_ACCOUNT_IDS, None], k=120)
    ]
    scores = [
        (row["tx_id"] + rng.choice([0] * 20 + [1]), model, rng.choice(values))
        for model, values in (
            ("steps", [step / 20 for step in range(21)] + [0.29, 0.57, 0.99]),
            ("Steps", [rng.uniform(-1, 2) for _ in range(100)] + _INVALID_AMOUNTS),
            ("failed", [None, math.nan]),
        )
        for row in rng.sample(payments, 300)
    ]
    scores += scores[:30] + [
        (row["tx_id"], "one class", 0.7)
        for row in payments[:50]
        if row["is_laundering"] == 0
    ]
    banks = [
        ("001", "North", "Avel"),
        ("002", "North", "Borun"),
        ("003", "South", "avel"),
        ("004", "East", None),
    ]
    return dict(
        zip(
            TABLE_SCHEMAS,
            (payments, make_payment_lines(files), accounts, scores, banks),
            strict=True,
        )
    )


def write_tables(tables: dict[str, list], data_dir: Path) -> str:
    """Write each table to `data_dir` as Parquet and return the path. Omitted tables are written empty."""
    for name, table_schema in TABLE_SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), table_schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def _generate_edge_case_payment(
    rng: random.Random, src: str | None, dst: str | None
) -> dict:
    timestamp = START_TIME + timedelta(
        hours=2.5 + 6 * rng.randrange(20), microseconds=rng.choice([0] * 8 + [-1, 1])
    )
    return make_payment(
        src,
        dst,
        tx_ts=timestamp if rng.random() < 0.96 else None,
        from_bank=rng.choice(_BANKS),
        to_bank=rng.choice(_BANKS),
        amount_paid=rng.choice(_AMOUNTS * 3 + _INVALID_AMOUNTS),
        amount_received=rng.choice(_AMOUNTS + _INVALID_AMOUNTS),
        payment_currency=rng.choice(_CURRENCIES),
        receiving_currency=rng.choice(_CURRENCIES),
        payment_format=rng.choice(_PAYMENT_FORMATS),
        is_laundering=rng.choice(_LABELS),
    )


def _generate_edge_case_line(rng: random.Random, row: dict) -> str:
    line = csv_line(row)
    if rng.random() < 0.8:
        return line
    fields = line.split(",")
    fields[rng.choice([0, 5, 7, -1])] = rng.choice(_MALFORMED_FIELDS)
    return rng.choice(
        [",".join(fields)] * 6
        + ["", CSV_HEADER, line + ",", ";".join(fields), ",".join(fields[:4])]
    )
