"""Check queries against hand-calculated results for a small set of boundary-case payments."""

import math
from datetime import date, timedelta

import pytest

from paysift.operators.features.drift import feature_drift
from paysift.queries import features, flows, graph, loading, reports, screening
from tests.odd_tables import write_tables
from tests.support import (
    START_TIME,
    assert_rows_equal,
    assign_tx_ids,
    make_payment,
    running,
    table,
)


def time_after_start(hours: int, minutes: int = 0):
    return START_TIME + timedelta(hours=hours, minutes=minutes)


def every_row(row) -> bool:
    return True


PAYMENTS = [
    make_payment(
        "A", "B", amount=10.0, tx_ts=time_after_start(22, 59), is_laundering=1
    ),
    make_payment(
        "A",
        "C",
        amount=20.0,
        tx_ts=time_after_start(23),
        receiving_currency="Mark",
        amount_received=10.0,
    ),
    make_payment(
        "A",
        "C",
        amount=30.0,
        tx_ts=time_after_start(23),
        payment_currency="Mark",
        amount_received=120.0,
    ),
    make_payment(
        "B",
        "A",
        amount=40.0,
        tx_ts=time_after_start(29, 59),
        from_bank="002",
        to_bank="001",
        is_laundering=1,
    ),
    make_payment("A", "B", amount=50.0, tx_ts=time_after_start(46, 59)),
    make_payment(
        "A2",
        "D",
        tx_ts=time_after_start(30),
        payment_currency="Shell",
        receiving_currency=None,
    ),
    make_payment("A2", "E", tx_ts=None),
    make_payment("A2", "E", tx_ts=None),
    make_payment("A2", "F", tx_ts=None, to_bank="003"),
    make_payment("X", "Y", tx_ts=None, is_laundering=1),
    make_payment("A", "B", amount=0.0, is_laundering=1),
]
# Accounts A and A2 have the same owner.
ACCOUNT_OWNERS = {
    "A": ("001", 1),
    "A2": ("001", 1),
    **{account: ("002", owner_id) for owner_id, account in enumerate("BCDEFY", 2)},
}
SCORES = {1: 0.9, 2: 0.7, 4: 0.5, 5: 0.5, 6: 0.1, 10: 0.5, 11: 0.99}

# Maps each query to (columns to compare, row filter, expected rows).
EXPECTED_RESULTS = {
    features.row_features: (
        "tx_id, is_cross_currency, hour, is_night",
        lambda row: row.tx_id in (1, 2, 4, 6, 7),
        [
            (1, 0.0, 22, 0.0),
            (2, 1.0, 23, 1.0),
            (4, 0.0, 5, 1.0),
            (6, None, 6, 0.0),
            (7, 0.0, None, None),
        ],
    ),
    features.point_in_time_features: (
        "tx_id, from_tx_count, from_tx_avg_amt, from_unique_destinations, from_currency_diversity, to_tx_count",
        lambda row: row.tx_id in (1, 2, 3, 5),
        [
            (1, 0, None, 0, 0, 0),
            (2, 1, 10.0, 1, 1, 0),
            (3, 1, 10.0, 1, 1, 0),
            (5, 3, 20.0, 2, 2, 1),
        ],
    ),
    features.sender_velocity_24h: (
        "tx_id, payments_24h, paid_24h",
        every_row,
        [
            (1, 1, 10.0),
            (2, 3, 30.0),
            (3, 3, 30.0),
            (4, 1, 40.0),
            (5, 3, 70.0),
            (6, 1, 100.0),
        ],
    ),
    screening.threshold_sweep: (
        "threshold_pct, tp, fp",
        lambda row: row.threshold_pct in (0, 10, 49, 50, 90),
        [(0, 3, 3), (10, 3, 2), (49, 3, 2), (50, 1, 1), (90, 0, 0)],
    ),
    screening.average_precision: (
        "cases, positives, average_precision",
        every_row,
        [(6, 3, 1 / 3 + 2 / 3 * 3 / 5)],
    ),
    screening.daily_alert_queue: (
        "tx_date, queue_rank, tx_id",
        every_row,
        [
            (date(2024, 3, day), *entry)
            for day, *entry in (
                (9, 1, 1),
                (9, 2, 2),
                (10, 1, 4),
                (10, 2, 5),
                (10, 3, 6),
            )
        ],
    ),
    screening.two_layer_account_alerts: (
        "account, layer, alerted_payments, max_score",
        every_row,
        [("A", "both", 2, 0.9), ("B", "both", 1, 0.9), ("C", "model", 1, 0.7)],
    ),
    screening.detection_coverage_by_typology: (
        "pattern, case_count, screened_cases, model_cases, graph_cases, both_cases, missed_cases",
        lambda row: row.case_count or row.pattern == "STACK",
        [
            ("CYCLE", 1, 1, 1, 1, 1, 0),
            ("OTHER", 1, 1, 0, 0, 0, 1),
            ("STACK", 0, 0, 0, 0, 0, 0),
        ],
    ),
    graph.owner_level_fans: (
        "entity_id, pattern, degree, accounts_used, max_account_degree",
        every_row,
        [(1, "FAN_OUT", 5, 2, 3)],
    ),
    graph.cross_border_cycles: (
        "accounts, length, countries",
        every_row,
        [("A>B", 2, "Avel|Borun")],
    ),
    flows.laundering_cases: (
        "case_id, payment_count, account_count, bank_count, first_ts, last_ts",
        every_row,
        [
            (1, 2, 2, 2, time_after_start(22, 59), time_after_start(29, 59)),
            (10, 1, 2, 2, None, None),
        ],
    ),
    loading.repeated_payments: ("first_tx_id, copies", every_row, [(7, 2)]),
    loading.unregistered_accounts: (
        "account, bank, problem",
        every_row,
        [("F", "003", "other_bank"), ("X", "001", "unknown_account")],
    ),
    reports.country_corridors: (
        "from_country, to_country, payment_count, laundering_count, total_paid",
        lambda row: row.payment_currency == "Crown",
        [
            ("Avel", "Borun", 6, 2, 380.0),
            ("Borun", "Avel", 1, 1, 40.0),
            ("Avel", None, 1, 0, 100.0),
        ],
    ),
    # The two cross-currency payments imply 2 and 4 Crowns per Mark, giving an exchange rate of 3.
    reports.common_currency_turnover: (
        "account, base_currency, value_sent, value_received, unvalued_payments",
        lambda row: row.account in ("A", "A2", "C", "D"),
        [
            ("A", "Crown", 170.0, 40.0, 0),
            ("A2", "Crown", 300.0, 0.0, 1),
            ("C", "Crown", 0.0, 110.0, 0),
            ("D", "Crown", 0.0, 0.0, 1),
        ],
    ),
}


@pytest.fixture(scope="module")
def rows_of(spark, tmp_path_factory):
    tables = {
        "payments": assign_tx_ids(PAYMENTS),
        "accounts": [
            (account, bank, owner_id, "Name", "Company")
            for account, (bank, owner_id) in ACCOUNT_OWNERS.items()
        ],
        "screening_scores": [(tx_id, "model", score) for tx_id, score in SCORES.items()]
        * 2,
        "banks": [
            ("001", "North", "Avel"),
            ("002", "South", "Borun"),
            ("003", "East", None),
        ],
    }
    with running(
        EXPECTED_RESULTS, spark, write_tables(tables, tmp_path_factory.mktemp("worked"))
    ) as get_rows:
        yield get_rows


@pytest.mark.parametrize("query", EXPECTED_RESULTS, ids=lambda query: query.__name__)
def test_query_matches_hand_calculated_result(rows_of, query):
    columns, row_filter, expected = EXPECTED_RESULTS[query]
    rows = filter(row_filter, rows_of(query))
    assert_rows_equal(
        [[row[name] for name in columns.split(", ")] for row in rows], expected
    )


def test_drift_bins_are_right_inclusive_with_separate_missing_value_bin(spark):
    history_df = table(spark, [(float(value),) for value in range(1, 5)], "x double")
    delivery_df = table(
        spark, [(2.0000004,), (-7.0,), (2.000001,), (math.inf,)], "x double"
    )
    # The only bin edge is 2, so the (lower, upper, missing) bin fractions shift from (1/2, 1/2, 0) to (1/2, 1/4, 1/4).
    expected_psi = -0.25 * math.log(0.5) + (0.25 - 0.0001) * math.log(2_500)
    assert_rows_equal(
        feature_drift(history_df, delivery_df, ["x"], bins=2),
        [("x", 4, 4, 0, 1, expected_psi)],
    )
