"""Tests for temporal flow patterns, using payments with hand-computed expected results."""

import random
from datetime import timedelta

import pytest

from paysift.operators.flows.bursts import find_fan_bursts, find_gather_scatter
from paysift.operators.flows.chains import (
    find_chain_starts,
    find_time_ordered_cycles,
    trace_laundered_funds,
)
from paysift.operators.flows.layering import find_stack_chains
from paysift.operators.flows.relays import RelayRule, find_pass_through_pairs
from paysift.operators.flows.schemes import (
    assign_laundering_schemes,
    summarize_typologies,
)
from paysift.operators.flows.transfers import to_timed_transfers
from tests import brute_force
from tests.support import (
    START_TIME,
    assert_rows_equal,
    make_payment,
    create_payments_df,
)


def create_transfers_df(spark, payments):
    return to_timed_transfers(create_payments_df(spark, payments))


def hours_after_start(hours):
    return START_TIME + timedelta(hours=hours)


def make_payment_chain(accounts, cut=0.0, start=0, gap=1):
    """Build payments between consecutive accounts, `gap` hours apart, deducting the fraction `cut` at each hop."""
    edges = zip(accounts, accounts[1:])
    return [
        make_payment(src, dst, start + gap * hop, 1000 * (1 - cut) ** hop)
        for hop, (src, dst) in enumerate(edges)
    ]


def test_counterparty_expires_from_burst_window_after_exactly_one_day(spark):
    hour_offsets = {
        "a": 0,
        "b": 10,
        "c": 20,
        "d": 23,
        "e": 24,
        "f": 30,
        "g": 31,
        "h": 34,
    }
    payments = [
        make_payment("S", counterparty, hours)
        for counterparty, hours in hour_offsets.items()
    ] + [make_payment("S", "c", 29)]
    assert_rows_equal(
        find_fan_bursts(create_transfers_df(spark, payments)),
        [("S", "FAN_OUT", hours_after_start(30), 6, hours_after_start(31))],
    )


def test_gather_scatter_counts_only_inbound_payments_before_scatter_starts(spark):
    payments = [
        make_payment(f"in{n}", hub, hours)
        for hub, hours in (("early", 0), ("same", 24))
        for n in range(5)
    ]
    payments += [
        make_payment(hub, f"out{n}", 24 + n)
        for hub in ("early", "same")
        for n in range(5)
    ]
    assert_rows_equal(
        find_gather_scatter(create_transfers_df(spark, payments)),
        [("early", hours_after_start(24), 5, 5)],
    )


def test_pass_through_pairs_respect_custom_rule(spark):
    outbound_cases = [
        (1, 100.0),
        (1, 50.0),
        (1, 49.9),
        (0, 70.0),
        (2, 70.0),
        (2.01, 70.0),
    ]
    transfers_df = create_transfers_df(
        spark,
        [make_payment("A", "B")]
        + [
            make_payment("B", "C", *hours_and_amount)
            for hours_and_amount in outbound_cases
        ],
    )
    rule = RelayRule(max_gap=timedelta(hours=2), min_share=0.5)
    assert_rows_equal(
        find_pass_through_pairs(transfers_df, transfers_df, rule),
        [(1, 3, "B", 60), (1, 6, "B", 120)],
    )
    with pytest.raises(ValueError, match="share"):
        RelayRule(min_share=1.0)


def test_stack_chains_end_before_revisiting_an_account(spark):
    payments = make_payment_chain("ABCDAE", cut=0.05) + make_payment_chain(
        "VWX", cut=0.05
    )
    chains_df = find_stack_chains(create_transfers_df(spark, payments)).select(
        "tx_ids", "hops", "src", "dst"
    )
    assert_rows_equal(chains_df, [("1>2>3", 3, "A", "D"), ("2>3>4>5", 4, "B", "E")])


def test_pass_through_pairs_and_stack_chains_match_brute_force(spark):
    rng = random.Random(8)
    payments = [
        make_payment(
            *rng.sample("ABCDEFGHI", 2),
            hours=8 * step,
            amount=1000 * 0.9 ** (step / 2) * rng.choice([1, 1, 0.97]),
        )
        for step in rng.choices(range(12), k=120)
    ]
    payments += rng.choices(payments, k=12)
    transfers_df = create_transfers_df(spark, payments)
    assert_rows_equal(
        find_pass_through_pairs(transfers_df, transfers_df).select(
            "in_tx_id", "out_tx_id"
        ),
        brute_force.find_relays(payments),
    )
    expected = [
        (">".join(map(str, chain)),) for chain in brute_force.find_stacks(payments)
    ]
    assert len(expected) > 100
    assert_rows_equal(find_stack_chains(transfers_df).select("tx_ids"), expected)


def test_time_ordered_cycles_prune_simultaneous_payments_in_a_clique(spark):
    # The 12-account clique contains over 100 million cycles.
    payments = [
        make_payment(f"c{a}", f"c{b}") for a in range(12) for b in range(12)
    ] + make_payment_chain("XYX")
    assert_rows_equal(
        find_time_ordered_cycles(create_transfers_df(spark, payments)),
        [("X>Y", 2, hours_after_start(1))],
    )


def test_chains_can_revisit_accounts_and_stop_at_max_hops(spark):
    chain_starts_df = find_chain_starts(
        create_transfers_df(spark, make_payment_chain("ABABAB", gap=24)), max_hops=4
    ).select("tx_id", "hops", "last_tx_id")
    assert_rows_equal(chain_starts_df, [(1, 4, 4), (2, 4, 5), (3, 3, 5)])


def test_time_ordered_cycles_start_at_any_account_and_enforce_order_and_max_gap(spark):
    payments = (
        make_payment_chain("CABC", gap=24)
        + make_payment_chain("XYZX", gap=25)
        + make_payment_chain("PQRP", gap=-1)
    )
    assert_rows_equal(
        find_time_ordered_cycles(create_transfers_df(spark, payments)),
        [("A>B>C", 3, hours_after_start(48))],
    )


def test_fund_tracing_finds_earlier_exposure_via_longer_path(spark):
    payments = [
        make_payment("L", "A", 0, is_laundering=1),
        make_payment("L", "D", 50, is_laundering=1),
        make_payment("A", "early", 0),
    ]
    payments += make_payment_chain("ABCDE", start=1)
    expected = [
        (account, hours_after_start(hours), account in "AD")
        for hours, account in enumerate("ABCDE")
    ]
    assert_rows_equal(
        trace_laundered_funds(create_transfers_df(spark, payments)), expected
    )


def test_schemes_are_classified_and_not_merged_on_shared_accounts(spark):
    schemes = [
        (
            "FAN_OUT",
            [make_payment("reused", f"o{n}", n) for n in range(6)]
            + [make_payment("reused", "o6", tx_ts=None)],
        ),
        ("FAN_IN", [make_payment(f"i{n}", "reused", 200 + n) for n in range(6)]),
        ("CYCLE", make_payment_chain("ABCDA", cut=0.05)),
        ("CYCLE", make_payment_chain("abcdefga", cut=0.05, gap=20)),
        ("STACK", make_payment_chain("EFGHI", cut=0.05, gap=20)),
        ("RANDOM", make_payment_chain("JKLMN", cut=-0.5)),
        (
            "RANDOM",
            [
                payment | {"payment_currency": payment["to_account"]}
                for payment in make_payment_chain("uvwxy", cut=0.05)
            ],
        ),
        (None, [make_payment("self", "self")]),
        (None, [make_payment("lone", "payment")]),
        (
            "FAN_OUT",
            [
                make_payment("left", counterparty)
                for counterparty in ("shared", *(f"l{n}" for n in range(20)))
            ],
        ),
        (
            "FAN_OUT",
            [
                make_payment("right", counterparty)
                for counterparty in ("shared", "r1", "r2", "r3")
            ],
        ),
        (
            "FAN_IN",
            [
                make_payment(counterparty, "sink")
                for counterparty in ("r1", "k1", "k2", "k3", "k4")
            ],
        ),
        (
            "SCATTER_GATHER",
            [
                payment
                for n in range(4)
                for payment in make_payment_chain(["r2", f"n{n}", "end"])
            ],
        ),
        ("CYCLE", make_payment_chain(["l1", "y1", "y2", "l1"])),
        (
            "GATHER_SCATTER",
            [
                payment
                for n in range(5)
                for payment in make_payment_chain([f"g{n}", "turn", f"s{n}"])
            ],
        ),
        (
            "SCATTER_GATHER",
            [
                payment
                for n in range(5)
                for payment in make_payment_chain(["from", f"m{n}", "to"])
            ][1:],
        ),
        (
            "BIPARTITE",
            [
                payment
                for a in "PQR"
                for b in "STU"
                for payment in make_payment_chain([a, b, a])
            ],
        ),
    ]
    payments, expected = [], []
    for typology, scheme_payments in schemes:
        first_tx_id = len(payments) + 1
        payments += [row | {"is_laundering": 1} for row in scheme_payments]
        accounts = {
            row[column]
            for row in scheme_payments
            for column in ("from_account", "to_account")
        }
        expected += [
            (
                first_tx_id + n,
                first_tx_id,
                typology,
                len(scheme_payments),
                len(accounts),
            )
            for n in range(len(scheme_payments))
        ]
    payments += [make_payment("A", "E"), make_payment("A", None, is_laundering=1)]

    schemes_df = assign_laundering_schemes(create_payments_df(spark, payments))
    matched_typology_expr = "if(is_match, typology, NULL)"
    assert_rows_equal(
        schemes_df.selectExpr(
            "tx_id",
            "scheme_id",
            matched_typology_expr,
            "scheme_payments",
            "scheme_accounts",
        ),
        expected,
    )
    summary_df = summarize_typologies(schemes_df).filter(
        "typology IN ('RANDOM', 'OTHER')"
    )
    assert_rows_equal(summary_df, [("RANDOM", 2, 8, 5), ("OTHER", 2, 2, 2)])
