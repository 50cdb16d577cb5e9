"""Test that incremental store contents are unaffected by replays, batch boundaries and interrupted writes."""

from datetime import date

import pytest

from paysift.plans.stores import EdgeStore, PaymentStore, ProfileStore
from paysift.sources.payment_csv import read_payment_files
from tests.support import (
    CSV_HEADER,
    assert_rows_equal,
    csv_line,
    create_payment_lines_df,
    make_payment,
    create_payments_df,
)


def create_batch_df(spark, payments, first_id=1):
    return create_payment_lines_df(
        spark, {"a.csv": [csv_line(row) for row in payments]}, first_id
    )


def test_each_line_is_stored_once_regardless_of_batching(spark, tmp_path):
    late, undated, recent = map(
        csv_line,
        [
            make_payment(),
            make_payment(tx_ts=None),
            make_payment(hours=48, is_laundering=1),
        ],
    )
    lines_df = create_payment_lines_df(
        spark, {"a.csv": [late, late, ""], "b.csv": [undated, recent]}
    )
    history_df = create_payments_df(
        spark, [make_payment(), make_payment(), make_payment(amount=0.0)]
    )

    store = PaymentStore(spark, str(tmp_path))
    store.add_history(history_df)
    assert store.add_delivery(lines_df.filter("file_name = 'a.csv'")) == 2
    restarted_store = PaymentStore(spark, str(tmp_path))
    restarted_store.add_history(history_df)
    assert [
        restarted_store.add_delivery(batch_df)
        for batch_df in (lines_df, lines_df, lines_df.limit(0))
    ] == [2, 0, 0]
    assert_rows_equal(
        restarted_store.daily_counts(),
        [(date(2024, 3, 9), 2, 2, 0), (date(2024, 3, 11), 0, 1, 1), (None, 0, 1, 0)],
    )


@pytest.mark.parametrize(
    "later_name", ["a.csv", "payments.csv"], ids=["another name", "the same name"]
)
def test_separately_read_files_are_stored_once_and_latest_takes_precedence(
    spark, tmp_path, later_name
):
    earlier_file = tmp_path / "monday" / "payments.csv"
    later_file = tmp_path / "tuesday" / later_name
    for file, amounts in ((earlier_file, (1.0, 2.0, 3.0)), (later_file, (8.0, 9.0))):
        file.parent.mkdir()
        file.write_text(
            "\n".join(
                [
                    CSV_HEADER,
                    *(csv_line(make_payment(amount=amount)) for amount in amounts),
                ]
            )
        )
    batches = [
        read_payment_files(spark, str(file)) for file in (earlier_file, later_file)
    ] * 2

    payment_store = PaymentStore(spark, str(tmp_path / "payments"))
    edge_store = EdgeStore(spark, str(tmp_path / "edges"))
    assert [payment_store.add_delivery(batch_df) for batch_df in batches] == [
        3,
        2,
        0,
        0,
    ]
    assert [
        row.amount_paid for row in payment_store.read().orderBy("tx_id").collect()
    ] == [1, 2, 3, 8, 9]
    for batch_id, batch_df in enumerate(batches[:3]):
        edge_store.add_delivery(f"offer-{batch_id}", batch_df)
    assert_rows_equal(edge_store.read().select("amount", "payment_count"), [(9.0, 5)])


def test_edge_upsert_keeps_latest_payment_regardless_of_merge_order(spark, tmp_path):
    store = EdgeStore(spark, str(tmp_path))
    later_df = create_batch_df(
        spark, [make_payment("A", "B", amount=3.0, payment_currency=None)], first_id=50
    )
    store.add_history(
        create_payments_df(
            spark,
            [
                make_payment("A", "B", tx_id=900, is_laundering=1),
                make_payment("C", "C"),
            ],
        )
    )
    store.add_delivery("later", later_df)
    earlier_df = create_batch_df(
        spark,
        [
            make_payment("A", "B", amount=2.0),
            make_payment("B", "A"),
            make_payment(None, "A"),
        ],
    )
    store.add_delivery("earlier", earlier_df)
    store.add_delivery("later", later_df)
    expected = [
        ("A", "B", 3.0, None, 0, 3, "updated"),
        ("B", "A", 100.0, "Crown", 0, 1, "inserted"),
        ("C", "C", 100.0, "Crown", 0, 1, "kept"),
    ]
    assert_rows_equal(store.read(), expected)


def test_profile_store_recovers_from_interruption_between_writes(
    spark, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    batch_df = create_batch_df(
        spark,
        [
            make_payment("A", "B", amount=20.0),
            make_payment("A", "C", amount=60.0, amount_received=None),
        ],
    )
    store = ProfileStore(spark, str(tmp_path))
    store.add_history(
        create_payments_df(
            spark, [make_payment("A", "B", amount=10.0, payment_currency="Mark")]
        )
    )
    monkeypatch.setattr(store.table, "merge", raise_interrupted)
    with pytest.raises(InterruptedError):
        store.add_delivery("monday", batch_df)

    restarted_store = ProfileStore(spark, str(tmp_path))
    restarted_store.add_delivery("monday", batch_df)
    restarted_store.add_delivery("monday", batch_df)
    expected = [
        ("A", 3, 30.0, 60.0, 2, 2, 0, None, 0),
        ("B", 0, None, None, 0, 0, 2, 15.0, 1),
        ("C", 0, None, None, 0, 0, 1, None, 1),
    ]
    assert_rows_equal(restarted_store.read(), expected)
