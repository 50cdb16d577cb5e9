"""Queries for delivery ingestion, payment validation and incremental table updates."""

from pyspark.sql import DataFrame, SparkSession

from paysift.operators import quality
from paysift.plans.loading import (
    load_delivery,
    quarantine_lines,
    run_loading,
    run_validation,
)
from paysift.plans.stores import EdgeStore, PaymentStore, ProfileStore
from paysift.queries.inputs import read_valid_payments
from paysift.sources.account_csv import read_account_files, write_account_files
from paysift.sources.datasets import read_accounts, read_payment_lines, read_payments
from paysift.sources.scratch import make_scratch_path
from paysift.sources.slices import split_into_file_batches


def load_payments_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered CSV lines into a typed table of valid payments, quarantining invalid lines."""
    return load_delivery(
        read_payment_lines(spark, data_dir), make_scratch_path(spark, "delivery")
    ).accepted


def payment_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid delivery lines and return them with their source location and rejection reason."""
    return quarantine_lines(
        read_payment_lines(spark, data_dir), make_scratch_path(spark, "quarantine")
    )


def load_accounts_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the account register through CSV files with headers, preserving its values."""
    csv_dir = make_scratch_path(spark, "register")
    write_account_files(read_accounts(spark, data_dir), csv_dir)
    return read_account_files(spark, csv_dir)


def load_and_summarize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the loading stage and return accepted and rejected line counts, laundering rate and register size."""
    lines = read_payment_lines(spark, data_dir)
    accounts = load_accounts_csv(spark, data_dir)
    return run_loading(lines, accounts, make_scratch_path(spark, "loading"))


def validate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split historical payments into valid and quarantine tables and return each payment's validation status."""
    return run_validation(
        read_payments(spark, data_dir), make_scratch_path(spark, "validation")
    )


def repeated_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate payments in the feed, which inflate counts and can leak across a train/test split."""
    return quality.find_duplicate_payments(read_payments(spark, data_dir))


def unregistered_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts in valid payments that are missing from the register or registered only at another bank."""
    return quality.find_unregistered_accounts(
        read_valid_payments(spark, data_dir), read_accounts(spark, data_dir)
    )


def append_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the delivery to the payment store, simulating a restart after one batch, and return daily row counts."""
    path = make_scratch_path(spark, "payment-store")
    batches = split_into_file_batches(read_payment_lines(spark, data_dir), count=3)
    for attempt_batches in (batches[:1], batches):
        store = PaymentStore(spark, path)
        store.add_history(read_payments(spark, data_dir))
        for batch in attempt_batches:
            store.add_delivery(batch)
    return store.daily_counts()


def edge_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivery into the edge table built from historical payments and return the result."""
    return _load_history_and_delivery(
        EdgeStore(spark, make_scratch_path(spark, "edge-store")), spark, data_dir
    )


def account_profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivery into the account profiles built from historical payments and return the result."""
    return _load_history_and_delivery(
        ProfileStore(spark, make_scratch_path(spark, "profile-store")), spark, data_dir
    )


def _load_history_and_delivery(
    store: EdgeStore | ProfileStore, spark: SparkSession, data_dir: str
) -> DataFrame:
    store.add_history(read_payments(spark, data_dir))
    # The second call simulates a scheduler retry, so the store's writes must be idempotent.
    for _ in range(2):
        store.add_delivery("payment_lines", read_payment_lines(spark, data_dir))
    return store.read()
