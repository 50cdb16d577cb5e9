"""Loading stage: write each input row to either a table of valid records or a quarantine table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.concurrency import run_concurrently
from paysift.functions.validity import VALID
from paysift.operators.quality import filter_invalid_payments, filter_valid_payments
from paysift.operators.reports import compute_payment_totals
from paysift.sources.payment_csv import (
    filter_accepted_lines,
    to_payments,
    parse_lines,
    parse_and_materialize,
    filter_rejected_lines,
)
from paysift.sources.scratch import scratch_scope
from paysift.sources.tables import publish


@dataclass(frozen=True)
class LoadedDelivery:
    """The published tables of accepted and rejected lines for a delivery."""

    accepted: DataFrame
    rejected: DataFrame

    @property
    def payments(self) -> DataFrame:
        """The accepted lines as valid payments, with line_id as tx_id."""
        return to_payments(self.accepted)


def quarantine_lines(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write lines that cannot be loaded to `rejected_lines`, with the rejection reason."""
    return publish(
        filter_rejected_lines(parse_lines(lines)), f"{output_dir}/rejected_lines"
    )


@scratch_scope()
def load_delivery(lines: DataFrame, output_dir: str) -> LoadedDelivery:
    """Write valid lines to `accepted_lines` as typed rows and quarantine the rest without failing the job."""
    parsed_df = parse_and_materialize(lines)
    write_tasks = {
        "accepted": lambda: publish(
            filter_accepted_lines(parsed_df), f"{output_dir}/accepted_lines"
        ),
        "rejected": lambda: publish(
            filter_rejected_lines(parsed_df), f"{output_dir}/rejected_lines"
        ),
    }
    return LoadedDelivery(**run_concurrently(lines.sparkSession, write_tasks))


def run_loading(lines: DataFrame, accounts: DataFrame, output_dir: str) -> DataFrame:
    """Load a delivery and the accounts table, and return one row of totals."""
    delivery = load_delivery(lines, output_dir)
    published_accounts = publish(accounts, f"{output_dir}/accounts")
    return compute_payment_totals(delivery.accepted).select(
        "*",
        delivery.rejected.groupBy().count().scalar().alias("rejected_lines"),
        published_accounts.groupBy().count().scalar().alias("account_rows"),
    )


def run_validation(payments: DataFrame, output_dir: str) -> DataFrame:
    """Split typed payments into `valid_payments` and `invalid_payments`, and return each stored row's status."""
    write_tasks = {
        "valid": lambda: publish(
            filter_valid_payments(payments), f"{output_dir}/valid_payments"
        ),
        "invalid": lambda: publish(
            filter_invalid_payments(payments), f"{output_dir}/invalid_payments"
        ),
    }
    published = run_concurrently(payments.sparkSession, write_tasks)
    valid_df = published["valid"].select("tx_id", F.lit(VALID).alias("status"))
    return valid_df.unionByName(published["invalid"].select("tx_id", "status"))
