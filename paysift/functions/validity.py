"""Validation rules for typed payments."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from paysift.functions.numbers import is_finite

VALID = "valid"


def has_valid_amount() -> Column:
    """Check whether the amount paid is finite and positive."""
    return (F.col("amount_paid") > 0) & (F.col("amount_paid") < math.inf)


def is_valid_payment() -> Column:
    """Check whether the payment has a valid amount and a non-null label."""
    return has_valid_amount() & F.col("is_laundering").isNotNull()


def is_laundering() -> Column:
    """Check whether the label is 1. Any other label is treated as legitimate."""
    return F.col("is_laundering") == 1


def payment_status() -> Column:
    """Return the first validation rule that the payment fails, or VALID."""
    amount = F.col("amount_paid")
    return (
        F.when(amount.isNull(), "missing_amount")
        .when(~is_finite(amount), "amount_not_finite")
        .when(amount <= 0, "amount_not_positive")
        .when(F.col("is_laundering").isNull(), "missing_label")
        .otherwise(VALID)
    )
