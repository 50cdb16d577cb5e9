"""Row-level payment features that need no history. Null inputs return null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from paysift.functions.numbers import finite_or_null, safe_divide

# First and last hour of daytime, inclusive.
DAYTIME_HOURS = (6, 22)


def finite_amount_received() -> Column:
    """Return the amount received, or null if it is not finite."""
    return finite_or_null(F.col("amount_received"))


def amount_ratio() -> Column:
    """Return the ratio of amount received to amount paid, without currency conversion."""
    return safe_divide(finite_amount_received(), F.col("amount_paid"))


def is_cross_currency() -> Column:
    """Check whether the payment and receiving currencies differ."""
    return F.col("payment_currency") != F.col("receiving_currency")


def is_night() -> Column:
    """Check whether the payment was made between 23:00 and 05:59."""
    return ~F.hour("tx_ts").between(*DAYTIME_HOURS)
