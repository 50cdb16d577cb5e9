"""Money-laundering detection over account-to-account payments, on Spark DataFrames."""

__version__ = "0.1.0"
