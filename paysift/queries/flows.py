"""Queries for temporal patterns in money flows."""

from pyspark.sql import DataFrame, SparkSession

from paysift.operators.flows import bursts, cases, chains, layering, schemes
from paysift.queries.inputs import read_transfers, read_valid_payments
from paysift.sources.scratch import without_leftovers


def fan_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with at least five distinct receivers or five distinct senders in any 24-hour window."""
    return bursts.find_fan_bursts(read_transfers(spark, data_dir))


def gather_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts paid by at least five senders in 24 hours that pay at least five receivers in the next 24."""
    return bursts.find_gather_scatter(read_transfers(spark, data_dir))


@without_leftovers
def stack_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find layering chains in which each hop follows within 24 hours and reduces the amount by up to 10%."""
    return layering.find_stack_chains(read_transfers(spark, data_dir))


@without_leftovers
def random_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments that start a chain of three or more hops at most 24 hours apart, regardless of amount."""
    return chains.find_chain_starts(read_transfers(spark, data_dir))


@without_leftovers
def time_ordered_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find time-ordered cycles in which each hop follows the previous one within 24 hours."""
    return chains.find_time_ordered_cycles(read_transfers(spark, data_dir))


@without_leftovers
def trace_laundered_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every account that laundered funds could have reached, with its earliest exposure time."""
    return chains.trace_laundered_funds(read_transfers(spark, data_dir))


@without_leftovers
def laundering_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group laundering payments that share accounts into cases, with summary counts and a time range per case."""
    return cases.build_laundering_cases(read_valid_payments(spark, data_dir))


@without_leftovers
def laundering_typologies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each laundering payment to a scheme and classify the scheme as one of the eight typologies."""
    return schemes.assign_laundering_schemes(read_valid_payments(spark, data_dir))


@without_leftovers
def typology_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count laundering schemes and payments per typology."""
    return schemes.summarize_typologies(laundering_typologies(spark, data_dir))
