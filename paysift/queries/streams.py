"""Queries that backfill the streaming jobs from stored tables, restarting each job between batches."""

from pyspark.sql import DataFrame, SparkSession

from paysift.plans.scoring import train_and_save
from paysift.sources.datasets import read_payment_lines, read_payments
from paysift.sources.scratch import make_scratch_path
from paysift.streaming.aggregates import HourlyTotals, SenderProfiles
from paysift.streaming.alerts import CycleAlerts, FanAlerts, PassThroughAlerts
from paysift.streaming.job import StreamJob
from paysift.streaming.loading import DeliveryLoader, PaymentScorer
from paysift.streaming.replay import replay


def stream_load_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each delivered file's line count against the valid and quarantine tables."""
    return _replay_payment_lines(
        DeliveryLoader(spark, make_scratch_path(spark, "delivery-loader")),
        spark,
        data_dir,
    )


def stream_score_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming lines using a random forest and account profiles frozen at training time."""
    job_dir = make_scratch_path(spark, "payment-scorer")
    train_and_save(read_payments(spark, data_dir), f"{job_dir}/model")
    return _replay_payment_lines(
        PaymentScorer(spark, job_dir, f"{job_dir}/model"), spark, data_dir
    )


def stream_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payment and laundering totals by event-time hour, including late rows."""
    return _replay_payments(
        HourlyTotals(spark, make_scratch_path(spark, "hourly-totals")), spark, data_dir
    )


def stream_sender_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each sender's model features as payments arrive."""
    return _replay_payments(
        SenderProfiles(spark, make_scratch_path(spark, "sender-profiles")),
        spark,
        data_dir,
    )


def stream_fan_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per account and direction, on the payment that adds its fifth distinct counterparty."""
    return _replay_payments(
        FanAlerts(spark, make_scratch_path(spark, "fan-alerts")), spark, data_dir
    )


def stream_pass_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect payment pairs where an account receives and forwards nearly the same amount within a day."""
    return _replay_payments(
        PassThroughAlerts(spark, make_scratch_path(spark, "pass-through")),
        spark,
        data_dir,
    )


def stream_cycle_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per cycle, on the payment that completes it."""
    return _replay_payments(
        CycleAlerts(spark, make_scratch_path(spark, "cycle-alerts")), spark, data_dir
    )


def _replay_payments(job: StreamJob, spark: SparkSession, data_dir: str) -> DataFrame:
    return replay(
        job, read_payments(spark, data_dir), "tx_id", make_scratch_path(spark, "inbox")
    )


def _replay_payment_lines(
    job: StreamJob, spark: SparkSession, data_dir: str
) -> DataFrame:
    return replay(
        job,
        read_payment_lines(spark, data_dir),
        "line_id",
        make_scratch_path(spark, "inbox"),
    )
