"""Screen payments for money laundering: run the full pipeline, one stage, a streaming job or a predefined query."""

import inspect
import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from paysift import schema
from paysift.plans.detection import run_detection
from paysift.plans.loading import load_delivery, run_loading
from paysift.plans.recurring import RecurringScreening
from paysift.plans.scoring import score_delivery, train_and_save
from paysift.plans.stages import (
    STANDARD_PATTERNS,
    PatternRules,
    run_feature_stage,
    run_graph_stage,
    run_model_stage,
)
from paysift.queries.catalogue import get_all_queries
from paysift.session import build_session
from paysift.sources.account_csv import read_account_files
from paysift.sources.payment_csv import read_payment_files
from paysift.sources.scratch import scratch_scope
from paysift.sources.tables import publish
from paysift.streaming.aggregates import HourlyTotals, SenderProfiles
from paysift.streaming.alerts import CycleAlerts, FanAlerts, PassThroughAlerts
from paysift.streaming.job import read_inbox
from paysift.streaming.loading import DeliveryLoader, PaymentScorer

Command = Callable[[SparkSession, Namespace], DataFrame | None]

_STREAMING_JOBS = {
    "load": DeliveryLoader,
    "scores": PaymentScorer,
    "hourly-totals": HourlyTotals,
    "sender-profiles": SenderProfiles,
    "fan-alerts": FanAlerts,
    "pass-through": PassThroughAlerts,
    "cycle-alerts": CycleAlerts,
}

_OPTIONS = {
    "--payments": {"required": True, "help": "payment CSV file, folder or glob"},
    "--accounts": {"required": True, "help": "account CSV file, folder or glob"},
    "--history": {
        "required": True,
        "help": "Parquet table of typed, labelled payments",
    },
    "--model": {"required": True, "help": "folder of the saved model"},
    "--output": {"required": True, "help": "folder for the written tables"},
    "--typed": {
        "action": "store_true",
        "help": "--payments is a Parquet table of typed payments",
    },
    "--exact": {
        "action": "store_true",
        "help": "count distinct values instead of estimating them",
    },
    "--skip-ml": {"action": "store_true", "help": "train no model"},
    "--max-fit-rows": {
        "type": int,
        "help": "fit the models on a sample of about this many rows; all by default",
    },
    "--skip-graph": {"action": "store_true", "help": "build no graph"},
    "--fan-threshold": {
        "type": int,
        "default": STANDARD_PATTERNS.fan_threshold,
        "help": "counterparties of a fan",
    },
    "--max-cycle-length": {
        "type": int,
        "default": STANDARD_PATTERNS.max_cycle_length,
        "help": "accounts on a cycle",
    },
    "--any-label": {
        "action": "store_true",
        "help": "an edge is laundering if any payment is, not just its last",
    },
}
_PATTERN_OPTIONS = ("--fan-threshold", "--max-cycle-length", "--any-label")


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, log each table that it writes, and print the first rows of its result."""
    arguments = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("paysift").setLevel(logging.INFO)
    with build_session() as spark, scratch_scope():
        result = arguments.command(spark, arguments)
        if result is not None:
            result.show(3, truncate=False, vertical=True)


def parse_arguments(argv: Sequence[str] | None) -> Namespace:
    """Parse command-line arguments. The result's `command` attribute is the selected subcommand's handler."""
    parser = ArgumentParser(prog="paysift", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, command: Command, *options: str) -> ArgumentParser:
        doc = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name, help=doc, description=doc, formatter_class=RawDescriptionHelpFormatter
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        return subparser

    run_options = ("--skip-ml", "--skip-graph", "--max-fit-rows")
    add_command(
        "run",
        _run_pipeline,
        "--payments",
        "--accounts",
        "--output",
        *run_options,
        *_PATTERN_OPTIONS,
    )
    add_command("load", _run_load, "--payments", "--accounts", "--output")
    add_command(
        "features", _run_features, "--payments", "--output", "--typed", "--exact"
    )
    add_command(
        "models", _run_models, "--payments", "--output", "--typed", "--max-fit-rows"
    )
    add_command(
        "graph", _run_graph, "--payments", "--output", "--typed", *_PATTERN_OPTIONS
    )
    add_command("train", _run_train, "--history", "--model")
    add_command("score", _run_score, "--history", "--model", "--payments", "--output")
    add_command("screen", _run_screen, "--history", "--payments", "--output")

    stream = add_command("stream", _run_stream, "--output")
    stream.add_argument("job", choices=_STREAMING_JOBS)
    stream.add_argument(
        "--inbox", required=True, help="folder in which Parquet files arrive"
    )
    stream.add_argument(
        "--every", help='keep running at an interval such as "1 minute"'
    )
    stream.add_argument(
        "--batch-bytes",
        type=int,
        help="take a backlog in micro-batches of about this size",
    )
    stream.add_argument(
        "--model", help="folder of the saved model, for the job `scores`"
    )

    query = add_command("query", _run_query, "--output")
    query.add_argument("name", choices=get_all_queries(), metavar="NAME")
    query.add_argument(
        "--data",
        required=True,
        help="folder that holds the input tables as <name>.parquet",
    )
    query.epilog = "\n".join(
        f"{name}\n    {inspect.getdoc(query_fn)}"
        for name, query_fn in get_all_queries().items()
    )

    arguments = parser.parse_args(argv)
    if arguments.command is _run_stream and (arguments.job == "scores") != bool(
        arguments.model
    ):
        stream.error("the job `scores` needs --model, and no other job takes it")
    return arguments


def _run_pipeline(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Run all stages, and write the dashboard data and the summary."""
    summary = run_detection(
        read_payment_files(spark, arguments.payments),
        read_account_files(spark, arguments.accounts),
        arguments.output,
        dataset=arguments.payments,
        skip_ml=arguments.skip_ml,
        skip_graph=arguments.skip_graph,
        rules=_build_pattern_rules(arguments),
        max_fit_rows=arguments.max_fit_rows,
    )
    return summary.as_row(spark)


def _run_load(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Validate input files and report totals."""
    lines = read_payment_files(spark, arguments.payments)
    accounts = read_account_files(spark, arguments.accounts)
    return run_loading(lines, accounts, arguments.output)


def _run_features(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Write the feature table."""
    return run_feature_stage(
        _load_stage_input(spark, arguments), arguments.output, exact=arguments.exact
    )


def _run_models(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Train and evaluate both classifiers."""
    return run_model_stage(
        _load_stage_input(spark, arguments),
        arguments.output,
        max_fit_rows=arguments.max_fit_rows,
    )


def _run_graph(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Detect fan-in, fan-out and cycle patterns."""
    return run_graph_stage(
        _load_stage_input(spark, arguments),
        arguments.output,
        _build_pattern_rules(arguments),
    )


def _run_train(spark: SparkSession, arguments: Namespace) -> None:
    """Train a random forest on historical payments and save it."""
    train_and_save(_read_payments_parquet(spark, arguments.history), arguments.model)


def _run_score(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Score payment files with a saved model."""
    history = _read_payments_parquet(spark, arguments.history)
    lines = read_payment_files(spark, arguments.payments)
    return score_delivery(history, lines, arguments.model, arguments.output)


def _run_screen(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Generate alerts for new files using the saved model and graph. The first run trains the model."""
    screening = RecurringScreening(spark, arguments.output)
    screening.start_from(_read_payments_parquet(spark, arguments.history))
    screening.run(arguments.payments)
    return screening.alerts.read()


def _run_stream(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Run a streaming job on the files that have arrived since its last run."""
    job_type = _STREAMING_JOBS[arguments.job]
    job = (
        job_type(spark, arguments.output, arguments.model)
        if arguments.model
        else job_type(spark, arguments.output)
    )
    input_stream = read_inbox(
        spark, arguments.inbox, job.input_schema, arguments.batch_bytes
    )
    job.start(input_stream, arguments.every).awaitTermination()
    return job.results()


def _run_query(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Run a predefined query on a data directory and write the result."""
    return publish(
        get_all_queries()[arguments.name](spark, arguments.data),
        f"{arguments.output}/{arguments.name}",
    )


def _load_stage_input(spark: SparkSession, arguments: Namespace) -> DataFrame:
    if arguments.typed:
        return _read_payments_parquet(spark, arguments.payments)
    return load_delivery(
        read_payment_files(spark, arguments.payments), arguments.output
    ).payments


def _read_payments_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schema.PAYMENTS_SCHEMA).parquet(path)


def _build_pattern_rules(arguments: Namespace) -> PatternRules:
    return PatternRules(
        arguments.fan_threshold, arguments.max_cycle_length, arguments.any_label
    )
