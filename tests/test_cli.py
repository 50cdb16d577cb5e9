"""CLI tests using synthetic files with one fan-out, one cycle and one malformed line."""

from pathlib import Path

import pytest

from paysift.cli import parse_arguments
from paysift.queries.catalogue import get_all_queries
from paysift.sources.tables import read_published
from tests.support import (
    CSV_HEADER,
    START_TIME,
    assert_rows_equal,
    csv_line,
    make_payment,
    create_payments_df,
)

PAYMENTS = [
    make_payment("A", "B", is_laundering=1),
    *(make_payment("A", counterparty) for counterparty in "BCDEF"),
    make_payment("B", "A"),
]
IO_ARGS = "--payments {0}/payments.csv --output {0}/out"
ACCOUNTS_ARGS = "--accounts {0}/accounts.csv"


@pytest.fixture
def command(spark, tmp_path):
    """Write the input files and return a CLI runner that replaces {0} with their directory."""
    (tmp_path / "payments.csv").write_text(
        "\n".join([CSV_HEADER, *map(csv_line, PAYMENTS), "broken"])
    )
    (tmp_path / "accounts.csv").write_text('account,entity_name\nA,"two\nlines"\n')
    create_payments_df(spark, PAYMENTS).coalesce(1).write.parquet(
        str(tmp_path / "payments.parquet")
    )

    def run_command(command_line):
        arguments = parse_arguments(
            [arg.format(tmp_path) for arg in command_line.split()]
        )
        return arguments.command(spark, arguments)

    return run_command


def test_run_command_accepts_flags_and_thresholds(command):
    row = command(f"run {IO_ARGS} {ACCOUNTS_ARGS} --skip-ml --fan-threshold 6").first()
    assert (
        row.total_transactions,
        row.best_model,
        row.fan_out_count,
        row.cycle_count,
    ) == (7, "N/A", 0, 1)


def test_load_and_features_commands_run_standalone(command):
    assert_rows_equal(command(f"load {IO_ARGS} {ACCOUNTS_ARGS}"), [(7, 1, 14.29, 1, 1)])
    assert_rows_equal(
        command(f"features {IO_ARGS} --exact").select("from_unique_destinations"),
        [(5,)] * 6 + [(1,)],
    )


@pytest.mark.parametrize(
    ("options", "laundering_edges"),
    [
        (IO_ARGS, 0),
        ("--payments {0}/payments.parquet --typed --output {0}/out --any-label", 1),
    ],
    ids=["last label", "any label"],
)
def test_overwritten_label_counts_only_with_any_label_flag(
    spark, command, tmp_path, options, laundering_edges
):
    assert_rows_equal(command(f"graph {options}"), [(6, 6, 1, 0, 1, 2)])
    assert_rows_equal(
        read_published(spark, f"{tmp_path}/out/fans"),
        [("A", "FAN_OUT", 5, laundering_edges)],
    )


def test_trained_model_scores_payment_file(command):
    model_args = "--history {0}/payments.parquet --model {0}/model"
    command(f"train {model_args}")
    assert (
        command(f"score {model_args} {IO_ARGS}").filter("score BETWEEN 0 AND 1").count()
        == 7
    )


def test_stream_processes_each_file_once_across_restarts(command):
    for _ in range(2):
        totals_df = command(
            "stream hourly-totals --inbox {0}/payments.parquet --output {0}/out"
        )
        assert_rows_equal(totals_df, [(START_TIME, 7, 1, 100 / 7)])


def test_query_command_publishes_result(spark, command, tmp_path):
    command("query class_distribution --data {0} --output {0}/out")
    published_df = read_published(spark, f"{tmp_path}/out/class_distribution")
    assert_rows_equal(
        published_df, [("Legitimate", 6, 85.71), ("Laundering", 1, 14.29)]
    )


@pytest.mark.parametrize(
    "line",
    [
        "stream scores --inbox in --output out",
        "query unknown --data in --output out",
        "",
    ],
)
def test_invalid_arguments_are_rejected(line):
    with pytest.raises(SystemExit):
        parse_arguments(line.split())


def test_every_query_is_documented():
    guide = (Path(__file__).parent.parent / "docs" / "queries.md").read_text()
    assert [
        name
        for name, query in get_all_queries().items()
        if f"| `{name}` | {query.__doc__} |" not in guide
    ] == []
