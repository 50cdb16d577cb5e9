"""Tests for the payment and account CSV sources. All lines, including the malformed ones, are synthetic."""

from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from paysift.schema import ACCOUNTS_SCHEMA
from paysift.sources.account_csv import read_account_files, write_account_files
from paysift.sources.payment_csv import (
    filter_accepted_lines,
    parse_lines,
    read_payment_files,
    filter_scorable_lines,
)
from tests.support import (
    CSV_HEADER,
    assert_rows_equal,
    make_payment_lines,
    create_payment_lines_df,
    table,
)


def make_csv_line(
    time="2024/03/10 02:30", received="9.5", paid="10", fmt="Wire", label="0"
) -> str:
    return f"{time},00011,1E5,11,000A,{received},Crown,{paid},Mark,{fmt},{label}"


EXPECTED_REJECT_REASONS = {
    make_csv_line(): None,
    make_csv_line(time=""): None,
    make_csv_line(time="2024/02/29 23:59"): None,
    make_csv_line(received=""): None,
    make_csv_line(received="-.5"): None,
    make_csv_line(paid="+1.25E4"): None,
    make_csv_line(paid='"10."'): None,
    make_csv_line(fmt='12" cheque'): None,
    make_csv_line(fmt='"' + 'a"",' * 20_000 + '"'): None,
    make_csv_line(label="-2147483648"): None,
    "": "bad_shape",
    make_csv_line() + ",": "bad_shape",
    make_csv_line()[:-2]: "bad_shape",
    make_csv_line().replace(",", ";"): "bad_shape",
    make_csv_line(fmt='"never closed'): "bad_shape",
    make_csv_line(fmt='"closed" early'): "bad_shape",
    CSV_HEADER: "bad_timestamp",
    make_csv_line(time="2023/02/29 10:00"): "bad_timestamp",
    make_csv_line(time="2024/03/10 24:00"): "bad_timestamp",
    make_csv_line(time="2024/3/10 02:30"): "bad_timestamp",
    make_csv_line(time="2024/03/10 02:30:00"): "bad_timestamp",
    make_csv_line(time="0000/01/01 00:00"): "bad_timestamp",
    make_csv_line(time="soon", paid="n/a"): "bad_timestamp",
    make_csv_line(received="NaN"): "bad_amount",
    make_csv_line(paid="Infinity"): "bad_amount",
    make_csv_line(paid="1e999"): "bad_amount",
    make_csv_line(paid="10d"): "bad_amount",
    make_csv_line(paid=" 10"): "bad_amount",
    make_csv_line(paid='"1,204.50"'): "bad_amount",
    make_csv_line(label="yes", paid="0"): "bad_label",
    make_csv_line(label="1.0"): "bad_label",
    make_csv_line(label="1\n"): "bad_label",
    make_csv_line(label="2147483648"): "bad_label",
    make_csv_line(label="١"): "bad_label",
    make_csv_line(paid=""): "amount_not_positive",
    make_csv_line(paid="-0.0", label=""): "amount_not_positive",
    make_csv_line(label='""'): "missing_label",
}


def test_each_line_gets_first_matching_reject_reason(spark):
    parsed_df = parse_lines(
        create_payment_lines_df(spark, {"a.csv": list(EXPECTED_REJECT_REASONS)})
    )
    assert {
        row.raw_line: row.reason for row in parsed_df.collect()
    } == EXPECTED_REJECT_REASONS


def test_parsing_preserves_text_and_wall_clock_time(spark):
    lines_df = create_payment_lines_df(
        spark, {"a.csv": [make_csv_line(fmt='" Giro, ""same day"" \\"', received='""')]}
    )
    timestamp = datetime(2024, 3, 10, 2, 30)
    expected = (
        2,
        timestamp,
        "00011",
        "1E5",
        "11",
        "000A",
        None,
        "Crown",
        10.0,
        "Mark",
        ' Giro, "same day" \\',
        0,
    )
    assert_rows_equal(filter_accepted_lines(parse_lines(lines_df)), [expected])


def test_missing_label_is_the_only_scorable_reject_reason(spark):
    lines_df = create_payment_lines_df(
        spark,
        {
            "a.csv": [
                make_csv_line(),
                make_csv_line(label=""),
                make_csv_line(label="", paid="0"),
                make_csv_line(label="?"),
            ]
        },
    )
    assert_rows_equal(
        filter_scorable_lines(parse_lines(lines_df)).select("line_id", "is_laundering"),
        [(2, 0), (3, None)],
    )


def test_line_numbers_are_sequential_across_file_splits(spark, configure, tmp_path):
    files = {
        "a.csv": [make_csv_line(paid=str(n)) for n in range(300)],
        "b.csv": [],
        "c.csv": ["", make_csv_line(fmt="Chèque"), ""],
    }
    for name, data_lines in files.items():
        line_break = "\r\n" if name == "c.csv" else "\n"
        (tmp_path / name).write_bytes(
            "".join(line + line_break for line in [CSV_HEADER, *data_lines]).encode()
        )
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "3000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    assert_rows_equal(
        read_payment_files(spark, str(tmp_path)),
        [tuple(row.values()) for row in make_payment_lines(files)],
    )


def test_accounts_round_trip_through_csv(spark, tmp_path):
    names = [
        "a,b",
        '"',
        '""',
        'say "hi"',
        "\\",
        'a\\"b\\',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
    ]
    names += [" ", " a ", "\ta", "#a", "null"]
    names += ["﻿a", "é \U0001f600", "x" * 30_000]
    rows = [(name, "007", 2**63 - 1, name, name) for name in names]
    rows += [("1E5", "1", -1, "entity_name", "Trust")] * 2 + [
        (None,) * 5,
        ("account", "bank", None, "a", "b"),
    ]
    write_account_files(
        table(spark, [*rows, ("", "", 0, "", "")], ACCOUNTS_SCHEMA).repartition(3),
        str(tmp_path / "csv"),
    )
    loaded_df = read_account_files(spark, str(tmp_path / "csv"))
    assert loaded_df.schema == ACCOUNTS_SCHEMA
    assert_rows_equal(loaded_df, [*rows, (None, None, 0, None, None)])


@pytest.mark.parametrize("line_break", ["\n", "\r\n"])
def test_account_column_names_are_read_from_header(spark, tmp_path, line_break):
    (tmp_path / "a.csv").write_bytes(
        line_break.join(
            ["entity_id,Branch no.,account", '7,"0\r\n1",0012', ""]
        ).encode()
    )
    rows = read_account_files(spark, str(tmp_path)).collect()
    assert [row.asDict() for row in rows] == [
        {"entity_id": 7, "Branch no.": "0\r\n1", "account": "0012"}
    ]


def test_account_files_with_mismatched_headers_are_rejected(spark, tmp_path):
    (tmp_path / "a.csv").write_text("account,bank\nA,1\n")
    (tmp_path / "b.csv").write_text("bank,account\n1,B\n")
    with pytest.raises((Py4JJavaError, PySparkException)):
        read_account_files(spark, str(tmp_path)).collect()
