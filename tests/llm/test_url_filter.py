"""Test URL rules on hand-written cases and model accuracy on unseen hosts. All URLs are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from paysift.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    UrlModel,
    classify_urls,
    train_url_model,
)
from tests.llm.texts import split_words_reference, make_prose
from tests.support import assert_rows_equal, table

RULES = [
    UrlRule("net", "/", BLOCK),
    UrlRule("example.net", "/en/", ALLOW),
    UrlRule("net", "/", ALLOW),
]
LABELLED_URLS_SCHEMA = "url string, blocked boolean"


def labelled_url(number: int) -> tuple[str, bool]:
    rng, (site, path_segment) = random.Random(number), split_words_reference(
        make_prose(number, 2)
    )
    is_blocked = number % 8 == 0
    keyword = rng.choice(
        ["casino", "pills", "lottery"]
        if is_blocked
        else ["news", "recipes", "wiki", "shop"]
    )
    url_variants = [
        f"{site}-{keyword}.example.com/{path_segment}",
        f"{site}.example.org/{path_segment}/{keyword}{number}",
    ]
    return f"https://{rng.choice(url_variants)}", is_blocked


def test_parses_host_and_path_and_applies_rules(spark):
    cases = [
        ("http://a.net/x?q=/en/#f", "a.net", "/x", "net/", BLOCK),
        (
            "HTTP://WWW.Example.NET/en/Page",
            "www.example.net",
            "/en/Page",
            "example.net/en/",
            ALLOW,
        ),
        ("http://example.net/en/", "example.net", "/en/", "example.net/en/", ALLOW),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", BLOCK),
        ("http://a.net", "a.net", "", None, ALLOW),
        ("http://a.net?next=http://b.net/", "a.net", "", None, ALLOW),
        ("http://a.net:80/", "a.net:80", "/", None, ALLOW),
        ("http://planet/", "planet", "/", None, ALLOW),
        ("://É.NET/a\nb#c", "É.net", "/a\nb", "net/", BLOCK),
        ("http://a.org/" + "é" * 200_000, "a.org", "/" + "é" * 200_000, None, ALLOW),
        *[(url, "", "", None, ALLOW) for url in ("a.net/", "", None, None)],
    ]
    pages = table(spark, [case[:1] for case in cases], "url string")
    pages = pages.withColumns(
        dict.fromkeys(["host", "path", "rule", "verdict"], F.lit("extra"))
    )
    assert_rows_equal(
        classify_urls(pages, RULES, UrlModel([0.0], 0.0)).drop("block_probability"),
        cases,
    )


def test_model_classifies_unseen_urls_when_no_rule_matches(spark, capsys):
    examples = [
        *map(labelled_url, range(1_500)),
        labelled_url(0),
        (None, False),
        ("http://a.org/", None),
    ]
    model = train_url_model(table(spark, examples, LABELLED_URLS_SCHEMA), max_rows=800)
    unseen_urls = table(
        spark,
        [
            *map(labelled_url, range(2_000, 3_000)),
            ("http://casino.example.net/en/", False),
        ],
        LABELLED_URLS_SCHEMA,
    )
    predictions = classify_urls(unseen_urls.repartition(2), RULES, model)
    confusion_matrix = {
        row[:2]: row["count"]
        for row in predictions.groupBy("blocked", "verdict").count().collect()
    }
    assert (
        confusion_matrix[True, BLOCK] >= 0.97 * 125
        and confusion_matrix[False, ALLOW] >= 0.99 * 876
    )
    assert predictions.filter("rule IS NOT NULL").first().verdict == ALLOW

    predictions.explain()
    assert not re.search("Python|Arrow|UDF|Join", capsys.readouterr().out)


@pytest.mark.parametrize(
    "examples", [[], [labelled_url(0)]], ids=["empty", "one class"]
)
def test_allows_all_urls_when_training_data_is_missing_a_class(spark, examples):
    examples_df = table(spark, examples, LABELLED_URLS_SCHEMA)
    assert_rows_equal(
        classify_urls(examples_df, [], train_url_model(examples_df)).select("verdict"),
        [(ALLOW,)] * len(examples),
    )
