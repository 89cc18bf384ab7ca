import random
import re

import pytest

from tests.comparing import physical_plan, records, to_tuples
from tests.llm.samples import random_words, read_rows, table, with_conflicting_columns
from tripsieve.llm import queries
from tripsieve.llm.urls import UrlModel, fit_url_model, classify_urls

LABELLED_SCHEMA = "url string, blocked boolean"

# All URLs are synthetic test data.
CASES = [
    (
        "https://WWW.Example.NET/en/A?x=/de/#y",
        "www.example.net",
        "/en/A",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
    ("http://net/", "net", "/", "net/", "block"),
    ("http://example.net", "example.net", "", None, "allow"),
    ("http://example.net?/en/", "example.net", "", None, "allow"),
    ("http://example.net:80/", "example.net:80", "/", None, "allow"),
    ("http://internet/", "internet", "/", None, "allow"),
    (
        "http://a.example.com/de/\n1#x",
        "a.example.com",
        "/de/\n1",
        "example.com/de/",
        "block",
    ),
    ("x?://Ä.org/fr/http://b.net/", "Ä.org", "/fr/http://b.net/", "org/fr/", "allow"),
    ("http://a.org/" + "é" * 20_000, "a.org", "/" + "é" * 20_000, None, "allow"),
    ("example.net/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_longest_matching_rule_takes_precedence(spark):
    pages_df = with_conflicting_columns(
        table(spark, (case[:1] for case in CASES), "url string"),
        "host",
        "rule",
        "verdict",
    )
    classified_df = classify_urls(
        pages_df, UrlModel([0.0], -1.0, (3,)), queries.URL_RULES
    )
    assert (
        to_tuples(classified_df.select("url", "host", "path", "rule", "verdict"))
        == CASES
    )


def test_model_learns_host_and_path_features_and_classifies_unseen_urls(spark):
    rng = random.Random(10)

    def make_example(index: int) -> tuple[str, bool]:
        site, page = random_words(rng, 2)
        patterns = ["-jackpot.test/", ".test/warez/", ".test/jackpot/", ".test/"]
        return f"http://{site}{patterns[index % 4]}{page}", index % 4 < 2

    examples = [*map(make_example, range(400)), (None, False), ("http://a.test/", None)]
    model = fit_url_model(
        with_conflicting_columns(
            table(spark, examples, LABELLED_SCHEMA), "label", "features"
        ),
        max_examples=300,
    )
    predictions = records(
        classify_urls(
            table(spark, map(make_example, range(200)), LABELLED_SCHEMA), model
        )
    )
    assert (
        sum((row["verdict"] == "block") == row["blocked"] for row in predictions) >= 196
    )


@pytest.mark.parametrize(
    ("examples", "expected"),
    [([], ("allow", 0.5)), ([("a", True), ("b", True)], ("block", 0.75))],
)
def test_empty_or_single_class_training_set_gives_constant_prediction(
    spark, examples, expected
):
    model = fit_url_model(table(spark, examples, LABELLED_SCHEMA))
    (row,) = records(
        classify_urls(table(spark, [("http://a.test/",)], "url string"), model)
    )
    assert (row["verdict"], round(row["block_probability"], 9)) == expected
    assert records(classify_urls(table(spark, [], "url string"), model)) == []


def test_query_classifies_every_page_in_one_native_projection(spark, medium_dir):
    verdicts_df = queries.url_verdicts(spark, medium_dir)
    assert not re.search(
        "Python|Pandas|Arrow|Exchange|from_json", physical_plan(verdicts_df)
    )
    rows = records(verdicts_df)
    assert sorted((row["page_id"],) for row in rows) == sorted(
        read_rows(medium_dir, "pages", "page_id")
    )
    agrees_with_rule = [
        (row["block_probability"] > 0.5) == (row["verdict"] == "block")
        for row in rows
        if row["rule"]
    ]
    assert sum(agrees_with_rule) >= 0.95 * len(agrees_with_rule) > 0
