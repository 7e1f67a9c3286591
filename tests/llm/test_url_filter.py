"""Test URL parsing, rule matching and model generalisation to held-out URLs."""

from random import Random

import numpy as np
import pytest

from ledgerlake.llm.url_filter import Rule, UrlModel, classify_urls, train_url_model
from tests.helpers import assert_same_rows, frame, get_physical_plan
from tests.llm.corpus import random_text

LABELLED_SCHEMA = "url string, blocked boolean"
RULES = [
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
]


def make_labelled_urls(rng: Random, n_urls: int) -> list[tuple[str, bool]]:
    """Generate labelled URLs, where blocked ones have a spam keyword in the host or path."""
    labelled = []
    for i in range(n_urls):
        blocked = i % 4 == 0
        topic = rng.choice(
            ["casino", "pills", "adtrack"] if blocked else ["news", "shop"]
        )
        host, path = rng.sample([random_text(rng, 1) + topic, random_text(rng, 1)], 2)
        labelled.append((f"https://{host}.example/{path}/{i}", blocked))
    return labelled


@pytest.fixture(scope="module")
def untrained(spark) -> UrlModel:
    return train_url_model(
        frame(spark, LABELLED_SCHEMA, [(None, True), ("http://a.example/", None)])
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark, untrained):
    long_path = "/" + "é" * 200_000
    expected = [
        (None, "", "", None, "allow"),
        ("example.net/en/", "", "", None, "allow"),
        (
            "HTTP://A.Example.NET/en/X?q=/#f",
            "a.example.net",
            "/en/X",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://net/", "net", "/", "net/", "block"),
        ("http://net/", "net", "/", "net/", "block"),
        ("http://a.net?to=http://b.net/", "a.net", "", None, "allow"),
        ("http://planet/", "planet", "/", None, "allow"),
        (
            "://É.example.com/de/\n1#top",
            "É.example.com",
            "/de/\n1",
            "example.com/de/",
            "block",
        ),
        ("http://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
        (f"http://a.net{long_path}", "a.net", long_path, "net/", "block"),
    ]
    pages_df = frame(
        spark, "url string, host int, Rule int", [(row[0], 1, 2) for row in expected]
    )
    classified_df = classify_urls(pages_df, untrained, RULES)
    assert_same_rows(
        classified_df.select("url", "host", "path", "rule", "verdict"), expected
    )
    assert classify_urls(pages_df.limit(0), untrained).isEmpty()


def test_model_trained_on_bounded_sample_classifies_held_out_urls(spark):
    rng = Random(11)
    model = train_url_model(
        frame(spark, LABELLED_SCHEMA, make_labelled_urls(rng, 2_000)), max_examples=300
    )
    classified_df = classify_urls(
        frame(spark, LABELLED_SCHEMA, make_labelled_urls(rng, 400)), model
    )
    assert classified_df.where("blocked != (verdict = 'block')").count() <= 4


def test_classification_uses_no_python_udf_or_shuffle(spark, untrained, capsys):
    pages_df = spark.range(3).selectExpr("'http://a.example/' || id AS url")
    plan = get_physical_plan(classify_urls(pages_df, untrained, RULES), capsys)
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Exchange"))
    assert not np.any(untrained.weights)
