"""Test URL allow/block rules and the fallback classifier. All URLs are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from staylens.llm import urls
from staylens.llm.urls import ALLOW, BLOCK, UrlRule
from tests.support import make_df, records, to_sorted_tuples

LABELLED_SCHEMA = "url string, blocked boolean"
RULES = [
    UrlRule(BLOCK, "net"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
]
KEYWORDS_BY_LABEL = {
    True: ["casino", "pills", "jackpot", "adclick"],
    False: ["library", "recipes", "physics", "garden"],
}


def labelled(spark, seed, count):
    """Generate labelled URLs with a keyword in the host or path, plus seeded random noise. One in five is blocked."""
    rng, rows = random.Random(seed), []
    for i in range(count):
        noise = ["".join(rng.choices("abcdefghijklmnop", k=5)) for _ in range(2)]
        host, path = rng.sample(
            [noise[0] + rng.choice(KEYWORDS_BY_LABEL[i % 5 == 0]), noise[1]], 2
        )
        rows.append((f"https://{host}.example.org/{path}/{i}", i % 5 == 0))
    return make_df(spark, rows, LABELLED_SCHEMA)


@pytest.fixture(scope="module")
def model(spark):
    return urls.train(labelled(spark, 1, 900), max_examples=600)


def test_classifies_unseen_urls_by_ngrams(spark, model):
    rows = records(urls.classify_urls(labelled(spark, 2, 500), RULES, model))
    assert np.mean([(row["verdict"] == BLOCK) == row["blocked"] for row in rows]) > 0.98


def test_longest_matching_rule_overrides_model(spark, model):
    expected = {
        "http://casino.Example.NET/en/casino?x=/de/": (
            "casino.example.net",
            "/en/casino",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/library": ("example.net", "/EN/library", "net/", BLOCK),
        "http://badexample.net/en/#://x": ("badexample.net", "/en/", "net/", BLOCK),
        "a://example.com/de/\nÉ": ("example.com", "/de/\nÉ", "example.com/de/", BLOCK),
        "http://library.net?/": ("library.net", "", None, ALLOW),
        "http://ÉCASINO.net:80/jackpot": ("Écasino.net:80", "/jackpot", None, BLOCK),
        "example.net/casino": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    classified_df = urls.classify_urls(
        make_df(spark, [(url,) for url in expected], "url string"), RULES, model
    )
    assert {
        url: tuple(rest)
        for url, *rest in to_sorted_tuples(classified_df.drop("block_probability"))
    } == expected


def test_handles_long_duplicate_urls_and_column_name_collisions(spark, model):
    pages = make_df(
        spark, [("http://a.example/" + "é" * 200_000 + "casino",)] * 2, "url string"
    )
    first, second = records(
        urls.classify_urls(
            pages.withColumns(dict.fromkeys(["Host", "features"], F.lit("own"))),
            [],
            model,
        )
    )
    assert first == second and (first["host"], first["features"], first["verdict"]) == (
        "a.example",
        "own",
        BLOCK,
    )


def test_only_rules_block_without_valid_training_examples(spark):
    model = urls.train(
        make_df(spark, [(None, True), ("http://a.example/", None)], LABELLED_SCHEMA)
    )
    pages = make_df(
        spark, [("http://a.net/",), ("http://casino.example/",)], "url string"
    )
    assert [
        row["verdict"] for row in records(urls.classify_urls(pages, RULES, model))
    ] == [BLOCK, ALLOW]
    assert to_sorted_tuples(urls.classify_urls(pages.limit(0), RULES, model)) == []


@pytest.mark.parametrize(("blocked", "verdict"), [(True, BLOCK), (False, ALLOW)])
def test_single_class_model_always_predicts_that_class(spark, blocked, verdict):
    model = urls.train(
        make_df(spark, [("http://a.example/", blocked)], LABELLED_SCHEMA)
    )
    assert to_sorted_tuples(
        urls.classify_urls(labelled(spark, 3, 10), [], model)
        .select("verdict")
        .distinct()
    ) == [(verdict,)]
