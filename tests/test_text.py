"""Tests for tokenization, stop word removal and TF-IDF on synthetic reviews."""

import math
import random

import pytest

from staylens.operators import text
from staylens.plans import text as queries
from staylens.plans.text_sql import STOP_WORDS
from tests import brute_force
from tests.support import make_df, get_physical_plan, to_sorted_tuples

EXAMPLES = {
    "The hotel's staff, were GREAT!": (
        "the hotel staff were great!",
        "hotel staff great!",
    ),
    "GREAT! ": ("great", "great"),
    "clean,quiet - well-kept": ("clean,quiet well-kept", "clean,quiet well-kept"),
    "it’s a 5\vstar 😍": ("it star 😍", "star 😍"),
    "not good good": ("not good good", "good good"),
    "": ("", ""),
}


def reviews(spark, *texts):
    return make_df(spark, list(enumerate(texts)), "review_id int, review string")


def test_extracts_tokens_and_terms(spark):
    actual = to_sorted_tuples(text.with_terms(reviews(spark, *EXAMPLES, None)))
    assert {
        review: (" ".join(tokens), " ".join(terms))
        for _, review, tokens, terms in actual
    } == EXAMPLES


def test_tokenizer_matches_reference_on_random_punctuation_and_whitespace(spark):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices("aS s'’.!—-\n1é", k=rng.randrange(30)))
        for _ in range(20_000)
    ]
    actual = to_sorted_tuples(text.with_tokens(reviews(spark, *texts)))
    assert [tokens for _, _, tokens in actual] == [
        brute_force.tokens(review) for review in texts
    ]


def test_long_punctuation_run_stays_in_one_token(spark):
    long_token = "wow" + "!" * 1_000_000
    assert to_sorted_tuples(
        text.with_tokens(reviews(spark, f"just {long_token}")).select("tokens")
    ) == [(["just", long_token],)]


def test_sql_stop_words_match_spark_stop_words(spark):
    assert text.build_stop_word_remover().getStopWords() == STOP_WORDS


def test_idf_weights_use_only_training_reviews(spark):
    training_df = reviews(spark, "alpha alpha", "beta", "the", "", None)
    features = to_sorted_tuples(
        text.tf_idf(
            reviews(spark, "ALPHA alpha alpha", "unseen"), training_df, "review_id"
        )
    )
    assert features[0] == pytest.approx((0, 207560, 3, 3 * math.log(5 / 2)))
    assert features[1][2:] == pytest.approx((1, math.log(5)))


@pytest.mark.parametrize("query", [queries.idf_weights, queries.top_terms_by_rating])
def test_reviews_are_tokenized_once(spark, data_dir, query):
    assert get_physical_plan(query(spark, data_dir)).count("UDF(review") == 1
