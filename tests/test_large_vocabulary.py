"""Tests for the training queries on a vocabulary too large for MLlib to aggregate gradients cheaply."""

import math

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression

from staylens.operators.classifier import TrainingSet, term_counts
from staylens.operators.text import NUM_BUCKETS
from staylens.plans import classifier as queries
from staylens.plans.support import load_training_reviews
from tests.support import make_envelope, rated, records, to_sorted_tuples, write_dataset

KEYWORD_BY_RATING = {1: "awful", 2: "poor", 3: "passable", 4: "pleasant", 5: "superb"}


@pytest.fixture(scope="module")
def wordy_dir(spark, tmp_path_factory):
    """Write synthetic reviews with 60,000 rare terms in total, plus one keyword each that determines the rating."""
    reviews = [
        (
            " ".join(
                [keyword, *(f"w{review_id}x{position}" for position in range(10))]
            ),
            rating,
        )
        for review_id, (rating, keyword) in enumerate(
            [*KEYWORD_BY_RATING.items(), (10, "heavenly")] * 1000
        )
    ]
    return write_dataset(
        tmp_path_factory.mktemp("wordy"),
        train_reviews=[(review_id, *row) for review_id, row in enumerate(reviews)],
        test_reviews=[
            (rating, keyword, rating) for rating, keyword in KEYWORD_BY_RATING.items()
        ],
        review_files=[
            (
                1,
                "wordy.csv",
                "Review,Rating\n"
                + "".join(f"{text},{rating}\n" for text, rating in reviews),
            )
        ],
        review_topic=[
            make_envelope(rating, {"review": keyword})
            for rating, keyword in KEYWORD_BY_RATING.items()
        ],
        rating_topic=[
            rated(rating, 0, keyword) for rating, keyword in KEYWORD_BY_RATING.items()
        ],
    )


@pytest.fixture(autouse=True)
def narrow_gradients_only(monkeypatch):
    """Fail the test if MLlib fits high-dimensional feature vectors, whose gradients are expensive to aggregate."""
    original_fit = LogisticRegression.fit

    def fit_with_size_check(estimator, train_df):
        assert train_df.first().features.size <= 32_768
        return original_fit(estimator, train_df)

    monkeypatch.setattr(LogisticRegression, "fit", fit_with_size_check)


def test_learned_scale_model_matches_class_proportions(spark, wordy_dir):
    rows = to_sorted_tuples(queries.learned_scale_training_job(spark, wordy_dir))
    assert [row[:5] for row in rows] == [
        *((rating, 1000, 1, 1, 1) for rating in KEYWORD_BY_RATING),
        (10, 1000, 0, 0, 0),
    ]
    assert [row[5] for row in rows] == pytest.approx([1 / 6] * 6, abs=1e-3)


def test_coefficients_match_mllib(spark, wordy_dir, monkeypatch):
    def to_dense_matrix(coefficients_df):
        return np.array(
            [
                np.bincount(row["buckets"], row["weights"], NUM_BUCKETS)
                for row in records(coefficients_df)
            ]
        )

    actual = to_dense_matrix(queries.classifier_coefficients(spark, wordy_dir))
    monkeypatch.undo()
    reference_model = TrainingSet(
        term_counts(load_training_reviews(spark, wordy_dir)), fewest_buckets=NUM_BUCKETS
    ).fit()
    assert (
        np.abs(actual - to_dense_matrix(reference_model.coefficients(spark))).max()
        < 0.001 * actual.max()
    )


def test_loss_decreases_from_uniform_baseline(spark, wordy_dir):
    objectives = [
        row[1]
        for row in to_sorted_tuples(queries.classifier_loss_history(spark, wordy_dir))
    ]
    assert objectives[0] == pytest.approx(math.log(len(KEYWORD_BY_RATING)))
    assert objectives == sorted(objectives, reverse=True)
    assert objectives[-1] < 0.05 and len(objectives) <= 101


def test_end_to_end_job_publishes_expected_rating_statistics(spark, wordy_dir):
    windows_df = queries.reviews_end_to_end_job(spark, wordy_dir)
    assert (
        to_sorted_tuples(
            windows_df.select("count", "min_rating", "max_rating", "avg_rating")
        )
        == [(5, 1, 5, 3)] * 10
    )


def test_both_model_versions_predict_expected_ratings(spark, wordy_dir):
    result_df = queries.model_swap_on_restart(spark, wordy_dir)
    assert to_sorted_tuples(result_df.select("rating", "review")) == list(
        KEYWORD_BY_RATING.items()
    )
    assert to_sorted_tuples(result_df.select("model_version").distinct()) == [
        (1,),
        (2,),
    ]


def test_stream_scoring_predicts_expected_ratings(spark, wordy_dir):
    assert to_sorted_tuples(
        queries.review_scoring_job(spark, wordy_dir).select("rating", "review")
    ) == list(KEYWORD_BY_RATING.items())


def test_training_job_reports_train_and_dropped_row_counts(spark, wordy_dir):
    result_df = queries.classifier_training_job(spark, wordy_dir)
    assert (
        to_sorted_tuples(result_df.select("train_rows", "dropped_rows", "weighted_f1"))
        == [(5000, 1000, 1)] * 25
    )


def test_rescoring_history_predicts_expected_ratings(spark, wordy_dir):
    result_df = queries.rescore_rated_history(spark, wordy_dir)
    assert to_sorted_tuples(result_df.select("msg_offset", "new_rating")) == [
        (rating, rating) for rating in KEYWORD_BY_RATING
    ]


def test_loaded_model_predictions_match_fitted_model(spark, wordy_dir):
    rows = to_sorted_tuples(queries.model_save_and_load(spark, wordy_dir))
    assert [row[:3] for row in rows] == [
        (rating, rating, rating) for rating in KEYWORD_BY_RATING
    ]
    assert [row[3] for row in rows] == [row[4] for row in rows]


def test_rating_keywords_are_top_terms(spark, wordy_dir):
    top_terms_df = queries.classifier_top_terms(spark, wordy_dir).filter(
        "term_rank = 1"
    )
    assert to_sorted_tuples(top_terms_df.select("rating", "term")) == list(
        KEYWORD_BY_RATING.items()
    )
