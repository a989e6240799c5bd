"""Tests for model training queries: output completeness, held-out accuracy and convergence."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from staylens.operators.classifier import train
from staylens.plans import classifier as queries
from staylens.plans import messages_sql
from staylens.plans.common_sql import (
    REVIEWS_CTE,
    millis_to_timestamp,
    floor_epoch_millis,
)
from staylens.plans.support import (
    load_test_reviews,
    train_default_model,
    load_training_reviews,
)
from tests import brute_force
from tests.awkward import generate_edge_case_tables
from tests.objective import Objective, fit_reference_pipeline
from tests.support import (
    UUID,
    assert_same_rows,
    make_envelope,
    make_df,
    rated,
    records,
    run_sql,
    parametrize_query,
    read_table_rows,
    to_sorted_tuples,
    write_dataset,
)


@pytest.fixture(scope="module")
def learnable_dir(spark, tmp_path_factory):
    """The edge-case dataset plus synthetic reviews in which one keyword determines the rating."""
    rng = random.Random(6)
    tables = generate_edge_case_tables(seed=6)
    keywords = {1: "awful", 2: "poor", 3: "passable", 4: "pleasant", 5: "superb"}

    def generate_reviews(count):
        ratings = rng.choices(list(keywords), k=count)
        return [
            (
                f"{keywords[rating]} room{rng.randrange(15)} view{rng.randrange(15)}",
                rating,
            )
            for rating in ratings
        ]

    test_reviews = generate_reviews(100)
    tables["train_reviews"] += [
        (1000 + i, *row) for i, row in enumerate(generate_reviews(1000))
    ]
    tables["test_reviews"] += [(1000 + i, *row) for i, row in enumerate(test_reviews)]
    tables["review_files"].append(
        (
            9,
            "clues.csv",
            "Review,Rating\n" + "".join(f"{r},{n}\n" for r, n in generate_reviews(50)),
        )
    )
    for offset, (review, _) in enumerate(test_reviews):
        tables["review_topic"].append(
            make_envelope(offset, {"review": review}, offset, partition=7)
        )
        tables["rating_topic"].append(rated(offset, offset, review, partition=7))
    return write_dataset(tmp_path_factory.mktemp("learnable"), **tables)


@pytest.fixture
def training_rows(outcome):
    return brute_force.usable(read_table_rows(outcome.folder, "train_reviews"))


@pytest.fixture
def held_out(outcome):
    return read_table_rows(outcome.folder, "test_reviews")


@pytest.fixture
def accuracy_floor(training_rows, held_out):
    """Majority-class baseline accuracy plus ten percentage points, or zero if the training set is too small."""
    rating_counts = Counter(row["rating"] for row in brute_force.usable(held_out))
    return (
        max(rating_counts.values()) / rating_counts.total() + 0.1
        if len(training_rows) >= 1000
        else 0.0
    )


@pytest.fixture
def check_ratings(held_out, accuracy_floor):
    """Return a function that checks (review, prediction) pairs for valid ratings and held-out accuracy."""
    true_ratings = {
        row["review"]: row["rating"] for row in reversed(brute_force.usable(held_out))
    }

    def check(predictions):
        assert {rating for _, rating in predictions} <= {1, 2, 3, 4, 5}
        assert (
            np.mean(
                [
                    rating == true_ratings[review]
                    for review, rating in predictions
                    if review in true_ratings
                ]
            )
            >= accuracy_floor
        )

    return check


@pytest.fixture(scope="module")
def two_reviews_dir(spark, tmp_path_factory):
    """Two synthetic reviews with the same timestamp, between two malformed records."""
    envelopes = [
        make_envelope(0, b"?", -500),
        make_envelope(1, {"review": "good"}),
        make_envelope(2, {"review": "bad"}),
    ]
    return write_dataset(
        tmp_path_factory.mktemp("two-reviews"),
        train_reviews=[(1, "good", 5), (2, "bad", 1)],
        review_topic=[*envelopes, make_envelope(9, b"?", 900)],
    )


@pytest.fixture(scope="module")
def changed_mind_dir(spark, tmp_path_factory):
    """Synthetic reviews in which later labels change the majority rating for one word."""
    return write_dataset(
        tmp_path_factory.mktemp("changed-mind"),
        train_reviews=[(1, "quiet", 5), (2, "loud", 1)],
        test_reviews=[(review_id, "quiet", 2) for review_id in range(5)],
        review_topic=[
            make_envelope(offset, {"review": text})
            for offset, text in enumerate(["quiet", "loud"] * 2)
        ],
    )


@parametrize_query(queries.classifier_training_job, "data_dir", "learnable_dir")
def test_training_metrics_match_confusion_matrix(
    outcome, training_rows, held_out, accuracy_floor
):
    rows = records(outcome.rows)
    confusion_matrix = Counter(
        {(row["rating"], row["prediction"]): row["n"] for row in rows}
    )
    assert len(rows) == len(confusion_matrix) == 25
    supports = Counter(row["rating"] for row in brute_force.usable(held_out))
    assert Counter(label for label, _ in confusion_matrix.elements()) == supports
    num_dropped = len(read_table_rows(outcome.folder, "train_reviews")) - len(
        training_rows
    )
    for row in rows:
        assert list(row.values())[3:] == pytest.approx(
            [
                len(training_rows),
                num_dropped,
                *brute_force.compute_weighted_scores(confusion_matrix),
            ]
        )
    assert rows[0]["weighted_recall"] >= accuracy_floor


@parametrize_query(queries.batch_rating_prediction, "data_dir", "learnable_dir")
def test_batch_prediction_returns_most_probable_rating(
    outcome, held_out, check_ratings
):
    reviews_by_id = {
        row["review_id"]: row for row in held_out if row["review"] is not None
    }
    rows = records(outcome.rows)
    assert sorted(row["review_id"] for row in rows) == sorted(reviews_by_id)
    for row in rows:
        assert row["rating"] == reviews_by_id[row["review_id"]]["rating"]
        assert row["prediction"] == np.argmax(row["probabilities"]) + 1
    check_ratings(
        [(reviews_by_id[row["review_id"]]["review"], row["prediction"]) for row in rows]
    )


@parametrize_query(queries.model_save_and_load, "data_dir", "learnable_dir")
def test_loaded_model_predictions_match_fitted_model(outcome, held_out, check_ratings):
    rows = to_sorted_tuples(outcome.rows)
    assert len(rows) == sum(row["review"] is not None for row in held_out)
    for _, fitted_rating, loaded_rating, fitted_confidence, loaded_confidence in rows:
        assert (fitted_rating, fitted_confidence) == (loaded_rating, loaded_confidence)
    texts_by_id = {row["review_id"]: row["review"] for row in held_out}
    check_ratings(
        [
            (texts_by_id[review_id], loaded_rating)
            for review_id, _, loaded_rating, *_ in rows
        ]
    )


@parametrize_query(queries.learned_scale_training_job, "data_dir", "learnable_dir")
def test_learned_scale_covers_all_observed_ratings(outcome, held_out):
    train_counts, test_counts = (
        Counter(
            row["rating"]
            for row in rows
            if row["review"] and row["rating"] is not None and row["rating"] >= 0
        )
        for rows in (read_table_rows(outcome.folder, "train_reviews"), held_out)
    )
    rows = to_sorted_tuples(outcome.rows)
    ratings = sorted(train_counts + test_counts)
    assert [row[:3] for row in rows] == [
        (rating, train_counts[rating], test_counts[rating]) for rating in ratings
    ]
    assert sum(row[3] for row in rows) == test_counts.total()
    assert (
        sum(row[4] for row in rows)
        >= max(test_counts.values()) + 0.1 * test_counts.total()
    )
    for _, num_train, num_test, num_predicted, num_correct, share in rows:
        assert num_correct <= min(num_test, num_predicted) and (share > 0) == (
            num_train > 0
        )
        assert share == pytest.approx(num_train / train_counts.total(), abs=0.02)


@parametrize_query(queries.classifier_coefficients, "data_dir", "learnable_dir")
def test_exported_coefficients_give_loss_within_one_percent_of_optimum(
    outcome, training_rows
):
    objective = Objective(outcome.folder, training_rows)
    weights = np.zeros((5, len(objective.buckets)))
    intercepts = np.zeros(5)
    for rating, intercept, buckets, values in to_sorted_tuples(outcome.rows):
        assert buckets == sorted(set(buckets)) and all(values)
        weights[rating - 1, np.searchsorted(objective.buckets, buckets)] = values
        intercepts[rating - 1] = intercept
    assert objective(weights * objective.deviations, intercepts) == pytest.approx(
        objective.minimum(), rel=0.01
    )


@parametrize_query(queries.classifier_loss_history, "small_data_dir")
def test_loss_decreases_from_label_entropy(outcome):
    rating_counts = Counter(
        row["rating"]
        for row in brute_force.usable(read_table_rows(outcome.folder, "train_reviews"))
    )
    priors = np.array(list(rating_counts.values())) / rating_counts.total()
    iterations, objectives, improvements, excess_losses = zip(
        *to_sorted_tuples(outcome.rows), strict=True
    )
    assert list(iterations) == list(range(len(iterations))) and len(iterations) <= 101
    assert objectives[0] == pytest.approx(-(priors * np.log(priors)).sum(), rel=1e-3)
    assert list(improvements) == [
        None,
        *(before - after for before, after in pairwise(objectives)),
    ]
    assert min(improvements[1:]) >= 0 and excess_losses[-1] == 0


@parametrize_query(queries.classifier_loss_history, "learnable_dir")
def test_loss_history_matches_reference_mllib_pipeline(spark, outcome, training_rows):
    reviews_df = make_df(
        spark,
        [(row["review"], row["rating"]) for row in training_rows],
        "review string, rating int",
    )
    expected = (
        fit_reference_pipeline(reviews_df, iterations=6)
        .stages[-1]
        .summary.objectiveHistory
    )
    assert [
        objective for _, objective, *_ in to_sorted_tuples(outcome.rows)[:7]
    ] == pytest.approx(expected)


@parametrize_query(queries.classifier_tuning, "data_dir", "learnable_dir")
def test_tuning_selects_best_candidate(outcome, training_rows, accuracy_floor):
    rows = records(outcome.rows)
    validation_size = -(-len(training_rows) // 5)
    assert [row["reg_strength"] for row in rows] == [0.0001, 0.001, 0.01]
    assert {(row["fit_rows"], row["validation_rows"]) for row in rows} == {
        (len(training_rows) - validation_size, validation_size)
    }
    best = max(rows, key=lambda row: (row["validation_f1"], row["reg_strength"]))
    assert (
        [row for row in rows if row["chosen"]]
        == [row for row in rows if row["test_accuracy"] is not None]
        == [best]
    )
    assert best["test_accuracy"] >= accuracy_floor


@parametrize_query(queries.classifier_top_terms, "data_dir", "learnable_dir")
def test_top_terms_are_ranked_by_influence(outcome, training_rows):
    term_counts = Counter(
        term for row in training_rows for term in brute_force.terms(row["review"])
    )
    ratings = sorted({row["rating"] for row in training_rows})
    rows = to_sorted_tuples(outcome.rows)
    assert [row[:2] for row in rows] == [
        (rating, rank) for rating in ratings for rank in range(1, 21)
    ]
    assert rows == sorted(rows, key=lambda row: (row[0], -row[5], row[2]))
    assert all(
        n == term_counts[term] and influence == weight * n
        for _, _, term, n, weight, influence in rows
    )


@parametrize_query(queries.classifier_top_terms, "data_dir")
def test_top_terms_are_overrepresented_in_their_rating(outcome, training_rows):
    term_counts = defaultdict(Counter)
    for row in training_rows:
        term_counts[row["rating"]].update(brute_force.terms(row["review"]))
    corpus_counts = sum(term_counts.values(), Counter())
    is_overrepresented = [
        term_counts[rating][term] / term_counts[rating].total()
        > corpus_counts[term] / corpus_counts.total()
        for rating, _, term, *_ in to_sorted_tuples(outcome.rows)
    ]
    assert np.mean(is_overrepresented) > 0.8


@parametrize_query(queries.rescore_rated_history, "data_dir", "learnable_dir")
def test_rescoring_flags_changed_ratings(outcome, check_ratings):
    history = [
        row
        for row in to_sorted_tuples(
            run_sql(outcome.folder, messages_sql.DECODE_RATED_MESSAGES)
        )
        if row[2] is not None
    ]
    rows = to_sorted_tuples(outcome.rows)
    assert [row[:3] for row in rows] == [
        (partition, offset, rating) for partition, offset, _, rating, *_ in history
    ]
    assert all(changed == (old != new) for *_, old, new, changed in rows)
    check_ratings(
        [(record[2], row[3]) for record, row in zip(history, rows, strict=True)]
    )


@parametrize_query(queries.review_scoring_job, "data_dir", "learnable_dir")
def test_streaming_scoring_matches_batch_for_all_valid_reviews(
    spark, outcome, check_ratings
):
    result = outcome.rows
    expected_sql = f"WITH {REVIEWS_CTE} SELECT review, {millis_to_timestamp(floor_epoch_millis('msg_time'))} AS sensor_time FROM reviews"
    assert_same_rows(
        result.select(["review", "sensor_time"]), run_sql(outcome.folder, expected_sql)
    )
    keys = result["msg_key"].to_pylist()
    assert len(set(keys)) == len(keys) and all(map(UUID.fullmatch, keys))
    check_ratings(to_sorted_tuples(result.select(["review", "rating"])))
    assert (
        train_default_model(spark, outcome.folder)
        .rate(outcome.result)
        .filter("rating != prediction")
        .isEmpty()
    )


@parametrize_query(queries.model_swap_on_restart, "data_dir", "learnable_dir")
def test_model_swap_scores_each_review_exactly_once(outcome, check_ratings):
    rows = to_sorted_tuples(outcome.rows)
    valid_rows = to_sorted_tuples(
        run_sql(outcome.folder, messages_sql.DECODE_REVIEW_MESSAGES)
    )
    assert [row[:3] for row in rows] == [row[:3] for row in valid_rows]
    assert {row[3] for row in rows} == {1, 2}
    assert len({row[2:] for row in rows}) == len({row[2:4] for row in rows})
    check_ratings([(row[2], row[4]) for row in rows])


@parametrize_query(queries.reviews_end_to_end_job, "small_data_dir", "learnable_dir")
def test_end_to_end_job_aggregates_all_valid_reviews_by_window(outcome):
    expected = run_sql(
        outcome.folder,
        f"""WITH {REVIEWS_CTE}
        SELECT {millis_to_timestamp("start_ms")} AS window_start, {millis_to_timestamp("start_ms + 300000")} AS window_end, count(*) AS count,
               min(size) AS min_review_length, max(size) AS max_review_length, avg(size) AS avg_review_length,
               stddev(size) AS stddev_review_length
        FROM (SELECT length(review)::INT AS size,
                     ({floor_epoch_millis("msg_time")} // 30000 - unnest(range(10))) * 30000 AS start_ms FROM reviews)
        GROUP BY start_ms""",
    )
    result = outcome.rows
    assert_same_rows(result.select(expected.column_names), expected)
    assert all(
        1 <= row["min_rating"] <= row["avg_rating"] <= row["max_rating"] <= 5
        for row in records(result)
    )


@parametrize_query(queries.model_swap_on_restart, "changed_mind_dir")
def test_each_model_version_matches_its_batch_predictions(spark, outcome):
    expected = [("quiet", 1, 5), ("loud", 1, 1), ("quiet", 2, 2), ("loud", 2, 1)]
    assert [row[2:] for row in to_sorted_tuples(outcome.rows)] == expected
    train_df = load_training_reviews(spark, outcome.folder)
    for version, reviews_df in enumerate(
        [train_df, train_df.union(load_test_reviews(spark, outcome.folder))], 1
    ):
        streamed_df = outcome.result.filter(f"model_version = {version}")
        assert (
            train(reviews_df).rate(streamed_df).filter("rating != prediction").isEmpty()
        )


@parametrize_query(queries.model_swap_on_restart, "two_reviews_dir")
def test_model_swap_occurs_between_valid_reviews(outcome):
    assert to_sorted_tuples(outcome.rows) == [(0, 1, "good", 1, 5), (0, 2, "bad", 2, 1)]


@pytest.mark.parametrize("dataset", ["small_data_dir", "learnable_dir"])
def test_live_latency_is_measured_for_every_review(spark, request, dataset):
    dataset_dir = request.getfixturevalue(dataset)
    rows = records(queries.live_scoring_latency(spark, dataset_dir))
    assert (
        sum(row["reviews"] for row in rows)
        == run_sql(dataset_dir, messages_sql.DECODE_REVIEW_MESSAGES).num_rows
    )
    assert all(
        0 < row["min_ms"] <= row["p50_ms"] <= row["p99_ms"] <= row["max_ms"] < 600_000
        for row in rows
    )
    assert spark.streams.active == []
