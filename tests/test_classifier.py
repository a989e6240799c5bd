"""Test classifier training, persistence and evaluation on a toy corpus."""

import json
from pathlib import Path

import pytest
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseMatrix, SparseMatrix
from pyspark.sql import functions as F

from staylens.jobs.training import train_classifier
from staylens.operators import evaluation
from staylens.operators.classifier import (
    TrainingSet,
    TrainingSettings,
    term_counts,
    train,
)
from staylens.operators.text import FeatureConfig
from staylens.sources.models import load_model, save_model
from tests.objective import fit_reference_pipeline
from tests.support import assert_same_rows, make_df, records, to_sorted_tuples

LABELLED_SCHEMA = "review string, rating int"
# Synthetic corpus in which a single word determines each rating. Rating 3 does not occur.
TOY_REVIEWS = [
    (f"{word} room {filler}", rating)
    for rating, word in {1: "awful", 2: "poor", 4: "good", 5: "superb"}.items()
    for filler in ("", "view", "bed bed")
]
INVALID_REVIEWS = [(None, 5), ("", 1), ("awful", None), ("awful", 0), ("awful", 10)]


@pytest.fixture(scope="module")
def toy(spark):
    return make_df(spark, TOY_REVIEWS, LABELLED_SCHEMA)


@pytest.fixture(scope="module")
def toy_model(spark):
    return train(make_df(spark, TOY_REVIEWS + INVALID_REVIEWS, LABELLED_SCHEMA))


def test_fits_separable_corpus_exactly(toy_model, toy):
    for row in records(toy_model.rate(toy)):
        assert row["prediction"] == row["rating"]
        assert len(row["probabilities"]) == 5
        assert sum(row["probabilities"]) == pytest.approx(1)


def test_scoring_ignores_case_keeps_empty_strings_and_drops_nulls(spark, toy_model):
    reviews = make_df(
        spark, [("Good Bed",), ("good BED",), ("",), (None,)], "review string"
    )
    probabilities = dict(
        to_sorted_tuples(toy_model.rate(reviews).select("review", "probabilities"))
    )
    assert set(probabilities) == {"Good Bed", "good BED", ""}
    assert probabilities["Good Bed"] == probabilities["good BED"]


@pytest.mark.parametrize(
    ("fewest_per_task", "tasks"), [(1000, 1), (1, 4)], ids=["one task", "several tasks"]
)
def test_model_matches_reference_mllib_pipeline(toy, fewest_per_task, tasks):
    reference_model = fit_reference_pipeline(toy, iterations=3)
    training_set = TrainingSet(
        term_counts(toy.repartition(6)), fewest_per_task=fewest_per_task
    )
    model = training_set.fit(TrainingSettings(max_iterations=3))
    assert training_set.tasks == tasks
    assert_same_rows(
        model.rate(toy).select("review", F.posexplode("probabilities")),
        reference_model.transform(toy).select(
            "review", F.posexplode(vector_to_array(F.col("probability")))
        ),
    )


@pytest.mark.parametrize(
    "rows",
    [[("fine", 4)], [("the", 2), ("the", 4), ("the", 4)]],
    ids=["one row", "no terms"],
)
def test_training_without_signal_predicts_majority_class(spark, toy, rows):
    assert to_sorted_tuples(
        train(make_df(spark, rows, LABELLED_SCHEMA))
        .rate(toy)
        .select("prediction")
        .distinct()
    ) == [(4.0,)]


def test_training_without_valid_rows_raises(spark):
    with pytest.raises(ValueError, match="no training row"):
        train(make_df(spark, INVALID_REVIEWS, LABELLED_SCHEMA))


def test_saving_new_model_version_requires_overwrite(spark, toy, toy_model, tmp_path):
    path = str(tmp_path / "model")
    with pytest.raises(FileNotFoundError, match="no rating model"):
        load_model(spark, path)
    assert save_model(spark, toy_model, path) == 1
    with pytest.raises(FileExistsError):
        save_model(spark, toy_model, path)
    assert (
        save_model(
            spark,
            train(toy.withColumn("rating", 6 - F.col("rating"))),
            path,
            overwrite=True,
        )
        == 2
    )

    assert all(
        row["prediction"] == 6 - row["rating"]
        for row in records(load_model(spark, path).rate(toy))
    )
    assert to_sorted_tuples(
        load_model(spark, path, version=1).rate(toy)
    ) == to_sorted_tuples(toy_model.rate(toy))
    with pytest.raises(FileNotFoundError, match="no version 3"):
        load_model(spark, path, version=3)


def test_saved_model_contains_only_built_in_stages(spark, toy_model, tmp_path):
    save_model(spark, toy_model, str(tmp_path / "model"))
    class_names = [
        json.loads(file.read_text())["class"]
        for file in sorted(Path(tmp_path).glob("**/metadata/part-*"))
    ]
    assert [name.removeprefix("org.apache.spark.ml.") for name in class_names] == [
        "PipelineModel",
        *(
            "feature.RegexTokenizer",
            "feature.StopWordsRemover",
            "feature.HashingTF",
            "feature.IDFModel",
        ),
        *("classification.LogisticRegressionModel", "feature.IndexToString"),
    ]


def test_scale_columns_language_and_buckets_are_configurable(spark, tmp_path):
    lines = [
        "1,0,aber schlecht",
        "2,10,aber toll",
        "3,10,toll",
        "4,7,ganz gut",
        "5,-1,toll",
        "6,n/a,gut",
    ]
    for name, extra_lines in (("train", []), ("test", ["7,3,toll"])):
        (tmp_path / f"{name}.csv").write_text(
            "\n".join(["Nr,Punkte,Text", *lines, *extra_lines])
        )
    paths = (f"{tmp_path}/{name}" for name in ("train.csv", "test.csv", "model"))
    report = train_classifier(
        spark,
        *paths,
        features=FeatureConfig("german", 64),
        scale=None,
        columns=["text", "Punkte"],
    )
    assert (report.train_rows, report.dropped_rows, report.weighted_recall) == (
        4,
        2,
        0.8,
    )
    by_rating = to_sorted_tuples(report.by_rating)
    assert [row[:5] for row in by_rating] == [
        (0, 1, 1, 1, 1),
        (3, 0, 1, 0, 0),
        (7, 1, 1, 1, 1),
        (10, 2, 2, 3, 2),
    ]
    assert [row[5] for row in by_rating] == pytest.approx(
        [0.25, 0, 0.25, 0.5], abs=0.01
    )

    model = load_model(spark, f"{tmp_path}/model")
    assert (model.classes, model.pipeline.stages[2].getNumFeatures()) == (
        [0, 7, 10],
        64,
    )
    terms = model.top_terms(make_df(spark, [("aber toll", 10)], LABELLED_SCHEMA))
    assert to_sorted_tuples(terms.filter("weight > 0").select("rating", "term")) == [
        (10, "toll")
    ]


def test_inferred_scale_allows_single_class_but_rejects_too_many(spark, toy):
    model = TrainingSet.of(toy.withColumn("rating", F.lit(9)), scale=None).fit()
    assert to_sorted_tuples(
        model.rate(toy).select("prediction", "probabilities").distinct()
    ) == [(9, [1])]
    with pytest.raises(ValueError, match="at most"):
        TrainingSet.of(
            make_df(
                spark, [("fine", rating) for rating in range(200)], LABELLED_SCHEMA
            ),
            scale=None,
        )


def test_weighted_metrics_match_mllib(spark):
    predictions = make_df(
        spark,
        [(1, 1.0), (1, 2.0), (2, 2.0), (2, 2.0), (3, 2.0), (3, 4.0)],
        "rating int, prediction double",
    )
    evaluator = MulticlassClassificationEvaluator(labelCol="rating")
    expected = [
        evaluator.setMetricName(name).evaluate(predictions)
        for name in ("weightedPrecision", "weightedRecall", "f1")
    ]
    assert tuple(
        evaluation.compute_weighted_metrics(
            evaluation.compute_confusion_matrix(predictions)
        ).first()
    ) == pytest.approx((6, *expected))


@pytest.fixture(scope="module")
def wordy_counts(spark):
    """Return term counts for synthetic reviews with 40,000 rare words. 'hardly' is uninformative alone but negates 'good'."""
    templates = [
        *[("good", 5)] * 3,
        ("hardly good", 5),
        ("hardly good", 1),
        *[("", 1)] * 3,
    ] * 250
    rows = [
        (" ".join([phrase, *(f"w{i}x{position}" for position in range(20))]), rating)
        for i, (phrase, rating) in enumerate(templates)
    ]
    return term_counts(make_df(spark, rows, LABELLED_SCHEMA))


@pytest.fixture
def regressions(monkeypatch):
    """Record every logistic regression model that MLlib fits during the test."""
    fitted_models = []
    original_fit = LogisticRegression.fit

    def spy_fit(estimator, df):
        fitted_models.append(original_fit(estimator, df))
        return fitted_models[-1]

    monkeypatch.setattr(LogisticRegression, "fit", spy_fit)
    return fitted_models


def test_pruning_inactive_buckets_reaches_same_optimum(
    spark, wordy_counts, regressions
):
    settings = TrainingSettings(reg_strength=0.05)
    model = TrainingSet(wordy_counts, scale=None).fit(settings)
    assert max(regression.numFeatures for regression in regressions) < 17_000

    full_model = TrainingSet(
        wordy_counts, scale=None, fewest_buckets=FeatureConfig().buckets
    ).fit(settings)
    assert regressions[-1].numFeatures > 35_000
    for actual, expected in zip(
        records(model.coefficients(spark)),
        records(full_model.coefficients(spark)),
        strict=True,
    ):
        assert actual["buckets"] == expected["buckets"] and len(actual["buckets"]) == 2
        assert actual["weights"] == pytest.approx(expected["weights"], rel=1e-3)
    assert model.objectives[0] == pytest.approx(full_model.objectives[0])
    assert model.objectives[-1] == pytest.approx(full_model.objectives[-1])
    assert list(model.objectives) == sorted(model.objectives, reverse=True)


def test_saved_coefficients_are_row_major_so_scoring_skips_empty_buckets(
    spark, toy_model, tmp_path
):
    save_model(spark, toy_model, str(tmp_path / "model"))
    weights = (
        load_model(spark, str(tmp_path / "model")).pipeline.stages[-2].coefficientMatrix
    )
    assert weights.isTransposed and len(weights.colPtrs) == len(toy_model.classes) + 1


def test_weak_regularization_reaches_optimum_without_mllib_fit(
    wordy_counts, regressions
):
    settings = TrainingSettings(reg_strength=0.0001)
    model = TrainingSet(wordy_counts, scale=None).fit(settings)
    assert not regressions

    full_model = TrainingSet(
        wordy_counts, scale=None, fewest_buckets=FeatureConfig().buckets
    ).fit(settings)
    assert regressions[-1].numFeatures > 35_000
    assert model.objectives[0] == pytest.approx(full_model.objectives[0])
    assert model.objectives[-1] == pytest.approx(full_model.objectives[-1], abs=1e-5)


def test_many_classes_reach_optimum_with_bounded_mllib_gradient_size(
    spark, regressions
):
    # Synthetic reviews rated from 0 to 20, with 210 rare words.
    counts = term_counts(
        make_df(
            spark, [(f"clue{n % 21} w{n}", n % 21) for n in range(210)], LABELLED_SCHEMA
        ),
        scale=None,
    )
    settings = TrainingSettings(reg_strength=0.05)
    model = TrainingSet(counts, scale=None, fewest_buckets=128).fit(settings)
    assert all(
        regression.numClasses * regression.numFeatures <= 5 * 256
        for regression in regressions
    )

    full_model = TrainingSet(counts, scale=None).fit(settings)
    assert regressions[-1].numClasses * regressions[-1].numFeatures > 4000
    assert model.classes == list(range(21))
    assert model.objectives[-1] == pytest.approx(full_model.objectives[-1], abs=1e-5)


def test_large_model_scores_with_dense_matrix_and_matches_sparse(
    spark, wordy_counts, tmp_path, monkeypatch
):
    fitted_model = TrainingSet(wordy_counts, scale=None).fit(
        TrainingSettings(reg_strength=0.0001, max_iterations=2)
    )
    save_model(spark, fitted_model, str(tmp_path / "model"))
    # Synthetic reviews containing some of the rare words seen in training.
    reviews = make_df(
        spark,
        [("",), *((f"good w{n}x1 w{n}x1 w{2 * n}x3",) for n in range(30))],
        "review string",
    )
    matrix_types = []
    original_transform = LogisticRegressionModel.transform

    def spy_transform(regression, df):
        matrix_types.append(type(regression.coefficientMatrix))
        return original_transform(regression, df)

    monkeypatch.setattr(LogisticRegressionModel, "transform", spy_transform)
    prediction_cols = F.col("predicted_rating").cast("double"), vector_to_array(
        F.col("class_probabilities")
    )
    expected = to_sorted_tuples(
        fitted_model.pipeline.transform(reviews).select("review", *prediction_cols)
    )
    for model in (fitted_model, load_model(spark, str(tmp_path / "model"))):
        assert to_sorted_tuples(model.rate(reviews)) == expected
    assert matrix_types == [SparseMatrix, DenseMatrix, DenseMatrix]
