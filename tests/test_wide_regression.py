"""Tests for high-dimensional logistic regression, using MLlib as the reference."""

import pickle

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.linalg import Vectors

from staylens.operators.wide_regression import ElasticNetPenalty, WideRegression

NUM_FEATURES = 12
COLUMNS = np.array([1, 4, 5, 8, 9])
SCALES = np.array([0.5, 2.0, 0.0, 1.0, 3.0])


@pytest.fixture(scope="module")
def examples(spark):
    """Return random count vectors, some all zero, with a three-class label correlated with two features."""
    rng = np.random.default_rng(1)
    counts = rng.poisson(0.5, (300, len(COLUMNS)))
    labels = np.clip(
        counts[:, 0] - counts[:, 1] + rng.integers(0, 3, len(counts)), 0, 2
    )
    vectors = (
        Vectors.sparse(NUM_FEATURES, COLUMNS[row > 0], row[row > 0]) for row in counts
    )
    return spark.createDataFrame(
        list(zip(map(float, labels), vectors, strict=True)), ["label", "counts"]
    )


@pytest.mark.parametrize(("l1_share", "tasks"), [(0.8, 6), (0.0, 1), (1.0, 1)])
def test_fit_matches_mllib_and_supports_warm_start(examples, l1_share, tasks):
    scales = np.bincount(COLUMNS, SCALES, NUM_FEATURES)
    scaled_df = ElementwiseProduct(
        scalingVec=scales, inputCol="counts", outputCol="features"
    ).transform(examples)
    mllib_model = LogisticRegression(
        family="multinomial", regParam=0.03, elasticNetParam=l1_share, tol=1e-10
    ).fit(scaled_df)

    regression = WideRegression(examples.repartition(tasks), COLUMNS, SCALES, tasks)
    penalty = ElasticNetPenalty(0.03 * l1_share, 0.03 * (1 - l1_share))
    coefficients, objective_history = regression.fit(
        np.zeros((3, len(COLUMNS) + 1)), penalty, 100, 1e-6
    )
    assert coefficients[:, :-1] == pytest.approx(
        mllib_model.coefficientMatrix.toArray()[:, COLUMNS], abs=1e-4
    )
    assert coefficients[:, -1] == pytest.approx(
        mllib_model.interceptVector.toArray(), abs=1e-4
    )
    assert objective_history[-1] == pytest.approx(
        mllib_model.summary.objectiveHistory[-1], abs=1e-9
    )
    assert regression.fit(coefficients, penalty, 0, 1e-6)[1] == pytest.approx(
        objective_history[-1:]
    )


def test_inactive_features_add_negligible_broadcast_and_collect_size_per_iteration(
    spark, monkeypatch
):
    num_features = 200_000
    rows = [
        (float(i % 3), Vectors.sparse(num_features, [i % 3 * 1000], [1]))
        for i in range(30)
    ]
    training_df = spark.createDataFrame(rows, ["label", "counts"])
    regression = WideRegression(
        training_df, np.arange(num_features), np.ones(num_features), 1
    )
    broadcast_sizes, collect_sizes = [], []
    original_broadcast = spark.sparkContext.broadcast
    original_collect = type(training_df).collect

    def record_size(sizes, value):
        sizes.append(len(pickle.dumps(value)))
        return value

    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda value: original_broadcast(record_size(broadcast_sizes, value)),
    )
    monkeypatch.setattr(
        type(training_df),
        "collect",
        lambda df: record_size(collect_sizes, original_collect(df)),
    )
    coefficients, _ = regression.fit(
        np.zeros((3, num_features + 1)), ElasticNetPenalty(0.01, 0.01), 3, 1e-6
    )
    assert coefficients[:, :-1].argmax(axis=1).tolist() == [0, 1000, 2000]
    # Skip the first broadcast: it holds the feature means and standard deviations and is sent once per fit.
    assert max(broadcast_sizes[1:]) < 1000 and max(collect_sizes) < 1000
