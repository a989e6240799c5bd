"""The rating classifier: elastic-net multinomial logistic regression on hashed TF-IDF features."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from threading import Lock

import numpy as np
import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import IDF, IDFModel, IndexToString
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector, SparseMatrix, Vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators import text
from staylens.operators.datasets import DEFAULT_RATING_SCALE, RatingScale, is_usable
from staylens.operators.ranking import top_n_per_group
from staylens.operators.text import DEFAULT_FEATURE_CONFIG, FeatureConfig
from staylens.operators.wide_regression import ElasticNetPenalty, WideRegression
from staylens.sources.workspace import materialize

# Capped because each class adds one entry per hash bucket to the gradient returned by every task.
MAX_CLASSES = 101
# Task size bounds, measured in non-zero feature values.
_MIN_VALUES_PER_TASK = 1_000_000
_MAX_VALUES_PER_TASK = 100_000_000
# Tree aggregation fan-in: roughly the maximum number of gradients summed by any task or by the driver.
_FAN_IN = 16
# MLlib fits an active set of buckets whose gradient reaches this fraction of the L1 penalty.
# The set has at least _MIN_BUCKETS buckets and at most twice that many.
_WARM_START_PENALTY_RATIO = 0.9
_MIN_BUCKETS = 1 << 14
_ITERATIONS_PER_SELECTION = 25
# Scoring uses a dense matrix above _MAX_SPARSE_WEIGHTS non-zero weights, unless its size would exceed _MAX_DENSE_WEIGHTS.
_MAX_SPARSE_WEIGHTS = 1 << 11
_MAX_DENSE_WEIGHTS = 1 << 22


@dataclass(frozen=True)
class TrainingSettings:
    """Elastic-net regularization parameters and optimizer stopping criteria."""

    reg_strength: float = 0.001
    l1_share: float = 0.8
    max_iterations: int = 100
    tolerance: float = 1e-6


DEFAULT_TRAINING_SETTINGS = TrainingSettings()


@dataclass(frozen=True)
class RatingModel:
    """A pipeline of built-in stages: tokenizer, stop word removal, hashing, IDF, regression and label decoding.

    ``objectives`` holds the objective history and is only populated for a model fitted in this session.
    """

    pipeline: PipelineModel
    version: int | None = None
    objectives: Sequence[float] = ()

    @property
    def classes(self) -> list[int]:
        """The ratings the model can predict, in ascending order."""
        return [int(label) for label in self.pipeline.stages[-1].getLabels()]

    def rate(self, reviews_df: DataFrame) -> DataFrame:
        """Add ``prediction`` and the class ``probabilities``, dropping rows with a null review.

        This is a narrow transformation (no shuffle) and supports streaming DataFrames.
        """
        scored_df = PipelineModel(self._scoring_stages).transform(
            reviews_df.filter(F.col("review").isNotNull())
        )
        return _select_predictions(scored_df, reviews_df.columns)

    def rate_counts(self, counts: DataFrame) -> DataFrame:
        """Like :meth:`rate`, but for rows with precomputed :func:`term_counts`."""
        return _select_predictions(
            PipelineModel(self._scoring_stages[-3:]).transform(counts), counts.columns
        )

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return one row per rating with its ``intercept``, its non-zero ``weights`` and their ``buckets``."""
        weights = self._weights()
        columns = {
            "rating": pa.array(self.classes, pa.int32()),
            "intercept": self._regression.interceptVector.toArray(),
            "buckets": pa.array(
                [np.flatnonzero(row) for row in weights], pa.list_(pa.int32())
            ),
            "weights": pa.array(
                [row[row != 0] for row in weights], pa.list_(pa.float64())
            ),
        }
        return spark.createDataFrame(pa.table(columns))

    def top_terms(self, reviews_df: DataFrame, limit: int = 20) -> DataFrame:
        """Return the terms that contribute most to each rating's linear score across ``reviews_df``.

        ``weight`` is the contribution of one occurrence, and ``influence`` is the total over all occurrences.
        """
        effective_weights = self._weights() * self._term_weights.idf.toArray()
        class_indices, buckets = np.nonzero(effective_weights)
        columns = {
            "rating": np.array(self.classes, np.int32)[class_indices],
            "bucket": buckets.astype(np.int32),
            "weight": effective_weights[class_indices, buckets],
        }
        # Safe to broadcast: at most one row per rating and bucket, regardless of the training data size.
        weights_df = F.broadcast(
            reviews_df.sparkSession.createDataFrame(pa.table(columns))
        )
        influence_df = (
            text.vocabulary(reviews_df, self.pipeline.stages[:-3])
            .withColumn("rating", F.explode(F.lit(self.classes)))
            .join(weights_df, ["rating", "bucket"], "left")
            .fillna({"weight": 0.0})
            .withColumn("influence", F.col("weight") * F.col("occurrences"))
        )
        top_terms_df = top_n_per_group(
            influence_df, ["rating"], [F.desc("influence"), "term"], "term_rank", limit
        )
        return top_terms_df.select(
            "rating", "term_rank", "term", "occurrences", "weight", "influence"
        )

    def loss_history(self, spark: SparkSession) -> DataFrame:
        """Return the training objective per iteration, starting at iteration 0.

        ``improvement`` is the decrease from the previous iteration, and ``excess_over_final`` is the
        fraction by which the objective exceeds its final value.
        """
        if not self.objectives:
            raise ValueError("a loaded model has no loss history")
        objective = np.array(self.objectives)
        columns = {
            "iteration": np.arange(len(objective), dtype=np.int32),
            "objective": objective,
            "improvement": pa.array([None, *-np.diff(objective)], pa.float64()),
            "excess_over_final": (objective - objective[-1]) / (objective[-1] or 1.0),
        }
        return spark.createDataFrame(pa.table(columns))

    @property
    def _term_weights(self) -> IDFModel:
        return self.pipeline.stages[-3]

    @property
    def _regression(self) -> LogisticRegressionModel:
        return self.pipeline.stages[-2]

    @cached_property
    def _scoring_stages(self) -> list[Transformer]:
        """The pipeline stages, with the coefficient matrix in the fastest layout for scoring.

        For each review, MLlib iterates over every weight in a sparse matrix, but only looks up the review's
        terms in a dense one. Both layouts give the same scores. Every task receives a copy of the matrix.
        """
        *feature_stages, regression, label_decoder = self.pipeline.stages
        sparse_matrix = regression._java_obj.coefficientMatrix()
        num_classes = regression.numClasses
        if (
            sparse_matrix.numActives() > _MAX_SPARSE_WEIGHTS
            and num_classes * regression.numFeatures <= _MAX_DENSE_WEIGHTS
        ):
            dense_model = _regression_from_matrix(
                regression.uid,
                sparse_matrix.toDenseRowMajor(),
                regression.interceptVector,
            )
            regression = regression._copyValues(dense_model)
        return [*feature_stages, regression, label_decoder]

    def _weights(self) -> np.ndarray:
        """Return the coefficient matrix, with one row per class and one column per bucket."""
        return self._regression.coefficientMatrix.toArray()


def _select_predictions(scored_df: DataFrame, kept: Sequence[str]) -> DataFrame:
    probabilities = vector_to_array(F.col("class_probabilities")).alias("probabilities")
    return scored_df.select(
        *kept,
        F.col("predicted_rating").cast("double").alias("prediction"),
        probabilities,
    )


def term_counts(
    reviews_df: DataFrame,
    features: FeatureConfig = DEFAULT_FEATURE_CONFIG,
    scale: RatingScale = DEFAULT_RATING_SCALE,
    kept: Sequence[str] = (),
) -> DataFrame:
    """Tokenize and hash the reviews once, and materialize ``rating``, ``term_counts`` and the ``kept`` columns.

    Invalid rows are retained with no terms and a null rating, so they can be counted without another pass.
    """
    masked_df = reviews_df.select(
        F.when(is_usable(scale), F.col("review")).otherwise("").alias("review"),
        F.when(is_usable(scale), F.col("rating")).alias("rating"),
        *kept,
    )
    return materialize(
        PipelineModel(features.stages())
        .transform(masked_df)
        .select("rating", "term_counts", *kept)
    )


class TrainingSet:
    """The valid rows of a :func:`term_counts` result, with IDF weights computed once and reused across fits.

    Classes come from ``scale``, or from the observed ratings if there is no scale. Buckets that never
    occur would get a weight of 0 anyway, so they are not passed to the optimizer.
    """

    def __init__(
        self,
        counts: DataFrame,
        features: FeatureConfig = DEFAULT_FEATURE_CONFIG,
        scale: RatingScale = DEFAULT_RATING_SCALE,
        fewest_per_task: int = _MIN_VALUES_PER_TASK,
        fewest_buckets: int = _MIN_BUCKETS,
    ) -> None:
        num_nonzeros = F.size(F.unwrap_udt("term_counts")["indices"])
        rating_stats = counts.groupBy("rating").agg(
            F.count("*").alias("rows"), F.sum(num_nonzeros).alias("size")
        )
        rating_stats = rating_stats.orderBy("rating").take(MAX_CLASSES + 2)

        self.rows_by_rating: dict[int, int] = {
            row.rating: row.rows for row in rating_stats
        }
        self.dropped_rows: int = self.rows_by_rating.pop(None, 0)
        self.rows = sum(self.rows_by_rating.values())
        self.counts = counts.filter(F.col("rating").isNotNull())
        self._classes = sorted(scale or self.rows_by_rating)
        if not self.rows:
            raise ValueError("no training row has both a review and a valid rating")
        if len(self._classes) > MAX_CLASSES:
            raise ValueError(f"a rating scale may have at most {MAX_CLASSES} values")

        # Each task returns a dense gradient on every iteration, so prefer a few large tasks.
        total_nonzeros = sum(row.size for row in rating_stats)
        num_cores = counts.sparkSession.sparkContext.defaultParallelism
        self.tasks = max(
            1,
            min(num_cores, total_nonzeros // fewest_per_task),
            total_nonzeros // _MAX_VALUES_PER_TASK,
        )
        self._has_terms = total_nonzeros > 0
        idf_model = IDF(inputCol="term_counts", outputCol="features").fit(
            self.counts.coalesce(self.tasks)
        )
        self._stages = [*features.stages(), idf_model]
        self._idf = idf_model.idf.toArray()
        self._used = (
            np.flatnonzero(idf_model.docFreq) if self._has_terms else np.zeros(1, int)
        )
        # MLlib's gradient size also grows with the number of classes, so shrink the active set proportionally.
        self._fewest_buckets = min(
            fewest_buckets,
            math.ceil(fewest_buckets * len(DEFAULT_RATING_SCALE) / len(self._classes)),
        )
        self._most_buckets = 2 * self._fewest_buckets
        self._wide: WideRegression | None = None
        self._packing = Lock()

    @classmethod
    def of(
        cls,
        reviews_df: DataFrame,
        features: FeatureConfig = DEFAULT_FEATURE_CONFIG,
        scale: RatingScale = DEFAULT_RATING_SCALE,
    ) -> TrainingSet:
        """Build a training set from a DataFrame with ``review`` and ``rating`` columns."""
        return cls(term_counts(reviews_df, features, scale), features, scale)

    def fit(
        self, settings: TrainingSettings = DEFAULT_TRAINING_SETTINGS
    ) -> RatingModel:
        """Fit the regression and return it in a pipeline with its feature stages.

        MLlib collects a gradient for every input bucket on each iteration, so its input is kept small. The L1
        penalty keeps a bucket's weights at 0 unless the loss gradient exceeds the penalty. If the corpus is small
        and few buckets exceed it, MLlib fits only an active set of the buckets with the largest gradients. The
        set is periodically reselected from all buckets, until the fit converges and no excluded bucket exceeds
        the penalty. Otherwise :class:`WideRegression` minimizes the same objective over all used buckets.
        """
        remaining_iterations = settings.max_iterations if self._has_terms else 0
        l1_penalty = settings.reg_strength * settings.l1_share
        active_buckets = self._first_buckets(l1_penalty)
        model = None
        while True:
            uses_all_buckets = len(active_buckets) == len(self._used)
            iteration_limit = (
                remaining_iterations
                if uses_all_buckets
                else min(remaining_iterations, _ITERATIONS_PER_SELECTION)
            )
            model, num_iterations = self._optimize(
                active_buckets, replace(settings, max_iterations=iteration_limit), model
            )
            remaining_iterations -= max(num_iterations, 1)
            if uses_all_buckets or remaining_iterations <= 0:
                return model
            gradients = self._slopes(model.rate_counts(self.counts))
            if (
                num_iterations < iteration_limit
                and np.delete(gradients, active_buckets).max() <= l1_penalty
            ):
                return model
            active_buckets = np.union1d(
                self._steepest(gradients, l1_penalty),
                np.flatnonzero(model._weights().any(axis=0)),
            )
            if len(active_buckets) > self._most_buckets:
                active_buckets = self._used

    def _first_buckets(self, l1_penalty: float) -> np.ndarray:
        """Select the initial active set by gradient at zero weights, or all used buckets if screening would not help."""
        # Each selection takes three extra passes over the counts, which outweighs the savings on a large corpus.
        if len(self._used) <= self._most_buckets or self.tasks > 1:
            return self._used
        class_priors = [
            self.rows_by_rating.get(rating, 0) / self.rows for rating in self._classes
        ]
        candidates = self._steepest(
            self._slopes(self.counts.withColumn("probabilities", F.lit(class_priors))),
            l1_penalty,
        )
        return (
            candidates
            if len(candidates) <= self._most_buckets
            and 2 * len(candidates) < len(self._used)
            else self._used
        )

    def _steepest(self, gradients: np.ndarray, l1_penalty: float) -> np.ndarray:
        """Return the used buckets with a gradient near or above ``l1_penalty``, sorted by index.

        If fewer than ``_fewest_buckets`` qualify, return that many buckets with the largest gradients.
        """
        num_buckets = max(
            self._fewest_buckets,
            np.count_nonzero(
                gradients[self._used] >= _WARM_START_PENALTY_RATIO * l1_penalty
            ),
        )
        return np.sort(
            self._used[np.argsort(-gradients[self._used], kind="stable")[:num_buckets]]
        )

    def _slopes(self, scored_df: DataFrame) -> np.ndarray:
        """Return each bucket's maximum absolute gradient of the mean log loss with respect to its standardized weights.

        ``scored_df`` holds the term counts and their ``probabilities``. Standardization cancels out the IDF weights.
        """
        residuals = [
            F.col("probabilities")[class_index]
            - (F.col("rating") == rating).cast("double")
            for class_index, rating in enumerate(self._classes)
        ]
        vector = F.unwrap_udt("term_counts")
        count = F.col("count")
        entry = F.inline(F.arrays_zip(vector["indices"], vector["values"])).alias(
            "bucket", "count"
        )
        max_gradient = (
            F.array_max(
                F.array(*(F.abs(F.sum(count * residual)) for residual in residuals))
            )
            / self.rows
        )
        sum_squared_deviations = F.sum(count * count) - F.sum(count) ** 2 / self.rows
        scaled_gradient = F.when(
            sum_squared_deviations > 0,
            max_gradient * F.sqrt((self.rows - 1) / sum_squared_deviations),
        ).otherwise(0.0)
        # Safe to collect: one value per bucket, regardless of the number of reviews.
        gradient_table = (
            scored_df.select("rating", "probabilities", entry)
            .groupBy("bucket")
            .agg(scaled_gradient.alias("slope"))
            .toArrow()
        )
        gradients = np.zeros(len(self._idf))
        gradients[gradient_table["bucket"].to_numpy()] = gradient_table[
            "slope"
        ].to_numpy()
        return gradients

    def _optimize(
        self,
        buckets: np.ndarray,
        settings: TrainingSettings,
        warm_start: RatingModel | None,
    ) -> tuple[RatingModel, int]:
        """Fit the weights of ``buckets``, resuming from ``warm_start`` if given. Return the model and iteration count."""
        solver = (
            self._regress_narrow
            if len(buckets) <= self._most_buckets
            else self._regress_wide
        )
        weights, intercepts, (initial_loss, *losses) = solver(
            buckets, settings, warm_start
        )
        labels = [str(rating) for rating in self._classes]
        label_decoder = IndexToString(
            inputCol="predicted_class", outputCol="predicted_rating", labels=labels
        )
        pipeline = PipelineModel(
            [
                *self._stages,
                self._over_all_buckets(weights, intercepts, buckets),
                label_decoder,
            ]
        )
        return RatingModel(
            pipeline,
            objectives=(
                *(warm_start.objectives if warm_start else [initial_loss]),
                *losses,
            ),
        ), len(losses)

    def _regress_narrow(
        self,
        buckets: np.ndarray,
        settings: TrainingSettings,
        warm_start: RatingModel | None,
    ) -> tuple[np.ndarray, Vector, list[float]]:
        """Fit a small set of buckets with MLlib, and return the weights, intercepts and objective history."""
        regression = LogisticRegression(
            family="multinomial",
            fitIntercept=True,
            regParam=settings.reg_strength,
            elasticNetParam=settings.l1_share,
            maxIter=settings.max_iterations,
            tol=settings.tolerance,
            aggregationDepth=max(2, math.ceil(math.log(self.tasks, _FAN_IN))),
        )
        if warm_start:
            initial_model = _regression_from_weights(
                regression.uid,
                warm_start._weights()[:, buckets],
                warm_start._regression.interceptVector,
            )
            # PySpark does not expose this setter.
            regression._java_obj.setInitialModel(initial_model._java_obj)
        model = regression.fit(self._examples(buckets))
        return (
            model.coefficientMatrix.toArray(),
            model.interceptVector,
            model.summary.objectiveHistory,
        )

    def _regress_wide(
        self,
        buckets: np.ndarray,
        settings: TrainingSettings,
        warm_start: RatingModel | None,
    ) -> tuple[np.ndarray, Vector, list[float]]:
        """Fit all used buckets with :class:`WideRegression`, using the same initialization as :meth:`_regress_narrow`."""
        if warm_start:
            initial_coefficients = np.column_stack(
                [
                    warm_start._weights()[:, buckets],
                    warm_start._regression.interceptVector.toArray(),
                ]
            )
        else:
            initial_coefficients = np.zeros((len(self._classes), len(buckets) + 1))
            initial_coefficients[:, -1] = np.log1p(
                [self.rows_by_rating.get(rating, 0) for rating in self._classes]
            )
        penalty = ElasticNetPenalty(
            settings.reg_strength * settings.l1_share,
            settings.reg_strength * (1 - settings.l1_share),
        )
        with self._packing:
            if self._wide is None:
                examples_df = self.counts.select(
                    self._label(), F.col("term_counts").alias("counts")
                )
                self._wide = WideRegression(
                    examples_df, buckets, self._idf[buckets], self.tasks
                )
        coefficients, objectives = self._wide.fit(
            initial_coefficients, penalty, settings.max_iterations, settings.tolerance
        )
        return (
            coefficients[:, :-1],
            DenseVector(coefficients[:, -1].tolist()),
            objectives,
        )

    def _label(self) -> Column:
        """Return the row's zero-based class index."""
        return (F.array_position(F.lit(self._classes), F.col("rating")) - 1.0).alias(
            "label"
        )

    def _examples(self, active_buckets: np.ndarray) -> DataFrame:
        """Return each row's class index as ``label`` and its TF-IDF vector over ``active_buckets`` as ``features``."""
        idf = self._idf[active_buckets]
        num_buckets = len(self._idf)

        def compute_tfidf(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            bucket_to_index = np.full(num_buckets, -1, np.int32)
            bucket_to_index[active_buckets] = np.arange(len(active_buckets))
            for batch in batches:
                vector_type, _, buckets, counts = batch["features"].flatten()
                indices = bucket_to_index[buckets.values.to_numpy()]
                active_positions = np.flatnonzero(indices >= 0)
                indices = indices[active_positions]
                offsets = np.searchsorted(
                    active_positions, buckets.offsets.to_numpy()
                ).astype(np.int32)
                fields = [
                    vector_type,
                    pa.array(np.full(len(batch), len(active_buckets), np.int32)),
                    pa.ListArray.from_arrays(offsets, indices),
                    pa.ListArray.from_arrays(
                        offsets,
                        counts.values.to_numpy()[active_positions] * idf[indices],
                    ),
                ]
                yield batch.set_column(
                    1,
                    "features",
                    pa.StructArray.from_arrays(fields, batch["features"].type.names),
                )

        df = self.counts.coalesce(self.tasks).select(
            self._label(), F.col("term_counts").alias("features")
        )
        label_metadata = {
            "ml_attr": {"type": "nominal", "num_vals": len(self._classes)}
        }
        return (
            df.mapInArrow(compute_tfidf, df.schema)
            .withMetadata("label", label_metadata)
            .withMetadata("features", {})
        )

    def _over_all_buckets(
        self, fitted_weights: np.ndarray, intercepts: Vector, buckets: np.ndarray
    ) -> LogisticRegressionModel:
        """Build a model with ``fitted_weights`` mapped back to the full bucket space, so scoring needs no reindexing."""
        weights = np.zeros((len(self._classes), len(self._idf)))
        weights[:, buckets] = fitted_weights
        model = _regression_from_weights(
            LogisticRegression().uid, weights, intercepts
        ).setRawPredictionCol("")
        return model.setProbabilityCol("class_probabilities").setPredictionCol(
            "predicted_class"
        )


def _regression_from_weights(
    uid: str, weights: np.ndarray, intercepts: Vector
) -> LogisticRegressionModel:
    """Build a logistic regression model from one row of ``weights`` and one intercept per class."""
    row_indices, col_indices = np.nonzero(weights)
    # Use CSR layout: with CSC, MLlib would iterate over every bucket for every review.
    row_pointers = np.searchsorted(row_indices, np.arange(len(weights) + 1))
    matrix = SparseMatrix(
        *weights.shape,
        row_pointers,
        col_indices,
        weights[row_indices, col_indices],
        isTransposed=True,
    )
    return _regression_from_matrix(uid, matrix, intercepts)


def _regression_from_matrix(
    uid: str, matrix: SparseMatrix | JavaObject, intercepts: Vector
) -> LogisticRegressionModel:
    # PySpark has no public API for constructing this model from existing weights.
    java_model = LogisticRegressionModel._new_java_obj(
        "org.apache.spark.ml.classification.LogisticRegressionModel",
        uid,
        matrix,
        intercepts,
        len(intercepts),
        True,
    )
    return LogisticRegressionModel._from_java(java_model)


def train(
    reviews_df: DataFrame, settings: TrainingSettings = DEFAULT_TRAINING_SETTINGS
) -> RatingModel:
    """Fit the classifier on the valid rows of ``reviews_df``."""
    return TrainingSet.of(reviews_df).fit(settings)
