"""Grid search for the classifier's regularisation strength, using a validation split of the training reviews."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from staylens.concurrency import run_in_parallel
from staylens.operators.classifier import (
    DEFAULT_TRAINING_SETTINGS,
    RatingModel,
    TrainingSet,
    TrainingSettings,
    term_counts,
)
from staylens.operators.datasets import SEED, TEST_FRACTION, is_usable, split_exact
from staylens.operators.evaluation import (
    compute_confusion_matrix,
    compute_weighted_metrics,
)

REG_PARAM_GRID = (0.0001, 0.001, 0.01)


@dataclass(frozen=True)
class TuningResult:
    """The validation F1 per regularisation strength, the best strength, and its model refitted on all rows."""

    fit_rows: int
    validation_rows: int
    validation_f1: dict[float, float]
    chosen_strength: float
    model: RatingModel


def evaluate_model(model: RatingModel, labelled_df: DataFrame) -> Row:
    """Evaluate the model on the usable rows of ``labelled_df`` with :func:`compute_weighted_metrics`."""
    return compute_weighted_metrics(
        compute_confusion_matrix(model.rate(labelled_df.filter(is_usable())))
    ).first()


def tune_reg_param(
    reviews: DataFrame,
    reg_params: Sequence[float] = REG_PARAM_GRID,
    settings: TrainingSettings = DEFAULT_TRAINING_SETTINGS,
    validation_fraction: float = TEST_FRACTION,
    seed: int = SEED,
    key: str | None = None,
) -> TuningResult:
    """Select the strength with the best weighted F1 on one validation split; ties go to the largest value.

    Each review is tokenized once. Candidates are fitted concurrently to keep the cluster busy during
    each optimizer's driver-side step. ``key`` optionally names a unique key column.
    """
    features = term_counts(
        split_exact(reviews.filter(is_usable()), validation_fraction, seed, key),
        kept=["split"],
    )
    train_set = TrainingSet(features.filter(F.col("split") == "train"))
    validation_df = features.filter(F.col("split") == "test")

    def fit_and_score(reg_param: float) -> float:
        model = train_set.fit(replace(settings, reg_strength=reg_param))
        return (
            compute_weighted_metrics(
                compute_confusion_matrix(model.rate_counts(validation_df))
            )
            .first()
            .weighted_f1
        )

    scores = dict(
        zip(
            reg_params,
            run_in_parallel(reviews.sparkSession, fit_and_score, reg_params),
            strict=True,
        )
    )
    best_reg_param = max(scores, key=lambda reg_param: (scores[reg_param], reg_param))
    full_set = TrainingSet(features)
    model = full_set.fit(replace(settings, reg_strength=best_reg_param))
    return TuningResult(
        train_set.rows, full_set.rows - train_set.rows, scores, best_reg_param, model
    )
