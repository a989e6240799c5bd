"""Versioned storage for rating models. A model directory contains one subdirectory per version."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from staylens.operators.classifier import RatingModel
from staylens.sources.commits import CommitFolder


def require_new_model_path(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` exists. Jobs call this before training to fail fast."""
    if CommitFolder(spark, path).files.exists(path):
        raise FileExistsError(
            f"{path} exists; ask for overwriting to supersede the model in it"
        )


def save_model(
    spark: SparkSession, model: RatingModel, path: str, overwrite: bool = False
) -> int:
    """Save the full pipeline (text settings, term weights, regression and classes) and return its version number.

    Raises ``FileExistsError`` if ``path`` exists, unless ``overwrite`` is set. In that case the new model
    atomically supersedes the old one, which is retained so that a deployment can be rolled back.
    """
    if not overwrite:
        require_new_model_path(spark, path)
    return (
        CommitFolder(spark, path)
        .commit(lambda staging_path, _: model.pipeline.save(staging_path))
        .number
    )


def load_model(
    spark: SparkSession, path: str, version: int | None = None
) -> RatingModel:
    """Load the given model version, defaulting to the latest."""
    model_folder = CommitFolder(spark, path)
    latest_commit = model_folder.latest()
    if latest_commit is None:
        raise FileNotFoundError(f"there is no rating model at {path}; train one first")
    if version is None:
        version = latest_commit.number
    if not 1 <= version <= latest_commit.number:
        raise FileNotFoundError(
            f"the model at {path} has versions 1 to {latest_commit.number}, but no version {version}"
        )
    return RatingModel(PipelineModel.load(model_folder.path_of(version)), version)
