"""Batch commands for preparing labelled reviews, training the classifier and running inference."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from staylens.cli.arguments import (
    MODEL_ARG,
    MODEL_VERSION_ARG,
    OUTPUT_ARG,
    RATINGS_ARG,
    RAW_ARG,
    TABLE_ARG,
    TRAIN_ARG,
    CommandGroup,
    argument,
    topic_from_args,
)
from staylens.jobs import splitting, training
from staylens.operators.classifier import DEFAULT_TRAINING_SETTINGS, TrainingSettings
from staylens.operators.datasets import DEFAULT_RATING_SCALE as STARS
from staylens.operators.datasets import SEED, TEST_FRACTION
from staylens.operators.text import DEFAULT_FEATURE_CONFIG, FeatureConfig
from staylens.operators.tuning import REG_PARAM_GRID
from staylens.sources.dataset import spread
from staylens.sources.models import load_model
from staylens.sources.tables import read_table

command = CommandGroup()

TEST = argument("test", "folder of labelled test CSV files")
OVERWRITE = argument(
    "--overwrite", "supersede the model in an existing folder", action="store_true"
)
SPLIT = (
    argument(
        "--test-share",
        "share of the records to hold out",
        type=float,
        default=TEST_FRACTION,
    ),
    argument("--seed", "seed of the choice", type=int, default=SEED),
)


@command(
    RAW_ARG,
    OUTPUT_ARG,
    *SPLIT,
    argument(
        "--label", "keep all columns by their header names; this one is the label"
    ),
)
def split(spark: SparkSession, args: Namespace) -> None:
    """Split raw CSV files into training and test sets, and export the test reviews without labels."""
    splitting.split_dataset(
        spark, args.raw, args.output, args.test_share, args.seed, args.label
    )


@command(
    RAW_ARG,
    OUTPUT_ARG,
    *SPLIT,
    argument("--label", "the column to leave out of the export", default="rating"),
)
def split_by_header(spark: SparkSession, args: Namespace) -> None:
    """Split raw CSV files with differing schemas, matching columns by name and keeping all values as strings."""
    splitting.split_by_header(
        spark, args.raw, args.output, args.label, args.test_share, args.seed
    )


@command(
    TRAIN_ARG,
    TEST,
    MODEL_ARG,
    OVERWRITE,
    argument(
        "--reg-strength",
        "elastic-net strength",
        type=float,
        default=DEFAULT_TRAINING_SETTINGS.reg_strength,
    ),
    argument(
        "--l1-share",
        "share of the L1 penalty",
        type=float,
        default=DEFAULT_TRAINING_SETTINGS.l1_share,
    ),
    argument(
        "--max-iterations",
        "most iterations",
        type=int,
        default=DEFAULT_TRAINING_SETTINGS.max_iterations,
    ),
    argument(
        "--tolerance",
        "improvement below which fitting stops",
        type=float,
        default=DEFAULT_TRAINING_SETTINGS.tolerance,
    ),
    argument(
        "--scale",
        "the valid ratings; with none, those that occur",
        type=int,
        nargs="*",
        default=STARS,
    ),
    argument(
        "--columns",
        "the header names to read, if not the first two",
        nargs=2,
        metavar=("TEXT", "LABEL"),
    ),
    argument(
        "--language",
        "the language of the stop words",
        default=DEFAULT_FEATURE_CONFIG.language,
    ),
    argument(
        "--buckets",
        "the number of hashed features",
        type=int,
        default=DEFAULT_FEATURE_CONFIG.buckets,
    ),
)
def train(spark: SparkSession, args: Namespace) -> None:
    """Train and save the rating classifier, and report its precision, recall and F1."""
    settings = TrainingSettings(
        args.reg_strength, args.l1_share, args.max_iterations, args.tolerance
    )
    paths = (args.train, args.test, args.model)
    feature_config = FeatureConfig(args.language, args.buckets)
    print(
        training.train_classifier(
            spark,
            *paths,
            settings,
            args.overwrite,
            feature_config,
            args.scale,
            args.columns,
        )
    )


@command(
    TRAIN_ARG,
    MODEL_ARG,
    OVERWRITE,
    argument(
        "--strengths", "the candidates", type=float, nargs="+", default=REG_PARAM_GRID
    ),
)
def tune(spark: SparkSession, args: Namespace) -> None:
    """Tune the regularisation strength on a validation split of the training set, and save the best model."""
    reviews = training.read_reviews(spark, args.train)
    result = training.tune_classifier(
        reviews, args.model, args.strengths, overwrite=args.overwrite
    )
    for strength, f1 in result.validation_f1.items():
        print(
            f"strength {strength}: validation F1 {f1:.6f}",
            "(chosen)" if strength == result.chosen_strength else "",
        )


@command(
    MODEL_ARG,
    argument("texts", "table with the column review"),
    OUTPUT_ARG,
    MODEL_VERSION_ARG,
)
def predict(spark: SparkSession, args: Namespace) -> None:
    """Predict ratings and class probabilities for a table of reviews."""
    model = load_model(spark, args.model, args.model_version)
    model.rate(spread(read_table(spark, args.texts), args.texts)).write.parquet(
        args.output
    )


@command(MODEL_ARG, RATINGS_ARG, TABLE_ARG, MODEL_VERSION_ARG)
def rescore(spark: SparkSession, args: Namespace) -> None:
    """Rescore previously rated messages and flag the ratings that change."""
    model = load_model(spark, args.model, args.model_version)
    training.rescore_history(model, topic_from_args(spark, args, "ratings"), args.table)
