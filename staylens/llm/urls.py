"""Classify URLs as allowed or blocked using rules, falling back to a model trained on hashed character n-grams."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.frames import ascii_lower, pack_rows, unpack_rows
from staylens.sources.workspace import materialize

ALLOW, BLOCK = "allow", "block"
NGRAM_SIZES = (3, 4, 5)
_HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """An allow or block rule matching a host and its subdomains when the URL path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The rule as results show it, such as ``example.net/en/``."""
        return self.host + self.path


def train(
    labelled_df: DataFrame,
    max_examples: int = 50_000,
    num_features: int = 1 << 16,
    reg_strength: float = 1e-4,
    url_col: str = "url",
    blocked_col: str = "blocked",
) -> PipelineModel | None:
    """Fit a logistic regression on host and path n-grams, with balanced class weights.

    Training uses at most ``max_examples`` distinct rows, sampled by URL hash. Rows with a null URL or label are
    dropped; returns None if no rows remain. If only one class is present, the model always predicts that class.
    """
    train_df = materialize(
        labelled_df.select(
            F.col(url_col).alias("url"),
            F.col(blocked_col).cast("boolean").alias("blocked"),
        )
        .dropna()
        .distinct()
        .orderBy(F.xxhash64("url"), "url", "blocked")
        .limit(max_examples)
    )
    class_counts = dict(train_df.groupBy("blocked").count().collect())
    if not class_counts:
        return None
    weight = (
        F.when(F.col("blocked"), 1 / class_counts.get(True, 1))
        .otherwise(1 / class_counts.get(False, 1))
        .alias("weight")
    )
    label = F.col("blocked").cast("double").alias("label")
    stages = [
        HashingTF(
            inputCol="grams", outputCol="counts", numFeatures=num_features, binary=True
        ),
        Normalizer(inputCol="counts", outputCol="features"),
        LogisticRegression(
            regParam=reg_strength,
            standardization=False,
            weightCol="weight",
            rawPredictionCol="",
        ),
    ]
    return Pipeline(stages=stages).fit(
        _with_ngrams(train_df).select("grams", label, weight)
    )


def classify_urls(
    pages_df: DataFrame,
    rules: Sequence[UrlRule],
    model: PipelineModel | None,
    threshold: float = 0.5,
    url_col: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, the matched ``rule`` (if any), the ``verdict`` and the model's ``block_probability``.

    The longest matching rule takes precedence, with ties broken by rule order. If no rule matches, a URL is blocked
    when its probability exceeds ``threshold``; the probability is 0 if ``model`` is None. A null URL, or one without
    ``://``, has an empty host and path. Rows are classified independently, without a shuffle, and existing columns
    with the same names as the output columns are overwritten.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict must be {ALLOW} or {BLOCK}")
    df = _with_ngrams(pack_rows(pages_df, url=F.col(url_col)))
    if model is None:
        df = df.withColumn("block_probability", F.lit(0.0))
    else:
        df = model.transform(df).withColumn(
            "block_probability", vector_to_array(F.col("probability"))[1]
        )

    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
    model_verdict = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(
        ALLOW
    )
    verdict_cols = {
        "rule": F.coalesce(
            *(F.when(_matches_rule(rule), rule.name) for rule in sorted_rules),
            F.lit(None).cast("string"),
        ),
        "verdict": F.coalesce(
            *(F.when(_matches_rule(rule), rule.verdict) for rule in sorted_rules),
            model_verdict,
        ),
    }
    return unpack_rows(
        df.withColumns(verdict_cols), "host", "path", *verdict_cols, "block_probability"
    )


def _matches_rule(rule: UrlRule) -> Column:
    host = F.col("host")
    return ((host == rule.host) | host.endswith(f".{rule.host}")) & F.col(
        "path"
    ).startswith(rule.path)


def _with_ngrams(df: DataFrame) -> DataFrame:
    """Add ``host``, ``path`` and ``grams``, their character n-grams prefixed with ``h`` (host) or ``p`` (path)."""
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_PATH_PATTERN, group)
        for group in (1, 2)
    )
    url_parts = {"host": ascii_lower(host), "path": path}

    def extract_ngrams(col_name: str) -> Column:
        padded = F.concat(F.lit("^"), col_name, F.lit("$"))
        ngrams = F.concat(
            *(
                F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{size}}}))."))
                for size in NGRAM_SIZES
            )
        )
        return F.transform(ngrams, lambda ngram: F.concat(F.lit(col_name[0]), ngram))

    return df.withColumns(url_parts).withColumn(
        "grams", F.concat(*map(extract_ngrams, url_parts))
    )
