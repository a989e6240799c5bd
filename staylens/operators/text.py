"""Text feature extraction: tokenization, stop word removal and hashed TF-IDF.

The reports in this module use the same MLlib stages as the classifier, so they reflect the model's
actual input features. Rows with a null review are dropped throughout.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import HashingTF, RegexTokenizer, StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.operators.datasets import DEFAULT_RATING_SCALE, has_valid_rating
from staylens.operators.ranking import top_n_per_group
from staylens.sources.workspace import materialize

# Tokens are split on whitespace, along with any adjacent punctuation and a preceding possessive suffix.
PUNCTUATION_PATTERN = "[,!?\"'`:;.—-”]"
TOKEN_SEPARATOR_PATTERN = rf"(?:['’]s)?{PUNCTUATION_PATTERN}*\s+{PUNCTUATION_PATTERN}*"
MIN_TOKEN_LENGTH = 2
DEFAULT_LANGUAGE = "english"
NUM_BUCKETS = 1 << 18

FREQUENT_TERM_MIN_SUPPORT = 0.005
FREQUENT_TERM_MAX_ERROR = 0.001

# A separator never starts at a letter or inside a punctuation run. Rejecting those positions first
# cuts runtime by a quarter and avoids quadratic backtracking on long punctuation runs.
_FAST_FAIL_LOOKAHEAD = (
    rf"(?![a-z]|(?<={PUNCTUATION_PATTERN}){PUNCTUATION_PATTERN}{{2}})"
)


def build_tokenizer() -> Transformer:
    """Build the stage that splits ``review`` into lowercase ``tokens``."""
    pattern = _FAST_FAIL_LOOKAHEAD + TOKEN_SEPARATOR_PATTERN
    return RegexTokenizer(
        inputCol="review",
        outputCol="tokens",
        pattern=pattern,
        minTokenLength=MIN_TOKEN_LENGTH,
    )


def build_stop_word_remover(language: str = DEFAULT_LANGUAGE) -> Transformer:
    """Build the stage that drops Spark's default stop words from already lowercased ``tokens``, producing ``terms``."""
    stop_words = StopWordsRemover.loadDefaultStopWords(language)
    return StopWordsRemover(
        inputCol="tokens", outputCol="terms", stopWords=stop_words, caseSensitive=True
    )


def build_term_hasher(num_buckets: int = NUM_BUCKETS) -> Transformer:
    """Build the stage that hashes ``terms`` into ``term_counts``, a sparse vector indexed by bucket."""
    return HashingTF(inputCol="terms", outputCol="term_counts", numFeatures=num_buckets)


@dataclass(frozen=True)
class FeatureConfig:
    """Feature extraction settings: the stop word language and the number of hash buckets."""

    language: str = DEFAULT_LANGUAGE
    buckets: int = NUM_BUCKETS

    def stages(self) -> list[Transformer]:
        """Return the pipeline stages that transform ``review`` into ``term_counts``."""
        return [
            build_tokenizer(),
            build_stop_word_remover(self.language),
            build_term_hasher(self.buckets),
        ]


DEFAULT_FEATURE_CONFIG = FeatureConfig()


def with_tokens(reviews: DataFrame) -> DataFrame:
    """Add the ``tokens`` of each review."""
    return build_tokenizer().transform(reviews.filter(F.col("review").isNotNull()))


def with_terms(reviews: DataFrame) -> DataFrame:
    """Add ``tokens`` and ``terms``, preserving order and duplicates in both."""
    return build_stop_word_remover().transform(with_tokens(reviews))


def with_bucket_counts(reviews: DataFrame) -> DataFrame:
    """Add each review's hash ``buckets`` in ascending order and the corresponding term ``counts``."""
    vector = F.unwrap_udt("term_counts")
    hashed = build_term_hasher().transform(with_terms(reviews))
    return hashed.select(
        *reviews.columns,
        vector["indices"].alias("buckets"),
        vector["values"].cast("array<int>").alias("counts"),
    )


def explode_terms(reviews: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Return one row per term occurrence, with ``keep_cols`` and ``term``."""
    return _explode_array(with_terms(reviews), "terms", "term").select(
        *keep_cols, "term"
    )


def _explode_array(df: DataFrame, array_col: Column | str, name: str) -> DataFrame:
    """Explode an array. With plain ``explode``, Spark's emptiness check would run the tokenizer a second time."""
    return df.withColumn(name, F.explode_outer(array_col)).filter(
        F.col(name).isNotNull()
    )


def _idf(reviews: DataFrame, doc_freq: Column) -> Column:
    num_docs = reviews.agg(F.count("review")).scalar()
    return F.log((num_docs + 1) / (doc_freq + 1))


def compute_idf_weights(reviews: DataFrame) -> DataFrame:
    """Compute ``doc_freq`` and ``idf = ln((N + 1) / (doc_freq + 1))`` for each non-empty ``bucket``."""
    buckets = _explode_array(with_bucket_counts(reviews), "buckets", "bucket")
    doc_freqs = buckets.groupBy("bucket").agg(F.count("*").alias("doc_freq"))
    return doc_freqs.withColumn("idf", _idf(reviews, F.col("doc_freq")))


def tf_idf(reviews: DataFrame, train_df: DataFrame, key: str) -> DataFrame:
    """Compute ``tf`` and ``tf_idf`` per ``key`` and ``bucket``, with IDF weights fitted on ``train_df``."""
    entries = _explode_array(
        with_bucket_counts(reviews), F.arrays_zip("buckets", "counts"), "entry"
    )
    counts = entries.select(
        key, F.col("entry.buckets").alias("bucket"), F.col("entry.counts").alias("tf")
    )
    # Safe to broadcast: there are at most NUM_BUCKETS rows, regardless of training set size.
    doc_freqs = F.broadcast(compute_idf_weights(train_df).drop("idf"))
    idf = _idf(train_df, F.coalesce("doc_freq", F.lit(0)))
    return counts.join(doc_freqs, "bucket", "left").select(
        key, "bucket", "tf", (F.col("tf") * idf).alias("tf_idf")
    )


def vocabulary(
    reviews: DataFrame, stages: Sequence[Transformer] | None = None
) -> DataFrame:
    """Return each distinct ``term`` with its ``bucket`` and ``occurrences``, using the given or default stages."""
    *term_stages, hasher = stages or DEFAULT_FEATURE_CONFIG.stages()
    exploded = _explode_array(
        PipelineModel(term_stages).transform(
            reviews.filter(F.col("review").isNotNull())
        ),
        "terms",
        "term",
    )
    terms = exploded.groupBy("term").agg(F.count("*").alias("occurrences"))
    hashed = hasher.transform(terms.withColumn("terms", F.array("term")))
    return hashed.select(
        "term", F.unwrap_udt("term_counts")["indices"][0].alias("bucket"), "occurrences"
    )


def count_bucket_collisions(reviews: DataFrame) -> DataFrame:
    """Return the vocabulary with ``terms_in_bucket``, the number of terms that hash to each term's bucket."""
    terms = materialize(vocabulary(reviews))
    bucket_sizes = terms.groupBy("bucket").agg(
        F.count("*").cast("int").alias("terms_in_bucket")
    )
    return terms.join(F.broadcast(bucket_sizes), "bucket").select(
        *terms.columns, "terms_in_bucket"
    )


def get_top_terms_by_rating(reviews: DataFrame, limit: int = 20) -> DataFrame:
    """Return the terms with the highest total TF-IDF ``score`` for each rating, computed without hashing."""
    rated = reviews.filter(has_valid_rating())
    # Concatenate each review's distinct terms and all its terms to get document and term frequency in one pass.
    exploded = (
        with_terms(rated)
        .withColumn("distinct_terms", F.array_distinct("terms"))
        .withColumn("distinct_count", F.size("distinct_terms"))
        .select(
            "rating",
            "distinct_count",
            F.posexplode_outer(F.concat("distinct_terms", "terms")).alias(
                "place", "term"
            ),
        )
        .filter(F.col("term").isNotNull())
    )
    is_occurrence = F.col("place") >= F.col("distinct_count")
    counts_by_rating = (
        F.struct(
            F.lit(rating).alias("rating"),
            F.count_if(is_occurrence & (F.col("rating") == rating)).alias(
                "occurrences"
            ),
        )
        for rating in DEFAULT_RATING_SCALE
    )
    scores = (
        exploded.groupBy("term")
        .agg(
            F.count_if(~is_occurrence).alias("doc_freq"),
            F.array(*counts_by_rating).alias("uses"),
        )
        .select("term", "doc_freq", F.inline_outer("uses"))
        .filter(F.col("occurrences") > 0)
        .withColumn("score", F.col("occurrences") * _idf(rated, F.col("doc_freq")))
    )
    top_terms = top_n_per_group(
        scores, ["rating"], [F.desc("score"), "term"], "term_rank", limit
    )
    return top_terms.select("rating", "term_rank", "term", "occurrences", "score")


def frequent_terms(
    reviews: DataFrame,
    support: float = FREQUENT_TERM_MIN_SUPPORT,
    error: float = FREQUENT_TERM_MAX_ERROR,
) -> DataFrame:
    """Return the terms that make up at least ``support`` of each rating's ``total_terms``. Supports streaming.

    Each task builds a partial frequent-items sketch per rating. Terms with a frequency below
    ``support - error`` are excluded, and ``occurrences`` is accurate to within ``error`` of the total.
    """
    if not 0 < error < support <= 1:
        raise ValueError("need 0 < error < support <= 1")
    # A sketch with m counters has an error of at most 3.5 / m of the total; this keeps it below error / 2.
    num_counters = math.ceil(8 / error)
    top_k = math.ceil(1 / (support - error))
    sketch = F.call_function(
        "approx_top_k", F.col("term"), F.lit(top_k), F.lit(max(num_counters, top_k))
    )
    return (
        explode_terms(reviews.filter(has_valid_rating()), F.col("rating").cast("int"))
        .groupBy("rating")
        .agg(F.count("*").alias("total_terms"), sketch.alias("top"))
        .select("rating", F.inline("top").alias("term", "occurrences"), "total_terms")
        .filter(F.col("occurrences") >= (support - error / 2) * F.col("total_terms"))
    )
