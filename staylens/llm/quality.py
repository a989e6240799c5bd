"""Quality filtering: fixed length and repetition thresholds, then robust outlier detection per language and source.

Implemented entirely in Spark SQL. Text statistics are computed within each row, so words are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.frames import pack_rows, row_key, unpack_rows
from staylens.llm.mcd import with_robust_distance
from staylens.operators.columns import with_columns_once
from staylens.sources.workspace import stage_table

# In Java regexes, whitespace is only the space and the control characters from tab to carriage return.
WORD_PATTERN = r"\S++"
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8
STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# Outlier detection features, each as (SQL expression, minimum spread assumed for a group).
# Square roots stabilise the variance of proportions, and additive smoothing reduces noise in short texts.
QUALITY_FEATURES = {
    "word_length": ("ln((word_chars + 250) / (n_words + 50))", 0.05),
    "symbols": ("sqrt(n_symbols / (word_chars + 100))", 0.025),
    "capitals": ("sqrt((n_capitals + 2) / (word_chars + 100))", 0.04),
    "non_letters": ("sqrt((n_non_letters + 4) / (word_chars + 100))", 0.05),
    "variety": ("ln(n_distinct_words + 1) / ln(n_words + 1)", 0.02),
    "repeated_lines": ("n_dup_lines / (n_lines + 4)", 0.08),
}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base checks (length and repetition) and for outlier detection within each group."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_distance: float = 7.0
    support: float = 0.6
    group_cols: tuple[str, ...] = ("lang", "source")


DEFAULT_QUALITY_RULES = QualityRules()


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = DEFAULT_QUALITY_RULES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, the ``STATISTIC_COLUMNS`` of its full text, ``base_failed``, ``kept`` and ``distance``.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words`` counts words
    covered by an 8-gram that occurs more than once in the text. ``distance`` is the Mahalanobis distance of the
    text's ``QUALITY_FEATURES`` from its group's minimum covariance determinant (MCD) estimate. Texts that fail
    the base checks have a null distance and are excluded from the estimates.

    A null text is treated as empty, and a null language or source is a regular group value. Every row counts,
    regardless of its id and including duplicates. The only text in a group is never an outlier. Other columns
    are ignored.
    """
    evaluated = _apply_quality_rules(docs, rules, id_col, text_col)
    return evaluated.select(
        F.col("key.id").alias(id_col),
        *STATISTIC_COLUMNS,
        "base_failed",
        "kept",
        "distance",
    )


def filter_by_quality(
    docs: DataFrame,
    rules: QualityRules = DEFAULT_QUALITY_RULES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with all their columns."""
    rejected_keys = (
        _apply_quality_rules(docs, rules, id_col, text_col)
        .filter(~F.col("kept"))
        .select("key")
    )
    packed = pack_rows(docs, key=row_key(id_col, text_col, *rules.group_cols))
    return unpack_rows(
        packed.join(rejected_keys.hint("shuffle_hash"), "key", "left_anti")
    )


def _apply_quality_rules(
    docs: DataFrame, rules: QualityRules, id_col: str, text_col: str
) -> DataFrame:
    texts = docs.select(
        row_key(id_col, text_col, *rules.group_cols).alias("key"),
        F.xxhash64(F.to_json(F.struct(*rules.group_cols))).alias("group"),
        F.coalesce(text_col, F.lit("")).alias("text"),
    )
    too_short = F.col("n_words") < max(rules.min_words, 1)
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    # Quantise to multiples of 1/1024 so that sums of products are exact and estimates do not depend on row order.
    features = F.array(
        *(
            F.rint(F.expr(formula) * 1024) / 1024
            for formula, _ in QUALITY_FEATURES.values()
        )
    )
    stats = stage_table(
        _compute_text_statistics(texts)
        .withColumn("base_failed", too_short | too_repetitive)
        .withColumn("vector", F.when(~F.col("base_failed"), features)),
        "statistics",
    )
    min_spreads = [min_spread for _, min_spread in QUALITY_FEATURES.values()]
    scored = with_robust_distance(
        stats.filter(~F.col("base_failed")), min_spreads, rules.support
    )
    evaluated = scored.unionByName(
        stats.filter("base_failed"), allowMissingColumns=True
    )
    return evaluated.withColumn(
        "kept", ~F.col("base_failed") & (F.col("distance") <= rules.max_distance)
    )


def _compute_text_statistics(texts: DataFrame) -> DataFrame:
    """Replace the ``text`` column with its word, line and character counts."""
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    # Lowercase letters and spaces make up most of a text and are in no counted class, so strip them once up front.
    residual_chars = F.regexp_replace("text", "[a-z ]+", "")
    tokenized = with_columns_once(
        texts,
        words=F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0),
        lines=lines,
        marks=residual_chars,
    )

    def count_chars_excluding(char_class: str) -> Column:
        return F.length(F.regexp_replace("marks", f"{char_class}+", ""))

    # Most texts have no duplicate n-gram hashes. Only the rest need their n-gram strings built and sorted.
    ngram_hashes = _reduce_windows("words", F.xxhash64)
    has_duplicate_hash = F.size(F.array_distinct(ngram_hashes)) < F.size("words") - (
        REPEAT_WINDOW - 1
    )
    ngrams = _reduce_windows("words", lambda left, right: F.concat_ws(" ", left, right))
    indexed_ngrams = F.transform(
        ngrams,
        lambda ngram, start: F.struct(ngram.alias("window"), start.alias("start")),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": count_chars_excluding(f"[^{SYMBOLS}]"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.when(
            has_duplicate_hash,
            _let(F.sort_array(indexed_ngrams), _count_repeated_words),
        ).otherwise(0),
        "n_lines": F.size("lines"),
        "n_distinct_words": F.size(F.array_distinct("words")),
        "n_capitals": count_chars_excluding(r"\P{Lu}"),
        "n_non_letters": count_chars_excluding(r"[\p{L}\p{M}\s]"),
    }
    stats = with_columns_once(
        tokenized, **{name: count.cast("bigint") for name, count in counts.items()}
    )
    return stats.drop("text", "words", "lines", "marks")


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def _reduce_windows(
    words_col: str, combine: Callable[[Column, Column], Column]
) -> Column:
    """Reduce each sliding window of ``REPEAT_WINDOW`` words to one value, doubling the window size at each step."""

    def double_windows(windows: Column, span: int) -> Column:
        def combine_pairs(items: Column) -> Column:
            count = F.greatest(F.size(items) - span, F.lit(0))
            return F.zip_with(
                F.slice(items, 1, count),
                F.slice(items, 1 + span, count),
                lambda a, b: combine(a, b),
            )

        return _let(windows, combine_pairs)

    windows = F.col(words_col)
    for step in range(REPEAT_WINDOW.bit_length() - 1):
        windows = double_windows(windows, 1 << step)
    return windows


def _count_repeated_words(sorted_ngrams: Column) -> Column:
    def is_duplicate(ngram: Column, i: Column) -> Column:
        return (ngram.window == F.get(sorted_ngrams, i - 1).window) | (
            ngram.window == F.get(sorted_ngrams, i + 1).window
        )

    def count_covered_words(starts: Column) -> Column:
        gaps = F.transform(starts, lambda start, i: F.get(starts, i + 1) - start)
        return F.aggregate(
            gaps,
            F.lit(0),
            lambda total, gap: total + F.least(gap, F.lit(REPEAT_WINDOW)),
        )

    return _let(
        F.sort_array(F.filter(sorted_ngrams, is_duplicate).start), count_covered_words
    )
