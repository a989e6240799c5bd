"""Pure-Python reference implementations of logic SQL cannot express, and accuracy checks for approximate results."""

import re
from collections import Counter, defaultdict

from staylens.plans.common_sql import RATED_CTE, WINDOWED_CTE
from staylens.plans.text_sql import STOP_WORDS
from tests.support import records, run_sql, read_table_rows

_PUNCTUATION_PATTERN = "[,!?\"'`:;.—-”]*"
_SEPARATOR = re.compile(
    rf"(?:['’]s)?{_PUNCTUATION_PATTERN}\s+{_PUNCTUATION_PATTERN}", re.ASCII
)
_STOP_WORDS = frozenset(STOP_WORDS)


def tokens(text):
    return [
        token
        for token in _SEPARATOR.split(text.lower())
        if len(token.encode("utf-16-le")) >= 4
    ]


def terms(text):
    return [token for token in tokens(text) if token not in _STOP_WORDS]


def usable(rows):
    return [row for row in rows if row["review"] and row["rating"] in range(1, 6)]


def compute_weighted_scores(confusion_counts):
    """Return support-weighted precision, recall and F1 from a Counter of (actual, predicted) pairs."""
    scores = [0.0, 0.0, 0.0]
    for label in {actual for (actual, _), n in confusion_counts.items() if n}:
        support = sum(
            n for (actual, _), n in confusion_counts.items() if actual == label
        )
        predicted_count = sum(
            n for (_, prediction), n in confusion_counts.items() if prediction == label
        )
        precision = confusion_counts[label, label] / (predicted_count or 1)
        recall = confusion_counts[label, label] / support
        label_metrics = (
            precision,
            recall,
            2 * precision * recall / (precision + recall or 1),
        )
        scores = [
            score + metric * support / confusion_counts.total()
            for score, metric in zip(scores, label_metrics, strict=True)
        ]
    return scores


def expected_chat_reviews(data_dir):
    def is_review(message):
        if message["content_type"] != "text" or message["body"] is None:
            return False
        return re.split(r"(?a)[\s@]", message["body"])[0] not in ("/start", "/help")

    return sorted(
        {
            (m["update_id"], m["sent_at"], m["body"] + " ")
            for m in read_table_rows(data_dir, "chat_messages")
            if is_review(m)
        }
    )


def pasted_review(payload):
    text = (payload or b"").decode(errors="ignore")
    matches_template = (
        text.encode() == payload
        and text.startswith('{"review": "')
        and text[12:].endswith(' "}')
    )
    return text[12:-2] if matches_template else None


def check_distinct_estimate(estimate, exact_count, row_count):
    assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)
    assert 1 <= estimate <= row_count


def check_distinct_reviews(result_df, data_dir):
    sql = f"""
        WITH {WINDOWED_CTE} SELECT window_start, count(*) AS reviews, count(DISTINCT review) AS texts
        FROM windowed WHERE review IS NOT NULL GROUP BY ALL ORDER BY ALL"""
    for row, expected in zip(
        records(result_df.orderBy("window_start")),
        records(run_sql(data_dir, sql)),
        strict=True,
    ):
        assert (row["window_start"], row["reviews"]) == (
            expected["window_start"],
            expected["reviews"],
        )
        check_distinct_estimate(
            row["distinct_reviews"], expected["texts"], expected["reviews"]
        )


def check_frequent_terms(result_df, data_dir):
    counts_by_rating = defaultdict(Counter)
    for row in usable(
        records(run_sql(data_dir, f"WITH {RATED_CTE} SELECT review, rating FROM rated"))
    ):
        counts_by_rating[row["rating"]].update(terms(row["review"]))
    rows_by_key = {(row["rating"], row["term"]): row for row in records(result_df)}
    for rating, term_counts in counts_by_rating.items():
        total = term_counts.total()
        assert all(
            (rating, term) in rows_by_key
            for term, n in term_counts.items()
            if n >= 0.005 * total
        )
    for (rating, term), row in rows_by_key.items():
        total, exact_count = (
            counts_by_rating[rating].total(),
            counts_by_rating[rating][term],
        )
        assert row["total_terms"] == total
        assert exact_count >= 0.004 * total
        assert abs(row["occurrences"] - exact_count) <= 0.001 * total
