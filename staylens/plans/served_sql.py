"""DuckDB SQL equivalents of the queries in ``served``."""

from staylens.plans.common_sql import RATED_CTE, WINDOWED_CTE

_GROUND_TRUTH_CTE = """
truths AS (
    SELECT review, arg_min(rating, review_id) AS true_rating
    FROM test_reviews WHERE rating BETWEEN 1 AND 5 GROUP BY review)"""

_SERVED_CTE = f"""{RATED_CTE}, {_GROUND_TRUTH_CTE},
served AS (
    SELECT true_rating, rating AS served_rating FROM rated JOIN truths USING (review) WHERE rating IS NOT NULL)"""

SERVED_RATING_METRICS = f"""
WITH {_SERVED_CTE},
counts AS (
    SELECT count(*) AS support, count_if(served_rating = true_rating) AS hits,
           (SELECT count(*) FROM served AS other WHERE other.served_rating = served.true_rating) AS predicted
    FROM served GROUP BY true_rating),
classes AS (SELECT support, coalesce(hits / nullif(predicted, 0), 0) AS p, hits / support AS r FROM counts)
SELECT coalesce(sum(support), 0)::BIGINT AS records,
       sum(support * p) / sum(support) AS weighted_precision,
       sum(support * r) / sum(support) AS weighted_recall,
       sum(support * coalesce(2 * p * r / nullif(p + r, 0), 0)) / sum(support) AS weighted_f1
FROM classes
"""

SERVED_RATING_CONFUSION = f"""
WITH {_SERVED_CTE}
SELECT true_rating, served_rating, count(*) AS records,
       count(*) / sum(count(*)) OVER (PARTITION BY true_rating) AS share_of_true,
       count(*) / sum(count(*)) OVER (PARTITION BY served_rating) AS share_of_served
FROM served GROUP BY true_rating, served_rating
"""

SERVED_ACCURACY_STREAM = f"""
WITH {WINDOWED_CTE}, {_GROUND_TRUTH_CTE}
SELECT window_start, window_end, count(*) AS records, count_if(rating = true_rating)::BIGINT AS hits,
       hits / records AS accuracy
FROM windowed JOIN truths USING (review) WHERE rating IS NOT NULL GROUP BY window_start, window_end
"""
