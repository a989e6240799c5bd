"""DuckDB SQL equivalents of the queries in ``text``."""

from staylens.plans.common_sql import (
    REVIEWS_CTE,
    millis_to_timestamp,
    floor_epoch_millis,
)

# Spark's default English stop words.
STOP_WORDS = """
i me my myself we our ours ourselves you your yours yourself yourselves he him his himself she her hers
herself it its itself they them their theirs themselves what which who whom this that these those am is are
was were be been being have has had having do does did doing a an the and but if or because as until while
of at by for with about against between into through during before after above below to from up down in out
on off over under again further then once here there when where why how all any both each few more most
other some such no nor not only own same so than too very s t can will just don should now i'll you'll he'll
she'll we'll they'll i'd you'd he'd she'd we'd they'd i'm you're he's she's it's we're they're i've we've
you've they've isn't aren't wasn't weren't haven't hasn't hadn't don't doesn't didn't won't wouldn't shan't
shouldn't mustn't can't couldn't cannot could here's how's let's ought that's there's what's when's where's
who's why's would
""".split()

_STOP_WORDS_SQL = "[" + ", ".join(f"$${word}$$" for word in STOP_WORDS) + "]"
_TOKEN_SEPARATOR_PATTERN = (
    r"""$$(?:['’]s)?[,!?"'`:;.—-”]*[ \t\n\v\f\r]+[,!?"'`:;.—-”]*$$"""
)


def _documents_cte(name: str, table: str) -> str:
    """Build a CTE that adds ``tokens`` and ``terms`` to a table's non-null reviews.

    Token length is measured in UTF-16 code units, so a four-byte UTF-8 character counts as two.
    """
    return f"""
{name} AS (
    SELECT *, [t FOR t IN tokens IF NOT list_contains({_STOP_WORDS_SQL}, t)] AS terms
    FROM (
        SELECT *, [t FOR t IN regexp_split_to_array(lower(review), {_TOKEN_SEPARATOR_PATTERN})
                   IF length(t) >= 2 OR strlen(t) = 4] AS tokens
        FROM {table} WHERE review IS NOT NULL))"""


def _multiply_uint32(value: str, factor: int) -> str:
    return f"(({value})::UBIGINT * {factor}::UBIGINT % 4294967296)::BIGINT"


def _rotate_left(value: str, bits: int) -> str:
    return f"((({value}) << {bits}) % 4294967296 + (({value}) >> {32 - bits}))"


def _murmur3_mix_k1(block: str) -> str:
    return _multiply_uint32(
        _rotate_left(_multiply_uint32(block, 0xCC9E2D51), 15), 0x1B873593
    )


_MURMUR3_MIX_H1 = f"({_rotate_left('xor(h, k)', 13)} * 5 + {0xE6546B64}) % 4294967296"

# Defines ``buckets``: maps each term in ``uses`` to the low 18 bits of its 32-bit MurmurHash3 (seed 42).
_BUCKETS_CTE = f"""
term_bytes AS (
    SELECT term, strlen(term) AS size, [('0x' || b)::BIGINT FOR b IN regexp_extract_all(hex(term), '..')] AS bytes
    FROM (SELECT DISTINCT term FROM uses)),
term_blocks AS (
    SELECT term, size, [{_murmur3_mix_k1("w")} FOR w IN words] AS blocks
    FROM (SELECT *, [list_sum([coalesce(bytes[4 * i + j + 1], 0) << (8 * j) FOR j IN range(4)])
                     FOR i IN range(size // 4 + 1)] AS words FROM term_bytes)),
mixed AS (
    SELECT term, xor(xor(list_reduce(blocks[:size // 4], lambda h, k: {_MURMUR3_MIX_H1}, 42::BIGINT), blocks[-1]), size) AS h
    FROM term_blocks),
buckets AS (
    SELECT term, {_multiply_uint32("xor(h, h >> 16)", 0x85EBCA6B)} AS h1, {_multiply_uint32("xor(h1, h1 >> 13)", 0xC2B2AE35)} AS h2,
           (xor(h2, h2 >> 16) % 262144)::INT AS bucket
    FROM mixed)"""

_TRAINING_CTE = _documents_cte("training", "train_reviews")
_HASHED_TRAINING_CTE = f"{_TRAINING_CTE}, uses AS (SELECT review_id, unnest(terms) AS term FROM training), {_BUCKETS_CTE}"

REVIEW_TOKENS = f"WITH {_TRAINING_CTE} SELECT review_id, tokens, len(tokens)::INT AS token_count FROM training"

REVIEW_TERMS = f"WITH {_TRAINING_CTE} SELECT review_id, terms, (len(tokens) - len(terms))::INT AS removed FROM training"

HASHED_TERM_COUNTS = f"""
WITH {_HASHED_TRAINING_CTE},
vectors AS (
    SELECT review_id, list(bucket ORDER BY bucket) AS buckets, list(n ORDER BY bucket) AS counts
    FROM (SELECT review_id, bucket, count(*)::INT AS n FROM uses JOIN buckets USING (term) GROUP BY ALL)
    GROUP BY review_id)
SELECT review_id, coalesce(buckets, []) AS buckets, coalesce(counts, []) AS counts
FROM training LEFT JOIN vectors USING (review_id)
"""

IDF_WEIGHTS = f"""
WITH {_HASHED_TRAINING_CTE}
SELECT bucket, count(DISTINCT review_id) AS doc_freq,
       ln(((SELECT count(*) FROM training) + 1) / (doc_freq + 1)) AS idf
FROM uses JOIN buckets USING (term) GROUP BY bucket
"""

TF_IDF_FEATURES = f"""
WITH {_TRAINING_CTE}, {_documents_cte("test", "test_reviews")},
uses AS (
    SELECT true AS trains, review_id, unnest(terms) AS term FROM training
    UNION ALL SELECT false, review_id, unnest(terms) FROM test),
{_BUCKETS_CTE},
frequencies AS (
    SELECT bucket, count(DISTINCT review_id) AS df FROM uses JOIN buckets USING (term) WHERE trains GROUP BY ALL),
counts AS (
    SELECT review_id, bucket, count(*)::INT AS tf FROM uses JOIN buckets USING (term) WHERE NOT trains GROUP BY ALL)
SELECT review_id, bucket, tf, tf * ln(((SELECT count(*) FROM training) + 1) / (coalesce(df, 0) + 1)) AS tf_idf
FROM counts LEFT JOIN frequencies USING (bucket)
"""

BUCKET_VOCABULARY = f"""
WITH {_HASHED_TRAINING_CTE}
SELECT term, bucket, count(*) AS occurrences, (count(*) OVER (PARTITION BY bucket))::INT AS terms_in_bucket
FROM uses JOIN buckets USING (term) GROUP BY term, bucket
"""

TOP_TERMS_BY_RATING = f"""
WITH {_documents_cte("training", "(FROM train_reviews WHERE rating BETWEEN 1 AND 5)")},
uses AS (SELECT review_id, rating, unnest(terms) AS term FROM training),
weights AS (
    SELECT term, ln(((SELECT count(*) FROM training) + 1) / (count(DISTINCT review_id) + 1)) AS idf
    FROM uses GROUP BY term),
scores AS (
    SELECT rating, term, count(*) AS occurrences, count(*) * idf AS score
    FROM uses JOIN weights USING (term) GROUP BY rating, term, idf)
SELECT rating, (row_number() OVER (PARTITION BY rating ORDER BY score DESC, term))::INT AS term_rank,
       term, occurrences, score
FROM scores QUALIFY term_rank <= 20
"""

UNSEEN_TERM_RATE_STREAM = f"""
WITH {REVIEWS_CTE}, {_TRAINING_CTE}, {_documents_cte("incoming", "reviews")},
hours AS (
    SELECT {floor_epoch_millis("msg_time")} // 3600000 AS hour_no, count(*) AS reviews, sum(len(terms))::BIGINT AS terms
    FROM incoming GROUP BY hour_no),
unseen AS (
    SELECT {floor_epoch_millis("msg_time")} // 3600000 AS hour_no, count(*) AS n
    FROM (SELECT msg_time, unnest(terms) AS term FROM incoming)
    WHERE term NOT IN (SELECT unnest(terms) FROM training) GROUP BY hour_no)
SELECT {millis_to_timestamp("hour_no * 3600000")} AS hour_start, reviews, terms, coalesce(n, 0) AS unseen_terms,
       unseen_terms / nullif(terms, 0) AS unseen_share
FROM hours LEFT JOIN unseen USING (hour_no)
"""
