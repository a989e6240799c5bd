"""DuckDB SQL equivalents of the ``datasets`` queries."""

_RECORDS_CTE = r"""
lines AS (
    SELECT file_name, unnest(found) AS line, generate_subscripts(found, 1) AS line_no
    FROM (SELECT *, regexp_extract_all(csv_text, '(?:"[^"]*"|[^"\r\n])+') AS found FROM review_files)),
records AS (
    SELECT file_name, line_no,
           [CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1)] AS fields
    FROM lines)"""

READ_LABELLED_CSV = f"""
WITH {_RECORDS_CTE}
SELECT file_name, nullif(fields[1], '') AS review,
       CASE WHEN regexp_full_match(fields[2], '[+-]?[0-9]+') THEN try_cast(fields[2] AS INT) END AS rating,
       CASE WHEN review IS NULL THEN 'no_review' WHEN rating BETWEEN 1 AND 5 THEN 'usable'
            ELSE 'bad_rating' END AS status
FROM records WHERE line_no > 1
"""

INFER_RAW_CSV_SCHEMA = rf"""
WITH {_RECORDS_CTE},
header AS (
    SELECT file_name, generate_subscripts(fields, 1)::INT AS column_no, unnest(fields) AS column_name
    FROM records WHERE line_no = 1),
cells AS (
    SELECT header.*, line_no, nullif(fields[column_no], '') AS cell
    FROM header LEFT JOIN (FROM records WHERE line_no > 1) USING (file_name))
SELECT file_name, column_no, column_name,
       CASE WHEN bool_and(regexp_full_match(cell, '[+-]?\d+')) AND count(try_cast(cell AS BIGINT)) = count(cell)
                THEN 'bigint'
            WHEN bool_and(regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(line_no) AS records, count(line_no) - count(cell) AS empty_values
FROM cells GROUP BY file_name, column_no, column_name
"""

RATING_CLASS_BALANCE = """
WITH labelled AS (SELECT 'train' AS dataset, * FROM train_reviews UNION ALL SELECT 'test', * FROM test_reviews)
SELECT dataset, CASE WHEN rating BETWEEN 1 AND 5 THEN rating ELSE 0 END AS rating_class, count(*) AS reviews,
       count(*) / sum(count(*)) OVER (PARTITION BY dataset) AS share,
       count(*) - count(review) AS null_reviews, avg(length(review)) AS avg_review_length
FROM labelled GROUP BY dataset, rating_class
"""
