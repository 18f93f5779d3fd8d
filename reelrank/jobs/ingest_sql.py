"""Reference SQL for the jobs in ``ingest``."""

from reelrank.jobs.common_sql import (
    DECIMAL,
    MOVIE_RECORDS,
    USABLE,
    to_bigint,
    parse_csv_records,
)

RATING_VALIDATION_RESULTS = f"""
WITH typed AS (
    SELECT line_id, fields, {to_bigint("fields[1]")} AS user_id, {to_bigint("fields[2]")} AS movie_id,
           CASE WHEN regexp_full_match(fields[3], ' *{DECIMAL} *')
                THEN try_cast(trim(fields[3]) AS DOUBLE) END AS rating
    FROM ({parse_csv_records("rating_csv")})
),
judged AS (
    SELECT *, CASE WHEN fields IS NULL THEN 'bad_shape'
                   WHEN user_id IS NULL OR movie_id IS NULL THEN 'bad_id'
                   WHEN isfinite(rating) THEN 'ok' ELSE 'bad_rating' END AS status
    FROM typed
)
SELECT line_id, status, if(status = 'ok', user_id, NULL) AS user_id, if(status = 'ok', movie_id, NULL) AS movie_id,
       if(status = 'ok', rating, NULL) AS rating
FROM judged
"""

MOVIE_VALIDATION_RESULTS = f"""
WITH {MOVIE_RECORDS}
SELECT line_id,
       CASE WHEN NOT well_formed THEN 'bad_shape' WHEN movie_id IS NULL THEN 'bad_id'
            WHEN line_id IN (SELECT line_id FROM delivered) THEN 'ok' ELSE 'superseded' END AS status,
       movie_id,
       if(movie_id IS NULL, NULL, title) AS title,
       if(movie_id IS NULL, NULL, nullif(concat_ws(' ', genres, overview), '')) AS features
FROM movie_records
"""


def _column_types(table: str) -> str:
    return f"""(
WITH names AS (
    SELECT file_name, unnest([1, 2, 3, 4]) AS position, unnest(string_split(arg_min(line, line_id), ',')) AS column_name
    FROM {table} GROUP BY file_name
),
cells AS (
    SELECT file_name, unnest([1, 2, 3, 4]) AS position, unnest(fields) AS cell, line_id
    FROM ({parse_csv_records(table)}) WHERE fields IS NOT NULL
)
SELECT '{table}' AS source, file_name, position, column_name,
       CASE WHEN count(cell) = 0 THEN 'string'
            WHEN count(cell) = count_if({to_bigint("cell")} BETWEEN -2147483648 AND 2147483647) THEN 'int'
            WHEN count(cell) = count({to_bigint("cell")}) THEN 'bigint'
            WHEN bool_and(regexp_full_match(cell, ' *({DECIMAL}|NaN) *')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(cell) AS n_values, count(line_id) - count(cell) AS n_null
FROM names LEFT JOIN cells USING (file_name, position) GROUP BY ALL
)"""


COLUMN_TYPES = f"{_column_types('movie_csv')} UNION ALL {_column_types('rating_csv')}"

CATALOG_TEXTS = """
SELECT movie_id, title,
       nullif(concat_ws(' ', nullif(genres, ''), nullif(credits, ''), nullif(overview, '')), '') AS features
FROM movies
"""

USABLE_RATINGS = f"WITH {USABLE} SELECT user_id, movie_id, rating FROM usable"
