"""Common table expressions (CTEs) shared by the reference queries. All are brute-force DuckDB SQL."""

IS_USABLE = "user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)"

USABLE = f"usable AS (SELECT user_id, movie_id, rating, rated_at FROM ratings WHERE {IS_USABLE})"

EVENTS = f"events AS (SELECT DISTINCT * FROM new_ratings WHERE {IS_USABLE})"

PLOTS = "docs AS (SELECT movie_id, overview AS body FROM movies)"

GENRES = "docs AS (SELECT movie_id, genres AS body FROM movies)"

GENRE_SET = "coalesce(list_distinct(list_filter(string_split(genres, '|'), lambda name: name <> '')), [])"


def uniform_hash(salt: str) -> str:
    """Return SQL that hashes a rating's (user, movie) pair to a deterministic value in [0, 1)."""
    return f"(('0x' || md5('{salt}:42:' || user_id || ':' || movie_id)[:8])::BIGINT / 4294967296::DOUBLE)"


SPLITS = f"""{USABLE},
splits AS (
    SELECT *, CASE WHEN u < 0.6 THEN 'train' WHEN u < 0.8 THEN 'validation' ELSE 'test' END AS split
    FROM (SELECT *, {uniform_hash("split")} AS u FROM usable)
)"""


def dot(left: str, right: str) -> str:
    """Return SQL for the dot product of the ``features`` columns of two table aliases."""
    return f"list_dot_product({left}.features::DOUBLE[], {right}.features::DOUBLE[])"


def cosine(left: str, right: str) -> str:
    """Return SQL for the cosine similarity of two aliases' ``features``; 0 if either is null or a zero vector."""
    return f"coalesce({dot(left, right)} / nullif(sqrt({dot(left, left)} * {dot(right, right)}), 0), 0)"


def rank(partition_by: str, tie_break: str, score: str = "score") -> str:
    """Return SQL for the ``rank`` column, ordered by descending score at six decimal places, then by ``tie_break``."""
    return f"(row_number() OVER (PARTITION BY {partition_by} ORDER BY round({score}, 6) DESC, {tie_break}))::INT AS rank"


def term_occurrences(table: str) -> str:
    """Return SQL that tokenizes ``(movie_id, body)`` into ``(movie_id, term)`` occurrences, excluding stop words."""
    return rf"""
    FROM (SELECT movie_id, unnest(regexp_extract_all(lower(body), '[\p{{L}}\p{{N}}_]{{2,}}')) AS term FROM {table})
    WHERE term NOT IN (SELECT word FROM stop_words)"""


WEIGHTS = f"""
counts AS (SELECT movie_id, term, count(*) AS n FROM ({term_occurrences("docs")}) GROUP BY ALL),
vocabulary AS (
    SELECT term, sum(n)::BIGINT AS n_occurrences, count(*) AS df,
           ln((1 + (SELECT count(*) FROM docs)) / (1 + count(*))) + 1 AS idf
    FROM counts GROUP BY term
),
weights AS (
    SELECT movie_id, term, n * idf / sqrt(sum((n * idf) ^ 2) OVER (PARTITION BY movie_id)) AS weight
    FROM counts JOIN vocabulary USING (term)
)"""


def matches(requests: str = "requests", catalog: str = "movies") -> str:
    """Return the ``matches`` and ``seeds`` CTEs for a table of requests."""
    return f"""
matches AS (
    SELECT request_id, choice, movie_id, title,
           (row_number() OVER (PARTITION BY request_id ORDER BY movie_id))::INT AS match_number,
           count(*) OVER (PARTITION BY request_id) AS n_matches
    FROM {requests} JOIN {catalog} ON movie_name <> '' AND contains(lower(title), lower(movie_name))
),
seeds AS (
    SELECT request_id, movie_id AS seed_id FROM matches WHERE n_matches = 1 OR match_number = coalesce(choice, 1)
)"""


SEARCHES = "distinct_searches AS (SELECT DISTINCT search_id AS request_id, movie_name, choice FROM searches)"


def text_scores(
    query_ids: str,
    query_weights: str = "SELECT movie_id AS query_id, term, weight FROM weights",
) -> str:
    """Return CTEs for ``text_scores(query_id, movie_id, score)`` over all query and ``docs`` pairs, including zeros."""
    return f"""
query_ids(query_id) AS ({query_ids}),
overlaps_found AS (
    SELECT query_id, d.movie_id, sum(q.weight * d.weight) AS score
    FROM ({query_weights}) q SEMI JOIN query_ids USING (query_id) JOIN weights d USING (term) GROUP BY ALL
),
text_scores AS (
    SELECT query_id, movie_id, coalesce(score, 0) AS score
    FROM (SELECT query_id, movie_id FROM query_ids, docs) LEFT JOIN overlaps_found USING (query_id, movie_id)
)"""


_FIELD = r'("(?:[^"]|"")*"|[^",\r\n]*)'
_RECORD = ",".join([_FIELD] * 4)
DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def to_bigint(value: str) -> str:
    """Return SQL that parses a field as a 64-bit integer, or null if it is invalid."""
    return f"CASE WHEN regexp_full_match({value}, ' *[+-]?[0-9]+ *') THEN try_cast(trim({value}) AS BIGINT) END"


def parse_csv_records(table: str) -> str:
    """Return a query that parses each CSV data record into four unquoted ``fields``, or null if it is malformed."""
    return rf"""
    SELECT line_id, file_name, CASE WHEN regexp_full_match(line, '{_RECORD}') THEN list_transform(
        [{", ".join(f"regexp_extract(line, '^{_RECORD}$', {group})" for group in range(1, 5))}],
        lambda raw: nullif(CASE WHEN raw[1] = '"' THEN replace(raw[2:-2], '""', '"') ELSE raw END, '')
    ) END AS fields
    FROM {table} WHERE line <> '' AND line <> (SELECT arg_min(line, line_id) FROM {table})"""


MOVIE_RECORDS = f"""
movie_records AS (
    SELECT line_id, fields IS NOT NULL AS well_formed, {to_bigint("fields[1]")} AS movie_id,
           fields[2] AS title, fields[3] AS genres, fields[4] AS overview
    FROM ({parse_csv_records("movie_csv")})
),
delivered AS (
    SELECT * FROM movie_records WHERE movie_id IS NOT NULL QUALIFY line_id = max(line_id) OVER (PARTITION BY movie_id)
)"""

UNSEEN_SCORES = f"""
unseen_scores AS (
    SELECT * FROM (
        SELECT user_id, movie_id, {dot("u", "m")} AS score
        FROM user_factors u, (FROM movie_factors SEMI JOIN movies USING (movie_id)) m
    ) ANTI JOIN ratings USING (user_id, movie_id)
),
top_tens AS (SELECT *, {rank("user_id", "movie_id")} FROM unseen_scores QUALIFY rank <= 10)"""


def predictions(table: str) -> str:
    """Return the ``predictions`` CTE, which adds the stored model's ``prediction`` (null if unscored) to each row."""
    return f"""
predictions AS (
    SELECT t.*, {dot("u", "m")} AS prediction
    FROM {table} t LEFT JOIN user_factors u USING (user_id) LEFT JOIN movie_factors m USING (movie_id)
)"""


RMSE = "sqrt(avg((prediction - rating) ^ 2)) AS rmse"
