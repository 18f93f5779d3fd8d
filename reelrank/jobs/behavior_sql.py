"""Reference SQL for the jobs in ``behavior``."""

from reelrank.jobs.common_sql import GENRE_SET, USABLE, rank

TOP_MOVIES_BY_GENRE = f"""
WITH {USABLE},
audiences AS (
    SELECT movie_id, count(DISTINCT user_id) FILTER (rating = 5) AS n_fans, count(DISTINCT user_id) AS n_users
    FROM usable GROUP BY movie_id
)
SELECT genre, (row_number() OVER (PARTITION BY genre ORDER BY n_fans DESC, n_users DESC, movie_id))::INT AS rank,
       movie_id, title, n_fans, n_users
FROM (SELECT movie_id, title, unnest({GENRE_SET}) AS genre FROM movies) JOIN audiences USING (movie_id)
QUALIFY rank <= 10
"""

_CELLS = f"{USABLE}, cells AS (SELECT user_id, movie_id, avg(rating) AS score FROM usable GROUP BY ALL)"

_PAIRS = f"""{_CELLS},
sized AS (SELECT *, sqrt(sum(score ^ 2) OVER (PARTITION BY movie_id)) AS size FROM cells),
pairs AS (
    SELECT a.movie_id, b.movie_id AS similar_id, count(*) AS n_common,
           coalesce(sum(a.score * b.score) / nullif(any_value(a.size * b.size), 0), 0) AS score
    FROM sized a JOIN sized b USING (user_id) WHERE a.movie_id <> b.movie_id GROUP BY ALL
)"""

CO_RATED_NEIGHBORS = f"""
WITH {_PAIRS}
SELECT movie_id, {rank("movie_id", "similar_id")}, similar_id, score, n_common FROM pairs QUALIFY rank <= 10
"""

TOP_NEIGHBORS_OF_RATED_MOVIES = f"""
WITH {_PAIRS},
neighbors AS (
    SELECT movie_id, similar_id, score AS similarity, {rank("movie_id", "similar_id")}
    FROM pairs WHERE similar_id IN (SELECT movie_id FROM movies) QUALIFY rank <= 50
),
votes AS (
    SELECT user_id, similar_id AS movie_id, sum(similarity * score) AS score
    FROM cells JOIN neighbors USING (movie_id) GROUP BY user_id, similar_id
)
SELECT user_id, {rank("user_id", "movie_id")}, movie_id, score
FROM votes ANTI JOIN ratings USING (user_id, movie_id) QUALIFY rank <= 10
"""

PERSONAL_FAVORITES = f"""
WITH {_CELLS} SELECT user_id, {rank("user_id", "movie_id")}, movie_id, score FROM cells QUALIFY rank <= 10
"""

TITLED_PERSONAL_FAVORITES = f"""
SELECT user_id, rank, movie_id, title, score FROM ({PERSONAL_FAVORITES}) JOIN movies USING (movie_id)
"""
