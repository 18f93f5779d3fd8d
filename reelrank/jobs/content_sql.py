"""Reference SQL for the jobs in ``content``."""

from reelrank.jobs.common_sql import (
    GENRES,
    MOVIE_RECORDS,
    PLOTS,
    WEIGHTS,
    matches,
    term_occurrences,
    rank,
    text_scores,
)

SEED_LISTS = f"""
{text_scores("SELECT DISTINCT seed_id FROM seeds")},
seed_lists AS (
    SELECT query_id AS seed_id, movie_id, score, {rank("query_id", "movie_id")}
    FROM text_scores WHERE query_id <> movie_id
)"""

ANSWERS = f"""{SEED_LISTS},
answers AS (
    SELECT request_id, rank, seed_id, movie_id, score
    FROM requests JOIN seeds USING (request_id) JOIN seed_lists USING (seed_id) WHERE rank <= coalesce(top_k, 10)
)"""

SIMILAR_BY_PLOT = f"""
WITH {PLOTS}, {WEIGHTS}, {matches()}, {ANSWERS}
SELECT request_id, rank, seed_id, movie_id, title, score FROM answers JOIN movies USING (movie_id)
"""

SEED_SCORES = f"""
WITH {PLOTS}, {WEIGHTS}, {matches()}, {SEED_LISTS} SELECT query_id AS seed_id, movie_id, score FROM text_scores
"""

SEED_SCORES_EXCLUDING_SELF = f"{SEED_SCORES} WHERE query_id <> movie_id"

SHARED_TERMS = f"""
WITH {PLOTS}, {WEIGHTS}, {matches()}, {ANSWERS},
listed AS MATERIALIZED (FROM answers),
listed_terms AS MATERIALIZED (FROM listed JOIN weights USING (movie_id))
SELECT request_id, own.movie_id, own.term, own.weight * seed.weight AS contribution
FROM listed_terms own JOIN weights seed ON seed.movie_id = seed_id AND seed.term = own.term
"""

_NEIGHBORS = f"""
SELECT query_id AS movie_id, {rank("query_id", "s.movie_id")}, s.movie_id AS similar_id, score
FROM text_scores s WHERE query_id <> s.movie_id QUALIFY rank <= 10"""

PLOT_NEIGHBORS = f"WITH {PLOTS}, {WEIGHTS}, {text_scores('SELECT movie_id FROM movies')} {_NEIGHBORS}"

NEW_MOVIE_NEIGHBORS = f"""
WITH {PLOTS}, {WEIGHTS}, {MOVIE_RECORDS},
new_docs AS (SELECT movie_id, overview AS body FROM delivered ANTI JOIN movies USING (movie_id)),
new_weights AS (
    SELECT movie_id AS query_id, term, sum(idf) / sqrt(sum(sum(idf) ^ 2) OVER (PARTITION BY movie_id)) AS weight
    FROM ({term_occurrences("new_docs")}) JOIN vocabulary USING (term) GROUP BY movie_id, term
),
{text_scores("SELECT movie_id FROM new_docs", "FROM new_weights")}
{_NEIGHBORS}
"""

SIMILAR_TO_FAVORITES = f"""
WITH {GENRES}, {WEIGHTS},
favorites AS (
    SELECT DISTINCT user_id, movie_id FROM ratings JOIN movies USING (movie_id) WHERE rating = 5 AND user_id IS NOT NULL
),
profiles AS (
    SELECT user_id AS query_id, term, sum(w.weight) / sqrt(sum(sum(w.weight) ^ 2) OVER (PARTITION BY user_id)) AS weight
    FROM favorites JOIN weights w USING (movie_id) GROUP BY user_id, term
),
{text_scores("SELECT DISTINCT user_id FROM favorites", "FROM profiles")}
SELECT user_id, {rank("user_id", "movie_id")}, movie_id, score
FROM (SELECT query_id AS user_id, movie_id, score FROM text_scores) ANTI JOIN ratings USING (user_id, movie_id)
QUALIFY rank <= 10
"""
