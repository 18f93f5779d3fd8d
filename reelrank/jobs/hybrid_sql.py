"""Reference SQL for the jobs in ``hybrid``."""

from reelrank.jobs.common_sql import PLOTS, WEIGHTS, cosine, matches, rank, text_scores
from reelrank.jobs.content_sql import SEED_LISTS

RERANKED_CANDIDATES = f"""
WITH {PLOTS}, {WEIGHTS}, {matches()}, {SEED_LISTS},
shortlists AS (
    SELECT seed_id, listed.movie_id, listed.score AS text_score, {cosine("s", "m")} AS score
    FROM seed_lists listed
    LEFT JOIN movie_factors s ON s.movie_id = seed_id
    LEFT JOIN movie_factors m ON m.movie_id = listed.movie_id
    WHERE rank <= 100
)
SELECT request_id, {rank("request_id", "round(text_score, 6) DESC, movie_id")}, movie_id, text_score, score
FROM requests JOIN seeds USING (request_id) JOIN shortlists USING (seed_id)
QUALIFY rank <= coalesce(top_k, 10)
"""

IMPUTED_MOVIE_FACTORS = f"""
WITH {PLOTS}, {WEIGHTS}, {text_scores("SELECT movie_id FROM movies ANTI JOIN movie_factors USING (movie_id)")},
neighbors AS (
    SELECT query_id, score, features, {rank("query_id", "movie_id")}
    FROM overlaps_found JOIN movie_factors USING (movie_id) QUALIFY rank <= 10
)
SELECT query_id AS movie_id, position::INT AS position, sum(score * element) / sum(score) AS value,
       count(*)::INT AS n_neighbors
FROM (SELECT *, generate_subscripts(features, 1) AS position, unnest(features)::DOUBLE AS element FROM neighbors)
GROUP BY ALL
"""
