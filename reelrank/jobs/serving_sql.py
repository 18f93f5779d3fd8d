"""Reference SQL for the jobs in ``serving``."""

from reelrank.jobs.common_sql import UNSEEN_SCORES, cosine, predictions, rank

PREDICTED_RATINGS = f"""
WITH {predictions("ratings")} SELECT user_id, movie_id, prediction FROM predictions WHERE prediction IS NOT NULL
"""

TOP_UNSEEN_MOVIES = f"""
WITH {UNSEEN_SCORES} SELECT user_id, rank, movie_id, title, score FROM top_tens JOIN movies USING (movie_id)
"""

TOP_USERS_PER_MOVIE = f"""
WITH {UNSEEN_SCORES}
SELECT movie_id, {rank("movie_id", "user_id")}, user_id, score FROM unseen_scores QUALIFY rank <= 10
"""


def _nearest_neighbors_query(vectors_query: str, id_col: str) -> str:
    return f"""
WITH vectors AS ({vectors_query}),
pairs AS (
    SELECT a.{id_col}, b.{id_col} AS similar_id, {cosine("a", "b")} AS score
    FROM vectors a JOIN vectors b ON a.{id_col} <> b.{id_col}
)
SELECT {id_col}, {rank(id_col, "similar_id")}, similar_id, score FROM pairs QUALIFY rank <= 10
"""


SIMILAR_MOVIES = _nearest_neighbors_query(
    "FROM movie_factors SEMI JOIN movies USING (movie_id)", "movie_id"
)

SIMILAR_USERS = _nearest_neighbors_query("FROM user_factors", "user_id")
