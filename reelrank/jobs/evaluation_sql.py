"""Reference SQL for the jobs in ``evaluation``."""

from reelrank.jobs.common_sql import (
    EVENTS,
    GENRE_SET,
    GENRES,
    RMSE,
    SPLITS,
    UNSEEN_SCORES,
    USABLE,
    WEIGHTS,
    predictions,
)

STORED_MODEL_RMSE = f"""
WITH {USABLE}, {predictions("usable")}
SELECT {RMSE}, count(prediction) AS n_scored, count(*) - count(prediction) AS n_dropped FROM predictions
"""


def _band(key: str) -> str:
    rating_count = (
        f"(SELECT count(*) FROM usable WHERE usable.{key} = predictions.{key})"
    )
    return f"(SELECT max(band) FROM unnest([0, 1, 10, 100, 1000]) AS bands(band) WHERE band <= {rating_count})"


RMSE_BY_ACTIVITY = f"""
WITH {USABLE}, {EVENTS}, {predictions("events")}
SELECT user_band, movie_band, count(*) AS n_events, count(prediction) AS n_scored, {RMSE}
FROM (SELECT *, {_band("user_id")} AS user_band, {_band("movie_id")} AS movie_band FROM predictions)
GROUP BY ALL
"""

COLD_START_COUNTS = f"""
WITH {SPLITS}, train AS (FROM splits WHERE split = 'train'),
held_out AS (
    SELECT *, user_id IN (SELECT user_id FROM train) AS user_known,
           movie_id IN (SELECT movie_id FROM train) AS movie_known
    FROM splits WHERE split <> 'train'
)
SELECT split, user_known, movie_known,
       count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies
FROM held_out GROUP BY ALL
"""

RANKING_METRICS = f"""
WITH {UNSEEN_SCORES},
relevant AS (
    SELECT DISTINCT user_id, movie_id
    FROM new_ratings SEMI JOIN unseen_scores USING (user_id, movie_id) WHERE rating BETWEEN 4 AND 5
),
per_user AS (
    SELECT count(*) AS n_relevant, count(rank) AS hits, coalesce(sum(1 / log2(rank + 1)), 0) AS gain
    FROM relevant LEFT JOIN top_tens USING (user_id, movie_id) GROUP BY user_id
)
SELECT count(*) AS n_users, coalesce(sum(hits), 0)::BIGINT AS n_hits,
       avg(hits / 10) AS precision_at_10, avg(hits / n_relevant) AS recall_at_10,
       avg(gain / list_sum([1 / log2(place + 1) FOR place IN generate_series(1, least(10, n_relevant))])) AS ndcg_at_10
FROM per_user
"""

RECOMMENDATION_DIVERSITY = f"""
WITH {UNSEEN_SCORES},
per_user AS (
    SELECT len(list_distinct(flatten(list({GENRE_SET})))) AS n_genres
    FROM top_tens JOIN movies USING (movie_id) GROUP BY user_id
),
totals AS (
    SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies, avg(score) AS mean FROM top_tens
)
SELECT n_users, n_movies, nullif(n_movies, 0) / (SELECT count(*) FROM movies) AS coverage,
       (SELECT max(n) FROM (SELECT count(*) AS n FROM top_tens GROUP BY movie_id)) / n_users AS top_movie_share,
       mean AS mean_score, (SELECT avg(n_genres) FROM per_user) AS mean_genres
FROM totals
"""

BASELINE_ERRORS = f"""
WITH {SPLITS}, {GENRES}, {WEIGHTS}, train AS (FROM splits WHERE split <> 'test'),
test AS (
    SELECT *, (SELECT avg(rating) FROM train) AS mean
    FROM splits SEMI JOIN train a USING (user_id) SEMI JOIN train b USING (movie_id) WHERE split = 'test'
),
cosines AS (
    SELECT a.movie_id, b.movie_id AS rated_id, sum(a.weight * b.weight) AS cosine
    FROM weights a JOIN weights b USING (term) GROUP BY ALL
),
by_content AS (
    SELECT pair.user_id, pair.movie_id, sum(cosine * train.rating) / sum(cosine) AS prediction
    FROM (SELECT DISTINCT user_id, movie_id FROM test) pair
    JOIN train USING (user_id)
    JOIN cosines ON cosines.movie_id = pair.movie_id AND rated_id = train.movie_id
    GROUP BY ALL
)
SELECT count(*) AS n_scored, sqrt(avg((mean - rating) ^ 2)) AS mean_rmse,
       sqrt(avg((coalesce(prediction, mean) - rating) ^ 2)) AS content_rmse
FROM test LEFT JOIN by_content USING (user_id, movie_id)
"""
