"""Reference SQL for the results of the ``ratings`` streaming jobs after all input has been processed."""

from reelrank.jobs.common_sql import EVENTS, RMSE, predictions

LANDED_EVENTS = f"""
WITH {EVENTS} SELECT event_id, user_id, movie_id, rating, received_at::DATE AS received_day FROM events
"""

MOVIE_STATS = f"""
WITH {EVENTS},
marked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, event_id DESC) AS age
    FROM events
)
SELECT movie_id, count(*) FILTER (age = 1) AS n_users, avg(rating) FILTER (age = 1) AS mean_rating,
       count(*) FILTER (age > 1) AS n_replaced
FROM marked GROUP BY movie_id
"""

DAILY_ERROR = f"""
WITH {EVENTS}, {predictions("events")}
SELECT rated_at::DATE AS rated_day, count(prediction) AS n_scored, count(*) - count(prediction) AS n_dropped, {RMSE}
FROM predictions WHERE rated_at IS NOT NULL GROUP BY ALL
"""

WEEKLY_TOP_MOVIES = f"""
WITH {EVENTS},
counts AS (
    SELECT rated_at::DATE - days_back::INT AS window_start, movie_id, count(DISTINCT user_id) AS n_users
    FROM events SEMI JOIN movies USING (movie_id), range(7) AS shifts(days_back)
    WHERE rated_at IS NOT NULL GROUP BY ALL
)
SELECT window_start, (row_number() OVER (PARTITION BY window_start ORDER BY n_users DESC, movie_id))::INT AS rank,
       movie_id, n_users
FROM counts QUALIFY rank <= 10
"""
