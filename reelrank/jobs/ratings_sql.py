"""Reference SQL for the jobs in ``ratings``."""

from reelrank.jobs.common_sql import SPLITS, USABLE, uniform_hash

SAMPLED_RATINGS = f"WITH {USABLE} SELECT user_id, movie_id, rating FROM usable WHERE {uniform_hash('sample')} < 0.00255"

SPLIT_RATINGS = f"WITH {SPLITS} SELECT user_id, movie_id, rating, split FROM splits"

DATA_QUALITY_COUNTS = """
WITH paired AS (SELECT user_id, movie_id FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL),
counts AS (
    SELECT count(*) AS total,
           count(*) - count(user_id) AS null_user,
           count(*) - count(movie_id) AS null_movie,
           count(*) - count(rating) AS null_rating,
           count(*) FILTER (NOT isfinite(rating)) AS not_finite,
           count(*) FILTER (isfinite(rating) AND rating * 2 NOT IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10)) AS off_scale,
           count(movie_id) FILTER (movie_id NOT IN (SELECT movie_id FROM movies)) AS unknown_movie,
           count(*) FILTER (least(user_id, movie_id) < -(2 ^ 31) OR greatest(user_id, movie_id) >= 2 ^ 31) AS wide_id,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings)) AS repeated_row,
           (SELECT count(*) - count(DISTINCT (user_id, movie_id)) FROM paired) AS repeated_pair
    FROM ratings
)
FROM counts UNPIVOT (n_rows FOR check_name IN (COLUMNS(*)))
"""

MATRIX_STATS = f"""
WITH {USABLE}
SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       count(DISTINCT (user_id, movie_id)) AS n_pairs, n_pairs / nullif(n_users * n_movies, 0) AS density,
       avg(rating) AS mean_rating,
       (SELECT count(*) FROM movies ANTI JOIN usable USING (movie_id)) AS n_unrated,
       (SELECT coalesce(max(n), 0) FROM (SELECT count(*) AS n FROM usable GROUP BY user_id)) AS max_per_user,
       (SELECT coalesce(max(n), 0) FROM (SELECT count(*) AS n FROM usable GROUP BY movie_id)) AS max_per_movie
FROM usable
"""

EXACT_MATRIX_GROWTH = f"""
WITH {USABLE},
dated AS (SELECT *, date_trunc('month', rated_at)::DATE AS rated_month FROM usable WHERE rated_at IS NOT NULL)
SELECT month_start, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       count(DISTINCT (user_id, movie_id)) AS n_pairs
FROM (SELECT DISTINCT rated_month AS month_start FROM dated) JOIN dated ON rated_month <= month_start
GROUP BY month_start
"""
