"""Reference SQL for the jobs in ``merges``."""

from reelrank.jobs.common_sql import EVENTS, IS_USABLE, MOVIE_RECORDS, USABLE

MERGED_RATINGS = f"""
WITH {USABLE}, {EVENTS},
candidates AS (FROM usable UNION ALL BY NAME FROM events)
SELECT user_id, movie_id, rating, rated_at,
       CASE WHEN event_id IS NULL THEN 'kept'
            WHEN bool_or(event_id IS NULL) OVER (PARTITION BY user_id, movie_id) THEN 'updated'
            ELSE 'inserted' END AS action
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, event_id DESC NULLS LAST, rating DESC
) = 1
"""

MERGED_CATALOG = f"""
WITH {MOVIE_RECORDS}
SELECT movie_id, d.title, d.genres, m.credits, d.overview,
       CASE WHEN m.movie_id IS NULL THEN 'inserted'
            WHEN d.title IS DISTINCT FROM m.title OR d.genres IS DISTINCT FROM m.genres
                 OR d.overview IS DISTINCT FROM m.overview THEN 'updated'
            ELSE 'kept' END AS action
FROM delivered d LEFT JOIN movies m USING (movie_id)
UNION ALL
SELECT *, 'kept' FROM movies ANTI JOIN delivered USING (movie_id)
"""

APPENDED_RATINGS = f"""
SELECT user_id, movie_id, rating FROM (FROM ratings UNION ALL BY NAME FROM new_ratings) WHERE {IS_USABLE}
"""
