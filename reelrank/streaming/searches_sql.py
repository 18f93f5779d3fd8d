"""Reference SQL for the results of the ``searches`` streaming jobs after all input has been processed."""

from reelrank.jobs.common_sql import PLOTS, SEARCHES, WEIGHTS, matches
from reelrank.jobs.content_sql import SEED_LISTS

SEARCH_ANSWERS = f"""
WITH {PLOTS}, {WEIGHTS}, {SEARCHES}, {matches("distinct_searches")}, {SEED_LISTS}
SELECT request_id AS search_id, rank, seed_id, movie_id, score
FROM seeds JOIN seed_lists USING (seed_id) WHERE rank <= 10
"""

UNMATCHED_SEARCH_COUNTS = """
WITH tallies AS (
    SELECT lower(movie_name) AS search_text, count(DISTINCT search_id) AS n_searches,
           min(searched_at)::DATE AS first_day, max(searched_at)::DATE AS last_day
    FROM searches WHERE movie_name <> '' GROUP BY ALL
)
FROM tallies ANTI JOIN movies ON contains(lower(title), search_text)
"""
