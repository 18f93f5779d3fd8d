"""Reference SQL for the jobs in ``titles``."""

from reelrank.jobs.common_sql import SEARCHES, USABLE, matches

TITLE_MATCHES = (
    f"WITH {matches()} SELECT request_id, movie_id, match_number, title FROM matches"
)


def _outcomes_cte(requests_table: str) -> str:
    return f"""{matches(requests_table)},
outcomes AS (
    SELECT request_id,
           CASE WHEN coalesce(movie_name, '') = '' THEN 'invalid' WHEN n_matches IS NULL THEN 'no_match'
                WHEN seed_id IS NULL THEN 'bad_choice' ELSE 'resolved' END AS status,
           coalesce(n_matches, 0) AS n_matches, seed_id
    FROM {requests_table}
    LEFT JOIN (SELECT DISTINCT request_id, n_matches FROM matches) USING (request_id)
    LEFT JOIN seeds USING (request_id)
)"""


REQUEST_OUTCOMES = f"WITH {_outcomes_cte('requests')} FROM outcomes"

SEARCH_OUTCOMES = f"""
WITH {SEARCHES}, {_outcomes_cte("distinct_searches")}
SELECT request_id AS search_id, status, n_matches, seed_id AS movie_id FROM outcomes
"""

NEW_USER_IDS = """
SELECT request_id, (SELECT coalesce(max(user_id), 0) FROM ratings) + row_number() OVER (ORDER BY request_id) AS user_id
FROM requests
"""

SEED_RATINGS = f"""
WITH {matches()}
SELECT request_id, movie_id, user_id, 5::DOUBLE AS rating FROM matches JOIN ({NEW_USER_IDS}) USING (request_id)
"""

TRAINING_SIZE = f"""
WITH {USABLE}, {matches()} SELECT (SELECT count(*) FROM usable) + (SELECT count(*) FROM matches) AS n_ratings
"""

UNSEEN_CANDIDATES = f"""
WITH {matches()}
SELECT request_id, movie_id FROM (SELECT DISTINCT request_id FROM matches), movies
EXCEPT SELECT request_id, movie_id FROM matches
"""
