"""Reference SQL for the jobs in ``vocabulary``."""

from reelrank.jobs.common_sql import MOVIE_RECORDS, PLOTS, WEIGHTS, term_occurrences

ALL_TERMS = r"SELECT movie_id, unnest(regexp_extract_all(lower(overview), '[\p{L}\p{N}_]{2,}')) AS term FROM movies"

COUNTED_TERMS = f"WITH {PLOTS} {term_occurrences('docs')}"

VOCABULARY = f"WITH {PLOTS}, {WEIGHTS} FROM vocabulary"

TERM_WEIGHTS = f"""
WITH docs AS (SELECT movie_id, concat_ws(' ', genres, credits, overview) AS body FROM movies), {WEIGHTS} FROM weights
"""

REFRESHED_VOCABULARY = f"""
WITH {PLOTS}, {MOVIE_RECORDS},
new_docs AS (SELECT movie_id, overview AS body FROM delivered UNION ALL FROM docs ANTI JOIN delivered USING (movie_id)),
earlier AS (SELECT term, count(DISTINCT movie_id) AS n FROM ({term_occurrences("docs")}) GROUP BY term),
later AS (SELECT term, count(DISTINCT movie_id) AS n FROM ({term_occurrences("new_docs")}) GROUP BY term)
SELECT term, coalesce(earlier.n, 0) AS old_df, coalesce(later.n, 0) AS df,
       ln((1 + (SELECT count(*) FROM new_docs)) / (1 + later.n)) + 1 AS idf
FROM earlier FULL JOIN later USING (term)
"""
