"""Reference SQL for the ``model_selection`` output columns that do not depend on the fitted model."""

from reelrank.jobs.common_sql import EVENTS, SPLITS, USABLE, uniform_hash


def _coverage_query(train_query: str, holdout_query: str) -> str:
    """Build a query for the holdout rows a trained model can score and the training-mean baseline RMSE on them."""
    return f"""
    WITH train AS ({train_query}), held_out AS ({holdout_query})
    SELECT (SELECT count(*) FROM train) AS n_train, count(*) AS n_scored,
           (SELECT count(*) FROM held_out) - count(*) AS n_dropped,
           sqrt(avg(((SELECT avg(rating) FROM train) - rating) ^ 2)) AS baseline_rmse
    FROM held_out SEMI JOIN train a USING (user_id) SEMI JOIN train b USING (movie_id)"""


SPLIT_SIZES = f"""
WITH {SPLITS}
SELECT validation.n_train, validation.n_scored AS n_validation, test.n_scored AS n_test, test.baseline_rmse
FROM ({_coverage_query("FROM splits WHERE split = 'train'", "FROM splits WHERE split = 'validation'")}) validation,
     ({_coverage_query("FROM splits WHERE split = 'train'", "FROM splits WHERE split = 'test'")}) test
"""

FEED_BASELINE = f"WITH {USABLE}, {EVENTS} SELECT n_scored, baseline_rmse FROM ({_coverage_query('FROM usable', 'FROM events')})"

FOLD_BASELINES = f"WITH {SPLITS} " + " UNION ALL ".join(
    f"""
    SELECT {fold} AS fold, n_train, n_scored, baseline_rmse
    FROM ({_coverage_query(f"FROM splits WHERE floor(5 * u) <> {fold}", f"FROM splits WHERE floor(5 * u) = {fold}")})"""
    for fold in range(5)
)

SAMPLE_COVERAGE = f"WITH {SPLITS} " + " UNION ALL ".join(
    f"""
    SELECT {step} AS step, {fraction}::DOUBLE AS fraction, n_train, n_scored, n_dropped
    FROM ({_coverage_query(f"FROM splits WHERE u < 0.8 AND {uniform_hash('sample')} < {fraction}", "FROM splits WHERE u >= 0.8")})"""
    for step, fraction in enumerate([0.00255, 0.01, 0.1, 0.5, 1], start=1)
)
