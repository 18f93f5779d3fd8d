"""Column expressions for fixed-length numeric arrays and for ranking by score.

Sums are unrolled so that they run in generated code. Spark evaluates ``aggregate`` and ``zip_with`` in
interpreted mode.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    expr,
    lit,
    rint,
    sqrt,
    try_divide,
    zip_with,
)

# Scores are compared at six decimal places, so that summation order cannot reorder equal scores.
SCORE_SCALE = 1e6


def _balanced_sum(addends: list[str]) -> str:
    if len(addends) == 1:
        return addends[0]
    middle = len(addends) // 2
    return f"({_balanced_sum(addends[:middle])} + {_balanced_sum(addends[middle:])})"


def dot(left: str, right: str, size: int) -> Column:
    """Return the double-precision dot product of two array columns, or null if either is null."""
    return expr(
        _balanced_sum(
            [f"double({left}[{i}]) * double({right}[{i}])" for i in range(size)]
        )
    )


def norm(vector: str, size: int) -> Column:
    """Return the L2 norm of an array column."""
    return sqrt(dot(vector, vector, size))


def cosine(left: str, right: str, size: int) -> Column:
    """Return the cosine similarity of two array columns, or 0 if either is null or a zero vector."""
    return coalesce(
        try_divide(dot(left, right, size), norm(left, size) * norm(right, size)),
        lit(0.0),
    )


def l2_normalize(vector: str, size: int) -> Column:
    """Normalize an array column to a unit vector of doubles. A zero vector stays zero."""
    norms = array_repeat(norm(vector, size), size)
    return zip_with(
        vector,
        norms,
        lambda value, l2_norm: coalesce(try_divide(value, l2_norm), lit(0.0)),
    )


def vector_sum(vector: str, size: int) -> Column:
    """Aggregate an array column into its element-wise sum, using map-side partial aggregation."""
    return expr(f"array({', '.join(f'sum({vector}[{i}])' for i in range(size))})")


def vector_mean(vector: str, size: int) -> Column:
    """Aggregate an array column into its element-wise mean, or a zero vector if every array is null."""
    return expr(
        f"array({', '.join(f'coalesce(avg({vector}[{i}]), 0)' for i in range(size))})"
    )


def score_key(score: Column | str) -> Column:
    """Scale and round a score to get its sort key."""
    column = col(score) if isinstance(score, str) else score
    return rint(column * SCORE_SCALE)


def ranking_order(score_col: str, tie_break_col: str) -> list[Column]:
    """Return the sort order used by all rankings: score descending, with ties broken by ascending id."""
    return [score_key(score_col).desc(), col(tie_break_col).asc()]
