"""Exact summation of doubles, so results do not depend on the order of additions and subtractions.

Every finite double is an integer number of units of some power of two, its *scale*. Units with the same scale sum
exactly. Each scale covers 16 binary exponents, so typical values need only one and no dataset needs more than 130.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    floor,
    greatest,
    lit,
    log2,
    sort_array,
    struct,
    when,
)

EXPONENTS_PER_SCALE = 16
# Bits needed below a scale's lowest exponent: a double's 52 fraction bits, plus one in case the logarithm rounds up.
FRACTION_BITS = 53
MIN_SCALE = -1074


def as_scaled_integer(value: Column) -> list[Column]:
    """Decompose a finite ``value`` into ``scale`` and ``units`` such that it equals ``units * 2 ** scale`` exactly."""
    exponent = when(value != 0, log2(F.abs(value))).otherwise(0.0)
    min_exponent = (
        floor(exponent / EXPONENTS_PER_SCALE + 0.5) * EXPONENTS_PER_SCALE
        - EXPONENTS_PER_SCALE // 2
    )
    scale = greatest(min_exponent - FRACTION_BITS, lit(MIN_SCALE)).cast("int")
    units = value / F.pow(lit(2.0), scale)
    # Casting a double to decimal keeps only 17 digits, so split the units into two exact 64-bit integers first.
    high = (units / 2**32).cast("long")
    low = (units - high * float(2**32)).cast("long")
    return [
        scale.alias("scale"),
        (high.cast("decimal(20)") * 2**32 + low).cast("decimal(38)").alias("units"),
    ]


def collect_partial_sums() -> Column:
    """Aggregate one row per ``scale`` into an array of partial sums, sorted by ascending scale."""
    return sort_array(collect_list(struct("scale", "units")))


def divide_exact_sum(partial_sums: Column, divisor: Column) -> Column:
    """Return the total of ``partial_sums`` over ``divisor`` as a double. Dividing first avoids overflow in a mean."""

    def add(acc: Column, partial_sum: Column) -> Column:
        return acc + partial_sum["units"].cast("double") / divisor * F.pow(
            lit(2.0), partial_sum["scale"]
        )

    return aggregate(partial_sums, lit(0.0), add)
