"""Mergeable quantile sketches stored as DataFrames (Masson, Rim and Lee, DDSketch, 2019).

A sketch is a histogram with logarithmically spaced bins. Merging sums the bin counts, so the result is independent
of partitioning, and the sketch of a stored corpus can be merged with that of a new crawl.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, lit, log, when

RELATIVE_ERROR = 0.005
BIN_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
# Sentinel bin for zero: it sorts below the bin of any positive double, and its value underflows to zero.
ZERO_BIN = -(10**6)


def sketch(df: DataFrame, group_cols: Sequence[str], value: Column) -> DataFrame:
    """Build a sketch per group as ``(*group_cols, bin, n)``, ignoring nulls. Values must be finite and non-negative."""
    bin_idx = when(value > 0, ceil(log(value) / math.log(BIN_GROWTH_FACTOR))).otherwise(
        ZERO_BIN
    )
    return (
        df.filter(value.isNotNull())
        .groupBy(*group_cols, bin_idx.alias("bin"))
        .agg(count("*").alias("n"))
    )


def merge(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge sketches by ``group_cols``, summing their bin counts."""
    return sketches.groupBy(*group_cols, "bin").agg(F.sum("n").alias("n"))


def quantiles(
    sketches: DataFrame, group_cols: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each group's value count ``n`` and a quantile column per named probability, within ``RELATIVE_ERROR``.

    A group has about 230 bins per order of magnitude that its values span, regardless of the number of values.
    """
    window = Window.partitionBy(*group_cols)
    cdf = sketches.withColumn(
        "share", F.sum("n").over(window.orderBy("bin")) / F.sum("n").over(window)
    )
    bin_value = 2 * F.pow(lit(BIN_GROWTH_FACTOR), "bin") / (BIN_GROWTH_FACTOR + 1)
    quantile_cols = (
        F.min(when(col("share") >= p, bin_value)).alias(name)
        for name, p in probabilities.items()
    )
    return cdf.groupBy(*group_cols).agg(F.sum("n").alias("n"), *quantile_cols)
