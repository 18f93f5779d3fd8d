"""Row numbering and top-k within groups, without sending a large group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    row_number,
    spark_partition_id,
)

from reelrank.plans.limits import get_limits, shuffle_partitions
from reelrank.plans.staging import stage

# Up to this rank, Spark applies the per-group limit map-side, before the window shuffle.
MAP_SIDE_RANK_LIMIT = 1000


def add_row_number(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    name: str,
    largest_group: int | None = None,
) -> DataFrame:
    """Add a bigint column ``name`` with 1-based row numbers per group; an empty ``group_by`` means one group.

    ``order_by`` must define a total order and the ``group_by`` columns must be non-null. A plain window is used when
    ``largest_group``, an upper bound on group size, fits in one task. Otherwise the rows are range-partitioned and
    numbered per partition, and a group that spans partitions is offset by its row count in the preceding ones.
    """
    if largest_group is not None and largest_group <= get_limits(df).group_rows:
        return df.withColumn(
            name,
            row_number()
            .over(Window.partitionBy(*group_by).orderBy(*order_by))
            .cast("long"),
        )

    partitioned = df.repartitionByRange(shuffle_partitions(df), *group_by, *order_by)
    staged = stage(partitioned.withColumn("_slice", spark_partition_id()))
    slice_keys = [*group_by, "_slice"]
    preceding_slices = (
        Window.partitionBy(*group_by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a partition's first group can start in an earlier partition, so there is at most one offset per partition.
    offsets = (
        staged.groupBy(*slice_keys)
        .count()
        .select(*slice_keys, F.sum("count").over(preceding_slices).alias("_shift"))
        .dropna()
    )
    return (
        staged.withColumn(
            "_number",
            row_number().over(Window.partitionBy(*slice_keys).orderBy(*order_by)),
        )
        .join(broadcast(offsets), slice_keys, "left")
        .select(*df.columns, (col("_number") + coalesce("_shift", lit(0))).alias(name))
    )


def top_k(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group in the given total order, with a 1-based ``rank``."""
    if k > MAP_SIDE_RANK_LIMIT:
        ranked = add_row_number(df, group_by, order_by, "rank")
    else:
        ranked = df.withColumn(
            "rank", row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
        )
    return ranked.filter(col("rank") <= k).withColumn("rank", col("rank").cast("int"))
