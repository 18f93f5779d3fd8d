"""Skew-aware joins that stay balanced when one join key holds a large share of the rows."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    first,
    inline,
    lit,
    pmod,
    posexplode,
    rand,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    IntegralType,
    StringType,
    StructType,
)

from reelrank.plans.limits import get_limits, count_chunks, shuffle_partitions
from reelrank.plans.staging import stage
from reelrank.plans.tiles import ROWS_PER_TASK, repartition_for_output

# Keys outside the top 10,000 hold under 0.01% of the rows each, so adaptive query execution (AQE) can balance them.
MAX_SALTED_KEYS = 10_000
SAMPLED_ROWS_PER_SALT = 100
KEYS_PER_BUCKET = 1024
MAX_PUSHDOWN_KEYS = 256

Keys = str | Sequence[str]


def _extra_bytes(expr: str, data_type: DataType) -> str:
    """Build a SQL expression for a value's variable-length size in bytes, excluding its fixed-width slot."""
    if isinstance(data_type, StringType | BinaryType):
        return f"coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, ArrayType):
        element_bytes = _extra_bytes("element", data_type.elementType)
        if element_bytes == "0":
            return f"coalesce(8L * array_size({expr}), 0)"
        return f"coalesce(aggregate({expr}, 0L, (total, element) -> total + 8 + {element_bytes}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            f"8 + {_extra_bytes(f'{expr}.`{field.name}`', field.dataType)}"
            for field in data_type
        )
    return "0"


def _row_bytes(df: DataFrame) -> Column:
    return F.expr(
        " + ".join(
            f"16L + {_extra_bytes(f'`{field.name}`', field.dataType)}"
            for field in df.schema
        )
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Measure ``df`` and return whether it is small enough to broadcast.

    The optimizer's estimate is unreliable because it is based on compressed file sizes and ignores ``explode``.
    """
    [(total_bytes,)] = df.select(F.sum(_row_bytes(df))).collect()
    return (total_bytes or 0) <= get_limits(df).broadcast_bytes


def bucket(n_buckets: Column | int, *columns: Column | str) -> Column:
    """Hash the columns to a bucket from 0 to ``n_buckets - 1``. The result is deterministic across task retries."""
    return pmod(xxhash64(*columns), lit(n_buckets)).cast("int")


def _key_list(on: Keys) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


@dataclass(frozen=True)
class _KeyProfile:
    """Join key statistics for the larger side of a join.

    Attributes:
        fits_broadcast: whether the key columns of all rows are small enough to broadcast.
        hot: hashes of the keys with too many rows for one task, each with its salt count; None if there are none.
    """

    fits_broadcast: bool
    hot: DataFrame | None


def _profile_keys(df: DataFrame, *key_lists: list[str]) -> list[_KeyProfile]:
    """Profile the keys of several joins in one scan.

    Sizes cover all rows. Hot keys are estimated from a sample, which affects the balance of a join but not its result.
    """
    limits = get_limits(df)
    fraction = min(1.0, SAMPLED_ROWS_PER_SALT / limits.group_rows)

    def build_entry(keys: list[str]) -> Column:
        sampled_key = when(col("_sampled"), xxhash64(*keys))
        return struct(
            sampled_key.alias("_key"), _row_bytes(df.select(*keys)).alias("size")
        )

    n_salts = ceil(count("_key") / (fraction * limits.group_rows)).cast("int")
    key_stats = stage(
        df.withColumn("_sampled", rand(0) < fraction)
        .select(
            posexplode(array(*map(build_entry, key_lists))).alias("number", "entry")
        )
        .select("number", "entry.*")
        .groupBy("number", "_key")
        .agg(n_salts.alias("_n_lanes"), F.sum("size").alias("size"))
    )
    join_stats = key_stats.groupBy("number").agg(F.sum("size"), F.max("_n_lanes"))
    stats_by_join = {join_index: stats for join_index, *stats in join_stats.collect()}

    def build_profile(join_index: int) -> _KeyProfile:
        key_bytes, max_salts = stats_by_join.get(join_index, (0, 0))
        hot_keys = key_stats.filter(
            (col("number") == join_index) & (col("_n_lanes") > 1)
        ).select("_key", "_n_lanes")
        top_keys = (
            stage(hot_keys.orderBy(desc("_n_lanes")).limit(MAX_SALTED_KEYS))
            if max_salts > 1
            else None
        )
        return _KeyProfile(key_bytes <= limits.broadcast_bytes, top_keys)

    return [build_profile(join_index) for join_index in range(len(key_lists))]


def _is_exact_type(data_type: DataType) -> bool:
    """Return whether the type is integral, a string, or a struct containing only such types."""
    if isinstance(data_type, StructType):
        return all(_is_exact_type(field.dataType) for field in data_type)
    return isinstance(data_type, IntegralType | StringType)


def _salt_hot_keys(
    skewed_df: DataFrame,
    other_df: DataFrame,
    keys: list[str],
    hot_keys: DataFrame | None,
    salt_col: str,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt the hot keys in ``skewed_df`` and replicate the matching ``other_df`` rows for every salt value.

    The salt is a hash of the row's join keys and its integer and string columns. Random numbers and floating-point
    sums are avoided so that it is deterministic across task retries. Duplicate rows therefore share a salt, and AQE
    handles the remaining skew. Returns both sides and their join keys.
    """
    if hot_keys is None:
        return skewed_df, other_df, keys

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        hashed = df.withColumn("_key", xxhash64(*keys))
        return hashed.join(broadcast(hot_keys), "_key", "left").select(
            *df.columns, salt.alias(salt_col)
        )

    n_salts = coalesce("_n_lanes", lit(1))
    all_salts = explode(sequence(lit(0), n_salts - 1))
    hash_cols = [
        field.name for field in skewed_df.schema if _is_exact_type(field.dataType)
    ]
    return (
        add_salt(skewed_df, bucket(n_salts, *keys, *hash_cols)),
        add_salt(other_df, all_salts),
        [*keys, salt_col],
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Keys,
    how: str = "inner",
    *,
    costly: bool = False,
    reused: bool = False,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a lookup table that has few rows per key and is cheap to read.

    A small lookup table is broadcast. Otherwise both sides are shuffled with the hot keys salted, and if the keys of
    ``df`` can be broadcast, the lookup table is first filtered to them. Two hints avoid recomputation in that plan.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        costly: ``df`` takes more than a scan to compute, so stage it before detecting hot keys.
        reused: the result will be read several times, so stage it to avoid repeating the shuffle.
    """
    return lookup_join_all(df, [(lookup_df, on)], how, costly=costly, reused=reused)


def lookup_join_all(
    df: DataFrame,
    lookups: Sequence[tuple[DataFrame, Keys]],
    how: str = "inner",
    *,
    costly: bool = False,
    reused: bool = False,
) -> DataFrame:
    """Apply ``lookup_join`` for each ``(lookup_df, keys)`` in order, scanning ``df`` at most once to plan all joins."""
    broadcast_flags = [fits_broadcast(lookup_df) for lookup_df, _ in lookups]
    if costly and not all(broadcast_flags):
        df = stage(df)
    shuffled_keys = [
        _key_list(on)
        for (_, on), can_broadcast in zip(lookups, broadcast_flags)
        if not can_broadcast
    ]
    joined = df
    profiles = iter(_profile_keys(df, *shuffled_keys) if shuffled_keys else [])
    for (lookup_df, on), can_broadcast in zip(lookups, broadcast_flags):
        keys = _key_list(on)
        if can_broadcast:
            joined = joined.join(broadcast(lookup_df), keys, how)
            continue
        profile = next(profiles)
        if profile.fits_broadcast:
            lookup_df = lookup_df.join(broadcast(df.select(*keys)), keys, "left_semi")
        joined, lookup_df, keys = _salt_hot_keys(
            joined, lookup_df, keys, profile.hot, "_lane"
        )
        joined = joined.join(lookup_df.hint("merge"), keys, how).drop("_lane")
    return stage(joined) if reused and not all(broadcast_flags) else joined


def with_salt(df: DataFrame, key: str) -> DataFrame:
    """Add a salt column, ``lane``, that splits keys with too many rows for one task and is 0 for all other keys."""
    hot_keys = _profile_keys(df, [key])[0].hot
    return (
        df.withColumn("lane", lit(0))
        if hot_keys is None
        else _salt_hot_keys(df, df, [key], hot_keys, "lane")[0]
    )


def stage_sorted(df: DataFrame, key: str, n_rows: int = 0) -> DataFrame:
    """Stage ``df`` sorted by ``key``, so that ``push_down_keys`` can skip most of its files and pages.

    If ``n_rows`` is given, a large table is sorted in as many partitions as it needs instead of the session default.
    """
    n_partitions = count_chunks(n_rows, ROWS_PER_TASK)
    is_large = n_partitions > shuffle_partitions(df)
    partitioned = (
        df.repartitionByRange(n_partitions, key)
        if is_large
        else df.repartitionByRange(key)
    )
    return stage(partitioned.sortWithinPartitions(key))


def push_down_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return a superset of the rows of ``df`` whose ``key`` occurs in ``keys_df``, which should be cheap to read.

    If ``keys_df`` has few rows, its keys are pushed down to the scan as a predicate. This enables data skipping on a
    Parquet table that is sorted by the key.
    """
    values = [value for (value,) in keys_df.select(key).take(MAX_PUSHDOWN_KEYS + 1)]
    return (
        df.filter(col(key).isin(set(values)))
        if len(values) <= MAX_PUSHDOWN_KEYS
        else df
    )


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join ``df`` on all columns of ``keys_df``, applying ``push_down_keys`` to the first column."""
    return lookup_join(
        push_down_keys(df, keys_df, keys_df.columns[0]),
        keys_df,
        keys_df.columns,
        "left_semi",
    )


def join_many_to_many(left: DataFrame, right: DataFrame, on: Keys) -> DataFrame:
    """Inner-join two DataFrames, either of which may have hot keys. Both sides should be cheap to read."""
    keys = _key_list(on)
    if fits_broadcast(right):
        return left.join(broadcast(right), keys)
    left, right, keys = _salt_hot_keys(
        left, right, keys, _profile_keys(left, keys)[0].hot, "_left_lane"
    )
    right, left, keys = _salt_hot_keys(
        right, left, keys, _profile_keys(right, keys)[0].hot, "_right_lane"
    )
    return left.join(right.hint("merge"), keys).drop("_left_lane", "_right_lane")


def replicate_per_key(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Cross-join ``df`` with ``keys_df``, for results that inherently cover a whole table per request.

    Keys are grouped into buckets of bounded size and exploded next to the rows of ``df``, after any shuffle.
    """
    replicated, buckets, _ = replicate_to_buckets(df, keys_df)
    return lookup_join(replicated, buckets, "_bundle").select(
        inline("_keys"), *df.columns
    )


def replicate_to_buckets(
    df: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame, Column]:
    """Return ``df`` replicated per key bucket, the buckets as ``(_bundle, _keys)``, and the bucket id expression."""
    n_keys = keys_df.count()
    n_buckets = count_chunks(n_keys, KEYS_PER_BUCKET)
    bucket_id = bucket(n_buckets, *keys_df.columns).alias("_bundle")
    buckets = keys_df.groupBy(bucket_id).agg(
        collect_list(struct(*keys_df.columns)).alias("_keys")
    )
    all_buckets = explode(sequence(lit(0), lit(n_buckets - 1)))
    replicated = repartition_for_output(
        df.withColumn("_bundle", all_buckets),
        [*df.columns, "_bundle"],
        df.count() * n_keys,
    )
    return replicated, buckets, bucket_id


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine single-row DataFrames with different columns into one row."""
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), summaries
    )
    return unioned.agg(
        *(first(name, ignorenulls=True).alias(name) for name in unioned.columns)
    )
