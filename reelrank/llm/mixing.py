"""Weighted source mixing by hash-threshold sampling, implemented with DataFrame functions only.

Each document has a deterministic hash *position*. A source whose target is 2.4 times its size is included twice in
full, plus once more up to the threshold position below which 40% of its words fall. The threshold is found by building
a histogram of word counts by hash bucket and iteratively refining the boundary bucket, so documents are never sorted.
Positions are independent of the budget, so the mix for a smaller budget is a subset of the mix for a larger one.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    inline,
    least,
    lit,
    regexp_count,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from reelrank.llm.corpus import WORD, wrap_rows_in_struct, document_key, text_or_empty
from reelrank.plans.joins import lookup_join
from reelrank.plans.staging import stage, stage_and_measure

POSITION_BITS = 60
BITS_PER_HISTOGRAM = 12

Weights = DataFrame | Mapping[str | None, float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budgets: Sequence[float] = (1.0,),
    max_repeats: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Return ``(doc_id, size, source_size, target, taken, copies, source, budget)`` per input row and budget.

    Sizes are word counts. A budget is a multiple of the total corpus size and is allocated to sources by weight. Each
    ``target`` is capped at ``max_repeats`` times the source's size, and the excess is redistributed to other sources by
    weight. A source's total ``taken`` differs from its target by at most half the size of the threshold document.

    ``weights`` is a source-to-weight mapping or a ``(source, weight)`` table. Sources without a positive weight are not
    sampled. A null source is treated as a regular source, null texts have size 0, and null ids are passed through.
    Duplicate rows each count but share a position, so they are sampled together. Texts are never truncated, other
    columns are ignored, and empty input returns no rows. Results are deterministic regardless of partitioning.
    """
    sizes = _compute_doc_sizes(docs, seed)
    plan = lookup_join(
        sizes, _compute_quotas(sizes, weights, budgets, max_repeats), "origin"
    ).withColumn("copies", _copy_count())
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "copies",
        "origin.source",
        "budget",
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_repeats: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Return one row per copy planned by ``plan_mix``, numbered from 1 in a new or overwritten ``copy`` column."""
    quotas = _compute_quotas(
        _compute_doc_sizes(docs, seed), weights, [budget], max_repeats
    )
    rows = lookup_join(
        wrap_rows_in_struct(
            docs, origin=_source_join_key(), position=_hash_position(seed)
        ),
        quotas,
        "origin",
    )
    repeated = rows.filter(_copy_count() > 0).select(
        "row", explode(sequence(lit(1), _copy_count())).alias("copy")
    )
    return repeated.select(
        col("row").withField("copy", col("copy")).alias("row")
    ).select("row.*")


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to form a null-safe join key."""
    return struct(col("source").cast("string").alias("source"))


def _hash_position(seed: int) -> Column:
    return shiftrightunsigned(xxhash64(lit(seed), document_key()), 64 - POSITION_BITS)


def _copy_count() -> Column:
    return col("full_copies") + (col("position") < col("threshold")).cast("int")


def _compute_doc_sizes(docs: DataFrame, seed: int) -> DataFrame:
    size = regexp_count(text_or_empty(), lit(WORD)).cast("long").alias("size")
    return stage(
        docs.select(
            "doc_id",
            _source_join_key().alias("origin"),
            _hash_position(seed).alias("position"),
            size,
        )
    )


def _compute_quotas(
    sizes: DataFrame, weights: Weights, budgets: Sequence[float], max_repeats: int
) -> DataFrame:
    """Compute the target size, number of full copies and extra-copy threshold for each source and budget."""
    if not budgets or min(budgets) < 0 or max_repeats < 1:
        raise ValueError(
            "Give at least one budget, none negative, and let max_repeats be 1 or more."
        )
    if isinstance(weights, Mapping):
        entries = [
            struct(lit(name).cast("string"), lit(float(weight)))
            for name, weight in weights.items()
        ]
        weights_array = array(*entries).cast(
            "array<struct<source: string, weight: double>>"
        )
        weights = sizes.sparkSession.range(1).select(inline(weights_array))
    is_valid = (col("weight") > 0) & (col("weight") < float("inf"))
    weights = weights.filter(is_valid).select(
        _source_join_key().alias("origin"), col("weight").cast("double")
    )
    sources = stage(
        sizes.select("origin", "size")
        .unionByName(weights, allowMissingColumns=True)
        .groupBy("origin")
        .agg(
            F.sum("size").alias("source_size"),
            coalesce(F.max("weight"), lit(0.0)).alias("weight"),
        )
        .filter(col("source_size").isNotNull())
    )
    targets = reduce(
        DataFrame.union,
        (_targets(sources, budget, max_repeats) for budget in set(budgets)),
    )
    full_copies = coalesce(floor(try_divide("target", "source_size")), lit(0)).cast(
        "int"
    )
    remaining = col("target") - full_copies * col("source_size")
    return _with_thresholds(
        sizes, targets.withColumns({"full_copies": full_copies, "missing": remaining})
    )


def _targets(sources: DataFrame, budget: float, max_repeats: int) -> DataFrame:
    """Allocate the budget by water-filling: raise the words per unit weight until uncapped sources cover the rest."""
    weight = col("weight")
    cap = max_repeats * col("source_size")
    scale, prev_n_capped = 0.0, None
    while True:
        is_capped = (weight > 0) & (weight * scale >= cap)
        total_words, n_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            target = least(weight * scale, cap.cast("double"))
            return sources.select(
                "origin",
                lit(float(budget)).alias("budget"),
                "source_size",
                target.alias("target"),
            )
        scale = max(
            scale, (budget * total_words - (capped_words or 0)) / uncapped_weight
        )
        prev_n_capped = n_capped


def _with_thresholds(sizes: DataFrame, quotas: DataFrame) -> DataFrame:
    """Replace each quota's ``missing`` word count with the ``threshold`` position below which that many words fall."""
    quota_cols = [name for name in quotas.columns if name != "missing"]
    remaining = col("missing")
    words = col("words")
    resolved = [
        quotas.filter(remaining <= 0).select(
            *quota_cols, lit(0).cast("long").alias("threshold")
        )
    ]
    pending = quotas.filter(remaining > 0).withColumn("bucket", lit(0).cast("long"))
    for bits in range(POSITION_BITS, 0, -BITS_PER_HISTOGRAM):
        bucket_docs = lookup_join(
            sizes.withColumn("bucket", shiftright("position", bits)),
            pending,
            ["origin", "bucket"],
        )
        sub_bucket = shiftright("position", bits - BITS_PER_HISTOGRAM).alias("bucket")
        histogram = bucket_docs.groupBy(*quota_cols, "missing", sub_bucket).agg(
            F.sum("size").alias("words"),
            F.min("position").alias("first"),
            F.max("position").alias("last"),
        )
        preceding = (
            F.sum(words).over(Window.partitionBy("origin", "budget").orderBy("bucket"))
            - words
        )
        boundaries = histogram.withColumn("missing", remaining - preceding).filter(
            (remaining > 0) & (remaining <= words)
        )
        is_splittable = col("first") < col("last")
        boundaries, (any_splittable,) = stage_and_measure(
            boundaries, bool_or(is_splittable)
        )
        threshold = col("first") + (2 * remaining >= words).cast("long")
        resolved.append(
            boundaries.filter(~is_splittable).select(
                *quota_cols, threshold.alias("threshold")
            )
        )
        if not any_splittable:
            break
        pending = boundaries.filter(is_splittable).select(
            *quota_cols, "missing", "bucket"
        )
    return reduce(DataFrame.union, resolved)
