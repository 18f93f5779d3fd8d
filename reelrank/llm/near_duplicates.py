"""Cluster near-duplicate documents using similarity sketches, LSH banding and exact verification.

Documents whose sketches match across a whole band share a bucket. Clustering needs only enough links to connect each
group, so candidate pairs are never materialized:

1. Deduplicate documents with identical shingle sets.
2. Verify each document against the leaders of its buckets. This connects nearly all of a group at linear cost.
3. Prune the remaining hot buckets using an exact overlap bound (see ``overlap_bounds``).
4. Exhaustively search buckets that still contain multiple groups, skipping pairs within the largest group.

All comparisons run in *tiles*: a left and a right block of bounded size, for which a task returns a spanning forest.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    stack,
    struct,
    substring,
    when,
    xxhash64,
)

from reelrank.llm.components import connected_components
from reelrank.llm.corpus import wrap_rows_in_struct
from reelrank.llm.overlap_bounds import find_candidate_endpoints
from reelrank.llm.set_sketches import (
    min_matching_bins,
    intersection_sizes,
    shingle_sets,
    similarity_sketches,
)
from reelrank.llm.text_arrays import (
    map_texts,
    owners,
    sanitized_text,
    run_sums,
    mix64,
    text_chunks,
)
from reelrank.plans.arrow import list_lengths, run_starts, values
from reelrank.plans.joins import bucket, lookup_join, lookup_join_all
from reelrank.plans.staging import stage, stage_and_measure

# Approximate limits on the number of shingles and documents per block.
BLOCK_SHINGLES = 2**19
BLOCK_DOCUMENTS = 512
# A leader sharing fewer buckets rarely matches, so it is deferred to the exhaustive search, which prefilters by sketch.
MIN_BUCKETS_WITH_LEADER = 2
# Above this many blocks outside a bucket's largest group, pruning by overlap bound is cheaper than pairwise comparison.
HOT_BUCKET_BLOCKS = 2
PREFILTER_FALSE_NEGATIVE_RATE = 1e-7
LEFT, RIGHT = 1, 2
SET_DIGEST_COLS = ["digest_a", "digest_b"]


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity ``s`` shares no bucket with probability ``(1 - s ** band_width) ** n_bands``. With the
    defaults, that is 3 in a million at 0.8 and under 1 in a hundred million at 0.85.

    Attributes:
        shingle_words: the number of words per shingle.
        min_percent: the minimum Jaccard similarity of two shingle sets, in percent.
    """

    shingle_words: int = 5
    min_percent: int = 80
    n_bands: int = 32
    band_width: int = 5

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.n_bands, self.band_width) < 1
            or not 0 < self.min_percent <= 100
        ):
            raise ValueError(
                f"Sizes must be positive and min_percent from 1 to 100: {self}"
            )

    @property
    def n_bins(self) -> int:
        """The number of bins in a sketch."""
        return self.n_bands * self.band_width


def duplicate_groups(
    docs: DataFrame, likeness: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for each ``(doc_id, text)`` row of ``docs``.

    Each document is represented by its distinct word shingles, with A to Z lowercased; a text shorter than a shingle
    counts as one shingle. Links are verified on the full sets of 64-bit shingle hashes. ``component_id`` is the
    smallest id in the connected component, and that document is marked ``kept``.

    A null or wordless text has an empty set and is never linked. A row with a null id is also never linked; it is kept
    with a null ``component_id``. Rows that share an id are treated as one document, linked through any of its texts.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    schema = "n_shingles bigint, digest_a bigint, digest_b bigint, sketch binary"
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sketched = stage(map_texts(docs, partial(_compute_sketches, likeness), schema))
    is_linkable = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    sets = stage(
        sketched.filter(is_linkable)
        .groupBy(*SET_DIGEST_COLS, "n_shingles")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.first("sketch").alias("sketch"),
            count("*").alias("n_copies"),
        )
    )
    roots = _cluster_shingle_sets(docs, sets, likeness)
    grouped = sets.join(roots, "doc_id", "left").filter(
        F.col("root").isNotNull() | (F.col("n_copies") > 1)
    )
    grouped = stage(
        grouped.select(*SET_DIGEST_COLS, coalesce("root", "doc_id").alias("root"))
    )
    component = coalesce(when(is_linkable, F.col("root")), F.col("doc_id"))
    return lookup_join(
        sketched.drop("sketch"), grouped, SET_DIGEST_COLS, "left"
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return the rows kept by ``duplicate_groups`` with all their columns, deduplicated by non-null id."""
    counts = (
        duplicate_groups(docs, likeness)
        .filter(F.col("doc_id").isNotNull())
        .groupBy("doc_id", "kept")
        .count()
    )
    affected = counts.filter(~F.col("kept") | (F.col("count") > 1)).drop("count")
    affected, (has_duplicate_ids,) = stage_and_measure(affected, bool_or("kept"))
    rows = lookup_join(
        wrap_rows_in_struct(docs, doc_id=F.col("doc_id").cast("long")),
        affected,
        "doc_id",
        "left",
    )
    retained = rows.filter(F.col("kept").isNull()).select("row")
    if has_duplicate_ids:
        deduplicated = (
            rows.filter("kept")
            .groupBy("doc_id")
            .agg(min_by("row", xxhash64("row.text")).alias("row"))
        )
        retained = retained.union(deduplicated.select("row"))
    return retained.select("row.*")


def _compute_sketches(likeness: SimilaritySettings, texts: pa.Array) -> dict:
    shingles, sizes = shingle_sets(texts, likeness.shingle_words)
    return {
        "n_shingles": sizes,
        "digest_a": run_sums(shingles, sizes).view(np.int64),
        "digest_b": run_sums(mix64(shingles), sizes).view(np.int64),
        "sketch": [
            row.tobytes()
            for row in similarity_sketches(shingles, sizes, likeness.n_bins)
        ],
    }


def _cluster_shingle_sets(
    docs: DataFrame, sets: DataFrame, likeness: SimilaritySettings
) -> DataFrame:
    """Return ``(doc_id, root)`` for each distinct shingle set connected to one with a smaller id."""
    members = _find_shared_buckets(sets, likeness)
    roots = connected_components(
        _find_verified_links(docs, _build_leader_tiles(members), likeness)
    )
    grouped = lookup_join(
        members, roots.toDF("doc_id", "root"), "doc_id", "left", reused=True
    )
    grouped = grouped.select(
        "bucket", "band", "doc_id", "load", coalesce("root", "doc_id").alias("group")
    )
    tiles = _remaining_tiles(_find_link_candidates(docs, grouped, likeness), sets)
    candidates = tiles.mapInArrow(
        partial(_prefilter_tiles, likeness), "tile bigint, doc_id bigint, sides int"
    )
    links = _find_verified_links(docs, candidates, likeness)
    edges = lookup_join_all(
        links, [(roots.toDF(col, f"{col}_root"), col) for col in links.columns], "left"
    )
    merges = connected_components(
        edges.select(
            *(coalesce(f"{col}_root", col).alias(col) for col in links.columns)
        )
    )
    remapped = lookup_join(roots, merges.toDF("root", "new_root"), "root", "left")
    return (
        remapped.select("node", coalesce("new_root", "root"))
        .union(merges)
        .toDF("doc_id", "root")
    )


def _n_blocks(load: Column) -> Column:
    return ceil(load / BLOCK_SHINGLES).cast("int")


def _find_shared_buckets(sets: DataFrame, likeness: SimilaritySettings) -> DataFrame:
    """Return one row per member of each multi-member bucket, with the bucket's ``leader`` and ``n_blocks``.

    Leaders are chosen by one global pseudorandom ordering, so a group's buckets mostly share the same few leaders.
    """
    width = 2 * likeness.band_width
    bands = [
        xxhash64(lit(i), substring("sketch", i * width + 1, width))
        for i in range(likeness.n_bands)
    ]
    load = least(
        greatest("n_shingles", lit(BLOCK_SHINGLES // BLOCK_DOCUMENTS)),
        lit(BLOCK_SHINGLES),
    )
    members = sets.select(
        "doc_id", load.alias("load"), posexplode(array(*bands)).alias("band", "bucket")
    )
    buckets = members.groupBy("bucket").agg(
        min_by(
            "doc_id", F.hash("doc_id").cast("long") * 2**32 + pmod("doc_id", lit(2**32))
        ).alias("leader"),
        _n_blocks(F.sum("load")).alias("n_blocks"),
        count("*").alias("n_members"),
    )
    return stage(
        lookup_join(
            members,
            stage(buckets.filter(F.col("n_members") > 1).drop("n_members")),
            "bucket",
        )
    )


def _build_leader_tiles(members: DataFrame) -> DataFrame:
    """Return ``(tile, doc_id, sides)`` rows that pair each document once with each of its frequent leaders."""
    leader_pairs = (
        members.filter(F.col("doc_id") != F.col("leader"))
        .groupBy("leader", "doc_id")
        .agg(
            F.min(xxhash64("bucket", bucket(F.col("n_blocks"), "doc_id"))).alias(
                "tile"
            ),
            count("*").alias("n"),
        )
        .filter(F.col("n") >= MIN_BUCKETS_WITH_LEADER)
    )
    stacked_sides = stack(lit(2), "leader", lit(LEFT), "doc_id", lit(RIGHT)).alias(
        "doc_id", "sides"
    )
    return leader_pairs.select("tile", stacked_sides).distinct()


def _find_link_candidates(
    docs: DataFrame, members: DataFrame, likeness: SimilaritySettings
) -> DataFrame:
    """Return members that could link to another group in their bucket, joined with ``_compute_bucket_layouts``."""
    unpruned = members.withColumn("is_passive", lit(False))
    is_hot = F.col("n_active") > HOT_BUCKET_BLOCKS
    layouts, (has_hot_buckets,) = stage_and_measure(
        _compute_bucket_layouts(unpruned), bool_or(is_hot)
    )
    candidates = lookup_join(unpruned, layouts.filter(~is_hot), "bucket")
    if not has_hot_buckets:
        return candidates
    hot_members = lookup_join(
        members,
        layouts.filter(is_hot).select("bucket"),
        "bucket",
        "left_semi",
        reused=True,
    )
    texts = lookup_join(
        docs, stage(hot_members.select("doc_id", "group").distinct()), "doc_id"
    )
    endpoints = stage(
        find_candidate_endpoints(texts, likeness.shingle_words, likeness.min_percent)
    )
    pruned = lookup_join(hot_members, endpoints, "doc_id", reused=True)
    return candidates.unionByName(
        lookup_join(pruned, stage(_compute_bucket_layouts(pruned)), "bucket")
    )


def _compute_bucket_layouts(members: DataFrame) -> DataFrame:
    """Return the ``largest_group`` and the block count per member type for each bucket with multiple groups.

    ``n_largest`` covers that group, ``n_passive`` the passive members outside it, and ``n_active`` the rest.
    """
    loads = members.groupBy("bucket", "group").agg(
        F.sum("load").alias("load"),
        F.sum(F.col("load") * F.col("is_passive").cast("int")).alias("passive_load"),
    )
    largest = F.max(struct("load", "group", "passive_load"))
    passive_load = F.sum("passive_load") - largest["passive_load"]
    layouts = loads.groupBy("bucket").agg(
        largest["group"].alias("largest_group"),
        _n_blocks(F.sum("load") - largest["load"] - passive_load).alias("n_active"),
        _n_blocks(passive_load).alias("n_passive"),
        _n_blocks(largest["load"]).alias("n_largest"),
    )
    return layouts.filter(F.col("n_active") + F.col("n_passive") > 0)


def _remaining_tiles(contenders: DataFrame, sets: DataFrame) -> DataFrame:
    """Return ``(tile, band, left, right)``: pairs of sketch blocks covering each bucket's remaining candidate links.

    A bucket's active blocks are numbered first, then the passive ones, then those of its largest group. An active block
    is paired with itself and all later blocks, and a passive block only with the largest group. Each tile has its own
    join key.
    """
    n_active = F.col("n_active")
    n_outside = F.col("n_active") + F.col("n_passive")
    block_id = (
        when(
            F.col("group") == F.col("largest_group"),
            n_outside + bucket(F.col("n_largest"), "doc_id"),
        )
        .when(F.col("is_passive"), n_active + bucket(F.col("n_passive"), "doc_id"))
        .otherwise(bucket(n_active, "doc_id"))
    )
    blocks = stage(
        contenders.join(sets.select("doc_id", "sketch").hint("merge"), "doc_id")
        .groupBy(
            "bucket",
            "band",
            "n_active",
            "n_passive",
            "n_largest",
            block_id.alias("block"),
        )
        .agg(collect_list(struct("doc_id", "group", "sketch")).alias("members"))
    )

    def replicate(side: str, other_side: str, first: Column, last: Column) -> DataFrame:
        side_cols = F.col("block").alias(f"{side}_block"), F.col("members").alias(side)
        other_block = explode(when(first <= last, sequence(first, last))).alias(
            f"{other_side}_block"
        )
        return blocks.select("bucket", "band", *side_cols, other_block)

    block = F.col("block")
    n_blocks = n_outside + F.col("n_largest")
    first_right = (
        when(block < n_active, block)
        .when(block < n_outside, n_outside)
        .otherwise(n_blocks)
    )
    last_left = when(block < n_outside, least(block, n_active - 1)).otherwise(
        n_outside - 1
    )
    left = replicate("left", "right", first_right, n_blocks - 1)
    right = replicate("right", "left", lit(0), last_left)
    tiles = left.join(
        right.hint("merge"), ["bucket", "band", "left_block", "right_block"]
    )
    return tiles.select(
        xxhash64("bucket", "left_block", "right_block").alias("tile"),
        "band",
        "left",
        "right",
    )


def _prefilter_tiles(
    likeness: SimilaritySettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Keep tile members with a similar sketch in another group, skipping pairs that matched in an earlier band."""
    min_bins = min_matching_bins(
        likeness.n_bins, likeness.min_percent / 100, PREFILTER_FALSE_NEGATIVE_RATE
    )
    schema = pa.schema({"tile": pa.int64(), "doc_id": pa.int64(), "sides": pa.int32()})
    for batch in batches:
        sides: dict[tuple[int, int], int] = {}
        tile_ids = batch["tile"].to_pylist()
        bands = batch["band"].to_pylist()
        tiles = zip(
            tile_ids, bands, _iter_blocks(batch["left"]), _iter_blocks(batch["right"])
        )
        for (
            tile,
            band,
            (left_ids, left_groups, left),
            (right_ids, right_groups, right),
        ) in tiles:
            equal = left[:, None] == right
            i, j = np.nonzero(
                (equal.sum(axis=2, dtype=np.uint16) >= min_bins)
                & (left_groups[:, None] != right_groups)
            )
            if not len(i):
                continue
            earlier_bands = equal[i, j, : band * likeness.band_width].reshape(
                len(i), band, likeness.band_width
            )
            is_new = ~earlier_bands.all(axis=2).any(axis=1)
            for side, ids in (
                (LEFT, left_ids[i[is_new]]),
                (RIGHT, right_ids[j[is_new]]),
            ):
                for doc_id in set(ids.tolist()):
                    sides[tile, doc_id] = sides.get((tile, doc_id), 0) | side
        if sides:
            yield pa.record_batch(
                [*map(list, zip(*sides)), list(sides.values())], schema
            )


def _iter_blocks(
    column: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the ids, groups and sketches of each block in a column."""
    members = column.flatten()
    lengths = list_lengths(column)
    ids = values(members.field("doc_id"))
    groups = values(members.field("group"))
    sketches = np.frombuffer(
        b"".join(members.field("sketch").to_pylist()), "<u2"
    ).reshape(len(ids), -1)
    for start, end in zip(run_starts(lengths).tolist(), np.cumsum(lengths).tolist()):
        yield ids[start:end], groups[start:end], sketches[start:end]


def _find_verified_links(
    docs: DataFrame, tiles: DataFrame, likeness: SimilaritySettings
) -> DataFrame:
    """Return links connecting similar documents across each tile's two sides. Each text is shuffled once per tile."""
    tile_docs = lookup_join(docs, stage(tiles), "doc_id").groupBy("tile")
    tile_docs = tile_docs.agg(
        collect_set(struct("doc_id", "sides", sanitized_text())).alias("members")
    )
    return stage(
        tile_docs.select("members").mapInArrow(
            partial(_verify_tiles, likeness), "one bigint, other bigint"
        )
    )


def _verify_tiles(
    likeness: SimilaritySettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        forests = []
        for _, members in groupby(
            _iter_member_sets(batch["members"], likeness), itemgetter(0)
        ):
            _, ids, sides, sets = zip(*members)
            ids = np.array(ids)
            sides = np.array(sides)
            sizes = np.array([len(shingles) for shingles in sets])
            left, right = np.flatnonzero(sides & LEFT), np.flatnonzero(sides & RIGHT)
            intersection = intersection_sizes(
                [sets[i] for i in left], [sets[i] for i in right]
            )
            union = sizes[left, None] + sizes[right] - intersection
            adjacency = (intersection > 0) & (
                100 * intersection >= likeness.min_percent * union
            )
            forests.append(_spanning_forest(adjacency, ids[left], ids[right]))
        yield pa.record_batch(list(np.concatenate(forests, axis=1)), ["one", "other"])


def _iter_member_sets(
    tiles: pa.Array, likeness: SimilaritySettings
) -> Iterator[tuple[int, int, int, np.ndarray]]:
    """Yield ``(tile index, doc_id, sides, shingle set)`` for each member in a column of tiles, in order."""
    members = pa.RecordBatch.from_struct_array(tiles.flatten())
    for chunk in text_chunks(
        [members.append_column("tile", pa.array(owners(list_lengths(tiles))))]
    ):
        shingles, sizes = shingle_sets(chunk["text"], likeness.shingle_words)
        columns = (chunk[name].to_pylist() for name in ("tile", "doc_id", "sides"))
        yield from zip(*columns, np.split(shingles, run_starts(sizes)[1:]))


def _spanning_forest(
    adjacency: np.ndarray, left_ids: np.ndarray, right_ids: np.ndarray
) -> np.ndarray:
    """Return a two-row array: the ids connected to a smaller id within the tile, and the smallest such id for each."""
    left, sentinel = left_ids, np.iinfo(np.int64).max
    while True:
        right = np.minimum(
            right_ids, np.where(adjacency, left[:, None], sentinel).min(axis=0)
        )
        next_left = np.minimum(left, np.where(adjacency, right, sentinel).min(axis=1))
        if np.array_equal(next_left, left):
            pairs = np.block([[left_ids, right_ids], [left, right]])
            return pairs[:, pairs[0] != pairs[1]]
        left = next_left
