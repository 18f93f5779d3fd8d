"""Exact nearest-neighbor search over movie text by TF-IDF cosine similarity.

Results are ``(query_id, rank, item_id, score)``, ranked by descending score with ties broken by the lower id.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    inline,
    lit,
    struct,
    transform,
    when,
    xxhash64,
)

from reelrank.functions.vectors import ranking_order
from reelrank.operators.sparse_blocks import leading_scores_by_blocks
from reelrank.operators.sparse_search import (
    GROUPS_PER_BLOCK,
    score_all_pairs,
    as_items,
    as_queries,
    score_top_k_candidates,
    drop_excess_duplicates,
)
from reelrank.operators.tfidf import TextIndex
from reelrank.plans.joins import (
    replicate_to_buckets,
    join_many_to_many,
    lookup_join,
    replicate_per_key,
)
from reelrank.plans.limits import get_limits
from reelrank.plans.ranking import MAP_SIDE_RANK_LIMIT, top_k
from reelrank.plans.staging import stage_and_measure

# The largest k whose 2 * (k + 1) row limit is still applied before the shuffle. The extra one is for the self-match.
MAX_MAP_SIDE_K = MAP_SIDE_RANK_LIMIT // 2 - 1


def exclude_self(scores: DataFrame) -> DataFrame:
    """Drop self-matches. Other movies with the same text are kept."""
    return scores.filter(col("query_id") != col("item_id"))


def find_nearest_neighbors(
    requests: DataFrame,
    queries: DataFrame,
    items: DataFrame,
    padding_ids: DataFrame | None,
    skip_self: bool = False,
) -> DataFrame:
    """Return the top ``k`` items for each query.

    Args:
        requests: ``(query_id, k)``, one row per query, including queries without terms.
        queries: non-negative weights in the schema returned by ``sparse_search.as_queries``.
        items: non-negative weights in the schema returned by ``sparse_search.as_items``.
        padding_ids: all item ids, to pad short results with items that share no term (score 0), or None for no padding.
        skip_self: whether to exclude the item with the same id as the query.
    """
    k = col("k")
    is_large_k = k > MAX_MAP_SIDE_K
    requests, [n_large, max_large_k, n_small, max_small_k] = stage_and_measure(
        requests.filter(k >= 1),
        count_if(is_large_k),
        F.max(k),
        count_if(~is_large_k),
        F.max(when(~is_large_k, k)),
    )
    neighbors = _find_nearest_neighbors(
        requests.filter(~is_large_k),
        n_small,
        max_small_k or 1,
        queries,
        items,
        padding_ids,
        skip_self,
    )
    if n_large:
        # Rank these separately, so that one very large k does not force every other query to sort all its scores.
        neighbors = neighbors.union(
            _find_nearest_neighbors(
                requests.filter(is_large_k),
                n_large,
                max_large_k,
                queries,
                items,
                padding_ids,
                skip_self,
            )
        )
    return neighbors


def _find_nearest_neighbors(
    requests: DataFrame,
    n_queries: int,
    max_k: int,
    queries: DataFrame,
    items: DataFrame,
    padding_ids: DataFrame | None,
    skip_self: bool,
) -> DataFrame:
    # Fetch one extra result when the self-match will be dropped.
    fetch_limits = requests.withColumn("k", col("k").cast("long") + int(skip_self))
    max_fetch_k = max_k + int(skip_self)
    queries = lookup_join(queries, fetch_limits, "query_id", reused=True)
    if n_queries <= get_limits(items).few_queries:
        scores = score_all_pairs(queries, items).drop("n_shared")
    else:
        scores = _score_top_k_candidates(
            queries, drop_excess_duplicates(items, max_fetch_k), max_k
        ).drop("n_shared")

    order = ranking_order("score", "item_id")
    if padding_ids is not None:
        zero_scores = _zero_score_candidates(
            fetch_limits, padding_ids.toDF("item_id"), max_fetch_k
        ).withColumn("score", lit(0.0))
        # An item may now appear twice: once with its actual score and once as zero-score padding.
        candidates = top_k(
            scores.unionByName(zero_scores), ["query_id"], order, 2 * max_fetch_k
        )
        scores = candidates.groupBy("query_id", "item_id").agg(
            F.max("score").alias("score")
        )
    ranked = top_k(
        exclude_self(scores) if skip_self else scores, ["query_id"], order, max_k
    )
    return (
        ranked.join(requests, "query_id")
        .filter("rank <= k")
        .select("query_id", "rank", "item_id", "score")
    )


def _score_top_k_candidates(
    queries: DataFrame, items: DataFrame, max_k: int
) -> DataFrame:
    """Score top-k candidates, searching multiple item blocks in groups so that one block's results prune the next.

    A task then holds its queries' results for a whole group of blocks, which does not scale to large ``k``.
    """
    if (
        max_k > MAX_MAP_SIDE_K
        or items.count() <= GROUPS_PER_BLOCK * get_limits(items).group_rows
    ):
        return score_top_k_candidates(queries, items)
    queries, items = (
        df.withColumn("term", xxhash64("term")) for df in (queries, items)
    )
    return leading_scores_by_blocks(queries, items, col("k"))


def _zero_score_candidates(
    requests: DataFrame, item_ids: DataFrame, max_k: int
) -> DataFrame:
    """Pair each query with at least the ``k`` lowest item ids. They win all ties at 0, so no other padding is needed."""
    lowest_ids = [
        row.item_id
        for row in item_ids.orderBy("item_id").take(min(max_k, MAP_SIDE_RANK_LIMIT))
    ]
    is_within_limit = col("k") <= MAP_SIDE_RANK_LIMIT
    candidate_ids = F.slice(
        lit(lowest_ids).cast("array<bigint>"), 1, col("k").cast("int")
    )
    candidates = requests.filter(is_within_limit).select(
        "query_id", explode(candidate_ids).alias("item_id")
    )
    if max_k > MAP_SIDE_RANK_LIMIT:
        candidates = candidates.unionByName(
            replicate_per_key(
                item_ids, requests.filter(~is_within_limit).select("query_id")
            )
        )
    return candidates


def find_catalog_neighbors(index: TextIndex, requests: DataFrame) -> DataFrame:
    """Return the ``k`` nearest other movies for catalog movies given as ``(query_id, k)``, padded with zero scores."""
    weights = index.shared_weights
    return find_nearest_neighbors(
        requests, as_queries(weights), as_items(weights), index.movies, skip_self=True
    )


def build_top_k_queries(movies: DataFrame, k: int) -> DataFrame:
    """Return ``(query_id, k)`` for every ``movie_id``."""
    return movies.select(col("movie_id").alias("query_id"), lit(k).alias("k"))


def catalog_scores(index: TextIndex, seeds: DataFrame) -> DataFrame:
    """Return ``(query_id, item_id, score)`` for each distinct seed id and every movie, including self-matches and zeros.

    Only non-zero scores are shuffled, grouped by movie and seed bucket. Zero scores are filled in at the end.
    """
    seeds = seeds.toDF("query_id")
    scores = score_all_pairs(
        lookup_join(as_queries(index.weights), seeds, "query_id"),
        as_items(index.weights),
    )
    movies, buckets, seed_bucket = replicate_to_buckets(
        index.movies.toDF("item_id"), seeds
    )
    entries = collect_list(struct("query_id", "score")).alias("found")
    grouped_scores = scores.groupBy("item_id", seed_bucket).agg(entries)
    joined = lookup_join(
        movies.join(grouped_scores.hint("merge"), ["item_id", "_bundle"], "left"),
        buckets,
        "_bundle",
        costly=True,
    )
    nonzero_scores = coalesce("found", array())
    unscored_ids = array_except("_keys.query_id", nonzero_scores["query_id"])
    zero_scores = transform(
        unscored_ids,
        lambda seed: struct(seed.alias("query_id"), lit(0.0).alias("score")),
    )
    return joined.select(inline(concat(nonzero_scores, zero_scores)), "item_id").select(
        "query_id", "item_id", "score"
    )


def shared_terms(index: TextIndex, pairs: DataFrame) -> DataFrame:
    """Return each shared ``term`` and its ``contribution`` to the cosine for distinct ``(query_id, item_id)`` pairs."""
    item_terms = join_many_to_many(as_items(index.weights), pairs, "item_id")
    query_terms = lookup_join(
        as_queries(index.weights), pairs.select("query_id").distinct(), "query_id"
    )
    return item_terms.join(
        query_terms.withColumnRenamed("weight", "query_weight"), ["query_id", "term"]
    ).select(
        "query_id",
        "item_id",
        "term",
        (col("query_weight") * col("weight")).alias("contribution"),
    )
