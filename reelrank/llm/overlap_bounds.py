"""Prune near-duplicate candidates at linear cost using an exact overlap bound.

Documents that share a long passage land in the same buckets, even when their unique content keeps them below the
similarity threshold. Two sets with a Jaccard similarity of ``t`` share at least ``t`` of the larger and
``2t / (1 + t)`` of the smaller (Bayardo, Ma and Srikant, Scaling Up All Pairs Similarity Search, 2007). A shingle
unique to one group cannot contribute to cross-group overlap, so counting the remaining shingles identifies the possible
endpoints of new links without any pairwise comparison.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, explode

from reelrank.llm.set_sketches import shingle_sets
from reelrank.llm.text_arrays import map_texts
from reelrank.plans.arrow import to_list_column
from reelrank.plans.joins import lookup_join
from reelrank.plans.staging import stage


def find_candidate_endpoints(
    texts: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    """Return ``(doc_id, is_passive)`` for documents in ``(doc_id, group, text)`` that could link to another group.

    A *passive* document can only be the larger endpoint of such a link, so two passive documents are never linked.
    Duplicate rows can only loosen the bound.
    """

    def compute_shingles(chunk: pa.Array) -> dict:
        shingles, sizes = shingle_sets(chunk, shingle_words)
        return {
            "size": sizes,
            "shingles": to_list_column(shingles.view(np.int64), sizes),
        }

    sets = stage(
        map_texts(
            texts,
            compute_shingles,
            "size bigint, shingles array<bigint>",
            ["doc_id", "group"],
        )
    )
    doc_shingles = sets.select(
        "doc_id", "group", "size", explode("shingles").alias("shingle")
    )
    shingle_flags = doc_shingles.groupBy("shingle").agg(
        (F.min("group") < F.max("group")).alias("is_shared")
    )
    shared = stage(shingle_flags.filter("is_shared").select("shingle"))
    counts = (
        lookup_join(doc_shingles, shared, "shingle", "left_semi")
        .groupBy("doc_id", "size")
        .count()
    )
    n_shared, size = col("count"), col("size")
    is_passive = bool_and(
        (100 + min_percent) * n_shared < 2 * min_percent * size
    ).alias("is_passive")
    return (
        counts.filter(100 * n_shared >= min_percent * size)
        .groupBy("doc_id")
        .agg(is_passive)
    )
