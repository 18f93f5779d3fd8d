"""Movie search by title substring.

A search text matches every title that contains it literally, after both are lower-cased. There are no wildcards and
no other normalization. Requests use the schema of ``requests.as_requests``, and search texts are deduplicated.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    contains,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    position,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from reelrank.plans.joins import (
    stage_sorted,
    join_many_to_many,
    lookup_join,
    semi_join,
    push_down_keys,
)
from reelrank.plans.limits import get_limits
from reelrank.plans.ranking import add_row_number
from reelrank.plans.staging import stage, stage_and_count
from reelrank.plans.tiles import repartition_for_output

# N-gram sizes used to index titles. Each search text uses the largest size that does not exceed its length.
NGRAM_SIZES = (1, 2, 3, 5, 8, 16)
NGRAMS_PER_TITLE = 150


@dataclass(frozen=True)
class TitleIndex:
    """An n-gram index for repeated catalog searches, each of which reads only the n-grams and titles it needs.

    Attributes:
        titles: ``(movie_id, title)``, lower-cased and sorted by id.
        grams: ``(gram, movie_id, start)`` for every n-gram of every title, sorted by n-gram hash.
    """

    titles: DataFrame
    grams: DataFrame

    @classmethod
    def build(cls, catalog: DataFrame) -> "TitleIndex":
        """Index the titles of a catalog."""
        titles = stage_sorted(_lower_titles(catalog), "movie_id")
        return cls(
            titles,
            stage_sorted(
                _title_ngrams(titles), "gram", titles.count() * NGRAMS_PER_TITLE
            ),
        )


def find_titles(catalog: DataFrame | TitleIndex, requests: DataFrame) -> DataFrame:
    """Return ``(text, movie_id)`` for each distinct request ``text`` and each title that contains it."""
    queries = requests.select("text").dropna().distinct()
    if isinstance(catalog, TitleIndex):
        return _match_by_rarest_ngram(catalog.titles, catalog.grams, stage(queries))
    titles = _lower_titles(catalog)
    max_scan_queries = get_limits(queries).few_queries
    query_texts = [row.text for row in queries.take(max_scan_queries + 1)]
    if len(query_texts) > max_scan_queries:
        return _match_by_rarest_ngram(titles, _title_ngrams(titles), stage(queries))
    exploded_text = explode(lit(query_texts).cast("array<string>"))
    return (
        titles.withColumn("text", exploded_text)
        .filter(contains("title", "text"))
        .select("text", "movie_id")
    )


def _lower_titles(catalog: DataFrame) -> DataFrame:
    return catalog.filter(col("title") != "").select(
        "movie_id", lower("title").alias("title")
    )


def _title_ngrams(titles: DataFrame) -> DataFrame:
    titles = repartition_for_output(
        titles, ["movie_id"], titles.count() * NGRAMS_PER_TITLE
    )
    return _explode_ngrams(
        titles.withColumn("width", explode(lit(list(NGRAM_SIZES)))), "title"
    ).drop("title")


def _explode_ngrams(df: DataFrame, text_col: str) -> DataFrame:
    """Return one row per n-gram of length ``width``, with its ``start`` position and its hash as ``gram``."""
    last_start = length(text_col) - col("width") + 1
    return (
        df.filter(last_start >= 1)
        .withColumn("start", explode(sequence(lit(1), last_start)))
        .withColumn("gram", xxhash64(substring(text_col, col("start"), col("width"))))
        .drop("width")
    )


def _match_by_rarest_ngram(
    titles: DataFrame, title_ngrams: DataFrame, queries: DataFrame
) -> DataFrame:
    """Match many search texts to the titles that contain them, using an equi-join on n-grams.

    A title that contains a text contains all of its n-grams, so it is enough to join on the n-gram that is least
    frequent in titles. A text is skipped if any of its n-grams occurs in no title. N-grams that occur in no text are
    filtered out first, and a title string is fetched only after one of its n-grams has matched.
    """
    ngram_size = greatest(
        *(when(length("text") >= width, width) for width in NGRAM_SIZES)
    )
    query_ngrams = _explode_ngrams(
        queries.withColumn("width", ngram_size), "text"
    ).withColumnRenamed("start", "anchor_start")

    matched_ngrams = stage(
        semi_join(title_ngrams, stage(query_ngrams.select("gram").distinct()))
    )
    frequencies = stage(matched_ngrams.groupBy("gram").count())
    anchors = stage(
        lookup_join(query_ngrams, frequencies, "gram", "left")
        .groupBy("text")
        .agg(F.min(struct("count", "gram", "anchor_start")).alias("rarest"))
        .filter(isnotnull("rarest.count"))
        .select("text", "rarest.gram", "rarest.anchor_start")
    )
    # An n-gram may repeat within a title; keep only the one in the text's first occurrence to avoid duplicates.
    at_first_occurrence = (
        position("text", "title") == col("start") - col("anchor_start") + 1
    )
    candidates = stage(
        join_many_to_many(matched_ngrams, anchors, "gram").filter(
            col("start") >= col("anchor_start")
        )
    )
    with_titles = lookup_join(
        candidates, push_down_keys(titles, candidates, "movie_id"), "movie_id"
    )
    return with_titles.filter(at_first_occurrence).select("text", "movie_id")


def _numbered_matches(
    catalog: DataFrame | TitleIndex, requests: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return each text's matches numbered in ``movie_id`` order, and the match count per text."""
    matches, n_matches = stage_and_count(find_titles(catalog, requests))
    numbered = add_row_number(
        matches, ["text"], ["movie_id"], "match_number", largest_group=n_matches
    )
    return numbered, matches.groupBy("text").agg(count("*").alias("n_matches"))


def list_title_matches(catalog: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each request's matches as ``(request_id, movie_id, match_number, title)``, numbered from 1."""
    numbered, _ = _numbered_matches(catalog, requests)
    with_titles = lookup_join(
        numbered, catalog.select("movie_id", "title"), "movie_id", costly=True
    )
    return join_many_to_many(
        with_titles, requests.select("request_id", "text"), "text"
    ).select("request_id", "movie_id", col("match_number").cast("int"), "title")


def match_status() -> Column:
    """Start a ``when`` chain with the statuses for requests that matched nothing."""
    return when(isnull("text"), "invalid").when(col("n_matches") == 0, "no_match")


def resolve_seeds(catalog: DataFrame | TitleIndex, requests: DataFrame) -> DataFrame:
    """Resolve each request to one seed movie, adding ``n_matches``, ``seed_id`` and ``status``.

    A single match is used regardless of ``choice``; otherwise ``choice`` selects the match number. ``status`` is
    ``resolved`` or the reason ``seed_id`` is null: ``invalid``, ``no_match`` or ``bad_choice``.
    """
    numbered, counts = _numbered_matches(catalog, requests)
    selected_number = (
        when(col("n_matches") == 1, 1).otherwise(col("choice")).cast("long")
    )
    seeds = stage(
        requests.select("text", "choice")
        .distinct()
        .join(counts, "text")
        .withColumn("match_number", selected_number)
        .join(numbered, ["text", "match_number"], "left")
        .select("text", "choice", "n_matches", col("movie_id").alias("seed_id"))
    )
    return (
        lookup_join(requests, seeds, ["text", "choice"], "left")
        .fillna({"n_matches": 0})
        .withColumn(
            "status",
            match_status().when(isnull("seed_id"), "bad_choice").otherwise("resolved"),
        )
    )
