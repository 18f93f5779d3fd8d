"""Fuzzy substring matching of search texts against titles, tolerating a few typos.

By the pigeonhole principle, a text split into n + 1 segments keeps at least one segment intact after n edits. Joining
the segments to their occurrences in titles therefore finds all candidates. A frequent segment produces many
candidates, but a cheap bitwise comparison of the surrounding characters rejects nearly all of them. Edit distance is
computed only for the rest.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    floor,
    greatest,
    least,
    levenshtein,
    lit,
    lower,
    percentile_approx,
    sequence,
    substring,
    xxhash64,
)

from reelrank.plans.joins import join_many_to_many, lookup_join
from reelrank.plans.limits import get_limits
from reelrank.plans.ranking import top_k
from reelrank.plans.staging import stage, stage_and_measure
from reelrank.plans.tiles import repartition_for_output

MAX_EDIT_DISTANCE = 2
CHARACTERS_PER_EDIT = 4
MAX_SEGMENT_LENGTH = 12
SEGMENTS_PER_TITLE = 300
# Catalogs above LARGE_CATALOG_SHARE of a task's row limit are searched in two passes, the first on FIRST_SHARE of the movies.
LARGE_CATALOG_SHARE, FIRST_SHARE = 1 / 4, 1 / 16
# A flank bit-packs one code per context character on one side of a segment. Title flanks are wider to cover shifts from edits.
FLANK_LENGTH, CODE_BITS = 8, 5
TOP_BIT = 2 ** (CODE_BITS - 1)


def top_k_fuzzy_matches(catalog: DataFrame, texts: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` of ``find_fuzzy_matches`` for texts no title contains, with a ``rank`` by distance, then id.

    In a large catalog, the lowest ids are searched first. They win all ties, so a text that already has ``k`` matches
    gets a lower edit limit in the second pass or skips it. These are the least selective texts, which have by far the
    most candidates.
    """

    def select_top_matches(matches: DataFrame) -> DataFrame:
        return top_k(matches, ["text"], ["distance", "movie_id"], k)

    if catalog.count() <= LARGE_CATALOG_SHARE * get_limits(catalog).group_rows:
        return select_top_matches(find_fuzzy_matches(catalog, texts))
    texts, [cutoff_id] = (
        stage(texts),
        catalog.agg(percentile_approx("movie_id", FIRST_SHARE)).first(),
    )
    first_pass = stage(
        select_top_matches(
            find_fuzzy_matches(catalog.filter(col("movie_id") <= cutoff_id), texts)
        )
    )
    kth_distances = first_pass.filter(col("rank") == k).select("text", "distance")
    max_edits = coalesce(col("distance") - 1, lit(MAX_EDIT_DISTANCE))
    pending_texts = texts.join(kth_distances, "text", "left").filter(max_edits > 0)
    second_pass = find_fuzzy_matches(
        catalog.filter(col("movie_id") > cutoff_id), pending_texts, max_edits
    )
    return select_top_matches(first_pass.drop("rank").unionByName(second_pass))


def find_fuzzy_matches(
    catalog: DataFrame, texts: DataFrame, max_edits: Column | int = MAX_EDIT_DISTANCE
) -> DataFrame:
    """Return ``(text, movie_id, distance)`` for distinct lowercase texts and the titles that approximately contain them.

    ``distance`` is the minimum number of insertions, deletions and substitutions that turn the text into a substring
    of the lowercased title. A text is allowed one edit per four characters, up to two. ``max_edits``, which may be
    a column of ``texts``, can lower this limit.
    """
    segments, [widths] = stage_and_measure(
        _split_into_segments(texts, max_edits), collect_set("width")
    )
    occurrences = stage(
        _find_segment_occurrences(
            catalog, stage(segments.select("piece").distinct()), widths
        )
    )

    allowed_edits = col("errors")
    shifts = range(-MAX_EDIT_DISTANCE, MAX_EDIT_DISTANCE + 1)
    distances = (
        _edit_distance(left, right)
        for left in shifts
        for right in shifts
        if abs(left) + abs(right) <= MAX_EDIT_DISTANCE
    )
    return (
        join_many_to_many(occurrences, segments.drop("width"), "piece")
        .filter(_count_mismatches("left") + _count_mismatches("right") <= allowed_edits)
        .withColumn("start", col("at") - col("offset"))
        # Each edit shifts a match boundary by at most one character, so ignoring shifts at most doubles the distance.
        .filter(_edit_distance(0, 0) <= 2 * allowed_edits)
        .groupBy("text", "movie_id", "errors")
        .agg(F.min(least(*distances)).alias("distance"))
        .filter(col("distance") <= allowed_edits)
        .drop("errors")
    )


def _split_into_segments(texts: DataFrame, max_edits: Column | int) -> DataFrame:
    """Split each text into ``errors + 1`` segments of nearly equal length, each with its ``offset`` and flanks.

    ``piece`` is the hash of a segment's first ``width`` characters, which are intact whenever the whole segment is.
    """
    edits_by_length = floor(F.length("text") / CHARACTERS_PER_EDIT)
    allowed_edits = least(edits_by_length, lit(MAX_EDIT_DISTANCE), lit(max_edits)).cast(
        "int"
    )
    exploded_texts = texts.select(
        "text",
        allowed_edits.alias("errors"),
        explode(sequence(lit(0), allowed_edits)).alias("part"),
    )
    begin, end = (
        (F.length("text") * (col("part") + step) / (col("errors") + 1)).cast("int")
        for step in (0, 1)
    )
    width = least(end - begin, lit(MAX_SEGMENT_LENGTH))
    segments = exploded_texts.select(
        "text", "errors", begin.alias("offset"), width.alias("width")
    )
    for side, start in ("left", f"offset + 1 - {FLANK_LENGTH}"), (
        "right",
        "offset + 1 + width",
    ):
        presence_flags = [
            f"if({start} + {i} BETWEEN 1 AND length(text), {TOP_BIT}, 0)"
            for i in range(FLANK_LENGTH)
        ]
        flank_cols = {
            f"text_{side}": _encode_context("text", start, FLANK_LENGTH),
            f"present_{side}": _pack_codes(presence_flags),
        }
        segments = segments.withColumns(flank_cols)
    return segments.withColumn(
        "piece", xxhash64(substring("text", col("offset") + 1, col("width")))
    )


def _find_segment_occurrences(
    catalog: DataFrame, segments: DataFrame, widths: list[int]
) -> DataFrame:
    """Return ``(piece, movie_id, title, at)`` and the title's flanks for each segment occurrence in a lowercased title."""
    titles = catalog.filter(col("title") != "").select(
        "movie_id", lower("title").alias("title")
    )
    last_start = F.length("title") - col("width") + 1
    substrings = (
        repartition_for_output(
            titles, ["movie_id"], catalog.count() * SEGMENTS_PER_TITLE
        )
        .withColumn("width", explode(lit(sorted(widths)).cast("array<int>")))
        .filter(last_start >= 1)
        .withColumn("at", explode(sequence(lit(1), last_start)))
        .withColumn("piece", xxhash64(substring("title", col("at"), col("width"))))
    )
    length = FLANK_LENGTH + 2 * MAX_EDIT_DISTANCE
    left = _encode_context(
        "title", f"at - {FLANK_LENGTH + MAX_EDIT_DISTANCE}", length
    ).alias("title_left")
    right = _encode_context("title", f"at + width - {MAX_EDIT_DISTANCE}", length).alias(
        "title_right"
    )
    return lookup_join(substrings, segments, "piece", "left_semi").select(
        "piece", "movie_id", "title", "at", left, right
    )


def _pack_codes(codes: list[str]) -> Column:
    return expr(
        " | ".join(
            f"shiftleft(bigint({code}), {CODE_BITS * i})"
            for i, code in enumerate(codes)
        )
    )


def _encode_context(text: str, start: str, length: int) -> Column:
    """Pack the codes of ``length`` characters from position ``start``. Codes for out-of-range positions are undefined."""
    return _pack_codes(
        [
            f"ascii(substring({text}, {start} + {i}, 1)) & {2**CODE_BITS - 1}"
            for i in range(length)
        ]
    )


def _count_mismatches(side: str) -> Column:
    """Count the characters in the text's flank that differ from the title at every possible shift. Each needs an edit."""
    low_bits = sum((TOP_BIT - 1) << (CODE_BITS * i) for i in range(FLANK_LENGTH))
    xor_exprs = (
        f"(text_{side} ^ shiftright(title_{side}, {CODE_BITS * i}))"
        for i in range(2 * MAX_EDIT_DISTANCE + 1)
    )
    # The carry from the addition sets the top bit of each code that differs in a lower bit.
    mismatch_masks = (
        f"(({xor_expr} & {low_bits}) + {low_bits} | {xor_expr})"
        for xor_expr in xor_exprs
    )
    return expr(f"bit_count(present_{side} & {' & '.join(mismatch_masks)})")


def _edit_distance(left_shift: int, right_shift: int) -> Column:
    """Return the edit distance between the text and its aligned title substring, with the substring's bounds shifted."""
    begin = greatest(col("start") + left_shift, lit(1))
    return levenshtein(
        "text",
        substring(
            "title", begin, col("start") + F.length("text") + right_shift - begin
        ),
    )
