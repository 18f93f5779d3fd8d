"""Quality filters with adaptive thresholds per language and source, using only built-in DataFrame functions.

German has longer words than English, and a programming forum has more symbols than a newspaper, so no fixed threshold
suits them all. Instead, outlier bounds (Tukey fences) are derived from each group's quartiles, and a document fails
when it falls outside them. Unlike a percentile cutoff, this removes nothing from a group that has no outliers.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat_ws,
    create_map,
    explode,
    flatten,
    greatest,
    length,
    lit,
    map_from_entries,
    max_by,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    try_divide,
    when,
    zip_with,
)

from reelrank.llm import quantile_sketch
from reelrank.llm.corpus import WORD, text_or_empty
from reelrank.plans.joins import lookup_join
from reelrank.plans.staging import stage

SYMBOL = r"[#*$%&|<>]"
COUNT_COLS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class Signal:
    """A quality signal: the ratio of two count columns, checked against the group's outlier bounds.

    Attributes:
        least_spread: minimum interquartile range (IQR) used for the bounds. Most clean texts have no symbols or
            repeats, so without this floor a single occurrence would be an outlier.
        two_sided: whether to flag low outliers as well as high ones.
    """

    count: str
    per: str
    least_spread: float
    two_sided: bool = False


SIGNALS = {
    "word_length": Signal("word_chars", "n_words", 0.5, two_sided=True),
    "symbols": Signal("n_symbols", "n_words", 0.03),
    "duplicate_lines": Signal("n_dup_lines", "n_lines", 0.125),
    "repeated_words": Signal("n_repeat_words", "n_words", 0.125),
}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document quality filtering.

    Attributes:
        min_words, max_repeat_percent: the base rules, applied to every group. Documents that fail them are excluded
            when computing the outlier bounds.
        fence_width: how many IQRs a signal may lie beyond its group's quartiles.
        min_group_size: minimum number of documents needed for group-specific bounds. Smaller (language, source) groups
            fall back to language-level bounds, and smaller languages to corpus-level bounds.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    fence_width: float = 3.0
    min_group_size: int = 30


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, the ``COUNT_COLS``, ``base_failed``, ``kept`` and the ``outlying`` signals for each row.

    ``word_chars`` counts the characters in words, ``n_dup_lines`` the lines that contain a word and duplicate an
    earlier line, and ``n_repeat_words`` the words covered by trigrams that occur more than once in the text.

    A null or wordless text has zero counts and fails the base rules. A null ``lang`` or ``source`` is a valid grouping
    key, and a null id is passed through. Duplicate rows are each counted and evaluated. Bounds are inclusive. Texts
    are never truncated, other columns are ignored, and empty input returns no rows.
    """
    results = _apply_rules(docs, col("doc_id").cast("long"), rules)
    return results.select(
        col("carried").alias("doc_id"), *COUNT_COLS, "base_failed", "kept", "outlying"
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all their columns.

    Rows are staged with their counts while the outlier bounds are computed. Only the bounds, one row per language and
    source, are joined back, so no text is shuffled regardless of how many documents fail.
    """
    return _apply_rules(docs, struct("*"), rules).filter("kept").select("carried.*")


def _apply_rules(
    docs: DataFrame, passthrough: Column, rules: QualityRules
) -> DataFrame:
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    too_short = col("n_words") < max(rules.min_words, 1)
    doc_counts = stage(_compute_text_counts(docs, passthrough)).withColumn(
        "base_failed", too_short | too_repetitive
    )
    bounds = stage(
        _compute_outlier_bounds(doc_counts.filter(~col("base_failed")), rules)
    )
    outlier_signals = (
        when(
            ~_ratio(signal).between(
                col("fences")[name]["low"], col("fences")[name]["high"]
            ),
            name,
        )
        for name, signal in SIGNALS.items()
    )
    results = lookup_join(doc_counts, bounds, "group", "left")
    results = results.withColumn("outlying", array_compact(array(*outlier_signals)))
    return results.withColumn("kept", ~col("base_failed") & (size("outlying") == 0))


def _ratio(signal: Signal) -> Column:
    return try_divide(signal.count, signal.per)


def _compute_text_counts(docs: DataFrame, passthrough: Column) -> DataFrame:
    """Compute the text counts row by row. Intermediate arrays get their own columns so they are evaluated only once."""
    tokenized = docs.select(
        passthrough.alias("carried"),
        struct("lang", "source").alias("group"),
        regexp_extract_all(text_or_empty(), lit(WORD), 0).alias("words"),
        F.filter(split(text_or_empty(), "\n"), lambda line: line.rlike(WORD)).alias(
            "lines"
        ),
        regexp_count(text_or_empty(), lit(SYMBOL)).alias("n_symbols"),
    ).withColumn("triples", _sorted_trigrams(col("words")))
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": col("n_symbols"),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_words_in_repeated_trigrams(col("triples")),
    }
    return tokenized.select(
        "carried",
        "group",
        *(count.cast("long").alias(name) for name, count in counts.items())
    )


def _sorted_trigrams(words: Column) -> Column:
    """Return all word trigrams with their positions, sorted so that duplicates are adjacent."""
    n_trigrams = size(words) - 2
    shifted = (
        F.slice(words, start, n_trigrams).alias(name)
        for start, name in enumerate("abc", 1)
    )
    return when(
        n_trigrams > 1,
        sort_array(arrays_zip(*shifted, sequence(lit(1), n_trigrams).alias("at"))),
    )


def _count_words_in_repeated_trigrams(trigrams: Column) -> Column:
    def positions_if_equal(left: Column, right: Column) -> Column:
        is_equal = (
            (left["c"] == right["c"])
            & (left["b"] == right["b"])
            & (left["a"] == right["a"])
        )
        return when(
            is_equal,
            array(
                *(
                    trigram["at"] + offset
                    for trigram in (left, right)
                    for offset in range(3)
                )
            ),
        )

    n_pairs = size(trigrams) - 1
    repeats = zip_with(
        F.slice(trigrams, 1, n_pairs), F.slice(trigrams, 2, n_pairs), positions_if_equal
    )
    return coalesce(array_size(array_distinct(flatten(array_compact(repeats)))), lit(0))


def _compute_outlier_bounds(doc_counts: DataFrame, rules: QualityRules) -> DataFrame:
    """Return ``(group, fences)``: the bounds of each signal, from the most specific scope with enough documents."""
    ratios = create_map(
        *(
            part
            for name, signal in SIGNALS.items()
            for part in (lit(name), _ratio(signal))
        )
    )
    signal_values = doc_counts.select("group", explode(ratios).alias("signal", "value"))
    sketches = stage(
        quantile_sketch.sketch(signal_values, ["group", "signal"], col("value"))
    )

    # A scope is a prefix of the group key, as in a rollup: (language, source), (language), or () for the corpus.
    key = array(col("group.lang").cast("string"), col("group.source").cast("string"))
    scoped = sketches.withColumn(
        "scope", explode(array(key, F.slice(key, 1, 1), F.slice(key, 1, 0)))
    )
    key_cols = ["scope", "signal"]
    quartiles = quantile_sketch.quantiles(
        quantile_sketch.merge(scoped, key_cols), key_cols, {"q1": 0.25, "q3": 0.75}
    )

    def build_bounds(signal: Signal) -> Column:
        margin = rules.fence_width * greatest(
            col("q3") - col("q1"), lit(signal.least_spread)
        )
        low = col("q1") - margin if signal.two_sided else lit(0.0)
        return struct(low.alias("low"), (col("q3") + margin).alias("high"))

    bounds = coalesce(
        *(
            when(col("signal") == name, build_bounds(signal))
            for name, signal in SIGNALS.items()
        )
    )
    bounds_by_scope = stage(
        quartiles.filter((col("n") >= rules.min_group_size) | (size("scope") == 0))
        .groupBy("scope")
        .agg(map_from_entries(collect_list(struct("signal", bounds))).alias("fences"))
        .select(
            "scope",
            struct(*(col("fences")[name].alias(name) for name in SIGNALS)).alias(
                "fences"
            ),
        )
    )
    candidate_bounds = lookup_join(
        scoped.select("group", "scope").distinct(), bounds_by_scope, "scope"
    )
    return candidate_bounds.groupBy("group").agg(
        max_by("fences", size("scope")).alias("fences")
    )
