"""Boilerplate line removal using a log-template parse tree, implemented with DataFrame functions only.

As in the Drain log parser (He, Zhu, Zheng and Lyu, 2017), the tree has a fixed depth: tokens containing a digit are
masked, and each line is routed to a leaf by its token count and leading tokens. Similar lines within a leaf form one
template, with a wildcard at each position where they differ.

Drain compares each line with every template in its leaf, in arrival order. Here each leaf is split further into
branches, keyed by each quarter of the remaining tokens. Each branch is clustered greedily: the most frequent line
becomes a representative, similar lines are assigned to it, and this repeats until no unmatched lines remain. A line's
template is the most frequent of the representatives it matches across its four branches. Lines that differ in up to
three fields always share a branch, and the result is independent of row order. Lines are grouped by hash, and only
those in frequent branches are compared as text, each against the representatives of its branches. Full documents are
shuffled only when there are too many affected documents for a broadcast join.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    desc,
    exists,
    explode,
    explode_outer,
    flatten,
    get,
    greatest,
    inline,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from reelrank.llm.corpus import wrap_rows_in_struct, document_key
from reelrank.plans.joins import lookup_join
from reelrank.plans.staging import scratch_path, scratch_scope, stage, write_table

WILDCARD = "<*>"
TOKEN_WITH_DIGIT = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"
BRANCHES = 4
# Per-branch limits on the candidate representatives in each pass. They bound row size without affecting the result.
LINES_PER_PASS, TOKENS_PER_PASS = 1000, 2**18


@dataclass(frozen=True)
class TreeSettings:
    """Settings for template extraction and boilerplate detection.

    Attributes:
        leading_tokens: number of tokens at the start of a line used to route it to a leaf.
        min_similarity: minimum fraction of a line's tokens that must match a template's representative line.
        min_documents: minimum number of documents a template must appear in to count as recurring.
        keep_first: keep a template's lines in the document with the smallest id, so that one copy of a heavily
            duplicated article is retained.
        passage_tokens: lines with more tokens than this are treated as passages, which need only two documents to
            count as recurring. If None, ``min_documents`` applies regardless of length.
    """

    leading_tokens: int = 2
    min_similarity: float = 0.7
    min_documents: int = 5
    keep_first: bool = True
    passage_tokens: int | None = 50


@dataclass(frozen=True)
class Boilerplate:
    """The recurring templates of a corpus and the matching lines to drop.

    Attributes:
        templates: ``(template_id, template, n_documents, first_doc_id)``.
        dropped: one row per affected document, with its ``key`` and the zero-based line numbers to drop.
    """

    templates: DataFrame
    dropped: DataFrame


def drop_recurring_lines(
    docs: DataFrame, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Return every row of ``docs`` with lines matching recurring templates removed and counted in ``n_dropped_lines``.

    Text is split on line feeds, and retained lines keep their order and content. Blank lines are always kept, null
    text stays null, and text with all its lines removed becomes empty. A line whose tokens would all be masked has no
    constant token to match on, so it only matches identical lines.

    Duplicate rows count as one document and produce the same output. Null ids sort first, and ties in line frequency
    are broken by hash. Text is never truncated, and empty input returns no rows. Other columns are passed through,
    except that an existing ``n_dropped_lines`` is overwritten.
    """

    def join_retained_lines(lines: Column) -> Column:
        retained_indices = array_except(sequence(lit(0), size(lines) - 1), "numbers")
        return array_join(transform(retained_indices, lambda i: lines[i]), "\n")

    rows = lookup_join(
        wrap_rows_in_struct(docs, key=document_key()),
        find_boilerplate(docs, settings).dropped,
        "key",
        "left",
    )
    cleaned_text = when(
        col("numbers").isNotNull(), _apply_to_lines("row.text", join_retained_lines)
    )
    cleaned_row = col("row").withField("text", coalesce(cleaned_text, "row.text"))
    output_row = cleaned_row.withField(
        "n_dropped_lines", coalesce(array_size("numbers"), lit(0)).cast("long")
    )
    return rows.select(output_row.alias("row")).select("row.*")


def find_boilerplate(
    docs: DataFrame, settings: TreeSettings = TreeSettings()
) -> Boilerplate:
    """Find recurring templates in ``docs``, which must have ``doc_id`` and ``text``. See ``drop_recurring_lines``."""
    texts = docs.select(document_key().alias("key"), "text")
    lines = stage(_parse_lines(texts, settings))
    variants_path = scratch_path(docs.sparkSession)
    with scratch_scope(docs.sparkSession):
        variants = write_table(_assign_templates(texts, lines, settings), variants_path)
    matches = lookup_join(
        lines.drop("branches"), variants.select("line_id", "template_id"), "line_id"
    )
    min_support = F.min("needed").alias("needed")
    matches = stage(
        matches.groupBy("template_id", "key").agg(
            collect_set("number").alias("numbers"), min_support
        )
    )
    support = matches.groupBy("template_id").agg(
        count("*").alias("n_documents"), F.min("key").alias("first"), min_support
    )
    recurring = stage(
        support.filter(col("n_documents") >= col("needed")).drop("needed")
    )

    lines_to_drop = lookup_join(matches, recurring, "template_id")
    if settings.keep_first:
        lines_to_drop = lines_to_drop.filter(col("key") != col("first"))
    dropped = stage(
        lines_to_drop.groupBy("key").agg(
            flatten(collect_list("numbers")).alias("numbers")
        )
    )
    templates = _build_template_strings(variants).join(recurring, "template_id")
    return Boilerplate(
        templates.withColumn("first_doc_id", col("first.doc_id")).drop("first"), dropped
    )


def _apply_to_lines(text: str, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to the lines of ``text``. Wrapping them in an array makes Spark split once, not once per line."""
    return transform(array(split(text, "\n")), func)[0]


def _tokenize_line(line: Column) -> Column:
    """Tokenize a line, masking tokens that contain a digit if at least one token has a letter and no digits."""
    is_maskable = line.rlike("[0-9]") & line.rlike(
        r"(?<!\S)[^\s0-9\p{L}]*+\p{L}[^\s0-9]*+(?!\S)"
    )
    masked = when(
        is_maskable, regexp_replace(line, TOKEN_WITH_DIGIT, WILDCARD)
    ).otherwise(line)
    return regexp_extract_all(masked, lit(r"\S+"), 0)


def _join_tokens(tokens: Column | str) -> Column:
    """Join tokens into one string for storage and shuffling, since an array adds about 16 bytes per token."""
    return array_join(tokens, " ").alias("wording")


def _split_tokens(joined_tokens: Column | str = "wording") -> Column:
    return split(joined_tokens, " ").alias("tokens")


def _parse_lines(texts: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return ``(key, number, line_id, branches, needed)`` for each non-blank line.

    Lines with identical tokens share a ``line_id``. ``needed`` is the minimum document count to qualify as recurring.
    """
    lines = texts.select("key", posexplode(split("text", "\n")).alias("number", "line"))
    lines = lines.filter(col("line").rlike(r"\S")).select(
        "key", "number", _tokenize_line(col("line")).alias("tokens")
    )
    leaf = xxhash64(size("tokens"), F.slice("tokens", 1, settings.leading_tokens))
    n_remaining = greatest(size("tokens") - settings.leading_tokens, lit(0))
    offsets = [
        settings.leading_tokens + (n_remaining * i / BRANCHES).cast("int")
        for i in range(BRANCHES + 1)
    ]
    branches = [
        xxhash64(
            leaf, lit(i), F.slice("tokens", offsets[i] + 1, offsets[i + 1] - offsets[i])
        )
        for i in range(BRANCHES)
    ]
    min_support = lit(settings.min_documents)
    if settings.passage_tokens is not None:
        min_support = when(
            size("tokens") > settings.passage_tokens, min(settings.min_documents, 2)
        ).otherwise(min_support)
    line_id = xxhash64("tokens").alias("line_id")
    return lines.select(
        "key",
        "number",
        line_id,
        array(*branches).alias("branches"),
        min_support.alias("needed"),
    )


def _assign_templates(
    texts: DataFrame, lines: DataFrame, settings: TreeSettings
) -> DataFrame:
    """Return ``(line_id, wording, template_id, differences)`` for each distinct line in a frequent branch.

    ``template_id`` is the representative's ``line_id``. ``differences`` lists the token positions where the line
    differs from that representative.
    """
    location = struct("key", "number").alias("place")
    branch_lines = lines.select(
        "line_id", "needed", location, explode("branches").alias("branch")
    )
    frequent_branches = (
        branch_lines.groupBy("branch", "needed")
        .count()
        .filter(col("count") >= col("needed"))
        .select("branch")
    )
    members = stage(
        lookup_join(branch_lines, stage(frequent_branches), "branch", "left_semi")
        .groupBy("branch", "line_id")
        .agg(count("*").alias("frequency"), F.min("place").alias("place"))
    )
    tokens = stage(_fetch_tokens(texts, members.select("line_id", "place.*")))
    shared_branches = stage(
        members.groupBy("branch").count().filter(col("count") > 1).select("branch")
    )
    candidates = lookup_join(
        members.drop("place"), shared_branches, "branch", "left_semi"
    ).join(tokens.hint("merge"), "line_id")
    best_matches = (
        _match_representative_lines(stage(candidates), settings)
        .groupBy("line_id")
        .agg(F.max("main").alias("best"))
    )
    template_id = coalesce("best.line_id", "line_id").alias("template_id")
    return tokens.join(best_matches, "line_id", "left").select(
        "line_id", "wording", template_id, "best.differences"
    )


def _match_representative_lines(
    unmatched: DataFrame, settings: TreeSettings
) -> DataFrame:
    """Match each ``(branch, frequency, line_id, wording)`` row to a representative line in its branch.

    Returns ``(line_id, main)``, where ``main`` describes the representative as ``(frequency, line_id, differences)``.
    Passes repeat until all lines are matched. A representative matches itself, so each pass resolves at least the
    candidates it considered.
    """

    def is_similar(tokens: Column, rep_tokens: Column) -> Column:
        n_equal = size(F.filter(tokens, lambda token, i: token == get(rep_tokens, i)))
        return n_equal / size(tokens) >= min(settings.min_similarity, 1)

    def add_if_unmatched(representatives: Column, line: Column) -> Column:
        has_match = exists(
            representatives, lambda rep: is_similar(line["tokens"], rep["tokens"])
        )
        return when(has_match, representatives).otherwise(
            concat(representatives, array(line))
        )

    def with_differences(rep: Column) -> Column:
        positions = transform(
            "tokens", lambda token, i: when(token != get(rep["tokens"], i), i)
        )
        return rep.withField("differences", array_compact(positions)).dropFields(
            "tokens"
        )

    def pack_tokens(rep: Column) -> Column:
        return rep.withField("wording", _join_tokens(rep["tokens"])).dropFields(
            "tokens"
        )

    def unpack_tokens(rep: Column) -> Column:
        return rep.withField("tokens", _split_tokens(rep["wording"])).dropFields(
            "wording"
        )

    rank = row_number().over(
        Window.partitionBy("branch").orderBy(desc("frequency"), desc("line_id"))
    )
    sorted_lines = sort_array(
        collect_list(struct("frequency", "line_id", _split_tokens())), asc=False
    ).alias("lines")
    selected_reps = transform(
        aggregate("lines", F.slice("lines", 1, 0), add_if_unmatched), pack_tokens
    ).alias("mains")
    matching_reps = F.filter(
        transform("mains", unpack_tokens),
        lambda rep: is_similar(col("tokens"), rep["tokens"]),
    )
    first_match = get(transform(F.slice(matching_reps, 1, 1), with_differences), 0)
    is_unmatched, matches = col("main").isNull(), []
    while not matches or not unmatched.isEmpty():
        candidates = unmatched.withColumn("rank", rank).filter(
            col("rank") <= LINES_PER_PASS
        )
        candidates = candidates.filter(
            col("rank") - 1 < TOKENS_PER_PASS / size(_split_tokens())
        )
        representatives = stage(
            candidates.groupBy("branch")
            .agg(sorted_lines)
            .select("branch", selected_reps)
        )
        compared = (
            lookup_join(unmatched, representatives, "branch")
            .select("*", _split_tokens())
            .withColumn("main", first_match)
        )
        compared = stage(
            compared.drop("mains", "tokens").withColumn(
                "wording", when(is_unmatched, col("wording"))
            )
        )
        matches.append(compared.filter(~is_unmatched).select("line_id", "main"))
        unmatched = compared.filter(is_unmatched).drop("main")
    return reduce(DataFrame.union, matches)


def _fetch_tokens(texts: DataFrame, locations: DataFrame) -> DataFrame:
    """Return ``(line_id, wording)``, looking up each line by document ``key`` and line ``number`` in ``locations``."""
    locations_by_doc = stage(
        locations.groupBy("key").agg(
            collect_set(struct("line_id", "number")).alias("wanted")
        )
    )

    def extract_lines(lines: Column) -> Column:
        return transform(
            "wanted",
            lambda location: struct(location["line_id"], lines[location["number"]]),
        )

    line_columns = inline(_apply_to_lines("text", extract_lines)).alias(
        "line_id", "line"
    )
    distinct_lines = (
        lookup_join(texts, locations_by_doc, "key").select(line_columns).distinct()
    )
    return distinct_lines.select("line_id", _join_tokens(_tokenize_line(col("line"))))


def _build_template_strings(variants: DataFrame) -> DataFrame:
    """Return ``(template_id, template)``: the representative line with a wildcard wherever a variant differs."""
    differences = variants.select(
        "template_id", explode_outer("differences").alias("position")
    )
    wildcard_positions = differences.groupBy("template_id").agg(
        collect_set("position").alias("fields")
    )
    representatives = variants.select(
        col("line_id").alias("template_id"), "wording"
    ).join(wildcard_positions, "template_id")
    template_tokens = transform(
        _split_tokens(),
        lambda token, i: when(array_contains("fields", i), WILDCARD).otherwise(token),
    )
    return representatives.select(
        "template_id", array_join(template_tokens, " ").alias("template")
    )
