"""Parsing and record-level validation of partner CSV deliveries.

A delivery is a table of raw records, ``(line_id, file_name, line)``, in which each file's first record is
its header. ``csv_files.read_records`` loads one from files. An invalid record never fails a job: it gets a
``status`` with the rejection reason.
"""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    posexplode,
    regexp_replace,
    size,
    split,
    transform,
    when,
)

from reelrank.functions.csv import (
    INFERRED_TYPES,
    field_value,
    narrowest_type,
    raw_fields,
    to_bigint,
    to_finite_double,
)
from reelrank.plans.joins import lookup_join
from reelrank.plans.limits import get_limits, task_slots
from reelrank.plans.staging import stage, stage_and_measure

log = logging.getLogger(__name__)

RECORD_COLUMNS = ["line_id", "file_name", "line"]


def _file_headers(records: DataFrame) -> DataFrame:
    """Return ``(file_name, header, names)`` per file. A header with malformed quoting is split on commas."""
    header_line_ids = stage(
        records.groupBy("file_name")
        .agg(F.min("line_id").alias("line_id"))
        .select("line_id")
    )
    header = regexp_replace("line", r"\A\uFEFF", "")
    names = transform(coalesce(raw_fields(header), split(header, ",")), field_value)
    return stage(
        lookup_join(records, header_line_ids, "line_id", "left_semi").select(
            "file_name",
            col("line").alias("header"),
            transform(names, lambda name: coalesce(name, lit(""))).alias("names"),
        )
    )


def _with_fields(records: DataFrame, headers: DataFrame) -> DataFrame:
    """Join each record to its file's header, and set ``fields`` for data records with the expected field count."""
    if records.count() <= get_limits(records).group_rows:
        # Small inputs arrive in one or two partitions, and validating them costs far more than shuffling them.
        records = records.repartition(task_slots(records), "line_id")
    parsed = lookup_join(
        records.select(*RECORD_COLUMNS), headers, "file_name"
    ).withColumn("fields", raw_fields(col("line")))
    is_data = (col("line") != col("header")) & (
        array_size("fields") == array_size("names")
    )
    return parsed.withColumn("fields", when(is_data, col("fields")))


def select_fields(records: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Select fields by header name; ``columns`` maps each output column to its name in the source files.

    Returns all records except headers and empty lines, with ``well_formed`` and the selected fields as strings.
    A field is null if it is empty or its record is malformed. Column order may differ between files.

    Raises:
        ValueError: if a file's header is missing a required column.
    """
    headers = _file_headers(records)
    required_names = lit(list(columns.values()))
    invalid_headers = headers.withColumn(
        "missing", array_except(required_names, "names")
    ).filter(size("missing") > 0)
    if file := invalid_headers.orderBy("file_name").first():
        raise ValueError(
            f"{file.file_name} has no column {', '.join(file.missing)}; its header is {file.header!r}."
        )
    field_indices = transform(
        required_names, lambda name: array_position("names", name) - 1
    )
    parsed = _with_fields(records, headers.withColumn("places", field_indices))
    selected = (
        field_value(col("fields")[col("places")[i]]).alias(column)
        for i, column in enumerate(columns)
    )
    return parsed.filter(~col("line").isin("", col("header"))).select(
        *RECORD_COLUMNS, col("fields").isNotNull().alias("well_formed"), *selected
    )


def parse_ratings(
    records: DataFrame,
    user_col: str = "userId",
    movie_col: str = "movieId",
    rating_col: str = "rating",
) -> DataFrame:
    """Validate and cast rating records, adding ``status``, ``user_id``, ``movie_id`` and ``rating``.

    ``status`` is ``bad_shape``, ``bad_id``, ``bad_rating`` or ``ok``, whichever applies first. Only ``ok``
    records have parsed values, and only rejected records keep their raw ``line``.
    """
    fields = select_fields(
        records, {"user_id": user_col, "movie_id": movie_col, "rating": rating_col}
    )
    casts = {
        "user_id": to_bigint(col("user_id")),
        "movie_id": to_bigint(col("movie_id")),
        "rating": to_finite_double(col("rating")),
    }
    status = (
        when(~col("well_formed"), "bad_shape")
        .when(isnull("user_id") | isnull("movie_id"), "bad_id")
        .when(isnull("rating"), "bad_rating")
        .otherwise("ok")
    )
    return _stage_checked(
        fields.withColumns(casts).withColumn("status", status), list(casts), "rating"
    )


def parse_movies(
    records: DataFrame, columns: Mapping[str, str], id_col: str = "movieId"
) -> DataFrame:
    """Validate movie records, adding ``status``, ``movie_id`` and the string ``columns`` (see ``select_fields``).

    ``status`` is ``bad_shape``, ``bad_id``, ``superseded`` if a later valid record has the same id, or ``ok``.
    Rejected records have no parsed values and are the only ones that keep their raw ``line``.
    """
    fields = select_fields(records, {"movie_id": id_col, **columns})
    status = (
        when(~col("well_formed"), "bad_shape")
        .when(isnull("movie_id"), "bad_id")
        .otherwise("ok")
    )
    validated = _stage_checked(
        fields.withColumn("movie_id", to_bigint(col("movie_id"))).withColumn(
            "status", status
        ),
        ["movie_id", *columns],
        "movie",
    )
    duplicate_ids = stage(
        validated.filter(col("status") == "ok")
        .groupBy("movie_id")
        .agg(F.max("line_id").alias("last_line_id"), count("*").alias("n_records"))
        .filter(col("n_records") > 1)
    )
    status = when(col("line_id") < col("last_line_id"), "superseded").otherwise(
        col("status")
    )
    return (
        lookup_join(validated, duplicate_ids, "movie_id", "left")
        .withColumn("status", status)
        .select(*validated.columns)
    )


def _stage_checked(
    validated: DataFrame, value_columns: list[str], record_type: str
) -> DataFrame:
    """Stage the records and log the rejected count. Without staging, a ``status`` filter would rerun every regex."""
    is_valid = col("status") == "ok"
    valid_values = (when(is_valid, col(name)).alias(name) for name in value_columns)
    results = validated.select(
        "line_id",
        "file_name",
        when(~is_valid, col("line")).alias("line"),
        "status",
        *valid_values,
    )
    staged, [n_records, n_rejected] = stage_and_measure(
        results, count("*"), count_if(~is_valid)
    )
    if n_rejected:
        log.warning(
            "Skipped %d bad %s records out of %d", n_rejected, record_type, n_records
        )
    return staged


def get_valid_records(parsed: DataFrame) -> DataFrame:
    """Return the value columns of the ``ok`` records in a parsed delivery."""
    return parsed.filter(col("status") == "ok").drop(*RECORD_COLUMNS, "status")


def get_latest_movies(records: DataFrame, *field_names: str) -> DataFrame:
    """Return ``movie_id`` and the named fields from the latest valid record for each movie."""
    return get_valid_records(
        parse_movies(records, {name: name for name in field_names})
    )


def get_rejected_records(parsed: DataFrame) -> DataFrame:
    """Return the rejected records of a parsed delivery as ``(line_id, file_name, line, reason)``."""
    return parsed.filter(col("status").startswith("bad_")).select(
        *RECORD_COLUMNS, col("status").alias("reason")
    )


def profile_columns(records: DataFrame) -> DataFrame:
    """Infer each file's column types from all of its well-formed records.

    Returns ``(file_name, position, column_name, inferred_type, n_values, n_null)``. A column with no values,
    such as in a header-only file, defaults to ``string``.
    """
    # Keep header rows, with null fields, so that every file appears in the result.
    values = (
        _with_fields(records, _file_headers(records))
        .select(
            "file_name", "fields", posexplode("names").alias("index", "column_name")
        )
        .withColumn("value", field_value(col("fields")[col("index")]))
    )
    widest_type_index = coalesce(
        F.max(narrowest_type(col("value"))), lit(INFERRED_TYPES.index("string"))
    )
    return values.groupBy(
        "file_name", (col("index") + 1).alias("position"), "column_name"
    ).agg(
        lit(list(INFERRED_TYPES))[widest_type_index].alias("inferred_type"),
        count("value").alias("n_values"),
        (count("fields") - count("value")).alias("n_null"),
    )
