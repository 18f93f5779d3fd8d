"""Column expressions for strict RFC 4180 CSV parsing.

Spark's CSV parser silently repairs stray quotes, and its casts accept ``NaN``, ``1d`` and tabs.
Ingestion must detect malformed records, so it validates the grammar itself. All repetition quantifiers are
possessive, so matching takes linear time and constant stack space regardless of field length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)

from reelrank.functions.ratings import is_finite

_OPEN_QUOTED = r'"(?:[^"]++|"")*+'
_FIELD = rf'(?:{_OPEN_QUOTED}"|[^",\r\n]*+)'
_INTEGER = r"[+-]?[0-9]++"
_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def _matches_fully(value: Column, pattern: str) -> Column:
    return value.rlike(rf"\A *+(?:{pattern}) *+\z")


def is_well_formed(record: Column) -> Column:
    """Check whether every field in a record is either properly quoted or needs no quotes."""
    return record.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")


def raw_fields(record: Column) -> Column:
    """Split a record into fields, preserving quotes. Return null if any field is malformed."""
    is_plain = ~(record.contains('"') | record.contains("\n") | record.contains("\r"))
    extracted_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_FIELD}),"), 1
    )
    return when(is_plain, split(record, ",")).when(
        is_well_formed(record), extracted_fields
    )


def field_value(raw_field: Column) -> Column:
    """Unquote and unescape a well-formed field. Return null if it is empty."""
    unquoted = substring(raw_field, 2, length(raw_field) - 2)
    return (
        when(raw_field.isin("", '""'), None)
        .when(raw_field.startswith('"'), replace(unquoted, lit('""'), lit('"')))
        .otherwise(raw_field)
    )


def ends_inside_quotes(line: Column, starts_inside: bool) -> Column:
    """Check whether a physical line ends inside a quoted field and is otherwise well-formed."""
    text = concat(lit('"'), line) if starts_inside else line
    return text.contains('"') & text.rlike(rf"\A(?:{_FIELD},)*+{_OPEN_QUOTED}\z")


def completes_record(line: Column) -> Column:
    """Check whether a physical line that starts inside a quoted field completes a well-formed record."""
    return concat(lit('"'), line).rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\r?\z")


def to_bigint(value: Column) -> Column:
    """Parse ASCII digits with an optional sign and surrounding spaces as a bigint. Return null for anything else."""
    return when(_matches_fully(value, _INTEGER), value.try_cast("long"))


def to_finite_double(value: Column) -> Column:
    """Parse a number with optional fraction, exponent and surrounding spaces. Return null if invalid or on overflow."""
    number = value.try_cast("double")
    return when(_matches_fully(value, _DECIMAL) & is_finite(number), number)


# Column types from narrowest to widest; each can hold every value of the preceding types.
INFERRED_TYPES = ("int", "bigint", "double", "string")


def narrowest_type(value: Column) -> Column:
    """Return the index in ``INFERRED_TYPES`` of the narrowest type that fits the value, or null for null input."""
    integer = to_bigint(value)
    return (
        when(integer.between(-(2**31), 2**31 - 1), 0)
        .when(integer.isNotNull(), 1)
        .when(_matches_fully(value, f"{_DECIMAL}|NaN"), 2)
        .when(value.isNotNull(), 3)
    )
