"""Expressions for parsing feed lines. Malformed values produce null rather than an error."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
    when,
)

# Possessive quantifiers keep matching iterative, so a very long field cannot overflow the stack.
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD_AND_COMMA = rf"({_QUOTED}|[^,]*),"
_INTEGER = r"\A *[+-]?[0-9]+ *\z"
_NUMBER = r"\A *[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]+)? *\z"
_ZONED_TIME = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"


def is_blank(line: Column | str) -> Column:
    """Check whether a line is empty or contains only spaces and tabs."""
    return btrim(line, lit(" \t")) == ""


def csv_fields(line: Column) -> Column:
    """Split a CSV line into fields, stripping enclosing quotes and unescaping doubled quotes."""

    def unquote(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.rlike(rf"\A{_QUOTED}\z"), unescaped).otherwise(field)

    fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_AND_COMMA))
    return when(line.contains('"'), transform(fields, unquote)).otherwise(
        split(line, ",")
    )


def to_integer(text: Column) -> Column:
    """Parse a signed 64-bit integer, allowing space padding. Return null for anything else, such as `12.5`."""
    return when(text.rlike(_INTEGER), text.try_cast("long"))


def is_number(text: Column) -> Column:
    """Check whether the text is a decimal number, allowing an exponent and space padding."""
    return text.rlike(_NUMBER)


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with `Z` or a UTC offset. Local times are ambiguous and return null."""
    with_seconds = regexp_replace(text, r"(T\d\d:\d\d)(?=[Z+-])", "$1:00")
    timestamp = coalesce(text.try_cast("timestamp"), with_seconds.try_cast("timestamp"))
    return when(text.rlike(_ZONED_TIME), timestamp)
