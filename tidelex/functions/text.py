r"""Column functions for parsing fields and numbers from raw text.

Whitespace is what the JVM's ``\s`` matches: space, tab, line feed, vertical tab, form feed and
carriage return. A no-break space is not treated as whitespace.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

WHITE_SPACE = " \t\n\v\f\r"

# Spark's casts also accept "NaN", "5d" and hexadecimal, so validate the characters first.
_DECIMAL = r"\A[-+.0123456789eE \t\n\x0B\f\r]*\z"
_INTEGER = r"\A\s*+[+-]?\d++\s*+\z"
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'


def fields(line: Column) -> Column:
    """Split a line on whitespace into an array of non-empty fields."""
    return regexp_extract_all(line, lit(r"\S+"), 0)


def is_blank(line: Column) -> Column:
    """Check whether the line is empty or contains only whitespace."""
    return ~line.rlike(r"\S")


def has_two_fields(line: Column) -> Column:
    """Check whether the line has at least two whitespace-separated fields."""
    return line.rlike(r"\A\s*+\S++\s++\S")


def non_empty(text: Column) -> Column:
    """Convert empty strings to null, as a CSV reader does."""
    return when(text != "", text)


def number(text: Column) -> Column:
    """Parse trimmed text as a double; null unless it is a finite decimal number."""
    value = when(text.rlike(_DECIMAL), text.try_cast("double"))
    return nullif(nullif(value, lit(math.inf)), lit(-math.inf))


def integer(text: Column) -> Column:
    """Parse trimmed text as a 32-bit integer (``08006``, not ``8006.0``); null if invalid."""
    return when(text.rlike(_INTEGER), text.try_cast("int"))


def csv_fields(line: Column) -> Column:
    """Split a CSV line with any number of fields into an array.

    A field fully enclosed in double quotes is unquoted and may contain commas and doubled quotes.
    """

    def unquote(field: Column) -> Column:
        inner = substring(field, 2, length(field) - 2)
        unescaped = replace(inner, lit('""'), lit('"'))
        return when(field.rlike(rf"\A{_QUOTED}\z"), unescaped).otherwise(field)

    pattern = lit(rf",({_QUOTED}(?=,|\z)|[^,]*+)")
    raw_fields = regexp_extract_all(concat(lit(","), line), pattern, 1)
    return when(line.contains('"'), transform(raw_fields, unquote)).otherwise(
        split(line, ",")
    )
