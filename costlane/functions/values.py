"""Validate and normalise upstream values.

Values arrive as text: JSON strings as they are, and numbers and booleans as JSON literals. Each function returns a
canonical string that casts to the column's Spark type, or null if the value is invalid for that type. Values that
are equal after casting get the same string, so keys can be compared without knowing their types.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    greatest,
    length,
    lit,
    lower,
    regexp_extract,
    rtrim,
    transform,
    when,
)

from costlane.functions.money import MONEY

# Accepted upstream formats.
BLANK_PATTERN = r"\A\p{IsWhite_Space}*+\z"
UUID = r"\A\p{XDigit}{8}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{12}\z"
NUMBER_PATTERN = r"\A-?(0|[1-9]\d*+)(?:\.(\d++))?(?:[eE]([+-]?0*\d{1,4}))?\z"
SHORT_INTEGER_PATTERN = r"\A(?:0|-?[1-9]\d{0,8})\z"
DATETIME = (
    r"\A((?!0000)\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d++)?)"
    r"(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"
)
TRUE_STRINGS = ("true", "t", "yes", "y", "on", "1")
FALSE_STRINGS = ("false", "f", "no", "n", "off", "0")


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda Spark would re-evaluate it at every use."""
    return transform(array(value), lambda x: func(x))[0]


def nested_literal(value: object, spark_type: str) -> Column:
    """Build a single literal column from nested lists and dictionaries."""
    return from_json(lit(json.dumps(value, ensure_ascii=False)), spark_type)


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only Unicode whitespace."""
    return text.rlike(BLANK_PATTERN)


def blank_to_null(text: Column) -> Column:
    """Replace blank text with null. Other text is not trimmed."""
    return when(~is_blank(text), text)


def positive_or_null(column: str) -> Column:
    """Cast a column to double, returning null unless the value is finite and positive."""
    number = col(column).cast("double")
    return when((number > 0) & (number < float("inf")), number)


def exceeds_scale(number: Column, scale: int) -> Column:
    """Check whether rounding a numeric string of any length to ``scale`` decimal places would change its value."""
    integer_part, fraction, exponent = (
        regexp_extract(number, NUMBER_PATTERN, group) for group in (1, 2, 3)
    )
    num_digits = length(rtrim(concat(integer_part, fraction), lit("0")))
    point_position = length(integer_part) + coalesce(exponent.try_cast("int"), lit(0))
    return num_digits > greatest(point_position + scale, lit(0))


def as_uuid(text: Column) -> Column:
    """Validate a hyphenated UUID (case-insensitive) and convert it to lower case."""
    return when(text.rlike(UUID), lower(text))


def as_datetime(text: Column) -> Column:
    """Normalise an ISO datetime, dropping any time zone offset and keeping the local time."""
    return regexp_extract(text, DATETIME, 1).try_cast("timestamp_ntz").cast("string")


def as_money(text: Column) -> Column:
    """A number that fits the money type once rounded, with halves away from zero."""
    return when(text.rlike(NUMBER_PATTERN), text.try_cast(MONEY).cast("string"))


def as_double(text: Column) -> Column:
    """Normalise a number that casts to a finite double."""
    number = text.try_cast("double")
    return when(
        text.rlike(NUMBER_PATTERN) & (F.abs(number) < float("inf")),
        number.cast("string"),
    )


def as_int(text: Column) -> Column:
    """Normalise a 32-bit integer in any notation, such as ``20``, ``20.0`` or ``2e1``."""
    return when(text.rlike(SHORT_INTEGER_PATTERN), text).when(
        text.rlike(NUMBER_PATTERN) & ~exceeds_scale(text, 0),
        text.try_cast("decimal(38,0)").try_cast("int").cast("string"),
    )


def as_boolean(text: Column) -> Column:
    """Normalise an accepted boolean string (case-insensitive) to ``true`` or ``false``."""
    lowercased = lower(text)
    return when(lowercased.isin(*TRUE_STRINGS), "true").when(
        lowercased.isin(*FALSE_STRINGS), "false"
    )
