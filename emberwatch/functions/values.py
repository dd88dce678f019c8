"""Strict numeric parsing and related column helpers.

Spark's casts are too lenient for survey loads: they trim whitespace and accept ``NaN`` or ``7d``.
These parsers accept plain decimal notation only and return null otherwise.
"""

import json
import math
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, IntegralType, NumericType

from emberwatch.schemas import BIGINT, BOOLEAN, DOUBLE

_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?[0-9]++(?:\.[0-9]++)?\z"
_NUMBER_PATTERN = r"\A[+-]?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?\z"
_BOOLEAN_PATTERN = r"\A(?i:true|false)\z"
_BIGINT_LIMIT = 2.0**63


def column_named(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal. Plain ``lit`` would make one JVM call per element."""
    values_json = F.lit(json.dumps(list(values)))
    return F.from_json(values_json, f"array<{element_type}>", {"mode": "FAILFAST"})


def search_sorted_right(sorted_values: Sequence[int], value: Column) -> Column:
    """Count elements <= ``value`` in an ascending sequence by binary search; 0 for a null value."""
    sorted_array = array_literal(sorted_values, "bigint")
    steps = array_literal(
        [2**bit for bit in reversed(range(len(sorted_values).bit_length()))], "int"
    )

    def advance(position: Column, step: Column) -> Column:
        can_advance = F.try_element_at(sorted_array, position + step) <= value
        return F.when(can_advance, position + step).otherwise(position)

    return F.aggregate(steps, F.lit(0), advance)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(or_, conditions, F.lit(False))


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true. All conditions must be non-null."""
    return sum((condition.cast("int") for condition in conditions), F.lit(0))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null. Spark orders NaN above infinity."""
    return F.when(F.abs(value) < math.inf, value)


def to_binary_label(value: Column) -> Column:
    """Convert a label or prediction to an int; null unless the value is 0 or 1."""
    return F.when(value == 0, 0).when(value == 1, 1)


def parse_number(text: Column) -> Column:
    """Parse the entire string as a finite double; null if invalid."""
    # Like finite_or_null(), but avoids a second cast: an overflowed value modulo infinity is NaN.
    return F.when(
        text.rlike(_NUMBER_PATTERN),
        F.nanvl(text.try_cast("double") % math.inf, F.lit(None)),
    )


def parse_integer(text: Column) -> Column:
    """Parse an optionally signed string of digits as a bigint; null if invalid."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_boolean(text: Column) -> Column:
    """Parse ``true`` or ``false``, case-insensitively; null otherwise."""
    return F.when(text.rlike(_BOOLEAN_PATTERN), text.try_cast("boolean"))


def truncate(number: Column) -> Column:
    """Truncate a double toward zero to a bigint; null on overflow."""
    return F.when(number < _BIGINT_LIMIT, number.try_cast("bigint"))


def parse_truncated(text: Column) -> Column:
    """Parse a number and truncate it toward zero. Plain notation keeps full integer precision."""
    integer_part = F.substring_index(text, ".", 1).try_cast("bigint")
    return F.when(text.rlike(_DECIMAL_PATTERN), integer_part).otherwise(
        truncate(parse_number(text))
    )


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse the entire string as ``data_type`` without truncating fractions."""
    parsers = {BIGINT: parse_integer, DOUBLE: parse_number, BOOLEAN: parse_boolean}
    return (
        parsers[data_type](text) if data_type in parsers else text.try_cast(data_type)
    )


def missing_to_null(value: Column, data_type: DataType) -> Column:
    """Replace NaN and infinities with null in floating-point columns; other types are unchanged."""
    return (
        finite_or_null(value)
        if isinstance(data_type, (DoubleType, FloatType))
        else value
    )


def cast_or_null(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Cast to ``target_type``; null if the value is missing or invalid for a numeric target."""
    if target_type not in (BIGINT, DOUBLE) or isinstance(source_type, IntegralType):
        return (
            value
            if source_type == target_type
            else value.cast(target_type.simpleString())
        )
    if isinstance(source_type, NumericType):
        number = value.cast("double")
        return truncate(number) if target_type == BIGINT else finite_or_null(number)
    text = value.cast("string")
    return parse_truncated(text) if target_type == BIGINT else parse_number(text)


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 on null input or division by zero."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``; null if ``total`` is zero or null."""
    return F.try_divide(part * 100.0, total)
