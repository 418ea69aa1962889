"""Type conversion with relational database semantics. Values that are invalid for the target type become null.

Spark's built-in casts truncate where a database rounds, and accept strings such as ``2020-2-3`` or ``1d``.
These conversions are independent of the session's ANSI mode and time zone.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    concat,
    expr,
    lit,
    rint,
    struct,
    timestamp_add,
    to_json,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    MapType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from feedweir.functions.columns import literal

FLOAT_TYPES = (FloatType, DoubleType)
TIMESTAMP_TYPES = (TimestampType, TimestampNTZType)
TEMPORAL_TYPES = (DateType, *TIMESTAMP_TYPES)
NESTED_TYPES = (ArrayType, MapType, StructType)

# Accepted string formats for each type, ignoring leading and trailing spaces.
INTEGER_PATTERN = r"[+-]?[0-9]+"
NUMBER_PATTERN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIMESTAMP_PATTERN = DATE_PATTERN + r"( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?"
TRUE_PATTERN = r"(?i:t|true|y|yes|on|1)"
FALSE_PATTERN = r"(?i:f|false|n|no|off|0)"

EPOCH = datetime(1970, 1, 1)
_LARGEST_EXACT_INTEGER = float(2**53)
_SAFE_DIGITS = 15

# Try 15, 16 and 17 significant digits. Doubles are spaced more widely above a power of two than below it,
# so rounding up may round-trip when rounding to nearest does not.
_FRACTION_SQL = "CAST('0.' || n.digits AS DECIMAL(38, 37))"
_SHORTEST_REPR_SQL = f"""n -> get(filter(
    transform(
        array(round({_FRACTION_SQL}, 15), round({_FRACTION_SQL}, 16), ceil({_FRACTION_SQL}, 16), round({_FRACTION_SQL}, 17)),
        fraction -> concat(if(n.value < 0, '-', ''), fraction, 'e', length(n.digits))
    ),
    text -> CAST(text AS DOUBLE) = n.value
), 0)"""


def convert(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Convert ``value`` from ``source_type`` to ``target_type``, returning null for null or unconvertible values."""
    if source_type == target_type:
        return value
    if isinstance(source_type, TimestampType):
        return convert(_to_utc_ntz(value), TimestampNTZType(), target_type)
    if isinstance(target_type, TimestampType):
        return _from_utc_ntz(convert(value, source_type, TimestampNTZType()))
    if isinstance(target_type, StringType):
        return _format_as_string(value, source_type)
    if isinstance(source_type, StringType):
        return parse_text(value, target_type)
    if isinstance(source_type, NumericType) and isinstance(target_type, NumericType):
        return _convert_number(value, source_type, target_type)
    if isinstance(source_type, TEMPORAL_TYPES) and isinstance(
        target_type, TEMPORAL_TYPES
    ):
        return value.cast(target_type.simpleString())
    return typed_null(target_type)


def parse_text(text: Column, target_type: DataType) -> Column:
    """Parse a string column as ``target_type``, returning null for malformed or out-of-range values."""
    if isinstance(target_type, BooleanType):
        return when(_matches_pattern(text, TRUE_PATTERN), True).when(
            _matches_pattern(text, FALSE_PATTERN), False
        )
    if isinstance(target_type, IntegralType):
        return when(
            _matches_pattern(text, INTEGER_PATTERN), _try_cast(text, target_type)
        )
    if isinstance(target_type, DecimalType):
        return when(
            _matches_pattern(text, NUMBER_PATTERN), _parse_decimal(text, target_type)
        )
    if isinstance(target_type, FLOAT_TYPES):
        return when(
            _matches_pattern(text, NUMBER_PATTERN),
            _finite_or_null(_try_cast(text, target_type)),
        )
    if isinstance(target_type, DateType):
        return when(_matches_pattern(text, DATE_PATTERN), _try_cast(text, target_type))
    if isinstance(target_type, TimestampNTZType):
        return when(
            _matches_pattern(text, TIMESTAMP_PATTERN), _try_cast(text, target_type)
        )
    return typed_null(target_type)


def parse_constant(text: str | None, target_type: DataType) -> Column:
    """Parse a constant or default value, stored as a string in a control table, as ``target_type``."""
    return (
        typed_null(target_type)
        if text is None
        else convert(lit(text), StringType(), target_type)
    )


def typed_null(data_type: DataType) -> Column:
    """Return a null literal of the given type."""
    return lit(None).cast(data_type)


def _try_cast(value: Column, target_type: DataType) -> Column:
    return value.try_cast(target_type.simpleString())


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A *{pattern} *\z")


def _finite_or_null(number: Column) -> Column:
    return when(F.abs(number) < float("inf"), number)


def _format_as_string(value: Column, source_type: DataType) -> Column:
    if isinstance(source_type, NESTED_TYPES):
        return to_json(value, {"ignoreNullFields": "false", "timeZone": "UTC"})
    if isinstance(source_type, BinaryType):
        return F.hex(value)
    return value.try_cast("string")


def _to_utc_ntz(timestamp: Column) -> Column:
    return timestamp_add("MICROSECOND", unix_micros(timestamp), literal(EPOCH))


def _from_utc_ntz(timestamp_ntz: Column) -> Column:
    return concat(timestamp_ntz.cast("string"), lit("Z")).cast("timestamp")


def _parse_decimal(text: Column, target_type: DecimalType) -> Column:
    """Parse a decimal, checking its magnitude as a double first to avoid expanding values like ``1e-999999999``."""
    magnitude = F.abs(text.try_cast("double"))
    underflows = magnitude < 10.0 ** -(target_type.scale + 1)
    in_range = magnitude <= 10.0**target_type.precision
    return _try_cast(when(underflows, "0").when(in_range, text), target_type)


def _convert_number(
    number: Column, source_type: NumericType, target_type: NumericType
) -> Column:
    if isinstance(source_type, FloatType):
        return convert(number.cast("string").cast("double"), DoubleType(), target_type)
    if isinstance(source_type, DoubleType):
        return _convert_double(number, target_type)
    if isinstance(source_type, DecimalType) and isinstance(target_type, IntegralType):
        return _try_cast(F.round(number), target_type)
    return _try_cast(number, target_type)


def _convert_double(number: Column, target_type: NumericType) -> Column:
    if isinstance(target_type, DecimalType):
        return _double_as_decimal(number, target_type)
    if isinstance(target_type, LongType):
        return _try_cast(_convert_double(rint(number), DecimalType(38, 0)), target_type)
    if isinstance(target_type, IntegralType):
        return _try_cast(rint(number), target_type)
    narrowed = _try_cast(number, target_type)
    return when(_finite_or_null(number).isNull(), narrowed).otherwise(
        _finite_or_null(narrowed)
    )


def _double_as_decimal(number: Column, target_type: DecimalType) -> Column:
    """Convert a double to a decimal by rounding its shortest round-trip representation.

    Most measurements take a fast path that skips string formatting: a decimal of at most 15 digits that
    round-trips to the same double is already that representation.
    """
    scale = min(target_type.scale, _SAFE_DIGITS)
    magnitude = F.abs(number)
    scaled = rint(number * 10.0**scale)
    use_fast_path = (magnitude < 10.0 ** (_SAFE_DIGITS - scale)) & (
        scaled / 10.0**scale == number
    )
    rescaled = scaled.try_cast("bigint").try_cast(
        f"decimal({_SAFE_DIGITS + 1},0)"
    ) * lit(Decimal(1).scaleb(-scale))
    return (
        when(use_fast_path, _try_cast(rescaled, target_type))
        .when(magnitude < _LARGEST_EXACT_INTEGER, _try_cast(number, target_type))
        .when(magnitude < 1e38, _try_cast(_shortest_repr(number), target_type))
    )


def _shortest_repr(number: Column) -> Column:
    """Return the shortest round-trip representation of a large double.

    This is needed because ``2e23`` prints as ``1.9999999999999998E23`` before Java 19.

    Spark interprets the lambda, which keeps this rare case out of codegen. Inlining it makes the
    generated code too large for the JVM to compile, which makes every row three times slower.
    """
    magnitude = F.abs(number)
    digits = coalesce(
        magnitude.try_cast("bigint"), magnitude.try_cast("decimal(38,0)")
    ).cast("string")
    input_array = array(struct(number.alias("value"), digits.alias("digits")))
    return call_function("transform", input_array, expr(_SHORTEST_REPR_SQL))[0]
