"""Numeric clamping and conversion. Rounding uses the exact value, never a floating-point approximation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"\A *[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)? *\z"


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to the range [low, high], preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def rounded_ratio_sql(numerator: str, denominator: str) -> str:
    """Return SQL for the ratio of two integers, rounded half away from zero to two decimals: 201 / 200 gives 1.01."""
    return f"double(round(try_divide(CAST({numerator} AS DECIMAL(19, 0)), {denominator}), 2))"


def parse_decimal(text: Column, decimal_type: str) -> Column:
    """Parse a string as a decimal. Return null on overflow or invalid input (`n/a`, `NaN`, `46,5`, `46.5d`)."""
    # Rescaling a value such as 1e-99999999 takes minutes, so skip the cast for values that are zero as a double.
    number = F.when(
        text.try_cast("double") == 0, F.lit(0).cast(decimal_type)
    ).otherwise(text.try_cast(decimal_type))
    return F.when(text.rlike(_DECIMAL_PATTERN), number)


def float_to_decimal(value: Column, decimal_type: str) -> Column:
    """Cast a 32-bit float to a decimal. Return null if it is not finite or overflows."""
    return value.cast("double").try_cast(decimal_type)
