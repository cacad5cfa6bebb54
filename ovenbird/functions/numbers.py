"""Numeric parsing of untrusted text, and exact rounding. Invalid input returns null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    get,
    greatest,
    length,
    lit,
    nullifzero,
    replace,
    rtrim,
    split,
    substring_index,
    when,
    zeroifnull,
)

from ovenbird.functions.evaluation import let_bind

# A number with "." as the decimal separator. Exponents of magnitude 10,000 or more overflow every type or round to 0,
# so they are not evaluated. This stops malicious input from taking unbounded time.
_MANTISSA_PATTERN = r"^ *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
NUMBER_PATTERN = _MANTISSA_PATTERN + r"(?:[eE][+-]?[0-9]+)? *\z"
_BOUNDED_EXPONENT_PATTERN = _MANTISSA_PATTERN + r"(?:[eE][+-]?0*[0-9]{1,4})? *\z"
_ZERO_OR_UNDERFLOW_PATTERN = "^(?=[^1-9]*[eE]|.*[eE]-)" + NUMBER_PATTERN

MAX_COUNT = 2**63 - 1

# Wide enough for any 64-bit id plus the fractional noise introduced by floating-point clients.
HIGH_PRECISION_DECIMAL = "decimal(38,18)"


def to_number(text: Column, data_type: str = HIGH_PRECISION_DECIMAL) -> Column:
    """Parse text as ``data_type``, rounding half up to its scale. Return null if invalid or out of range."""
    return (
        when(text.rlike(_BOUNDED_EXPONENT_PATTERN), text)
        .when(text.rlike(_ZERO_OR_UNDERFLOW_PATTERN), "0")
        .try_cast(data_type)
    )


def _is_integral(text: Column) -> Column:
    """Check whether a numeric string is an integer, inspecting its digits directly to avoid rounding."""

    def has_no_fraction(parts: Column) -> Column:
        significant_digits = length(rtrim(replace(parts[0], lit(".")), lit("0")))
        point_position = length(substring_index(parts[0], ".", 1)) + zeroifnull(
            get(parts, 1).try_cast("double")
        )
        return significant_digits <= greatest(point_position, lit(0))

    return let_bind(split(btrim(text, lit(" +-")), "[eE]"), has_no_fraction)


def to_exact_int(text: Column, data_type: str = "bigint") -> Column:
    """Parse text as an integer ``data_type``. Return null unless it is integral (such as 2.0) and in range."""
    return when(_is_integral(text), to_number(text).try_cast(data_type))


def to_count(text: Column) -> Column:
    """Like :func:`to_exact_int`, but clamp positive overflow to ``MAX_COUNT``, which still exceeds any stock level."""
    overflow_value = when(
        text.rlike(NUMBER_PATTERN) & (text.try_cast("double") > 0), MAX_COUNT
    )
    return when(
        _is_integral(text), coalesce(to_number(text).try_cast("bigint"), overflow_value)
    )


def to_truncated_int(text: Column) -> Column:
    """Parse text as a 32-bit integer, truncating toward zero. Return null if invalid or out of range."""
    is_plain_int = text.rlike(r"^[0-9]{1,9}\z")
    return when(is_plain_int, text.try_cast("int")).otherwise(
        to_number(text).try_cast("int")
    )


def divide_to_cents(dividend: Column, divisor: Column) -> Column:
    """Divide and round half away from zero to 2 decimal places. Return null if the divisor is 0.

    Spark rounds a wide decimal quotient to 6 places, so double rounding could turn 0.0049996 into 0.01.
    Subtracting the remainder first makes the division exact.
    """
    denominator = nullifzero(F.abs(divisor)) * 2
    numerator = F.abs(dividend) * 200 + F.abs(divisor)
    quotient = ((numerator - numerator % denominator) / denominator / 100).cast(
        "decimal(34,2)"
    )
    return when((dividend < 0) == (divisor < 0), quotient).otherwise(-quotient)


def to_cents(amount: Column) -> Column:
    """Convert an amount with at most 2 decimal places to integer cents."""
    return (amount * 100).cast("bigint")


def from_cents(cents: Column) -> Column:
    """Convert integer cents to an exact decimal amount."""
    return (cents.cast("decimal(20,0)") / 100).cast("decimal(20,2)")


def sum_where(condition: Column, value: Column | str) -> Column:
    """Aggregate function: sum ``value`` over the rows matching ``condition``, or return 0 if none match."""
    return zeroifnull(
        F.sum(when(condition, col(value) if isinstance(value, str) else value))
    )
