"""Column expressions for face values, numeric ids, averages, page counts and deterministic random numbers."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    count,
    greatest,
    lit,
    regexp_extract,
    try_divide,
    when,
    xxhash64,
)

from planchet.functions.sharing import bind_once
from planchet.schemas import COINS

# The largest absolute value that fits in coins.value_numeric.
MAX_FACE_VALUE = Decimal("99999999.999999")

_NUMBER_PATTERN = r"(?iU)\A\s*([+-]?(?:(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:e[+-]?[0-9]++)?|inf(?:inity)?))\s*\z"


def round_to_decimal(numeral: Column, decimal_type: str) -> Column:
    """Cast a numeric string to a decimal type, rounding half away from zero. Return null on overflow."""
    # The decimal cast rejects zero with a large exponent, and is very slow on values extremely close to zero.
    return (
        when(numeral.try_cast("double") == 0, "0")
        .otherwise(numeral)
        .try_cast(decimal_type)
    )


def face_value(text: Column) -> Column:
    """Parse a face value, rounding half away from zero to six places. Null if :func:`face_value_warning` flags it."""

    def round_if_valid(numeral: Column) -> Column:
        return when(
            _parse_warning(numeral).isNull(),
            round_to_decimal(numeral, COINS["value_numeric"].type),
        )

    return bind_once(regexp_extract(text, _NUMBER_PATTERN, 1), round_if_valid)


def face_value_warning(text: Column) -> Column:
    """Return ``unparsable`` or ``out_of_range`` for an invalid face value, or null for a valid or missing one.

    The range is checked before rounding, so 99999999.9999994 is out of range even though its rounded value would fit.
    """
    return bind_once(regexp_extract(text, _NUMBER_PATTERN, 1), _parse_warning)


def _parse_warning(numeral: Column) -> Column:
    """Return the warning code for ``numeral``: a trimmed numeric string, or ``''`` if the input was not a number."""
    in_range_as_double = F.abs(numeral.try_cast("double")) < int(MAX_FACE_VALUE)
    in_range_as_decimal = F.abs(numeral.try_cast("decimal(38,28)")) <= MAX_FACE_VALUE
    return (
        when(numeral == "", "unparsable")
        .when(numeral.isNull() | in_range_as_double | in_range_as_decimal, None)
        .otherwise("out_of_range")
    )


def digits_id(text: Column) -> Column:
    """Parse a string of 1 to 18 ASCII digits as a bigint id. Return null for any other input."""
    return when(text.rlike(r"\A[0-9]{1,18}\z"), text.cast("bigint"))


def decimal_mean(values: Column | str) -> Column:
    """Aggregate decimals to their mean as a double. The sum is exact, so the result does not depend on row order."""
    return try_divide(F.sum(values).cast("double"), count(values))


def page_count(total: Column, page_size: int) -> Column:
    """Return the number of pages needed for ``total`` items, with a minimum of one."""
    return call_function("div", greatest(total, lit(1)) - 1, lit(page_size)) + 1


def seeded_random(seed: int, *key_columns: Column | str) -> Column:
    """Return a uniform pseudorandom 64-bit integer that depends only on the seed and the key columns.

    Unlike ``rand``, the result is stable across row reordering and task retries.
    """
    return xxhash64(lit(seed), *key_columns)
