"""Parse numeric strings and compute exactly rounded ratios. Results are the same with ANSI mode on or off."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_replace, try_divide, try_mod, when

from quarterbook.schemas import TOTAL_TYPE

_PLAIN_NUMBER = r"(?U)\A\s*+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)\s*+\z"
_CLEAN_INTEGER = r"\A[1-9][0-9]*+\z"
_SIGN_AND_INTEGER_DIGITS = r"(?sU)\A\s*+\+?(-?)0*+([0-9]*+).*"


def is_plain_number(text: Column) -> Column:
    """Check for an optional sign followed by ASCII digits with at most one dot, ignoring surrounding whitespace."""
    return text.rlike(_PLAIN_NUMBER)


def extract_integer_part(text: Column) -> Column:
    """Return the integer part of a plain number of any size, as a string without leading zeros; null if invalid."""
    integer_part = regexp_replace(text, _SIGN_AND_INTEGER_DIGITS, "$1$2")
    return when(text.rlike(_CLEAN_INTEGER), text).when(
        is_plain_number(text), regexp_replace(integer_part, r"\A-?\z", "0")
    )


def operator_key(text: Column) -> Column:
    """Normalize a registration number: `00101`, ` 101 ` and `101.0` all become 101. Invalid input becomes null."""
    return extract_integer_part(text).try_cast("bigint")


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide decimals and round to two places, half away from zero. Return null if the denominator is zero.

    Decimal division already rounds its result, so double rounding could turn 0.0049999999 into 0.01. Subtracting the
    remainder first makes the quotient exact at three decimal places, so it is rounded only once.
    """
    remainder = try_mod(numerator, denominator * lit(Decimal("0.001")))
    return F.round(try_divide(numerator - remainder, denominator), 2).cast(TOTAL_TYPE)


def percent_of(part: Column, total: Column) -> Column:
    return rounded_ratio(part * 100, total)


def growth_percent(base: Column, value: Column) -> Column:
    """Return the percent change from `base` to `value`. A negative base flips the sign; a zero base returns null."""
    return percent_of(value - base, base)
