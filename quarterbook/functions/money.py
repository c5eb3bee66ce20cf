"""Parse and format amounts in Brazilian and plain notation. Amounts are always decimals, never floating point."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_number,
    lit,
    replace,
    translate,
    when,
)

from quarterbook.functions.numbers import is_plain_number
from quarterbook.functions.text import strip_space
from quarterbook.schemas import AMOUNT_TYPE, TOTAL_TYPE

CURRENCY_SIGN = "R$"


def normalize_brazilian_amount(text: Column) -> Column:
    """Convert `R$ 1.234,56` (dot as thousands separator, comma as decimal separator) to ` 1234.56`."""
    stripped = replace(replace(text, lit(CURRENCY_SIGN)), lit("."))
    return replace(stripped, lit(","), lit("."))


def round_to_cents(number: Column) -> Column:
    """Cast an already validated numeric string to an amount, rounding half away from zero; null on overflow."""
    # The cast already ignores ordinary spaces, so strip whitespace only as a fallback for the rare value that needs it.
    return coalesce(
        number.try_cast(AMOUNT_TYPE), strip_space(number).try_cast(AMOUNT_TYPE)
    )


def parse_amount(text: Column) -> Column:
    """Parse an amount in plain notation, returning null for invalid input or on overflow."""
    return when(is_plain_number(text), round_to_cents(text))


def sum_amounts(amount: Column | str) -> Column:
    """Sum the amounts in a group, returning null if there are none."""
    return F.sum(amount).cast(TOTAL_TYPE)


def sum_amounts_or_zero(amount: Column | str) -> Column:
    """Sum the amounts in a group, returning zero if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(TOTAL_TYPE)


def format_brl(amount: Column) -> Column:
    """Format an amount for display, e.g. `R$ 1.234,50` or `-R$ 5,00`. Null is treated as zero."""
    rounded = F.round(coalesce(amount, lit(0)), 2)
    formatted = translate(format_number(F.abs(rounded), 2), ",.", ".,")
    return concat(
        when(rounded < 0, "-").otherwise(""), lit(f"{CURRENCY_SIGN} "), formatted
    )
