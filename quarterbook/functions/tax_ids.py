"""Validate and normalize the CNPJ, Brazil's company tax ID: twelve digits followed by two check digits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    greatest,
    length,
    lit,
    lpad,
    pmod,
    regexp_replace,
    repeat,
    substring,
    when,
)

from quarterbook.functions.numbers import extract_integer_part

LENGTH = 14
VALID = "VALID"


def tax_id_digits(cnpj: Column) -> Column:
    return regexp_replace(cnpj, "[^0-9]+", "")


def _all_digits_equal(digits: Column) -> Column:
    return digits == repeat(substring(digits, 1, 1), LENGTH)


def _check_digit(digits: list[Column]) -> Column:
    """Compute the modulo 11 check digit for `digits`, with weights cycling from 2 to 9 starting at the right."""
    weighted_sum = sum(
        digit * (2 + offset % 8) for offset, digit in enumerate(reversed(digits))
    )
    return pmod(-weighted_sum, 11) % 10


def is_plausible_tax_id(digits: Column) -> Column:
    """Check that the digits form a full-length tax ID and are not a repeated-digit placeholder such as all zeros."""
    return (length(digits) == LENGTH) & ~_all_digits_equal(digits)


def with_tax_id_status(df: DataFrame) -> DataFrame:
    """Validate `cnpj` and add `verdict`: `VALID`, or the first error of `MISSING`, `LENGTH`, `REPEATED`, `CHECK_DIGIT`.

    Digits are extracted into temporary columns so that each is computed once and reused across the checksums.
    """
    digits = col("_digits")
    number = when(length(digits) == LENGTH, digits.cast("bigint"))
    digit_cols = {
        f"_digit{position}": call_function(
            "div", col("_number"), lit(10 ** (LENGTH - position))
        )
        % 10
        for position in range(1, LENGTH + 1)
    }
    *base, first_check, second_check = map(col, digit_cols)
    status = (
        when(digits.isNull(), "MISSING")
        .when(length(digits) != LENGTH, "LENGTH")
        .when(_all_digits_equal(digits), "REPEATED")
        .when(
            (first_check == _check_digit(base))
            & (second_check == _check_digit([*base, first_check])),
            VALID,
        )
        .otherwise("CHECK_DIGIT")
    )
    return (
        df.withColumn("_digits", tax_id_digits(col("cnpj")))
        .withColumn("_number", number)
        .withColumns(digit_cols)
        .select(*df.columns, status.alias("verdict"))
    )


def stored_tax_id(cnpj: Column) -> Column:
    """Convert a CNPJ to the operator table's numeric format. Leading zeros are dropped; punctuated IDs become null."""
    return extract_integer_part(cnpj)


def padded_tax_id(stored: Column) -> Column:
    """Left-pad a stored tax ID with zeros to its full length. Longer values are not truncated."""
    return lpad(stored, greatest(length(stored), lit(LENGTH)), "0")
