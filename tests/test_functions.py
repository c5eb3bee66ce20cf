"""Tests for the column expressions, using fixed cases and pure Python reference implementations. Tax ids are synthetic."""

import datetime
import math
from decimal import Decimal
from fractions import Fraction
from functools import partial

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from quarterbook.functions import descriptions, money, numbers, periods, tax_ids, text
from quarterbook.schemas import TOTAL_TYPE

money_amounts = st.integers(-(10**15) + 1, 10**15 - 1).map(
    lambda cents: Decimal(cents).scaleb(-2)
)


def apply_column_function(spark, function, values, data_type="string") -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(col("value"))).collect()]


def assert_maps(spark, function, expected: dict, data_type="string") -> None:
    assert (
        dict(zip(expected, apply_column_function(spark, function, expected, data_type)))
        == expected
    )


@pytest.fixture(params=["true", "false"])
def any_ansi_mode(request, configure):
    configure({"spark.sql.ansi.enabled": request.param})


def test_operator_key(spark, any_ansi_mode):
    valid = {
        "101": 101,
        "000101": 101,
        "101.0": 101,
        "\t+101.99\xa0": 101,
        "-7.9": -7,
        ".5": 0,
        "-0": 0,
        "1.": 1,
    }
    invalid = dict.fromkeys(
        ["", ".", "-", "abc", "1e2", "10-1", "1 1", "1.2.3", "١٢", "9" * 19, None]
    )
    assert_maps(spark, numbers.operator_key, valid | invalid)


def test_parse_amount_rounds_half_away_from_zero(spark, any_ansi_mode):
    valid = {
        "0.005": "0.01",
        "-0.005": "-0.01",
        "0.00499": "0",
        " 12\xa0": "12",
        "5.": "5",
        "0" * 50 + "1": "1",
    }
    invalid = dict.fromkeys(
        ["9999999999999.995", "1" * 60, "1,5", "1e3", "NaN", "", None]
    )
    assert_maps(
        spark,
        money.parse_amount,
        {key: Decimal(value) for key, value in valid.items()} | invalid,
    )


def test_normalize_brazilian_amount(spark):
    valid = {
        "1.234,56": "1234.56",
        "R$ 500,00": "500",
        "-10,5": "-10.5",
        "1234.56": "123456",
        "R$ -1.234": "-1234",
    }
    expected = {key: Decimal(value) for key, value in valid.items()} | dict.fromkeys(
        ["(10,00)", "-R$ 5,00", "abc"]
    )
    assert_maps(
        spark,
        lambda value: money.parse_amount(money.normalize_brazilian_amount(value)),
        expected,
    )


def test_format_brl(spark):
    cases = {
        "1234567.5": "R$ 1.234.567,50",
        "-5": "-R$ 5,00",
        "0.125": "R$ 0,13",
        "-0.004": "R$ 0,00",
    }
    expected = {Decimal(amount): formatted for amount, formatted in cases.items()} | {
        None: "R$ 0,00"
    }
    assert_maps(spark, money.format_brl, expected, "decimal(20,3)")


@given(st.lists(money_amounts.map(abs), min_size=50))
def test_format_and_parse_round_trip(spark, amounts):
    def round_trip(amount):
        return money.parse_amount(
            money.normalize_brazilian_amount(money.format_brl(amount))
        )

    assert apply_column_function(spark, round_trip, amounts, TOTAL_TYPE) == amounts


@given(st.lists(st.tuples(money_amounts, money_amounts), min_size=50))
def test_percentages_are_rounded_exactly_once(spark, pairs):
    just_below_midpoint = (Decimal("49999999.99"), Decimal("1000000000000.00"))
    pairs = [
        *pairs,
        just_below_midpoint,
        (Decimal(-1), Decimal(20000)),
        (Decimal("9999999999999.99"), Decimal("0.01")),
    ]

    def compute_expected_percent(part, whole):
        if not whole:
            return None
        basis_points = Fraction(part) / Fraction(whole) * 10000
        return Decimal(
            math.floor(abs(basis_points) + Fraction(1, 2))
            * (1 if basis_points > 0 else -1)
        ).scaleb(-2)

    df = spark.createDataFrame(pairs, f"part {TOTAL_TYPE}, whole {TOTAL_TYPE}")
    actual = df.select(numbers.percent_of(col("part"), col("whole"))).collect()
    assert [row[0] for row in actual] == [
        compute_expected_percent(*pair) for pair in pairs
    ]


def test_parse_period(spark, any_ansi_mode):
    valid = [
        "2025-03-01",
        "2025-03-01 23:59:59",
        "2025/03/01",
        "01/03/2025",
        "1/3/2025",
    ]
    invalid = [
        "2025-02-30",
        "31/13/2024",
        "2025-3-1",
        "2025-03-01 24:00:00",
        "2025-03-01\n",
        "0000-01-01",
        "1T25",
        None,
    ]
    expected = dict.fromkeys(valid, datetime.date(2025, 3, 1)) | dict.fromkeys(invalid)
    assert_maps(spark, periods.parse_period, expected)


def test_period_from_path(spark):
    expected = {
        "raw/2025/Q2/a.zip": "2025-06-30",
        "2025/Q4/deeper/a.zip": "2025-12-31",
        "raw/2025/other/a.zip": "2025-01-01",
        "raw/2024/2025/Q1/a.zip": "2024-01-01",
        "raw/2025/Q1.zip": None,
        "raw/20255/Q1/a.zip": None,
    }
    assert_maps(spark, periods.period_from_path, expected)


@pytest.mark.parametrize(
    "day, year, quarter",
    [("2026-02-10", 2025, 4), ("2026-03-31", 2025, 4), ("2026-04-01", 2026, 1)],
)
def test_last_completed_quarter(day, year, quarter):
    assert divmod(
        periods.last_completed_quarter(datetime.date.fromisoformat(day)), 4
    ) == (year, quarter - 1)


def get_tax_id_verdicts(spark, cnpjs) -> list[str]:
    df = spark.createDataFrame([(cnpj,) for cnpj in cnpjs], "cnpj string")
    return [row.verdict for row in tax_ids.with_tax_id_status(df).collect()]


def test_tax_id_validation(spark, any_ansi_mode):
    expected = {
        **dict.fromkeys(
            ["11222333000181", "11.222.333/0001-81", "01234567000195"], "VALID"
        ),
        **dict.fromkeys(["11222333000180", "11222333000171"], "CHECK_DIGIT"),
        **dict.fromkeys(["1234567000195", "", "11222333000181.0", "9" * 30], "LENGTH"),
        "00000000000000": "REPEATED",
        None: "MISSING",
    }
    assert get_tax_id_verdicts(spark, expected) == list(expected.values())


@given(st.integers(1, 10**12 - 2))
def test_exactly_one_pair_of_check_digits_is_valid(spark, base_number):
    digits = [int(digit) for digit in f"{base_number:012d}"]
    for _ in range(2):
        remainder = (
            sum(
                digit * (2 + offset % 8)
                for offset, digit in enumerate(reversed(digits))
            )
            % 11
        )
        digits.append(0 if remainder < 2 else 11 - remainder)
    verdicts = get_tax_id_verdicts(
        spark, [f"{base_number:012d}{suffix:02d}" for suffix in range(100)]
    )
    assert [
        suffix for suffix, verdict in enumerate(verdicts) if verdict == "VALID"
    ] == [digits[12] * 10 + digits[13]]


def test_stored_and_padded_tax_ids(spark):
    stored = {
        "01234567000195": "1234567000195",
        " 0123.0": "123",
        "000": "0",
        "7" * 45: "7" * 45,
    }
    assert_maps(
        spark,
        tax_ids.stored_tax_id,
        stored | dict.fromkeys(["11.222.333/0001-81", " ", None]),
    )
    assert_maps(
        spark,
        tax_ids.padded_tax_id,
        {"1234567000195": "01234567000195", "7" * 15: "7" * 15, None: None},
    )


def test_text_helpers(spark):
    assert_maps(
        spark,
        text.strip_space,
        {"\xa0\t4 1\N{IDEOGRAPHIC SPACE}\n": "4 1", " ": "", "à": "à", None: None},
    )
    assert_maps(
        spark,
        text.source_name,
        {"dados/a\\1T2025.v2.csv": "dados_a_1T2025", ".csv": ""},
    )
    assert_maps(spark, text.folder_of, {"a/ç/b.zip": "a/ç", "b.zip": "", "/b.zip": ""})
    assert_maps(
        spark,
        text.short_label,
        {"SAÚDE": "SAÚDE...", "é" * 20: "é" * 15 + "...", None: None},
    )


def test_expense_keywords(spark):
    assert_maps(
        spark,
        descriptions.is_expense,
        {"a\nprovisão": True, "Receitas": False, None: False},
    )
    matches_custom_keyword = partial(descriptions.is_expense, keywords=["TÉCNICA (A)"])
    assert_maps(spark, matches_custom_keyword, {"técnica (a)": True, "t": False})
    assert_maps(
        spark,
        descriptions.expense_class,
        {"Despesa com eventos": "eventos", None: "outros"},
    )
