"""Tests for the account code rollup, with and without salting of skewed filings. All data is synthetic."""

import random
import re

import pytest

from quarterbook.plans.analytics import account_tree_rollup
from tests.support.building import write_tables
from tests.support.comparing import (
    assert_matches_statement,
    get_query_plan,
    format_rows,
)

CODES = [
    None,
    "",
    " ",
    "4",
    "4 ",
    "41",
    "411",
    "410",
    "412",
    "42",
    "041",
    "4%",
    "4_1",
    "4é",
    "4é1",
    "4\U0001d7d9",
    "5",
]


def expenses(data_dir, lines) -> str:
    columns = ("registro_ans", "trimestre", "conta", "valor_despesas")
    return write_tables(
        data_dir,
        despesas=[
            {"id": i // 2, **dict(zip(columns, line))} for i, line in enumerate(lines)
        ],
    )


def get_shuffle_keys(df) -> list[list[str]]:
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"hashpartitioning\((.*)\)", get_query_plan(df))
    ]


def test_shuffles_lines_before_exploding_prefixes(spark, sample_dir):
    rollup_df = account_tree_rollup(spark, sample_dir)
    assert get_shuffle_keys(rollup_df) == [
        ["trimestre", "registro_ans"],
        ["trimestre", "prefix"],
    ]


def test_handles_nulls_duplicates_and_empty_codes(spark, tmp_path):
    lines = [
        (101, None, "41", "1.00"),
        (101, None, "41", "1.00"),
        (101, None, "4", "0.25"),
        (102, None, "42", None),
        (None, None, "43", "-3.00"),
        (103, None, "", "9.00"),
        (104, None, None, "9.00"),
        (101, "2025-01-01", "4", "5.00"),
    ]
    assert set(format_rows(account_tree_rollup(spark, expenses(tmp_path, lines)))) == {
        "None|4|1|5|2|-0.75",
        "None|41|2|2|1|2.00",
        "None|42|2|1|1|0.00",
        "None|43|2|1|0|-3.00",
        "2025-01-01|4|1|1|1|5.00",
    }


@pytest.mark.parametrize(
    "large", [[(101, "2025-01-01"), (102, "2025-01-01")], [(101, None), (None, None)]]
)
def test_salts_skewed_filing_and_counts_operator_once(
    spark, tmp_path, as_if_large, large
):
    rng = random.Random(0)
    small = [
        (operator, day)
        for operator in (None, *range(100, 130))
        for day in (None, "2025-01-01", "2025-04-01")
    ]
    lines = [
        (*filing, rng.choice(CODES), rng.choice([None, "1.50", "-0.25"]))
        for filing in large * 300 + small * 6
    ]
    data_dir = expenses(tmp_path, lines)
    rollup_df = account_tree_rollup(spark, data_dir)
    assert get_shuffle_keys(rollup_df)[0] == ["trimestre", "registro_ans", "_part"]
    assert_matches_statement(rollup_df, "account_tree_rollup", data_dir)
