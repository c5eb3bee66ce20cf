"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from quarterbook.plans import analytics, api, ingest
from quarterbook.sources.tables import read_table
from tests.support.comparing import get_query_plan


def extract_plan_field(plan: str, field: str) -> str:
    return "\n".join(re.findall(rf"^{field}: (.*)$", plan, re.MULTILINE))


def test_expense_growth_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_query_plan(analytics.top_expense_growth(spark, sample_dir))
    assert "Or(EqualTo(trimestre," in extract_plan_field(plan, "PushedFilters")
    assert (
        "struct<registro_ans:bigint,trimestre:date,valor_despesas:decimal(15,2)>"
        in extract_plan_field(plan, "ReadSchema")
    )
    assert "TakeOrderedAndProject" in plan


def test_top_operators_per_state_applies_limit_before_shuffle(spark, sample_dir):
    assert "row_number(), 5, Partial" in get_query_plan(
        analytics.top_operators_per_state(spark, sample_dir)
    )


def test_quarterly_flows_uses_single_shuffle(spark, sample_dir):
    plan = get_query_plan(analytics.quarterly_flows(spark, sample_dir))
    assert plan.count("hashpartitioning") == 1
    assert "StringStartsWith(conta,4)" in extract_plan_field(plan, "PushedFilters")


def test_small_archives_are_filtered_before_unpacking_and_never_shuffled(
    spark, sample_dir
):
    plan = get_query_plan(ingest.archive_lines(spark, sample_dir))
    assert "StringEndsWith(archive_path,.zip)" in extract_plan_field(
        plan, "PushedFilters"
    )
    assert "Exchange" not in plan


def test_outliers_and_operator_history_avoid_window_functions(spark, sample_dir):
    for job in (analytics.amount_outliers, api.operator_history):
        assert "Window" not in get_query_plan(job(spark, sample_dir))
