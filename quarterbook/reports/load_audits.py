"""Audit reports on how consolidation, enrichment and loading affect the totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    when,
)

from quarterbook.functions.money import sum_amounts, sum_amounts_or_zero
from quarterbook.operators import consolidation
from quarterbook.operators.enrichment import compute_enriched_totals, cast_line_types
from quarterbook.operators.registry import count_rows_per_key
from quarterbook.operators.serving import build_operator_rows
from quarterbook.operators.validation import with_validation_status
from quarterbook.schemas import TOTAL_TYPE
from quarterbook.storage import materialize


def compute_consolidation_counts(staged: DataFrame) -> DataFrame:
    """Count, per period, the rows read, duplicates and zeros removed, and negative or null amounts retained."""
    lines = (
        consolidation.filter_staged_files(staged)
        .groupBy(*consolidation.LINE_KEY_COLUMNS)
        .agg(count("*").alias("copies"))
    )
    amount = col("valor_despesas")
    is_retained = consolidation.is_nonzero()
    by_period = consolidation.with_dates(lines).groupBy("trimestre")
    return by_period.agg(
        F.sum("copies").alias("rows_read"),
        F.sum(col("copies") - 1).alias("repeats_removed"),
        count_if(~is_retained).alias("zeros_removed"),
        count_if(is_retained).alias("rows_out"),
        count_if(amount < 0).alias("negative_rows"),
        count_if(amount.isNull()).alias("null_amount_rows"),
        sum_amounts_or_zero(amount).alias("total"),
    )


def find_restatements(staged: DataFrame) -> DataFrame:
    """Find balances delivered with different amounts. `overcount` is the sum of the superseded amounts."""
    amounts = (
        consolidation.get_delivered_balances(staged)
        .groupBy(*consolidation.BALANCE_KEY_COLUMNS, "valor_despesas")
        .agg(F.min("delivery").alias("first"), F.max("delivery").alias("last"))
    )
    last_amount = F.max("last")["valor_despesas"]
    balances = amounts.groupBy(*consolidation.BALANCE_KEY_COLUMNS).agg(
        count("*").alias("versions"),
        F.min("first")["valor_despesas"].alias("first_amount"),
        last_amount.alias("last_amount"),
        (F.sum("valor_despesas") - last_amount).cast(TOTAL_TYPE).alias("overcount"),
    )
    return balances.filter(col("versions") > 1)


def find_registry_match_issues(
    consolidated: DataFrame, registry: DataFrame
) -> DataFrame:
    """Find join keys with no registry match, multiple matches or no tax ID, along with the amount affected."""
    key_totals = (
        cast_line_types(consolidated)
        .groupBy("registro_ans")
        .agg(
            count("*").alias("line_count"),
            sum_amounts_or_zero("valor_despesas").alias("total"),
        )
    )
    registry_counts = count_rows_per_key(registry, count("cnpj").alias("tax_ids"))
    match_count = col("registry_matches")
    problem = (
        when(col("registro_ans").isNull(), "NO_KEY")
        .when(match_count == 0, "NOT_LISTED")
        .when(match_count > 1, "LISTED_TWICE")
        .when(col("tax_ids") == 0, "NO_TAX_ID")
    )
    inflated_by = (col("total") * greatest(match_count - 1, lit(0))).cast(TOTAL_TYPE)
    return (
        key_totals.join(registry_counts, "registro_ans", "left")
        .fillna({"registry_matches": 0})
        .select(
            "registro_ans", problem.alias("problem"), match_count, "line_count", "total"
        )
        .withColumn("inflated_by", inflated_by)
        .filter(col("problem").isNotNull())
    )


def summarize_validation_results(
    consolidated: DataFrame, registry: DataFrame
) -> DataFrame:
    """Aggregate line counts, operator counts and amounts by state, period and post-enrichment validation status.

    Tax IDs and names are validated once per operator and period rather than once per line.
    """
    validated = with_validation_status(
        compute_enriched_totals(consolidated, registry, "trimestre", "amount_issue")
    )
    return validated.groupBy("uf", "trimestre", "status_validacao").agg(
        F.sum("line_count").alias("line_count"),
        count_distinct("registro_ans").alias("operator_count"),
        sum_amounts("amount_sum").alias("total"),
    )


def reconcile_summary_with_expenses(
    consolidated: DataFrame, registry: DataFrame
) -> DataFrame:
    """Compute, per period, the amounts included in the summary, the expense table, both or neither.

    The summary includes every line with a legal name. The expense table includes every line whose operator has a
    usable tax ID.
    """
    totals = materialize(
        compute_enriched_totals(consolidated, registry, "trimestre").drop("square_sum"),
        "totals",
    )
    loaded_operators = build_operator_rows(totals).select(
        "registro_ans", lit(True).alias("loaded")
    )
    operator_totals = totals.groupBy(
        "registro_ans", "trimestre", col("razao_social").isNotNull().alias("in_summary")
    ).agg(
        F.sum("line_count").alias("line_count"),
        sum_amounts("amount_sum").alias("total"),
    )
    flagged_totals = operator_totals.join(loaded_operators, "registro_ans", "left")
    return flagged_totals.groupBy(
        "trimestre", "in_summary", col("loaded").isNotNull().alias("in_fact")
    ).agg(
        F.sum("line_count").alias("line_count"),
        count("registro_ans").alias("operator_count"),
        sum_amounts_or_zero("total").alias("total"),
    )
