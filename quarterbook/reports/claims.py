"""Claims-to-premium ratios, for comparing operators of different sizes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, substring, when

from quarterbook.functions.money import sum_amounts_or_zero
from quarterbook.functions.numbers import operator_key, percent_of
from quarterbook.functions.periods import parse_period, quarter_start
from quarterbook.operators.accounts import code_lengths, mark_leaves, with_account
from quarterbook.operators.extraction import compute_ledger_stats, with_amounts
from quarterbook.scaling.joins import lookup_join
from quarterbook.schemas import MEMBER_KEYS
from quarterbook.storage import materialize

# Account code prefixes for premium revenue and claims.
ACCOUNT_GROUPS = {"premiums": "31", "claims": "41"}

_FILING_KEYS = ("registro_ans", "quarter_start")


def compute_claims_ratios(ledger: DataFrame) -> DataFrame:
    """Compute `premiums`, `claims` and `claims_pct` per operator and quarter, using the latest file for each.

    Duplicate lines are counted once. Subtotals, identified from the operator's own lines in that file, are excluded.
    """
    keyed_lines = with_account(ledger).withColumn(
        "registro_ans", operator_key(col("reg_ans"))
    )
    ledger_stats = materialize(compute_ledger_stats(ledger), "census")
    period = when(col("has_dates"), col("dt_fim_exercicio")).otherwise(
        col("path_period")
    )
    lines = with_amounts(keyed_lines.filter(col("conta") != ""), ledger_stats)
    # Other accounts are only needed to find the latest file, so collapse them to one row per operator, quarter and file.
    is_ratio_account = substring("conta", 1, 2).isin(*ACCOUNT_GROUPS.values())
    balances = lines.groupBy(
        "registro_ans",
        quarter_start(parse_period(period)).alias("quarter_start"),
        *MEMBER_KEYS,
        when(is_ratio_account, col("conta")).alias("conta"),
        when(is_ratio_account, coalesce("valor_despesas", lit(0))).alias("amount"),
    )
    balances = materialize(
        balances.agg(F.max("landed_at").alias("landed_at")), "balances"
    ).dropna(subset=list(_FILING_KEYS))

    latest_file = F.max(struct("landed_at", *MEMBER_KEYS))
    latest_filings = balances.groupBy(*_FILING_KEYS).agg(
        *(latest_file[name].alias(name) for name in MEMBER_KEYS)
    )
    latest_balances = lookup_join(
        balances, latest_filings, latest_filings.columns, "left_semi"
    )
    leaves = mark_leaves(
        latest_balances, latest_filings.columns, code_lengths(balances), ["amount"]
    ).filter("is_leaf")
    sum_exprs = (
        sum_amounts_or_zero(when(col("conta").startswith(prefix), col("amount"))).alias(
            name
        )
        for name, prefix in ACCOUNT_GROUPS.items()
    )
    ratio = when(col("premiums") > 0, percent_of(col("claims"), col("premiums")))
    return (
        leaves.groupBy(*latest_filings.columns)
        .agg(*sum_exprs)
        .withColumn("claims_pct", ratio)
    )
