"""Audits of the raw ledger lines that extraction drops, and their effect on the totals."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    lit,
    posexplode,
    struct,
    when,
)

from quarterbook.functions.descriptions import is_expense
from quarterbook.functions.money import sum_amounts, sum_amounts_or_zero
from quarterbook.functions.numbers import operator_key
from quarterbook.functions.periods import period_from_path
from quarterbook.operators.accounts import (
    code_lengths,
    leaf_rows,
    mark_leaves,
    with_account,
    with_prefixes,
)
from quarterbook.operators.extraction import (
    compute_account_stats,
    join_parent_accounts,
    get_parent_accounts_by_file,
    compute_ledger_stats,
    with_amounts,
)
from quarterbook.scaling.joins import lookup_join
from quarterbook.scaling.sizes import compute_partition_count
from quarterbook.scaling.skew import FrequentKeys, aggregate_per_group
from quarterbook.schemas import MEMBER_KEYS, TOTAL_TYPE
from quarterbook.storage import materialize

# Identifies a statement: one operator's lines within one file.
STATEMENT_KEYS = (*MEMBER_KEYS, "registro_ans")


def find_duplicate_files(members: DataFrame) -> DataFrame:
    """List each valid statement file that has duplicates, with its first delivery and how often its lines are counted."""
    period = when(col("date_column").isNotNull(), "own").otherwise(
        period_from_path(col("archive_path"))
    )
    deliveries_by_period = (
        members.filter(col("missing_columns") == "")
        .groupBy("sha256", "size_bytes", period.alias("period"))
        .agg(
            F.min(struct("landed_at", *MEMBER_KEYS)).alias("first"),
            count("*").alias("deliveries"),
        )
    )
    files = deliveries_by_period.groupBy("sha256", "size_bytes").agg(
        *(F.min("first")[name].alias(name) for name in MEMBER_KEYS),
        F.sum("deliveries").alias("deliveries"),
        count("period").alias("counted_times"),
    )
    duplicates = files.filter(col("deliveries") > 1)
    return duplicates.withColumn(
        "repeated_bytes", (col("deliveries") - 1) * col("size_bytes")
    ).drop("size_bytes")


def compute_filter_funnel(ledger: DataFrame) -> DataFrame:
    """Count, per statement file, the lines dropped by each filter rule in order, and the lines retained."""
    rules = {
        "parent_lines": col("is_parent"),
        "no_keyword_lines": ~col("is_expense"),
        "no_period_lines": ~col("has_period"),
        "unreadable_lines": col("unreadable"),
        "zero_lines": col("valor_despesas") == 0,
        "kept_lines": lit(True),
    }
    account_stats = compute_account_stats(ledger)
    lines = with_account(ledger).withColumn("is_expense", is_expense(col("descricao")))
    flagged_lines = join_parent_accounts(
        lines,
        get_parent_accounts_by_file(account_stats).withColumn("is_parent", lit(True)),
        account_stats,
        "left",
    )
    first_matching_rule = coalesce(
        *(when(condition, name) for name, condition in rules.items())
    )
    classified_lines = with_amounts(flagged_lines, account_stats).withColumn(
        "fate", first_matching_rule
    )
    return classified_lines.groupBy(*MEMBER_KEYS).agg(
        count("*").alias("lines_in"),
        *(count_if(col("fate") == name).alias(name) for name in rules),
        sum_amounts_or_zero(
            when(col("fate") == "kept_lines", col("valor_despesas"))
        ).alias("kept_total"),
    )


def _filter_statement_lines(ledger: DataFrame) -> DataFrame:
    """Return the lines that have both an operator key and an account code."""
    keyed_lines = with_account(ledger).withColumn(
        "registro_ans", operator_key(col("reg_ans"))
    )
    return keyed_lines.filter(col("registro_ans").isNotNull() & (col("conta") != ""))


def _find_skewed_statements(statement_stats: DataFrame) -> FrequentKeys:
    """Find the statements too large for one task, given a partition count derived from the total line count."""
    line_count = statement_stats.agg(F.sum("line_count")).first()[0] or 0
    return FrequentKeys(
        statement_stats,
        STATEMENT_KEYS,
        "line_count",
        compute_partition_count(statement_stats.sparkSession, line_count),
    )


def find_subtotal_mismatches(ledger: DataFrame) -> DataFrame:
    """Find the subtotals in each statement that differ from the sum of their leaf accounts."""
    keyed_stats = compute_ledger_stats(ledger, "reg_ans").withColumn(
        "registro_ans", operator_key(col("reg_ans"))
    )
    statement_stats = materialize(keyed_stats, "census")
    amount = coalesce("valor_despesas", lit(0)).alias("amount")
    amounts = with_amounts(_filter_statement_lines(ledger), statement_stats).select(
        *STATEMENT_KEYS, "conta", amount
    )
    compare = partial(_compare_with_leaves, lengths=code_lengths(with_account(ledger)))
    return aggregate_per_group(
        amounts, STATEMENT_KEYS, compare, _find_skewed_statements(statement_stats)
    )


def _compare_with_leaves(amounts: DataFrame, lengths: Column) -> DataFrame:
    """Roll up leaf amounts to their ancestor accounts and return those that differ from the reported subtotal."""
    accounts = mark_leaves(amounts.distinct(), STATEMENT_KEYS, lengths, ["amount"])
    is_leaf = col("is_leaf")
    amount = col("amount")
    return (
        with_prefixes(accounts, lengths)
        .filter(is_leaf != col("is_own"))
        .groupBy(*STATEMENT_KEYS, col("prefix").alias("conta"))
        .agg(
            sum_amounts(when(~is_leaf, amount)).alias("reported"),
            sum_amounts(when(is_leaf, amount)).alias("leaf_total"),
            count_if(is_leaf).alias("leaf_count"),
        )
        .withColumn(
            "difference", (col("reported") - col("leaf_total")).cast(TOTAL_TYPE)
        )
        .filter(col("difference") != 0)
    )


def find_misclassified_leaves(ledger: DataFrame) -> DataFrame:
    """Find expense lines that are leaves within their own statement but classified as subtotals at the file level.

    The first pass finds each file's subtotals and each statement's size. The second finds each statement's leaves, with
    the partition count based on the line count. Skewed statements are salted and checked within, then across, buckets.
    """
    account_stats, statement_stats = _count_by_code_and_statement(ledger)
    parent_accounts = get_parent_accounts_by_file(account_stats)
    skewed_keys = _find_skewed_statements(statement_stats)

    expense_flag = is_expense(col("descricao")).alias("is_expense")
    lines = _filter_statement_lines(ledger).select(
        *STATEMENT_KEYS, "conta", "line_no", "vl_saldo_final", expense_flag
    )
    # Omit the salt when it is constant: Spark would drop it from the window keys and reshuffle into fewer partitions.
    partition_keys = [*STATEMENT_KEYS, "_part"] if skewed_keys else STATEMENT_KEYS
    leaves = leaf_rows(
        skewed_keys.salted(lines, "_part").repartition(
            skewed_keys.partitions, *partition_keys
        ),
        partition_keys,
    ).drop("_part")
    leaves = materialize(
        skewed_keys.flagged(leaves, "is_split").filter("is_expense or is_split"),
        "leaves",
    )

    misclassified = join_parent_accounts(
        leaves.filter("is_expense"), parent_accounts, account_stats, "left_semi"
    )
    if skewed_keys:
        # A code dropped in a salt bucket has a descendant leaf there, so the leaves' prefixes cover every subtotal.
        prefixes = with_prefixes(
            leaves.filter("is_split"), code_lengths(parent_accounts)
        ).filter(~col("is_own"))
        subtotals = prefixes.select(
            *STATEMENT_KEYS, col("prefix").alias("conta")
        ).distinct()
        misclassified = lookup_join(
            misclassified, subtotals, subtotals.columns, "left_anti", costly=True
        )
    return with_amounts(misclassified, account_stats).select(
        *MEMBER_KEYS, "line_no", "registro_ans", "conta", "valor_despesas"
    )


def _count_by_code_and_statement(ledger: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute separate ledger statistics by `conta` and by `registro_ans` in a single pass.

    Grouping by both columns together would produce about as many rows as the ledger.
    """
    unpivoted = ledger.select(
        "*", posexplode(array("cd_conta_contabil", "reg_ans")).alias("side", "text")
    )
    combined_stats = materialize(
        compute_ledger_stats(unpivoted, "side", "text"), "census"
    )
    account_stats = with_account(
        combined_stats.filter(col("side") == 0).withColumnRenamed(
            "text", "cd_conta_contabil"
        )
    )
    statement_stats = combined_stats.filter(col("side") == 1).withColumn(
        "registro_ans", operator_key(col("text"))
    )
    return account_stats, statement_stats.filter(col("registro_ans").isNotNull())
