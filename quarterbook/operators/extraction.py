"""Extract staged expense lines from raw ledger lines.

Three rules depend on the whole statement file: which account codes are subtotals, which number format the amounts use,
and whether the file has dates. The first pass computes a small aggregate of ledger statistics (`census`) that
determines all three. The second pass joins the results to the lines, so a file of any size can be split across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    format_string,
    lit,
    quarter,
    raise_error,
    when,
    year,
)

from quarterbook.functions.descriptions import KEYWORDS, is_expense
from quarterbook.functions.money import round_to_cents, normalize_brazilian_amount
from quarterbook.functions.numbers import is_plain_number, operator_key
from quarterbook.functions.periods import parse_period, period_from_path
from quarterbook.functions.text import source_name
from quarterbook.operators.accounts import code_lengths, mark_leaves, with_account
from quarterbook.scaling.joins import lookup_join
from quarterbook.scaling.skew import FrequentKeys
from quarterbook.schemas import AMOUNT_TYPE, MEMBER_KEYS
from quarterbook.sources.archives import NO_PERIOD, NO_PERIOD_DETAIL
from quarterbook.storage import materialize


def compute_ledger_stats(ledger: DataFrame, *group_cols: str) -> DataFrame:
    """Compute `line_count`, `plain` (all amounts are plain numbers) and `has_dates` by statement file and `group_cols`.

    Lines read from archives carry a `has_date_column` flag. For other sources, any non-null date sets `has_dates`.
    """
    from_archives = "has_date_column" in ledger.columns
    has_date = (
        col("has_date_column") if from_archives else col("dt_fim_exercicio").isNotNull()
    )
    amount = col("vl_saldo_final")
    return ledger.groupBy(*MEMBER_KEYS, *group_cols).agg(
        count("*").alias("line_count"),
        bool_and(amount.isNull() | is_plain_number(amount)).alias("plain"),
        bool_or(has_date).alias("has_dates"),
    )


def compute_account_stats(ledger: DataFrame) -> DataFrame:
    """Compute ledger statistics by `conta`, materialized for reuse. Each padding variant of a code gets its own row."""
    return materialize(
        with_account(compute_ledger_stats(ledger, "cd_conta_contabil")).drop(
            "cd_conta_contabil"
        ),
        "census",
    )


def profile_statement_files(census: DataFrame) -> DataFrame:
    """Return `plain`, `has_dates`, `path_period` and `has_period` (from dates or path) for each statement file."""
    return (
        census.groupBy(*MEMBER_KEYS)
        .agg(bool_and("plain").alias("plain"), bool_or("has_dates").alias("has_dates"))
        .withColumn("path_period", period_from_path(col("archive_path")))
        .withColumn("has_period", col("has_dates") | col("path_period").isNotNull())
    )


def get_accounts_by_file(ledger: DataFrame) -> DataFrame:
    """Return the account codes of each statement file, with `is_leaf` and `line_count`."""
    account_stats = with_account(compute_ledger_stats(ledger, "cd_conta_contabil"))
    codes = materialize(
        account_stats.select(*MEMBER_KEYS, "conta", "line_count"), "codes"
    )
    return mark_leaves(codes, MEMBER_KEYS, code_lengths(codes), ["line_count"])


def get_parent_accounts_by_file(census: DataFrame) -> DataFrame:
    """Materialize and return the parent (subtotal) account codes of each statement file."""
    codes = mark_leaves(census, MEMBER_KEYS, code_lengths(census))
    return materialize(codes.filter(~col("is_leaf")).drop("is_leaf"), "parents")


def join_parent_accounts(
    lines: DataFrame, parent_accounts: DataFrame, census: DataFrame, how: str
) -> DataFrame:
    join_keys = [*MEMBER_KEYS, "conta"]
    return lookup_join(
        lines,
        parent_accounts,
        join_keys,
        how,
        frequent=FrequentKeys(census, join_keys, "line_count"),
    )


def with_amounts(lines: DataFrame, census: DataFrame) -> DataFrame:
    """Add the file profile, the parsed amount `valor_despesas` and the `unreadable` flag to each line.

    If any amount uses Brazilian notation, the whole file is parsed that way, so `1.500` means 1500. Non-numeric text
    is treated as zero. An amount that overflows fails the job rather than being silently dropped from the totals.
    """
    raw_amount = col("vl_saldo_final")
    number = col("_number")
    overflow_error = raise_error(
        format_string("amount %s in %s, %s is too large", raw_amount, *MEMBER_KEYS)
    )
    amount = when(col("unreadable"), 0).when(
        number.isNotNull(), coalesce(round_to_cents(number), overflow_error)
    )
    # Most files have Brazilian notation and dates. Omitting them keeps the lookup broadcastable at larger scale.
    profile_overrides = profile_statement_files(census).filter(
        col("plain") | ~col("has_dates")
    )
    return (
        lookup_join(
            lines,
            profile_overrides,
            MEMBER_KEYS,
            "left",
            frequent=FrequentKeys(census, MEMBER_KEYS, "line_count"),
        )
        .fillna({"plain": False, "has_dates": True, "has_period": True})
        .withColumn(
            "_number",
            when(col("plain"), raw_amount).otherwise(
                normalize_brazilian_amount(raw_amount)
            ),
        )
        .withColumn("unreadable", number.isNotNull() & ~is_plain_number(number))
        .withColumn("valor_despesas", amount.cast(AMOUNT_TYPE))
        .drop("_number")
    )


def extract_expense_lines(
    ledger: DataFrame, census: DataFrame, keywords: Sequence[str] = KEYWORDS
) -> DataFrame:
    """Return the leaf-level expense lines with typed keys and amounts. The period remains a string.

    `census` is the result of `compute_account_stats(ledger)`. Subtotals are identified from all lines, so an account
    remains a subtotal even if none of its descendants is an expense.
    """
    expenses = with_account(ledger).filter(is_expense(col("descricao"), keywords))
    leaf_lines = join_parent_accounts(
        expenses, get_parent_accounts_by_file(census), census, "left_anti"
    )
    return (
        with_amounts(leaf_lines, census)
        .filter("has_period")
        .select(
            *MEMBER_KEYS,
            "line_no",
            concat(source_name(col("member_name")), lit("_processed.csv")).alias(
                "file_name"
            ),
            operator_key(col("reg_ans")).alias("registro_ans"),
            "conta",
            "descricao",
            "valor_despesas",
            when(col("has_dates"), col("dt_fim_exercicio"))
            .otherwise(col("path_period"))
            .alias("trimestre"),
            col("landed_at").alias("staged_at"),
        )
    )


def members_without_period(census: DataFrame) -> DataFrame:
    """Return reject rows for the statement files that `extract_expense_lines` skips because they have no period."""
    undated = profile_statement_files(census).filter(~col("has_period"))
    return undated.select(
        *MEMBER_KEYS,
        lit(NO_PERIOD).alias("reason"),
        lit(NO_PERIOD_DETAIL).alias("detail"),
    )


def get_periods_by_file(ledger: DataFrame) -> DataFrame:
    """Return the distinct date strings of each statement file, with the resolved date and its origin."""
    date_stats = materialize(
        compute_ledger_stats(ledger, "dt_fim_exercicio").drop("plain"), "census"
    )
    members = date_stats.groupBy(*MEMBER_KEYS).agg(bool_or("has_dates").alias("dated"))
    has_dates = col("dated")
    path_period = period_from_path(col("archive_path"))
    origin = (
        when(has_dates, "COLUMN")
        .when(col("text").isNotNull(), "PATH")
        .otherwise("NONE")
    )
    return (
        lookup_join(date_stats, members, MEMBER_KEYS)
        .withColumn(
            "text", when(has_dates, col("dt_fim_exercicio")).otherwise(path_period)
        )
        .withColumn("trimestre", parse_period(col("text")))
        .select(
            *MEMBER_KEYS,
            "dt_fim_exercicio",
            origin.alias("origin"),
            "trimestre",
            year("trimestre").alias("ano"),
            quarter("trimestre").alias("quarter_no"),
            "line_count",
        )
    )
