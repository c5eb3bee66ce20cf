"""Consolidate the staged files of all quarters into one table of deduplicated lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, year

from quarterbook.functions.periods import parse_period

# Deduplication key: staged rows that match on these columns are duplicates, regardless of source file.
LINE_KEY_COLUMNS = ("registro_ans", "conta", "descricao", "valor_despesas", "trimestre")

# Identifies a closing balance. Later deliveries may restate its amount.
BALANCE_KEY_COLUMNS = ("registro_ans", "conta", "trimestre")


def filter_staged_files(staged: DataFrame) -> DataFrame:
    """Exclude backups and previous consolidated output found in the staging folder."""
    file_name = col("file_name")
    return staged.filter(
        file_name.endswith(".csv") & ~file_name.contains("consolidado")
    )


def is_nonzero() -> Column:
    """Return a predicate that excludes only zero amounts. Negative and null amounts pass."""
    return ~col("valor_despesas").eqNullSafe(0)


def with_dates(lines: DataFrame) -> DataFrame:
    """Parse `trimestre` as a date, keep the raw value in `trimestre_text`, and add the year as `ano`."""
    return (
        lines.withColumnRenamed("trimestre", "trimestre_text")
        .withColumn("trimestre", parse_period(col("trimestre_text")))
        .withColumn("ano", year("trimestre"))
    )


def consolidate(staged: DataFrame) -> DataFrame:
    """Return the distinct non-zero lines with parsed dates, leaving tax id and name null for enrichment to fill.

    Deduplication runs on the raw values, before dates are parsed.
    """
    null_string = lit(None).cast("string")
    lines = with_dates(staged.filter(is_nonzero()).select(*LINE_KEY_COLUMNS).distinct())
    return lines.withColumns({"cnpj": null_string, "razao_social": null_string}).select(
        "registro_ans",
        "cnpj",
        "razao_social",
        "trimestre",
        "ano",
        "valor_despesas",
        "descricao",
        "conta",
    )


def get_delivered_balances(staged: DataFrame) -> DataFrame:
    """Return the rows with a non-null balance key and amount, plus a `delivery` struct that sorts oldest to newest."""
    complete_rows = with_dates(filter_staged_files(staged)).dropna(
        subset=[*BALANCE_KEY_COLUMNS, "valor_despesas"]
    )
    delivery = struct("staged_at", "file_name", "valor_despesas")
    return complete_rows.select(
        *BALANCE_KEY_COLUMNS, "valor_despesas", delivery.alias("delivery")
    )


def get_latest_balances(staged: DataFrame) -> DataFrame:
    """Return each balance from its latest delivery. Also supports streaming DataFrames."""
    latest = (
        get_delivered_balances(staged)
        .groupBy(*BALANCE_KEY_COLUMNS)
        .agg(F.max("delivery").alias("delivery"))
    )
    return latest.select(
        *BALANCE_KEY_COLUMNS, "delivery.valor_despesas", "delivery.file_name"
    )
