"""Tag lines with their validation issues. Invalid lines are kept so that they can be audited."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, count, when

from quarterbook.functions import tax_ids
from quarterbook.functions.numbers import is_plain_number, operator_key
from quarterbook.functions.text import is_blank

VALID_STATUS = "VALIDO"


def amount_issue(amount: Column) -> Column:
    """Return the issue code for a raw amount, or null. The sign is checked on the string, so `0.001` is positive."""
    amount_str = amount.cast("string")
    is_non_positive = amount_str.contains("-") | ~amount_str.rlike("[1-9]")
    return when(~is_plain_number(amount_str), "VALOR_INVALIDO").when(
        is_non_positive, "VALOR_NAO_POSITIVO"
    )


def with_validation_status(df: DataFrame) -> DataFrame:
    """Replace `amount_issue` with `status_validacao`, the `;`-separated issue codes for tax id, amount and name."""
    issues = concat_ws(
        ";",
        when(col("verdict") != tax_ids.VALID, "CNPJ_INVALIDO"),
        "amount_issue",
        when(is_blank(col("razao_social")), "RAZAO_SOCIAL_VAZIA"),
    )
    return (
        tax_ids.with_tax_id_status(df)
        .withColumn("_issues", issues)
        .withColumn(
            "status_validacao",
            when(col("_issues") == "", VALID_STATUS).otherwise(col("_issues")),
        )
        .drop("verdict", "_issues", "amount_issue")
    )


def validate(consolidated: DataFrame) -> DataFrame:
    """Add `status_validacao`, leaving the existing columns unchanged."""
    return with_validation_status(
        consolidated.withColumn("amount_issue", amount_issue(col("valor_despesas")))
    )


def count_invalid_lines(validated: DataFrame) -> DataFrame:
    """Count `invalid_lines` per operator and account, omitting groups that have none."""
    invalid_lines = validated.filter(col("status_validacao") != VALID_STATUS)
    grouped = invalid_lines.groupBy(
        operator_key(col("registro_ans")).alias("registro_ans"), "conta"
    )
    return grouped.agg(count("*").alias("invalid_lines"))
