"""Expense breakdowns by class and account code prefix."""

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    lag,
    left,
    length,
    lit,
    sequence,
    when,
)

from quarterbook.functions.descriptions import (
    EXPENSE_CLASSES,
    OTHER_CLASS,
    expense_class,
)
from quarterbook.functions.money import sum_amounts, sum_amounts_or_zero
from quarterbook.scaling.skew import FrequentKeys
from quarterbook.schemas import TOTAL_TYPE


def compute_class_totals(expenses: DataFrame) -> DataFrame:
    """Compute the total for each expense class and the overall total, per operator and period."""
    classes = [*EXPENSE_CLASSES.values(), OTHER_CLASS]
    sum_exprs = [
        sum_amounts_or_zero(when(col("class") == name, col("valor_despesas"))).alias(
            name
        )
        for name in classes
    ]
    return (
        expenses.withColumn("class", expense_class(col("descricao")))
        .groupBy("registro_ans", "trimestre")
        .agg(*sum_exprs)
        .withColumn("total", reduce(add, map(col, classes)).cast(TOTAL_TYPE))
    )


def compute_prefix_totals(expenses: DataFrame) -> DataFrame:
    """Compute the line count, operator count and total per period for every account code prefix.

    Lines are shuffled once, by filing (period and operator), before being exploded into prefixes. Within a sorted
    filing, codes sharing a prefix are contiguous, so the operator is counted only on the first. Filings too large
    for one task are salted, and their operators are counted with a distinct count across salt buckets.
    """
    filing_keys = ["trimestre", "registro_ans"]
    operator_id = col("registro_ans")
    is_split = col("is_split")
    account_lines = expenses.filter(col("conta") != "").select(
        *filing_keys, "conta", "valor_despesas"
    )
    skewed_keys = FrequentKeys(account_lines, filing_keys)
    previous_code = lag("conta", default="").over(
        Window.partitionBy(*filing_keys, "_part").orderBy("conta")
    )
    lines = skewed_keys.flagged(
        skewed_keys.salted(account_lines, "_part").withColumn(
            "previous", previous_code
        ),
        "is_split",
    )

    is_first_in_prefix = ~is_split & ~col("previous").startswith(col("prefix"))
    operator_count = count(when(is_first_in_prefix, operator_id)) + count_distinct(
        when(is_split, operator_id)
    )
    return (
        lines.withColumn("cut", explode(sequence(lit(1), length("conta"))))
        .withColumn("prefix", left("conta", "cut"))
        .groupBy("trimestre", "prefix")
        .agg(
            length("prefix").alias("prefix_length"),
            count("*").alias("line_count"),
            operator_count.alias("operator_count"),
            sum_amounts_or_zero("valor_despesas").alias("total"),
        )
    )
