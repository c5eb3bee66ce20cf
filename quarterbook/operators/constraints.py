"""Find rows that violate the serving tables' key, column width and amount range constraints."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, length, lit, struct, when

from quarterbook.functions.money import round_to_cents
from quarterbook.functions.numbers import is_plain_number, operator_key
from quarterbook.operators.registry import count_rows_per_key, with_operator_key
from quarterbook.scaling.joins import lookup_join
from quarterbook.scaling.skew import FrequentKeys
from quarterbook.schemas import TEXT_WIDTHS


def violations(
    registry: DataFrame, consolidated: DataFrame, frequent: FrequentKeys | None = None
) -> DataFrame:
    """Return one row per invalid value, with its `table_name`, `row_no`, `column_name` and the violated `rule`."""
    key = col("registro_ans")
    matches = col("registry_matches")
    amount = col("valor_despesas").cast("string")

    registry_rules = {
        "registro_operadora": when(key.isNull(), "NULL_KEY").when(
            matches > 1, "DUPLICATE_KEY"
        )
    }
    line_rules = {
        "registro_ans": when(key.isNotNull() & matches.isNull(), "ORPHAN"),
        "valor_despesas": when(~is_plain_number(amount), "NOT_A_NUMBER").when(
            amount.isNotNull() & round_to_cents(amount).isNull(), "OUT_OF_RANGE"
        ),
    }
    # A line's own tax id and name are not loaded, so they need no width check.
    lines = consolidated.drop("cnpj", "razao_social").withColumn(
        "registro_ans", operator_key(key.cast("string"))
    )
    return _find_rule_violations(
        with_operator_key(registry), "registry_rows", registry, registry_rules
    ).unionByName(
        _find_rule_violations(
            lines, "consolidated_lines", registry, line_rules, frequent
        )
    )


def find_width_violations(df: DataFrame, table_name: str) -> DataFrame:
    """Return only the column width violations, in the same schema as `violations`."""
    width_rules = _width_rules(df)
    return _unpivot_violations(df.withColumns(width_rules), table_name, width_rules)


def _width_rules(df: DataFrame) -> dict[str, Column]:
    text_columns = (name for name in TEXT_WIDTHS if name in df.columns)
    return {
        name: when(length(name) > TEXT_WIDTHS[name], "TOO_LONG")
        for name in text_columns
    }


def _find_rule_violations(
    df: DataFrame,
    table_name: str,
    registry: DataFrame,
    rules: dict[str, Column],
    frequent: FrequentKeys | None = None,
) -> DataFrame:
    # Check widths before the join to avoid shuffling long strings.
    width_rules = _width_rules(df)
    width_checked = df.withColumns(width_rules)
    key_counts = count_rows_per_key(registry)
    joined = lookup_join(
        width_checked,
        key_counts,
        ["registro_ans"],
        "left",
        frequent=frequent,
        part_of=registry,
    )
    return _unpivot_violations(
        joined.withColumns(rules), table_name, rules | width_rules
    )


def _unpivot_violations(
    checked: DataFrame, table_name: str, columns: Iterable[str]
) -> DataFrame:
    results = array(
        *(
            struct(lit(name).alias("column_name"), col(name).alias("rule"))
            for name in columns
        )
    )
    return checked.select(
        lit(table_name).alias("table_name"), "row_no", inline(results)
    ).dropna(subset="rule")
