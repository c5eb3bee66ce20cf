"""Enrich consolidated lines with the tax id, name, category and state from the registry.

Duplicate registry keys fan out the matching lines. Pass `best_row_per_key(registry)` to avoid this.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from quarterbook.functions.money import parse_amount
from quarterbook.functions.numbers import operator_key
from quarterbook.functions.text import coalesce_unknown
from quarterbook.operators.moments import sum_moments, with_moments
from quarterbook.operators.registry import get_rows_with_valid_key
from quarterbook.operators.validation import amount_issue
from quarterbook.scaling.joins import lookup_join
from quarterbook.scaling.skew import FrequentKeys

ENRICHED_COLUMNS = (
    "row_no",
    "registry_row_no",
    "registro_ans",
    "cnpj",
    "razao_social",
    "modalidade",
    "uf",
    "trimestre",
    "ano",
    "valor_despesas",
    "descricao",
    "conta",
    "status_cadastro",
)


def cast_line_types(consolidated: DataFrame) -> DataFrame:
    """Parse the key and amount as numbers if they are strings. `amount_issue` records any issue with the raw amount."""
    dtypes = dict(consolidated.dtypes)
    parsers = {"registro_ans": operator_key, "valor_despesas": parse_amount}
    parsed = {
        name: parse(col(name))
        for name, parse in parsers.items()
        if dtypes[name] == "string"
    }
    return consolidated.withColumns(
        {**parsed, "amount_issue": amount_issue(col("valor_despesas"))}
    )


def enrich(
    consolidated: DataFrame, registry: DataFrame, frequent: FrequentKeys | None = None
) -> DataFrame:
    """Left join the lines to the registry, returning one row per match and one per unmatched line.

    Pass the `frequent` operator keys to skip counting the lines, which is not possible on a stream.
    """
    return _join_registry(cast_line_types(consolidated), registry, frequent=frequent)


def compute_enriched_totals(
    consolidated: DataFrame, registry: DataFrame, *group_cols: str
) -> DataFrame:
    """Return the equivalent of `enrich`, aggregated into moments by operator and `group_cols`.

    Lines are pre-aggregated before the join, so they are scanned once and never shuffled, and large operators cause
    no skew. `row_no` is the lowest row number in each group.
    """
    groups = with_moments(cast_line_types(consolidated)).groupBy(
        "registro_ans", "cnpj", "razao_social", *group_cols
    )
    return _join_registry(
        groups.agg(F.min("row_no").alias("row_no"), *sum_moments()),
        registry,
        costly=True,
    )


def get_frequent_operators(totals: DataFrame) -> FrequentKeys:
    """Return the operator keys with many lines, based on stored totals. Reusable across all joins of the lines."""
    return FrequentKeys(totals, ["registro_ans"], "line_count")


def _join_registry(
    df: DataFrame,
    registry: DataFrame,
    frequent: FrequentKeys | None = None,
    costly: bool = False,
) -> DataFrame:
    """Left join the registry, falling back to a line's own tax id and name only where the registry's are null."""
    renames = {name: f"registry_{name}" for name in ("row_no", "cnpj", "razao_social")}
    lookup = (
        get_rows_with_valid_key(registry)
        .select("registro_ans", *renames, "modalidade", "uf")
        .withColumnsRenamed(renames)
    )
    joined = lookup_join(
        df,
        lookup,
        ["registro_ans"],
        "left",
        repeats=True,
        frequent=frequent,
        costly=costly,
        part_of=registry,
    )
    return joined.withColumns(
        {
            "cnpj": coalesce("registry_cnpj", "cnpj"),
            "razao_social": coalesce("registry_razao_social", "razao_social"),
            "modalidade": coalesce_unknown(col("modalidade")),
            "uf": coalesce_unknown(col("uf")),
            "status_cadastro": when(
                col("registry_cnpj").isNotNull(), "ENCONTRADO"
            ).otherwise("NAO_ENCONTRADO"),
        }
    ).drop("registry_cnpj", "registry_razao_social")
