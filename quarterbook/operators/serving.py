"""Row builders for the three serving tables: operators, expense lines and the summary."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    sequence,
    try_add,
    try_multiply,
    try_subtract,
    xxhash64,
)

from quarterbook.functions.tax_ids import stored_tax_id
from quarterbook.functions.text import coalesce_unknown
from quarterbook.operators.enrichment import get_frequent_operators, cast_line_types
from quarterbook.operators.registry import (
    first_per_key,
    get_rows_with_valid_key,
    count_rows_per_key,
)
from quarterbook.operators.summary import summarize
from quarterbook.scaling.joins import lookup_join
from quarterbook.scaling.skew import FrequentKeys
from quarterbook.schemas import OPERATOR_ATTRIBUTES, TOTAL_TYPE
from quarterbook.storage import materialize

EXPENSE_COLUMNS = (
    "registro_ans",
    "trimestre",
    "ano",
    "conta",
    "descricao",
    "valor_despesas",
)


def count_operator_variants(enriched: DataFrame) -> DataFrame:
    """Return each distinct operator variant in the enriched lines, with its `line_count` and minimum `row_no`.

    A null `row_no` sorts first, but `min` ignores nulls, so those lines are grouped separately.
    """
    group_keys = ["registro_ans", "registry_row_no", *OPERATOR_ATTRIBUTES]
    grouped = enriched.groupBy(*group_keys, isnull("row_no").alias("_unnumbered"))
    return grouped.agg(
        F.min("row_no").alias("row_no"), count("*").alias("line_count")
    ).drop("_unnumbered")


def build_operator_rows(enriched: DataFrame) -> DataFrame:
    """Build one row per operator from its first enriched line. Enriched totals give the same result."""
    return _filter_loadable(first_per_key(enriched, "row_no", "registry_row_no"))


def build_operator_rows_from_registry(registry: DataFrame) -> DataFrame:
    """Build one row per operator from its first registry row."""
    deduplicated = first_per_key(get_rows_with_valid_key(registry), "row_no")
    return _filter_loadable(
        deduplicated.withColumns(
            {name: coalesce_unknown(col(name)) for name in ("modalidade", "uf")}
        )
    )


def _filter_loadable(operators: DataFrame) -> DataFrame:
    """Keep operators with a positive key and a usable tax id, which the read API needs for lookups."""
    normalized = operators.withColumn("cnpj", stored_tax_id(col("cnpj")))
    is_loadable = (col("registro_ans") > 0) & col("cnpj").isNotNull()
    return normalized.filter(is_loadable).select("registro_ans", *OPERATOR_ATTRIBUTES)


def build_expense_rows(
    consolidated: DataFrame,
    registry: DataFrame,
    operators: DataFrame,
    frequent_keys: FrequentKeys | None = None,
) -> DataFrame:
    """Build the enriched expense lines for the stored `operators` and assign each an `id`.

    For these columns, enrichment only duplicates a line once per matching registry row. The lines are therefore joined
    once, to per-operator match counts, instead of to both the registry and the operators.
    """
    match_counts = operators.select("registro_ans").join(
        count_rows_per_key(registry), "registro_ans", "left"
    )
    match_counts = materialize(match_counts.fillna({"registry_matches": 1}), "copies")
    lines = lookup_join(
        cast_line_types(consolidated),
        match_counts,
        ["registro_ans"],
        frequent=frequent_keys,
    )
    exploded = lines.withColumn(
        "copy", explode(sequence(lit(0), col("registry_matches") - 1))
    )
    return _with_ids(
        exploded, col("copy"), match_counts.agg(F.max("registry_matches")).scalar()
    )


def build_expense_rows_from_enriched(
    enriched: DataFrame, variant_counts: DataFrame, operators: DataFrame
) -> DataFrame:
    """Build expense rows from enriched lines, in one scan given a materialized `count_operator_variants` result."""
    frequent_keys = get_frequent_operators(variant_counts)
    lines = lookup_join(
        enriched,
        operators.select("registro_ans"),
        ["registro_ans"],
        "left_semi",
        frequent=frequent_keys,
    )
    registry_row_no = coalesce("registry_row_no", lit(0))
    row_no_span = variant_counts.agg(
        try_add(try_subtract(F.max(registry_row_no), F.min(registry_row_no)), lit(1))
    )
    return _with_ids(lines, registry_row_no, row_no_span.scalar())


def _with_ids(lines: DataFrame, copy_index: Column, stride: Column) -> DataFrame:
    """Derive a surrogate `id` from `row_no` and `copy_index`, so it does not depend on partitioning.

    Ids are not consecutive. If packing the two values into one integer overflows, their hash is used instead.
    """
    packed_id = try_add(try_multiply("row_no", stride), copy_index)
    return lines.select(
        coalesce(packed_id, xxhash64("row_no", copy_index)).alias("id"),
        *EXPENSE_COLUMNS
    )


def build_summary_rows(totals: DataFrame) -> DataFrame:
    """Build the summary table rows, with the standard deviation rounded to cents."""
    return (
        summarize(totals)
        .drop("line_count")
        .withColumn("desvio_padrao", col("desvio_padrao").cast(TOTAL_TYPE))
    )
