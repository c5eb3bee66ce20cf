"""Key parsing, deduplication and snapshot diffs for the operator registry."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    collect_set,
    concat_ws,
    count,
    get,
    posexplode,
    sort_array,
    struct,
    when,
)

from quarterbook.errors import EmptyRegistryError
from quarterbook.functions import tax_ids
from quarterbook.functions.numbers import operator_key
from quarterbook.scaling.ranking import with_position
from quarterbook.schemas import OPERATOR_ATTRIBUTES


def require_non_empty(registry: DataFrame) -> DataFrame:
    """Return the registry, or raise `EmptyRegistryError` if it is empty, which indicates a failed download."""
    if registry.isEmpty():
        raise EmptyRegistryError("the operator registry has no rows")
    return registry


def number_registry_rows(records: DataFrame) -> DataFrame:
    """Build the `registry_rows` table from one snapshot's records, numbered in file and record order."""
    numbered = with_position(records, "file_path", "record_no")
    return numbered.select(
        col("position").alias("row_no"), "registro_operadora", *OPERATOR_ATTRIBUTES
    )


def with_operator_key(registry: DataFrame) -> DataFrame:
    """Add `registro_ans`, the parsed registration number; null where it cannot be parsed."""
    if "registro_ans" in registry.columns:
        return registry
    return registry.withColumn("registro_ans", operator_key(col("registro_operadora")))


def get_rows_with_valid_key(registry: DataFrame) -> DataFrame:
    """Add the operator key and drop the rows where it is null."""
    return with_operator_key(registry).filter(col("registro_ans").isNotNull())


def count_rows_per_key(registry: DataFrame, *aggregates: Column) -> DataFrame:
    """Return each valid key with its row count as `registry_matches`, plus any additional `aggregates`."""
    return (
        get_rows_with_valid_key(registry)
        .groupBy("registro_ans")
        .agg(count("*").alias("registry_matches"), *aggregates)
    )


def first_per_key(df: DataFrame, *order_by: str) -> DataFrame:
    """Return each key's entire first row by `order_by`, plus `rows_for_key`. Aggregates to avoid a per-key sort."""
    first_row = F.min(struct(*order_by, *OPERATOR_ATTRIBUTES)).alias("first")
    deduplicated = df.groupBy("registro_ans").agg(
        first_row, count("*").alias("rows_for_key")
    )
    return deduplicated.select("registro_ans", "first.*", "rows_for_key")


def best_row_per_key(registry: DataFrame) -> DataFrame:
    """Deduplicate by key, keeping the first row with a valid tax id, or the first row if none has one."""
    validated = tax_ids.with_tax_id_status(
        get_rows_with_valid_key(registry)
    ).withColumn("invalid", col("verdict") != tax_ids.VALID)
    return first_per_key(validated, "invalid", "row_no").select(
        "registro_ans",
        "row_no",
        *OPERATOR_ATTRIBUTES,
        (~col("invalid")).alias("cnpj_valid"),
        "rows_for_key"
    )


def get_tax_id_formats(registry: DataFrame) -> DataFrame:
    """Return each row's tax id `verdict`, the value the load would store, and that value padded to 14 digits."""
    stored_cnpj = tax_ids.stored_tax_id(col("cnpj")).alias("stored_cnpj")
    formats = tax_ids.with_tax_id_status(registry).select(
        "row_no", "verdict", stored_cnpj
    )
    return formats.withColumn("padded_cnpj", tax_ids.padded_tax_id(col("stored_cnpj")))


def diff_snapshots(records: DataFrame, files: DataFrame) -> DataFrame:
    """Return the operators `ADDED`, `REMOVED` or `CHANGED` between consecutive snapshots.

    Each record is emitted twice, as the new state on its own date and as the old state on the next, so all
    comparisons run in a single aggregation. Snapshot dates, at most one per day, come from `files` because a
    snapshot counts even if its files produced no records.
    """
    snapshot_date = col("snapshot_date")
    dates = col("dates")
    is_old = col("is_old") == 1
    all_dates = files.agg(sort_array(collect_set("snapshot_date"))).scalar()
    next_snapshot_date = get(dates, array_position(dates, snapshot_date).cast("int"))
    exploded = (
        get_rows_with_valid_key(records)
        .withColumn("dates", all_dates)
        .select(
            "*",
            posexplode(array(snapshot_date, next_snapshot_date)).alias(
                "is_old", "compared_on"
            ),
        )
        .filter(col("compared_on") > get(dates, 0))
    )
    record = struct(
        "file_path", "record_no", struct(*OPERATOR_ATTRIBUTES).alias("attributes")
    )
    comparisons = exploded.groupBy(
        col("compared_on").alias("snapshot_date"), "registro_ans"
    ).agg(
        F.min(when(is_old, record))["attributes"].alias("old"),
        F.min(when(~is_old, record))["attributes"].alias("new"),
    )

    old, new = col("old"), col("new")
    changed_cols = concat_ws(
        ",",
        *(when(~old[name].eqNullSafe(new[name]), name) for name in OPERATOR_ATTRIBUTES)
    )
    return comparisons.filter(~old.eqNullSafe(new)).select(
        "snapshot_date",
        "registro_ans",
        when(old.isNull(), "ADDED")
        .when(new.isNull(), "REMOVED")
        .otherwise("CHANGED")
        .alias("change_type"),
        when(old.isNotNull() & new.isNotNull(), changed_cols).alias("changed_columns"),
        old["razao_social"].alias("old_name"),
        new["razao_social"].alias("new_name"),
    )
