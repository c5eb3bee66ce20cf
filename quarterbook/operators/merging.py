"""Incrementally update the serving tables without a full reload."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count_if, lit, struct, when

from quarterbook.functions.money import sum_amounts
from quarterbook.functions.periods import quarter_start
from quarterbook.operators.serving import EXPENSE_COLUMNS
from quarterbook.scaling.joins import lookup_join
from quarterbook.scaling.ranking import with_position
from quarterbook.schemas import OPERATOR_ATTRIBUTES

# A statement is all of one operator's lines in one calendar quarter.
STATEMENT_KEY_COLUMNS = ("registro_ans", "quarter_start")


def upsert_operators(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert the `incoming` operators into `existing`, matching on `registro_ans`."""
    return existing.join(incoming, "registro_ans", "left_anti").unionByName(incoming)


def classify_operator_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each operator in `after` with its merge `outcome`: `INSERTED`, `UPDATED` or `UNCHANGED`."""
    attributes = struct(*OPERATOR_ATTRIBUTES)
    previous = col("previous")
    outcome = (
        when(previous.isNull(), "INSERTED")
        .when(previous == attributes, "UNCHANGED")
        .otherwise("UPDATED")
    )
    joined = after.join(
        before.select("registro_ans", attributes.alias("previous")),
        "registro_ans",
        "left",
    )
    return joined.select(*after.columns, outcome.alias("outcome"))


def with_statement_key(lines: DataFrame) -> DataFrame:
    return lines.withColumn("quarter_start", quarter_start(col("trimestre")))


def prepare_incoming_lines(consolidated: DataFrame, operators: DataFrame) -> DataFrame:
    """Return the dated lines of known operators, with a deterministic `position`."""
    dated = consolidated.filter(col("trimestre").isNotNull()).select(*EXPENSE_COLUMNS)
    matched = lookup_join(
        dated, operators.select("registro_ans"), ["registro_ans"], "left_semi"
    )
    return with_position(with_statement_key(matched), "quarter_start", *EXPENSE_COLUMNS)


def merge_lines(
    existing: DataFrame, affected: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Return the `affected` subset of `existing` with `incoming` merged in, replacing matching statements in full.

    New ids continue from the highest retained id. That id does not change when the same lines are merged again, so
    the merge is idempotent.
    """
    incoming_keys = incoming.select(*STATEMENT_KEY_COLUMNS).distinct()
    last_ids = (
        with_statement_key(existing)
        .groupBy(*STATEMENT_KEY_COLUMNS)
        .agg(F.max("id").alias("id"))
    )
    max_id = last_ids.join(incoming_keys, list(STATEMENT_KEY_COLUMNS), "left_anti").agg(
        coalesce(F.max("id"), lit(0))
    )
    new_lines = incoming.select(
        (max_id.scalar() + col("position")).alias("id"), *EXPENSE_COLUMNS
    )
    retained_lines = lookup_join(
        with_statement_key(affected), incoming_keys, STATEMENT_KEY_COLUMNS, "left_anti"
    )
    return retained_lines.select("id", *EXPENSE_COLUMNS).unionByName(new_lines)


def classify_statement_changes(
    before: DataFrame, incoming: DataFrame, after: DataFrame
) -> DataFrame:
    """Return each statement in `after` with its line count, total and `outcome`: `REPLACED`, `ADDED` or `KEPT`."""

    def tag_side(lines: DataFrame, side: str, *columns: str) -> DataFrame:
        return with_statement_key(lines).select(
            *STATEMENT_KEY_COLUMNS, lit(side).alias("side"), *columns
        )

    tagged_lines = (
        tag_side(after, "after", "valor_despesas")
        .unionByName(tag_side(before, "before"), allowMissingColumns=True)
        .unionByName(tag_side(incoming, "incoming"), allowMissingColumns=True)
    )
    is_incoming, existed_before = (
        bool_or(col("side") == side) for side in ("incoming", "before")
    )
    statements = tagged_lines.groupBy(*STATEMENT_KEY_COLUMNS).agg(
        when(~is_incoming, "KEPT")
        .when(existed_before, "REPLACED")
        .otherwise("ADDED")
        .alias("outcome"),
        count_if(col("side") == "after").alias("line_count"),
        sum_amounts("valor_despesas").alias("total"),
    )
    return statements.filter(col("line_count") > 0)
