"""Spending profiles normalized for operator size: each operator's share of spending per account group."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    from_json,
    lit,
    sort_array,
    struct,
    to_json,
    transform,
)
from pyspark.sql.types import StructType

from quarterbook.functions.money import sum_amounts
from quarterbook.scaling.joins import lookup_join
from quarterbook.scaling.ranking import with_position
from quarterbook.storage import materialize


def sum_spending_by_group(expenses: DataFrame, group_col: Column) -> DataFrame:
    """Sum positive expense amounts as `spent`, per operator and account `group`."""
    valid_expenses = expenses.filter(
        col("registro_ans").isNotNull()
        & (col("conta") != "")
        & (col("valor_despesas") > 0)
    )
    grouped = valid_expenses.groupBy("registro_ans", group_col.alias("group"))
    return materialize(
        grouped.agg(sum_amounts("valor_despesas").alias("spent")), "spending"
    )


def build_share_vectors(spending: DataFrame) -> DataFrame:
    """Return each operator's `total` and a sparse `features` vector of spending shares, one dimension per group."""
    groups = with_position(spending.select("group").distinct(), "group")
    entry = struct(
        (col("position") - 1).alias("index"), col("spent").cast("double").alias("spent")
    )
    operators = (
        lookup_join(spending, groups, ["group"])
        .groupBy("registro_ans")
        .agg(
            sort_array(collect_list(entry)).alias("entries"),
            F.sum("spent").cast("double").alias("total"),
        )
    )
    shares = transform("entries.spent", lambda spent: spent / col("total"))
    vector = _sparse_vector(groups.count(), col("entries.index"), shares)
    return operators.select("registro_ans", "total", vector.alias("features"))


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector column through a JSON round trip, since Spark has no function to construct one."""
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    struct_col = struct(*(column.alias(name) for name, column in fields.items()))
    return from_json(
        to_json(struct(struct_col.alias("vector"))),
        StructType().add("vector", VectorUDT()),
    )["vector"]
