"""Look up operators and their expense history by tax id. Ids must match the stored value exactly."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc_nulls_first,
    get,
    lit,
    sort_array,
    struct,
    when,
)

from quarterbook.functions.tax_ids import stored_tax_id, tax_id_digits
from quarterbook.scaling.joins import lookup_join
from quarterbook.scaling.skew import FrequentKeys
from quarterbook.storage import materialize


def filter_by_tax_id(operators: DataFrame, cnpj: str) -> DataFrame:
    """Return the operators with the given tax id, or no rows if it is unknown."""
    return operators.filter(col("cnpj") == cnpj).orderBy("registro_ans")


def get_expense_history(
    operators: DataFrame, expenses: DataFrame, cnpj: str
) -> DataFrame:
    """Return the expense lines for the tax id's lowest operator key, sorted by period descending, nulls first.

    The key is collected first and used as a literal, so the scan can skip the row groups of other operators.
    """
    key = filter_by_tax_id(operators, cnpj).agg(F.min("registro_ans")).first()[0]
    lines = expenses.filter(col("registro_ans") == lit(key))
    ordered = lines.orderBy(
        desc_nulls_first("ano"), desc_nulls_first("trimestre"), "id"
    )
    return ordered.select("ano", "trimestre", "conta", "descricao", "valor_despesas")


def find_tax_id_format_mismatches(
    requests: DataFrame, operators: DataFrame
) -> DataFrame:
    """Find requested tax ids that match only after removing punctuation, spaces or leading zeros."""
    operator_keys = _min_operator_key_per_tax_id(operators)
    request_counts = requests.groupBy("cnpj").agg(
        count_distinct("request_id").alias("request_count")
    )
    normalized_cnpj = coalesce(
        stored_tax_id(col("cnpj")), stored_tax_id(tax_id_digits(col("cnpj")))
    )
    unmatched = request_counts.join(operator_keys, "cnpj", "left_anti").withColumn(
        "stored_cnpj", normalized_cnpj
    )
    format_mismatches = unmatched.join(
        operator_keys.withColumnRenamed("cnpj", "stored_cnpj"), "stored_cnpj"
    )
    return format_mismatches.select(
        "cnpj", "stored_cnpj", "registro_ans", "request_count"
    )


def _min_operator_key_per_tax_id(operators: DataFrame) -> DataFrame:
    return operators.groupBy("cnpj").agg(F.min("registro_ans").alias("registro_ans"))


def lookup_operators(requests: DataFrame, operators: DataFrame) -> DataFrame:
    """Return one row per request and operator matched on `cnpj`. Unmatched requests get one row with `found` false."""
    distinct_requests = requests.select("request_id", "cnpj").distinct()
    frequent = FrequentKeys(requests, ["cnpj"])
    return lookup_join(
        distinct_requests, operators, ["cnpj"], "left", repeats=True, frequent=frequent
    ).select(
        "request_id",
        "cnpj",
        col("registro_ans").isNotNull().alias("found"),
        "registro_ans",
        "razao_social",
        "modalidade",
        "uf",
    )


def lookup_expense_histories(
    requests: DataFrame, operators: DataFrame, expenses: DataFrame
) -> DataFrame:
    """Return the expense lines of each distinct requested `cnpj`, or one placeholder row if it is unknown or has none.

    If several operators share a tax id, the lowest key is used. `period_rank` is 1 for the operator's latest period.
    The rank is a position in the operator's array of periods, whose size is bounded by the number of distinct dates.
    This avoids sorting a large operator's lines in a single task.
    """
    requested = (
        requests.select("cnpj")
        .dropna()
        .distinct()
        .join(_min_operator_key_per_tax_id(operators), "cnpj", "left")
    )

    year, date = col("ano"), col("trimestre")
    period = struct(
        year.isNull().alias("no_year"), year, date.isNull().alias("no_day"), date
    )
    filings = materialize(
        expenses.groupBy("registro_ans", year, date).agg(
            count("*").alias("line_count")
        ),
        "filings",
    )
    sorted_periods = sort_array(
        collect_list(when(col("line_count") > 0, period)), asc=False
    ).alias("periods")
    matched = (
        requested.dropna()
        .join(filings, "registro_ans", "left")
        .groupBy("registro_ans", "cnpj")
        .agg(sorted_periods)
    )
    operator_periods = materialize(
        matched.unionByName(
            requested.filter(col("registro_ans").isNull()), allowMissingColumns=True
        ),
        "subjects",
    )

    has_lines = get("periods", 0).isNotNull()
    frequent = FrequentKeys(filings, ["registro_ans"], "line_count")
    lines = lookup_join(
        expenses,
        operator_periods.filter(has_lines),
        ["registro_ans"],
        frequent=frequent,
    ).select(
        "cnpj",
        "registro_ans",
        "id",
        array_position("periods", period).cast("int").alias("period_rank"),
        year,
        date,
        "conta",
        "descricao",
        "valor_despesas",
    )
    return lines.unionByName(
        operator_periods.filter(~has_lines).drop("periods"), allowMissingColumns=True
    )
