"""Build the read API's operator detail and expense history JSON documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    desc_nulls_first,
    lit,
    rtrim,
    sort_array,
    struct,
    to_json,
)

from quarterbook.operators.search import filter_searchable, page_count
from quarterbook.scaling.joins import lookup_join
from quarterbook.scaling.ranking import with_position
from quarterbook.scaling.skew import FrequentKeys
from quarterbook.schemas import OPERATOR_ATTRIBUTES
from quarterbook.storage import materialize

HISTORY_COLUMNS = ("ano", "trimestre", "conta", "descricao", "valor_despesas")


def build_detail_documents(operators: DataFrame) -> DataFrame:
    """Build the detail `document`, as page 0, for each operator that has a tax id."""
    document = _as_json("registro_ans", *OPERATOR_ATTRIBUTES)
    return filter_searchable(operators).select(
        "cnpj", "registro_ans", lit(0).cast("bigint").alias("page_no"), document
    )


def build_history_documents(
    operators: DataFrame, expenses: DataFrame, page_size: int
) -> DataFrame:
    """Paginate each tax id's expense lines, returning the `document` and `line_ids` of each page.

    A tax id with no lines gets one empty page. If several operators share a tax id, the lowest key is used. Lines are
    sorted by period descending, nulls first. A single range sort numbers all lines, so paginating a large operator is
    spread across many tasks.
    """
    if page_size < 1:
        raise ValueError(f"the page size must be positive, not {page_size}")
    newest_first = [desc_nulls_first("ano"), desc_nulls_first("trimestre"), "id"]
    numbered = with_position(
        expenses.dropna(subset="registro_ans"), "registro_ans", *newest_first
    )
    ranges = numbered.groupBy("registro_ans").agg(
        F.min("position").alias("start"), count("*").alias("total")
    )
    lookup = (
        filter_searchable(operators)
        .groupBy("cnpj")
        .agg(F.min("registro_ans").alias("registro_ans"))
    )
    lookup = materialize(
        lookup.join(ranges, "registro_ans", "left").fillna({"total": 0}), "owners"
    )

    lines = lookup_join(
        numbered,
        lookup,
        ["registro_ans"],
        frequent=FrequentKeys(ranges, ["registro_ans"], "total"),
    )
    page_no = page_count(col("position") - col("start") + 1, page_size).alias("page_no")
    entry = struct("position", "id", struct(*HISTORY_COLUMNS).alias("line")).alias(
        "entry"
    )
    empty_pages = lookup.filter(col("total") == 0).withColumn("page_no", lit(1))
    pages = (
        lines.select(*lookup.columns, page_no, entry)
        .unionByName(empty_pages, allowMissingColumns=True)
        .groupBy("cnpj", "registro_ans", "page_no", "total")
        .agg(sort_array(collect_list("entry")).alias("entries"))
    )
    line_ids = array_join(col("entries.id").cast("array<string>"), ",").alias(
        "line_ids"
    )
    data = col("entries.line").alias("data")
    document = _as_json(
        col("page_no").alias("page"), lit(page_size).alias("limit"), "total", data
    )
    return pages.select("cnpj", "registro_ans", "page_no", line_ids, document)


def to_keyed_json_lines(documents: DataFrame) -> DataFrame:
    """Return `cnpj` and a JSON `line` containing the tax id, page number and document."""
    json_prefix = rtrim(to_json(struct("cnpj", "page_no")), lit("}"))
    return documents.select(
        "cnpj",
        concat(json_prefix, lit(',"document":'), "document", lit("}")).alias("line"),
    )


def _as_json(*fields: Column | str) -> Column:
    return to_json(struct(*fields), {"ignoreNullFields": "false"}).alias("document")
