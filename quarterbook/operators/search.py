"""Paginated operator search and listing, matching the read API's behavior."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    ceil,
    col,
    collect_list,
    count,
    lit,
    lower,
    rlike,
    sort_array,
    struct,
    to_json,
    try_divide,
)

from quarterbook.functions.search_terms import term_to_regex
from quarterbook.scaling.ranking import with_position
from quarterbook.schemas import OPERATOR_ATTRIBUTES

DEFAULT_PAGE_SIZE = 10

# Pages ending within this many rows use an in-memory top-N per task; deeper pages use a full sort.
_MAX_SHALLOW_PAGING_ROWS = 100_000


def filter_searchable(operators: DataFrame) -> DataFrame:
    """Keep the operators with a non-empty tax id, which is needed to look up a search result."""
    return operators.filter(col("cnpj") != "").select(
        "registro_ans", *OPERATOR_ATTRIBUTES
    )


def page_count(total: Column, page_size: int) -> Column:
    return ceil(try_divide(total, lit(page_size)))


def search_page(
    operators: DataFrame, search_term: str | None, page: int, page_size: int
) -> DataFrame:
    """Return one row with the page's operators in the `data` array, plus `page`, `limit` and the `total` match count."""
    offset = (page - 1) * page_size
    if page_size < 0 or offset < 0:
        raise ValueError(f"there is no page {page} of size {page_size}")
    hits = filter_searchable(operators)
    if search_term:
        pattern = term_to_regex(lower(lit(search_term)))
        hits = hits.filter(
            rlike(lower("razao_social"), pattern) | rlike(lower("cnpj"), pattern)
        )
    if offset + page_size <= _MAX_SHALLOW_PAGING_ROWS:
        page_rows = hits.orderBy("registro_ans").offset(offset).limit(page_size)
    else:
        page_rows = with_position(hits, "registro_ans").filter(
            col("position").between(offset + 1, offset + page_size)
        )
    return page_rows.agg(_collect_page_data()).withColumns(
        {
            "page": lit(page),
            "limit": lit(page_size),
            "total": hits.agg(count("*")).scalar(),
        }
    )


def build_listing_pages(operators: DataFrame, page_size: int) -> DataFrame:
    """Return one row per page of the unfiltered listing, with the page's JSON `document`."""
    if page_size < 1:
        raise ValueError(f"the page size must be positive, not {page_size}")
    numbered = with_position(filter_searchable(operators), "registro_ans")
    pages = numbered.groupBy(
        page_count(col("position"), page_size).alias("page_no")
    ).agg(_collect_page_data())
    document = struct(
        "data", col("page_no").alias("page"), lit(page_size).alias("limit"), "total"
    )
    return pages.withColumn("total", numbered.agg(count("*")).scalar()).select(
        "page_no",
        array_size("data").alias("row_count"),
        array_min("data.registro_ans").alias("first_key"),
        array_max("data.registro_ans").alias("last_key"),
        "total",
        page_count(col("total"), page_size).alias("page_count"),
        to_json(document, {"ignoreNullFields": "false"}).alias("document"),
    )


def _collect_page_data() -> Column:
    """Return an aggregate expression that collects a page's operators, sorted by key."""
    return sort_array(collect_list(struct("registro_ans", *OPERATOR_ATTRIBUTES))).alias(
        "data"
    )
