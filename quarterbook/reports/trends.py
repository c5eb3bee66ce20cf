"""Period-over-period trends in operator expenses."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    first,
    get,
    lit,
    posexplode,
    quarter,
    sort_array,
    struct,
    when,
    year,
)

from quarterbook.functions.money import sum_amounts
from quarterbook.functions.numbers import growth_percent
from quarterbook.functions.periods import quarter_index, start_of_quarter_index
from quarterbook.operators.moments import sum_moments, with_moments, with_statistics
from quarterbook.operators.summary import GROUP, named_operators
from quarterbook.reports.totals import (
    filter_complete_lines,
    compute_period_totals,
    compute_quarter_totals,
)
from quarterbook.scaling.ranking import get_top_rows
from quarterbook.schemas import TOTAL_TYPE

# Account code prefix for expenses reported as calendar year-to-date balances.
YTD_ACCOUNT_CLASS = "4"


def get_fastest_growing_operators(
    expenses: DataFrame, operators: DataFrame, top_n: int
) -> DataFrame:
    """Return the `top_n` operators by percentage growth between the table's first and last periods.

    Operators must have lines in both periods and a nonzero initial total. Null growth ranks first, as in SQL.
    """
    # Collect the bounds as literals so the scan can skip the files and row groups of all other periods.
    first_period, last_period = expenses.agg(
        F.min("trimestre"), F.max("trimestre")
    ).first()
    in_first = col("trimestre") == lit(first_period)
    in_last = col("trimestre") == lit(last_period)
    amount = col("valor_despesas")
    initial = col("despesa_inicial")
    final = col("despesa_final")
    endpoint_totals = (
        expenses.filter(in_first | in_last)
        .groupBy("registro_ans")
        .agg(
            sum_amounts(when(in_first, amount)).alias("despesa_inicial"),
            sum_amounts(when(in_last, amount)).alias("despesa_final"),
            (bool_or(in_first) & bool_or(in_last)).alias("in_both"),
        )
        .filter(col("in_both") & ~initial.eqNullSafe(0))
    )
    growth = endpoint_totals.join(operators, "registro_ans").select(
        "registro_ans",
        "razao_social",
        initial,
        final,
        growth_percent(initial, final).alias("crescimento_pct"),
    )
    return get_top_rows(growth, top_n, -col("crescimento_pct"), "registro_ans")


def total_at_quarter_offset(offset: int) -> Column:
    """Return the operator's total exactly `offset` quarters later in `compute_quarter_totals` output, or null."""
    window = (
        Window.partitionBy("registro_ans")
        .orderBy("quarter")
        .rangeBetween(offset, offset)
    )
    return first("total").over(window)


def compute_quarterly_growth(expenses: DataFrame) -> DataFrame:
    """Compute quarter-over-quarter and year-over-year growth in each operator's quarterly total."""
    lagged_totals = compute_quarter_totals(expenses).select(
        "registro_ans",
        start_of_quarter_index(col("quarter")).alias("quarter_start"),
        "total",
        total_at_quarter_offset(-1).alias("previous_total"),
        total_at_quarter_offset(-4).alias("year_ago_total"),
    )
    return lagged_totals.withColumns(
        {
            "quarter_growth_pct": growth_percent(col("previous_total"), col("total")),
            "year_growth_pct": growth_percent(col("year_ago_total"), col("total")),
        }
    )


def compute_quarterly_flows(expenses: DataFrame) -> DataFrame:
    """Compute each year-to-date account's `balance` per quarter and the `flow` added in that quarter.

    A year's four balances are pivoted into one row, which avoids the shuffle and sort of a window function.
    """
    ytd_lines = filter_complete_lines(expenses).filter(
        col("conta").startswith(YTD_ACCOUNT_CLASS)
    )
    balances = array(
        *(
            sum_amounts(when(quarter("trimestre") == q, col("valor_despesas")))
            for q in range(1, 5)
        )
    )
    yearly_balances = ytd_lines.groupBy(
        "registro_ans", "conta", year("trimestre").alias("year")
    ).agg(balances.alias("balances"))

    quarter_offset = col("earlier_quarters")
    balance = col("balance")
    flow = when(quarter_offset == 0, balance).otherwise(
        balance - get("balances", quarter_offset - 1)
    )
    return (
        yearly_balances.select(
            "*", posexplode("balances").alias("earlier_quarters", "balance")
        )
        .filter(balance.isNotNull())
        .select(
            "registro_ans",
            "conta",
            start_of_quarter_index(col("year") * 4 + quarter_offset).alias(
                "quarter_start"
            ),
            balance,
            flow.cast(TOTAL_TYPE).alias("flow"),
        )
    )


def compute_period_statistics(expenses: DataFrame, operators: DataFrame) -> DataFrame:
    """Compute the count, sum, mean and standard deviation of period totals per legal name and state."""
    totals = compute_period_totals(filter_complete_lines(expenses)).join(
        named_operators(operators), "registro_ans"
    )
    period_totals = totals.groupBy(*GROUP, "trimestre").agg(
        sum_amounts("total").alias("total")
    )
    return with_statistics(
        with_moments(period_totals, "total").groupBy(*GROUP).agg(*sum_moments())
    ).select(
        *GROUP,
        col("amount_count").alias("period_count"),
        col("amount_sum").alias("total_despesas"),
        col("mean").alias("media_trimestral"),
        col("deviation").alias("desvio_padrao"),
    )


def find_filing_gaps(expenses: DataFrame, operators: DataFrame) -> DataFrame:
    """Find each operator's ranges of consecutive quarters with no lines, within the table's overall date range.

    An operator's filed quarters (at most four per year) are sorted and padded with a sentinel just outside each end of
    the date range. Any two adjacent elements that are not consecutive quarters bound a gap.
    """
    quarter_range = expenses.agg(
        struct(
            quarter_index(F.min("trimestre")).alias("first"),
            quarter_index(F.max("trimestre")).alias("last"),
        )
    ).scalar()
    filings = expenses.select(
        "registro_ans", quarter_index(col("trimestre")).alias("quarter")
    ).distinct()
    filed_quarters = filings.groupBy("registro_ans").agg(
        sort_array(collect_list("quarter")).alias("filed")
    )

    first_quarter = col("span.first")
    last_quarter = col("span.last")
    start = col("start")
    end = col("end")
    padded_quarters = concat(
        array(first_quarter - 1), coalesce("filed", array()), array(last_quarter + 1)
    )
    gap_type = (
        when((start == first_quarter) & (end == last_quarter), "NEVER")
        .when(start == first_quarter, "LEADING")
        .when(end == last_quarter, "TRAILING")
        .otherwise("INNER")
    )
    return (
        operators.join(filed_quarters, "registro_ans", "left")
        .withColumn("span", quarter_range)
        .withColumn("fenced", padded_quarters)
        .select("*", posexplode("fenced").alias("place", "before"))
        .withColumns(
            {"start": col("before") + 1, "end": get("fenced", col("place") + 1) - 1}
        )
        .filter(start <= end)
        .select(
            "registro_ans",
            start_of_quarter_index(start).alias("gap_start"),
            start_of_quarter_index(end).alias("gap_end"),
            (end - start + 1).alias("quarters_missing"),
            gap_type.alias("gap_type"),
        )
    )
