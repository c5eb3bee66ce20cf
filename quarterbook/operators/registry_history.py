"""Build the registry's version history (SCD Type 2) and attribute expenses to versions as of their arrival date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    count_if,
    date_from_unix_date,
    floor,
    lag,
    lead,
    row_number,
    struct,
    unix_seconds,
    when,
)

from quarterbook.functions.money import sum_amounts
from quarterbook.operators.consolidation import (
    LINE_KEY_COLUMNS,
    filter_staged_files,
    is_nonzero,
    with_dates,
)
from quarterbook.operators.registry import get_rows_with_valid_key
from quarterbook.schemas import OPERATOR_ATTRIBUTES

_SECONDS_PER_DAY = 86_400


def build_version_history(records: DataFrame, files: DataFrame) -> DataFrame:
    """Return one row for each run of consecutive snapshots in which a key has the same attributes.

    `valid_from` is the run's first snapshot and `valid_to` is the first snapshot after the run, or null. Snapshots come
    from `files`, including those with no `records`. Each key's window partition has at most one row per snapshot.
    """
    record = struct(
        "file_path", "record_no", struct(*OPERATOR_ATTRIBUTES).alias("attributes")
    )
    snapshot_date = col("snapshot_date")
    dates = col("dates")
    snapshot_rows = (
        get_rows_with_valid_key(records)
        .groupBy("registro_ans", snapshot_date)
        .agg(F.min(record)["attributes"].alias("attributes"))
        .withColumn("dates", files.agg(collect_set(snapshot_date)).scalar())
        .withColumn(
            "next_day",
            array_min(
                F.filter(dates, lambda d: snapshot_date.isNull() | (d > snapshot_date))
            ),
        )
    )
    window = Window.partitionBy("registro_ans").orderBy(snapshot_date)
    continues_run = (
        lag(struct(col("next_day").alias("snapshot_date"), "attributes"))
        .over(window)
        .eqNullSafe(struct(snapshot_date, "attributes"))
    )
    numbered = snapshot_rows.withColumn("goes_on", continues_run).withColumn(
        "run", count_if(~col("goes_on")).over(window)
    )
    versions = numbered.groupBy("registro_ans", "run", "attributes").agg(
        F.min(snapshot_date).alias("valid_from"),
        F.max(struct(snapshot_date, "next_day"))["next_day"].alias("valid_to"),
    )
    return versions.select("registro_ans", "valid_from", "valid_to", "attributes.*")


def aggregate_expenses_by_version(staged: DataFrame, history: DataFrame) -> DataFrame:
    """Return the count and total of consolidated lines by operator, period, registry version and `basis`.

    A line's arrival date is the UTC date of its first delivery. An as-of join matches it to the latest version starting
    on or before that date, falling back to the earliest. Lines are pre-aggregated by day, so the number of distinct
    dates bounds the rows per key on both sides of the join.
    """
    first_delivery_day = floor(
        unix_seconds(F.min("staged_at")) / _SECONDS_PER_DAY
    ).cast("int")
    lines = filter_staged_files(staged).filter(is_nonzero()).groupBy(*LINE_KEY_COLUMNS)
    daily_totals = (
        with_dates(lines.agg(date_from_unix_date(first_delivery_day).alias("day")))
        .groupBy("registro_ans", "trimestre", "day")
        .agg(
            count("*").alias("line_count"), sum_amounts("valor_despesas").alias("total")
        )
    )

    window = Window.partitionBy("key").orderBy("valid_from")
    arrival_date = col("day")
    versions = history.withColumnRenamed("registro_ans", "key").withColumns(
        {
            "is_first": row_number().over(window) == 1,
            "followed_on": lead("valid_from").over(window),
        }
    )
    within_lower_bound = col("is_first") | (arrival_date >= col("valid_from"))
    within_upper_bound = col("followed_on").isNull() | (
        arrival_date < col("followed_on")
    )
    basis = (
        when(col("key").isNull(), "UNLISTED")
        .when(arrival_date < col("valid_from"), "EARLY")
        .when(arrival_date >= col("valid_to"), "DELISTED")
        .otherwise("IN_FORCE")
    )
    return (
        daily_totals.join(
            versions,
            (col("registro_ans") == col("key"))
            & within_lower_bound
            & within_upper_bound,
            "left",
        )
        .groupBy(
            "registro_ans",
            "trimestre",
            "valid_from",
            "valid_to",
            basis.alias("basis"),
            *OPERATOR_ATTRIBUTES,
        )
        .agg(
            F.sum("line_count").alias("line_count"), sum_amounts("total").alias("total")
        )
    )
