"""Select the quarters covered by a routine refresh."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc

from quarterbook.functions.periods import parse_archive_quarter, last_completed_quarter

# Number of past quarters to search for published archives.
LOOKBACK_QUARTERS = 12


def with_archive_quarter(archives: DataFrame) -> DataFrame:
    """Add `ano` and `quarter_no`, parsed from the archive's directory path; null if it is not organized by quarter."""
    year, quarter = parse_archive_quarter(col("archive_path"))
    return archives.withColumns({"ano": year, "quarter_no": quarter})


def build_latest_quarters_filter(
    archives: DataFrame, as_of: datetime.date, num_quarters: int
) -> Column:
    """Build a predicate on `ano` and `quarter_no` for the latest `num_quarters` completed quarters with an archive.

    Only archive paths are read. The predicate uses literals, so it prunes directories in the landing area.
    """
    if num_quarters < 1:
        raise ValueError(f"the number of quarters must be positive, not {num_quarters}")
    index = col("ano") * 4 + col("quarter_no") - 1
    latest = last_completed_quarter(as_of)
    available = archives.filter(
        index.between(latest - LOOKBACK_QUARTERS + 1, latest)
    ).select(index.alias("index"))
    selected = available.distinct().orderBy(desc("index")).take(num_quarters)
    return index.isin([row["index"] for row in selected])
