"""Tests that streaming results match batch results regardless of arrival order, micro-batch boundaries or restarts."""

import os
import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from quarterbook.errors import EmptyRegistryError
from quarterbook.plans import streams
from quarterbook.plans.catalog import JOBS
from quarterbook.streaming.combining import preaggregate_batches
from quarterbook.workspace import Workspace
from tests.support.building import NOON, add_part_file, write_tables, make_zip
from tests.support.comparing import assert_matches_statement
from tests.support.worked_example import write_example

STREAMED_TABLES = {
    "stream_archive_ingest": "statement_archives",
    "stream_consolidate": "staged_lines",
    "stream_latest_balances": "staged_lines",
    "stream_enrich_validate": "consolidated_lines",
    "stream_period_totals": "despesas",
    "stream_expense_summary": "despesas",
}


def remove_last_checkpoint_commit(output_dir: Path) -> None:
    """Simulate a failure between writing a micro-batch and committing it to the checkpoint."""
    (commits_dir,) = output_dir.glob("progress/*/commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        path.unlink(missing_ok=True)


@pytest.mark.parametrize("name, table", STREAMED_TABLES.items())
def test_stream_handles_out_of_order_rows_and_batch_replay(
    spark, awkward_dir, tmp_path, name, table
):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "out"
    for static_table in ("operadoras", "registry_rows"):
        add_part_file(
            input_dir,
            static_table,
            pq.read_table(f"{awkward_dir}/{static_table}.parquet"),
        )
    rows = pq.read_table(f"{awkward_dir}/{table}.parquet")
    shuffled_indices = random.Random(0).sample(range(len(rows)), len(rows))

    for run_index in range(3):
        add_part_file(input_dir, table, rows.take(shuffled_indices[run_index::3]))
        result_df = JOBS[name](spark, str(input_dir), output=str(output_dir))
        if run_index == 1:
            remove_last_checkpoint_commit(output_dir)
    assert_matches_statement(result_df, name, awkward_dir)

    files_before_rerun = sorted(output_dir.glob("live/**/*.parquet"))
    JOBS[name](spark, str(input_dir), output=str(output_dir))
    assert sorted(output_dir.glob("live/**/*.parquet")) == files_before_rerun


def test_ingestion_writes_lines_and_rejects(spark, awkward_dir, tmp_path):
    streams.stream_archive_ingest(spark, awkward_dir, output=str(tmp_path))
    ingested_df = spark.read.parquet(
        Workspace(spark, str(tmp_path)).growing_table("ingested")
    )
    lines_df = ingested_df.filter("kind = 'line'").drop(
        "kind", "landed_at", "has_date_column", "reason"
    )
    assert_matches_statement(lines_df, "archive_lines", awkward_dir)
    rejects_df = ingested_df.filter("kind = 'reject'").select(
        "archive_path", "member_name", "reason"
    )
    assert_matches_statement(rejects_df, "ingest_rejects", awkward_dir)


def test_ingestion_deduplicates_redelivered_archives(spark, awkward_dir, tmp_path):
    for _ in range(2):
        add_part_file(
            tmp_path,
            "statement_archives",
            pq.read_table(f"{awkward_dir}/statement_archives.parquet"),
        )
        result_df = streams.stream_archive_ingest(
            spark, str(tmp_path), output=str(tmp_path / "out")
        )
    assert_matches_statement(result_df, "stream_archive_ingest", awkward_dir)


def test_member_with_only_skipped_records_produces_no_lines(spark, tmp_path):
    content = make_zip(
        ("a.csv", "REG_ANS;CD_CONTA_CONTABIL;DESCRICAO;VL_SALDO_FINAL\n\n1;2;3;4;5\n")
    )
    data_dir = write_tables(
        tmp_path, statement_archives=[("raw/2025/Q1/a.zip", NOON, content)]
    )
    assert streams.stream_archive_ingest(spark, data_dir).collect() == [
        ("raw/2025/Q1/a.zip", 0, 0, 0)
    ]


def test_archive_directory_is_ingested_incrementally(spark, tmp_path):
    archive_dir = Path(write_example(tmp_path)["archive_dir"])

    def ingest_and_get_line_counts() -> list[int]:
        result_df = streams.stream_archive_ingest(
            spark, "", output=str(tmp_path / "out"), archive_dir=str(archive_dir)
        )
        return [row.line_count for row in sorted(result_df.collect())]

    assert ingest_and_get_line_counts() == [10, 0, 3, 5]
    shutil.copy(archive_dir / "2025/Q2/2T2025.zip", archive_dir / "2025/Q3/late.zip")
    os.utime(archive_dir / "2025/Q3/late.zip", (0, 1))
    assert ingest_and_get_line_counts() == [10, 0, 3, 5, 3]


def test_enrichment_fails_fast_on_empty_registry(spark, tmp_path):
    data_dir = write_tables(tmp_path, consolidated_lines=[(1, "101")], registry_rows=[])
    with pytest.raises(EmptyRegistryError):
        streams.stream_enrich_validate(spark, data_dir, output=data_dir)
    assert not (tmp_path / "progress").exists()


def test_stream_preserves_session_config(spark, tmp_path):
    original_conf = dict(spark.conf.getAll)
    streams.stream_consolidate(spark, write_tables(tmp_path, staged_lines=[]))
    assert dict(spark.conf.getAll) == original_conf


def test_preaggregates_hot_key_within_each_partition(spark):
    skewed_df = spark.range(0, 9000, numPartitions=3).select(
        lit(None).cast("string").alias("key"), "id"
    )
    partial_sums = preaggregate_batches(skewed_df, ["key"], ["id"]).collect()
    assert len(partial_sums) == 3 and sum(row.id for row in partial_sums) == sum(
        range(9000)
    )
