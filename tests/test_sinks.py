"""Test versioned tables, file exports and scratch storage."""

import csv
import datetime
import gzip
import json
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, raise_error, when

from quarterbook import storage
from quarterbook.errors import ConfigurationError, MissingInputError
from quarterbook.plans import api, enrichment
from quarterbook.sinks import versions
from quarterbook.sinks.deliveries import FileExport
from quarterbook.sinks.tables import KeyedTable, QuarterlyTable, Table
from quarterbook.workspace import Workspace
from tests.support.comparing import assert_same_rows, collect_rows


def list_part_files(export: FileExport) -> list[Path]:
    return sorted(Path(export.live_versions()[-1]).rglob("part-*"))


def read_csv_rows(path: Path) -> list[dict]:
    with (gzip.open if path.suffix == ".gz" else open)(
        path, "rt", encoding="utf-8", newline=""
    ) as csv_file:
        return list(csv.DictReader(csv_file, strict=True))


def read_json_records(export: FileExport) -> list[dict]:
    return [
        json.loads(line)
        for file in list_part_files(export)
        for line in file.read_bytes().splitlines()
    ]


def test_failed_or_unpublished_write_preserves_existing_table(spark, tmp_path):
    table = Table(spark, str(tmp_path), "id bigint")
    with pytest.raises(MissingInputError):
        table.read()
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(8).filter(when(col("id") == 7, raise_error("stopped")).isNull())
        )
    table.draft(spark.range(4))
    assert table.read().count() == spark.read.parquet(table.root).count() == 3

    assert (
        table.replace(spark.range(5)).count()
        == spark.read.parquet(table.root).count()
        == 5
    )
    assert spark.read.parquet(table.superseded_versions()[0]).count() == 3
    assert len(table.superseded_versions()) == 3


def test_interrupted_publish_causes_no_duplicates_or_data_loss(
    spark, tmp_path, monkeypatch
):
    table = Table(spark, str(tmp_path), "id bigint")
    original_move = storage.move_into
    table.replace(spark.range(3))

    def fail_on_move_to_root(session, path, target_dir):
        if target_dir == table.root:
            raise OSError("the storage is gone")
        original_move(session, path, target_dir)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(storage, "move_into", fail_on_move_to_root)
        table.replace(spark.range(4))
    assert table.read().count() == 4 and not list(tmp_path.glob("version=*"))
    table.replace(table.read().limit(2))
    assert spark.read.parquet(table.root).count() == 2


def test_retention_deletes_only_versions_written_by_current_application(
    spark, tmp_path, monkeypatch
):
    table = Table(spark, str(tmp_path), "id bigint")
    table.replace(spark.range(1))
    monkeypatch.setattr(versions, "_written_here", set())
    spark.conf.set(versions.RETENTION_SETTING, "1")
    try:
        for row_count in (2, 3, 4, 5):
            table.replace(spark.range(row_count))
    finally:
        spark.conf.unset(versions.RETENTION_SETTING)
    assert [
        spark.read.parquet(version_dir).count()
        for version_dir in table.superseded_versions()
    ] == [1, 4]


def test_replace_quarters_preserves_files_of_other_partitions(spark, tmp_path):
    def make_df(*rows):
        df = spark.createDataFrame(rows, "registro_ans bigint, day string")
        return df.selectExpr("registro_ans", "date(day) AS trimestre")

    table = QuarterlyTable(spark, str(tmp_path), "registro_ans bigint, trimestre date")
    table.replace(make_df((1, "2025-01-01"), (2, "2025-04-01"), (3, None)))
    first_quarter = [datetime.date(2025, 1, 1)]
    original_files = table.read(first_quarter).inputFiles()

    table.replace_quarters(make_df((4, "2025-06-30"), (5, "2025-07-01")))
    assert sorted(row.registro_ans for row in table.read().collect()) == [1, 3, 4, 5]
    assert sorted(
        row.registro_ans for row in spark.read.parquet(table.root).collect()
    ) == [1, 3, 4, 5]
    assert table.read(first_quarter).inputFiles() == original_files
    assert [
        row.registro_ans for row in table.replace(make_df((6, "2024-01-01"))).collect()
    ] == [6]


def test_upserts_are_idempotent_and_preserved_by_compaction(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "key string, value int", ["key"], max_versions=3
    )
    expected = {}
    for changes in (
        {},
        {},
        {"a": 1, None: 1},
        {"b": 2},
        {None: 3},
        {"a": None},
        {"a": None},
        {"c": 4},
    ):
        table.upsert(spark.createDataFrame(list(changes.items()), table.schema))
        expected |= changes
        assert_same_rows(collect_rows(table.read()), list(expected.items()))
        assert len(table.live_versions()) < 3
    table.fold()
    assert_same_rows(
        collect_rows(spark.read.parquet(table.root).drop("version")),
        list(expected.items()),
    )


TRICKY_CHARACTERS = " \t\r\n\",;\\#'aé\x00\x85\N{ZERO WIDTH NO-BREAK SPACE}"
tricky_text = st.none() | st.text(st.sampled_from(TRICKY_CHARACTERS), max_size=5)


@given(
    st.lists(
        st.tuples(
            st.sampled_from(["a.csv", "A.csv", "#b/ç"]), tricky_text, tricky_text
        ),
        min_size=150,
    )
)
def test_csv_export_round_trips_with_spark_and_standard_reader(spark, rows):
    rows = [*rows, ("a.csv", "x" * 100_000, '"\x00"')]
    export = Workspace(spark).delivery("lines")
    schema = "name string, one string, other string"
    export.write_csv_by_source(spark.createDataFrame(rows, schema), "name")
    assert_same_rows(
        collect_rows(export.read_csv(schema)),
        [tuple(cell or None for cell in row) for row in rows],
    )

    rows_by_file = [read_csv_rows(file) for file in list_part_files(export)]
    assert all(
        len({row["name"] for row in file_rows}) == 1 for file_rows in rows_by_file
    )
    parsed_rows = [
        tuple(row.values()) for file_rows in rows_by_file for row in file_rows
    ]
    assert_same_rows(parsed_rows, [tuple(cell or "" for cell in row) for row in rows])


def test_summary_export_is_compressed_and_sorted(
    spark, sample_dir, tmp_path, as_if_large
):
    summary_df = enrichment.export_expense_summary(
        spark, sample_dir, output=str(tmp_path)
    )
    files = list_part_files(Workspace(spark, str(tmp_path)).delivery("summary"))
    assert len(files) > 1 and all(file.name.endswith(".csv.gz") for file in files)
    exported_rows = [
        (int(row["position"]), row["razao_social"])
        for file in files
        for row in read_csv_rows(file)
    ]
    assert exported_rows == sorted(
        collect_rows(summary_df.select("position", "razao_social"))
    )


def test_validated_export_preserves_all_columns_and_leading_zeros(
    spark, awkward_dir, tmp_path
):
    validated_df = enrichment.validate_expenses(
        spark, awkward_dir, output=str(tmp_path)
    )
    rows = [
        row
        for file in list_part_files(
            Workspace(spark, str(tmp_path)).delivery("validated")
        )
        for row in read_csv_rows(file)
    ]
    assert len(rows) == validated_df.count() and len(rows[0]) == 10
    assert "01234567000195" in {row["cnpj"] for row in rows}


def test_api_jobs_export_json_documents(spark, sample_dir, tmp_path):
    workspace = Workspace(spark, str(tmp_path))

    top_operators = sorted(
        api.dashboard(spark, sample_dir, output=workspace.root).collect()
    )
    (dashboard,) = read_json_records(workspace.delivery("dashboard"))
    assert dashboard == {
        "total_despesas": float(top_operators[0].total_despesas),
        "media_despesas": float(top_operators[0].media_despesas),
        "top_5_operadoras": [
            {
                "razao_social": row.razao_social,
                "total_despesas": float(row.operator_total),
            }
            for row in top_operators
        ],
    }

    (out_of_range_row,) = api.operator_page(
        spark, sample_dir, output=workspace.root, page=99
    ).collect()
    expected_page = {
        "data": [],
        "page": 99,
        "limit": 10,
        "total": out_of_range_row.total,
    }
    assert (
        read_json_records(workspace.delivery("operator_page")) == [expected_page]
        and out_of_range_row.total > 0
    )

    pages_df = api.operator_listing_pages(spark, sample_dir, output=workspace.root)
    listing = read_json_records(workspace.delivery("operator_listing"))
    assert sorted(document["page"] for document in listing) == list(
        range(1, pages_df.count() + 1)
    )


def test_scratch_tables_are_written_to_shared_folder(spark):
    shared_dir = spark.conf.get(storage.SHARED_FOLDER_SETTING)
    assert all(
        shared_dir in file
        for file in storage.materialize(spark.range(3), "test").inputFiles()
    )


def test_only_scratch_tables_can_be_released(spark):
    scratch_df = storage.materialize(spark.range(3), "test")
    (file, *_), derived_df = scratch_df.inputFiles(), scratch_df.limit(1)
    with pytest.raises(KeyError):
        storage.release_scratch_tables(derived_df)
    storage.release_scratch_tables(scratch_df)
    assert not storage.exists(spark, file)


def test_cluster_without_shared_folder_raises_configuration_error(spark, monkeypatch):
    monkeypatch.setattr(storage, "SHARED_FOLDER_SETTING", "spark.never.set")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ConfigurationError):
        storage.get_shared_folder(spark)
