"""Test the batch pipeline end to end on a worked example: published tables, reports and reruns."""

import datetime
import shutil
from pathlib import Path

import pytest

from quarterbook import cli
from quarterbook.errors import StageError
from quarterbook.plans import (
    analytics,
    api,
    enrichment,
    ingest,
    refresh,
    registry,
    streams,
)
from quarterbook.sinks.landing import LandingArea
from quarterbook.sinks.tables import QuarterlyTable
from quarterbook.workspace import Workspace
from tests.support.comparing import format_rows
from tests.support.worked_example import write_example

EXPECTED_SUMMARY = [
    "ALFA SAÚDE|SP|4500.50|1125.13|537.77",
    "BETA ODONTO|SP|600.00|200.00|300.00",
    "DELTA MED|RJ|900.00|900.00|None",
    "GAMA VIDA|DESCONHECIDO|3400.00|1700.00|1838.48",
]


def stop(*_):
    raise OSError("the storage is gone")


def collect_serving_tables(workspace: Workspace) -> list[list[str]]:
    return [
        format_rows(table.read().drop("id"))
        for table in (workspace.operators, workspace.expenses, workspace.summary)
    ]


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory) -> Workspace:
    base_dir = tmp_path_factory.mktemp("example")
    workspace = Workspace(spark, str(base_dir / "out"))
    refresh.full_refresh(
        spark, workspace.root, output=workspace.root, **write_example(base_dir)
    )
    return workspace


def test_full_refresh_publishes_expected_tables(refreshed):
    tables = (
        refreshed.staged,
        refreshed.consolidated,
        refreshed.expenses,
        refreshed.ingest_rejects,
    )
    assert [table.read().count() for table in tables] == [15, 12, 10, 4]
    assert format_rows(refreshed.summary.read()) == EXPECTED_SUMMARY
    assert format_rows(refreshed.operators.read()) == [
        "101|1234567000195|ALFA SAÚDE|Medicina de Grupo|SP",
        "102|11222333000181|BETA ODONTO|Odontologia de Grupo|SP",
        "103|11444777000161|GAMA VIDA|DESCONHECIDO|DESCONHECIDO",
    ]
    assert format_rows(refreshed.violations.read().drop("row_no")) == [
        "consolidated_lines|registro_ans|ORPHAN"
    ]
    assert all(
        refreshed.delivery(name).exists()
        for name in ("consolidated", "enriched", "summary")
    )


def test_reports_run_on_workspace(spark, refreshed):
    root = refreshed.root
    assert format_rows(analytics.top_expense_growth(spark, root)) == [
        "1|102|BETA ODONTO|200.00|500.00|150.00",
        "2|101|ALFA SAÚDE|1500.00|1800.00|20.00",
    ]
    assert format_rows(analytics.top_states(spark, root)) == [
        "1|SP|5100.50|2|2550.25",
        "2|DESCONHECIDO|3400.00|1|3400.00",
    ]
    assert format_rows(analytics.above_average_count(spark, root)) == ["1"]
    assert format_rows(analytics.quarterly_statistics(spark, root))[0].startswith(
        "ALFA SAÚDE|SP|3|4500.50|1500.17|299.75"
    )
    assert format_rows(
        enrichment.validation_report(spark, root)
        .groupBy("status_validacao")
        .sum("line_count")
    ) == [
        "CNPJ_INVALIDO;RAZAO_SOCIAL_VAZIA|1",
        "CNPJ_INVALIDO|1",
        "VALIDO|9",
        "VALOR_NAO_POSITIVO|1",
    ]


def test_read_api_runs_on_workspace(spark, refreshed):
    root = refreshed.root
    dashboard = format_rows(api.serving_dashboard(spark, root))
    assert (
        dashboard == format_rows(api.dashboard(spark, root))
        and dashboard[2] == "3|DELTA MED|900.00|8500.50|944.50"
    )

    def get_page(**options) -> list[str]:
        return format_rows(
            api.operator_page(spark, root, **options).select("registro_ans", "total")
        )

    assert get_page(search=None, page=2, size=2) == ["103|3"]
    assert get_page(search="saúde", page=1) == ["101|1"]
    assert get_page(search="saude", page=1) == ["None|0"]

    assert (
        api.find_operator(spark, root, cnpj="1234567000195").first().registro_ans == 101
    )
    assert api.find_operator(spark, root, cnpj="01234567000195").isEmpty()
    history = api.find_expenses(spark, root, cnpj="1234567000195").collect()
    assert [row.trimestre.month for row in history] == [9, 4, 1, 1]
    assert api.find_expenses(spark, root, cnpj="01234567000195").isEmpty()

    query = "SELECT count(*) FROM despesas JOIN operadoras USING (registro_ans) WHERE uf = :state"
    assert format_rows(
        api.run_sql(spark, root, query=query, parameters={"state": "SP"})
    ) == ["8"]
    assert format_rows(
        api.run_sql(spark, root, query=query, parameters={"state": "' OR ''='"})
    ) == ["0"]


def test_rerun_recovers_from_partial_load_and_ignores_duplicate_archive(
    spark, refreshed, tmp_path, monkeypatch
):
    input_dirs = write_example(tmp_path)
    workspace = Workspace(spark, str(tmp_path / "out"))
    with monkeypatch.context() as patch, pytest.raises(StageError, match="stage load"):
        patch.setattr(QuarterlyTable, "publish", stop)
        refresh.full_refresh(spark, workspace.root, output=workspace.root, **input_dirs)
    assert (
        workspace.operators.exists()
        and not workspace.expenses.exists()
        and not workspace.summary.exists()
    )

    q3_dir = Path(input_dirs["archive_dir"], "2025/Q3")
    shutil.copy(q3_dir / "3T2025.zip", q3_dir / "copy.zip")
    refresh.full_refresh(spark, workspace.root, output=workspace.root, **input_dirs)
    assert collect_serving_tables(workspace) == collect_serving_tables(refreshed)


def test_landing_adds_only_new_archives(spark, tmp_path, monkeypatch):
    archive_dir = write_example(tmp_path)["archive_dir"]
    workspace = Workspace(spark, str(tmp_path / "out"))

    def land_quarters(as_of: str, quarters: int) -> list[str]:
        options = {
            "as_of": datetime.date.fromisoformat(as_of),
            "quarters": quarters,
            "archive_dir": archive_dir,
        }
        return format_rows(
            ingest.land_latest_quarters(
                spark, "", output=workspace.root, **options
            ).select("quarter_label")
        )

    assert land_quarters("2025-09-30", 1) == ["2T2025"]
    for method_name in ("publish", "_show"):
        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(LandingArea, method_name, stop)
            land_quarters("2026-12-31", 3)
    assert land_quarters("2026-12-31", 3) == ["1T2025", "1T2025", "2T2025", "3T2025"]
    files = sorted(workspace.landing.read().inputFiles())
    assert land_quarters("2028-07-01", 3) == ["3T2025"]
    assert land_quarters("2028-10-01", 3) == []
    assert sorted(workspace.landing.read().inputFiles()) == files

    landed_rows = workspace.landing.read().collect()
    assert len(landed_rows) == 4
    assert all(
        row.file_bytes == (Path(archive_dir).parent / row.archive_path).read_bytes()
        for row in landed_rows
    )
    assert streams.stream_archive_ingest(spark, workspace.root).count() == 4


def test_cli_fails_on_empty_registry_and_preserves_existing_tables(spark, tmp_path):
    input_dirs = write_example(tmp_path)
    workspace = Workspace(spark, str(tmp_path / "out"))
    command = [
        "refresh_latest_quarters",
        "--data-dir",
        workspace.root,
        "--output",
        workspace.root,
    ]
    command += [
        "--archive-dir",
        input_dirs["archive_dir"],
        "--registry-dir",
        input_dirs["registry_dir"],
    ]
    assert (
        cli.main(
            [
                *command,
                "--as-of",
                "2025-11-04",
                "--save-result",
                str(tmp_path / "result"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 4

    Path(input_dirs["registry_dir"], "2025-11-03/operators.csv").write_text("<html>")
    assert cli.main([*command, "--as-of", "2025-11-04", "--quarters", "1"]) == 1
    assert format_rows(workspace.summary.read()) == EXPECTED_SUMMARY


def test_cli_parses_options(capsys):
    parser = cli.build_parser()
    args = parser.parse_args(
        ["run_sql", "--data-dir", "d", "--query", "q", "--parameters", "a=1", "b=x=y"]
    )
    assert args.parameters == {"a": "1", "b": "x=y"}
    args = parser.parse_args(["operator_page", "--data-dir", "d", "--output", "o"])
    assert (args.search, args.page, args.size) == (None, 1, 10)
    with pytest.raises(SystemExit):
        parser.parse_args(["full_refresh", "--data-dir", "d"])
    assert "--output" in capsys.readouterr().err
    assert "top_expense_growth" in parser.format_help()
