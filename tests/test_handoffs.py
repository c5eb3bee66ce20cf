"""Tests for pipeline stages that read their input from CSV files. Names and tax ids are synthetic."""

import pytest

from quarterbook.errors import MissingInputError
from quarterbook.plans import handoffs
from quarterbook.storage import materialize
from quarterbook.workspace import Workspace
from tests.support.building import write_tables
from tests.support.comparing import get_query_plan, format_rows
from tests.support.watching import ScanCounter, written_plans

REGISTRY_ROWS = [
    (1, "101", "01234567000195", ' ALFA, "SAÚDE"', "Cooperativa", "SP"),
    (2, "101", "7", "ALFA II", None, "RJ"),
]
EXPENSE_LINES = [
    (
        5,
        "00101",
        "01234567000195",
        "ALFA",
        "2025-01-01",
        2025,
        "1.50",
        " two\r\nlines ",
        "0411",
    ),
    (6, "101.0", None, None, None, None, "-2", "\\", "0411"),
    (9, "102", "0042", "BETA", "2025-04-01", 2025, "word", None, None),
]


def collect_serving_tables(workspace: Workspace) -> list[list[str]]:
    return [
        format_rows(table.read().drop("id"))
        for table in (workspace.operators, workspace.expenses, workspace.summary)
    ]


def test_reads_external_csv_by_column_name(spark, tmp_path):
    header = "Conta,Extra,RegistroANS,CNPJ,RazaoSocial,Trimestre,Ano,ValorDespesas,Descricao\r\n"

    def run_validation(text: str) -> list[str]:
        (tmp_path / "lines.csv").write_bytes(text.encode("utf-8-sig"))
        return format_rows(
            handoffs.validate_from_csv(spark, "", consolidated_csv=str(tmp_path))
        )

    assert run_validation(
        header + "0411,x,101,01234567000195,ALFA,2025-01-01,2025.0,1.5,\r\n"
    ) == ["1|101|01234567000195|ALFA|2025-01-01|2025|1.5|None|0411|VALIDO"]
    with pytest.raises(Exception, match="Ano cannot be soon"):
        run_validation(header + "0411,x,101,1,ALFA,2025-01-01,soon,1.5,\r\n")
    with pytest.raises(MissingInputError, match="no column cnpj"):
        run_validation(header.replace("CNPJ", "Id"))


def test_load_scans_lines_three_times_and_does_not_materialize_listing(
    spark, tmp_path, as_if_large, monkeypatch
):
    scan_counters = {}

    def materialize_with_counter(df, label):
        scan_counters[label] = ScanCounter(materialize(df, label))
        return scan_counters[label].frame

    monkeypatch.setattr(handoffs, "materialize", materialize_with_counter)
    data_dir = write_tables(
        tmp_path, consolidated_lines=EXPENSE_LINES, registry_rows=REGISTRY_ROWS
    )
    with written_plans() as plans_by_group:
        listing_df = handoffs.run_stages_from_csv(spark, data_dir)
    assert scan_counters["enriched"].scans == 3
    assert not any(
        "invalid_lines" in plan for plans in plans_by_group.values() for plan in plans
    )
    assert "pmod" in get_query_plan(
        listing_df
    ), "the accounts of a frequent operator are dealt out"


def test_load_handles_edge_cases_and_empty_input(spark, tmp_path, as_if_large):
    header = "row_no,registry_row_no,registro_ans,cnpj,razao_social,uf,conta"
    null_columns = [
        "modalidade",
        "trimestre",
        "ano",
        "valor_despesas",
        "descricao",
        "status_cadastro",
    ]
    workspace = Workspace(spark, str(tmp_path / "out"))
    csv_path = tmp_path / "enriched.csv"

    def run_load(*lines: str) -> list[str]:
        csv_path.write_text(
            "\n".join(
                [
                    ",".join([header, *null_columns]),
                    *(line + "," * len(null_columns) for line in lines),
                ]
            )
        )
        expenses_df = handoffs.load_from_csv(
            spark, "", enriched_csv=str(csv_path), output=workspace.root
        )
        return format_rows(
            expenses_df.filter("conta is not null").select("id", "registro_ans")
        )

    assert run_load(
        "1,4,101,11,NUMBERED,SP,41",
        ",4,101,12,UNNUMBERED,RJ,",
        "2,4,101,12,UNNUMBERED,RJ,41",
        "3,2,102,22,LISTED,SP,41",
        "3,,102,21,,,41",
        "3,,102,21,,,41",
        "4,1,103,,NO TAX ID,SP,41",
        "5,1,103,31,TOO LATE,SP,41",
        f"6,9,,41,NO KEY,SP,{'4' * 51}",
    ) == ["14|101", "24|101", "30|102", "30|102", "32|102"]
    assert format_rows(workspace.operators.read()) == [
        "101|12|UNNUMBERED|None|RJ",
        "102|21|None|None|None",
    ]
    assert format_rows(workspace.violations.read()) == [
        "enriched_lines|6|conta|TOO_LONG"
    ]
    assert run_load() == [] and collect_serving_tables(workspace) == [[], [], []]
