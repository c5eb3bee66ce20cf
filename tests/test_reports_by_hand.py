"""Test reports on small synthetic datasets against manually calculated results."""

import datetime
import json
import zlib
from pathlib import Path

import pytest

from quarterbook.plans.catalog import JOBS
from quarterbook.workspace import Workspace
from tests.support.building import NOON, write_tables, make_zip
from tests.support.comparing import format_rows

DAY = datetime.timedelta(days=1)
STATEMENT_CSV = (
    "REG_ANS;CD_CONTA_CONTABIL;DESCRICAO;VL_SALDO_FINAL\n1;411;EVENTOS;1,00\n"
)


def make_ledger_rows(
    member_name: str, landed_at: datetime.datetime, *lines: tuple
) -> list[tuple]:
    return [
        (
            "raw/a.zip",
            member_name,
            line_no,
            "2025-03-31",
            operator_id,
            account_code,
            "EVENTOS",
            None,
            amount,
            landed_at,
        )
        for line_no, (operator_id, account_code, amount) in enumerate(lines, 1)
    ]


def make_registry_snapshot(day: str, *rows: str) -> tuple:
    return (
        f"{day}.csv",
        day,
        "\n".join(["Reg_ANS;CNPJ;Razao_Social;Modalidade;UF", *rows]).encode(),
    )


TABLES = {
    "operadoras": [
        (1, "1234567000195", "ALFA", "Grupo", "SP"),
        (2, "22", "BETA", "Odonto", "SP"),
        (3, "22", "GAMA", "Grupo", "RJ"),
    ],
    "despesas": [
        (1, 1, "2024-10-01", 2024, "411", "EVENTOS", "400"),
        (2, 1, "2025-01-01", 2025, "411", "EVENTOS", "100"),
        (3, 1, "2025-04-01", 2025, "411", "EVENTOS", "200"),
        (4, 1, "2025-04-01", 2025, "46", "DESPESAS", "50"),
        (5, 2, "2024-10-01", 2024, "411", "SINISTROS", "40"),
        (6, 2, "2025-04-01", 2025, "411", "SINISTROS", "750"),
    ],
    "ledger_lines": [
        *make_ledger_rows(
            "old.csv", NOON, ("1", "31", "900"), ("1", "41", "100"), ("2", "411", "30")
        ),
        *make_ledger_rows(
            "new.csv",
            NOON + DAY,
            ("1", "31", "300"),
            ("1", "41", "205"),
            ("1", "411", "150"),
            ("1", "411", "150"),
            ("1", "412", "50"),
        ),
    ],
    "staged_lines": [
        ("a.csv", 1, "411", "EVENTOS", "100", "2025-01-01", NOON - 40 * DAY),
        ("b.csv", 1, "411", "EVENTOS", "100", "2025-01-01", NOON),
        ("b.csv", 1, "411", "EVENTOS", "120", "1/1/2025", NOON),
        ("b.csv", 2, "411", "EVENTOS", "7", "2025-01-01", NOON),
        ("b.csv", 2, "412", "EVENTOS", "0", "2025-01-01", NOON),
        ("b.csv", 9, "411", "EVENTOS", "-5", "2025-01-01", NOON),
    ],
    "registry_files": [
        make_registry_snapshot(
            "2025-09-01", "1;11;ALFA;Grupo;SP", "2;22;BETA;Odonto;SP"
        ),
        make_registry_snapshot("2025-10-01", "1;11;ALFA;Grupo;RJ"),
        make_registry_snapshot(
            "2025-11-01", "1;11;ALFA;Grupo;RJ", "2;22;BETA;Odonto;SP"
        ),
    ],
    "registry_rows": [
        (1, "1", "11222333000100", "ALFA", "Grupo", "SP"),
        (2, "01", "11222333000181", "ALFA", "Grupo", "RJ"),
        (3, "2", "11.222.333/0001-81", "BETA", None, None),
        (4, "x", None, "GAMA", None, "U" * 51),
    ],
    "consolidated_lines": [
        (1, "1.0", "11222333000181", " ALFA", "2025-01-01", 2025, "10"),
        (2, "2", None, None, "2025-01-01", 2025, "4"),
        (3, "7", None, None, "2025-01-01", 2025, "1,5"),
    ],
    "api_requests": [
        (1, NOON, "detail", "01.234.567/0001-95"),
        (2, NOON, "history", "01.234.567/0001-95"),
        (3, NOON, "detail", "22"),
        (4, NOON, "detail", "099"),
    ],
    "statement_archives": [
        (
            "raw/2025/Q1/a.zip",
            NOON,
            make_zip(("a.csv", STATEMENT_CSV), ("b.csv", STATEMENT_CSV + "2;4;x;1")),
        ),
        ("raw/2025/Q1/b.zip", NOON + DAY, make_zip(("copy.csv", STATEMENT_CSV))),
        ("raw/2025/Q2/a.zip", NOON + DAY, make_zip(("a.csv", STATEMENT_CSV))),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("by_hand"), **TABLES)


def test_repeated_deliveries_counts_duplicates_across_quarters(spark, data_dir):
    result_df = JOBS["repeated_deliveries"](spark, data_dir).drop("sha256")
    assert format_rows(result_df) == [
        f"raw/2025/Q1/a.zip|a.csv|3|2|{2 * len(STATEMENT_CSV)}"
    ]


def test_detects_single_outlier_among_identical_amounts(spark, tmp_path):
    lines = [
        (line_id, 1, None, None, "411", None, "26" if line_id == 7 else "10")
        for line_id in range(16)
    ]
    # The mean is 11 and the sample standard deviation is 4.
    assert format_rows(
        JOBS["amount_outliers"](spark, write_tables(tmp_path, despesas=lines))
    ) == ["7|1|None|411|26.00|3.75"]


def test_operator_names_are_fuzzy_matched_within_state(spark, tmp_path):
    names = [
        ("Alfa  Saúde", "SP"),
        ("ALFA SAÚDE", "SP"),
        ("ALFA SAUDE", "SP"),
        ("ALFA SAÚDE", "RJ"),
        ("BETA", "SP"),
    ]
    data_dir = write_tables(
        tmp_path,
        operadoras=[(key, "1", name, None, uf) for key, (name, uf) in enumerate(names)],
    )
    assert format_rows(JOBS["similar_operator_names"](spark, data_dir)) == [
        "0|1|SP|0",
        "0|2|SP|1",
        "1|2|SP|1",
    ]


def test_relisted_operator_gets_new_history_version(spark, data_dir, tmp_path):
    JOBS["point_in_time_expenses"](spark, data_dir, output=str(tmp_path))
    history_df = (
        Workspace(spark, str(tmp_path))
        .registry_history.read()
        .select("registro_ans", "valid_from", "valid_to")
    )
    assert format_rows(history_df) == [
        "1|2025-09-01|2025-10-01",
        "1|2025-10-01|None",
        "2|2025-09-01|2025-10-01",
        "2|2025-11-01|None",
    ]


def test_document_lookup_by_tax_id_and_page(spark, data_dir, tmp_path):
    JOBS["publish_operator_documents"](
        spark, data_dir, output=str(tmp_path), size=3, buckets=4
    )

    def read_documents(export_name: str, cnpj: str, page: int) -> list[dict]:
        files = Path(tmp_path, "deliveries", export_name).glob(
            f"version=*/bucket={zlib.crc32(cnpj.encode()) % 4}/part-*"
        )
        records = (
            json.loads(line)
            for file in files
            for line in file.read_bytes().splitlines()
        )
        return [
            record["document"]
            for record in records
            if (record["cnpj"], record["page_no"]) == (cnpj, page)
        ]

    assert sorted(
        document["razao_social"]
        for document in read_documents("operator_details", "22", 0)
    ) == ["BETA", "GAMA"]
    oldest_expense = {
        "ano": 2024,
        "trimestre": "2024-10-01",
        "conta": "411",
        "descricao": "EVENTOS",
        "valor_despesas": 400,
    }
    assert read_documents("operator_histories", "1234567000195", 2) == [
        {"page": 2, "limit": 3, "total": 4, "data": [oldest_expense]}
    ]
