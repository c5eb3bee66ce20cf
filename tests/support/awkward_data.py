"""Generate a small data set from pools of edge-case values. All names, tax ids and corrupt files are synthetic.

Low cardinality makes ties, duplicates and shared keys common. Keys are skewed: one operator has about a third of all lines.
"""

import datetime
import random
import zipfile
from pathlib import Path

from tests.support.building import NOON, add_part_file, make_arrow_table, make_zip

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
NON_BMP_CHAR = "\N{MUSICAL SYMBOL G CLEF}"

KEYS = [101] * 12 + list(range(102, 126))
EDGE_CASE_KEYS = [
    None,
    "",
    "0",
    "-7",
    "s/ reg",
    "10-1",
    "1e2",
    ".5",
    "+101",
    "101.",
    "101.99",
    "9" * 25,
    "999",
]
TAX_IDS = [
    *(
        "11222333000181",
        "11.222.333/0001-81",
        "01234567000195",
        "00987654000150",
        "11444777000161",
    ),
    *(
        "11222333000180",
        "00000000000000",
        "987654000150",
        " 11444777000161\t",
        "0123.0",
        "-5",
        "ISENTO",
        "",
        None,
    ),
    "1" + "0" * 21,
]
STORED_TAX_IDS = [
    "11222333000181",
    "1234567000195",
    "987654000150",
    "11444777000161",
    "123",
    "0",
    "",
    None,
]
NAMES = [
    *(
        "ALFA SAÚDE",
        "Alfa Saúde",
        "ALFA  SAÚDE ",
        "ALFA SAUDE",
        "ALFA SAU\N{COMBINING ACUTE ACCENT}DE",
        "LFA SAÚD",
    ),
    *(
        "BETA 100% SAÚDE",
        "BETA_ODONTO",
        "BETA\\ODONTO",
        'GAMA "VIDA", S/A',
        f"GAMA {NON_BMP_CHAR}",
    ),
    *(
        "GAMA \N{FULLWIDTH TILDE}",
        "A",
        "AB",
        "XYZ",
        "",
        " ",
        f"{NO_BREAK_SPACE}\t",
        None,
    ),
]
STATES = ["SP", "SP", "SP", "RJ", "sp", "MG", "BA", "PR", "DESCONHECIDO", None]
CATEGORIES = ["Cooperativa", "Autogestão", "DESCONHECIDO", None]
CODES = [
    "4",
    "41",
    "411",
    "411",
    "4111",
    "412",
    "46",
    "461",
    "07",
    "071",
    "7",
    "3",
    "4119" + "0" * 12,
    "4é",
    None,
]
PADDED_CODES = [*CODES * 3, " 41 ", "411\t", f"{NO_BREAK_SPACE}46", "4 1", " "]
DESCRIPTIONS = [
    *(
        "EVENTOS CONHECIDOS",
        "Provisão técnica",
        "sinistros; a liquidar",
        ' Despesa "geral", nova ',
        "Receitas",
    ),
    *(
        "despesas com eventos\r\nsegunda linha",
        "#provisão \\ sinistro\\",
        "EVENTO\nS",
        "",
        None,
    ),
]
AMOUNTS = [
    "0.00",
    "0.01",
    "0.02",
    "-0.01",
    "10.00",
    "10.00",
    "-10.00",
    "1234.57",
    "9999999999999.99",
    None,
]
PLAIN_AMOUNT_STRINGS = [
    "0",
    "0.004",
    "0.005",
    "-0.005",
    "10",
    "+10.0",
    "1.500",
    ".5",
    "5.",
    f"{NO_BREAK_SPACE}12.345 ",
    "-0.0",
    None,
]
INVALID_AMOUNT_STRINGS = ["(10,00)", "-R$ 5,00", "abc", "1,2,3", "1e3", "."]
BRAZILIAN_AMOUNT_STRINGS = [
    *PLAIN_AMOUNT_STRINGS,
    "1.234,56",
    "R$ -1.234,565",
    "10,00",
    *INVALID_AMOUNT_STRINGS,
]
LARGE_AMOUNT_STRINGS = ["9999999999999.994", "9999999999999.995", "-1" + "0" * 45]
DATE_STRINGS = [
    *(
        "2025-01-01",
        "2025-01-01",
        "2025/01/01",
        "1/1/2025",
        "31/03/2025",
        "2025-04-01 23:59:59",
        "2025-07-01",
    ),
    *(
        "2025-02-30",
        "2025-1-1",
        " 2025-01-01",
        "2025-01-01 25:00:00",
        "1T2025",
        "",
        None,
    ),
]
DAYS = [
    "2024-01-01",
    "2024-03-31",
    "2024-04-01",
    "2024-10-01",
    "2025-01-01",
    "2025-04-01",
    "2025-06-30",
    None,
]
FOLDERS = [
    "2025/Q1",
    "2025/Q1",
    "2025/Q3",
    "2024/Q4",
    "2024/Q2",
    "2023/Q1",
    "2025/outros",
    "2025",
    "x/20255/Q1",
]
ESCAPED_TERMS = ["100\\%", "\\_", "\\\\"]
TERMS = [
    "saúde",
    "SAÚDE",
    "sa_de",
    "a%e",
    *ESCAPED_TERMS,
    "%",
    "___",
    "a",
    "",
    None,
    "1122",
    "\\b",
    f"_{NON_BMP_CHAR}",
]


class _RandomDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def key_text(self) -> str | None:
        key_format = self.pick(["{}", "{}", "00{}", "{}.0", " {} "])
        return (
            self.pick(EDGE_CASE_KEYS)
            if self.random.random() < 0.1
            else key_format.format(self.pick(KEYS))
        )

    def moment(self) -> datetime.datetime:
        return NOON + datetime.timedelta(days=self.pick([0, 0, 30, 200]))

    def dated(self) -> tuple[str | None, int | None]:
        day = self.pick(DAYS)
        return day, int(day[:4]) if day and self.random.random() < 0.95 else None

    def statement(self) -> list[tuple]:
        dates = self.pick([DATE_STRINGS, DATE_STRINGS, [None]])
        amounts = self.pick([PLAIN_AMOUNT_STRINGS, BRAZILIAN_AMOUNT_STRINGS])
        return [
            (
                self.pick(dates),
                self.key_text(),
                self.pick(PADDED_CODES),
                self.pick(DESCRIPTIONS),
                self.pick(amounts),
            )
            for _ in range(self.pick([1, 8, 30, 120]))
        ]

    def delimited(self, header: list[str], rows: list[tuple], delimiter: str) -> bytes:
        column_order = self.random.sample(range(len(header)), len(header))
        if self.random.random() < 0.2:
            column_order.pop()

        def format_line(values) -> str:
            fields = [
                values[index] or self.pick(["", "NA", "null"]) for index in column_order
            ]
            quoted = [
                (
                    '"' + field.replace('"', '""') + '"'
                    if set(field) & set(';,"\n')
                    else field
                )
                for field in fields
            ]
            return delimiter.join(quoted)

        lines = [format_line(header)]
        for row in rows:
            lines.append(
                self.pick(
                    [format_line(row)] * 17 + ["", format_line(row) + delimiter, "101"]
                )
            )
        text = self.pick(["\n", "\r\n"]).join(lines) + self.pick(["", "\n"])
        return text.encode(self.pick(["utf-8", "utf-8-sig", "latin-1"]), "replace")

    def archive(self) -> bytes:
        date_column = self.pick(["DATA", " dt_fim_exercicio", "OUTRA"])
        header = [
            date_column,
            "Reg_Ans",
            "CD_CONTA_CONTABIL ",
            "descricao",
            "VL_SALDO_FINAL",
        ]
        names = [
            self.pick(["a.csv", "d/b.v2.TXT", "c.pdf", "consolidado.csv"])
            for _ in range(self.pick([1, 3]))
        ]
        members = [
            (name, self.delimited(header, self.statement(), self.pick(";,")))
            for name in names
        ]
        content = make_zip(
            *members,
            ("vazio.csv", ""),
            ("ruim.txt", "made up"),
            compression=zipfile.ZIP_STORED,
        )
        return self.pick(
            [content] * 6
            + [content.replace(b"made up", b"damaged"), content[:-30], b""]
        )

    def registry_row(self) -> tuple:
        names = [*NAMES, "N" * 256]
        key = self.pick([self.key_text(), str(self.random.randrange(102, 130))])
        return (
            key,
            self.pick(TAX_IDS),
            self.pick(names),
            self.pick(CATEGORIES),
            self.pick(STATES),
        )

    def registry_file(self) -> bytes:
        header = [
            self.pick(["Registro ANS", " Reg_ANS "]),
            "CNPJ",
            "Razão Social",
            "Modalidade",
            "UF",
        ]
        return self.delimited(header, [self.registry_row() for _ in range(12)], ";")

    def tables(self) -> dict[str, list[tuple]]:
        pick = self.pick
        archives = [self.archive() for _ in range(16)]
        requests = [
            (
                request_id,
                NOON,
                pick(["list", "detail", "history"]),
                pick(TAX_IDS + STORED_TAX_IDS),
                pick(TERMS),
            )
            + (
                pick([None, 1, 2, 3, 0, 2**31 - 1]),
                pick([None, 2, 5, 0, -1, 2**31 - 1]),
            )
            for request_id in range(300)
        ]
        line_keys = [*KEYS, 0, 999, None]
        return {
            "statement_archives": [
                (
                    f"raw/{pick(FOLDERS)}/{index}{pick(['.zip'] * 9 + ['.ZIP'])}",
                    self.moment(),
                    pick(archives),
                )
                for index in range(24)
            ],
            "ledger_lines": [
                (
                    f"raw/{folder}/{index // 2}.zip",
                    f"{index % 2}.csv",
                    line_no,
                    *line[:4],
                    None,
                    line[4],
                    NOON,
                )
                for index, folder in enumerate(FOLDERS * 2)
                for line_no, line in enumerate(self.statement(), 1)
            ],
            "staged_lines": [
                (
                    pick(
                        [
                            "a.csv",
                            "a.csv",
                            "A.csv",
                            "ç/ =%.csv",
                            "b.CSV",
                            "consolidado.csv",
                            "l" * 300 + ".csv",
                        ]
                    ),
                )
                + (
                    pick(line_keys),
                    pick(["411", "071", " ", None]),
                    pick(DESCRIPTIONS),
                    pick(AMOUNTS),
                )
                + (pick(DATE_STRINGS), self.moment())
                for _ in range(700)
            ],
            "consolidated_lines": [
                (3 * index, self.key_text(), pick(TAX_IDS), pick(NAMES), *self.dated())
                + (
                    pick(BRAZILIAN_AMOUNT_STRINGS + LARGE_AMOUNT_STRINGS),
                    pick([*DESCRIPTIONS, NON_BMP_CHAR * 255, "é" * 256]),
                    pick(CODES),
                )
                for index in self.random.sample(range(400), 400)
            ],
            "registry_files": [
                (
                    f"{day}/{index}.csv",
                    day,
                    self.registry_file() if day != "2025-02-01" else b"",
                )
                for day in ("2025-01-01", "2025-02-01", "2025-03-01", "2025-04-01")
                for index in range(4)
            ],
            "registry_rows": [
                (2 * index, *self.registry_row())
                for index in self.random.sample(range(36), 36)
            ],
            "operadoras": [
                (key, pick(STORED_TAX_IDS), pick(NAMES), pick(CATEGORIES), pick(STATES))
                for key in range(101, 190)
            ],
            "despesas": [
                (
                    expense_id,
                    pick(line_keys),
                    *self.dated(),
                    pick([*CODES, ""]),
                    pick(DESCRIPTIONS),
                )
                + (pick(AMOUNTS + AMOUNTS[:-2] * 3),)
                for expense_id in range(500)
            ],
            "api_requests": requests + requests[:40],
        }


def write_edge_case_data(data_dir: Path, seed: int) -> str:
    """Write each input table as three part files and return the data directory."""
    for name, rows in _RandomDataGenerator(seed).tables().items():
        for part in range(3):
            add_part_file(data_dir, name, make_arrow_table(name, rows[part::3]))
    return str(data_dir)
