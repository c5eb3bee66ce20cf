"""Naive reference parsers for archives and registry files. Each file is loaded whole and parsed character by character."""

import hashlib
import io
import zipfile
import zlib

import pyarrow as pa

NULL_TOKENS = {"", "NA", "N/A", "NULL", "null", "NaN", "nan", "None"}
REQUIRED_HEADERS = ["REG_ANS", "CD_CONTA_CONTABIL", "DESCRICAO", "VL_SALDO_FINAL"]
REGISTRY_HEADER_ALIASES = {
    "registro_operadora": {"REGISTRO_OPERADORA", "Registro_ANS", "Reg_ANS"},
    "cnpj": {"CNPJ"},
    "razao_social": {"Razao_Social", "Razão_Social"},
    "modalidade": {"Modalidade"},
    "uf": {"UF"},
}


def _build_schema(string_columns: list[str], **other_columns: pa.DataType) -> pa.Schema:
    return pa.schema({**dict.fromkeys(string_columns, pa.string()), **other_columns})


MEMBERS_SCHEMA = _build_schema(
    [
        "archive_path",
        "member_name",
        "sha256",
        "charset",
        "delimiter",
        "date_column",
        "missing_columns",
    ],
    intact=pa.bool_(),
    size_bytes=pa.int64(),
    field_count=pa.int32(),
)
LINES_SCHEMA = _build_schema(
    [
        "archive_path",
        "member_name",
        "dt_fim_exercicio",
        *map(str.lower, REQUIRED_HEADERS),
    ],
    line_no=pa.int64(),
)
REGISTRY_SCHEMA = _build_schema(
    ["file_path", *REGISTRY_HEADER_ALIASES],
    snapshot_date=pa.date32(),
    record_no=pa.int64(),
)


def decode(content: bytes) -> tuple[str, str]:
    try:
        return "UTF-8", content.decode("utf-8-sig")
    except UnicodeDecodeError:
        return "ISO-8859-1", content.decode("latin-1")


def parse_csv_records(text: str, delimiter: str) -> list[list[str]]:
    """Parse CSV text into records, skipping empty lines."""
    records = []
    fields = []
    field = ""
    in_quotes = False
    field_started = False
    pos = 0
    while pos < len(text):
        char, step = text[pos], 1
        if in_quotes and text.startswith('""', pos):
            field, step = field + '"', 2
        elif char == '"' and (in_quotes or not field_started):
            in_quotes, field_started = not in_quotes, True
        elif not in_quotes and char == delimiter:
            fields = [*fields, field]
            field = ""
            field_started = False
        elif not in_quotes and text.startswith(("\n", "\r\n"), pos):
            if field_started or fields:
                records.append([*fields, field])
            fields = []
            field = ""
            field_started = False
            step = 1 if char == "\n" else 2
        else:
            field, field_started = field + char, True
        pos += step
    return [*records, [*fields, field]] if field_started or fields else records


def _rows(
    records: list[list[str]],
    column_indexes: dict[str, int | None],
    row_number_column: str,
) -> list[dict]:
    def get_field(record: list[str], index: int | None) -> str | None:
        return (
            None
            if index is None or index >= len(record) or record[index] in NULL_TOKENS
            else record[index]
        )

    valid_records = [record for record in records[1:] if len(record) <= len(records[0])]
    return [
        {
            row_number_column: row_number,
            **{
                name: get_field(record, index) for name, index in column_indexes.items()
            },
        }
        for row_number, record in enumerate(valid_records, 1)
    ]


def _parse_statement(content: bytes) -> tuple[dict, list[dict]]:
    charset, text = decode(content)
    member = {
        "intact": True,
        "size_bytes": len(content),
        "sha256": hashlib.sha256(content).hexdigest(),
    }
    member["charset"] = charset
    for delimiter in ";,":
        records = parse_csv_records(text, delimiter)
        if records and len(records[0]) > 1:
            break
    else:
        return member, []
    header = [name.strip().upper() for name in records[0]]
    date_column = next(
        (name for name in header if name in ("DATA", "DT_FIM_EXERCICIO")), None
    )
    missing = ",".join(name for name in REQUIRED_HEADERS if name not in header)
    member.update(
        delimiter=delimiter,
        field_count=len(header),
        date_column=date_column,
        missing_columns=missing,
    )
    if missing:
        return member, []
    column_indexes = {name.lower(): header.index(name) for name in REQUIRED_HEADERS}
    column_indexes["dt_fim_exercicio"] = (
        header.index(date_column) if date_column else None
    )
    return member, _rows(records, column_indexes, "line_no")


def unpack_archives(archives: list[tuple[str, bytes]]) -> tuple[pa.Table, pa.Table]:
    """Unpack `(archive_path, file_bytes)` pairs into tables of members (including corrupt ones) and ledger lines."""
    members, lines = [], []
    for path, content in archives:
        if not path.endswith(".zip"):
            continue
        try:
            archive = zipfile.ZipFile(io.BytesIO(content))
        except zipfile.BadZipFile:
            members.append({"archive_path": path, "intact": False})
            continue
        for name in {
            name for name in archive.namelist() if name[-4:].lower() in (".csv", ".txt")
        }:
            try:
                member, rows = _parse_statement(archive.read(name))
            except (zipfile.BadZipFile, zlib.error):
                member, rows = {"intact": False}, []
            source = {"archive_path": path, "member_name": name}
            members.append(source | member)
            lines += [source | row for row in rows]
    return pa.Table.from_pylist(members, MEMBERS_SCHEMA), pa.Table.from_pylist(
        lines, LINES_SCHEMA
    )


def unpack_registry(files: list[tuple]) -> pa.Table:
    """Parse `(file_path, snapshot_date, file_bytes)` tuples into a table of registry records."""
    rows = []
    for path, snapshot_date, content in files:
        records = parse_csv_records(decode(content)[1], ";") or [[]]
        header = [
            name.strip().replace('"', "").replace(" ", "_") for name in records[0]
        ]
        column_indexes = {
            column: next(
                (index for index, name in enumerate(header) if name in aliases), None
            )
            for column, aliases in REGISTRY_HEADER_ALIASES.items()
        }
        if None not in column_indexes.values():
            source = {"file_path": path, "snapshot_date": snapshot_date}
            rows += [
                source | row for row in _rows(records, column_indexes, "record_no")
            ]
    return pa.Table.from_pylist(rows, REGISTRY_SCHEMA)
