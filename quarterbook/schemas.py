"""Explicit schemas for the tables that jobs read and publish. Schemas are never inferred from files."""

AMOUNT_TYPE = "decimal(15,2)"
TOTAL_TYPE = "decimal(25,2)"

# Composite key of a statement file: its archive path and its name within that archive.
MEMBER_KEYS = ("archive_path", "member_name")

# Operator attributes sourced from the registry.
OPERATOR_ATTRIBUTES = ("cnpj", "razao_social", "modalidade", "uf")

# Maximum lengths, in characters, of the serving tables' text columns.
TEXT_WIDTHS = {
    "cnpj": 20,
    "razao_social": 255,
    "modalidade": 100,
    "uf": 50,
    "conta": 50,
    "descricao": 255,
}

STATEMENT_ARCHIVES = "archive_path string, landed_at timestamp, file_bytes binary"

LEDGER_LINES = """
    archive_path string, member_name string, line_no bigint, dt_fim_exercicio string, reg_ans string,
    cd_conta_contabil string, descricao string, vl_saldo_inicial string, vl_saldo_final string, landed_at timestamp
"""

STAGED_CSV = f"""
    file_name string, registro_ans bigint, conta string, descricao string, valor_despesas {AMOUNT_TYPE}, trimestre string
"""

STAGED_LINES = f"{STAGED_CSV}, staged_at timestamp"

CONSOLIDATED_LINES = """
    row_no bigint, registro_ans string, cnpj string, razao_social string, trimestre date, ano int,
    valor_despesas string, descricao string, conta string
"""

REGISTRY_FILES = "file_path string, snapshot_date date, file_bytes binary"

REGISTRY_ROWS = """
    row_no bigint, registro_operadora string, cnpj string, razao_social string, modalidade string, uf string
"""

OPERATORS = "registro_ans bigint, cnpj string, razao_social string, modalidade string, uf string"

EXPENSES = f"""
    id bigint, registro_ans bigint, trimestre date, ano int, conta string, descricao string, valor_despesas {AMOUNT_TYPE}
"""

SUMMARY = f"razao_social string, uf string, total_despesas {TOTAL_TYPE}, media_trimestral {AMOUNT_TYPE}, desvio_padrao {TOTAL_TYPE}"

API_REQUESTS = """
    request_id bigint, requested_at timestamp, endpoint string, cnpj string, search_term string,
    page_no int, page_size int
"""

INPUT_TABLES = {
    "statement_archives": STATEMENT_ARCHIVES,
    "ledger_lines": LEDGER_LINES,
    "staged_lines": STAGED_LINES,
    "consolidated_lines": CONSOLIDATED_LINES,
    "registry_files": REGISTRY_FILES,
    "registry_rows": REGISTRY_ROWS,
    "operadoras": OPERATORS,
    "despesas": EXPENSES,
    "despesas_agregadas": SUMMARY,
    "api_requests": API_REQUESTS,
}

# Lines staged by this library also include lineage columns.
TRACED_STAGED_LINES = (
    f"archive_path string, member_name string, line_no bigint, {STAGED_LINES}"
)

# Lines consolidated by this library use numeric types for keys and amounts.
TYPED_CONSOLIDATED_LINES = f"""
    row_no bigint, registro_ans bigint, cnpj string, razao_social string, trimestre date, ano int,
    valor_despesas {AMOUNT_TYPE}, descricao string, conta string
"""

ENRICHED_LINES = f"""
    row_no bigint, registry_row_no bigint, registro_ans bigint, cnpj string, razao_social string, modalidade string,
    uf string, trimestre date, ano int, valor_despesas {AMOUNT_TYPE}, descricao string, conta string, status_cadastro string
"""

REGISTRY_HISTORY = """
    registro_ans bigint, valid_from date, valid_to date, cnpj string, razao_social string, modalidade string, uf string
"""

INGEST_REJECTS = "archive_path string, member_name string, reason string, detail string"

FILE_REJECTS = "file_path string, reason string, detail string"

VIOLATIONS = "table_name string, row_no bigint, column_name string, rule string"

BALANCES = f"registro_ans bigint, conta string, trimestre date, valor_despesas {AMOUNT_TYPE}, file_name string"

STATE_PERIOD_TOTALS = f"uf string, trimestre date, line_count bigint, despesas_totais {TOTAL_TYPE}, qtd_operadoras bigint"

LIVE_SUMMARY = f"""
    razao_social string, uf string, total_despesas {TOTAL_TYPE}, media_trimestral {AMOUNT_TYPE}, desvio_padrao double
"""
