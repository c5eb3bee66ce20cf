"""Reference implementations of the jobs in DuckDB SQL. The tests compare each job's output with its reference query.

The queries favour clarity over performance. `NAME.sql` is either the reference for the job `NAME` or a shared subquery;
`exact_*.sql` computes exact baselines for a sketch or a model. In a query, `{{other}}` expands to
`other.sql` as a subquery, and `{{name: a | b}}` expands to one of the `EXPRESSIONS` macros.

SQL cannot unzip files, so queries over archives and registry files read from the relations in `UNPACKED_TABLES`,
which the caller must provide.
"""

import re
from importlib import resources

UNPACKED_TABLES = ("unpacked_members", "unpacked_lines", "unpacked_registry")

EXPRESSIONS = {
    "strip": r"regexp_replace($1, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')",
    "is_number": r"regexp_full_match({{strip: $1}}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')",
    "number": "CASE WHEN {{is_number: $1}} THEN try_cast({{strip: $1}} AS DECIMAL(38, 10)) END",
    "key": "try_cast(trunc({{number: $1}}) AS BIGINT)",
    "stored_tax_id": "trunc({{number: $1}})::HUGEINT::VARCHAR",
    "amount": "try_cast(round({{number: $1}}, 2) AS DECIMAL(15, 2))",
    "digits": "regexp_replace($1, '[^0-9]', '', 'g')",
    "whole_tax_id": "(length($1) = 14 AND $1 <> repeat($1[1], 14))",
    "check_digit": """[0, 0, 9, 8, 7, 6, 5, 4, 3, 2, 1][
        1 + (list_sum([try_cast($1[i] AS INT) * (2 + ($2 - i) % 8) FOR i IN range(1, $2 + 1)]) % 11)::INT
    ]::VARCHAR""",
    "verdict": """CASE
        WHEN $1 IS NULL THEN 'MISSING'
        WHEN length($1) <> 14 THEN 'LENGTH'
        WHEN $1 = repeat($1[1], 14) THEN 'REPEATED'
        WHEN $1[13] <> {{check_digit: $1 | 12}} OR $1[14] <> {{check_digit: $1 | 13}} THEN 'CHECK_DIGIT'
        ELSE 'VALID'
    END""",
    "status": """coalesce(nullif(concat_ws(';',
        CASE WHEN {{verdict: $1}} <> 'VALID' THEN 'CNPJ_INVALIDO' END,
        CASE WHEN NOT {{is_number: $2}} THEN 'VALOR_INVALIDO'
             WHEN try_cast({{strip: $2}} AS DOUBLE) <= 0 THEN 'VALOR_NAO_POSITIVO' END,
        CASE WHEN coalesce({{strip: $3}}, '') = '' THEN 'RAZAO_SOCIAL_VAZIA' END
    ), ''), 'VALIDO')""",
    "date": r"""CASE
        WHEN regexp_full_match($1, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?|\d{4}/\d\d/\d\d')
        THEN try_strptime($1, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%Y/%m/%d'])
        WHEN regexp_full_match($1, '\d\d?/\d\d?/\d{4}') THEN try_strptime($1, '%d/%m/%Y')
    END::DATE""",
    "path_period": """nullif(regexp_extract('/' || $1, '/([0-9]{4})/([^/]*)/', 1), '')
        || CASE regexp_extract('/' || $1, '/([0-9]{4})/([^/]*)/', 2)
            WHEN 'Q1' THEN '-03-31' WHEN 'Q2' THEN '-06-30' WHEN 'Q3' THEN '-09-30' WHEN 'Q4' THEN '-12-31'
            ELSE '-01-01'
        END""",
    "quarter": "date_trunc('quarter', $1)::DATE",
    # DuckDB divides decimals in floating point, so round using integer arithmetic on cents.
    "ratio": """((sign($1) * sign($2)
        * ((200 * abs(100 * ($1))::HUGEINT + abs(100 * ($2))::HUGEINT) // nullif(2 * abs(100 * ($2))::HUGEINT, 0))
    )::DECIMAL(30, 0) * 0.01)::DECIMAL(25, 2)""",
}

_SQL_FILES = resources.files(__name__)
_PLACEHOLDER = re.compile(r"\{\{(\w+)(?:: (.*?))?\}\}")


def exists(name: str) -> bool:
    return (_SQL_FILES / f"{name}.sql").is_file()


def statement(name: str) -> str:
    return _expand_placeholders(
        (_SQL_FILES / f"{name}.sql").read_text(encoding="utf-8").strip()
    )


def reads_only_input_tables(name: str) -> bool:
    """Return whether a query for `name` exists and depends only on the input tables."""
    return exists(name) and not any(
        table in statement(name) for table in UNPACKED_TABLES
    )


def _expand_placeholders(template: str) -> str:
    def expand_match(placeholder: re.Match) -> str:
        name, arguments = placeholder.groups()
        if arguments is None:
            return f"(\n{statement(name)}\n)"
        values = arguments.split(" | ")
        return _expand_placeholders(
            re.sub(
                r"\$([0-9])", lambda match: values[int(match[1]) - 1], EXPRESSIONS[name]
            )
        )

    return _PLACEHOLDER.sub(expand_match, template)
