"""Parse CSV text with a per-row delimiter column, which `from_csv` does not support.

Records end in LF or CRLF. A leading quote starts a quoted field, in which quotes are escaped by doubling. Elsewhere,
quotes, backslashes and lone carriage returns are treated as literal text.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    format_string,
    length,
    lit,
    locate,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substr,
    when,
)

_QUOTED = r'(?:"(?:[^"]++|"")*+"?+)?+'

# `format_string` templates that take the delimiter as their first argument. Possessive quantifiers avoid backtracking.
_FIELD = _QUOTED + r"[^%1$s\r\n]*+(?:\r(?!\n)[^%1$s\r\n]*+)*+"
_NEXT_FIELD = f"(?:%1$s{_FIELD})"
_RECORD_END = r"(?:\r?\n|\z)"

_QUOTED_AND_REST = r'(?s)\A"((?:[^"]++|"")*+)"?(.*)'


def split_records(text: Column, delimiter: Column, max_fields: Column) -> Column:
    """Split `text` into records, dropping empty records and those with more than `max_fields` fields."""
    record_template = f"({_FIELD}{_NEXT_FIELD}{{0,%2$d}}+){_RECORD_END}|{_FIELD}{_NEXT_FIELD}*+{_RECORD_END}"
    return array_remove(
        regexp_extract_all(
            text, format_string(record_template, delimiter, max_fields - 1)
        ),
        "",
    )


def split_fields(record: Column, delimiter: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    pattern = concat(delimiter, lit(f"({_QUOTED}[^"), delimiter, lit("]*)"))
    quote_aware_fields = regexp_extract_all(concat(delimiter, record), pattern)
    return when(record.contains('"'), quote_aware_fields).otherwise(
        split(record, delimiter)
    )


def unquote(field: Column) -> Column:
    quoted_text, suffix = (
        regexp_extract(field, _QUOTED_AND_REST, group) for group in (1, 2)
    )
    return (
        when(~field.startswith('"'), field)
        .when(
            locate('"', field, 2) == length(field),
            substr(field, lit(2), length(field) - 2),
        )
        .otherwise(concat(replace(quoted_text, lit('""'), lit('"')), suffix))
    )
