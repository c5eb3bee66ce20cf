"""String helpers for whitespace, labels and file names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    left,
    length,
    lit,
    regexp_replace,
    substring,
    substring_index,
    translate,
    trim,
    upper,
)

# Placeholder for a state or category that is missing from the registry.
UNKNOWN = "DESCONHECIDO"

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_space(text: Column) -> Column:
    """Strip leading and trailing whitespace, including the tabs and non-breaking spaces that `trim` leaves."""
    return btrim(text, lit(WHITE_SPACE))


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or only whitespace."""
    return text.isNull() | (strip_space(text) == "")


def coalesce_unknown(text: Column) -> Column:
    return coalesce(text, lit(UNKNOWN))


def normalize_name(name: Column) -> Column:
    """Uppercase and trim a legal name, collapsing whitespace to single spaces. Accents are preserved."""
    return upper(trim(regexp_replace(name, r"(?U)\s+", " ")))


def short_label(name: Column, width: int = 15) -> Column:
    """Truncate a name to `width` characters for a chart label, always appending an ellipsis."""
    return concat(substring(name, 1, width), lit("..."))


def source_name(member_name: Column) -> Column:
    """Flatten a statement file's path into a source name: `dados/1T2025.v2.csv` becomes `dados_1T2025`."""
    return substring_index(translate(member_name, "/\\", "__"), ".", 1)


def folder_of(path: Column) -> Column:
    """Return the part of the path before the last slash, or an empty string for a bare file name."""
    return left(path, length(path) - length(substring_index(path, "/", -1)) - 1)
