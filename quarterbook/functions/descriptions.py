"""Classify expenses by keywords in the account description."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

# Keywords that identify an expense line, mapped to their expense class, in order of precedence.
EXPENSE_CLASSES = {
    "EVENTO": "eventos",
    "SINISTRO": "sinistros",
    "DESPESA": "despesas_gerais",
    "PROVIS": "provisoes",
}
OTHER_CLASS = "outros"
KEYWORDS = tuple(EXPENSE_CLASSES)


def _contains_any_keyword(description: Column, *keywords: str) -> Column:
    pattern = "|".join(map(re.escape, keywords))
    # Unicode case folding is slower, so enable it only for non-ASCII keywords.
    return description.rlike(("(?i)" if pattern.isascii() else "(?iu)") + pattern)


def is_expense(description: Column, keywords: Sequence[str] = KEYWORDS) -> Column:
    """Check whether the description contains any keyword, ignoring case. A null description returns false, not null."""
    return description.isNotNull() & _contains_any_keyword(description, *keywords)


def expense_class(description: Column) -> Column:
    """Return the expense class of the highest-precedence keyword in the description."""
    classes = (
        when(_contains_any_keyword(description, keyword), name)
        for keyword, name in EXPENSE_CLASSES.items()
    )
    return coalesce(*classes, lit(OTHER_CLASS))
