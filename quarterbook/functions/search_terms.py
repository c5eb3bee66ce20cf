"""Wildcard search terms: `%` matches any sequence of characters, `_` matches one, and a backslash escapes the next.

An unpaired trailing backslash matches a literal `%` at the end of the text.

Terms are columns, so the same expressions work for a single search or a table of searches.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    transform,
    translate,
    when,
)


def term_to_regex(term: Column) -> Column:
    """Build a regular expression that matches any text containing `term`.

    `LIKE` rejects a backslash before an ordinary character, and a term with many `%` can cause catastrophic
    backtracking. Here each segment between `%` wildcards is an atomic group, which commits to its leftmost match.
    """
    quoted = regexp_replace(
        _complete_trailing_escape(term), r"(?s)\\(.)|([^%_])", r"\\Q$1$2\\E"
    )
    with_dot_wildcards = regexp_replace(quoted, r"_(?!\\E)", ".")
    segments = regexp_replace(with_dot_wildcards, r"%(?!\\E)", ")(?>.*?")
    return concat(
        lit(r"(?s)\A(?>.*?"),
        segments,
        when(_ends_in_escape(term), r"\z)").otherwise(")"),
    )


def extract_literal_segments(term: Column) -> Column:
    """Extract the literal segments between the wildcards in `term`. Any matching text contains all of them."""
    segments = regexp_extract_all(
        _complete_trailing_escape(term), lit(r"(?s)(?:\\.|[^%_])++"), 0
    )
    return transform(
        segments, lambda segment: regexp_replace(segment, r"(?s)\\(.)", "$1")
    )


def is_literal(term: Column) -> Column:
    """Check whether `term` has no wildcards or escapes, in which case a substring match is enough."""
    return ~term.rlike(r"[%_\\]")


def is_wildcards_only(term: Column) -> Column:
    """Check whether `term` is empty or contains only wildcards, so it constrains only the text length."""
    return translate(term, "%_", "") == ""


def _ends_in_escape(term: Column) -> Column:
    return (length(term) - length(rtrim(term, lit("\\")))) % 2 == 1


def _complete_trailing_escape(term: Column) -> Column:
    return when(_ends_in_escape(term), concat(term, lit("%"))).otherwise(term)
