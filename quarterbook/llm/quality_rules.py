"""Document quality rules: a table of thresholds, compiled into one projection of built-in expressions."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from quarterbook.llm.frames import (
    let,
    repartition_if_small,
    unpack_row_struct,
    row_as_struct,
)
from quarterbook.llm.words import WORD_PATTERN

REPEAT_WINDOW = 8

# The most common function words in English, French, German, Portuguese and Spanish, one language per line.
STOP_WORDS = frozenset("""
    a and are as at be by for from have in is it of on that the this to was with
    au dans de des du elle en est et il la le les pas pour que qui sur un une
    auf das dem den der des die ein eine für in ist mit nicht sich und von zu
    a com da de do e em não o os para por que se um uma
    al con de del el en es la las los no para por que se su un una y
    """.split())

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_capitals",
    "n_stop_words",
    "n_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)


@dataclass(frozen=True)
class QualityRule:
    """A threshold rule: a text passes if `count`, divided by `per` if given, is within the bounds.

    Both are names from `COUNT_COLUMNS`. Texts with fewer than `from_words` words or a zero denominator always pass.
    """

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None
    from_words: int = 0

    def __post_init__(self):
        if self.count not in COUNT_COLUMNS or self.per not in (*COUNT_COLUMNS, None):
            raise ValueError(
                f"rule {self.name} must use counts among {', '.join(COUNT_COLUMNS)}"
            )

    def fails(self, counts: Column) -> Column:
        value = (
            try_divide(counts[self.count], counts[self.per])
            if self.per
            else counts[self.count]
        )
        out_of_bounds = (value < lit(self.at_least)) | (value > lit(self.at_most))
        return (counts["n_words"] >= self.from_words) & out_of_bounds.eqNullSafe(True)


BASE_RULES = (
    QualityRule("too_short", "n_words", at_least=20),
    QualityRule("repeated_passages", "n_repeat_words", per="n_words", at_most=0.3),
)
DEFAULT_RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", per="n_words", at_least=2, at_most=12),
    QualityRule("symbols", "n_symbols", per="n_words", at_most=0.2),
    QualityRule("capitals", "n_capitals", per="word_chars", at_most=0.4),
    QualityRule(
        "few_stop_words", "n_stop_words", per="n_words", at_least=0.03, from_words=50
    ),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.5),
    QualityRule(
        "bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9, from_words=50
    ),
    QualityRule(
        "ellipsis_lines", "n_ellipsis_lines", per="n_lines", at_most=0.5, from_words=50
    ),
)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add the `COUNT_COLUMNS` for each full `text`, the names of its `failed_rules`, and a `kept` flag.

    Words are delimited by ASCII whitespace and lines by line feeds; lines without a word are ignored. `word_chars`
    counts the code points in words, `n_symbols` the characters `#*$%&|<>`, `n_dup_lines` the lines that duplicate an
    earlier one, and `n_repeat_words` the words covered by any 8-gram that occurs more than once in the text.

    Null or blank text has all-zero counts and fails as too short. Each row, including duplicates, is evaluated
    independently in time roughly linear in its length. Output columns overwrite existing columns with the same names.
    Empty input returns an empty result.
    """
    # A generator keeps the optimizer from inlining the whole expression into every downstream field reference.
    assessed = repartition_if_small(docs).select(
        row_as_struct(), inline(array(_evaluate_rules(rules, stop_words)))
    )
    return unpack_row_struct(
        assessed.withColumn("kept", size("failed_rules") == 0),
        *COUNT_COLUMNS,
        "failed_rules",
        "kept",
    )


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass every rule, unchanged. See `assess_quality`."""
    return repartition_if_small(docs).filter(
        size(_evaluate_rules(rules, stop_words)["failed_rules"]) == 0
    )


def _evaluate_rules(
    rules: Sequence[QualityRule], stop_words: Collection[str]
) -> Column:
    """Return a struct with the counts for `text` and its `failed_rules`."""

    def with_failed_rules(counts: Column) -> Column:
        failed_names = array(
            *(when(rule.fails(counts), rule.name) for rule in rules)
        ).cast("array<string>")
        return counts.withField("failed_rules", array_compact(failed_names))

    text = coalesce("text", lit(""))
    tokenized = struct(
        array_remove(split(text, r"[\x20\x09-\x0D]"), "").alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    return let(
        let(
            tokenized,
            lambda x: _compute_text_counts(text, x["words"], x["lines"], stop_words),
        ),
        with_failed_rules,
    )


def _compute_text_counts(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    def count_matching(items: Column, predicate: Callable[[Column], Column]) -> Column:
        return size(F.filter(items, predicate))

    stop_word_variants = sorted(
        {
            form
            for word in stop_words
            for form in (word, word.capitalize(), word.upper())
        }
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": when(
            size(words) > REPEAT_WINDOW,
            let(_sliding_word_windows(words), _count_words_in_repeats),
        ).otherwise(0),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_stop_words": count_matching(
            words, lambda word: word.isin(stop_word_variants)
        ),
        "n_lines": size(lines),
        "n_bullet_lines": count_matching(
            lines, lambda line: line.rlike(r"^\s*[-*•‣◦]\s")
        ),
        "n_ellipsis_lines": count_matching(
            lines, lambda line: line.endswith("...") | line.endswith("…")
        ),
    }
    return struct(*(counts[name].cast("long").alias(name) for name in COUNT_COLUMNS))


def _sliding_word_windows(words: Column) -> Column:
    starts = sequence(lit(1), size(words) - (REPEAT_WINDOW - 1))
    return transform(
        starts, lambda start: array_join(F.slice(words, start, REPEAT_WINDOW), " ")
    )


def _count_words_in_repeats(windows: Column) -> Column:
    """Count the words covered by repeated windows. Sorting makes duplicates adjacent; most texts skip the sort."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                get(sorted_windows, i - 1)["window"],
                get(sorted_windows, i + 1)["window"],
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    indexed = transform(
        windows, lambda window, i: struct(window.alias("window"), i.alias("start"))
    )
    all_distinct = size(array_distinct(windows)) == size(windows)
    return when(all_distinct, 0).otherwise(
        let(let(sort_array(indexed), find_duplicate_starts), count_covered_words)
    )
