"""Match URLs against host and path rules, using equi-joins on digests instead of pattern matching."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    conv,
    count_if,
    explode,
    lit,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    substring_index,
    translate,
    unhex,
)

from quarterbook.llm.frames import unpack_row_struct, row_as_struct
from quarterbook.scaling.joins import lookup_join

VERDICTS = ("allow", "block")
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, *, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Add the `host` and `path` parsed from each row's `url`, the best matching `rule`, and the `verdict`.

    The host runs from the first `://` to `/`, `?`, `#` or the end, with A-Z lowercased. The path follows it, up to
    `?`, `#` or the end. `rules` has `host`, `path` and `verdict` (`allow` or `block`) columns and may be any size. A
    rule matches its host and all subdomains when its path is a prefix of the URL's. The longest rule takes precedence;
    ties prefer the longer host, then `block`. If no rule matches, `rule` is null and the verdict is `default`.

    Each URL is expanded into candidate host suffixes and path prefixes. Candidates are prefiltered with a semi-join
    on the first `prefix_bytes` of the rule digests, a far smaller table than the rules themselves. Only the remaining
    candidates are joined on the full digest.

    A null URL, or one without `://`, has an empty host and path and matches no rule. A null rule path is treated as
    empty, and a rule with a missing host or invalid verdict raises `ValueError`. Duplicate rows get the same verdict,
    output columns overwrite existing columns of the same name, and empty input produces empty output.
    """
    if default not in VERDICTS or not 1 <= prefix_bytes <= 7:
        raise ValueError("default must be allow or block, and prefix_bytes from 1 to 7")
    host, path = (
        regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    parsed_pages = pages.select(
        row_as_struct(), _ascii_lower(host).alias("host"), path.alias("path")
    )
    rules = rules.select(
        _ascii_lower(col("host")), coalesce("path", lit("")), "verdict"
    )
    rules = rules.toDF("rule_host", "rule_path", "verdict")

    prefix = conv(F.hex(substring("digest", 1, prefix_bytes)), 16, 10).cast("long")
    expressions = _expand_url_expressions(parsed_pages, rules).withColumn(
        "prefix", prefix
    )
    digests = rules.withColumn("digest", _digest(col("rule_host"), col("rule_path")))
    candidates = lookup_join(
        expressions,
        digests.select(prefix.alias("prefix")).distinct(),
        ["prefix"],
        "left_semi",
    )
    matches = lookup_join(candidates, digests.distinct(), ["digest"])

    rule = concat("rule_host", "rule_path").alias("rule")
    precedence = struct(
        F.length(rule).alias("length"),
        F.length("rule_host").alias("depth"),
        "verdict",
        rule,
    )
    best_matches = matches.groupBy("host", "path").agg(
        *(F.max(precedence)[name].alias(name) for name in ("rule", "verdict"))
    )
    joined = lookup_join(parsed_pages, best_matches, ["host", "path"], "left")
    return unpack_row_struct(
        joined.fillna({"verdict": default}), "host", "path", "rule", "verdict"
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _digest(host: Column, path: Column) -> Column:
    return unhex(sha2(concat_ws("?", host, path), 256))


def _expand_url_expressions(parsed_pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Return `host`, `path` and a `digest` per (host suffix, path prefix) pair, at the lengths used in `rules`."""
    is_valid = (col("rule_host") != "") & col("verdict").isin(*VERDICTS)
    label_counts, path_lengths, invalid_count = rules.agg(
        collect_set(size(split("rule_host", r"\."))),
        collect_set(F.length("rule_path")),
        count_if(~is_valid.eqNullSafe(True)),
    ).first()
    if invalid_count:
        raise ValueError(
            f"{invalid_count} rules lack a host or have a verdict other than allow and block"
        )

    def explode_substrings(sizes: list[int], substring_fn) -> Column:
        return explode(
            array_distinct(
                array(*map(substring_fn, sorted(sizes))).cast("array<string>")
            )
        )

    suffixes = explode_substrings(
        label_counts, lambda n_labels: substring_index("host", ".", -n_labels)
    )
    prefixes = explode_substrings(
        path_lengths, lambda length: substring("path", 1, length)
    )
    expanded = parsed_pages.select(
        "host", "path", suffixes.alias("host_suffix")
    ).withColumn("path_prefix", prefixes)
    return expanded.select(
        "host", "path", _digest(col("host_suffix"), col("path_prefix")).alias("digest")
    )
