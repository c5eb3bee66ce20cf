"""Test URL verdicts against brute-force matching of every rule to every URL. All URLs are synthetic."""

import random

import pytest

from quarterbook.llm.url_filter import apply_url_rules
from tests.support.comparing import assert_same_rows, get_query_plan, collect_rows

RULES_SCHEMA = "host string, path string, verdict string"


def expected_verdict(host: str, path: str, rules: list[tuple]) -> tuple:
    matching_rules = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
    ]
    best_match = max(
        matching_rules,
        key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2] == "block"),
        default=None,
    )
    return (
        (best_match[0] + best_match[1], best_match[2])
        if best_match
        else (None, "allow")
    )


@pytest.mark.parametrize("prefix_bytes", [1, 4])
def test_matches_many_rules_with_skewed_urls_and_prefix_collisions(
    spark, as_if_large, prefix_bytes
):
    rng = random.Random(0)

    def generate_address(max_parts: int) -> tuple[str, str]:
        host = ".".join(
            rng.choices(["a", "b", "ab", "c", "d"], k=rng.randint(2, max_parts))
        )
        return host, rng.choice(
            ["", *["/" + "".join(rng.choices("xy/é", k=rng.randrange(max_parts)))] * 9]
        )

    rules = [(*generate_address(3), rng.choice(["allow", "block"])) for _ in range(300)]
    addresses = [generate_address(5) for _ in range(1000)] + [rules[0][:2]] * 500
    pages_df = spark.createDataFrame(
        [(f"https://{host.upper()}{path}?q=/x",) for host, path in addresses],
        "url string",
    )
    verdicts_df = apply_url_rules(
        pages_df, spark.createDataFrame(rules, RULES_SCHEMA), prefix_bytes=prefix_bytes
    ).drop("url")
    assert_same_rows(
        collect_rows(verdicts_df),
        [(*address, *expected_verdict(*address, rules)) for address in addresses],
    )
    assert "NestedLoop" not in get_query_plan(
        verdicts_df
    ) and "Cartesian" not in get_query_plan(verdicts_df)


def test_handles_edge_case_rows_and_empty_input(spark):
    long_host = "a." * 50_000 + "net"
    long_path = "/x" * 200_000
    urls = [
        None,
        "",
        "example.net/",
        f"http://{long_host}{long_path}",
        "http://example.net",
        "http://example.net",
    ]
    pages_df = spark.createDataFrame(
        [(url, 1, 2, 3) for url in urls], "url string, digest int, row int, host int"
    )
    rules_df = spark.createDataFrame([("NET", None, "allow")], RULES_SCHEMA)
    expected = [("", "", None, "block")] * 3 + [(long_host, long_path, "net", "allow")]
    expected += [("example.net", "", "net", "allow")] * 2
    verdicts_df = apply_url_rules(pages_df, rules_df, default="block")
    assert_same_rows(
        collect_rows(verdicts_df),
        [(url, 1, 2, *fields) for url, fields in zip(urls, expected)],
    )
    assert {
        row.verdict for row in apply_url_rules(pages_df, rules_df.limit(0)).collect()
    } == {"allow"}
    assert apply_url_rules(pages_df.limit(0), rules_df).collect() == []


@pytest.mark.parametrize(
    "rule",
    [
        (None, "/", "block"),
        ("", "/", "block"),
        ("net", "/", "deny"),
        ("net", "/", None),
    ],
)
def test_rejects_invalid_rule(spark, rule):
    with pytest.raises(ValueError, match="1 rules"):
        apply_url_rules(
            spark.createDataFrame([], "url string"),
            spark.createDataFrame([rule], RULES_SCHEMA),
        )
