import itertools
import random

import pytest
from pyspark.sql import functions as F

from claimsieve.llm import urls
from claimsieve.llm.queries import URL_RULES
from tests.comparison import get_physical_plan, collect_sorted_rows

PARAMETRIZE_TRIE_AND_JOIN = pytest.mark.parametrize(
    "limit", [urls.MAX_TRIE_CHARS, 0], ids=["trie", "join"]
)


def judge(spark, page_urls, rules=URL_RULES, **options):
    pages_df = spark.createDataFrame(
        list(enumerate(page_urls)), "page_id long, url string"
    )
    pages_df = pages_df.withColumns(
        {"host": F.lit(1), "rule": F.lit(2), "page": F.lit(3)}
    )
    return urls.apply_url_rules(
        pages_df, spark.createDataFrame(rules, urls.RULE_SCHEMA), **options
    )


@PARAMETRIZE_TRIE_AND_JOIN
def test_longest_matching_rule_takes_precedence(spark, limit):
    cases = {
        "https://A.Example.ORG/en/148?x=/": (
            "a.example.org",
            "/en/148",
            "example.org/en/1",
            "block",
        ),
        "https://example.org/en/2#1": ("example.org", "/en/2", "org/", "allow"),
        "https://example.org/es": ("example.org", "/es", "org/", "allow"),
        "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org?u=a://b.com/de/": ("example.org", "", None, "allow"),
        "http://É.com/DE/": ("É.com", "/DE/", None, "allow"),
        "x://com/de/\nrest": ("com", "/de/\nrest", "com/de/", "block"),
        "example.com/de/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    verdicts_df = judge(spark, [*cases] * 2, max_trie_chars=limit)
    actual = collect_sorted_rows(
        verdicts_df, "page_id", "host", "path", "rule", "verdict"
    )
    assert [row[1:] for row in actual] == [*cases.values()] * 2
    assert sorted(verdicts_df.columns) == [
        "host",
        "page",
        "page_id",
        "path",
        "rule",
        "url",
        "verdict",
    ]


@PARAMETRIZE_TRIE_AND_JOIN
def test_random_rules_match_brute_force(spark, limit):
    rng = random.Random(0)
    hosts = [
        ".".join(labels)
        for n in (1, 2, 3)
        for labels in itertools.product(["a", "ba"], repeat=n)
    ]
    paths = [
        "/" + "".join(chars)
        for n in range(5)
        for chars in itertools.product("x/", repeat=n)
    ]
    rules = [
        tuple(map(rng.choice, (hosts, ["", *paths], urls.VERDICTS))) for _ in range(60)
    ]
    expected = []
    for host, path in itertools.product(hosts, paths):
        matching_rules = [
            (len(domain + path_prefix), len(domain), verdict, domain + path_prefix)
            for domain, path_prefix, verdict in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
        ]
        expected.append(
            (
                f"s://{host}{path}",
                *max(matching_rules, default=(0, 0, "block", None))[2:],
            )
        )
    verdicts_df = judge(
        spark,
        [row[0] for row in expected],
        rules,
        default="block",
        max_trie_chars=limit,
    )
    assert collect_sorted_rows(verdicts_df, "url", "verdict", "rule") == sorted(
        expected
    )


def test_handles_empty_inputs_and_very_long_url(spark):
    assert judge(spark, []).count() == 0
    assert collect_sorted_rows(judge(spark, ["s://org/"], []), "rule", "verdict") == [
        (None, "allow")
    ]
    verdicts_df = judge(spark, ["s://" + "a." * 50_000 + "com/de/" + "x/" * 50_000])
    assert collect_sorted_rows(verdicts_df, "rule") == [("com/de/",)]
    assert "Exchange" not in get_physical_plan(verdicts_df)


@pytest.mark.parametrize("rule", [(None, "/", "allow"), ("org", "/", "maybe")])
def test_rejects_invalid_rules(spark, rule):
    with pytest.raises(ValueError, match="every rule"):
        judge(spark, [], [rule])
