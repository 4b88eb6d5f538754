"""Tests for URL filtering. All hosts and rules are synthetic."""

import random

import pytest

from starmart.llm import queries, url_filter
from tests.compare import assert_matches_sql, assert_rows, create_df, get_physical_plan

_RULES_SCHEMA = "host string, path string, verdict string"


def _classify_urls(spark, rules, urls, default="allow", **options):
    index = url_filter.compile_rules(create_df(spark, _RULES_SCHEMA, rules), **options)
    pages = create_df(spark, "url string", list(zip(urls)))
    return url_filter.apply_url_rules(pages, index, default).select(
        "url", "rule", "verdict"
    )


def test_verdicts_match_reference_sql(spark, corpus_dir):
    verdicts_df = queries.url_verdicts(spark, corpus_dir)
    assert_matches_sql(verdicts_df, queries.read_query_sql("url_verdicts"), corpus_dir)
    assert "Exchange" not in get_physical_plan(
        verdicts_df
    ) and "html" not in get_physical_plan(verdicts_df)


@pytest.mark.parametrize("digest_bits", [4, 64])
def test_rule_matching_handles_hash_collisions_and_ties(
    spark, many_slices, digest_bits
):
    rng = random.Random(1)

    def generate_host_and_path():
        labels = rng.choices(["a", "b", "ab", "é"], k=rng.randint(1, 4))
        return ".".join(labels), "/" + "".join(rng.choices("xé/", k=rng.randint(0, 5)))

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(700)
    ]
    expected = []
    for host, path in (generate_host_and_path() for _ in range(700)):
        matches = [
            (len(domain + prefix), verdict, len(domain), domain + prefix)
            for domain, prefix, verdict in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        _, verdict, _, rule = max(matches, default=(0, "allow", 0, None))
        expected.append((f"http://{host}{path}", rule, verdict))
    urls = [url for url, _, _ in expected]
    assert_rows(_classify_urls(spark, rules, urls, digest_bits=digest_bits), expected)


def test_rule_without_path_matches_entire_domain(spark):
    expected = [
        ("ftp://Good.example", "good.example", "allow"),
        ("http://www.good.example/a", "good.example", "allow"),
        ("http://nogood.example/", None, "block"),
        (None, None, "block"),
    ]
    urls = [url for url, _, _ in expected]
    assert_rows(
        _classify_urls(spark, [("GOOD.example", None, "allow")], urls, "block"),
        expected,
    )


@pytest.mark.parametrize(
    "rule",
    [
        (None, "/", "block"),
        ("a", "b", "block"),
        ("a", "/", None),
        ("a/b", "/", "allow"),
    ],
)
def test_rejects_invalid_rule(spark, rule):
    with pytest.raises(ValueError, match="no valid host"):
        _classify_urls(spark, [("a", "/", "allow"), rule], [])


def test_rejects_index_exceeding_max_bytes(spark):
    with pytest.raises(ValueError, match="max_bytes"):
        _classify_urls(spark, [("a", "/", "allow")], [], max_bytes=10)
