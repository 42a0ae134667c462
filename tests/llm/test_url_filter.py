"""Tests for the Bloom filter cascade and the URL filter built on it. All URLs are synthetic."""

import random

from peerrank.llm.bloom_cascade import BloomCascade
from peerrank.llm.url_filter import classify_urls
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import get_physical_plan, with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string"
RULES_SCHEMA = "host string, path string, verdict string"


def test_cascade_eliminates_first_level_false_positives(spark):
    universe = spark.range(100_000).selectExpr("id", "'key' || id AS key")
    cascade = BloomCascade.build(universe.filter("id % 50 = 0"), universe)
    assert universe.filter(cascade.levels[0].may_contain("key")).count() > 2000
    assert len(cascade.levels) > 2
    assert universe.filter(f"({cascade.contains('key')}) != (id % 50 = 0)").isEmpty()
    assert 64 * sum(len(level.words) for level in cascade.levels) < 20 * 2000


def test_classify_urls_matches_brute_force(table):
    rng = random.Random(1)

    def generate_host_path():
        host = ".".join(rng.choices(["a", "b", "ab", "test"], k=rng.randint(1, 4)))
        return host, "".join(rng.choices(["/x", "/y", "/xy", "/"], k=rng.randint(0, 3)))

    rules = {generate_host_path(): rng.choice(["allow", "block"]) for _ in range(60)}
    host_paths = [generate_host_path() for _ in range(1500)]
    expected = []
    for n, (host, path) in enumerate(host_paths):
        matches = [
            (h, p)
            for h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        best_match = max(
            matches, key=lambda rule: (len("".join(rule)), len(rule[0])), default=None
        )
        expected.append(
            (
                n,
                host,
                path,
                best_match and "".join(best_match),
                rules.get(best_match, "allow"),
            )
        )

    urls = [
        (n, f"https://{host.upper()}{path}?to=/x#y")
        for n, (host, path) in enumerate(host_paths)
    ]
    rules_df = table(
        [(*rule, verdict) for rule, verdict in rules.items()], RULES_SCHEMA
    )
    classified_df = classify_urls(
        with_conflicting_columns(table(urls, PAGES_SCHEMA)), rules_df
    )
    assert collect_sorted_rows(classified_df) == expected
    assert not any(
        node in get_physical_plan(classified_df)
        for node in ("Join", "Exchange", "Python", "Arrow")
    )


def test_classify_urls_handles_url_and_rule_edge_cases(table):
    long_path = "/p" * 100_000
    urls = [None, "", "a.test/", "x://a.test", "x://a.test#/p"]
    urls += [f"x://É.A.test{long_path}", "x://b.test/p"]
    rules = [
        ("A.test", "p", "allow"),
        ("b.test", None, "allow"),
        ("b.test", "", "block"),
    ]
    rules += [(None, "/", "allow"), ("", "", "allow"), ("test", "", None)]
    pages_df = table(
        [*enumerate(urls), (None, urls[-1]), (None, urls[-1])], PAGES_SCHEMA
    )
    assert collect_sorted_rows(
        classify_urls(pages_df, table(rules, RULES_SCHEMA), default="block")
    ) == [
        *[(None, "b.test", "/p", "b.test", "block")] * 2,
        *[(n, "", "", None, "block") for n in range(3)],
        (3, "a.test", "", None, "block"),
        (4, "a.test", "", None, "block"),
        (5, "É.a.test", long_path, "a.test/p", "allow"),
        (6, "b.test", "/p", "b.test", "block"),
    ]


def test_classify_urls_handles_empty_rules_or_pages(table):
    classified_df = classify_urls(
        table([(1, "x://a.test/")], PAGES_SCHEMA), table([], RULES_SCHEMA)
    )
    assert collect_sorted_rows(classified_df) == [(1, "a.test", "/", None, "allow")]
    assert classify_urls(
        table([], PAGES_SCHEMA), table([("test", "/", "block")], RULES_SCHEMA)
    ).isEmpty()
