"""Tests for site rules on handwritten cases and mined rules against brute-force counts. All URLs are synthetic."""

from __future__ import annotations

import itertools
import random
import re

import duckdb
import pytest

from tapledger.llm.queries import SITE_RULE_VERDICTS_SQL, SITE_RULES, url_verdicts
from tapledger.llm.url_filter import classify_urls, mine_block_rules
from tests.llm.corpus import generate_words, sorted_rows, table

LABELS = "url string, blocked boolean"
SITES = "host string, path string, verdict string"


@pytest.fixture(scope="module")
def labelled():
    rng = random.Random(5)
    rows = []
    for i in range(300):
        host_words = rng.sample(["free", "win", "news", "casino"], 2)
        path = rng.choice(["prize", "blog", "shop"])
        should_block = "casino" in host_words or (
            "free" in host_words and path == "prize"
        )
        rows.append(
            (
                f"http://{'-'.join(host_words)}.test/{path}/{i}",
                should_block != (rng.random() < 0.02),
            )
        )
    return rows


@pytest.fixture(scope="module")
def mined(spark, labelled):
    return mine_block_rules(
        table(
            spark,
            [*labelled, *labelled[:50], (None, True), ("http://x.test", None)],
            LABELS,
        )
    )


def test_mined_rules_are_minimal_high_confidence_itemsets(labelled, mined):
    labels_by_itemset: dict[frozenset, list[bool]] = {}
    for url, blocked in labelled:
        *host_words, path = re.findall("[a-z]+", url)[1:]
        tokens = [*(f"host:{word}" for word in host_words), f"path:{path}"]
        for size in range(1, 5):
            for combination in itertools.combinations(tokens, size):
                labels_by_itemset.setdefault(frozenset(combination), []).append(blocked)
    strong_rules = {
        itemset: labels
        for itemset, labels in labels_by_itemset.items()
        if sum(labels) >= max(3, 0.9 * len(labels))
    }
    expected = {
        itemset: (sum(labels), sum(labels) / len(labels))
        for itemset, labels in strong_rules.items()
        if not any(other < itemset for other in strong_rules)
    }
    assert {
        frozenset(rule.tokens): (rule.support, rule.confidence)
        for rule in mined.collect()
    } == expected
    assert frozenset(["host:free", "path:prize"]) in expected


def test_classifies_urls_with_site_and_mined_rules(spark, mined):
    cases = {
        "https://WWW.Example.COM/en/a?b#c": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "https://m.example.com/en/": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "https://example.com?/en/": ("example.com", "", None, "allow"),
        "x://net/fr/\nhttp://a.com/": (
            "net",
            "/fr/\nhttp://a.com/",
            "net/fr/",
            "block",
        ),
        "http://É.net:80/es/": ("É.net:80", "/es/", None, "allow"),
        "http://casino.com/": ("casino.com", "/", "com/", "allow"),
        "http://casino.org/": ("casino.org", "/", None, "block"),
        "http://free.org/shop": ("free.org", "/shop", None, "allow"),
        "http://free.org/"
        + "ab/" * 50_000
        + "prize": ("free.org", "/" + "ab/" * 50_000 + "prize", None, "block"),
        "http://tie.org/": ("tie.org", "/", "tie.org/", "block"),
        "casino.org/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    site_rules = [
        *SITE_RULES,
        ("tie.org", "/", "allow"),
        ("TIE.org", "/", "block"),
        (None, "/", "block"),
    ]
    pages_df = table(
        spark,
        [(None, url, 1, 2) for url in cases] * 2,
        "page_id bigint, url string, host int, key int",
    )
    classified_rows = classify_urls(
        pages_df, table(spark, site_rules, SITES), mined
    ).collect()
    assert len(classified_rows) == len(cases)
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in classified_rows
    } == cases


def test_long_shared_path_avoids_combinatorial_explosion(spark):
    path = "/".join(generate_words(1, 60))
    rows = [
        (f"http://{host}.test/{path}/{i}", host == "bad")
        for host in ("bad", "good")
        for i in range(5)
    ]
    rules_df = mine_block_rules(table(spark, rows, LABELS), basket_size=6)
    assert [rule.tokens for rule in rules_df.collect()] == [["host:bad"]]


def test_mined_rules_are_independent_of_basket_size(spark, labelled, mined):
    rules_df = mine_block_rules(table(spark, labelled, LABELS), basket_size=1)
    assert sorted_rows(rules_df.collect()) == sorted_rows(mined.collect())


def test_finds_rule_among_least_informative_tokens_of_long_urls(spark):
    filler = "/".join(generate_words(2, 20))
    rows = [(f"http://a.b/{filler}/free/prize/now/{i}", True) for i in range(5)]
    for pair in ("free/prize", "free/now", "prize/now"):
        rows += [
            (f"http://a.b/{filler}/{pair}", False),
            *((f"http://a.b/{pair}/{i}", False) for i in range(9)),
        ]
    rules_df = mine_block_rules(table(spark, rows, LABELS)).select(
        "tokens", "support", "confidence"
    )
    assert sorted_rows(rules_df.collect()) == [
        (["path:free", "path:now", "path:prize"], 5, 1.0)
    ]


def test_handles_empty_input(spark):
    rules_df = mine_block_rules(table(spark, [], LABELS))
    site_rules_df = table(spark, [], SITES)
    pages_df = table(spark, [(1, "http://a.b/")], "page_id bigint, url string")
    assert [
        row.verdict
        for row in classify_urls(pages_df, site_rules_df, rules_df).collect()
    ] == ["allow"]
    assert classify_urls(pages_df.limit(0), site_rules_df, rules_df).collect() == []


def test_full_crawl_matches_reference_query(spark, large_data):
    connection = duckdb.connect()
    connection.read_parquet(f"{large_data}/pages.parquet").create_view("pages")
    rows = url_verdicts(spark, large_data).collect()
    site_rule_verdicts = [
        (row.page_id, row.host, row.path, row.rule, row.rule and row.verdict)
        for row in rows
    ]
    assert sorted_rows(site_rule_verdicts) == sorted_rows(
        connection.sql(SITE_RULE_VERDICTS_SQL).fetchall()
    )
    assert all(
        (row.verdict == "block") == ("-" in row.host)
        for row in rows
        if row.rule is None
    )
