"""Tests for URL rules and host reputation. The URLs and pages are synthetic."""

import re
from collections import Counter

import numpy as np
from pyspark.sql.functions import col

from cellmeter.llm import queries, url_filter, web
from tests.compare import rows
from tests.llm.corpus import row_counts, read_columns

PAGE_SCHEMA = "page_id long, url string, bad boolean"

EDGE_CASE_URLS = {
    None: ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    "example.org/es/1": ("", "", None, "allow"),
    "http://example.org": ("example.org", "", None, "allow"),
    "http://org/": ("org", "/", "org/", "allow"),
    "HTTP://Ä.Example.ORG/es/?/x#y": (
        "Ä.example.org",
        "/es/",
        "example.org/es/",
        "block",
    ),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://counterexample.org/es/": ("counterexample.org", "/es/", "org/", "allow"),
    "http://example.org/en/19#": ("example.org", "/en/19", "example.org/en/1", "block"),
    "x://a.com?next=http://b.com/de/": ("a.com", "", None, "allow"),
    "://a.com/de/\n://b": ("a.com", "/de/\n://b", "com/de/", "block"),
    "http://a.com/fr/"
    + "x" * 100_000: ("a.com", "/fr/" + "x" * 100_000, "com/fr/", "allow"),
}


def test_longest_matching_rule_determines_verdict(spark, sample_dir):
    expected = {}
    for page_id, url in read_columns(sample_dir, "pages", "page_id", "url"):
        host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
        matching_rules = [
            rule
            for rule in queries.URL_RULES
            if f".{host.lower()}".endswith(f".{rule.host}")
            and path.startswith(rule.path)
        ]
        longest_match = max(
            matching_rules, key=lambda rule: len(rule.name), default=None
        )
        expected[page_id] = host.lower(), path, longest_match
    actual = rows(queries.url_verdicts(spark, sample_dir))
    assert len(actual) == len(expected)
    for page_id, host, path, rule_name, verdict, *_ in actual:
        *url_parts, rule = expected[page_id]
        assert [host, path, rule_name] == [*url_parts, rule and rule.name]
        assert verdict == (rule.verdict if rule else "allow")


def test_edge_case_urls_without_labels(table):
    pages_df = table(PAGE_SCHEMA, [(None, url, None) for url in EDGE_CASE_URLS] * 2)
    actual_df = url_filter.classify_urls(pages_df, queries.URL_RULES)
    assert row_counts(actual_df, "host", "path", "rule", "verdict") == Counter(
        [*EDGE_CASE_URLS.values()] * 2
    )


def test_host_reputation_is_smoothed_towards_domain_prior(table):
    label_counts = {f"h{n}.site{n // 4}.net": (n % 4, 20) for n in range(200)}
    label_counts |= {f"h{n}.spam.net": (19, 1) for n in range(6)}
    label_counts |= {"hacked.site0.net": (150, 0), "unlucky.site1.net": (1, 0)}
    label_counts |= {"lucky.spam.net": (0, 1)}
    label_counts |= {
        "new.spam.net": (0, 0),
        "new.site2.net": (0, 0),
        "unknown.example": (0, 0),
    }
    pages = [
        (0, f"http://{host}/", label)
        for host, (bad_count, good_count) in label_counts.items()
        for label in [True] * bad_count + [False] * good_count + [None]
    ]
    allow_rule = url_filter.UrlRule("allow", "h0.spam.net")
    classified_df = url_filter.classify_urls(table(PAGE_SCHEMA, pages), [allow_rule])
    actual = {
        host: rest
        for host, *rest in rows(classified_df.select("host", "verdict", "bad_rate"))
    }
    blocked_hosts = {
        host for host, (verdict, _) in actual.items() if verdict == "block"
    }
    spam_hosts = {host for host in label_counts if host.endswith(".spam.net")}
    assert blocked_hosts == spam_hosts - {allow_rule.host} | {"hacked.site0.net"}
    assert (
        actual["new.site2.net"][1]
        < actual["unlucky.site1.net"][1]
        < actual["lucky.spam.net"][1]
    )


def test_beta_lower_bound_approximates_true_quantile(spark):
    shapes = [(a, b) for a in (1.0, 2.5, 30.0, 900.0) for b in (1.0, 4.0, 200.0)]
    bound = url_filter.beta_lower_bound(col("a"), col("b"), 0.95)
    for a, b, actual in rows(
        spark.createDataFrame(shapes, ["a", "b"]).withColumn("bound", bound)
    ):
        samples = np.random.default_rng(0).beta(a, b, 200_000)
        assert 0.945 < (samples > actual).mean() < (0.965 if a == 1 else 0.955)


def test_extracts_registered_domain_and_public_suffix(table):
    expected = {
        "www.shop.example.co.uk": ("example.co.uk", "co.uk"),
        "user@blog.example.org.:8080": ("example.org", "org"),
        "192.0.2.7:80": ("192.0.2.7", "192.0.2.7"),
        "": ("", ""),
    }
    host = col("host")
    domains_df = table("host string", list(zip(expected))).select(
        host,
        web.extract_registered_domain(host).alias("domain"),
        web.extract_public_suffix(host).alias("suffix"),
    )
    assert {
        name: (domain, suffix) for name, domain, suffix in rows(domains_df)
    } == expected


def test_junk_label_counts_only_symbols_in_visible_text(table):
    expected = {
        '<script>$$$ = "</p>" | {};</script><p>Plain prose, café.</p><!-- ### -->': False,
        "<p>win$$$ now!!! | here ***</p>": True,
        "<style>" + "<style>$" * 50_000: None,
        None: None,
    }
    pages_df = table("html string", list(zip(expected)))
    assert (
        dict(rows(pages_df.select("html", url_filter.junk_label(col("html")))))
        == expected
    )


def test_empty_input(table):
    assert url_filter.classify_urls(table(PAGE_SCHEMA, [], files=1)).isEmpty()
