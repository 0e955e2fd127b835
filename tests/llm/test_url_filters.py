"""Tests for longest-match URL rules and their propagation through aliases. All URLs are fictitious."""

import re

import pytest

from starloom.llm import jobs
from starloom.llm.url_filters import parse_aliases, evaluate_urls, build_rule_table
from starloom.sources.tables import create_small_dataframe
from tests.helpers import assert_same_rows
from tests.llm.corpus import CONFLICTING_COLUMNS, lowercase_ascii, read_rows

PAGES_SCHEMA = "page_id long, url string, html string"


def _get_expected_rule_match(url: str | None) -> tuple:
    without_scheme = (url or "").partition("://")[2]
    host, slash, path = re.split("[?#]", without_scheme)[0].partition("/")
    host, path = lowercase_ascii(host), slash + path
    matching_rules = [
        rule
        for rule in jobs.URL_ALLOWLIST + jobs.URL_BLOCKLIST
        if f".{host}".endswith("." + rule.partition("/")[0])
        and path.startswith(rule[rule.index("/") :])
    ]
    rule = max(matching_rules, key=len, default=None)
    return host, path, rule, "block" if rule in jobs.URL_BLOCKLIST else "allow", None


def test_url_verdicts_match_brute_force(spark, small):
    expected = [
        (page_id, *_get_expected_rule_match(url))
        for page_id, url in read_rows(small, "pages", ["page_id", "url"])
    ]
    assert_same_rows(jobs.url_verdicts(spark, small), expected)


def test_edge_case_urls_match_brute_force_and_other_columns_pass_through(spark):
    urls = [
        None,
        None,
        "",
        "example.org/es/",
        "://",
        "HTTP://WWW.Example.ORG/es/x",
        "http://example.org/ES/",
    ]
    urls += [
        "http://example.org",
        "http://example.org?/es/",
        "http://org/",
        "http://notexample.org/es/#a",
        "a://xorg/",
    ]
    urls += [
        "http://example.org:80/es/",
        "http://É.com/de/\n?u=ftp://a.org/",
        f"http://{'a.' * 50_000}com/de/",
    ]
    rows = [
        *((page_id, url, None) for page_id, url in enumerate(urls)),
        (5, urls[5], None),
        (None, urls[5], ""),
    ]
    pages_df = create_small_dataframe(spark, rows, PAGES_SCHEMA).selectExpr(
        "*", *(f"7 AS `{name}`" for name in (*CONFLICTING_COLUMNS, "verdict"))
    )
    result_rows = evaluate_urls(
        pages_df, build_rule_table(spark, jobs.URL_ALLOWLIST, jobs.URL_BLOCKLIST)
    ).collect()
    actual = [
        (row.page_id, row.host, row.path, row.rule, row.verdict, row.alias_rule)
        for row in result_rows
    ]
    assert_same_rows(
        actual, [(page_id, *_get_expected_rule_match(url)) for page_id, url, _ in rows]
    )
    assert {row[name] for row in result_rows for name in CONFLICTING_COLUMNS} == {7}


def test_block_rules_propagate_to_aliases_unless_one_is_allowlisted(
    spark, no_broadcasts
):
    cases = {
        "http://mirror.test/a": (
            '<link href="https://SPAM.test/x#top" rel=canonical>',
            "block",
            "spam.test",
        ),
        "http://mirror.test/b/c": (
            '<meta http-equiv="Refresh" content="0; URL=../a">',
            "block",
            "spam.test",
        ),
        "http://hop0.test": ("", "block", "spam.test"),
        "http://mirror.test/a?other": ("", "allow", None),
        "http://quiet.test/": (
            '<!-- <link rel="canonical" href="http://spam.test/x"> -->',
            "allow",
            None,
        ),
        "http://torn.test/": (
            '<link rel="canonical" href="http://spam.test/y">',
            "allow",
            "spam.test/ok/",
        ),
        "http://spam.test/ok/1": ('<link rel="canonical" href="/y">', "allow", None),
        "http://spam.test/y": ("", "block", None),
        "http://tie.test/": ("", "allow", None),
    }
    redirects = [(f"https://hop{i}.test/", f"http://hop{i + 1}.test") for i in range(5)]
    redirects += [
        ("http://hop5.test/", "http://www.spam.test/"),
        (None, "http://spam.test/x"),
        ("http://quiet.test/", None),
    ]
    pages_df = create_small_dataframe(
        spark, [(0, url, html) for url, (html, _, _) in cases.items()], PAGES_SCHEMA
    )
    rules_df = build_rule_table(
        spark,
        allow=["spam.test/ok/", "tie.test"],
        block=["spam.test", "spam.test", "TIE.test"],
    )
    result_df = evaluate_urls(
        pages_df,
        rules_df,
        create_small_dataframe(spark, redirects, "url string, target string"),
    )
    assert_same_rows(
        result_df.select("url", "verdict", "alias_rule"),
        [(url, *case[1:]) for url, case in cases.items()],
    )


def test_empty_pages_and_rules_return_no_rows(spark):
    assert evaluate_urls(
        create_small_dataframe(spark, [], PAGES_SCHEMA), build_rule_table(spark)
    ).isEmpty()


@pytest.mark.parametrize(
    ("html", "aliases"),
    [
        (
            "<LINK REL='alternate canonical' HREF='?a=1&amp;b=2'>",
            ["http://a.test/b/c?a=1&b=2"],
        ),
        (
            '<base href="//cdn.test/x/"><link rel="canonical" href="y"/>',
            ["http://cdn.test/x/y"],
        ),
        ("<meta content=\"5;url='/next'\" http-equiv=refresh>", ["http://a.test/next"]),
        (
            '<meta http-equiv="refresh" content="30"><link rel="stylesheet" href="/canonical">',
            [],
        ),
        (
            '<script>"<link rel=canonical href=/x>"</script><link rel="canonical" href="http://[broken">',
            [],
        ),
        pytest.param("<!--<script <link " * 50_000, [], id="unclosed tags"),
    ],
)
def test_parses_aliases_from_html(html, aliases):
    assert parse_aliases("http://a.test/b/c", html) == aliases
