"""Tests for URL rules, alias link extraction and block propagation to aliases. All URLs are synthetic test data."""

from __future__ import annotations

from collections import Counter

from depotwatch.llm.queries import URL_RULES, url_verdicts
from depotwatch.llm.url_filters import (
    extract_alias_links,
    filter_urls,
    build_rule_table,
)
from tests.builders import make_df, rows
from tests.llm.corpus import (
    get_physical_plan,
    records,
    read_sample_rows,
    with_conflicting_columns,
)

LINK_SCHEMA = "url string, target string"


def run_url_filters(spark, urls, links=(), rules=None) -> list[dict]:
    pages = with_conflicting_columns(
        make_df(spark, "url string", [(url,) for url in urls])
    )
    return records(
        filter_urls(
            pages,
            rules or build_rule_table(spark, URL_RULES),
            make_df(spark, LINK_SCHEMA, links),
        )
    )


def test_longest_matching_rule_takes_precedence(spark):
    long_path = "/es/" + "x" * 200_000
    cases = {
        "https://a.com/x": ("a.com", "/x", "com/", "allow"),
        "https://a.com?x=/y": ("a.com", "", None, "allow"),
        "http://EXAMPLE.com/en/1?a#b": (
            "example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "http://example.com/EN/1": ("example.com", "/EN/1", "com/", "allow"),
        "http://example.com/en": ("example.com", "/en", "com/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://a.www.example.com/en/#top": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "x://É.net/fr/\nhttp://a.com/": (
            "É.net",
            "/fr/\nhttp://a.com/",
            "net/fr/",
            "block",
        ),
        f"://net{long_path}": ("net", long_path, "net/es/", "block"),
        "http://a.net:80/es/": ("a.net:80", "/es/", None, "allow"),
        "file:///es/": ("", "/es/", None, "allow"),
        "a.net/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    result = run_url_filters(spark, [*cases] * 2)
    actual = Counter(
        (row["url"], (row["host"], row["path"], row["rule"], row["verdict"]))
        for row in result
    )
    assert actual == Counter([*cases.items()] * 2)
    assert run_url_filters(spark, []) == []


def test_ties_resolve_to_allow_and_invalid_rules_are_ignored(spark):
    rule_rows = [
        ("block", "A.org", "/x"),
        ("allow", "a.org", "/x"),
        ("block", "b.org", None),
        ("block", "b.org", None),
    ]
    rule_rows += [("block", None, "/"), (None, "c.org", "/"), ("maybe", "c.org", "/")]
    rules = make_df(spark, "verdict string, host string, path string", rule_rows)
    result = run_url_filters(
        spark, ["http://a.org/x", "http://b.org", "http://c.org/"], rules=rules
    )
    assert {row["host"]: row["verdict"] for row in result} == {
        "a.org": "allow",
        "b.org": "block",
        "c.org": "allow",
    }


def test_blocks_propagate_to_aliases_unless_one_is_explicitly_allowed(spark):
    chain = [f"http://hop.org/{n}" for n in range(12)]
    spokes = [f"http://spoke.org/{n}" for n in range(200)]
    links = [
        *zip(chain, chain[1:], strict=False),
        (chain[-1], "http://uncrawled.net/fr/"),
        (chain[5], chain[0]),
    ]
    links += [(spoke, "http://hub.org/") for spoke in spokes] + [
        ("http://a.net/es/1", "http://hub.org/")
    ]
    links += [
        ("http://both.org/", "http://b.net/es/"),
        ("http://both.org/", "http://good.com/"),
    ]
    links += [("http://free.org/", "http://free.org/2")] * 2
    links += [(None, chain[0]), ("junk", chain[0]), (chain[0], chain[0])]
    expected = {url: ("block", "net/fr/") for url in [*chain, "https://HOP.org/3#part"]}
    expected |= {url: ("block", "net/es/") for url in spokes}
    expected |= {
        url: ("block", None) for url in ("http://a.net/es/1", "http://b.net/es/")
    }
    allowed_urls = (
        "http://both.org/",
        "http://good.com/",
        "http://free.org/",
        "http://hop.org/3?other",
        "junk",
        None,
    )
    expected |= {url: ("allow", None) for url in allowed_urls}
    assert {
        row["url"]: (row["verdict"], row["alias_rule"])
        for row in run_url_filters(spark, expected, links)
    } == expected


def test_extracts_canonical_and_meta_refresh_links_as_absolute_urls(spark):
    cases = {
        '<link rel="canonical" href="https://b.org/x?a=1&amp;b=2">': "https://b.org/x?a=1&b=2",
        "<LINK\nHREF='/top' REL='alternate Canonical'/>": "http://{}/top",
        "<link rel=canonical href=//c.org/y>": "http://c.org/y",
        '<link rel="canonical" href="../../../up/./z?q=../">': "http://{}/up/z?q=../",
        '<link rel="canonical" href="..">': "http://{}/d/",
        '<link rel="canonical" href="?page=1">': "http://{}/d/e/f?page=1",
        """<meta content="0; URL='next'" http-equiv="Refresh">""": "http://{}/d/e/next",
        '<meta http-equiv="refresh" content="30">': None,
        '<link rel="stylesheet" href="/s"><link data-rel="canonical" href="/s"><link rel="canonical">': None,
        '<!-- <link rel="canonical" href="/old"> --><script>"<link rel=canonical href=/js>"</script>': None,
        "<link <!--" * 50_000: None,
        "": None,
        None: None,
    }
    pages = [(f"http://s{n}.org/d/e/f?x#y", html) for n, html in enumerate(cases)]
    expected = [
        (pages[n][0], target.format(f"s{n}.org"))
        for n, target in enumerate(cases.values())
        if target
    ]
    assert rows(
        extract_alias_links(make_df(spark, "url string, html string", pages))
    ) == Counter(expected)


def test_query_classifies_all_sample_pages_without_python_udfs(spark, samples, capsys):
    result = url_verdicts(spark, str(samples / "sf0.01"))
    assert not [
        operator
        for operator in ("Python", "Arrow", "RDD", "NestedLoop")
        if operator in get_physical_plan(result, capsys)
    ]
    expected = {}
    for page in read_sample_rows(samples / "sf0.01", "pages"):
        host, _, path = page["url"].partition("://")[2].partition("/")
        matching_rules = [
            (len(rule), rule, verdict)
            for verdict, rule in URL_RULES
            if f".{host}".endswith("." + rule.partition("/")[0])
            and path.startswith(rule.partition("/")[2])
        ]
        expected[page["page_id"]] = max(matching_rules, default=(0, None, "allow"))[1:]
    assert {
        row["page_id"]: (row["rule"], row["verdict"]) for row in records(result)
    } == expected
