"""Tests for URL filter rules and their propagation to aliases. All URLs are synthetic."""

import random
from urllib.parse import urljoin

from pyspark.sql import functions as F

from tests.llm.corpus import with_conflicting_columns, column, collect_records
from tillhouse.llm import queries
from tillhouse.llm.components import connected_components
from tillhouse.llm.url_filter import classify_urls, create_rule_table
from tillhouse.llm.urls import normalize_url, resolve_url
from tillhouse.sources.scratch import Scratch

BLOCKED = "https://example.com/de/1"
ALLOWED = "https://example.com/fr/1"


def make_canonical_html(url: str) -> str:
    return f'<head><link href="{url}" rel="canonical"></head>'


def refresh(url: str) -> str:
    return f"<META HTTP-EQUIV=Refresh CONTENT=\"0; URL='{url}'\">"


def run_url_filter(
    spark, pages: list[tuple], redirects_df=None, rules=queries.URL_RULES
) -> list[dict]:
    rows = [(page_id, *page) for page_id, page in enumerate(pages)]
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    pages_df = with_conflicting_columns(
        pages_df, "host", "rule", "verdict", "class", "targets"
    )
    return collect_records(
        classify_urls(pages_df, create_rule_table(spark, rules), redirects_df)
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "https://A.Example.ORG/es/x?q#f",
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/17",
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/en/27", "example.org", "/en/27", "org/", "allow"),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("ftp://com/de/a://b", "com", "/de/a://b", "com/de/", "block"),
        ("http://Ä.telecom/de/", "Ä.telecom", "/de/", None, "allow"),
        (
            f"http://{'a.' * 9_000}com/fr/",
            f"{'a.' * 9_000}com",
            "/fr/",
            "com/fr/",
            "allow",
        ),
        *[("example.org/es/", "", "", None, "allow")] * 2,
        *[("", "", "", None, "allow"), (None, "", "", None, "allow")],
    ]
    actual = run_url_filter(spark, [(url, None) for url, *_ in cases])
    assert [tuple(row.values())[1:6] for row in actual] == cases


def test_blocks_propagate_to_aliases_unless_group_is_explicitly_allowed(
    spark, stored_plans
):
    cases = [
        ("http://a.test/1", make_canonical_html("2"), "block"),
        (
            "https://www.a.test/2/?utm_source=x#top",
            refresh("//b.test/?x=1&amp;y=2"),
            "block",
        ),
        ("http://b.test/index.html?y=2&x=1", "", "block"),
        ("http://a.test/1?page=2", "<p>" * 100_000, "allow"),
        (
            "http://c.test/",
            f"<!-- {make_canonical_html(BLOCKED)} --><script>{refresh(BLOCKED)}",
            "allow",
        ),
        ("http://c.test/css", f'<link rel="stylesheet" href="{BLOCKED}">', "allow"),
        ("http://d.test/loop", make_canonical_html("/loop"), "allow"),
        ("https://example.com/de/2", make_canonical_html(ALLOWED), "block"),
        (ALLOWED, None, "allow"),
        ("http://e.test/", make_canonical_html("https://example.com/de/2"), "allow"),
        ("https://example.com/de/3", refresh("http://f.test/new"), "block"),
        ("http://f.test/new", None, "block"),
        (None, make_canonical_html(BLOCKED), "allow"),
    ]
    redirect_rows = [
        ("http://b.test?x=1&y=2", BLOCKED),
        (None, BLOCKED),
        ("http://c.test/", None),
    ]
    redirects_df = spark.createDataFrame(redirect_rows, "url string, location string")
    actual = run_url_filter(spark, [case[:2] for case in cases], redirects_df)
    assert [row["verdict"] for row in actual] == [verdict for *_, verdict in cases]
    assert [row["alias_of"] for row in actual[:4]] == [BLOCKED] * 3 + [None]
    assert not [
        plan for plan in stored_plans if "Python" in plan or "NestedLoop" in plan
    ]


def test_ties_resolve_to_allow_and_empty_inputs_are_handled(spark):
    rules = [
        ("block", "a.test/"),
        ("allow", "a.test/"),
        ("block", None),
        (None, "a.test/x"),
    ]
    assert (
        run_url_filter(spark, [("http://a.test/x", "")], rules=rules)[0]["verdict"]
        == "allow"
    )
    assert run_url_filter(spark, [(BLOCKED, "")], rules=[])[0]["verdict"] == "allow"
    assert run_url_filter(spark, []) == []


def test_resolve_url_matches_urljoin(spark):
    links = [
        "g",
        "./g",
        "../g",
        "../../../g",
        "/g",
        "//h/g",
        "?y",
        "#s",
        "..",
        "g/.",
        "http://x/",
    ]
    pairs = [
        (base, link) for base in ("http://a/b/c/d?q", "https://a") for link in links
    ]
    df = spark.createDataFrame(
        [(n, *pair) for n, pair in enumerate(pairs)], ["n", "base", "link"]
    )
    actual = column(
        df.withColumn("url", resolve_url(F.col("base"), F.col("link"))), "url"
    )
    assert actual == [urljoin(*pair) for pair in pairs]


def test_normalize_url_returns_canonical_form(spark):
    urls = [
        "http://me@WWW.A.test.:80/x/?b=1&gclid=9&a=2",
        "https://m.test:8080/X",
        "nothing",
    ]
    df = spark.createDataFrame(list(enumerate(urls)), ["n", "url"])
    actual = column(df.withColumn("address", normalize_url(F.col("url"))), "address")
    assert actual == ["a.test/x?a=2&b=1", "m.test:8080/X?", None]


def test_connected_components_on_chain_star_and_random_graphs(spark, stored_plans):
    rng = random.Random(0)
    edges = [(n, n + 1) for n in range(500)] + [(1_000, n) for n in range(1_001, 1_400)]
    edges += [
        (rng.randrange(2_000, 2_600), rng.randrange(2_000, 2_600)) for _ in range(350)
    ]
    components = {}
    for a, b in (edge for edge in edges if edge[0] != edge[1]):
        merged = components.get(a, frozenset([a])) | components.get(b, frozenset([b]))
        components.update(dict.fromkeys(merged, merged))
    with Scratch(spark) as scratch:
        edges_df = spark.createDataFrame(
            [*edges, (9, None), (5_000, 5_000)], "a long, b long"
        )
        labels_df = connected_components(edges_df, scratch)
        result_df = labels_df.groupBy("component").agg(F.collect_list("node"))
        assert {frozenset(nodes) for _, nodes in result_df.collect()} == set(
            components.values()
        )
    assert len(stored_plans) < 45


def test_sample_pages_get_verdict_of_longest_matching_rule(spark, folder):
    verdict_by_rule = {rule: verdict for verdict, rule in queries.URL_RULES}
    actual = collect_records(queries.url_verdicts(spark, folder))
    assert len(actual) == queries.read_table(spark, folder, "pages").count()
    for row in actual:
        parsed_rules = ((rule, *rule.split("/", 1)) for rule in verdict_by_rule)
        matching_rules = [
            rule
            for rule, host, path in parsed_rules
            if f".{row['host']}".endswith(f".{host}")
            and row["path"].startswith(f"/{path}")
        ]
        assert row["rule"] == max(matching_rules, key=len, default=None)
        assert row["verdict"] == verdict_by_rule.get(row["rule"], "allow")
