"""Url rules, and verdicts that follow links between hosts."""

from __future__ import annotations

from rankwise.llm.url_filter import EXAMPLE_RULES, Rule, filter_urls, host_links, propagate


def test_rules_fit_hosts_subdomains_and_paths(spark):
    cases = [("https://a.example.NET/en/1", "a.example.net", "/en/1", "example.net/en/", "allow"),
             ("http://example.net/EN/1?x=/en/", "example.net", "/EN/1", "net/", "block"),
             ("http://net/", "net", "/", "net/", "block"), ("http://planet/", "planet", "/", None, "allow"),
             ("http://example.com/de/x#top", "example.com", "/de/x", "example.com/de/", "block"),
             ("http://notexample.org/fr/", "notexample.org", "/fr/", "org/fr/", "allow"),
             ("x://B.de?q=://c", "b.de", "", None, "allow"), ("x://b.de#a/b", "b.de", "", None, "allow"),
             ("no scheme.net/", "", "", None, "allow"), (None, "", "", None, "allow"), ("", "", "", None, "allow"), ("://", "", "", None, "allow")]
    pages = spark.createDataFrame([(i, c[0], None, "own") for i, c in enumerate(cases)], "page_id long, url string, html string, rule string")
    rows = filter_urls(pages, EXAMPLE_RULES).orderBy("page_id").collect()
    assert [(r.url, r.host, r.path, r.rule, r.verdict) for r in rows] == cases
    assert filter_urls(pages.limit(0), EXAMPLE_RULES).count() == 0


def test_standing_follows_links(spark):
    link = '<a HREF="https://{}/x">'.format
    pages = spark.createDataFrame([
        ("http://good.a/", link("friend.b")), ("http://bad.c/", ""), ("http://fan.d/", link("Bad.C") + link("bad.c")),
        ("http://friend.b/", ""), ("http://alone.e/", "<a href=/x>")], "url string, html string")
    verdicts = {r.host: r.verdict for r in filter_urls(pages, [Rule("allow", "good.a"), Rule("block", "bad.c")]).collect()}
    assert verdicts == {"good.a": "allow", "bad.c": "block", "fan.d": "block", "friend.b": "allow", "alone.e": "allow"}


def test_clean_pages_beside_blocked_ones_stay_allowed(spark):
    urls = ["http://a.example.com/de/1", "http://a.example.com/1", "http://a.example.com/2", "http://b.example.com/", "http://other.com/",
            "http://c.example.com/de/1", "http://c.example.com/de/2", "http://c.example.com/1", "http://d.example.com/de/1", "http://d.example.com/1"]
    pages = spark.createDataFrame([(u, "<a href=/x>") for u in urls], "url string, html string")
    blocked = {r.url for r in filter_urls(pages, [Rule("block", "example.com", "/de/")]).collect() if r.verdict == "block"}
    assert blocked == {u for u in urls if "/de/" in u} | {"http://c.example.com/1"}


def test_ranks_match_power_iteration(spark):
    edges = [("a", "b", 1), ("a", "c", 3), ("b", "c", 1), ("c", "a", 2)]
    seeds = spark.createDataFrame([("a", 1, 0), ("b", 1, 0), ("c", 0, 5)], "host string, trusted long, blocked long")
    rows = {r.host: r.trust for r in propagate(spark.createDataFrame(edges, "source string, target string, links long"), seeds).collect()}
    rank = start = {"a": 0.5, "b": 0.5, "c": 0.0}
    for _ in range(300):
        rank = {h: 0.15 * start[h] + 0.85 * sum(rank[s] * n / sum(m for x, _, m in edges if x == s) for s, t, n in edges if t == h) for h in rank}
    assert all(abs(rows[h] - rank[h]) < 1e-9 for h in rank)


def test_hosts_link_with_their_parent_domains(spark):
    pages = spark.createDataFrame([("http://x.y.z/", None)], "url string, html string")
    assert {(r.source, r.target) for r in host_links(pages).collect()} == {("x.y.z", "y.z"), ("y.z", "z"), ("y.z", "x.y.z"), ("z", "y.z")}
