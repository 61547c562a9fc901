"""Address rules on hand-worked addresses, and the reputation of hosts."""

from __future__ import annotations

from pairscore.llm import url_reputation


def _judged(spark, urls, **options) -> dict:
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "'x' AS host", "1 AS share")
    return {urls[r.page_id]: r for r in url_reputation.judge(rows, **options).collect()}


def test_addresses_and_rules(spark):
    expected = {
        "http://A.Example.ORG/en/?q=/es/": ("a.example.org", "/en/", "org/", "allow"),
        "https://example.org/es/1#top": ("example.org", "/es/1", "example.org/es/", "block"),
        "https://m.example.org/en/17": ("m.example.org", "/en/17", "example.org/en/1", "block"),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://x.com/fr": ("x.com", "/fr", None, "allow"),
        "http://x.com/de/a://b/c": ("x.com", "/de/a://b/c", "com/de/", "block"),
        "http://É.net?a": ("É.net", "", None, "allow"),
        "x.com/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    found = _judged(spark, list(expected))
    assert {url: (r.host, r.path, r.rule, r.verdict) for url, r in found.items()} == expected
    assert _judged(spark, []) == {}


def test_hosts_answer_for_their_labelled_pages(spark):
    rules = {"test/bad/": "block", "test/good/": "allow"}
    urls = [f"http://{host}.{domain}.test/{'bad' if k < bad else 'good'}/{k}" for domain, host, n, bad in [
        ("spam", "a", 60, 60), ("spam", "b", 60, 58), ("news", "a", 60, 0), ("news", "b", 60, 2), ("blog", "a", 2, 2),
    ] for k in range(n)]
    asked = ["http://a.spam.test/", "http://u@b.spam.test:80/", "http://a.news.test/", "http://a.blog.test/", "http://other.net/"]
    found = _judged(spark, urls + asked, rules=rules)
    assert [found[url].verdict for url in asked] == ["block", "block", "allow", "allow", "allow"]
    shares = [found[url].share for url in asked]
    assert shares[0] > shares[1] > shares[3] > shares[4] > shares[2]
