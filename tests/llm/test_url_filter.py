"""URL verdicts against a plain search through the rules."""

from __future__ import annotations

import random

from ledgerloom.llm.url_filter import filter_urls

ALLOW, BLOCK = ["org/", "com/fr/"], ["example.org/es/", "example.org/en/1", "com/de/"]


def expected(url: str | None) -> tuple:
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    end = min(rest.find(c) if c in rest else len(rest) for c in "/?#")
    host, path = rest[:end].lower(), rest[end:].split("?")[0].split("#")[0]
    fits = [rule for rule in ALLOW + BLOCK for name, start in [(rule[:rule.index("/")], rule[rule.index("/"):])]
            if path.startswith(start) and (host == name or host.endswith("." + name))]
    best = max(fits, key=len, default=None)
    return host, path, best, "block" if best in BLOCK else "allow"


def test_verdicts_equal_a_plain_search(spark):
    rng = random.Random(4)
    urls = [None, "", "no scheme", "http://", "http://ORG", "http://org/", "x://a://org/", "http://notorg/es/"]
    urls += [f"https://{rng.choice(['', 'www.', 'A.b.'])}{rng.choice(['example.org', 'x.com', 'badexample.org', 'com'])}"
             f"{rng.choice(['', '/', '/es/', '/es', '/en/12', '/fr/1', '/de/'])}{rng.choice(['', '?q=/es/', '#a'])}"
             for _ in range(200)]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = filter_urls(pages, ALLOW, BLOCK).collect()
    assert len(got) == len(urls)
    for r in got:
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == expected(r["url"]), r["url"]
    assert filter_urls(pages.limit(0), ALLOW, BLOCK).count() == 0
