import random
from urllib.parse import urlsplit

import numpy as np

from factloom.llm import urls

RULES = [("com/", "allow"), ("a.com/x/", "block"), ("b.a.com/x/", "allow"), ("net/x/y/", "block"), ("org/", "block")]
PAGES = [
    (1, "http://A.com/x/1", "a.com/x/", "block"), (2, "https://b.a.com/x/", "b.a.com/x/", "allow"),
    (3, "https://c.b.A.com/x/y?z=/q/", "b.a.com/x/", "allow"), (4, "http://a.com/xx/", "com/", "allow"),
    (5, "http://a.com", None, "allow"), (6, "http://a.com?u=/x/", None, "allow"), (7, None, None, "allow"), (8, "", None, "allow"),
    (9, "a.com/x/", None, "allow"), (10, "ftp://q.net/x/y/z#http://a.com/x/", "net/x/y/", "block"), (11, "http://xcom/", None, "allow"),
    (12, "http:///x/", None, "allow"), (13, "http://ÄB.org/ü/", "org/", "block"), (13, "http://ÄB.org/ü/", "org/", "block"),
    (14, "http://" + "s." * 3000 + "a.com" + "/x" * 3000 + "/", "a.com/x/", "block"), (15, "http://..com/", "com/", "allow"),
]


def test_longest_rule_wins(spark):
    pages = spark.createDataFrame([p[:2] for p in PAGES], "page_id long, url string").selectExpr("*", "'?' as host", "0 as rule")
    rows = urls.judge_urls(pages, RULES).collect()
    assert sorted((r.page_id, r.rule or "", r.verdict) for r in rows) == sorted((p[0], p[2] or "", p[3]) for p in PAGES)
    by_id = {r.page_id: r for r in rows}
    assert (by_id[13].host, by_id[13].path, by_id[5].path, by_id[7].host) == ("Äb.org", "/ü/", "", "")


def test_many_rules_are_exact(spark):
    random.seed(4)
    word = lambda: random.choice("abcdefgh") * random.randint(1, 3)
    address = lambda: f"{word()}.{word()}.{word()}/{word()}/{word()}/"
    pages = [(k, "http://" + address()) for k in range(3000)]
    rules = {address() if k % 2 else f"{word()}.{word()}/{word()}/": random.choice(["allow", "block"]) for k in range(2000)}
    rows = urls.judge_urls(spark.createDataFrame(pages, "page_id long, url string"), list(rules.items()), "none").collect()
    for row in rows:
        url = urlsplit(pages[row.page_id][1])
        names, folders = url.netloc.split("."), url.path.split("/")
        fits = [
            key for i in range(3) for j in range(1, len(folders))
            if (key := ".".join(names[i:]) + "/".join(folders[:j]) + "/") in rules
        ]
        assert len(row.rule or "") == max(map(len, fits), default=0) and (not fits or row.rule in fits)
        assert row.verdict == (rules[row.rule] if fits else "none")


def test_cascade_never_errs_on_its_universe():
    codes = np.unique(np.random.default_rng(1).integers(1, 2**63, 50_000).astype(np.uint64))
    listed, others = codes[:5000], codes[5000:]
    first = urls.BloomFilter(listed, 0.05, 0)
    levels = urls.further_levels(first, listed, others[first.passes(others)])
    assert len(levels) > 2 and urls.member(levels, listed).all() and not urls.member(levels, others).any()


def test_no_pages_and_no_rules(spark):
    none = spark.createDataFrame([], "page_id long, url string")
    assert urls.judge_urls(none, RULES).count() == 0
    assert urls.judge_urls(none, []).columns == ["page_id", "host", "path", "rule", "verdict"]
