import random
import re

import pytest

from tablesmith.llm import url_filters

RULES = [
    ("org/", "allow"), ("example.org/es/", "block"), ("Example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block"), ("net", "block"),
    ("a.b.net/x.y/", "allow"), ("^pills^", "block"), ("^wiki*edit^", "block"), ("casino", "allow"), ("*casino*", "block"), ("*", "allow"), (r"^q\E.^", "block"), ("中.org/", "block"),
]


def expected(url, rules, default):
    """The verdict by trying every rule in turn."""
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]+", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
    fitting = []
    for rule, verdict in rules:
        if "*" in rule or "^" in rule:
            pattern = "".join({"*": ".*", "^": r"(?:[^a-z0-9]|^|\Z)"}.get(c, re.escape(c)) for c in rule.strip("*"))
            if re.search(pattern, host + path, re.S | re.I | re.A):
                fitting.append((False, len(rule), rule, verdict))
        else:
            site, slash, rest = rule.partition("/")
            if ("." + host).endswith("." + site.lower()) and path.startswith(slash + rest):
                fitting.append((True, len(rule), rule, verdict))
    is_site, _, rule, verdict = max(fitting, default=(None, 0, None, default))
    return host, path, rule if is_site else None, None if is_site else rule, verdict


# Invented addresses.
ODD_URLS = [
    None, "", "no scheme", "://", "http://", "https://ORG/", "http://org", "http://x.org?q=/es/", "http://example.org/es/", "http://my.example.org/es/a?b#c", "http://notexample.org/es/",
    "http://EXAMPLE.org/en/12", "http://example.org/EN/12", "http://example.org/en/2", "a://b://c.com/fr/", "http://com/fr/x", "http://x.com/de/\n/y", "http://a.b.net/x.y/z", "http://a.b.netx/",
    "http://shop.io/cheap-PILLS.html", "http://spills.io/", "http://wiki.io/a/b/Edit", "http://wiki.io/a/editor", "http://bigCasino.io", "http://casino", "http://casino/x", r"http://h.io/q\E.", "http://中.org/", "http://x.io/" + "ab/" * 20_000,
]


@pytest.mark.parametrize("rules", [RULES, [r for r in RULES if r[0] != "*"], RULES[:5]])
def test_verdicts_equal_trying_every_rule(spark, rules):
    rng = random.Random(1)
    made = ["http://" + ".".join(rng.choices(["a", "b", "example", "www"], k=2)) + "." + rng.choice(["org", "com", "net"]) + "/" + rng.choice(["es", "en", "fr", "de"]) + f"/{rng.randrange(200)}" for _ in range(300)]
    urls = list(enumerate(ODD_URLS + made)) + [(None, None)] * 50 + [(7, ODD_URLS[7])] * 3
    pages = spark.createDataFrame([(i, u, "x", 1) for i, u in urls], "page_id long, url string, host string, rule int").repartition(3)
    got = url_filters.judge_urls(pages, url_filters.rule_table(spark, rules + rules[:2]), default="other")
    order = lambda rows: sorted(rows, key=repr)
    assert order(map(tuple, got.collect())) == order((i, *expected(u, rules, "other")) for i, u in urls)


def test_rules_are_filed_under_their_rarest_token(spark):
    addresses = spark.createDataFrame([("a.example.org/es/1",), ("b.example.org/en/1",), ("example.com/es/1",)], "address string")
    index = url_filters.index_rules(url_filters.rule_table(spark, [("example.org/es/", "block"), ("example.org/zz/", "block"), ("^en^1^", "block"), ("*1", "block")]), addresses)
    assert {r.rule: r.token for r in index.collect()} == {"example.org/es/": "es", "example.org/zz/": "zz", "^en^1^": "en", "*1": ""}


def test_no_urls_or_no_rules(spark):
    rules = url_filters.rule_table(spark, RULES)
    pages = spark.createDataFrame([(1, "http://a.org/"), (2, None)], "page_id long, url string")
    assert url_filters.judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in url_filters.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}
