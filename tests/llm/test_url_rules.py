"""URL verdicts against a rule-by-rule reading."""

import random
import re

import pyarrow as pa

from tidemark.llm.url_rules import RULES, Globs, judge_urls


def brute(url):
    _, found, rest = (url or "").partition("://")
    host = re.match(r"[^/?#]*", rest)[0] if found else ""
    path = re.match(r"[^?#]*", rest[len(host):])[0] if found else ""
    host = "".join(c.lower() if c.isascii() else c for c in host)
    best = None
    for rule in RULES:
        site, slash, start = rule.site.partition("/")
        if (host == site or host.endswith("." + site)) and path.startswith(slash + start):
            best = max(best or rule, rule, key=lambda r: len(r.site))
    spam = any(w in host for w in ("spam", "casino", "cheap-pills"))
    return host, path, best and best.site, best.verdict if best else "block" if spam else "allow"


def test_globs():
    texts = ["a.com/x", "b/a.com/x", "a.com", ".com/", "xaay", "aa", "", "x" * 200 + "/end"]
    found = Globs(["*.com/**", "**a*a**", "a.com", "*x/end"]).matches(pa.array(texts))
    assert found.tolist() == [[True, False, False, False], [False] * 4, [False, False, True, False],
                              [True, False, False, False], [False, True, False, False], [False, True, False, False],
                              [False] * 4, [False, False, False, True]]


def test_verdicts_match_rules(spark):
    dice = random.Random(1)
    urls = [None, "", "no scheme.com/", "http://", "HTTP://COM/", "x://com", "a://b://com/", "http://é.NET/es/\n?x",
            "http://spam.example.org", "http://x.org/a.com/b", "http://a.com/" + "z" * 50000]
    for _ in range(300):
        host = ".".join(dice.choices(["www", "example", "EXAMPLE", "casino", "a"], k=dice.randrange(4)) + [dice.choice(["com", "net", "org"])])
        urls.append(f"https://{host}{dice.choice(['', '/'])}{dice.choice(['en/', 'es/x', 'fr', '?en/', '#/'])}")
    rows = [(i, u, "x") for i, u in enumerate(urls)] + [(None, urls[5], "x")] * 2
    pages = spark.createDataFrame(rows, "page_id long, url string, host string")
    found = [(r.page_id, r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages).collect()]
    assert sorted(map(str, found)) == sorted(str((i, *brute(u))) for i, u, _ in rows)
    assert judge_urls(pages.limit(0)).count() == 0
