import random
import re

from tagwatch.llm.url_filter import host_reputation, judge_urls

ALLOW, BLOCK = ("org/", "com/fr/"), ("example.org/es/", "example.org/en/1", "com/de/")


def by_definition(url):
    rest = (url or "").partition("://")
    host = re.split("[/?#]", rest[2], maxsplit=1)[0]
    path = re.split("[?#]", rest[2][len(host):], maxsplit=1)[0]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [r for r in ALLOW + BLOCK
            if ("." + host).endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/"):])]
    return host, path, max(fits, key=len, default=None)


def test_hosts_paths_and_rules(spark):
    random.seed(1)
    urls = ["https://A.Example.ORG/en/12?x=://b", "http://example.org", "http://notorg/x", "http://xcom/fr/", "ftp://org/",
            None, "", "no scheme", "http://", "a://b\nc.com/fr/\n?", "http://x.com#/de/", "://com/de/1", "http://É.org/ES/"]
    urls += ["".join(random.choices(["://", "/", "?", "#", "com", "org", ".", "example", "fr", "de", "en/1", "É"], k=9))
             for _ in range(300)]
    pages = spark.createDataFrame([*enumerate(urls), (0, urls[0])], "page_id long, url string")
    got = judge_urls(pages, ALLOW, BLOCK).collect()
    assert len(got) == len(urls) + 1
    for r in got:
        assert (r.host, r.path, r.rule) == by_definition(urls[r.id])
        assert r.rule is None or (r.verdict == "block") == (r.rule in BLOCK)


def test_reputation_shrinks_towards_domain_and_suffix(spark):
    rows = [("bad.spam.com", True)] * 40 + [("worse.spam.com", True)] * 30 + [("new.spam.com", None)]
    rows += [("a.good.com", False)] * 50 + [("b.good.com", False)] * 30 + [("b.good.com", True), ("once.net", True)]
    rows += [("x.shop.co.uk", False)] * 5 + [("y.shop.co.uk", None), ("", None), ("unknown.dev", None)]
    got = {r.host: r for r in host_reputation(spark.createDataFrame(rows, "host string, bad boolean")).collect()}
    assert got["bad.spam.com"].at_least > 0.5 > got["a.good.com"].bad_share
    assert got["new.spam.com"].bad_share > got["unknown.dev"].bad_share > got["a.good.com"].bad_share
    assert got["once.net"].at_least < 0.5
    assert len(got) == len({host for host, _ in rows})


def test_without_outcomes_all_stay(spark):
    pages = spark.createDataFrame([(1, "http://a.com/"), (2, None)], "page_id long, url string")
    assert {r.verdict for r in judge_urls(pages, (), ()).collect()} == {"allow"}
    assert judge_urls(pages.where("false"), ALLOW, BLOCK).count() == 0
