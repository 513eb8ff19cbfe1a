import random
import re
from collections import Counter

from tallyspark.llm import url_filter

RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr"), ("block", "Org"))
SCHEMA = "page_id long, url string, html string, tokens string, row_id long"  # the last two clash with internal names


def by_hand(url):
    """Every rule and pattern tried on the URL."""
    if url is None or "://" not in url:
        return "", "", None, "allow"
    host, path = re.match(r"(?s)([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = []
    for verdict, rule in RULES:
        site, slash, prefix = rule.partition("/")
        site = site.lower()
        if (host == site or host.endswith("." + site)) and path.startswith(slash + prefix):
            fits.append((len(rule), rule, verdict))
    if fits:
        return host, path, max(fits)[1], max(fits)[2]
    spam = any(re.search(p.regex, host + path) for p in url_filter.SPAM_PATTERNS)
    return host, path, None, "block" if spam else "allow"


def test_verdicts_match_trying_every_rule(spark):
    rng = random.Random(4)
    # Addresses made up for the test.
    hosts = ["example.com", "www.example.com", "a.www.Example.COM", "badexample.com", "x.net", "net", "com", "shop.org", "free-bets.info", "casino-win.biz", "my.casino-win.io",
             "carefree-bets.info", "alphabets.info", "adult-education.info", "adult-x.info:8080", "spam-filter.info", "poker", "", "é.net", "example.com:80"]
    paths = ["", "/", "/en", "/en/", "/en/x", "/EN/", "/es/?q=/fr/", "/fr", "/france", "#/en/", "?u=http://net/es/", "/a/en/", "/fr/\nx"]
    urls = [f"{rng.choice(['http', 'https', ''])}://{rng.choice(hosts)}{rng.choice(paths)}" for _ in range(600)]
    urls += [None, "", "no address", "example.com/en/", "://", "a://b://c/en/", "http://example.com/en/" + "x" * 100_000]
    rows = [(i // 2 if i % 50 else None, u, None, "com", 1) for i, u in enumerate(urls)]
    got = url_filter.filter_urls(spark.createDataFrame(rows, SCHEMA).repartition(3), RULES).collect()
    assert Counter((r.page_id, r.host, r.path, r.rule, r.verdict) for r in got) == Counter((r[0], *by_hand(r[1])) for r in rows)


def test_spam_words_count_only_as_whole_words_of_the_host(spark):
    # Addresses made up for the test.
    wanted = {"http://my.poker-room.info/": "block", "http://POKER.info": "block", "http://spokeradio.info/": "allow", "http://a.info/poker/": "allow",
              "http://adult-education.info/x": "allow", "http://adult-dating.info/x": "block"}
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(wanted)], "page_id long, url string")
    got = {r.page_id: r.verdict for r in url_filter.filter_urls(pages, ()).collect()}
    assert [got[i] for i in range(len(wanted))] == list(wanted.values())


def test_no_pages(spark):
    assert url_filter.filter_urls(spark.createDataFrame([], SCHEMA), RULES).isEmpty()
