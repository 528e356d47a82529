import re

from lotwise.llm.queries import URL_RULES
from lotwise.llm.url_rules import judge_urls

URLS = ["https://www.example.com/en/1?x", "http://example.com/en/", "http://a.example.com/en", "HTTP://EXAMPLE.NET/es/x#y",
        "x://b.net/ES/", "ftp://com", "https://notexample.com/en/q", "no scheme", None, "", "://", "a://b.net/fr/u://c.com/",
        "https://ÉXAMPLE.com/en/", "http://deep.www.example.com/en/x", "http://net/fr/", "http://host.com?q=/en/"]


def by_hand(url, rules):
    found = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = found.groups() if found else ("", "")
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, max(fits)[1] if fits else None, max(fits)[2] if fits else "allow"


def test_rules_by_hand(spark):
    pages = spark.createDataFrame([(i, u, "kept") for i, u in enumerate(URLS)] + [(1, URLS[0], None), (None, URLS[3], "")],
                                  "page_id long, url string, verdict string")
    schema = "host string, path string, verdict string"
    for rules in (URL_RULES, [("net", "/f", "block"), ("b.net", "/", "allow"), (None, "/", "block")]):
        found = judge_urls(pages, spark.createDataFrame(rules, schema)).collect()
        assert len(found) == len(URLS) + 2
        for row in found:
            assert tuple(row)[2:] == by_hand(row.url, [r for r in rules if r[0]])
    assert {r.verdict for r in judge_urls(pages, spark.createDataFrame([], schema)).collect()} == {"allow"}
    assert judge_urls(pages.limit(0), spark.createDataFrame(URL_RULES, schema)).count() == 0
