"""URL rules and the ranks that flow over links, on made-up pages."""

import pytest

from wardwatch.llm import urls

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def judged(spark, pages, rules=RULES):
    pages = spark.createDataFrame([(i, url, html, "x", "y") for i, (url, html) in enumerate(pages)], "page_id long, url string, html string, host string, row string")
    rules = spark.createDataFrame(rules, "host string, path string, verdict string")
    return {r.row.page_id: r for r in urls.judge_urls(pages, rules, ["page_id"]).collect()}


def test_addresses_and_longest_rule(spark):
    cases = [
        ("https://A.Example.NET/en/1?x=/de/", "a.example.net", "/en/1", "example.net/en/", "allow"),
        ("http://a.example.net/de/1", "a.example.net", "/de/1", "net/", "block"),
        ("http://a.net", "a.net", "", None, "allow"),
        ("http://a.net?b/c", "a.net", "", None, "allow"),
        ("http://notexample.com/de/", "notexample.com", "/de/", None, "allow"),
        ("http://example.com/de/#a", "example.com", "/de/", "example.com/de/", "block"),
        ("x://y.org/fr/://z", "y.org", "/fr/://z", "org/fr/", "allow"),
        ("no address", "", "", None, "allow"),
        ("://", "", "", None, "allow"),
        ("http:///en", "", "/en", None, "allow"),
        ("http://ÄB.org/\nfr?", "Äb.org", "/\nfr", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    rows = judged(spark, [(url, None) for url, *_ in cases])
    assert len(rows) == len(cases)
    for i, (url, *expected) in enumerate(cases):
        row = rows[i]
        assert [row.host, row.path, row.rule] == expected[:3], url
        if row.rule or not row.host:
            assert row.verdict == expected[3], url


def link(*hosts):
    return "".join(f"<a class=x href='https://{host}/page'>text</a>" for host in hosts)


def test_distrust_flows_against_links_and_trust_along_them(spark):
    pages = [
        ("https://casino-win.test/", link("farm.test")),
        ("https://farm.test/", link("casino-win.test", "casino-win.test")),
        ("https://feeder.test/", link("farm.test", "Casino-WIN.test")),
        ("https://paper.org/fr/1", link("blog.test", "casino-win.test")),
        ("https://blog.test/", link("paper.org")),
        ("https://alone.test/", '<a href="/relative">x</a>'),
    ]
    rows = judged(spark, pages)
    assert {r.host: r.verdict for r in rows.values()} == {
        "casino-win.test": "block", "farm.test": "block", "feeder.test": "block", "paper.org": "allow", "blog.test": "allow", "alone.test": "allow",
    }
    assert rows[4].trust > 0.1 > rows[2].trust and rows[5].trust == rows[5].distrust == 0


def test_ranks_match_a_plain_computation(spark, scratch):
    links = {("a", "b"): 2, ("a", "c"): 1, ("b", "c"): 1, ("c", "a"): 3, ("d", "a"): 1}
    seeds = {"a": (4, 1, 0), "b": (2, 0, 2), "c": (1, 0, 0), "d": (3, 3, 0)}

    def ranks(edges, seed):
        rank = dict(seed)
        for _ in range(urls.ROUNDS):
            out = {u: sum(n for (s, _), n in edges.items() if s == u) for u in seeds}
            rank = {v: seed[v] + sum(urls.DAMPING * rank[s] * n / out[s] for (s, t), n in edges.items() if t == v) for v in seeds}
        return rank

    backwards = {(t, s): n for (s, t), n in links.items()}
    whole = {h: p for h, (p, _, _) in seeds.items()}
    trust, all_trust = ranks(links, {h: t for h, (_, t, _) in seeds.items()}), ranks(links, whole)
    distrust, all_distrust = ranks(backwards, {h: b for h, (_, _, b) in seeds.items()}), ranks(backwards, whole)
    found = urls.propagate(
        spark.createDataFrame([(h, *v) for h, v in seeds.items()], "host string, pages long, trusted long, blocked long"),
        spark.createDataFrame([(s, t, n) for (s, t), n in links.items()], "source string, target string, n long"), scratch + "/ranks",
    ).collect()
    assert len(found) == 4
    for row in found:
        assert row.trust == pytest.approx(trust[row.host] / all_trust[row.host])
        assert row.distrust == pytest.approx(distrust[row.host] / all_distrust[row.host])


def test_an_empty_table_gives_no_rows(spark):
    assert judged(spark, []) == {}
