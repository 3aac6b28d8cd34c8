from __future__ import annotations

from plantpulse.llm.hosts import judge_pages, spread_trust

COLUMNS = "page_id long, url string, html string, host string"


def test_rules_and_odd_addresses(spark):
    urls = [
        "http://A.example.NET/en/1?x#y", "http://example.net/de/", "http://net", "http://net/", "http://bnet/",
        "https://x.example.com/de/1", "https://x.example.com/en/1", "ftp://q.org/fr/", None, "", "no address", "http://x.org#a://b/c",
    ]
    rows = [(i, url, None, "clash") for i, url in enumerate(urls)] * 2
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_pages(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert got[0] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert got[1] == ("example.net", "/de/", "net/", "block")
    assert got[2][:3] == ("net", "", None)
    assert got[3] == ("net", "/", "net/", "block")
    assert got[4] == ("bnet", "/", None, "allow")
    assert got[5] == ("x.example.com", "/de/1", "example.com/de/", "block")
    assert got[7] == ("q.org", "/fr/", "org/fr/", "allow")
    assert all(got[i] == ("", "", None, "allow") for i in (8, 9, 10))
    assert got[11] == ("x.org", "", None, "allow")
    assert judge_pages(spark.createDataFrame([], COLUMNS)).count() == 0


def test_hosts_that_link_to_blocked_ones_are_blocked(spark):
    bad, good = '<a href="http://spam.net/x">', '<a HREF=//good.org/y>'
    pages = [(1, "http://spam.net/", "", ""), (2, "http://good.org/fr/1", bad[:0], ""), (3, "http://farm.io/1", bad * 3, ""), (4, "http://blog.io/1", good, "")]
    pages.append((5, "http://good.org/fr/2", '<a href="https://blog.io">', ""))
    got = {r.page_id: r.verdict for r in judge_pages(spark.createDataFrame(pages, COLUMNS)).collect()}
    assert got == {1: "block", 2: "allow", 3: "block", 4: "allow", 5: "allow"}


def test_scores_equal_a_plain_walk(spark):
    links = [("a", "b", 1.0), ("a", "c", 3.0), ("b", "c", 1.0), ("c", "a", 2.0), ("c", "c2", 2.0)]
    seeds = [("a", 1.0, 0.0), ("b", 1.0, 0.0), ("c", 0.0, 1.0)]
    got = spread_trust(
        spark.createDataFrame(links, "source string, target string, weight double"),
        spark.createDataFrame(seeds, "host string, trusted double, blocked double"), rounds=7,
    ).collect()

    trust = {"a": 1.0, "b": 1.0}
    distrust = {"c": 1.0}
    start, blame, out = dict(trust), dict(distrust), {}
    for source, _, weight in links:
        out[source] = out.get(source, 0) + weight
    for _ in range(7):
        moved, back = {h: 0.15 * s for h, s in start.items()}, {h: 0.15 * s for h, s in blame.items()}
        for source, target, weight in links:
            moved[target] = moved.get(target, 0) + 0.85 * trust.get(source, 0) * weight / out[source]
            back[source] = back.get(source, 0) + 0.85 * distrust.get(target, 0) * weight / out[source]
        trust, distrust = moved, back
    for r in got:
        assert abs(r.trust - trust.get(r.host, 0)) < 1e-12 and abs(r.distrust - distrust.get(r.host, 0)) < 1e-12


def test_little_contact_with_blocked_hosts_is_forgiven(spark):
    link = '<a href="http://{}/">'.format
    good = [f"good{n}.org" for n in range(99)]
    pages = [(f"http://{host}/fr/", "") for host in good] + [("http://spam.net/", "")]
    pages += [
        ("http://trusted.org/fr/", "".join(map(link, [*good, "spam.net"]))),
        ("http://trusted.org/about", ""),
        ("http://unknown.io/", "".join(map(link, [*good[:3], "spam.net"]))),
        ("http://farm.io/", "".join(map(link, ["spam.net", "x.net", good[0]]))),
        ("http://x.net/", ""),
        ("http://b.co.uk/", link("spam.net")), ("http://a.co.uk/", ""),
        ("http://shop.farm.io/", ""),
    ]

    def verdicts(more):
        rows = [(n, url, html + "x" * 10 ** (n % 5), "clash") for n, (url, html) in enumerate(pages + more)]
        judged = judge_pages(spark.createDataFrame(rows, COLUMNS)).where("host not like 'other%'").collect()
        return {r.host + r.path: r.verdict for r in judged}

    got = verdicts([])
    assert {h for h, v in got.items() if v == "block"} == {"spam.net/", "x.net/", "farm.io/", "b.co.uk/", "shop.farm.io/"}
    assert verdicts([(f"http://other{n}.org/fr/", "") for n in range(200)]) == got
