import random
from datetime import datetime, timedelta

from streamgauge.llm import url_lists

DAY = datetime(2026, 1, 1)


def test_captures_against_a_replay_of_the_lists(spark):
    """Made-up lists, replayed change by change for every capture."""
    rng = random.Random(8)
    entries = ["a.com", "b.a.com", "com", "a.com/x", "a.com/x/y", "b.a.com/x", "c.org"]
    changes = [(rng.choice("pq"), rng.choice(entries), rng.choice(("add", "remove")), DAY + timedelta(days=rng.randint(0, 30))) for _ in range(150)]
    hosts = ["a.com", "b.a.com", "WWW.a.com", "c.org", "d.c.org:80", "xa.com"]
    captures = [(i, f"http://{rng.choice(hosts)}{rng.choice(('', '/', '/x', '/x/y?q=/z', '/xx', '//x//y/'))}", DAY + timedelta(days=rng.randint(-1, 32)), "k")
                for i in range(400)]
    found = url_lists.listed_captures(spark.createDataFrame(captures, "page_id int, url string, fetched_at timestamp, entry string"),
                                      spark.createDataFrame(changes, "list string, entry string, action string, changed_at timestamp"))
    for r in found.collect():
        on = set()
        for name, entry, action, at in sorted(changes, key=lambda c: (c[3], c[2])):
            if at <= r.fetched_at:
                (on.add if action == "add" else on.discard)((name, entry))
        host, _, path = r.url.lower().removeprefix("http://").split("?")[0].partition("/")
        host, steps = host.split(":")[0].removeprefix("www."), [s for s in path.split("/") if s]
        covered = {(n, e) for n, e in on if ("/" not in e and ("." + host).endswith("." + e)) or
                   ("/" in e and e.split("/")[0] == host and steps[:e.count("/")] == e.split("/")[1:])}
        assert {tuple(x) for x in r.listed_by} == covered and r.allowed == (not covered) and r.entry == "k"
    assert found.count() == len(captures)


def test_odd_rows(spark):
    captures = spark.createDataFrame([(1, None, DAY, 1), (1, "http://a.com", None, 1), (1, "", DAY, 1), (2, "http://a.com/", DAY, 1), (2, "http://a.com/", DAY, 1),
                                      (None, "http://a.com" + "/x" * 500, DAY, 1)], "page_id int, url string, fetched_at timestamp, allowed int")
    changes = spark.createDataFrame([("p", "https://www.A.com/", "add", DAY), ("p", None, "add", DAY), (None, "a.com", "add", DAY), ("p", "a.com", None, DAY),
                                     ("q", "a.com", "add", None), ("q", "", "add", DAY)], "list string, entry string, action string, changed_at timestamp")
    found = sorted((str(r.page_id), r.allowed) for r in url_lists.listed_captures(captures, changes).collect())
    assert found == [("1", True)] * 3 + [("2", False)] * 2 + [("None", False)]
    assert url_lists.listed_captures(captures.limit(0), changes).collect() == []
    assert url_lists.listed_captures(captures, changes.limit(0)).where("not allowed").collect() == []


def test_entries_are_read_as_urls_are(spark):
    """Made-up entries with ports, queries and users; the capture table has columns named like the operator's own."""
    cases = {"www.com": {"http://www.com/a", "http://x.www.com"}, "http://b.com:80/x?q=1": {"http://b.com/x", "https://u:p@www.b.com:8080/x/y#z"},
             "WWW.c.org.": {"http://c.org", "http://www.c.org/"}, "http://u@d.net//p/": {"http://d.net/p"}}
    urls = sorted({"http://a.com", "http://other.com", "http://b.com/", "http://b.com/xy", "http://org", "http://d.net"}.union(*cases.values()))
    captures = spark.createDataFrame([(u, DAY, 7, 8) for u in urls], "url string, fetched_at timestamp, _url int, _at int")
    changes = spark.createDataFrame([(e, e, "add", DAY) for e in cases], "list string, entry string, action string, changed_at timestamp")
    rows = url_lists.listed_captures(captures, changes).collect()
    assert {(x["list"], r.url) for r in rows for x in r.listed_by} == {(e, u) for e, found in cases.items() for u in found}
    assert len(rows) == len(urls) and all((r["_url"], r["_at"]) == (7, 8) for r in rows)
