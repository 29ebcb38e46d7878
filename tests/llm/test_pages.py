"""Archive round trip and URL verdicts."""

import hashlib

import pytest
from pyspark.sql import functions as F

from urnestat.llm import url_reputation, warc
from urnestat.session import fresh_dir

LONG = "é\r\n\r\nWARC/1.1\r\n" * 100
PAGES = [(1, "http://a.example/x y\n", LONG), (2, "http://b.example/", LONG), (7, None, LONG), (3, "u", "short"),
         (4, "u", "short"), (5, "u", None), (6, "u", ""), (8, "u", "x" * 999), (9, "u", "x" * 999), (10, "u", "y" * 1_000_000)]


def test_archives_round_trip(spark):
    pages = spark.createDataFrame([(*p, "clash") for p in PAGES], "page_id long, url string, html string, payload_digest string")
    path = fresh_dir(spark, "warc-test")
    warc.write_archives(warc.records_of_pages(pages), path)
    records = warc.read_archives(spark, path)
    assert records.where("record_type = 'revisit' and payload is not null").count() == 0
    found = {r["page_id"]: r for r in warc.resolve_revisits(records).collect()}
    assert len(found) == len(PAGES)
    for page_id, _, html in PAGES:
        payload, row = (html or "").encode(), found[page_id]
        assert bytes(row["payload"]) == payload and row["payload_bytes"] == len(payload)
        assert row["payload_digest"] == hashlib.sha1(payload).hexdigest()
        assert (row["record_type"], row["refers_to"]) == (("revisit", 7) if page_id in (1, 2) else ("response", None))


@pytest.mark.parametrize("url, host, path, rule, verdict", [
    ("http://WWW.Example.NET/en/1?q=/de/", "www.example.net", "/en/1", "example.net/en/", "allow"),
    ("http://example.net/de/1", "example.net", "/de/1", "net/", "block"),
    ("https://notexample.com/de/", "notexample.com", "/de/", None, "allow"),
    ("https://a.example.com/de/x#y", "a.example.com", "/de/x", "example.com/de/", "block"),
    ("ftp://x.org/fr/", "x.org", "/fr/", "org/fr/", "allow"), ("http://net", "net", "", None, "allow"),
    ("http://spam.bad/1", "spam.bad", "/1", None, "block"), ("http://fine.bad/1", "fine.bad", "/1", None, "allow"),
    ("no-scheme/net/", "", "", None, "allow"), (None, "", "", None, "allow"), ("a://b://c", "b:", "//c", None, "allow")])
def test_url_verdicts(spark, url, host, path, rule, verdict):
    rated = [("spam.bad", False)] * 30 + [("fine.bad", True)] * 30 + [(f"h{i}.good", True) for i in range(50)] + [(None, True), ("x", None)]
    reputation = url_reputation.host_reputation(spark.createDataFrame(rated, "host string, good boolean"))
    row = url_reputation.judge_urls(spark.createDataFrame([(1, url, 0)], "page_id long, url string, host int"), reputation).first()
    assert tuple(row)[1:5] == (host, path, rule, verdict)


def test_few_pages_are_shrunk_towards_their_domain(spark):
    rated = [("a.x.com", False)] * 200 + [("b.x.com", False)] * 150 + [("new.x.com", True)] + [("c.y.org", True)] * 300 + [("new.y.org", False)]
    found = {r["host"]: r for r in url_reputation.host_reputation(spark.createDataFrame(rated, "host string, good boolean")).collect()}
    assert found["a.x.com"]["upper"] < 0.5 < found["new.y.org"]["upper"]
    assert found["a.x.com"]["good_share"] < found["new.x.com"]["good_share"] < 1
    assert url_reputation.host_reputation(spark.createDataFrame([], "host string, good boolean")).count() == 0
