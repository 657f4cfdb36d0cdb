"""Archives against the pages they were written from; URL verdicts against rules and hosts with known outcomes."""

import base64
import gzip
import hashlib
import io
import random

import pytest

from pyspark.sql import functions as F

from trackfold.llm.url_filter import judged, page_outcomes, registered_domain, reputations
from trackfold.llm.warc import read_archives, record_bytes, records, write_archives

PAGES = "page_id bigint, url string, html string, digest string, host string"


def test_archives_give_back_all_pages(spark, tmp_path):
    """Made-up pages: copies above and below the size from which they are shared, empty and long ones, odd URLs."""
    rng = random.Random(8)
    shared, small = "é" * 50, "x" * 99
    texts = [None, "", shared, shared, small, small, "\r\n\r\nWARC/1.1\r\n\r\n" * 9, "".join(chr(rng.randrange(32, 9000)) for _ in range(300_000)), shared]
    rows = [(10 - i, ["http://a/ b\r\n?é", None][i % 2], t, "d", "h") for i, t in enumerate(texts)] + [(None, None, shared, "d", "h")]
    files = write_archives(spark.createDataFrame(rows, PAGES), f"file:{tmp_path}/archives")
    assert files.agg({"n_records": "sum"}).first()[0] == len(rows)
    got = {(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in read_archives(files).collect()}
    first = min(p for p, _, t, *_ in rows if t == shared and p is not None)
    assert got == {
        (p, len(b), hashlib.sha256(b).hexdigest(), *(("revisit", first) if t == shared and p != first else ("response", None)))
        for p, _, t, *_ in rows for b in [(t or "").encode()]
    }


def test_every_record_is_a_member_of_its_own():
    payload = b"<p>text</p>" * 100
    members = [record_bytes(i, "http://h/", payload, hashlib.sha256(payload).hexdigest(), None) for i in range(3)]
    assert all(gzip.decompress(m).startswith(b"WARC/1.1\r\n") for m in members)
    found = list(records(io.BytesIO(b"".join(members))))
    assert [r.payload for r in found] == [payload] * 3
    assert [r.fields["warc-record-id"] for r in found] == [f"<urn:page:{i}>" for i in range(3)]


def test_damaged_archives_are_noticed():
    payload = b"text" * 100
    member = record_bytes(1, None, payload, hashlib.sha256(payload).hexdigest(), None)
    with pytest.raises(ValueError, match="ends within"):
        list(records(io.BytesIO(member[:-20])))
    with pytest.raises(ValueError, match="damaged block"):
        list(records(io.BytesIO(gzip.compress(gzip.decompress(member).replace(b"texttext", b"testtext")))))
    with pytest.raises(ValueError, match="damaged payload"):
        list(records(io.BytesIO(record_bytes(1, None, payload, hashlib.sha256(b"other").hexdigest(), None))))


def crawl_record(kind, block, content_type, **fields):
    """A made-up record in the layout of public crawls."""
    head = {"WARC-Type": kind, "WARC-Record-ID": "<urn:uuid:0b1c-7>", "Content-Type": content_type, "Content-Length": len(block), **fields}
    lines = "".join(f"{k.replace('_', '-')}: {v}\r\n" for k, v in head.items())
    return gzip.compress(f"WARC/1.0\r\n{lines}\r\n".encode() + block + b"\r\n\r\n")


def test_archives_of_public_crawls(spark, tmp_path):
    sha1 = lambda content: "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()
    page = "<p>é</p>".encode()
    reply = b"HTTP/1.1 200 OK\r\nServer: caf\xe9\r\nX-Long: a\r\n b\r\n\r\n" + page
    http = "application/http; msgtype="
    members = [
        crawl_record("warcinfo", b"software: crawler\r\n", "application/warc-fields"),
        crawl_record("request", b"GET / HTTP/1.1\r\n\r\n", http + "request"),
        crawl_record("response", reply, http + "response", WARC_Block_Digest=sha1(reply), WARC_Payload_Digest=sha1(page), WARC_Target_URI="http://h/"),
        crawl_record("revisit", b"HTTP/1.1 304 Not Modified\r\n\r\n", http + "response", WARC_Payload_Digest=sha1(page)),
        crawl_record("metadata", b"", "application/warc-fields"),
    ]
    found = list(records(io.BytesIO(b"".join(members))))
    assert [r.payload for r in found] == [b"software: crawler\r\n", b"", page, None, b""]
    assert found[2].http["x-long"] == "a b"
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(members))
    files = spark.createDataFrame([(f"file:{tmp_path}/crawl.warc.gz",)], "file string")
    digest = hashlib.sha256(page).hexdigest()
    assert {tuple(r) for r in read_archives(files).collect()} == {(None, 9, digest, "response", None, "http://h/"), (None, None, sha1(page), "revisit", None, None)}
    with pytest.raises(ValueError, match="damaged payload"):
        list(records(io.BytesIO(crawl_record("response", reply, http + "response", WARC_Payload_Digest=sha1(b"other")))))


def test_no_pages_to_archive(spark, tmp_path):
    assert read_archives(write_archives(spark.createDataFrame([], PAGES), f"file:{tmp_path}/none")).count() == 0


def test_registered_domains(spark):
    cases = {"a.b.site.co.uk": ("site.co.uk", "co.uk"), "site.co.uk": ("site.co.uk", "co.uk"), "co.uk": ("co.uk", "co.uk"), "a.site.com": ("site.com", "com"), "x.com.br": ("x.com.br", "com.br"), "taco.uk": ("taco.uk", "uk"), "": ("", "")}
    hosts = spark.createDataFrame([(h,) for h in cases], "host string")
    assert {r.host: (r.domain, r.suffix) for r in hosts.select("host", *(c.alias(n) for c, n in zip(registered_domain(F.col("host")), ("domain", "suffix")))).collect()} == cases


def test_reputations_equal_a_plain_computation(spark):
    """Made-up outcomes on two domains below one suffix of two labels, shrunk level by level."""
    counts = {"a.one.co.uk": (30, 3), "b.one.co.uk": (10, 2), "two.co.uk": (40, 36), "x.three.com": (20, 15), "new.one.co.uk": (0, 0)}
    rows = [(h, float(i < good)) for h, (n, good) in counts.items() for i in range(n)] + [("new.one.co.uk", None)]
    got = {r.host: r.host_rate for r in reputations(spark.createDataFrame(rows, "host string, good double")).collect()}

    def shrunk(groups, parent):
        rates = {g: min(0.999, max(0.001, parent(g))) for g in groups}
        known = [(n, good, rates[g]) for g, (n, good) in groups.items() if n]
        pages = sum(n - 1 for n, _, _ in known)
        spread = sum((good - n * p) ** 2 / (n * p * (1 - p)) - 1 for n, good, p in known)
        weight = 1 / min(0.5, max(0.001, spread / pages)) - 1
        return {g: (good + weight * rates[g]) / (n + weight) for g, (n, good) in groups.items()}

    def summed(groups, up):
        total = {}
        for g, (n, good) in groups.items():
            a, b = total.get(up(g), (0, 0))
            total[up(g)] = (a + n, b + good)
        return total

    suffix = lambda name: "co.uk" if name.endswith("co.uk") else "com"
    domain = lambda host: ".".join(host.split(".")[-3 if suffix(host) == "co.uk" else -2 :])
    domains = summed(counts, domain)
    suffixes = shrunk(summed(domains, suffix), lambda _: (56 + 1) / (100 + 2))
    by_domain = shrunk(domains, lambda d: suffixes[suffix(d)])
    expected = shrunk(counts, lambda h: by_domain[domain(h)])
    assert got == pytest.approx(expected)


def test_rules_and_parts_of_urls(spark):
    cases = {
        "http://Example.ORG/es/1": ("example.org", "/es/1", "example.org/es/", "block"),
        "http://a.example.org/en/12?x": ("a.example.org", "/en/12", "example.org/en/1", "block"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "https://shop.com/de/#a": ("shop.com", "/de/", "com/de/", "block"),
        "https://shop.com/fr": ("shop.com", "/fr", None, "allow"),
        "http://example.org?q=/es/": ("example.org", "", None, "allow"),
        "x://h/a://b": ("h", "/a://b", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "http://É.com/\n/de": ("É.com", "/\n/de", None, "allow"),
    }
    rows = [(i, url, None, None, None) for i, url in enumerate(cases)]
    pages = spark.createDataFrame(rows, PAGES)
    outcomes = spark.createDataFrame([], "page_id bigint, good double")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judged(pages, outcomes).collect()}
    assert got == dict(enumerate(cases.values()))
    assert judged(pages.limit(0), outcomes).count() == 0


def test_only_hosts_that_are_surely_bad_are_blocked(spark):
    """Made-up outcomes: a bad host with many labels, one with a single label, and good neighbours of both."""
    hosts = {"bad.site.net": (200, 0.1), "new.site.net": (1, 0.0), "good.site.net": (200, 0.95), **{f"h{i}.other.net": (50, 0.9) for i in range(20)}}
    rows, outcomes = [], []
    for host, (n, rate) in hosts.items():
        for i in range(n):
            rows.append((len(rows), f"http://{host}/{i}", None, None, None))
            outcomes.append((len(outcomes), float(i < rate * n)))
    got = judged(spark.createDataFrame(rows, PAGES), spark.createDataFrame(outcomes, "page_id bigint, good double"))
    assert {r.host for r in got.where("verdict = 'block'").collect()} == {"bad.site.net"}


def test_pages_take_the_label_of_the_document_they_hold(spark):
    line = "A line that is long enough to tell one text & another apart."
    pages = spark.createDataFrame([(1, "u", f"<p>short</p><p>{line.replace('&', '&amp;')}</p>", "", ""), (2, "u", "<p>none</p>", "", ""), (3, None, None, "", "")], PAGES)
    docs = spark.createDataFrame([(7, f"x\n{line}"), (8, line), (9, None)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(7, 1), (8, 0), (9, 1)], "doc_id bigint, quality int")
    assert [tuple(r) for r in page_outcomes(pages, docs, labels).collect()] == [(1, 0.5)]


def test_markup_within_a_paragraph_is_not_text(spark):
    line = "A line with the tag <b> in its text, long enough to tell it from others."
    escaped = line.replace("<", "&lt;").replace(">", "&gt;")
    link = f'<a href="/{"x" * 99}">short</a>'
    html = [f"<p><b>{escaped}<br>", f"<p>{link}</p><p>{escaped}</p>", f"<p>{escaped.replace('long', '<i>long</i>')}</p>"]
    pages = spark.createDataFrame([(i, "u", h, "", "") for i, h in enumerate(html)], PAGES)
    docs = spark.createDataFrame([(7, line)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(7, 1)], "doc_id bigint, quality int")
    assert {r.page_id for r in page_outcomes(pages, docs, labels).collect()} == {0, 1, 2}
