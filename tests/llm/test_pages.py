"""URL rules and archive conversion against plain Python versions."""

from __future__ import annotations

import io
from collections import Counter

import pytest

from farpoint.llm.archives import convert_archives, parse_arc, payload_digest, read_warc
from farpoint.llm.url_rules import judge_urls

RULES = [("net", "/", "block"), ("a.net", "/en/", "allow"), ("a.net", "/en/x", "block"), ("b.a.net", "", "allow"), ("com", "/é", "block"), ("com", "/é", "allow")]


def verdict(url: str | None) -> tuple[str, str, str | None, str]:
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, path = rest[:end].lower(), rest[end:].split("?")[0].split("#")[0]
    fits = [(len(h + p), h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fits)[1:] if fits else (None, "allow"))


def test_longest_rule_decides(spark):
    urls = [None, "", "a.net/en/", "http://", "http://NET/", "http://net", "x://c.a.net/en/xy?q#f", "x://a.net/en/a", "x://ba.net/en/", "x://b.a.net", "x://z.b.a.net/en/x", "x://q.com/é/1", "x://q.com/e", "x://a.net?/en/", "x://a\n.net/1"]
    rows = [(k, url, "clash") for k, url in enumerate(urls)] + [(1, "", "clash"), (None, "x://net/", "clash")] + [(99, "x://net/", "clash")] * 40
    pages = spark.createDataFrame(rows, "page_id long, url string, verdict string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    want = Counter((k, *verdict(url)) for k, url, _ in rows)
    assert Counter(map(tuple, judge_urls(pages, rules).collect())) == want
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def arc(version: int, records: list[tuple[str, bytes]]) -> bytes:
    """A small ARC file made up for the test."""
    block = b"%d 0 Test\nfields\n" % version
    more = "" if version == 1 else "200 - - 0 test.arc "
    parts = [b"filedesc://test.arc 0.0.0.0 20010203040506 text/plain %d\n" % len(block), block, b"\n"]
    for url, content in records:
        parts += [f"{url} 1.2.3.4 20010203040506 text/html {more}{len(content)}\n".encode(), content, b"\n"]
    return b"".join(parts)


def test_archives_round_trip(spark, tmp_path):
    head = b"HTTP/1.0 200 OK\r\nA: b\r\n\r\n"
    tricky = b"\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n\xff\x00\n"  # not UTF-8, looks like a record
    payloads = [b"same", b"", tricky, b"same", b"\n\n", b""]
    files = [("one", arc(1, [(f"http://x/{k} y", head + p) for k, p in enumerate(payloads)])), ("two", arc(2, [("dns:x", b"same")])), ("none", b"")]
    archives = spark.createDataFrame([(n, bytearray(c)) for n, c in files], "path string, content binary")
    convert_archives(archives, str(tmp_path / "warc"))
    got = read_warc(spark, str(tmp_path / "warc")).collect()
    assert Counter(r.payload_digest for r in got) == Counter(payload_digest(p) for p in [*payloads, b"same"])
    ids = {r.record_id: r for r in got}
    assert len(ids) == 7 and {r.captured_at for r in got} == {"2001-02-03T04:05:06Z"}
    assert Counter(r.record_type == "revisit" for r in got) == {True: 3, False: 4}
    for r in got:
        if r.record_type == "revisit":
            assert ids[r.refers_to].payload_digest == r.payload_digest and ids[r.refers_to].record_type != "revisit"
        elif r.record_type == "response":
            assert bytes(r.block).startswith(head) and payload_digest(bytes(r.block)[len(head) :]) == r.payload_digest
    convert_archives(archives.limit(0), str(tmp_path / "empty"))
    assert read_warc(spark, str(tmp_path / "empty")).count() == 0


def test_cut_off_archive_is_reported():
    with pytest.raises(ValueError, match="ends after"):
        list(parse_arc(io.BytesIO(arc(1, [("http://x/", b"content")])[:-4])))
