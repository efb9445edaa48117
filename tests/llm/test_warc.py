"""Web archives: an exact round trip, revisits, and archives made faulty for the test."""

import gzip
import hashlib
import io
import os

from trackhop.llm import warc


def test_round_trip(spark, tmp_dir):
    big, other = "é\r\n\r\nWARC/1.1\r\n" * 100, os.urandom(150_000).hex()
    html = {1: big, 5: big, 3: big, 2: None, 4: "", 6: "small", 7: "small", -8: other, None: "x", 9: "y" * 1000, 10: "y" * 999}
    pages = spark.createDataFrame([(i, f"http://a/{i}\n", t) for i, t in html.items()], "page_id long, url string, html string")
    assert warc.write_archives(pages, f"file://{tmp_dir}/out") > 0
    got = {r.page_id: r for r in warc.read_archives(spark, f"{tmp_dir}/out").collect()}
    assert set(got) == set(html)
    for i, text in html.items():
        payload, r = (text or "").encode(), got[i]
        revisit = i in (1, 3)
        assert (r.record_type, r.refers_to) == (("revisit", 5) if revisit else ("response", None))
        assert r.payload is None if revisit else bytes(r.payload) == payload
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert r.problem is None and r.url == f"http://a/{i}%0A"
    names = os.listdir(f"{tmp_dir}/out")
    assert names and not [n for n in names if n.startswith(".pages") and not n.endswith(".crc")]
    assert warc.write_archives(pages.limit(0), f"{tmp_dir}/none") >= 0


def records(data):
    return list(warc.read_records(io.BytesIO(data)))


def test_faulty_archives_say_what_is_wrong():
    digest = lambda p: hashlib.sha1(p).hexdigest()
    good = warc._record(1, "u", b"abc" * 50_000, digest(b"abc" * 50_000), None, "2026-01-01T00:00:00Z")
    wrong = warc._record(2, "u", b"abc", digest(b"abd"), None, "2026-01-01T00:00:00Z")
    assert [r["problem"] is None for r in records(good + wrong + good)] == [True, False, True]
    for bad in (good[:-20], b"no archive", gzip.compress(b"WARC/1.1\r\n"), gzip.compress(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nx")):
        *first, last = records(good + bad)
        assert [r["page_id"] for r in first] == [1] and last["problem"] and last["page_id"] is None
    assert records(b"") == []


def test_records_after_an_unreadable_one_are_read():
    payload = os.urandom(300_000)
    good = warc._record(1, "u", payload, hashlib.sha1(payload).hexdigest(), None, "2026-01-01T00:00:00Z")
    plain = gzip.decompress(good)
    # Headers made faulty for the test.
    changes = [(b"\r\nContent-Length: 300", b"\r\nContent-Length: 9"), (b"sha1:", b"sha1:1"), (b"urn:uuid:", b"urn:x:"), (b"Content-Length", b"Length")]
    for old, new in changes:
        assert old in plain
        rows = records(good + gzip.compress(plain.replace(old, new)) + good)
        assert [(r["page_id"], r["problem"] is None) for r in rows] == [(1, True), (None, False), (1, True)]
